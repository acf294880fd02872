"""rateweave: review, rating and catalogue analytics on Spark DataFrames.

The package turns a business directory with its reviews, a raw review feed, and
a movie catalogue with ratings and rater vectors into ranked reports, keyed
tables, clusters, similarities and rating predictions.  Every job is a Spark
plan built from DataFrame operations; Python runs only inside Arrow-batched
pandas functions where a per-group numeric solve or block product is needed.

Layout:

* ``sources``    - typed table loaders, delimited-text readers and writers.
* ``functions``  - column expressions (trimming, matching, vector arithmetic).
* ``operators``  - reusable DataFrame operators: joins, aggregates, top-k,
                   keyed tables, k-means, correlation blocks, ALS.
* ``plans``      - the end-to-end jobs, each ``job(spark, data_dir, ...)``.
* ``streaming``  - Structured Streaming jobs over the review feed.
"""

__version__ = "0.1.0"
