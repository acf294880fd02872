"""Regional rankings and cogroups of reviews with directory rows.

A region is a regular expression that must match the whole address.  The
joins here are many-to-many (repeated directory rows repeat joined rows), but
no job materialises the joined rows: every measure is derived from per-id
counts on each side, and bags of joined values are rebuilt with
``array_repeat`` for the few ids that are returned.  A business holding a
large share of all reviews therefore never yields one row per joined pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rateweave.operators.relational import (cogroup_bags, filter_keys_in, filter_matches, filter_not_matches, join_inner,
                                            settle, top_k)
from rateweave.plans.outputs import read_lines
from rateweave.session import fresh_dir
from rateweave.sources.tables import read_table
from rateweave.sources.text import sink_nested

DETAILS = ["full_address", "categories"]
REGION = ".*, CA.*"
WIDE_REGION = ".*CA.*"


def _review_counts(reviews: DataFrame) -> DataFrame:
    """Per id: all rows, sum of stars and non-null stars."""
    return reviews.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_all"), F.sum("stars").alias("sum_stars"), F.count("stars").alias("n_stars"))


def _joined_bags(rows: DataFrame, ranked: DataFrame, k: int) -> DataFrame:
    """``addresses`` and ``categories`` bags with one entry per joined review row.

    ``rows`` are the directory rows that take part in the join and ``ranked``
    holds ``business_id`` and ``n_all`` (review rows per id) for at most k ids.
    Each distinct value is counted per id, multiplied by ``n_all`` and
    expanded in sorted order (ascending, nulls first).
    """
    chosen = filter_keys_in(rows, "business_id", ranked).join(ranked.select("business_id", "n_all"),
                                                                 "business_id")
    counted = chosen.groupBy("business_id", *DETAILS, "n_all").agg(
        (F.count(F.lit(1)) * F.col("n_all")).cast("int").alias("_r"))

    def expanded(col: str) -> F.Column:
        packed = F.sort_array(F.collect_list(F.struct(F.col(col).alias("v"), F.col("_r").alias("r"))))
        return F.flatten(F.transform(packed, lambda s: F.array_repeat(s["v"], s["r"])))
    return counted.groupBy("business_id").agg(expanded("full_address").alias("full_address_bag"),
                                              expanded("categories").alias("categories_bag"))


def top_rated_in_region(reviews: DataFrame, businesses: DataFrame, regex: str = REGION,
                        k: int = 10) -> DataFrame:
    """Top k ids by mean stars over the join of reviews with rows matching the region.

    Repeating a directory row repeats each joined review, which leaves the
    mean unchanged, so the mean is the id's mean over its reviews.
    """
    rows = filter_matches(businesses.select("business_id", *DETAILS), "full_address", regex)
    present = rows.select("business_id").distinct()
    per_id = _review_counts(reviews).join(present, "business_id", "left_semi")
    scored = per_id.select("business_id", "n_all",
                           F.try_divide(F.col("sum_stars"), F.col("n_stars")).alias("avg_stars"))
    ranked = settle(top_k(scored, [F.col("avg_stars").desc_nulls_last(), F.col("business_id").asc()], k))
    bags = _joined_bags(rows, ranked, k)
    return ranked.join(bags, "business_id").select(
        "business_id", "avg_stars", F.col("full_address_bag").alias("addresses"),
        F.col("categories_bag").alias("categories")).orderBy(
        F.col("avg_stars").desc_nulls_last(), F.col("business_id").asc())


def most_joined_outside_region(reviews: DataFrame, businesses: DataFrame, regex: str = REGION,
                               k: int = 10) -> DataFrame:
    """Top k ids outside the region by joined rows with stars (directory copies count)."""
    rows = filter_not_matches(businesses.select("business_id", *DETAILS), "full_address", regex)
    copies = rows.groupBy("business_id").agg(F.count(F.lit(1)).alias("n_copies"))
    per_id = _review_counts(reviews).join(copies, "business_id")
    scored = per_id.select("business_id", "n_all", (F.col("n_stars") * F.col("n_copies")).alias("n_rows"))
    ranked = settle(top_k(scored, [F.col("n_rows").desc(), F.col("business_id").asc()], k))
    bags = _joined_bags(rows, ranked, k)
    return ranked.join(bags, "business_id").select(
        "business_id", "n_rows", F.col("full_address_bag").alias("addresses"),
        F.col("categories_bag").alias("categories")).orderBy(F.col("n_rows").desc(), F.col("business_id").asc())


def review_tuples(reviews: DataFrame) -> DataFrame:
    """Review rows with stars as a whole number, the form used in review bags."""
    return reviews.select("review_id", "user_id", "business_id",
                          F.col("stars").cast("int").alias("stars"))


def reviews_with_businesses(reviews: DataFrame, businesses: DataFrame, regex: str = REGION,
                            n: int = 5) -> DataFrame:
    """Cogroup of reviews with directory rows outside the region, for the n smallest ids.

    The ids are chosen first (a distinct union of both sides' ids, then the
    n smallest), and only their rows are gathered into bags.
    """
    kept = filter_not_matches(businesses.select("business_id", *DETAILS), "full_address", regex)
    ids = settle(reviews.select("business_id").union(kept.select("business_id")).distinct()
                       .orderBy("business_id").limit(n))
    left = review_tuples(filter_keys_in(reviews, "business_id", ids))
    right = filter_keys_in(kept, "business_id", ids)
    return cogroup_bags(left, right, "business_id", "reviews", "businesses")


def joined_reviews_outside_region(reviews: DataFrame, businesses: DataFrame, regex: str = REGION) -> DataFrame:
    """Every review paired with every directory row of its business that lies outside the region.

    The same pairs as flattening both bags of the cogroup, but joined
    directly, so no business has to fit into one row.
    """
    kept = filter_not_matches(businesses.select("business_id", *DETAILS), "full_address", regex)
    return join_inner(reviews, kept, "business_id").select("review_id", "user_id", "business_id", "stars", *DETAILS)


def cogroup_bag_sizes(reviews: DataFrame, businesses: DataFrame, regex: str = REGION) -> DataFrame:
    """Full cogroup of reviews with directory rows outside the region, as bag sizes."""
    kept = filter_not_matches(businesses.select("business_id", *DETAILS), "full_address", regex)
    left = reviews.groupBy("business_id").agg(F.count(F.lit(1)).alias("n_reviews"))
    right = kept.groupBy("business_id").agg(F.count(F.lit(1)).alias("n_business_rows"))
    joined = left.join(right, "business_id", "full")
    return joined.select("business_id", F.coalesce("n_reviews", F.lit(0)).alias("n_reviews"),
                         F.coalesce("n_business_rows", F.lit(0)).alias("n_business_rows"))


def most_reviewed_outside_region(reviews: DataFrame, businesses: DataFrame, regex: str = WIDE_REGION,
                                 k: int = 5) -> DataFrame:
    """Top k distinct directory rows outside the region by the id's true review count."""
    rows = filter_not_matches(businesses.select("business_id", *DETAILS).distinct(), "full_address", regex)
    counts = reviews.groupBy("business_id").agg(F.count(F.lit(1)).alias("n_reviews"))
    joined = rows.join(counts, "business_id")
    order = [F.col("n_reviews").desc(), F.col("business_id").asc_nulls_first(),
             F.col("full_address").asc_nulls_first(), F.col("categories").asc_nulls_first()]
    return top_k(joined, order, k).select("business_id", *DETAILS, "n_reviews")


# --- jobs -------------------------------------------------------------------

def top_rated_in_region_job(spark: SparkSession, data_dir: str, regex: str = REGION, k: int = 10) -> DataFrame:
    """The regional ranking, also written with brace-and-parenthesis bags to a new folder."""
    result = top_rated_in_region(read_table(spark, data_dir, "reviews"), read_table(spark, data_dir, "businesses"),
                                 regex, k)
    path = fresh_dir(spark, "top_rated_in_region")
    result.write.mode("errorifexists").parquet(path + "/result")
    stored = spark.read.parquet(path + "/result")
    sink_nested(stored, path + "/text")
    return stored


def most_joined_outside_region_job(spark: SparkSession, data_dir: str, regex: str = REGION,
                                   k: int = 10) -> DataFrame:
    """Top k ids outside the region by joined rows with stars (directory copies count).

    Tables are read from ``data_dir``.
    """
    return most_joined_outside_region(read_table(spark, data_dir, "reviews"),
                                      read_table(spark, data_dir, "businesses"), regex, k)


def reviews_with_businesses_job(spark: SparkSession, data_dir: str, regex: str = REGION, n: int = 5) -> DataFrame:
    """Cogroup of reviews with directory rows outside the region, for the n smallest ids.

    Tables are read from ``data_dir``.
    """
    return reviews_with_businesses(read_table(spark, data_dir, "reviews"),
                                   read_table(spark, data_dir, "businesses"), regex, n)


def joined_reviews_outside_region_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews with the directory rows of their business outside the region, one row per pair."""
    return joined_reviews_outside_region(read_table(spark, data_dir, "reviews"),
                                         read_table(spark, data_dir, "businesses"))


def cogroup_bag_sizes_job(spark: SparkSession, data_dir: str, regex: str = REGION) -> DataFrame:
    """Full cogroup of reviews with directory rows outside the region, as bag sizes.

    Tables are read from ``data_dir``.
    """
    return cogroup_bag_sizes(read_table(spark, data_dir, "reviews"), read_table(spark, data_dir, "businesses"), regex)


def most_reviewed_outside_region_job(spark: SparkSession, data_dir: str, regex: str = WIDE_REGION,
                                     k: int = 5) -> DataFrame:
    """Top k distinct directory rows outside the region by the id's true review count.

    Tables are read from ``data_dir``.
    """
    return most_reviewed_outside_region(read_table(spark, data_dir, "reviews"),
                                        read_table(spark, data_dir, "businesses"), regex, k)


def sink_nested_cogroup_job(spark: SparkSession, data_dir: str, regex: str = REGION, n: int = 5) -> DataFrame:
    """Write the cogroup as ``id TAB {reviews} TAB {businesses}`` lines; return the lines read back."""
    cogrouped = reviews_with_businesses(read_table(spark, data_dir, "reviews"),
                                        read_table(spark, data_dir, "businesses"), regex, n)
    path = fresh_dir(spark, "sink_nested_cogroup") + "/text"
    sink_nested(cogrouped, path)
    back = read_lines(spark, path)
    return back.select(F.substring_index("line", "\t", 1).alias("business_id"), "line")


# --- SQL statements of the same results (DuckDB dialect) ---------------------

TOP_RATED_IN_REGION_SQL = """
WITH b AS (SELECT * FROM businesses WHERE regexp_full_match(full_address, '.*, CA.*')),
j AS (SELECT r.business_id, r.stars, b.full_address, b.categories FROM reviews r JOIN b USING (business_id))
SELECT business_id, avg(stars) AS avg_stars,
       list_sort(list(full_address), 'ASC', 'NULLS FIRST') AS addresses,
       list_sort(list(categories), 'ASC', 'NULLS FIRST') AS categories
FROM j GROUP BY business_id ORDER BY avg_stars DESC NULLS LAST, business_id ASC LIMIT 10
"""

MOST_JOINED_OUTSIDE_REGION_SQL = """
WITH b AS (SELECT * FROM businesses
           WHERE full_address IS NOT NULL AND NOT regexp_full_match(full_address, '.*, CA.*')),
j AS (SELECT r.business_id, r.stars, b.full_address, b.categories FROM reviews r JOIN b USING (business_id))
SELECT business_id, count(stars) AS n_rows,
       list_sort(list(full_address), 'ASC', 'NULLS FIRST') AS addresses,
       list_sort(list(categories), 'ASC', 'NULLS FIRST') AS categories
FROM j GROUP BY business_id ORDER BY n_rows DESC, business_id ASC LIMIT 10
"""

_KEPT_SQL = """
kept AS (SELECT business_id, full_address, categories FROM businesses
         WHERE full_address IS NOT NULL AND NOT regexp_full_match(full_address, '.*, CA.*')),
ids AS (SELECT business_id FROM (SELECT business_id FROM reviews UNION SELECT business_id FROM kept)
        ORDER BY business_id LIMIT 5)
"""

REVIEWS_WITH_BUSINESSES_SQL = f"""
WITH {_KEPT_SQL},
rv AS (SELECT business_id,
              list({{'review_id': review_id, 'user_id': user_id, 'business_id': business_id,
                    'stars': CAST(trunc(stars) AS INTEGER)}}
                   ORDER BY review_id NULLS FIRST, user_id NULLS FIRST, business_id NULLS FIRST,
                            stars NULLS FIRST) AS reviews
       FROM reviews WHERE business_id IN (SELECT business_id FROM ids) GROUP BY business_id),
bz AS (SELECT business_id,
              list({{'business_id': business_id, 'full_address': full_address, 'categories': categories}}
                   ORDER BY business_id NULLS FIRST, full_address NULLS FIRST, categories NULLS FIRST) AS businesses
       FROM kept WHERE business_id IN (SELECT business_id FROM ids) GROUP BY business_id)
SELECT ids.business_id, coalesce(rv.reviews, []) AS reviews, coalesce(bz.businesses, []) AS businesses
FROM ids LEFT JOIN rv USING (business_id) LEFT JOIN bz USING (business_id)
"""

JOINED_REVIEWS_OUTSIDE_REGION_SQL = """
SELECT r.review_id, r.user_id, r.business_id, r.stars, b.full_address, b.categories
FROM reviews r JOIN businesses b ON r.business_id = b.business_id
WHERE NOT regexp_full_match(b.full_address, '.*, CA.*')
"""

COGROUP_BAG_SIZES_SQL = """
WITH kept AS (SELECT business_id FROM businesses
              WHERE full_address IS NOT NULL AND NOT regexp_full_match(full_address, '.*, CA.*')),
r AS (SELECT business_id, count(*) AS n FROM reviews GROUP BY business_id),
b AS (SELECT business_id, count(*) AS n FROM kept GROUP BY business_id)
SELECT coalesce(r.business_id, b.business_id) AS business_id,
       coalesce(r.n, 0) AS n_reviews, coalesce(b.n, 0) AS n_business_rows
FROM r FULL OUTER JOIN b ON r.business_id = b.business_id
"""

MOST_REVIEWED_OUTSIDE_REGION_SQL = """
WITH b AS (SELECT DISTINCT business_id, full_address, categories FROM businesses
           WHERE full_address IS NOT NULL AND NOT regexp_full_match(full_address, '.*CA.*')),
r AS (SELECT business_id, count(*) AS n_reviews FROM reviews GROUP BY business_id)
SELECT b.business_id, b.full_address, b.categories, r.n_reviews FROM b JOIN r USING (business_id)
ORDER BY n_reviews DESC, business_id ASC NULLS FIRST, full_address ASC NULLS FIRST,
         categories ASC NULLS FIRST LIMIT 5
"""

SINK_NESTED_COGROUP_SQL = f"""
WITH {_KEPT_SQL},
rv AS (SELECT business_id,
              string_agg('(' || coalesce(review_id, '') || ',' || coalesce(user_id, '') || ','
                         || coalesce(business_id, '') || ','
                         || coalesce(CAST(CAST(trunc(stars) AS INTEGER) AS VARCHAR), '') || ')', ','
                         ORDER BY review_id NULLS FIRST, user_id NULLS FIRST, business_id NULLS FIRST,
                                  stars NULLS FIRST) AS bag
       FROM reviews WHERE business_id IN (SELECT business_id FROM ids) GROUP BY business_id),
bz AS (SELECT business_id,
              string_agg('(' || coalesce(business_id, '') || ',' || coalesce(full_address, '') || ','
                         || coalesce(categories, '') || ')', ','
                         ORDER BY business_id NULLS FIRST, full_address NULLS FIRST, categories NULLS FIRST) AS bag
       FROM kept WHERE business_id IN (SELECT business_id FROM ids) GROUP BY business_id)
SELECT ids.business_id,
       ids.business_id || chr(9) || '{{' || coalesce(rv.bag, '') || '}}' || chr(9)
       || '{{' || coalesce(bz.bag, '') || '}}' AS line
FROM ids LEFT JOIN rv USING (business_id) LEFT JOIN bz USING (business_id)
"""
