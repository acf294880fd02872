"""Activity statistics over reviews and ratings: exact and approximate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateweave.operators.relational import count_cardinalities
from rateweave.operators.sketches import heavy_hitters
from rateweave.sources.tables import read_table


def business_review_counts(reviews: DataFrame) -> DataFrame:
    """Per exact business id: review rows, distinct reviewers and mean stars."""
    return reviews.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.count_distinct("user_id").alias("n_users"),
        F.avg("stars").alias("avg_stars"))


def user_review_stats(reviews: DataFrame) -> DataFrame:
    """Per reviewer: review rows, distinct businesses and mean stars given."""
    return reviews.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.count_distinct("business_id").alias("n_businesses"),
        F.avg("stars").alias("avg_stars"))


def repeat_reviews(reviews: DataFrame) -> DataFrame:
    """User-business pairs reviewed under two or more review ids, with their star range."""
    per_pair = reviews.groupBy("user_id", "business_id").agg(
        F.count_distinct("review_id").alias("n_review_ids"), F.count(F.lit(1)).alias("n_rows"),
        F.min("stars").alias("min_stars"), F.max("stars").alias("max_stars"))
    return per_pair.where(F.col("n_review_ids") >= 2)


def rating_cardinalities(ratings: DataFrame) -> DataFrame:
    """Exact counts of rows, users, items and user-item pairs."""
    return count_cardinalities(ratings, {"n_users": ["user_id"], "n_items": ["item_id"],
                                         "n_pairs": ["user_id", "item_id"]})


def approx_rating_cardinalities(ratings: DataFrame, rsd: float = 0.015) -> DataFrame:
    """Exact row count and HyperLogLog++ estimates of distinct users, items and pairs.

    ``rsd=0.015`` gives 2^13 registers, a standard error of about 1.2%, so an
    estimate falls within 5% of the truth (over four standard errors) in far
    more than 99% of runs.  Each estimate is a fixed-size sketch merged across
    tasks, so no distinct set is ever materialised.
    """
    return ratings.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("user_id", rsd).alias("n_users"),
        F.approx_count_distinct("item_id", rsd).alias("n_items"),
        F.approx_count_distinct(F.struct("user_id", "item_id"), rsd).alias("n_pairs"))


def approx_top_reviewed(reviews: DataFrame, share: float = 0.01, error: float = 0.001) -> DataFrame:
    """Businesses holding at least ``share`` of all review rows, with approximate counts."""
    return heavy_hitters(reviews, "business_id", share, error, name="n_reviews_est")


# --- jobs -------------------------------------------------------------------

def business_review_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exact business id: review rows, distinct reviewers and mean stars.

    Tables are read from ``data_dir``.
    """
    return business_review_counts(read_table(spark, data_dir, "reviews"))


def user_review_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewer: review rows, distinct businesses and mean stars given.

    Tables are read from ``data_dir``.
    """
    return user_review_stats(read_table(spark, data_dir, "reviews"))


def repeat_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-business pairs reviewed under two or more review ids, with their star range.

    Tables are read from ``data_dir``.
    """
    return repeat_reviews(read_table(spark, data_dir, "reviews"))


def rating_cardinalities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact counts of rows, users, items and user-item pairs.

    Tables are read from ``data_dir``.
    """
    return rating_cardinalities(read_table(spark, data_dir, "ratings"))


def approx_rating_cardinalities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact row count and HyperLogLog++ estimates of distinct users, items and pairs.

    Tables are read from ``data_dir``.
    """
    return approx_rating_cardinalities(read_table(spark, data_dir, "ratings"))


def approx_top_reviewed_job(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Businesses holding at least ``share`` of all review rows, with approximate counts.

    Tables are read from ``data_dir``.
    """
    return approx_top_reviewed(read_table(spark, data_dir, "reviews"), share)


# --- SQL statements of the same results (DuckDB dialect) ---------------------

BUSINESS_REVIEW_COUNTS_SQL = """
SELECT business_id, count(*) AS n_reviews, count(DISTINCT user_id) AS n_users, avg(stars) AS avg_stars
FROM reviews GROUP BY business_id
"""

USER_REVIEW_STATS_SQL = """
SELECT user_id, count(*) AS n_reviews, count(DISTINCT business_id) AS n_businesses, avg(stars) AS avg_stars
FROM reviews GROUP BY user_id
"""

REPEAT_REVIEWS_SQL = """
SELECT user_id, business_id, count(DISTINCT review_id) AS n_review_ids, count(*) AS n_rows,
       min(stars) AS min_stars, max(stars) AS max_stars
FROM reviews GROUP BY user_id, business_id HAVING count(DISTINCT review_id) >= 2
"""

RATING_CARDINALITIES_SQL = """
SELECT count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
       (SELECT count(*) FROM (SELECT DISTINCT user_id, item_id FROM ratings)) AS n_pairs
FROM ratings
"""
