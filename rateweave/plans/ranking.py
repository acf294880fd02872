"""Rankings of businesses and movies by average rating.

All rankings aggregate first (``avg`` per id, combined map-side so a business
holding a large share of reviews costs one partial row per task), then take
the top k with a single ``TakeOrderedAndProject``.  Details are attached only
to the k ranked ids: the ranked ids are broadcast (their number is bounded by
k) to filter the directory before any de-duplication or join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rateweave.functions.text import state_code, trim_blanks
from rateweave.operators.relational import (dedup_by_key, filter_keys_in, first_n_per_group, join_left_defaults,
                                            settle, top_k)
from rateweave.plans.outputs import materialize, read_lines, write_lines
from rateweave.sources.tables import read_table
from rateweave.sources.text import scan_result

DETAILS = ["full_address", "categories"]
RANKING_SCHEMA = T.StructType([T.StructField("business_id", T.StringType()),
                               T.StructField("avg_stars", T.DoubleType())])


def by_average() -> list:
    """Ranking order: mean stars descending (nulls last), then id ascending."""
    return [F.col("avg_stars").desc_nulls_last(), F.col("business_id").asc()]


def review_averages(reviews: DataFrame) -> DataFrame:
    """Mean of non-null stars and count of non-null stars per exact business id."""
    return reviews.groupBy("business_id").agg(F.avg("stars").alias("avg_stars"),
                                              F.count("stars").alias("n_reviews"))


def top_rated(reviews: DataFrame, k: int = 10) -> DataFrame:
    """The k businesses with the highest mean stars; ties by id ascending."""
    averages = review_averages(reviews).where(F.col("avg_stars").isNotNull())
    return top_k(averages.select("business_id", "avg_stars"), by_average(), k)


def top_rated_ids(reviews: DataFrame, k: int = 10) -> DataFrame:
    """Ids of the k businesses with the highest mean stars."""
    return top_rated(reviews, k).select("business_id")


def _rows_of_ranked(businesses: DataFrame, ranked: DataFrame, k: int) -> DataFrame:
    """Directory rows of the ranked ids only (at most k ids, pushed into the scan)."""
    return filter_keys_in(businesses, "business_id", ranked)


def _settled_top(reviews: DataFrame, k: int) -> DataFrame:
    """The top-k ranking computed once, so later uses do not aggregate the reviews again."""
    return settle(top_rated(reviews, k))


def top_rated_details(reviews: DataFrame, businesses: DataFrame, k: int = 10) -> DataFrame:
    """Top k by average, each with its first directory row; ids without one drop."""
    ranked = _settled_top(reviews, k)
    first = dedup_by_key(_rows_of_ranked(businesses, ranked, k), "business_id", DETAILS, keep="first")
    return (ranked.join(first, "business_id")
            .select("business_id", *DETAILS, "avg_stars").orderBy(*by_average()))


def top_rated_inner(reviews: DataFrame, businesses: DataFrame, k: int = 10) -> DataFrame:
    """Top k joined to all their directory rows, identical rows removed."""
    ranked = _settled_top(reviews, k)
    joined = _rows_of_ranked(businesses, ranked, k).join(ranked, "business_id")
    return joined.select("business_id", *DETAILS, "avg_stars").distinct()


def top_rated_left(reviews: DataFrame, businesses: DataFrame, k: int = 10) -> DataFrame:
    """Top k, each with its last directory row or empty details when it has none."""
    ranked = _settled_top(reviews, k)
    rows = _rows_of_ranked(businesses, ranked, k)
    joined = join_left_defaults(ranked, rows, "business_id", {"full_address": "", "categories": ""}, DETAILS)
    return joined.orderBy(*by_average())


def top_rated_outer(reviews: DataFrame, businesses: DataFrame, k: int = 10) -> DataFrame:
    """Join on trimmed ids first, then rank every id of either side.

    Only reviews with stars and directory rows with non-empty categories take
    part.  An id without reviews ranks at 0.0; an id without a usable row gets
    empty details.  Both sides are reduced to one row per trimmed id before
    the full outer join.
    """
    rated = (reviews.where(F.col("stars").isNotNull())
             .select(trim_blanks("business_id").alias("business_id"), "stars")
             .groupBy("business_id").agg(F.avg("stars").alias("avg_stars")))
    usable = (businesses.where(F.col("categories").isNotNull() & (F.col("categories") != ""))
              .select(trim_blanks("business_id").alias("business_id"), *DETAILS))
    last = dedup_by_key(usable, "business_id", DETAILS, keep="last").withColumn("_found", F.lit(True))
    joined = rated.join(last, "business_id", "full")
    result = joined.select(
        "business_id",
        *[F.when(F.col("_found"), F.col(c)).otherwise(F.lit("")).alias(c) for c in DETAILS],
        F.coalesce(F.col("avg_stars"), F.lit(0.0)).alias("avg_stars"))
    return top_k(result, by_average(), k)


def top_rated_movies(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """The k items with the highest mean rating, with their catalogue details."""
    averages = (ratings.groupBy("item_id")
                .agg(F.avg("rating").alias("avg_rating"), F.count("rating").alias("n_ratings"))
                .where(F.col("avg_rating").isNotNull()))
    ranked = settle(top_k(averages, [F.col("avg_rating").desc(), F.col("item_id").asc()], k))
    details = filter_keys_in(movies, "item_id", ranked)
    return (ranked.join(details, "item_id", "left")
            .select("item_id", "avg_rating", "n_ratings", "title", "genres"))


def last_rows_with_state(businesses: DataFrame) -> DataFrame:
    """The last row per exact id with its state code; ids without a code drop."""
    last = dedup_by_key(businesses, "business_id", DETAILS, keep="last")
    return (last.select("business_id", state_code("full_address").alias("state"))
            .where(F.col("state").isNotNull()))


def top_rated_per_state(reviews: DataFrame, businesses: DataFrame, k: int = 3) -> DataFrame:
    """The k best-averaged businesses of every state or province code."""
    located = last_rows_with_state(businesses)
    averages = review_averages(reviews).where(F.col("avg_stars").isNotNull())
    joined = located.join(averages, "business_id")
    ranked = first_n_per_group(joined, "state", by_average(), k)
    return ranked.select("state", F.col("rank").cast("int"), "business_id", "avg_stars", "n_reviews")


def state_review_summary(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Per state code: businesses, reviewed businesses, reviews and mean stars."""
    located = last_rows_with_state(businesses)
    per_id = reviews.groupBy("business_id").agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("s"),
                                                F.count("stars").alias("c"))
    joined = located.join(per_id, "business_id", "left")
    return joined.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_businesses"),
        F.count("n").alias("n_reviewed"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_reviews"),
        F.try_divide(F.sum("s"), F.sum("c")).alias("avg_stars"))


# --- jobs -------------------------------------------------------------------

def top_rated_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k businesses with the highest mean stars; ties by id ascending.

    Tables are read from ``data_dir``.
    """
    return top_rated(read_table(spark, data_dir, "reviews"), k)


def top_rated_ids_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Ranked ids written one per line to a new folder, returned as read back."""
    ids = top_rated_ids(read_table(spark, data_dir, "reviews"), k)
    path = write_lines(spark, ids, "top_rated_ids")
    return read_lines(spark, path, "business_id")


def top_rated_details_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The flagship report, also written tab-separated to a new folder."""
    result = materialize(spark, top_rated_details(read_table(spark, data_dir, "reviews"),
                                                  read_table(spark, data_dir, "businesses"), k),
                         "top_rated_details")
    write_lines(spark, result, "top_rated_details")
    return result


def top_rated_inner_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top k joined to all their directory rows, identical rows removed.

    Tables are read from ``data_dir``.
    """
    return top_rated_inner(read_table(spark, data_dir, "reviews"), read_table(spark, data_dir, "businesses"), k)


def top_rated_left_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top k, each with its last directory row or empty details when it has none.

    Tables are read from ``data_dir``.
    """
    return top_rated_left(read_table(spark, data_dir, "reviews"), read_table(spark, data_dir, "businesses"), k)


def top_rated_outer_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Join on trimmed ids first, then rank every id of either side.

    Tables are read from ``data_dir``.
    """
    return top_rated_outer(read_table(spark, data_dir, "reviews"), read_table(spark, data_dir, "businesses"), k)


def top_rated_movies_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k items with the highest mean rating, with their catalogue details.

    Tables are read from ``data_dir``.
    """
    return top_rated_movies(read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies"), k)


def top_rated_per_state_job(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k best-averaged businesses of every state or province code.

    Tables are read from ``data_dir``.
    """
    return top_rated_per_state(read_table(spark, data_dir, "reviews"), read_table(spark, data_dir, "businesses"), k)


def state_review_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state code: businesses, reviewed businesses, reviews and mean stars.

    Tables are read from ``data_dir``.
    """
    return state_review_summary(read_table(spark, data_dir, "reviews"), read_table(spark, data_dir, "businesses"))


def top_rated_through_files_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Two chained jobs: the ranking is written as ``id TAB avg`` lines, then read back typed."""
    path = write_lines(spark, top_rated(read_table(spark, data_dir, "reviews"), k), "top_rated_files")
    return scan_result(spark, path, RANKING_SCHEMA)


# --- SQL statements of the same results (DuckDB dialect) ---------------------

TOP_RATED_SQL = """
SELECT business_id, avg(stars) AS avg_stars
FROM reviews GROUP BY business_id HAVING count(stars) > 0
ORDER BY avg_stars DESC, business_id ASC LIMIT 10
"""

TOP_RATED_IDS_SQL = f"SELECT business_id FROM ({TOP_RATED_SQL})"

_FIRST_ROW_SQL = """
SELECT business_id, full_address, categories FROM (
  SELECT *, row_number() OVER (PARTITION BY business_id
          ORDER BY full_address {o} NULLS {n}, categories {o} NULLS {n}) AS rn
  FROM businesses) WHERE rn = 1
"""
FIRST_BUSINESS_ROW_SQL = _FIRST_ROW_SQL.format(o="ASC", n="FIRST")
LAST_BUSINESS_ROW_SQL = _FIRST_ROW_SQL.format(o="DESC", n="LAST")

TOP_RATED_DETAILS_SQL = f"""
SELECT t.business_id, b.full_address, b.categories, t.avg_stars
FROM ({TOP_RATED_SQL}) t JOIN ({FIRST_BUSINESS_ROW_SQL}) b USING (business_id)
"""

TOP_RATED_INNER_SQL = f"""
SELECT DISTINCT t.business_id, b.full_address, b.categories, t.avg_stars
FROM ({TOP_RATED_SQL}) t JOIN businesses b USING (business_id)
"""

TOP_RATED_LEFT_SQL = f"""
SELECT t.business_id, t.avg_stars,
       CASE WHEN b.business_id IS NULL THEN '' ELSE b.full_address END AS full_address,
       CASE WHEN b.business_id IS NULL THEN '' ELSE b.categories END AS categories
FROM ({TOP_RATED_SQL}) t LEFT JOIN ({LAST_BUSINESS_ROW_SQL}) b USING (business_id)
"""

_TRIM = "trim({x}, '" + "".join(f"' || chr({c}) || '" for c in range(0x21)) + "')"

TOP_RATED_OUTER_SQL = f"""
WITH r AS (
  SELECT {_TRIM.format(x='business_id')} AS business_id, avg(stars) AS avg_stars
  FROM reviews WHERE stars IS NOT NULL GROUP BY 1),
b AS (
  SELECT business_id, full_address, categories FROM (
    SELECT {_TRIM.format(x='business_id')} AS business_id, full_address, categories,
           row_number() OVER (PARTITION BY {_TRIM.format(x='business_id')}
              ORDER BY full_address DESC NULLS LAST, categories DESC NULLS LAST) AS rn
    FROM businesses WHERE categories IS NOT NULL AND categories <> '') WHERE rn = 1)
SELECT coalesce(r.business_id, b.business_id) AS business_id,
       CASE WHEN b.business_id IS NULL THEN '' ELSE b.full_address END AS full_address,
       CASE WHEN b.business_id IS NULL THEN '' ELSE b.categories END AS categories,
       coalesce(r.avg_stars, 0.0) AS avg_stars
FROM r FULL OUTER JOIN b ON r.business_id = b.business_id
ORDER BY avg_stars DESC, business_id ASC LIMIT 10
"""

TOP_RATED_MOVIES_SQL = """
WITH a AS (
  SELECT item_id, avg(rating) AS avg_rating, count(rating) AS n_ratings
  FROM ratings GROUP BY item_id HAVING count(rating) > 0
  ORDER BY avg_rating DESC, item_id ASC LIMIT 10)
SELECT a.item_id, a.avg_rating, a.n_ratings, m.title, m.genres
FROM a LEFT JOIN movies m USING (item_id)
"""

_STATE_SQL = f"""
SELECT business_id,
       CASE WHEN instr(full_address, ', ') > 0
            THEN regexp_extract(full_address, '^.*, ([^ ]*)', 1, 's') END AS state
FROM ({LAST_BUSINESS_ROW_SQL})
"""

TOP_RATED_PER_STATE_SQL = f"""
WITH s AS ({_STATE_SQL}),
a AS (SELECT business_id, avg(stars) AS avg_stars, count(stars) AS n_reviews
      FROM reviews GROUP BY business_id HAVING count(stars) > 0),
j AS (SELECT s.state, a.business_id, a.avg_stars, a.n_reviews,
             row_number() OVER (PARTITION BY s.state ORDER BY a.avg_stars DESC, a.business_id ASC) AS rank
      FROM s JOIN a USING (business_id) WHERE s.state IS NOT NULL)
SELECT state, CAST(rank AS INTEGER) AS rank, business_id, avg_stars, n_reviews FROM j WHERE rank <= 3
"""

STATE_REVIEW_SUMMARY_SQL = f"""
WITH s AS ({_STATE_SQL}),
r AS (SELECT business_id, count(*) AS n, sum(stars) AS s, count(stars) AS c FROM reviews GROUP BY business_id)
SELECT s.state, count(*) AS n_businesses, count(r.n) AS n_reviewed,
       coalesce(sum(r.n), 0) AS n_reviews,
       CASE WHEN sum(r.c) > 0 THEN sum(r.s) / sum(r.c) END AS avg_stars
FROM s LEFT JOIN r USING (business_id) WHERE s.state IS NOT NULL GROUP BY s.state
"""
