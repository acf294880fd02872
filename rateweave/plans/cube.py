"""Review figures for every state and business category, with subtotals."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateweave.session import store
from rateweave.sources.tables import read_table

# Pairs of a business and a reviewer that one task repeats for their cells.
_TASK_PAIRS = 250_000


def business_cells(businesses: DataFrame) -> DataFrame:
    """``business_id`` with each ``state`` and ``category`` cell it counts in; null stands for all.

    Of a business's rows the one that sorts last counts.  The state is the
    first word behind the address's last comma and space; businesses without
    one are left out.  Categories are the parts of ``List(a, b, ...)``.
    """
    last = businesses.groupBy("business_id").agg(F.max(F.struct("full_address", "categories")).alias("row")).select(
        "business_id", F.col("row.full_address").alias("address"), F.coalesce("row.categories", F.lit("")).alias("listed"))
    listed = F.when(F.col("listed").startswith("List(") & F.col("listed").endswith(")"),
                    F.expr("substring(listed, 6, length(listed) - 6)")).otherwise("")
    categories = F.array_distinct(F.array_remove(F.split(listed, ", "), ""))
    everything = F.array(F.lit(None).cast("string"))
    state = F.substring_index(F.substring_index("address", ", ", -1), " ", 1)
    cells = last.where(F.contains("address", F.lit(", "))).select("business_id", state.alias("own"), F.explode(
        F.concat(everything, categories)).alias("category"))
    return cells.select("business_id", F.explode(F.concat(everything, F.array("own"))).alias("state"), "category")


def review_cube(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Businesses, reviews, reviewers and average stars per state and category, per state, per category and for all.

    Every row counts each business, review and reviewer once, so the rows of
    categories do not add up to those of their state.
    """
    cells = store(business_cells(businesses), "business-cells")
    # One row per business and reviewer is all that the cells need.
    pairs = store(reviews.groupBy("business_id", "user_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("stars").alias("stars"), F.count("stars").alias("rated")), "reviewer-pairs")
    counted = cells.groupBy("state", "category").agg(F.count(F.lit(1)).alias("n_businesses"))
    # Reviewers are dealt out before their rows are repeated for every cell, so that a task's cells stay few however many reviews there are.
    held = cells.groupBy("business_id").agg(F.collect_list(F.struct("state", "category")).alias("cells"))
    tasks = max(math.ceil(pairs.count() / _TASK_PAIRS), reviews.sparkSession.sparkContext.defaultParallelism)
    dealt = pairs.join(held, "business_id").drop("business_id").repartition(tasks, "user_id")
    # Reviewers are brought down to one row per cell before they are counted.
    reviewed = (dealt.select("*", F.explode("cells").alias("cell")).select("cell.*", "user_id", "reviews", "stars", "rated")
                .groupBy("state", "category", "user_id")
                .agg(F.sum("reviews").alias("reviews"), F.sum("stars").alias("stars"), F.sum("rated").alias("rated"))
                .groupBy("state", "category").agg(F.sum("reviews").alias("n_reviews"), F.count(F.lit(1)).alias("n_users"),
                                                  (F.sum("stars") / F.nullif(F.sum("rated"), F.lit(0))).alias("avg_stars"))
                .withColumnsRenamed({"state": "_state", "category": "_category"}))
    same = F.col("state").eqNullSafe(F.col("_state")) & F.col("category").eqNullSafe(F.col("_category"))
    return counted.join(reviewed, same, "left").select(
        "state", "category", "n_businesses", F.coalesce("n_reviews", F.lit(0)).alias("n_reviews"),
        F.coalesce("n_users", F.lit(0)).alias("n_users"), "avg_stars")


def review_cube_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review cube of the tables in ``data_dir``."""
    return review_cube(read_table(spark, data_dir, "reviews"), read_table(spark, data_dir, "businesses"))


# --- SQL statement of the same result (DuckDB dialect) ------------------------

REVIEW_CUBE_SQL = r"""
WITH k AS (SELECT *, row_number() OVER (PARTITION BY business_id
                  ORDER BY full_address DESC NULLS LAST, categories DESC NULLS LAST) AS n FROM businesses),
b AS (SELECT business_id, string_split(string_split(full_address, ', ')[-1], ' ')[1] AS state,
             CASE WHEN starts_with(categories, 'List(') AND ends_with(categories, ')')
                  THEN list_distinct(list_filter(string_split(categories[6:-2], ', '), lambda c: c <> '')) ELSE [] END AS held
      FROM k WHERE n = 1 AND contains(full_address, ', ')),
c AS (SELECT business_id, state, unnest(list_append(held, NULL)) AS category FROM b),
cells AS (SELECT * FROM c UNION ALL SELECT business_id, NULL, category FROM c)
SELECT state, category, count(DISTINCT business_id) AS n_businesses, count(user_id) AS n_reviews,
       count(DISTINCT user_id) AS n_users, avg(stars) AS avg_stars
FROM cells LEFT JOIN reviews USING (business_id) GROUP BY state, category
"""
