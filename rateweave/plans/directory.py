"""Business directory jobs: address search, validation and review lookups.

The directory repeats rows, and some ids carry trailing blanks or have rows
that disagree.  Each job states which copy it uses: the last copy (greatest
``(full_address, categories)``, nulls lowest), any copy, or all copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateweave.functions.text import contains_text, contains_text_ignore_case, trim_blanks
from rateweave.operators.relational import dedup_by_key, join_semi, number_rows, settle
from rateweave.plans.outputs import materialize, read_lines
from rateweave.session import fresh_dir
from rateweave.sources.tables import read_table

DETAILS = ["full_address", "categories"]


def complete_rows(businesses: DataFrame) -> DataFrame:
    """Rows read from complete three-field lines: categories present and non-empty."""
    return businesses.where(F.col("categories").isNotNull() & (F.col("categories") != ""))


def business_ids_at(businesses: DataFrame, text: str = "Palo Alto") -> DataFrame:
    """Ids whose last copy has an address containing ``text`` (case-sensitive).

    The filter runs after de-duplication: an id whose other copy matches but
    whose last copy does not is left out.
    """
    last = dedup_by_key(businesses, "business_id", DETAILS, keep="last")
    return last.where(contains_text("full_address", text)).select("business_id")


def business_matches_at(businesses: DataFrame, text: str = "Palo Alto") -> DataFrame:
    """Trimmed id and a constant 1 for each complete row whose address contains ``text``."""
    rows = complete_rows(businesses).where(contains_text("full_address", text))
    return rows.select(trim_blanks("business_id").alias("business_id"), F.lit(1).alias("one"))


def search_businesses(businesses: DataFrame, text: str) -> DataFrame:
    """Distinct ids with any address containing ``text``, ignoring case."""
    return businesses.where(contains_text_ignore_case("full_address", text)).select("business_id").distinct()


def business_labels(businesses: DataFrame) -> DataFrame:
    """One label per distinct row: id and details joined by single spaces, nulls left out."""
    rows = businesses.select("business_id", *DETAILS).distinct()
    return rows.withColumn("label", F.concat_ws(" ", "business_id", *DETAILS))


def business_conflicts(businesses: DataFrame) -> DataFrame:
    """Ids whose rows disagree: row count and number of distinct detail pairs."""
    per_id = businesses.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct(*DETAILS)).alias("n_variants"))
    return per_id.where(F.col("n_variants") >= 2)


def dedup_businesses(businesses: DataFrame) -> DataFrame:
    """One row per trimmed id, the last copy, with the number of copies."""
    trimmed = businesses.select(trim_blanks("business_id").alias("business_id"), *DETAILS)
    return trimmed.groupBy("business_id").agg(
        F.max(F.struct(*DETAILS)).alias("_row"), F.count(F.lit(1)).alias("n_copies")
    ).select("business_id", "_row.full_address", "_row.categories", "n_copies")


def orphan_reviews(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Business ids named by reviews but absent from the directory, with review counts.

    Reviews are counted per id first, so the anti join sees one row per id.
    """
    counts = reviews.groupBy("business_id").agg(F.count(F.lit(1)).alias("n_reviews"))
    known = businesses.select("business_id").distinct()
    return counts.join(known, "business_id", "left_anti")


def unreviewed_businesses(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Directory ids that no review names, with their row counts."""
    counts = businesses.groupBy("business_id").agg(F.count(F.lit(1)).alias("n_rows"))
    reviewed = reviews.select("business_id").distinct()
    return counts.join(reviewed, "business_id", "left_anti")


def ratings_at(reviews: DataFrame, businesses: DataFrame, text: str = "Stanford") -> DataFrame:
    """User and stars of every review of a business any of whose rows mentions ``text``.

    A semi join: a review appears once however many rows qualify its business.
    """
    qualifying = businesses.where(contains_text("full_address", text)).select("business_id")
    return join_semi(reviews, qualifying, "business_id").select("user_id", "stars")


def ratings_at_lookup(reviews: DataFrame, businesses: DataFrame, text: str = "Stanford") -> DataFrame:
    """As :func:`ratings_at`, on trimmed ids and testing only each id's last complete row."""
    usable = complete_rows(businesses).select(trim_blanks("business_id").alias("business_id"), *DETAILS)
    last = dedup_by_key(usable, "business_id", DETAILS, keep="last")
    # Stored first: joined straight to the grouping above, a business with very many reviews could not be split.
    qualifying = settle(last.where(contains_text("full_address", text)).select("business_id"))
    keyed = reviews.select(trim_blanks("business_id").alias("business_id"), "user_id", "stars")
    return join_semi(keyed, qualifying, "business_id").select("user_id", "stars")


def rating_line(user: str = "user_id", stars: str = "stars") -> F.Column:
    """``user TAB stars`` with stars to one decimal; a null is written empty."""
    text = F.when(F.col(stars).isNull(), F.lit("")).otherwise(F.format_string("%.1f", F.col(stars)))
    return F.concat_ws("\t", F.col(user), text)


# --- jobs -------------------------------------------------------------------

def business_ids_at_job(spark: SparkSession, data_dir: str, text: str = "Palo Alto") -> DataFrame:
    """Matching ids written one per line to a new folder, returned as read back."""
    ids = business_ids_at(read_table(spark, data_dir, "businesses"), text)
    path = fresh_dir(spark, "business_ids_at") + "/text"
    ids.orderBy("business_id").write.mode("errorifexists").text(path)
    return read_lines(spark, path, "business_id")


def business_matches_at_job(spark: SparkSession, data_dir: str, text: str = "Palo Alto") -> DataFrame:
    """Trimmed id and a constant 1 for each complete row whose address contains ``text``.

    Tables are read from ``data_dir``.
    """
    return business_matches_at(read_table(spark, data_dir, "businesses"), text)


def search_businesses_job(spark: SparkSession, data_dir: str, text: str = "palo alto") -> DataFrame:
    """Distinct ids with any address containing ``text``, ignoring case.

    Tables are read from ``data_dir``.
    """
    return search_businesses(read_table(spark, data_dir, "businesses"), text)


def business_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One label per distinct row: id and details joined by single spaces, nulls left out.

    Tables are read from ``data_dir``.
    """
    return business_labels(read_table(spark, data_dir, "businesses"))


def business_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids whose rows disagree: row count and number of distinct detail pairs.

    Tables are read from ``data_dir``.
    """
    return business_conflicts(read_table(spark, data_dir, "businesses"))


def dedup_businesses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per trimmed id, the last copy, with the number of copies.

    Tables are read from ``data_dir``.
    """
    return dedup_businesses(read_table(spark, data_dir, "businesses"))


def orphan_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business ids named by reviews but absent from the directory, with review counts.

    Tables are read from ``data_dir``.
    """
    return orphan_reviews(read_table(spark, data_dir, "reviews"), read_table(spark, data_dir, "businesses"))


def unreviewed_businesses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directory ids that no review names, with their row counts.

    Tables are read from ``data_dir``.
    """
    return unreviewed_businesses(read_table(spark, data_dir, "businesses"), read_table(spark, data_dir, "reviews"))


def ratings_at_job(spark: SparkSession, data_dir: str, text: str = "Stanford") -> DataFrame:
    """The ratings, also written tab-separated and sorted by user to a new folder."""
    result = materialize(spark, ratings_at(read_table(spark, data_dir, "reviews"),
                                           read_table(spark, data_dir, "businesses"), text), "ratings_at")
    path = fresh_dir(spark, "ratings_at") + "/text"
    (result.select(rating_line().alias("value"), "user_id", "stars")
     .orderBy("user_id", "value").select("value").write.mode("errorifexists").text(path))
    return result


def ratings_at_lookup_job(spark: SparkSession, data_dir: str, text: str = "Stanford") -> DataFrame:
    """As :func:`ratings_at`, on trimmed ids and testing only each id's last complete row.

    Tables are read from ``data_dir``.
    """
    return ratings_at_lookup(read_table(spark, data_dir, "reviews"), read_table(spark, data_dir, "businesses"), text)


def sink_ratings_at_job(spark: SparkSession, data_dir: str, text: str = "Stanford") -> DataFrame:
    """Write the ratings as sorted ``user TAB stars`` lines, then number the lines read back."""
    rows = ratings_at(read_table(spark, data_dir, "reviews"), read_table(spark, data_dir, "businesses"), text)
    path = fresh_dir(spark, "sink_ratings_at") + "/text"
    lines = rows.select(F.col("user_id"), rating_line().alias("line"))
    lines.orderBy("user_id", "line").select("line").write.mode("errorifexists").text(path)
    back = read_lines(spark, path).withColumn("user_id", F.substring_index("line", "\t", 1))
    return number_rows(back, ["user_id", "line"]).select("position", "line")


# --- SQL statements of the same results (DuckDB dialect) ---------------------

_TRIM = "trim({x}, '" + "".join(f"' || chr({c}) || '" for c in range(0x21)) + "')"
_LAST_ROW_SQL = """
SELECT business_id, full_address, categories FROM (
  SELECT *, row_number() OVER (PARTITION BY business_id
          ORDER BY full_address DESC NULLS LAST, categories DESC NULLS LAST) AS rn
  FROM businesses) WHERE rn = 1
"""

BUSINESS_IDS_AT_SQL = f"""
SELECT business_id FROM ({_LAST_ROW_SQL}) WHERE contains(full_address, 'Palo Alto')
"""

BUSINESS_MATCHES_AT_SQL = f"""
SELECT {_TRIM.format(x='business_id')} AS business_id, CAST(1 AS INTEGER) AS one
FROM businesses
WHERE categories IS NOT NULL AND categories <> '' AND contains(full_address, 'Palo Alto')
"""

SEARCH_BUSINESSES_SQL = """
SELECT DISTINCT business_id FROM businesses WHERE contains(lower(full_address), 'palo alto')
"""

BUSINESS_LABELS_SQL = """
SELECT business_id, full_address, categories,
       concat_ws(' ', business_id, full_address, categories) AS label
FROM (SELECT DISTINCT business_id, full_address, categories FROM businesses)
"""

BUSINESS_CONFLICTS_SQL = """
WITH v AS (SELECT business_id, count(*) AS n_variants
           FROM (SELECT DISTINCT business_id, full_address, categories FROM businesses)
           GROUP BY business_id),
r AS (SELECT business_id, count(*) AS n_rows FROM businesses GROUP BY business_id)
SELECT r.business_id, r.n_rows, v.n_variants FROM r JOIN v USING (business_id) WHERE v.n_variants >= 2
"""

DEDUP_BUSINESSES_SQL = f"""
WITH t AS (SELECT {_TRIM.format(x='business_id')} AS business_id, full_address, categories FROM businesses)
SELECT business_id, full_address, categories, n_copies FROM (
  SELECT *, count(*) OVER (PARTITION BY business_id) AS n_copies,
         row_number() OVER (PARTITION BY business_id
            ORDER BY full_address DESC NULLS LAST, categories DESC NULLS LAST) AS rn
  FROM t) WHERE rn = 1
"""

ORPHAN_REVIEWS_SQL = """
SELECT business_id, count(*) AS n_reviews FROM reviews
WHERE business_id NOT IN (SELECT business_id FROM businesses) GROUP BY business_id
"""

UNREVIEWED_BUSINESSES_SQL = """
SELECT business_id, count(*) AS n_rows FROM businesses
WHERE business_id NOT IN (SELECT business_id FROM reviews) GROUP BY business_id
"""

RATINGS_AT_SQL = """
SELECT user_id, stars FROM reviews
WHERE business_id IN (SELECT business_id FROM businesses WHERE contains(full_address, 'Stanford'))
"""

RATINGS_AT_LOOKUP_SQL = f"""
WITH b AS (
  SELECT business_id, full_address FROM (
    SELECT {_TRIM.format(x='business_id')} AS business_id, full_address,
           row_number() OVER (PARTITION BY {_TRIM.format(x='business_id')}
              ORDER BY full_address DESC NULLS LAST, categories DESC NULLS LAST) AS rn
    FROM businesses WHERE categories IS NOT NULL AND categories <> '') WHERE rn = 1)
SELECT user_id, stars FROM reviews
WHERE {_TRIM.format(x='business_id')} IN (SELECT business_id FROM b WHERE contains(full_address, 'Stanford'))
"""

SINK_RATINGS_AT_SQL = f"""
WITH l AS (SELECT user_id, user_id || chr(9) || coalesce(printf('%.1f', stars), '') AS line
           FROM ({RATINGS_AT_SQL}))
SELECT row_number() OVER (ORDER BY user_id, line) AS position, line FROM l
"""
