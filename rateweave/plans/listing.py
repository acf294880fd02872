"""From delimited text files to a published business listing."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateweave.functions.text import field, parse_number, split_fields, trim_blanks
from rateweave.operators.keyed import create_namespace
from rateweave.session import store


@dataclass(frozen=True)
class ListingTables:
    """Names of the tables that :func:`refresh_business_listing` writes."""

    listing: str
    quarantine: str


def directory_details(lines: DataFrame) -> DataFrame:
    """One row per business in the directory's lines, with the details that sort last; lines without an id are skipped."""
    parts = lines.select(split_fields("value", "^").alias("p"))
    rows = parts.select(trim_blanks(F.get("p", 0)).alias("business_id"), field(F.col("p"), 2).alias("full_address"),
                        field(F.col("p"), 3).alias("categories"))
    return (rows.where("business_id <> ''").groupBy("business_id").agg(F.max(F.struct("full_address", "categories")).alias("d"))
            .select("business_id", "d.full_address", "d.categories"))


def checked_reviews(lines: DataFrame) -> DataFrame:
    """Fields of each review line, and a ``reason`` for those that cannot be used."""
    rows = lines.select("value", split_fields("value", "^").alias("p"))
    stars = parse_number(F.get("p", 3))
    reason = F.when(F.size("p") != 4, "field_count").when(stars.isNull(), "stars_format")
    return rows.select("value", reason.alias("reason"), trim_blanks(F.get("p", 0)).alias("review_id"),
                       trim_blanks(F.get("p", 2)).alias("business_id"), stars.alias("stars"))


def refresh_business_listing(spark: SparkSession, directory_path: str, reviews_path: str,
                             namespace: str | None = None) -> ListingTables:
    """Read both text inputs, set unusable review lines aside and publish one row per business.

    Fields are separated by ``^``: id, address and categories of a business,
    and id, user, business and stars of a review.  Repeated review ids count
    once, and reviews of businesses outside the directory take no part.
    Both tables are replaced if they exist in ``namespace``.
    """
    namespace = namespace or create_namespace(spark)
    tables = ListingTables(f"{namespace}.business_listing", f"{namespace}.rejected_reviews")
    reviews = checked_reviews(spark.read.schema("value string").text(reviews_path))
    # Unusable lines go through both groupings one by one, so that the file is read and split only once.
    rejected = F.when(F.col("reason").isNotNull(),
                      F.struct(F.monotonically_increasing_id().alias("number"), "reason", F.col("value").alias("line")))
    fields = [F.when(F.col("reason").isNull(), F.col(name)).alias(name) for name in ("review_id", "business_id", "stars")]
    totals = store(reviews.select(*fields, rejected.alias("rejected"))
                   .groupBy("review_id", "rejected").agg(F.max(F.struct("business_id", "stars")).alias("r"))
                   .groupBy("r.business_id", "rejected").agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("r.stars").alias("avg_stars")),
                   "review-totals")
    totals.where("rejected IS NOT NULL").select("rejected.reason", "rejected.line").write.mode("overwrite").saveAsTable(tables.quarantine)
    rated = totals.where("rejected IS NULL").drop("rejected")
    listing = directory_details(spark.read.schema("value string").text(directory_path)).join(rated, "business_id", "left")
    (listing.select("business_id", "full_address", "categories", F.coalesce("n_reviews", F.lit(0)).alias("n_reviews"), "avg_stars")
     .write.mode("overwrite").saveAsTable(tables.listing))
    return tables
