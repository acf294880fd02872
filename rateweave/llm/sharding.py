"""Reproducible shuffling of documents into shards of equal row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateweave.llm.numbering import permuted, running_start
from rateweave.llm.tables import load
from rateweave.plans.outputs import materialize


def shard_rows(rows: DataFrame, key: str, order_by: list[str], shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    Every row gets a global number, and a keyed permutation of all numbers
    gives its place in the shuffled order; shard and slot follow from the
    place by arithmetic.  Shard sizes differ by one row at most.  The same
    rows always get the same places: numbers depend on ``key`` and
    ``order_by``, not on how the table is stored.  Rows equal in both are
    interchangeable.  Nulls are ordinary values.  ``rows`` is read three times,
    so pass a stored table of slim rows, not one that is costly to compute.
    """
    total = rows.count()
    numbered = running_start(rows.withColumn("_one", F.lit(1)), "_one", key, order_by, "_number")
    place = permuted(F.col("_number"), F.lit(total), F.lit(seed))
    return (numbered.withColumn("_place", place)
            .select(*rows.columns, (F.col("_place") % shards).cast("int").alias("shard"),
                    F.floor(F.col("_place") / shards).cast("long").alias("slot")))


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Whole documents with their ``shard`` and ``slot``; texts are shuffled once."""
    return shard_rows(docs, "doc_id", ["doc_id", "text"], shards)


def text_facts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id of each document with the size and checksum of its text; the text itself stays behind."""
    data = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    return docs.select(F.col(id_col), (F.octet_length(data) + 1).cast("long").alias("size"),
                       F.crc32(data).alias("text_crc32"))


def document_shards_job(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Shard and slot of every document, with the size and checksum of its text."""
    facts = materialize(spark, text_facts(load(spark, data_dir, "documents")), "text-facts")
    placed = shard_rows(facts, "doc_id", ["doc_id", "text_crc32", "size"], shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
