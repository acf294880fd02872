"""From raw documents to shards ready for training, one stored stage after the other.

Each stage takes the documents that the stage before it kept, and returns
documents with the same columns; the last adds the shard and the slot in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rateweave.llm.decontaminate import drop_contaminated
from rateweave.llm.mixing import DocumentMix
from rateweave.llm.neardup import drop_near_duplicates
from rateweave.llm.quality import keep_good_documents
from rateweave.llm.sharding import shard_documents
from rateweave.llm.tables import load
from rateweave.plans.outputs import materialize


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return keep_good_documents(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near-duplicates, keep the document with the smallest id."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return drop_contaminated(docs, load(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and leave out documents so that each source has about its target share of words."""
    return DocumentMix(docs).whole_documents()


def deal_into_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Shuffle all documents into shards of equal row counts."""
    return shard_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
