"""The text tables: documents, web pages and benchmark items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rateweave.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the text tables from a data folder."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
