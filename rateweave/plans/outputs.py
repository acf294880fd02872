"""Run folders and written outputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateweave.session import fresh_dir, store
from rateweave.sources.text import sink_delimited


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a result once to a fresh Parquet folder and return it read back.

    Later actions on the returned DataFrame read the stored rows instead of
    recomputing the plan, and its lineage is cut.
    """
    return store(df, name)


def write_lines(spark: SparkSession, df: DataFrame, name: str, sep: str = "\t") -> str:
    """Write rows as separated text to a new folder; return the folder."""
    path = fresh_dir(spark, name) + "/text"
    sink_delimited(df, path, sep)
    return path


def read_lines(spark: SparkSession, path: str, column: str = "line") -> DataFrame:
    """Text files read back as one string column."""
    return spark.read.text(path).select(F.col("value").alias(column))
