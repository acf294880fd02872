"""Loading the input tables from a data folder holding ``<name>.parquet`` or ``<name>.txt``."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from rateweave.sources.schemas import TABLES
from rateweave.sources.text import scan_typed, scan_vectors

# What separates the fields of tables stored as text.
SEPARATORS = {"businesses": "^", "reviews": "^", "ratings": "::", "movies": "::", "item_vectors": " "}


def table_path(data_dir: str, name: str) -> str:
    """Location of a table named ``name`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema.

    Without a Parquet file or folder, the delimited text in ``<name>.txt`` is
    read, for the tables that :data:`SEPARATORS` lists.  The scan is lazy:
    Catalyst prunes columns and pushes filters of the plan that uses it down
    into the Parquet reader.
    """
    try:
        return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error) or name not in SEPARATORS:
            raise
    path = f"{data_dir.rstrip('/')}/{name}.txt"
    return scan_vectors(spark, path) if name == "item_vectors" else scan_typed(spark, path, TABLES[name], SEPARATORS[name])
