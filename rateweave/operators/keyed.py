"""Keyed tables on the Spark catalog.

A keyed table is a managed Parquet table whose key columns are recorded in
its table properties.  The catalog does not enforce keys, so every load goes
through :func:`table_upsert`, which merges stored and incoming rows to one
row per key (incoming rows win), writes them to a folder of their own and then
points the table there.  Readers find the old rows until that moment and the
new ones after it.  A merge that stops part-way leaves the table as it was and
can simply be run again; loading the same rows twice changes nothing.  Writes
assume a single writer.  Replaced rows stay on disk until the namespace is
dropped.

A secondary lookup column is served by laying the table out partitioned by
that column, so equality filters on it prune whole folders.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rateweave.session import fresh_dir

KEY_PROPERTY = "rateweave.key"
_LISTED_PARTITIONS = "spark.sql.hive.manageFilesourcePartitions"


def create_namespace(spark: SparkSession, prefix: str = "rateweave") -> str:
    """Create a fresh namespace stored under the shared work folder and return its name."""
    name = f"{prefix}_{uuid.uuid4().hex[:12]}"
    location = fresh_dir(spark, "namespaces") + "/" + name
    spark.sql(f"CREATE DATABASE {name} LOCATION '{location}'")
    return name


def table_create(spark: SparkSession, name: str, schema: T.StructType, key: Sequence[str],
                 partition_by: str | None = None) -> str:
    """Declare a managed Parquet table with a simple or compound key."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = f" PARTITIONED BY (`{partition_by}`)" if partition_by else ""
    # Partitions are found in the table's folder, not listed in the catalog, so that a merge can switch folders at once.
    listed = spark.conf.get(_LISTED_PARTITIONS)
    spark.conf.set(_LISTED_PARTITIONS, "false")
    try:
        spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet{parts} "
                  f"TBLPROPERTIES ('{KEY_PROPERTY}' = '{','.join(key)}')")
    finally:
        spark.conf.set(_LISTED_PARTITIONS, listed)
    return name


def table_key(spark: SparkSession, name: str) -> list[str]:
    """Key columns of a keyed table, in key order."""
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    return props[KEY_PROPERTY].split(",")


def table_describe(spark: SparkSession, name: str) -> DataFrame:
    """Columns in declared order with their types and 1-based key positions."""
    key = table_key(spark, name)
    fields = spark.table(name).schema.fields
    rows = [(f.name, f.dataType.simpleString(), (key.index(f.name) + 1) if f.name in key else None)
            for f in fields]
    schema = "column_name string, data_type string, key_position int"
    return spark.createDataFrame(rows, schema)


def table_upsert(spark: SparkSession, name: str, updates: DataFrame, order_by: Sequence[str]) -> None:
    """Merge ``updates`` into the table: one row per key, incoming rows winning.

    Among incoming rows of one key the greatest ``order_by`` values win (they
    may name extra columns of ``updates`` that the table does not store);
    among stored rows, the table's own greatest values.  The merged rows are
    written once.
    """
    key = table_key(spark, name)
    stored = spark.table(name)
    columns = stored.columns
    extra = [c for c in order_by if c not in columns]
    incoming = updates.select(*columns, *extra, F.lit(1).alias("_src"))
    current = stored.select(*columns, *[F.lit(None).cast(updates.schema[c].dataType).alias(c) for c in extra],
                            F.lit(0).alias("_src"))
    rank = ["_src", *order_by] + [c for c in columns if c not in key and c not in order_by]
    merged = (current.unionByName(incoming).groupBy(*key)
              .agg(F.max(F.struct(*rank)).alias("_row"))
              .select(*[F.col(c) if c in key else F.col("_row")[c].alias(c) for c in columns]))
    partitions = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
    folder = f"{_namespace_folder(spark, name)}/{name.rpartition('.')[2]}-{uuid.uuid4().hex}"
    writer = merged.select(*columns).write.mode("errorifexists")
    (writer.partitionBy(*partitions) if partitions else writer).parquet(folder)
    _point_to(spark, name, folder)


def _namespace_folder(spark: SparkSession, name: str) -> str:
    namespace = name.rpartition(".")[0] or spark.catalog.currentDatabase()
    return spark.catalog.getDatabase(namespace).locationUri.rstrip("/")


def _point_to(spark: SparkSession, name: str, folder: str) -> None:
    """Switch the table to the rows in ``folder``, which is one change in the catalog."""
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(name)


def table_get(spark: SparkSession, name: str, key_values: dict[str, object]) -> DataFrame:
    """Zero or one row by exact key."""
    table = spark.table(name)
    cond = F.lit(True)
    for col, value in key_values.items():
        cond = cond & (F.col(col) == F.lit(value))
    return table.where(cond)


def table_select(spark: SparkSession, name: str, where: dict[str, object] | None = None,
                 limit: int | None = None, order_by: Sequence[str] | None = None) -> DataFrame:
    """Full scan, or equality filters on any columns, with an optional ordered limit."""
    df = spark.table(name)
    for col, value in (where or {}).items():
        df = df.where(F.col(col).isNull() if value is None else F.col(col) == F.lit(value))
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(limit) if limit is not None else df


def table_partition_by(spark: SparkSession, name: str, col: str) -> str:
    """Rewrite a keyed table as a new table laid out by ``col``; return the new name."""
    target = f"{name}_by_{col}"
    schema = spark.table(name).schema
    table_create(spark, target, schema, table_key(spark, name), partition_by=col)
    columns = spark.table(target).columns
    spark.table(name).select(*columns).write.insertInto(target)
    return target


def table_truncate(spark: SparkSession, name: str) -> None:
    """Remove all rows and keep the table and its schema."""
    spark.sql(f"TRUNCATE TABLE {name}")


def table_drop(spark: SparkSession, name: str) -> None:
    """Remove the table from the catalog (its files go with a managed table)."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def namespace_drop(spark: SparkSession, namespace: str) -> None:
    """Remove a namespace and every table in it."""
    spark.sql(f"DROP DATABASE IF EXISTS {namespace} CASCADE")
