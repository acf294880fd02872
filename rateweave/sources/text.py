"""Delimited text: reading positional fields and writing part files.

Text is read with ``spark.read.text`` and split with ``split`` rather than
with the CSV reader: the CSV reader treats ``"`` as a quote and its
malformed-row handling depends on the selected columns, whereas these files
have no quoting at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rateweave.functions.text import field, parse_number, split_fields


def scan_delimited(spark: SparkSession, path: str, sep: str = "^") -> DataFrame:
    """Read lines into ``line`` and ``fields`` (trailing empty fields dropped)."""
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    return lines.withColumn("fields", split_fields("line", sep))


def scan_fields(spark: SparkSession, path: str, names: list[str], sep: str = "^") -> DataFrame:
    """Read lines into named positional text fields; a field the line lacks is null.

    Trailing empty fields vanish, so an empty last field also reads back
    null; an empty field before a non-empty one stays an empty string.
    """
    lines = scan_delimited(spark, path, sep)
    return lines.select(*[F.get(F.col("fields"), i).alias(n) for i, n in enumerate(names)])


def typed_fields(parts: Column, schema: T.StructType) -> list[Column]:
    """Positional fields cast to the schema: missing, empty or unparseable become null."""
    out = []
    for position, spec in enumerate(schema.fields, start=1):
        value = field(parts, position)
        if isinstance(spec.dataType, T.StringType):
            typed = value
        elif isinstance(spec.dataType, (T.DoubleType, T.FloatType)):
            typed = parse_number(value).cast(spec.dataType)
        elif isinstance(spec.dataType, (T.IntegerType, T.LongType)):
            typed = F.when(value.rlike(r"\A[+-]?[0-9]+\z"), value.try_cast(spec.dataType))
        else:
            typed = value.try_cast(spec.dataType)
        out.append(typed.alias(spec.name))
    return out


def scan_typed(spark: SparkSession, path: str, schema: T.StructType, sep: str = "^") -> DataFrame:
    """Read delimited lines into the declared columns, by position."""
    lines = scan_delimited(spark, path, sep)
    return lines.select(*typed_fields(F.col("fields"), schema))


def scan_double_colon(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read ``::``-separated lines keeping the schema's leading fields only."""
    return scan_typed(spark, path, schema, sep="::")


def scan_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Read ``id v1 ... vn`` lines into ``item_id`` and ``features array<double>``."""
    lines = scan_delimited(spark, path, sep=" ")
    return lines.select(
        F.get(F.col("fields"), 0).alias("item_id"),
        F.transform(F.slice(F.col("fields"), 2, F.greatest(F.size("fields") - 1, F.lit(0))),
                    lambda x: parse_number(x)).alias("features"))


def scan_result(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an earlier job's tab-separated output as a typed table."""
    return scan_typed(spark, path, schema, sep="\t")


def as_text(col: Column) -> Column:
    """A column as text for a delimited line; null becomes empty."""
    return F.coalesce(col.cast("string"), F.lit(""))


def delimited_line(df: DataFrame, sep: str = "\t") -> Column:
    """All columns of a row joined by a separator, nulls written empty."""
    return F.concat_ws(sep, *[as_text(F.col(c)) for c in df.columns])


def sink_delimited(df: DataFrame, path: str, sep: str = "\t") -> None:
    """Write rows as separated text part files.  An existing path is an error."""
    df.select(delimited_line(df, sep).alias("value")).write.mode("errorifexists").text(path)


def bag_text(bag: Column, fields: list[str]) -> Column:
    """A bag (array of structs) as ``{(a,b),(c,d)}``; an empty bag is ``{}``."""
    tuple_text = F.transform(
        bag, lambda t: F.concat(F.lit("("), F.concat_ws(",", *[as_text(t[f]) for f in fields]), F.lit(")")))
    return F.concat(F.lit("{"), F.array_join(tuple_text, ","), F.lit("}"))


def sink_nested(df: DataFrame, path: str, sep: str = "\t") -> None:
    """Write a table whose array-of-struct columns are rendered as bags."""
    cols = []
    for spec in df.schema.fields:
        dtype = spec.dataType
        if isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.StructType):
            cols.append(bag_text(F.col(spec.name), dtype.elementType.names))
        elif isinstance(dtype, T.ArrayType):
            cols.append(bag_text(F.transform(F.col(spec.name), lambda x: F.struct(x.alias("v"))), ["v"]))
        else:
            cols.append(as_text(F.col(spec.name)))
    df.select(F.concat_ws(sep, *cols).alias("value")).write.mode("errorifexists").text(path)
