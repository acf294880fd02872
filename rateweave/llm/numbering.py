"""Gapless numbers and pseudorandom permutations, as column expressions and joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROUNDS = 6
_MOST_WALKS = 16
_CHUNKS = 1024


def running_start(rows: DataFrame, amount: str, key: str, order_by: list[str], name: str,
                  within: str | None = None) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over all earlier rows, without sorting everything in one task.

    Rows are dealt by a hash of ``key`` into chunks and ordered by chunk and
    then by ``order_by``.  With ``within``, a column without nulls, each of its
    values is summed by itself.  Only one sum per chunk (and value) meets in
    one task, so neither a large table nor a large group does.  Rows equal in
    ``order_by`` take neighbouring places in any order.
    """
    group = [within] if within else []
    chunked = rows.withColumn("_chunk", F.pmod(F.xxhash64(key), F.lit(_CHUNKS)).cast("int"))
    before = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = (chunked.groupBy(*group, "_chunk").agg(F.sum(amount).alias("_sum"))
              .select(*group, "_chunk", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start")))
    inside = Window.partitionBy(*group, "_chunk").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    summed = chunked.withColumn("_inside", F.coalesce(F.sum(amount).over(inside), F.lit(0)))
    return (summed.join(starts, [*group, "_chunk"])
            .select(*rows.columns, (F.col("_start") + F.col("_inside")).alias(name)))


def permuted(index: Column, size: Column, seed: Column) -> Column:
    """Place of ``index`` in a pseudorandom permutation of 0 .. ``size`` - 1 chosen by ``seed``.

    A Feistel network permutes a grid that is just large enough: an index is
    split into a row and a column, and each round adds a hash of one to the
    other.  A result beyond ``size`` is permuted again until it falls inside
    (cycle walking).  Fewer than one cell in each grid row lies outside, so
    with :data:`_MOST_WALKS` walks either every such cell has been tried or
    the chance to need another walk is below 2**-64.
    """
    height = F.greatest(F.ceil(F.sqrt(size)), F.lit(1)).cast("long")
    width = F.greatest(F.ceil(size / height), F.lit(1)).cast("long")

    def one_round(pair: Column, number: Column) -> Column:
        rows = F.when(number % 2 == 0, height).otherwise(width)
        shift = F.pmod(F.xxhash64(seed, number, pair["right"]), rows)
        return F.struct(pair["right"].alias("left"), F.pmod(pair["left"] + shift, rows).alias("right"))

    def walk(place: Column) -> Column:
        cell = F.struct((place % height).alias("left"), F.floor(place / height).cast("long").alias("right"))
        mixed = F.aggregate(F.sequence(F.lit(0), F.lit(_ROUNDS - 1)), cell, one_round)
        return F.transform(F.array(mixed), lambda m: m["left"] + m["right"] * height)[0]

    return F.aggregate(F.sequence(F.lit(1), F.lit(_MOST_WALKS)), walk(index.cast("long")),
                       lambda place, _: F.when(place < size, place).otherwise(walk(place)))
