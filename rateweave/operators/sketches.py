"""Mergeable summaries for approximate answers over very large inputs.

``heavy_hitters`` keeps a Misra-Gries summary: each partition folds its rows,
one Arrow batch at a time, into at most ``m`` counters; the partition
summaries are then merged by summing counters and subtracting the
``(m+1)``-th largest sum.  Every estimate is at most the true count and at
least the true count minus ``N / (m + 1)`` (Agarwal et al., "Mergeable
Summaries", 2012), so with ``m = ceil(1/error)`` the error stays below
``error * N``.  Only ``m`` rows per partition are shuffled, whatever the
number of distinct keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rateweave.session import ship_with_tasks

ship_with_tasks(__name__)

_SUMMARY = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("total", T.LongType()),
])


def _reduce(counts: pd.Series, m: int) -> pd.Series:
    """Keep at most m counters: subtract the (m+1)-th largest count from all."""
    if len(counts) <= m:
        return counts
    cut = counts.nlargest(m + 1).iloc[-1]
    kept = counts - cut
    return kept[kept > 0]


def _summarize(m: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            keys = batch["key"]
            total += len(keys)
            counts = keys.value_counts(dropna=True)
            summary = _reduce(summary.add(counts, fill_value=0).astype("int64"), m)
        out = pd.DataFrame({"key": summary.index.astype(object), "n": summary.values.astype("int64"),
                            "total": 0})
        marker = pd.DataFrame({"key": [None], "n": [0], "total": [total]})
        yield pd.concat([out, marker], ignore_index=True)
    return run


def heavy_hitters(df: DataFrame, col: str, share: float, error: float = 0.001,
                  name: str = "n_est") -> DataFrame:
    """Keys holding at least ``share`` of all rows, with approximate counts.

    Returns every key whose true count is at least ``share * N``, possibly
    keys down to ``(share - error) * N``, and no others.  Estimates never
    exceed the true count and are at most ``error * N`` below it.
    """
    m = math.ceil(1.0 / error)
    partial = df.select(F.col(col).cast("string").alias("key")).mapInPandas(_summarize(m), _SUMMARY)
    merged = partial.groupBy("key").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    merged = merged.checkpoint()
    total = merged.where(F.col("key").isNull()).select("total").first()[0] or 0
    counters = merged.where(F.col("key").isNotNull()).select("key", "n")
    cut_rows = counters.orderBy(F.col("n").desc()).limit(m + 1).select("n").collect()
    cut = cut_rows[m][0] if len(cut_rows) > m else 0
    threshold = (share - error) * total
    estimated = counters.select("key", (F.col("n") - F.lit(cut)).alias(name))
    return estimated.where((F.col(name) > 0) & (F.col(name) >= F.lit(threshold))).withColumnRenamed("key", col)
