"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateweave.plans.outputs import materialize


def component_roots(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for every node but the roots themselves.

    ``links`` has the columns ``node`` and ``other``.  Each pass rewires links
    towards smaller nodes: first every node's larger neighbours to its
    smallest neighbour, then its smaller neighbours likewise.  When nothing
    changes, each component is a star around its root.  Every pass is stored,
    so a lost executor costs one pass at most, and minima are combined before
    the shuffle, so a node with very many links is no burden for one task.
    """
    spark = links.sparkSession

    def store(edges: DataFrame) -> tuple[DataFrame, tuple]:
        stored = materialize(spark, edges.where("node <> other").distinct(), "links")
        state = stored.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        return stored, tuple(state)

    edges, state = store(links.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")))
    while True:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        lowest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("lowest"))
        larger = (both.join(lowest, "node").where("other > node")
                  .select(F.col("other").alias("node"), F.col("lowest").alias("other")))
        lowest = larger.groupBy("node").agg(F.min("other").alias("lowest"))
        smaller = (larger.join(lowest, "node").select(F.col("other").alias("node"), F.col("lowest").alias("other"))
                   .unionByName(lowest.withColumnRenamed("lowest", "other")))
        edges, new_state = store(smaller)
        if new_state == state:
            return edges.withColumnRenamed("other", "root")
        state = new_state
