"""Mixing document sources to target weights, in blocks of a fixed number of words.

The words of each source form one stream, cut into blocks.  Every source
gets as many draws as its target allows, each draw falls into one output
shard (so a shard's source counts follow a multinomial distribution around
the targets), and a pseudorandom permutation of the source's blocks turns the
n-th draw into a block.  A source that is drawn from more often than it has
blocks starts over with another permutation, so its blocks repeat as evenly
as possible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rateweave.llm.numbering import permuted, running_start
from rateweave.llm.tables import load
from rateweave.llm.textstats import word_count
from rateweave.plans.outputs import materialize

_DRAWS_PER_ROW = 16_384


def cyclic_weights(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """Add ``weight``: the given weights in turn over the sources in code-point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                   (place % len(weights) + 1).cast("int")))


def source_targets(sizes: DataFrame, most_repeats: float = 3) -> DataFrame:
    """Add ``target`` words to a table of one row per source with ``source_size`` and ``weight``.

    The total size is shared out by weight.  No target exceeds
    ``most_repeats`` times the source's size; what that leaves over goes to
    the other sources, again by weight.
    """
    limit = F.col("source_size") * F.lit(float(most_repeats))
    everything = Window.partitionBy()
    earlier = Window.orderBy(limit / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    size_left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(earlier), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    # Sources reach their limit in this order.  The first that doesn't sets the share of itself and all later ones,
    # and later rows of the running sums only come out lower.
    shares = sizes.withColumn("_share", size_left / weight_left)
    level = F.max(F.when(F.col("_share") * F.col("weight") < limit, F.col("_share"))).over(everything)
    return (shares.withColumn("target", F.least(limit, F.coalesce(level * F.col("weight"), limit)))
            .drop("_share"))


def draw_blocks(sources: DataFrame, block_words: int, shards: int, seed: int) -> DataFrame:
    """One row per draw: ``source_key``, ``block``, the output ``shard`` and the ``place`` that orders it there."""
    blocks = F.ceil(F.col("source_size") / block_words).cast("long")
    draws = F.round(F.col("target") / F.col("source_size") * blocks).cast("long")
    # Runs are tiny rows with much work in each: a stated number of partitions keeps Spark from merging them into one.
    parts = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = (sources.where(F.col("source_size") > 0)
            .select("source_key", blocks.alias("blocks"), draws.alias("draws"))
            .withColumn("run", F.explode(F.sequence(F.lit(0), F.floor(F.col("draws") / _DRAWS_PER_ROW))))
            .repartition(parts, "source_key", "run"))
    first = F.col("run") * _DRAWS_PER_ROW
    each = (runs.withColumn("draw", F.explode(F.sequence(first, first + _DRAWS_PER_ROW - 1)))
            .where(F.col("draw") < F.col("draws")))
    turn = F.floor(F.col("draw") / F.col("blocks"))
    block = permuted(F.col("draw") % F.col("blocks"), F.col("blocks"), F.xxhash64("source_key", turn, F.lit(seed)))
    luck = F.xxhash64("source_key", "draw", F.lit(seed), F.lit("shard"))
    return each.select("source_key", block.alias("block"), F.pmod(luck, F.lit(shards)).cast("int").alias("shard"),
                       F.xxhash64(luck).alias("place"))


class DocumentMix:
    """A mix of all documents of a table that takes from each source about its target.

    Needs the columns ``doc_id``, ``text`` and ``source``.  A null source is a
    source of its own.  Null and blank texts have size 0.  Repeated rows are
    documents of their own.  The plan depends only on the rows and the
    parameters, so reruns agree.  Sizes are counted once and stored.
    """

    def __init__(self, docs: DataFrame, block_words: int = 64, weights: tuple[float, ...] = (1, 2, 3),
                 most_repeats: int = 3, shards: int = 8, seed: int = 0):
        self.docs, self.block_words = docs, block_words
        slim = docs.select("doc_id", "source", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key"),
                           word_count(F.col("text")).alias("size"), F.monotonically_increasing_id().alias("row"))
        slim = materialize(docs.sparkSession, slim, "document-sizes")
        sizes = slim.groupBy("source_key", "source").agg(F.sum("size").alias("source_size"))
        self.sources = source_targets(cyclic_weights(sizes, weights), most_repeats)
        # Spark takes the draws for as few rows as there are sources, and would broadcast them whatever their number.
        self.draws = draw_blocks(self.sources, block_words, shards, seed).hint("merge")
        self._times = self.draws.groupBy("source_key", "block").agg(F.count(F.lit(1)).alias("times")).hint("merge")
        self._placed = running_start(slim.drop("source"), "size", "doc_id", ["doc_id", "size"], "start", "source_key")

    def pieces(self) -> DataFrame:
        """Each document cut at the block borders: ``block``, ``first_word`` and ``words`` (none in an empty one)."""
        first = F.floor(F.col("start") / self.block_words)
        last = F.floor((F.col("start") + F.greatest("size", F.lit(1)) - 1) / self.block_words)
        begin = F.greatest(F.col("block") * self.block_words, F.col("start"))
        end = F.least((F.col("block") + 1) * self.block_words, F.col("start") + F.col("size"))
        return (self._placed.withColumn("block", F.explode(F.sequence(first, last)))
                .withColumns({"first_word": begin - F.col("start"), "words": end - begin}))

    def blocks(self) -> DataFrame:
        """The mix itself: for each drawn block its ``shard`` and ``place``, and the document words it consists of."""
        return (self.draws.join(self.pieces(), ["source_key", "block"])
                .select("shard", "place", "doc_id", "first_word", "words"))

    def taken(self) -> DataFrame:
        """Per document: ``size``, ``source_size``, the source's ``target`` and the words ``taken``, repeats counted."""
        taken = (self.pieces().join(self._times, ["source_key", "block"], "left")
                 .groupBy("row", "doc_id", "source_key", "size")
                 .agg(F.sum(F.col("words") * F.coalesce("times", F.lit(0))).alias("taken")))
        return (taken.join(self.sources.select("source_key", "source_size", "target"), "source_key")
                .select("doc_id", "size", "source_size", "target", "taken"))

    def whole_documents(self) -> DataFrame:
        """The rows of ``docs``, each as often as the block is drawn in which its text begins.

        Meets the same targets as the blocks without cutting documents apart.
        """
        begin = F.floor(F.col("start") / self.block_words)
        times = (self._placed.withColumn("block", begin).join(self._times, ["source_key", "block"])
                 .groupBy(F.col("doc_id").alias("_id")).agg(F.max("times").alias("_times")))
        # Documents without an id are drawn like others.
        return (self.docs.join(times, F.col("doc_id").eqNullSafe(F.col("_id")))
                .withColumn("_turn", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(*self.docs.columns))


def mixed_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix to cyclic source weights takes."""
    return DocumentMix(load(spark, data_dir, "documents")).taken()
