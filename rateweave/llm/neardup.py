"""Near-duplicate documents by one-permutation MinHash, confirmed on whole shingle sets.

One hash function deals a document's shingles into bins and keeps the
smallest hash of each; empty bins borrow from a bin chosen by hashing
(optimal densification).  Bins are grouped into bands, and documents that
agree in a whole band meet in a bucket.  A bucket links its members only to
its smallest one, so their number grows with the documents, not with the
pairs.  Each document is first compared with the smallest one it met, on whole
shingle sets, which joins most near-copies into parts.  Documents connected by
buckets form a neighbourhood.  Where one still falls into several parts,
documents of different parts are compared too, in blocks of bounded size.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rateweave.llm.components import component_roots
from rateweave.llm.tables import load
from rateweave.llm.words import lower_words, mixed, window_codes, word_codes
from rateweave.plans.outputs import materialize
from rateweave.session import ship_with_tasks

ship_with_tasks(__name__)

_PROBES = 40
_BLOCK_DOCUMENTS = 512
_BLOCK_SHINGLES = 1_000_000


def shingle_set(text: str | None, shingle_words: int) -> np.ndarray:
    """Sorted distinct codes of a text's shingles; of a shorter text, one code for all its words."""
    words = lower_words(text)
    return np.unique(window_codes(word_codes(words), min(shingle_words, len(words)))) if words else np.empty(0, np.uint64)


class BandSketch:
    """Turns a shingle set into one key per band.

    Two documents of similarity s agree in a band of r bins with chance s**r,
    so they are missed by all b bands with chance (1 - s**r)**b.
    """

    def __init__(self, bands: int = 64, rows: int = 12):
        self.bands, self.rows = bands, rows
        bins = bands * rows
        self._probes = (mixed(np.arange(_PROBES * bins, dtype=np.uint64)) % np.uint64(bins)).astype(np.int64).reshape(
            _PROBES, bins)
        self._factors = mixed(np.arange(bins, dtype=np.uint64) + np.uint64(1 << 40)).reshape(bands, rows) | np.uint64(1)

    @classmethod
    def finding(cls, percent: int, missed: float = 6e-5, most_bins: int = 960) -> BandSketch:
        """The sketch with the longest bands that misses a pair of this similarity with at most the given chance.

        Long bands keep pairs of low similarity apart: at 85 % (64 bands of 12
        bins) a pair of similarity 0.3 meets with a chance of 1 in 30,000, at
        80 % (86 bands of 10) with 1 in 2,000.
        """
        similarity = min(max(percent, 1), 99) / 100

        def bands(rows: int) -> int:
            return math.ceil(math.log(missed) / math.log1p(-similarity ** rows))

        rows = 1
        while (rows + 1) * bands(rows + 1) <= most_bins:
            rows += 1
        return cls(bands(rows), rows)

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        bins = self.bands * self.rows
        # Codes are sorted and their upper half chooses the bin, so the first code of each bin is its smallest.
        bin_of = ((shingles >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
        first = np.flatnonzero(np.diff(bin_of, prepend=-1))
        smallest = np.zeros(bins, np.uint64)
        filled = np.zeros(bins, bool)
        smallest[bin_of[first]] = shingles[first]
        filled[bin_of[first]] = True
        empty = np.flatnonzero(~filled)
        for probe in self._probes:
            if not len(empty):
                break
            source = probe[empty]
            found = filled[source]
            smallest[empty[found]] = smallest[source[found]]
            empty = empty[~found]
        if len(empty):  # very few shingles: take the next filled bin
            at = bin_of[first]
            smallest[empty] = smallest[at[np.searchsorted(at, empty) % len(at)]]
        return mixed((mixed(smallest).reshape(self.bands, self.rows) * self._factors).sum(axis=1, dtype=np.uint64))


def sketch_documents(docs: DataFrame, shingle_words: int, sketch: BandSketch) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``content`` (a digest of the shingle set) and the ``bands``' keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, keys = [], [], []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py(), shingle_words)
                sizes.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                keys.append(sketch.keys(shingles).view(np.int64) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                                              pa.array(keys, pa.list_(pa.int64()))],
                                             ["doc_id", "n_shingles", "content", "bands"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, n_shingles bigint, content binary, bands array<bigint>")


def bucket_links(sketches: DataFrame) -> DataFrame:
    """Links from each document to the smallest document of every bucket it is in."""
    members = sketches.select(F.col("doc_id").alias("node"), F.posexplode("bands").alias("band", "key"))
    centres = materialize(sketches.sparkSession, members.groupBy("band", "key").agg(
        F.min("node").alias("other"), F.max("node").alias("_largest")).where("other < _largest").drop("_largest"), "bucket-centres")
    return members.join(centres, ["band", "key"]).where("node <> other").select("node", "other").distinct()


def _linked(texts: list[str], shingle_words: int, percent: int) -> np.ndarray:
    """For each text, the index of the first one it is connected with by links among these texts."""
    sets = [shingle_set(text, shingle_words) for text in texts]
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    owner, column = owner[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for begin in range(0, int(shared.sum()), 4096):
        low, high = np.searchsorted(column, (begin, begin + 4096))
        part = np.zeros((len(sets), 4096), np.float32)
        part[owner[low:high], column[low:high] - begin] = 1
        common += part @ part.T
    common = common.astype(np.int64)
    links = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    label = np.arange(len(sets))
    while True:
        lower = np.where(links, label[None, :], len(sets)).min(axis=1)
        lower = np.minimum(lower, label)[np.minimum(lower, label)]
        if (lower == label).all():
            return label
        label = lower


def links_within(docs: DataFrame, placed: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links between documents whose whole shingle sets are similar enough, looked for in each group by itself.

    ``placed`` has a ``doc_id`` and its ``group`` per row; groups are of bounded
    size.  Only enough links to connect what is linked leave a group.
    """
    texts = (docs.select("doc_id", "text").join(placed, "doc_id").select("group", "doc_id", "text")
             .repartition("group").sortWithinPartitions("group", "doc_id"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, members in groupby(rows(batches), key=lambda row: row[0]):
            members = list(members)
            ids = [row[1] for row in members]
            found = [(ids[i], ids[j]) for i, j in enumerate(_linked([row[2] for row in members], shingle_words, percent))
                     if i != j]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(side, id_type) for side in zip(*found, strict=True)],
                                                 ["node", "other"])

    spark_type = docs.schema["doc_id"].dataType.simpleString()
    id_type = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[spark_type]
    return texts.mapInArrow(compare, f"node {spark_type}, other {spark_type}")


def _blocks_for(rows: Column, shingles: Column) -> Column:
    """How many blocks hold so many documents and shingles."""
    return F.ceil(F.greatest(rows / _BLOCK_DOCUMENTS, shingles / _BLOCK_SHINGLES)).cast("int")


def star_groups(links: DataFrame, sketches: DataFrame) -> DataFrame:
    """Groups of each document's smallest bucket centre with the documents around it, cut into blocks."""
    spark = links.sparkSession
    around = materialize(spark, links.groupBy("node").agg(F.min("other").alias("centre")).withColumnRenamed("node", "doc_id")
                         .join(sketches.select("doc_id", "n_shingles"), "doc_id"), "star-members")
    blocks = materialize(spark, around.groupBy("centre").agg(
        _blocks_for(F.count(F.lit(1)), F.sum("n_shingles")).alias("blocks")), "star-sizes")
    members = around.join(blocks, "centre").select("doc_id", "centre", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int").alias("block"))
    centres = blocks.select(F.col("centre").alias("doc_id"), "centre",
                            F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    return members.unionByName(centres).select("doc_id", F.struct("centre", "block").alias("group"))


def groups_across_parts(neighbourhoods: DataFrame, parts: DataFrame, sketches: DataFrame) -> DataFrame:
    """Pairs of blocks of each neighbourhood that still falls into several parts.

    A large part has blocks of its own, which are not paired with each other;
    documents of small parts share blocks.  So a neighbourhood costs about the
    size of its largest part times the number of documents outside it.
    """
    spark = neighbourhoods.sparkSession
    roots = neighbourhoods.select(F.col("root").alias("node"), "root").distinct()
    members = neighbourhoods.unionByName(roots).withColumnRenamed("node", "doc_id")
    members = (members.join(parts.select(F.col("node").alias("doc_id"), F.col("root").alias("part")), "doc_id", "left")
               .withColumn("part", F.coalesce("part", "doc_id")).join(sketches.select("doc_id", "n_shingles"), "doc_id"))
    members = materialize(spark, members, "neighbours")
    sizes = members.groupBy("root", "part").agg(F.count(F.lit(1)).alias("docs"), F.sum("n_shingles").alias("shingles"))
    # Small parts have no owner: they share blocks.
    owner = F.when(_blocks_for(2 * F.col("docs"), 2 * F.col("shingles")) > 1, F.col("part"))
    sizes = materialize(spark, sizes.select("root", "part", "docs", "shingles", owner.alias("owner")), "part-sizes")
    blocks = (sizes.groupBy("root", "owner").agg(_blocks_for(F.sum("docs"), F.sum("shingles")).alias("blocks"),
                                                 F.count(F.lit(1)).alias("parts")))
    blocks = materialize(spark, blocks, "block-counts")
    block = F.struct("owner", "index")
    others = materialize(spark, blocks.select("root", "owner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("index"))
                         .groupBy("root").agg(F.collect_list(block).alias("others"))
                         .join(sizes.groupBy("root").agg(F.count(F.lit(1)).alias("parts")).where("parts > 1"), "root").drop("parts"),
                         "blocks-to-compare")
    owned = members.join(sizes.select("root", "part", "owner"), ["root", "part"])
    dealt = (owned.join(blocks.select("root", F.col("owner").alias("_owner"), "blocks"),
                        (owned["root"] == blocks["root"]) & F.col("owner").eqNullSafe(F.col("_owner")))
             .select("doc_id", owned["root"], "owner", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int").alias("index")))
    paired = dealt.join(others, "root").select("doc_id", "root", block.alias("own"), F.explode("others").alias("other"))
    return (paired.where("own.owner IS NULL OR NOT own.owner <=> other.owner")
            .select("doc_id", F.struct("root", F.least("own", "other").alias("first"),
                                       F.greatest("own", "other").alias("second")).alias("group")))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                    sketch: BandSketch | None = None) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Documents are linked if their sets of shingles share at least ``percent``
    per cent of their union; ``component_id`` is the smallest id connected
    with a document, itself included.  Words are compared without regard to
    the case of A-Z.  A text with fewer words than a shingle is one shingle.
    Null and blank texts, and rows without an id, are linked with nothing.
    Rows that repeat an id are one document.
    """
    spark = docs.sparkSession
    sketches = materialize(spark, sketch_documents(docs, shingle_words, sketch or BandSketch.finding(percent)), "sketches")
    usable = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    # Of documents with equal sets, the smallest id stands for all.  Stored, as Spark can only then split frequent texts.
    classes = materialize(spark, usable.groupBy("content").agg(F.min("doc_id").alias("first_id")), "equal-sets")
    leaders = usable.join(classes, (usable["content"] == classes["content"]) & (F.col("doc_id") == F.col("first_id")),
                          "left_semi")
    candidates = materialize(spark, bucket_links(leaders), "bucket-links")
    near_centres = materialize(spark, links_within(docs, star_groups(candidates, leaders), shingle_words, percent), "star-links")
    across = groups_across_parts(component_roots(candidates), component_roots(near_centres), leaders)
    groups = component_roots(near_centres.unionByName(links_within(docs, across, shingle_words, percent)))
    named = materialize(spark, classes.join(groups, F.col("first_id") == F.col("node"), "left")
                        .select("content", F.coalesce("root", "first_id").alias("component_id")), "components")
    linked = F.when(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), F.col("content"))
    return (sketches.select("doc_id", "n_shingles", linked.alias("content")).join(named, "content", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near-duplicates, with all its columns: the one with the smallest id."""
    copies = near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles, and which document of each to keep."""
    found = near_duplicates(load(spark, data_dir, "documents"), shingle_words=3, percent=85)
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
