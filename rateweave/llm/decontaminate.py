"""Finding benchmark passages in documents by a prefix-filtered set join.

An item is cut into windows of a fixed number of words.  A document contains
a window only if it contains every shingle (short run of words) of it, so it
is enough to look for one: the shingle that is rarest in the corpus.  Rarest
shingles are joined with the documents' shingles; a candidate is dropped if
the window would not fit into the document at that place, and otherwise
compared word by word.

Documents are read twice: to count the shingles that items have, and to find
the rarest ones.  Both times a bitmap of fixed size, made from the wanted
shingles, keeps nearly all other shingles out of the shuffle.  The bitmap
never decides a match; it only lets some needless candidates through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rateweave.llm.tables import load
from rateweave.llm.words import alphanumeric_words, window_codes, word_codes
from rateweave.plans.outputs import materialize
from rateweave.session import ship_with_tasks

ship_with_tasks(__name__)

SHINGLE_WORDS = 3
_BITMAP_BITS = 23  # 2**23 bits are 1 MB


def item_windows(items: DataFrame, window_words: int = 10, least_words: int = 1) -> DataFrame:
    """``window`` (its words, joined by spaces) and ``items`` (distinct ids) for every distinct item window.

    An item with fewer words, but at least ``least_words``, is a single window.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = alphanumeric_words(text)
                for start in range(max(len(words) - window_words, 0) + 1 if len(words) >= least_words else 0):
                    rows.append((item, b" ".join(words[start:start + window_words]).decode("utf-8", "replace")))
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], batch.column(0).type),
                                              pa.array([r[1] for r in rows], pa.string())], ["item_id", "window"])

    id_type = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", "text").mapInArrow(cut, f"item_id {id_type}, window string").distinct()


def window_shingles(windows: DataFrame) -> DataFrame:
    """``window``, its ``length`` in words, and each ``shingle`` with its ``width`` and its ``offset`` in the window.

    A window shorter than a shingle is looked up by its single words.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [text.encode().split(b" ") for text in batch.column(0).to_pylist()]
            widths = [SHINGLE_WORDS if len(w) >= SHINGLE_WORDS else 1 for w in words]
            codes = [window_codes(word_codes(w), width) for w, width in zip(words, widths, strict=True)]
            row = np.repeat(np.arange(len(words)), [len(c) for c in codes])
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(row)),
                pa.array(np.array([len(w) for w in words], np.int32)[row]),
                pa.array(np.concatenate(codes).view(np.int64)),
                pa.array(np.array(widths, np.int32)[row]),
                pa.array(np.concatenate([np.arange(len(c), dtype=np.int32) for c in codes])),
            ], ["window", "length", "shingle", "width", "offset"])

    return windows.select("window").distinct().mapInArrow(
        cut, "window string, length int, shingle bigint, width int, offset int")


class _Wanted:
    """A test for shingles that may be wanted, of a size that doesn't depend on how many there are."""

    def __init__(self, shingles: DataFrame):
        # Bitmap functions count values from 1.
        value = F.shiftrightunsigned("shingle", 64 - _BITMAP_BITS) + 1
        parts = (shingles.select("width", value.alias("value"))
                 .groupBy(F.bitmap_bucket_number("value").alias("bucket"))
                 .agg(F.bitmap_construct_agg(F.bitmap_bit_position("value")).alias("bits"),
                      F.collect_set("width").alias("widths")).collect())
        self._flags = np.zeros(2 ** _BITMAP_BITS, bool)
        for part in parts:
            bits = np.unpackbits(np.frombuffer(part["bits"], np.uint8), bitorder="little")
            self._flags[(part["bucket"] - 1) * len(bits):part["bucket"] * len(bits)] = bits
        self._widths = sorted({width for part in parts for width in part["widths"]})

    def among(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Positions and codes of the words' shingles that may be wanted."""
        codes = word_codes(words)
        found = []
        for width in self._widths:
            shingles = window_codes(codes, width)
            at = np.flatnonzero(self._flags[shingles >> np.uint64(64 - _BITMAP_BITS)])
            found.append((at, shingles[at]))
        if not found:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def count_shingles(texts: DataFrame, shingles: DataFrame) -> DataFrame:
    """How often (``count``) each wanted ``shingle`` occurs in all texts; a few others may be counted as well."""
    wanted = _Wanted(shingles)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [wanted.among(alphanumeric_words(text.as_py()))[1] for text in batch.column(0)]
            codes, counts = np.unique(np.concatenate([*found, np.empty(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(counts)], ["shingle", "count"])

    return texts.select("text").mapInArrow(count, "shingle bigint, count bigint").groupBy("shingle").agg(
        F.sum("count").alias("count"))


def rarest_shingles(shingles: DataFrame, counts: DataFrame) -> DataFrame:
    """For each window that can occur at all, the one shingle that is rarest in the corpus."""
    count = F.coalesce("count", F.lit(0))
    rarest = F.min(F.struct(count.alias("count"), "shingle", "offset", "width", "length")).alias("rarest")
    return (shingles.join(counts, "shingle", "left").groupBy("window").agg(rarest)
            .select("window", "rarest.*").where("count > 0"))


def _candidates(docs: DataFrame, rarest: DataFrame, window_words: int) -> DataFrame:
    """Each document's word count, and its places where a rarest shingle may stand with the words around them."""
    wanted = _Wanted(rarest)
    place = pa.struct([("shingle", pa.int64()), ("at", pa.int32()), ("before", pa.int32()), ("around", pa.string())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, places = [], []
            for text in batch.column(1):
                words = alphanumeric_words(text.as_py())
                found = []
                for at, code in zip(*(a.tolist() for a in wanted.among(words)), strict=True):
                    first = max(at - window_words + 1, 0)
                    around = b" ".join(words[first:at + window_words]).decode("utf-8", "replace")
                    found.append({"shingle": code - (code >> 63 << 64), "at": at, "before": at - first,
                                  "around": around})
                sizes.append(len(words))
                places.append(found)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()),
                                              pa.array(places, pa.list_(place))], ["doc_id", "n_words", "places"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        search, f"doc_id {id_type}, n_words bigint, "
                "places array<struct<shingle:bigint,at:int,before:int,around:string>>")


def find_benchmark_passages(docs: DataFrame, items: DataFrame, window_words: int = 10,
                            least_words: int = 1) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` and ``items``.

    ``n_hit`` counts the words inside any occurrence of an item window, and
    ``items`` lists the distinct ids of items with occurring windows.  Words
    are runs of letters, digits and non-ASCII characters in any case.  Null
    and empty texts have no words, on either side; with no items at all,
    nothing is hit.  Repeated rows each get their own result.  An item
    without an id still marks words, but is not listed.  Items of fewer than
    ``least_words`` words are not looked for.
    """
    spark = docs.sparkSession
    windows = materialize(spark, item_windows(items, window_words, least_words), "item-windows")
    shingles = materialize(spark, window_shingles(windows), "item-shingles")
    rarest = materialize(spark, rarest_shingles(shingles, count_shingles(docs, shingles)), "rarest-shingles")
    found = materialize(spark, _candidates(docs, rarest, window_words).withColumn(
        "row", F.monotonically_increasing_id()), "passage-candidates")

    begin = F.col("place.before") - F.col("offset")
    around = F.split("place.around", " ")
    fits = (begin >= 0) & (begin + F.col("length") <= F.size(around))
    matches = (found.select("row", F.explode("places").alias("place"))
               .join(rarest, F.col("place.shingle") == F.col("shingle"))
               .where(F.when(fits, F.array_join(F.slice(around, begin + 1, F.col("length")), " ") == F.col("window")))
               .select("row", "window", F.struct((F.col("place.at") - F.col("offset")).alias("start"),
                                                 (F.col("place.at") - F.col("offset") + F.col("length")).alias("end"))
                       .alias("span")))
    hits = (matches.join(windows, "window").groupBy("row")
            .agg(F.collect_set("span").alias("spans"), F.collect_set("item_id").alias("items")))
    return found.join(hits, "row", "left").select(
        "doc_id", "n_words", _covered(F.coalesce(F.sort_array("spans"), F.array())).alias("n_hit"),
        F.coalesce("items", F.array()).alias("items"))


def _covered(spans: Column) -> Column:
    """Words inside any of the spans, which are ordered by their start."""
    begin = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).alias("end"))
    return F.aggregate(spans, begin, lambda done, span: F.struct(
        (done["words"] + F.greatest(span["end"] - F.greatest(done["end"], span["start"]), F.lit(0))).alias("words"),
        F.greatest(done["end"], span["end"]).alias("end")), lambda done: done["words"])


def drop_contaminated(docs: DataFrame, items: DataFrame, least_words: int = 5) -> DataFrame:
    """The rows of ``docs`` that hold no window of any item with at least ``least_words`` words.

    Shorter items, such as the answer "yes", stand in many texts that have
    nothing to do with the benchmark.  Ids may repeat or be missing: rows are
    told apart by id and text together.
    """
    key = F.sha2(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit("\n"),
                          F.coalesce("text", F.lit(""))).cast("binary"), 256)
    hit = (find_benchmark_passages(docs.select(key.alias("doc_id"), "text"), items, least_words=least_words)
           .where("n_hit > 0").select(F.col("doc_id").alias("_key")))
    return docs.withColumn("_key", key).join(hit, "_key", "left_anti").select(*docs.columns)


def benchmark_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words lie in benchmark passages, and how many items they come from."""
    found = find_benchmark_passages(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
    ids = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(ids.cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
