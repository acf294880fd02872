"""Removing passages that occur more than once in a corpus.

Two equal passages can start anywhere, so comparing them seems to need a
hash for every word position.  A difference cover avoids that: positions are
marked whose remainder modulo a period lies in a small set, chosen so that
any two positions reach marked ones after the same number of steps, fewer than
the period.  Equal passages therefore share a marked position, aligned in
both.  The first step hashes short runs of words at marked positions only and
finds those that repeat.  The second extends them: whole windows are hashed
only where a repeated run lies in them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateweave.llm.tables import load
from rateweave.llm.words import plain_words, window_codes, word_codes
from rateweave.session import ship_with_tasks

ship_with_tasks(__name__)

PERIOD = 21
COVER = (0, 1, 4, 14, 16)  # the differences of these, modulo 21, are all remainders
_PART_BYTES = 256 << 20

Runs = Callable[[str | None, np.ndarray], tuple[np.ndarray, np.ndarray]]


def _packed(keys: np.ndarray, places: np.ndarray, parts: int) -> pa.RecordBatch:
    """Texts' keys and places as arrays, one row for each part of the range of keys."""
    part = keys.view(np.uint64) % np.uint64(parts)
    order = np.argsort(part, kind="stable")
    numbers, first = np.unique(part[order], return_index=True)
    own = np.split(order, first[1:]) if len(first) else []
    return pa.RecordBatch.from_arrays(
        [pa.array(numbers.astype(np.int32)), pa.array([keys[o].tobytes() for o in own], pa.binary()),
         pa.array([places[o].tobytes() for o in own], pa.binary())], ["part", "keys", "places"])


def _per_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each text with all its places, from all packed rows of a part."""
    rows = [row for batch in batches for row in zip(batch.column("keys").to_pylist(), batch.column("places").to_pylist(),
                                                   strict=True)]
    keys = np.frombuffer(b"".join(row[0] for row in rows), np.int64)
    places = np.frombuffer(b"".join(row[1] for row in rows), np.int32)
    order = np.argsort(keys, kind="stable")
    keys, first = np.unique(keys[order], return_index=True)
    ends = pa.array(np.append(first, len(places)).astype(np.int32))
    yield pa.RecordBatch.from_arrays([pa.array(keys), pa.ListArray.from_arrays(ends, pa.array(places[order]))],
                                     ["key", "places"])


def repeated_runs(texts: DataFrame, runs: Runs, parts: int) -> DataFrame:
    """``key`` and ``places`` of all runs of words that start at more than one place in ``texts``.

    ``texts`` has the columns ``key``, ``text`` and ``places``; ``runs``
    returns the places and codes of the runs to look at in one text.  Texts
    without such runs have no row.

    Codes are packed into arrays, one per batch of texts and part of the
    range of codes, so the shuffle moves few, dense rows, and so do the
    places on their way back to the texts.  A run that
    repeats within a batch is known to repeat: its places need no
    further check, and only one of its codes travels on.  So even a passage
    that most texts share sends one code per batch.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [runs(text.as_py(), np.array(places.as_py() or [], np.int32))
                     for text, places in zip(batch.column("text"), batch.column("places"), strict=True)]
            keys = np.repeat(batch.column("key").to_numpy(), [len(places) for places, _ in found])
            places = np.concatenate([p for p, _ in found]).astype(np.int32)
            codes = np.concatenate([c for _, c in found])
            del found
            order = np.argsort(codes, kind="stable")
            same = np.diff(codes[order]) == 0
            known, later = np.zeros(len(codes), bool), np.zeros(len(codes), bool)
            known[order[1:]] = later[order[1:]] = same
            known[order[:-1]] |= same
            part = np.where(later, keys.view(np.uint64), codes) % np.uint64(parts)
            order = np.lexsort((np.arange(len(part)), part))
            borders = np.searchsorted(part[order], np.arange(parts + 1))
            rows = []
            for number in np.flatnonzero(np.diff(borders)):
                own = order[borders[number]:borders[number + 1]]
                asked = own[~later[own]]
                told = own[later[own]]
                rows.append((number, codes[asked].tobytes(), known[asked].tobytes(),
                             np.diff(keys[asked], prepend=0).tobytes(), places[asked].tobytes(),
                             keys[told].tobytes(), places[told].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int32()), *(pa.array([r[i] for r in rows], pa.binary())
                                                              for i in range(1, 7))],
                ["part", "codes", "known", "keys", "places", "known_keys", "known_places"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns: list[list[np.ndarray]] = [[], [], [], []]
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns[1:]), strict=True):
                codes, known, keys, places, told_keys, told_places = row
                columns[0].append(np.frombuffer(codes, np.uint64))
                columns[1].append(np.frombuffer(known, bool))
                columns[2].append(np.cumsum(np.frombuffer(keys, np.int64)))
                columns[3].append(np.frombuffer(places, np.int32))
                if told_keys:
                    yield _packed(np.frombuffer(told_keys, np.int64), np.frombuffer(told_places, np.int32), parts)
        if columns[0]:
            codes, known, keys, places = (np.concatenate(column) for column in columns)
            order = np.argsort(codes, kind="stable")
            same = np.diff(codes[order]) == 0
            repeated = known.copy()
            repeated[order[1:]] |= same
            repeated[order[:-1]] |= same
            yield _packed(keys[repeated], places[repeated], parts)

    packed = texts.mapInArrow(
        pack, "part int, codes binary, known binary, keys binary, places binary, known_keys binary, known_places binary")
    repeated = packed.repartitionById(parts, "part").mapInArrow(meet, "part int, keys binary, places binary")
    return repeated.repartitionById(parts, "part").mapInArrow(_per_text, "key bigint, places array<int>")


def part_count(docs: DataFrame, part_bytes: int = _PART_BYTES) -> int:
    """Number of parts for the codes of all texts: at least Spark's own, and more for a larger corpus.

    A task holds all codes of its part, which take about as much memory as the
    texts behind them, so the parts must not grow with the corpus.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // part_bytes))


def remove_repeated_passages(docs: DataFrame, window_words: int = 35) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the ``kept`` text of every row of ``docs``.

    A word is removed if it lies in a run of ``window_words`` words that also
    starts at another place, in the same text or another.  Words are runs of
    characters other than ASCII white space; kept words are joined by single
    spaces.  What repeats is judged on the texts as they come in, so no copy
    of a repeated passage stays.  Null and blank texts have no words.
    Repeated rows are copies of each other.
    """
    if window_words < PERIOD:
        raise ValueError(f"window_words must be at least {PERIOD}")
    anchor_words = window_words - PERIOD + 1
    parts = part_count(docs)

    def anchors(text: str | None, _: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        codes = window_codes(word_codes(plain_words(text)), anchor_words)
        places = np.flatnonzero(np.isin(np.arange(PERIOD), COVER)[np.arange(len(codes)) % PERIOD])
        return places, codes[places]

    def windows(text: str | None, anchored: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(anchored):
            return np.empty(0, np.int32), np.empty(0, np.uint64)
        codes = window_codes(word_codes(plain_words(text)), window_words)
        # A window holds an anchor if it starts fewer than PERIOD words before it.
        change = np.zeros(len(codes) + PERIOD + window_words, np.int32)
        np.add.at(change, np.maximum(anchored - PERIOD + 1, 0), 1)
        np.add.at(change, anchored + 1, -1)
        places = np.flatnonzero(np.cumsum(change)[:len(codes)])
        return places, codes[places]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, starts in zip(batch.column("text"), batch.column("places"), strict=True):
                words = plain_words(text.as_py())
                change = np.zeros(len(words) + 1, np.int32)
                starts = np.array(starts.as_py() or [], np.int64)
                np.add.at(change, starts, 1)
                np.add.at(change, starts + window_words, -1)
                stays = np.cumsum(change)[:-1] == 0
                sizes.append(len(words))
                removed.append(len(words) - int(stays.sum()))
                kept.append(b" ".join(words if stays.all() else [words[i] for i in np.flatnonzero(stays)]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    # Rows that agree in id and text share a key and, as they must, a result.
    # Both joins below read the same three columns, so that Spark shuffles the texts only once.
    texts = docs.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", "text")

    anchored = repeated_runs(texts.withColumn("places", F.lit(None).cast("array<int>")), anchors, parts)
    repeated = repeated_runs(texts.join(anchored, "key", "left"), windows, parts)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return texts.join(repeated, "key", "left").mapInArrow(cut, f"doc_id {id_type}, n_words bigint, n_removed bigint, kept string")


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document lies in passages of 35 words found elsewhere, with a digest of what is left."""
    cleaned = remove_repeated_passages(load(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
