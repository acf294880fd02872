"""Scoring texts by an n-gram model kept in compact files that tasks map into memory.

The first level of the model holds the count of every word.  Each further
level holds n-grams as a trie: a sorted sequence of contexts (all words but the
last), pointers into the followers of each context, and per follower a
smoothed probability in 16 bits.  Contexts and pointers are Elias-Fano
sequences.  A lookup finds the context and then searches only its followers.

Words and contexts stand in the files as parts of 64-bit hashes, so a level
needs no list of all words.  A level is cut into files by a hash of the whole
n-gram: neither a common word nor a common context gathers in one task.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rateweave.llm.compactnumbers import EliasFano, PackedNumbers, pack
from rateweave.llm.tables import load
from rateweave.llm.words import lower_words, mixed, text_slices, window_codes, word_codes
from rateweave.plans.outputs import materialize
from rateweave.session import fresh_dir, ship_with_tasks

ship_with_tasks(__name__)

_FOLLOWER_BITS = np.uint64(24)
_FOLLOWER_MASK = np.uint64((1 << 24) - 1)
_STEP = 4096  # steps of stored probabilities in one power of ten
_WORDS_AT_ONCE = 1_000_000
_OPEN_FILES = 256
_END = word_codes([b""])[0]  # stands behind each text, and before it as the first context


def _stored(probability: np.ndarray) -> np.ndarray:
    return np.clip(np.round(-_STEP * np.log10(np.maximum(probability, 1e-300))), 0, 0xFFFF).astype(np.uint16)


def _restored(stored: np.ndarray) -> np.ndarray:
    return 10 ** (stored / -_STEP)


def _columns(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


class ModelFiles:
    """Arrays by name in files of one folder, written whole and mapped or read when first needed."""

    def __init__(self, folder: str):
        self._store, self._root = fs.FileSystem.from_uri(folder)

    def write(self, level: int, part: int, arrays: dict[str, np.ndarray]) -> None:
        """Write one part of a level.  A repeated task writes the same again, so either file may stay."""
        self._store.create_dir(f"{self._root}/{level}")
        name = f"{self._root}/{level}/{part}"
        lists = [pa.LargeListArray.from_arrays(pa.array([0, len(a)], pa.int64()), pa.array(a)) for a in arrays.values()]
        row = pa.RecordBatch.from_arrays(lists, list(arrays))
        own = f"{name}-{uuid.uuid4().hex}"
        with self._store.open_output_stream(own, compression=None) as out, pa.ipc.new_file(out, row.schema) as file:
            file.write_batch(row)
        try:
            self._store.move(own, name)
        except OSError:  # some stores don't replace a file
            if self._store.get_file_info(name).type != fs.FileType.File:
                raise
            self._store.delete_file(own)

    def read(self, level: int, part: int) -> dict[str, np.ndarray] | None:
        name = f"{self._root}/{level}/{part}"
        if self._store.get_file_info(name).type != fs.FileType.File:
            return None  # no n-gram fell into this part
        source = (pa.memory_map(name) if isinstance(self._store, fs.LocalFileSystem)
                  else pa.BufferReader(self._store.open_input_file(name).read_buffer()))
        row = pa.ipc.open_file(source).get_batch(0)
        return {field: row.column(field).values.to_numpy() for field in row.schema.names}


class WordCounts:
    """One part of the first level."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self._words, self._counts = EliasFano(arrays["shape"], arrays["low"], arrays["high"]), arrays["counts"]

    @staticmethod
    def arrays(codes: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        order = np.argsort(codes)
        shape, low, high = EliasFano.encode(codes[order], 64)
        return {"shape": shape, "low": low, "high": high, "counts": counts[order]}

    def find(self, codes: np.ndarray) -> tuple[np.ndarray]:
        place = self._words.find(codes)
        return (np.where(place < 0, 0, self._counts[place]),)


class NgramTrie:
    """One part of a further level.

    An n-gram's key has a hash of its context in the upper 40 bits and one of
    its last word in the lower 24.
    """

    def __init__(self, arrays: dict[str, np.ndarray]):
        self._contexts, self._pointers = (EliasFano(*(arrays[f"{name}_{part}"] for part in ("shape", "low", "high")))
                                          for name in ("contexts", "pointers"))
        self._followers = PackedNumbers(int(_FOLLOWER_BITS), arrays["followers"])
        self._values = arrays["probability"], arrays["weight"]

    @staticmethod
    def arrays(keys: np.ndarray, probability: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        """``keys`` are sorted and distinct."""
        contexts, first = np.unique(keys >> _FOLLOWER_BITS, return_index=True)
        found = {"followers": pack(keys & _FOLLOWER_MASK, int(_FOLLOWER_BITS)), "probability": probability, "weight": weight}
        for name, values, bits in (("contexts", contexts, 40), ("pointers", np.append(first, len(keys)), len(keys).bit_length())):
            found |= zip((f"{name}_{part}" for part in ("shape", "low", "high")), EliasFano.encode(values, bits), strict=True)
        return found

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Stored probability, and weight as a context, of each key; -1 for unknown ones."""
        contexts, own = np.unique(keys >> _FOLLOWER_BITS, return_inverse=True)
        place = self._contexts.find(contexts)
        ends = np.where(place < 0, 0, self._pointers.at(np.maximum(place, 0) + 1).astype(np.int64))
        begins = np.where(place < 0, 0, self._pointers.at(np.maximum(place, 0)).astype(np.int64))
        found = self._followers.find(begins[own], ends[own], keys & _FOLLOWER_MASK)
        return tuple(np.where(found < 0, -1, values[found].astype(np.int32)) for values in self._values)


@dataclass(frozen=True)
class NgramModel:
    """Where a fitted model lies, and the few numbers that describe it."""

    folder: str
    parts: tuple[int, ...]  # number of files of each level
    tokens: int
    words: int
    strength: float

    def reader(self) -> NgramReader:
        return NgramReader(self)


class NgramReader:
    """Looks up n-grams of a model inside a task, with few files open at a time."""

    def __init__(self, model: NgramModel):
        self.model, files = model, ModelFiles(model.folder)

        @lru_cache(maxsize=_OPEN_FILES)
        def part(level: int, number: int) -> WordCounts | NgramTrie | None:
            arrays = files.read(level, number)
            return arrays and (NgramTrie if level > 1 else WordCounts)(arrays)

        self._part = part

    def _find(self, level: int, keys: np.ndarray, missing: int) -> list[np.ndarray]:
        """What a level stores for each key, which are looked up once each and file by file."""
        distinct, own = np.unique(keys, return_inverse=True)
        number = part_of(distinct, self.model.parts[level - 1])
        order = np.argsort(number, kind="stable")
        found = [np.full(len(distinct), missing, np.int64) for _ in range(1 if level == 1 else 2)]
        for group in np.split(order, np.flatnonzero(np.diff(number[order])) + 1) if len(order) else ():
            part = self._part(level, int(number[group[0]]))
            if part is not None:
                for values, some in zip(found, part.find(distinct[group]), strict=True):
                    values[group] = some
        return [values[own] for values in found]

    def look_up(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For each word after the first: its count, its probability by itself and in context, and its context's weight.

        ``codes`` are texts in a row, each with :data:`_END` behind it, and
        one more before the first.  The weight belongs to the context that the
        next level would use, as many words as this model's n-grams: it is the
        share that the next level leaves to the probability given here.
        """
        model = self.model
        counts, = self._find(1, codes, 0)
        alone = probability = (counts[1:] + 1) / (model.tokens + model.words + 1)
        weight = model.strength / (counts + model.strength)
        for length in range(2, len(model.parts) + 1):
            keys, usable = ngram_keys(codes, length)
            stored, left = self._find(length, keys, -1)
            at = np.flatnonzero(usable) + length - 2
            known = stored >= 0
            probability, next_weight = probability.copy(), np.ones(len(codes))
            # Weights count from the first word, probabilities from the second, so a context has its n-gram's place.
            probability[at] = np.where(known, _restored(stored), weight[at] * probability[at])
            next_weight[at + 1] = np.where(known, _restored(left), 1.0)
            weight = next_weight
        return counts[1:], alone, probability, weight[:-1]


def part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    return (mixed(keys) % np.uint64(parts)).astype(np.int64)


def ngram_keys(codes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the runs of ``length`` words that do not reach over a text's end, and at which places those begin."""
    usable = np.ones(max(len(codes) - length + 1, 0), bool)
    for inner in range(1, length - 1):
        usable &= codes[inner:len(usable) + inner] != _END
    contexts = window_codes(codes, length - 1)[:len(usable)]
    keys = contexts & ~_FOLLOWER_MASK | codes[length - 1:] & _FOLLOWER_MASK
    return keys[usable], usable


def _text_codes(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Runs of rows with their texts' word codes in a row, as :meth:`NgramReader.look_up` takes them, and text sizes."""
    rows, codes, sizes, begin = 0, [], [], 0
    for part in text_slices(batch, "text"):
        for text in part.column("text").to_pylist():
            words = lower_words(text)
            codes.append(np.append(word_codes(words), _END))
            sizes.append(len(words) + 1)
        rows += part.num_rows
        if sum(sizes) >= _WORDS_AT_ONCE or rows == batch.num_rows:
            yield batch.slice(begin, rows - begin), np.concatenate([[_END], *codes]), np.array(sizes)
            codes, sizes, begin = [], [], rows


def _fit_words(docs: DataFrame, files: ModelFiles, per_file: int) -> tuple[int, int, int]:
    """Write the first level; return its number of files, and how many tokens and different words there are."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, codes, _ in _text_codes(batch):
                words, counts = np.unique(codes[1:], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["code", "count"])

    words = materialize(docs.sparkSession, docs.select("text").mapInArrow(count, "code bigint, count bigint")
                        .groupBy("code").agg(F.sum("count").alias("count")), "word-counts")
    total = words.agg(F.count(F.lit(1)).alias("words"), F.coalesce(F.sum("count"), F.lit(0)).alias("tokens")).first()
    parts = max(1, -(-total["words"] // per_file))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch.column("code").to_numpy().view(np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(part_of(codes, parts).astype(np.int32)), *batch.columns],
                                             ["part", "code", "count"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [batch for batch in batches if batch.num_rows]
        if rows:
            table = pa.Table.from_batches(rows)
            files.write(1, table["part"][0].as_py(), WordCounts.arrays(
                table["code"].to_numpy().view(np.uint64), table["count"].to_numpy()))
        yield pa.RecordBatch.from_pydict({"entries": [sum(batch.num_rows for batch in rows)]})

    placed = words.mapInArrow(place, "part int, code bigint, count bigint").repartitionById(parts, F.col("part"))
    placed.mapInArrow(write, "entries bigint").agg(F.sum("entries")).collect()
    return parts, total["tokens"], total["words"]


def _fit_ngrams(docs: DataFrame, files: ModelFiles, model: NgramModel, parts: int) -> None:
    """Write the next level of a model, whose shorter n-grams say how to smooth the probabilities of the new ones."""
    length, strength = len(model.parts) + 1, model.strength
    schema = "part int, keys binary, counts binary, shorter binary, weights binary"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = model.reader()
        for batch in batches:
            for _, codes, _ in _text_codes(batch):
                _, _, shorter, weight = reader.look_up(codes)
                keys, usable = ngram_keys(codes, length)
                at = np.flatnonzero(usable) + length - 2
                keys, first, counts = np.unique(keys, return_index=True, return_counts=True)
                at = at[first]
                values = keys, counts.astype(np.uint32), _stored(shorter[at]), _stored(weight[at])
                part = part_of(keys, parts)
                order = np.argsort(part, kind="stable")
                groups = np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if len(order) else []
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part[group[0]] for group in groups], pa.int32()),
                     *(pa.array([v[group].tobytes() for group in groups], pa.binary()) for v in values)], _columns(schema))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True)]
        entries = 0
        if rows:
            keys, counts, shorter, weight = (np.frombuffer(b"".join(row[i] for row in rows), kind) for i, kind in enumerate(
                (np.uint64, np.uint32, np.uint16, np.uint16), 1))
            number, rows = rows[0][0], None
            order = np.argsort(keys, kind="stable")
            first = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
            count = np.add.reduceat(counts[order].astype(np.int64), first)
            order = order[first]
            left = _restored(weight[order])
            probability = count * left / strength + left * _restored(shorter[order])
            files.write(length, number, NgramTrie.arrays(keys[order], _stored(probability), _stored(strength / (count + strength))))
            entries = len(order)
        yield pa.RecordBatch.from_pydict({"entries": [entries]})

    packed = docs.select("text").mapInArrow(count, schema).repartitionById(parts, F.col("part"))
    packed.mapInArrow(write, "entries bigint").agg(F.sum("entries")).collect()


def fit_ngram_model(docs: DataFrame, length: int = 2, strength: float = 30.0, words_per_file: int = 1_000_000,
                    tokens_per_file: int = 2_000_000) -> NgramModel:
    """Learn n-grams of up to ``length`` words from all texts of ``docs`` and write them to the shared folder.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case; the end of a text counts as one more.  Null texts are empty.
    A context seen n times gives ``strength`` / (n + ``strength``) of its
    probability to the next shorter one, down to single words, where each
    word counts once more than seen and one share is left for unknown words.
    Every n-gram is kept; the number of files follows the number of words, so
    that one task's share does not grow with the corpus.
    """
    folder = fresh_dir(docs.sparkSession, "ngram-model")
    files = ModelFiles(folder)
    parts, tokens, words = _fit_words(docs, files, words_per_file)
    model = NgramModel(folder, (parts,), tokens, words, strength)
    while len(model.parts) < length:
        parts = max(1, -(-tokens // tokens_per_file))
        _fit_ngrams(docs, files, model, parts)
        model = NgramModel(folder, (*model.parts, parts), tokens, words, strength)
    return model


def score_texts(docs: DataFrame, model: NgramModel) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of every row of ``docs``.

    ``score`` is the log10 probability of the whole text and its end,
    ``base_score`` the same from single words alone.  ``n_known`` counts
    tokens that the model has seen.  A null or empty text has one token, its
    end.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_tokens bigint, n_known bigint, base_score double, score double"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = model.reader()
        for batch in batches:
            for rows, codes, sizes in _text_codes(batch):
                counts, alone, probability, _ = reader.look_up(codes)
                begins = np.cumsum(sizes) - sizes
                sums = [np.add.reduceat(values, begins) for values in
                        ((counts > 0).astype(np.int64), np.log10(alone), np.log10(probability))]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(sizes), *map(pa.array, sums)], _columns(schema))

    return docs.select("doc_id", "text").mapInArrow(score, schema)


def is_held_out() -> Column:
    """A fixed seventh of all documents, by id, kept apart to test the model; rows without an id are in it."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(True))


def document_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely a model of word pairs finds every document; it learns from those not held out."""
    docs = load(spark, data_dir, "documents")
    model = fit_ngram_model(docs.where(~is_held_out()))
    scores = score_texts(docs, model)
    return scores.select("doc_id", is_held_out().alias("held_out"), "n_tokens", "n_known",
                         F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
