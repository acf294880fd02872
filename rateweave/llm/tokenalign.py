"""Which tokens of two tokenizers cover the same bytes, over a whole corpus.

Both tokenizers cut the same bytes, so their tokens are intervals on one line.
Sorted by start, a new group begins wherever a token starts at or behind the
furthest end so far; there both tokenizers have a border.  Inside a group,
tokens are linked if their intervals overlap.

How many documents hold a pair of linked tokens is counted over the corpus and
brought back to each document.  Documents are kept in blocks, one stored row
each, in which every pair is written once.  So what is counted and joined are
the distinct pairs of blocks, not the links of documents.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rateweave.llm.tables import load
from rateweave.llm.words import text_slices
from rateweave.plans.outputs import materialize
from rateweave.session import ship_with_tasks

ship_with_tasks(__name__)

# How byte-level vocabularies of this kind cut a text before merging bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Most text of a block, and as many documents as a smallint can tell apart.
_BLOCK_BYTES, _BLOCK_DOCS = 2 << 20, 1 << 15
_MEASURES = ("n_a", "n_b", "n_groups", "n_links")


def spelled_bytes() -> dict[str, int]:
    """The byte that each character stands for in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(others)}


class ByteLevelTokenizer:
    """A byte-level BPE vocabulary from the content of its JSON file, without special tokens."""

    def __init__(self, content: bytes):
        import tiktoken

        described, byte_of = json.loads(content), spelled_bytes()
        special = {token["id"] for token in described["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in piece): number for piece, number in described["model"]["vocab"].items()
                 if number not in special}
        self.token_bytes = [b""] * (max(ranks.values()) + 1)
        for piece, number in ranks.items():
            self.token_bytes[number] = piece
        self._encoding = tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of a space and each text."""
        return [self._encoding.encode_to_numpy(" " + text, disallowed_special=()) for text in texts]


class PieceTokenizer:
    """A SentencePiece model from the content of its file; it puts a space before each text itself."""

    def __init__(self, content: bytes):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        numbers = range(self._model.vocab_size())
        self.token_bytes = [bytes([int(piece[3:5], 16)]) if self._model.is_byte(i) else piece.replace("▁", " ").encode()
                            for i, piece in zip(numbers, map(self._model.id_to_piece, numbers), strict=True)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.int64) for ids in self._model.encode(texts, num_threads=1)]


def _concatenated(values: pa.Array, codes: np.ndarray) -> tuple[memoryview, np.ndarray]:
    """The chosen values written one after the other, and where each begins; the last number is the end."""
    taken = values.take(pa.array(codes))
    _, offsets, data = taken.buffers()
    return memoryview(data or b"").cast("B"), np.frombuffer(offsets, np.int64)[:len(taken) + 1]


class TokenAligner:
    """Groups and links of the tokens that two tokenizers make of the same texts."""

    def __init__(self, a: ByteLevelTokenizer, b: PieceTokenizer):
        self._tokenizers = a, b
        self._bytes = [pa.array(t.token_bytes, pa.large_binary()) for t in (a, b)]
        self._lengths = [np.array([len(piece) for piece in t.token_bytes]) for t in (a, b)]
        self.sizes = tuple(map(len, self._lengths))
        self._most = max(self.sizes)
        self._decimals = pa.array([mark + str(i) for mark in ",|;" for i in range(self._most)], pa.large_string())

    def _tokens(self, side: int, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts, how many each text has, and whether they spell a space and the text."""
        found = self._tokenizers[side].encode(texts)
        counts = np.array([len(ids) for ids in found])
        ids = np.concatenate(found).astype(np.int64)
        spelled, begins = _concatenated(self._bytes[side], ids)
        ends = np.cumsum(counts)
        right = [spelled[begins[end - count]:begins[end]] == b" " + text.encode("utf-8", "replace")
                 for text, count, end in zip(texts, counts, ends, strict=True)]
        return ids, counts, np.array(right)

    def align(self, texts: list[str]) -> dict[str, np.ndarray | list[str]]:
        """For all texts: the :data:`_MEASURES`, ``groups`` as text, and ``owner``, ``a`` and ``b`` of every link.

        ``groups`` lists ids as ``a1,a2|b1;a3|b2``.  Texts that a tokenizer
        does not give back unchanged have no tokens.
        """
        (ids_a, n_a, right_a), (ids_b, n_b, right_b) = (self._tokens(side, texts) for side in (0, 1))
        right = right_a & right_b
        ids_a, ids_b = ids_a[np.repeat(right, n_a)], ids_b[np.repeat(right, n_b)]
        n_a, n_b = n_a * right, n_b * right
        lengths = self._lengths[0][ids_a], self._lengths[1][ids_b]
        ends = tuple(map(np.cumsum, lengths))
        starts = tuple(end - length for end, length in zip(ends, lengths, strict=True))

        start, end = np.concatenate(starts), np.concatenate(ends)
        side = np.repeat((0, 1), (len(ids_a), len(ids_b)))
        order = np.lexsort((side, start))
        reached = np.maximum.accumulate(end[order])
        begins = np.ones(len(order), bool)
        begins[1:] = start[order][1:] >= reached[:-1]
        group = np.empty(len(order), np.int64)
        group[order] = np.cumsum(begins) - 1
        owner_a, owner_b = (np.repeat(np.arange(len(texts)), n) for n in (n_a, n_b))
        groups = np.bincount(owner_a[np.flatnonzero(np.diff(group[:len(ids_a)], prepend=-1))], minlength=len(texts))

        # In a group, tokens of A come first; the mark before a token says what begins there.
        order = np.argsort(2 * group + side, kind="stable")
        changes = [np.diff(values[order], prepend=-1) != 0 for values in (group, side)]
        marks = np.where(changes[0], 2, np.where(changes[1], 1, 0))
        written, at = _concatenated(self._decimals, marks * self._most + np.concatenate((ids_a, ids_b))[order])
        last = np.cumsum(n_a + n_b)
        spelled = [str(written[at[e - n] + 1:at[e]], "ascii") if n else "" for n, e in zip(n_a + n_b, last, strict=True)]

        first = np.searchsorted(ends[1], starts[0], "right")
        many = np.searchsorted(starts[1], ends[0], "left") - first
        link_a = np.repeat(np.arange(len(ids_a)), many)
        link_b = np.arange(len(link_a)) + np.repeat(first - np.cumsum(many) + many, many)
        return {"n_a": n_a, "n_b": n_b, "n_groups": groups,
                "n_links": np.bincount(owner_a[link_a], minlength=len(texts)), "groups": spelled,
                "owner": owner_a[link_a], "a": ids_a[link_a], "b": ids_b[link_b]}


def _lists(values: np.ndarray, ends: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(values, kind))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of documents that make up a block each."""
    for batch in batches:
        for begin in range(0, batch.num_rows, _BLOCK_DOCS):
            yield from text_slices(batch.slice(begin, _BLOCK_DOCS), "text", _BLOCK_BYTES)


def aligned_blocks(docs: DataFrame, byte_level: bytes, pieces: bytes) -> DataFrame:
    """Aligned documents in blocks; ``pairs`` are the block's distinct links and ``held`` counts their documents.

    The arrays ``doc_id`` to ``n_links`` have one entry for each document.
    ``holder`` (places of documents in the block) and ``times`` (how often the
    document has that link) list all documents of the first pair, then those of
    the next.  Numbers of documents are smaller than those of pairs, and equal
    ``times`` stand together, so that little is moved when blocks are joined.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"block bigint, doc_id array<{id_type}>, groups_sha256 array<string>, "
              + ", ".join(f"{name} array<bigint>" for name in _MEASURES)
              + ", holder array<smallint>, times array<int>, pairs array<bigint>, held array<int>")
    names = [field.split()[0] for field in schema.split(", ")]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = TokenAligner(ByteLevelTokenizer(byte_level), PieceTokenizer(pieces))
        block = TaskContext.get().partitionId() << 32
        for part in _parts(batches):
            texts = part.column("text").to_pylist()
            usable = np.flatnonzero([bool(text) for text in texts])
            found = aligner.align([texts[i] for i in usable]) if len(usable) else {}
            measures = {name: np.zeros(len(texts), np.int64) for name in _MEASURES}
            digests, links = [""] * len(texts), [np.empty(0, np.int64)] * 4
            if found:
                for name in _MEASURES:
                    measures[name][usable] = found[name]
                for i, groups in zip(usable, found["groups"], strict=True):
                    digests[i] = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
                pairs, place = np.unique(found["a"] * aligner.sizes[1] + found["b"], return_inverse=True)
                own, times = np.unique(place * len(texts) + usable[found["owner"]], return_counts=True)
                place, holder = np.divmod(own, len(texts))
                order = np.lexsort((times, place))
                links = [holder[order], times[order], pairs, np.bincount(place, minlength=len(pairs))]
            whole = np.array([len(texts)])
            yield pa.RecordBatch.from_arrays(
                [pa.array([block]), pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), part.column("doc_id")),
                 pa.array([digests]), *(_lists(measures[name], whole, pa.int64()) for name in _MEASURES),
                 *(_lists(values, np.array([len(values)]), kind)
                   for values, kind in zip(links, (pa.int16(), pa.int32(), pa.int64(), pa.int32()), strict=True))], names)
            block += 1

    return docs.select("doc_id", "text").mapInArrow(align, schema)


def align_tokenizers(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """How the tokens of a byte-level vocabulary (A) and a SentencePiece model (B) line up in every document.

    ``n_a`` and ``n_b`` count tokens, ``n_groups`` the stretches between bytes
    where tokens of both end, and ``n_links`` overlapping pairs of tokens.
    ``groups_sha256`` is a digest of all groups.  A pair of ids counts as often
    as documents of the corpus have it linked: ``count_sum`` adds this up over
    a document's links, and ``n_best`` counts links to the partner, or one of
    the partners, that the token of A is most often linked with.

    Both tokenizers read the text behind one space; special tokens in it are
    plain text.  Texts that are null or empty, and those that a tokenizer does
    not give back unchanged, have no tokens: zeros and an empty digest.
    Repeated rows are documents of their own.  Both files are read here and
    sent to the tasks.
    """
    content = []
    for path in (byte_level_file, piece_file):
        with open(path, "rb") as file:
            content.append(file.read())
    spark = docs.sparkSession
    blocks = materialize(spark, aligned_blocks(docs, *content), "aligned-tokens")
    partners = PieceTokenizer(content[1])
    size = len(partners.token_bytes)
    del partners

    held = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "held")).alias("place", "pair")).select(
        "block", "place", F.col("pair.pairs").alias("pair"), F.col("pair.held").alias("held"))
    # One token of A has at most as many partners as B has ids.
    same_a = Window.partitionBy(F.floor(F.col("pair") / size))
    counts = (held.groupBy("pair").agg(F.sum("held").alias("docs"))
              .withColumn("best", F.col("docs") == F.max("docs").over(same_a)))
    answers = (held.join(counts, "pair").groupBy("block")
               .agg(F.sort_array(F.collect_list(F.struct("place", "docs", "best"))).alias("answer"))
               .select("block", F.col("answer.docs").alias("docs"), F.col("answer.best").alias("best")))

    id_type = docs.schema["doc_id"].dataType.simpleString()
    result = (f"doc_id {id_type}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, "
              "count_sum bigint, groups_sha256 string")

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].values for name in batch.schema.names if name != "block"}
                sums = []
                for name in ("best", "docs"):
                    sums.append(np.zeros(len(row["doc_id"]), np.int64))
                    if row[name] is not None:  # the block has links
                        value = row[name].to_numpy(zero_copy_only=False).astype(np.int64)
                        np.add.at(sums[-1], row["holder"].to_numpy(), np.repeat(value, row["held"].to_numpy()) * row["times"].to_numpy())
                yield pa.RecordBatch.from_arrays(
                    [row["doc_id"], *(row[name] for name in _MEASURES), *map(pa.array, sums), row["groups_sha256"]],
                    [field.split()[0] for field in result.split(", ")])

    return blocks.drop("pairs").join(answers, "block", "left").mapInArrow(finish, result)


def aligned_tokens_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Line up a byte-level and a SentencePiece vocabulary over all documents.

    ``tokenizer_dir`` (else the environment variable ``TOKENIZER_DIR``) holds
    ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align_tokenizers(load(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                            os.path.join(folder, "piece_bpe_32k.model"))
