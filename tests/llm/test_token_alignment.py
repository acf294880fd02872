"""Token alignment against plain loops over every pair of tokens, on texts made for the test."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rateweave.llm import tokenalign

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder of vocabularies")
FILES = [os.path.join(FOLDER or "", name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def made_up_texts():
    rng = random.Random(4)
    pieces = ["the ", "Überraschung ", "\n\n", "  ", "naïve", "日本語", "🙂", "<|endoftext|>", "</s>", "<0x41>", "1234", "#!", "\t",
              "don't ", "x" * 40, "é", "\x00", " ", " "]
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 30))) for _ in range(80)]
    return [*texts, None, "", " ", "a", "lower ▁ one eighth", "word " * 3000, "z" * 20000, texts[0]]


def spans(ids, table):
    at, found = 0, []
    for number in ids:
        found.append((number, at, at + len(table[number])))
        at += len(table[number])
    return found


def plain_alignment(texts):
    """Measures of each text, with tokens from the libraries' own loaders."""
    import sentencepiece
    from tokenizers import Tokenizer

    byte_level, model = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    byte_level.encode_special_tokens = True
    spelled = tokenalign.spelled_bytes()
    bytes_a = {i: bytes(spelled[c] for c in piece) for piece, i in byte_level.get_vocab(with_added_tokens=False).items()
               if all(c in spelled for c in piece)}
    bytes_b = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
               for i, p in ((i, model.id_to_piece(i)) for i in range(model.vocab_size()))]
    aligned = []
    for text in texts:
        a = spans(byte_level.encode(" " + text, add_special_tokens=False).ids if text else [], bytes_a)
        b = spans(model.encode(text) if text else [], bytes_b)
        if text and any(b"".join(table[t[0]] for t in side) != (" " + text).encode()
                        for side, table in ((a, bytes_a), (b, bytes_b))):
            a = b = []
        borders = sorted({t[2] for t in a} & {t[2] for t in b})
        groups = ";".join("|".join(",".join(str(i) for i, s, e in side if low <= s and e <= high) for side in (a, b))
                          for low, high in zip([0, *borders], borders, strict=False))
        links = [(i, j) for i, s, e in a for j, s2, e2 in b if s < e2 and s2 < e] if len(a) < 2000 else None
        if links is None:  # the same, for long texts, without looking at every pair
            links = [(i, b[k][0]) for i, s, e in a for k in range(len(b)) if s < b[k][2] and b[k][1] < e]
        aligned.append((len(a), len(b), len(borders), groups, links))
    counts = Counter(pair for *_, links in aligned for pair in set(links))
    best = {}
    for (i, _), count in counts.items():
        best[i] = max(best.get(i, 0), count)
    return [(n_a, n_b, n_groups, len(links), sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links),
             hashlib.sha256(groups.encode()).hexdigest() if groups else "")
            for n_a, n_b, n_groups, groups, links in aligned]


def test_measures_match_plain_loops(spark, monkeypatch):
    monkeypatch.setattr(tokenalign, "_BLOCK_BYTES", 3000)  # several blocks for each task
    texts = [text if text is None or len(text) < 9000 else text[:9000] for text in made_up_texts()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    clashing = docs.withColumns({name: F.lit("other") for name in ("block", "pair", "held", "place", "link")})
    found = {row["doc_id"]: tuple(row)[1:] for row in tokenalign.align_tokenizers(clashing, *FILES).collect()}
    expected = plain_alignment(texts)
    assert found == dict(enumerate(expected))
    assert sum(row[0] > 0 for row in expected) > 60


def test_no_documents_and_no_texts(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert tokenalign.align_tokenizers(empty, *FILES).collect() == []
    blank = spark.createDataFrame([(None, None), (1, "")], "doc_id bigint, text string")
    assert {tuple(row) for row in tokenalign.align_tokenizers(blank, *FILES).collect()} == {
        (None, 0, 0, 0, 0, 0, 0, ""), (1, 0, 0, 0, 0, 0, 0, "")}


def test_links_are_moved_as_small_numbers_of_documents(spark, monkeypatch):
    monkeypatch.setattr(tokenalign, "_BLOCK_DOCS", 7)
    texts = ["red red blue", "blue", None, "", "red", "red red green"] * 4
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(1)
    content = [open(path, "rb").read() for path in FILES]
    blocks = tokenalign.aligned_blocks(docs, *content)
    assert dict(blocks.dtypes)["holder"] == "array<smallint>"
    aligner = tokenalign.TokenAligner(tokenalign.ByteLevelTokenizer(content[0]), tokenalign.PieceTokenizer(content[1]))
    seen = []
    for row in blocks.orderBy("block").collect():
        assert len(row.doc_id) <= 7
        seen += row.doc_id
        links = iter(zip(row.holder, row.times, strict=True))
        listed = [(pair, *next(links)) for pair, held in zip(row.pairs, row.held, strict=True) for _ in range(held)]
        expected = Counter()
        for place, number in enumerate(row.doc_id):
            if texts[number]:
                found = aligner.align([texts[number]])
                expected.update((int(a) * aligner.sizes[1] + int(b), place) for a, b in zip(found["a"], found["b"], strict=True))
        assert sorted(listed) == sorted((*link, times) for link, times in expected.items())
        assert listed == sorted(listed, key=lambda link: (link[0], link[2]))
    assert seen == list(range(len(texts)))
