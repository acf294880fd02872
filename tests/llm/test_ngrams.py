"""The n-gram model against one in plain dictionaries, and its packed numbers against sorted arrays."""

from __future__ import annotations

import random
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from rateweave.llm import ngrams
from rateweave.llm.compactnumbers import EliasFano

SCHEMA = "doc_id bigint, text string"


@pytest.mark.parametrize(("bits", "count"), [(64, 0), (64, 1), (64, 5000), (40, 30_000), (20, 5), (5, 20), (1, 2)])
def test_packed_numbers_are_found(bits, count):
    rng = np.random.default_rng(bits + count)
    values = np.unique(rng.integers(0, (1 << bits) - 1, count, np.uint64, endpoint=True))
    packed = EliasFano(*EliasFano.encode(values, bits))
    assert (packed.at(np.arange(len(values))) == values).all()
    asked = np.concatenate([values, rng.integers(0, (1 << bits) - 1, 2000, np.uint64, endpoint=True)])
    places = {int(value): place for place, value in enumerate(values)}
    assert packed.find(asked).tolist() == [places.get(int(value), -1) for value in asked]


def tokens(text):
    return [w.decode() for w in (text or "").encode().lower().split()] + ["</end>"]


def plain_scores(training, texts, length, strength):
    """Scores with exact counts in dictionaries."""
    known, grams, contexts = Counter(), Counter(), Counter()
    for text in training:
        known.update(tokens(text))
        row = ["</end>", *tokens(text)]
        for n in range(2, length + 1):
            for i in range(len(row) - n + 1):
                grams[tuple(row[i:i + n])] += 1
                contexts[tuple(row[i:i + n - 1])] += 1
    total = sum(known.values()) + len(known) + 1

    def probability(gram):
        if len(gram) == 1:
            return (known[gram[0]] + 1) / total
        return (grams[gram] + strength * probability(gram[1:])) / (contexts[gram[:-1]] + strength)

    found = []
    for text in texts:
        row = ["</end>", *tokens(text)]
        found.append((len(row) - 1, sum(known[w] > 0 for w in row[1:]), sum(log10((known[w] + 1) / total) for w in row[1:]),
                      sum(log10(probability(tuple(row[max(0, i - length + 1):i + 1]))) for i in range(1, len(row)))))
    return found


def made_up_texts(seed, count):
    rng = random.Random(seed)
    vocabulary = [f"word{i}" for i in range(60)] + ["É", "é", "A", "a", "x\x00y"]
    texts = []
    for _ in range(count):
        text = [rng.choice(vocabulary)]
        for _ in range(rng.randint(0, 80)):
            at = vocabulary.index(text[-1])
            text.append(vocabulary[(at + 1) % 65] if rng.random() < 0.5 else rng.choice(vocabulary))
        texts.append(" ".join(text))
    return [*texts, None, "", " \n", "A a", texts[0], "same words " * 2000]


@pytest.mark.parametrize("length", [1, 2, 3])
def test_scores_match_exact_counts(spark, monkeypatch, length):
    monkeypatch.setattr(ngrams, "_WORDS_AT_ONCE", 700)  # several runs of texts for each task
    training, texts = made_up_texts(1, 150), made_up_texts(2, 60) + ["never seen anywhere"]
    clashing = {name: F.lit("other") for name in ("part", "code", "count", "keys", "n_tokens")}
    learned = spark.createDataFrame(list(enumerate(training)), SCHEMA).repartition(3).withColumns(clashing)
    model = ngrams.fit_ngram_model(learned, length, strength=3.0, words_per_file=20, tokens_per_file=2000)
    assert len(model.parts) == length and min(model.parts) > 2
    asked = spark.createDataFrame(list(enumerate(texts)), SCHEMA).repartition(2).withColumns(clashing)
    found = {row["doc_id"]: tuple(row)[1:] for row in ngrams.score_texts(asked, model).collect()}
    for number, expected in enumerate(plain_scores(training, texts, length, 3.0)):
        assert found[number][:2] == expected[:2]
        assert found[number][2] == pytest.approx(expected[2], rel=1e-9)
        # Each probability is rounded to 1/4096 of a power of ten.
        assert found[number][3] == pytest.approx(expected[3], abs=length * expected[0] / 8192 + 1e-9)


def test_no_training_texts_and_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    model = ngrams.fit_ngram_model(none)
    rows = ngrams.score_texts(spark.createDataFrame([(None, None), (1, "a b")], SCHEMA), model).collect()
    assert {tuple(row) for row in rows} == {(None, 1, 0, 0.0, 0.0), (1, 3, 0, 0.0, 0.0)}
    assert ngrams.score_texts(none, model).collect() == []


def test_context_helps_on_texts_not_learned_from(spark):
    learned = spark.createDataFrame(list(enumerate(made_up_texts(1, 400))), SCHEMA)
    unseen = spark.createDataFrame(list(enumerate(made_up_texts(9, 50))), SCHEMA)
    found = ngrams.score_texts(unseen, ngrams.fit_ngram_model(learned)).agg(F.sum("score"), F.sum("base_score")).first()
    assert found[0] > found[1] * 0.85
