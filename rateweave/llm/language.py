"""Language identification with error-correcting output codes.

Each language has a codeword of bits.  For each bit, a binary classifier over
hashed character trigrams decides between the languages that have it set and
those that don't.  A text gets the language whose codeword fits all
decisions best, so single wrong decisions are outvoted.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rateweave.llm.tables import load
from rateweave.session import ship_with_tasks

ship_with_tasks(__name__)

UNDETERMINED = "und"
_FEATURE_BITS = 13
_LETTERS = bytes((b | 0x20 if b < 0x80 else b) if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))


def trigram_counts(text: str) -> np.ndarray:
    """How often each hashed run of three bytes occurs, with A-Z in lower case and non-letters as spaces."""
    data = np.frombuffer(b" " + text.encode("utf-8", "replace").translate(_LETTERS) + b"  ", np.uint8).astype(np.uint32)
    grams = (data[:-2] << np.uint32(16)) | (data[1:-1] << np.uint32(8)) | data[2:]
    return np.bincount((grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - _FEATURE_BITS), minlength=1 << _FEATURE_BITS)


def codewords(languages: int, seed: int = 0) -> np.ndarray:
    """A row of +1 and -1 per language: all ways to split up to seven languages in two, else random even splits."""
    if languages < 2:
        return np.empty((languages, 0))
    if languages <= 7:
        return np.array([(1, *rest) for rest in product((1, -1), repeat=languages - 1) if -1 in rest], np.float64).T
    even = np.where(np.arange(languages) % 2, 1.0, -1.0)
    random = np.random.default_rng(seed)
    return np.column_stack([random.permutation(even) for _ in range(int(15 * np.log2(languages)))])


class LanguageModel:
    """Weights of the binary classifiers, fitted from trigram counts per language."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages, self.codes = languages, codewords(len(languages))
        shares = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
        # A side of a split is the mean of its languages, so that common languages don't drown rare ones.
        sides = [(self.codes == side).astype(float) for side in (1, -1)]
        means = [side.T @ shares / side.sum(axis=0)[:, None] for side in sides]
        self.weights = np.log(means[0] / means[1]).T
        # A split counts by how clearly it tells even its closest languages apart.
        clearness = self.codes * (shares @ self.weights)
        self.trust = np.maximum(clearness.min(axis=0, initial=np.inf), 1e-6)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and how clearly it beats the next one: 0 for a tie, 1 for no rival."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        if len(self.languages) == 1:
            return self.languages[0], 1.0
        counts = trigram_counts(text)
        margins = counts @ self.weights / counts.sum() / self.trust
        losses = np.log1p(np.exp(-np.clip(4 * self.codes * margins, -50, 50))) @ self.trust
        best, second = np.argsort(losses, kind="stable")[:2]
        return self.languages[best], float((losses[second] - losses[best]) / (losses[second] + losses[best]))


def fit_language_model(labelled: DataFrame, most_rows: int = 20_000) -> LanguageModel:
    """Fit on the columns ``doc_id``, ``text`` and ``lang``.

    About ``most_rows`` rows are used, chosen by a hash of their id; rows
    without a language or text are left out.  What reaches the driver is
    one count per language and feature.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    share = min(1.0, most_rows / max(labelled.select("lang").count(), 1))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals: dict[str, np.ndarray] = {}
            for language, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                totals[language] = totals.get(language, 0) + trigram_counts(text)
            for language, total in totals.items():
                features = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(features), pa.string()), pa.array(features.astype(np.int32)),
                     pa.array(total[features].astype(np.int64))], ["lang", "feature", "count"])

    rows = (chosen.select("lang", "text").mapInArrow(count, "lang string, feature int, count bigint")
            .groupBy("lang", "feature").agg(F.sum("count").alias("count")).collect())
    languages = sorted({row["lang"] for row in rows})
    counts = np.zeros((len(languages), 1 << _FEATURE_BITS))
    for row in rows:
        counts[languages.index(row["lang"]), row["feature"]] = row["count"]
    return LanguageModel(languages, counts)


def identify_language(docs: DataFrame, model: LanguageModel, ambiguous_below: float = 0.05) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``ambiguous`` of every row of ``docs``, from the whole text.

    A text without any letter, null included, is ``und`` with score 0.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([f[0] for f in found], pa.string()),
                                              pa.array([f[1] for f in found], pa.float64())],
                                             ["doc_id", "lang_pred", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {id_type}, lang_pred string, score double")
            .withColumn("ambiguous", F.col("score") < ambiguous_below))


def is_held_out(id_col: str = "doc_id") -> Column:
    """A fixed quarter of all documents, kept apart to measure accuracy."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % 4 == 2


def document_languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; the model learns from those not held out."""
    docs = load(spark, data_dir, "documents")
    model = fit_language_model(docs.where(~is_held_out()))
    return identify_language(docs, model).select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "ambiguous")
