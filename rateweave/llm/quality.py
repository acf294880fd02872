"""Quality rules as a cascade: the rules that reject most for their cost come first."""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rateweave.llm.tables import load
from rateweave.llm.textstats import count_of, repeated_lines, repeated_run_words, word_count, words_of
from rateweave.plans.outputs import materialize

Measures = Callable[[str], Column]
_SAMPLED_CHARS = 100_000

# What a text is judged by; each is 0 for a null text.
TEXT_MEASURES: dict[str, Callable[[Column], Column]] = {
    "n_words": word_count,
    "word_chars": lambda text: F.length(F.array_join(words_of(text), "")).cast("long"),
    "n_symbols": lambda text: count_of("#*$%&|<>", text),
    "n_dup_lines": repeated_lines,
    "n_repeat_words": repeated_run_words,
    "n_capitals": lambda text: count_of("ABCDEFGHIJKLMNOPQRSTUVWXYZ", text),
    "n_lines": lambda text: F.size(F.split(F.coalesce(text, F.lit("")), "\n")).cast("long"),
}


@dataclass(frozen=True)
class QualityRule:
    """``rejects`` gets a function from a measure's name to its column and returns a condition."""

    name: str
    rejects: Callable[[Measures], Column]


BASE_RULES = (
    QualityRule("too_few_words", lambda m: m("n_words") < 50),
    QualityRule("repeated_runs", lambda m: 100 * m("n_repeat_words") > 50 * m("n_words")),
)
# Thresholds lie far outside what running prose reaches.
FURTHER_RULES = (
    QualityRule("symbols", lambda m: 100 * m("n_symbols") > 5 * m("word_chars")),
    QualityRule("repeated_lines", lambda m: 100 * m("n_dup_lines") > 40 * m("n_lines")),
    QualityRule("capitals", lambda m: 100 * m("n_capitals") > 50 * m("word_chars")),
)


def of_text(text_col: str = "text") -> Measures:
    """Measures computed from the text where a rule asks for them."""
    return lambda name: TEXT_MEASURES[name](F.col(text_col))


def order_rules(docs: DataFrame, rules: Sequence[QualityRule], measures: Measures = F.col,
                sample_rows: int = 200, text_col: str = "text") -> list[QualityRule]:
    """Sort rules by rejected rows per second, measured on the first ``sample_rows`` rows that Spark finds.

    The order decides only how long the cascade takes, never its outcome.
    Texts of over :data:`_SAMPLED_CHARS` characters are passed over, as the
    sample goes through the driver's memory.
    """
    rows = docs.where(F.coalesce(F.length(text_col), F.lit(0)) <= _SAMPLED_CHARS).take(sample_rows)
    if not rows:
        return list(rules)
    sample = materialize(docs.sparkSession, docs.sparkSession.createDataFrame(rows, docs.schema), "rule-sample")
    sample.agg(F.count(F.lit(1))).collect()  # so that the first rule doesn't pay for opening the files
    value = {}
    for rule in rules:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(rule.rejects(measures))).first()[0]
        value[rule.name] = rejected / (time.perf_counter() - began)
    return sorted(rules, key=lambda rule: -value[rule.name])


def passes(rules: Sequence[QualityRule], measures: Measures = F.col) -> Column:
    """Whether no rule rejects the row; a rule is evaluated only if all before it let the row pass."""
    return reduce(lambda later, rule: F.when(rule.rejects(measures), False).otherwise(later),
                  reversed(rules), F.lit(True))


def keep_good_documents(docs: DataFrame, rules: Sequence[QualityRule] = BASE_RULES + FURTHER_RULES,
                        text_col: str = "text") -> DataFrame:
    """The rows whose text passes all rules, with all their columns; null and empty texts go."""
    measures = of_text(text_col)
    return docs.where(passes(order_rules(docs.select(text_col), rules, measures, text_col=text_col), measures))


def quality_measures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of every document and whether the rules keep it."""
    shown = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    measures = of_text()
    docs = load(spark, data_dir, "documents")
    further = passes(order_rules(docs.select("text"), FURTHER_RULES, measures),
                     lambda name: F.col(name) if name in shown else measures(name))
    measured = docs.select("doc_id", "text", *(measures(name).alias(name) for name in shown))
    failed = reduce(Column.__or__, (rule.rejects(F.col) for rule in BASE_RULES))
    return measured.select("doc_id", *shown, failed.alias("base_failed"), (~failed & further).alias("kept"))
