"""Column expressions over the words of a text."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_BREAKS = "\t\n\x0b\f\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """Runs of characters other than ASCII white space, in order; none for null."""
    spaced = F.translate(F.coalesce(text, F.lit("")), _BREAKS, " " * len(_BREAKS))
    return F.array_remove(F.split(spaced, " "), "")


def word_count(text: Column) -> Column:
    """Number of :func:`words_of` a text; 0 for null."""
    return F.size(words_of(text)).cast("long")


def count_of(chars: str, text: Column) -> Column:
    """How many characters of the text are among ``chars``; 0 for null."""
    text = F.coalesce(text, F.lit(""))
    return (F.length(text) - F.length(F.translate(text, chars, ""))).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines that hold a word and equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.trim(
        F.translate(line, _BREAKS, " " * len(_BREAKS))) != "")
    return let(lines, lambda kept: (F.size(kept) - F.size(F.array_distinct(kept))).cast("long"))


def repeated_run_words(text: Column, length: int = 3) -> Column:
    """Words that lie in runs of ``length`` words found more than once in the text.

    Each run becomes one number with its hash in the upper bits and its
    position in the lower ones, just as many as the text needs.  Once sorted,
    equal runs are neighbours, so the cost is that of sorting numbers.
    Neighbours with equal bits are compared word by word.  If two of them
    differ, which takes a very long text or bad luck, whole hashes are sorted
    instead.
    """
    def covered(words: Column) -> Column:
        runs = F.size(words) - (length - 1)
        bits = F.length(F.bin(F.size(words)))

        def run_hash(i: Column) -> Column:
            return F.xxhash64(*(F.get(words, i + k) for k in range(length)))

        def code(i: Column) -> Column:
            return F.call_function("shiftleft", run_hash(i), bits).bitwiseOR(i.cast("long"))

        def whole_code(i: Column) -> Column:
            return F.struct(run_hash(i).alias("hash"), i.cast("long").alias("at"))

        def positions(codes: Column) -> Column:
            mask = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1

            def same(code: Column, j: Column) -> Column:
                differing = F.call_function("shiftright", code.bitwiseXOR(F.get(codes, j)), bits)
                return F.coalesce(differing == 0, F.lit(False))

            def same_words(code: Column, other: Column) -> Column:
                at, there = (c.bitwiseAND(mask).cast("int") for c in (code, other))
                return reduce(Column.__and__, (F.get(words, at + k) == F.get(words, there + k) for k in range(length)))

            mistaken = F.filter(codes, lambda code, j: same(code, j - 1) & ~same_words(code, F.get(codes, j - 1)))
            found = F.sort_array(F.array_compact(F.transform(codes, lambda code, j: F.when(
                same(code, j - 1) | same(code, j + 1), code.bitwiseAND(mask)))))
            return F.when(F.size(mistaken) == 0, found)

        def whole_positions(codes: Column) -> Column:
            def same(code: Column, j: Column) -> Column:
                return F.coalesce(code["hash"] == F.get(codes, j)["hash"], F.lit(False))

            return F.sort_array(F.array_compact(F.transform(codes, lambda code, j: F.when(
                same(code, j - 1) | same(code, j + 1), code["at"]))))

        places = F.sequence(F.lit(0), F.greatest(runs, F.lit(1)) - 1)
        repeated = F.coalesce(let(F.sort_array(F.transform(places, code)), positions),
                              let(F.sort_array(F.transform(places, whole_code)), whole_positions))
        # Each run adds the words that the run before it did not cover.
        begin = F.struct(F.lit(0).cast("long").alias("words"), F.lit(-length).cast("long").alias("last"))
        return F.when(runs > 1, F.aggregate(
            repeated,
            begin,
            lambda done, at: F.struct((done["words"] + F.least(F.lit(length), at - done["last"])).alias("words"),
                                      at.alias("last")),
            lambda done: done["words"])).otherwise(0).cast("long")

    return let(words_of(text), covered)
