"""What each quality filter removes, in every order in which the filters could run.

How many documents a filter removes depends on what ran before it.  Each
document is reduced to the set of filters it fails, and documents with equal
sets are counted, so only these counts travel.  The counts of one part of the
corpus form a decision diagram with a level for each filter.  Exchanging two
neighbouring levels turns it into the diagram of another order, and the path
on which every filter is passed shows what each step of that order removes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rateweave.llm.tables import load
from rateweave.llm.textstats import let
from rateweave.session import ship_with_tasks

ship_with_tasks(__name__)

_MOST_FILTERS = 7  # 5,040 orders
_STEPS = ("part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
          "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint")


@dataclass(frozen=True, eq=False)
class Node:
    """Documents that share what earlier levels decided; ``passed`` and ``failed`` split them by the next filter."""

    total: tuple[int, ...]
    passed: Node | None = None
    failed: Node | None = None


class FailureDiagram:
    """Documents counted by the filters they fail, one level for each filter.

    ``counts`` maps a set of failed filters, as a bit mask (bit 0 for the first
    filter), to a tuple of counts.  Equal subdiagrams are one object.
    """

    def __init__(self, filters: str, counts: dict[int, tuple[int, ...]]):
        self.order = list(filters)
        self._shared: dict[tuple, Node] = {}
        none = tuple(0 for _ in next(iter(counts.values()), (0,)))
        level = [self._shared.setdefault(total, Node(total))
                 for total in (counts.get(mask, none) for mask in range(1 << len(filters)))]
        while len(level) > 1:
            half = len(level) // 2
            level = [self._node(level[i], level[i + half]) for i in range(half)]
        self.root = level[0]

    def _node(self, passed: Node, failed: Node) -> Node:
        key = (id(passed), id(failed))
        if key not in self._shared:
            total = tuple(a + b for a, b in zip(passed.total, failed.total, strict=True))
            self._shared[key] = Node(total, passed, failed)
        return self._shared[key]

    def swap(self, level: int) -> None:
        """Exchange a level with the one below it; other levels keep their nodes."""
        done: dict[int, Node] = {}

        def rebuilt(node: Node, depth: int) -> Node:
            if id(node) not in done:
                if depth < level:
                    new = self._node(rebuilt(node.passed, depth + 1), rebuilt(node.failed, depth + 1))
                else:
                    new = self._node(self._node(node.passed.passed, node.failed.passed),
                                     self._node(node.passed.failed, node.failed.failed))
                done[id(node)] = new
            return done[id(node)]

        self.root = rebuilt(self.root, 0)
        self.order[level], self.order[level + 1] = self.order[level + 1], self.order[level]

    def steps(self) -> Iterator[tuple[str, tuple[int, ...], tuple[int, ...]]]:
        """For each filter in the current order, the counts it keeps and removes."""
        node = self.root
        for name in self.order:
            yield name, node.passed.total, node.failed.total
            node = node.passed


def neighbour_swaps(size: int) -> Iterator[int]:
    """Places to exchange with the next one so that every order of ``size`` things appears once."""
    if size < 2:
        return
    yield from range(size - 2, -1, -1)
    first = True  # the last thing now stands in front of all others
    for place in neighbour_swaps(size - 1):
        yield place + first
        yield from (range(size - 1) if first else range(size - 2, -1, -1))
        first = not first


def order_steps(filters: str, counts: dict[int, tuple[int, ...]]) -> list[tuple]:
    """Rows of :func:`filter_steps` for one part, without the part's name."""
    diagram = FailureDiagram(filters, counts)
    found, fails, alone, everywhere = [], {}, {}, dict.fromkeys(filters, 0)
    for place in [None, *neighbour_swaps(len(filters))]:
        if place is not None:
            diagram.swap(place)
        order = "".join(diagram.order)
        for step, (name, kept, removed) in enumerate(diagram.steps(), 1):
            found.append((order, step, name, kept, removed))
            everywhere[name] += removed[0]
            if step == 1:
                fails[name] = removed[0]
            if step == len(filters):
                alone[name] = removed[0]
    return [(order, step, kept[0], removed[0], fails[name] - removed[0], alone[name], removed[1], removed[2],
             everywhere[name]) for order, step, name, kept, removed in found]


def failure_counts(docs: DataFrame, labels: DataFrame, filters: dict[str, Column], repeats: str | None = None) -> DataFrame:
    """``part``, ``failures``, ``docs``, ``good`` and ``toxic``: documents counted by language and failed filters.

    ``filters`` names the condition under which a text fails; bit i of
    ``failures`` belongs to the i-th.  ``repeats`` names one more filter, the
    last bit: texts equal to that of a smaller ``doc_id`` fail it.  Null texts
    count as empty and a null language as ''.  Rows without an id are not
    repeats of others and have no labels.  Rows that repeat an id are counted
    each.  Several labels of one id count as good or toxic if any does.
    """
    fails = F.lit(0)
    for bit, condition in enumerate(filters.values()):
        fails = fails + F.when(condition, 1 << bit).otherwise(0)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), fails.alias("failures"),
                       *([F.unhex(F.sha2(text.cast("binary"), 256)).alias("content")] if repeats else []))
    if repeats:
        first = (rows.where("doc_id IS NOT NULL").groupBy("content").agg(F.min("doc_id").alias("doc_id"))
                 .withColumn("first", F.lit(True)))
        # The id is part of the key, so copies of one text spread over all tasks.
        rows = rows.join(first, ["doc_id", "content"], "left").withColumn(
            "failures", F.col("failures") + F.when(F.col("doc_id").isNotNull() & F.col("first").isNull(),
                                                   1 << len(filters)).otherwise(0))
    judged = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    return (rows.select("doc_id", "part", "failures").join(judged, "doc_id", "left").groupBy("part", "failures")
            .agg(F.count(F.lit(1)).alias("docs"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
                 F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")))


def filter_steps(counts: DataFrame, filters: str) -> DataFrame:
    """One row for each part, order of the filters and step in it.

    ``filters`` has one letter for each bit of ``failures``.  ``kept`` and
    ``removed`` count documents after and at the step, ``redundant`` those that
    fail its filter but were removed earlier, ``unique_fails`` those that fail
    no other filter, ``good_lost`` and ``toxic_lost`` removed ones with that
    label, and ``shapley`` what its filter removes over all orders together.
    A part has at most one row of ``counts`` for each set of filters.
    """
    if len(filters) > _MOST_FILTERS:
        raise ValueError(f"{len(filters)} filters have too many orders; {_MOST_FILTERS} is the most")

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for part, group in groupby(rows, key=lambda row: row[0]):
            found = order_steps(filters, {row[1]: row[2:] for row in group})
            yield pa.RecordBatch.from_arrays(
                [pa.array([part] * len(found)),
                 *(pa.array([row[i] for row in found], (pa.string(), pa.int32())[i] if i < 2 else pa.int64()) for i in range(9))],
                [field.split()[0] for field in _STEPS.split(", ")])

    return (counts.select("part", "failures", "docs", "good", "toxic").repartition("part")
            .sortWithinPartitions("part").mapInArrow(steps, _STEPS))


def with_word_counts(docs: DataFrame) -> DataFrame:
    """Add ``word_counts``: how many words a text has, and how many different ones."""
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), "")
    return docs.withColumn("word_counts", let(words, lambda w: F.struct(
        F.size(w).alias("all"), F.size(F.array_distinct(w)).alias("different"))))


def text_filters() -> dict[str, Column]:
    """Short texts, texts that repeat half of their words, shouting, and symbols of markup or tables.

    They read ``text`` and what :func:`with_word_counts` adds.
    """
    text = F.coalesce("text", F.lit(""))
    return {
        "A": F.col("word_counts.all") < 200,
        "B": 100 * F.col("word_counts.different") < 50 * F.col("word_counts.all"),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def filter_interactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What four text filters and exact de-duplication remove, for every order and language."""
    docs, filters = with_word_counts(load(spark, data_dir, "documents")), text_filters()
    counts = failure_counts(docs, load(spark, data_dir, "labels"), filters, repeats="E")
    return filter_steps(counts, "".join(filters) + "E")
