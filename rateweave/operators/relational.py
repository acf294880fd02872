"""Relational operators: filters, keyed de-duplication, joins, bags, ranking.

Design rules applied throughout:

* Aggregate before joining wherever the result allows it, so that a hot key
  (one business may hold a large share of all reviews) is reduced by Spark's
  partial (map-side) aggregation before any shuffle.
* Broadcast only a side whose size is bounded by a parameter (a top-k list, a
  handful of ids).  Other joins are planned as shuffle joins, and adaptive
  execution turns them into broadcast joins at run time when the measured
  size is small, or splits skewed partitions when it is not.
* "First" and "last" rows are defined by an explicit ordering, never by
  arrival order, so results do not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rateweave.functions.text import contains_text, contains_text_ignore_case, full_match
from rateweave.session import store

def _cols(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def settle(df: DataFrame) -> DataFrame:
    """Evaluate a ranking once and store it.

    A plan that uses it twice (to filter a large table and to join the
    filtered rows back) would otherwise compute it twice.  Spark knows the
    size of the stored rows and joins them accordingly.
    """
    return store(df, "ranked")


def filter_keys_in(df: DataFrame, col: str, keys: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``col`` is among the keys of another table."""
    return df.join(keys.select(col), col, "left_semi")


# --- projections and filters ------------------------------------------------

def project_fields(df: DataFrame, columns: dict[str, Column | str]) -> DataFrame:
    """Pick, rename and cast: ``{"out_name": column_or_name}``."""
    return df.select(*[(F.col(c) if isinstance(c, str) else c).alias(n) for n, c in columns.items()])


def project_label(df: DataFrame, cols: Sequence[str], sep: str = " ", name: str = "label") -> DataFrame:
    """Join the given columns into one display column, skipping nulls."""
    return df.withColumn(name, F.concat_ws(sep, *[F.col(c) for c in cols]))


def filter_arity(df: DataFrame, n: int, fields: str = "fields") -> DataFrame:
    """Rows whose split ``fields`` array has exactly n entries."""
    return df.where(F.size(fields) == n)


def filter_contains(df: DataFrame, col: str, text: str) -> DataFrame:
    """Rows whose column contains the text (case-sensitive)."""
    return df.where(contains_text(col, text))


def filter_contains_ci(df: DataFrame, col: str, text: str) -> DataFrame:
    """Rows whose column contains the text, ignoring case."""
    return df.where(contains_text_ignore_case(col, text))


def filter_matches(df: DataFrame, col: str, regex: str) -> DataFrame:
    """Keep rows whose value matches the whole regex; null never matches."""
    return df.where(F.coalesce(full_match(col, regex), F.lit(False)))


def filter_not_matches(df: DataFrame, col: str, regex: str) -> DataFrame:
    """Keep rows whose value is not null and does not match the whole regex."""
    return df.where(F.col(col).isNotNull() & ~full_match(col, regex))


def filter_equals(df: DataFrame, col: str, value, negate: bool = False) -> DataFrame:
    """Rows whose column equals (or, negated, differs from) a value."""
    cond = F.col(col) == F.lit(value)
    return df.where(~cond if negate else cond)


# --- keyed de-duplication and aggregation -----------------------------------

def dedup_by_key(df: DataFrame, key: str | Sequence[str], order_by: Sequence[str],
                 keep: str = "last") -> DataFrame:
    """One row per key: the one whose ``order_by`` values sort last (or first).

    Ordering is code point order with nulls lowest.  Columns not named in
    ``order_by`` break remaining ties.  Runs as one hash aggregate of
    ``max``/``min`` over a struct, which Spark combines map-side.
    """
    keys = _cols(key)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    packed = F.struct(*[F.col(c) for c in list(order_by) + rest])
    pick = F.max(packed) if keep == "last" else F.min(packed)
    return (df.groupBy(*keys).agg(pick.alias("_row"))
            .select(*keys, *[F.col("_row")[c].alias(c) for c in list(order_by) + rest])
            .select(*df.columns))


def avg_by_key(df: DataFrame, key: str | Sequence[str], col: str, name: str = "avg") -> DataFrame:
    """Mean of the non-null values per key; keys with only nulls get null."""
    return df.groupBy(*_cols(key)).agg(F.avg(col).alias(name))


def count_by_key(df: DataFrame, key: str | Sequence[str], col: str | None = None,
                 name: str = "n") -> DataFrame:
    """Rows per key, or non-null values of ``col`` per key."""
    counted = F.count(F.lit(1)) if col is None else F.count(col)
    return df.groupBy(*_cols(key)).agg(counted.alias(name))


def collect_by_key(df: DataFrame, key: str | Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Each column's values per key as a sorted bag (ascending, nulls first, nulls kept)."""
    keys = _cols(key)
    bags = [F.sort_array(F.collect_list(F.struct(F.col(c).alias("v")))).alias(c) for c in cols]
    return df.groupBy(*keys).agg(*bags).select(
        *keys, *[F.transform(F.col(c), lambda s: s["v"]).alias(c) for c in cols])


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Identical rows (or values of the given columns) once."""
    return (df if cols is None else df.select(*cols)).distinct()


def count_cardinalities(df: DataFrame, cols: dict[str, Sequence[str]]) -> DataFrame:
    """One row: all rows, then exact distinct counts of each named column set."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for name, group in cols.items():
        aggs.append(F.count_distinct(*[F.col(c) for c in group]).alias(name))
    return df.agg(*aggs)


def vector_mean_by_key(df: DataFrame, key: str, vec: str, name: str = "mean") -> DataFrame:
    """Element-wise mean of an ``array<double>`` column per key (a JVM-side summarizer)."""
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer
    return df.groupBy(key).agg(vector_to_array(Summarizer.mean(array_to_vector(F.col(vec)))).alias(name),
                               F.count(F.lit(1)).alias("n"))


def vector_sum_by_key(df: DataFrame, key: str, vec: str, dim: int, weight: str | None = None,
                      name: str = "sum") -> DataFrame:
    """Element-wise (optionally weighted) sum of a fixed-length array column per key."""
    w = F.col(weight) if weight else F.lit(1.0)
    return df.groupBy(key).agg(F.array(*[F.sum(w * F.col(vec)[i]) for i in range(dim)]).alias(name))


def gram_sums(vec: str, dim: int) -> list[Column]:
    """Aggregates of the upper triangle (row-major) of the summed outer products."""
    v = F.col(vec)
    return [F.sum(v[a] * v[b]) for a in range(dim) for b in range(a, dim)]


def gram_by_key(df: DataFrame, key: str, vec: str, dim: int, name: str = "gram") -> DataFrame:
    """Per key, the upper triangle of the sum of outer products v v'."""
    return df.groupBy(key).agg(F.array(*gram_sums(vec, dim)).alias(name))


# --- joins ------------------------------------------------------------------

def join_inner(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Many-to-many equi join: duplicate keys multiply."""
    return left.join(right, on=_cols(on), how="inner")


def join_semi(fact: DataFrame, dim: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Fact rows whose key occurs in ``dim``; never multiplies fact rows.

    The keys are not made distinct first: that would keep adaptive execution
    from splitting the partition of a key that most fact rows share.
    """
    return fact.join(dim.select(*_cols(on)), on=_cols(on), how="left_semi")


def join_broadcast_semi(fact: DataFrame, dim: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """:func:`join_semi`; adaptive execution broadcasts the keys where it measures them small."""
    return join_semi(fact, dim, on)


def join_one_to_one(left: DataFrame, right: DataFrame, on: str, order_by: Sequence[str],
                    keep: str = "first", strict: bool = False) -> DataFrame:
    """Attach one right row per left key; unmatched left rows drop (or raise)."""
    one = dedup_by_key(right, on, order_by, keep=keep)
    if strict:
        _raise_on_missing(left, one, on)
    return left.join(one, on=on, how="inner")


def join_lookup(fact: DataFrame, dim: DataFrame, on: str, order_by: Sequence[str],
                strict: bool = False) -> DataFrame:
    """Look up the last dimension row per key; missing keys drop (or raise)."""
    return join_one_to_one(fact, dim, on, order_by, keep="last", strict=strict)


def join_broadcast_lookup(fact: DataFrame, dim: DataFrame, on: str, order_by: Sequence[str],
                          strict: bool = False) -> DataFrame:
    """The last dimension row per key; adaptive execution broadcasts these where it measures them small."""
    one = dedup_by_key(dim, on, order_by, keep="last")
    if strict:
        _raise_on_missing(fact, one, on)
    return fact.join(one, on=on, how="inner")


def join_broadcast_left(left: DataFrame, dim: DataFrame, on: str, defaults: dict[str, object],
                        order_by: Sequence[str]) -> DataFrame:
    """Every left row once with its last dimension row, or ``defaults`` when it has none.

    The dimension is the build side of the left join; it is broadcast when
    adaptive execution measures it small.
    """
    return join_left_defaults(left, dim, on, defaults, order_by)


def join_left_defaults(left: DataFrame, dim: DataFrame, on: str, defaults: dict[str, object],
                       order_by: Sequence[str]) -> DataFrame:
    """Keep every left row once; a key without a dimension row takes ``defaults``.

    A null field of an existing dimension row stays null.
    """
    one = dedup_by_key(dim, on, order_by, keep="last").withColumn("_found", F.lit(True))
    joined = left.join(one, on=on, how="left")
    filled = [F.when(F.col("_found"), F.col(c)).otherwise(F.lit(v)).alias(c) for c, v in defaults.items()]
    others = [c for c in joined.columns if c not in defaults and c != "_found"]
    return joined.select(*others, *filled)


def join_full_defaults(left: DataFrame, right: DataFrame, on: str, defaults: dict[str, object]) -> DataFrame:
    """One row per key of either side; missing values take ``defaults``."""
    joined = left.join(right, on=on, how="full")
    return joined.select(*[F.coalesce(F.col(c), F.lit(defaults[c])).alias(c) if c in defaults else F.col(c)
                           for c in joined.columns])


def cogroup_bags(left: DataFrame, right: DataFrame, on: str, left_name: str, right_name: str) -> DataFrame:
    """Per key of either side, a sorted bag of whole rows from each side.

    An absent side gives an empty bag, never null.
    """
    def bags(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(on).agg(F.sort_array(F.collect_list(F.struct(*df.columns))).alias(name))
    joined = bags(left, left_name).join(bags(right, right_name), on=on, how="full")
    return joined.select(
        on,
        F.coalesce(F.col(left_name), F.array().cast(joined.schema[left_name].dataType)).alias(left_name),
        F.coalesce(F.col(right_name), F.array().cast(joined.schema[right_name].dataType)).alias(right_name))


def flatten_bags(df: DataFrame, left_bag: str, right_bag: str) -> DataFrame:
    """Cross product of two bags per row; an empty bag removes the row."""
    left = df.select(F.inline(left_bag), F.col(right_bag))
    return left.select(*[c for c in left.columns if c != right_bag], F.inline(right_bag))


def join_contains(df: DataFrame, text_col: str, parts: Sequence[str], part_name: str = "member_id") -> DataFrame:
    """Theta join on substring against a short parameter list.

    Each row is paired with every listed text it contains.  The list is a
    literal array evaluated per row, so no join or shuffle is planned.
    """
    listed = F.array(*[F.lit(p) for p in dict.fromkeys(parts)])
    found = F.filter(listed, lambda p: F.instr(F.col(text_col), p) > 0)
    return df.select(F.explode(found).alias(part_name), *df.columns)


def character_runs(text: Column, length: int) -> Column:
    """All distinct runs of ``length`` characters of a text."""
    chars = F.split(text, "")
    starts = F.sequence(F.lit(0), F.greatest(F.size(chars) - length, F.lit(0)))
    runs = F.transform(starts, lambda i: F.concat(*(F.get(chars, i + k) for k in range(length))))
    return F.array_distinct(F.array_compact(runs))


def join_containing(texts: DataFrame, text_col: str, parts: DataFrame, part_col: str, run: int = 3) -> DataFrame:
    """Theta join on substring between two tables: each text with each part that it contains.

    Texts are looked up by short runs of characters: a part is joined only with
    texts that hold its rarest run, and these are then searched.  Parts
    shorter than ``run`` are runs themselves.  Null and empty parts and null
    texts match nothing.  Repeated rows are paired each.
    """
    wanted = store(parts.where(F.length(part_col) > 0).select(F.col(part_col).alias("_part")).distinct(), "search-parts")
    length = F.least(F.length("_part"), F.lit(run))
    lengths = [row[0] for row in wanted.select(length).distinct().collect()]  # at most `run` numbers
    known = texts.where(F.col(text_col).isNotNull()).select(F.col(text_col).alias("_text")).distinct()
    if not lengths:
        return texts.join(parts, F.lit(False))
    index = store(known.select("_text", F.explode(F.concat(*(character_runs(F.col("_text"), n) for n in lengths))).alias("_run")),
                  "character-runs")
    counts = index.groupBy("_run").agg(F.count(F.lit(1)).alias("_texts"))
    own = F.coalesce(*(F.when(length == n, character_runs(F.col("_part"), n)) for n in lengths))
    rarest = store(wanted.select("_part", F.explode(own).alias("_run")).join(counts, "_run", "left").groupBy("_part")
                   .agg(F.min(F.struct(F.coalesce("_texts", F.lit(0)).alias("texts"), "_run"))["_run"].alias("_run")), "rarest-runs")
    found = store(index.join(rarest, "_run").where(F.contains("_text", "_part")).select("_text", "_part"), "found-parts")
    return (texts.join(found, F.col(text_col) == F.col("_text")).join(parts, F.col("_part") == F.col(part_col))
            .drop("_text", "_part"))


def _raise_on_missing(left: DataFrame, right: DataFrame, on: str) -> None:
    missing = left.join(right.select(on), on=on, how="left_anti").select(on).limit(1).collect()
    if missing:
        raise KeyError(f"no row for key {missing[0][0]!r}")


# --- ranking ----------------------------------------------------------------

def sort_rows(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """A total sort (a range-partitioned, parallel sort)."""
    return df.orderBy(*order_by)


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """The first k rows in the given order (planned as TakeOrderedAndProject)."""
    return df.orderBy(*order_by).limit(k)


def limit_rows(df: DataFrame, n: int, order_by: Sequence[Column | str] | None = None) -> DataFrame:
    """Any n rows, or the first n in the given order."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def first_n_per_group(df: DataFrame, key: str | Sequence[str], order_by: Sequence[Column | str], n: int,
                      rank_name: str = "rank") -> DataFrame:
    """The first n rows of each group; Spark plans a per-partition group limit before the shuffle."""
    w = Window.partitionBy(*_cols(key)).orderBy(*order_by)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= n)


def number_rows(df: DataFrame, order_by: Sequence[str], name: str = "position") -> DataFrame:
    """Attach 1-based positions in a total order without a single-task sort.

    Rows are range-partitioned and sorted within partitions; each row's
    position is its index within the partition plus the row count of all
    earlier partitions.  The tagged rows are checkpointed so both uses see the
    same partitioning; only one count per partition reaches the join.
    """
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    tagged = ordered.select("*", F.spark_partition_id().alias("_pid"),
                            F.monotonically_increasing_id().alias("_mid")).checkpoint()
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), on="_pid")
    position = F.col("_offset") + F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33) + 1
    return numbered.select(position.alias(name), *df.columns)
