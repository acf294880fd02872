"""Operator-level behaviour on made-up rows: join policies, bags, vector aggregates, round trips."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rateweave.operators import relational as R
from rateweave.operators.clustering import kmeans_assign
from rateweave.sources.text import scan_result, scan_vectors, sink_delimited, sink_nested
from rateweave.sources.schemas import REVIEWS


@pytest.fixture(scope="module")
def facts(spark):
    # Made-up fact and dimension rows: key "c" has no dimension row, "a" has two.
    fact = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), ("c", 4)], "k string, v int")
    dim = spark.createDataFrame([("a", "x2"), ("a", "x1"), ("b", None)], "k string, d string")
    return fact, dim


def test_join_policies(facts):
    fact, dim = facts
    assert R.join_inner(fact, dim, "k").count() == 5
    assert sorted(r.v for r in R.join_broadcast_semi(fact, dim, "k").collect()) == [1, 2, 3]
    lookup = {r.v: r.d for r in R.join_broadcast_lookup(fact, dim, "k", ["d"]).collect()}
    assert lookup == {1: "x2", 2: "x2", 3: None}
    with pytest.raises(KeyError):
        R.join_broadcast_lookup(fact, dim, "k", ["d"], strict=True)
    first = {r.v: r.d for r in R.join_one_to_one(fact, dim, "k", ["d"]).collect()}
    assert first[1] == "x1" and 4 not in first
    left = {r.v: r.d for r in R.join_broadcast_left(fact, dim, "k", {"d": ""}, ["d"]).collect()}
    assert left == {1: "x2", 2: "x2", 3: None, 4: ""}
    full = R.join_full_defaults(fact.groupBy("k").agg(F.sum("v").alias("s")),
                                dim.groupBy("k").agg(F.count("d").alias("n")), "k", {"s": 0, "n": 0})
    assert {r.k: (r.s, r.n) for r in full.collect()} == {"a": (3, 2), "b": (3, 0), "c": (4, 0)}


def test_cogroup_then_flatten_is_the_inner_join(facts):
    fact, dim = facts
    bags = R.cogroup_bags(fact, dim, "k", "facts", "dims")
    sizes = {r.k: (len(r.facts), len(r.dims)) for r in bags.collect()}
    assert sizes == {"a": (2, 2), "b": (1, 1), "c": (1, 0)}
    flat = R.flatten_bags(bags, "facts", "dims").select("v", "d")
    inner = R.join_inner(fact, dim, "k").select("v", "d")
    assert sorted(map(tuple, flat.collect()), key=repr) == sorted(map(tuple, inner.collect()), key=repr)


def test_contains_join_finds_substrings(spark):
    movies = spark.createDataFrame([("1",), ("10",), ("21",), ("3",)], "item_id string")
    got = sorted((r.member_id, r.item_id) for r in R.join_contains(movies, "item_id", ["1", "1"]).collect())
    assert got == [("1", "1"), ("1", "10"), ("1", "21")]


def test_collect_by_key_keeps_nulls_first(spark):
    df = spark.createDataFrame([("a", "z"), ("a", None), ("a", "b"), ("a", "b")], "k string, v string")
    assert R.collect_by_key(df, "k", ["v"]).first().v == [None, "b", "b", "z"]


def test_vector_aggregates(spark):
    df = spark.createDataFrame([("a", [1.0, 2.0], 2.0), ("a", [3.0, 4.0], 1.0)], "k string, v array<double>, w double")
    assert R.vector_mean_by_key(df, "k", "v").first().mean == [2.0, 3.0]
    assert R.vector_sum_by_key(df, "k", "v", 2, "w").first()["sum"] == [5.0, 8.0]
    assert R.gram_by_key(df, "k", "v", 2).first().gram == [10.0, 14.0, 20.0]


def test_kmeans_assign_ties_go_low(spark):
    points = spark.createDataFrame([("p", [1.0, 1.0])], "item_id string, features array<double>")
    row = kmeans_assign(points, [[0.0, 1.0], [2.0, 1.0], [1.0, 0.0]]).first()
    assert row.cluster_id == 0 and row.distance == pytest.approx(1.0)


def test_sinks_round_trip(spark, tmp_path):
    # Made-up rows with a null and a bag, written and read back.
    rows = spark.createDataFrame([("b1", 4.5), ("b2", None)], "business_id string, avg_stars double")
    sink_delimited(rows, str(tmp_path / "tsv"))
    back = scan_result(spark, str(tmp_path / "tsv"), rows.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, rows.collect()), key=repr)
    with pytest.raises(Exception):
        sink_delimited(rows, str(tmp_path / "tsv"))
    bags = spark.createDataFrame([("b1", [("r1", "u1", "b1", 4.0)], [])],
                                 f"business_id string, reviews array<struct<{REVIEWS.simpleString()[7:-1]}>>, "
                                 "empty array<string>")
    sink_nested(bags, str(tmp_path / "nested"))
    assert spark.read.text(str(tmp_path / "nested")).first().value == "b1\t{(r1,u1,b1,4.0)}\t{}"


def test_vectors_round_trip_keeps_short_rows(spark, tmp_path):
    # Made-up vector lines, one of them truncated.
    (tmp_path / "v").mkdir()
    (tmp_path / "v" / "part.txt").write_text("1 1.0 2.5 0\n2 3\n")
    got = {r.item_id: r.features for r in scan_vectors(spark, str(tmp_path / "v")).collect()}
    assert got == {"1": [1.0, 2.5, 0.0], "2": [3.0]}


def test_command_line_runs_a_job(spark, data_root, tmp_path):
    from rateweave.__main__ import main, resolve
    from rateweave.plans import ranking
    assert resolve("ranking.top_rated") is ranking.top_rated_job
    out = str(tmp_path / "top")
    main(["ranking.top_rated", f"{data_root}/sf0.001", "--out", out, "--param", "k=3"])
    assert spark.read.parquet(out).count() == 3
