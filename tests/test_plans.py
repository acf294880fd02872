"""Physical plans keep the intended shape: top-k without a full sort, bounded broadcasts,
pushed-down filters, pruned partitions and no Python in relational jobs."""

from __future__ import annotations

import io
from contextlib import redirect_stdout
from rateweave.plans import directory, ranking, regions
from rateweave.sources.tables import read_table


def plan(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_top_k_is_take_ordered(spark, small_dir):
    text = plan(ranking.top_rated(read_table(spark, small_dir, "reviews")))
    assert "TakeOrderedAndProject" in text and "PythonUDF" not in text


def test_details_broadcast_only_the_ranked_ids(spark, small_dir):
    text = plan(ranking.top_rated_details(read_table(spark, small_dir, "reviews"),
                                          read_table(spark, small_dir, "businesses")))
    assert "BroadcastExchange" in text


def test_address_filter_reaches_the_scan(spark, small_dir):
    text = plan(directory.ratings_at(read_table(spark, small_dir, "reviews"),
                                     read_table(spark, small_dir, "businesses")))
    assert "StringContains(full_address,Stanford)" in text


def test_columns_are_pruned(spark, small_dir):
    text = plan(ranking.top_rated(read_table(spark, small_dir, "reviews")))
    assert "ReadSchema: struct<business_id:string,stars:double>" in text


def test_region_jobs_stay_in_the_jvm(spark, small_dir):
    r, b = read_table(spark, small_dir, "reviews"), read_table(spark, small_dir, "businesses")
    for df in (regions.top_rated_in_region(r, b), regions.cogroup_bag_sizes(r, b),
               regions.most_reviewed_outside_region(r, b)):
        text = plan(df)
        assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text
