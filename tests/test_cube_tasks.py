"""The review cube's tasks grow in number, not in size."""

from __future__ import annotations

from rateweave.plans import cube


def test_cube_deals_reviewers_to_more_tasks_as_reviews_grow(spark, monkeypatch):
    monkeypatch.setattr(cube, "_TASK_PAIRS", 10)
    reviews = spark.createDataFrame([(f"b{i % 7}", f"u{i}", 4.0) for i in range(300)], "business_id string, user_id string, stars double")
    businesses = spark.createDataFrame([(f"b{i}", f"1 Road, S{i % 2} 1", "List(Food, Pets)") for i in range(7)],
                                       "business_id string, full_address string, categories string")
    result = cube.review_cube(reviews, businesses)
    assert "REPARTITION_BY_NUM, [plan_id" in result._jdf.queryExecution().toString() and ", 30), REPARTITION_BY_NUM" in (
        result._jdf.queryExecution().toString())
    rows = {(r.state, r.category): (r.n_businesses, r.n_reviews, r.n_users) for r in result.collect()}
    assert rows[None, None] == rows[None, "Food"] == (7, 300, 300) and len(rows) == 9
