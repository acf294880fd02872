"""The business listing from text files, and the substring join of two tables."""

from __future__ import annotations

import random

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from rateweave.operators.relational import join_containing
from rateweave.plans.listing import refresh_business_listing


def test_listing_from_text_lines(spark, tmp_path):
    # Made-up lines, some of them broken on purpose.
    (tmp_path / "directory.txt").write_text(
        "b1^1 Main St^List(Bars)\nb1 ^2 Main St\nb2^^\nb3^Ä Str^List()\n\n^no id^List()\n", encoding="utf-8")
    (tmp_path / "reviews.txt").write_text(
        "r1^u1^b1^4.0\nr1^u1^b1^4.0\nr2^u2^ b1^1\nr3^u1^b3^\nr4^u1^b3^many\nr5^u1^unknown^5\nr6^u1\nr7^u1^b3^2^x\n")
    tables = refresh_business_listing(spark, str(tmp_path / "directory.txt"), str(tmp_path / "reviews.txt"))
    assert {tuple(r) for r in spark.table(tables.listing).collect()} == {
        ("b1", "2 Main St", None, 2, 2.5), ("b2", None, None, 0, None), ("b3", "Ä Str", "List()", 0, None)}
    assert {tuple(r) for r in spark.table(tables.quarantine).collect()} == {
        ("field_count", "r3^u1^b3^"), ("stars_format", "r4^u1^b3^many"), ("field_count", "r6^u1"), ("field_count", "r7^u1^b3^2^x")}


def test_review_lines_are_read_once_and_all_unusable_ones_kept(spark, tmp_path, monkeypatch):
    plans = []
    for name in ("parquet", "saveAsTable"):
        def write(self, *given, real=getattr(DataFrameWriter, name), **named):
            plans.append(self._df._jdf.queryExecution().executedPlan().toString())
            return real(self, *given, **named)
        monkeypatch.setattr(DataFrameWriter, name, write)
    (tmp_path / "directory.txt").write_text("b1^1 Main St^List(Bars)\n")
    # Made-up lines: equal unusable ones, an empty one, and a review whose ids are blank.
    lines = ["r1^u1^b1^4", "r1^u1^b1^2", "broken", "broken", "", "r2^u1^b1^x", "r2^u1^b1^x", " ^u1^ ^5"]
    (tmp_path / "reviews.txt").write_text("\n".join(lines) + "\n")
    tables = refresh_business_listing(spark, str(tmp_path / "directory.txt"), str(tmp_path / "reviews.txt"))
    assert sum(plan.count("FileScan text") for plan in plans) == 2  # one for each file
    assert [tuple(r) for r in spark.table(tables.listing).collect()] == [("b1", "1 Main St", "List(Bars)", 1, 4.0)]
    assert sorted(tuple(r) for r in spark.table(tables.quarantine).collect()) == [
        ("field_count", ""), ("field_count", "broken"), ("field_count", "broken"),
        ("stars_format", "r2^u1^b1^x"), ("stars_format", "r2^u1^b1^x")]
    (tmp_path / "none.txt").write_text("")
    tables = refresh_business_listing(spark, str(tmp_path / "directory.txt"), str(tmp_path / "none.txt"))
    assert [tuple(r) for r in spark.table(tables.listing).collect()] == [("b1", "1 Main St", "List(Bars)", 0, None)]
    assert spark.table(tables.quarantine).count() == 0


def test_substring_join_matches_a_loop(spark):
    rng = random.Random(6)
    letters = "aabbcé🙂 "
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 25))) for _ in range(300)] + [None, "", "ab" * 3000]
    parts = ["".join(rng.choices(letters, k=rng.randint(0, 6))) for _ in range(200)] + [None, "ab", "ab", "zzz", "abababababab"]
    left = spark.createDataFrame(list(enumerate(texts)), "text_id int, text string")
    right = spark.createDataFrame(list(enumerate(parts)), "part_id int, part string")
    found = join_containing(left, "text", right, "part")
    assert found.columns == ["text_id", "text", "part_id", "part"]
    assert sorted((r.text_id, r.part_id) for r in found.collect()) == sorted(
        (i, j) for i, text in enumerate(texts) for j, part in enumerate(parts) if text and part and part in text)
    assert join_containing(left, "text", right.where("part_id < 0"), "part").count() == 0


def test_many_search_texts_need_no_nested_loop(spark):
    texts = spark.range(20_000).select(F.concat(F.lit("title "), F.sha2(F.col("id").cast("string"), 256)).alias("text"))
    parts = spark.range(100_000).select(F.substring(F.sha2(F.col("id").cast("string"), 256), 11, 12).alias("part"))
    found = join_containing(texts, "text", parts, "part")
    assert "NestedLoop" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.count() == 20_000
