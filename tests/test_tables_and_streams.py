"""Keyed-table laws and streaming restarts."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from rateweave.operators import keyed as keyed_operators
from rateweave.operators.keyed import create_namespace, namespace_drop, table_create, table_upsert
from rateweave.sources.schemas import REVIEWS
from rateweave.sources.tables import read_table
from tests.oracle import canonical


def rows_of(df):
    return canonical(df.collect())


@pytest.mark.parametrize("partition_by", [None, "stars"])
def test_stopped_merge_leaves_the_table_and_can_be_repeated(spark, monkeypatch, partition_by):
    namespace = create_namespace(spark)
    name = table_create(spark, f"{namespace}.reviews", REVIEWS, ["user_id", "business_id"], partition_by)
    columns = spark.table(name).columns
    table_upsert(spark, name, spark.createDataFrame([("r1", "u1", "b1", 1.0), ("r2", "u2", "b1", 2.0)], REVIEWS), ["review_id"])
    before = rows_of(spark.table(name))
    updates = spark.createDataFrame([("r3", "u1", "b1", 5.0)], REVIEWS)

    failing = updates.withColumn("stars", F.raise_error(F.lit("stopped while writing")).cast("double"))
    with pytest.raises(Exception, match="stopped while writing"):
        table_upsert(spark, name, failing, ["review_id"])
    assert rows_of(spark.table(name)) == before

    def stop(*_):
        raise RuntimeError("stopped before the switch")
    with monkeypatch.context() as patched:
        patched.setattr(keyed_operators, "_point_to", stop)
        with pytest.raises(RuntimeError):
            table_upsert(spark, name, updates, ["review_id"])
    assert rows_of(spark.table(name)) == before

    table_upsert(spark, name, updates, ["review_id"])
    assert spark.table(name).columns == columns
    assert rows_of(spark.table(name).select(*REVIEWS.names)) == [("r2", "u2", "b1", 2.0), ("r3", "u1", "b1", 5.0)]
    assert rows_of(spark.table(name).where("stars = 5").select("review_id")) == [("r3",)]
    namespace_drop(spark, namespace)


def _split_feed(source: str, target) -> list[str]:
    """Write the feed as three files; the third repeats some early lines, as a redelivery would."""
    con = duckdb.connect()
    batches = [r[0] for r in con.execute(f"SELECT DISTINCT batch_id FROM '{source}' ORDER BY 1").fetchall()]
    files = []
    for i, chunk in enumerate((batches[:1], batches[1:2], batches[2:])):
        listed = ",".join(str(b) for b in chunk) or "NULL"
        extra = f" UNION ALL SELECT * FROM '{source}' WHERE batch_id = {batches[0]} AND line_no % 10 = 0" if i == 2 else ""
        path = str(target / f"review_feed_{i}.parquet")
        con.execute(f"COPY (SELECT * FROM '{source}' WHERE batch_id IN ({listed}){extra}) TO '{path}' (FORMAT parquet)")
        files.append(path)
    return files


@pytest.fixture()
def staged_feed(small_dir, tmp_path):
    staged = tmp_path / "staged"
    staged.mkdir()
    files = _split_feed(f"{small_dir}/review_feed.parquet", staged)
    live = tmp_path / "live"
    live.mkdir()
    return files, live
