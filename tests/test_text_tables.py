"""Jobs give the same results from delimited text as from Parquet."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from rateweave.plans import ranking
from rateweave.sources.tables import SEPARATORS, read_table
from rateweave.sources.text import sink_delimited


@pytest.fixture(scope="module")
def text_dir(spark, data_root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("text-tables"))
    for name, separator in SEPARATORS.items():
        table = read_table(spark, f"{data_root}/sf0.001", name)
        if name == "item_vectors":
            table = table.select("item_id", F.array_join(F.col("features").cast("array<string>"), " "))
        sink_delimited(table, f"{folder}/{name}.txt", separator)
    return folder


@pytest.mark.parametrize("job", [ranking.top_rated_job, ranking.top_rated_details_job, ranking.top_rated_movies_job,
                                 ])
def test_text_and_parquet_agree(spark, data_root, text_dir, job):
    from_text = sorted(map(repr, job(spark, text_dir).collect()))
    assert from_text == sorted(map(repr, job(spark, f"{data_root}/sf0.001").collect())) and from_text


def test_a_missing_table_is_an_error(spark, tmp_path):
    with pytest.raises(AnalysisException):
        read_table(spark, str(tmp_path), "ratings")
