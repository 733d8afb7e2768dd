"""Jobs over tables without rows."""

from __future__ import annotations

import pytest

from rxwatch.llm import queries, toxicity


@pytest.fixture(scope="module")
def empty_dir(spark, small_dir, tmp_path_factory):
    path = tmp_path_factory.mktemp("empty")
    for name in ("documents", "labels", "pages", "benchmark"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").limit(0).write.parquet(f"{path}/{name}.parquet")
    return str(path)


@pytest.mark.parametrize("job", [queries.balanced_shards, queries.quality_verdicts, queries.url_verdicts, queries.page_texts, queries.benchmark_leaks,
                                 queries.packed_documents, queries.filter_order_audit])
def test_an_empty_table_gives_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).count() == 0


def test_without_graded_documents_nothing_is_severe(spark):
    none = spark.createDataFrame([], "doc_id long, text string, grade int")
    model = toxicity.SeverityModel.fit(none)
    assert toxicity.with_severity(none.drop("grade"), model).count() == 0
    assert model.severity("any text") < 1e-9
