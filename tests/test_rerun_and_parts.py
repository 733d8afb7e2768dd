"""Incremental jobs over tables of one file or many, reruns with new rows, and exact edge cases."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from rxwatch.operators.drugs import drug_ttests
from rxwatch.plans import streams
from rxwatch.sources import csv_export
from rxwatch.sources.csv_export import read_csv_folder, write_csv_folder
from rxwatch.streaming import labels


@pytest.mark.parametrize("name", ["payment_totals_stream", "provider_payments_stream", "provider_stats_stream"])
def test_streams_read_tables_stored_as_parts(name, spark, small_dir, tmp_path):
    for table in ("payments", "prescriptions"):
        spark.read.parquet(f"{small_dir}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    job = getattr(streams, name)
    rows = lambda df: sorted(map(str, (tuple(round(v, 4) if isinstance(v, float) else v for v in r) for r in df.collect())))
    assert rows(job(spark, str(tmp_path))) == rows(job(spark, small_dir)) != []


def test_label_rerun_takes_new_providers_and_late_rows(spark, tmp_path):
    path, at = str(tmp_path / "labels"), datetime(2017, 3, 5)
    month = lambda *ids: spark.createDataFrame([(i, at, "2017-03") for i in ids], "npi bigint, excl_date timestamp, month string")
    providers = lambda *ids: spark.createDataFrame([(i,) for i in ids], "npi bigint")
    labels.initialize(spark, providers(1, 2), path)
    assert labels.merge_batch(spark, path, month(1, 3)) == labels.merge_batch(spark, path, month(1, 3))
    labels.initialize(spark, providers(1, 2, 3), path)
    labels.merge_batch(spark, path, month(1, 3, 2))
    assert {r["npi"]: r["exclusion_rows"] for r in labels.read_labels(spark, path).collect()} == {1: 1, 2: 1, 3: 1}


def test_equal_costs_have_no_t(spark):
    rows = [("D", k % 2, Decimal("0.10"), 11, 30) for k in range(7)]
    facts = spark.createDataFrame(rows, "drug_name string, is_fraud int, total_drug_cost decimal(18,2), "
                                        "total_claim_count long, total_day_supply long")
    found = drug_ttests(facts).collect()
    assert len(found) == 3 and all(v is None for r in found for c, v in r.asDict().items() if c.startswith(("t_", "p_")) or c in ("t", "p"))


def test_csv_keeps_spaces_and_empty_text(spark, tmp_path):
    rows = spark.createDataFrame([(1, " SMITH "), (2, ""), (3, None)], "id long, name string")
    write_csv_folder(rows, str(tmp_path / "out"))
    assert sorted(map(tuple, read_csv_folder(spark, str(tmp_path / "out"), rows.schema).collect())) == [(1, " SMITH "), (2, ""), (3, None)]


def test_csv_files_have_a_bounded_number_of_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_export, "FILE_ROWS", 4)
    rows = spark.range(10).coalesce(1)
    write_csv_folder(rows, str(tmp_path / "out"))
    assert len(list((tmp_path / "out").glob("part-*"))) == 3
    assert sorted(r["id"] for r in read_csv_folder(spark, str(tmp_path / "out"), rows.schema).collect()) == list(range(10))
