"""Screens for reviewers against reference SQL, hand-computed cases and brute force."""

from __future__ import annotations

import os
from datetime import datetime

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from rxwatch.operators import payer_summaries, peers
from rxwatch.plans import inputs


def test_lines_that_differ_in_where_a_null_stands_are_two(spark, sf_dir, tmp_path):
    line = spark.read.parquet(os.path.join(sf_dir, "prescriptions.parquet")).limit(1)
    one, other = (line.withColumns({a: F.lit("x"), b: F.lit(None).cast("string")}) for a, b in (
        ("nppes_provider_city", "nppes_provider_state"), ("nppes_provider_state", "nppes_provider_city")))
    one.unionByName(other).unionByName(one).write.parquet(str(tmp_path / "prescriptions.parquet"))
    assert inputs.distinct_prescriptions(spark, str(tmp_path)).count() == 2


def test_quarters_from_stored_months(spark, sf_dir, tmp_path):
    payments = inputs.payments_by_payer(spark, sf_dir)
    path = f"{tmp_path}/months"
    payer_summaries.store_months(payments, path)
    # A month that is run again, alone, replaces its own summaries.
    may = (F.col("paid_at") >= datetime(2017, 5, 1)) & (F.col("paid_at") < datetime(2017, 6, 1))
    payer_summaries.store_months(payments.where(may), path)
    found = {(r["payer"], r["quarter"]): r for r in payer_summaries.quarters(spark, path).collect()}
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    exact = con.execute(f"""SELECT Applicable_Manufacturer_or_Applicable_GPO_Making_Payment_Name, date_trunc('quarter', Date_of_Payment)::DATE,
        count(*), sum(Total_Amount_of_Payment_USDollars)::DOUBLE,
        count(DISTINCT (Physician_First_Name, Physician_Last_Name, Recipient_City, Recipient_State)), list(Total_Amount_of_Payment_USDollars::DOUBLE)
        FROM '{sf_dir}/payments.parquet' GROUP BY 1, 2""").fetchall()
    assert len(exact) == len(found)
    for payer, quarter, n, total, recipients, amounts in exact:
        row = found[payer, quarter]
        assert row["payment_count"] == n and abs(row["total_payment_sum"] - total) < 1e-6 * max(1, abs(total))
        assert abs(row["recipients"] - recipients) <= max(1, 0.05 * recipients)
        amounts = np.sort(amounts)
        low, high = np.searchsorted(amounts, row["median_payment"]), np.searchsorted(amounts, row["median_payment"], "right")
        middle, off = -(-n // 2), max(1, 0.01 * n)
        assert low < high and low + 1 - off <= middle <= high + off


def test_nearest_peers_against_brute_force(spark, monkeypatch):
    r = np.random.default_rng(1)
    values = np.concatenate([r.normal(size=(2500, 11)) * np.linspace(2, 0.2, 11), np.zeros((900, 11))])
    points = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(values)], "npi long, point array<double>")
    monkeypatch.setattr(peers, "LEAF", 300)
    found = peers.nearest_peers(points).toPandas().sort_values(["npi", "rank"])
    assert len(found) == 10 * len(values) and (found["npi"] != found["peer_npi"]).all()
    assert not found.duplicated(["npi", "peer_npi"]).any()
    exact = np.sqrt(((values[:, None] - values[None]) ** 2).sum(axis=2))
    got = found["distance"].to_numpy().reshape(-1, 10)
    assert np.allclose(got.ravel(), exact[found["npi"], found["peer_npi"]]) and (np.diff(got) >= 0).all()
    np.fill_diagonal(exact, np.inf)
    assert np.mean(got <= np.partition(exact, 9)[:, 9:10] + 1e-12) >= 0.9


def test_few_providers_have_all_others_as_peers(spark):
    points = spark.createDataFrame([(k, [float(k)]) for k in range(4)], "npi long, point array<double>")
    assert peers.nearest_peers(points).where("npi = 0").select("peer_npi").collect() == [(1,), (2,), (3,)]
    assert peers.nearest_peers(points.limit(1)).count() == 0


def test_peers_found_in_the_leaves_are_dealt_out_once(spark):
    points = spark.createDataFrame([(k, [float(k)]) for k in range(4)], "npi long, point array<double>")
    plan = peers.nearest_peers(points)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(npi") == 1
