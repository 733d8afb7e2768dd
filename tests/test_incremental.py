"""Incremental jobs: batching, restarts and replays never change the final tables."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from rxwatch.operators import payments as pay_ops
from rxwatch.operators.providers import chosen_profiles, provider_drug_stats
from rxwatch.sources import tables
from rxwatch.streaming import jobs, labels


def _chunked_copy(spark, source_path: str, n_files: int) -> str:
    """Write the rows of a table as n files in a fresh folder, in source order."""
    folder = tempfile.mkdtemp(prefix="rxwatch-stream-src-")
    df = spark.read.parquet(source_path)
    indexed = df.withColumn("_i", F.monotonically_increasing_id())
    # A global window is fine here: the test tables are a few thousand rows.
    ordered = indexed.withColumn("_chunk", F.floor(F.percent_rank().over(Window.orderBy("_i")) * n_files))
    for k in range(n_files):
        part = ordered.where(F.least(F.col("_chunk"), F.lit(n_files - 1)) == k).drop("_i", "_chunk")
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"chunk_{k:03d}"))
    return folder


def _flatten(spark, folder: str) -> str:
    """Move part files into one folder level so the file stream sees them as arriving files."""
    flat = tempfile.mkdtemp(prefix="rxwatch-stream-flat-")
    for k, name in enumerate(sorted(os.listdir(folder))):
        sub = os.path.join(folder, name)
        for f in sorted(os.listdir(sub)):
            if f.endswith(".parquet"):
                os.link(os.path.join(sub, f), os.path.join(flat, f"{k:03d}_{f}"))
    return flat


def test_payment_totals_survive_restart(spark, small_dir):
    src = _flatten(spark, _chunked_copy(spark, tables.table_path(small_dir, "payments"), 4))
    run = tempfile.mkdtemp(prefix="rxwatch-stream-run-")
    out, ckpt = f"{run}/totals", f"{run}/ckpt"
    files = sorted(os.listdir(src))
    staged = tempfile.mkdtemp(prefix="rxwatch-stream-staged-")
    # First run sees half of the files, the restart sees the rest.
    for f in files[:2]:
        os.link(os.path.join(src, f), os.path.join(staged, f))
    jobs.payment_totals_stream(spark, staged, out, ckpt)
    for f in files[2:]:
        os.link(os.path.join(src, f), os.path.join(staged, f))
    got = jobs.payment_totals_stream(spark, staged, out, ckpt)
    jobs.payment_totals_stream(spark, staged, out, ckpt)
    want = pay_ops.payment_totals(tables.read_payments(spark, tables.table_path(small_dir, "payments")))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_provider_stats_stream_matches_batch(spark, small_dir):
    src = _flatten(spark, _chunked_copy(spark, tables.table_path(small_dir, "prescriptions"), 3))
    run = tempfile.mkdtemp(prefix="rxwatch-stream-run-")
    got = jobs.provider_stats_stream(spark, src, f"{run}/s", f"{run}/c")
    want = provider_drug_stats(tables.read_prescriptions(spark, tables.table_path(small_dir, "prescriptions")))
    cols = want.columns
    g = {r["npi"]: tuple(round(r[c], 6) if r[c] is not None else None for c in cols) for r in got.collect()}
    w = {r["npi"]: tuple(round(r[c], 6) if r[c] is not None else None for c in cols) for r in want.collect()}
    assert g == w


def test_provider_payments_stream_matches_link(spark, small_dir):
    src = _flatten(spark, _chunked_copy(spark, tables.table_path(small_dir, "payments"), 3))
    run = tempfile.mkdtemp(prefix="rxwatch-stream-run-")
    rx = tables.read_prescriptions(spark, tables.table_path(small_dir, "prescriptions"))
    profiles = chosen_profiles(rx)
    got = {r["npi"]: r["total_payment_sum"] for r in
           jobs.provider_payments_stream(spark, src, profiles, f"{run}/t", f"{run}/c").collect()}
    totals = pay_ops.payment_totals(tables.read_payments(spark, tables.table_path(small_dir, "payments")))
    want = {r["npi"]: r["total_payment_sum"] for r in pay_ops.link_payments(profiles, totals).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert (got[k] is None) == (want[k] is None)
        if want[k] is not None:
            assert abs(got[k] - want[k]) < 1e-6


def test_label_upsert_replay_and_order(spark, small_dir):
    rx = tables.read_prescriptions(spark, tables.table_path(small_dir, "prescriptions"))
    source = spark.read.parquet(tables.table_path(small_dir, "exclusions"))
    batches = labels.monthly_batches(source)
    months = sorted(r["month"] for r in batches.select("month").distinct().collect())
    forward = tempfile.mkdtemp(prefix="rxwatch-labels-")
    labels.initialize(spark, rx, forward)
    for m in months[:5]:
        labels.merge_batch(spark, forward, batches.where(F.col("month") == m))
    version = labels.current_version(spark, forward)
    labels.merge_batch(spark, forward, batches.where(F.col("month") == months[0]))
    assert labels.current_version(spark, forward) == version
    labels.merge_batch(spark, forward, batches)
    backward = tempfile.mkdtemp(prefix="rxwatch-labels-")
    labels.initialize(spark, rx, backward)
    half = len(months) // 2
    labels.merge_batch(spark, backward, batches.where(F.col("month") >= months[half]))
    labels.merge_batch(spark, backward, batches.where(F.col("month") < months[half]))
    a = labels.read_labels(spark, forward)
    b = labels.read_labels(spark, backward)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert labels.last_merged_month(spark, forward) == months[-1]
    listed = source.where("NPI <> 0").select(F.col("NPI").alias("npi")).join(rx.select("npi").distinct(), "npi")
    assert a.where("is_fraud = 1").count() == listed.distinct().count()
    assert a.agg(F.sum("exclusion_rows")).first()[0] == listed.count()
