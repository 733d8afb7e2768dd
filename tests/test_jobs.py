"""End-to-end jobs on the smallest tables: written outputs, laws and invariants."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F
from rxwatch.plans import features, providers
from rxwatch.schemas import CLUSTER_FEATURES
from rxwatch.plans.providers import LABELED_PROVIDERS_SQL, build_labeled_providers
from rxwatch.sources.csv_export import write_csv_folder
from tests.support import assert_same_rows, duck_for


def test_labeled_providers_job_overwrites(spark, small_dir):
    out = tempfile.mkdtemp(prefix="rxwatch-job-") + "/labeled"
    first = providers.build_labeled_providers(spark, small_dir, out).count()
    second = providers.build_labeled_providers(spark, small_dir, out).count()
    assert first == second == spark.read.parquet(out).select("npi").distinct().count()


def test_split_never_depends_on_labels_or_partitioning(spark, small_dir):
    split = features.train_valid_split(spark, small_dir)
    again = split.repartition(7).select("npi", "split")
    assert split.select("npi", "split").exceptAll(again).count() == 0
    share = split.where("split = 'valid'").count() / split.count()
    assert 0.15 < share < 0.45


def test_flipping_validation_labels_changes_no_feature(spark, small_dir):
    from rxwatch.operators.feature_tables import build_feature_tables
    from rxwatch.plans import inputs
    rx, pay, excl = (inputs.prescriptions(spark, small_dir), inputs.payments(spark, small_dir),
                     inputs.exclusions(spark, small_dir))
    base = build_feature_tables(rx, pay, excl).features
    valid_ids = base.where("split = 'valid'").select("npi")
    # Invented exclusions: every validation provider is listed, every listed one dropped.
    flipped = (excl.join(valid_ids, "npi", "left_anti")
               .unionByName(valid_ids.select("npi", F.lit("X").alias("excltype"))))
    other = build_feature_tables(rx, pay, flipped).features
    cols = [c for c in base.columns if c != "is_fraud"]
    assert base.select(*cols).exceptAll(other.select(*cols)).count() == 0


def test_labeled_providers_are_the_same_from_csv_files(spark, small_dir, tmp_path):
    for name in ("prescriptions", "payments", "exclusions"):
        table = spark.read.parquet(f"{small_dir}/{name}.parquet")
        write_csv_folder(table.select(*reversed(table.columns)).repartition(3), f"{tmp_path}/{name}.csv")
    found = build_labeled_providers(spark, str(tmp_path), f"{tmp_path}/labeled", fmt="csv")
    assert_same_rows(found, duck_for(small_dir).execute(LABELED_PROVIDERS_SQL))
