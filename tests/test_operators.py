"""Hand-sized cases for the operators: exact expected values on tiny invented inputs."""

from __future__ import annotations

import math
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxwatch.operators import drugs, features, labels, payments, providers
from rxwatch.sources import tables

PRESCRIPTION_SCHEMA = ("npi bigint, nppes_provider_last_org_name string, nppes_provider_first_name string, "
                       "nppes_provider_city string, nppes_provider_state string, specialty_description string, "
                       "drug_name string, generic_name string, total_claim_count bigint, total_day_supply bigint, "
                       "total_drug_cost decimal(18,2)")


@pytest.fixture(scope="module")
def tiny(spark):
    # Invented providers, payments and exclusions, sized to check each rule by hand.
    rx = spark.createDataFrame([
        (1, "LEE", "ANN", "AUSTIN", "TX", "Cardiology", "D1", "G1", 11, 30, Decimal("9")),
        (1, "LEE", "ANN", "AUSTIN", "TX", "Cardiology", "D2", "G2", 21, 90, Decimal("99")),
        (2, "LEE", "ANN", "AUSTIN", "TX", "Oncology", "D1", "G1", 12, 60, Decimal("50")),
        (3, "RAY", "BOB", "RENO", "NV", "Cardiology", "D1", "G1", 11, 30, Decimal("10")),
        (3, "RAY", "BOB", "RENO", "NV", "Cardiology", "D1", "G9", 13, 30, Decimal("20")),
        (4, "CLINIC", None, "RENO", "NV", None, "D2", "G2", 11, None, Decimal("5")),
    ], PRESCRIPTION_SCHEMA)
    pay = spark.createDataFrame([
        ("ANN", "LEE", "AUSTIN", "TX", Decimal("90")), ("ANN", "LEE", "AUSTIN", "TX", Decimal("9")),
        ("Bob", "Ray", "Reno", "NV", Decimal("100")), (None, "CLINIC", "RENO", "NV", Decimal("7")),
    ], "first_name string, last_name string, city string, state string, total_payment decimal(18,2)")
    excl = spark.createDataFrame([(3, "A"), (3, "B"), (0, "A"), (9, "A")], "npi bigint, excltype string")
    return rx, pay, excl


def test_labeled_providers_by_hand(tiny):
    rx, pay, excl = tiny
    rows = {r["npi"]: r for r in labels.labeled_providers(rx, pay, excl).collect()}
    assert len(rows) == 4
    assert (rows[1]["total_drug_cost_sum"], rows[1]["total_drug_cost_mean"], rows[1]["total_drug_cost_max"]) == (108, 54, 99)
    assert rows[1]["total_payment_sum"] == 99 and rows[2]["total_payment_sum"] == 99
    assert rows[3]["is_fraud"] == 1 and rows[3]["total_payment_sum"] == 0
    assert rows[4]["total_day_supply_sum"] == 0 and rows[4]["total_payment_sum"] == 0
    norm = {r["npi"]: r for r in labels.labeled_providers(rx, pay, excl, normalize_keys=True).collect()}
    assert norm[3]["total_payment_sum"] == 100
    fan = labels.labeled_providers_fanout(rx, pay, excl)
    assert fan.where("npi = 3").count() == 2


def test_conflicting_profile_keeps_one_row(spark, tiny):
    rx, pay, excl = tiny
    moved = rx.withColumn("nppes_provider_city", F.when((F.col("npi") == 1) & (F.col("drug_name") == "D2"),
                                                        F.lit("DALLAS")).otherwise(F.col("nppes_provider_city")))
    out = labels.labeled_providers(moved, pay, excl).where("npi = 1").collect()
    assert len(out) == 1 and out[0]["city"] == "AUSTIN"
    assert labels.labeled_providers_fanout(moved, pay, excl).where("npi = 1").count() == 2


def test_refund_makes_log_null_then_zero(spark, tiny):
    rx, pay, excl = tiny
    refund = pay.unionByName(spark.createDataFrame([("ANN", "LEE", "AUSTIN", "TX", Decimal("-200"))], pay.schema))
    lab = labels.labeled_providers(rx, refund, excl)
    logged = features.log_features(lab).where("npi = 1").first()
    assert lab.where("npi = 1").first()["total_payment_sum"] == -101
    assert logged["total_payment_sum"] is None
    assert features.base_features(lab).where("npi = 1").first()["total_payment_sum"] == 0


def test_spread_is_taken_after_log(tiny):
    rx, pay, excl = tiny
    row = features.spread_features(labels.labeled_providers(rx, pay, excl)).where("npi = 1").first()
    assert math.isclose(row["drug_max_mean"], math.log10(100) - math.log10(55), rel_tol=1e-9)
    assert round(row["drug_max_mean"], 6) == 0.259637


def test_ttest_example(spark):
    rows = [(1, "D", 0, v) for v in (1, 2, 3, 4)] + [(2, "D", 1, v) for v in (4, 6, 8)]
    facts = spark.createDataFrame(rows, "npi bigint, drug_name string, is_fraud int, total_claim_count bigint")
    facts = facts.withColumns({"total_drug_cost": F.col("total_claim_count").cast("decimal(18,2)"),
                               "total_day_supply": F.col("total_claim_count")})
    out = drugs.drug_ttests(facts).where("measure = 'total_claim_count'").first()
    assert round(out["t_stat"], 6) == -2.841993
    assert round(out["p_value"], 6) == 0.036162


def test_ttest_edge_cases(spark):
    def run(a, b):
        rows = [(1, "D", 0, v) for v in a] + [(2, "D", 1, v) for v in b]
        df = spark.createDataFrame(rows, "npi bigint, drug_name string, is_fraud int, total_claim_count bigint")
        df = df.withColumns({"total_drug_cost": F.lit(None).cast("decimal(18,2)"),
                             "total_day_supply": F.col("total_claim_count")})
        return {r["measure"]: r for r in drugs.drug_ttests(df).collect()}
    assert run([1, 2, 3], [4, 5]) == {}
    same = run([5, 5, 5], [5, 5, 5])["total_claim_count"]
    assert same["p_value"] is None and same["t_stat"] is None
    apart = run([5, 5, 5], [7, 7, 7])["total_claim_count"]
    assert apart["p_value"] == 0.0 and apart["t_stat"] is None
    assert run([5, 5, 5], [7, 7, 7])["total_drug_cost"]["p_value"] is None


def test_student_t_critical_values(spark):
    from rxwatch.functions.stats import student_t_two_sided_p
    df = spark.createDataFrame([(2.776445, 4.0), (2.228139, 10.0)], "t double, nu double")
    ps = [round(r[0], 6) for r in df.select(student_t_two_sided_p(F.col("t"), F.col("nu"))).collect()]
    assert ps == [0.05, 0.05]


def test_drug_summary_and_first_value(spark, tiny):
    rx, _, _ = tiny
    sig = spark.createDataFrame([("D1", "total_drug_cost", 0.01, "D1_total_drug_cost"),
                                 ("D2", "total_drug_cost", 0.01, "D2_total_drug_cost")],
                                "drug_name string, measure string, p_value double, feature string")
    first = drugs.first_drug_value(providers.drug_facts(rx))
    assert first.where("npi = 3").first()["total_drug_cost"] == Decimal("10.00")
    selected = drugs.selected_drug_values(first, sig)
    summary = {r["npi"]: r for r in drugs.drug_summary_features(selected, rx.select("npi").distinct()).collect()}
    assert round(summary[1]["drug_mean"], 6) == 1.740363
    assert round(summary[1]["drug_sum"], 6) == 2.037426
    assert summary[1]["drug_variance"] == 4050
    assert round(summary[3]["drug_sum"], 6) == 1.041393 and summary[3]["drug_variance"] is None
    only_d2 = drugs.selected_drug_values(first, sig.where("drug_name = 'D2'"))
    s2 = {r["npi"]: r for r in drugs.drug_summary_features(only_d2, rx.select("npi").distinct()).collect()}
    assert s2[2]["drug_mean"] is None and s2[2]["drug_sum"] == 0 and s2[2]["drug_variance"] is None
    pivot = {r["npi"]: r["drug_features"] for r in
             drugs.drug_feature_pivot(only_d2, rx.select("npi").distinct()).collect()}
    assert pivot[2] == {} and pivot[1] == {"D2_total_drug_cost": 99.0}


def test_describe_quartiles_interpolate(spark):
    vals = [(i, "f", float(v)) for i, v in enumerate([1, 2, 3, 4, 10])]
    df = spark.createDataFrame(vals, "npi bigint, feature string, value double")
    row = drugs.describe_features(df, buckets=2).first()
    assert (row["min"], row["q25"], row["q50"], row["q75"], row["max"]) == (1, 2, 3, 4, 10)
    vals = [(i, "g", float(v)) for i, v in enumerate([1, 2, 3, 4])]
    row = drugs.describe_features(spark.createDataFrame(vals, df.schema), buckets=3).first()
    assert (row["q25"], row["q50"], row["q75"]) == (1.75, 2.5, 3.25)


def test_scaler_uses_population_std(spark):
    df = spark.createDataFrame([(i, "train", 0, float(v)) for i, v in enumerate([1, 2, 3])],
                               "npi bigint, split string, is_fraud int, x double")
    out = sorted(r["x"] for r in features.standard_scale(df, ["x"]).collect())
    assert [round(v, 6) for v in out] == [-1.224745, 0.0, 1.224745]


METRIC_LABELS = [0, 0, 0, 0, 1, 1, 1, 0]
METRIC_SCORES = [.1, .2, .4, .6, .4, .7, .9, .5]


def test_providers_read_the_lines_once(spark, small_dir):
    lines = tables.read_prescriptions(spark, tables.table_path(small_dir, "prescriptions"))
    plan = providers.providers(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1 and "Join" not in plan


def test_ranked_payments_numeric_order(spark):
    totals = spark.createDataFrame([("A", "X", "C", "S", 99.0), ("B", "Y", "C", "S", 100.0), ("C", "Z", "C", "S", 100.0)],
                                   "first_name string, last_name string, city string, state string, total_payment_sum double")
    out = [(r["rank"], r["last_name"]) for r in payments.ranked_payments(totals, 2).orderBy("rank").collect()]
    assert out == [(1, "Y"), (2, "Z")]


def test_correlation_uses_rows_where_both_are_present(spark):
    import pandas as pd
    rows = [("train", 1.0, 2.0, 5.0, None), ("train", 2.0, None, 5.0, 1.0), ("train", 3.0, 7.0, 5.0, None),
            ("train", None, 1.0, 5.0, None), ("train", 5.0, 3.0, 5.0, None), ("train", 4.0, 8.0, 5.0, None),
            ("valid", 100.0, -100.0, 1.0, 9.0)]
    df = spark.createDataFrame(rows, "split string, a double, b double, c double, d double")
    got = {(r["column_a"], r["column_b"]): r["r"] for r in features.correlation_matrix(df, ["a", "b", "c", "d"]).collect()}
    train = pd.DataFrame([r[1:] for r in rows if r[0] == "train"], columns=["a", "b", "c", "d"])
    want = train.corr()
    assert len(got) == 16
    for (x, y), r in got.items():
        expected = want.loc[x, y]
        if pd.isna(expected):
            assert r is None, (x, y)
        else:
            assert r == pytest.approx(expected, abs=1e-12), (x, y)


def test_drilldown_stacks_both_label_slices_with_duplicates(spark):
    # Two lines of provider 2 are identical on purpose: a union keeps both.
    facts = spark.createDataFrame(
        [(1, "A", 5.0, 0), (2, "A", 7.0, 1), (2, "A", 7.0, 1), (3, "B", 1.0, 0), (4, "C", 2.0, 1)],
        "npi bigint, drug_name string, total_drug_cost double, is_fraud int")
    significant = spark.createDataFrame(
        [("A", "total_drug_cost"), ("B", "total_drug_cost"), ("C", "total_claim_count")],
        "drug_name string, measure string")
    got = sorted(tuple(r) for r in drugs.drug_drilldown(significant, facts, 0).select(*facts.columns).collect())
    slices = (facts.where((F.col("drug_name") == "A") & (F.col("is_fraud") == 0))
              .unionByName(facts.where((F.col("drug_name") == "A") & (F.col("is_fraud") == 1))))
    assert got == sorted(tuple(r) for r in slices.collect())
    assert len(got) == 3
    assert drugs.drug_drilldown(significant, facts, 3).count() == 0


def test_reader_binds_by_name_and_fails_on_missing(spark, tmp_path):
    path = str(tmp_path / "rx.csv")
    header = ["extra", "total_drug_cost", "npi", "nppes_provider_last_org_name", "nppes_provider_first_name",
              "nppes_provider_city", "nppes_provider_state", "specialty_description", "drug_name", "generic_name",
              "total_claim_count", "total_day_supply"]
    # Invented line: a quoted surname with a comma and quotes, and the text NA as a first name.
    line = ['z', '12.50', '7', '"LEE, ""A"""', 'NA', 'RENO', 'NV', '', 'D1', 'G1', '11', '30']
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(",".join(header) + "\n" + ",".join(line) + "\n")
    row = tables.read_prescriptions(spark, path, fmt="csv").first()
    assert row["npi"] == 7 and row["nppes_provider_last_org_name"] == 'LEE, "A"'
    assert row["nppes_provider_first_name"] == "NA" and row["specialty_description"] is None
    assert row["total_drug_cost"] == Decimal("12.50")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("npi,drug_name\n1,D\n")
    with pytest.raises(tables.MissingColumnsError):
        tables.read_prescriptions(spark, path, fmt="csv")


def test_lines_are_sorted_only_after_they_are_dealt_to_tasks(tiny):
    rx, _, _ = tiny
    facts = providers.drug_facts(rx)
    few = facts.select("drug_name", F.lit("total_drug_cost").alias("measure"), F.col("drug_name").alias("feature")).distinct()
    values = drugs.selected_drug_values(drugs.first_drug_value(drugs.facts_of_selected_drugs(facts, few)), few)
    plan = values._jdf.queryExecution().executedPlan().toString()
    lines = plan[plan.index("Exchange hashpartitioning(npi"):]
    assert "Sort" in plan and "Sort" not in lines
    assert "hashpartitioning(drug_name" not in plan.split("BroadcastExchange")[0]
