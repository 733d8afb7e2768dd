"""Drug-level tests and drug features.

Drug selection stays in long form: t-tests are one grouped aggregation of
labeled training lines, and features are (npi, feature, value) rows; a wide
table is built only on request (as a map column, since the set of selected
drugs depends on the data).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxwatch.functions.stats import student_t_two_sided_p
from rxwatch.functions.columns import log10p1
from rxwatch.operators.ordering import running_totals
from rxwatch.schemas import MEASURES

ALPHA = 0.05


def _named(facts: DataFrame) -> DataFrame:
    return facts.where(F.col("drug_name").isNotNull())


def distinct_drugs(train_facts: DataFrame) -> DataFrame:
    """Distinct non-null drug names of the training lines and their line counts."""
    return _named(train_facts).groupBy("drug_name").agg(F.count(F.lit(1)).alias("n_rows"))


def drug_label_groups(train_facts: DataFrame) -> DataFrame:
    """Training lines per (drug, label) present."""
    return (_named(train_facts).groupBy("drug_name", "is_fraud")
            .agg(F.count(F.lit(1)).alias("n_rows")))


def drugs_in_both_classes(train_facts: DataFrame) -> DataFrame:
    """Drugs with lines under both labels, with lines per label."""
    return (_named(train_facts).groupBy("drug_name")
            .agg(F.count_if(F.col("is_fraud") == 0).alias("n0"),
                 F.count_if(F.col("is_fraud") == 1).alias("n1"))
            .where((F.col("n0") > 0) & (F.col("n1") > 0)))


def drug_ttests(train_facts: DataFrame, min_rows: int = 2) -> DataFrame:
    """Two-sided pooled-variance t-test of label 0 against label 1 per drug and measure.

    A test needs more than ``min_rows`` lines under each label. Any null value
    among the pair's lines makes t and p null; zero pooled variance gives null
    t, and p = 0 when the means differ (null when they agree).
    """
    per_label = _named(train_facts).groupBy("drug_name", "is_fraud").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count(m).alias(f"c_{m}") for m in MEASURES],
        # Equal values have exactly their own mean and no variance; sums of doubles would round.
        *[F.when(F.min(m) == F.max(m), F.min(m).cast("double")).otherwise(F.avg(F.col(m).cast("double")))
          .alias(f"mean_{m}") for m in MEASURES],
        *[F.when((F.min(m) == F.max(m)) & (F.count(m) > 1), 0.0).otherwise(F.var_samp(F.col(m).cast("double")))
          .alias(f"var_{m}") for m in MEASURES])
    long = per_label.select(
        "drug_name", "is_fraud", "n",
        F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"c_{m}").alias("c"),
                                    F.col(f"mean_{m}").alias("mean"), F.col(f"var_{m}").alias("var"))
                           for m in MEASURES])))

    def side(label, col):
        return F.max(F.when(F.col("is_fraud") == label, F.col(col)))

    pairs = long.groupBy("drug_name", "measure").agg(
        side(0, "n").alias("n0"), side(1, "n").alias("n1"),
        side(0, "c").alias("c0"), side(1, "c").alias("c1"),
        side(0, "mean").alias("mean0"), side(1, "mean").alias("mean1"),
        side(0, "var").alias("v0"), side(1, "var").alias("v1"))
    tested = pairs.where((F.col("n0") > min_rows) & (F.col("n1") > min_rows))
    n0, n1 = F.col("n0").cast("double"), F.col("n1").cast("double")
    nu = n0 + n1 - 2
    s2 = ((n0 - 1) * F.col("v0") + (n1 - 1) * F.col("v1")) / nu
    complete = (F.col("c0") == F.col("n0")) & (F.col("c1") == F.col("n1"))
    t = F.when(complete & (s2 > 0),
               (F.col("mean0") - F.col("mean1")) / F.sqrt(s2 * (1 / n0 + 1 / n1)))
    out = tested.withColumns({"_nu": nu, "_s2": s2, "_complete": complete}).withColumn("t_stat", t)
    p = (F.when(~F.col("_complete"), F.lit(None).cast("double"))
         .when(F.col("_s2") == 0, F.when(F.col("mean0") == F.col("mean1"), F.lit(None).cast("double"))
               .otherwise(F.lit(0.0)))
         .otherwise(student_t_two_sided_p(F.col("t_stat"), F.col("_nu"))))
    return out.select(
        "drug_name", "measure", F.col("n0").cast("bigint"), F.col("n1").cast("bigint"),
        "mean0", "mean1", "t_stat", p.alias("p_value"))


def significant_drugs(ttests: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Pairs with p <= alpha (no multiple-test correction) and their feature names."""
    return (ttests.where(F.col("p_value").isNotNull() & (F.col("p_value") <= alpha))
            .select("drug_name", "measure", "p_value",
                    F.concat_ws("_", "drug_name", "measure").alias("feature")))


def drug_drilldown(significant: DataFrame, labeled_facts: DataFrame, n: int = 100) -> DataFrame:
    """All labeled lines of the drug in the n-th (0-based) significant pair by (drug, measure).

    The result is the drug's label-0 lines stacked on its label-1 lines with
    duplicates kept, i.e. the union of the two label slices, taken in one
    semi-join pass instead of two filtered scans. The ordered limit keeps at most n + 1 pairs; the chosen drug is a single
    row, so broadcasting it is safe.
    """
    top = significant.orderBy(F.col("drug_name").asc(), F.col("measure").asc()).limit(n + 1)
    pick = (top.agg(F.count(F.lit(1)).alias("k"),
                    F.max(F.struct("drug_name", "measure")).alias("last"))
            .where(F.col("k") == n + 1)
            .select(F.col("last.drug_name").alias("drug_name")))
    return labeled_facts.join(F.broadcast(pick), "drug_name", "left_semi").select(*labeled_facts.columns)


def first_drug_value(facts: DataFrame) -> DataFrame:
    """One line per (npi, drug): the first by generic name and the measures, nulls first.

    A struct minimum picks the line inside a plain aggregation. Spark sorts the
    lines for it, and few lines share a provider and drug, so they are dealt out
    by both first: each task then sorts its share of the lines once, however
    large the files are or however common a drug is.
    """
    key = F.struct("generic_name", "total_drug_cost", "total_claim_count", "total_day_supply")
    return (_named(facts).repartition("npi", "drug_name").groupBy("npi", "drug_name").agg(F.min(key).alias("_first"))
            .select("npi", "drug_name", "_first.generic_name", "_first.total_drug_cost",
                    "_first.total_claim_count", "_first.total_day_supply"))


def facts_of_selected_drugs(facts: DataFrame, significant: DataFrame) -> DataFrame:
    """The lines of drugs that have a significant pair, taken before the first-value step.

    The first value is chosen per (npi, drug), so dropping other drugs first
    changes no result and shuffles only the selected drugs' lines. The drug
    list is a catalogue with one row per drug at most, so it is broadcast:
    lines are never dealt by drug, where a common one would fill a task.
    """
    return facts.join(F.broadcast(significant.select("drug_name").distinct()), "drug_name", "left_semi")


def selected_drug_values(first_values: DataFrame, significant: DataFrame) -> DataFrame:
    """(npi, feature, value) for every selected pair whose drug the provider prescribed."""
    chosen = significant.select("drug_name", "measure", "feature")
    joined = first_values.join(F.broadcast(chosen), "drug_name")
    value = F.lit(None).cast("double")
    for m in MEASURES:
        value = F.when(F.col("measure") == m, F.col(m).cast("double")).otherwise(value)
    return joined.select("npi", "feature", value.alias("value"))


def drug_feature_pivot(selected_values: DataFrame, npis: DataFrame) -> DataFrame:
    """One map of feature -> value per provider; absent features have no entry."""
    present = (selected_values.where(F.col("value").isNotNull())
               .groupBy("npi")
               .agg(F.map_from_entries(F.collect_list(F.struct("feature", "value"))).alias("drug_features")))
    empty = F.create_map().cast("map<string,double>")
    return (npis.select("npi").join(present, "npi", "left")
            .select("npi", F.coalesce(F.col("drug_features"), empty).alias("drug_features")))


def drug_value_summary(selected_values: DataFrame) -> DataFrame:
    """Per provider with a selected value: log10(1 + mean), log10(1 + sum) and raw sample variance.

    Values have two decimals at most and are summed as decimals, so the order of rows changes no bit of the sum.
    """
    stats = (selected_values.where(F.col("value").isNotNull()).groupBy("npi")
             .agg(F.avg("value").alias("_mean"), F.sum(F.col("value").cast("decimal(28,2)")).cast("double").alias("_sum"),
                  F.var_samp("value").alias("drug_variance")))
    return stats.select("npi", log10p1(F.col("_mean")).alias("drug_mean"),
                        log10p1(F.col("_sum")).alias("drug_sum"), "drug_variance")


def drug_summary_features(selected_values: DataFrame, npis: DataFrame) -> DataFrame:
    """The drug value summary for every provider of ``npis``; drug_sum is 0 when there is none."""
    return (npis.select("npi").join(drug_value_summary(selected_values), "npi", "left")
            .select("npi", "drug_mean", F.coalesce(F.col("drug_sum"), F.lit(0.0)).alias("drug_sum"),
                    "drug_variance"))


def quartile_neighbours(values: DataFrame, counts: DataFrame, buckets: int = 64) -> DataFrame:
    """feature, q, h, v_lo and v_hi: the values on either side of position ``h`` = (count - 1) * q among a feature's sorted values.

    ``counts`` has the number of ``values`` (feature, value) per feature as ``count``.
    """
    counted = values.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("w"))
    ranked = running_totals(counted, "value", ["w"], group_cols=["feature"], buckets=buckets)
    targets = counts.select(
        "feature",
        F.inline(F.array(*[F.struct(F.lit(q).alias("q"), ((F.col("count") - 1) * q).alias("h"))
                           for q in (0.25, 0.5, 0.75)])))
    targets = targets.select("feature", "q", "h",
                             F.floor("h").cast("bigint").alias("lo"),
                             F.ceil("h").cast("bigint").alias("hi"))
    ends = targets.select("feature", "q", "h",
                          F.explode(F.array(F.struct(F.lit("lo").alias("end"), F.col("lo").alias("pos")),
                                            F.struct(F.lit("hi").alias("end"), F.col("hi").alias("pos"))))
                          .alias("e")).select("feature", "q", "h", "e.end", "e.pos")
    located = (ends.join(ranked, "feature")
               .where((F.col("w_before") <= F.col("pos")) & (F.col("pos") < F.col("w_before") + F.col("w"))))
    return located.groupBy("feature", "q", "h").agg(
        F.max(F.when(F.col("end") == "lo", F.col("value"))).alias("v_lo"),
        F.max(F.when(F.col("end") == "hi", F.col("value"))).alias("v_hi"))


def describe_features(selected_values: DataFrame, buckets: int = 64) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max per feature.

    Quartiles are exact: distinct values are counted, their positions found by
    bucketed running totals, and the value at position (count - 1) * p is
    interpolated between its neighbours.
    """
    values = selected_values.where(F.col("value").isNotNull())
    moments = values.groupBy("feature").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))
    quart = quartile_neighbours(values, moments, buckets)
    quart = quart.withColumn("qv", F.col("v_lo") + (F.col("v_hi") - F.col("v_lo")) * (F.col("h") - F.floor("h")))
    wide = quart.groupBy("feature").agg(
        *[F.max(F.when(F.col("q") == q, F.col("qv"))).alias(name)
          for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"))])
    return (moments.join(wide, "feature")
            .select("feature", F.col("count").cast("bigint"), "mean", "std", "min", "q25", "q50", "q75", "max"))
