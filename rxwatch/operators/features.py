"""Provider labels, the train/validation split and the model features.

The split is a pure function of the provider id (md5 of '<seed>:<npi>'), so it
never depends on partitioning, row order or labels and needs no join. Steps
that learn from labels (drug selection, specialty weights, scaling) read
training providers only, so validation labels never change a feature.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxwatch.functions.columns import log10p1, split_of
from rxwatch.operators.exclusions import exclusion_labels
from rxwatch.operators.providers import drug_facts
from rxwatch.schemas import LOGGED_COLUMNS, MODEL_FEATURES, SPREAD_COLUMNS, TEXT_COLUMNS

SPREADS = {
    "claim_max_mean": ("total_claim_count_max", "total_claim_count_mean"),
    "supply_max_mean": ("total_day_supply_max", "total_day_supply_mean"),
    "drug_max_mean": ("total_drug_cost_max", "total_drug_cost_mean"),
}


def provider_labels(prescriptions: DataFrame, exclusions: DataFrame) -> DataFrame:
    """One row per prescribing provider with its 0/1 exclusion label."""
    return (prescriptions.select("npi").distinct()
            .join(exclusion_labels(exclusions), "npi", "left")
            .select("npi", F.coalesce(F.col("is_fraud"), F.lit(0)).cast("int").alias("is_fraud")))


def train_valid_split(labels: DataFrame) -> DataFrame:
    """npi, split ('train' or 'valid') and is_fraud; about 30% in validation."""
    return labels.select("npi", split_of(F.col("npi")).alias("split"), "is_fraud")


def labeled_drug_facts(prescriptions: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Every prescription line with its provider's label; repeated exclusions add no rows.

    The label table holds only excluded ids and is broadcast when small, so the
    prescription lines are not shuffled for the label.
    """
    return (drug_facts(prescriptions)
            .join(exclusion_labels(exclusions), "npi", "left")
            .withColumn("is_fraud", F.coalesce(F.col("is_fraud"), F.lit(0)).cast("int")))


def train_drug_facts(prescriptions: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Labeled lines of training providers only (split decided from the id alone)."""
    return (prescriptions.where(split_of(F.col("npi")) == "train")
            .transform(lambda p: labeled_drug_facts(p, exclusions)))


def split_counts(prescriptions: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Providers, positives and prescription lines on each side of the split."""
    per_npi = prescriptions.groupBy("npi").agg(F.count(F.lit(1)).alias("lines"))
    labeled = (per_npi.join(exclusion_labels(exclusions), "npi", "left")
               .withColumn("is_fraud", F.coalesce(F.col("is_fraud"), F.lit(0)))
               .withColumn("split", split_of(F.col("npi"))))
    positive = F.col("is_fraud") == 1
    return labeled.groupBy("split").agg(
        F.count(F.lit(1)).alias("providers"),
        F.count_if(positive).alias("positives"),
        F.sum("lines").cast("bigint").alias("fact_rows"),
        F.coalesce(F.sum(F.when(positive, F.col("lines"))), F.lit(0)).cast("bigint").alias("positive_fact_rows"))


def log_features(labeled: DataFrame) -> DataFrame:
    """log10(x + 1) of the nine statistics and the payment total; null for x <= -1."""
    return labeled.select("npi", *[log10p1(F.col(c)).alias(c) for c in LOGGED_COLUMNS])


def spread_features(labeled: DataFrame) -> DataFrame:
    """Logged maximum minus logged mean of each measure."""
    return labeled.select("npi", *[(log10p1(F.col(mx)) - log10p1(F.col(mn))).alias(name)
                                   for name, (mx, mn) in SPREADS.items()])


def base_features(labeled: DataFrame) -> DataFrame:
    """The ten logged columns and three spreads, nulls replaced by 0."""
    logs = {c: F.coalesce(log10p1(F.col(c)), F.lit(0.0)) for c in LOGGED_COLUMNS}
    spreads = {name: F.coalesce(log10p1(F.col(mx)) - log10p1(F.col(mn)), F.lit(0.0))
               for name, (mx, mn) in SPREADS.items()}
    return labeled.withColumns(spreads).withColumns(logs)


def model_frame(labeled: DataFrame) -> DataFrame:
    """Identifiers, five text fields ('NA' for null), thirteen numeric features (0 for null), label."""
    feats = base_features(labeled)
    return feats.select("npi", *[F.coalesce(F.col(c), F.lit("NA")).alias(c) for c in TEXT_COLUMNS],
                        *LOGGED_COLUMNS, *SPREAD_COLUMNS, "is_fraud")


def specialty_fraud_counts(labeled: DataFrame) -> DataFrame:
    """Excluded training providers per exact specialty (null is its own group)."""
    return excluded_per_specialty(labeled.where(split_of(F.col("npi")) == "train"))


def excluded_per_specialty(labeled: DataFrame) -> DataFrame:
    return labeled.where(F.col("is_fraud") == 1).groupBy("specialty").agg(F.count(F.lit(1)).alias("n_positive"))


def _join_specialty_weight(df: DataFrame, counts: DataFrame) -> DataFrame:
    """Add spec_weight, the row's specialty count of excluded training providers (0 if none).

    The count table has one row per specialty; the null-safe join matches a
    null specialty to the null group.
    """
    c = counts.select(F.col("specialty").alias("_spec"), "n_positive")
    return (df.join(c, df["specialty"].eqNullSafe(c["_spec"]), "left")
            .withColumn("spec_weight", F.coalesce(F.col("n_positive"), F.lit(0)).cast("bigint"))
            .drop("_spec", "n_positive"))


def specialty_weight(labeled: DataFrame, counts: DataFrame) -> DataFrame:
    """Each provider's specialty count of excluded training providers, 0 if none."""
    return _join_specialty_weight(labeled.select("npi", "specialty"), counts).select("npi", "spec_weight")


def assemble_features(labeled: DataFrame, drug_summary: DataFrame, counts: DataFrame) -> DataFrame:
    """npi, split, is_fraud and the fifteen features in model order.

    ``drug_summary`` may hold only providers with selected drug values (the
    others get drug_sum 0), and the specialty counts are joined by specialty,
    so the provider table is joined once by id rather than once per branch.
    """
    feats = (_join_specialty_weight(base_features(labeled), counts)
             .join(drug_summary.select("npi", "drug_sum"), "npi", "left"))
    return feats.select(
        "npi", split_of(F.col("npi")).alias("split"), F.col("is_fraud").cast("int"),
        *[c for c in LOGGED_COLUMNS], *SPREAD_COLUMNS,
        F.coalesce(F.col("drug_sum"), F.lit(0.0)).alias("drug_sum"),
        F.col("spec_weight").cast("double").alias("spec_weight"))


def class_weights(features: DataFrame, positive_weight: float = 2000.0,
                  negative_weight: float = 1.0) -> DataFrame:
    """Training rows with weight ``positive_weight`` for label 1, else ``negative_weight``."""
    return (features.where(F.col("split") == "train")
            .select("npi", "is_fraud",
                    F.when(F.col("is_fraud") == 1, F.lit(float(positive_weight)))
                    .otherwise(F.lit(float(negative_weight))).alias("weight")))


def correlation_matrix(features: DataFrame, columns=(*MODEL_FEATURES, "is_fraud")) -> DataFrame:
    """Pearson r for every ordered pair of columns over training rows where both are present.

    Two passes: the first finds each column's mean, the second groups rows by
    their pattern of missing columns and sums centred values and centred
    products (nulls as 0). Inside one pattern every column is either always
    present or always missing, so a pair's sums over the rows where both are
    present are the sums over the patterns where both are present: exact, with
    plain sums per row and no per-pair condition. Centring keeps the sums
    accurate; the pairwise means are restored with
    sum((a - ma)(b - mb)) - n (abar - ma)(bbar - mb). r is null when either
    column is constant over the shared rows.
    """
    train = features.where(F.col("split") == "train")
    cols = list(columns)
    mrow = train.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in cols]).first()
    means = {c: float(mrow[c]) if mrow[c] is not None else 0.0 for c in cols}
    mask = sum((F.col(c).isNull().cast("long") * F.lit(1 << i) for i, c in enumerate(cols)), F.lit(0).cast("long"))
    centred = train.select(mask.alias("_mask"),
                           *[F.coalesce(F.col(c).cast("double") - F.lit(means[c]), F.lit(0.0)).alias(f"x{i}")
                             for i, c in enumerate(cols)])
    pairs_idx = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    sums = ([F.count(F.lit(1)).alias("n")] + [F.sum(f"x{i}").alias(f"s{i}") for i in range(len(cols))]
            + [F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"p{i}_{j}") for i, j in pairs_idx])
    # One row per pattern of missing columns: at most 2 ** len(columns) rows,
    # fixed by the column list rather than the row count.
    patterns = centred.groupBy("_mask").agg(*sums).collect()
    r_of = {}
    for i, j in pairs_idx:
        bits = (1 << i) | (1 << j)
        shared = [g for g in patterns if g["_mask"] & bits == 0]
        n = float(sum(g["n"] for g in shared))
        sa = sum(g[f"s{i}"] for g in shared)
        sb = sum(g[f"s{j}"] for g in shared)
        sab = sum(g[f"p{i}_{j}"] for g in shared)
        saa = sum(g[f"p{i}_{i}"] for g in shared)
        sbb = sum(g[f"p{j}_{j}"] for g in shared)
        r = None
        if n > 0:
            caa = saa - sa * sa / n
            cbb = sbb - sb * sb / n
            cab = sab - sa * sb / n
            if i == j:
                r = 1.0 if caa > 0 else None
            elif caa > 0 and cbb > 0:
                r = max(-1.0, min(1.0, cab / math.sqrt(caa * cbb)))
        r_of[(i, j)] = r
    rows = [(a, b, r_of[(min(i, j), max(i, j))]) for i, a in enumerate(cols) for j, b in enumerate(cols)]
    spark = features.sparkSession
    return spark.createDataFrame(rows, "column_a string, column_b string, r double")


class StandardScaleModel:
    """Per-feature training mean and population standard deviation (1 when 0)."""

    def __init__(self, means: dict[str, float], scales: dict[str, float]):
        self.means = means
        self.scales = scales

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: (F.col(c) - F.lit(self.means[c])) / F.lit(self.scales[c])
                               for c in self.means})


def fit_standard_scale(features: DataFrame, columns=MODEL_FEATURES) -> StandardScaleModel:
    """Learn means and population standard deviations from training rows.

    The statistics are one aggregated row (two numbers per feature), returned
    to the driver like any fitted model's parameters.
    """
    train = features.where(F.col("split") == "train")
    row = train.agg(*[F.avg(c).alias(f"m_{c}") for c in columns],
                    *[F.stddev_pop(c).alias(f"s_{c}") for c in columns]).first()
    means = {c: float(row[f"m_{c}"] or 0.0) for c in columns}
    scales = {c: (float(row[f"s_{c}"]) if row[f"s_{c}"] else 1.0) for c in columns}
    return StandardScaleModel(means, scales)


def standard_scale(features: DataFrame, columns=MODEL_FEATURES) -> DataFrame:
    """Z-score every row with training statistics."""
    return fit_standard_scale(features, columns).transform(features)
