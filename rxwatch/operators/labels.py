"""The labeled provider table: statistics, profile, payment total and exclusion label.

One row per provider. The payment total is joined on the chosen profile's four
name keys; the label comes from the distinct valid exclusion ids, so repeated
exclusions and conflicting profiles never add rows. The exclusion label table
is small and adaptive execution broadcasts it after measuring it at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxwatch.operators.exclusions import exclusion_labels, valid_exclusions
from rxwatch.operators.payments import link_payments, payment_totals
from rxwatch.operators.providers import provider_drug_stats, provider_profiles, providers
from rxwatch.schemas import STAT_COLUMNS

LABELED_COLUMNS = ("npi", *STAT_COLUMNS, "first_name", "last_name", "city", "state", "specialty",
                   "total_payment_sum", "is_fraud")
NUMERIC_LABELED = (*STAT_COLUMNS, "total_payment_sum")


def fill_numeric(df: DataFrame, numeric=NUMERIC_LABELED, label: str = "is_fraud") -> DataFrame:
    """Null numerics become 0 and a missing label 0; strings stay null."""
    filled = {c: F.coalesce(F.col(c), F.lit(0.0)) for c in numeric}
    filled[label] = F.coalesce(F.col(label), F.lit(0)).cast("int")
    return df.withColumns(filled)


def labeled_providers(prescriptions: DataFrame, payments: DataFrame, exclusions: DataFrame,
                      normalize_keys: bool = False, fill: bool = True) -> DataFrame:
    """One row per provider with statistics, profile, linked payment total and label.

    ``normalize_keys`` upper-cases the four name keys on both sides before the
    payments are summed and matched. ``fill=False`` keeps the nulls that an
    unmatched payment total or an unlisted provider would otherwise turn into 0.
    """
    linked = link_payments(providers(prescriptions), payment_totals(payments, normalize_keys),
                           normalize_keys)
    out = (linked.join(exclusion_labels(exclusions), "npi", "left")
           .select(*LABELED_COLUMNS))
    return fill_numeric(out) if fill else out


def labeled_providers_fanout(prescriptions: DataFrame, payments: DataFrame,
                             exclusions: DataFrame) -> DataFrame:
    """The naive labeled table: every distinct profile times every exclusion row.

    Kept to measure the duplication that the one-row-per-provider table avoids.
    """
    rows = provider_drug_stats(prescriptions).join(provider_profiles(prescriptions), "npi")
    linked = link_payments(rows, payment_totals(payments))
    listed = valid_exclusions(exclusions).select("npi", F.lit(1).alias("is_fraud"))
    out = linked.join(listed, "npi", "left").select(*LABELED_COLUMNS)
    return fill_numeric(out)


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column of ``df``: its name and the number of null values."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in df.columns)
    return counts.selectExpr(f"stack({len(df.columns)}, {pairs}) as (column, null_count)")
