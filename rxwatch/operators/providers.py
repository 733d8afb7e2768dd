"""Provider roll-ups over prescription lines.

Input frames carry the source column names of the prescriptions table (see
``rxwatch.schemas.PRESCRIPTION_COLUMNS``). Every aggregate is keyed by ``npi``
or ``specialty_description`` and so runs as one partial (map-side) plus one
final aggregation; a popular drug or a prolific provider is absorbed by the
map-side combine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxwatch.schemas import MEASURES, PROFILE_NAMES, PROFILE_SOURCE, STAT_COLUMNS


def drug_facts(prescriptions: DataFrame) -> DataFrame:
    """One row per prescription line: id, drug, generic name, measures and specialty."""
    return prescriptions.select(
        "npi", "drug_name", "generic_name", "total_drug_cost", "total_claim_count",
        "total_day_supply", F.col("specialty_description").alias("specialty"))


def measure_aggregates() -> list[Column]:
    """Sum, mean and max of each measure, as doubles named <measure>_<stat>.

    Sums are exact (decimal or integer) before the cast; the mean divides that
    exact sum by the count of non-null values. A sum over no values is 0, a mean
    or max over none is null.
    """
    out = []
    for m in MEASURES:
        total = F.sum(m).cast("double")
        out += [
            F.coalesce(total, F.lit(0.0)).alias(f"{m}_sum"),
            F.try_divide(total, F.count(m)).alias(f"{m}_mean"),
            F.max(m).cast("double").alias(f"{m}_max"),
        ]
    return out


def provider_drug_stats(prescriptions: DataFrame) -> DataFrame:
    """Nine spending statistics per provider."""
    return prescriptions.groupBy("npi").agg(*measure_aggregates())


def specialty_drug_stats(prescriptions: DataFrame) -> DataFrame:
    """Nine spending statistics per exact, non-null specialty."""
    return (prescriptions.where(F.col("specialty_description").isNotNull())
            .groupBy(F.col("specialty_description").alias("specialty"))
            .agg(*measure_aggregates()))


def _profile_columns() -> list[Column]:
    return [F.col(s).alias(n) for s, n in zip(PROFILE_SOURCE, PROFILE_NAMES)]


def provider_profiles(prescriptions: DataFrame) -> DataFrame:
    """Distinct (npi, city, state, last_name, first_name, specialty); nulls compare equal."""
    return prescriptions.select("npi", *_profile_columns()).distinct()


def chosen_profiles(prescriptions: DataFrame) -> DataFrame:
    """One profile per provider: the smallest (city, state, last, first, specialty).

    Fields compare in that order, null before any value, strings by code point.
    Lines are first reduced to distinct profiles by a hash aggregation (map-side,
    so the lines are never sorted); only that small set is ordered by the struct
    minimum. The line count rides in the struct's last field, after the five
    profile fields, so it never changes which profile wins but keeps the
    optimiser from dropping the hash step as a redundant distinct.
    """
    per_profile = (prescriptions.groupBy("npi", *[F.col(s).alias(n) for s, n in zip(PROFILE_SOURCE, PROFILE_NAMES)])
                   .agg(F.count(F.lit(1)).alias("_lines")))
    profile = F.struct(*[F.col(n) for n in PROFILE_NAMES], F.col("_lines"))
    return (per_profile.groupBy("npi").agg(F.min(profile).alias("_p"))
            .select("npi", *[F.col(f"_p.{n}").alias(n) for n in PROFILE_NAMES]))


def providers(prescriptions: DataFrame) -> DataFrame:
    """Spending statistics and the chosen profile: exactly one row per npi, from one pass over the lines.

    Lines are first summed up per distinct profile, nearly always one per provider; these partial sums
    and the profiles then meet by npi. Statistics are those of ``measure_aggregates``, the profile that
    of ``chosen_profiles``.
    """
    per_profile = (prescriptions.where(F.col("npi").isNotNull()).groupBy("npi", *_profile_columns())
                   .agg(*[f(m).alias(f"_{m}_{n}") for m in MEASURES
                          for n, f in (("sum", F.sum), ("count", F.count), ("max", F.max))]))
    stats = []
    for m in MEASURES:
        total = F.sum(f"_{m}_sum").cast("double")
        stats += [F.coalesce(total, F.lit(0.0)).alias(f"{m}_sum"),
                  F.try_divide(total, F.sum(f"_{m}_count")).alias(f"{m}_mean"),
                  F.max(f"_{m}_max").cast("double").alias(f"{m}_max")]
    return (per_profile.groupBy("npi").agg(*stats, F.min(F.struct(*PROFILE_NAMES)).alias("_p"))
            .select("npi", *STAT_COLUMNS, *[F.col(f"_p.{n}").alias(n) for n in
                                            ("first_name", "last_name", "city", "state", "specialty")]))


def profile_conflicts(prescriptions: DataFrame) -> DataFrame:
    """Providers whose lines disagree on name, place or specialty."""
    per_profile = prescriptions.groupBy("npi", *PROFILE_SOURCE).agg(F.count(F.lit(1)).alias("n"))
    return (per_profile.groupBy("npi")
            .agg(F.count(F.lit(1)).alias("n_profiles"), F.sum("n").alias("n_rows"))
            .where(F.col("n_profiles") > 1))
