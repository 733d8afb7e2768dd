"""Industry payment totals and their link to providers by name and place.

Payments carry no provider id, so they reach providers only through the four
keys first name, last name, city and state. Totals are aggregated before any
join (one row per key), so the join is many-to-one and every namesake receives
the whole total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxwatch.schemas import NAME_KEYS


def has_name_keys() -> Column:
    """Whether a row has all four keys."""
    return (F.col("first_name").isNotNull() & F.col("last_name").isNotNull()
            & F.col("city").isNotNull() & F.col("state").isNotNull())


def keyed_payments(payments: DataFrame, normalize_keys: bool = False) -> DataFrame:
    """Payments whose four keys are all present; optionally upper-cased (white space kept)."""
    keyed = payments.where(has_name_keys())
    if normalize_keys:
        keyed = keyed.select(*[F.upper(k).alias(k) for k in NAME_KEYS], "total_payment")
    return keyed


def payment_totals(payments: DataFrame, normalize_keys: bool = False) -> DataFrame:
    """Total and count of payments per (first, last, city, state); negatives included."""
    return (keyed_payments(payments, normalize_keys)
            .groupBy(*NAME_KEYS)
            .agg(F.sum("total_payment").cast("double").alias("total_payment_sum"),
                 F.count(F.lit(1)).alias("payment_count")))


def link_payments(profiles: DataFrame, totals: DataFrame, normalize_keys: bool = False) -> DataFrame:
    """Attach to each profile row the total under its keys; null when none match.

    With ``normalize_keys`` the profile's keys are upper-cased for the match
    (``totals`` must then be upper-cased too); the output keeps the profile's
    own spelling. Null keys never match.
    """
    right = totals.select(*[F.col(k).alias(f"_pay_{k}") for k in NAME_KEYS],
                          "total_payment_sum")
    cond = None
    for k in NAME_KEYS:
        left_key = F.upper(profiles[k]) if normalize_keys else profiles[k]
        term = left_key == right[f"_pay_{k}"]
        cond = term if cond is None else cond & term
    return (profiles.join(right, cond, "left")
            .drop(*[f"_pay_{k}" for k in NAME_KEYS]))


def ranked_payments(totals: DataFrame, n: int = 100) -> DataFrame:
    """The n largest totals, ranked 1..n; ties by last, first, city, state.

    The ordered limit runs as a per-partition top-n and one small merge.
    """
    order = [F.col("total_payment_sum").desc(), F.col("last_name").asc(),
             F.col("first_name").asc(), F.col("city").asc(), F.col("state").asc()]
    top = totals.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      *NAME_KEYS, "total_payment_sum")


def namesake_collisions(profiles: DataFrame, totals: DataFrame) -> DataFrame:
    """Profile keys shared by two or more providers, with the exact-key payment total."""
    shared = (profiles.where(has_name_keys())
              .groupBy(*NAME_KEYS).agg(F.count(F.lit(1)).alias("n_providers"))
              .where(F.col("n_providers") >= 2))
    return (shared.join(totals.select(*NAME_KEYS, "total_payment_sum"), list(NAME_KEYS), "left")
            .select(*NAME_KEYS, "n_providers", "total_payment_sum"))


def payment_match_report(profiles: DataFrame, payments: DataFrame) -> DataFrame:
    """One row: how many payment rows, keys and dollars reach a profile, exactly and upper-cased.

    Payments are grouped once by exact key (null keys form their own groups),
    the upper-cased keys are grouped from those groups, and both levels meet
    in one final aggregation.
    """
    keyed = has_name_keys()
    exact = (payments.groupBy(*NAME_KEYS)
             .agg(F.count(F.lit(1)).alias("n"), F.sum("total_payment").alias("amount"))
             .withColumn("keyed", keyed))
    profile_keys = profiles.select(*NAME_KEYS).where(keyed).distinct().withColumn("hit", F.lit(True))
    exact_hits = exact.join(profile_keys, list(NAME_KEYS), "left")
    upper = (exact.where(F.col("keyed"))
             .groupBy(*[F.upper(k).alias(k) for k in NAME_KEYS])
             .agg(F.sum("amount").alias("amount")))
    upper_keys = (profiles.where(keyed).select(*[F.upper(k).alias(k) for k in NAME_KEYS])
                  .distinct().withColumn("hit", F.lit(True)))
    upper_hits = upper.join(upper_keys, list(NAME_KEYS), "left")
    rows = (exact_hits.select(F.lit("exact").alias("level"), "n", "keyed", "hit", "amount")
            .unionByName(upper_hits.select(F.lit("upper").alias("level"), F.lit(0).cast("bigint").alias("n"),
                                           F.lit(True).alias("keyed"), "hit", "amount")))
    is_exact = (F.col("level") == "exact") & F.col("keyed")
    is_upper = F.col("level") == "upper"
    hit = F.coalesce(F.col("hit"), F.lit(False))
    return rows.agg(
        F.coalesce(F.sum(F.when(F.col("level") == "exact", F.col("n"))), F.lit(0)).cast("bigint").alias("payment_rows"),
        F.coalesce(F.sum(F.when(is_exact, F.col("n"))), F.lit(0)).cast("bigint").alias("keyed_rows"),
        F.count_if(is_exact).alias("exact_keys"),
        F.count_if(is_exact & hit).alias("exact_keys_matched"),
        F.coalesce(F.sum(F.when(is_exact & hit, F.col("amount"))).cast("double"), F.lit(0.0)).alias("exact_amount_matched"),
        F.count_if(is_upper).alias("upper_keys"),
        F.count_if(is_upper & hit).alias("upper_keys_matched"),
        F.coalesce(F.sum(F.when(is_upper & hit, F.col("amount"))).cast("double"), F.lit(0.0)).alias("upper_amount_matched"),
    )
