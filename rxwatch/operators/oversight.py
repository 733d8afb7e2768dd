"""Reviews that set prescribers beside the exclusion list, their payers and their peers.

``details`` is the exclusion list with names and dates (``EXCLUSION_DETAILS`` in
``rxwatch.schemas``). Whoever is listed counts once, however often.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxwatch.operators.exclusions import exclusion_labels
from rxwatch.operators.ordering import running_totals
from rxwatch.operators.payments import has_name_keys
from rxwatch.schemas import NAME_KEYS, SUPPRESSED_COUNT


def with_label(df: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Add is_fraud: 1 if the row's npi is on the exclusion list, else 0."""
    return (df.join(exclusion_labels(exclusions), "npi", "left")
            .withColumn("is_fraud", F.coalesce("is_fraud", F.lit(0)).cast("int")))


def specialty_exclusion_rates(profiles: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Providers, excluded providers and their share per specialty; null is a specialty of its own."""
    return (with_label(profiles.select("npi", "specialty"), exclusions).groupBy("specialty")
            .agg(F.count(F.lit(1)).alias("n_providers"), F.sum("is_fraud").alias("n_excluded"))
            .withColumn("exclusion_rate", F.col("n_excluded") / F.col("n_providers")))


def payment_nature_totals(profiles: DataFrame, payments: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Payments linked to each provider, totalled by their nature, with the exclusion label.

    Payments are totalled per name keys and nature before they meet the profiles,
    so a recipient of very many payments is one row per nature in the join.
    """
    totals = (payments.where(has_name_keys()).groupBy(*NAME_KEYS, "nature")
              .agg(F.sum("total_payment").cast("double").alias("total_payment_sum"),
                   F.count(F.lit(1)).alias("payment_count")))
    linked = profiles.select("npi", *NAME_KEYS).join(totals, list(NAME_KEYS))
    return with_label(linked, exclusions).select("npi", "nature", "total_payment_sum", "payment_count", "is_fraud")


def prescribed_while_excluded(prescriptions: DataFrame, details: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Prescribers barred from ``start`` until at least ``end``, with the claims paid to them.

    ``start`` and ``end`` carry a time zone. A reinstatement before ``end`` lifts the bar.
    """
    barred = (details.where((F.col("npi") != 0) & (F.col("excluded_on") <= F.lit(start))
                            & (F.col("reinstated_on").isNull() | (F.col("reinstated_on") >= F.lit(end))))
              .groupBy("npi").agg(F.min("excluded_on").alias("excluded_since")))
    paid = (prescriptions.select("npi", "total_drug_cost", "total_claim_count").join(barred, "npi", "left_semi")
            .groupBy("npi").agg(F.coalesce(F.sum("total_drug_cost").cast("double"), F.lit(0.0)).alias("total_drug_cost"),
                                F.coalesce(F.sum("total_claim_count"), F.lit(0)).alias("total_claim_count")))
    return barred.join(paid, "npi").select("npi", "excluded_since", "total_drug_cost", "total_claim_count")


def name_part(name: Column) -> Column:
    """A name without outer or repeated spaces, in upper case; null when nothing is left."""
    return F.nullif(F.upper(F.trim(F.regexp_replace(name, " +", " "))), F.lit(""))


def recover_exclusion_ids(details: DataFrame, summary: DataFrame) -> DataFrame:
    """Names excluded without an id, with the provider's id where exactly one provider bears the name in that state."""
    parts = ["last_name", "first_name", "state"]
    named = (details.where(F.col("npi") == 0)
             .select(name_part(F.coalesce("last_name", "business_name")).alias("last_name"),
                     name_part(F.col("first_name")).alias("first_name"), name_part(F.col("state")).alias("state"))
             .where(F.col("last_name").isNotNull() & F.col("state").isNotNull())
             .groupBy(*parts).agg(F.count(F.lit(1)).alias("exclusion_rows")))
    bearers = (summary.select(name_part(F.col("nppes_provider_last_org_name")).alias("last_name"),
                              name_part(F.col("nppes_provider_first_name")).alias("first_name"),
                              name_part(F.col("nppes_provider_state")).alias("state"), "npi")
               .groupBy(*parts).agg(F.count(F.lit(1)).alias("candidates"), F.min("npi").alias("npi")))
    # A name part is never empty, so empty text can stand for an absent first name.
    with_key = [df.withColumn("_first", F.coalesce("first_name", F.lit(""))) for df in (named, bearers)]
    return (with_key[0].join(with_key[1].drop("first_name"), ["last_name", "_first", "state"], "left")
            .select(*parts, "exclusion_rows", F.coalesce("candidates", F.lit(0)).alias("candidates"),
                    F.when(F.col("candidates") == 1, F.col("npi")).alias("npi")))


def opioid_peer_ranking(summary: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Each provider's share of opioid claims and the percentage of its specialty with a smaller share.

    Equal shares are counted once per specialty and ranked in buckets, so a large
    specialty is never sorted in one task.
    """
    opioids = F.coalesce("opioid_claim_count", F.lit(float(SUPPRESSED_COUNT)))
    rows = (summary.where(F.col("total_claim_count") > 0)
            .select("npi", F.col("specialty_description").alias("specialty"), opioids.alias("opioids"),
                    F.col("total_claim_count").alias("claims"), (opioids / F.col("total_claim_count")).alias("opioid_share"),
                    # Joins need a key that is never null.
                    F.concat(F.lit("="), "specialty_description").alias("_named"))
            .withColumn("_peers", F.coalesce("_named", F.lit(""))).drop("_named"))
    shares = rows.groupBy("_peers", "opioid_share").agg(F.count(F.lit(1)).alias("n"))
    ranked = running_totals(shares, "opioid_share", ["n"], group_cols=["_peers"])
    peers = rows.groupBy("_peers").agg((F.sum("opioids") / F.sum("claims")).alias("specialty_share"),
                                       F.count(F.lit(1)).alias("_size"))
    placed = rows.join(ranked.select("_peers", "opioid_share", "n_before"), ["_peers", "opioid_share"]).join(peers, "_peers")
    return with_label(placed, exclusions).select(
        "npi", "specialty", "opioid_share", "specialty_share",
        (100 * F.col("n_before") / F.col("_size")).alias("peer_percentile"), "is_fraud")
