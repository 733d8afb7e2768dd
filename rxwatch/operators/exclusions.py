"""Exclusion-list operators: valid rows, one label per id, and repeats.

The input frame has canonical columns ``npi`` and ``excltype``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def valid_exclusions(exclusions: DataFrame) -> DataFrame:
    """Exclusion rows whose id is known (not the placeholder 0); repeats kept."""
    return exclusions.where(F.col("npi") != 0).select("npi", "excltype")


def exclusion_labels(exclusions: DataFrame) -> DataFrame:
    """One row per excluded id with is_fraud = 1, whatever the exclusion type."""
    return (valid_exclusions(exclusions).select("npi").distinct()
            .withColumn("is_fraud", F.lit(1).cast("int")))


def repeated_exclusions(exclusions: DataFrame, prescriptions: DataFrame) -> DataFrame:
    """Ids listed more than once, with their row and exact-type counts and prescriber flag.

    The flag comes from a semi join of the prescription ids against the (small)
    repeated set, so the large side is never shuffled for it.
    """
    per_type = valid_exclusions(exclusions).groupBy("npi", "excltype").agg(F.count(F.lit(1)).alias("n"))
    repeated = (per_type.groupBy("npi")
                .agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_types"))
                .where(F.col("n_rows") > 1))
    prescribers = (prescriptions.select("npi").join(repeated.select("npi"), "npi", "left_semi")
                   .distinct().withColumn("prescriber", F.lit(True)))
    return (repeated.join(prescribers, "npi", "left")
            .select("npi", F.col("n_rows").cast("bigint"), F.col("n_types").cast("bigint"),
                    F.coalesce(F.col("prescriber"), F.lit(False)).alias("prescriber")))
