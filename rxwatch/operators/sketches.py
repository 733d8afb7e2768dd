"""Approximate per-drug statistics from mergeable sketches.

Quantiles use Spark's Greenwald-Khanna summary and distinct counts its
HyperLogLog sketch; both merge map-side, so a drug holding a large share of the
lines is summarised in parallel rather than collected in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_drug_cost_quantiles(prescriptions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Count of costs and approximate quartiles per drug (rank error about n / accuracy)."""
    cost = F.col("total_drug_cost").cast("double")
    q = F.percentile_approx(cost, [0.25, 0.5, 0.75], accuracy)
    return (prescriptions.where(F.col("drug_name").isNotNull())
            .groupBy("drug_name").agg(F.count(cost).alias("n"), q.alias("_q"))
            .where(F.col("n") > 0)
            .select("drug_name", F.col("n").cast("bigint"), F.col("_q")[0].alias("q25"),
                    F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75")))


def approx_prescribers_per_drug(prescriptions: DataFrame, precision: int = 14) -> DataFrame:
    """Exact line count and approximate distinct prescribers per drug."""
    return (prescriptions.where(F.col("drug_name").isNotNull())
            .groupBy("drug_name").agg(F.count(F.lit(1)).alias("n_rows"),
                                      F.hll_sketch_estimate(F.hll_sketch_agg("npi", precision)).alias("prescribers")))
