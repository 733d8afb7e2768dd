"""Plans for approximate per-drug statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxwatch.operators import sketches
from rxwatch.plans import inputs


def approx_drug_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_drug_cost_quantiles(inputs.prescriptions(spark, data_dir))


def approx_prescribers_per_drug(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_prescribers_per_drug(inputs.prescriptions(spark, data_dir))
