"""Stored summaries of each payer's payments per month, from which longer periods are answered.

A summary holds exact sums and two sketches that merge without rereading payments:
one of distinct recipients and one of amounts. Months are partitions, and writing a
month replaces its partition, so a month that is run again is never counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxwatch.schemas import NAME_KEYS

#: Sizes of the sketches: standard errors of about 0.8% of the recipients and 0.3% of the rank.
RECIPIENT_BITS = 14
AMOUNT_VALUES = 1024


def monthly_summaries(payments: DataFrame) -> DataFrame:
    """One row per payer and month (UTC); a large payer's payments are summarised where they are read."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("paid_at") / 86_400_000_000).cast("int"))
    # Missing parts are hashed too: a hash of the names alone would skip them.
    recipient = F.xxhash64(*NAME_KEYS, *(F.col(k).isNull() for k in NAME_KEYS))
    return payments.groupBy("payer", F.trunc(day, "month").alias("month")).agg(
        F.count(F.lit(1)).alias("payment_count"), F.sum("total_payment").alias("total_payment"),
        F.hll_sketch_agg(recipient, F.lit(RECIPIENT_BITS)).alias("recipients"),
        F.kll_sketch_agg_double(F.col("total_payment").cast("double"), F.lit(AMOUNT_VALUES)).alias("amounts"))


def store_months(payments: DataFrame, path: str) -> None:
    """Replace the summaries of every month that ``payments`` has; other months at ``path`` stay as they are."""
    (monthly_summaries(payments).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month").parquet(path))


def quarters(spark: SparkSession, path: str) -> DataFrame:
    """Each payer's quarters, merged from the summaries stored at ``path``."""
    merged = spark.read.parquet(path).groupBy("payer", F.trunc("month", "quarter").alias("quarter")).agg(
        F.sum("payment_count").alias("payment_count"), F.sum("total_payment").cast("double").alias("total_payment_sum"),
        F.hll_union_agg("recipients").alias("recipients"), F.kll_merge_agg_double("amounts").alias("amounts"))
    return merged.select("payer", "quarter", "payment_count", "total_payment_sum", F.hll_sketch_estimate("recipients").alias("recipients"),
                         F.kll_sketch_get_quantile_double("amounts", F.lit(0.5)).alias("median_payment"))
