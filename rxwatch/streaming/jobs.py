"""Structured Streaming jobs over arriving payment and prescription files.

Each job reads a folder of Parquet files as a stream (one or more files per
micro-batch), keeps running aggregates in the streaming state store, and
writes the changed keys of every batch to a batch-keyed upsert table (see
``rxwatch.streaming.storage``). Stopping and restarting with the same
checkpoint resumes after the last committed batch, so no file is counted
twice. ``run_stream`` processes what is available and stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxwatch.operators.payments import keyed_payments
from rxwatch.schemas import MEASURES, NAME_KEYS, PAYMENT_COLUMNS, PRESCRIPTION_COLUMNS
from rxwatch.streaming.storage import batch_writer, read_latest


#: Input bytes of a micro-batch.
BATCH_BYTES = 16 * 1024**3


def read_stream(spark: SparkSession, source_dir: str, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over ``source_dir``, oldest files first, in batches of ``BATCH_BYTES`` or of files."""
    sample = spark.read.parquet(f"{source_dir}/{glob}" if glob else source_dir)
    reader = (spark.readStream.schema(sample.schema)
              .option(*(("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger
                        else ("maxBytesPerTrigger", BATCH_BYTES))))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(source_dir)


def run_stream(aggregated: DataFrame, output_path: str, checkpoint_path: str) -> None:
    """Run an update-mode aggregation to the end of the available input, then stop."""
    query = (aggregated.writeStream.outputMode("update")
             .foreachBatch(batch_writer(output_path))
             .option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def _canonical_payments(stream: DataFrame) -> DataFrame:
    return stream.select(*[F.col(f"`{src}`").cast(t).alias(name) for src, (name, t) in PAYMENT_COLUMNS.items()])


def payment_totals_stream(spark: SparkSession, source_dir: str, output_path: str, checkpoint_path: str,
                          glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running payment totals and counts per exact (first, last, city, state)."""
    payments = _canonical_payments(read_stream(spark, source_dir, glob, max_files_per_trigger))
    totals = (keyed_payments(payments).groupBy(*NAME_KEYS)
              .agg(F.sum("total_payment").alias("total_payment_sum"),
                   F.count(F.lit(1)).alias("payment_count")))
    run_stream(totals, output_path, checkpoint_path)
    return payment_totals_table(spark, output_path)


def payment_totals_table(spark: SparkSession, output_path: str) -> DataFrame:
    latest = read_latest(spark, output_path, NAME_KEYS,
                         "first_name string, last_name string, city string, state string, "
                         "total_payment_sum decimal(28,2), payment_count bigint")
    return latest.select(*NAME_KEYS, F.col("total_payment_sum").cast("double"),
                         F.col("payment_count").cast("bigint"))


def provider_payments_stream(spark: SparkSession, source_dir: str, profiles: DataFrame, output_path: str,
                             checkpoint_path: str, glob: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Running linked payment total and count per provider.

    Each batch of payments is joined to the static provider profiles on the
    four exact keys (namesakes each receive the payment) and aggregated per npi.
    """
    payments = keyed_payments(_canonical_payments(read_stream(spark, source_dir, glob, max_files_per_trigger)))
    keys = profiles.select("npi", *NAME_KEYS)
    linked = payments.join(keys, list(NAME_KEYS))
    totals = linked.groupBy("npi").agg(F.sum("total_payment").alias("total_payment_sum"),
                                       F.count(F.lit(1)).alias("payment_count"))
    run_stream(totals, output_path, checkpoint_path)
    return provider_payments_table(spark, output_path, profiles)


def provider_payments_table(spark: SparkSession, output_path: str, profiles: DataFrame) -> DataFrame:
    latest = read_latest(spark, output_path, ["npi"],
                         "npi bigint, total_payment_sum decimal(28,2), payment_count bigint")
    return (profiles.select("npi").distinct().join(latest, "npi", "left")
            .select("npi", F.col("total_payment_sum").cast("double"),
                    F.coalesce(F.col("payment_count"), F.lit(0)).cast("bigint").alias("payment_count")))


def provider_stats_stream(spark: SparkSession, source_dir: str, output_path: str, checkpoint_path: str,
                          glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running sum, non-null count and max of each measure per provider."""
    lines = read_stream(spark, source_dir, glob, max_files_per_trigger)
    lines = lines.select(*[F.col(f"`{c}`").cast(t).alias(c) for c, t in PRESCRIPTION_COLUMNS.items()
                           if c == "npi" or c in MEASURES])
    aggs = []
    for m in MEASURES:
        aggs += [F.sum(m).alias(f"{m}__sum"), F.count(m).alias(f"{m}__n"), F.max(m).alias(f"{m}__max")]
    state = lines.groupBy("npi").agg(*aggs)
    run_stream(state, output_path, checkpoint_path)
    return provider_stats_table(spark, output_path)


def provider_stats_table(spark: SparkSession, output_path: str) -> DataFrame:
    latest = read_latest(spark, output_path, ["npi"])
    cols = []
    for m in MEASURES:
        total = F.col(f"{m}__sum").cast("double")
        cols += [F.coalesce(total, F.lit(0.0)).alias(f"{m}_sum"),
                 F.try_divide(total, F.col(f"{m}__n")).alias(f"{m}_mean"),
                 F.col(f"{m}__max").cast("double").alias(f"{m}_max")]
    return latest.select("npi", *cols)
