"""A provider label table kept current by merging exclusion rows in monthly batches.

The table has every prescribing provider, at label 0 until an exclusion is
merged; providers new to the prescriptions join on every run. A batch holds all
exclusion rows of one or more calendar months (by exclusion date). The ledger
keeps what each month contributes to each provider: a month merged again
replaces its contribution, so a replay changes nothing, late rows count, and the
final table does not depend on batch order. Every change writes a new version
folder with labels and ledger; a version counts once its ledger is written, which
makes a merge atomic for readers and safe to retry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxwatch.streaming.storage import child_names, path_exists

LEDGER_SCHEMA = "month string, npi bigint, first_date timestamp, n bigint"


def _versions(spark: SparkSession, table_dir: str) -> list[int]:
    out = []
    for name in child_names(spark, table_dir):
        if name.startswith("v=") and path_exists(spark, f"{table_dir}/{name}/ledger/_SUCCESS"):
            out.append(int(name[2:]))
    return sorted(out)


def current_version(spark: SparkSession, table_dir: str) -> int | None:
    versions = _versions(spark, table_dir)
    return versions[-1] if versions else None


def read_labels(spark: SparkSession, table_dir: str) -> DataFrame:
    v = current_version(spark, table_dir)
    return spark.read.parquet(f"{table_dir}/v={v}/labels")


def read_ledger(spark: SparkSession, table_dir: str) -> DataFrame:
    v = current_version(spark, table_dir)
    return spark.read.parquet(f"{table_dir}/v={v}/ledger")


def last_merged_month(spark: SparkSession, table_dir: str):
    return read_ledger(spark, table_dir).agg(F.max("month")).first()[0]


def _write_version(spark: SparkSession, table_dir: str, version: int, providers: DataFrame, ledger: DataFrame) -> int:
    """Write the ledger's contributions, summed up per provider, as a new version."""
    listed = ledger.groupBy("npi").agg(F.min("first_date").alias("first_exclusion_date"), F.sum("n").alias("n"))
    labels = providers.join(listed, "npi", "left").select(
        "npi", F.col("n").isNotNull().cast("int").alias("is_fraud"), "first_exclusion_date",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("exclusion_rows"))
    labels.write.mode("overwrite").parquet(f"{table_dir}/v={version}/labels")
    ledger.write.mode("overwrite").parquet(f"{table_dir}/v={version}/ledger")
    return version


def initialize(spark: SparkSession, prescriptions: DataFrame, table_dir: str) -> None:
    """Create the table, or add the prescribing providers that it lacks."""
    providers = prescriptions.select("npi").distinct()
    v = current_version(spark, table_dir)
    if v is None:
        _write_version(spark, table_dir, 0, providers, spark.createDataFrame([], LEDGER_SCHEMA))
        return
    known = read_labels(spark, table_dir).select("npi")
    new = providers.join(known, "npi", "left_anti")
    if not new.isEmpty():
        _write_version(spark, table_dir, v + 1, known.unionByName(new), read_ledger(spark, table_dir))


def monthly_batches(exclusions_source: DataFrame) -> DataFrame:
    """Exclusion rows with a known id, tagged with the calendar month of their date."""
    return (exclusions_source.where(F.col("NPI") != 0)
            .select(F.col("NPI").cast("bigint").alias("npi"), F.col("EXCLDATE").alias("excl_date"),
                    F.date_format("EXCLDATE", "yyyy-MM").alias("month")))


def merge_batch(spark: SparkSession, table_dir: str, batch: DataFrame) -> int:
    """Merge the whole months of a batch (npi, excl_date, month); returns the current version.

    Ids that are not in the table wait in the ledger until the provider joins. A
    batch that changes nothing writes no version.
    """
    v = current_version(spark, table_dir)
    if v is None:
        raise ValueError(f"label table at {table_dir} is not initialised")
    ledger = read_ledger(spark, table_dir)
    merged = batch.groupBy("month", "npi").agg(F.min("excl_date").alias("first_date"), F.count(F.lit(1)).alias("n"))
    months = merged.select("month").distinct()
    before = ledger.join(months, "month", "left_semi")
    if merged.exceptAll(before).isEmpty() and before.exceptAll(merged).isEmpty():
        return v
    return _write_version(spark, table_dir, v + 1, read_labels(spark, table_dir).select("npi"),
                          ledger.join(months, "month", "left_anti").unionByName(merged))
