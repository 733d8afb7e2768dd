"""Plans for the incremental jobs: streamed totals and the monthly label merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxwatch.operators.providers import chosen_profiles
from rxwatch.plans import inputs
from rxwatch.plans import sql_fragments as sqlf
from rxwatch.session import work_path
from rxwatch.sources import tables
from rxwatch.streaming import jobs, labels
from rxwatch.streaming.storage import is_folder


def stream_source(spark: SparkSession, data_dir: str, name: str) -> dict[str, str | None]:
    """Where a table's files arrive: its own folder or, for a table of one file, the folder that holds it."""
    path = tables.table_path(data_dir, name)
    if is_folder(spark, path):
        return {"source_dir": path, "glob": None}
    return {"source_dir": data_dir, "glob": f"{name}.parquet"}


def payment_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    run = work_path(spark, "payment_totals_stream")
    return jobs.payment_totals_stream(spark, output_path=f"{run}/totals", checkpoint_path=f"{run}/checkpoint",
                                      **stream_source(spark, data_dir, "payments"))


def provider_payments_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    run = work_path(spark, "provider_payments_stream")
    # Written once, so that no micro-batch works the profiles out again.
    chosen_profiles(inputs.prescriptions(spark, data_dir)).write.parquet(f"{run}/profiles")
    return jobs.provider_payments_stream(spark, profiles=spark.read.parquet(f"{run}/profiles"),
                                         output_path=f"{run}/totals", checkpoint_path=f"{run}/checkpoint",
                                         **stream_source(spark, data_dir, "payments"))


def provider_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    run = work_path(spark, "provider_stats_stream")
    return jobs.provider_stats_stream(spark, output_path=f"{run}/stats", checkpoint_path=f"{run}/checkpoint",
                                      **stream_source(spark, data_dir, "prescriptions"))


def run_exclusion_label_upsert(spark: SparkSession, data_dir: str, table_dir: str) -> DataFrame:
    """Initialise the label table if needed and merge all exclusion months not yet merged."""
    labels.initialize(spark, inputs.prescriptions(spark, data_dir), table_dir)
    source = tables.load_source(spark, tables.table_path(data_dir, "exclusions"))
    tables.require_columns(source, ("NPI", "EXCLDATE"), "exclusions")
    labels.merge_batch(spark, table_dir, labels.monthly_batches(source))
    return labels.read_labels(spark, table_dir)


def exclusion_label_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_exclusion_label_upsert(spark, data_dir, work_path(spark, "exclusion_labels_table"))


# Reference SQL (DuckDB, over views named like the source tables): the final
# state of each incremental job equals a one-shot aggregation of the whole input.
PAYMENT_TOTALS_STREAM_SQL = "WITH " + sqlf.TOTALS + " SELECT * FROM totals"
PROVIDER_STATS_STREAM_SQL = "WITH " + sqlf.STATS + " SELECT * FROM stats"
PROVIDER_PAYMENTS_STREAM_SQL = ("WITH " + sqlf.PROFILE + ", " + sqlf.TOTALS + """
  SELECT p.npi, t.total_payment_sum, coalesce(t.payment_count, 0) AS payment_count
  FROM profile p LEFT JOIN totals t ON t.first_name = p.first_name AND t.last_name = p.last_name
    AND t.city = p.city AND t.state = p.state""")
EXCLUSION_LABEL_UPSERT_SQL = """SELECT n.npi, CASE WHEN x.npi IS NULL THEN 0 ELSE 1 END AS is_fraud,
  x.first_date AS first_exclusion_date, coalesce(x.n, 0) AS exclusion_rows
  FROM (SELECT DISTINCT npi FROM prescriptions) n
  LEFT JOIN (SELECT NPI AS npi, min(EXCLDATE) AS first_date, count(*) AS n FROM exclusions
             WHERE NPI <> 0 GROUP BY NPI) x ON x.npi = n.npi"""
