"""Plans that read a source by column name and write it as a typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxwatch.plans import inputs
from rxwatch.session import work_path
from rxwatch.sources.tables import write_table


def _persist(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    out = work_path(spark, name)
    write_table(df, out)
    return spark.read.parquet(out)


def ingest_prescriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _persist(spark, inputs.prescriptions(spark, data_dir), "prescriptions")


def ingest_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _persist(spark, inputs.payments(spark, data_dir), "payments")


def ingest_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _persist(spark, inputs.exclusions(spark, data_dir), "exclusions")


# Reference SQL (DuckDB, over views named like the source tables).
INGEST_PRESCRIPTIONS_SQL = """SELECT npi, nppes_provider_last_org_name, nppes_provider_first_name,
  nppes_provider_city, nppes_provider_state, specialty_description, drug_name, generic_name,
  total_claim_count, total_day_supply, total_drug_cost FROM prescriptions"""
INGEST_PAYMENTS_SQL = """SELECT Physician_First_Name AS first_name, Physician_Last_Name AS last_name,
  Recipient_City AS city, Recipient_State AS state, Total_Amount_of_Payment_USDollars AS total_payment
  FROM payments"""
INGEST_EXCLUSIONS_SQL = "SELECT NPI AS npi, EXCLTYPE AS excltype FROM exclusions"
