"""Typed access to the source tables of a data folder.

A folder holds every table as ``<name>.parquet`` or as ``<name>.csv``, a file or a folder of files;
``fmt`` is only needed where it has both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxwatch import schemas
from rxwatch.session import ensure_checkpoint_dir
from rxwatch.sources import tables


def _located(spark: SparkSession, data_dir: str, name: str, fmt: str | None = None) -> tuple[str, str]:
    ensure_checkpoint_dir(spark)
    return (tables.table_path(data_dir, name, fmt), fmt) if fmt else tables.find_table(spark, data_dir, name)


def _bound(spark: SparkSession, data_dir: str, name: str, columns: dict) -> DataFrame:
    return tables.bind_columns(tables.load_source(spark, *_located(spark, data_dir, name)), columns, name)


def prescriptions(spark: SparkSession, data_dir: str, fmt: str | None = None) -> DataFrame:
    return tables.read_prescriptions(spark, *_located(spark, data_dir, "prescriptions", fmt))


def distinct_prescriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prescription lines with those published twice, equal in every column, taken once.

    Lines of one provider and drug are told apart by 128 bits hashed from all columns, so that long texts need not travel.
    """
    source = tables.load_source(spark, *_located(spark, data_dir, "prescriptions"))
    # Hashing passes over nulls, so where they are counts too.
    whole = [*(F.col(f"`{c}`") for c in source.columns), *(F.col(f"`{c}`").isNull() for c in source.columns)]
    marks = {f"_line_{k}": F.xxhash64(F.lit(k), *whole) for k in range(2)}
    lines = source.withColumns(marks)
    columns = schemas.PRESCRIPTION_COLUMNS | {m: (m, "bigint") for m in marks}
    return tables.bind_columns(lines, columns, "prescriptions").dropDuplicates(["npi", "drug_name", *marks]).drop(*marks)


def payments(spark: SparkSession, data_dir: str, fmt: str | None = None) -> DataFrame:
    return tables.read_payments(spark, *_located(spark, data_dir, "payments", fmt))


def payments_by_nature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments with the nature of each."""
    return _bound(spark, data_dir, "payments", schemas.PAYMENTS_BY_NATURE)


def payments_by_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments with who paid and when."""
    return _bound(spark, data_dir, "payments", schemas.PAYMENTS_BY_PAYER)


def exclusions(spark: SparkSession, data_dir: str, fmt: str | None = None) -> DataFrame:
    return tables.read_exclusions(spark, *_located(spark, data_dir, "exclusions", fmt))


def exclusion_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exclusion rows with names and dates."""
    return _bound(spark, data_dir, "exclusions", schemas.EXCLUSION_DETAILS)


def provider_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_provider_summary(spark, *_located(spark, data_dir, "provider_summary"))
