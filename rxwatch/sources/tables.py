"""Read sources by column name with declared types, and write typed tables.

Sources may be Parquet (the default) or CSV with a header. Columns are bound
by name, never by position, so extra or reordered source columns are harmless;
a missing required column fails before any job runs. Selecting by name keeps
Parquet column pruning intact: the scan reads only the listed columns.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxwatch import schemas
from rxwatch.sources.csv_export import read_csv_text


class MissingColumnsError(ValueError):
    """A source lacks columns that a reader requires."""


def load_source(spark: SparkSession, path: str, fmt: str = "parquet",
                options: Mapping[str, str] | None = None) -> DataFrame:
    """Open a source as it is, without selecting columns; CSV columns are all text."""
    if fmt == "csv":
        return read_csv_text(spark, path, options)
    return spark.read.format(fmt).options(**(options or {})).load(path)


def require_columns(df: DataFrame, required, source: str = "source") -> None:
    """Fail with the list of required columns that the frame does not have."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(f"{source} is missing required columns: {missing}")


def bind_columns(df: DataFrame, columns: Mapping[str, object], source: str = "source") -> DataFrame:
    """Select columns by exact name, cast to declared types and rename.

    ``columns`` maps a source column to either a type, or a (new name, type) pair.
    """
    require_columns(df, list(columns), source)
    out = []
    for name, spec in columns.items():
        alias, dtype = (name, spec) if isinstance(spec, str) else spec
        out.append(F.col(f"`{name}`").cast(dtype).alias(alias))
    return df.select(*out)


def read_prescriptions(spark: SparkSession, path: str, fmt: str = "parquet",
                       options: Mapping[str, str] | None = None) -> DataFrame:
    """The eleven prescription columns, by name, with declared types."""
    return bind_columns(load_source(spark, path, fmt, options), schemas.PRESCRIPTION_COLUMNS,
                        "prescriptions")


def read_payments(spark: SparkSession, path: str, fmt: str = "parquet",
                  options: Mapping[str, str] | None = None) -> DataFrame:
    """Payments with canonical names: first_name, last_name, city, state, total_payment."""
    return bind_columns(load_source(spark, path, fmt, options), schemas.PAYMENT_COLUMNS, "payments")


def read_exclusions(spark: SparkSession, path: str, fmt: str = "parquet",
                    options: Mapping[str, str] | None = None) -> DataFrame:
    """Exclusion rows as npi and excltype, every row kept (including id 0)."""
    return bind_columns(load_source(spark, path, fmt, options), schemas.EXCLUSION_COLUMNS,
                        "exclusions")


def read_provider_summary(spark: SparkSession, path: str, fmt: str = "parquet",
                          options: Mapping[str, str] | None = None) -> DataFrame:
    """Every summary column in source order; npi as bigint and the eleven measures as doubles."""
    df = load_source(spark, path, fmt, options)
    require_columns(df, ("npi",) + schemas.CLUSTER_FEATURES, "provider_summary")
    measures = set(schemas.CLUSTER_FEATURES)
    cols = []
    for name in df.columns:
        c = F.col(f"`{name}`")
        if name == "npi":
            c = c.cast("bigint")
        elif name in measures:
            c = c.cast("double")
        cols.append(c.alias(name))
    return df.select(*cols)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by=None) -> None:
    """Write a table, replacing whatever an earlier run left at ``path``."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    """Location of a named table inside a data folder."""
    return f"{folder.rstrip('/')}/{name}.{fmt}"


def find_table(spark: SparkSession, folder: str, name: str) -> tuple[str, str]:
    """Location and format of a named table: ``<name>.csv`` where the folder has that and no ``<name>.parquet``."""
    def exists(path: str) -> bool:
        found = spark._jvm.org.apache.hadoop.fs.Path(path)
        return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)

    parquet, csv = (table_path(folder, name, fmt) for fmt in ("parquet", "csv"))
    return (csv, "csv") if exists(csv) and not exists(parquet) else (parquet, "parquet")
