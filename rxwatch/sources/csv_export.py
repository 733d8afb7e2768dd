"""CSV export of tables as a folder of part files with a header.

Nulls are written as empty fields and empty text as a quoted empty field; spaces
around a text are kept; fields holding commas, quotes or line
breaks are quoted with doubled inner quotes; text such as NA stays text.
Reading back binds columns by header name and restores declared types.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from multiprocessing.pool import ThreadPool
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": "",
               "encoding": "UTF-8", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
#: What a quoted empty field reads as before it becomes an empty text; no exported text holds it.
EMPTY = "\ue000"
#: Rows of an exported file at most: one task reads a whole file back.
FILE_ROWS = 500_000
#: Files whose headers are read at the same time.
HEADERS_AT_ONCE = 16


def write_csv_folder(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV parts under ``path``, replacing an earlier export."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).option("quoteAll", "false").option("maxRecordsPerFile", FILE_ROWS).csv(path)


def read_csv_text(spark: SparkSession, path: str, options: Mapping[str, str] | None = None) -> DataFrame:
    """Every column that all CSV files at ``path`` have, as text; empty fields are null, quoted empty ones empty text.

    Each file has a header. Files are grouped by it and each group is read by its own, so files may list their
    columns in different orders or have more of them. Quoted text may hold line breaks, so one task reads each
    file; where it never does, the option ``multiLine=false`` lets Spark split large files.
    """
    reader = (lambda: spark.read.options(**CSV_OPTIONS).option("inferSchema", "false").option("multiLine", "true")
              .option("emptyValue", EMPTY).options(**(options or {})))
    whole = reader().csv(path)
    files = sorted(whole.inputFiles())
    groups: dict[tuple[str, ...], list[str]] = {}
    with ThreadPool(HEADERS_AT_ONCE) as pool:
        header = lambda file: tuple(reader().csv(unquote(file)).columns)
        for file, columns in zip(files, pool.map(inheritable_thread_target(spark)(header), files), strict=True):
            groups.setdefault(columns, []).append(unquote(file))
    # A file without even a header has no rows either.
    groups.pop((), None)
    common = [c for c in next(iter(groups), whole.columns) if all(c in columns for columns in groups)]
    parts = [reader().csv(own) for own in groups.values()] if len(groups) > 1 else [whole]
    text = {name: F.col("`" + name.replace("`", "``") + "`") for name in common}
    return reduce(DataFrame.unionByName, (
        part.select(*[F.when(c == EMPTY, "").otherwise(c).alias(name) for name, c in text.items()]) for part in parts))


def read_csv_folder(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export back, binding columns by name and casting to ``schema``."""
    raw = read_csv_text(spark, path)
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"export at {path} lacks columns {missing}")
    return raw.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])
