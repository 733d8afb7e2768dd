"""Numbers for the rows of a table whose ids may be missing or repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxwatch.session import work_path


def keyed_rows(docs: DataFrame) -> DataFrame:
    """``docs`` as (key, row), with a different number for each row; it is stored, so that every reader sees the same numbers."""
    path = work_path(docs.sparkSession, "keyed-rows")
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    docs.select(F.monotonically_increasing_id().alias("key"), row).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def rows_in_order(docs: DataFrame) -> DataFrame:
    """``docs`` as (key, row) with a different key for each row, ascending by ``doc_id``.

    Ids that are present and unique are the keys themselves. Otherwise the rows are sorted by id and a hash
    of the text, those without an id first, numbered in that order and stored.
    """
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    repeated = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1 OR doc_id IS NULL")
    if repeated.isEmpty():
        return docs.select(F.col("doc_id").cast("long").alias("key"), row)
    order = ["id", "content"]
    ranges = docs.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("content"), row).repartitionByRange(
        *order).sortWithinPartitions(*order)
    path = work_path(docs.sparkSession, "sorted-rows")
    ranges.select(F.monotonically_increasing_id().alias("key"), "row").write.parquet(path)
    return docs.sparkSession.read.parquet(path)
