"""Batch-keyed upsert tables and file-system helpers for incremental jobs.

A streaming aggregation in update mode emits, per micro-batch, the current
running values of the keys that changed. Each batch is written to its own
folder named by the batch id, replacing that folder if the batch is replayed
after a failure, so a replay never double counts. Readers resolve a key to the
row of its latest batch. State between batches lives in the streaming
checkpoint, which restarts resume from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def child_names(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


def batch_writer(path: str):
    """foreachBatch body writing a batch under ``path/batch_id=<id>``, replacing a replay."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def read_latest(spark: SparkSession, path: str, keys, schema: str | None = None) -> DataFrame:
    """One row per key: the values written by the key's latest batch."""
    keys = list(keys)
    if not child_names(spark, path):
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schema)
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
