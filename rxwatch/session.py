"""Session construction and shared storage locations.

Jobs that write tables or cut lineage use the folder named by
``spark.checkpoint.dir``: on a cluster it is shared storage that survives the
loss of an executor. Where the setting is absent, a local session gets a private
folder in its place; on a cluster that folder would be on one machine only, so
an error asks for the setting.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

#: Folders handed out by ``work_path`` within ``noted_work_paths``.
_noted: ContextVar[list[str] | None] = ContextVar("noted", default=None)

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "rxwatch", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution switched on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared work folder, registering a private one only if none is set."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root
    existing = spark.sparkContext.getCheckpointDir()
    if existing:
        return existing
    master = spark.sparkContext.master
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    root = tempfile.mkdtemp(prefix="rxwatch-work-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def work_path(spark: SparkSession, *parts: str, unique: bool = True) -> str:
    """A folder under the shared work location; a fresh one per call when ``unique``."""
    root = ensure_checkpoint_dir(spark)
    pieces = ["rxwatch", *parts]
    if unique:
        pieces.append(uuid.uuid4().hex)
    path = os.path.join(root, *pieces)
    if unique and (noted := _noted.get()) is not None:
        noted.append(path)
    return path


@contextmanager
def noted_work_paths() -> Iterator[list[str]]:
    """The fresh folders that ``work_path`` hands out inside the block, for ``delete_work_paths`` once nothing reads them."""
    paths: list[str] = []
    token = _noted.set(paths)
    try:
        yield paths
    finally:
        _noted.reset(token)


def delete_work_paths(spark: SparkSession, paths: list[str]) -> None:
    """Delete folders noted by ``noted_work_paths`` from the shared work location, and forget them."""
    while paths:
        path = spark._jvm.org.apache.hadoop.fs.Path(paths.pop())
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
