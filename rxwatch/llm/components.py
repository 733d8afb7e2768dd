"""Connected components of a link table, by alternating large-star and small-star steps.

Each step is two aggregations over the links; nothing is gathered on the driver
but one count and one checksum per step, and every step is written to shared
storage, so that a lost executor repeats one step only.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxwatch.session import work_path


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a long, b long); a component is named by its smallest id."""
    spark = links.sparkSession

    def kept(edges: DataFrame) -> tuple[DataFrame, tuple]:
        path = work_path(spark, "components")
        edges.filter("a > b").distinct().write.parquet(path)
        edges = spark.read.parquet(path)
        return edges, tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges, state = kept(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    for _ in itertools.count():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        # Large star: larger neighbours move to the smallest neighbour.
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges, _ = kept(large)
        # Small star: smaller neighbours, and the id itself, move to the smallest of them.
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        small = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges, now = kept(small.unionByName(least.select("a", F.col("m").alias("b"))))
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
