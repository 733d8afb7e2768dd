"""From raw documents to packed training sequences.

``run`` applies the stages in order; each reads what the one before it wrote:
quality rules drop junk, one document of each near-duplicate group stays,
strings repeated elsewhere are cut out, documents with benchmark items go, and
what is left is packed into training sequences.

Write a stage's result before calling the next stage, as ``run`` does: each stage
first deletes what the one before it stored for its own use.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxwatch.llm import decontamination, ngram_join, packing, quality_rules, repeated_spans
from rxwatch.llm.queries import table, written
from rxwatch.session import delete_work_paths, noted_work_paths

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
#: Folders that the last stage called has stored for its own use.
_stored: list[str] = []


def releasing(stage: Stage) -> Stage:
    """``stage``, after the folders of the stage before it are deleted."""
    @wraps(stage)
    def staged(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        delete_work_paths(spark, _stored)
        with noted_work_paths() as own:
            try:
                return stage(spark, docs, data_dir)
            finally:
                _stored.extend(own)

    return staged


@releasing
def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return quality_rules.good_documents(docs, table(spark, data_dir, "labels"))


@releasing
def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return ngram_join.one_of_each(docs)


@releasing
def without_repeated_strings(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return repeated_spans.without_repeats(docs)


@releasing
def without_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return decontamination.clean_documents(docs, table(spark, data_dir, "benchmark"))


@releasing
def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return packing.pack(docs, packing.byte_length(F.col("text")))


STAGES = [
    ("quality rules", good_quality),
    ("near duplicates", without_near_duplicates),
    ("repeated strings", without_repeated_strings),
    ("benchmark items", without_benchmark_items),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``; returns where every piece goes."""
    docs = table(spark, data_dir, "documents")
    before: list[str] = []
    for name, stage in STAGES:
        made = stage(spark, docs, data_dir)
        with noted_work_paths() as result:
            docs = written(made, name.replace(" ", "-"))
        delete_work_paths(spark, before)
        before = result
    return docs
