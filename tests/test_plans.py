"""Plan checks and a partitioning property for the queries with reference SQL.

A cartesian product or nested-loop join pairs whole tables, and a
single-partition exchange moves every row into one task; the only exchange of
that kind allowed is the one under a keyless final aggregate, which receives
one partial row per partition. Results must not depend on how many shuffle
partitions there are or on whether joins are broadcast or sort-merged.
"""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

PAIRING_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _single_task_steps(plan: str):
    lines = plan.splitlines()
    return [lines[i - 1].strip() if i else "" for i, line in enumerate(lines)
            if "Exchange SinglePartition" in line
            and not (i and "HashAggregate(keys=[]" in lines[i - 1])]


PARTITION_CASES = ("providers", "labeled_providers", "link_payments", "payment_match_report", "drug_ttests",
                   "selected_drug_values", "describe_features", "specialty_weight", "provider_features",
                   "correlation_matrix", "preview")


@pytest.fixture
def other_partitioning(spark):
    settings = {"spark.sql.shuffle.partitions": "13",
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_checks_catch_pairing_joins_and_global_windows(spark):
    crossed = spark.range(3).crossJoin(spark.range(3))._jdf.queryExecution().executedPlan().toString()
    assert any(node in crossed for node in PAIRING_JOINS)
    ranked = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert _single_task_steps(ranked._jdf.queryExecution().executedPlan().toString()) != []
    total = spark.range(10).agg(F.sum("id"))
    assert _single_task_steps(total._jdf.queryExecution().executedPlan().toString()) == []
