"""Limit task size for large joins and high-cardinality aggregations.

Spark sizes tasks by their compressed input. A row of a few ids takes over ten times as much space
in a hash table, so default-sized tasks need gigabytes of memory. Task size is reduced through
configuration because a `repartition` would prevent partial aggregation and splitting of hot keys.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from math import ceil

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.scratch import allocate_scratch_path

ROWS_PER_PARTITION = 250_000
PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
SMALL_TASK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
}


def create_small_task_session(spark: SparkSession, input_rows: int = 0) -> SparkSession:
    """Derive a session from `spark` with a lower skew threshold and partitions for `input_rows`."""
    session = spark.newSession()
    inherited_conf = dict(spark.conf.getAll.items() - session.conf.getAll.items())
    default_partitions = spark.conf.get(PARTITIONS_SETTING) or spark.conf.get(
        "spark.sql.shuffle.partitions"
    )
    num_partitions = max(int(default_partitions), ceil(input_rows / ROWS_PER_PARTITION))
    for key, value in inherited_conf.items():
        # Static settings cannot be set at runtime. They already apply through the shared context.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    for key, value in {
        **SMALL_TASK_SETTINGS,
        PARTITIONS_SETTING: num_partitions,
    }.items():
        session.conf.set(key, value)
    return session


def run_in_small_tasks(
    spark: SparkSession, input_rows: int, query: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Materialize `query` in scratch space, scaling the number of tasks with `input_rows`.

    The query runs in its own session. The result is bound to `spark`, whose settings do not change.
    """
    df = query(create_small_task_session(spark, input_rows))
    path = allocate_scratch_path(spark, "result")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
