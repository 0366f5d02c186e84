"""Looking at physical plans."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame


def plan_of(rows: DataFrame) -> str:
    """The plan as text. After an action on `rows`, it is the one that adaptive execution ran."""
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def find_file_scans(rows: DataFrame, column: str) -> list[str]:
    """The file scans that read `column`."""
    scans = [line for line in plan_of(rows).splitlines() if "FileScan" in line]
    return [scan for scan in scans if re.search(rf"ReadSchema: .*[<,]{column}:", scan)]


def get_scan_metrics(rows: DataFrame) -> tuple[int, int]:
    """Run a plan that has one scan and no shuffle, and return what that scan read."""
    rows.collect()
    metrics = rows._jdf.queryExecution().executedPlan().collectLeaves().head().metrics()
    return metrics.apply("numFiles").value(), metrics.apply("numOutputRows").value()


def count_shuffles_per_scan(rows: DataFrame, table_name: str) -> list[int]:
    """For each scan of a table, how many shuffles its rows pass through."""
    return [
        sum(parent.nodeName() == "Exchange" for parent in above)
        for node, above in _walk_plan(rows._jdf.queryExecution().executedPlan())
        if node.nodeName().startswith("Scan") and table_name in node.toString()
    ]


def shuffled_columns(rows: DataFrame) -> list[set[str]]:
    """For each shuffle of a plan, the names of the columns that it carries."""
    return [
        set(node.schema().fieldNames())
        for node, _ in _walk_plan(rows._jdf.queryExecution().executedPlan())
        if node.nodeName() == "Exchange"
    ]


def get_shuffle_bytes_per_task(rows: DataFrame) -> list[list[int]]:
    """Run an adaptive plan, and return for each of its shuffles what every task read of it."""
    rows.toArrow()
    reads = []
    for node, above in _walk_plan(rows._jdf.queryExecution().executedPlan()):
        if node.nodeName() == "AQEShuffleRead":
            sizes = [
                spec.dataSize() for spec in _scala_seq_to_list(node.partitionSpecs())
            ]
            reads.append(
                [size if isinstance(size, int) else size.get() for size in sizes]
            )
        elif (
            node.nodeName() == "ShuffleQueryStage"
            and above[-1].nodeName() != "AQEShuffleRead"
        ):
            reads.append(list(node.mapStats().get().bytesByPartitionId()))
    return reads


def _walk_plan(node, above: tuple = ()) -> Iterator[tuple]:
    yield node, above
    if node.nodeName() == "AdaptiveSparkPlan":
        below = [node.executedPlan()]
    else:
        below = (
            [node.plan()]
            if node.nodeName().endswith("QueryStage")
            else _scala_seq_to_list(node.children())
        )
    for child in below:
        yield from _walk_plan(child, (*above, node))


def _scala_seq_to_list(sequence) -> list:
    return [sequence.apply(at) for at in range(sequence.size())]
