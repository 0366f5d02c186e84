"""Connected components: distributed for graphs of any size, and in-memory within a single task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import is_distinct_from
from tillhouse.operators.joins import broadcast_if_small, lookup, union_by_name
from tillhouse.sources.scratch import pin

EDGES_PER_FILE = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each document to the root (smallest ID) of its connected component.

    `edges` is materialised and points from `doc_id` to a smaller `parent`. The result has one row
    per non-root document in the graph. Each iteration attaches a document to its smallest parent,
    moves its other edges to that parent, and applies pointer jumping (Liu and Tarjan, 2019). As a
    result, a chain converges in logarithmically many iterations, the edge count never grows, and no
    task collects a document's neighbours.
    """
    # The shuffle partition count is tuned for the texts, which are much larger than the edge list.
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, edges.count() // EDGES_PER_FILE)
    while True:
        parents = pin(
            edges.groupBy("doc_id")
            .agg(F.min("parent").alias("parent"))
            .coalesce(num_partitions)
        )
        parent_lookup = broadcast_if_small(parents)
        redirected = _replace_endpoint_with_parent(
            edges, "doc_id", parent_lookup
        ).filter(F.col("doc_id") != F.col("parent"))
        combined = union_by_name(
            [parents.withColumn("old_parent", F.col("parent")), redirected]
        )
        changed = is_distinct_from("parent", "old_parent").alias("changed")
        edges = pin(
            _orient_edges(
                _replace_endpoint_with_parent(combined, "parent", parent_lookup),
                changed,
            )
        )
        if not edges.filter("changed").count():
            return parents


def update_components(parents: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `edges` to a `connected_components` result, iterating only over the contracted graph."""
    parent_lookup = broadcast_if_small(parents)
    component_edges = _replace_endpoint_with_parent(
        _replace_endpoint_with_parent(edges, "doc_id", parent_lookup),
        "parent",
        parent_lookup,
    )
    merged = connected_components(pin(_orient_edges(component_edges)))
    return pin(
        _replace_endpoint_with_parent(
            parents, "parent", broadcast_if_small(merged)
        ).union(merged)
    )


def local_components(
    num_vertices: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each vertex with the smallest vertex ID in its connected component."""
    labels = np.arange(num_vertices, dtype=left.dtype)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(labels, grandparents := labels[labels]):
            labels = grandparents
        left, right = labels[left], labels[right]
        labels_differ = left != right
        left = left[labels_differ]
        right = right[labels_differ]
    return labels


def _replace_endpoint_with_parent(
    edges: DataFrame, endpoint: str, parents: DataFrame
) -> DataFrame:
    """Replace the given endpoint of each edge with its parent, if it has one."""
    joined = lookup(edges, parents.toDF(endpoint, "up"), endpoint, "left")
    return joined.withColumn(endpoint, F.coalesce("up", endpoint)).drop("up")


def _orient_edges(edges: DataFrame, *extra_columns: Column) -> DataFrame:
    endpoints = F.col("doc_id"), F.col("parent")
    ordered = F.greatest(*endpoints).alias("doc_id"), F.least(*endpoints).alias(
        "parent"
    )
    return edges.filter(endpoints[0] != endpoints[1]).select(*ordered, *extra_columns)
