"""Chosen-path trees for set similarity joins (Christiani, Pagh and Sivertsen, 2018).

Each tree node samples random signature positions and splits its members by their MinHash tokens at
those positions. Oversized nodes are split again, and small ones become leaves for all-pairs
comparison. Enough independent trees are built to reach the target recall.

An oversized node with high mean similarity is a dense cluster, which splitting would only
replicate. A node that is still oversized at the maximum depth is treated the same way. A cluster is
first compared in blocks (`split_into_random_blocks`), which merges most of its near-duplicates into
one component. The remaining members are then compared with the whole cluster
(`build_comparison_tiles`). No pair that could connect two components is skipped.

A member is a row with the columns in `MEMBER_COLUMNS`.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm import minhash
from tillhouse.llm.arrays import from_binary
from tillhouse.llm.documents import deterministic_uniform
from tillhouse.llm.tasks import ship_library
from tillhouse.operators.joins import broadcast_if_small, lookup, union_by_name
from tillhouse.sources.scratch import pin

MEMBER_COLUMNS = ["node", "doc_id", "places", "sketch"]
# A document uses one node slot (`places`) per this many shingles, which bounds the text per node.
SHINGLES_PER_SLOT = 1024
# Expected number of members sampled to estimate an oversized node's mean similarity.
SIMILARITY_SAMPLE_SIZE = 48
# Assigning a document to blocks in this many of its clusters is enough to connect the blocks.
BLOCKS_PER_DOCUMENT = 2
# Depth multiplier for the trees that split very large, low-similarity clusters.
EXTRA_DEPTH = 4


@dataclass(frozen=True)
class ChosenPath:
    """Configuration for the similarity join.

    Two documents match if their sets of `shingle_words`-word shingles have a Jaccard similarity of
    at least `similarity`. A pair exactly at that threshold shares a node at the maximum depth in
    some tree with probability `recall`; more similar pairs do so more often. Nodes of up to
    `node_size` slots are compared exhaustively, and paths are limited to `max_depth` tokens.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    recall: float = 0.999
    node_size: int = 1024
    max_depth: int = 8
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0.5 <= self.similarity <= 1 and 0 < self.recall <= 0.999_999):
            raise ValueError(
                "similarity must be from 0.5 to 1, and recall between 0 and 1"
            )
        if min(self.shingle_words, self.max_depth) < 1 or self.node_size < 2:
            raise ValueError(
                "shingles and paths cannot be empty, and a node must hold a pair"
            )

    @cached_property
    def trees(self) -> int:
        """The number of trees needed for `recall`, given the distribution of matching tokens."""
        match_rate = np.arange(minhash.NUM_PERMUTATIONS + 1) / minhash.NUM_PERMUTATIONS
        extra_prob, branches = math.modf(1 / self.similarity)
        collision_prob = np.ones_like(match_rate)
        for _ in range(self.max_depth):
            miss_prob = 1 - match_rate * collision_prob
            collision_prob = 1 - miss_prob**branches * (
                1 - extra_prob + extra_prob * miss_prob
            )
        pmf = _binomial_pmf(self.similarity)
        max_miss_rate = 0.99 * (1 - self.recall)
        return next(
            n for n in count(1) if pmf @ (1 - collision_prob) ** n <= max_miss_rate
        )

    @property
    def mass_similarity(self) -> float:
        """The mean similarity above which comparing a node is cheaper than splitting it.

        Each level retains a fraction of the pairs equal to that mean divided by `similarity`. A
        dense cluster is compared once, whereas its children would be compared in every tree.
        """
        return self.similarity * self.trees ** (-1 / max(self.max_depth - 1, 1))

    @cached_property
    def max_sketch_differences(self) -> int:
        """The sketch distance cutoff, using the 1% of the false-negative budget the trees leave."""
        mismatch_prob = (1 - self.similarity) * (
            1 - minhash.SKETCH_COLLISION_PROBABILITY
        )
        tail_prob = 1 - np.cumsum(_binomial_pmf(mismatch_prob))
        return int(np.argmax(tail_prob <= 0.01 * (1 - self.recall)))


def build_trees(
    signatures: DataFrame, join: ChosenPath
) -> tuple[DataFrame, DataFrame | None]:
    """Return the members of all leaf nodes, and the members of any dense clusters.

    `signatures` has `doc_id`, `n_shingles`, `tokens` and `sketch`. Pages that share a template form
    a low-similarity cluster with few matches, which tiling would compare pair by pair. Very large
    clusters of this kind are split with deeper trees instead. Many more such trees are needed, so
    they are built only for those documents.
    """
    slots = F.least(
        F.ceil(F.col("n_shingles") / SHINGLES_PER_SLOT), F.lit(join.node_size // 2)
    )
    documents = signatures.select("doc_id", slots.alias("places"), "sketch", "tokens")
    leaves, clusters = _grow(documents, join)
    if clusters is None:
        return leaves, None

    deep_join = replace(
        join, max_depth=EXTRA_DEPTH * join.max_depth, seed=join.seed + 1
    )
    # Above this size, a member would appear in more tiles than trees.
    is_large = F.col("load") > join.node_size * deep_join.trees
    needs_split = is_large & (F.col("likeness") < deep_join.mass_similarity)
    to_split = clusters.filter(needs_split).select(*documents.columns)
    clusters = clusters.filter(~needs_split)
    if to_split.count():
        deep_leaves, deep_clusters = _grow(pin(to_split.distinct()), deep_join)
        leaves = leaves.union(deep_leaves)
        clusters = (
            clusters
            if deep_clusters is None
            else union_by_name([clusters, deep_clusters])
        )
    return leaves, clusters.select(*MEMBER_COLUMNS)


def split_into_random_blocks(clusters: DataFrame, join: ChosenPath) -> DataFrame:
    """Randomly split clusters into small nodes, at most `BLOCKS_PER_DOCUMENT` per document."""
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("node"))
    members = clusters.withColumn("turn", row_number).filter(
        F.col("turn") <= BLOCKS_PER_DOCUMENT
    )
    block_id = F.xxhash64(
        "node", _block(F.ceil(F.col("load") / join.node_size), salt=0)
    )
    return (
        lookup(members, _compute_node_loads(members), "node")
        .withColumn("node", block_id)
        .select(*MEMBER_COLUMNS)
    )


def build_comparison_tiles(clusters: DataFrame, join: ChosenPath) -> DataFrame:
    """Build small nodes pairing a cluster's members with those outside its largest `component`.

    Every tree finds the same cluster, so clusters with the same largest component are merged first.
    """
    main_component = F.max(F.struct("load", "component"))["component"].alias("main")
    main_components = (
        _compute_node_loads(clusters, "component").groupBy("node").agg(main_component)
    )
    rekeyed = lookup(clusters, main_components, "node").withColumn(
        "node", F.col("main")
    )
    merged = pin(rekeyed.select(*MEMBER_COLUMNS, "component").distinct())

    is_outside_main = F.col("component") != F.col("node")
    tile_side = join.node_size // 2
    grid_sizes = merged.groupBy("node").agg(
        F.ceil(F.sum(F.when(is_outside_main, F.col("places"))) / tile_side).alias(
            "rows"
        ),
        F.ceil(F.sum("places") / tile_side).alias("columns"),
    )
    members = lookup(merged, broadcast_if_small(pin(grid_sizes.dropna())), "node")

    def explode_indices(axis: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(axis) - 1))

    row = _block(F.col("rows"), salt=1)
    column = _block(F.col("columns"), salt=2)
    join_sides = (
        members.filter(is_outside_main).withColumns(
            {"row": row, "column": explode_indices("columns")}
        ),
        members.withColumns({"row": explode_indices("rows"), "column": column}),
    )
    tile_id = F.xxhash64("node", "row", "column")
    return (
        union_by_name(join_sides)
        .withColumn("node", tile_id)
        .select(*MEMBER_COLUMNS, "component")
    )


def _grow(documents: DataFrame, join: ChosenPath) -> tuple[DataFrame, DataFrame | None]:
    """Build one set of trees level by level. Cluster members include `load` and `likeness`."""
    tree_ids = F.explode(F.sequence(F.lit(1), F.lit(join.trees)))
    root_id = F.xxhash64(F.lit(join.seed), "tree")
    members = documents.withColumn("tree", tree_ids).withColumn("node", root_id)
    leaves, clusters = [], []
    for _ in range(join.max_depth):
        members = _split_nodes(members, join)
        oversized_nodes = pin(
            _compute_node_loads(members).filter(F.col("load") > join.node_size)
        )
        if not oversized_nodes.count():
            leaves.append(members)
            break
        members_with_load = lookup(
            members, broadcast_if_small(oversized_nodes), "node", "left"
        )
        leaves.append(members_with_load.filter(F.col("load").isNull()))
        members = pin(members_with_load.filter(F.col("load").isNotNull()))

        dense_nodes = pin(
            _estimate_node_similarity(members, join).filter(
                F.col("likeness") >= join.mass_similarity
            )
        )
        if dense_nodes.count():
            dense_nodes = broadcast_if_small(dense_nodes)
            clusters.append(members.join(dense_nodes, "node"))
            members = members.join(dense_nodes, "node", "left_anti")
    else:
        clusters.append(members.withColumn("likeness", F.lit(0.0)))
    return union_by_name(leaves).select(*MEMBER_COLUMNS), (
        pin(union_by_name(clusters)) if clusters else None
    )


def _split_nodes(members: DataFrame, join: ChosenPath) -> DataFrame:
    """Assign members to child nodes. Each node samples 1 / similarity positions on average, so a
    pair at the similarity threshold is expected to share one child."""
    num_positions = F.floor(
        1 / join.similarity + deterministic_uniform(join.seed, "node")
    ).cast("int")
    position = F.pmod(
        F.xxhash64("node", "selection"), F.lit(minhash.NUM_PERMUTATIONS)
    ).cast("int")
    token = F.substr("tokens", 2 * position + 1, F.lit(2))
    return (
        members.withColumn("selection", F.explode(F.sequence(F.lit(1), num_positions)))
        .withColumn("node", F.xxhash64("node", "selection", token))
        .select(*MEMBER_COLUMNS, "tokens")
    )


def _estimate_node_similarity(members: DataFrame, join: ChosenPath) -> DataFrame:
    """Estimate each node's mean similarity. This only selects a strategy; no member is dropped."""

    def estimate_similarity(sample: pa.Table) -> pa.Table:
        tokens = from_binary(sample["tokens"], np.uint16).values.reshape(
            -1, minhash.NUM_PERMUTATIONS
        )
        return pa.table(
            {"node": sample["node"][:1], "likeness": [minhash.mean_similarity(tokens)]}
        )

    ship_library(members.sparkSession)
    sample_rate = SIMILARITY_SAMPLE_SIZE * F.col("places") / F.col("load")
    sample = members.filter(
        deterministic_uniform(join.seed, "node", "doc_id") < sample_rate
    ).select("node", "tokens")
    return sample.groupBy("node").applyInArrow(
        estimate_similarity, "node long, likeness double"
    )


def _compute_node_loads(members: DataFrame, *within: str) -> DataFrame:
    return members.groupBy("node", *within).agg(F.sum("places").alias("load"))


def _block(num_blocks: Column, salt: int) -> Column:
    return F.pmod(F.xxhash64("node", "doc_id", F.lit(salt)), num_blocks)


def _binomial_pmf(p: float) -> np.ndarray:
    """Return the binomial PMF for one trial per signature position with success probability `p`."""
    n = minhash.NUM_PERMUTATIONS
    return np.array([math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)])
