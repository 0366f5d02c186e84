"""Near-duplicate detection using a chosen-path set similarity join.

1. Compute MinHash tokens for each document and deduplicate identical shingle sets.
2. Build trees over the tokens to bucket similar documents into small nodes (see `chosen_path`).
3. Compare all pairs within each node by sketch, then verify the candidates on their full shingle
   sets. Each task emits a spanning forest of its edges rather than every matching pair.
4. Compute connected components from the edges.

A task holds at most a few small nodes' worth of any one group, and only candidate texts are
shuffled for verification.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import minhash
from tillhouse.llm.arrays import (
    RaggedArray,
    slice_by_size,
    from_binary,
    matrix_to_binary,
    run_offsets,
    splitmix64_mix,
)
from tillhouse.llm.chosen_path import (
    ChosenPath,
    split_into_random_blocks,
    build_trees,
    build_comparison_tiles,
)
from tillhouse.llm.components import (
    connected_components,
    local_components,
    update_components,
)
from tillhouse.llm.documents import doc_id, repeat_documents, row_hash, valid_utf8_text
from tillhouse.llm.tasks import (
    CHUNK_BYTES,
    map_groups,
    apply_text_udf,
    with_shuffle_cleanup,
)
from tillhouse.operators.joins import broadcast_if_small, lookup
from tillhouse.sources.scratch import pin, temporary_pins


def find_near_duplicates(docs: DataFrame, join: ChosenPath | None = None) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `kept` and `row_hash` for each row of `docs`.

    `component_id` is the smallest `doc_id` in the connected component, and that document is kept.
    Every edge is verified on the full shingle sets of the untruncated texts. The similarity
    threshold is inclusive.

    A text without words has an empty shingle set and never matches. A row with a null `doc_id`
    never matches either; it is kept, with a null component. Duplicate rows get the same result.
    Different texts sharing a `doc_id` may merge their components. Empty input gives an empty result.
    """
    join = join or ChosenPath()
    with with_shuffle_cleanup(docs.sparkSession), temporary_pins() as pin_result:
        signatures = pin(_compute_signatures(docs, join))
        is_matchable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        distinct_sets = pin(
            signatures.filter(is_matchable)
            .groupBy("set_hash", "n_shingles", "tokens", "sketch")
            .agg(F.min("doc_id").alias("doc_id"))
        )
        parents = _cluster_similar_documents(
            distinct_sets, docs.select(doc_id(), valid_utf8_text()), join
        )
        components = _with_components(distinct_sets, parents).select(
            "set_hash", "component"
        )
        keyed_docs = signatures.withColumn(
            "set_hash", F.when(is_matchable, F.col("set_hash"))
        )
        component = F.coalesce("component", "doc_id")
        return pin_result(
            lookup(keyed_docs, components, "set_hash", "left").select(
                "doc_id",
                "n_shingles",
                component.alias("component_id"),
                component.eqNullSafe(F.col("doc_id")).alias("kept"),
                "row_hash",
            )
        )


def drop_near_duplicates(docs: DataFrame, join: ChosenPath | None = None) -> DataFrame:
    """Return the rows kept by `find_near_duplicates`, with all columns. Duplicate rows appear once."""
    return repeat_documents(docs, find_near_duplicates(docs, join), F.max("kept"))


def _compute_signatures(docs: DataFrame, join: ChosenPath) -> DataFrame:
    def compute_batch_signatures(texts: pa.Array) -> pa.Array:
        shingles = minhash.shingle_sets(texts, join.shingle_words)
        tokens = minhash.compute_minhash_tokens(shingles, join.seed)
        set_hash = np.column_stack(
            [
                shingles.sum(shingles.values),
                shingles.sum(splitmix64_mix(shingles.values)),
            ]
        )
        fields = {
            "set_hash": set_hash,
            "tokens": tokens,
            "sketch": minhash.build_sketches(tokens),
        }
        columns = [pa.array(shingles.sizes), *map(matrix_to_binary, fields.values())]
        return pa.StructArray.from_arrays(columns, ["n_shingles", *fields])

    schema = "n_shingles long, set_hash binary, tokens binary, sketch binary"
    signature = apply_text_udf(compute_batch_signatures, schema, F.col("text")).alias(
        "signature"
    )
    return docs.select(doc_id(), row_hash(), signature).select(
        "doc_id", "row_hash", "signature.*"
    )


def _cluster_similar_documents(
    distinct_sets: DataFrame, texts: DataFrame, join: ChosenPath
) -> DataFrame:
    """Map each document connected to a smaller `doc_id` to its component id, as `parent`."""
    leaves, dense_nodes = build_trees(distinct_sets, join)
    nodes = (
        leaves
        if dense_nodes is None
        else leaves.union(split_into_random_blocks(dense_nodes, join))
    )
    candidates = _find_candidate_groups(
        nodes.withColumn("component", F.col("doc_id")), join
    )
    if dense_nodes is None:
        return connected_components(_verify_candidates(candidates, texts, join))

    # Fetch the texts for both blocks and tiles in a single scan of the corpus.
    required_ids = pin(
        candidates.select("doc_id").union(dense_nodes.select("doc_id")).distinct()
    )
    texts = pin(texts.join(broadcast_if_small(required_ids), "doc_id", "left_semi"))
    parents = connected_components(_verify_candidates(candidates, texts, join))
    tile_candidates = _find_candidate_groups(
        build_comparison_tiles(_with_components(dense_nodes, parents), join), join
    )
    return update_components(parents, _verify_candidates(tile_candidates, texts, join))


def _with_components(df: DataFrame, parents: DataFrame) -> DataFrame:
    joined = lookup(df, broadcast_if_small(parents), "doc_id", "left")
    return joined.withColumn("component", F.coalesce("parent", "doc_id")).drop("parent")


def _find_candidate_groups(members: DataFrame, join: ChosenPath) -> DataFrame:
    """Return the candidates for exact verification, each in one or more groups of bounded size."""
    compare = partial(_compare_sketches, join)
    schema = "group long, doc_id long"
    return pin(
        map_groups(members.repartition("node"), "node", compare, schema).distinct()
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, join: ChosenPath
) -> DataFrame:
    """Return edges that span the verified matches within each candidate group."""
    by_group = (
        texts.join(broadcast_if_small(candidates), "doc_id")
        .repartition("group")
        .distinct()
    )
    compare = partial(_compare_sets, join)
    schema = "doc_id long, parent long"
    return pin(map_groups(by_group, "group", compare, schema))


def _compare_sketches(join: ChosenPath, nodes: pa.RecordBatch) -> pa.RecordBatch:
    """Group each node's documents by sketch similarity, ignoring pairs in the same component."""
    node, ids, places, component = (
        nodes[name].to_numpy() for name in ("node", "doc_id", "places", "component")
    )
    sketches = from_binary(nodes["sketch"], np.uint64).values
    left, right = minhash.find_similar_sketch_pairs(
        node, sketches, join.max_sketch_differences
    )
    is_cross_component = component[left] != component[right]
    labels = local_components(
        len(ids), left[is_cross_component], right[is_cross_component]
    )

    indices = np.flatnonzero(np.bincount(labels)[labels] > 1)
    indices = indices[np.lexsort((ids[indices], labels[indices]))]
    groups = RaggedArray(ids[indices], run_offsets(labels[indices]))
    hashes = splitmix64_mix(groups.values.view(np.uint64))
    # Different trees find largely the same small groups. Keying these by their first member merges
    # them, so their texts are shuffled only once.
    is_small = groups.sum(places[indices]) * join.trees <= join.node_size
    group_ids = np.where(
        is_small, hashes[groups.offsets[:-1]], groups.sum(hashes)
    ).view(np.int64)
    return pa.record_batch(
        {"group": group_ids.repeat(groups.sizes), "doc_id": groups.values}
    )


def _compare_sets(join: ChosenPath, groups: pa.RecordBatch) -> pa.RecordBatch:
    """Cluster each group by exact set similarity and link documents to their cluster's smallest id."""
    ids = groups["doc_id"].to_numpy()
    texts = groups["text"]
    threshold = Fraction(join.similarity).limit_denominator(10**6)
    offsets = run_offsets(groups["group"].to_numpy())
    parents = ids.copy()
    for chunk in slice_by_size(
        np.add.reduceat(pc.binary_length(texts).to_numpy(), offsets[:-1]), CHUNK_BYTES
    ):
        bounds = offsets[chunk.start : chunk.stop + 1].tolist()
        shingles = minhash.shingle_sets(
            texts[bounds[0] : bounds[-1]], join.shingle_words
        )
        for start, stop in pairwise(bounds):
            pairs = minhash.find_similar_set_pairs(
                shingles.rows(start - bounds[0], stop - bounds[0]), threshold
            )
            labels = start + local_components(stop - start, *pairs)
            np.minimum.at(parents, labels, ids[start:stop])
            parents[start:stop] = parents[labels]
    has_parent = parents != ids
    return pa.record_batch({"doc_id": ids[has_parent], "parent": parents[has_parent]})
