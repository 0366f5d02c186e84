"""Weighted source mixing, with each source's word budget solved as a subset-sum problem.

A source's target is met with full epochs plus one partial epoch. For the partial epoch, documents
are counted by exact length, a bounded knapsack decides how many of each length to sample, and a
seeded ordering decides which ones. The knapsack input has one row per distinct length, and a source
of n words has fewer than sqrt(2n) of those, so tasks stay small even for large sources.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import ROW_KEY, doc_id, repeat_documents, row_hash
from tillhouse.llm.tasks import apply_text_udf
from tillhouse.llm.words import count_words
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordering import with_group_row_number, with_row_number
from tillhouse.sources.scratch import pin, temporary_pins

Weights = Mapping[str | None, float] | Sequence[float]
# Words of each budget reserved for the knapsack solver, whose table is about twice this size.
KNAPSACK_WORDS = 1 << 16


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    budget: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return one row per row of `docs` with the number of copies to include in the mix.

    `weights` maps each `source` to its weight, defaulting to 0. A sequence of weights is instead
    assigned round-robin to the sources in code point order, nulls last. The sources share a total
    of `budget` times the corpus word count. Each target is capped at `max_epochs` times its
    source's size, and the excess is redistributed.

    The output columns are `doc_id`, `size` (whitespace-delimited word count), `source_size`,
    `target` (per source), `taken` (`size` times `copies`), `copies`, `source` and `row_hash`. The
    result depends on `seed` but not on partitioning.

    Null is treated as a regular source. Documents with no words are never sampled, and long ones
    are never truncated. Rows with a null or duplicate `doc_id` count as separate documents. Empty
    input gives empty output.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(weight_values) < 0 or budget < 0 or max_epochs < 1:
        raise ValueError(
            "a mix needs weights and a budget of at least 0, and at least one epoch"
        )

    word_count = apply_text_udf(
        lambda texts: pa.array(count_words(texts)), "long", F.col("text")
    )
    source = F.col("source").cast("string").alias("source")
    with temporary_pins() as pin_result:
        doc_sizes_df = pin(
            docs.select(doc_id(), row_hash(), source, word_count.alias("size"))
        )
        histogram_df = pin(
            doc_sizes_df.groupBy("source", "size").agg(F.count("*").alias("documents"))
        )
        sources_df = histogram_df.groupBy("source").agg(
            F.sum(F.col("size") * F.col("documents")).alias("source_size")
        )
        targets_df = _with_targets(
            pin(_with_weights(sources_df, weights)), budget, max_epochs
        )
        quotas_df = (
            lookup(histogram_df, targets_df, "source")
            .groupBy("source")
            .applyInArrow(
                lambda histogram: _compute_quotas(histogram, seed),
                "source string, size long, source_size long, target double, epochs long, more long",
            )
        )
        sort_keys = [F.xxhash64(F.lit(seed), *ROW_KEY), *ROW_KEY]
        ranked_df = with_group_row_number(
            doc_sizes_df, ["source", "size"], sort_keys, quotas_df
        )
        copies = F.col("epochs") + (F.col("position") <= F.col("more")).cast("long")
        plan_df = ranked_df.withColumns(
            {"taken": copies * F.col("size"), "copies": copies}
        )
        columns = [
            "size",
            "source_size",
            "target",
            "taken",
            "copies",
            "source",
            "row_hash",
        ]
        return pin_result(plan_df.select("doc_id", *columns))


def apply_mix(docs: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Repeat each row of `docs`, unchanged, as many times as the plan from `plan_mix` specifies."""
    return repeat_documents(docs, plan_df, F.sum("copies"))


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return how many documents of each positive length to sample to come closest to `budget`.

    All but the last `KNAPSACK_WORDS` words are allocated proportionally across lengths to preserve
    the source's length distribution. Ties between equally close totals go to the smaller one.
    """
    total_words = int(lengths @ counts)
    if budget >= total_words:
        return counts
    rng = np.random.default_rng(seed)
    proportional_budget = max(budget - KNAPSACK_WORDS, 0)
    fractional_parts, integer_parts = np.modf(
        counts * (proportional_budget / total_words)
    )
    quotas = integer_parts.astype(np.int64)
    remaining_words = proportional_budget - int(lengths @ quotas)
    for i in np.argsort(-fractional_parts / rng.exponential(size=len(lengths))):
        if fractional_parts[i] and lengths[i] <= remaining_words:
            quotas[i] += 1
            remaining_words -= lengths[i]
    return quotas + _bounded_knapsack(
        lengths, counts - quotas, budget - int(lengths @ quotas), rng
    )


def _bounded_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the document counts per length whose total word count is closest to `budget`.

    Binary splitting turns each count into items of 1, 2, 4, ... documents, which can be combined
    to form any quantity up to that count.
    """
    max_sum = budget + min(budget, int(lengths.max()))
    items = []
    for i, remaining in enumerate(np.minimum(counts, max_sum // lengths).tolist()):
        num_docs = 1
        while remaining > 0:
            items.append((i, min(num_docs, remaining)))
            remaining = remaining - num_docs
            num_docs = 2 * num_docs

    reachable = np.arange(max_sum + 1) == 0
    backpointers = np.zeros(max_sum + 1, np.int32)
    for item_index in rng.permutation(len(items)):
        if reachable[budget]:
            break
        i, num_docs = items[item_index]
        num_words = lengths[i] * num_docs
        new_sums = (
            np.flatnonzero(reachable[:-num_words] & ~reachable[num_words:]) + num_words
        )
        reachable[new_sums], backpointers[new_sums] = True, item_index

    sums = np.flatnonzero(reachable)
    num_words = sums[np.abs(sums - budget).argmin()]
    quotas = np.zeros_like(counts)
    while num_words:
        i, num_docs = items[backpointers[num_words]]
        quotas[i] += num_docs
        num_words -= lengths[i] * num_docs
    return quotas


def _compute_quotas(histogram: pa.Table, seed: int) -> pa.Table:
    """Compute the full epochs and partial-epoch document quota for each length in one source."""
    histogram = histogram.sort_by("size")
    lengths = histogram["size"].to_numpy()
    counts = histogram["documents"].to_numpy()
    target = histogram["target"][0].as_py()
    source_size = histogram["source_size"][0].as_py()
    epochs, remainder = divmod(round(target), max(source_size, 1))
    has_words = lengths > 0
    quotas = np.zeros_like(counts)
    quotas[has_words] = fit_budget(
        lengths[has_words], counts[has_words], remainder, seed
    )
    return (
        histogram.select(["source", "size", "source_size", "target"])
        .append_column("epochs", pa.array(epochs * has_words.astype(np.int64)))
        .append_column("more", pa.array(quotas))
    )


def _with_weights(sources_df: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = sources_df.sparkSession.createDataFrame(
            rows, "source string, weight double"
        )
        return lookup(sources_df, weights_df, "source", "left").fillna({"weight": 0.0})
    ranked_df = with_row_number(sources_df, [F.col("source").asc_nulls_last()], "turn")
    index = ((F.col("turn") - 1) % len(weights)).cast("int")
    return ranked_df.withColumn(
        "weight", F.get(F.lit([*map(float, weights)]), index)
    ).drop("turn")


def _with_targets(sources_df: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Compute each source's target word count by water-filling.

    The number of words per unit of weight is increased until no further source reaches its cap.
    """
    max_words = F.col("source_size") * max_epochs
    scale = 0.0
    while True:
        is_capped = F.col("weight") * scale > max_words
        total_words, capped_words, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, max_words).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight").cast("decimal(38,18)"))),
        ).first()
        next_scale = (
            (budget * total_words - capped_words) / float(uncapped_weight)
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            target = F.least(F.col("weight") * scale, max_words.cast("double"))
            return sources_df.select("source", "source_size", target.alias("target"))
        scale = next_scale
