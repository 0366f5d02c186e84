"""Quality filtering with importance resampling (DSIR; Xie et al., 2023).

Two bag-of-n-grams models are fitted over the same hash buckets: one on the target (documents
labelled good) and one on the raw corpus. A document's importance weight is its likelihood ratio
under the two. Adding Gumbel noise to the log weights and taking the top k samples k documents
without replacement, in proportion to their weights.

Tasks accumulate counts in fixed-size arrays, and the texts are filtered without a shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import is_true
from tillhouse.llm.arrays import GOLDEN_RATIO_64, RaggedArray, splitmix64_mix
from tillhouse.llm.documents import (
    doc_id,
    row_hash,
    deterministic_uniform,
    valid_utf8_text,
)
from tillhouse.llm.tasks import (
    Batches,
    map_batches,
    apply_text_udf,
    rebatch_by_text_size,
)
from tillhouse.llm.words import PUNCTUATION, hash_words
from tillhouse.operators.joins import broadcast_if_small, lookup
from tillhouse.operators.ordering import with_row_number
from tillhouse.sources.scratch import pin, temporary_pins

# Pseudo-count per bucket used to smooth the target model towards the raw model.
PRIOR_PER_BUCKET = 10
HELD_OUT_FRACTION = 0.25
# Candidate thresholds are evenly spaced in asinh(log weight): dense near zero, a few thousand at most.
THRESHOLDS_PER_UNIT = 32


@dataclass(frozen=True)
class ResampleResult:
    """A sample drawn by `resample`.

    `scores` has one row per document: `doc_id`, `log_weight`, `sampling_key` and `kept`.
    """

    scores: DataFrame
    log_ratios: np.ndarray
    lowest_key: float
    seed: int

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows of `docs`, recomputing their sampling keys to avoid a shuffle."""
        return docs.filter(
            _log_weight(self.log_ratios) + _gumbel_noise(self.seed) >= self.lowest_key
        )


def resample(
    docs: DataFrame,
    labels: DataFrame,
    *,
    k: int | None = None,
    buckets: int = 10_000,
    max_target_docs: int = 500_000,
    seed: int = 0,
) -> ResampleResult:
    """Sample `k` rows of `docs` that resemble the documents whose `quality` in `labels` is 1.

    The target model is fitted on a seeded sample of up to roughly `max_target_docs` good documents,
    and the raw model on all documents. If `k` is omitted, it is calibrated on the held-out labels
    as the number of documents above the weight threshold that best separates good from bad.

    Labels with a null id or quality are ignored. If a document has several labels, the lowest is
    used. Without bad labels, all documents with words are kept. A text without words has a null
    weight and is never kept; long texts are scored without truncation. Rows with a null `doc_id`
    are scored normally. Duplicate rows tie, and all rows tied with the k-th are kept. Empty input
    gives an empty result.
    """
    if buckets < 1 or max_target_docs < 1 or (k or 0) < 0:
        raise ValueError(
            "buckets and max_target_docs must be positive, and k at least 0"
        )
    with temporary_pins() as pin_result:
        doc_labels = pin(
            labels.select(doc_id(), "quality")
            .dropna()
            .groupBy("doc_id")
            .agg((F.min("quality") == 1).alias("good"))
        )
        train_fraction = min(
            1 - HELD_OUT_FRACTION,
            max_target_docs / max(doc_labels.filter("good").count(), 1),
        )
        in_target = F.col("good") & (
            deterministic_uniform(seed, "doc_id") < train_fraction
        )
        log_ratios = _fit_log_ratios(docs, doc_labels.filter(in_target), buckets)

        weights = docs.select(
            doc_id(),
            _log_weight(log_ratios).alias("log_weight"),
            _gumbel_noise(seed).alias("noise"),
        )
        sampling_key = (F.col("log_weight") + F.col("noise")).alias("sampling_key")
        scores = pin_result(weights).select("doc_id", "log_weight", sampling_key)
        valid_scores = scores.filter(F.col("log_weight").isNotNull())
        if k is None:
            k = _calibrated_size(
                valid_scores,
                doc_labels.filter(~in_target),
                good_weight=1 / (1 - train_fraction),
            )
        lowest_key = _kth_highest_key(valid_scores, k)

    is_sampled = is_true(F.col("sampling_key") >= lowest_key)
    return ResampleResult(
        scores.withColumn("kept", is_sampled), log_ratios, lowest_key, seed
    )


def hashed_ngrams(texts: pa.Array, buckets: int) -> list[RaggedArray]:
    """Return the hash buckets of each text's unigrams, bigrams and punctuation runs.

    All repeated-word bigrams share one feature, because each is too rare to learn on its own.
    """
    words = hash_words(texts)
    previous = np.roll(words.values, 1)
    previous[words.offsets[:-1][words.sizes > 0]] = 0
    bigrams = np.where(
        previous == words.values,
        GOLDEN_RATIO_64,
        splitmix64_mix(previous * GOLDEN_RATIO_64 + words.values),
    )
    return [
        RaggedArray(
            (((ngrams.values >> 32) * np.uint64(buckets)) >> 32).view(np.int64),
            ngrams.offsets,
        )
        for ngrams in (
            words,
            RaggedArray(bigrams, words.offsets),
            hash_words(texts, PUNCTUATION),
        )
    ]


def _fit_log_ratios(docs: DataFrame, targets: DataFrame, buckets: int) -> np.ndarray:
    """Fit both models and return each bucket's log ratio of target to raw probability."""

    def count_ngrams(batches: Batches) -> Batches:
        raw_counts, target_counts = np.zeros((2, buckets), np.int64)
        for batch in rebatch_by_text_size(batches):
            in_target = batch["good"].is_valid().to_numpy(zero_copy_only=False)
            for ngrams in hashed_ngrams(batch["text"], buckets):
                raw_counts += np.bincount(ngrams.values, minlength=buckets)
                target_counts += np.bincount(
                    ngrams.values[in_target.repeat(ngrams.sizes)], minlength=buckets
                )
        nonzero = np.flatnonzero(raw_counts)
        yield pa.record_batch(
            {
                "bucket": nonzero,
                "raw": raw_counts[nonzero],
                "target": target_counts[nonzero],
            }
        )

    texts = docs.select(doc_id(), valid_utf8_text())
    labelled_texts = lookup(texts, broadcast_if_small(targets), "doc_id", "left")
    totals = (
        map_batches(labelled_texts, count_ngrams, "bucket long, raw long, target long")
        .groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toArrow()
    )
    raw_counts, target_counts = (
        np.bincount(totals["bucket"].to_numpy(), totals[name].to_numpy(), buckets)
        for name in ("raw", "target")
    )
    raw_model = (raw_counts + 1) / (raw_counts.sum() + buckets)
    prior = PRIOR_PER_BUCKET * buckets
    target_model = (target_counts + prior * raw_model) / (target_counts.sum() + prior)
    return np.log(target_model / raw_model)


def _log_weight(log_ratios: np.ndarray) -> Column:
    def compute_log_weights(texts: pa.Array) -> pa.Array:
        features = hashed_ngrams(texts, len(log_ratios))
        total = sum(ngrams.sum(log_ratios[ngrams.values]) for ngrams in features)
        return pa.array(total, mask=features[0].sizes == 0)

    return apply_text_udf(compute_log_weights, "double", F.col("text"))


def _gumbel_noise(seed: int) -> Column:
    return -F.log(-F.log(deterministic_uniform(seed, doc_id(), row_hash())))


def _calibrated_size(scores: DataFrame, held_out: DataFrame, good_weight: float) -> int:
    """Count the documents above the threshold that minimises error on the held-out labels.

    Ties are broken in favour of the threshold in the widest gap between document scores.
    """
    histogram = (
        lookup(scores, held_out, "doc_id", "left")
        .groupBy(F.floor(F.asinh("log_weight") * THRESHOLDS_PER_UNIT).alias("step"))
        .agg(F.count("*"), F.count_if("good"), F.count_if(~F.col("good")))
        .toArrow()
        .sort_by("step")
    )
    bins, doc_counts, good_counts, bad_counts = (
        column.to_numpy() for column in histogram.columns
    )
    if not good_counts.any() or not bad_counts.any():
        return int(doc_counts.sum())
    errors = np.concatenate([[0], np.cumsum(good_counts * good_weight - bad_counts)])
    gaps = np.pad(np.diff(np.sinh(bins / THRESHOLDS_PER_UNIT)), 1)
    return int(doc_counts[np.lexsort((-gaps, errors))[0] :].sum())


def _kth_highest_key(scores: DataFrame, k: int) -> float:
    ranked = with_row_number(
        scores.select("sampling_key"), [F.col("sampling_key").desc()], "rank"
    )
    lowest_key = ranked.filter(F.col("rank") <= k).agg(F.min("sampling_key")).first()[0]
    return math.inf if lowest_key is None else lowest_key
