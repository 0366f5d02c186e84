"""Document scoring with an n-gram language model trained on the whole corpus.

The model is unpruned and grows with the corpus, so it is never loaded on a single machine. Instead,
documents are packed into blocks of a few megabytes. Each block sends the local training counts of
its distinct n-grams and receives their corpus-wide counts (see `counting`). It then builds the part
of the backoff automaton that is reachable from its texts and uses it to score them.

N-grams are identified by 64-bit hashes.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import is_true
from tillhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    from_binary,
    from_varints,
    unique_with_inverse,
    to_varints,
)
from tillhouse.llm.backoff import BOUNDARY_TOKEN, BackoffAutomaton, NGrams
from tillhouse.llm.counting import REQUEST_SCHEMA, CountExchange, decode_counts
from tillhouse.llm.documents import doc_id, valid_utf8_text
from tillhouse.llm.tasks import (
    Batches,
    map_batches,
    with_shuffle_cleanup,
    rebatch_by_text_size,
)
from tillhouse.llm.words import hash_ngrams, hash_words
from tillhouse.operators.joins import union_by_name
from tillhouse.sources.scratch import pin, temporary_pins

_BLOCK_SCHEMA = (
    "doc_ids array<long>, held_out array<boolean>, vocabulary binary, tokens binary,"
    " n_tokens long, train_tokens long"
)
_SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,"
    " base_score double, score double"
)


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    *,
    order: int = 3,
    prior: float = 300.0,
    block_bytes: int = 4 << 20,
    task_ngrams: int = 1 << 21,
    fan_in: int = 1 << 14,
) -> DataFrame:
    """Score every row of `docs` with a model trained on the rows that are not `held_out`.

    Tokens are whitespace-delimited, ASCII-lowercased words plus one end-of-text token. The output
    columns are `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training),
    `train_tokens` (corpus total), `base_score` (log10 probability under add-one smoothed unigrams),
    `score` (under the model of order `order`, smoothed with `prior`; see `backoff`) and
    `perplexity`. `block_bytes`, `task_ngrams` and `fan_in` limit per-task memory use and do not
    affect the result.

    A text with no words has only the end-of-text token, and long texts are not truncated. Rows
    where `held_out` is null are used for training. Rows with a null or duplicate `doc_id` count as
    separate documents. With no training rows, every score is 0. Empty input gives empty output.
    """
    if order < 1 or prior <= 0 or fan_in < 2:
        raise ValueError(
            "the order and the prior must be positive, and the fan-in at least 2"
        )
    is_held_out = F.lit(False) if held_out is None else is_true(held_out)
    texts_df = docs.select(doc_id(), valid_utf8_text(), is_held_out.alias("held_out"))

    def pack_blocks(batches: Batches) -> Batches:
        return map(_pack_block, rebatch_by_text_size(batches, block_bytes))

    with with_shuffle_cleanup(docs.sparkSession), temporary_pins() as pin_result:
        packed_df = map_batches(texts_df, pack_blocks, _BLOCK_SCHEMA)
        blocks_df = pin(packed_df.withColumn("block", F.monotonically_increasing_id()))
        totals = blocks_df.agg(
            F.count("*"), F.sum("n_tokens"), F.sum("train_tokens")
        ).first()
        num_blocks, num_tokens, train_tokens = (value or 0 for value in totals)
        exchange = CountExchange(num_blocks, num_tokens, task_ngrams, fan_in)
        # Count one n-gram order at a time, so only that order's requests use disk space.
        count_dfs = [
            pin(_count_corpus_ngrams(blocks_df, n, exchange))
            for n in range(1, order + 1)
        ]
        vocab_size = count_dfs[0].agg(F.sum("distinct")).first()[0] or 0

        def score_group(block: pa.Table, responses: pa.Table) -> pa.Table:
            return _score_block(
                block, responses, order, prior, train_tokens, vocab_size
            )

        cogrouped = blocks_df.groupBy("block").cogroup(
            union_by_name(count_dfs).groupBy("sender")
        )
        scores_df = pin_result(cogrouped.applyInArrow(score_group, _SCORES_SCHEMA))
    return scores_df.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


class _Block:
    """A decoded block: a leading boundary token, then each text's words and a boundary token."""

    def __init__(self, row: pa.Table | pa.RecordBatch):
        self.tokens = from_varints(row["tokens"]).astype(np.int32)
        self.texts = RaggedArray(
            self.tokens[1:], np.flatnonzero(self.tokens == BOUNDARY_TOKEN)
        )
        self.held_out = np.asarray(pc.list_flatten(row["held_out"]))
        self._vocabulary = from_binary(row["vocabulary"], np.uint64).values

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sorted distinct n-grams, and each occurrence's end position and inverse index."""
        if n == 1:
            distinct, inverse = unique_with_inverse(self._vocabulary)
            return distinct, np.arange(len(self.tokens)), inverse[self.tokens]
        hashes = hash_ngrams(self._vocabulary[self.tokens], n)
        is_within_text = np.ones(len(hashes), bool)
        for offset in range(1, n - 1):
            is_within_text &= (
                self.tokens[offset : offset + len(hashes)] != BOUNDARY_TOKEN
            )
        distinct, inverse = unique_with_inverse(hashes[is_within_text])
        return distinct, np.flatnonzero(is_within_text) + n - 1, inverse

    def trains(self) -> np.ndarray:
        """Return a boolean mask of the tokens that belong to training texts."""
        return np.concatenate([[False], np.repeat(~self.held_out, self.texts.sizes)])


def _pack_block(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Pack documents into one row. Frequent words get low ids, which encode as one-byte varints."""
    words = RaggedArray.concatenate(
        [
            hash_words(pc.ascii_lower(batch["text"]))
            for batch in rebatch_by_text_size([rows])
        ]
    )
    codes, distinct = pd.factorize(words.values)
    frequency_order = np.argsort(-np.bincount(codes), kind="stable")
    token_ids = np.argsort(frequency_order) + 1
    tokens = np.insert(token_ids[codes], words.offsets, BOUNDARY_TOKEN)
    vocabulary = np.insert(distinct[frequency_order], BOUNDARY_TOKEN, GOLDEN_RATIO_64)
    return pa.record_batch(
        {
            "doc_ids": pa.ListArray.from_arrays([0, len(rows)], rows["doc_id"]),
            "held_out": pa.ListArray.from_arrays([0, len(rows)], rows["held_out"]),
            "vocabulary": [vocabulary.tobytes()],
            "tokens": to_varints(RaggedArray.of(tokens, [len(tokens)])),
            "n_tokens": [len(tokens) - 1],
            "train_tokens": [int((words.sizes + 1) @ ~np.asarray(rows["held_out"]))],
        }
    )


def _count_corpus_ngrams(
    blocks_df: DataFrame, n: int, exchange: CountExchange
) -> DataFrame:
    """Return responses holding the corpus-wide training counts of each block's n-grams."""
    tokens_df = blocks_df.select("block", "held_out", "vocabulary", "tokens")
    requests_df = map_batches(
        tokens_df, partial(_build_count_requests, n, exchange), REQUEST_SCHEMA
    )
    return exchange.answer(requests_df).withColumn("n", F.lit(n))


def _build_count_requests(n: int, exchange: CountExchange, batches: Batches) -> Batches:
    for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
        block = _Block(row)
        ngrams, ends, inverse = block.ngrams(n)
        counts = np.bincount(inverse[block.trains()[ends]], minlength=len(ngrams))
        yield exchange.ask(row["block"][0].as_py(), ngrams, counts)


def _score_block(
    row: pa.Table,
    responses: pa.Table,
    order: int,
    prior: float,
    train_tokens: int,
    vocab_size: int,
) -> pa.Table:
    block = _Block(row)

    def build_level(n: int) -> NGrams:
        counts = decode_counts(responses.filter(pc.equal(responses["n"], n)))
        _, positions, inverse = block.ngrams(n)
        ends = np.zeros(len(counts), np.int32)
        ngram_ids = np.zeros(len(block.tokens), np.int32)
        ends[inverse], ngram_ids[positions] = positions, inverse
        return NGrams(ends, counts, ngram_ids)

    levels = [build_level(n) for n in range(1, order + 1)]
    smoothed_total = train_tokens + vocab_size + 1
    automaton = BackoffAutomaton(block.tokens, levels, order, smoothed_total, prior)
    texts = block.texts
    word_counts = levels[0].counts[levels[0].at[1:]]
    return pa.table(
        {
            "doc_id": pc.list_flatten(row["doc_ids"]),
            "held_out": block.held_out,
            "n_tokens": texts.sizes,
            "n_known": texts.sum(np.minimum(word_counts, 1)),
            "train_tokens": np.full(len(texts), train_tokens),
            "base_score": texts.sum(np.log10((word_counts + 1) / smoothed_total)),
            "score": texts.sum(automaton.traverse(texts.values)),
        }
    )
