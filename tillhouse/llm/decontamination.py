"""Detect documents that are contaminated with benchmark items.

Items are stored in a BM25 index, with long items split into several entries. Each document is split
into passages that overlap by one entry length, so a copied entry is fully contained in one passage.
Each passage is used as a query to retrieve all entries above a score threshold. BM25 ignores word
order, so hits are then verified by n-gram overlap, which counts the question and answer words that
appear in the passages in the same sequence as in the item.

The index is broadcast to avoid shuffling the documents. A benchmark that exceeds the index size
limit is split into shards, which are broadcast, searched and released one at a time.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import GOLDEN_RATIO_64, RaggedArray, sizes_to_offsets, ranges
from tillhouse.llm.bm25 import BlockMaxIndex, distinct_terms
from tillhouse.llm.documents import ROW_KEY, doc_id, row_hash
from tillhouse.llm.tasks import ROW_OVERHEAD_BYTES, apply_text_udf
from tillhouse.llm.words import ALPHANUMERIC, hash_ngrams, hash_words
from tillhouse.operators.joins import lookup, union_by_name
from tillhouse.sources.scratch import pin

ENTRY_WORDS = 64
_LEAKS_TYPE = (
    "array<struct<item_id:long, question_overlap:double, answer_overlap:double>>"
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a document contains a benchmark item.

    A passage retrieves an entry if it reaches `min_score` of the entry's BM25 self-score. An item
    word is verified if it is part of an n-gram of `run_words` words that also occurs in such a
    passage. An item has leaked if the verified words cover `min_overlap` of its question and answer
    combined and number at least `min_words` (all its words, if it is shorter). For long items,
    `enough_words` verified words suffice. Items shorter than one n-gram are ignored because their
    matches are indistinguishable from chance.
    """

    min_score: float = 0.4
    run_words: int = 4
    min_overlap: float = 0.5
    min_words: int = 10
    enough_words: int = 32

    def __post_init__(self) -> None:
        if not (0 < self.min_score < 1 and 0 < self.run_words <= ENTRY_WORDS // 2):
            raise ValueError(
                "min_score must lie between 0 and 1, and a run fit half an entry"
            )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule | None = None,
    *,
    index_bytes: int = 4 << 20,
) -> DataFrame:
    """Return `doc_id`, `contaminated` and `leaks` (sorted by `item_id`) for each row of `docs`.

    `items` has `item_id` and either `question` and `answer`, or a `text` whose last third is
    treated as the answer. Each leak has the `item_id` and the fractions of verified words,
    `question_overlap` and `answer_overlap`, which are null if that part has no words. Case and
    punctuation are ignored. Each index shard covers about `index_bytes` of item text.

    Every passage of every text is searched. Null or empty texts and items match nothing. Items are
    deduplicated, and a null `item_id` is reported as null. Rows with a null or duplicate `doc_id`
    are each evaluated on their own text. If `items` is empty, nothing is contaminated; if `docs` is
    empty, so is the result.
    """
    rows = _with_leaks(docs, items, rule or LeakRule(), index_bytes)
    return rows.select("doc_id", (F.size("leaks") > 0).alias("contaminated"), "leaks")


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule | None = None,
    *,
    index_bytes: int = 4 << 20,
) -> DataFrame:
    """Return the rows of `docs` in which `find_leaks` detects no leaks, keeping all columns."""
    rows = _with_leaks(docs, items, rule or LeakRule(), index_bytes)
    return rows.filter(F.size("leaks") == 0).select("row.*")


def hash_normalized_words(texts: pa.Array) -> RaggedArray:
    """Split each text into lowercase alphanumeric words and hash them."""
    cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
    return hash_words(pc.utf8_lower(cleaned), ALPHANUMERIC)


class _BenchmarkIndex:
    """A search index over one shard of the benchmark items."""

    def __init__(self, items: pa.Table, rule: LeakRule):
        self._rule = rule
        self._item_ids = items["item_id"].combine_chunks()
        self._words = hash_normalized_words(items["text"].combine_chunks())
        sizes = self._words.sizes
        if "answer" in items.column_names:
            self._answer_sizes = hash_normalized_words(
                items["answer"].combine_chunks()
            ).sizes
        else:
            self._answer_sizes = sizes // 3
        self._runs = hash_ngrams(self._words.values, rule.run_words)

        entry_counts = -(-sizes // ENTRY_WORDS) * (sizes >= rule.run_words)
        item = np.repeat(np.arange(len(sizes)), entry_counts)
        starts, stops = (
            self._words.offsets[item]
            + ranges(shift, entry_counts) * sizes[item] // entry_counts[item]
            for shift in (0, 1)
        )
        last_ngram = self._words.offsets[item + 1] - rule.run_words
        self._entry_starts = starts
        self._entry_runs = np.minimum(stops, last_ngram + 1) - starts
        entries = RaggedArray.of(
            self._words.values[ranges(starts, stops - starts)], stops - starts
        )
        self._index = BlockMaxIndex(entries, rule.min_score) if len(entries) else None

    def leaks(self, texts: pa.Array) -> pa.Array:
        if self._index is None:
            return self._judge(len(texts), *np.empty((2, 0), np.int64))
        words = hash_normalized_words(texts)
        passage_counts = np.maximum((words.sizes - 1) // ENTRY_WORDS, 1)
        passage_to_text = np.repeat(np.arange(len(words)), passage_counts)
        starts = words.offsets[passage_to_text] + ENTRY_WORDS * ranges(
            0, passage_counts
        )
        sizes = np.minimum(words.offsets[passage_to_text + 1] - starts, 2 * ENTRY_WORDS)

        terms = self._index.term_numbers(words.values)[ranges(starts, sizes)]
        queries = distinct_terms(np.arange(len(sizes)).repeat(sizes), terms, len(sizes))
        hits = [np.stack(batch[:2]) for batch in self._index.search(queries)]
        passage, entry = np.hstack([np.empty((2, 0), np.int64), *hits])
        passage, word_idx = self._verified_words(
            words.values, starts, sizes, passage, entry
        )
        return self._judge(len(words), passage_to_text[passage], word_idx)

    def _verified_words(
        self,
        words: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        passage: np.ndarray,
        entry: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (passage, item word) index pairs for n-grams shared with a retrieved entry."""
        n = self._rule.run_words
        hit_passages = np.unique(passage)
        ngram_counts = np.maximum(sizes[hit_passages] - n + 1, 0)
        ngrams = hash_ngrams(
            words[ranges(starts[hit_passages], sizes[hit_passages])], n
        )
        ngram_keys = ngrams[
            ranges(sizes_to_offsets(sizes[hit_passages])[:-1], ngram_counts)
        ]
        ngram_keys += (
            hit_passages.repeat(ngram_counts).view(np.uint64) * GOLDEN_RATIO_64
        )

        positions = ranges(self._entry_starts[entry], self._entry_runs[entry])
        passage = passage.repeat(self._entry_runs[entry])
        is_shared = np.isin(
            self._runs[positions] + passage.view(np.uint64) * GOLDEN_RATIO_64,
            ngram_keys,
        )
        return (
            passage[is_shared].repeat(n),
            np.add.outer(positions[is_shared], np.arange(n)).ravel(),
        )

    def _judge(
        self, num_texts: int, text_idx: np.ndarray, word_idx: np.ndarray
    ) -> pa.Array:
        """Apply the leak rule to the verified item words and return the leaks for each text."""
        text_idx, word_idx = np.divmod(np.unique((text_idx << 32) | word_idx), 1 << 32)
        item_idx = np.searchsorted(self._words.offsets, word_idx, "right") - 1
        in_answer = (
            word_idx >= self._words.offsets[item_idx + 1] - self._answer_sizes[item_idx]
        )
        pairs, pair_idx, match_counts = np.unique(
            (text_idx << 32) | item_idx, return_inverse=True, return_counts=True
        )
        answer_match_counts = np.bincount(pair_idx[in_answer], minlength=len(pairs))

        text_idx, item_idx = np.divmod(pairs, 1 << 32)
        size = self._words.sizes[item_idx]
        answer_size = self._answer_sizes[item_idx]
        min_matches = np.maximum(
            self._rule.min_overlap * size, np.minimum(self._rule.min_words, size)
        )
        fields = {
            "item_id": self._item_ids.take(item_idx),
            "question_overlap": _safe_ratio(
                match_counts - answer_match_counts, size - answer_size
            ),
            "answer_overlap": _safe_ratio(answer_match_counts, answer_size),
        }
        has_leaked = match_counts >= np.minimum(min_matches, self._rule.enough_words)
        leaks = pa.StructArray.from_arrays([*fields.values()], [*fields]).filter(
            has_leaked
        )
        offsets = sizes_to_offsets(
            np.bincount(text_idx[has_leaked], minlength=num_texts)
        )
        return pa.ListArray.from_arrays(offsets, leaks)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> pa.Array:
    return pa.array(numerator / np.maximum(denominator, 1), mask=denominator == 0)


def _with_leaks(
    docs: DataFrame, items: DataFrame, rule: LeakRule, index_bytes: int
) -> DataFrame:
    """Return each `row` of `docs` with its `leaks`. The last index shard is searched lazily."""

    def search_index(index: Broadcast) -> Column:
        return apply_text_udf(
            lambda texts: index.value.leaks(texts), _LEAKS_TYPE, F.col("text")
        )

    def broadcast_index(shard: DataFrame) -> Broadcast:
        return docs.sparkSession.sparkContext.broadcast(
            _BenchmarkIndex(shard.toArrow(), rule)
        )

    *earlier_shards, last_shard = _partition_items(items, index_bytes)
    shard_leaks = []
    for index in map(broadcast_index, earlier_shards):
        leak = F.explode(search_index(index)).alias("leak")
        shard_leaks.append(pin(docs.select(doc_id(), row_hash(), leak)))
        index.destroy()

    leaks = search_index(broadcast_index(last_shard)).alias("leaks")
    rows = docs.select(F.struct("*").alias("row"), doc_id(), row_hash(), leaks)
    if shard_leaks:
        earlier_leaks = (
            union_by_name(shard_leaks)
            .groupBy(*ROW_KEY)
            .agg(F.collect_set("leak").alias("more"))
        )
        all_leaks = F.coalesce(F.concat("leaks", "more"), "leaks")
        rows = lookup(rows, earlier_leaks, ROW_KEY, "left").withColumn(
            "leaks", all_leaks
        )
    return rows.select("row", "doc_id", F.sort_array("leaks").alias("leaks"))


def _partition_items(items: DataFrame, index_bytes: int) -> list[DataFrame]:
    if {"question", "answer"} <= set(items.columns):
        source_columns = {"text": ["question", "answer"], "answer": ["answer"]}
    else:
        source_columns = {"text": ["text"]}
    texts = (
        F.concat_ws(" ", *columns).alias(name)
        for name, columns in source_columns.items()
    )
    items = items.select(
        F.col("item_id").cast("long").alias("item_id"), *texts
    ).distinct()
    total_bytes = (
        items.agg(F.sum(F.octet_length("text") + ROW_OVERHEAD_BYTES)).first()[0] or 1
    )
    num_shards = math.ceil(total_bytes / index_bytes)
    shard_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards))
    return [items.filter(shard_id == shard) for shard in range(num_shards)]
