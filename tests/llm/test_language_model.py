import math
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_random_words,
    lower_ascii,
    generate_text,
    split_words,
)
from tests.support.tables import sort_rows, collect_sorted_rows
from tillhouse.llm import jobs
from tillhouse.llm.language_model import score_documents

# Both sentinels contain a space, so they cannot collide with a real word.
START, END = " start", " end"


def compute_reference_scores(rows, is_held_out, order=3, prior=300.0):
    tokenized_docs = [
        (doc_id, (START, *split_words(lower_ascii(text)), END))
        for doc_id, text, *_ in rows
    ]

    def get_ngrams_ending_at(tokens, position):
        return [
            tokens[position - context_len : position + 1]
            for context_len in range(min(order, position + 1))
        ]

    ngram_counts = Counter()
    context_counts = Counter()
    for doc_id, tokens in tokenized_docs:
        for position in range(1, 1 if is_held_out(doc_id) else len(tokens)):
            for ngram in get_ngrams_ending_at(tokens, position):
                ngram_counts[ngram] += 1
                context_counts[ngram[:-1]] += 1
    smoothed_total = (
        context_counts[()] + sum(len(ngram) == 1 for ngram in ngram_counts) + 1
    )

    for doc_id, tokens in tokenized_docs:
        in_vocab_count = base_score = score = 0
        for position in range(1, len(tokens)):
            unigram, *higher_order_ngrams = get_ngrams_ending_at(tokens, position)
            prob = (ngram_counts[unigram] + 1) / smoothed_total
            in_vocab_count = in_vocab_count + (ngram_counts[unigram] > 0)
            base_score = base_score + math.log10(prob)
            for ngram in higher_order_ngrams:
                prob = (ngram_counts[ngram] + prior * prob) / (
                    context_counts[ngram[:-1]] + prior
                )
            score += math.log10(prob)
        yield doc_id, is_held_out(doc_id), len(
            tokens
        ) - 1, in_vocab_count, context_counts[()], base_score, score


def assert_scores(scores_df, expected):
    actual, expected = collect_sorted_rows(scores_df.drop("perplexity")), sort_rows(
        expected
    )
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5:] for row in actual] == [
        pytest.approx(row[5:], rel=1e-9) for row in expected
    ]


@pytest.mark.parametrize(("order", "fan_in"), [(1, 99), (2, 3), (3, 8), (5, 99)])
def test_partitioned_scoring_matches_reference_interpolated_model(spark, order, fan_in):
    rows = [
        (i, replace_random_words(generate_text(i % 9, 3 + i % 9 * 50), i, i % 4))
        for i in range(60)
    ]
    rows += [
        (60, ""),
        (61, ""),
        (62, "ba"),
        (63, "BA ba ba"),
        (64, "unseen words only"),
    ]
    scores_df = score_documents(
        create_documents_df(spark, rows),
        F.col("doc_id") % 4 == 0,
        order=order,
        prior=2.5,
        block_bytes=4_000,
        task_ngrams=1_000,
        fan_in=fan_in,
    )
    assert_scores(
        scores_df,
        compute_reference_scores(rows, lambda doc_id: doc_id % 4 == 0, order, 2.5),
    )


def test_handles_edge_case_rows(spark):
    scores_df = score_documents(
        create_documents_df(spark, EDGE_CASE_ROWS), F.col("doc_id") > 905
    )
    assert_scores(
        scores_df,
        compute_reference_scores(EDGE_CASE_ROWS, lambda doc_id: (doc_id or 0) > 905),
    )


def test_handles_empty_training_set_or_corpus(spark):
    scores_df = score_documents(
        create_documents_df(spark, [(1, "a b"), (2, None)]), F.lit(True)
    )
    assert collect_sorted_rows(scores_df) == [
        (1, True, 3, 0, 0, 0, 0, 1),
        (2, True, 1, 0, 0, 0, 0, 1),
    ]
    assert collect_sorted_rows(score_documents(create_documents_df(spark, []))) == []


def test_job_outperforms_unigram_baseline_on_held_out_texts(spark, sample):
    rows = collect_sorted_rows(
        jobs.read_table(spark, sample, "documents"), "doc_id", "text"
    )
    scores_df = jobs.language_model_scores(spark, sample)
    assert_scores(
        scores_df,
        compute_reference_scores(
            rows, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 7 == 2
        ),
    )
    gains = [
        gain
        for (gain,) in collect_sorted_rows(
            scores_df.filter("held_out").selectExpr("score - base_score")
        )
    ]
    assert sum(gain > 0 for gain in gains) > 0.75 * len(gains) and sum(gains) > 0
