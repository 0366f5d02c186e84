import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_random_words,
    generate_text,
)
from tests.support.plans import plan_of
from tests.support.tables import create_df, collect_sorted_rows
from tillhouse.llm import jobs
from tillhouse.llm.arrays import RaggedArray
from tillhouse.llm.bm25 import K1, B, BlockMaxIndex, distinct_terms
from tillhouse.llm.decontamination import drop_contaminated, find_leaks

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_bm25_scores(entries, queries):
    doc_freqs = Counter(term for entry in entries for term in set(entry))
    mean_length = sum(map(len, entries)) / len(entries)
    for entry_id, entry in enumerate(entries):
        length_norm = K1 * (1 - B + B * len(entry) / mean_length)
        weights = {
            term: math.log((len(entries) + 1) / (doc_freqs[term] + 0.5))
            * count
            / (count + length_norm)
            for term, count in Counter(entry).items()
        }
        for query_id, query in enumerate(queries):
            matched_weight = sum(weights[term] for term in weights.keys() & query)
            yield (query_id, entry_id), matched_weight / sum(weights.values())


@pytest.mark.parametrize(
    ("count", "threshold"), [(1, 0.11), (9, 0.31), (300, 0.21), (300, 0.63)]
)
def test_index_search_matches_brute_force_bm25(count, threshold):
    rng = np.random.default_rng(count)
    entries = [rng.zipf(1.3, rng.integers(3, 40)).tolist() for _ in range(count)]
    queries = [rng.zipf(1.3, size).tolist() for size in range(0, 150, 2)] + entries[:5]
    entry_array, query_array = (
        RaggedArray.of(np.array(sum(rows, []), np.uint64), [len(row) for row in rows])
        for rows in (entries, queries)
    )
    index = BlockMaxIndex(entry_array, threshold)
    terms = distinct_terms(
        query_array.owners(), index.term_numbers(query_array.values), len(query_array)
    )
    hits = [
        hit for batch in index.search(terms, 500) for hit in zip(*batch, strict=True)
    ]

    scores = brute_force_bm25_scores(entries, queries)
    expected = {pair: score for pair, score in scores if score >= threshold}
    assert {(query, entry): score for query, entry, score in hits} == pytest.approx(
        expected
    )
    assert len(hits) == len(expected) > 0


@pytest.mark.parametrize("index_bytes", [10**6, 2_000])
def test_finds_items_of_any_length_at_any_offset(spark, index_bytes):
    items = list(
        enumerate(
            generate_text(1_000 + size, size) for size in (5, 14, 63, 64, 65, 200, 700)
        )
    )
    rows = [
        (i, f"{generate_text(i, i)} {items[i % 7][1]} {'end ' * (i % 3)}")
        for i in range(450)
    ]
    result_df = find_leaks(
        create_documents_df(spark, rows),
        create_df(spark, ITEMS_SCHEMA, items),
        index_bytes=index_bytes,
    )
    exploded_df = result_df.selectExpr("doc_id", "inline(leaks)")
    assert collect_sorted_rows(exploded_df) == [(i, i % 7, 1, 1) for i in range(450)]


def test_questions_and_answers_are_verified_by_word_order(spark):
    question = generate_text(1, 40)
    answer = generate_text(2, 10)
    schema = "item_id long, question string, answer string"
    items_df = create_df(
        spark, schema, [(1, question, answer), (2, generate_text(3, 30), None)]
    )
    texts = [
        f"{question}?\n“{answer}”".replace("vé", "VÉ").replace(" ", " - "),
        question,
        replace_random_words(f"{question} {answer}", 5, 1),
        generate_text(3, 30),
        " ".join(sorted(f"{question} {answer}".split())),
        " ".join(question.split()[:9]),
    ]
    result_df = find_leaks(create_documents_df(spark, enumerate(texts)), items_df)
    leaks = {
        doc_id: rest
        for doc_id, *rest in collect_sorted_rows(
            result_df.selectExpr("doc_id", "inline(leaks)")
        )
    }
    assert (leaks[0], leaks[1], leaks[3]) == ([1, 1, 1], [1, 1, 0], [2, 1, None])
    assert 1.5 < leaks[2][1] + leaks[2][2] < 2
    assert collect_sorted_rows(result_df.filter("NOT contaminated"), "doc_id") == [
        (4,),
        (5,),
    ]


def test_flags_excerpt_of_long_item_as_leak(spark):
    item = generate_text(1, 900)
    docs = create_documents_df(
        spark, [(1, f"{generate_text(2, 50)} {' '.join(item.split()[700:790])} end")]
    )
    [(_, _, [leak])] = collect_sorted_rows(
        find_leaks(docs, create_df(spark, ITEMS_SCHEMA, [(7, item)]))
    )
    assert leak["question_overlap"] == 0 and 0.15 < leak["answer_overlap"] <= 0.3


def test_filters_edge_case_rows_and_items_without_shuffle(spark):
    last_words = " ".join(LONG_TEXT.split()[-30:])
    items = [
        (None, last_words),
        (1, None),
        (2, ""),
        (3, "One"),
        *[(4, generate_text(906, 60))] * 2,
    ]
    docs = create_documents_df(spark, EDGE_CASE_ROWS)
    clean_df = drop_contaminated(docs, create_df(spark, ITEMS_SCHEMA, items))
    assert collect_sorted_rows(clean_df) == [
        row for row in collect_sorted_rows(docs) if row[0] not in (905, 906)
    ]
    assert "Exchange" not in plan_of(clean_df)


def test_handles_empty_benchmark_or_corpus(spark):
    docs = create_documents_df(spark, [(1, "a b c d")])
    items_df = create_df(spark, ITEMS_SCHEMA, [(1, "a b c d")])
    assert collect_sorted_rows(find_leaks(docs, items_df.limit(0))) == [(1, False, [])]
    assert collect_sorted_rows(find_leaks(docs.limit(0), items_df)) == []


def test_job_flags_documents_containing_benchmark_items(spark, sample):
    docs = collect_sorted_rows(
        jobs.read_table(spark, sample, "documents"), "doc_id", "text"
    )
    items = collect_sorted_rows(
        jobs.read_table(spark, sample, "benchmark"), "item_id", "text"
    )
    expected = [
        (doc_id, ",".join(str(item_id) for item_id, item in items if item in text))
        for doc_id, text in docs
    ]
    assert (
        collect_sorted_rows(jobs.benchmark_leaks(spark, sample), "doc_id", "item_ids")
        == expected
    )
    assert any(item_ids for _, item_ids in expected)
