import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    split_words,
)
from tests.support.tables import sort_rows, collect_sorted_rows
from tillhouse.llm import jobs
from tillhouse.llm.mixing import apply_mix, fit_budget, plan_mix


def get_totals_by_source(plan_df):
    totals_df = plan_df.groupBy("source", "source_size", "target").agg(F.sum("taken"))
    return {source: metrics for source, *metrics in collect_sorted_rows(totals_df)}


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 6), min_size=1),
    st.integers(0, 600),
)
def test_fit_budget_finds_closest_subset_sum(counts_by_length, budget):
    subset_sums = {0}
    for length, count in counts_by_length.items():
        subset_sums = {
            total + length * num_selected
            for total in subset_sums
            for num_selected in range(count + 1)
        }
    lengths, counts = np.array(list(counts_by_length.items())).T
    selected_counts = fit_budget(lengths, counts, budget)
    assert ((0 <= selected_counts) & (selected_counts <= counts)).all()
    assert lengths @ selected_counts == min(
        subset_sums, key=lambda total: (abs(total - budget), total)
    )


def test_large_budget_is_met_exactly_with_uniform_sampling_across_lengths():
    lengths = np.arange(1, 20_000, 3)
    counts = 10**10 // lengths
    budget = int(lengths @ counts) // 3
    selected_counts = fit_budget(lengths, counts, budget)
    assert lengths @ selected_counts == budget
    assert selected_counts / counts == pytest.approx(1 / 3, rel=1e-3)


def test_redistributes_excess_budget_until_no_source_exceeds_cap(spark):
    sizes = {"B": 10, "a": 65, "é": 400, None: 525}
    sources = [source for source, size in sizes.items() for _ in range(size // 5)]
    docs = create_documents_df(
        spark,
        [
            (doc_id, generate_text(doc_id, 5), source)
            for doc_id, source in enumerate(sources)
        ],
    )
    assert get_totals_by_source(plan_mix(docs, (5, 2, 1), budget=1.5)) == {
        "B": [10, 20, 20],
        "a": [65, 130, 130],
        "é": [400, 300, 300],
        None: [525, 1050, 1050],
    }


def test_plan_respects_named_weights_and_seed_with_skewed_lengths(spark):
    rows = [
        (doc_id, "a b c", ("hot", None, "unwanted")[doc_id % 5 // 2])
        for doc_id in range(500)
    ]
    docs = create_documents_df(spark, rows)
    weights = {"hot": 3, None: 1, "absent": 9}
    plan_df = plan_mix(docs, weights, budget=0.8)
    assert get_totals_by_source(plan_df) == {
        "hot": [600, 900, 900],
        None: [600, 300, 300],
        "unwanted": [300, 0, 0],
    }
    assert collect_sorted_rows(
        plan_mix(docs.repartition(7), weights, budget=0.8)
    ) == collect_sorted_rows(plan_df)
    assert collect_sorted_rows(
        plan_mix(docs, weights, budget=0.8, seed=1)
    ) != collect_sorted_rows(plan_df)


def test_edge_case_rows_are_sampled_as_planned(spark, without_broadcasts):
    docs = create_documents_df(spark, EDGE_CASE_ROWS)
    plan_df = plan_mix(docs, (1,), budget=9.0)
    sizes = [(doc_id, len(split_words(text))) for doc_id, text, _ in EDGE_CASE_ROWS]
    assert collect_sorted_rows(plan_df, "doc_id", "size") == sort_rows(sizes)
    mixed_df = apply_mix(docs, plan_df)
    assert mixed_df.columns == docs.columns
    assert collect_sorted_rows(mixed_df) == sort_rows(
        2 * [row for row in collect_sorted_rows(docs) if split_words(row[1])]
    )


def test_empty_input_returns_no_rows(spark):
    docs = create_documents_df(spark, [])
    assert collect_sorted_rows(apply_mix(docs, plan_mix(docs, (1,)))) == []
    with pytest.raises(ValueError, match="weights"):
        plan_mix(docs, (1, -1))


def test_job_meets_source_targets_within_tolerance(spark, sample):
    plan_df = jobs.source_mix(spark, sample)
    sizes, targets, sampled_sizes = np.array(
        list(get_totals_by_source(plan_df).values())
    ).T
    assert targets.sum() == pytest.approx(1.5 * sizes.sum())
    assert sampled_sizes == pytest.approx(targets, rel=0.01)
    assert plan_df.filter("taken > 2 * size OR target > 2 * source_size").isEmpty()
