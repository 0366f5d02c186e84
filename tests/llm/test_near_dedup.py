from fractions import Fraction
from itertools import combinations, pairwise
from random import Random
from unittest.mock import Mock

import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_random_words,
    lower_ascii,
    generate_text,
    split_words,
)
from tests.support.tables import create_df, sort_rows, collect_sorted_rows
from tillhouse.llm import chosen_path, jobs
from tillhouse.llm.chosen_path import ChosenPath
from tillhouse.llm.components import connected_components, update_components
from tillhouse.llm.near_dedup import drop_near_duplicates, find_near_duplicates

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def brute_force_near_dedup(rows, join_config):
    def get_shingles(text):
        words = split_words(lower_ascii(text))
        n = join_config.shingle_words
        return {
            tuple(words[start : start + n])
            for start in range(max(len(words) - n + 1, bool(words)))
        }

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text, *_ in rows]
    threshold = Fraction(str(join_config.similarity))
    components = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        overlap = len(left & right)
        if (
            None not in (left_id, right_id)
            and overlap
            and overlap >= threshold * (len(left) + len(right) - overlap)
        ):
            min_id, max_id = sorted((components[left_id], components[right_id]))
            components = {
                doc_id: min_id if old_id == max_id else old_id
                for doc_id, old_id in components.items()
            }
    return sort_rows(
        (doc_id, len(shingles), components[doc_id], doc_id == components[doc_id])
        for doc_id, shingles in shingle_sets
    )


def assert_matches_brute_force(spark, rows, join_config):
    actual = collect_sorted_rows(
        find_near_duplicates(create_documents_df(spark, rows), join_config),
        *RESULT_COLUMNS,
    )
    assert actual == brute_force_near_dedup(rows, join_config)
    return {doc_id: component_id for doc_id, _, component_id, _ in actual}


def test_handles_edge_case_rows_and_long_near_duplicate(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, replace_random_words(LONG_TEXT, 1, 900)),
        (2, "oNE\n"),
        (3, None),
        (4, generate_text(907, 60)),
    ]
    components = assert_matches_brute_force(spark, rows, ChosenPath())
    assert [components[doc_id] for doc_id in (905, 903, 3, 4, None)] == [
        1,
        2,
        3,
        4,
        None,
    ]


def test_matches_pairs_at_similarity_threshold_but_not_below(spark):
    rows = []
    for pair in range(150):
        words = [f"w{pair}x{i}" for i in range(102)]
        rows += [
            (2 * pair, " ".join(words)),
            (2 * pair + 1, " ".join(words[: 86 + pair % 2])),
        ]
    components = assert_matches_brute_force(
        spark, rows, ChosenPath(shingle_words=3, similarity=0.85)
    )
    assert len(set(components.values())) == 225


def test_chain_of_edits_forms_one_component(spark):
    texts = [generate_text(1, 200)]
    for step in range(40):
        texts.append(replace_random_words(texts[-1], step, 3))
    doc_ids = Random(1).sample(range(41), 41)
    assert set(
        assert_matches_brute_force(
            spark, list(zip(doc_ids, texts, strict=True)), ChosenPath()
        ).values()
    ) == {0}


def test_cluster_far_exceeding_node_size_loses_no_matches(spark, without_broadcasts):
    rows = [
        (doc_id, replace_random_words(generate_text(2, 150), doc_id, doc_id % 7))
        for doc_id in range(200)
    ]
    join_config = ChosenPath(
        shingle_words=3, similarity=0.85, node_size=16, max_depth=2
    )
    assert (
        20
        < len(set(assert_matches_brute_force(spark, rows, join_config).values()))
        < 100
    )


def test_finds_matches_across_blocks_of_oversized_node(spark):
    variants = [
        replace_random_words(generate_text(3, 300), seed, 9) for seed in range(60)
    ]
    rows = list(
        enumerate(variants + [replace_random_words(text, 99, 1) for text in variants])
    )
    join_config = ChosenPath(shingle_words=3, similarity=0.85, node_size=2, max_depth=1)
    assert len(set(assert_matches_brute_force(spark, rows, join_config).values())) == 60


@pytest.mark.parametrize(("node_size", "depths"), [(32, [8]), (6, [2, 8])])
def test_splits_nodes_to_find_duplicates_among_templated_pages(
    spark, monkeypatch, node_size, depths
):
    monkeypatch.setattr(chosen_path, "_grow", grow_spy := Mock(wraps=chosen_path._grow))
    pages = [
        f"{generate_text(4, 60)} {generate_text(doc_id + 5, 40)}"
        for doc_id in range(150)
    ]
    rows = list(
        enumerate(pages + [replace_random_words(page, 1, 1) for page in pages[:50]])
    )
    join_config = ChosenPath(node_size=node_size, max_depth=depths[0])
    assert (
        len(set(assert_matches_brute_force(spark, rows, join_config).values())) == 150
    )
    assert [call.args[1].max_depth for call in grow_spy.mock_calls] == depths


def test_keeps_one_row_per_cluster_with_all_columns(spark):
    docs = create_documents_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            (7, replace_random_words(generate_text(908, 60), 1, 1), "copy"),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df) == sort_rows(
        {row for row in collect_sorted_rows(docs) if row[0] != 2**63 - 1}
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(drop_near_duplicates(create_documents_df(spark, []))) == []
    )


def test_higher_recall_requires_more_trees():
    assert (
        ChosenPath(recall=0.9).trees
        < ChosenPath().trees
        < ChosenPath(recall=0.99999).trees
    )
    exact_match_config = ChosenPath(similarity=1)
    assert (exact_match_config.trees, exact_match_config.max_sketch_differences) == (
        1,
        0,
    )
    with pytest.raises(ValueError, match="recall"):
        ChosenPath(recall=1)


def test_connected_components_of_path_and_star_graphs(spark):
    shuffled_ids = Random(4).sample(range(300), 300)
    edges = [
        *pairwise(shuffled_ids),
        *pairwise(range(300, 600)),
        *((999, n) for n in range(600, 900)),
    ]
    edges_df = create_df(
        spark, "doc_id long, parent long", [sorted(edge)[::-1] for edge in edges]
    )
    expected = [
        (doc_id, min(doc_id // 300, 2) * 300)
        for doc_id in [*range(900), 999]
        if doc_id % 300
    ]
    assert collect_sorted_rows(connected_components(edges_df)) == expected
    partial_components_df = connected_components(edges_df.filter("parent % 2 = 0"))
    assert (
        collect_sorted_rows(
            update_components(partial_components_df, edges_df.filter("parent % 2 = 1"))
        )
        == expected
    )


def test_job_matches_brute_force(spark, sample):
    rows = collect_sorted_rows(
        jobs.read_table(spark, sample, "documents"), "doc_id", "text"
    )
    assert collect_sorted_rows(
        jobs.near_duplicates(spark, sample)
    ) == brute_force_near_dedup(rows, ChosenPath(3, 0.85))
