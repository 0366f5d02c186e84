from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, create_documents_df
from tests.support.tables import assert_same_table, sort_rows, collect_sorted_rows
from tillhouse.llm import jobs
from tillhouse.llm.exact_dedup import group_equal_texts
from tillhouse.registry import get_equivalent_sql


def reference_exact_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[text or ""].append(doc_id)
    for doc_ids in ids_by_text.values():
        max_id = max((doc_id for doc_id in doc_ids if doc_id is not None), default=None)
        yield from (
            (doc_id, max_id, len(doc_ids), doc_id == max_id) for doc_id in doc_ids
        )


def test_handles_edge_case_rows_and_long_texts_differing_in_last_byte(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, LONG_TEXT),
        (2, LONG_TEXT[:-1] + "!"),
        (3, LONG_TEXT + " "),
    ]
    rows.append((None, "One"))
    assert collect_sorted_rows(
        group_equal_texts(create_documents_df(spark, rows))
    ) == sort_rows(reference_exact_dedup(rows))


def test_distinguishes_texts_differing_at_radix_digit_boundaries(
    spark, without_broadcasts
):
    texts = ["é" * offset + "è" + "é" * (149 - offset) for offset in range(150)]
    texts += ["a" * length for length in (1, 2, 16, 17, 18, 273, 274)] + [
        "A",
        "a\x00",
        "a ",
    ]
    rows = list(enumerate(texts + texts[::2] + texts[:1] * 100))
    result_df = group_equal_texts(create_documents_df(spark, rows), first_width=1)
    assert collect_sorted_rows(result_df) == sort_rows(reference_exact_dedup(rows))


def test_passthrough_columns_can_reuse_internal_names(spark):
    result_df = group_equal_texts(
        create_documents_df(spark, [(1, "ab")]), carry={"bucket": F.length("text")}
    )
    assert collect_sorted_rows(result_df, "doc_id", "bucket") == [(1, 2)]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(group_equal_texts(create_documents_df(spark, []))) == []
    with pytest.raises(ValueError, match="at least one byte"):
        group_equal_texts(create_documents_df(spark, []), first_width=0)


def test_job_matches_equivalent_sql(spark, sample):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample}/documents.parquet").create_view("documents")
        expected = connection.sql(
            get_equivalent_sql(jobs.exact_duplicates)
        ).to_arrow_table()
    assert_same_table(jobs.exact_duplicates(spark, sample).toArrow(), expected)
