import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    split_words,
)
from tests.support.plans import plan_of
from tests.support.tables import create_df, collect_sorted_rows
from tillhouse.llm import jobs
from tillhouse.llm.quality import resample

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def mixed(spark):
    """Return documents and labels for half of them. Every fifth text has one of three corruptions."""
    corruptions = (
        lambda text: text.replace(" ", "### "),
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: " ".join(word for word in text.split()[:8] for _ in range(25)),
    )
    texts = [
        generate_text(i, 200) if i % 5 else corruptions[i % 3](generate_text(i, 200))
        for i in range(600)
    ]
    labels_df = create_df(
        spark, LABELS_SCHEMA, [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(300)]
    )
    return create_documents_df(spark, enumerate(texts)), labels_df


def test_drops_only_low_quality_texts_without_shuffle(mixed):
    docs, labels_df = mixed
    resampled = resample(docs, labels_df)
    filtered_df = resampled.filter(docs)
    clean_ids = [(doc_id,) for doc_id in range(600) if doc_id % 5]
    assert (
        collect_sorted_rows(filtered_df, "doc_id")
        == collect_sorted_rows(resampled.scores.where("kept"), "doc_id")
        == clean_ids
    )
    assert filtered_df.columns == docs.columns and "Exchange" not in plan_of(
        filtered_df
    )


def test_samples_top_k_by_log_weight_plus_gumbel_noise(mixed):
    docs, labels_df = mixed
    scores_df = resample(docs, labels_df, k=100).scores
    scores_pdf = scores_df.toPandas().sort_values("sampling_key")
    assert scores_pdf["kept"].tolist() == [False] * 500 + [True] * 100
    quantiles = np.sort(
        np.exp(-np.exp(scores_pdf["log_weight"] - scores_pdf["sampling_key"]))
    )
    assert quantiles == pytest.approx(np.linspace(0, 1, 600), abs=0.07)
    assert collect_sorted_rows(
        resample(docs.repartition(5), labels_df, k=100).scores
    ) == collect_sorted_rows(scores_df)


def test_predicts_held_out_labels(spark, large_sample):
    docs, labels_df = (
        jobs.read_table(spark, large_sample, name) for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 3 == 0
    scores_df = resample(docs, labels_df.where(~is_held_out)).scores
    grouped_by_label = scores_df.join(labels_df.where(is_held_out), "doc_id").groupBy(
        "quality"
    )
    retention_rates = dict(
        collect_sorted_rows(grouped_by_label.agg(F.avg(F.col("kept").cast("int"))))
    )
    assert retention_rates[1] > 0.995 and retention_rates[0] < 0.03


@pytest.mark.parametrize(
    "labels", [[], [(905, 1), (905, 1), (906, None), (None, 0), (5, 0)]]
)
def test_keeps_all_non_blank_texts_without_negative_examples(
    spark, labels, without_broadcasts
):
    docs = create_documents_df(spark, EDGE_CASE_ROWS)
    resampled = resample(docs, create_df(spark, LABELS_SCHEMA, labels))
    assert collect_sorted_rows(resampled.filter(docs)) == [
        row for row in collect_sorted_rows(docs) if split_words(row[1])
    ]
    assert (
        collect_sorted_rows(resampled.scores.where("NOT kept"), "log_weight")
        == [(None,)] * 3
    )


def test_duplicate_rows_tie_and_empty_input_returns_no_rows(spark):
    labels_df = create_df(spark, LABELS_SCHEMA, [(1, 1)])
    resampled = resample(create_documents_df(spark, [(1, "a b")] * 3), labels_df, k=1)
    assert collect_sorted_rows(resampled.scores, "kept") == [(True,)] * 3
    assert (
        collect_sorted_rows(resample(create_documents_df(spark, []), labels_df).scores)
        == []
    )
