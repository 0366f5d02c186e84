from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_random_words,
    generate_text,
)
from tests.support.tables import create_df, collect_sorted_rows
from tillhouse.cli import build_parser, main
from tillhouse.llm.jobs import JOBS
from tillhouse.llm.token_files import read_token_files
from tillhouse.sources.scratch import pin

CLEAN = range(100)
JUNK = range(100, 130)
COPIES = range(130, 140)
LEAKS = range(140, 145)


@pytest.fixture
def tables(spark, tmp_path):
    """Return a function that writes the given documents, partial labels and a benchmark table."""

    def write_input_tables(rows):
        labels = [
            (doc_id, int(doc_id in CLEAN)) for doc_id in [*CLEAN, *JUNK] if doc_id % 4
        ]
        items = [(item_id, generate_text(-item_id - 1_000, 30)) for item_id in LEAKS]
        for name, df in (
            ("documents", create_documents_df(spark, rows)),
            ("labels", create_df(spark, "doc_id long, quality int", labels)),
            ("benchmark", create_df(spark, "item_id long, text string", items)),
        ):
            df.write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write_input_tables


def test_each_stage_drops_only_its_targeted_rows(spark, tables):
    # The low-quality, duplicate and contaminated documents are synthetic.
    texts = {doc_id: generate_text(doc_id, 200) for doc_id in CLEAN}
    texts |= {
        doc_id: generate_text(doc_id, 200).replace(" ", "$$$ ") for doc_id in JUNK
    }
    texts |= {
        doc_id: replace_random_words(generate_text(doc_id % 5, 200), doc_id, doc_id % 3)
        for doc_id in COPIES
    }
    texts |= {
        doc_id: f"{generate_text(doc_id, 170)} {generate_text(-doc_id - 1_000, 30)}"
        for doc_id in LEAKS
    }
    input_dir = tables(
        [(doc_id, text, "abc"[doc_id % 3]) for doc_id, text in texts.items()]
    )

    docs, ids_by_stage = spark.read.parquet(f"{input_dir}/documents.parquet"), []
    input_rows = set(collect_sorted_rows(docs))
    for _, stage in corpus_pipeline.STAGES:
        assert set(collect_sorted_rows(docs)) <= input_rows
        docs = pin(stage(spark, docs, input_dir))
        ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")]
        )

    assert ids_by_stage[:3] == [[*CLEAN, *COPIES, *LEAKS], [*CLEAN, *LEAKS], [*CLEAN]]
    assert Counter("abc"[doc_id % 3] for doc_id in ids_by_stage[3]) == {
        "a": 68,
        "b": 55,
        "c": 27,
    }
    assert ids_by_stage[4] == ids_by_stage[3]


def test_writes_edge_case_rows_to_token_files(spark, tables, target):
    result_df = corpus_pipeline.run(spark, tables(EDGE_CASE_ROWS), target)
    span_columns = ("doc_id", "start", "n_tokens")
    assert collect_sorted_rows(result_df, *span_columns) == collect_sorted_rows(
        read_token_files(spark, target), *span_columns
    )
    counts_by_id = Counter(
        doc_id for (doc_id,) in collect_sorted_rows(result_df, "doc_id")
    )
    assert counts_by_id == {None: 2, 903: 2, 904: 2, 905: 1, 906: 2, 2**63 - 1: 2}


def test_deletes_intermediate_output_after_next_stage_is_written(
    spark, tables, monkeypatch
):
    input_files, existing_inputs_by_stage = [], []

    def recording_stage(spark, docs, sf_dir, target=None):
        input_files.append(Path(urlparse(docs.inputFiles()[0]).path))
        existing_inputs_by_stage.append(
            [i for i, file in enumerate(input_files) if file.exists()]
        )
        return docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("unchanged", recording_stage)] * 4)
    assert corpus_pipeline.run(spark, tables([(1, "one", "web")])).count() == 1
    assert existing_inputs_by_stage == [[0], [0, 1], [0, 2], [0, 3]]
    assert [file.exists() for file in input_files] == [True, False, False, False]


def test_empty_input_returns_no_rows(spark, tables):
    assert collect_sorted_rows(corpus_pipeline.run(spark, tables([]))) == []


def test_cli_exposes_every_job(spark, sample, target, capsys):
    assert all(name in build_parser(JOBS).format_help() for name in JOBS)
    main(["page_archives", sample, "--target", target, "--show", "1"], JOBS)
    assert "|response" in capsys.readouterr().out and list(
        Path(target).glob("*.warc.zst")
    )


def test_all_jobs_handle_invalid_utf8(spark, tables):
    input_dir = tables([])
    # The corrupted text is synthetic test data.
    text = F.lit(b"caf\xe9 \xff\xfe token=abcdef0123456789 cc by nc \xf0\x9f").cast(
        "string"
    )
    metadata_columns = {
        "doc_id": F.col("id"),
        "page_id": F.col("id"),
        "source": F.lit("web"),
    }
    corrupted_df = spark.range(2).withColumns(
        {**metadata_columns, **dict.fromkeys(("text", "html", "url"), text)}
    )
    for table in ("documents", "pages"):
        corrupted_df.write.parquet(f"{input_dir}/{table}.parquet", mode="append")
    assert {
        name: len(job(spark, input_dir).collect()) for name, job in JOBS.items()
    } == {name: 2 for name in JOBS}
