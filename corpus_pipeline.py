"""Corpus pipeline: filter, deduplicate, decontaminate, mix and tokenize raw documents.

Each stage takes a SparkSession, the previous stage's output and the input table directory.
All but the last return rows of `documents` with their columns unchanged. Each stage documents how
it handles nulls, empty texts and duplicate rows. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.chosen_path import ChosenPath
from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.jobs import read_table, plan_default_mix, write_and_list_tokens
from tillhouse.llm.mixing import apply_mix
from tillhouse.llm.near_dedup import drop_near_duplicates
from tillhouse.llm.quality import resample
from tillhouse.sources.scratch import temporary_pins

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents similar to those labelled high quality. Texts without words are dropped, and
    duplicate rows are either all kept or all dropped."""
    return resample(docs, read_table(spark, sf_dir, "labels")).filter(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id. Rows with no words or a
    null id are excluded from comparison and kept."""
    return drop_near_duplicates(docs, ChosenPath(shingle_words=5, similarity=0.8))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark item. Texts without words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target share of the word count.
    Upsampled rows keep their original id. Texts without words are dropped."""
    return apply_mix(docs, plan_default_mix(docs))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Write every row, including duplicates, as token ids and return a listing of the file contents.
    A text without words is encoded as just the end token. Rows with a null id are written first.
    """
    return write_and_list_tokens(docs, target)


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on `documents` and write token files to `target` (default: scratch space).

    Each stage's output is materialized as Parquet in shared storage and read back by the next
    stage, so losing an executor only reruns tasks of the current stage. Each output is deleted once
    the next is written, so shared storage never holds more than two versions of the corpus.
    """
    *selection_stages, write_stage = (stage for _, stage in STAGES)
    return _run_and_materialize_stages(
        spark, [*selection_stages, partial(write_stage, target=target)], sf_dir
    )


def _run_and_materialize_stages(
    spark: SparkSession, stages: Sequence[Stage], sf_dir: str
) -> DataFrame:
    if not stages:
        return read_table(spark, sf_dir, "documents")
    *upstream_stages, last_stage = stages
    with temporary_pins() as materialize:
        return materialize(
            last_stage(
                spark,
                _run_and_materialize_stages(spark, upstream_stages, sf_dir),
                sf_dir,
            )
        )
