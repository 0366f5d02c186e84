"""Job entry points for the corpus operators.

Each job reads from a folder of Parquet tables and returns a result for every input row:

    documents   doc_id, text, source and any other columns
    labels      doc_id and quality (0 or 1) for a subset of the documents
    benchmark   item_id and text of the test items
    pages       page_id, url and html

Jobs that write files take an optional `target` folder, which defaults to scratch space.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.chosen_path import ChosenPath
from tillhouse.llm.decontamination import find_leaks
from tillhouse.llm.documents import text_or_empty
from tillhouse.llm.exact_dedup import group_equal_texts
from tillhouse.llm.language_model import score_documents
from tillhouse.llm.license_scan import scan_licenses
from tillhouse.llm.mixing import plan_mix
from tillhouse.llm.near_dedup import find_near_duplicates
from tillhouse.llm.quality import resample
from tillhouse.llm.secret_scan import scan_secrets
from tillhouse.llm.token_files import read_token_files, write_token_files
from tillhouse.llm.warc import read_archives, write_archives
from tillhouse.sources.scratch import allocate_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
VOCABULARY = "word_bpe_49k.json"
END_ID = 2


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Plan a mix of 150% of the corpus word count, cycling through source weights 5, 2 and 1."""
    return plan_default_mix(read_table(spark, source, "documents")).drop("row_hash")


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Group documents whose three-word shingles have a Jaccard similarity of at least 0.85."""
    join = ChosenPath(shingle_words=3, similarity=0.85)
    return find_near_duplicates(read_table(spark, source, "documents"), join).drop(
        "row_hash"
    )


def quality_sample(spark: SparkSession, source: str) -> DataFrame:
    """Weight documents by similarity to those labelled high quality and flag the sampled ones."""
    docs, labels = (read_table(spark, source, name) for name in ("documents", "labels"))
    return resample(docs, labels).scores


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document with a trigram model trained on six sevenths of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_documents(read_table(spark, source, "documents"), held_out)


def token_shards(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the documents as compressed token ids and list the contents of the written files."""
    return write_and_list_tokens(read_table(spark, source, "documents"), target)


def secret_spans(spark: SparkSession, source: str) -> DataFrame:
    """List each document's secrets, treating sources as owners and documents as repositories."""
    findings = F.col("findings")
    base_findings = F.filter(findings, lambda finding: finding["base"])

    def count_findings(field: str, value: str) -> Column:
        return F.size(F.filter(findings, lambda finding: finding[field] == value)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return scan_secrets(read_table(spark, source, "documents")).select(
        "doc_id",
        *(
            count_findings("kind", kind).alias(f"n_{kind}")
            for kind in ("assign", "access", "hex")
        ),
        F.sha2(format_spans(base_findings), 256).alias("base_sha256"),
        format_spans(findings).alias("spans"),
        count_findings("verdict", "credential").alias("n_credentials"),
        count_findings("verdict", "example").alias("n_examples"),
        F.array_join(findings["verdict"], ",").alias("verdicts"),
    )


def exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Group documents with identical text, marking the largest id in each group as kept."""
    extra_columns = {"text_sha256": F.sha2(text_or_empty(), 256)}
    return group_equal_texts(
        read_table(spark, source, "documents"), carry=extra_columns
    )


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Report the benchmark items in each document and their maximum question and answer overlap."""
    docs, items = (
        read_table(spark, source, name) for name in ("documents", "benchmark")
    )
    max_overlaps = (
        F.coalesce(F.array_max(f"leaks.{name}"), F.lit(0.0)).alias(name)
        for name in ("question_overlap", "answer_overlap")
    )
    item_ids = F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias(
        "item_ids"
    )
    return find_leaks(docs, items).select(
        "doc_id", "contaminated", item_ids, *max_overlaps
    )


def page_archives(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives and list the records read back from them."""
    target = target or allocate_scratch_path(spark, "archives")
    write_archives(read_table(spark, source, "pages"), target)
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return read_archives(spark, target).select(*columns)


def license_labels(spark: SparkSession, source: str) -> DataFrame:
    """Label every document with the licenses that it names or quotes."""
    detections = F.col("detections")
    base_detections = F.filter(
        detections, lambda detection: detection["tier"] == "base"
    )

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    return scan_licenses(read_table(spark, source, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_detections).cast("long").alias("n_base"),
        F.array_min(base_detections["start"]).alias("first_word"),
        F.array_max(base_detections["start"]).alias("last_word"),
        format_labels(base_detections).alias("base_labels"),
        format_labels(detections).alias("labels"),
        F.coalesce(F.array_max(detections["confidence"]), F.lit(0.0)).alias("score"),
    )


def plan_default_mix(docs: DataFrame) -> DataFrame:
    return plan_mix(docs, SOURCE_WEIGHTS, budget=MIX_BUDGET, max_epochs=MAX_EPOCHS)


def write_and_list_tokens(
    docs: DataFrame, target: str | None = None, tokenizer_file: str | None = None
) -> DataFrame:
    """Write token files, then read back each document's offset, token count and checksum.

    `tokenizer_file` defaults to `VOCABULARY` in the folder set by the TOKENIZER_DIR environment
    variable.
    """
    target = target or allocate_scratch_path(docs.sparkSession, "tokens")
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], VOCABULARY
    )
    write_token_files(docs, target, tokenizer_file, END_ID)
    tokens_df = read_token_files(docs.sparkSession, target)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


JOBS = {
    job.__name__: job
    for job in (
        quality_sample,
        exact_duplicates,
        near_duplicates,
        benchmark_leaks,
        secret_spans,
        license_labels,
        language_model_scores,
        source_mix,
        token_shards,
        page_archives,
    )
}
