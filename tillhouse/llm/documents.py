"""Shared column expressions and helpers for applying operator decisions to documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import broadcast_if_small, lookup, repeat_rows
from tillhouse.sources.scratch import pin

ROW_KEY = ["doc_id", "row_hash"]


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def valid_utf8_text() -> Column:
    """Return `text_or_empty` with invalid UTF-8 bytes converted to the replacement character."""
    return F.make_valid_utf8(text_or_empty()).alias("text")


def row_hash() -> Column:
    """Hash the text to distinguish rows with a null or duplicate `doc_id`."""
    return F.xxhash64(text_or_empty()).alias("row_hash")


def deterministic_uniform(seed: int, *columns: Column | str) -> Column:
    """Return a pseudorandom number in the open interval (0, 1) determined only by the arguments."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 12)
    return (bits + 0.5) / float(1 << 52)


def repeat_documents(
    docs: DataFrame, decisions: DataFrame, copies: Column
) -> DataFrame:
    """Emit each row of `docs` `copies` times (0, 1 or more), keeping all columns.

    `decisions` has `doc_id` and `row_hash` for every row of `docs`, and `copies` is an aggregate
    expression over the rows sharing that key. Those rows are deduplicated before replication, with
    the other columns as a tie-breaker. Only keys whose row count or copy count is not 1 are joined,
    so the texts are not shuffled as long as those keys are small enough to broadcast.
    """
    overrides = pin(
        decisions.groupBy(*ROW_KEY)
        .agg(F.count("*").alias("rows"), copies.cast("long").alias("copies"))
        .filter((F.col("rows") != 1) | (F.col("copies") != 1))
    )
    keyed_docs = docs.select(F.struct("*").alias("row"), doc_id(), row_hash())
    joined = lookup(keyed_docs, broadcast_if_small(overrides), ROW_KEY, "left")
    num_copies = F.coalesce("copies", F.lit(1)).cast("int")
    result = (
        joined.filter(F.coalesce("rows", F.lit(1)) == 1)
        .select("row", F.explode(F.array_repeat(F.lit(0), num_copies)))
        .select("row")
    )

    is_retained_duplicate = (F.col("rows") > 1) & (F.col("copies") > 0)
    if not overrides.filter(is_retained_duplicate).isEmpty():
        deduplicated = (
            joined.filter(is_retained_duplicate)
            .groupBy(*ROW_KEY, "copies")
            .agg(F.min_by("row", F.to_json("row")).alias("row"))
        )
        result = result.union(
            repeat_rows(deduplicated, "row_hash", "copies").select("row")
        )
    return result.select("row.*")
