import pytest
from pyspark.sql import functions as F

from tests.support.plans import get_shuffle_bytes_per_task, plan_of
from tests.support.tables import create_df, collect_sorted_rows
from tillhouse.model.warehouse import CUSTOMER_DIMENSION
from tillhouse.operators.history import repair_history, join_version_as_of
from tillhouse.operators.joins import (
    broadcast_if_small,
    expand,
    flag_matches,
    flag_possible_matches,
    lookup,
    repeat_rows,
)
from tillhouse.operators.ordering import with_group_row_number, with_ranks
from tillhouse.operators.outliers import flag_outliers
from tillhouse.operators.picking import (
    CHUNK_BITS,
    first_per_key,
    concat_texts_per_key,
    latest_per_key,
)

HOT_KEY_ROWS = 120_000


@pytest.fixture
def hot_rows(spark, configure):
    """Return a skewed DataFrame in which a third of the rows share one key.

    Spark's size thresholds are scaled down to match the test data.
    """
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.files.minPartitionNum": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        }
    )
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1_000)
    amount = (F.col("id") % 9_973).cast("decimal(10,2)")
    return spark.range(HOT_KEY_ROWS, numPartitions=16).withColumns(
        {"key": key, "amount": amount}
    )


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: lookup(df, df.groupBy("key").count(), "key"),
        lambda df: lookup(df, df.groupBy("key").count(), "key", nulls_match=False),
        lambda df: expand(df.sparkSession.range(1_200).toDF("key"), df, "key"),
        lambda df: flag_outliers(df, "key", "amount"),
        lambda df: with_group_row_number(df, ["key"], ["id"]),
        lambda df: with_group_row_number(
            df, ["key"], ["id"], df.groupBy("key").count()
        ),
        lambda df: with_ranks(df, "key"),
        lambda df: repeat_rows(df.groupBy("key").count(), "key", "count", chunk=999),
    ],
    ids=[
        "lookup",
        "strict lookup",
        "expand",
        "outliers",
        "position",
        "groups",
        "ranks",
        "repeat",
    ],
)
def test_skewed_key_is_split_across_tasks(hot_rows, operator):
    partition_ids = (
        operator(hot_rows).withColumn("task", F.spark_partition_id()).toArrow()["task"]
    )
    assert len(partition_ids) >= HOT_KEY_ROWS
    assert (
        max(partition_ids.value_counts().field("counts").to_pylist()) < HOT_KEY_ROWS / 8
    )


def with_own_version(versions):
    orders_df = versions.select(
        "customer_id", F.col("valid_from").alias("day"), "amount"
    )
    return join_version_as_of(orders_df, "day", versions, CUSTOMER_DIMENSION, [])


@pytest.mark.parametrize(
    "operator",
    [with_own_version, lambda versions: repair_history(versions, CUSTOMER_DIMENSION)],
)
def test_customer_with_100_000_overlapping_versions_does_not_skew_shuffles(
    hot_rows, operator
):
    valid_from = F.date_add(F.lit("2023-01-01"), F.pmod(F.hash("id"), 730))
    versions = hot_rows.select(
        F.col("id").alias("customer_key"),
        F.when(F.col("id") % 6 == 5, F.col("key")).otherwise(0).alias("customer_id"),
        valid_from.alias("valid_from"),
        F.date_add(valid_from, F.pmod(F.hash("id", "id"), 500)).alias("valid_to"),
        F.lit(True).alias("is_active"),
        "amount",
    )
    shuffle_bytes = get_shuffle_bytes_per_task(operator(versions))
    assert len(shuffle_bytes) > 3
    assert max(map(max, shuffle_bytes)) < max(map(sum, shuffle_bytes)) / 8


def test_broadcast_if_small_uses_uncompressed_size(spark, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("tillhouse.operators.joins.BROADCAST_MEMORY_BYTES", 5_000)
    for length, is_broadcast in ((10, True), (1_000, False)):
        lookup_df = broadcast_if_small(
            spark.range(10).withColumn("text", F.lit("x" * length))
        )
        assert (
            "Broadcast" in plan_of(spark.range(99).join(lookup_df, "id"))
        ) == is_broadcast


def test_lookup_uses_skew_join_even_when_grouped_by_join_key(hot_rows):
    joined_df = lookup(hot_rows, hot_rows.groupBy("key").count(), "key")
    grouped_df = joined_df.groupBy("key").agg(F.sum(F.col("id") * F.col("count")))
    grouped_df.collect()
    assert "skew=true" in plan_of(grouped_df)


def test_joins_are_null_safe_unless_disabled(spark):
    df = create_df(spark, "key int", [(1,), (2,), (None,), (None,)])
    lookup_df = create_df(spark, "key int", [(1,), (None,)])
    expected = [(None, True), (None, True), (1, True), (2, False)]
    assert collect_sorted_rows(flag_matches(df, lookup_df, "key", "known")) == expected
    assert collect_sorted_rows(lookup(df, lookup_df, "key", nulls_match=False)) == [
        (1,)
    ]


@pytest.mark.parametrize("words, most_flagged", [(1, 2_000), (1_000, 250)])
def test_bitmap_filter_has_no_false_negatives_at_any_size(
    spark, monkeypatch, words, most_flagged
):
    monkeypatch.setattr("tillhouse.operators.joins.BITMAP_WORDS", words)
    df = spark.range(-1_000, 1_000).select(F.nullif("id", F.lit(0)).alias("key"))
    lookup_df = df.filter("key IS NULL OR key % 10 = 0")
    flagged_df = flag_possible_matches(df, lookup_df.union(lookup_df), "key", "maybe")
    candidate_keys = set(collect_sorted_rows(flagged_df.filter("maybe"), "key"))
    assert collect_sorted_rows(flagged_df, "key") == collect_sorted_rows(df)
    assert (
        candidate_keys >= set(collect_sorted_rows(lookup_df))
        and len(candidate_keys) <= most_flagged
    )


def test_expand_matches_left_join(spark):
    parents_df = create_df(spark, "key int, name string", [(1, "a"), (2, "b")])
    children_df = create_df(
        spark, "key int, child int", [(1, 7), (1, 7), (3, 8), (None, 9)]
    )
    expected = collect_sorted_rows(parents_df.join(children_df, "key", "left"))
    assert collect_sorted_rows(expand(parents_df, children_df, "key")) == expected


def test_repeat_rows_produces_exact_counts_across_chunks(spark):
    df = create_df(spark, "key int, times long", [(count, count) for count in range(8)])
    repeated_df = repeat_rows(df, "key", "times", chunk=3)
    assert collect_sorted_rows(repeated_df) == [
        (count, count) for count in range(8) for _ in range(count)
    ]


def test_first_and_latest_per_key_preserve_nulls(spark):
    rows = [(1, 1, 9, None), (1, 2, 3, "middle"), (1, 2, 4, None), (1, 2, 4, None)]
    df = create_df(spark, "key int, day int, id int, note string", rows)
    assert collect_sorted_rows(latest_per_key(df, "key", ["day", "id"])) == [
        (1, 2, 4, None)
    ]
    assert collect_sorted_rows(first_per_key(df, "key", ["day", "id"])) == [
        (1, 1, 9, None)
    ]


def test_concat_texts_preserves_order_across_chunks(spark):
    chunk_size = 2**CHUNK_BITS
    texts_by_position = {
        chunk_size * 2: "",
        1: "c",
        -1: "b",
        chunk_size * 3: "d",
        -chunk_size - 1: "a",
        2: None,
        0: "",
    }
    df = create_df(
        spark,
        "key int, place long, text string",
        [(1, *item) for item in texts_by_position.items()],
    )
    assert collect_sorted_rows(
        concat_texts_per_key(df, "key", "text", "place", "|")
    ) == [(1, 6, "a|b||c||d")]
