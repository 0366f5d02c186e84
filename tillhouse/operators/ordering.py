"""Ordered window functions that avoid moving a whole table or group to a single task.

Rows are shuffled once into range partitions, called slices. Each slice is processed independently
and offset by the totals of the preceding slices. `order_by` must define a total order, so end it
with a unique column. This also lets a slice boundary fall inside a skewed group or date.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from decimal import Context, Decimal, localcontext
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import pin

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
PARTITION_ROW_MASK = (1 << 33) - 1
# Spark's maximum decimal precision.
DECIMAL_CONTEXT = Context(prec=38)
ROWS_PER_FURTHER_SLICE = 20_000
SAMPLE_PER_SLICE = 100


def with_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], name: str, dense: bool = False
) -> DataFrame:
    """Add a consecutive global row number, starting at 1.

    The sorted rows are materialized, so the result can be reused without recomputing an expensive
    `df`. `dense` is forwarded to `pin`.
    """
    partition_row_number = (
        F.monotonically_increasing_id().bitwiseAND(PARTITION_ROW_MASK) + 1
    )
    sliced_df = pin(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns({"_slice": F.spark_partition_id(), "_row": partition_row_number}),
        dense,
    )
    offsets = _collect_with_prefix_sums(
        sliced_df.groupBy("_slice").agg(F.count("*").alias("_rows")), ["_rows"]
    )
    row_number = F.coalesce("_before_rows", F.lit(0)) + F.col("_row")
    # Safe to broadcast: there is at most one slice per shuffle partition, regardless of input size.
    offsets_df = F.broadcast(df.sparkSession.createDataFrame(offsets))
    return sliced_df.join(offsets_df, "_slice").select(
        *df.columns, row_number.alias(name)
    )


def with_group_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    groups: DataFrame | None = None,
) -> DataFrame:
    """Add the 1-based row number within each group (`position`) and the group size (`group_rows`).

    If given, `groups` must have one row per key. It filters the result to its keys and adds its
    columns without another shuffle of `df`.
    """
    numbered_df = with_row_number(df, [*keys, *order_by], "position")
    starts_df = _compute_group_starts(
        numbered_df, keys, ["position"], F.count("*").alias("group_rows")
    )
    if groups is not None:
        # Struct equality matches null fields. Using `lookup` here would leave the next lookup
        # without its own shuffle, which AQE needs to split skewed keys.
        join_key = F.struct(*keys)
        starts_df = starts_df.join(
            groups.withColumn("_key", join_key).drop(*keys), join_key == F.col("_key")
        )
        starts_df = starts_df.drop("_key")
    return _reset_counters_per_group(numbered_df, starts_df, keys, ["position"])


def with_running_values(
    df: DataFrame,
    order_by: Sequence[str],
    *,
    sums: Mapping[str, Column] | None = None,
    nearby: Callable[[WindowSpec], Mapping[str, Column]] | None = None,
    reach: int = 1,
) -> DataFrame:
    """Add global window columns in ascending order, with one shuffle and no materialization.

    `sums` maps output column names to the expressions to sum cumulatively. `nearby` takes the
    ordered window and returns columns, such as lags and moving sums, that use at most `reach`
    preceding or following rows. To compute these, boundary rows are replicated to nearby slices.

    `df` should be materialized, since it is first scanned for slice boundaries and totals.
    """
    sums, reach = sums or {}, reach if nearby else 0
    sort_key = F.struct(*order_by)
    slice_id = F.col("_slice")
    sliced_df = _with_slice_id(df, order_by)
    sum_exprs = {f"_{name}": value for name, value in sums.items()}
    summary = _collect_with_prefix_sums(
        _summarise_slices(sliced_df, sort_key, sum_exprs, reach), sum_exprs
    )

    target_slices = slice_id
    if reach:
        slice_span = ceil(reach / min(summary["_slice_rows"].to_pylist(), default=1))
        slices_before = F.when(sort_key > F.col("_head_end"), 0).otherwise(slice_span)
        slices_after = F.when(sort_key < F.col("_tail_start"), 0).otherwise(slice_span)
        target_slices = F.explode(
            F.sequence(slice_id - slices_before, slice_id + slices_after)
        )
    is_original = F.col("_host") == slice_id

    window = Window.partitionBy("_host").orderBy(*order_by)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    window_columns = {}
    for name, value in sums.items():
        offset = F.col(f"_before_{name}")
        local_sum = F.sum(F.when(is_original, value)).over(cumulative_window)
        window_columns[name] = F.coalesce(offset + local_sum, offset, local_sum)
    if nearby:
        window_columns.update(nearby(window))
    summary_columns = [column.combine_chunks() for column in summary.columns]
    slice_stats = pa.StructArray.from_arrays(summary_columns, summary.column_names)
    return (
        sliced_df.withColumn(
            "_own", F.get(_array_literal(df.sparkSession, slice_stats), slice_id)
        )
        .select(*df.columns, "_own.*")
        .withColumn("_host", target_slices)
        .repartitionById(max(len(summary), 1), "_host")
        .withColumns(window_columns)
        .filter(is_original)
        .select(*df.columns, *window_columns)
    )


def with_ranks(df: DataFrame, value_col: str, within: Sequence[str] = ()) -> DataFrame:
    """Add `rank` and `dense_rank` by a numeric column, descending, globally or `within` groups.

    Only distinct values are sorted, so ties add no sorting cost. Nulls rank last.
    """
    value_counts_df = pin(
        df.groupBy(*within, value_col).agg(F.count("*").alias("_ties"))
    )
    sort_columns = {"_is_null": F.isnull(value_col), "_negated": -F.col(value_col)}
    cumulative_df = with_running_values(
        value_counts_df.withColumns(sort_columns),
        [*within, *sort_columns],
        sums={"rank": F.col("_ties"), "dense_rank": F.lit(1)},
    ).drop(*sort_columns)
    ranked_df = cumulative_df.withColumn(
        "rank", F.col("rank") - F.col("_ties") + 1
    ).drop("_ties")
    if within:
        counters = ["rank", "dense_rank"]
        ranked_df = _reset_counters_per_group(
            ranked_df,
            _compute_group_starts(ranked_df, within, counters),
            within,
            counters,
        )
    return lookup(df, ranked_df, [*within, value_col])


def ntile_from_position(position: Column, group_size: Column, num_tiles: int) -> Column:
    """Compute `ntile` from a row number and group size. Tiles are near-equal, larger ones first."""
    if num_tiles < 1:
        raise ValueError("rows need at least one tile")
    base_size = F.call_function("div", group_size, F.lit(num_tiles))
    remainder = group_size % num_tiles
    row_index = position - 1
    tile_index = F.when(
        row_index < remainder * (base_size + 1),
        F.call_function("div", row_index, base_size + 1),
    ).otherwise(
        F.call_function("div", row_index - remainder, F.greatest(base_size, F.lit(1)))
    )
    return (tile_index + 1).cast("int")


def with_surrogate_keys(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    key: str,
    existing_df: DataFrame,
    dense: bool = False,
) -> DataFrame:
    """Assign consecutive surrogate keys, starting after the maximum `key` in `existing_df`.

    The keys depend only on `order_by`, not on how the rows are partitioned.
    """
    max_key = existing_df.agg(F.coalesce(F.max(key), F.lit(0))).scalar()
    return with_row_number(df, order_by, key, dense).withColumn(
        key, F.col(key) + max_key
    )


def _with_slice_id(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add `_slice` by binary search over range boundaries sampled from the sort keys.

    There is at most one slice per shuffle partition, and no slice is empty.
    """
    spark = df.sparkSession
    row_count = df.count()
    sort_key = F.struct(*order_by)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_slices = min(num_partitions, row_count // ROWS_PER_FURTHER_SLICE + 2)
    sample_modulus = max(row_count // (num_slices * SAMPLE_PER_SLICE), 1)
    sampled_df = df.filter(F.xxhash64(*order_by) % sample_modulus == 0)
    sample_keys = (
        sampled_df.agg(F.sort_array(F.collect_list(sort_key))).toArrow()[0][0].values
    )
    bound_indices = sorted(
        {len(sample_keys) * i // num_slices for i in range(num_slices)} - {0}
    )
    bounds = _array_literal(
        spark, sample_keys.take(pa.array(bound_indices, pa.int64()))
    )
    sliced_df = df.withColumns({"_bounds": bounds, "_slice": F.lit(0)})
    for bit in reversed(range(len(bound_indices).bit_length())):
        candidate_slice = F.col("_slice") + (1 << bit)
        meets_lower_bound = F.get("_bounds", candidate_slice - 1) <= sort_key
        sliced_df = sliced_df.withColumn(
            "_slice",
            F.when(meets_lower_bound, candidate_slice).otherwise(F.col("_slice")),
        )
    return sliced_df.drop("_bounds")


def _summarise_slices(
    sliced_df: DataFrame, sort_key: Column, sums: Mapping[str, Column], reach: int
) -> DataFrame:
    """Compute each slice's row count, sums and, if `reach` is nonzero, head and tail cutoff keys.

    Each cutoff covers at least `reach` rows at its end of the slice. Cutoffs come from the minimum
    and maximum keys of a few hash buckets, which avoids sorting by key. They are null if the slice
    is too small to determine them.
    """
    sums = {"_slice_rows": F.lit(1), **sums}
    agg_exprs = [F.sum(value).alias(name) for name, value in sums.items()]
    if not reach:
        return sliced_df.groupBy("_slice").agg(*agg_exprs)

    def get_cutoff_key(bound_col: str, ascending: bool) -> Column:
        return F.get(F.sort_array(F.collect_list(bound_col), ascending), reach - 1)

    num_buckets = 4 * reach
    return (
        sliced_df.groupBy(
            (
                F.col("_slice") * num_buckets + F.pmod(F.hash(sort_key), num_buckets)
            ).alias("_bucket")
        )
        .agg(
            *agg_exprs, F.min(sort_key).alias("_first"), F.max(sort_key).alias("_last")
        )
        .groupBy((F.col("_bucket") / num_buckets).cast("int").alias("_slice"))
        .agg(
            *(F.sum(name).alias(name) for name in sums),
            get_cutoff_key("_first", ascending=True).alias("_head_end"),
            get_cutoff_key("_last", ascending=False).alias("_tail_start"),
        )
    )


def _collect_with_prefix_sums(
    slice_totals_df: DataFrame, sums: Iterable[str]
) -> pa.Table:
    """Collect one row per slice, replacing each column in `sums` with its exclusive prefix sum."""
    totals = slice_totals_df.toArrow().sort_by("_slice")
    for name in sums:
        prefix_sums = pa.array(
            _exclusive_prefix_sums(totals[name].to_pylist()), totals[name].type
        )
        totals = totals.drop_columns(name).append_column(f"_before{name}", prefix_sums)
    return totals


def _array_literal(spark: SparkSession, values: pa.Array) -> Column:
    """Pass an Arrow array of per-slice values to Spark as a scalar subquery, preserving its type."""
    single_row_table = pa.table(
        [pa.ListArray.from_arrays([0, len(values)], values)], ["values"]
    )
    return spark.createDataFrame(single_row_table).scalar()


def _exclusive_prefix_sums(
    values: Sequence[int | Decimal | None],
) -> Iterator[int | Decimal | None]:
    """Yield the sum of the non-null values before each element, or None if there are none."""
    total = None
    for value in values:
        yield total
        if value is not None:
            with localcontext(DECIMAL_CONTEXT):
                total = value + (total or 0)


def _compute_group_starts(
    df: DataFrame, keys: Sequence[str], counters: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    min_exprs = (F.min(name).alias(f"_first_{name}") for name in counters)
    return df.groupBy(*keys).agg(*min_exprs, *extra_aggs)


def _reset_counters_per_group(
    df: DataFrame, starts_df: DataFrame, keys: Sequence[str], counters: Sequence[str]
) -> DataFrame:
    """Convert global counters into per-group counters that start at 1."""
    return (
        lookup(df, starts_df, keys)
        .withColumns(
            {name: F.col(name) - F.col(f"_first_{name}") + 1 for name in counters}
        )
        .drop(*(f"_first_{name}" for name in counters))
    )
