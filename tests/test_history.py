from datetime import date, timedelta
from random import Random

import pytest

from tests.support.tables import create_df, sort_rows, collect_sorted_rows
from tillhouse.model.warehouse import CUSTOMER_DIMENSION, DIM_CUSTOMER
from tillhouse.operators.history import (
    count_history_errors,
    repair_history,
    join_version_as_of,
)


def day(offset):
    return None if offset is None else date(2024, 1, 1) + timedelta(days=offset)


def create_versions_df(spark, ranges):
    """Create one SCD2 version per (customer ID, start offset, end offset) tuple.

    Surrogate keys follow input order, and open-ended versions are marked active.
    """
    rows = [
        (key, customer_id, None, None, None, day(start), day(end), end is None)
        for key, (customer_id, start, end) in enumerate(ranges)
    ]
    return create_df(spark, DIM_CUSTOMER, rows)


@pytest.mark.parametrize(("days", "longest"), [(1, 3), (30, 9), (600, 500)])
def test_as_of_join_selects_highest_key_valid_on_each_date(spark, days, longest):
    rng = Random(7)
    starts = [
        (rng.choice([0, 0, *range(12)]), rng.randrange(-2, days)) for _ in range(90)
    ]
    ranges = [
        (customer_id, start, rng.choice([None, *range(start - 1, start + longest)]))
        for customer_id, start in starts
    ]

    def iter_valid_keys(lookup_id, offset):
        for key, (customer_id, start, end) in enumerate(ranges):
            if (
                customer_id == lookup_id
                and start <= offset
                and (end is None or offset <= end)
            ):
                yield key

    expected = [
        (
            customer_id,
            day(offset),
            max(iter_valid_keys(customer_id, offset), default=None),
        )
        for customer_id in range(13)
        for offset in range(-(days // 30), days * 4 // 3)
    ]
    input_df = create_df(spark, "customer_id long, day date", expected)
    result_df = join_version_as_of(
        input_df, "day", create_versions_df(spark, ranges), CUSTOMER_DIMENSION, []
    )
    assert collect_sorted_rows(result_df) == sort_rows(expected)


def test_counts_empty_ranges_overlaps_and_gaps_separately(spark):
    histories = {
        1: [(0, 4), (5, None)],
        2: [(0, 5), (5, None)],
        3: [(0, 3), (5, None)],
        4: [(0, 4), (5, 4), (5, None)],
        5: [(0, None), (0, 1), (5, None)],
    }
    ranges = [
        (customer_id, *bounds)
        for customer_id, history in histories.items()
        for bounds in history
    ]
    errors_df = count_history_errors(
        create_versions_df(spark, ranges), CUSTOMER_DIMENSION
    )
    assert collect_sorted_rows(
        errors_df, "customer_id", "empty_ranges", "overlap_count", "gap_count"
    ) == [
        (1, 0, 0, 0),
        (2, 0, 1, 0),
        (3, 0, 0, 1),
        (4, 1, 0, 0),
        (5, 0, 1, 1),
    ]


def test_repair_fixes_overlaps_and_gaps_without_reactivating_customers(spark):
    ranges = [(1, 0, None), (1, 5, 6), (1, 5, 7), (2, 0, 1), (2, 5, 9)]
    repaired_df = repair_history(create_versions_df(spark, ranges), CUSTOMER_DIMENSION)
    assert collect_sorted_rows(
        repaired_df, "customer_key", "valid_to", "is_active", "changed"
    ) == [
        (0, day(4), False, True),
        (1, day(4), False, True),
        (2, None, True, True),
        (3, day(4), False, True),
        (4, day(9), False, False),
    ]
