"""Compare jobs that have no equivalent SQL with row-by-row reference implementations."""

import pytest

from tests.support import one_by_one
from tests.support.tables import sort_rows, collect_sorted_rows
from tillhouse.registry import JOBS


@pytest.mark.parametrize(
    "name", ["insert_customers", "commit_order_batches", "order_outliers_repeated"]
)
def test_job_matches_sequential_reference(spark, source, empty, name):
    expected = sort_rows(getattr(one_by_one, name)(source))
    assert expected or source == empty
    assert collect_sorted_rows(JOBS[name](spark, source)) == expected
