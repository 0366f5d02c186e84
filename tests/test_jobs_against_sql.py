"""Compare each job that has equivalent SQL with DuckDB's result on the same tables."""

import pytest

from tests.support.tables import assert_same_table, run_sql
from tillhouse.registry import JOBS, get_equivalent_sql

# Wall-clock timestamps and rule descriptions are covered by other tests.
IGNORED_COLUMNS = ("loaded_at", "logged_at", "rule_text")


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if get_equivalent_sql(job)]
)
def test_job_matches_equivalent_sql(spark, source, empty, name):
    expected = run_sql(source, get_equivalent_sql(JOBS[name]))
    assert len(expected) > 0 or source == empty
    assert_same_table(
        JOBS[name](spark, source).drop(*IGNORED_COLUMNS).toArrow(), expected
    )
