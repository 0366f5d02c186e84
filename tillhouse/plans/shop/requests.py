"""Shared helpers for request jobs: parsing, validation, journaling and quarantine.

Validation results are tracked in a `fault` column. It is null while the request is valid, and
otherwise names the first check that failed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import any_of, first_matching_label, is_true
from tillhouse.functions.parsing import TYPE_PATTERNS, parse
from tillhouse.model.feeds import INSERT_REQUESTS
from tillhouse.model.shop import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from tillhouse.model.table import TEXT, Field, Table
from tillhouse.operators.joins import flag_matches, lookup, prefilter_by_keys
from tillhouse.operators.rules import MaxLength
from tillhouse.sources.database import Snapshot, Transaction

TARGET_TABLES = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)

OUTCOME = Field("outcome", TEXT, required=True)
# Rejected requests are stored unmodified so that their senders can correct them.
REJECTED_REQUESTS = INSERT_REQUESTS.extended(OUTCOME, name="rejected_insert_requests")


def targets_any_table(*tables: Table) -> Column:
    """Check whether an insert request targets one of `tables`."""
    return F.col("target_table").isin(*(table.name for table in tables))


def was_omitted(column: str) -> Column:
    """Check whether `column` was omitted from the request rather than explicitly set to null."""
    return is_true(F.array_contains("omitted_columns", column))


def default_text(field: Field) -> Column:
    """Return the default as a string if `field` was omitted. Explicit nulls are never defaulted."""
    default = None if field.default is None else str(field.default)
    return F.when(was_omitted(field.name), F.lit(default).cast(TEXT))


def parse_requests(requests: DataFrame, table: Table) -> DataFrame:
    """Return the requests for `table`, with defaults applied and values parsed to their types.

    `fault` is 'missing_value' if a required value is null, else 'bad_value' if any value is
    malformed or too long, else null.
    """
    fields = [field for field in table.fields if field.name in INSERT_REQUESTS.columns]
    defaults = {
        field.name: F.coalesce(field.name, default_text(field))
        for field in fields
        if field.default is not None
    }
    parsed = {
        field.name: parse(field.name, field.data_type)
        for field in fields
        if field.data_type in TYPE_PATTERNS
    }
    malformed = [
        F.col(name).isNotNull() & value.isNull() for name, value in parsed.items()
    ]
    too_long = [
        MaxLength(table, field.name).broken() for field in fields if field.length
    ]
    missing = [F.col(field.name).isNull() for field in fields if field.required]
    faults = {
        "missing_value": any_of(missing),
        "bad_value": any_of(malformed + too_long),
    }
    return (
        requests.filter(targets_any_table(table))
        .withColumns(defaults)
        .withColumns({**parsed, "fault": first_matching_label(faults)})
        .select("request_id", "batch_id", *(field.name for field in fields), "fault")
    )


def with_faults(requests: DataFrame, **faults: Column) -> DataFrame:
    """Set `fault` to the name of the first true condition, keeping any existing value."""
    return requests.withColumn(
        "fault", F.coalesce("fault", first_matching_label(faults))
    )


def flag_duplicate_requests(requests: DataFrame, key: str, fault: str) -> DataFrame:
    """Among valid requests with the same `key`, flag all but the earliest with `fault`."""
    valid_requests = requests.filter(F.col("fault").isNull())
    first_request_ids = valid_requests.groupBy(key).agg(
        F.min("request_id").alias("_first")
    )
    joined = lookup(requests, first_request_ids, key, "left")
    return with_faults(joined, **{fault: F.col("_first") < F.col("request_id")}).drop(
        "_first"
    )


def filter_unprocessed_requests(
    txn: Transaction, requests: DataFrame, journal: Table
) -> DataFrame:
    """Drop requests already recorded in `journal`, so that reruns are idempotent."""
    txn.create(journal)
    processed = prefilter_by_keys(txn.read(journal), requests, journal.key)
    return requests.join(processed, journal.key, "left_anti")


def flag_existing_keys(
    requests: DataFrame, shop: Snapshot, *tables: Table
) -> DataFrame:
    """Flag whether each request's key exists in each table. Read the flags with `key_exists`."""
    flagged = requests
    for table in tables:
        existing = prefilter_by_keys(shop.read(table), requests, table.key)
        flagged = flag_matches(flagged, existing, table.key, f"_in_{table.name}")
    return flagged


def key_exists(table: Table) -> Column:
    """Check whether the request's key exists in `table`. Call `flag_existing_keys` first."""
    return F.col(f"_in_{table.name}")


def build_quarantine_rows(
    rejected: DataFrame, requests: DataFrame, key: str
) -> DataFrame:
    """Return the requests whose `key` is in `rejected`, with the rejection `outcome` attached."""
    return requests.join(rejected.select(key, "outcome"), key)
