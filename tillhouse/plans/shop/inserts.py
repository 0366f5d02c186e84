"""Single-row customer and product inserts, with the same outcome as applying them sequentially."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.model.shop import CATEGORIES, CUSTOMERS, PRODUCTS
from tillhouse.model.table import BIGINT, Field, Table
from tillhouse.operators.claims import find_losing_claimants
from tillhouse.operators.joins import flag_matches, lookup
from tillhouse.operators.rules import RuleSet
from tillhouse.plans.shop.requests import (
    OUTCOME,
    REJECTED_REQUESTS,
    build_quarantine_rows,
    flag_duplicate_requests,
    flag_existing_keys,
    key_exists,
    filter_unprocessed_requests,
    parse_requests,
    with_faults,
)
from tillhouse.sources.database import Database, Snapshot
from tillhouse.sources.scratch import pin, temporary_pins

INSERTED = "inserted"


def get_journal_table(table: Table) -> Table:
    """Return the journal for `table`: each processed request, parsed where possible, and its outcome."""
    request_id = Field("request_id", BIGINT, required=True)
    return table.extended(
        request_id, OUTCOME, name=f"{table.name}_journal", key="request_id"
    )


def insert_all(
    shop: Database, table: Table, df: DataFrame, rules: RuleSet
) -> DataFrame:
    """Append typed rows atomically. Nothing is committed if the table would violate a rule."""
    with shop.begin() as txn:
        inserted = txn.append(table, df)
        rules.on(table).require(txn.read)
    return inserted


def insert_customers(shop: Database, requests: DataFrame) -> DataFrame:
    """Apply valid customer insert requests and quarantine the rest. Returns the journal."""
    return _insert(shop, CUSTOMERS, requests, customer_faults)


def insert_products(shop: Database, requests: DataFrame) -> DataFrame:
    """Apply valid product insert requests and quarantine the rest. Returns the journal."""
    return _insert(shop, PRODUCTS, requests, product_faults)


def customer_faults(typed: DataFrame, shop: Snapshot) -> DataFrame:
    """Set `fault` where the id or email duplicates an existing customer or earlier accepted request."""
    existing_emails = lookup(
        shop.read(CUSTOMERS), typed.select("email").distinct(), "email", "left_semi"
    )
    flagged = flag_existing_keys(typed, shop, CUSTOMERS)
    flagged = pin(
        flag_matches(
            flagged, existing_emails.select("email").distinct(), "email", "email_stored"
        )
    )

    is_eligible = (
        F.col("fault").isNull() & ~key_exists(CUSTOMERS) & ~F.col("email_stored")
    )
    unique_keys = F.array(
        F.concat_ws("=", F.lit("id"), "customer_id"),
        F.concat_ws("=", F.lit("email"), "email"),
    )
    claims = flagged.filter(is_eligible).select(
        F.col("request_id").alias("claimant"), F.explode(unique_keys).alias("claim")
    )
    conflicting_requests = find_losing_claimants(claims).toDF("request_id")
    resolved = flag_matches(flagged, conflicting_requests, "request_id", "lost")

    is_accepted = is_eligible & ~F.col("lost")
    accepted_ids = resolved.filter(is_accepted).select(
        "customer_id", F.col("request_id").alias("id_holder")
    )
    return with_faults(
        lookup(resolved, accepted_ids, "customer_id", "left"),
        duplicate_id=key_exists(CUSTOMERS) | (F.col("id_holder") < F.col("request_id")),
        duplicate_email=~is_accepted,
    )


def product_faults(typed: DataFrame, shop: Snapshot) -> DataFrame:
    """Set `fault` on product requests with a non-positive price, unknown category or duplicate id."""
    validated = with_faults(
        flag_existing_keys(typed, shop, PRODUCTS, CATEGORIES),
        bad_price=F.col("price") <= 0,
        unknown_category=~key_exists(CATEGORIES),
        duplicate_id=key_exists(PRODUCTS),
    )
    return flag_duplicate_requests(pin(validated), "product_id", "duplicate_id")


@temporary_pins()
def _insert(
    shop: Database,
    table: Table,
    requests: DataFrame,
    find_faults: Callable[[DataFrame, Snapshot], DataFrame],
) -> DataFrame:
    journal = get_journal_table(table)
    with shop.begin() as txn:
        new_requests = filter_unprocessed_requests(
            txn, parse_requests(requests, table), journal
        )
        outcome = F.coalesce("fault", F.lit(INSERTED))
        journal_rows = txn.append(
            journal, find_faults(new_requests, txn).withColumn("outcome", outcome)
        )
        is_inserted = F.col("outcome") == INSERTED
        rejected = build_quarantine_rows(
            journal_rows.filter(~is_inserted), requests, "request_id"
        )
        txn.append_each(
            {table: journal_rows.filter(is_inserted), REJECTED_REQUESTS: rejected}
        )
    return shop.read(journal)
