"""Maintain a table of current customers from the change stream.

Rewriting the whole table for each micro-batch would be expensive, so it uses merge-on-read: a
compacted base table, plus a small table of recently changed customers into which each batch is
upserted. The recent changes are periodically compacted into the base table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.model.feeds import CHANGE_ORDER
from tillhouse.model.table import BIGINT, TEXT, TIMESTAMP, Field, Table
from tillhouse.operators.changes import upsert_latest
from tillhouse.operators.picking import latest_per_key
from tillhouse.sources.database import Database, Snapshot, Transaction
from tillhouse.streaming.sink import exactly_once

STREAM_NAME = "customer_merge"
COMPACTION_INTERVAL = 50

# The change columns are null for a customer who has not changed since the table was seeded.
COMPACTED_CUSTOMERS = Table(
    "current_customers",
    (
        Field("customer_id", BIGINT, required=True),
        Field("customer_name", TEXT),
        Field("city", TEXT),
        Field("state_code", TEXT),
        Field("change_id", BIGINT),
        Field("changed_at", TIMESTAMP),
    ),
    key="customer_id",
)
RECENT_CUSTOMERS = COMPACTED_CUSTOMERS.extended(name="current_customers_recent")


def seed(database: Database, customers: DataFrame) -> None:
    """Initialize the table from the shop's customers if it does not exist yet."""
    with database.begin() as txn:
        if not txn.exists(COMPACTED_CUSTOMERS):
            txn.replace(COMPACTED_CUSTOMERS, customers)
            txn.create(RECENT_CUSTOMERS)


def read_current_customers(database: Snapshot) -> DataFrame:
    """Return the latest record for each customer, as of the last committed batch."""
    return upsert_latest(
        *database.read_each(COMPACTED_CUSTOMERS, RECENT_CUSTOMERS),
        COMPACTED_CUSTOMERS.key,
        CHANGE_ORDER,
    )


def merge_writer(
    changes: DataFrame, database: Database, fold_every: int = COMPACTION_INTERVAL
) -> DataStreamWriter:
    """Build a writer that upserts each micro-batch by event time, regardless of arrival order."""

    def upsert_batch(txn: Transaction, batch: DataFrame) -> None:
        txn.create(COMPACTED_CUSTOMERS, RECENT_CUSTOMERS)
        recent_changes = txn.read(RECENT_CUSTOMERS).unionByName(batch)
        txn.replace(
            RECENT_CUSTOMERS,
            latest_per_key(recent_changes, RECENT_CUSTOMERS.key, CHANGE_ORDER),
        )
        if (txn.batches_done(STREAM_NAME) + 1) % fold_every == 0:
            txn.replace(COMPACTED_CUSTOMERS, read_current_customers(txn))
            txn.truncate(RECENT_CUSTOMERS)

    return exactly_once(
        changes.filter(F.col("customer_id").isNotNull()),
        database,
        STREAM_NAME,
        upsert_batch,
    )
