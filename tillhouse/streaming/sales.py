"""Streaming registration of sale requests."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.model.shop import ORDER_ITEMS, ORDERS
from tillhouse.operators.joins import prefilter_by_keys
from tillhouse.plans.shop.sales import REJECTED_SALES, SALE_JOURNAL, register_sales
from tillhouse.sources.database import Database, Transaction
from tillhouse.sources.scratch import pin
from tillhouse.streaming.sink import exactly_once

STREAM = "sale_registration"


def registration_writer(
    requests: DataFrame,
    shop: Database,
    run_date: date | None = None,
    backlog: DataFrame | None = None,
) -> DataStreamWriter:
    """Return a writer that registers each micro-batch's sales, dated `run_date` (default: today).

    Requests are deduplicated against the persisted journal however late they arrive, so the stream
    needs no watermark and never drops late data.

    Files that already exist at startup may be read out of request order. If their rows are passed
    as `backlog`, each batch also includes the earlier requests for its order IDs, so the result
    matches in-order processing.
    """

    def register_batch(txn: Transaction, batch_df: DataFrame) -> None:
        if backlog is not None:
            earlier_df = backlog.filter(
                F.col("request_id") < batch_df.agg(F.max("request_id")).first()[0]
            )
            batch_df = pin(
                prefilter_by_keys(earlier_df, batch_df, "order_id").union(batch_df)
            )
        register_sales(txn, batch_df, run_date or date.today())

    appends_to = (ORDERS, ORDER_ITEMS, SALE_JOURNAL, REJECTED_SALES)
    return exactly_once(requests, shop, STREAM, register_batch, appends_to)
