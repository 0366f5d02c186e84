from bisect import bisect_left, bisect_right
from datetime import date

import pandas as pd
import pytest

from tests.support.tables import (
    read_records,
    collect_sorted_rows,
    run_sql,
    read_committed_rows,
    write_tables,
)
from tillhouse.model.shop import CUSTOMERS, ORDER_ITEMS, ORDERS
from tillhouse.plans.estimates import cancellation, jobs
from tillhouse.sources.database import Database

EXACT_REACH_SQL = """
    SELECT category_id, strftime(order_date, '%Y-%m'), count(*), count(DISTINCT order_id),
           count(DISTINCT customer_id)
    FROM shop_order_items JOIN shop_orders USING (order_id)
    JOIN shop_products USING (product_id) JOIN shop_categories USING (category_id)
    WHERE status <> 'cancelled' GROUP BY ALL
"""
SORTED_TOTALS_SQL = """
    SELECT strftime(order_date, '%Y-%m'), list(total ORDER BY total)
    FROM shop_orders WHERE status = 'delivered' AND total IS NOT NULL GROUP BY ALL
"""


@pytest.fixture(params=["large_sample", "awkward", "empty"])
def source(request):
    """Return each source dataset, including a large one since sketches are exact on small inputs."""
    return request.getfixturevalue(request.param)


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact) and (estimate == 0) == (
        exact == 0
    )


def roc_area(scores: pd.Series, is_positive: pd.Series) -> float:
    positive_count = is_positive.sum()
    negative_count = (~is_positive).sum()
    return (
        scores.rank()[is_positive].mean() - (positive_count + 1) / 2
    ) / negative_count


def test_approx_reach_is_close_to_exact_counts(spark, source):
    estimates = collect_sorted_rows(jobs.approx_category_reach(spark, source))
    for estimate, exact in zip(
        estimates, collect_sorted_rows(run_sql(source, EXACT_REACH_SQL)), strict=True
    ):
        assert estimate[:3] == exact[:3] and all(map(is_close, estimate[3:], exact[3:]))


def test_approx_cardinality_is_close_to_exact_counts(spark, source):
    estimates = collect_sorted_rows(jobs.approx_column_cardinality(spark, source))
    assert len(estimates) == len(ORDERS.columns + ORDER_ITEMS.columns)
    for table, column, row_count, null_count, estimate in estimates:
        sql = f"SELECT count(*), count({column}), count(DISTINCT {column}) FROM {table}"
        [(total_count, non_null_count, distinct_count)] = collect_sorted_rows(
            run_sql(source, sql)
        )
        assert (row_count, null_count) == (
            total_count,
            total_count - non_null_count,
        ) and is_close(estimate, distinct_count)


def test_approx_quantiles_are_observed_totals_within_rank_tolerance(spark, source):
    totals_by_month = dict(collect_sorted_rows(run_sql(source, SORTED_TOTALS_SQL)))
    estimates = collect_sorted_rows(jobs.approx_ticket_quantiles(spark, source))
    assert [row[:2] for row in estimates] == [
        (month, len(totals_by_month[month])) for month in totals_by_month
    ]
    for month, count, *quantiles in estimates:
        assert quantiles == sorted(quantiles)
        for probability, total in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(totals_by_month[month], total) + 1
            max_rank = bisect_right(totals_by_month[month], total)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_risk_is_calibrated_and_beats_order_total_baseline_on_holdout(
    spark, large_sample, target
):
    risks_pdf = jobs.cancellation_risk(spark, large_sample, target).toPandas()
    orders_pdf = pd.DataFrame(read_records(large_sample, ORDERS)).merge(
        risks_pdf, validate="one_to_one"
    )
    orders_pdf["cancelled"] = orders_pdf.status == "cancelled"
    train_pdf = orders_pdf[orders_pdf.subset == "train"]
    test_pdf = orders_pdf[orders_pdf.subset == "test"]

    assert len(orders_pdf) == len(risks_pdf) and orders_pdf.risk.between(0, 1).all()
    assert train_pdf.order_date.max() < date(2024, 10, 1) <= test_pdf.order_date.min()
    assert train_pdf.risk.mean() == pytest.approx(train_pdf.cancelled.mean(), abs=0.002)
    auc = roc_area(test_pdf.risk, test_pdf.cancelled)
    assert auc > roc_area(test_pdf.total.astype(float).fillna(0), test_pdf.cancelled)
    reported_auc = dict(
        read_committed_rows(
            spark, target, cancellation.MODEL_QUALITY, "subset", "roc_area"
        )
    )
    assert reported_auc["test"] == pytest.approx(auc, abs=0.001)


def test_saved_model_scores_orders_without_status_column(spark, awkward, target):
    risks_df = jobs.cancellation_risk(spark, awkward, target)
    orders_df, customers_df = Database(spark, awkward).read_each(ORDERS, CUSTOMERS)
    features_df = cancellation.with_features(orders_df.drop("status"), customers_df)
    rescored_df = cancellation.score_orders(Database(spark, target), features_df)
    assert collect_sorted_rows(rescored_df, "order_id", "risk") == collect_sorted_rows(
        risks_df, "order_id", "risk"
    )
    assert all(0 <= risk <= 1 for (risk,) in collect_sorted_rows(risks_df, "risk"))


def test_expected_losses_reuse_previously_saved_model(spark, tmp_path, target):
    def write_orders(name, *orders):
        rows = [
            (order_id, 1, date(2024, 1, 1), *order)
            for order_id, order in enumerate(orders)
        ]
        return write_tables(tmp_path / name, {ORDERS: rows})

    training_source = write_orders(
        "history", *[("delivered", 80)] * 3, ("cancelled", 80)
    )
    scoring_source = write_orders(
        "today", ("pending", 80), ("pending", None), ("cancelled", 80)
    )
    assert jobs.expected_cancellation_losses(spark, training_source, target).isEmpty()
    losses = collect_sorted_rows(
        jobs.expected_cancellation_losses(spark, scoring_source, target)
    )
    assert losses == [("pending", 2, pytest.approx(0.5), 80, pytest.approx(20))]


@pytest.mark.parametrize(
    ("status", "risk"), [("delivered", 0), ("cancelled", 1), ("pending", 0.5)]
)
def test_risk_is_constant_with_fewer_than_two_label_classes(
    spark, tmp_path, status, risk
):
    orders = [
        (order_id, 1, date(2024, 1, order_id), status, order_id)
        for order_id in (1, 2, 3)
    ]
    scored_df = jobs.cancellation_risk(spark, write_tables(tmp_path, {ORDERS: orders}))
    assert [row.risk for row in scored_df.collect()] == pytest.approx(
        [risk] * 3, abs=0.001
    )
