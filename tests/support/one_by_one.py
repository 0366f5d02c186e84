"""Sequential reference implementations of jobs whose results depend on processing order."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from datetime import date
from decimal import Decimal
from fractions import Fraction
from statistics import mean, variance

from tests.support.tables import read_records
from tillhouse.model.feeds import INSERT_REQUESTS
from tillhouse.model.shop import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, STATUSES


def round_half_up(value: Fraction, places: int) -> Decimal:
    unscaled = int(abs(value) * 10**places + Fraction(1, 2))
    return Decimal(f"{'-' if value < 0 else ''}{unscaled}e-{places}")


def read_int(text: str | None) -> int | None:
    if (
        text is not None
        and re.fullmatch(r"-?[0-9]+", text)
        and -(2**31) <= Decimal(text) < 2**31
    ):
        return int(text)
    return None


def read_money(text: str | None) -> Decimal | None:
    if text is None or not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
        return None
    amount = Fraction(Decimal(text))
    return round_half_up(amount, 2) if abs(amount) < Fraction("99999999.995") else None


def read_date(text: str | None) -> date | None:
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return date.fromisoformat(text)
    except ValueError:
        return None


def group_by_key(rows: Iterable[dict], key: str) -> dict[int, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return dict(sorted(groups.items()))


def insert_customers(data_dir: str) -> list[tuple]:
    existing_rows = read_records(data_dir, CUSTOMERS)
    ids = {row["customer_id"] for row in existing_rows}
    emails = {row["email"] for row in existing_rows}
    max_lengths = {"customer_name": 100, "email": 100, "city": 50, "state_code": 2}
    results = []
    for row in sorted(
        read_records(data_dir, INSERT_REQUESTS), key=lambda row: row["request_id"]
    ):
        if row["target_table"] != "shop_customers":
            continue
        signup_date = read_date(row["signup_date"])
        if None in (row["customer_id"], row["customer_name"], row["signup_date"]):
            outcome = "missing_value"
        elif signup_date is None or any(
            len(row[name] or "") > limit for name, limit in max_lengths.items()
        ):
            outcome = "bad_value"
        elif row["customer_id"] in ids:
            outcome = "duplicate_id"
        elif row["email"] in emails:
            outcome = "duplicate_email"
        else:
            outcome = "inserted"
            ids.add(row["customer_id"])
            emails.add(row["email"])
        stored_date = signup_date if outcome == "inserted" else None
        results.append(
            (row["request_id"], row["customer_id"], row["email"], stored_date, outcome)
        )
    return results


def commit_order_batches(data_dir: str) -> list[tuple]:
    customer_ids, product_ids, order_ids, item_ids = (
        {row[table.key] for row in read_records(data_dir, table)}
        for table in (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)
    )

    def is_valid_order(row: dict) -> bool:
        uses_default_status = row["status"] is None and "status" in (
            row["omitted_columns"] or []
        )
        has_valid_fields = (
            row["customer_id"] in customer_ids
            and read_date(row["order_date"]) is not None
        )
        return has_valid_fields and (uses_default_status or row["status"] in STATUSES)

    def is_valid_line(row: dict) -> bool:
        has_valid_fields = (
            row["product_id"] in product_ids
            and read_money(row["unit_price"]) is not None
        )
        return has_valid_fields and (read_int(row["quantity"]) or 0) > 0

    def are_valid_new_ids(new_ids: list, existing_ids: set) -> bool:
        return None not in new_ids and len(set(new_ids) - existing_ids) == len(new_ids)

    results = []
    for batch_id, rows in group_by_key(
        read_records(data_dir, INSERT_REQUESTS), "batch_id"
    ).items():
        orders = [row for row in rows if row["target_table"] == "shop_orders"]
        lines = [row for row in rows if row["target_table"] == "shop_order_items"]
        if not orders and not lines:
            continue
        new_order_ids = [row["order_id"] for row in orders]
        new_item_ids = [row["item_id"] for row in lines]
        committed = (
            all(map(is_valid_order, orders))
            and all(
                is_valid_line(row) and row["order_id"] in new_order_ids for row in lines
            )
            and are_valid_new_ids(new_order_ids, order_ids)
            and are_valid_new_ids(new_item_ids, item_ids)
        )
        totals = [
            sum(
                read_int(row["quantity"]) * read_money(row["unit_price"])
                for row in order_lines
            )
            for order_lines in (
                group_by_key(lines, "order_id").values() if committed else ()
            )
        ]
        committed = committed and all(abs(total) < 10**8 for total in totals)
        if committed:
            order_ids.update(new_order_ids)
            item_ids.update(new_item_ids)
        batch_total = sum(totals) if committed and totals else None
        results.append((batch_id, committed, len(orders), len(lines), batch_total))
    return results


def find_outlier_amounts(amounts: list[Decimal]) -> set[Decimal]:
    """Return amounts over two sample standard deviations from the mean, using exact arithmetic."""
    if len(amounts) < 2:
        return set()
    exact_amounts = [Fraction(amount) for amount in amounts]
    sample_mean = mean(exact_amounts)
    sample_variance = variance(exact_amounts)
    return {
        amount
        for amount in amounts
        if (Fraction(amount) - sample_mean) ** 2 > 4 * sample_variance
    }


def order_outliers_repeated(data_dir: str) -> list[tuple]:
    non_cancelled_orders = (
        row for row in read_records(data_dir, ORDERS) if row["status"] != "cancelled"
    )
    results = []
    for customer_id, orders in group_by_key(
        non_cancelled_orders, "customer_id"
    ).items():
        totals = {
            row["order_id"]: row["total"] for row in orders if row["total"] is not None
        }
        for pass_no in range(1, 6):
            outliers = find_outlier_amounts(list(totals.values()))
            for order_id in [key for key, total in totals.items() if total in outliers]:
                results.append((order_id, customer_id, totals.pop(order_id), pass_no))
    return results
