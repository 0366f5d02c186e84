"""Row-level data quality checks that return the violating records for remediation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import any_of, is_distinct_from, first_matching_label
from tillhouse.functions.dates import date_key
from tillhouse.functions.money import money_sum, coalesce_zero
from tillhouse.model.table import MONEY_SUM, TEXT, Table
from tillhouse.model.warehouse import Dimension
from tillhouse.operators.history import count_history_errors
from tillhouse.operators.joins import lookup, union_by_name
from tillhouse.operators.rules import ForeignKey, Reader
from tillhouse.plans.constraints import build_domain_checks
from tillhouse.plans.shop.requests import default_text, targets_any_table, was_omitted
from tillhouse.plans.views import line_totals

HISTORY_ERROR_COLUMNS = ("flag_conflicts", "empty_ranges", "overlap_count", "gap_count")


def find_key_conflicts(
    requests: DataFrame, table: Table, existing_df: DataFrame
) -> DataFrame:
    """Return the primary keys requested for `table` that are null, duplicated or already present."""
    requested_keys = (
        requests.filter(targets_any_table(table))
        .groupBy(F.col(table.key).alias("key_value"))
        .agg(
            F.min("request_id").alias("first_request_id"),
            F.count("*").alias("request_count"),
        )
    )
    key = F.col("key_value")
    key_exists = F.col(table.key).isNotNull()
    return (
        requested_keys.join(existing_df, key == F.col(table.key), "left")
        .filter(key.isNull() | (F.col("request_count") > 1) | key_exists)
        .select(
            F.lit(table.name).alias("target_table"),
            *requested_keys.columns,
            key_exists.alias("already_stored"),
        )
    )


def find_duplicate_emails(customers: DataFrame) -> DataFrame:
    """Return customers with a duplicate email address, treating nulls as equal."""
    duplicate_emails = (
        customers.groupBy("email")
        .agg(
            F.count("*").alias("holders"),
            F.min("customer_id").alias("first_customer_id"),
        )
        .filter(F.col("holders") > 1)
    )
    return lookup(customers.select("customer_id", "email"), duplicate_emails, "email")


def find_missing_values(requests: DataFrame, table: Table) -> DataFrame:
    """Return the nulls in required columns of requests for `table`, with each column's default."""
    null_checks = (
        (
            F.col(field.name).isNull(),
            F.struct(
                F.lit(field.name).alias("column_name"),
                "target_table",
                was_omitted(field.name).alias("omitted"),
                default_text(field).alias("default_value"),
            ),
        )
        for field in table.fields
        if field.required
    )
    findings = _explode_findings(
        requests.filter(targets_any_table(table)), F.col("request_id"), null_checks
    )
    return findings.withColumn("violation", F.col("default_value").isNull())


def find_domain_violations(df: DataFrame, table: Table) -> DataFrame:
    """Return the values that violate their column's domain constraint, cast to strings."""
    domain_checks = (
        (
            rule.broken(),
            F.struct(
                F.lit(rule.column).alias("column_name"),
                F.col(rule.column).cast(TEXT).alias("bad_value"),
            ),
        )
        for rule in build_domain_checks([table])
    )
    findings = _explode_findings(df, F.col(table.key).alias("row_id"), domain_checks)
    return findings.select(F.lit(table.name).alias("table_name"), "*")


def find_foreign_key_violations(
    rules: Iterable[ForeignKey], read_table: Reader
) -> DataFrame:
    """Return one row for each child row and foreign key that references a missing parent row."""
    return union_by_name(
        rule.orphans(read_table(rule.table), read_table).select(
            F.lit(rule.table.name).alias("table_name"),
            F.col(rule.table.key).alias("row_id"),
            F.lit(rule.column).alias("column_name"),
            F.col(rule.column).cast("long").alias("missing_key"),
            F.lit(rule.parent.name).alias("parent_table"),
        )
        for rule in rules
    )


def find_inconsistent_histories(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Return dimension members with SCD Type 2 history errors or without exactly one active version."""
    is_inconsistent = (F.col("active_versions") != 1) | any_of(
        F.col(name) > 0 for name in HISTORY_ERROR_COLUMNS
    )
    return (
        count_history_errors(versions, dimension)
        .filter(is_inconsistent)
        .withColumnRenamed(dimension.member_id, "source_id")
        .select(F.lit(dimension.name).alias("dimension"), "*")
    )


def reconcile_order_totals(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Compare the billed total with the sum of the order lines for every order id in either table."""
    total = F.col("total")
    line_value = F.col("line_value")
    finding = first_matching_label(
        {
            "no_order": F.col("has_order").isNull(),
            "no_lines": line_value.isNull(),
            "no_total": total.isNull(),
            "differs": total != line_value,
        },
        otherwise="agrees",
    )
    joined_df = orders.withColumn("has_order", F.lit(True)).join(
        line_totals(items), "order_id", "full"
    )
    return joined_df.select(
        "order_id",
        "status",
        total,
        "units",
        line_value,
        (total - line_value).cast(MONEY_SUM).alias("difference"),
        finding.alias("finding"),
    )


def reconcile_facts_with_lines(
    lines: DataFrame, facts: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the (order, product) pairs whose fact rows do not match the delivered order lines.

    For pairs present on both sides, `differences` lists mismatches in row count, quantity, amount,
    day and customer. Pairs whose extra fact rows net to zero are labelled 'offset'. The two sides
    are unioned and aggregated together to avoid an outer join on skewed keys.
    """
    compare_columns = [
        "order_id",
        "product_id",
        "quantity",
        "amount",
        "date_key",
        "customer_id",
    ]
    shop_df = lines.withColumn("date_key", date_key("order_date")).select(
        *compare_columns, F.lit(True)
    )
    warehouse_df = facts.join(products, "product_key", "left").join(
        customers, "customer_key", "left"
    )
    combined_df = shop_df.union(
        warehouse_df.select(*compare_columns, F.lit(False))
    ).toDF(*compare_columns, "in_shop")

    def has_nulls_or_conflicts(name: str) -> Column:
        return (F.count(name) < F.count("*")) | (F.min(name) < F.max(name))

    in_shop = F.col("in_shop")
    quantity = F.col("quantity")
    amount = F.col("amount")
    pair_totals = combined_df.groupBy("order_id", "product_id").agg(
        F.count_if(in_shop).alias("lines"),
        F.count_if(~in_shop).alias("facts"),
        F.sum(F.when(in_shop, quantity)).alias("shop_quantity"),
        F.sum(F.when(~in_shop, quantity)).alias("warehouse_quantity"),
        money_sum(F.when(in_shop, amount)).alias("shop_amount"),
        money_sum(F.when(~in_shop, amount)).alias("warehouse_amount"),
        has_nulls_or_conflicts("date_key").alias("day"),
        has_nulls_or_conflicts("customer_id").alias("customer"),
    )

    line_count = F.col("lines")
    fact_count = F.col("facts")
    value_mismatches = {
        "quantity": is_distinct_from(
            F.coalesce("shop_quantity", F.lit(0)), "warehouse_quantity"
        ),
        "amount": is_distinct_from(coalesce_zero("shop_amount"), "warehouse_amount"),
        "day": F.col("day") & (line_count > 0),
        "customer": F.col("customer") & (line_count > 0),
    }
    all_mismatches = {"rows": line_count != fact_count, **value_mismatches}
    mismatch_names = F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in all_mismatches.items())
    )
    finding = first_matching_label(
        {
            "not_loaded": fact_count == 0,
            "offset": (fact_count > line_count) & ~any_of(value_mismatches.values()),
            "not_in_shop": line_count == 0,
            "extra_facts": fact_count > line_count,
        },
        otherwise="differs",
    )
    differences = F.when(F.least(line_count, fact_count) > 0, mismatch_names)
    classified_df = pair_totals.withColumns(
        {"finding": finding, "differences": differences}
    )
    return classified_df.filter(any_of(all_mismatches.values())).drop("day", "customer")


def _explode_findings(
    df: DataFrame, row_id: Column, checks: Iterable[tuple[Column, Column]]
) -> DataFrame:
    """Emit `row_id` and the struct's fields for each (condition, struct) check that a row matches."""
    checks = list(checks)
    findings = F.array(*(F.when(condition, details) for condition, details in checks))
    flagged_df = df.filter(any_of(condition for condition, _ in checks))
    return flagged_df.select(row_id, F.inline(F.array_compact(findings)))
