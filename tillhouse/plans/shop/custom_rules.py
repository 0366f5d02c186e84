"""Add and drop user-defined rules, and validate insert requests against them."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import first_matching_label
from tillhouse.functions.parsing import TYPE_PATTERNS, parse
from tillhouse.model.feeds import INSERT_REQUESTS
from tillhouse.model.shop import SHOP_TABLES
from tillhouse.model.table import TEXT_LIST, Field, Table
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.rules import RuleSet
from tillhouse.plans.constraints import (
    CUSTOM_RULES,
    CustomRule,
    load_active_rules,
    with_custom_rules,
)
from tillhouse.plans.shop.requests import default_text, targets_any_table
from tillhouse.plans.shop.setup import BROKEN_RULES
from tillhouse.sources.database import Database, Transaction, create_empty_df
from tillhouse.sources.threads import run_concurrently

ENFORCED = "enforced"

# Raw requests, split by the result of the latest validation run.
VALID_REQUESTS = INSERT_REQUESTS.extended(name="screened_insert_requests")
INVALID_REQUESTS = INSERT_REQUESTS.extended(
    BROKEN_RULES, name="rule_breaking_insert_requests"
)


def get_blocking_rows_table(table: Table) -> Table:
    """Return the table of existing rows that failed the latest rule check, with the rule names."""
    return table.extended(BROKEN_RULES, name=f"rule_breaking_{table.name}")


def enforce_rules(
    shop: Database,
    requests: DataFrame,
    add: Sequence[CustomRule],
    drop: Collection[str],
) -> DataFrame:
    """Add rules, drop rules by name and validate `requests` in one commit. Shop rows are unchanged.

    A new rule is rejected if existing rows violate it. An accepted rule stays active until it is
    dropped; dropping an inactive rule is a no-op. Returns one row per proposed or active rule,
    with its `outcome` and the number of existing rows and requests that violate it.
    """
    with shop.begin() as txn:
        active_rules = load_active_rules(txn)
        rules = list(dict.fromkeys([*active_rules, *add]))
        blocking_rows = _store_blocking_rows(txn, with_custom_rules(RuleSet(), rules))
        violations = _aggregate_by_rule(
            blocking_rows, F.count("*").alias("stored_violations")
        )

        rule_name = F.col("rule_name")
        is_rejected = (F.col("stored_violations") > 0) & ~rule_name.isin(
            [rule.name for rule in active_rules]
        )
        outcome = first_matching_label(
            {"refused": is_rejected, "dropped": rule_name.isin(list(drop))}, ENFORCED
        )
        rule_results = _rules_to_dataframe(txn, rules).join(
            violations, "rule_name", "left"
        )
        rule_results = rule_results.withColumn("outcome", outcome)
        txn.replace(CUSTOM_RULES, rule_results.filter(F.col("outcome") == ENFORCED))

        flagged_requests = flag_requests(
            requests, with_custom_rules(RuleSet(), load_active_rules(txn))
        )
        txn.split(
            flagged_requests,
            F.size("broken_rules") > 0,
            VALID_REQUESTS,
            INVALID_REQUESTS,
        )

    rejections = _aggregate_by_rule(
        shop.read(INVALID_REQUESTS),
        F.count("*").alias("rejected_requests"),
        F.min("request_id").alias("first_request_id"),
    )
    return (
        rule_results.join(rejections, "rule_name", "left")
        .fillna(0, ["stored_violations", "rejected_requests"])
        .select(
            "table_name",
            "rule_name",
            "stored_violations",
            "outcome",
            *rejections.columns[1:],
        )
    )


def flag_requests(requests: DataFrame, checks: RuleSet) -> DataFrame:
    """Add `broken_rules`, listing the checks that each request would violate in its target table.

    Malformed values and columns missing from the request schema are treated as null.
    """
    fields = {field.name: field for table in SHOP_TABLES for field in table.fields}
    typed = requests.select(
        F.struct("*").alias("request"), *map(_as_stored, fields.values())
    )
    rule_names = (
        F.when(targets_any_table(check.table), F.when(check.broken(), check.name))
        for check in checks
    )
    broken_rules = F.array_compact(F.array(*rule_names).cast(TEXT_LIST))
    return typed.select("request.*", broken_rules.alias("broken_rules"))


def _as_stored(field: Field) -> Column:
    if field.name not in INSERT_REQUESTS.columns:
        return F.lit(None).cast(field.data_type).alias(field.name)
    value = F.col(field.name)
    if field.default is not None:
        value = F.coalesce(value, default_text(field))
    if field.data_type in TYPE_PATTERNS:
        value = parse(value, field.data_type)
    return value.alias(field.name)


def _store_blocking_rows(txn: Transaction, checks: RuleSet) -> DataFrame:
    """Write the rows that violate `checks`, scanning each table once. Returns their `broken_rules`."""

    def write_violations(table: Table) -> DataFrame:
        flagged = checks.flag(table, txn.read(table), txn.read)
        return txn.replace(
            get_blocking_rows_table(table), flagged.filter(F.size("broken_rules") > 0)
        )

    tables = dict.fromkeys(check.table for check in checks)
    violation_dfs = run_concurrently(
        txn.spark, *(partial(write_violations, table) for table in tables)
    )
    violation_dfs.append(create_empty_df(txn.spark, INVALID_REQUESTS))
    return union_by_name(df.select("broken_rules") for df in violation_dfs)


def _rules_to_dataframe(txn: Transaction, rules: Sequence[CustomRule]) -> DataFrame:
    columns = [pa.array([rule[i] for rule in rules], pa.string()) for i in range(3)]
    return txn.spark.createDataFrame(pa.table(columns, CUSTOM_RULES.columns))


def _aggregate_by_rule(violations: DataFrame, *aggregations: Column) -> DataFrame:
    exploded = violations.withColumn("rule_name", F.explode("broken_rules"))
    return exploded.groupBy("rule_name").agg(*aggregations)
