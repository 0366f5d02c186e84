from datetime import date

import pytest

from tests.support.tables import (
    create_df,
    collect_sorted_rows,
    read_committed_rows,
    write_tables,
)
from tillhouse.model.shop import CATEGORIES, CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from tillhouse.operators.rules import Check, RuleSet, RuleViolation
from tillhouse.plans.constraints import DECLARED_RULES, CustomRule
from tillhouse.plans.quality.jobs import audit_constraints
from tillhouse.plans.shop.custom_rules import (
    INVALID_REQUESTS,
    VALID_REQUESTS,
    get_blocking_rows_table,
)
from tillhouse.plans.shop.inserts import insert_all
from tillhouse.plans.shop.jobs import enforce_custom_rules, shop_setup_load
from tillhouse.plans.shop.setup import get_quarantine_table
from tillhouse.sources.database import Database

DAY = date(2024, 1, 5)
MIN_PRICE_RULE = CustomRule.parse("not_cheap:shop_products:price >= 10")
MAX_STOCK_VALUE_RULE = CustomRule(
    "small_stock", "shop_products", "stock * price < 5000"
)


@pytest.fixture
def shop(spark, tmp_path):
    """Create a shop database that satisfies every rule. Names and addresses are synthetic."""
    tables = {
        CATEGORIES: [(1, "Tools")],
        CUSTOMERS: [
            (1, "Ada", "a@mail.example", None, "SP", DAY),
            (2, "Bo", None, "", None, DAY),
        ],
        PRODUCTS: [(1, "Saw", 1, 30, 5)],
        ORDERS: [(1, 1, DAY, "pending", None)],
    }
    return Database(spark, write_tables(tmp_path, tables))


@pytest.mark.parametrize(
    ("table", "row", "broken"),
    [
        (CUSTOMERS, (1, "Cy", "c", None, None, DAY), "customer_id.primary_key"),
        (CUSTOMERS, (None, "Cy", "c", None, None, DAY), "customer_id.primary_key"),
        (CUSTOMERS, (3, "Cy", "a@mail.example", None, None, DAY), "email.unique"),
        (CUSTOMERS, (3, "Cy", None, None, None, DAY), "email.unique"),
        (CUSTOMERS, (3, "Cy", "c", None, "ZZ", DAY), "state_code.check"),
        (PRODUCTS, (2, None, 1, 30, 5), "product_name.not_null"),
        (PRODUCTS, (2, "Axe", 1, -50, 5), "price.check"),
        (ORDERS, (2, 999, DAY, "pending", 1), "customer_id.foreign_key"),
        (ORDERS, (2, 1, DAY, "lost", 1), "status.check"),
        (ORDER_ITEMS, (1, 1, 1, 0, 30), "quantity.check"),
    ],
)
def test_insert_that_violates_a_rule_writes_nothing(spark, shop, table, row, broken):
    original_rows = collect_sorted_rows(shop.read(table))
    with pytest.raises(RuleViolation) as exc_info:
        insert_all(shop, table, create_df(spark, table, [row]), DECLARED_RULES)
    assert list(exc_info.value.counts) == [f"{table.name}.{broken}"]
    assert read_committed_rows(spark, shop.folder.uri, table) == original_rows


def test_valid_insert_matches_columns_by_name_and_applies_defaults(spark, shop):
    order_df = create_df(
        spark, "order_date date, customer_id int, order_id int", [(DAY, 2, 7)]
    )
    insert_all(shop, ORDERS, order_df, DECLARED_RULES)
    assert read_committed_rows(spark, shop.folder.uri, ORDERS)[-1] == (
        7,
        2,
        DAY,
        "pending",
        None,
    )


def test_rules_are_added_and_dropped_by_name(shop):
    rules = DECLARED_RULES.add(
        Check(PRODUCTS, "stock", "stock < 9", label="shelf"), shop.read
    )
    assert (len(rules), rules["shelf"].text) == (31, "stock < 9")
    assert list(rules.drop("shelf")) == list(DECLARED_RULES)
    with pytest.raises(ValueError, match="already is a rule named shelf"):
        rules.add(rules["shelf"], shop.read)
    with pytest.raises(KeyError, match="no rule named shelf"):
        DECLARED_RULES.drop("shelf")


def test_rule_violated_by_existing_rows_is_rejected(shop):
    with pytest.raises(RuleViolation) as exc_info:
        RuleSet().add(Check(PRODUCTS, "stock", "stock > 9", label="shelf"), shop.read)
    assert exc_info.value.counts == {"shelf": 1}


def test_audit_can_skip_or_enforce_rules(spark, awkward):
    email_rules = ("shop_customers.email.unique",)
    rule_texts = collect_sorted_rows(
        audit_constraints(spark, awkward, skip=email_rules), "rule_text"
    )
    assert len(rule_texts) == 29 and ("price > 0",) in rule_texts
    with pytest.raises(RuleViolation):
        audit_constraints(spark, awkward, enforce=email_rules)


def test_accepted_rule_is_enforced_in_later_runs_until_dropped(
    spark, small_shop, target
):
    def run(add=(), drop=()):
        result_df = enforce_custom_rules(spark, small_shop, target, add, drop)
        return collect_sorted_rows(
            result_df, "rule_name", "outcome", "rejected_requests"
        )

    outcomes = run((MIN_PRICE_RULE, MAX_STOCK_VALUE_RULE))
    assert outcomes == [("not_cheap", "enforced", 2), ("small_stock", "refused", 0)]
    blocking_rows = read_committed_rows(
        spark, target, get_blocking_rows_table(PRODUCTS), "product_id", "broken_rules"
    )
    assert blocking_rows == [(5, ["small_stock"])]

    assert run() == [("not_cheap", "enforced", 2)]
    invalid_rows = read_committed_rows(
        spark, target, INVALID_REQUESTS, "request_id", "price", "broken_rules"
    )
    assert invalid_rows == [(2, "5", ["not_cheap"]), (3, "5", ["not_cheap"])]
    assert read_committed_rows(spark, target, VALID_REQUESTS, "request_id") == [
        (1,),
        (4,),
        (5,),
        (6,),
    ]
    with pytest.raises(ValueError, match="already is a rule named not_cheap"):
        run([MIN_PRICE_RULE._replace(condition="price >= 1")])

    assert run(drop=["not_cheap"]) == [("not_cheap", "dropped", 0)]
    assert run() == [] and len(read_committed_rows(spark, target, VALID_REQUESTS)) == 6


def test_audit_and_setup_accept_custom_rules(spark, own_shop, target):
    enforce_custom_rules(spark, own_shop, own_shop, add=[MIN_PRICE_RULE])
    audit_df = audit_constraints(spark, own_shop, rules=[MAX_STOCK_VALUE_RULE])
    findings = collect_sorted_rows(audit_df, "rule_text", "column_name", "violations")
    assert {("price >= 10", "price", 0), ("stock * price < 5000", "stock", 1)} < set(
        findings
    )
    with pytest.raises(RuleViolation):
        audit_constraints(
            spark, own_shop, enforce=["small_stock"], rules=[MAX_STOCK_VALUE_RULE]
        )

    shop_setup_load(spark, own_shop, target, rules=[MAX_STOCK_VALUE_RULE])
    quarantined_rows = read_committed_rows(
        spark, target, get_quarantine_table(PRODUCTS), "product_id", "broken_rules"
    )
    assert quarantined_rows == [
        (5, ["shop_products.category_id.foreign_key", "small_stock"])
    ]
