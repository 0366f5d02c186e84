from datetime import date
from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import awkward, one_by_one
from tests.support.tables import create_df, collect_sorted_rows
from tillhouse.functions.dates import Period, date_key, date_literal
from tillhouse.functions.labels import FINE_PRICE_BANDS, TICKET_BANDS, Bands, translate
from tillhouse.functions.money import line_value, overflows_money, percent_of
from tillhouse.functions.parsing import parse
from tillhouse.functions.published import BUSINESS_RULES
from tillhouse.model.table import DATE, INT, MONEY


def test_percentages_are_rounded_once_from_exact_quotient(spark):
    rng = Random(3)
    cents = [(1, 2000), (-1, 2000), (1, -2000), (0, -5), (2 * 10**19, 1), (10**19, 3)]
    # Cover quotients just below, exactly at and just above a rounding midpoint.
    cents += [(10**17 + offset, 2 * 10**20) for offset in (-1, 0, 1)]
    for _ in range(2000):
        numerator, denominator = (
            rng.randint(1, 10 ** rng.randint(1, 19)) for _ in range(2)
        )
        cents.append(
            (numerator * rng.choice([1, -1]), denominator * rng.choice([1, -1]))
        )
    amounts = [
        (Decimal(numerator) / 100, Decimal(denominator) / 100)
        for numerator, denominator in cents
    ]

    df = create_df(
        spark, "part decimal(38,2), whole decimal(38,2)", [*amounts, (1, 0), (None, 1)]
    )
    *percentages, zero_divisor_result, null_input_result = (
        df.select(percent_of("part", "whole")).toArrow()[0].to_pylist()
    )
    assert percentages == [
        one_by_one.round_half_up(Fraction(100 * numerator, denominator), 1)
        for numerator, denominator in cents
    ]
    assert zero_divisor_result is null_input_result is None


def test_extreme_line_value_is_exact_but_overflows_money_type(spark):
    line_df = create_df(
        spark, "quantity int, unit_price decimal(10,2)", [(-(2**31), 10**8 - 1)]
    )
    result_df = line_df.select(line_value(), overflows_money(line_value()))
    assert tuple(result_df.first()) == (-(2**31) * (10**8 - 1), True)


@pytest.mark.parametrize(
    ("data_type", "texts", "read"),
    [
        (INT, awkward.EDGE_CASE_INT_STRINGS, one_by_one.read_int),
        (MONEY, awkward.EDGE_CASE_MONEY_STRINGS, one_by_one.read_money),
        (
            DATE,
            f"{awkward.EDGE_CASE_DATE_STRINGS}|2024-02-29|0001-01-01|20240105",
            one_by_one.read_date,
        ),
    ],
    ids=["int", "money", "date"],
)
def test_parse_converts_only_well_formed_strings(spark, data_type, texts, read):
    texts = [*texts.split("|"), None]
    parsed_df = create_df(spark, "text string", zip(texts)).select(
        parse("text", data_type)
    )
    assert parsed_df.toArrow()[0].to_pylist() == [read(text) for text in texts]


@pytest.mark.parametrize(
    ("call", "expected"),
    [
        ("discounted(200, 15)", Decimal("170.00")),
        ("discounted(0.10, 5)", Decimal("0.10")),
        ("discounted(-0.30, 5)", Decimal("-0.29")),
        ("discounted(80, 12.5)", Decimal("70.00")),
        ("discounted(80, 100)", Decimal("0.00")),
        ("discounted(80, 100.01)", Decimal("80.00")),
        ("discounted(1000, 100.004)", Decimal("1000.00")),
        ("discounted(80, 5000)", Decimal("80.00")),
        ("discounted(80, -1)", Decimal("80.00")),
        ("discounted(80, NULL)", None),
        ("discounted(NULL, 5)", None),
        ("ticket_band(99.99)", "low"),
        ("ticket_band(100)", "medium"),
        ("ticket_band(NULL)", "premium"),
        ("customer_tier(0)", "new"),
        ("customer_tier(3)", "regular"),
        ("customer_tier(4)", "vip"),
    ],
)
def test_business_rules_are_callable_from_sql(spark, call, expected):
    for rule in BUSINESS_RULES:
        rule.publish(spark)
    assert spark.sql(f"SELECT {call}").first()[0] == expected


@pytest.mark.parametrize(
    "bands", [TICKET_BANDS, FINE_PRICE_BANDS, Bands.parse(r"it's<0.5<a\b")]
)
def test_bands_are_equivalent_in_column_sql_and_string_form(spark, bands):
    values = [
        None,
        *(
            cutoff + Decimal(offset) / 100
            for cutoff in bands.cutoffs
            for offset in (-1, 0)
        ),
    ]
    labelled_df = create_df(spark, "amount decimal(10,2)", zip(values)).select(
        bands.label("amount").alias("column"),
        F.expr(bands.label_sql("amount")).alias("sql"),
    )
    expected = [
        bands.labels[-1],
        *(bands.labels[(n + 1) // 2] for n in range(len(values) - 1)),
    ]
    assert labelled_df.toArrow().to_pydict() == {"column": expected, "sql": expected}
    assert Bands.parse(str(bands)) == bands


@pytest.mark.parametrize("text", ["low", "low<1", "a<2<b<1<c", "a<1<a"])
def test_invalid_bands_are_rejected(text):
    with pytest.raises(ValueError):
        Bands.parse(text)


def test_translate_maps_multiple_values_to_one_label(spark):
    statuses_df = create_df(
        spark, "status string", [("cancelled",), ("returned",), ("new",), (None,)]
    )
    label = translate(
        "status", {"cancelled": "lost", "returned": "lost"}, otherwise="kept"
    )
    assert collect_sorted_rows(statuses_df.select(label)) == [
        ("kept",),
        ("kept",),
        ("lost",),
        ("lost",),
    ]


def test_period_bounds_are_inclusive():
    assert Period.month(2024, 2) == Period.parse("2024-02-01..2024-02-29")
    assert Period.parse("2024-02-01").days == 1
    assert Period.parse("2023-11-01..2024-01-15").whole_years().days == 365 + 366
    with pytest.raises(ValueError, match="ends before it starts"):
        Period.parse("2024-02-02..2024-02-01")


def test_date_key_uses_yyyymmdd_format(spark):
    assert (
        spark.range(1).select(date_key(date_literal(date(2024, 12, 31)))).first()[0]
        == 20241231
    )
