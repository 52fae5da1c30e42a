"""Tests for individual cleaning steps, data quality checks and the three feeds' cleaning rules."""

from datetime import datetime
from decimal import Decimal

import pytest

from tests.support import delivered, rows, table
from tillwise.errors import ValidationError
from tillwise.operators import cleaning, gates
from tillwise.operators.dimensions import date_dimension
from tillwise.operators.feeds import clean_customers, clean_products, clean_transactions

CUSTOMERS = [
    (1, "Ann", "ann@example.com"),
    (2, "Bo", "bo@example.com"),
    (1, "Ann Later", "not-an-email"),
    (None, None, None),
]
PRODUCT_SCHEMA = "product_id string, product_name string, category string"
PRODUCTS = [
    ("10", "Hammer", " "),
    ("11", None, "Toys"),
    ("12", "Lamp", ""),
    (None, "A", "B"),
]


def test_fill_zero_replaces_null_and_nan(spark):
    prices = table(spark, "price double", [(None,), (float("nan"),), (-1.5,)])
    assert rows(cleaning.fill_zero(prices, ["price"])) == [(0.0,), (0.0,), (-1.5,)]


def test_clamp_non_negative_preserves_nulls(spark):
    quantities = table(spark, "quantity long", [(None,), (-1,), (2,)])
    assert rows(cleaning.clamp_non_negative(quantities, ["quantity"])) == [
        (None,),
        (0,),
        (2,),
    ]


def test_fill_blank_skips_numeric_columns_unless_specified(spark):
    nulls_df = table(spark, "quantity long, note string", [(None, None)])
    assert rows(cleaning.fill_blank(nulls_df)) == [(None, "")]
    assert rows(cleaning.fill_blank(nulls_df, ["quantity"])) == [("", None)]


def test_rename_ignores_missing_columns_and_avoids_duplicate_names(spark):
    df = table(spark, "a long, b long", [(1, 2)])
    assert cleaning.rename_columns(df, {"c": "a"}).first().asDict() == {"a": 1, "b": 2}
    assert cleaning.rename_columns(df, {"a": "b"}).first().asDict() == {"b": 1}
    assert cleaning.rename_columns(df, {"a": "b", "b": "a"}).first().asDict() == {
        "b": 1,
        "a": 2,
    }


def test_deduplication_keeps_whole_rows_regardless_of_partitioning(spark):
    records = [
        (line % 2 or None, line, f"v{line}" if line > 1 else None) for line in range(50)
    ]
    df = table(spark, "id long, line long, `odd.name` string", records).repartition(7)
    assert rows(cleaning.dedup_keep_first(df, ["id"], ["line"])) == [
        (None, 0, None),
        (1, 1, None),
    ]
    assert rows(cleaning.dedup_keep_last(df, ["id"], ["line"])) == records[-2:]


def test_email_pattern_is_anchored_at_start_only(spark):
    valid = ["a@b.co", "a b@c.d", "a@b.c@d", None]
    invalid = ["@a@b.c", "a@@b.c", "a@b", "a@.c", "a@b.", "x@y@b.c", "x@\na@b.c", ""]
    emails = table(spark, "email string", [(email,) for email in valid + invalid])
    report = gates.check_email(emails, by=["email"]).filter("violations > 0")
    assert {row.email for row in report.collect()} == set(invalid)


def test_check_populated_fails_on_missing_column_all_nulls_or_empty_input(spark):
    df = table(spark, "some long, none long", [(1, None), (None, None)])
    gates.raise_on_violations(gates.check_populated(df, "some"))
    for input_df, column in [
        (df, "none"),
        (df, "absent"),
        (df.filter("false"), "some"),
    ]:
        with pytest.raises(ValidationError, match=column):
            gates.raise_on_violations(gates.check_populated(input_df, column))


def test_validation_error_lists_every_violated_rule(spark):
    df = table(spark, "id long, name string", [(1, ""), (1, None), (2, " ")])
    report = gates.check_required(df, ["id", "name"]).union(
        gates.check_unique(df, ["id"])
    )
    with pytest.raises(
        ValidationError, match=r"failed: required\(name\): 2; unique\(id\): 1$"
    ):
        gates.raise_on_violations(report)


def test_invalid_email_on_dropped_duplicate_is_ignored(spark):
    cleaned_df = clean_customers(table(spark, "customer_feed", delivered(CUSTOMERS)))
    assert rows(cleaned_df, "customer_id", "name", "email") == CUSTOMERS[:2]
    assert rows(clean_customers(cleaned_df)) == rows(cleaned_df)


@pytest.mark.parametrize(
    ("extra", "rule"),
    [
        ((2, "", "bo@example.com"), r"required\(name\)"),
        ((3, "Cy", "cy@example"), "email_format"),
    ],
)
def test_single_invalid_customer_fails_batch(spark, extra, rule):
    with pytest.raises(ValidationError, match=rule):
        clean_customers(table(spark, "customer_feed", delivered([*CUSTOMERS, extra])))


def test_missing_customer_fields_can_be_filled(spark):
    raw_df = table(
        spark, "customer_feed", delivered([(3, "", None), (3, "Cy", "cy@example.com")])
    )
    filled_df = clean_customers(raw_df, on_missing="fill")
    assert rows(filled_df, "name", "email") == [("Unknown", "unknown@email.com")]
    with pytest.raises(ValueError, match="on_missing"):
        clean_customers(raw_df, on_missing="ignore")


def test_clean_products_drops_blank_ids_and_fills_defaults(spark):
    raw_df = table(spark, PRODUCT_SCHEMA, [*PRODUCTS, ("", "A", "B"), ("", "A", "B")])
    assert rows(clean_products(raw_df)) == [
        ("10", "Hammer", " "),
        ("11", "Unknown Product", "Toys"),
        ("12", "Lamp", "Unknown Category"),
    ]


def test_duplicate_product_row_fails_batch(spark):
    with pytest.raises(ValidationError, match="unique"):
        clean_products(table(spark, PRODUCT_SCHEMA, [*PRODUCTS, PRODUCTS[0]]))


def test_clean_transactions_preserves_all_rows_and_extra_columns(spark):
    raw_df = table(
        spark,
        "quantity long, price decimal(18,2), date string, till string",
        [(None, Decimal(-5), "2567/02/29", "a"), (-1, None, "15/01/2024", "b")],
    )
    expected = [(None, 0, datetime(2024, 2, 29), "a"), (0, 0, None, "b")]
    assert rows(clean_transactions(raw_df)) == expected
    assert rows(clean_transactions(clean_transactions(raw_df))) == expected


def test_date_dimension_requires_date_column(spark):
    with pytest.raises(ValidationError, match="transaction_date"):
        date_dimension(table(spark, "price long", [(1,)]))
