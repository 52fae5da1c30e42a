"""Tests for the predictive models, covering holdout accuracy and target leakage."""

from datetime import date, timedelta

import pytest

from tests.support import DEFAULT_ARRIVAL_TIME, make_fact_df, rows, make_sale, table
from tillwise.models.categories import suggest_categories
from tillwise.models.forecast import forecast_category_revenue
from tillwise.models.repeat_purchase import predict_repeat_purchases
from tillwise.queries.products import DAILY_REVENUE_TREND_SQL
from tillwise.schemas import DIM_PRODUCTS
from tillwise.sources.datasets import read_facts

JULY = date(2024, 7, 1)
OCTOBER = date(2024, 10, 1)

OCTOBER_OUTCOMES_SQL = """
SELECT customer_id, max(day) FILTER (day < 0) AS freshness,
    count(DISTINCT day) FILTER (day < 0) AS frequency,
    coalesce(sum(quantity * price) FILTER (day < 0), 0)::DOUBLE AS monetary,
    bool_or(day BETWEEN 0 AND 89) AS outcome
FROM (SELECT *, transaction_date::DATE - DATE '2024-10-01' AS day FROM fact_transactions)
WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING frequency > 0
"""


def roc_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def collect_category_suggestions(spark, products):
    records = [
        (n, name, category, 1, DEFAULT_ARRIVAL_TIME)
        for n, (name, category) in enumerate(products)
    ]
    suggestions_df = suggest_categories(table(spark, DIM_PRODUCTS, records))
    return dict(rows(suggestions_df, "product_id", "suggested_category"))


def test_future_sales_do_not_leak_into_predictions(spark, sample_dir):
    tx = read_facts(spark, sample_dir)
    full_data_scores, pre_cutoff_scores = (
        dict(
            rows(
                predict_repeat_purchases(sales_df, JULY, OCTOBER),
                "customer_id",
                "probability",
            )
        )
        for sales_df in (tx, tx.filter("transaction_date < TIMESTAMP_NTZ '2024-10-01'"))
    )
    assert full_data_scores == pytest.approx(pre_cutoff_scores, abs=1e-9)
    with pytest.raises(ValueError, match="known"):
        predict_repeat_purchases(tx, JULY, date(2024, 9, 1))


def test_single_class_training_data_returns_smoothed_base_rate(spark):
    tx = make_fact_df(
        spark,
        [make_sale(1, 1, None, 1, "2024-01-01"), make_sale(2, 1, -1, 5, "2024-09-30")],
    )
    predictions_df = predict_repeat_purchases(tx, JULY, OCTOBER)
    assert rows(predictions_df) == [(1, False, 1 / 3), (2, False, 1 / 3)]


def test_extreme_refunds_and_null_amounts_produce_valid_probabilities(spark):
    edge_case_sales = [
        make_sale(1, 1, -(10**9), 10**15, "2024-01-01"),
        make_sale(2, 1, None, None, "2024-06-30"),
    ]
    tx = make_fact_df(
        spark,
        [
            *edge_case_sales,
            make_sale(2, 1, 1, 1, "2024-07-01"),
            make_sale(None, 1, 1, 1, None),
        ],
    )
    predictions = rows(
        predict_repeat_purchases(tx, JULY, OCTOBER), "customer_id", "probability"
    )
    assert [
        customer_id for customer_id, probability in predictions if 0 < probability < 1
    ] == [1, 2]


@pytest.mark.parametrize("own_label", ["Drinks", "Tools", "Only mine", None])
def test_own_label_does_not_leak_into_category_suggestion(spark, own_label):
    other_products = [
        ("Acme tea", "Drinks"),
        ("Acme saw", "Tools"),
        ("Acme drill", "Tools"),
    ]
    assert (
        collect_category_suggestions(spark, [("ACME TEA", own_label), *other_products])[
            0
        ]
        == "Drinks"
    )


def test_suggestions_default_to_majority_class_and_skip_unnamed_products(spark):
    unnamed_products = [(None, "Toys"), ("", "Toys"), ("Unknown Product", "Toys")]
    products = [("???", "Unknown Category"), ("saw", "Tools"), *unnamed_products]
    assert collect_category_suggestions(spark, products) == {0: "Tools", 1: None}


POPULAR_PRODUCTS_SQL = """
WITH history AS (
    SELECT DISTINCT customer_id, product_id FROM fact_transactions
    WHERE transaction_date < '2024-10-01' AND customer_id IS NOT NULL AND product_id IS NOT NULL
),
popular AS (SELECT product_id FROM history GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 10)
SELECT (SELECT count(DISTINCT customer_id) FROM history), count(DISTINCT (customer_id, product_id))
FROM fact_transactions SEMI JOIN popular USING (product_id) SEMI JOIN history USING (customer_id)
WHERE transaction_date >= '2024-10-01' AND transaction_date < '2025-01-01'
"""


def test_forecast_captures_weekly_seasonality_and_ignores_outliers_and_future_sales(
    spark,
):
    start_date = date(2024, 11, 1)
    training_days = [start_date + timedelta(n) for n in range(-70, 0)]
    sales = [
        make_sale(1, 10, 3 if day.weekday() == 5 else 1, 10, str(day))
        for day in training_days
    ]
    sales += [
        make_sale(1, 10, 500, 10, str(training_days[-2])),
        make_sale(1, 10, 900, 10, str(start_date)),
    ]
    sales += [
        make_sale(1, 11, None, 1, "2020-01-01"),
        make_sale(1, 12, 1, 1, str(start_date)),
    ]
    categories = [(10, None), (11, "Closed"), (12, "Not yet open")]
    products_df = table(
        spark,
        DIM_PRODUCTS,
        [(n, "x", name, 1, DEFAULT_ARRIVAL_TIME) for n, name in categories],
    )
    assert rows(
        forecast_category_revenue(
            make_fact_df(spark, sales), products_df, start_date, horizon_days=2
        )
    ) == [
        (None, start_date, 9000, pytest.approx(10)),
        (None, date(2024, 11, 2), 0, pytest.approx(30)),
        ("Closed", start_date, 0, 0),
        ("Closed", date(2024, 11, 2), 0, 0),
    ]
