"""Tests that approximate queries stay within their error bounds of the exact results."""

from collections import defaultdict
from datetime import timedelta

import pytest

from tests.support import rows, collect_sql_rows
from tillwise.analytics.estimates import approx_best_sellers, approx_top_by_revenue
from tillwise.queries import estimates
from tillwise.queries.customers import REVENUE_PERCENT_RANK_SQL


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_best_sellers(approx_counts, exact_counts):
    total = sum(exact_counts.values())
    assert {
        key for key, count in exact_counts.items() if count >= 0.002 * total
    } <= set(approx_counts)
    for key, estimate in approx_counts.items():
        assert (
            exact_counts[key] >= 0.001 * total
            and abs(estimate - exact_counts[key]) <= 0.001 * total
        )


def test_approx_top_customers_is_within_rank_error_bound(spark, data_dir):
    ranks = {
        row[:2]: row[2] for row in collect_sql_rows(data_dir, REVENUE_PERCENT_RANK_SQL)
    }
    selected = set(rows(estimates.approx_top_customers(spark, data_dir)))
    max_rank = max((ranks[customer] for customer in selected), default=0)
    assert max_rank <= 0.11
    assert selected == {
        customer for customer, rank in ranks.items() if rank <= max(max_rank, 0.09)
    }


@pytest.mark.parametrize(
    ("customers", "revenue", "fewest", "most"),
    [(1, "NULL", 1, 1), (10, "id", 1, 1), (40, "if(id < 2, id, NULL)", 40, 40)]
    + [(200_000, "id * id", 19_800, 20_200)],
)
def test_approx_top_by_revenue_handles_small_null_and_large_inputs(
    spark, customers, revenue, fewest, most
):
    revenue_df = spark.range(customers).selectExpr(
        f"CAST({revenue} AS DECIMAL(38, 2)) AS total_revenue"
    )
    assert fewest <= approx_top_by_revenue(revenue_df).count() <= most


def test_approx_active_customers_is_within_error_bound(spark, data_dir):
    customers_by_day = defaultdict(set)
    sales_sql = "SELECT transaction_date::DATE, customer_id FROM fact_transactions"
    for day, customer_id in collect_sql_rows(
        data_dir, f"{sales_sql} WHERE customer_id IS NOT NULL"
    ):
        customers_by_day[day].add(customer_id)
    estimated = rows(estimates.approx_active_customers(spark, data_dir))
    assert (
        len({day for day, *_ in estimated if day.year == 2024}) == len(estimated) == 366
    )
    for day, *counts in estimated:
        for window_days, count in zip((1, 30), counts):
            exact = len(
                set().union(
                    *(
                        customers_by_day[day - timedelta(offset)]
                        for offset in range(window_days)
                    )
                )
            )
            assert abs(count - exact) <= (max(3, 0.05 * exact) if exact else 0)


def test_approx_best_sellers_is_within_error_bound(spark, data_dir):
    exact_counts_sql = "SELECT product_id, count(product_id) FROM fact_transactions GROUP BY product_id"
    approx_counts = dict(rows(estimates.approx_best_sellers(spark, data_dir)))
    assert_best_sellers(
        approx_counts, dict(collect_sql_rows(data_dir, exact_counts_sql))
    )


def test_approx_best_sellers_when_cardinality_exceeds_sketch_size(spark):
    product_id_expr = (
        "if(id % 4 = 0, -bigint(sqrt(id * 7919 % 400000) / 3), id) AS product_id"
    )
    tx = spark.range(400_000, numPartitions=16).selectExpr(product_id_expr)
    approx_counts = dict(rows(approx_best_sellers(tx)))
    assert len(approx_counts) > 20
    assert_best_sellers(
        approx_counts, dict(tx.groupBy("product_id").count().toPandas().to_numpy())
    )
