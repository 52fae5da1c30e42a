"""Tests for reports, covering hand-computed results on small inputs and fact table scan counts."""

import random
from collections import Counter
from datetime import date, datetime
from itertools import combinations

import pytest

from tests.support import (
    make_fact_df,
    get_physical_plan,
    rows,
    make_sale,
    stage_totals,
    table,
)
from tillwise.analytics import baskets as basket_analysis
from tillwise.analytics import customers, fact_audits, products
from tillwise.analytics.baskets import products_bought_together
from tillwise.cli import available_queries
from tillwise.errors import SPARK_JOB_ERRORS
from tillwise.operators.landing import infer_types
from tillwise.plans.keyed_star import build_keyed_star, read_keyed_star
from tillwise.schemas import DIM_CUSTOMERS, DIM_DATES, DIM_PRODUCTS
from tillwise.session import session_settings
from tillwise.storage import materialize

NEW_YEAR = date(2025, 1, 1)
DECEMBER = date(2023, 12, 1)
JANUARY = date(2024, 1, 1)
MARCH = date(2024, 3, 1)
JAN_10 = datetime(2024, 1, 10)
JAN_12 = datetime(2024, 1, 12, 9)
MARCH_5 = datetime(2024, 3, 5)

LARGE_ROW_COUNT = 30_000

SALES = [
    make_sale(1, 10, 2, 10, "2024-01-10"),
    make_sale(1, 10, 2, 10, "2024-01-10"),
    make_sale(1, 11, 1, 30, "2024-03-05"),
    make_sale(1, 10, None, 5, "2024-03-05"),
    make_sale(2, 11, 1, 40, "2024-01-12 09:00"),
    make_sale(2, 99, 1, 7, None),
    make_sale(3, 12, 1, 3000, "2023-12-31"),
    make_sale(None, 12, 3, 40, "2024-03-05"),
]


@pytest.fixture
def tx(spark):
    return make_fact_df(spark, SALES)


@pytest.fixture
def many_sales(spark):
    """Materialize ``LARGE_ROW_COUNT`` line items in baskets of three, 20% for customer 1."""
    sales_df = spark.range(LARGE_ROW_COUNT).selectExpr(
        "if(id div 3 % 5 = 0, 1, id div 3) AS customer_id",
        "id % 30 AS product_id",
        "1L AS quantity",
        "CAST(1 AS DECIMAL(18,2)) AS price",
        "TIMESTAMP_NTZ '2024-01-01' + id div 3 * INTERVAL '10' MINUTE AS transaction_date",
        "1L AS file_id",
        "TIMESTAMP_NTZ '2025-01-01' AS arrived_at",
    )
    return materialize(sales_df)


@pytest.fixture
def listed(spark):
    """Product dimension: 10 moves to Tools on 5 March (higher file_id wins); 11 has no category."""
    return table(
        spark,
        DIM_PRODUCTS,
        [
            (10, "Old saw", "Toys", 9, datetime(2024, 2, 1)),
            (10, "Saw", "Garden", 2, MARCH_5),
            (10, "Saw", "Tools", 3, MARCH_5),
            *[(11, "Ball", None, 1, JAN_10)] * 2,
            (12, "Drill", "Tools", 1, JAN_10),
        ],
    )


@pytest.fixture
def registered(spark):
    """Customer dimension: customer 2 is missing, and customer 4 has no purchases."""
    records = [(1, "Ann", "old", 5, JAN_10), (1, "Ann B", "new", 4, MARCH_5)]
    records += [(3, "Cy", "c", 5, JAN_10), (4, "Di", "d", 5, JAN_10)]
    return table(spark, DIM_CUSTOMERS, records)


@pytest.fixture
def days(spark):
    """Date dimension: 12 January is missing, and 10 January is duplicated."""
    dates = [JAN_10, JAN_10, MARCH_5, datetime(2023, 12, 31), None]
    return table(spark, DIM_DATES, [(1, day, None, None, None) for day in dates])


def test_cohort_retention(tx):
    assert rows(customers.cohort_retention(tx)) == [
        (DECEMBER, 0, 1, 1, 1.0, 3000),
        (JANUARY, 0, 2, 2, 1.0, 80),
        (JANUARY, 2, 1, 2, 0.5, 30),
    ]


def test_revenue_rollup(tx, listed, days):
    assert rows(products.revenue_rollup(tx, listed, days)) == [
        ("all", None, None, None, 6, 2, 3190),
        ("category", 2023, 12, "Tools", 1, 1, 3000),
        ("category", 2024, 1, "Tools", 2, 1, 40),
        ("category", 2024, 3, None, 1, 1, 30),
        ("category", 2024, 3, "Tools", 2, 1, 120),
        ("month", 2023, 12, None, 1, 1, 3000),
        ("month", 2024, 1, None, 2, 1, 40),
        ("month", 2024, 3, None, 3, 1, 150),
        ("year", 2023, None, None, 1, 1, 3000),
        ("year", 2024, None, None, 5, 1, 190),
    ]


def test_point_in_time_category_revenue(tx, listed):
    assert rows(products.point_in_time_category_revenue(tx, listed)) == [
        (DECEMBER, "Tools", 1, 3000, True),
        (JANUARY, None, 1, 40, True),
        (JANUARY, "Toys", 2, 40, True),
        (MARCH, None, 1, 30, False),
        (MARCH, "Tools", 2, 120, True),
    ]


def test_daily_revenue_trend(tx, listed):
    trend = {row[:2]: row[2:] for row in rows(products.daily_revenue_trend(tx, listed))}
    sample_days = [(1, 1), (1, 10), (1, 16), (1, 17), (3, 5)]
    tools_trend = [trend["Tools", date(2024, *day)] for day in sample_days]
    assert tools_trend == [
        (0, 0, 0),
        (40, 40, 40),
        (0, 40, 40),
        (0, 0, 40),
        (120, 120, 160),
    ]
    assert trend[None, date(2024, 12, 31)] == (0, 0, 70) and len(trend) == 2 * 366


def test_top_products_per_category(tx, listed):
    top_ranked = [(None, 1, 11, "Ball", 70, 1.0), ("Tools", 1, 12, "Drill", 120, 0.75)]
    assert rows(products.top_products_per_category(tx, listed, n=1)) == top_ranked
    second_ranked = ("Tools", 2, 10, "Saw", 40, 0.25)
    assert rows(products.top_products_per_category(tx, listed)) == [
        *top_ranked,
        second_ranked,
    ]


def test_late_arrivals(spark):
    arrival_days = [9, *[11] * 196, 12, 13, 30]
    sales = [
        make_sale(1, 1, 1, 2, "2024-01-10 23:00", 1, datetime(2024, 1, day))
        for day in arrival_days
    ]
    report_df = fact_audits.count_orphan_keys(
        make_fact_df(spark, [*sales, make_sale(1, 1, 1, 1, None)])
    )
    assert rows(report_df) == [(JANUARY, 200, 3, 1, 6, 2, 20)]


def test_orphan_keys(tx, registered, listed, days):
    assert rows(fact_audits.compute_file_totals(tx, registered, listed, days)) == [
        ("customer", "matched", 5, 2, 3070),
        ("customer", "null_key", 1, 0, 120),
        ("customer", "orphan", 2, 1, 47),
        ("date", "matched", 6, 3, 3190),
        ("date", "null_key", 1, 0, 7),
        ("date", "orphan", 1, 1, 40),
        ("product", "matched", 7, 3, 3230),
        ("product", "orphan", 1, 1, 7),
    ]


def test_customer_overview(tx, registered):
    assert rows(customers.customer_overview(tx, registered)) == [
        (1, "Ann B", "new", "buyer", 4, 70, JAN_10, MARCH_5),
        (2, None, None, "unregistered", 2, 47, JAN_12, JAN_12),
        (3, "Cy", "c", "buyer", 1, 3000, *[datetime(2023, 12, 31)] * 2),
        (4, "Di", "d", "never_bought", 0, None, None, None),
    ]


def test_lapsed_top_customers(tx, registered):
    def collect_lapsed(as_of, fraction):
        return rows(customers.lapsed_top_customers(tx, registered, as_of, fraction))

    assert collect_lapsed(date(2024, 3, 30), 0.1) == []
    assert collect_lapsed(date(2024, 3, 31), 0.1) == [(3, "Cy", "c", 3000, 91)]
    # The null customer_id group ranks second by revenue, pushing Ann out of the top 50%.
    assert collect_lapsed(NEW_YEAR, 0.5) == [(3, "Cy", "c", 3000, 367)]
    assert collect_lapsed(date(2024, 5, 1), 1) == [
        (2, None, None, 47, 110),
        (3, "Cy", "c", 3000, 122),
    ]


def test_latest_purchase_lines(tx):
    assert rows(
        customers.latest_purchase_lines(tx.union(tx.filter("customer_id = 2")))
    ) == [
        (1, MARCH_5, 10, None, 5),
        (1, MARCH_5, 11, 1, 30),
        *[(2, JAN_12, 11, 1, 40)] * 2,
        (3, datetime(2023, 12, 31), 12, 1, 3000),
    ]


def test_infer_types(spark):
    # Synthetic input: the last two lines are malformed, so type inference ignores them.
    csv_lines = [
        '﻿a,"b,",c,a',
        "1,12.0,NA,7",
        '-2,3,"",2024-01-01',
        "",
        "x,x",
        'x,x,x,"x',
    ]
    landing_df = table(
        spark, "landing_lines", [(n, "f.csv", line) for n, line in enumerate(csv_lines)]
    )
    assert rows(infer_types(landing_df).drop("file_path")) == [
        (1, "a", "integer", 0, 2),
        (2, "b,", "float", 0, 2),
        (3, "c", "empty", 2, 0),
        (4, "a", "text", 0, 2),
    ]


def test_keyed_star_is_unchanged_after_failed_rebuild(
    tx, registered, listed, warehouse
):
    star_tables = build_keyed_star(tx, registered, listed, warehouse)
    assert rows(star_tables["customers"], "customer_key", "customer_id") == [
        *enumerate([1, 3, 4, 1], 1)
    ]
    assert rows(star_tables["sales"], "date_id", "customer_key", "product_key") == [
        (None, None, None),
        (1, 2, 2),
        *[(2, 1, 3)] * 2,
        (3, None, 1),
        (4, None, 2),
        (4, 4, 1),
        (4, 4, 5),
    ]
    snapshot = {name: rows(df) for name, df in star_tables.items()}
    failing_df = tx.withColumn("quantity", tx.quantity % 0)
    with pytest.raises(SPARK_JOB_ERRORS):
        build_keyed_star(
            failing_df, registered.filter("customer_id = 3"), listed, warehouse
        )
    assert {
        name: rows(df) for name, df in read_keyed_star(warehouse).items()
    } == snapshot


def test_keyed_star_shuffles_sales_once_per_join_key(
    many_sales, registered, listed, warehouse
):
    with stage_totals(warehouse.spark) as metrics:
        star_tables = build_keyed_star(many_sales, registered, listed, warehouse)
    assert star_tables["sales"].count() == LARGE_ROW_COUNT
    assert LARGE_ROW_COUNT <= metrics["rows_read"] < 3.5 * LARGE_ROW_COUNT
    assert metrics["rows_shuffled"] < 2.2 * LARGE_ROW_COUNT


def test_products_bought_together(spark):
    baskets = [(1, 2, 2)] * 5 + [(1,)] * 3 + [(2, 3)] * 4 + [(3,)] * 4
    sales = [
        make_sale(7, item, None, 0, "2024-01-01", n)
        for n, basket in enumerate(baskets)
        for item in basket
    ]
    assert rows(products_bought_together(make_fact_df(spark, sales))) == [
        (1, 2, 5, 5 / 16, 5 / 8, 5 / 9, pytest.approx(5 * 16 / 72))
    ]


@pytest.mark.parametrize("min_baskets", [1, 5])
def test_pair_counts_are_exact_for_baskets_exceeding_chunk_size(spark, min_baskets):
    rng = random.Random(3)
    baskets = [rng.sample(range(40), rng.choice([2, 5, 9, 9, 30])) for _ in range(30)]
    sales = [
        make_sale(n, item, 1, 1, "2024-01-01")
        for n, basket in enumerate(baskets)
        for item in basket
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    pairs_df = products_bought_together(
        make_fact_df(spark, sales), min_baskets, chunk_products=6
    )
    assert rows(pairs_df, "product_a", "product_b", "basket_count") == sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= min_baskets
    )


def test_small_baskets_shuffle_fewer_rows_than_input(many_sales):
    with stage_totals(many_sales.sparkSession) as metrics:
        actual = rows(
            products_bought_together(many_sales), "basket_count", "support", "lift"
        )
    assert actual == [(LARGE_ROW_COUNT // 30, 0.1, 10.0)] * 30
    assert LARGE_ROW_COUNT <= metrics["rows_read"] < 4.5 * LARGE_ROW_COUNT
    assert metrics["rows_shuffled"] < LARGE_ROW_COUNT


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_basket_metrics_match_brute_force_with_mixed_sizes_duplicates_and_nulls(
    spark, threshold
):
    rng = random.Random(5)
    baskets = [
        rng.choices(range(60), k=size) for size in [1, 2, 4, 16, 25] * 8 + [2000] * 2
    ]
    baskets += [[7] * 2000, [1000, 7], [*range(16)], [*range(17)], [*range(2000)]]
    file_ids = [*range(len(baskets) - 1), None]
    sales = [
        make_sale(1, item, 1, 1, "2024-01-01", file_id)
        for file_id, basket in zip(file_ids, baskets)
        for item in basket
    ]
    sales += [make_sale(None, item, 1, 1, "2024-01-01") for item in (1, 2)]
    sales += [make_sale(1, item, 1, 1, None) for item in (1, 2)]
    sales += [
        make_sale(customer_id, None, 1, 1, "2024-01-01") for customer_id in (1, 2)
    ]
    item_counts = Counter(item for basket in baskets for item in set(basket))
    pruned_baskets = (
        sorted({item for item in basket if item_counts[item] >= 5})
        for basket in baskets
    )
    pair_counts = Counter(
        pair for basket in pruned_baskets for pair in combinations(basket, 2)
    )
    total = len(baskets)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert rows(products_bought_together(make_fact_df(spark, sales))) == sorted(
            (
                a,
                b,
                n,
                n / total,
                n / item_counts[a],
                n / item_counts[b],
                n * total / (item_counts[a] * item_counts[b]),
            )
            for (a, b), n in pair_counts.items()
            if n >= 5
        )


def test_oversized_basket_is_aggregated_in_small_chunks(spark):
    sales_df = spark.range(20_000).selectExpr(
        "DATE '2024-01-01' transaction_date",
        "1 customer_id",
        "1 file_id",
        "id product_id",
    )
    sales_df = sales_df.select("*", basket_analysis._basket_key())
    chunks_df = basket_analysis._aggregate_basket_products(
        sales_df, basket_analysis._find_oversized_baskets(sales_df, 200), 16
    )
    chunk_sizes = [len(row.products) for row in chunks_df.collect()]
    assert sum(chunk_sizes) == 20_000 and max(chunk_sizes) < 400


@pytest.mark.parametrize(
    ("name", "most_scans"),
    [
        ("top_category", 1),
        ("daily_revenue_trend", 1),
        ("top_products_per_category", 1),
        ("products_bought_together", 1),
        ("revenue_lines", 2),
        ("latest_purchase_lines", 3),
    ],
)
@pytest.mark.usefixtures("without_broadcasts")
def test_fact_scan_count_is_bounded_without_broadcasts(
    spark, awkward_dir, monkeypatch, name, most_scans
):
    dataframe_cls, plans = type(spark.range(0)), []
    original_write = dataframe_cls.write.fget
    write_spy = property(
        lambda df: plans.append(get_physical_plan(df)) or original_write(df)
    )
    monkeypatch.setattr(dataframe_cls, "write", write_spy)
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plans.append(get_physical_plan(available_queries()[name](spark, awkward_dir)))
    assert 1 <= "".join(plans).count("fact_transactions.parquet") <= most_scans
