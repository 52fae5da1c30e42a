"""Sales reports by product and category."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.analytics import baskets, products
from tillwise.plans.reports import preview_summaries
from tillwise.queries import shared_sql as sql
from tillwise.queries.period import REPORTING_TIMESTAMP, YEAR
from tillwise.schemas import DIM_DATES, DIM_PRODUCTS
from tillwise.sources.datasets import read_dataset, read_facts
from tillwise.sources.warehouse import Warehouse


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual category revenue, with and without join fan-out from duplicate products."""
    return products.category_revenue(*_read_facts_and_products(spark, data_dir), YEAR)


CATEGORY_REVENUE_SQL = """
WITH listed AS (
    SELECT product_id, category,
        row_number() OVER (PARTITION BY product_id ORDER BY arrived_at DESC, file_id DESC) AS age
    FROM dim_products
)
SELECT category, sum(quantity * price) AS total_revenue,
    sum(quantity * price) FILTER (age = 1) AS current_revenue
FROM fact_transactions JOIN listed USING (product_id)
WHERE year(transaction_date) = 2024 GROUP BY category
"""


def top_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category with the highest revenue in the reporting year."""
    return products.top_category(*_read_facts_and_products(spark, data_dir), YEAR)


TOP_CATEGORY_SQL = f"""
SELECT category, total_revenue FROM ({CATEGORY_REVENUE_SQL})
ORDER BY total_revenue DESC NULLS LAST, category NULLS LAST LIMIT 1
"""


def revenue_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reporting year's line items with product details and revenue, for analysts."""
    line_items_df = products.revenue_lines(
        *_read_facts_and_products(spark, data_dir), YEAR
    )
    return Warehouse.scratch(spark).replace("revenue_lines", line_items_df)


REVENUE_LINES_SQL = f"""
WITH {sql.CURRENT_PRODUCTS}
SELECT customer_id, product_id, transaction_date, product_name, category, quantity, price,
    (quantity * price)::DECIMAL(38, 2) AS line_revenue
FROM fact_transactions JOIN current_products USING (product_id)
WHERE year(transaction_date) = 2024
"""


def product_sales_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile product revenue (quantity * price) with the product summary's sum of prices."""
    return products.product_sales_reconciled(read_facts(spark, data_dir))


PRODUCT_SALES_WEIGHTED_SQL = """
SELECT product_id, coalesce(sum(quantity), 0)::BIGINT AS total_quantity_sold,
    coalesce(sum(quantity * price), 0) AS total_revenue,
    total_revenue - coalesce(sum(price), 0) AS revenue_gap,
    total_revenue::DOUBLE / nullif(sum(quantity) FILTER (price IS NOT NULL), 0)
        AS average_unit_price
FROM fact_transactions WHERE product_id IS NOT NULL GROUP BY product_id
"""


def summary_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of both the product summary and the inactivity summary."""
    return preview_summaries(read_facts(spark, data_dir), REPORTING_TIMESTAMP)


SUMMARY_PREVIEW_SQL = f"""
WITH {sql.PRODUCT_SALES}, {sql.INACTIVITY}
(SELECT 'products' AS summary, * RENAME (product_id AS id) FROM product_sales ORDER BY 2 LIMIT 5)
UNION ALL BY NAME
(SELECT 'customers' AS summary, * RENAME (customer_id AS id) FROM inactivity ORDER BY 2 LIMIT 5)
"""


def star_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue and distinct customer counts by year, month and category, with subtotals."""
    dates_df = read_dataset(spark, data_dir, DIM_DATES)
    return products.revenue_rollup(*_read_facts_and_products(spark, data_dir), dates_df)


STAR_REVENUE_ROLLUP_SQL = f"""
WITH {sql.CURRENT_PRODUCTS},
usable AS (
    SELECT year(transaction_date) AS year, month(transaction_date) AS month, category,
        customer_id, quantity * price AS revenue
    FROM fact_transactions JOIN current_products USING (product_id)
    WHERE transaction_date::DATE IN (SELECT date::DATE FROM dim_dates)
)
SELECT CASE grouping(year, month, category)
        WHEN 0 THEN 'category' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'all' END AS level,
    year, month, category, count(*) AS line_count, count(DISTINCT customer_id) AS customer_count,
    sum(revenue) AS total_revenue
FROM usable GROUP BY ROLLUP (year, month, category) HAVING count(*) > 0
"""


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's top five products by annual revenue, with their share of its total."""
    return products.top_products_per_category(
        *_read_facts_and_products(spark, data_dir), YEAR
    )


TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH sold AS (
    SELECT category, product_id, product_name, sum(line_revenue) AS total_revenue
    FROM ({REVENUE_LINES_SQL}) WHERE line_revenue IS NOT NULL GROUP BY ALL
)
SELECT category,
    row_number() OVER (PARTITION BY category ORDER BY total_revenue DESC, product_id) AS position,
    product_id, product_name, total_revenue,
    total_revenue::DOUBLE / nullif(sum(total_revenue) OVER (PARTITION BY category), 0)::DOUBLE
        AS revenue_share
FROM sold QUALIFY position <= 5
"""


def category_revenue_as_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue by category at time of sale, flagging each month's top category."""
    return products.point_in_time_category_revenue(
        *_read_facts_and_products(spark, data_dir)
    )


CATEGORY_REVENUE_AS_SOLD_SQL = """
WITH listings AS (
    SELECT product_id, list((arrived_at, category) ORDER BY arrived_at, file_id) AS versions
    FROM dim_products GROUP BY product_id
)
SELECT *, coalesce(total_revenue = max(total_revenue) OVER (PARTITION BY sale_month), false)
    AS is_best
FROM (
    SELECT date_trunc('month', transaction_date)::DATE AS sale_month,
        versions[greatest(1, len([v FOR v IN versions IF v[1] <= transaction_date]))][2]
            AS category,
        count(*) AS line_count, sum(quantity * price) AS total_revenue
    FROM fact_transactions JOIN listings USING (product_id)
    WHERE transaction_date IS NOT NULL GROUP BY 1, 2)
"""


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled daily revenue per category, with rolling 7-day and year-to-date totals."""
    return products.daily_revenue_trend(
        *_read_facts_and_products(spark, data_dir), YEAR
    )


DAILY_REVENUE_TREND_SQL = f"""
WITH lines AS ({REVENUE_LINES_SQL}),
days AS (
    SELECT category, sale_date, sum(line_revenue) AS revenue
    FROM (
        SELECT category, transaction_date::DATE AS sale_date, line_revenue FROM lines
        UNION ALL SELECT category, DATE '2024-01-01' + unnest(range(366))::INTEGER, 0
        FROM (SELECT DISTINCT category FROM lines))
    GROUP BY ALL
)
SELECT *, sum(revenue) OVER (w ROWS 6 PRECEDING) AS revenue_7_days,
    sum(revenue) OVER w AS revenue_to_date
FROM days WINDOW w AS (PARTITION BY category ORDER BY sale_date)
"""


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs found in at least five baskets, with support, confidence and lift."""
    return baskets.products_bought_together(read_facts(spark, data_dir))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS holders, max(basket) OVER () AS baskets
    FROM (
        SELECT DISTINCT product_id,
            dense_rank() OVER (ORDER BY file_id, customer_id, transaction_date) AS basket
        FROM fact_transactions
        WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND transaction_date IS NOT NULL)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS basket_count,
    count(*) / a.baskets AS support, count(*) / a.holders AS confidence_a_to_b,
    count(*) / b.holders AS confidence_b_to_a,
    count(*) * a.baskets / (a.holders * b.holders) AS lift
FROM items a JOIN items b ON a.basket = b.basket AND a.product_id < b.product_id
GROUP BY product_a, product_b, a.baskets, a.holders, b.holders HAVING count(*) >= 5
"""


def _read_facts_and_products(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_facts(spark, data_dir), read_dataset(spark, data_dir, DIM_PRODUCTS)
