"""Audits and repairs of the stored warehouse tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwise.analytics import fact_audits
from tillwise.operators.timeline import build_change_history
from tillwise.plans import upkeep
from tillwise.plans.dates import repair_dates
from tillwise.plans.keyed_star import build_keyed_star
from tillwise.queries import shared_sql as sql
from tillwise.queries.period import YEAR
from tillwise.schemas import DIM_CUSTOMERS, DIM_DATES, DIM_PRODUCTS, FACT_TRANSACTIONS
from tillwise.sources.datasets import read_dataset, read_facts
from tillwise.sources.warehouse import Warehouse


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit fact rows for orphan customer, product and date keys, with the affected revenue."""
    table_names = (FACT_TRANSACTIONS, DIM_CUSTOMERS, DIM_PRODUCTS, DIM_DATES)
    return fact_audits.compute_file_totals(
        *(read_dataset(spark, data_dir, name) for name in table_names)
    )


ORPHAN_KEYS_SQL = """
WITH checked AS (
    SELECT 'customer' AS dimension, customer_id::TEXT AS id, quantity * price AS revenue,
        customer_id IN (SELECT customer_id FROM dim_customers) AS found
    FROM fact_transactions
    UNION ALL SELECT 'product', product_id::TEXT, quantity * price,
        product_id IN (SELECT product_id FROM dim_products)
    FROM fact_transactions
    UNION ALL SELECT 'date', transaction_date::DATE::TEXT, quantity * price,
        transaction_date::DATE IN (SELECT date::DATE FROM dim_dates)
    FROM fact_transactions
)
SELECT dimension, if(id IS NULL, 'null_key', if(found, 'matched', 'orphan')) AS status,
    count(*) AS row_count, count(DISTINCT id) AS distinct_keys, sum(revenue) AS total_revenue
FROM checked GROUP BY ALL
"""


def keyed_star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each sale its date id and point-in-time customer and product surrogate keys."""
    table_names = (FACT_TRANSACTIONS, DIM_CUSTOMERS, DIM_PRODUCTS)
    tables = (read_dataset(spark, data_dir, name) for name in table_names)
    return build_keyed_star(*tables, Warehouse.scratch(spark))["sales"]


_SURROGATE_KEY_SQL_TEMPLATE = """(
    SELECT coalesce(max(key) FILTER (k.arrived_at <= moment), min(key))
    FROM (
        SELECT {0}_id, arrived_at, dense_rank() OVER (ORDER BY arrived_at, file_id, {0}_id) AS key
        FROM dim_{0}s) k
    WHERE k.{0}_id = sales.{0}_id
) AS {0}_key"""

KEYED_STAR_BUILD_SQL = f"""
SELECT if(transaction_date IS NULL, NULL, day_rank) AS date_id,
    {_SURROGATE_KEY_SQL_TEMPLATE.format("customer")}, {_SURROGATE_KEY_SQL_TEMPLATE.format("product")},
    customer_id, product_id, transaction_date, quantity, price
FROM (
    SELECT *, coalesce(transaction_date, arrived_at) AS moment,
        dense_rank() OVER (ORDER BY transaction_date::DATE NULLS LAST) AS day_rank
    FROM fact_transactions) sales
"""


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize arrival delays by sale month, to show when a month's reports are final."""
    return fact_audits.count_orphan_keys(read_facts(spark, data_dir))


LATE_ARRIVALS_SQL = """
WITH delays AS (
    SELECT date_trunc('month', transaction_date)::DATE AS sale_month,
        arrived_at::DATE - transaction_date::DATE AS delay, quantity * price AS revenue
    FROM fact_transactions WHERE transaction_date IS NOT NULL
)
SELECT sale_month, count(*) AS row_count, count(*) FILTER (delay > 1) AS late_rows,
    count(*) FILTER (delay < 0) AS future_rows,
    coalesce(sum(revenue) FILTER (delay > 1), 0) AS late_revenue,
    list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay, max(delay) AS max_delay
FROM delays GROUP BY sale_month
"""


def replayed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table without rows from replayed files, and return the excluded files."""
    return upkeep.write_without_replays(
        read_facts(spark, data_dir), Warehouse.scratch(spark)
    )


REPLAYED_FILES_SQL = (
    f"WITH sales AS (FROM fact_transactions), {sql.REPLAYS} SELECT * FROM replays"
)


def date_dim_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a copy of the date dimension, fixing id collisions and duplicate or missing dates."""
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(DIM_DATES, read_dataset(spark, data_dir, DIM_DATES))
    return repair_dates(read_facts(spark, data_dir), warehouse)


DATE_DIM_REPAIR_SQL = f"""
SELECT row_number() OVER (ORDER BY d) AS date_id, {sql.DATE_FIELDS},
    (SELECT count(*) FROM dim_dates stored WHERE stored.date::DATE = d) AS stored_rows
FROM (
    SELECT date::DATE AS d FROM dim_dates
    UNION SELECT transaction_date::DATE FROM fact_transactions)
WHERE d IS NOT NULL
"""


def transaction_month_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write facts partitioned by sale month, then append rows that arrived from December on."""
    warehouse = Warehouse.scratch(spark)
    batches = upkeep.arrival_batches(read_facts(spark, data_dir), [date(YEAR, 12, 1)])
    for batch_id, batch_df in batches:
        upkeep.add_to_month_folders(batch_df, warehouse, batch_id)
    return upkeep.month_folder_totals(warehouse, batch_id=1)


TRANSACTION_MONTH_FOLDERS_SQL = """
SELECT date_trunc('month', transaction_date)::DATE AS sale_month, count(*) AS row_count,
    count(*) FILTER (arrived_at >= '2024-12-01') AS rows_added,
    sum(quantity * price) AS total_revenue
FROM fact_transactions GROUP BY ALL
"""

_HISTORY_SQL_TEMPLATE = """
WITH states AS (
    SELECT * FROM {table}
    QUALIFY row_number() OVER (PARTITION BY {key}, arrived_at ORDER BY file_id DESC) = 1
),
starts AS (
    SELECT * FROM states WINDOW w AS (PARTITION BY {key} ORDER BY arrived_at)
    QUALIFY [{details}] IS DISTINCT FROM lag([{details}]) OVER w
)
SELECT {key}, row_number() OVER w AS version, {details}, arrived_at AS valid_from,
    lead(arrived_at) OVER w AS valid_to
FROM starts WINDOW w AS (PARTITION BY {key} ORDER BY arrived_at)
"""


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of each customer's name and email."""
    customers_df = read_dataset(spark, data_dir, DIM_CUSTOMERS)
    history_df = build_change_history(customers_df, "customer_id", ["name", "email"])
    return Warehouse.scratch(spark).replace("customer_history", history_df)


CUSTOMER_HISTORY_SQL = _HISTORY_SQL_TEMPLATE.format(
    table=DIM_CUSTOMERS, key="customer_id", details="name, email"
)


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of each product's name and category."""
    products_df = read_dataset(spark, data_dir, DIM_PRODUCTS)
    history_df = build_change_history(
        products_df, "product_id", ["product_name", "category"]
    )
    return Warehouse.scratch(spark).replace("product_history", history_df)


PRODUCT_HISTORY_SQL = _HISTORY_SQL_TEMPLATE.format(
    table=DIM_PRODUCTS, key="product_id", details="product_name, category"
)
