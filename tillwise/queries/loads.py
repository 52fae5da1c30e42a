"""Queries that load feed data into a warehouse."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.dimensions import distinct_dates
from tillwise.operators.feeds import clean_transactions
from tillwise.plans import dates, reports
from tillwise.plans.loads import LoadOptions, load_feed, staging_folder
from tillwise.plans.upserts import init_current_table, upsert_current
from tillwise.queries import shared_sql as sql
from tillwise.queries.period import DAY_AFTER_DELIVERIES
from tillwise.schemas import (
    CUSTOMER_FEED,
    CUSTOMERS_SCHEMA,
    DIM_CUSTOMERS,
    DIM_DATES,
    FACT_TRANSACTIONS,
    PRODUCT_FEED,
    QUARANTINED_CUSTOMERS,
    TRANSACTION_FEED,
    Feed,
)
from tillwise.sources.csv_files import write_csv
from tillwise.sources.datasets import read_dataset
from tillwise.sources.deliveries import Deliveries
from tillwise.sources.warehouse import Warehouse
from tillwise.storage import materialize


def customer_load_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load customer files, filling missing names and emails with defaults."""
    warehouse = Warehouse.scratch(spark)
    deliveries = Deliveries(
        CUSTOMER_FEED, read_dataset(spark, data_dir, "customer_feed")
    )
    load_feed(deliveries, warehouse, LoadOptions(on_missing="fill", stage=False))
    return warehouse.read(DIM_CUSTOMERS).select("file_id", *CUSTOMERS_SCHEMA.names)


CUSTOMER_LOAD_WITH_DEFAULTS_SQL = f"""
WITH kept AS (
    SELECT file_id, customer_id, coalesce(nullif(name, ''), 'Unknown') AS name,
        coalesce(nullif(email, ''), 'unknown@email.com') AS email
    FROM customer_feed WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_id, customer_id ORDER BY row_id) = 1
)
SELECT * FROM kept WHERE file_id NOT IN (SELECT file_id FROM kept WHERE NOT {sql.IS_EMAIL})
"""


def customer_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid customer rows, quarantine the rest and return each row's validation result."""
    warehouse = Warehouse.scratch(spark)
    deliveries = Deliveries(
        CUSTOMER_FEED, read_dataset(spark, data_dir, "customer_feed")
    )
    load_feed(deliveries, warehouse, LoadOptions(quarantine=True, stage=False))
    loaded_df = warehouse.read(DIM_CUSTOMERS).selectExpr("*", "'loaded' AS verdict")
    results_df = loaded_df.unionByName(warehouse.read(QUARANTINED_CUSTOMERS))
    return results_df.select("row_id", "file_id", "customer_id", "verdict")


CUSTOMER_ROW_QUARANTINE_SQL = f"""
WITH flagged AS (
    SELECT *, CASE WHEN customer_id IS NULL THEN 'null_id'
        WHEN coalesce(name, '') = '' THEN 'missing_name'
        WHEN coalesce(email, '') = '' THEN 'missing_email'
        WHEN NOT {sql.IS_EMAIL} THEN 'bad_email' END AS flaw
    FROM customer_feed
)
SELECT row_id, file_id, customer_id, coalesce(flaw,
    if(row_id = min(row_id) OVER (PARTITION BY file_id, customer_id, flaw), 'loaded', 'duplicate')
) AS verdict
FROM flagged
"""


def date_dim_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the transaction feed and load a new date dimension from the staged files."""
    warehouse = Warehouse.scratch(spark)
    transactions_df = clean_transactions(
        read_dataset(spark, data_dir, "transaction_feed")
    )
    write_csv(transactions_df, staging_folder(warehouse, TRANSACTION_FEED.name))
    dates.load_staged_dates(warehouse)
    return warehouse.read(DIM_DATES)


DATE_DIM_LOAD_SQL = f"""
WITH {sql.CLEAN_FEED}
SELECT row_number() OVER (ORDER BY d) AS date_id, {sql.DATE_FIELDS}
FROM (SELECT DISTINCT transaction_date::DATE AS d FROM clean_feed) WHERE d IS NOT NULL
"""


def date_dim_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new transaction dates to a copy of the date dimension and return the added rows."""
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(DIM_DATES, read_dataset(spark, data_dir, DIM_DATES))
    transactions_df = clean_transactions(
        read_dataset(spark, data_dir, "transaction_feed")
    )
    return dates.append_dates(materialize(distinct_dates(transactions_df)), warehouse)


DATE_DIM_APPEND_SQL = f"""
WITH {sql.CLEAN_FEED}
SELECT (SELECT coalesce(max(date_id), 0) FROM dim_dates) + row_number() OVER (ORDER BY d)
    AS date_id, {sql.DATE_FIELDS}
FROM (SELECT transaction_date::DATE AS d FROM clean_feed EXCEPT SELECT date::DATE FROM dim_dates)
WHERE d IS NOT NULL
"""


def transaction_and_date_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load transactions and new dates into copies of their tables and return per-file results."""
    read = partial(read_dataset, spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.adopt(FACT_TRANSACTIONS, read(FACT_TRANSACTIONS))
    warehouse.replace(DIM_DATES, read(DIM_DATES))
    deliveries = Deliveries(TRANSACTION_FEED, read("transaction_feed"))
    files_df = dates.load_transactions_and_dates(
        deliveries, warehouse, LoadOptions(stage=False)
    ).files
    result_cols = [
        "rows_loaded",
        "date_step",
        "dates_added",
        "first_date_id",
        "last_date_id",
    ]
    return files_df.selectExpr("bigint(file) AS file_id", *result_cols)


TRANSACTION_AND_DATE_LOAD_SQL = f"""
WITH {sql.CLEAN_FEED},
files AS (
    SELECT file_id, count(*) AS rows_loaded,
        if(count(transaction_date) > 0, 'ok', 'failed') AS date_step,
        row_number() OVER (ORDER BY min(arrived_at), file_id) AS turn
    FROM dated GROUP BY file_id
),
new_days AS (
    SELECT min(turn) AS turn, (SELECT coalesce(max(date_id), 0) FROM dim_dates)
        + row_number() OVER (ORDER BY min(turn), transaction_date::DATE) AS date_id
    FROM clean_feed JOIN files USING (file_id)
    ANTI JOIN dim_dates ON dim_dates.date::DATE = transaction_date::DATE
    WHERE transaction_date IS NOT NULL GROUP BY transaction_date::DATE
)
SELECT file_id, rows_loaded, date_step, count(date_id) AS dates_added,
    min(date_id) AS first_date_id, max(date_id) AS last_date_id
FROM files LEFT JOIN new_days USING (turn) GROUP BY ALL
"""

_UPSERT_SQL_TEMPLATE = """
WITH {tables},
offered AS (
    SELECT * FROM {accepted}
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY arrived_at DESC, file_id DESC) = 1
),
winners AS (
    SELECT * FROM (
        SELECT {key}, {first}, {second}, arrived_at, false AS is_new FROM {current}
        UNION ALL SELECT {key}, {first}, {second}, arrived_at, true FROM offered)
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY arrived_at DESC, is_new DESC) = 1
)
SELECT w.* EXCLUDE (is_new), CASE WHEN c.{key} IS NULL THEN 'inserted'
    WHEN w.{first} IS DISTINCT FROM c.{first} OR w.{second} IS DISTINCT FROM c.{second}
    THEN 'updated' ELSE 'unchanged' END AS outcome
FROM winners w LEFT JOIN {current} c ON w.{key} = c.{key}
"""


def customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert valid customer files into a table with one current row per customer."""
    return _upsert(spark, data_dir, CUSTOMER_FEED, "customer_feed")


CUSTOMER_UPSERT_SQL = _UPSERT_SQL_TEMPLATE.format(
    tables=f"{sql.ACCEPTED_CUSTOMERS}, {sql.CURRENT_CUSTOMERS}",
    accepted="accepted_customers",
    current="current_customers",
    key="customer_id",
    first="name",
    second="email",
)


def product_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert valid product files into a table with one current row per product."""
    return _upsert(spark, data_dir, PRODUCT_FEED, "product_feed")


PRODUCT_UPSERT_SQL = _UPSERT_SQL_TEMPLATE.format(
    tables=f"{sql.ACCEPTED_PRODUCTS}, {sql.CURRENT_PRODUCTS}",
    accepted="accepted_products",
    current="current_products",
    key="product_id",
    first="product_name",
    second="category",
)


def load_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the new transactions to a copy of the fact table, then rebuild all reports."""
    warehouse = Warehouse.scratch(spark)
    warehouse.adopt(FACT_TRANSACTIONS, read_dataset(spark, data_dir, FACT_TRANSACTIONS))
    deliveries = Deliveries(
        TRANSACTION_FEED, read_dataset(spark, data_dir, "transaction_feed")
    )
    options = LoadOptions(stage=False)
    return reports.load_and_report(deliveries, warehouse, DAY_AFTER_DELIVERIES, options)


LOAD_AND_REPORT_SQL = f"""
WITH {sql.CLEAN_FEED},
features AS (
    SELECT customer_id, DATE '2025-02-01' - max(transaction_date)::DATE AS recency,
        count(DISTINCT transaction_date::DATE) AS frequency, sum(quantity * price) AS monetary
    FROM (SELECT * FROM fact_transactions UNION ALL BY NAME SELECT * FROM clean_feed)
    GROUP BY customer_id
)
SELECT *, 10 * (rank() OVER (ORDER BY monetary DESC NULLS LAST) - 1) < count(*) OVER () AS is_top
FROM features
"""


def _upsert(
    spark: SparkSession, data_dir: str, feed: Feed, source_table: str
) -> DataFrame:
    read = partial(read_dataset, spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    init_current_table(read(feed.table), feed, warehouse)
    return upsert_current(Deliveries(feed, read(source_table)), warehouse)
