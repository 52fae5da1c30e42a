"""Data quality audits of feed deliveries before they are loaded."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.analytics import fact_audits, feed_audits
from tillwise.operators.feeds import clean_transactions, validate_files
from tillwise.queries import shared_sql as sql
from tillwise.queries.period import FIRST_DELIVERY_DAY, LAST_DELIVERY_DAY
from tillwise.schemas import CUSTOMER_FEED, PRODUCT_FEED
from tillwise.sources.datasets import read_dataset


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing names and emails per customer file and report the first failing column."""
    return feed_audits.count_missing_customer_values(
        read_dataset(spark, data_dir, "customer_feed")
    )


CHECK_REQUIRED_VALUES_SQL = """
SELECT file_id, count(customer_id) AS rows_checked,
    count(customer_id) FILTER (coalesce(name, '') = '') AS missing_names,
    count(customer_id) FILTER (coalesce(email, '') = '') AS missing_emails,
    if(missing_names > 0, 'name', if(missing_emails > 0, 'email', NULL)) AS failed_column
FROM customer_feed GROUP BY file_id
"""


def check_unique_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate product IDs within each feed file."""
    return feed_audits.find_duplicate_products(
        read_dataset(spark, data_dir, "product_feed")
    )


CHECK_UNIQUE_PRODUCTS_SQL = """
SELECT file_id, product_id, count(*) AS occurrences,
    count(DISTINCT [product_name, category]) AS variants,
    min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM product_feed WHERE product_id IS NOT NULL
GROUP BY file_id, product_id HAVING count(*) > 1
"""


def check_email_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed rows with a malformed email and flag those that deduplication would keep."""
    return feed_audits.find_malformed_emails(
        read_dataset(spark, data_dir, "customer_feed")
    )


CHECK_EMAIL_FORMAT_SQL = f"""
SELECT row_id, file_id, customer_id, email,
    row_id = min(row_id) OVER (PARTITION BY file_id, customer_id) AS is_first_row
FROM customer_feed WHERE customer_id IS NOT NULL
QUALIFY email != '' AND NOT {sql.IS_EMAIL}
"""


def check_dates_populated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and distinct dates per transaction file; a file with no valid dates fails."""
    return feed_audits.date_coverage(read_dataset(spark, data_dir, "transaction_feed"))


CHECK_DATES_POPULATED_SQL = f"""
WITH {sql.CLEAN_FEED}
SELECT file_id, count(*) AS row_count, count(transaction_date) AS valid_dates,
    count(DISTINCT transaction_date::DATE) AS distinct_dates,
    min(transaction_date)::DATE AS first_date, max(transaction_date)::DATE AS last_date,
    valid_dates > 0 AS passed
FROM clean_feed GROUP BY file_id
"""


def customer_cleaning_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null-ID rows dropped, duplicates removed and rows retained per customer file."""
    return feed_audits.customer_cleaning_counts(
        read_dataset(spark, data_dir, "customer_feed")
    )


CUSTOMER_CLEANING_COUNTS_SQL = """
WITH compared AS (
    SELECT *, name IS DISTINCT FROM first_value(name) OVER same_id
        OR email IS DISTINCT FROM first_value(email) OVER same_id AS conflicts
    FROM customer_feed WINDOW same_id AS (PARTITION BY file_id, customer_id ORDER BY row_id)
)
SELECT file_id, count(*) AS rows_in, count(*) - count(customer_id) AS null_ids,
    count(customer_id) - count(DISTINCT customer_id) AS duplicates_removed,
    count(customer_id) FILTER (conflicts) AS conflicting_duplicates,
    count(DISTINCT customer_id) AS rows_kept
FROM compared GROUP BY file_id
"""


def date_text_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each distinct raw date string: parsed timestamp, calendar era and row count."""
    return feed_audits.profile_date_strings(
        read_dataset(spark, data_dir, "transaction_feed")
    )


DATE_TEXT_NORMALIZATION_SQL = f"""
WITH {sql.CLEAN_FEED}
SELECT date AS date_text, transaction_date,
    CASE WHEN coalesce(date, '') = '' THEN 'missing' WHEN transaction_date IS NULL THEN 'invalid'
        WHEN written_year > 2500 THEN 'buddhist' ELSE 'gregorian' END AS kind,
    count(*) AS row_count
FROM dated GROUP BY ALL
"""


def amount_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the effect of filling and clamping amounts in each transaction file."""
    return feed_audits.summarize_amount_corrections(
        read_dataset(spark, data_dir, "transaction_feed")
    )


AMOUNT_CORRECTIONS_SQL = """
SELECT file_id, count(*) AS row_count, count(*) - count(price) AS prices_filled,
    count(*) FILTER (price < 0) AS prices_clamped,
    count(*) FILTER (quantity < 0) AS quantities_clamped,
    count(*) - count(quantity) AS quantities_missing, sum(quantity * price) AS raw_revenue,
    sum(if(quantity < 0, 0, quantity) * if(price > 0, price, 0)) AS clean_revenue
FROM transaction_feed GROUP BY file_id
"""


def transaction_blank_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw transaction fields to strings, replacing nulls with empty strings."""
    return feed_audits.transactions_as_text(
        read_dataset(spark, data_dir, "transaction_feed")
    )


TRANSACTION_BLANK_FILL_SQL = """
SELECT *, len([c FOR c IN [customer_id, product_id, quantity, price, date] IF c = ''])
    AS blank_cells
FROM (
    SELECT row_id, coalesce(customer_id::TEXT, '') AS customer_id,
        coalesce(product_id::TEXT, '') AS product_id, coalesce(quantity::TEXT, '') AS quantity,
        coalesce(price::TEXT, '') AS price, coalesce(date, '') AS date
    FROM transaction_feed)
"""


def rejected_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load and return the customer and product files it would reject, with reasons."""
    customer_summary_df, product_summary_df = (
        validate_files(
            feed, read_dataset(spark, data_dir, table), "file_id"
        ).summary.selectExpr(f"'{feed.name}' AS feed", "file_id", "reason", "rows_in")
        for feed, table in (
            (CUSTOMER_FEED, "customer_feed"),
            (PRODUCT_FEED, "product_feed"),
        )
    )
    return customer_summary_df.union(product_summary_df).filter("reason IS NOT NULL")


REJECTED_DELIVERIES_SQL = f"""
WITH emails AS (
    SELECT file_id, count(*) AS n FROM ({CHECK_EMAIL_FORMAT_SQL}) WHERE is_first_row GROUP BY 1
),
repeats AS (SELECT file_id, count(*) AS n FROM ({CHECK_UNIQUE_PRODUCTS_SQL}) GROUP BY 1)
SELECT 'customers' AS feed, file_id,
    concat_ws('; ', 'required(name): ' || nullif(missing_names, 0),
        'required(email): ' || nullif(missing_emails, 0), 'email_format(email): ' || n) AS reason,
    (SELECT count(*) FROM customer_feed c WHERE c.file_id = r.file_id) AS rows_in
FROM ({CHECK_REQUIRED_VALUES_SQL}) r LEFT JOIN emails USING (file_id) WHERE reason != ''
UNION ALL
SELECT 'products', file_id, 'unique(product_id): ' || n, count(*)
FROM repeats JOIN product_feed USING (file_id) GROUP BY ALL
"""


def resent_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect duplicate transaction files resent under a new file ID, before they are loaded."""
    raw_df = read_dataset(spark, data_dir, "transaction_feed")
    return fact_audits.summarize_late_arrivals(clean_transactions(raw_df))


RESENT_DELIVERIES_SQL = f"""
WITH {sql.CLEAN_FEED},
sales AS (SELECT c.*, arrived_at FROM clean_feed c JOIN transaction_feed USING (row_id)),
{sql.REPLAYS}
SELECT * FROM replays
"""


def missing_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files and rows per feed for each day of the month, flagging days with no delivery."""
    feeds = {
        "customers": read_dataset(spark, data_dir, "customer_feed"),
        "products": read_dataset(spark, data_dir, "product_feed"),
        "transactions": read_dataset(spark, data_dir, "transaction_feed"),
    }
    return feed_audits.delivery_calendar(feeds, FIRST_DELIVERY_DAY, LAST_DELIVERY_DAY)


MISSING_DELIVERIES_SQL = """
WITH arrivals AS (
    SELECT 'customers' AS feed, arrived_at::DATE AS delivery_date, file_id FROM customer_feed
    UNION ALL SELECT 'products', arrived_at::DATE, file_id FROM product_feed
    UNION ALL SELECT 'transactions', arrived_at::DATE, file_id FROM transaction_feed
),
expected AS (
    SELECT feed, DATE '2025-01-01' + unnest(range(31))::INTEGER AS delivery_date
    FROM (VALUES ('customers'), ('products'), ('transactions')) AS feeds(feed)
)
SELECT feed, delivery_date, count(DISTINCT file_id) AS file_count, count(file_id) AS row_count,
    row_count = 0 AS is_missing
FROM expected LEFT JOIN arrivals USING (feed, delivery_date) GROUP BY feed, delivery_date
"""
