"""Individual load and report steps, each run in isolation to show its effect on a table."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.analytics import products
from tillwise.operators import cleaning, dimensions, feeds, gates, ranking
from tillwise.queries import shared_sql as sql
from tillwise.queries.loads import DATE_DIM_LOAD_SQL
from tillwise.queries.period import YEAR
from tillwise.schemas import DIM_PRODUCTS, FACT_TRANSACTIONS, PRODUCT_FEED
from tillwise.sources.datasets import read_dataset, read_facts
from tillwise.sources.warehouse import Warehouse


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop customer feed rows with a null customer ID."""
    return cleaning.drop_null_keys(
        read_dataset(spark, data_dir, "customer_feed"), ["customer_id"]
    )


DROP_NULL_KEYS_SQL = "SELECT * FROM customer_feed WHERE customer_id IS NOT NULL"


def drop_empty_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop customer feed rows whose email, used here as the key, is an empty string."""
    return cleaning.drop_empty_keys(
        read_dataset(spark, data_dir, "customer_feed"), "email"
    )


DROP_EMPTY_KEYS_SQL = "SELECT * FROM customer_feed WHERE email IS DISTINCT FROM ''"


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing names and categories in the product feed with defaults."""
    raw_df = read_dataset(spark, data_dir, "product_feed")
    return cleaning.fill_defaults(raw_df, feeds.PRODUCT_DEFAULTS)


FILL_DEFAULTS_SQL = f"SELECT * REPLACE ({sql.FILLED_PRODUCT_DETAILS}) FROM product_feed"


def fill_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null prices in the transaction feed with 0."""
    return cleaning.fill_zero(
        read_dataset(spark, data_dir, "transaction_feed"), ["price"]
    )


FILL_ZERO_SQL = "SELECT * REPLACE (coalesce(price, 0) AS price) FROM transaction_feed"


def clamp_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp negative quantities and prices in the transaction feed to 0."""
    raw_df = read_dataset(spark, data_dir, "transaction_feed")
    return cleaning.clamp_non_negative(raw_df, ["quantity", "price"])


CLAMP_NON_NEGATIVE_SQL = """
SELECT * REPLACE (if(quantity < 0, 0, quantity) AS quantity, if(price < 0, 0, price) AS price)
FROM transaction_feed
"""


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse Gregorian and Buddhist Era date strings in the transaction feed into timestamps."""
    return cleaning.normalize_timestamps(
        read_dataset(spark, data_dir, "transaction_feed"), "date"
    )


NORMALIZE_TIMESTAMPS_SQL = f"""
WITH {sql.CLEAN_FEED}
SELECT * EXCLUDE (written_year, transaction_date) REPLACE (transaction_date AS date) FROM dated
"""


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each feed file by customer ID, keeping the first row."""
    customers_df = drop_null_keys(spark, data_dir)
    return cleaning.dedup_keep_first(
        customers_df, ["file_id", "customer_id"], ["row_id"]
    )


DEDUP_KEEP_FIRST_SQL = f"WITH {sql.ACCEPTED_CUSTOMERS} SELECT * FROM first_rows"


def cleaning_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows removed by deduplication across the entire customer feed."""
    return gates.cleaning_counts(
        drop_null_keys(spark, data_dir), dedup_keep_first(spark, data_dir)
    )


CLEANING_COUNTS_SQL = """
SELECT count(*) AS rows_before, count(DISTINCT (file_id, customer_id)) AS rows_after,
    rows_before - rows_after AS rows_removed
FROM customer_feed WHERE customer_id IS NOT NULL
"""


def check_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing IDs, names and emails across the entire customer feed."""
    raw_df = read_dataset(spark, data_dir, "customer_feed")
    return gates.check_required(raw_df, ["customer_id", "name", "email"])


CHECK_REQUIRED_SQL = """
SELECT 'required' AS rule, unnest(['customer_id', 'name', 'email']) AS "column",
    count(*) - unnest([count(customer_id), count(nullif(name, '')), count(nullif(email, ''))])
        AS violations
FROM customer_feed
"""


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicated IDs in the product dimension, which would cause join fan-out."""
    return gates.check_unique(
        read_dataset(spark, data_dir, DIM_PRODUCTS), ["product_id"]
    )


CHECK_UNIQUE_SQL = """
SELECT 'unique' AS rule, 'product_id' AS "column", count(*) AS violations
FROM (SELECT product_id FROM dim_products GROUP BY product_id HAVING count(*) > 1)
"""


def check_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed email addresses across the entire customer feed."""
    return gates.check_email(read_dataset(spark, data_dir, "customer_feed"))


CHECK_EMAIL_SQL = f"""
SELECT 'email_format' AS rule, 'email' AS "column", count(*) AS violations
FROM customer_feed WHERE NOT {sql.IS_EMAIL}
"""


def check_populated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the transaction feed as a whole has at least one valid date."""
    return gates.check_populated(
        clean_transactions(spark, data_dir), "transaction_date"
    )


CHECK_POPULATED_SQL = f"""
WITH {sql.CLEAN_FEED}
SELECT 'populated' AS rule, 'transaction_date' AS "column",
    (count(transaction_date) = 0)::BIGINT AS violations
FROM clean_feed
"""


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the transaction feed using the same rules as the load."""
    return feeds.clean_transactions(read_dataset(spark, data_dir, "transaction_feed"))


CLEAN_TRANSACTIONS_SQL = f"""
WITH {sql.CLEAN_FEED}
SELECT row_id, c.file_id, arrived_at, c.* EXCLUDE (row_id, file_id)
FROM clean_feed c JOIN transaction_feed USING (row_id)
"""


def distinct_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct transaction dates in the fact table."""
    return dimensions.distinct_dates(read_facts(spark, data_dir))


DISTINCT_DATES_SQL = """
SELECT DISTINCT transaction_date::DATE AS date FROM fact_transactions WHERE date IS NOT NULL
"""


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the transaction feed without writing it to the warehouse."""
    return dimensions.date_dimension(clean_transactions(spark, data_dir))


DATE_DIMENSION_SQL = DATE_DIM_LOAD_SQL


def running_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive row numbers, in feed order, to customer rows with a non-null ID."""
    return ranking.running_number(
        drop_null_keys(spark, data_dir), "row_id", "row_number"
    )


RUNNING_NUMBER_SQL = f"""
SELECT *, row_number() OVER (ORDER BY row_id) AS row_number FROM ({DROP_NULL_KEYS_SQL})
"""


def filter_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter line items to the reporting year."""
    return products.filter_by_year(read_facts(spark, data_dir), year=YEAR)


_FACT_COLUMNS = (
    "customer_id, product_id, quantity, price, transaction_date, file_id, arrived_at"
)
FILTER_YEAR_SQL = f"""
SELECT {_FACT_COLUMNS} FROM fact_transactions WHERE year(transaction_date) = 2024
"""


def line_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line item with its revenue."""
    return products.line_revenue(read_facts(spark, data_dir))


LINE_REVENUE_SQL = f"""
SELECT {_FACT_COLUMNS}, (quantity * price)::DECIMAL(38, 2) AS line_revenue FROM fact_transactions
"""


def append_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append raw products with a non-null ID to a copy of their table, enforcing its schema."""
    warehouse = Warehouse.scratch(spark)
    schema = PRODUCT_FEED.table_schema
    warehouse.append(DIM_PRODUCTS, read_dataset(spark, data_dir, DIM_PRODUCTS), schema)
    raw_df = read_dataset(spark, data_dir, "product_feed")
    return warehouse.append(
        DIM_PRODUCTS, cleaning.drop_null_keys(raw_df, ["product_id"]), schema
    )


APPEND_TABLE_SQL = """
SELECT product_id, product_name, category, file_id, arrived_at
FROM (SELECT * FROM dim_products UNION ALL BY NAME SELECT * FROM product_feed)
WHERE product_id IS NOT NULL
"""


def append_table_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append cleaned transactions to a copy of the fact table; schema evolution adds ``row_id``."""
    warehouse = Warehouse.scratch(spark)
    warehouse.append(FACT_TRANSACTIONS, read_facts(spark, data_dir))
    return warehouse.append(FACT_TRANSACTIONS, clean_transactions(spark, data_dir))


APPEND_TABLE_INFERRED_SQL = f"""
SELECT {_FACT_COLUMNS} FROM fact_transactions UNION ALL BY NAME ({CLEAN_TRANSACTIONS_SQL})
"""
