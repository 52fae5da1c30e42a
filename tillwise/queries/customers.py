"""Customer-level reports."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.analytics import customers
from tillwise.plans import reports
from tillwise.queries import shared_sql as sql
from tillwise.queries.period import REPORTING_DAY
from tillwise.schemas import DIM_CUSTOMERS, FACT_TRANSACTIONS
from tillwise.sources.datasets import dataset_path, read_dataset, read_facts
from tillwise.sources.warehouse import Warehouse


def customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the table of lifetime revenue per customer."""
    warehouse = Warehouse.scratch(spark)
    warehouse.attach(
        FACT_TRANSACTIONS, dataset_path(spark, data_dir, FACT_TRANSACTIONS)
    )
    return reports.create_customer_revenue(warehouse)


CUSTOMER_REVENUE_SQL = (
    f"WITH {sql.RANKED_CUSTOMERS} SELECT customer_id, total_revenue FROM ranked"
)


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10% of customers by lifetime revenue, in descending order."""
    return customers.top_by_revenue(customer_revenue(spark, data_dir))


TOP_CUSTOMERS_SQL = f"{CUSTOMER_REVENUE_SQL} WHERE rank_percentile <= 0.1"


def revenue_percent_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's exact percent rank by revenue."""
    return customers.with_revenue_percent_rank(customer_revenue(spark, data_dir))


REVENUE_PERCENT_RANK_SQL = (
    f"WITH {sql.RANKED_CUSTOMERS} SELECT * EXCLUDE (latest) FROM ranked"
)


def latest_transaction_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the table of each customer's latest transaction date and calendar days since."""
    transactions_df = read_facts(spark, data_dir)
    return reports.replace_latest_transactions(
        transactions_df, Warehouse.scratch(spark), REPORTING_DAY
    )


LATEST_TRANSACTION_PER_CUSTOMER_SQL = f"""
WITH {sql.RANKED_CUSTOMERS}
SELECT customer_id, latest AS latest_transaction_date, latest::DATE AS latest_transaction_date_only,
    DATE '2025-01-01' - latest::DATE AS days_ago
FROM ranked
"""


def latest_purchase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all line items from each customer's latest transaction."""
    return customers.latest_purchase_lines(read_facts(spark, data_dir))


LATEST_PURCHASE_LINES_SQL = """
SELECT customer_id, transaction_date, product_id, quantity, price
FROM fact_transactions WHERE customer_id IS NOT NULL
QUALIFY transaction_date = max(transaction_date) OVER (PARTITION BY customer_id)
"""


def customer_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per customer, including those who are unregistered or have no purchases."""
    customers_df = read_dataset(spark, data_dir, DIM_CUSTOMERS)
    return customers.customer_overview(read_facts(spark, data_dir), customers_df)


CUSTOMER_OVERVIEW_SQL = f"""
WITH {sql.CURRENT_CUSTOMERS}
SELECT coalesce(c.customer_id, t.customer_id) AS customer_id, name, email,
    CASE WHEN t.customer_id IS NULL THEN 'never_bought'
        WHEN c.customer_id IS NULL THEN 'unregistered' ELSE 'buyer' END AS status,
    count(t.customer_id) AS line_count, sum(quantity * price) AS total_revenue,
    min(transaction_date) AS first_purchase, max(transaction_date) AS last_purchase
FROM current_customers c FULL JOIN fact_transactions t ON c.customer_id = t.customer_id
WHERE coalesce(c.customer_id, t.customer_id) IS NOT NULL GROUP BY ALL
"""


def lapsed_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the win-back list: top customers whose last purchase was more than 90 days ago."""
    customers_df = read_dataset(spark, data_dir, DIM_CUSTOMERS)
    return customers.lapsed_top_customers(
        read_facts(spark, data_dir), customers_df, REPORTING_DAY
    )


LAPSED_TOP_CUSTOMERS_SQL = f"""
WITH {sql.RANKED_CUSTOMERS}, {sql.CURRENT_CUSTOMERS}
SELECT customer_id, name, email, total_revenue, DATE '2025-01-01' - latest::DATE AS days_ago
FROM ranked LEFT JOIN current_customers USING (customer_id)
WHERE rank_percentile <= 0.1 AND days_ago > 90 AND customer_id IS NOT NULL
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer retention and revenue by cohort (month of first purchase)."""
    return customers.cohort_retention(read_facts(spark, data_dir))


COHORT_RETENTION_SQL = """
WITH sales AS (
    SELECT *, date_trunc('month', min(transaction_date) OVER (PARTITION BY customer_id))::DATE
        AS cohort_month
    FROM fact_transactions WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
),
cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM sales GROUP BY 1)
SELECT cohort_month, datediff('month', cohort_month, transaction_date::DATE) AS months_since,
    count(DISTINCT customer_id) AS active_customers, cohort_size,
    active_customers / cohort_size AS retention, sum(quantity * price) AS total_revenue
FROM sales JOIN cohorts USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size
"""


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that are linked, directly or transitively, by a shared email."""
    return customers.resolve_customer_identities(
        read_dataset(spark, data_dir, DIM_CUSTOMERS)
    )


CUSTOMER_IDENTITY_GROUPS_SQL = f"""
WITH RECURSIVE holdings AS (
    SELECT * FROM (
        SELECT DISTINCT customer_id, translate(trim(email, ' '),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS email
        FROM dim_customers)
    WHERE {sql.IS_EMAIL} QUALIFY count(*) OVER (PARTITION BY email) <= 20
),
links AS (
    SELECT DISTINCT a.customer_id AS reached, b.customer_id AS onward
    FROM holdings a JOIN holdings b USING (email)
),
reach AS (
    SELECT customer_id, customer_id AS reached FROM dim_customers
    UNION SELECT customer_id, onward FROM reach JOIN links USING (reached)
)
SELECT customer_id, min(reached) AS group_id,
    count(*) OVER (PARTITION BY min(reached)) AS group_size
FROM reach GROUP BY customer_id
"""
