"""Revenue, recency and retention by customer.

Unless stated otherwise, sales with a null customer id are grouped as one additional customer.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.amounts import total_revenue
from tillwise.functions.dates import (
    calendar_days_since,
    elapsed_days_since,
    month_index,
    month_of,
)
from tillwise.functions.text import is_email, normalize_email
from tillwise.operators.cleaning import drop_null_keys
from tillwise.operators.components import find_component_roots
from tillwise.operators.dimensions import get_current_rows
from tillwise.operators.joins import join_lookup
from tillwise.operators.ranking import in_top_fraction, with_percent_rank
from tillwise.storage import materialize

TOP_FRACTION = 0.10
LAPSE_DAYS = 90


def customer_revenue(tx: DataFrame) -> DataFrame:
    """Return all-time revenue per customer."""
    return tx.groupBy("customer_id").agg(total_revenue())


def with_revenue_percent_rank(revenue: DataFrame) -> DataFrame:
    """Add ``rank_percentile`` to a materialized revenue table, from 0 (highest revenue) up to 1."""
    return with_percent_rank(revenue, "total_revenue", "rank_percentile")


def top_by_revenue(revenue: DataFrame, fraction: float = TOP_FRACTION) -> DataFrame:
    """Filter a materialized revenue table to percent ranks within ``fraction``, highest revenue first."""
    is_top = in_top_fraction(revenue, "total_revenue", fraction)
    return revenue.filter(is_top).orderBy(F.desc("total_revenue"), "customer_id")


def top_customers(tx: DataFrame, fraction: float = TOP_FRACTION) -> DataFrame:
    """Return the top customers by all-time revenue, including all ties at the cutoff."""
    return top_by_revenue(materialize(customer_revenue(tx)), fraction)


def customer_inactivity(tx: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return the latest purchase time and full 24-hour periods since, per non-null customer id."""
    latest = F.max("transaction_date")
    return (
        drop_null_keys(tx, ["customer_id"])
        .groupBy("customer_id")
        .agg(
            latest.alias("transaction_date"),
            elapsed_days_since(latest, as_of).alias("days_ago"),
        )
    )


def get_latest_transactions(tx: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return each customer's latest purchase timestamp, its date, and the calendar days since."""
    latest = F.max("transaction_date")
    return tx.groupBy("customer_id").agg(
        latest.alias("latest_transaction_date"),
        latest.cast("date").alias("latest_transaction_date_only"),
        calendar_days_since(latest, as_of).alias("days_ago"),
    )


def latest_purchase_lines(tx: DataFrame) -> DataFrame:
    """Return all line items at the latest purchase timestamp of each non-null customer id."""
    lines = drop_null_keys(tx, ["customer_id", "transaction_date"]).select(
        "customer_id", "transaction_date", "product_id", "quantity", "price"
    )
    latest = lines.groupBy("customer_id").agg(F.max("transaction_date").alias("latest"))
    joined = join_lookup(lines, latest, "customer_id")
    return joined.filter("transaction_date = latest").drop("latest")


def customer_overview(tx: DataFrame, customers: DataFrame) -> DataFrame:
    """Return contact details and purchase totals for all registered or purchasing customers."""
    purchases = (
        drop_null_keys(tx, ["customer_id"])
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("line_count"),
            total_revenue(),
            F.min("transaction_date").alias("first_purchase"),
            F.max("transaction_date").alias("last_purchase"),
        )
    )
    contacts = _get_current_contacts(customers).withColumn("is_registered", F.lit(True))
    status = (
        F.when(F.expr("line_count IS NULL"), "never_bought")
        .when(F.col("is_registered"), "buyer")
        .otherwise("unregistered")
    )
    return contacts.join(purchases, "customer_id", "full").select(
        "customer_id",
        "name",
        "email",
        status.alias("status"),
        F.zeroifnull("line_count").alias("line_count"),
        "total_revenue",
        "first_purchase",
        "last_purchase",
    )


def lapsed_top_customers(
    tx: DataFrame,
    customers: DataFrame,
    as_of: date | None = None,
    fraction: float = TOP_FRACTION,
    lapse_days: int = LAPSE_DAYS,
) -> DataFrame:
    """Return top customers inactive for more than ``lapse_days``, excluding null customer ids."""
    days_ago = calendar_days_since(F.max("transaction_date"), as_of).alias("days_ago")
    totals = materialize(tx.groupBy("customer_id").agg(total_revenue(), days_ago))
    is_top = in_top_fraction(totals, "total_revenue", fraction)
    is_lapsed = F.col("days_ago") > lapse_days
    lapsed = drop_null_keys(totals, ["customer_id"]).filter(is_top & is_lapsed)
    return lapsed.join(_get_current_contacts(customers), "customer_id", "left").select(
        "customer_id", "name", "email", "total_revenue", "days_ago"
    )


def cohort_retention(tx: DataFrame) -> DataFrame:
    """Return active customers and revenue by month of first purchase and months since."""
    # Both windows have one row per month, so partition size is bounded by the date range.
    activity = (
        drop_null_keys(tx, ["customer_id", "transaction_date"])
        .groupBy("customer_id", month_of().alias("month"))
        .agg(total_revenue())
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .withColumn("months_since", month_index("month") - month_index("cohort_month"))
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        activity.groupBy("cohort_month", "months_since")
        .agg(
            F.count("*").alias("active_customers"),
            F.sum("total_revenue").alias("total_revenue"),
        )
        .withColumn("cohort_size", cohort_size)
        .selectExpr(
            "cohort_month",
            "months_since",
            "active_customers",
            "cohort_size",
            "active_customers / cohort_size AS retention",
            "total_revenue",
        )
    )


def resolve_customer_identities(
    customers: DataFrame, max_accounts_per_email: int = 20
) -> DataFrame:
    """Group accounts that are linked, directly or transitively, by any email they have shared.

    Emails used by more than ``max_accounts_per_email`` accounts are ignored as placeholders.
    Each account is linked only to the lowest customer id with that email, not to every other one.
    """
    account_emails = (
        customers.select("customer_id", normalize_email(F.col("email")).alias("email"))
        .filter(is_email(F.col("email")))
        .distinct()
    )
    shared_emails = (
        account_emails.groupBy("email")
        .agg(F.count("*").alias("holders"), F.min("customer_id").alias("first_holder"))
        .filter(F.col("holders").between(2, max_accounts_per_email))
    )
    roots = find_component_roots(
        join_lookup(account_emails, shared_emails, "email"),
        "customer_id",
        "first_holder",
    )
    linked_accounts = roots.toDF("customer_id", "group_id")
    group_sizes = linked_accounts.groupBy("group_id").agg(
        F.expr("count(*) + 1 AS group_size")
    )
    accounts = (
        customers.select("customer_id")
        .distinct()
        .join(linked_accounts, "customer_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "customer_id"))
    )
    return join_lookup(accounts, group_sizes, "group_id", "left").selectExpr(
        "customer_id", "group_id", "coalesce(group_size, 1) AS group_size"
    )


def _get_current_contacts(customers: DataFrame) -> DataFrame:
    return get_current_rows(customers, "customer_id").select(
        "customer_id", "name", "email"
    )
