"""Data quality audits of raw feeds: which rows a load would reject, drop or correct, and why."""

from collections.abc import Mapping
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.amounts import revenue, sum_or_zero
from tillwise.functions.dates import (
    ERA_THRESHOLD,
    day_of,
    date_range,
    in_period,
    parse_sale_timestamp,
    written_year,
)
from tillwise.functions.text import is_blank, is_email
from tillwise.operators.cleaning import drop_null_keys, fill_blank
from tillwise.operators.feeds import clean_amounts
from tillwise.schemas import RAW_TRANSACTIONS_SCHEMA


def count_missing_customer_values(customers: DataFrame) -> DataFrame:
    """Per file, count missing names and emails in rows with an id and report the first failed column."""
    has_id = F.col("customer_id").isNotNull()
    failed_column = "CASE WHEN missing_names > 0 THEN 'name' WHEN missing_emails > 0 THEN 'email' END"
    return (
        customers.groupBy("file_id")
        .agg(
            F.count("customer_id").alias("rows_checked"),
            F.count_if(has_id & is_blank("name")).alias("missing_names"),
            F.count_if(has_id & is_blank("email")).alias("missing_emails"),
        )
        .withColumn("failed_column", F.expr(failed_column))
    )


def find_duplicate_products(products: DataFrame) -> DataFrame:
    """Return the product ids duplicated within a file, with their number of distinct variants."""
    variants = (
        drop_null_keys(products, ["product_id"])
        .groupBy("file_id", "product_id", "product_name", "category")
        .agg(
            F.count("*").alias("rows"),
            F.min("row_id").alias("first"),
            F.max("row_id").alias("last"),
        )
    )
    return (
        variants.groupBy("file_id", "product_id")
        .agg(
            F.sum("rows").alias("occurrences"),
            F.count("*").alias("variants"),
            F.min("first").alias("first_row_id"),
            F.max("last").alias("last_row_id"),
        )
        .filter("occurrences > 1")
    )


def find_malformed_emails(customers: DataFrame) -> DataFrame:
    """Return the rows with a malformed email. Only those marked ``is_first_row`` fail a load."""
    customers_with_id = drop_null_keys(customers, ["customer_id"])
    is_malformed = ~is_blank("email") & ~is_email(F.col("email"))
    malformed_first_rows = (
        customers_with_id.groupBy("file_id", "customer_id")
        .agg(
            F.min("row_id").alias("row_id"),
            F.min_by(is_malformed, "row_id").alias("is_first_row"),
        )
        .filter("is_first_row")
        .drop("customer_id")
    )
    return (
        customers_with_id.filter(is_malformed)
        .join(malformed_first_rows, ["file_id", "row_id"], "left")
        .select("row_id", "file_id", "customer_id", "email", "is_first_row")
        .fillna({"is_first_row": False})
    )


def customer_cleaning_counts(customers: DataFrame) -> DataFrame:
    """Count each file's rows by cleaning outcome: null id, removed as a duplicate, or kept."""
    variants = customers.groupBy("file_id", "customer_id", "name", "email").agg(
        F.count("*").alias("rows"), F.min("row_id").alias("first_row_id")
    )
    counts_by_id = variants.groupBy("file_id", "customer_id").agg(
        F.sum("rows").alias("rows"),
        F.min_by("rows", "first_row_id").alias("like_first"),
    )
    has_id = F.col("customer_id").isNotNull()
    return counts_by_id.groupBy("file_id").agg(
        F.sum("rows").alias("rows_in"),
        sum_or_zero(F.when(~has_id, F.col("rows"))).alias("null_ids"),
        sum_or_zero(F.when(has_id, F.expr("rows - 1"))).alias("duplicates_removed"),
        sum_or_zero(F.when(has_id, F.expr("rows - like_first"))).alias(
            "conflicting_duplicates"
        ),
        F.count("customer_id").alias("rows_kept"),
    )


def date_coverage(transactions: DataFrame) -> DataFrame:
    """Count valid and distinct dates per file. A file passes if it has at least one valid date."""
    days = transactions.select(
        "file_id", parse_sale_timestamp(F.col("date")).cast("date").alias("day")
    )
    return days.groupBy("file_id").agg(
        F.count("*").alias("row_count"),
        F.count("day").alias("valid_dates"),
        F.count_distinct("day").alias("distinct_dates"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        F.expr("count(day) > 0 AS passed"),
    )


def profile_date_strings(transactions: DataFrame) -> DataFrame:
    """Return each distinct date string with its parsed timestamp, classification and row count."""
    date_text = F.col("date_text")
    kind = (
        F.when(is_blank("date_text"), "missing")
        .when(F.col("transaction_date").isNull(), "invalid")
        .when(written_year(date_text) > ERA_THRESHOLD, "buddhist")
        .otherwise("gregorian")
    )
    return (
        transactions.groupBy(F.col("date").alias("date_text"))
        .agg(F.count("*").alias("row_count"))
        .withColumn("transaction_date", parse_sale_timestamp(date_text))
        .select("date_text", "transaction_date", kind.alias("kind"), "row_count")
    )


def summarize_amount_corrections(transactions: DataFrame) -> DataFrame:
    """Count the amounts corrected by cleaning in each file, with the revenue before and after."""
    with_raw_amounts = transactions.selectExpr(
        "*", "quantity AS raw_quantity", "price AS raw_price"
    )
    return (
        clean_amounts(with_raw_amounts)
        .groupBy("file_id")
        .agg(
            F.count("*").alias("row_count"),
            F.expr("count_if(raw_price IS NULL) AS prices_filled"),
            F.expr("count_if(raw_price < 0) AS prices_clamped"),
            F.expr("count_if(raw_quantity < 0) AS quantities_clamped"),
            F.expr("count_if(raw_quantity IS NULL) AS quantities_missing"),
            F.expr("sum(raw_quantity * raw_price) AS raw_revenue"),
            F.sum(revenue()).alias("clean_revenue"),
        )
    )


def transactions_as_text(transactions: DataFrame) -> DataFrame:
    """Return the raw columns as non-null strings, with the number of blank values per row."""
    columns = RAW_TRANSACTIONS_SCHEMA.names
    blank_count = sum(is_blank(name).cast("long") for name in columns).alias(
        "blank_cells"
    )
    return fill_blank(transactions, columns).select("row_id", *columns, blank_count)


def delivery_calendar(
    feeds: Mapping[str, DataFrame], first_day: date, last_day: date
) -> DataFrame:
    """Count files and rows per feed and day, including days with no deliveries."""

    def get_arrivals(name: str, df: DataFrame) -> DataFrame:
        in_range = df.filter(
            in_period("arrived_at", first_day, last_day + timedelta(1))
        )
        date_spine = df.sparkSession.tvf.explode(date_range(first_day, last_day))
        return (
            in_range.select(day_of("arrived_at").alias("delivery_date"), "file_id")
            .unionByName(date_spine.toDF("delivery_date"), allowMissingColumns=True)
            .withColumn("feed", F.lit(name))
        )

    return (
        reduce(DataFrame.union, (get_arrivals(name, df) for name, df in feeds.items()))
        .groupBy("feed", "delivery_date")
        .agg(
            F.count_distinct("file_id").alias("file_count"),
            F.count("file_id").alias("row_count"),
        )
        .withColumn("is_missing", F.expr("row_count = 0"))
    )
