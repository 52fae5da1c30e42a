"""Fact table audits: orphan keys, late-arriving rows and duplicate file loads."""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.amounts import sum_or_zero, total_revenue
from tillwise.functions.dates import day_of, month_of
from tillwise.operators.joins import join_lookup
from tillwise.schemas import TRANSACTIONS_SCHEMA
from tillwise.storage import materialize


def file_totals(tx: DataFrame) -> DataFrame:
    """Return row count, quantity and revenue per file, to reconcile a load with its source files."""
    return tx.groupBy("file_id").agg(
        F.count("*").alias("row_count"),
        F.sum("quantity").alias("total_quantity"),
        total_revenue(),
    )


def compute_file_totals(
    tx: DataFrame, customers: DataFrame, products: DataFrame, dates: DataFrame
) -> DataFrame:
    """Count the fact rows with null, matched and orphan foreign keys for each dimension.

    The facts are aggregated by key first, so each join is one-to-one.
    """
    status = "CASE WHEN key IS NULL THEN 'null_key' WHEN is_known THEN 'matched' ELSE 'orphan' END"

    def check_foreign_key(
        dimension: str, fact_key: Column, dim_keys: DataFrame
    ) -> DataFrame:
        fact_totals = tx.groupBy(fact_key.alias("key")).agg(
            F.count("*").alias("rows"), total_revenue()
        )
        known_keys = dim_keys.toDF("key").distinct().withColumn("is_known", F.lit(True))
        return fact_totals.join(known_keys, "key", "left").selectExpr(
            f"'{dimension}' AS dimension",
            f"{status} AS status",
            "rows",
            "total_revenue",
        )

    return (
        check_foreign_key(
            "customer", F.col("customer_id"), customers.select("customer_id")
        )
        .union(
            check_foreign_key(
                "product", F.col("product_id"), products.select("product_id")
            )
        )
        .union(check_foreign_key("date", day_of(), dates.select(day_of("date"))))
        .groupBy("dimension", "status")
        .agg(
            F.sum("rows").alias("row_count"),
            F.expr("count_if(status != 'null_key') AS distinct_keys"),
            F.sum("total_revenue").alias("total_revenue"),
        )
    )


def count_orphan_keys(tx: DataFrame, allowed_delay: int = 1) -> DataFrame:
    """Summarize arrival delay in days per sale month, including the exact 99th percentile."""
    delay = F.datediff(day_of("arrived_at"), day_of()).cast("long")
    # The windows have one row per distinct delay, so partition size is bounded by the date range.
    month_window = Window.partitionBy("sale_month")
    histogram = (
        tx.filter("transaction_date IS NOT NULL")
        .groupBy(month_of().alias("sale_month"), delay.alias("delay"))
        .agg(F.count("*").alias("rows"), total_revenue())
        .withColumn("up_to", F.sum("rows").over(month_window.orderBy("delay")))
        .withColumn("whole", F.sum("rows").over(month_window))
    )
    is_late = F.col("delay") > allowed_delay
    return histogram.groupBy("sale_month").agg(
        F.sum("rows").alias("row_count"),
        sum_or_zero(F.when(is_late, F.col("rows"))).alias("late_rows"),
        F.expr("sum(if(delay < 0, rows, 0)) AS future_rows"),
        sum_or_zero(F.when(is_late, F.col("total_revenue"))).alias("late_revenue"),
        F.expr("min(delay) FILTER (WHERE 100 * up_to >= 99 * whole) AS p99_delay"),
        F.max("delay").alias("max_delay"),
    )


def summarize_late_arrivals(tx: DataFrame) -> DataFrame:
    """Return the files that duplicate an earlier file, ignoring row order.

    Files are matched by a sum of row hashes, which avoids a sort. Matches are then verified
    row by row, and in the unlikely case of a hash collision the search is retried with a new seed.
    """
    for seed in count():
        candidates = materialize(_find_files_with_equal_fingerprints(tx, seed))
        if _have_equal_rows(tx, candidates):
            return candidates.filter("file_id != original_file_id").drop("copies")


def _row_hash(seed: int) -> Column:
    # xxhash64 skips nulls, so also hash a null flag for each column.
    null_flags = [F.col(name).isNull() for name in TRANSACTIONS_SCHEMA.names]
    return F.xxhash64(F.lit(seed), *TRANSACTIONS_SCHEMA.names, *null_flags)


def _find_files_with_equal_fingerprints(tx: DataFrame, seed: int) -> DataFrame:
    """Map each file that shares a fingerprint, originals included, to its group's earliest file."""
    files = materialize(
        tx.groupBy("file_id").agg(
            F.sum(_row_hash(seed).cast("decimal(28,0)")).alias("fingerprint"),
            F.min("arrived_at").alias("arrived_at"),
            F.count("*").alias("row_count"),
            total_revenue(),
        )
    )
    originals = (
        files.groupBy("fingerprint")
        .agg(
            F.min(F.struct("arrived_at", "file_id"))["file_id"].alias(
                "original_file_id"
            ),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    return join_lookup(files, originals, "fingerprint").select(
        "file_id", "original_file_id", "row_count", "total_revenue", "copies"
    )


def _have_equal_rows(tx: DataFrame, candidates: DataFrame) -> bool:
    """Return whether each distinct row occurs equally often in every file of its group."""
    group_keys = ["original_file_id", "copies", *TRANSACTIONS_SCHEMA.names]
    differences = (
        join_lookup(
            tx, candidates.select("file_id", "original_file_id", "copies"), "file_id"
        )
        .groupBy(*group_keys, "file_id")
        .count()
        .groupBy(*group_keys)
        .agg(F.expr("count(*) != copies OR min(count) != max(count) AS differs"))
    )
    return not differences.agg(F.max("differs")).first()[0]
