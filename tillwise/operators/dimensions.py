"""Building and reading the customer, product and date dimensions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import day_of
from tillwise.operators.cleaning import dedup_keep_last
from tillwise.operators.gates import check_populated, raise_on_violations
from tillwise.storage import materialize

# Sort columns that determine which delivery is the latest.
DELIVERY_ORDER = ("arrived_at", "file_id")


def get_current_rows(dimension_df: DataFrame, key: str) -> DataFrame:
    """Return the most recently delivered row for each key in an append-only dimension."""
    return dedup_keep_last(dimension_df, [key], DELIVERY_ORDER)


def merge_current(
    target_df: DataFrame, source_df: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Upsert source rows into a target table that has one row per key.

    The latest source row for a key is used unless the target row arrived later, so replaying old
    files is safe. ``outcome`` records whether the key was ``inserted``, ``updated`` in any of its
    ``attributes``, or left ``unchanged``.
    """
    row = F.struct(F.struct(*attributes).alias("details"), "arrived_at")
    existing_df = target_df.select(key, row.alias("stored"))
    incoming_df = get_current_rows(source_df, key).select(key, row.alias("offered"))
    keep_existing = F.expr("offered IS NULL OR stored.arrived_at > offered.arrived_at")
    outcome = (
        F.when(F.expr("stored IS NULL"), "inserted")
        .when(F.expr("winner.details IS DISTINCT FROM stored.details"), "updated")
        .otherwise("unchanged")
    )
    return (
        existing_df.join(incoming_df, key, "full")
        .withColumn(
            "winner", F.when(keep_existing, F.col("stored")).otherwise(F.col("offered"))
        )
        .select(key, "winner.details.*", "winner.arrived_at", outcome.alias("outcome"))
    )


def distinct_dates(df: DataFrame, col: str = "transaction_date") -> DataFrame:
    """Return the distinct non-null calendar dates of a timestamp column, as ``date``."""
    # A filter on the date would be pushed below the aggregation and parse date strings twice.
    date_counts = (
        df.select(day_of(col).alias("date"))
        .groupBy("date")
        .agg(F.count("date").alias("dated"))
    )
    return date_counts.filter("dated > 0").drop("dated")


def get_sale_dates(tx: DataFrame) -> DataFrame:
    """Materialize and return the distinct sale dates; raise ``ValidationError`` if none exist."""
    dates = (
        materialize(distinct_dates(tx))
        if "transaction_date" in tx.columns
        else tx.select()
    )
    raise_on_violations(
        check_populated(
            dates.withColumnRenamed("date", "transaction_date"), "transaction_date"
        )
    )
    return dates


def date_dimension(tx: DataFrame) -> DataFrame:
    """Build one dimension row per sale date; raise ``ValidationError`` if none exist."""
    return build_date_rows(get_sale_dates(tx))


def rebuild_date_dimension(existing_df: DataFrame, tx: DataFrame) -> DataFrame:
    """Rebuild the dimension from existing dates and sale dates, reassigning all ids.

    ``stored_rows`` is the number of rows each date had before the rebuild.
    """
    existing_dates = existing_df.select(
        day_of("date").alias("date"), F.lit(True).alias("is_stored")
    )
    sale_dates = tx.select(day_of().alias("date"), F.lit(False).alias("is_stored"))
    dates = (
        existing_dates.union(sale_dates)
        .filter("date IS NOT NULL")
        .groupBy("date")
        .agg(F.count_if("is_stored").alias("stored_rows"))
    )
    return build_date_rows(dates)


def build_date_rows(
    dates: DataFrame, start_id: int = 1, order_by: Sequence[str] = ()
) -> DataFrame:
    """Build dimension rows from distinct dates, assigning ids by ``order_by`` and then by date.

    The number of calendar dates is small, so a single-partition window is safe.
    """
    date_id = F.row_number().over(Window.orderBy(*order_by, "date")).cast("long") + (
        start_id - 1
    )
    return dates.withColumn("date_id", date_id).selectExpr(
        "date_id",
        "CAST(date AS TIMESTAMP_NTZ) AS date",
        "bigint(day(date)) AS day",
        "bigint(month(date)) AS month",
        "bigint(year(date)) AS year",
        *(name for name in dates.columns if name != "date"),
    )
