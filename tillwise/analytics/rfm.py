"""Recency, frequency and monetary value (RFM) per customer.

Recency is the calendar days since the last purchase, frequency the number of distinct purchase
days, and monetary value the total revenue. Sales with a null customer id count as one customer.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.amounts import revenue
from tillwise.functions.dates import (
    calendar_day,
    calendar_days_since,
    day_of,
    in_period,
)
from tillwise.operators.ranking import quantile_score
from tillwise.session import run_concurrently

RFM_FEATURES = ("recency", "frequency", "monetary")


def rfm_features(tx: DataFrame, as_of: date | None = None) -> DataFrame:
    """Compute each customer's RFM features, measuring recency relative to ``as_of``."""
    return tx.groupBy("customer_id").agg(
        calendar_days_since(F.max("transaction_date"), as_of).alias("recency"),
        F.size(purchase_days()).cast("long").alias("frequency"),
        F.sum(revenue()).alias("monetary"),
    )


def purchase_days() -> Column:
    """Collect distinct purchase dates. The set is bounded by the date range, not the row count."""
    return F.collect_set(day_of())


def aggregate_purchase_state(tx: DataFrame) -> DataFrame:
    """Aggregate the per-customer state for incremental RFM updates. Also supports streaming."""
    return tx.groupBy("customer_id").agg(
        purchase_days().alias("purchase_days"),
        F.sum(revenue()).alias("monetary"),
        F.max("transaction_date").alias("latest_transaction_date"),
    )


def merge_purchase_states(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge the purchase states of two batches, deduplicating purchase dates."""
    return (
        left.unionByName(right)
        .groupBy("customer_id")
        .agg(
            F.array_distinct(F.flatten(F.collect_list("purchase_days"))).alias(
                "purchase_days"
            ),
            F.sum("monetary").alias("monetary"),
            F.max("latest_transaction_date").alias("latest_transaction_date"),
        )
    )


def features_from_state(state: DataFrame, as_of: date | None = None) -> DataFrame:
    """Derive RFM features and the latest purchase time from ``aggregate_purchase_state`` output."""
    return state.select(
        "customer_id",
        calendar_days_since(F.col("latest_transaction_date"), as_of).alias("recency"),
        F.size("purchase_days").cast("long").alias("frequency"),
        "monetary",
        "latest_transaction_date",
    )


def compute_rfm_scores(features: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Score each feature of a materialized table from 1 (worst) to ``num_buckets`` (best)."""
    rank_exprs = [-F.col("recency"), F.col("frequency"), F.col("monetary")]
    scores = run_concurrently(
        features.sparkSession,
        lambda expr: quantile_score(features, expr, num_buckets),
        rank_exprs,
    )
    return features.select(
        "customer_id",
        *(score.alias(f"{name}_score") for name, score in zip(RFM_FEATURES, scores)),
    )


def monthly_snapshot_dates(year: int) -> list[date]:
    """Return the day after each month end of ``year``."""
    return [date(year + month // 12, month % 12 + 1, 1) for month in range(1, 13)]


def build_rfm_snapshots(tx: DataFrame, snapshot_dates: Sequence[date]) -> DataFrame:
    """Compute RFM features as of the start of each snapshot date in a single scan of ``tx``.

    Each sale is aggregated once, into the first snapshot that includes it. Later snapshots are
    derived from running totals over each customer's few aggregated rows.
    """
    snapshot_dates = sorted(set(snapshot_dates))
    first_snapshot_index = F.coalesce(
        *(
            F.when(in_period("transaction_date", None, day), i)
            for i, day in enumerate(snapshot_dates)
        )
    )
    # Purchase dates are stored as bitmaps, 64 days per row, which aggregate faster than a set.
    epoch_day = "unix_date(date(transaction_date))"
    increments = (
        tx.filter(in_period("transaction_date", None, snapshot_dates[-1]))
        .groupBy(
            "customer_id",
            first_snapshot_index.alias("step"),
            F.expr(f"{epoch_day} >> 6"),
        )
        .agg(
            F.max(day_of()).alias("last_day"),
            F.expr(f"bit_count(bit_or(1L << pmod({epoch_day}, 64))) AS frequency"),
            F.sum(revenue()).alias("monetary"),
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy("step")
    running_totals = increments.withColumns(
        {
            "last_day": F.max("last_day").over(customer_window),
            "frequency": F.sum("frequency").over(customer_window),
            "monetary": F.sum("monetary").over(customer_window),
            "next_step": F.lead("step", default=len(snapshot_dates)).over(
                customer_window
            ),
        }
    )
    all_dates = F.array(*map(calendar_day, snapshot_dates))
    effective_dates = F.slice(all_dates, F.expr("step + 1"), F.expr("next_step - step"))
    return running_totals.withColumn("as_of", F.explode(effective_dates)).selectExpr(
        "as_of",
        "customer_id",
        "bigint(datediff(as_of, last_day)) AS recency",
        *RFM_FEATURES[1:],
    )
