"""Approximate, sketch-based reports for tables where exact computation is too expensive."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.analytics.customers import TOP_FRACTION
from tillwise.analytics.rfm import RFM_FEATURES
from tillwise.functions.dates import day_of, date_range, in_period
from tillwise.operators.cleaning import drop_null_keys

PERCENTILES = (10, 25, 50, 75, 90, 99)

# The relative rank error of a quantile estimate is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# 2**14 registers give a standard error of 0.8% in sketches of at most 16 KB.
HLL_LOG_REGISTERS = 14

# A frequent-items sketch's count error is at most this factor times (rows / tracked items).
FREQUENT_ITEMS_ERROR = 3.5

# Per-partition sketches are merged into this many groups before the final merge.
MERGE_GROUPS = 512


def approx_top_by_revenue(
    revenue: DataFrame, fraction: float = TOP_FRACTION
) -> DataFrame:
    """Return rows of a materialized revenue table that meet an approximate cutoff, including ties."""
    sort_key = F.coalesce(-F.col("total_revenue").cast("double"), F.lit(float("inf")))
    cutoff = revenue.agg(
        F.percentile_approx(sort_key, fraction, QUANTILE_ACCURACY)
    ).first()[0]
    return revenue.filter(sort_key <= F.lit(cutoff))


def approx_feature_quantiles(
    features: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of the three RFM features in one pass. Nulls are skipped."""
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = features.agg(
        *(
            F.percentile_approx(
                F.col(name).cast("double"), probabilities, QUANTILE_ACCURACY
            ).alias(name)
            for name in RFM_FEATURES
        )
    )
    return (
        estimates.unpivot([], list(RFM_FEATURES), "feature", "estimates")
        .select(
            "*", F.posexplode(F.lit(list(percentiles))).alias("index", "percentile")
        )
        .selectExpr(
            "feature",
            "bigint(percentile) AS percentile",
            "estimates[index] AS estimate",
        )
    )


def approx_active_customers(
    tx: DataFrame, first_day: date, last_day: date, window_days: int = 30
) -> DataFrame:
    """Estimate distinct customers per day and over a trailing window of ``window_days``.

    Sales are scanned once to build one HLL sketch per day. Only sketches are exploded into windows.
    """
    start = first_day - timedelta(window_days - 1)
    end = last_day + timedelta(1)
    daily_sketches = (
        drop_null_keys(tx, ["customer_id"])
        .filter(in_period("transaction_date", start, end))
        .groupBy(day_of().alias("day"))
        .agg(F.hll_sketch_agg("customer_id", HLL_LOG_REGISTERS).alias("buyers"))
    )
    window_ends = F.sequence("day", F.date_add("day", window_days - 1))
    daily_estimate = F.when(F.expr("day = sale_date"), F.hll_sketch_estimate("buyers"))
    estimates = (
        daily_sketches.withColumn("sale_date", F.explode(window_ends))
        .groupBy("sale_date")
        .agg(
            F.max(daily_estimate).alias("customers_day"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias(
                f"customers_{window_days}_days"
            ),
        )
    )
    date_spine = tx.sparkSession.tvf.explode(date_range(first_day, last_day)).toDF(
        "sale_date"
    )
    return date_spine.join(estimates, "sale_date", "left").fillna(0)


def approx_best_sellers(
    tx: DataFrame, guaranteed_share: float = 0.002, min_share: float = 0.001
) -> DataFrame:
    """Find the products with the most line items, in one pass and without a counter per product.

    Every product with at least ``guaranteed_share`` of the lines is reported, and none with less
    than ``min_share``. The count error is less than half the gap between the two thresholds.
    """
    max_items_tracked = (
        int(2 * FREQUENT_ITEMS_ERROR / (guaranteed_share - min_share)) + 1
    )
    top_k = int(1 / min_share) + 1
    sketches = (
        drop_null_keys(tx, ["product_id"])
        .groupBy(F.spark_partition_id() % MERGE_GROUPS)
        .agg(
            F.expr(
                f"approx_top_k_accumulate(product_id, {max_items_tracked}) AS sketch"
            ),
            F.count("*").alias("lines"),
        )
    )
    # Group by a constant so that empty input yields no rows; merging zero sketches would fail.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.sum("lines").alias("lines"),
    )
    return (
        merged.selectExpr("lines", f"inline(approx_top_k_estimate(sketch, {top_k}))")
        .filter(F.col("count") >= F.col("lines") * (guaranteed_share + min_share) / 2)
        .selectExpr("item AS product_id", "count AS estimated_lines")
    )
