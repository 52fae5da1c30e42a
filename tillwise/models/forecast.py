"""Daily revenue forecasts per category, computed as a product of three medians.

Daily revenue for a single category is noisy, so weekly seasonality and the revenue level are
estimated across all categories, then scaled by each category's median share. Medians are robust
to promotions and replayed files, and they minimise the absolute error. Because revenue is skewed,
the forecasts represent typical days, and their sum is somewhat below the expected total.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.analytics.products import daily_category_revenue
from tillwise.functions.dates import calendar_day, date_range, in_period
from tillwise.storage import materialize

HORIZON_DAYS = 28

# The history is split into periods, each with its own level. The latest level is carried forward.
NUM_PERIODS = 4
PERIOD_DAYS = 56


def forecast_category_revenue(
    tx: DataFrame,
    products: DataFrame,
    forecast_start: date,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Forecast daily revenue from ``forecast_start`` for each current category with prior sales.

    Only earlier sales are used. Actual revenue is returned alongside the forecast for evaluation.
    """
    history_start = forecast_start - timedelta(NUM_PERIODS * PERIOD_DAYS)
    forecast_end = forecast_start + timedelta(horizon_days)
    daily_revenue = daily_category_revenue(
        tx.filter(in_period("transaction_date", None, forecast_end)), products
    )
    is_past = F.col("sale_date") < calendar_day(forecast_start)
    recent_entry = F.when(
        F.col("sale_date") >= calendar_day(history_start),
        F.struct("sale_date", "revenue"),
    )
    daily_series = materialize(
        daily_revenue.groupBy("category")
        .agg(
            F.min("sale_date").alias("opened"),
            F.collect_list(recent_entry).alias("sales"),
        )
        .filter(F.col("opened") < calendar_day(forecast_start))
        .withColumn("by_day", F.map_from_entries("sales"))
        .withColumn(
            "sale_date",
            F.explode(date_range(history_start, forecast_end - timedelta(1))),
        )
        .filter("sale_date >= opened")
        .selectExpr(
            "category", "sale_date", "coalesce(by_day[sale_date], 0) AS actual_revenue"
        )
    )
    share = F.when(is_past, F.expr("try_divide(double(actual_revenue), trade)"))
    forecast = F.median(share).over(Window.partitionBy("category")) * F.col("trade")
    # The broadcast and each window partition hold at most one row per day of history and horizon.
    return (
        daily_series.join(
            F.broadcast(_estimate_baseline_revenue(daily_series, forecast_start)),
            "sale_date",
        )
        .select(
            *daily_series.columns,
            F.greatest(forecast, F.lit(0.0)).alias("forecast_revenue")
        )
        .filter(~is_past)
    )


def _estimate_baseline_revenue(
    daily_series: DataFrame, forecast_start: date
) -> DataFrame:
    """Estimate each past and future day's total as its weekday median times its period's level.

    Days with zero total revenue are treated as missing data.
    """
    age_days = F.datediff(calendar_day(forecast_start), "sale_date")
    period_window = Window.partitionBy(
        F.greatest(F.floor((age_days - 1) / PERIOD_DAYS), F.lit(0))
    )
    return (
        daily_series.groupBy("sale_date")
        .agg(
            F.sum(F.when(age_days > 0, F.col("actual_revenue")))
            .cast("double")
            .alias("total")
        )
        .withColumn("total", F.nullifzero("total"))
        .withColumn(
            "usual", F.median("total").over(Window.partitionBy(F.weekday("sale_date")))
        )
        .withColumn(
            "level", F.median(F.try_divide("total", "usual")).over(period_window)
        )
        .selectExpr("sale_date", "usual * level AS trade")
    )
