"""Approximate reports with bounded error."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.analytics import estimates
from tillwise.analytics.customers import customer_revenue
from tillwise.analytics.rfm import rfm_features
from tillwise.queries.period import FIRST_DAY, LAST_DAY, REPORTING_DAY
from tillwise.sources.datasets import read_facts
from tillwise.storage import materialize


def approx_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10% of customers using an approximate revenue threshold."""
    revenue_df = materialize(customer_revenue(read_facts(spark, data_dir)))
    return estimates.approx_top_by_revenue(revenue_df)


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing 30-day distinct customer counts for each day of the year."""
    return estimates.approx_active_customers(
        read_facts(spark, data_dir), FIRST_DAY, LAST_DAY
    )


def approx_rfm_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of recency, frequency and monetary value."""
    features_df = rfm_features(read_facts(spark, data_dir), REPORTING_DAY)
    return estimates.approx_feature_quantiles(features_df)


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products with the most line items, with approximate counts."""
    return estimates.approx_best_sellers(read_facts(spark, data_dir))
