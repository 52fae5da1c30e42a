"""Segment profiling and evaluation. ``segments`` is a feature table with ``rfm_cluster``."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.analytics.products import (
    REPORT_YEAR,
    filter_by_year,
    with_current_product,
)
from tillwise.analytics.rfm import RFM_FEATURES, build_rfm_snapshots
from tillwise.functions.amounts import total_revenue
from tillwise.functions.dates import calendar_day
from tillwise.models.segment_model import COORDINATES, SegmentModel, assign_segments
from tillwise.operators.cleaning import drop_null_keys
from tillwise.storage import create_literal_df

_CENTRE_SCHEMA = (
    "k long, rfm_cluster long, recency double, frequency double, monetary double"
)


def segment_profile(segments: DataFrame) -> DataFrame:
    """Return each segment's average unscaled features and customer count, ordered by segment."""
    averages = (
        F.avg(F.col(name).cast("double")).alias(f"avg_{name}") for name in RFM_FEATURES
    )
    profile = segments.groupBy("rfm_cluster").agg(
        *averages, F.count("*").alias("customer_count")
    )
    return profile.orderBy("rfm_cluster")


def centre_table(spark: SparkSession, models: Sequence[SegmentModel]) -> DataFrame:
    """Return one row per model and cluster centre, with the model's cluster count as ``k``."""
    rows = [
        {
            "k": len(model.centres),
            "rfm_cluster": cluster_id,
            **dict(zip(RFM_FEATURES, centre)),
        }
        for model in models
        for cluster_id, centre in enumerate(model.centres, 1)
    ]
    return create_literal_df(spark, rows, _CENTRE_SCHEMA)


def segment_costs(models: Sequence[SegmentModel], features: DataFrame) -> DataFrame:
    """Return cluster centres, sizes and sums of squared distances for models of distinct ``k``."""
    centres = centre_table(features.sparkSession, models)
    if not models:
        return centres.selectExpr("*", "0L AS customer_count", "0D AS cost")
    assignments = (
        model.nearest(model.scaling.locate(features)).withColumn(
            "k", F.lit(len(model.centres))
        )
        for model in models
    )
    totals = (
        reduce(DataFrame.union, assignments)
        .groupBy("k", "rfm_cluster")
        .agg(
            F.count("*").alias("customer_count"),
            F.sum("squared_distance").alias("cost"),
        )
    )
    return centres.join(totals, ["k", "rfm_cluster"]).orderBy("k", "rfm_cluster")


def segment_silhouette(model: SegmentModel, features: DataFrame) -> DataFrame:
    """Compute each segment's exact mean silhouette score using squared distances.

    The mean squared distance from a point to a cluster equals its squared distance to the cluster
    mean plus the cluster variance. This avoids pairwise comparisons and needs only two scans of
    ``features``, which should be materialized.
    """
    assignments = model.nearest(model.scaling.locate(features))
    coordinate_divisors = zip(COORDINATES, model.scaling.divisors)
    cluster_stats = assignments.groupBy("rfm_cluster").agg(
        F.count("*"),
        F.struct(*(F.avg(name) for name in COORDINATES)),
        sum(F.var_pop(name) / divisor**2 for name, divisor in coordinate_divisors),
    )
    intra_distance = inter_distance = F.lit(None).cast("double")
    for cluster_id, size, mean, variance in cluster_stats.collect():
        mean_sq_distance = model.scaling.squared_distance_to(mean) + variance
        is_member = F.col("rfm_cluster") == cluster_id
        inter_distance = F.least(inter_distance, F.when(~is_member, mean_sq_distance))
        if size > 1:
            intra_distance = F.when(
                is_member, mean_sq_distance * (size / (size - 1))
            ).otherwise(intra_distance)
    return (
        assignments.withColumns({"a": intra_distance, "b": inter_distance})
        .groupBy("rfm_cluster")
        .agg(
            F.count("*").alias("customer_count"),
            F.expr(
                "avg(coalesce(try_divide(b - a, greatest(a, b)), 0)) AS mean_silhouette"
            ),
        )
    )


def segment_migration(
    model: SegmentModel, tx: DataFrame, from_date: date, to_date: date
) -> DataFrame:
    """Count identified customers by their segments on two dates; null means not yet a customer."""
    snapshots = build_rfm_snapshots(
        drop_null_keys(tx, ["customer_id"]), [from_date, to_date]
    )
    cluster_exprs = {
        name: F.max(
            F.when(F.col("as_of") == calendar_day(day), F.col("rfm_cluster"))
        ).alias(name)
        for name, day in (("from_cluster", from_date), ("to_cluster", to_date))
    }
    return (
        assign_segments(model, snapshots)
        .groupBy("customer_id")
        .agg(*cluster_exprs.values())
        .groupBy(*cluster_exprs)
        .agg(F.count("*").alias("customer_count"))
    )


def segment_category_mix(
    segments: DataFrame, tx: DataFrame, products: DataFrame, year: int = REPORT_YEAR
) -> DataFrame:
    """Return customer count and revenue in ``year`` per segment and current product category."""
    customer_category_revenue = (
        with_current_product(filter_by_year(tx, year=year), products, "category")
        .groupBy(F.col("customer_id").alias("buyer"), "category")
        .agg(total_revenue())
    )
    return (
        customer_category_revenue.join(segments, F.expr("buyer <=> customer_id"))
        .groupBy("rfm_cluster", "category")
        .agg(
            F.count("*").alias("customer_count"),
            F.sum("total_revenue").alias("total_revenue"),
        )
    )
