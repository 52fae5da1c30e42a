"""Streaming jobs for cleaned sales: RFM features, segment sizes, category revenue and lapse alerts.

The customer-level jobs keep one row per customer in Spark's state store, including the set of
that customer's purchase dates. Each micro-batch writes only the customers it updates.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillwise.analytics.customers import LAPSE_DAYS
from tillwise.analytics.rfm import (
    features_from_state,
    purchase_days,
    aggregate_purchase_state,
)
from tillwise.functions.amounts import revenue
from tillwise.functions.dates import calendar_day, calendar_days_since, day_of
from tillwise.models.segment_model import AGREED_MODEL, SegmentModel, assign_segments
from tillwise.operators.cleaning import drop_null_keys
from tillwise.operators.dimensions import get_current_rows
from tillwise.operators.joins import materialize_lookup
from tillwise.schemas import DIM_PRODUCTS, FACT_TRANSACTIONS
from tillwise.sources.warehouse import Warehouse
from tillwise.storage import scratch_scope
from tillwise.streaming.job import StreamJob

LATE_AFTER_HOURS = 168


class RfmFeatures(StreamJob):
    """Maintain each customer's RFM features and latest purchase date.

    Recency increases even without new data, so ``read`` recomputes it from the latest purchase.
    """

    name = "rfm_features"
    source = FACT_TRANSACTIONS

    def __init__(self, warehouse: Warehouse, as_of: date | None = None) -> None:
        super().__init__(warehouse)
        self.as_of = as_of
        self.features = self.keyed("features", ["customer_id"])

    def writers(self, df: DataFrame) -> dict[str, DataStreamWriter]:
        writer = (
            features_from_state(aggregate_purchase_state(df))
            .drop("recency")
            .writeStream
        )
        return {"features": writer.outputMode("update").foreachBatch(self.process)}

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert features for the customers updated in a micro-batch."""
        self.features.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self._with_recency(self.features.read(), self.as_of)

    @staticmethod
    def _with_recency(features_df: DataFrame, as_of: date | None) -> DataFrame:
        recency = calendar_days_since(F.col("latest_transaction_date"), as_of).alias(
            "recency"
        )
        return features_df.select(
            "customer_id", recency, *features_df.drop("customer_id").columns
        )


class SegmentSizes(RfmFeatures):
    """Publish customer count and revenue per segment after each micro-batch, using a fixed model.

    Each micro-batch subtracts its customers from their old segments and adds them to their new
    ones. All customers are rescored when the reporting date changes and after a restart, since
    the job may have restarted with a different model.
    """

    name = "segment_sizes"

    def __init__(
        self,
        warehouse: Warehouse,
        as_of: date | None = None,
        model: SegmentModel = AGREED_MODEL,
    ) -> None:
        super().__init__(warehouse, as_of)
        self.model = model
        self.sizes = warehouse.batches(f"{self.name}/sizes")
        self._scored_on: date | None = None

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        as_of = self.as_of or date.today()
        self.features.upsert(batch_df, batch_id)
        previous_batch_id = self.sizes.last_id(before=batch_id)
        if previous_batch_id is not None and as_of == self._scored_on:
            new_df = self.features.changes.read_batch(batch_id)
            old_df = self.features.previous_rows(new_df, batch_id)
            deltas_df = self._memberships(new_df, as_of).union(
                self._memberships(old_df, as_of, sign=-1)
            )
            contributions_df = self.sizes.read_batch(previous_batch_id).union(deltas_df)
        else:
            contributions_df = self._memberships(self.features.read(), as_of)
        aggs = (F.sum(name).alias(name) for name in contributions_df.columns[1:])
        self.sizes.write(contributions_df.groupBy("rfm_cluster").agg(*aggs), batch_id)
        self._scored_on = as_of

    def read(self) -> DataFrame:
        latest_df = self.sizes.read(self.sizes.ids()[-1:])
        return latest_df.filter("customer_count > 0").selectExpr(
            "rfm_cluster",
            "customer_count",
            "if(with_revenue > 0, revenue, NULL) AS total_revenue",
        )

    def _memberships(
        self, features_df: DataFrame, as_of: date, sign: int = 1
    ) -> DataFrame:
        return assign_segments(
            self.model, self._with_recency(features_df, as_of)
        ).selectExpr(
            "rfm_cluster",
            f"{sign} AS customer_count",
            f"if(monetary IS NULL, 0, {sign}) AS with_revenue",
            f"monetary * {sign} AS revenue",
        )


class CategoryRevenue(StreamJob):
    """Maintain daily revenue per category, with a subtotal for sales arriving over a week late.

    Categories come from a snapshot of the product dimension's current rows at job initialization.
    """

    name = "category_revenue"
    source = FACT_TRANSACTIONS

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        products_df = get_current_rows(warehouse.read(DIM_PRODUCTS), "product_id")
        self.categories = materialize_lookup(
            products_df.select("product_id", "category")
        )
        self.days = self.keyed("days", ["sale_date", "category"])

    def writers(self, df: DataFrame) -> dict[str, DataStreamWriter]:
        is_late = F.expr(
            f"arrived_at - transaction_date > INTERVAL {LATE_AFTER_HOURS} HOURS"
        )
        line_items_df = drop_null_keys(df, ["transaction_date"]).select(
            "product_id",
            day_of().alias("sale_date"),
            F.lit(1).alias("line_count"),
            revenue().alias("total_revenue"),
            F.when(is_late, revenue()).alias("late_revenue"),
        )
        return {"days": line_items_df.writeStream.foreachBatch(self.process)}

    @scratch_scope()
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update daily totals, pre-aggregating by product and date to avoid join skew."""
        aggs = (
            F.sum(name).alias(name)
            for name in batch_df.drop("product_id", "sale_date").columns
        )
        sales_df = batch_df.groupBy("product_id", "sale_date").agg(*aggs)
        self.days.add(
            sales_df.join(self.categories, "product_id").drop("product_id"), batch_id
        )

    def read(self) -> DataFrame:
        return self.days.read().fillna(0)


class LapseAlerts(StreamJob):
    """Track gaps between purchases, which late-arriving transactions can shorten or invalidate.

    Each micro-batch overwrites all stored gaps for the customers it updates. These include the
    open-ended gap since the last purchase, which becomes an alert once it exceeds ``lapse_days``.
    """

    name = "lapse_alerts"
    source = FACT_TRANSACTIONS

    def __init__(
        self,
        warehouse: Warehouse,
        as_of: date | None = None,
        lapse_days: int = LAPSE_DAYS,
    ) -> None:
        super().__init__(warehouse)
        self.as_of = as_of
        self.lapse_days = lapse_days
        self.spells = self.keyed("spells", ["customer_id"])

    def writers(self, df: DataFrame) -> dict[str, DataStreamWriter]:
        def build_gap(purchase_date: Column, index: Column) -> Column:
            return F.struct(
                purchase_date.alias("start"), F.get("days", index + 1).alias("end")
            )

        def is_alert_candidate(gap: Column) -> Column:
            gap_days = F.datediff(gap["end"], gap["start"])
            return gap_days.isNull() | (gap_days > self.lapse_days)

        gaps_df = (
            drop_null_keys(df, ["customer_id", "transaction_date"])
            .groupBy("customer_id")
            .agg(F.sort_array(purchase_days()).alias("days"))
            .select(
                "customer_id",
                F.filter(F.transform("days", build_gap), is_alert_candidate).alias(
                    "spells"
                ),
            )
        )
        return {
            "spells": gaps_df.writeStream.outputMode("update").foreachBatch(
                self.spells.upsert
            )
        }

    def read(self) -> DataFrame:
        as_of = calendar_day(self.as_of)
        returned_on = F.when(F.col("end") < as_of, F.col("end"))
        return (
            self.spells.read()
            .select("customer_id", F.inline("spells"))
            .select(
                "customer_id",
                F.col("start").alias("last_purchase_date"),
                returned_on.alias("returned_on"),
                F.datediff(F.least("end", as_of), "start")
                .cast("long")
                .alias("days_inactive"),
            )
            .filter(F.col("days_inactive") > self.lapse_days)
        )
