"""Streaming jobs for input feeds: customer upserts, product validation and the date dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillwise.functions.text import is_blank
from tillwise.operators.cleaning import dedup_keep_last
from tillwise.operators.dimensions import DELIVERY_ORDER, distinct_dates
from tillwise.operators.feeds import clean_transactions, first_customer_violation
from tillwise.plans.dates import append_dates
from tillwise.schemas import CUSTOMERS_SCHEMA, DIM_DATES
from tillwise.sources.warehouse import Warehouse
from tillwise.storage import materialize, scratch_scope
from tillwise.streaming.job import StreamJob


class CustomerUpsert(StreamJob):
    """Upsert the latest valid record for each customer and quarantine invalid records.

    Records are ordered by delivery time, not processing order, so a stale one read late is ignored.
    """

    name = "customer_upsert"
    source = "customer_feed"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.customers = self.keyed("customers", ["customer_id"])

    def writers(self, df: DataFrame) -> dict[str, DataStreamWriter]:
        checked_df = df.withColumn("flaw", first_customer_violation())
        # Reverse the row order so deduplication keeps the first occurrence within a file.
        valid_df = checked_df.filter("flaw IS NULL").withColumn(
            "earliness", F.bitwise_not("row_id")
        )
        latest_df = dedup_keep_last(
            valid_df, ["customer_id"], [*DELIVERY_ORDER, "earliness"]
        )
        writer = latest_df.select(
            *CUSTOMERS_SCHEMA.names, "arrived_at", "row_id"
        ).writeStream
        return {
            "customers": writer.outputMode("update").foreachBatch(
                self.customers.upsert
            ),
            "quarantine": self.append_to(
                checked_df.filter("flaw IS NOT NULL"), "quarantine"
            ),
        }

    def read(self) -> DataFrame:
        return self.customers.read()

    def quarantine(self) -> DataFrame:
        """Return the quarantined records, with the rejection reason in ``flaw``."""
        return self.appended("quarantine")


class ProductGate(StreamJob):
    """Maintain each product file's validation status, detecting duplicate IDs across batches.

    Spark's state store holds row counts per file and per ID within each file. Each micro-batch
    writes results only for the files and duplicate IDs it affects.
    """

    name = "product_gate"
    source = "product_feed"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.findings = self.keyed("findings", ["file_id", "id"])

    def writers(self, df: DataFrame) -> dict[str, DataStreamWriter]:
        # Count each row under its product ID and under a null ID that holds the file totals.
        grouping_key = F.explode(F.array_distinct(F.array("product_id", F.lit(None))))
        has_id = F.col("product_id").isNotNull()
        writer = (
            df.withColumn("id", grouping_key)
            .groupBy(*self.findings.keys)
            .agg(
                F.count("*").alias("row_count"),
                F.count_if(~has_id).alias("null_ids"),
                F.count_if(has_id & is_blank("product_name")).alias("names_filled"),
                F.count_if(has_id & is_blank("category")).alias("categories_filled"),
            )
            .filter("id IS NULL OR row_count > 1")
            .writeStream
        )
        return {
            "findings": writer.outputMode("update").foreachBatch(self.findings.upsert)
        }

    def read(self) -> DataFrame:
        findings_df = self.findings.read()
        aggs = (
            F.max(name).alias(name)
            for name in findings_df.drop("file_id", "id").columns
        )
        stats_df = findings_df.groupBy("file_id").agg(
            *aggs, F.count("id").alias("repeated_ids")
        )
        return stats_df.withColumn("passed", F.expr("repeated_ids = 0"))


class DateDimension(StreamJob):
    """Append new transaction dates to the date dimension with stable IDs."""

    name = "date_dimension"
    source = "transaction_feed"

    def writers(self, df: DataFrame) -> dict[str, DataStreamWriter]:
        timestamps_df = clean_transactions(df).select("transaction_date")
        return {"days": timestamps_df.writeStream.foreachBatch(self.process)}

    @scratch_scope()
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch's dates, skipping existing ones so replays are idempotent."""
        append_dates(materialize(distinct_dates(batch_df)), self.warehouse)

    def read(self) -> DataFrame:
        return self.warehouse.read(DIM_DATES)
