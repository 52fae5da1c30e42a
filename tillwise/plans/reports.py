"""Jobs that store or export the sales reports."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.analytics import customers, products, rfm
from tillwise.operators.ranking import first_rows, in_top_fraction
from tillwise.plans.dates import load_transactions_and_dates
from tillwise.plans.loads import LoadOptions
from tillwise.schemas import FACT_TRANSACTIONS, TRANSACTIONS_SCHEMA
from tillwise.session import run_concurrently
from tillwise.sources.csv_files import (
    cast_columns,
    read_csv_output,
    scan_csv,
    write_csv,
)
from tillwise.sources.deliveries import Deliveries
from tillwise.sources.warehouse import Warehouse
from tillwise.storage import materialize

CUSTOMER_REVENUE = "customer_revenue"
LATEST_TRANSACTIONS = "latest_transaction_per_customer"
RFM_FEATURES = "rfm_features"


def read_clean_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Scan clean transactions from CSV with a header. Bad values fail the report that uses them."""
    return cast_columns(scan_csv(spark, path), TRANSACTIONS_SCHEMA)


def export_product_sales(tx: DataFrame, path: str) -> DataFrame:
    """Export the product summary as CSV sorted by product ID, and return the exported rows."""
    return _export_summary(products.product_sales(tx).orderBy("product_id"), path)


def export_customer_inactivity(
    tx: DataFrame, path: str, as_of: datetime | None
) -> DataFrame:
    """Export the inactivity summary as CSV sorted by customer ID, and return the exported rows."""
    return _export_summary(
        customers.customer_inactivity(tx, as_of).orderBy("customer_id"), path
    )


def preview_summaries(tx: DataFrame, as_of: datetime | None, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows, by key, of each of the product and inactivity summaries."""

    def preview(name: str, summary: DataFrame, key: str) -> DataFrame:
        rows = first_rows(summary, [key], n).withColumnRenamed(key, "id")
        return rows.select(F.lit(name).alias("summary"), "*")

    sales = preview("products", products.product_sales(tx), "product_id")
    inactivity = preview(
        "customers", customers.customer_inactivity(tx, as_of), "customer_id"
    )
    return sales.unionByName(inactivity, allowMissingColumns=True)


def create_customer_revenue(warehouse: Warehouse) -> DataFrame:
    """Store revenue per customer as a new table; raises ``TableExistsError`` on a second run."""
    revenue = customers.customer_revenue(warehouse.read(FACT_TRANSACTIONS))
    return warehouse.create(CUSTOMER_REVENUE, revenue)


def replace_latest_transactions(
    tx: DataFrame, warehouse: Warehouse, as_of: date | None
) -> DataFrame:
    """Replace the table of each customer's latest transaction, and return it newest first."""
    stored_rows = warehouse.replace(
        LATEST_TRANSACTIONS, customers.get_latest_transactions(tx, as_of)
    )
    return stored_rows.orderBy(
        F.desc_nulls_last("latest_transaction_date"), "customer_id"
    )


def replace_rfm_features(
    tx: DataFrame, warehouse: Warehouse, as_of: date | None
) -> DataFrame:
    """Replace the RFM feature table, and return it."""
    return warehouse.replace(RFM_FEATURES, rfm.rfm_features(tx, as_of))


def rebuild_reports(warehouse: Warehouse, as_of: date | datetime) -> None:
    """Replace the revenue, latest-transaction and feature tables, and export both summaries.

    The four customer reports share one scan of the fact table.
    """
    tx = warehouse.read(FACT_TRANSACTIONS)
    features = materialize(
        rfm.features_from_state(rfm.aggregate_purchase_state(tx), as_of)
    )
    revenue = features.selectExpr("customer_id", "monetary AS total_revenue")
    latest_tx = features.selectExpr(
        "customer_id", "latest_transaction_date AS transaction_date"
    )
    export_folder = partial(warehouse.folder, "exports")
    jobs = [
        partial(export_product_sales, tx, export_folder("product_sales")),
        partial(
            export_customer_inactivity, latest_tx, export_folder("inactivity"), as_of
        ),
        partial(replace_latest_transactions, latest_tx, warehouse, as_of),
        partial(warehouse.replace, CUSTOMER_REVENUE, revenue),
        partial(
            warehouse.replace, RFM_FEATURES, features.drop("latest_transaction_date")
        ),
    ]
    run_concurrently(warehouse.spark, lambda job: job(), jobs)


def load_and_report(
    deliveries: Deliveries,
    warehouse: Warehouse,
    as_of: date | datetime,
    options: LoadOptions = LoadOptions(),
) -> DataFrame:
    """Load new transactions, then rebuild the reports. Safe to rerun after an interruption.

    Returns the new feature table, with ``is_top`` flagging the top decile by revenue.
    """
    load_transactions_and_dates(deliveries, warehouse, options)
    rebuild_reports(warehouse, as_of)
    features = warehouse.read(RFM_FEATURES)
    is_top = in_top_fraction(features, "monetary", customers.TOP_FRACTION)
    return features.withColumn("is_top", is_top)


def _export_summary(summary: DataFrame, path: str) -> DataFrame:
    write_csv(summary, path)
    return read_csv_output(summary.sparkSession, path, summary.schema)
