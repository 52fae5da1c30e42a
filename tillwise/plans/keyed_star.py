"""A star schema with surrogate keys, so that dimension joins never duplicate sales rows.

A build writes its dimensions first and its sales last, all under one build ID. Readers use the
latest build whose sales are complete, so they still see consistent tables after a failed rebuild.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.dates import day_of
from tillwise.operators.dimensions import (
    DELIVERY_ORDER,
    distinct_dates,
    build_date_rows,
)
from tillwise.operators.joins import join_lookup
from tillwise.operators.ranking import number_rows
from tillwise.operators.timeline import as_of_join, sample_for_skew
from tillwise.session import run_concurrently
from tillwise.sources.batches import BATCH_ID, BatchTable
from tillwise.sources.warehouse import Warehouse
from tillwise.storage import materialize

KEYED_TABLES = ("dates", "customers", "products", "sales")


def build_keyed_star(
    tx: DataFrame, customers: DataFrame, products: DataFrame, warehouse: Warehouse
) -> dict[str, DataFrame]:
    """Rebuild the four tables from the sales and the append-only dimensions, and return them.

    Surrogate keys number a dimension's distinct rows in delivery order. A sale references the
    latest row as of its transaction date, or as of its arrival time if it has no date. If no row
    had arrived by then, it references the first one. Sales with null or unmatched IDs are kept
    with null keys.
    """
    build_id = (_get_table_folders(warehouse, "sales").last_id() or 0) + 1
    dimension_builders = {
        "dates": lambda: build_date_rows(distinct_dates(tx)),
        "customers": lambda: _add_surrogate_key(customers, "customer"),
        "products": lambda: _add_surrogate_key(products, "product"),
    }

    def write_dimension(name: str) -> DataFrame:
        table = _get_table_folders(warehouse, name)
        table.write(dimension_builders[name](), build_id)
        return table.read_batch(build_id)

    dates, customers, products = run_concurrently(
        warehouse.spark, write_dimension, dimension_builders
    )
    fact_columns = [
        "customer_id",
        "product_id",
        "transaction_date",
        "quantity",
        "price",
    ]
    sales = tx.select(
        *fact_columns, F.coalesce("transaction_date", "arrived_at").alias("moment")
    )
    sample = materialize(
        sample_for_skew(sales, ["customer_id", "product_id", "moment"])
    )
    sales = _lookup_surrogate_key(sales, customers, "customer", sample)
    sales = _lookup_surrogate_key(sales, products, "product", sample)
    date_ids = dates.select(day_of("date").alias("day"), "date_id")
    sales = join_lookup(sales.withColumn("day", day_of()), date_ids, "day", "left")
    fact_sales = sales.select("date_id", "customer_key", "product_key", *fact_columns)
    _get_table_folders(warehouse, "sales").write(fact_sales, build_id)
    return read_keyed_star(warehouse)


def read_keyed_star(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the latest complete build's tables; raises ``FileNotFoundError`` if there is none."""
    latest = _get_table_folders(warehouse, "sales").ids()[-1:]
    return {
        name: _get_table_folders(warehouse, name).read(latest).drop(BATCH_ID)
        for name in KEYED_TABLES
    }


def _get_table_folders(warehouse: Warehouse, name: str) -> BatchTable:
    return BatchTable(warehouse.spark, warehouse.folder("keyed_star", name))


def _add_surrogate_key(dimension: DataFrame, entity: str) -> DataFrame:
    return number_rows(
        dimension.distinct(), [*DELIVERY_ORDER, f"{entity}_id"], f"{entity}_key"
    )


def _lookup_surrogate_key(
    sales: DataFrame, dimension: DataFrame, entity: str, sample: DataFrame
) -> DataFrame:
    natural_key = f"{entity}_id"
    surrogate_key = f"{entity}_key"
    group_columns = [natural_key, "arrived_at"]
    # The ID-only grouping set has a null timestamp, so its key applies before the first arrival.
    groups = dimension.groupingSets([group_columns, [natural_key]], *group_columns)
    effective_key = F.when(
        F.grouping("arrived_at") == 1, F.min(surrogate_key)
    ).otherwise(F.max(surrogate_key))
    versions = groups.agg(effective_key).toDF(natural_key, "moment", surrogate_key)
    return as_of_join(sales, versions, natural_key, "moment", sample)
