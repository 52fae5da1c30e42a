"""Upserts into tables with one current row per customer or product.

Each merge writes a complete new version alongside the old one and then points the table name at
it, so an interrupted merge leaves the previous version in use.
"""

from pyspark.sql import DataFrame

from tillwise.operators.dimensions import get_current_rows, merge_current
from tillwise.operators.feeds import validate_files
from tillwise.operators.joins import join_lookup
from tillwise.schemas import Feed
from tillwise.sources.deliveries import Deliveries
from tillwise.sources.warehouse import Warehouse


def current_table_name(feed: Feed) -> str:
    """Return the name of the table that holds a feed's current rows."""
    return f"current_{feed.name}"


def init_current_table(
    dimension: DataFrame, feed: Feed, warehouse: Warehouse
) -> DataFrame:
    """Initialize the table of current rows from an append-only dimension, and return it."""
    columns = feed.delivered.names
    current_rows = get_current_rows(dimension, columns[0])
    initial_rows = current_rows.selectExpr(
        *columns, "arrived_at", "'inserted' AS outcome"
    )
    return warehouse.replace(current_table_name(feed), initial_rows)


def upsert_current(deliveries: Deliveries, warehouse: Warehouse) -> DataFrame:
    """Upsert the valid customer or product files into the current rows, and return the table.

    Its ``outcome`` column records what this merge did to each row. The ``rejected_<feed>``
    table is overwritten with the list of rejected files. The first merge starts from the
    warehouse's append-only dimension, if there is one.
    """
    feed = deliveries.feed
    file_key = deliveries.file_key
    key, *attributes = feed.delivered.names
    validation = validate_files(feed, deliveries.rows, file_key)
    reasons = validation.summary.select(file_key, "reason")
    if deliveries.verdicts is not None:
        reasons = reasons.union(deliveries.verdicts.select(file_key, "reason"))
    rejected_files = warehouse.replace(f"rejected_{feed.name}", reasons.dropna())
    valid_rows = join_lookup(
        validation.rows, rejected_files.select(file_key), file_key, "left_anti"
    )

    table_name = current_table_name(feed)
    if warehouse.has(table_name):
        current_rows = warehouse.read(table_name)
    elif warehouse.has(feed.table):
        current_rows = init_current_table(warehouse.read(feed.table), feed, warehouse)
    else:
        current_rows = valid_rows.filter("false")
    return warehouse.replace(
        table_name, merge_current(current_rows, valid_rows, key, attributes)
    )
