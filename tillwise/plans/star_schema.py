"""The daily load of all three feeds and the date dimension."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.errors import TableExistsError, ValidationError
from tillwise.plans.inbox import inbox_files, load_deliveries, load_files
from tillwise.plans.loads import Load, LoadOptions
from tillwise.schemas import DIM_DATES, FEEDS, Feed
from tillwise.session import run_concurrently
from tillwise.sources.deliveries import DELIVERY_PATH, parse_landed_deliveries
from tillwise.sources.warehouse import Warehouse
from tillwise.storage import create_literal_df

logger = logging.getLogger(__name__)

STAR_TABLES = (*(feed.table for feed in FEEDS), DIM_DATES)

_COUNT_SCHEMA = "table_name string, rows_before long, rows_added long, rows_after long"


@dataclass(frozen=True)
class StarLoad:
    """The outcome of loading all feeds.

    Attributes:
        row_counts: The ``rows_before``, ``rows_added`` and ``rows_after`` of each table.
        loads: The committed loads.
        failures: The error of each feed that could not be loaded, by feed name.
    """

    row_counts: DataFrame
    loads: list[Load]
    failures: dict[str, Exception]

    def files(self) -> DataFrame:
        """Return the load outcome of each delivered file, with the name of its ``feed``."""
        reports = (
            load.files.select(F.lit(load.feed.name).alias("feed"), "*")
            for load in self.loads
        )
        return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), reports)

    def raise_on_failed_date_step(self) -> "StarLoad":
        """Raise ``ValidationError`` if a transaction file was loaded without any usable date."""
        for load in self.loads:
            if "date_step" in load.files.columns:
                failed_files = load.files.filter("date_step = 'failed'")
                count, example = failed_files.agg(F.count("*"), F.min("file")).first()
                if count:
                    raise ValidationError(
                        f"The date step failed for {count} files, like {example}"
                    )
        return self

    def raise_on_failure(self) -> "StarLoad":
        """Raise the errors of the failed feeds, if there are any."""
        if self.failures:
            names = ", ".join(self.failures)
            raise ExceptionGroup(
                f"Feeds not loaded: {names}", list(self.failures.values())
            )
        return self


def load_star_schema(
    inbox: str, warehouse: Warehouse, options: LoadOptions = LoadOptions()
) -> StarLoad:
    """Load the new CSV files of all feeds in a folder. A failing feed does not block the others."""

    def load_feed(feed: Feed) -> Load:
        files = inbox_files(warehouse.spark, inbox, feed, options.mixed_layouts)
        return load_files(files, feed, warehouse, options)

    return _load_feeds(load_feed, warehouse)


def load_landing_zone(
    lines: DataFrame,
    warehouse: Warehouse,
    options: LoadOptions = LoadOptions(),
    path_pattern: str = DELIVERY_PATH,
) -> StarLoad:
    """Load a table of raw CSV lines, rejecting files that cannot be parsed.

    The capture groups of ``path_pattern`` extract each file's date and number from its path.
    """

    def load_feed(feed: Feed) -> Load:
        return load_deliveries(
            parse_landed_deliveries(lines, feed, path_pattern), warehouse, options
        )

    return _load_feeds(load_feed, warehouse)


def bootstrap_star_schema(
    read_table: Callable[[str], DataFrame], warehouse: Warehouse
) -> None:
    """Initialize a warehouse by copying four existing tables, which ``read_table`` returns by name.

    Raises ``TableExistsError`` if the warehouse has any of them already.
    """
    if existing_tables := [name for name in STAR_TABLES if warehouse.has(name)]:
        raise TableExistsError(
            f"The warehouse already has {', '.join(existing_tables)}"
        )

    def copy_table(name: str) -> None:
        write_table = warehouse.replace if name == DIM_DATES else warehouse.adopt
        write_table(name, read_table(name))

    run_concurrently(warehouse.spark, copy_table, STAR_TABLES)


def _load_feeds(load_feed: Callable[[Feed], Load], warehouse: Warehouse) -> StarLoad:
    failures = {}

    def try_load_feed(feed: Feed) -> Load | None:
        try:
            return load_feed(feed)
        except (FileNotFoundError, ValueError) as error:
            logger.error("%s: not loaded: %s", feed.name, error)
            failures[feed.name] = error
            return None

    counts_before = _count_table_rows(warehouse, {})
    loads = list(filter(None, run_concurrently(warehouse.spark, try_load_feed, FEEDS)))
    counts_after = _count_table_rows(
        warehouse,
        _count_rows_after_appends(dict(zip(STAR_TABLES, counts_before)), loads),
    )
    counts = [
        {
            "table_name": name,
            "rows_before": old,
            "rows_added": new - old,
            "rows_after": new,
        }
        for name, old, new in zip(STAR_TABLES, counts_before, counts_after)
    ]
    row_counts = create_literal_df(warehouse.spark, counts, _COUNT_SCHEMA)
    return StarLoad(row_counts, loads, failures)


def _count_rows_after_appends(
    counts_before: Mapping[str, int], loads: Sequence[Load]
) -> dict[str, int]:
    """Return the total row counts of tables that were appended to, scanning only the new rows."""
    return {
        load.feed.table: counts_before[load.feed.table]
        + (0 if load.rows is None else load.rows.count())
        for load in loads
        if not load.overwrite
    }


def _count_table_rows(
    warehouse: Warehouse, known_counts: Mapping[str, int]
) -> list[int]:
    """Count each star table's committed rows from Parquet footers, unless in ``known_counts``."""

    def count_rows(name: str) -> int:
        if name in known_counts:
            return known_counts[name]
        return warehouse.read(name).count() if warehouse.has(name) else 0

    return run_concurrently(warehouse.spark, count_rows, STAR_TABLES)
