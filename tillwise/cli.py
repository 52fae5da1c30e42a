"""Load retail deliveries into a warehouse, report on sales and segment customers."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwise import queries
from tillwise.analytics.customers import top_by_revenue
from tillwise.analytics.products import top_category
from tillwise.models.segment_training import SEGMENT_COUNT
from tillwise.plans import reports, star_schema
from tillwise.plans.dates import repair_dates
from tillwise.plans.inbox import file_paths, inbox_files
from tillwise.plans.keyed_star import build_keyed_star
from tillwise.plans.loads import LoadOptions
from tillwise.plans.segmentation import segment_customers
from tillwise.plans.upserts import upsert_current
from tillwise.schemas import (
    CUSTOMER_FEED,
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    FACT_TRANSACTIONS,
    PRODUCT_FEED,
)
from tillwise.session import STREAMING_SETTINGS, build_session
from tillwise.sources.datasets import read_dataset
from tillwise.sources.deliveries import read_deliveries
from tillwise.sources.warehouse import Warehouse
from tillwise.streaming import feeds, loads, sales

logger = logging.getLogger("tillwise")

MERGEABLE_FEEDS = {feed.name: feed for feed in (CUSTOMER_FEED, PRODUCT_FEED)}
STREAM_JOBS = {
    job.name: job
    for job in (
        loads.TransactionLoad,
        loads.WarehouseReport,
        feeds.CustomerUpsert,
        feeds.ProductGate,
        feeds.DateDimension,
        sales.RfmFeatures,
        sales.SegmentSizes,
        sales.CategoryRevenue,
        sales.LapseAlerts,
    )
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if input was missing, unreadable or invalid."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    settings = STREAMING_SETTINGS if args.command == "stream" else None
    spark = build_session(f"tillwise {args.command}", args.master, settings)
    exit_code = 0
    try:
        args.run(spark, args)
    except* (FileNotFoundError, ValueError) as errors:
        logger.error(
            "%s failed: %s", args.command, "; ".join(map(str, errors.exceptions))
        )
        exit_code = 1
    return exit_code


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions in ``tillwise.queries``, keyed by name."""
    registry = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        functions = inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        )
        registry |= {
            name: fn
            for name, fn in functions
            if fn.__module__ == module_info.name and name[0] != "_"
        }
    return registry


def _adopt(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start a warehouse from copies of the four star-schema tables in a data folder."""
    star_schema.bootstrap_star_schema(
        partial(read_dataset, spark, args.data), _open_warehouse(spark, args)
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the new customer, product and transaction files, and extend the date dimension."""
    warehouse = _open_warehouse(spark, args)
    options = LoadOptions(
        on_missing=args.on_missing,
        quarantine=args.quarantine,
        stage=args.stage,
        overwrite=args.overwrite,
        mixed_layouts=args.mixed_layouts,
    )
    result = star_schema.load_star_schema(args.inbox, warehouse, options)
    result.row_counts.show()
    if result.loads:
        result.files().groupBy("feed", "status").count().orderBy(
            "feed", "status"
        ).show()
    result.raise_on_failure().raise_on_failed_date_step()


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge delivered customers or products into their table of current rows."""
    feed = MERGEABLE_FEEDS[args.feed]
    deliveries = read_deliveries(
        spark, file_paths(inbox_files(spark, args.inbox, feed)), feed
    )
    upsert_current(deliveries, _open_warehouse(spark, args)).groupBy(
        "outcome"
    ).count().show()


def _repair_dates(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the date dimension with one new id for each stored or sold day."""
    warehouse = _open_warehouse(spark, args)
    repaired = repair_dates(warehouse.read(FACT_TRANSACTIONS), warehouse)
    repaired.groupBy("stored_rows").count().orderBy("stored_rows").show()


def _build_keys(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the copy of the star schema in which every sale has one key per dimension."""
    table_names = (FACT_TRANSACTIONS, DIM_CUSTOMERS, DIM_PRODUCTS)
    tables = [read_dataset(spark, args.warehouse, name) for name in table_names]
    build_keyed_star(*tables, _open_warehouse(spark, args))["sales"].show()


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the report tables and exports, and show the best customers and category."""
    warehouse = _open_warehouse(spark, args)
    reports.rebuild_reports(warehouse, args.as_of)
    top_by_revenue(warehouse.read(reports.CUSTOMER_REVENUE)).show()
    tx = warehouse.read(FACT_TRANSACTIONS)
    products = warehouse.read(DIM_PRODUCTS)
    top_category(tx, products, args.year or args.as_of.year).show()


def _segment(spark: SparkSession, args: argparse.Namespace) -> None:
    """Learn customer segments, store the model and the segment table, and show their profile."""
    warehouse = _open_warehouse(spark, args)
    tx = warehouse.read(FACT_TRANSACTIONS)
    segment_customers(tx, warehouse, args.as_of, args.segments, args.log_scale).show()


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job over the files that arrive in a folder."""
    job = STREAM_JOBS[args.job](_open_warehouse(spark, args))
    job.run(
        job.watch(args.source, args.max_files, args.format),
        args.every,
        args.state_partitions,
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query over a warehouse or a data folder, which is only read."""
    result = available_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _open_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.database)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillwise", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, uses_warehouse: bool = True
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if uses_warehouse:
            subparser.add_argument(
                "--warehouse", required=True, help="the warehouse's folder"
            )
            subparser.add_argument("--database", help="its name in the catalog")
        return subparser.add_argument

    add_arg = add_command("adopt", _adopt)
    add_arg("--data", required=True, help="folder with one NAME.parquet per table")

    add_arg = add_command("load", _load)
    add_arg("--inbox", required=True, help="folder with the delivered CSV files")
    add_arg(
        "--mixed-layouts",
        action="store_true",
        help="any depth; reject unreadable files",
    )
    add_arg(
        "--on-missing",
        choices=["fail", "fill"],
        default="fail",
        help="for names and emails",
    )
    add_arg(
        "--quarantine",
        action="store_true",
        help="set flawed customer rows aside singly",
    )
    add_arg(
        "--no-stage",
        dest="stage",
        action="store_false",
        help="skip the CSV staging copy",
    )
    add_arg("--overwrite", action="store_true", help="replace the feeds' tables")

    add_arg = add_command("merge", _merge)
    add_arg("feed", choices=MERGEABLE_FEEDS)
    add_arg("--inbox", required=True, help="folder with the delivered CSV files")

    add_command("repair-dates", _repair_dates)
    add_command("build-keys", _build_keys)

    add_arg = add_command("report", _report)
    add_arg(
        "--as-of",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="default: now",
    )
    add_arg(
        "--year", type=int, help="year of the best category; default: that of --as-of"
    )

    add_arg = add_command("segment", _segment)
    add_arg(
        "--as-of", type=date.fromisoformat, default=date.today(), help="default: today"
    )
    add_arg("--segments", type=int, default=SEGMENT_COUNT, help="number of segments")
    add_arg(
        "--log-scale",
        action="store_true",
        help="cluster on the logarithms of the features",
    )

    add_arg = add_command("stream", _stream)
    add_arg("job", choices=STREAM_JOBS)
    add_arg("--source", required=True, help="folder to watch")
    add_arg(
        "--format",
        choices=["parquet", "csv"],
        help="only the two loading jobs read CSV",
    )
    add_arg(
        "--every", help="batch interval, such as '1 minute'; default: catch up and stop"
    )
    add_arg("--max-files", type=int, help="most files per batch")
    add_arg("--state-partitions", type=int, help="fixed by the job's first start")

    add_arg = add_command("query", _query, uses_warehouse=False)
    add_arg(
        "name", choices=sorted(available_queries()), metavar="name", help="%(choices)s"
    )
    add_arg(
        "--data", required=True, help="a warehouse, or a folder of NAME.parquet tables"
    )
    add_arg(
        "--output",
        help="new folder for the result as Parquet; default: show the first rows",
    )
    return parser
