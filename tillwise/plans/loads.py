"""Load one feed: validate each file, stage the clean rows, append them and log the outcome.

A load writes its rows to a dedicated partition and commits its log last. Before the commit, readers
do not see that partition, and the next run overwrites it; afterwards, runs skip the logged files.
Loads are therefore idempotent: they can be rerun after any failure, and each file is stored once.
"""

import logging
from dataclasses import dataclass, replace
from operator import call

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.errors import ValidationError
from tillwise.functions.amounts import sum_or_zero
from tillwise.functions.dates import day_of
from tillwise.functions.text import quoted
from tillwise.operators.feeds import (
    clean_transactions,
    validate_customer_rows,
    find_invalid_rows,
    validate_files,
)
from tillwise.operators.joins import join_lookup
from tillwise.schemas import (
    CUSTOMER_FEED,
    QUARANTINED_CUSTOMERS,
    TRANSACTION_FEED,
    UNREADABLE_DATES,
    Feed,
)
from tillwise.session import run_concurrently
from tillwise.sources.csv_files import read_csv_output, write_csv
from tillwise.sources.deliveries import Deliveries
from tillwise.sources.load_log import LOAD_ID, LoadLog
from tillwise.sources.tables import conform_to_schema
from tillwise.sources.warehouse import Warehouse
from tillwise.storage import materialize

logger = logging.getLogger(__name__)

STATUSES = ("loaded", "rejected", "skipped")

# Per-file metrics recorded in the load log, alongside the status and rejection reason.
FILE_COUNTS = (
    "rows_in",
    "null_ids",
    "duplicates_removed",
    "unreadable_dates",
    "rows_loaded",
)


@dataclass(frozen=True, kw_only=True)
class LoadOptions:
    """Configuration for a load.

    Attributes:
        on_missing: ``"fail"`` rejects a customer file with a missing name or email, and
            ``"fill"`` supplies defaults.
        quarantine: Whether to quarantine invalid customer rows individually instead of
            rejecting their file.
        stage: Whether to write the clean rows to the staging folder first, as CSV with a
            header, where other systems can read them.
        overwrite: Whether the load replaces the table instead of appending to it. Such a load
            raises ``ValidationError`` and changes nothing if any file is rejected.
        mixed_layouts: Whether layouts vary within the inbox. Files are then discovered
            recursively by name, and an unreadable one is rejected instead of failing its feed.
    """

    on_missing: str = "fail"
    quarantine: bool = False
    stage: bool = True
    overwrite: bool = False
    mixed_layouts: bool = False

    def __post_init__(self) -> None:
        if self.quarantine and self.on_missing != "fail":
            raise ValueError(
                "Rows with missing details can be filled or quarantined, not both"
            )


@dataclass(frozen=True)
class Load:
    """A load whose rows have been written.

    Attributes:
        warehouse: The target warehouse.
        feed: The feed that was loaded.
        load_id: The load's partition, or ``None`` if no file was new and nothing was written.
        files: The outcome for each delivered file: its ``status``, a ``reason`` and counts.
        rows: The stored rows, which other readers see only after the commit.
        overwrite: Whether the stored rows replace all earlier rows.
        tallies: For transactions, the ``row_count``, ``first_arrival`` and ``first_file_id`` of the
            stored rows, grouped by file, ``date`` and ``unreadable_date``.
    """

    warehouse: Warehouse
    feed: Feed
    load_id: int | None
    files: DataFrame
    rows: DataFrame | None = None
    overwrite: bool = False
    tallies: DataFrame | None = None

    def commit(self) -> "Load":
        """Write the load log, making the rows visible and preventing their files from reloading."""
        if self.load_id is None:
            return self
        load_log = self.warehouse.load_log(self.feed)
        is_skipped = F.col("status") == "skipped"
        logged_files = load_log.commit(
            self.files.filter(~is_skipped), self.load_id, self.overwrite
        )
        files = logged_files.union(self.files.filter(is_skipped))
        totals = files.agg(
            *(
                F.expr(f"count_if(status = '{status}') AS files_{status}")
                for status in STATUSES
            ),
            *(sum_or_zero(name).alias(name) for name in FILE_COUNTS),
        ).first()
        log_fn = (
            logger.warning
            if totals.files_rejected or totals.unreadable_dates
            else logger.info
        )
        error_table = self.feed.offences or UNREADABLE_DATES
        log_fn(
            "%s, load %d: %s; see %s",
            self.feed.name,
            self.load_id,
            totals.asDict(),
            error_table,
        )
        return replace(self, files=files)


def load_feed(
    deliveries: Deliveries, warehouse: Warehouse, options: LoadOptions = LoadOptions()
) -> Load:
    """Load new files. A file that fails validation is rejected whole without blocking others."""
    return write_load(deliveries, warehouse, options).commit()


def write_load(
    deliveries: Deliveries, warehouse: Warehouse, options: LoadOptions = LoadOptions()
) -> Load:
    """Write a load without committing it, for jobs with steps that a restart must not skip."""
    feed = deliveries.feed
    file_key = deliveries.file_key
    skipped = None
    load_log = warehouse.load_log(feed)
    load_id = load_log.last_id() + 1
    if not options.overwrite and load_id > 1:
        deliveries, skipped = _exclude_loaded_files(deliveries, load_log)
        if deliveries is None:
            return Load(warehouse, feed, None, skipped)
    elif options.overwrite and deliveries.verdicts is not None:
        _require_no_rejection(deliveries.verdicts, file_key)

    daily_stats = None
    if feed is TRANSACTION_FEED:
        stored_rows, daily_stats = _write_transactions(
            deliveries, warehouse, options, load_id
        )
        summary = _summarize_transactions(daily_stats, file_key)
    elif feed is CUSTOMER_FEED and options.quarantine:
        stored_rows, summary = _write_customers_with_quarantine(
            deliveries, warehouse, options, load_id
        )
    else:
        stored_rows, summary = _write_valid_files(
            deliveries, warehouse, options, load_id
        )
    files = _build_file_report(deliveries, summary)
    files = files if skipped is None else files.union(skipped)
    return Load(
        warehouse, feed, load_id, files, stored_rows, options.overwrite, daily_stats
    )


def staging_folder(warehouse: Warehouse, name: str) -> str:
    """Return the staging path, which holds the rows of the latest load that had new files."""
    return warehouse.folder("staging", name)


def report_skipped_files(files: DataFrame, file_key: str) -> DataFrame:
    """Build the load report rows for files already processed by an earlier load."""
    return files.selectExpr(
        f"string({file_key}) AS file",
        "'skipped' AS status",
        "'unchanged since an earlier load' AS reason",
        *(f"0L AS {name}" for name in FILE_COUNTS),
    )


def _exclude_loaded_files(
    deliveries: Deliveries, load_log: LoadLog
) -> tuple[Deliveries | None, DataFrame]:
    """Return the deliveries still to load (``None`` if none remain) and the skipped-file report."""
    rows = deliveries.rows
    parse_results = deliveries.verdicts
    file_key = deliveries.file_key
    keys = (
        rows.select(file_key).distinct()
        if parse_results is None
        else parse_results.select(file_key)
    )
    files = materialize(keys.withColumn("file", F.col(file_key).cast("string")))
    loaded_files = materialize(
        files.join(load_log.loaded_among(files), "file").select(file_key)
    )
    if loaded_files.count() == files.count():
        return None, report_skipped_files(loaded_files, file_key)

    def exclude_loaded(df: DataFrame | None) -> DataFrame | None:
        return (
            None if df is None else join_lookup(df, loaded_files, file_key, "left_anti")
        )

    remaining = replace(
        deliveries, rows=exclude_loaded(rows), verdicts=exclude_loaded(parse_results)
    )
    return remaining, report_skipped_files(loaded_files, file_key)


def _require_no_rejection(files: DataFrame, file_key: str) -> None:
    if rejected := files.select(file_key, "reason").dropna().first():
        raise ValidationError(
            f"Nothing is overwritten, as {rejected[0]} fails: {rejected.reason}"
        )


def _write_valid_files(
    deliveries: Deliveries, warehouse: Warehouse, options: LoadOptions, load_id: int
) -> tuple[DataFrame, DataFrame]:
    """Write the clean rows of valid files, and record the invalid rows of rejected files.

    Like ``_write_customers_with_quarantine``, returns the stored rows and the counts of all files.
    """
    feed = deliveries.feed
    file_key = deliveries.file_key
    validation = validate_files(feed, deliveries.rows, file_key, options.on_missing)
    summary = materialize(validation.summary)
    if options.overwrite:
        _require_no_rejection(summary, file_key)
    rejected_files = summary.filter("reason IS NOT NULL").select(file_key)
    valid_rows = join_lookup(validation.rows, rejected_files, file_key, "left_anti")

    def write_valid_rows() -> DataFrame:
        return _stage_and_write(
            valid_rows, [file_key], feed, warehouse, options, load_id
        )

    def write_invalid_rows() -> DataFrame:
        invalid_rows = find_invalid_rows(feed, deliveries.rows, summary, file_key)
        return warehouse.put_load(feed.offences, invalid_rows, load_id)

    stored_rows, _ = run_concurrently(
        warehouse.spark, call, [write_valid_rows, write_invalid_rows]
    )
    return stored_rows, summary.withColumn(
        "rows_loaded", F.expr("if(reason IS NULL, rows_kept, 0)")
    )


def _write_customers_with_quarantine(
    deliveries: Deliveries, warehouse: Warehouse, options: LoadOptions, load_id: int
) -> tuple[DataFrame, DataFrame]:
    """Write the valid rows, and quarantine the others unchanged."""
    feed = deliveries.feed
    file_key = deliveries.file_key
    classified_rows = materialize(
        validate_customer_rows(_cast_untyped_columns(deliveries.rows), file_key)
    )
    valid_rows = classified_rows.filter("verdict = 'loaded'")
    stored_rows = _stage_and_write(
        valid_rows, [file_key, "row_id"], feed, warehouse, options, load_id
    )
    warehouse.put_load(
        QUARANTINED_CUSTOMERS, classified_rows.filter("verdict != 'loaded'"), load_id
    )
    return stored_rows, classified_rows.groupBy(file_key).agg(
        F.count("*").alias("rows_in"),
        F.expr("count_if(verdict = 'null_id') AS null_ids"),
        F.expr("count_if(verdict = 'duplicate') AS duplicates_removed"),
        F.expr("count_if(verdict = 'loaded') AS rows_loaded"),
    )


def _write_transactions(
    deliveries: Deliveries, warehouse: Warehouse, options: LoadOptions, load_id: int
) -> tuple[DataFrame, DataFrame]:
    """Write all rows in one pass without a shuffle, then aggregate the stored rows in one scan."""
    feed = deliveries.feed
    file_key = deliveries.file_key
    rows = clean_transactions(deliveries.rows, keep_unreadable=True)
    stored_rows = _stage_and_write(
        rows, rows.columns, feed, warehouse, options, load_id
    )
    daily_stats = materialize(
        stored_rows.groupBy(file_key, day_of().alias("date"), "unreadable_date").agg(
            F.count("*").alias("row_count"),
            F.min("arrived_at").alias("first_arrival"),
            F.min("file_id").alias("first_file_id"),
        )
    )
    # An unparseable date string always has a null date, so it has one aggregate row per file.
    unparseable_dates = daily_stats.filter("unreadable_date IS NOT NULL").select(
        file_key, F.col("unreadable_date").alias("date_text"), "row_count"
    )
    warehouse.put_load(UNREADABLE_DATES, unparseable_dates, load_id)
    return stored_rows, daily_stats


def _summarize_transactions(daily_stats: DataFrame, file_key: str) -> DataFrame:
    return daily_stats.groupBy(file_key).agg(
        F.sum("row_count").alias("rows_in"),
        F.expr("sum(if(unreadable_date IS NULL, 0, row_count)) AS unreadable_dates"),
        F.sum("row_count").alias("rows_loaded"),
    )


def _stage_and_write(
    df: DataFrame,
    passthrough_columns: list[str],
    feed: Feed,
    warehouse: Warehouse,
    options: LoadOptions,
    load_id: int,
) -> DataFrame:
    """Stage rows if enabled, write them to the feed's table using its schema, and return them."""
    schema = feed.table_schema
    extra_columns = [name for name in passthrough_columns if name not in schema.names]
    if options.stage:
        staging_path = staging_folder(warehouse, feed.name)
        df = df.selectExpr(*schema.names, *map(quoted, extra_columns))
        void_columns = {
            name: F.lit(None) for name, dtype in df.dtypes if dtype == "void"
        }
        write_csv(df, staging_path)
        df = read_csv_output(
            warehouse.spark, staging_path, _cast_untyped_columns(df).schema
        ).withColumns(void_columns)
    table = warehouse.put_load(
        feed.table, conform_to_schema(df, schema, extra_columns), load_id
    )
    return table.filter(F.col(LOAD_ID) == load_id)


def _cast_untyped_columns(df: DataFrame) -> DataFrame:
    """Cast ``void`` columns to string, since that type cannot be written to files."""
    void_columns = [name for name, dtype in df.dtypes if dtype == "void"]
    return df.withColumns(dict.fromkeys(void_columns, F.lit(None).cast("string")))


def _build_file_report(deliveries: Deliveries, summary: DataFrame) -> DataFrame:
    """Build the load log rows, including those for files rejected before cleaning."""
    missing_columns = [
        name for name in ("reason", *FILE_COUNTS) if name not in summary.columns
    ]
    summary = summary.withColumns(dict.fromkeys(missing_columns, F.lit(None)))
    if deliveries.verdicts is not None:
        parse_results = deliveries.verdicts.withColumnRenamed("reason", "unreadable")
        summary = (
            parse_results.join(summary, deliveries.file_key, "left")
            .withColumn("rows_in", F.coalesce("data_lines", "rows_in"))
            .withColumn("reason", F.coalesce("unreadable", "reason"))
        )
    return summary.selectExpr(
        f"string({deliveries.file_key}) AS file",
        "if(reason IS NULL, 'loaded', 'rejected') AS status",
        "string(reason) AS reason",
        *(f"coalesce({name}, 0L) AS {name}" for name in FILE_COUNTS),
    )
