"""Parse source CSV files, or a table of their raw lines, into typed rows for loading.

Each file's columns are resolved by its own header. Columns that the feed does not declare are
passed through, each as the narrowest of bigint, double and string that fits all of its values.
"""

import zlib
from collections import Counter
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.errors import UnreadableInputError, data_errors, fail_job
from tillwise.functions.cells import (
    FILE_RULES,
    KIND_TYPES,
    LANDING_RULES,
    MISSING_TOKENS,
    CellParsingRules,
    infer_cell_kind,
    optimization_barrier,
    null_if_missing,
)
from tillwise.operators.joins import join_lookup
from tillwise.operators.landing import (
    OK,
    extra_column_names,
    extract_file_headers,
    summarize_parsed_files,
    header_status,
    filter_feed_lines,
    parse_by_name,
)
from tillwise.schemas import TRACKING_SCHEMA, Feed
from tillwise.sources.csv_files import cast_or_fail
from tillwise.sources.records import Paths, read_records
from tillwise.storage import materialize

MAX_EXTRA_COLUMNS = 1000

# Captures the arrival date and delivery number from a landed file's path.
DELIVERY_PATH = r"(\d{4}-\d\d-\d\d)/(\d{1,18})/[^/]*\z"

# Reserved columns added by a load; source columns with the same name must not overwrite them.
_ADDED_COLUMNS = (
    *TRACKING_SCHEMA.names,
    "file_path",
    "load_id",
    "unreadable_date",
    "verdict",
)


@dataclass(frozen=True)
class Deliveries:
    """Typed but uncleaned rows of one feed, from any number of files.

    Attributes:
        feed: The feed that the rows belong to.
        rows: The feed's columns with ``row_id``, ``file_id``, ``arrived_at`` and any extras.
        file_key: The column that uniquely identifies a file, within and across runs.
        verdicts: Validation results, if files were validated on read. One row per file, with its
            key, its rejection ``reason`` (null if accepted) and its ``data_lines`` if counted.
        extras: Maps each undeclared header name to its output column name.
    """

    feed: Feed
    rows: DataFrame
    file_key: str = "file_id"
    verdicts: DataFrame | None = None
    extras: Mapping[str, str] = field(default_factory=dict)


@data_errors()
def read_deliveries(
    spark: SparkSession, paths: Paths, feed: Feed, reject_unreadable: bool = False
) -> Deliveries:
    """Read a feed from CSV. An unreadable file fails the load unless ``reject_unreadable`` is set.

    Each file is one delivery, with its modification time as the arrival time. It is identified by
    its path and a content fingerprint, so changed content counts as a new file but a changed
    timestamp does not. Bundles (files with ``row_id``, ``file_id`` and ``arrived_at`` columns)
    supply their own tracking values instead.
    """
    records_df = read_records(spark, paths)
    fingerprint = F.hex(F.bit_xor(F.xxhash64("row_id", "line")))
    # A file with CR-only line endings would otherwise be parsed as one long header.
    has_valid_line_endings = ~F.array_join("header", "").contains("\r")
    headers_df = materialize(
        extract_file_headers(
            records_df, F.concat_ws("#", "file_path", fingerprint).alias("identity")
        )
        .withColumn("header", F.when(has_valid_line_endings, F.col("header")))
        .withColumn(
            "is_bundle",
            F.array_size(F.array_except(F.lit(TRACKING_SCHEMA.names), "header")) == 0,
        )
    )
    header_error = F.concat(
        "file_path", F.lit(" is "), F.nullif(header_status(feed), F.lit(OK))
    )
    file_count, bundle_count, max_extra_count, first_error = headers_df.agg(
        F.count("*"),
        F.count_if("is_bundle"),
        F.max(
            F.array_size(extra_column_names(feed))
            - F.expr(f"if(is_bundle, {len(TRACKING_SCHEMA)}, 0)")
        ),
        F.min(header_error),
    ).first()
    if not file_count or first_error and not reject_unreadable:
        raise UnreadableInputError(
            f"The header of {first_error or f'{paths} is absent'}"
        )

    parsed_df = parse_by_name(records_df, feed, headers_df, FILE_RULES)
    if reject_unreadable:
        valid_df, file_status_df = _validate_files(parsed_df, headers_df, feed)
    else:
        valid_df = _fail_on_invalid_rows(parsed_df)
        file_status_df = headers_df.selectExpr(
            "*", "bigint(NULL) AS data_lines", "string(NULL) AS reason"
        )
    name_map, extra_columns = (
        _infer_extra_columns(valid_df, feed, FILE_RULES)
        if max_extra_count
        else ({}, [])
    )
    tracked_df = _with_tracking_columns(valid_df)
    valid_df = tracked_df.select(
        *TRACKING_SCHEMA.names, "file_path", *feed.delivered.names, *extra_columns
    )
    if bundle_count == file_count and not reject_unreadable:
        return Deliveries(feed, valid_df.drop("file_path"), extras=name_map)
    file_status_df = file_status_df.filter("NOT is_bundle OR reason IS NOT NULL")
    file_status_df = file_status_df.selectExpr(
        "identity AS file_path", "data_lines", "reason"
    )
    if bundle_count:
        bundled_files_df = materialize(
            tracked_df.filter("is_bundle").select("file_path").distinct()
        )
        file_status_df = file_status_df.unionByName(
            bundled_files_df, allowMissingColumns=True
        )
    return Deliveries(feed, valid_df, "file_path", file_status_df, name_map)


def parse_landed_deliveries(
    lines_df: DataFrame, feed: Feed, path_pattern: str = DELIVERY_PATH
) -> Deliveries:
    """Parse a feed's files from a table of raw lines, rejecting any file with an invalid line.

    Each file in the table has a unique path, which serves as its key and determines its order: the
    two capture groups of ``path_pattern`` are the arrival date and the ``file_id``. A file whose
    path does not match is treated as the oldest, and its id is a hash of the path.
    """
    lines_df = filter_feed_lines(lines_df, feed)
    arrival_date, file_id = (
        F.regexp_extract("file_path", path_pattern, group) for group in (1, 2)
    )
    file_metadata = {
        "arrived_at": F.coalesce(
            arrival_date.try_cast("timestamp_ntz"), F.expr("TIMESTAMP_NTZ '1970'")
        ),
        "file_id": F.coalesce(file_id.try_cast("long"), F.xxhash64("file_path")),
        "is_bundle": F.lit(False),
    }
    headers_df = materialize(extract_file_headers(lines_df).withColumns(file_metadata))
    valid_df, file_status_df = _validate_files(
        parse_by_name(lines_df, feed, headers_df), headers_df, feed
    )
    name_map, extra_columns = _infer_extra_columns(valid_df, feed, LANDING_RULES)
    valid_df = valid_df.select(
        *TRACKING_SCHEMA.names, "file_path", *feed.delivered.names, *extra_columns
    )
    file_status_df = file_status_df.select("file_path", "data_lines", "reason")
    return Deliveries(feed, valid_df, "file_path", file_status_df, name_map)


def _validate_files(
    parsed_df: DataFrame, headers_df: DataFrame, feed: Feed
) -> tuple[DataFrame, DataFrame]:
    """Return the rows from valid files and the validation result for every file."""
    parsed_df = materialize(parsed_df.drop("line"))
    file_status_df = materialize(summarize_parsed_files(headers_df, parsed_df, feed))
    rejected_files_df = file_status_df.filter("reason IS NOT NULL").select("file_path")
    return (
        join_lookup(parsed_df, rejected_files_df, "file_path", "left_anti"),
        file_status_df,
    )


def _fail_on_invalid_rows(parsed_df: DataFrame) -> DataFrame:
    message = F.format_string("%s at row %d of %s", "status", "row_id", "file_path")
    check = F.when(F.col("status") == OK, True).otherwise(
        fail_job(UnreadableInputError, message)
    )
    return parsed_df.withColumn("is_checked", optimization_barrier(check))


def _with_tracking_columns(df: DataFrame) -> DataFrame:
    """Add tracking columns, using row values for bundles and file metadata otherwise."""
    file_exprs = F.col("row_id"), F.xxhash64("identity"), F.col("modified_at")
    bundle_exprs = (
        cast_or_fail(F.col("extras")[column.name], column) for column in TRACKING_SCHEMA
    )
    tracking_exprs = (
        F.when(F.col("is_bundle"), a).otherwise(b)
        for a, b in zip(bundle_exprs, file_exprs)
    )
    tracked_df = df.withColumns(dict(zip(TRACKING_SCHEMA.names, tracking_exprs)))
    return tracked_df.withColumn(
        "file_path", F.expr("if(is_bundle, string(file_id), identity)")
    )


def _infer_extra_columns(
    df: DataFrame, feed: Feed, rules: CellParsingRules
) -> tuple[dict[str, str], list[Column]]:
    """Infer column names and types for the ``extras`` map. All-null columns get the void type."""
    kinds = dict(
        df.select("is_bundle", F.explode("extras"))
        .filter(~(F.col("is_bundle") & F.col("key").isin(TRACKING_SCHEMA.names)))
        .groupBy("key")
        .agg(F.max(infer_cell_kind(null_if_missing(F.col("value")))))
        .orderBy("key")
        .take(MAX_EXTRA_COLUMNS + 1)
    )
    if len(kinds) > MAX_EXTRA_COLUMNS:
        raise UnreadableInputError(
            f"The files have over {MAX_EXTRA_COLUMNS} undeclared columns"
        )

    def cast_extra(name: str, data_type: str) -> Column:
        null_tokens = rules.missing_text if data_type == "string" else MISSING_TOKENS
        cell = null_if_missing(F.col("extras")[name], null_tokens)
        return F.lit(None) if data_type == "void" else cell.cast(data_type)

    name_map = _sanitize_column_names(
        kinds, [*feed.delivered.names, *feed.table_schema.names, *_ADDED_COLUMNS]
    )
    return name_map, [
        cast_extra(name, KIND_TYPES[kind]).alias(name_map[name])
        for name, kind in kinds.items()
    ]


def _sanitize_column_names(
    source_names: Collection[str], reserved_names: Collection[str]
) -> dict[str, str]:
    """Map names to output names, appending a checksum if invalid or duplicated (ignoring case)."""
    name_counts = Counter(name.lower() for name in [*source_names, *reserved_names])

    def sanitize_name(name: str) -> str:
        is_valid = (
            name_counts[name.lower()] == 1 and name[:1] not in "_" and "__" not in name
        )
        return name if is_valid else f"{name}_{zlib.crc32(name.encode()):08x}"

    return {name: sanitize_name(name) for name in source_names}
