"""Parse delivered CSV files whose column layouts differ.

The input is a table of raw lines: ``file_path``, ``line`` and a ``row_id`` that increases within
each file. A file's first non-empty line is its header. Headers are extracted by aggregation and
joined back, so a large file is parsed without moving all its lines to one partition.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillwise.functions.cells import (
    CELL_KINDS,
    LANDING_RULES,
    MISSING_TOKENS,
    CellParsingRules,
    infer_cell_kind,
    parse_cell,
    optimization_barrier,
    null_if_missing,
    split_record,
    strip_bom,
)
from tillwise.operators.joins import join_lookup
from tillwise.schemas import FEEDS, Feed
from tillwise.storage import materialize

OK = "ok"
EMPTY = "empty"
MALFORMED = "malformed"
MISSING_COLUMNS = "missing_columns"
BAD_VALUE = "bad_value"


def filter_feed_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return the lines of the files that belong to ``feed``, matched by file name."""
    return lines.filter(F.col("file_path").endswith(f"/{feed.file_name}"))


def extract_file_headers(lines: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per file with ``header_row_id``, the ``header`` cells and any ``aggregates``.

    Both header columns are null for an empty file. Invalid quoting makes only ``header`` null.
    """
    non_empty_row_id = F.expr("if(line != '', row_id, NULL)")
    first_lines = lines.groupBy("file_path").agg(
        F.min(non_empty_row_id).alias("header_row_id"),
        F.min_by("line", non_empty_row_id).alias("header"),
        *aggregates,
    )
    return first_lines.withColumn("header", split_record(strip_bom(F.col("header"))))


def check_files(lines: DataFrame) -> DataFrame:
    """Classify each file as empty, malformed, missing required columns or ok."""
    headers = materialize(extract_file_headers(lines))
    counts = (
        _parse_records(lines, headers)
        .groupBy("file_path")
        .agg(
            F.count("*").alias("data_lines"),
            F.count_if("is_malformed").alias("malformed_lines"),
            F.expr("min(row_id) FILTER (WHERE is_malformed) AS first_malformed_row_id"),
        )
    )
    status = F.when(F.expr("malformed_lines > 0"), MALFORMED)
    for feed in FEEDS:
        is_feed_file = F.substring_index("file_path", "/", -1) == feed.file_name
        status = status.when(is_feed_file, header_status(feed))
    status = status.otherwise(header_status())
    return (
        headers.join(counts, "file_path", "left")
        .fillna(0, ["data_lines", "malformed_lines"])
        .select(*counts.columns, status.alias("status"))
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer the type of each column of each file from all its well-formed lines."""
    headers = materialize(extract_file_headers(lines))
    cell = null_if_missing(F.col("cell"))
    profiles = (
        _parse_records(lines, headers)
        .select(
            "file_path",
            F.expr("posexplode(if(is_malformed, NULL, cells)) AS (index, cell)"),
        )
        .select("file_path", "index", infer_cell_kind(cell).alias("kind"))
        .groupBy("file_path", "index")
        .agg(
            F.max("kind").alias("kind"),
            F.expr("count_if(kind = 0) AS missing_cells"),
            F.expr("count_if(kind > 0) AS present_cells"),
        )
    )
    columns = headers.select(
        "file_path", F.posexplode("header").alias("index", "column_name")
    )
    return (
        columns.join(profiles, ["file_path", "index"], "left")
        .fillna(0)
        .select(
            "file_path",
            F.expr("index + 1L AS position"),
            "column_name",
            F.get(F.lit(list(CELL_KINDS)), "kind").alias("inferred_type"),
            "missing_cells",
            "present_cells",
        )
    )


def parse_by_name(
    lines: DataFrame,
    feed: Feed,
    headers: DataFrame | None = None,
    rules: CellParsingRules = LANDING_RULES,
) -> DataFrame:
    """Parse a feed's data lines into typed columns, mapping cells to columns by header name.

    Each line keeps its input columns and gains a ``status`` and the feed's columns, which are
    null unless the status is ``ok``.

    If ``headers`` from ``extract_file_headers`` is given, it selects the files to parse. Each line
    then also gains its additional columns, and an ``extras`` map from undeclared header names to
    cell values.
    """
    passthrough_columns = list(lines.columns)
    if headers is None:
        lines = filter_feed_lines(lines, feed)
        headers = extract_file_headers(lines)
    else:
        passthrough_columns += [
            *headers.drop("file_path", "header_row_id", "header").columns,
            "extras",
        ]

    def find_positions(names: Column) -> Column:
        return F.transform(
            names, lambda name: F.array_position("header", name).cast("int")
        )

    positions = {
        "places": F.array(
            *(_header_position(feed, name) for name in feed.delivered.names)
        ),
        "extras": F.map_from_arrays(
            extra_column_names(feed), find_positions(extra_column_names(feed))
        ),
    }
    cells = {
        "extras": F.expr(
            "transform_values(extras, (_, at) -> try_element_at(cells, at))"
        )
    }
    for index, column in enumerate(feed.delivered):
        missing_tokens = (
            rules.missing_text if column.dataType == StringType() else MISSING_TOKENS
        )
        cells[column.name] = null_if_missing(
            F.expr(f"try_element_at(cells, places[{index}])"), missing_tokens
        )
    error_status = F.when(F.col("is_malformed"), MALFORMED).when(
        F.col("is_short"), MISSING_COLUMNS
    )
    layouts = headers.withColumns(
        {**positions, "is_short": header_status(feed) == MISSING_COLUMNS}
    )
    return _cast_records(
        _parse_records(lines, layouts).withColumns({**cells, "flaw": error_status}),
        feed,
        passthrough_columns,
        rules,
    )


def extra_column_names(feed: Feed) -> Column:
    """Return the distinct names in ``header`` that the feed does not declare."""
    return F.array_except(
        "header", F.lit([*feed.delivered.names, *feed.aliases.values()])
    )


def header_status(feed: Feed | None = None) -> Column:
    """Return a file's status from its header alone. Without a feed, no columns are required."""
    status = F.when(F.expr("header_row_id IS NULL"), EMPTY)
    status = status.when(F.expr("header IS NULL"), MALFORMED)
    if feed:
        has_missing_columns = F.greatest(
            *(_header_position(feed, n).isNull() for n in feed.delivered.names)
        )
        status = status.when(has_missing_columns, MISSING_COLUMNS)
    return status.otherwise(OK)


def parse_by_position(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse like ``parse_by_name``, but ignore the header and map cells in schema order.

    Only empty cells count as missing, and a missing cell in a required column is a bad value.
    """
    lines = filter_feed_lines(lines, feed)
    schema_headers = extract_file_headers(lines).withColumn(
        "header", F.lit(feed.delivered.names)
    )
    cells = {
        name: F.expr(f"nullif(get(cells, {index}), '')")
        for index, name in enumerate(feed.delivered.names)
    }
    error_status = F.when(F.col("is_malformed"), MALFORMED)
    for column in feed.delivered:
        if not column.nullable:
            error_status = error_status.when(cells[column.name].isNull(), BAD_VALUE)
    records = _parse_records(lines, schema_headers).withColumns(
        {**cells, "flaw": error_status}
    )
    return _cast_records(records, feed, lines.columns, LANDING_RULES)


def find_first_failures(parsed: DataFrame) -> DataFrame:
    """Return the first failing line and the number of failing lines for each file that has any."""
    first_failure = F.min_by(F.struct("row_id", "line", "status"), "row_id")
    return (
        parsed.filter(F.col("status") != OK)
        .groupBy("file_path")
        .agg(first_failure.alias("first"), F.count("*").alias("failing_lines"))
        .select("file_path", "first.*", "failing_lines")
    )


def summarize_parsed_files(
    headers: DataFrame, parsed: DataFrame, feed: Feed
) -> DataFrame:
    """Add each file's ``data_lines`` count and parse failure ``reason``, if any, to ``headers``."""
    failure = F.when(F.col("status") != OK, F.struct("row_id", "status"))
    counts = parsed.groupBy("file_path").agg(
        F.count("*").alias("data_lines"), F.min(failure).alias("failure")
    )
    reason = F.coalesce(
        F.nullif(header_status(feed), F.lit(OK)),
        F.expr("concat(failure.status, ' at row ', failure.row_id)"),
    )
    summary_columns = {"data_lines": F.zeroifnull("data_lines"), "reason": reason}
    return (
        headers.join(counts, "file_path", "left")
        .withColumns(summary_columns)
        .drop("header", "failure")
    )


def _parse_records(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Split data lines into ``cells``, and flag those that do not match the header's width."""
    layouts = headers.withColumn("width", F.array_size("header")).drop("header")
    return (
        join_lookup(lines.filter("line != ''"), layouts, "file_path")
        .filter("row_id > header_row_id")
        .withColumn("cells", optimization_barrier(split_record(F.col("line"))))
        .withColumn("is_malformed", F.expr("(array_size(cells) = width) IS NOT TRUE"))
    )


def _cast_records(
    records: DataFrame,
    feed: Feed,
    passthrough_columns: list[str],
    rules: CellParsingRules,
) -> DataFrame:
    """Cast string cells to the feed's types, and set the final status of each line."""
    typed_values = F.struct(
        *(
            parse_cell(F.col(c.name), c.dataType, rules).alias(c.name)
            for c in feed.delivered
        )
    )
    cast_failed = " OR ".join(
        f"({name} IS NOT NULL AND typed.{name} IS NULL)"
        for name in feed.delivered.names
    )
    status = F.coalesce("flaw", F.when(F.expr(cast_failed), BAD_VALUE), F.lit(OK))
    return (
        records.withColumn("typed", typed_values)
        .withColumn("status", status)
        .withColumn("typed", F.when(F.col("status") == OK, F.col("typed")))
        .select(*passthrough_columns, "status", "typed.*")
    )


def _header_position(feed: Feed, name: str) -> Column:
    """Return a column's first 1-based position in ``header``, else its alias's, else null."""
    candidates = [name, feed.aliases[name]] if name in feed.aliases else [name]
    positions = (
        F.nullifzero(F.array_position("header", candidate)) for candidate in candidates
    )
    return F.coalesce(*positions).cast("int")
