"""Read and write CSV files with headers so that text round-trips unchanged.

External files are parsed with the same strict grammar regardless of size, and are splittable even
if their cells contain line breaks; see ``records`` and ``functions.cells``. Empty lines are skipped.
"""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillwise.errors import (
    SPARK_JOB_ERRORS,
    ExportError,
    UnreadableInputError,
    data_errors,
    fail_job,
)
from tillwise.functions.cells import (
    FILE_RULES,
    KIND_TYPES,
    MISSING_TOKENS,
    infer_cell_kind,
    parse_cell,
    optimization_barrier,
    null_if_missing,
    split_record,
    strip_bom,
)
from tillwise.functions.text import quoted
from tillwise.operators.joins import join_lookup
from tillwise.operators.landing import extract_file_headers
from tillwise.sources.records import read_records, record_text, scan_lines
from tillwise.sources.tables import conform_to_schema
from tillwise.storage import materialize, require_replaceable

# Quotes are doubled and nothing else is escaped. Spark's defaults treat backslashes, and NUL
# characters before a quote, as escapes, and its writer trims spaces.
WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "maxRecordsPerFile": 2_000_000,
}
_READ_BACK_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": True,
    "mode": "FAILFAST",
}

# A deliberately high estimate of cell size, used to keep each file within one input partition.
_ESTIMATED_BYTES_PER_CELL = 64


def read_csv(
    spark: SparkSession, path: str, null_tokens: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Read CSV with a header, validating all records and inferring integer, float or string types.

    Dates remain strings. Spark's schema inference would parse ``2567-01-15`` as a Gregorian
    date, bypassing the era conversion.
    """
    raw_df = scan_csv(spark, path)
    columns = {
        name: null_if_missing(F.col(quoted(name)), null_tokens)
        for name in raw_df.columns
    }
    with data_errors():
        kinds = raw_df.agg(
            *(F.max(infer_cell_kind(column)) for column in columns.values())
        ).first()
    dtypes = [KIND_TYPES[kind] if kind else "string" for kind in kinds]
    return raw_df.select(
        *(columns[name].cast(dtype).alias(name) for name, dtype in zip(columns, dtypes))
    )


def read_csv_typed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV with a header, applying ``schema`` by position and eagerly validating all records.

    Raises ``UnreadableInputError`` for a record that does not match the schema or has too few
    fields, and ``ValidationError`` for a missing value in a non-nullable column.
    """
    df = scan_csv(spark, path, schema)
    with data_errors():
        # Casts and checks are lazy, so use a noop write to evaluate every column.
        conform_to_schema(df, schema).write.format("noop").mode("append").save()
    return df


@data_errors()
def scan_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Scan CSV with a header, applying ``schema`` by position if given.

    Without a schema, all files must share the same header and every column is a string.
    An invalid header raises immediately. A malformed record fails the job that reads it; see
    ``data_errors``.
    """
    headers_df, records_df = _split_headers_and_records(spark, path)
    distinct_df = headers_df.select(
        "header" if schema is None else F.array_size("header")
    ).distinct()
    header_variants = [value for (value,) in distinct_df.take(2)]
    names = header_variants[0] if schema is None else schema.names
    if names is None or header_variants != [names if schema is None else len(names)]:
        raise UnreadableInputError(
            f"The headers in {path} are malformed or do not fit: {header_variants}"
        )
    if len({name.lower() for name in names}) < len(names) or "\r" in "".join(names):
        raise UnreadableInputError(
            f"The header in {path} has repeated or broken names: {names}"
        )

    is_well_formed = F.array_size("cells") == len(names)
    error_expr = fail_job(
        UnreadableInputError, F.expr("'Malformed record in ' || file_path")
    )
    raw_df = (
        records_df.withColumn("cells", split_record(F.col("line")))
        .select(
            optimization_barrier(
                F.when(is_well_formed, F.col("cells")).otherwise(error_expr)
            ).alias("cells")
        )
        .selectExpr(
            *(
                f"nullif(cells[{n}], '') AS {quoted(name)}"
                for n, name in enumerate(names)
            )
        )
    )
    return raw_df if schema is None else cast_columns(raw_df, schema)


def cast_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast the string columns named in ``schema`` to their types, leaving the others unchanged.

    Tokens such as ``NA`` become null, except in columns declared as strings. A missing column
    raises immediately. Any other unparseable value fails the job that reads it, which
    ``data_errors`` reports as ``UnreadableInputError``.
    """
    missing_columns = [name for name in schema.names if name not in df.columns]
    if missing_columns:
        raise UnreadableInputError(f"The header lacks {', '.join(missing_columns)}")
    fields_to_cast = [
        field for field in schema if not isinstance(field.dataType, StringType)
    ]
    return df.withColumns(
        {f.name: cast_or_fail(F.col(quoted(f.name)), f) for f in fields_to_cast}
    )


def cast_or_fail(cell: Column, field: StructField) -> Column:
    """Cast a cell to the type of ``field``, failing the job on an unparseable non-missing value."""
    error_expr = fail_job(
        UnreadableInputError, F.concat(F.lit(f"Unreadable {field.name}: "), cell)
    )
    value = parse_cell(cell, field.dataType, FILE_RULES)
    return F.coalesce(value, F.when(null_if_missing(cell).isNotNull(), error_expr))


def write_csv(df: DataFrame, path: str) -> None:
    """Write a directory of size-limited UTF-8 CSV files with headers, overwriting earlier output.

    ``read_csv_output`` cannot split a file, so wider schemas and a smaller ``maxPartitionBytes``
    result in fewer records per file. If ``df`` is sorted, reading the files in name order
    preserves the sort order.
    """
    require_replaceable(df.sparkSession, path, "csv")
    string_df = df.selectExpr(
        *(f"string({quoted(name)}) AS {quoted(name)}" for name in df.columns)
    )
    options = {**WRITE_OPTIONS, "maxRecordsPerFile": _estimate_records_per_file(df)}
    try:
        with data_errors():
            string_df.write.options(**options).mode("overwrite").csv(str(path))
    except SPARK_JOB_ERRORS as error:
        raise ExportError(f"Cannot write {path}") from error


def read_csv_output(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read files written by ``write_csv``, using ``schema`` if given or as strings otherwise.

    These files are well-formed and each fits in one input partition, so one pass of Spark's parser
    is enough. Raises ``FileNotFoundError`` if there are no files.
    """
    try:
        return spark.read.options(**_READ_BACK_OPTIONS).csv(str(path), schema)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise FileNotFoundError(f"There is no file in {path}") from error
        raise


def _estimate_records_per_file(df: DataFrame) -> int:
    """How many records of ``df`` fit into ``spark.sql.files.maxPartitionBytes``."""
    max_partition_bytes = (
        df.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    max_records = max_partition_bytes // (
        _ESTIMATED_BYTES_PER_CELL * max(len(df.columns), 1)
    )
    return min(max(max_records, 1), WRITE_OPTIONS["maxRecordsPerFile"])


def _split_headers_and_records(
    spark: SparkSession, path: str
) -> tuple[DataFrame, DataFrame]:
    """Return the file headers and the data records as separate DataFrames.

    Usually each line is a record, and all files share a header that appears only on the first line.
    One pass detects this fast path, which skips the copying and row numbering other input needs.
    """
    lines_df = (
        scan_lines(spark, path).withColumn("line", record_text()).filter("line != ''")
    )
    first_row = lines_df.select("line", split_record(strip_bom(F.col("line")))).first()
    if first_row is None and not lines_df.inputFiles():
        raise FileNotFoundError(f"There is no file in {path}")
    if first_row is None:
        raise UnreadableInputError(f"There is no header in {path}")

    is_header = F.col("line") == first_row.line
    first_split_pos = F.expr("if(start = 0, place, NULL)")
    starts_with_header = F.min(F.when(is_header, first_split_pos)) == F.min(
        first_split_pos
    )
    can_use_fast_path = (
        starts_with_header & (F.count_if(is_header) == 1) & ~F.max("is_open")
    )
    if (
        lines_df.groupBy("file_path")
        .agg(can_use_fast_path.alias("ok"))
        .filter("ok IS NOT TRUE")
        .isEmpty()
    ):
        header = F.lit(first_row[1]).cast("array<string>").alias("header")
        return spark.range(1, numPartitions=1).select(header), lines_df.filter(
            ~is_header
        )

    records_df = read_records(spark, path)
    headers_df = materialize(extract_file_headers(records_df))
    joined_df = join_lookup(
        records_df.filter("line != ''"), headers_df.drop("header"), "file_path"
    )
    return headers_df.filter("header_row_id IS NOT NULL"), joined_df.filter(
        "row_id > header_row_id"
    )
