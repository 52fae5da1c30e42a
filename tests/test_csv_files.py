"""Tests for CSV I/O and feed deliveries. The malformed files are synthetic."""

import random
from datetime import datetime
from decimal import Decimal

import pytest

from tests.support import rows, table, write_text
from tillwise.errors import (
    ExportError,
    UnreadableInputError,
    ValidationError,
    data_errors,
)
from tillwise.operators.landing import check_files, parse_by_name
from tillwise.schemas import CUSTOMER_FEED, CUSTOMERS_SCHEMA, TRANSACTION_FEED
from tillwise.session import run_concurrently, session_settings
from tillwise.sources.csv_files import (
    read_csv_output,
    read_csv,
    read_csv_typed,
    scan_csv,
    write_csv,
)
from tillwise.sources.deliveries import read_deliveries

HEADER = "customer_id,name,email"
RECORD = "1,Ann,a@b.test"
EXPECTED_ROW = (1, "Ann", "a@b.test")

# Each case holds the file contents and the expected rows, or None if the file is unreadable.
CSV_GRAMMAR_CASES = {
    "LF then CRLF": (
        f"{HEADER}\n" + f"{RECORD}\n" * 9 + f"{RECORD}\r\n" * 9,
        [EXPECTED_ROW] * 18,
    ),
    "CRLF then LF": (
        f"{HEADER}\r\n" + f"{RECORD}\r\n" * 9 + f"{RECORD}\n" * 9,
        [EXPECTED_ROW] * 18,
    ),
    "empty lines": (
        "\r\n" * 60 + f"{HEADER}\n\n{RECORD}\n\r\n{RECORD}",
        [EXPECTED_ROW] * 2,
    ),
    "bare CR": (
        f"{HEADER}\n" + f"{RECORD}\n" * 9 + "2,B\ro,e\n",
        [EXPECTED_ROW] * 9 + [(2, "B\ro", "e")],
    ),
    "quoted breaks": (
        f"{HEADER}\n" + '1,"a\r\n\n""b"",\nc","\n"\r\n' * 9,
        [(1, 'a\r\n\n"b",\nc', "\n")] * 9,
    ),
    "line of a space": (f"{HEADER}\n" + f"{RECORD}\n" * 9 + f" \n{RECORD}\n", None),
    "unclosed quote": (f'{HEADER}\n1,Ann,"a@b.test\n' + f"{RECORD}\n" * 20, None),
    "two stray quotes": (
        f'{HEADER}\n1,7" A,e\n' + f"{RECORD}\n" * 9 + '1,9" B,e\n',
        None,
    ),
    "CR line ends": (f"{HEADER},note\r{RECORD},x\r", None),
}


@pytest.fixture(params=["64", "128m"])
def any_split(request, spark):
    """Run a test twice: with input splits of a few lines each, and with unsplit files."""
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": request.param}):
        yield


@pytest.mark.parametrize(
    ("text", "expected"), CSV_GRAMMAR_CASES.values(), ids=CSV_GRAMMAR_CASES
)
def test_readers_parse_consistently_across_split_sizes(
    spark, tmp_path, any_split, text, expected
):
    path = write_text(tmp_path / "a.csv", text)
    readers = [
        lambda: read_csv(spark, path),
        lambda: read_csv_typed(spark, path, CUSTOMERS_SCHEMA),
        lambda: read_deliveries(spark, path, CUSTOMER_FEED).rows,
    ]

    def try_read_rows(reader):
        try:
            with data_errors():
                return rows(reader(), *CUSTOMERS_SCHEMA.names)
        except UnreadableInputError:
            return None

    assert run_concurrently(spark, try_read_rows, readers) == [expected] * 3


def test_scan_keeps_rows_equal_to_header_and_rejects_mismatched_headers(
    spark, tmp_path
):
    write_text(tmp_path / "a.csv", "x,y\n1,2\nx,y\n")
    write_text(tmp_path / "b.csv", '"x",y\n3,4\n')
    assert rows(scan_csv(spark, tmp_path)) == [("1", "2"), ("3", "4"), ("x", "y")]
    write_text(tmp_path / "c.csv", "y,x\nx,y\n")
    with pytest.raises(UnreadableInputError, match="headers"):
        scan_csv(spark, tmp_path)


def test_plain_files_are_read_in_place_and_invalid_utf8_is_rejected(spark, tmp_path):
    path = write_text(tmp_path / "a.csv", "x\n1\n")
    assert scan_csv(spark, path).inputFiles() == [f"file://{path}"]
    (tmp_path / "b.csv").write_bytes(b"x\nCaf\xe9\n")
    with pytest.raises(UnreadableInputError, match="b.csv"):
        read_csv(spark, tmp_path)


def test_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = random.Random(5)
    alphabet = "\",\\\n\r\t a#'\0\ufeff\u2028\x85ส"

    def random_string():
        return "".join(rng.choices(alphabet, k=rng.randrange(1, 6)))

    timestamps = [
        None,
        datetime(1, 1, 1),
        datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime.max,
    ]
    records = [
        (n, random_string(), timestamps[n % 4], random_string()) for n in range(5000)
    ]
    records += [(5000, "NA", None, '"x' * 100_000), (5001, None, None, None)]
    df = table(
        spark, "id long, first string, moment timestamp_ntz, last string", records
    )
    write_csv(df, tmp_path / "export")
    assert rows(scan_csv(spark, tmp_path / "export", df.schema)) == records
    assert rows(read_csv_output(spark, tmp_path / "export", df.schema)) == records


def test_export_overwrites_previous_output_and_escapes_quotes(spark, tmp_path):
    write_csv(spark.range(100), tmp_path)
    write_csv(
        table(spark, "id long, name string", [(1, 'a "b"')]).coalesce(1), tmp_path
    )
    assert [file.read_text() for file in tmp_path.glob("*.csv")] == [
        'id,name\n1,"a ""b"""\n'
    ]


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    notes_path = write_text(tmp_path / "notes.txt", "keep me")
    for path in (tmp_path, notes_path):
        with pytest.raises(ExportError, match="not earlier output"):
            write_csv(spark.range(1), path)
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_unwritable_path_raises_export_error(spark, tmp_path):
    write_text(tmp_path / "file", "not a folder")
    with pytest.raises(ExportError):
        write_csv(spark.range(1), tmp_path / "file" / "export")


def test_schema_inference_ignores_nulls_and_keeps_dates_as_strings(spark, tmp_path):
    text = "id,unit.price,date,note\n1,2,2567-01-15,\nNA,2.5,,NULL\n"
    path = write_text(tmp_path / "a.csv", text)
    df = read_csv(spark, path)
    assert [data_type for _, data_type in df.dtypes] == [
        "bigint",
        "double",
        "string",
        "string",
    ]
    assert rows(df) == [(None, 2.5, None, None), (1, 2.0, "2567-01-15", None)]
    assert rows(read_csv(spark, path, null_tokens=()), "id") == [("1",), ("NA",)]


def test_missing_and_empty_files_raise_different_errors(spark, tmp_path):
    for missing_path in (tmp_path / "absent.csv", tmp_path):
        with pytest.raises(FileNotFoundError):
            read_csv(spark, missing_path)
    with pytest.raises(UnreadableInputError):
        read_csv(spark, write_text(tmp_path / "empty.csv", ""))


def test_read_csv_typed_maps_columns_by_position(spark, tmp_path):
    path = write_text(tmp_path / "a.csv", "x,y,z\r\n1,Ann,\r\n")
    assert rows(read_csv_typed(spark, path, CUSTOMERS_SCHEMA)) == [(1, "Ann", None)]


@pytest.mark.parametrize(
    ("record", "error"),
    [
        (",Ann,a@b.test", ValidationError),
        ("one,Ann,a@b.test", UnreadableInputError),
        ("1,Ann", UnreadableInputError),
        ("1,Ann,a@b.test,more", UnreadableInputError),
    ],
)
def test_read_csv_typed_rejects_schema_violations(spark, tmp_path, record, error):
    with pytest.raises(error):
        read_csv_typed(
            spark,
            write_text(tmp_path / "a.csv", f"x,y,z\n{record}\n"),
            CUSTOMERS_SCHEMA,
        )


def test_read_deliveries_casts_columns_by_header_name(spark, tmp_path):
    text = "\ufeffprice,till,transaction_date,quantity,product_id,customer_id\n1.5,a,x,,7.0,-3\n"
    result = read_deliveries(
        spark, write_text(tmp_path / "a.csv", text), TRANSACTION_FEED
    )
    columns = [*TRANSACTION_FEED.delivered.names, "till", "row_id"]
    assert rows(result.rows, *columns) == [(-3, 7, None, Decimal("1.50"), "x", "a", 2)]


def test_null_tokens_apply_to_numeric_but_not_string_columns(spark, tmp_path):
    text = "customer_id,product_id,quantity,price,date\nNA,null,N/A,NaN,NA\n"
    result = read_deliveries(
        spark, write_text(tmp_path / "a.csv", text), TRANSACTION_FEED
    )
    assert rows(result.rows, *TRANSACTION_FEED.delivered.names) == [
        (None, None, None, None, "NA")
    ]


@pytest.mark.parametrize(
    "files",
    [
        ["customer_id,name\n1,Ann\n"],
        ["customer_id,name,email\n1.5,Ann,a@b.test\n"],
        ["customer_id,name,email\n1,Ann\n"],
        ["customer_id,name,email\n1,Ann,a@b.test\n", "customer_id;name;email\n"],
    ],
    ids=["absent column", "fractional id", "short record", "one of two files"],
)
def test_unreadable_deliveries_fail(spark, tmp_path, files):
    for index, text in enumerate(files):
        write_text(tmp_path / f"{index}.csv", text)
    with pytest.raises(UnreadableInputError), data_errors():
        read_deliveries(spark, tmp_path, CUSTOMER_FEED).rows.collect()


@pytest.mark.parametrize(
    "cells", ["1,1.005", "1,1e3", " 7,1", "+7,1", "9223372036854775808,1"]
)
def test_numbers_are_not_rounded_or_trimmed_in_strict_or_lenient_mode(
    spark, tmp_path, cells
):
    text = f"customer_id,price,product_id,quantity,date\n{cells},,,\n"
    path = write_text(tmp_path / "a.csv", text)
    lenient_result = read_deliveries(
        spark, path, TRANSACTION_FEED, reject_unreadable=True
    )
    assert rows(lenient_result.verdicts, "reason") == [("bad_value at row 2",)]
    with pytest.raises(UnreadableInputError, match="bad_value at row 2"), data_errors():
        read_deliveries(spark, path, TRANSACTION_FEED).rows.count()


@pytest.mark.parametrize("width", [2, 20])
def test_single_task_output_is_read_back_as_multiple_partitions(spark, tmp_path, width):
    column_exprs = (f"concat(id, '\\n', repeat('x', 40)) AS c{n}" for n in range(width))
    df = spark.range(3000, numPartitions=1).selectExpr(*column_exprs)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "100000"}):
        write_csv(df, tmp_path)
        reloaded_df = read_csv_output(spark, tmp_path, df.schema)
        assert max(file.stat().st_size for file in tmp_path.glob("*.csv")) <= 100_000
        assert reloaded_df.rdd.getNumPartitions() > width
        assert rows(reloaded_df) == rows(df)


def test_very_long_and_wide_lines_are_parsed_without_truncation(spark):
    name = 'x",' * 200_000
    escaped = name.replace('"', '""')
    texts = [
        "customer_id,name,email",
        f'1,"{escaped}",e',
        '"a",' * 100_000,
        f'1,"{escaped}',
    ]
    lines = table(
        spark, "landing_lines", [(n, "a/customers.csv", t) for n, t in enumerate(texts)]
    )
    assert rows(check_files(lines)) == [("a/customers.csv", 3, 2, 2, "malformed")]
    assert rows(
        parse_by_name(lines, CUSTOMER_FEED).filter("status = 'ok'"), "name"
    ) == [(name,)]
