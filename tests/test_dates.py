"""Tests for parsing Common Era and Buddhist Era dates and computing day differences."""

from datetime import date, datetime
from itertools import product

from pyspark.sql import functions as F

from tests.support import rows, table
from tillwise.functions.dates import (
    calendar_days_since,
    elapsed_days_since,
    parse_sale_timestamp,
)
from tillwise.operators.cleaning import normalize_timestamps

VALID_DATES = {
    "2024-01-15": datetime(2024, 1, 15),
    "2024/1/5": datetime(2024, 1, 5),
    "2024-01-15 1:2:3": datetime(2024, 1, 15, 1, 2, 3),
    "2567-01-15 10:30:00": datetime(2024, 1, 15, 10, 30),
    "2567/02/29": datetime(2024, 2, 29),
    "2501-01-01": datetime(1958, 1, 1),
    "2500-01-01": datetime(2500, 1, 1),
    "0001-01-01": datetime(1, 1, 1),
    "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
}

# Synthetic malformed date strings.
INVALID_DATES = [
    None,
    "",
    "2568-02-29",
    "0000-01-01",
    "15/01/2024",
    "15/01/24",
    "2024-01/15",
    "2024-13-01",
    "2024-01-15T10:30:00",
    "2024-01-15 10:30",
    "2024-01-15 10:30:00.123",
    "2024-01-15 10:30:00+07:00",
    "2024-01-15 24:00:00",
    "2024-01-15 10:60:00",
    "2024-01-15 23:59:60",
    "2024-01-15  10:30:00",
    " 2024-01-15",
    "2024-01-15\n",
    "+2024-01-15",
    "２０２４-01-15",
]


def parse_timestamps(spark, texts):
    df = table(spark, "text string", [(text,) for text in texts])
    return dict(df.select("text", parse_sale_timestamp(F.col("text"))).collect())


def test_parses_valid_dates(spark):
    assert parse_timestamps(spark, VALID_DATES) == VALID_DATES


def test_invalid_dates_parse_to_null(spark):
    assert parse_timestamps(spark, INVALID_DATES) == dict.fromkeys(INVALID_DATES)


def test_parsing_matches_proleptic_gregorian_calendar(spark):
    expected = {}
    for year, month, day in product(
        [1582, 1900, 2000, 2443, 2543, 2568], range(14), range(33)
    ):
        try:
            timestamp = datetime(year - 543 if year > 2500 else year, month, day)
        except ValueError:
            timestamp = None
        expected[f"{year}/{month}/{day}"] = timestamp
    assert parse_timestamps(spark, expected) == expected


def test_normalize_timestamps_is_idempotent(spark):
    normalized_df = normalize_timestamps(
        table(spark, "sold string", [("3110-01-01",)]), "sold"
    )
    assert rows(normalize_timestamps(normalized_df, "sold")) == [
        (datetime(2567, 1, 1),)
    ]


def test_era_threshold_and_offset_are_configurable(spark):
    raw_df = table(spark, "sold string", [("2684-05-01",), ("2567-05-01",)])
    normalized_df = normalize_timestamps(
        raw_df, "sold", era_threshold=2600, era_offset=660
    )
    assert rows(normalized_df) == [(datetime(2024, 5, 1),), (datetime(2567, 5, 1),)]


def test_elapsed_and_calendar_days_differ(spark):
    expected = {
        datetime(2024, 12, 31, 23): (0, 1),
        datetime(2024, 12, 31, 1): (1, 1),
        datetime(2024, 12, 31, 1, 0, 0, 1): (0, 1),
        datetime(2025, 1, 1, 1, 0, 0, 1): (-1, 0),
        datetime(2024, 7, 1, 1, 30): (183, 184),
        None: (None, None),
    }
    sold_at = F.col("sold")
    days_df = table(
        spark, "sold timestamp_ntz", [(timestamp,) for timestamp in expected]
    ).select(
        sold_at,
        elapsed_days_since(sold_at, datetime(2025, 1, 1, 1)),
        calendar_days_since(sold_at, date(2025, 1, 1)),
    )
    assert {row[0]: row[1:] for row in days_df.collect()} == expected


def test_as_of_time_defaults_to_now(spark):
    sold_at = F.expr("localtimestamp() - INTERVAL 3 DAYS")
    days_df = spark.range(1).select(
        elapsed_days_since(sold_at), calendar_days_since(sold_at)
    )
    assert rows(days_df) == [(3, 3)]
