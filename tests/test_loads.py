"""Tests for CSV-to-warehouse loads, including rejected files, interruptions and reruns.

All input files, including the malformed ones, are synthetic.
"""

import os
import re
from datetime import datetime

import pytest

from tests.support import (
    DEFAULT_ARRIVAL_TIME,
    delivered,
    make_fact_df,
    rows,
    make_sale,
    stage_totals,
    table,
    write_text,
)
from tillwise.errors import SPARK_JOB_ERRORS, UnreadableInputError, ValidationError
from tillwise.operators import feeds
from tillwise.operators.dimensions import get_current_rows
from tillwise.plans import reports, star_schema, upserts
from tillwise.plans.loads import LoadOptions, load_feed, staging_folder, write_load
from tillwise.schemas import (
    CUSTOMER_FEED,
    DIM_CUSTOMERS,
    DIM_DATES,
    DIM_PRODUCTS,
    FACT_TRANSACTIONS,
    OFFENDING_CUSTOMERS,
    PRODUCT_FEED,
    QUARANTINED_CUSTOMERS,
    TRANSACTION_FEED,
    UNREADABLE_DATES,
)
from tillwise.sources.csv_files import scan_csv, write_csv
from tillwise.sources.datasets import read_facts
from tillwise.sources.deliveries import Deliveries, read_deliveries
from tillwise.sources.warehouse import Warehouse

MIXED_LAYOUT_OPTIONS = LoadOptions(mixed_layouts=True)

CUSTOMERS_CSV = "customer_id,name,email\n1,Ann,ann@example.com\n1,Ann Later,bad\n,,\n2.0,NA,n@b.test\n"
PRODUCTS_CSV = "product_id,product_name,category\n10,Hammer,Tools\n11,,\n,Ghost,Tools\n"
SALES_HEADER = "customer_id,product_id,quantity,price,date"
SALES_CSV = f"{SALES_HEADER}\n1,10,2,100.00,2567/02/29\n2,11,-1,,2024-01-15 10:30:00\n,10,1,5,soon\n"


@pytest.fixture
def inbox(tmp_path):
    for name, text in {
        "customers": CUSTOMERS_CSV,
        "products": PRODUCTS_CSV,
        "transactions": SALES_CSV,
    }.items():
        write_text(tmp_path / "inbox" / f"{name}.csv", text)
    return tmp_path / "inbox"


def get_added_row_counts(result):
    return [row.rows_added for row in result.row_counts.collect()]


def make_sales_deliveries(spark, *rows_per_file):
    files = [
        [(1, 10, 1, None, "2024-01-15")] * row_count for row_count in rows_per_file
    ]
    return Deliveries(
        TRANSACTION_FEED, table(spark, "transaction_feed", delivered(*files))
    )


def stop(*_args, **_kwargs):
    raise InterruptedError


def test_rejected_file_is_logged_and_does_not_block_other_files(
    spark, warehouse, tmp_path
):
    write_text(tmp_path / "in" / "good.csv", CUSTOMERS_CSV)
    write_text(
        tmp_path / "in" / "bad.csv", f"{CUSTOMERS_CSV}1,,a@b.test\n3,Cy,cy@example\n"
    )
    load_feed(read_deliveries(spark, tmp_path / "in", CUSTOMER_FEED), warehouse)

    assert rows(warehouse.read(DIM_CUSTOMERS), "customer_id", "name") == [
        (1, "Ann"),
        (2, "NA"),
    ]
    staged_df = scan_csv(spark, staging_folder(warehouse, "customers"))
    assert rows(staged_df, "customer_id", "name") == [("1", "Ann"), ("2", "NA")]
    assert rows(warehouse.load_log(CUSTOMER_FEED).report(1).drop("file")) == [
        ("loaded", None, 4, 1, 1, 0, 2),
        ("rejected", "required(name): 1; email_format(email): 1", 6, 1, 2, 0, 0),
    ]


def test_rejected_file_loads_after_correction(spark, warehouse):
    for second_id in (10, 11):
        records = delivered([(10, "a", "b"), (second_id, "a", "b")], [(12, "a", "b")])
        load_feed(
            Deliveries(PRODUCT_FEED, table(spark, "product_feed", records)), warehouse
        )
    assert rows(warehouse.read(DIM_PRODUCTS), "product_id") == [(10,), (11,), (12,)]


def test_incremental_load_appends_only_new_deliveries(spark, warehouse, inbox):
    assert get_added_row_counts(star_schema.load_star_schema(inbox, warehouse)) == [
        2,
        2,
        3,
        2,
    ]
    assert rows(warehouse.read(UNREADABLE_DATES), "date_text", "row_count") == [
        ("soon", 1)
    ]
    load_report_df = warehouse.load_log(TRANSACTION_FEED).report(1)
    assert rows(load_report_df.drop("file")) == [
        ("loaded", None, 3, 0, 0, 1, 3, "ok", 2, 1, 2)
    ]

    # The next day's file reuses the name, adds a column, and has a date earlier than any loaded.
    next_day_csv = (
        f'{SALES_HEADER},note\n1,10,1,1,2024-01-15,"a\nb"\n1,10,1,1,2023/5/1,\n'
    )
    os.utime(write_text(inbox / "transactions.csv", next_day_csv), (2e9, 2e9))
    reopened = Warehouse(spark, warehouse.root, "next_day")
    assert get_added_row_counts(star_schema.load_star_schema(inbox, reopened)) == [
        0,
        0,
        2,
        1,
    ]
    assert rows(reopened.read(FACT_TRANSACTIONS), "quantity", "price", "note") == [
        (0, 0, None),
        (1, 1, None),
        (1, 1, "a\nb"),
        (1, 5, None),
        (2, 100, None),
    ]
    assert rows(reopened.read(DIM_DATES)) == [
        (1, datetime(2024, 1, 15), 15, 1, 2024),
        (2, datetime(2024, 2, 29), 29, 2, 2024),
        (3, datetime(2023, 5, 1), 1, 5, 2023),
    ]


def test_row_counts_after_append_rerun_and_overwrite(warehouse, inbox):
    def load_and_get_counts(**options):
        result = star_schema.load_star_schema(inbox, warehouse, LoadOptions(**options))
        return [tuple(row[1:]) for row in result.row_counts.collect()]

    initial_count = 20_000
    warehouse.adopt(
        FACT_TRANSACTIONS,
        make_fact_df(warehouse.spark, [make_sale(1, 10, 1, 1, None)] * initial_count),
    )
    with stage_totals(warehouse.spark) as metrics:
        assert load_and_get_counts() == [
            (0, 2, 2),
            (0, 2, 2),
            (initial_count, 3, initial_count + 3),
            (0, 2, 2),
        ]
    assert load_and_get_counts() == [
        (2, 0, 2),
        (2, 0, 2),
        (initial_count + 3, 0, initial_count + 3),
        (2, 0, 2),
    ]
    assert load_and_get_counts(overwrite=True) == [
        (2, 0, 2),
        (2, 0, 2),
        (initial_count + 3, -initial_count, 3),
        (2, 0, 2),
    ]
    assert initial_count <= metrics["rows_read"] < 1.1 * initial_count


def test_missing_and_unreadable_feeds_do_not_block_other_feeds(warehouse, tmp_path):
    write_text(tmp_path / "in" / "products" / "monday.csv", PRODUCTS_CSV)
    write_text(
        tmp_path / "in" / "transactions.csv", f"{SALES_CSV}1,10,many,5,2024-01-01\n"
    )
    result = star_schema.load_star_schema(tmp_path / "in", warehouse)
    assert get_added_row_counts(result) == [0, 2, 0, 0]
    assert isinstance(result.failures["customers"], FileNotFoundError)
    assert str(result.failures["transactions"]).startswith(
        "bad_value at row 5 of file:"
    )
    with pytest.raises(ExceptionGroup):
        result.raise_on_failure()


def test_uncommitted_load_is_reprocessed_without_duplicates(spark, warehouse):
    load_feed(make_sales_deliveries(spark, 2), warehouse)
    write_load(make_sales_deliveries(spark, 2, 3), warehouse)
    load_feed(make_sales_deliveries(spark, 2, 3, 4), warehouse)
    files = sorted(warehouse.read(FACT_TRANSACTIONS).inputFiles())
    rerun = load_feed(make_sales_deliveries(spark, 2, 3, 4), warehouse)
    assert rows(rerun.files, "status") == [("skipped",)] * 3
    assert sorted(warehouse.read(FACT_TRANSACTIONS).inputFiles()) == files
    assert rows(warehouse.read(FACT_TRANSACTIONS), "row_id") == [
        (n,) for n in range(1, 10)
    ]


def test_rerun_reports_previously_uncommitted_rows_as_added(spark, warehouse, tmp_path):
    path = write_text(tmp_path / "in" / "products.csv", PRODUCTS_CSV)
    write_load(read_deliveries(spark, path, PRODUCT_FEED), warehouse)
    assert get_added_row_counts(
        star_schema.load_star_schema(tmp_path / "in", warehouse)
    ) == [0, 2, 0, 0]


def test_files_removed_by_overwrite_can_be_reloaded(spark, warehouse):
    load_feed(make_sales_deliveries(spark, 2, 3), warehouse)
    load_feed(make_sales_deliveries(spark, 2), warehouse, LoadOptions(overwrite=True))
    assert warehouse.read(FACT_TRANSACTIONS).count() == 2
    load_feed(make_sales_deliveries(spark, 2, 3), warehouse)
    assert warehouse.read(FACT_TRANSACTIONS).count() == 5


def test_unreadable_input_prevents_overwrite(spark, warehouse, tmp_path):
    load_feed(make_sales_deliveries(spark, 2), warehouse)
    path = write_text(tmp_path / "a.csv", f"{SALES_CSV}1,10,many,5,2024-01-01\n")
    options = LoadOptions(stage=False, overwrite=True)
    with pytest.raises(UnreadableInputError):
        load_feed(read_deliveries(spark, path, TRANSACTION_FEED), warehouse, options)
    assert warehouse.read(FACT_TRANSACTIONS).count() == 2


def test_rejected_file_prevents_overwrite(spark, warehouse):
    warehouse.adopt(
        DIM_PRODUCTS,
        table(spark, DIM_PRODUCTS, [(1, "Old", "A", 1, DEFAULT_ARRIVAL_TIME)]),
    )
    raw_df = table(
        spark, "product_feed", delivered([(10, "a", "b")] * 2, [(12, "a", "b")])
    )
    with pytest.raises(ValidationError, match="unique"):
        load_feed(
            Deliveries(PRODUCT_FEED, raw_df), warehouse, LoadOptions(overwrite=True)
        )
    assert rows(warehouse.read(DIM_PRODUCTS), "product_name") == [("Old",)]


def test_mixed_layout_inbox_loads_each_readable_file_once(spark, warehouse, inbox):
    write_text(inbox / "a" / "customers.csv", "email,name,customer_id\nc@b.test,Cy,3\n")
    write_text(inbox / "a" / "products.csv", "product_id;product_name;category\n")
    write_text(inbox / "a" / "transactions.csv", f'{SALES_CSV}1,"10,1,1,2024-01-01\n')
    write_text(inbox / "b" / "products.csv", "\n")
    write_text(inbox / "b" / "transactions.csv", f"{SALES_HEADER}\n")
    result = star_schema.load_star_schema(inbox, warehouse, MIXED_LAYOUT_OPTIONS)
    assert get_added_row_counts(result) == [3, 2, 3, 2]
    assert {
        re.split("inbox/|#", row.file)[1]: row.reason
        for row in result.files().collect()
    } == {
        "customers.csv": None,
        "products.csv": None,
        "transactions.csv": None,
        "a/customers.csv": None,
        "a/products.csv": "missing_columns",
        "a/transactions.csv": "malformed at row 5",
        "b/products.csv": "empty",
        "b/transactions.csv": None,
    }
    assert (
        get_added_row_counts(
            star_schema.load_star_schema(inbox, warehouse, MIXED_LAYOUT_OPTIONS)
        )
        == [0] * 4
    )


def test_quarantine_preserves_raw_customer_records(spark, warehouse):
    records = delivered(
        [(1, "", "a@b.test"), (1, " Ann", "a@b.test"), (1, "Again", "a@b.test")]
    )
    deliveries = Deliveries(CUSTOMER_FEED, table(spark, "customer_feed", records))
    load = load_feed(deliveries, warehouse, LoadOptions(quarantine=True))
    assert rows(load.files) == [("1", "loaded", None, 3, 0, 1, 0, 1)]
    assert rows(warehouse.read(DIM_CUSTOMERS), "name") == [(" Ann",)]
    assert rows(warehouse.read(QUARANTINED_CUSTOMERS).drop("load_id")) == [
        (*records[0], "missing_name"),
        (*records[2], "duplicate"),
    ]


def test_rerun_with_quarantine_loads_valid_rows_from_rejected_file(spark, warehouse):
    files = [(1, "Ann", "a@b.test")], [(2, "Bo", "b@b.test"), (3, None, "c@b.test")]
    raw_df = table(spark, "customer_feed", delivered(*files))
    load_feed(Deliveries(CUSTOMER_FEED, raw_df), warehouse)
    for _ in range(2):
        load_feed(
            Deliveries(CUSTOMER_FEED, raw_df), warehouse, LoadOptions(quarantine=True)
        )
    assert rows(warehouse.read(DIM_CUSTOMERS), "name") == [("Ann",), ("Bo",)]
    assert rows(warehouse.read(QUARANTINED_CUSTOMERS), "customer_id") == [(3,)]


def test_upsert_is_atomic_and_idempotent(spark, warehouse, monkeypatch):
    existing_records = [
        (1, "Old", "A", 1, datetime(2024, 1, 1)),
        (2, "Newer", None, 1, datetime(2026, 1, 1)),
    ]
    upserts.init_current_table(
        table(spark, DIM_PRODUCTS, existing_records), PRODUCT_FEED, warehouse
    )
    incoming_records = delivered(
        [(1, "New", "A"), (2, "Stale", "A"), (3, None, "A")], [(4, "a", "b")] * 2
    )
    deliveries = Deliveries(
        PRODUCT_FEED, table(spark, "product_feed", incoming_records)
    )

    failing_df = spark.range(4).selectExpr(
        "if(id < 3, id, raise_error('stop')) AS product_id"
    )
    with monkeypatch.context() as patch, pytest.raises(SPARK_JOB_ERRORS):
        patch.setattr(upserts, "merge_current", lambda *_: failing_df)
        upserts.upsert_current(deliveries, warehouse)
    assert rows(warehouse.read("current_products"), "product_name") == [
        ("Newer",),
        ("Old",),
    ]

    assert rows(
        upserts.upsert_current(deliveries, warehouse), "product_name", "outcome"
    ) == [
        ("New", "updated"),
        ("Newer", "unchanged"),
        ("Unknown Product", "inserted"),
    ]
    assert (
        rows(upserts.upsert_current(deliveries, warehouse), "outcome")
        == [("unchanged",)] * 3
    )
    assert rows(warehouse.read("rejected_products")) == [(2, "unique(product_id): 1")]
    assert (
        Warehouse(spark, warehouse.root, "after_merge").read("current_products").count()
        == 3
    )


@pytest.mark.parametrize("overwrite", [False, True])
def test_load_is_visible_to_readers_only_after_commit(spark, warehouse, overwrite):
    def get_visible_row_counts():
        fact_dfs = warehouse.read(FACT_TRANSACTIONS), read_facts(spark, warehouse.root)
        return {df.count() for df in fact_dfs}

    load_feed(make_sales_deliveries(spark, 2), warehouse)
    raw_df = table(
        spark, "transaction_feed", delivered([], [(9, 10, 1, None, None)] * 3)
    )
    options = LoadOptions(overwrite=overwrite)
    load = write_load(Deliveries(TRANSACTION_FEED, raw_df), warehouse, options)
    assert get_visible_row_counts() == {2}
    assert rows(reports.create_customer_revenue(warehouse)) == [(1, 0)]
    load.commit()
    assert get_visible_row_counts() == {3 if overwrite else 5}


def test_rejection_logs_invalid_rows_with_record_numbers(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(feeds, "_NUMBERED_TOGETHER", 2)
    path = write_text(
        tmp_path / "a.csv", f'{CUSTOMERS_CSV}\n3,"Two\nLines",cy@example\n4,Di,di\n'
    )
    load_feed(read_deliveries(spark, path, CUSTOMER_FEED), warehouse)
    violations_df = warehouse.read(OFFENDING_CUSTOMERS)
    assert rows(
        violations_df, "row_id", "record_number", "rule", "id", "bad_email"
    ) == [
        (7, 5, "bad_email", 3, "cy@example"),
        (9, 6, "bad_email", 4, "di"),
    ]


def test_file_without_parseable_dates_loads_but_fails_date_step(warehouse, inbox):
    write_text(
        inbox / "transactions_late.csv", f"{SALES_HEADER}\n1,10,1,1,15/01/2024\n"
    )
    result = star_schema.load_star_schema(inbox, warehouse).raise_on_failure()
    assert get_added_row_counts(result)[2:] == [4, 2]
    with pytest.raises(ValidationError, match="1 files, like .*transactions_late.csv"):
        result.raise_on_failed_date_step()


def test_landing_files_are_ordered_by_date_and_file_id_in_path(spark, tmp_path):
    files = {
        "2025-01-02/7/products.csv": "product_id,product_name,category\n10,Second,",
        "2025-01-02/12/products.csv": "product_id,product_name,category\n10,Third,Tools",
        "2025-01-01/99/products.csv": "category,product_name,product_id\nToys,First,10",
        "2025-01-01/3/customers.csv": "customer_id,name,email\n1,Ann,a@b.test",
        "2025-01-02/1/transactions.csv": f"{SALES_HEADER}\n1,10,-2,,2024-01-15",
        "2025-01-01/2/transactions.csv": f"{SALES_HEADER}\n1,10,2,3.5,2567/2/29 1:2:3",
    }
    lines = [
        (f"inbox/{path}", line)
        for path, text in files.items()
        for line in text.split("\n")
    ]
    landing_df = table(
        spark, "landing_lines", [(n, *line) for n, line in enumerate(lines)]
    )
    first_arrival = datetime(2025, 1, 1)
    second_arrival = datetime(2025, 1, 2)
    sale_date = datetime(2024, 1, 15)
    for run in ("first", "second"):
        warehouse = Warehouse(spark, str(tmp_path / run))
        star_schema.load_landing_zone(landing_df, warehouse)
        customers_df, products_df, sales_df, dates_df = (
            warehouse.read(name).drop(
                "row_id", "file_path", "load_id", "unreadable_date"
            )
            for name in star_schema.STAR_TABLES
        )
        assert rows(customers_df) == [(1, "Ann", "a@b.test", 3, first_arrival)]
        assert rows(products_df) == [
            (10, "First", "Toys", 99, first_arrival),
            (10, "Second", "Unknown Category", 7, second_arrival),
            (10, "Third", "Tools", 12, second_arrival),
        ]
        assert (
            rows(get_current_rows(products_df, "product_id")) == rows(products_df)[2:]
        )
        assert rows(sales_df) == [
            (1, 10, 0, 0, sale_date, 1, second_arrival),
            (1, 10, 2, 3.5, datetime(2024, 2, 29, 1, 2, 3), 2, first_arrival),
        ]
        assert rows(dates_df) == [
            (1, datetime(2024, 2, 29), 29, 2, 2024),
            (2, sale_date, 15, 1, 2024),
        ]


def test_loads_bundled_and_regular_files_from_same_inbox(warehouse, inbox):
    bundle_csv = f"row_id,file_id,arrived_at,{SALES_HEADER}\n"
    bundle_csv += "".join(
        f"{n},{n},2025-01-02 03:00:00,7,10,1,1,2024-01-01\n" for n in (1, 2)
    )
    path = write_text(inbox / "transactions_bundled.csv", bundle_csv)
    assert get_added_row_counts(star_schema.load_star_schema(inbox, warehouse))[2] == 5
    os.utime(path, (2e9, 2e9))
    assert get_added_row_counts(star_schema.load_star_schema(inbox, warehouse))[2] == 0
    loaded_df = warehouse.read(FACT_TRANSACTIONS).filter("customer_id = 7")
    assert rows(loaded_df, "file_id", "arrived_at") == [
        (1, DEFAULT_ARRIVAL_TIME),
        (2, DEFAULT_ARRIVAL_TIME),
    ]
