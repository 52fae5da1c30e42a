"""Tests that streaming jobs match the batch results, even when a micro-batch is replayed."""

from datetime import date, datetime

import pytest

from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    delivered,
    make_fact_df,
    delete_last_checkpoint_commits,
    rows,
    make_sale,
    table,
    write_text,
)
from tillwise.analytics import feed_audits, products, rfm
from tillwise.operators import joins
from tillwise.operators.feeds import clean_transactions
from tillwise.schemas import DIM_PRODUCTS, FACT_TRANSACTIONS
from tillwise.session import STREAMING_SETTINGS, session_settings
from tillwise.streaming import feeds, sales

AS_OF = date(2025, 1, 1)
EDGE_CASE_TABLES = generate_edge_case_tables()


@pytest.fixture
def feed(spark, tmp_path):
    """Yield a function that writes one input batch and runs a job over all available data.

    With ``crash``, the batch's checkpoint commit is then deleted to simulate a failure just
    after the output was written. The job's next run has to replay the batch.
    """

    def process_batch(job, records, crash=False):
        table(spark, job.source, records).coalesce(2).write.mode("append").parquet(
            f"{tmp_path}/in"
        )
        job.run(job.watch(tmp_path / "in"))
        if crash:
            delete_last_checkpoint_commits(tmp_path)
        return job.read()

    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield process_batch


def run_stream_with_restart(feed, job):
    """Stream the edge-case rows with a mid-stream crash, and return the result and the input."""
    records = EDGE_CASE_TABLES[job.source]
    for batch_index in range(3):
        result = feed(job, records[batch_index::3], crash=batch_index == 1)
    return result, table(job.warehouse.spark, job.source, records)


def test_customer_upsert_ignores_stale_rows(feed, warehouse):
    job = feeds.CustomerUpsert(warehouse)
    monday = datetime(2025, 1, 6)
    tuesday = datetime(2025, 1, 7)
    feed(
        job,
        [(5, 2, tuesday, 1, "Second", "a@b.test"), (6, 2, tuesday, 2, "", "")],
        crash=True,
    )
    stale_and_invalid = [
        (1, 9, monday, 1, "Old", "a@b.test"),
        (7, 3, tuesday, 1, "Flawed", "a@b"),
    ]
    assert rows(feed(job, stale_and_invalid), "name") == [("Second",)]
    assert rows(feed(job, [(4, 2, tuesday, 1, "First", "a@b.test")]), "name") == [
        ("First",)
    ]
    assert rows(job.quarantine(), "row_id", "flaw") == [
        (6, "missing_name"),
        (7, "bad_email"),
    ]


def test_product_validator_detects_duplicate_ids_across_batches(feed, warehouse):
    job = feeds.ProductGate(warehouse)
    records = delivered([(10, "", "a"), (None, None, None)], [(10, " ", None)])
    other_file = (2, 1, 0, 0, 1, 0, True)
    assert rows(feed(job, records, crash=True)) == [
        (1, 2, 1, 1, 0, 0, True),
        other_file,
    ]
    assert rows(feed(job, records[:2], crash=True))[0] == (1, 4, 2, 2, 0, 1, False)
    assert rows(feed(job, records[:1])) == [(1, 5, 2, 3, 0, 1, False), other_file]


def test_product_validator_matches_batch_audit(feed, warehouse):
    result, input_df = run_stream_with_restart(feed, feeds.ProductGate(warehouse))
    expected = feed_audits.find_duplicate_products(input_df).groupBy("file_id").count()
    assert rows(result.filter("NOT passed"), "file_id", "repeated_ids") == rows(
        expected
    )


def test_date_ids_are_stable_across_batches(feed, warehouse):
    def make_transactions(*date_strings):
        return delivered([(1, 1, 1, None, date_string) for date_string in date_strings])

    job = feeds.DateDimension(warehouse)
    assert feed(job, make_transactions(None, "soon")).isEmpty()
    feed(job, make_transactions("2024-05-02", "2567/5/1 9:00:00"), crash=True)
    assert rows(feed(job, make_transactions("2024-05-01", "2020-01-31"))) == [
        (1, datetime(2024, 5, 1), 1, 5, 2024),
        (2, datetime(2024, 5, 2), 2, 5, 2024),
        (3, datetime(2020, 1, 31), 31, 1, 2020),
    ]


def test_rfm_features_match_batch_with_on_disk_state_store(spark, feed, warehouse):
    with session_settings(spark, STREAMING_SETTINGS):
        result, input_df = run_stream_with_restart(
            feed, sales.RfmFeatures(warehouse, AS_OF)
        )
    assert rows(result.drop("latest_transaction_date")) == rows(
        rfm.rfm_features(input_df, AS_OF)
    )


def test_segment_sizes_drop_empty_segments_and_respect_as_of_date(feed, warehouse):
    job = sales.SegmentSizes(warehouse, AS_OF)
    assert rows(feed(job, [make_sale(1, 1, 1, 100, "2023-01-01")])) == [(1, 1, 100)]
    assert rows(feed(job, [make_sale(1, 1, 1, 100, "2024-12-31")])) == [(2, 1, 200)]
    later_job = sales.SegmentSizes(warehouse, date(2027, 1, 1))
    sizes = feed(later_job, [make_sale(2, 1, None, 1, "2026-12-31")])
    assert rows(sizes) == [(1, 1, 200), (2, 1, None)]


def test_category_revenue_updates_past_days_with_late_data(spark, feed, warehouse):
    dim_products = warehouse.replace(
        DIM_PRODUCTS, table(spark, DIM_PRODUCTS, EDGE_CASE_TABLES[DIM_PRODUCTS])
    )
    result, input_df = run_stream_with_restart(feed, sales.CategoryRevenue(warehouse))
    expected = {}
    for line in products.with_current_product(
        input_df, dim_products, "category"
    ).collect():
        if line.transaction_date:
            key = line.transaction_date.date(), line.category
            revenue = (line.quantity or 0) * (line.price or 0)
            is_late = (
                line.arrived_at - line.transaction_date
            ).total_seconds() > 168 * 3600
            count, total, late_total = expected.get(key, (0, 0, 0))
            expected[key] = count + 1, total + revenue, late_total + revenue * is_late
    assert {row[:2]: row[2:] for row in rows(result)} == expected


@pytest.mark.usefixtures("without_broadcasts")
def test_large_product_dimension_is_materialized_once_per_job(
    spark, feed, warehouse, monkeypatch
):
    warehouse.replace(
        DIM_PRODUCTS, table(spark, DIM_PRODUCTS, EDGE_CASE_TABLES[DIM_PRODUCTS])
    )
    calls, original = [], joins.materialize
    monkeypatch.setattr(
        joins, "materialize", lambda df: calls.append(df.columns) or original(df)
    )
    run_stream_with_restart(feed, sales.CategoryRevenue(warehouse))
    assert calls == [["product_id", "category"]]


def test_product_validator_writes_only_changed_keys(feed, warehouse):
    job = feeds.ProductGate(warehouse)
    feed(job, delivered([(n, "a", "b") for n in range(500)], [(1, "a", "b")]))
    feed(job, delivered([(7, "a", "b"), (900, "a", "b")]))
    assert rows(job.findings.changes.read_batch(1), "file_id", "id") == [
        (1, None),
        (1, 7),
    ]


def test_late_purchases_update_and_retract_lapse_alerts(feed, warehouse):
    def make_purchases(*days):
        return [make_sale(1, 1, None, None, day) for day in days]

    job = sales.LapseAlerts(warehouse, AS_OF)
    june = date(2024, 6, 1)
    october = date(2024, 10, 3)
    assert rows(feed(job, make_purchases("2024-06-01", "2025-01-01"))) == [
        (1, june, None, 214)
    ]
    assert rows(feed(job, make_purchases("2024-10-03"), crash=True)) == [
        (1, june, october, 124)
    ]
    assert rows(feed(job, make_purchases("2024-08-30", "2025-12-01"))) == []


def test_backlog_processing_respects_max_files_per_batch(spark, warehouse, tmp_path):
    backlog = table(spark, FACT_TRANSACTIONS, EDGE_CASE_TABLES[FACT_TRANSACTIONS])
    backlog.repartition(4).write.parquet(f"{tmp_path}/backlog")
    job = sales.RfmFeatures(warehouse, AS_OF)
    job.run(job.watch(tmp_path / "backlog", max_files_per_batch=2))
    assert job.features.changes.ids() == [0, 1]
    assert rows(job.read(), "customer_id", *rfm.RFM_FEATURES) == rows(
        rfm.rfm_features(backlog, AS_OF)
    )


def test_running_job_processes_new_files_and_preserves_session_config(
    spark, warehouse, tmp_path
):
    job = sales.RfmFeatures(warehouse, AS_OF)
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (query,) = job.start(
        job.watch(input_dir), every="100 milliseconds", state_partitions=3
    )
    try:
        for frequency, day in enumerate(["2024-12-01", "2024-12-02"], 1):
            make_fact_df(spark, [make_sale(1, 1, 1, 1, day)]).write.mode(
                "append"
            ).parquet(str(input_dir))
            query.processAllAvailable()
            assert rows(job.read(), "frequency") == [(frequency,)]
        assert query.lastProgress.stateOperators[0].numShufflePartitions == 3
    finally:
        query.stop()
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
