"""Tests for warehouse tables, job state and scratch storage."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import rows, table
from tillwise.errors import SPARK_JOB_ERRORS, TableExistsError, ValidationError
from tillwise.schemas import CUSTOMERS_SCHEMA
from tillwise.session import session_settings
from tillwise.sources import tables
from tillwise.sources.batches import BatchTable, KeyedTable
from tillwise.sources.load_log import LoadLog
from tillwise.sources.warehouse import Warehouse
from tillwise.storage import CHECKPOINT_SETTING, cached, materialize, scratch_scope


def test_create_fails_without_modifying_existing_table(spark, warehouse):
    warehouse.create("numbers", spark.range(2))
    with pytest.raises(TableExistsError):
        warehouse.create("numbers", spark.range(5))
    assert rows(warehouse.read("numbers")) == [(0,), (1,)]


def test_replace_allows_schema_change(spark, warehouse):
    warehouse.replace("numbers", spark.range(2))
    assert rows(warehouse.replace("numbers", spark.range(1).select(F.lit("a")))) == [
        ("a",)
    ]


def make_failing_df(spark):
    return spark.range(4).selectExpr("if(id < 3, id, raise_error('stop')) AS id")


def test_replace_is_atomic_and_can_read_from_target_table(spark, warehouse):
    warehouse.replace("numbers", spark.range(2))
    for step in (1, 2):
        with pytest.raises(SPARK_JOB_ERRORS):
            warehouse.replace("numbers", make_failing_df(spark))
        other_warehouse = Warehouse(spark, warehouse.root, "other_catalog")
        assert rows(other_warehouse.read("numbers")) == [(step - 1,), (step,)]
        warehouse.replace(
            "numbers", warehouse.read("numbers").selectExpr("id + 1 AS id")
        )
    assert rows(other_warehouse.append("numbers", spark.range(1))) == [(0,), (2,), (3,)]
    assert rows(warehouse.read("numbers")) == [(0,), (2,), (3,)]


@pytest.mark.parametrize("external", [False, True])
def test_replace_catalog_table_is_atomic(spark, warehouse, tmp_path, external):
    name = f"{warehouse.database}.plain"
    path = str(tmp_path / "plain") if external else None
    tables.replace_table(spark.range(1), name, path)
    for size in (2, 3):
        with pytest.raises(SPARK_JOB_ERRORS):
            tables.replace_table(make_failing_df(spark), name, path)
        assert tables.read_table(spark, name).count() == size - 1
        tables.replace_table(spark.range(size), name, path)
    assert [entry.name for entry in spark.catalog.listTables(warehouse.database)] == [
        "plain"
    ]


def test_append_with_schema_resolves_columns_by_name_and_is_atomic(spark, warehouse):
    schema = "email string, name string, customer_id int, ignored long"
    warehouse.append(
        "customers", table(spark, schema, [("e", "Ann", 1, 0)]), CUSTOMERS_SCHEMA
    )
    invalid_df = table(spark, schema, [("e", "Bo", 2, 0), ("e", "Cy", None, 0)])
    with pytest.raises(ValidationError, match="^customer_id is required$"):
        warehouse.append("customers", invalid_df, CUSTOMERS_SCHEMA)
    with pytest.raises(ValidationError, match="email"):
        warehouse.append("customers", invalid_df.drop("email"), CUSTOMERS_SCHEMA)
    assert rows(
        Warehouse(spark, warehouse.root, "after_failure").read("customers")
    ) == [(1, "Ann", "e")]


def test_inferred_append_evolves_managed_table_schema(spark, warehouse):
    name = f"{warehouse.database}.managed"
    tables.append_table_inferred(table(spark, "a long, b long", [(1, 2)]), name)
    tables.append_table_inferred(table(spark, "`c d` string, a long", [("x", 3)]), name)
    assert rows(tables.read_table(spark, name)) == [(1, 2, None), (3, None, "x")]


def test_put_load_overwrites_only_rows_with_same_load_id(spark, warehouse):
    warehouse.adopt("numbers", spark.range(1))
    warehouse.put_load("numbers", spark.range(5), 1)
    assert rows(warehouse.put_load("numbers", spark.range(7, 8), 1)) == [(0, 0), (7, 1)]
    assert rows(warehouse.put_load("numbers", spark.range(0), 1)) == [(0, 0)]


def test_new_catalog_discovers_existing_tables(spark, warehouse):
    warehouse.append("plain", spark.range(1))
    warehouse.create("created", spark.range(1))
    warehouse.put_load("loaded", spark.range(1), 1)
    warehouse.put_load("loaded", spark.range(1).withColumn("extra", F.lit("x")), 2)

    reopened = Warehouse(spark, warehouse.root, "reopened")
    assert rows(reopened.append("plain", spark.range(1, 2))) == [(0,), (1,)]
    loaded = reopened.put_load("loaded", spark.range(9, 10), 3)
    assert rows(loaded) == [(0, None, 1), (0, "x", 2), (9, None, 3)]
    with pytest.raises(TableExistsError):
        reopened.create("created", spark.range(1))
    with pytest.raises(FileNotFoundError):
        reopened.read("absent")


def test_batch_table_ignores_failed_batch(spark, tmp_path):
    batches = BatchTable(spark, str(tmp_path))
    batches.write(spark.range(2), 9)
    with pytest.raises(SPARK_JOB_ERRORS):
        batches.write(make_failing_df(spark), 10)
    assert rows(batches.read()) == [(0, 9), (1, 9)]


def test_keyed_table_add_is_idempotent_across_compactions(spark, tmp_path):
    totals = KeyedTable(spark, str(tmp_path), ["key"], compact_after=2)
    for batch_id in (0, 0, 1, 1, 2, 3, 4, 4):
        increments = table(
            spark, "key long, total long", [(None, 1), (batch_id % 2, 10)]
        )
        totals.add(increments, batch_id)
    assert rows(totals.read()) == [(None, 5), (0, 30), (1, 20)]
    assert totals.snapshots.ids() == [1, 3]
    scanned_partitions = {Path(file).parent.name for file in totals.read().inputFiles()}
    assert scanned_partitions == {"batch_id=3", "batch_id=4"}


def test_small_batches_avoid_full_scan_and_rewrite_of_large_keyed_table(
    spark, tmp_path
):
    totals = KeyedTable(spark, str(tmp_path), ["key"], compact_after=1)
    totals.upsert(
        spark.range(1_000_000).selectExpr("id * 7919 % 1000000 AS key", "1L AS n"), 0
    )
    small_batch = table(
        spark, "key long, n long", [(n, 1) for n in (*range(20), 999_999)]
    )
    for batch_id in (1, 2, 3):
        totals.add(small_batch, batch_id)
    assert totals.snapshots.ids() == [0]

    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        previous = totals.previous_rows(small_batch, 4)
        assert {row.n for row in previous.collect()} == {4}
    scans = previous._jdf.queryExecution().executedPlan().collectLeaves()
    assert scans.head().metrics().apply("numOutputRows").value() <= 50_000


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_file = Path(
            materialize(spark.range(3)).inputFiles()[0].removeprefix("file:")
        )
        assert scoped_file.exists()
    assert not scoped_file.exists() and outer_df.count() == 3


def test_cached_unpersists_on_exit_unless_already_cached(spark):
    numbers = spark.range(3)
    with cached(numbers):
        with cached(numbers):
            assert numbers.is_cached
        assert numbers.is_cached
    assert not numbers.is_cached


def test_load_log_tracks_last_id_and_reads_each_report_once(spark, tmp_path):
    log = LoadLog(spark, str(tmp_path))
    file_names = spark.range(1, 9).selectExpr("string(id) AS file")
    assert log.last_id() == 0 and log.loaded_among(file_names).isEmpty()
    for load_id in range(1, 8):
        status = "rejected" if load_id == 5 else "loaded"
        report = table(spark, "file string, status string", [(str(load_id), status)])
        log.commit(report, load_id, overwrite=load_id == 3)
        assert log.last_id() == load_id
    assert rows(log.loaded_among(file_names)) == [("3",), ("4",), ("6",), ("7",)]
    for part_file in tmp_path.glob("batch_id=*/part-*"):
        part_file.write_text("made unreadable for the test")
    assert log.loaded_among(file_names).count() == 4
