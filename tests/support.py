"""Helpers for building small tables and comparing results."""

import inspect
import uuid
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.schemas import DATASET_SCHEMAS, FACT_TRANSACTIONS

DEFAULT_ARRIVAL_TIME = datetime(2025, 1, 2, 3)


def make_arrow_table(schema, records):
    arrow_schema = to_arrow_schema(schema.toNullable())
    return pa.Table.from_pylist(
        [dict(zip(schema.names, r)) for r in records], arrow_schema
    )


def table(spark, schema, records):
    """Create a DataFrame from tuples. ``schema`` is a DDL string or a ``DATASET_SCHEMAS`` key."""
    schema = DATASET_SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(make_arrow_table(schema, records), schema.toNullable())


def delivered(*files):
    """Build feed rows from one list of records per file. Row and file IDs start at 1."""
    records = [
        (file_id, record) for file_id, file in enumerate(files, 1) for record in file
    ]
    return [
        (row_id, file_id, DEFAULT_ARRIVAL_TIME, *record)
        for row_id, (file_id, record) in enumerate(records, 1)
    ]


def make_sale(
    customer_id,
    product_id,
    quantity,
    price,
    sold_at,
    file_id=1,
    arrived_at=DEFAULT_ARRIVAL_TIME,
):
    """Build a fact row. ``price`` is a number or string; ``sold_at`` is an ISO 8601 string."""
    price = None if price is None else Decimal(str(price))
    sold_at = sold_at and datetime.fromisoformat(sold_at)
    return customer_id, product_id, quantity, price, sold_at, file_id, arrived_at


def make_fact_df(spark, sales):
    return table(spark, FACT_TRANSACTIONS, sales)


def write_dataset(data_dir, **records):
    """Write every dataset table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in DATASET_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, records.get(name, [])),
            f"{data_dir}/{name}.parquet",
        )
    return str(data_dir)


def write_text(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def delete_last_checkpoint_commits(base_dir):
    """Delete each warehouse stream's latest checkpoint commit so the batch replays on restart."""
    for commits_dir in base_dir.glob("warehouse/checkpoints/*/*/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink()


def sort_records(records):
    """Sort tuples with nulls first. Floats are excluded from the sort key as they may be rounded."""
    return sorted(
        map(tuple, records),
        key=lambda record: [
            (v is not None, v) for v in record if not isinstance(v, float)
        ],
    )


def rows(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    return sort_records((df.select(*columns) if columns else df).collect())


def get_reference_sql(query):
    """Return the reference SQL defined in the query's module, or None if there is none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)


def run_sql(data_dir, sql):
    """Run SQL in DuckDB against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in DATASET_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_sql_rows(data_dir, sql):
    return _to_sorted_rows(run_sql(data_dir, sql))


def assert_matches_sql(df, data_dir, sql):
    """Assert that column names, types and rows match the SQL result, with a float tolerance."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert [(c.name, c.type) for c in actual.schema] == [
        (c.name, c.type) for c in expected.schema
    ]
    assert _to_sorted_rows(actual) == [
        tuple(pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in record)
        for record in _to_sorted_rows(expected)
    ]


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def stage_totals(spark):
    """Yield a dict populated on exit with ``rows_read`` and ``rows_shuffled`` for the block's jobs."""
    sc = spark.sparkContext
    metrics = {}
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    # In a long-running session, skipped stages are the first to be evicted from the status store.
    retained_stage_ids = filter(
        tracker.getStageInfo, {n for job in jobs for n in job.stageIds}
    )
    stages = [store.lastStageAttempt(n) for n in retained_stage_ids]
    metrics["rows_read"] = sum(stage.inputRecords() for stage in stages)
    metrics["rows_shuffled"] = sum(stage.shuffleWriteRecords() for stage in stages)


def _to_sorted_rows(arrow_table):
    return sort_records(zip(*(column.to_pylist() for column in arrow_table.columns)))
