"""Crash-safe storage for job state.

Each step of a job writes its own numbered Parquet directory, committed by Spark's ``_SUCCESS``
marker. Retrying a step overwrites that directory, so writes are idempotent.
"""

import re
from collections.abc import Sequence
from itertools import accumulate, zip_longest

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.operators.cleaning import dedup_keep_last
from tillwise.storage import (
    SUCCESS_MARKER_OPTIONS,
    hadoop_path,
    join_path,
    glob_paths,
    materialize,
    path_exists,
)

BATCH_ID = "batch_id"

# Maximum number of batch keys to push down as a filter when scanning the stored rows.
MAX_PROBED_KEYS = 500

# Opening a batch directory takes about as long as reading this many bytes.
_FILE_OPEN_COST_BYTES = 256 << 10


class BatchTable:
    """A Parquet table written in numbered batches, each committed atomically.

    Assumes a single writer, which caches the schema and batch ids so that a long-running
    stream does not have to keep listing a growing directory.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._schema: StructType | None = None
        self._ids: set[int] | None = None

    def folder(self, batch_id: int) -> str:
        """Return the directory path of a batch."""
        return join_path(self.path, f"{BATCH_ID}={batch_id}")

    def is_complete(self, batch_id: int) -> bool:
        """Return whether a batch has a ``_SUCCESS`` marker."""
        return path_exists(self.spark, join_path(self.folder(batch_id), "_SUCCESS"))

    def ids(self) -> list[int]:
        """Return the ids of the complete batches in ascending order."""
        if self._ids is not None:
            return sorted(self._ids)
        markers = glob_paths(
            self.spark, join_path(self.path, f"{BATCH_ID}=*", "_SUCCESS")
        )
        batch_ids = {
            int(re.search(r"(\d+)/_SUCCESS$", marker)[1]) for marker in markers
        }
        self._ids = batch_ids if self._schema else None
        return sorted(batch_ids)

    def last_id(self, before: int | None = None) -> int | None:
        """Return the latest complete batch id, optionally limited to ids below ``before``."""
        return max(
            (n for n in self.ids() if before is None or n < before), default=None
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as a batch, overwriting the output of any earlier attempt."""
        cached_ids, self._ids = self._ids, None
        df.write.options(**SUCCESS_MARKER_OPTIONS).mode("overwrite").parquet(
            self.folder(batch_id)
        )
        self._schema, self._ids = df.schema, (
            None if cached_ids is None else {*cached_ids, batch_id}
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read a single batch."""
        return self._reader().parquet(self.folder(batch_id))

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (all complete ones by default) with a ``batch_id`` column."""
        paths = [
            self.folder(batch_id)
            for batch_id in (self.ids() if batch_ids is None else batch_ids)
        ]
        if not paths:
            raise FileNotFoundError(f"No complete batch at {self.path}")
        return self._reader().option("basePath", self.path).parquet(*paths)

    def size(self, batch_id: int) -> int:
        """Return the size of a batch in bytes."""
        filesystem, batch_path = hadoop_path(self.spark, self.folder(batch_id))
        return filesystem.getContentSummary(batch_path).getLength()

    def _reader(self) -> DataFrameReader:
        """Return a reader with the cached schema, if any, to avoid a schema inference job."""
        return self.spark.read.schema(self._schema) if self._schema else self.spark.read


class KeyedTable:
    """A merge-on-read table with one current row per key; batches write only changed rows.

    Readers take each key's latest row from the last snapshot and subsequent batches. Compaction
    is considered every ``compact_after`` batches, and runs only once the cumulative cost of
    rereading them reaches the cost of a new snapshot. Snapshots are sorted by key, which lets
    a small batch skip the Parquet pages that contain none of its keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_after: int = 20,
    ) -> None:
        self.keys = list(keys)
        self.compact_after = compact_after
        self.changes = BatchTable(spark, join_path(path, "changes"))
        self.snapshots = BatchTable(spark, join_path(path, "snapshots"))

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        versions_df = self._versions()
        if versions_df is None:
            raise FileNotFoundError(f"No complete batch at {self.changes.path}")
        return self._latest(versions_df)

    def previous_rows(self, keys_df: DataFrame, batch_id: int) -> DataFrame | None:
        """Return each given key's latest row before a batch, or ``None`` for the first batch."""
        versions_df = self._versions(before=batch_id)
        if versions_df is None:
            return None
        leading_key = F.col(self.keys[0])
        key_values = keys_df.select(leading_key).distinct().take(MAX_PROBED_KEYS + 1)
        if len(key_values) <= MAX_PROBED_KEYS:
            versions_df = versions_df.filter(
                _any_of([leading_key.eqNullSafe(value) for (value,) in key_values])
            )
        join_condition = F.expr(
            " AND ".join(f"stored.{key} <=> touched.{key}" for key in self.keys)
        )
        matched_df = versions_df.alias("stored").join(
            keys_df.alias("touched"), join_condition, "left_semi"
        )
        return self._latest(matched_df)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert the rows of ``df`` by key. Batch ids must not decrease."""
        if batch_id < (last_id := self.changes.last_id() or 0):
            raise ValueError(
                f"Batch {batch_id} cannot be applied after batch {last_id}"
            )
        self._compact(before=batch_id)
        self.changes.write(df.sortWithinPartitions(*self.keys), batch_id)

    def add(self, deltas_df: DataFrame, batch_id: int) -> None:
        """Add the values in ``deltas_df`` to the running totals for each key."""
        sum_exprs = [
            F.sum(name).alias(name)
            for name in deltas_df.columns
            if name not in self.keys
        ]
        totals_df = materialize(deltas_df.groupBy(*self.keys).agg(*sum_exprs))
        if (previous_df := self.previous_rows(totals_df, batch_id)) is not None:
            totals_df = (
                totals_df.unionByName(previous_df).groupBy(*self.keys).agg(*sum_exprs)
            )
        self.upsert(totals_df, batch_id)

    def _compact(self, before: int) -> None:
        """Compact earlier batches if due, excluding the current one as it may be retried."""
        snapshot_id, change_ids = self._history(before)
        if not change_ids or len(change_ids) % self.compact_after:
            return
        read_cost = sum(
            accumulate(self.changes.size(n) + _FILE_OPEN_COST_BYTES for n in change_ids)
        )
        if snapshot_id is None or read_cost >= self.snapshots.size(snapshot_id):
            current_df = self._latest(self._versions(before))
            self.snapshots.write(current_df.orderBy(*self.keys), change_ids[-1])

    def _history(self, before: int | None) -> tuple[int | None, list[int]]:
        """Return the last snapshot id below ``before`` and the change batch ids between the two."""
        snapshot_id = self.snapshots.last_id(before)
        change_ids = [
            n for n in self.changes.ids() if snapshot_id is None or n > snapshot_id
        ]
        return snapshot_id, [n for n in change_ids if before is None or n < before]

    def _versions(self, before: int | None = None) -> DataFrame | None:
        snapshot_id, change_ids = self._history(before)
        if snapshot_id is None:
            return self.changes.read(change_ids) if change_ids else None
        snapshot_df = self.snapshots.read([snapshot_id])
        return (
            snapshot_df.unionByName(self.changes.read(change_ids))
            if change_ids
            else snapshot_df
        )

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        return dedup_keep_last(versions_df, self.keys, [BATCH_ID]).drop(BATCH_ID)


def _any_of(conditions: list[Column]) -> Column:
    """Build a balanced OR tree, which, unlike a long ``IN`` list, allows Parquet page skipping."""
    while len(conditions) > 1:
        pairs = zip_longest(conditions[::2], conditions[1::2])
        conditions = [left if right is None else left | right for left, right in pairs]
    return conditions[0] if conditions else F.lit(False)
