"""Commit log of a feed's loads, which determines the rows visible to readers of its tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.sources.batches import BatchTable, KeyedTable
from tillwise.storage import join_path

LOAD_ID = "load_id"

# Load id for a table's pre-existing rows, which need no log entry.
ADOPTED_LOAD = 0


class LoadLog:
    """A commit log with one file status report per load. Writing the report commits the load.

    Rows are visible from the latest overwrite through the latest committed load. This makes both
    appends and overwrites atomic, and a load that stops before committing has no effect.

    A stream commits one load per micro-batch, so no method lists or reads all reports.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self._appends = BatchTable(spark, path)
        self._overwrites = BatchTable(spark, join_path(path, "overwrites"))

    def first_id(self) -> int:
        """Return the id of the oldest load whose rows are still visible."""
        return self._overwrites.last_id() or ADOPTED_LOAD

    def last_id(self) -> int:
        """Return the latest committed load id. Rows with a higher id are pending a rerun."""
        last_id, step = self.first_id(), 1
        # Load ids are contiguous, so an exponential search finds the last one in a few lookups.
        while step:
            if self._appends.is_complete(last_id + step):
                last_id, step = last_id + step, 2 * step
            else:
                step //= 2
        return last_id

    def is_committed(self) -> Column:
        """Return a predicate for visible rows. It uses partition pruning, so it reads no data."""
        return F.col(LOAD_ID).between(self.first_id(), self.last_id())

    def commit(
        self, report_df: DataFrame, load_id: int, overwrite: bool = False
    ) -> DataFrame:
        """Commit a load by writing its report, and return the stored report."""
        report_table = self._overwrites if overwrite else self._appends
        report_table.write(report_df, load_id)
        return report_table.read_batch(load_id)

    def report(self, load_id: int) -> DataFrame:
        """Return the status of each file in a committed load."""
        return self._holder(load_id).read_batch(load_id)

    def loaded_among(self, files_df: DataFrame) -> DataFrame:
        """Return the ``file`` names in a materialized ``files_df`` whose rows are visible.

        Uses an incrementally updated index of the load reports.
        """
        first_id = self.first_id()
        last_id = self.last_id()
        index = KeyedTable(
            self.spark, join_path(self.path, f"index-{first_id}"), ["file"]
        )
        unindexed_ids = range(
            max(first_id, (index.changes.last_id() or ADOPTED_LOAD) + 1), last_id + 1
        )
        if paths := [
            self._holder(load_id).folder(load_id) for load_id in unindexed_ids
        ]:
            reports_df = self.spark.read.schema("file string, status string").parquet(
                *paths
            )
            index.upsert(reports_df.filter("status = 'loaded'"), last_id)
        matched_df = index.previous_rows(files_df, last_id + 1)
        return (files_df.filter("false") if matched_df is None else matched_df).select(
            "file"
        )

    def _holder(self, load_id: int) -> BatchTable:
        return (
            self._overwrites if self._overwrites.is_complete(load_id) else self._appends
        )
