"""The warehouse: a catalog database with tables, staging, state and models under one root path."""

import hashlib
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.functions.text import quoted
from tillwise.schemas import FEED_BY_TABLE, Feed
from tillwise.sources import tables
from tillwise.sources.batches import BatchTable
from tillwise.sources.load_log import ADOPTED_LOAD, LOAD_ID, LoadLog
from tillwise.storage import (
    absolute_path,
    join_path,
    glob_paths,
    path_exists,
    create_scratch_dir,
)


class WarehouseLayout:
    """Resolve paths under ``root`` and filter for committed rows, without using the catalog."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = absolute_path(spark, root)

    def folder(self, *parts: str) -> str:
        """Return a path under the warehouse root, e.g. ``folder("staging", "customers")``."""
        return join_path(self.root, *parts)

    def batches(self, name: str) -> BatchTable:
        """Return a job state table that is written in numbered batches."""
        return BatchTable(self.spark, self.folder("state", name))

    def load_log(self, feed: Feed) -> LoadLog:
        """Return the log of committed loads for a feed."""
        return LoadLog(self.spark, self.folder("state", f"{feed.name}_load_log"))

    def table_path(self, name: str) -> str:
        """Return the latest complete version's path, or the original path if never replaced."""
        versions = self._versions(name)
        latest_version = versions.last_id()
        return (
            versions.folder(latest_version)
            if latest_version
            else self.folder("tables", name)
        )

    def committed(self, name: str, df: DataFrame) -> DataFrame:
        """Filter out rows from uncommitted or superseded loads."""
        if name in FEED_BY_TABLE and LOAD_ID in df.columns:
            return df.filter(self.load_log(FEED_BY_TABLE[name]).is_committed())
        return df

    def _versions(self, name: str) -> BatchTable:
        return BatchTable(self.spark, self.folder("versions", name))


class Warehouse(WarehouseLayout):
    """Manage named tables under ``root``. Concurrent writes to a table are not supported.

    The files are the source of truth. A table missing from the catalog, as happens between
    sessions without a metastore, is re-registered on first use.
    """

    def __init__(
        self, spark: SparkSession, root: str, database: str | None = None
    ) -> None:
        super().__init__(spark, root)
        digest = hashlib.sha256(self.root.encode()).hexdigest()
        self.database = database or f"tillwise_{digest[:16]}"
        location = self.folder("tables").replace("'", r"\'")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{location}'"
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty temporary warehouse on shared storage, deleted on application exit."""
        return cls(spark, create_scratch_dir(spark, "warehouse"))

    def has(self, name: str) -> bool:
        """Return whether the table exists, repairing a missing or stale catalog entry."""
        table = f"{self.database}.{name}"
        version = self._versions(name).last_id()
        if not self.spark.catalog.tableExists(table):
            return self._register(name)
        if version and tables.table_location(self.spark, table) != self.table_path(
            name
        ):
            # Another session replaced the table, or a writer stopped before updating the catalog.
            tables.drop_table_or_view(self.spark, table)
            return self._register(name)
        return True

    def read(self, name: str) -> DataFrame:
        """Read a table's committed rows. Raise ``FileNotFoundError`` if it does not exist."""
        if not self.has(name):
            raise FileNotFoundError(f"There is no table {name} in {self.root}")
        return self.committed(name, self._reread(name))

    def attach(self, name: str, path: str) -> None:
        """Register external Parquet data as a read-only view."""
        source = quoted(absolute_path(self.spark, path))
        view = f"{self.database}.{name}"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.{source}"
        )

    def create(self, name: str, df: DataFrame) -> DataFrame:
        """Create a table from ``df`` and return it. Raise ``TableExistsError`` if it exists."""
        tables.create_table(df, self._catalog_name(name), self.table_path(name))
        return self._reread(name)

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Create or replace a table and return it. ``df`` may read from the table being replaced.

        Each version has its own directory, so a failed or interrupted write keeps the old active.
        """
        versions = self._versions(name)
        path = self.table_path(name)
        if self.has(name) or path_exists(self.spark, path):
            path = versions.folder((versions.last_id() or 0) + 1)
        tables.replace_table(df, f"{self.database}.{name}", path, partition_by)
        return self._reread(name)

    def append(
        self, name: str, df: DataFrame, schema: StructType | None = None
    ) -> DataFrame:
        """Append rows, enforcing ``schema`` if provided, and return the table."""
        if schema is None:
            tables.append_table_inferred(
                df, self._catalog_name(name), self.table_path(name)
            )
        else:
            tables.append_table(
                df, self._catalog_name(name), schema, self.table_path(name)
            )
        return self._reread(name)

    def replace_partitions(
        self, name: str, df: DataFrame, partition_by: Sequence[str]
    ) -> DataFrame:
        """Dynamically overwrite only the partitions present in ``df`` and return the table.

        Rebalancing writes one file per small partition and splits large ones across tasks.
        """
        rebalanced_df = df.hint("rebalance", *partition_by)
        if not self.has(name):
            return self.replace(name, rebalanced_df, partition_by)
        writer = rebalanced_df.write.option("partitionOverwriteMode", "dynamic").mode(
            "overwrite"
        )
        writer.partitionBy(*partition_by).parquet(self.table_path(name))
        self.spark.catalog.recoverPartitions(self._catalog_name(name))
        return self._reread(name)

    def put_load(self, name: str, df: DataFrame, load_id: int) -> DataFrame:
        """Write a load's partition, overwriting any prior attempt, and return all stored loads."""
        table = self._catalog_name(name)
        path = self.table_path(name)
        tables.replace_partition(df, table, LOAD_ID, load_id, path)
        return self._reread(name)

    def adopt(self, name: str, df: DataFrame, load_id: int = ADOPTED_LOAD) -> DataFrame:
        """Bootstrap a table for incremental loads from a copy of existing rows."""
        return self.replace(name, df.withColumn(LOAD_ID, F.lit(load_id)), [LOAD_ID])

    def _catalog_name(self, name: str) -> str:
        """Return the qualified name, ensuring the table is registered if its files exist."""
        self.has(name)
        return f"{self.database}.{name}"

    def _reread(self, name: str) -> DataFrame:
        """Refresh the table and read all rows, since another session may have written to it."""
        self.spark.catalog.refreshTable(f"{self.database}.{name}")
        return tables.read_table(self.spark, f"{self.database}.{name}")

    def _register(self, name: str) -> bool:
        """Register a table's data files in the catalog. Return ``False`` if there are none."""
        entries = glob_paths(self.spark, join_path(self.table_path(name), "[^_.]*"))
        if not entries:
            return False
        table = f"{self.database}.{name}"
        try:
            self.spark.catalog.createTable(
                table,
                self.table_path(name),
                "parquet",
                mergeSchema="true",
                partitionOverwriteMode="static",
            )
        except AnalysisException as error:
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                return False
            raise
        if "=" in entries[0].rpartition("/")[2]:
            self.spark.catalog.recoverPartitions(table)
        return True
