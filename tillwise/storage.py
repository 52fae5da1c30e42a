"""Path utilities for Hadoop-compatible filesystems and scratch storage for intermediate results.

Intermediate results are written to the shared directory set by ``spark.checkpoint.dir``, so they
survive executor loss.
"""

import json
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.errors import ExportError, data_errors

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Write a ``_SUCCESS`` marker to the output directory once the write has committed.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_scratch_scope: ContextVar[list | None] = ContextVar("scratch_scope", default=None)


def join_path(base_path: str, *parts: str) -> str:
    """Append segments to a path or URI."""
    return "/".join([str(base_path).rstrip("/"), *parts])


def hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` fully qualified with its scheme, so all readers resolve it identically."""
    filesystem, jvm_path = hadoop_path(spark, path)
    return filesystem.makeQualified(jvm_path).toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    filesystem, jvm_path = hadoop_path(spark, path)
    return filesystem.exists(jvm_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories that match a glob pattern."""
    filesystem, jvm_path = hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in filesystem.globStatus(jvm_path) or ()
    ]


def require_replaceable(spark: SparkSession, path: str, extension: str) -> None:
    """Raise ``ExportError`` if ``path`` contains anything but previous output in the same format.

    Overwrite mode clears the directory, so a mistyped path must be rejected before writing.
    """

    def count_matches(pattern: str) -> int:
        return len(
            filesystem.globStatus(hadoop_path(spark, join_path(path, pattern))[1]) or ()
        )

    filesystem, jvm_path = hadoop_path(spark, path)
    if filesystem.isFile(jvm_path) or count_matches("[^_.]*") > count_matches(
        f"part-*.{extension}"
    ):
        raise ExportError(f"{path} holds files that are not earlier output")


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty temporary directory on shared storage, deleted on application exit."""
    scratch_dir = join_path(
        _get_checkpoint_dir(spark), f"tillwise-{label}-{uuid.uuid4().hex}"
    )
    filesystem, jvm_path = hadoop_path(spark, scratch_dir)
    filesystem.mkdirs(jvm_path)
    filesystem.deleteOnExit(jvm_path)
    if (scope := _scratch_scope.get()) is not None:
        scope.append((filesystem, jvm_path))
    return scratch_dir


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories that this thread created within the context.

    Otherwise they would accumulate for the lifetime of a streaming query.
    """
    scratch_dirs = []
    token = _scratch_scope.set(scratch_dirs)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for filesystem, jvm_path in scratch_dirs:
            filesystem.delete(jvm_path, True)
            filesystem.cancelDeleteOnExit(jvm_path)


@data_errors()
def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to temporary Parquet files and read it back to avoid recomputation."""
    scratch_dir = create_scratch_dir(df.sparkSession, "table")
    df.write.mode("append").parquet(scratch_dir)
    return df.sparkSession.read.schema(df.schema).parquet(scratch_dir)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` and unpersist it on exit. Do nothing if it is already cached."""
    if df.is_cached:
        yield df
        return
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as model parameters, without Python workers."""
    parsed_rows = F.from_json(
        F.lit(json.dumps(rows, default=str)), f"array<struct<{schema}>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed_rows))


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillwise-"))
    return sc.getCheckpointDir()
