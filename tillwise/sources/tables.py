"""Read and write Parquet tables in the Spark catalog.

Every writer takes an optional ``path``. If it is set, a new table is created as an external
table at that location; otherwise it is a managed table.

Type changes never rewrite existing files. If a column's type differs from its stored type (among
bigint, double and string), or is void, its values are written to a type-suffixed column such as
``discount__string``. ``read_table`` coalesces these variants into one column of the widest type.
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillwise.errors import TableExistsError, ValidationError, data_errors, fail_job
from tillwise.functions.cells import KIND_TYPES
from tillwise.functions.text import quoted
from tillwise.storage import (
    SUCCESS_MARKER_OPTIONS,
    absolute_path,
    join_path,
    path_exists,
)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table, merging the type-suffixed variants of each column."""
    df, variants = spark.table(name), {}
    for column, stored_type in df.dtypes:
        base, _, dtype = column.rpartition("__")
        base, dtype = (
            (base, dtype) if base and dtype in KIND_TYPES else (column, stored_type)
        )
        variants.setdefault(base, {})[dtype] = F.col(quoted(column))

    def merge_variants(columns: dict[str, Column]) -> Column:
        if len(columns) == 1:
            return next(iter(columns.values()))
        widest_type = max(columns, key=KIND_TYPES.index)
        return F.coalesce(*(column.cast(widest_type) for column in columns.values()))

    if list(variants) == df.columns:
        return df
    return df.select(
        *(merge_variants(columns).alias(base) for base, columns in variants.items())
    )


def conform_to_schema(
    df: DataFrame, schema: StructType, extras: Sequence[str] = ()
) -> DataFrame:
    """Select and cast the columns in ``schema`` by name, followed by ``extras``.

    A missing column raises ``ValidationError`` immediately. A null in a non-nullable column fails
    the job at execution time, which this module's writers also report as ``ValidationError``.
    """
    missing_cols = [name for name in schema.names if name not in df.columns]
    if missing_cols:
        raise ValidationError(
            f"The rows lack the declared columns {', '.join(missing_cols)}"
        )

    def cast_and_validate(field: StructField) -> Column:
        value = F.expr(f"CAST({quoted(field.name)} AS {field.dataType.simpleString()})")
        if not field.nullable:
            null_error = fail_job(ValidationError, F.lit(f"{field.name} is required"))
            value = F.coalesce(value, null_error)
        return value.alias(field.name)

    return df.select(*map(cast_and_validate, schema), *map(quoted, extras))


@data_errors()
def create_table(df: DataFrame, name: str, path: str | None = None) -> None:
    """Write ``df`` as a new table. Raise ``TableExistsError`` without writing if it exists."""
    if df.sparkSession.catalog.tableExists(name):
        raise TableExistsError(f"Table {name} already exists")
    _create_writer(df, path).mode("errorifexists").saveAsTable(name)


@data_errors()
def replace_table(
    df: DataFrame, name: str, path: str | None = None, partition_by: Sequence[str] = ()
) -> None:
    """Create or replace a table from ``df``, which may read from the table being replaced.

    The replacement is written under a staging name and swapped in once complete, so a failed
    write leaves the existing table intact. If ``path`` already holds a complete table, a sibling
    directory is used; the old external table's files are retained for its readers.
    """
    spark = df.sparkSession
    partitions = list(partition_by) or None
    suffix = uuid.uuid4().hex[:12]
    staging_name = f"{name}_{suffix}" if spark.catalog.tableExists(name) else name
    if path:
        path = absolute_path(spark, path)
        is_in_use = staging_name != name and table_location(spark, name) == path
        if is_in_use or path_exists(spark, join_path(path, "_SUCCESS")):
            path = f"{path}-{suffix}"
    _create_writer(df, path).mode("overwrite").saveAsTable(
        staging_name, partitionBy=partitions
    )
    if staging_name != name:
        drop_table_or_view(spark, name)
        spark.sql(f"ALTER TABLE {staging_name} RENAME TO {name}")


def table_location(spark: SparkSession, name: str) -> str:
    """Return a table's storage location, or an empty string for a view."""
    metadata_json = spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").first()[0]
    return unquote(json.loads(metadata_json).get("location", ""))


def drop_table_or_view(spark: SparkSession, name: str) -> None:
    """Drop a table or view from the catalog. An external table's files are not deleted."""
    object_type = (
        "VIEW" if spark.catalog.getTable(name).tableType == "VIEW" else "TABLE"
    )
    spark.sql(f"DROP {object_type} {name}")


def append_table(
    df: DataFrame, name: str, schema: StructType, path: str | None = None
) -> None:
    """Append ``df``, enforcing ``schema``. Nothing is written if a required value is missing."""
    append_table_inferred(conform_to_schema(df, schema), name, path)


@data_errors()
def append_table_inferred(df: DataFrame, name: str, path: str | None = None) -> None:
    """Append ``df`` with schema evolution, creating the table or adding columns as needed."""
    df = (
        _align_with_table(df, name)
        if df.sparkSession.catalog.tableExists(name)
        else _rename_type_conflicts(df, {})
    )
    _create_writer(df, path).mode("append").saveAsTable(name)


@data_errors()
def replace_partition(
    df: DataFrame, name: str, column: str, value: int, path: str | None = None
) -> None:
    """Overwrite a single partition with ``df``, even if ``df`` is empty."""
    spark = df.sparkSession
    partition_df = df.withColumn(column, F.lit(value))
    if not spark.catalog.tableExists(name):
        writer = _create_writer(
            _rename_type_conflicts(partition_df, {}), path
        ).partitionBy(column)
        writer.mode("overwrite").saveAsTable(name)
        return
    spark.sql(
        f"INSERT OVERWRITE TABLE {name} PARTITION ({column} = {value:d}) SELECT * FROM {{rows}}",
        rows=_align_with_table(partition_df, name).drop(column),
    )


def _create_writer(df: DataFrame, path: str | None) -> DataFrameWriter:
    # These options persist with the table, so writes do not depend on session defaults.
    writer = df.write.format("parquet").options(
        partitionOverwriteMode="static", **SUCCESS_MARKER_OPTIONS
    )
    return writer.option("path", path) if path else writer


def _align_with_table(df: DataFrame, name: str) -> DataFrame:
    """Add any new columns in ``df`` to the table, then align ``df`` with the table's schema."""
    spark = df.sparkSession
    table_fields = {field.name.lower(): field for field in spark.table(name).schema}
    df = _rename_type_conflicts(df, table_fields)
    new_column_defs = [
        f"{quoted(field.name)} {field.dataType.simpleString()}"
        for field in df.schema
        if field.name.lower() not in table_fields
    ]
    if new_column_defs:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({', '.join(new_column_defs)})")
    return df.to(spark.table(name).schema)


def _rename_type_conflicts(
    df: DataFrame, table_fields: Mapping[str, StructField]
) -> DataFrame:
    """Add a type suffix to columns whose type is void or conflicts with ``table_fields``."""

    def build_select_expr(name: str, dtype: str) -> str:
        stored_field = table_fields.get(name.lower())
        stored_type = stored_field.dataType.simpleString() if stored_field else dtype
        if {dtype, stored_type} <= set(KIND_TYPES) and (
            dtype == "void" or dtype != stored_type
        ):
            variant = quoted(f"{stored_field.name if stored_field else name}__{dtype}")
            return f"{'string(NULL)' if dtype == 'void' else quoted(name)} AS {variant}"
        return quoted(name)

    return df.selectExpr(*(build_select_expr(name, dtype) for name, dtype in df.dtypes))
