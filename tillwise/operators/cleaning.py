"""Cleaning transformations. Only the two deduplication functions shuffle; the rest are narrow."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    TimestampNTZType,
    TimestampType,
)

from tillwise.functions.amounts import clamp_to_zero
from tillwise.functions.dates import ERA_OFFSET, ERA_THRESHOLD, parse_sale_timestamp
from tillwise.functions.text import is_blank, quoted


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows in which any of ``keys`` is null."""
    return df.dropna(subset=list(keys))


def drop_empty_keys(df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose ``key`` is the empty string. Values are not trimmed, and nulls are kept."""
    return df.filter(~F.col(key).cast("string").eqNullSafe(""))


def fill_defaults(df: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Replace nulls and empty strings with each column's default value."""
    return df.withColumns(
        {
            name: F.when(is_blank(name), default).otherwise(F.col(name))
            for name, default in defaults.items()
        }
    )


def fill_zero(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace null and NaN with 0 in the given numeric columns."""

    def fill_column(name: str) -> Column:
        data_type = df.schema[name].dataType
        zero = F.lit(0).cast(data_type)
        value = F.coalesce(name, zero)
        return (
            F.nanvl(value, zero)
            if isinstance(data_type, DoubleType | FloatType)
            else value
        )

    return df.withColumns({name: fill_column(name) for name in cols})


def fill_blank(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Replace nulls with the empty string.

    By default only string columns are filled. Columns in ``cols`` are cast to string first.
    """
    if cols is None:
        return df.fillna("")
    cast_df = df.withColumns({name: F.col(name).cast("string") for name in cols})
    return cast_df.fillna("", subset=list(cols))


def clamp_non_negative(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Clamp negative values to 0, preserving all rows and nulls."""
    return df.withColumns({name: clamp_to_zero(F.col(name)) for name in cols})


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename the columns that are present, replacing any existing column with the target name."""
    renames = {old: new for old, new in mapping.items() if old in df.columns}
    pruned_df = df.drop(*(set(renames.values()) - set(renames)))
    return pruned_df.toDF(*(renames.get(name, name) for name in pruned_df.columns))


def normalize_timestamps(
    df: DataFrame,
    col: str,
    era_threshold: int = ERA_THRESHOLD,
    era_offset: int = ERA_OFFSET,
) -> DataFrame:
    """Parse Buddhist-era and Gregorian date strings into timestamps.

    Unparseable strings become null and their rows are kept. A column that already holds dates or
    timestamps keeps its values, so the transformation is idempotent.
    """
    value = F.col(col)
    if isinstance(df.schema[col].dataType, DateType | TimestampType | TimestampNTZType):
        return df.withColumn(col, value.cast("timestamp_ntz"))
    return df.withColumn(
        col, parse_sale_timestamp(value.cast("string"), era_threshold, era_offset)
    )


def dedup_keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    extra_aggs: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row that sorts first by ``order_by``.

    ``extra_aggs`` are computed over all rows of a key and added as columns to the retained row.
    """
    return _dedup_by_key(df, keys, order_by, F.min_by, extra_aggs or {})


def dedup_keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row that sorts last by ``order_by``."""
    return _dedup_by_key(df, keys, order_by, F.max_by, {})


def _dedup_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    select_row: Callable[[Column, Column], Column],
    extra_aggs: Mapping[str, Column],
) -> DataFrame:
    """Deduplicate by aggregation, so each task shuffles one row per key regardless of skew."""
    value_cols = [quoted(name) for name in df.columns if name not in keys]
    deduped_df = df.groupBy(*keys).agg(
        select_row(F.struct(*value_cols), F.struct(*order_by)).alias("_row"),
        *(agg_expr.alias(name) for name, agg_expr in extra_aggs.items()),
    )
    output_cols = (
        quoted(name) if name in keys else f"_row.{quoted(name)}" for name in df.columns
    )
    return deduped_df.selectExpr(*output_cols, *extra_aggs)
