"""Data quality checks.

Each check returns a report with the columns ``rule``, ``column`` and ``violations``. With ``by``
it reports per group, typically per source file; otherwise it reports on the whole table.
``raise_on_violations`` raises if a report has violations, and is called before any write.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.errors import ValidationError
from tillwise.functions.text import is_blank, is_email


def check_required(
    df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the null and empty values in each required column."""
    return _build_violation_report(
        df, by, "required", {name: F.count_if(is_blank(name)) for name in cols}
    )


def check_unique(
    df: DataFrame, keys: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the key values that occur in more than one row, including exact duplicate rows."""
    key_counts = df.groupBy(*by, *keys).count()
    return _build_violation_report(
        key_counts, by, "unique", {",".join(keys): F.count_if(F.col("count") > 1)}
    )


def check_email(df: DataFrame, col: str = "email", by: Sequence[str] = ()) -> DataFrame:
    """Count the malformed email addresses. Nulls are handled by ``check_required``."""
    return _build_violation_report(
        df, by, "email_format", {col: F.count_if(~is_email(F.col(col)))}
    )


def check_populated(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Report one violation if the column is missing or has no non-null values."""
    non_null_count = F.count(col if col in df.columns else F.lit(None))
    return _build_violation_report(
        df, by, "populated", {col: (non_null_count == 0).cast("long")}
    )


def raise_on_violations(report: DataFrame) -> None:
    """Raise ``ValidationError``, listing each failed rule, if the report has any violations."""
    totals = report.groupBy("rule", "column").agg(
        F.sum("violations").alias("violations")
    )
    failed_rules = sorted(totals.filter("violations > 0").collect())
    if failed_rules:
        details = "; ".join(
            f"{rule}({column}): {count}" for rule, column, count in failed_rules
        )
        raise ValidationError(f"Validation failed: {details}")


def cleaning_counts(
    before_df: DataFrame, after_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the row counts before and after a cleaning step, and the number of rows removed."""
    input_rows = before_df.select(*by, F.lit(False).alias("_came_out"))
    return (
        input_rows.union(after_df.select(*by, F.lit(True)))
        .groupBy(*by)
        .agg(
            F.expr("count_if(NOT _came_out) AS rows_before"),
            F.expr("count_if(_came_out) AS rows_after"),
        )
        .withColumn("rows_removed", F.expr("rows_before - rows_after"))
    )


def _build_violation_report(
    df: DataFrame, by: Sequence[str], rule: str, violations: Mapping[str, Column]
) -> DataFrame:
    entries = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.lit(name).alias("column"),
            count.alias("violations"),
        )
        for name, count in violations.items()
    ]
    return (
        df.groupBy(*by)
        .agg(F.array(*entries).alias("_found"))
        .select(*by, F.inline("_found"))
    )
