"""Cleaning and validation rules for the customer, product and transaction feeds.

The ``clean_*`` functions treat their input as one batch and raise if it violates a rule. The
underlying ``validate_*`` functions check each file independently, so that a load can reject
individual files. They scan and shuffle their input once, regardless of file and rule count.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.errors import ValidationError
from tillwise.functions.amounts import sum_or_zero
from tillwise.functions.text import is_blank, is_email, quoted
from tillwise.operators.cleaning import (
    clamp_non_negative,
    dedup_keep_first,
    drop_empty_keys,
    drop_null_keys,
    fill_defaults,
    fill_zero,
    normalize_timestamps,
    rename_columns,
)
from tillwise.operators.joins import join_lookup
from tillwise.schemas import CUSTOMER_FEED, PRODUCT_FEED, Feed
from tillwise.storage import materialize

logger = logging.getLogger(__name__)

# Default values for missing customer and product attributes.
CUSTOMER_DEFAULTS = {"name": "Unknown", "email": "unknown@email.com"}
PRODUCT_DEFAULTS = {"product_name": "Unknown Product", "category": "Unknown Category"}

# Maps each rule's name in a file's rejection reason to its label in the invalid row log.
_OFFENCES = {
    "required(name)": "missing_name",
    "required(email)": "missing_email",
    "email_format(email)": "bad_email",
    "unique(product_id)": "repeated_id",
}

# Rows are numbered within buckets of this many row ids, so that no task sorts a whole file.
_NUMBERED_TOGETHER = 1 << 20


@dataclass(frozen=True)
class ValidationResult:
    """The result of validating customer or product rows.

    Attributes:
        rows: The cleaned rows, including those from files that failed validation.
        summary: Per-file ``rows_in``, ``null_ids``, ``duplicates_removed`` and
            ``rows_kept`` counts, and the failure ``reason`` (null if the file passed).
    """

    rows: DataFrame
    summary: DataFrame

    def rows_or_raise(self) -> DataFrame:
        """Return the cleaned rows of a single batch; raise ``ValidationError`` if it failed."""
        summary = self.summary.first()
        if summary.reason:
            raise ValidationError(f"Validation failed: {summary.reason}")
        logger.info("Cleaned a batch: %s", summary.asDict())
        return self.rows


def validate_customers(
    raw_df: DataFrame,
    by: Sequence[str] = (),
    order_by: Sequence[str] = ("row_id",),
    on_missing: str = "fail",
) -> ValidationResult:
    """Drop rows without an id, require name and email, deduplicate, then check email format.

    The first row per id is kept. The order of checks matters: a missing name fails even on a
    discarded duplicate, but a malformed email on one does not. ``on_missing="fill"`` supplies
    defaults instead of failing on missing names and emails. ``by`` identifies the source file.
    """
    if on_missing not in ("fail", "fill"):
        raise ValueError(f"on_missing must be 'fail' or 'fill', not {on_missing!r}")
    if on_missing == "fill":
        raw_df = fill_defaults(raw_df, CUSTOMER_DEFAULTS)
    missing_counts = {
        "_names": F.count_if(is_blank("name")),
        "_emails": F.count_if(is_blank("email")),
    }
    rules = {
        "required(name)": F.col("_names"),
        "required(email)": F.col("_emails"),
        "email_format(email)": ~is_blank("email") & ~is_email(F.col("email")),
    }
    return _dedup_and_validate(
        raw_df, "customer_id", by, order_by, missing_counts, rules
    )


def validate_products(raw_df: DataFrame, by: Sequence[str] = ()) -> ValidationResult:
    """Drop rows without an id, fill in default names and categories, and require unique ids."""
    filled_df = fill_defaults(raw_df, PRODUCT_DEFAULTS)
    rules = {"unique(product_id)": F.col("_rows") > 1}
    return _dedup_and_validate(
        filled_df, "product_id", by, list(PRODUCT_DEFAULTS), {}, rules
    )


def validate_files(
    feed: Feed, raw_df: DataFrame, file_key: str, on_missing: str = "fail"
) -> ValidationResult:
    """Validate each file of the customer or product feed."""
    if feed is CUSTOMER_FEED:
        return validate_customers(raw_df, [file_key], on_missing=on_missing)
    if feed is PRODUCT_FEED:
        return validate_products(raw_df, [file_key])
    raise ValueError(f"The {feed.name} feed has no rules that a file could fail")


def find_invalid_rows(
    feed: Feed, raw_df: DataFrame, summary: DataFrame, file_key: str
) -> DataFrame:
    """Return the rows that violate the first failed rule of each file rejected in ``summary``.

    Each row includes its ``rule``, ``record_number`` in the file, ``id``, and any ``bad_email``.
    """
    rule_labels = F.create_map(
        *(F.lit(text) for pair in _OFFENCES.items() for text in pair)
    )
    rule = rule_labels[F.substring_index("reason", ":", 1)].alias("rule")
    rejected_files = summary.filter("reason IS NOT NULL").select(file_key, rule)
    # Both feed schemas consist of an id, a name and one other attribute.
    key, name_col, attribute_col = feed.delivered.names
    lineage_cols = list(dict.fromkeys([file_key, "file_id", "row_id"]))
    projected_df = raw_df.select(
        *lineage_cols, F.col(key).alias("id"), name_col, attribute_col
    )
    rejected_rows = materialize(join_lookup(projected_df, rejected_files, file_key))

    bucketed_df = rejected_rows.withColumn(
        "range", F.floor(F.col("row_id") / _NUMBERED_TOGETHER)
    )
    running_count = F.sum("count").over(Window.partitionBy(file_key).orderBy("range"))
    bucket_counts = (
        bucketed_df.groupBy(file_key, "range")
        .count()
        .withColumn("through", running_count)
    )
    bucket_row_number = F.row_number().over(
        Window.partitionBy(file_key, "range").orderBy("row_id")
    )
    first_rows = rejected_rows.groupBy(file_key, "id").agg(
        F.expr("min(row_id) row_id"), F.expr("count(*) uses")
    )
    is_bad_email = (
        F.col("uses").isNotNull()
        & ~is_blank(attribute_col)
        & ~is_email(F.col(attribute_col))
    )
    violates_rule = (
        F.when(F.col("rule") == "missing_name", is_blank(name_col))
        .when(F.col("rule") == "missing_email", is_blank(attribute_col))
        .when(F.col("rule") == "bad_email", is_bad_email)
        .otherwise(~F.col("uses").eqNullSafe(1))
    )
    return (
        bucketed_df.join(bucket_counts, [file_key, "range"])
        .withColumn("record_number", F.expr("through - count") + bucket_row_number)
        .join(first_rows.drop("id"), [file_key, "row_id"], "left")
        .filter(F.col("id").isNotNull() & violates_rule)
        .withColumn(
            "bad_email", F.when(F.col("rule") == "bad_email", F.col(attribute_col))
        )
        .select(*lineage_cols, "record_number", "rule", "id", "bad_email")
    )


def first_customer_violation() -> Column:
    """Return the first row-level rule that a customer row violates, or null."""
    return (
        F.when(F.col("customer_id").isNull(), "null_id")
        .when(is_blank("name"), "missing_name")
        .when(is_blank("email"), "missing_email")
        .when(~is_email(F.col("email")), "bad_email")
    )


def validate_customer_rows(raw_df: DataFrame, file_key: str = "file_id") -> DataFrame:
    """Validate customers row by row, so that one invalid row does not fail a whole file.

    The added ``verdict`` column holds the row's first violation. Valid rows get ``loaded`` if
    they are the first valid row for their id in the file, and ``duplicate`` otherwise.
    """
    flagged_df = raw_df.withColumn("verdict", first_customer_violation())
    first_valid_rows = (
        flagged_df.filter("verdict IS NULL")
        .groupBy(file_key, "customer_id")
        .agg(F.min("row_id").alias("row_id"))
        .selectExpr(file_key, "row_id", "'loaded' AS _first")
    )
    # Row ids are unique per file, so this join is not skewed even if one customer dominates a file.
    return flagged_df.join(first_valid_rows, [file_key, "row_id"], "left").selectExpr(
        *map(quoted, raw_df.columns),
        "coalesce(verdict, _first, 'duplicate') AS verdict",
    )


def clean_customers(
    raw_df: DataFrame, order_by: Sequence[str] = ("row_id",), on_missing: str = "fail"
) -> DataFrame:
    """Clean one batch of customers, raising ``ValidationError`` if it violates a rule."""
    return validate_customers(
        raw_df, order_by=order_by, on_missing=on_missing
    ).rows_or_raise()


def clean_products(raw_df: DataFrame) -> DataFrame:
    """Clean one batch of products, raising ``ValidationError`` on duplicate ids."""
    return validate_products(raw_df).rows_or_raise()


def clean_amounts(raw_df: DataFrame) -> DataFrame:
    """Replace missing prices and negative amounts with 0. Null quantities are preserved."""
    return clamp_non_negative(fill_zero(raw_df, ["price"]), ["price", "quantity"])


def clean_transactions(raw_df: DataFrame, keep_unreadable: bool = False) -> DataFrame:
    """Clean amounts and parse ``date`` into ``transaction_date``; keep all rows and extra columns.

    With ``keep_unreadable``, unparseable date strings are preserved in ``unreadable_date``.
    """
    cleaned_df = rename_columns(clean_amounts(raw_df), {"date": "transaction_date"})
    if not keep_unreadable:
        return normalize_timestamps(cleaned_df, "transaction_date")
    cleaned_df = cleaned_df.withColumn(
        "unreadable_date", F.expr("nullif(string(transaction_date), '')")
    )
    return normalize_timestamps(cleaned_df, "transaction_date").withColumn(
        "unreadable_date", F.expr("if(transaction_date IS NULL, unreadable_date, NULL)")
    )


def _dedup_and_validate(
    raw_df: DataFrame,
    key: str,
    by: Sequence[str],
    order_by: Sequence[str],
    extra_aggs: Mapping[str, Column],
    rules: Mapping[str, Column],
) -> ValidationResult:
    """Deduplicate to the first row per id, then evaluate ``rules`` on the result.

    Each rule is a boolean condition or a violation count. It may reference ``extra_aggs`` and
    the ``_rows`` count, which are computed over all rows of the id.
    """
    extra_aggs = {"_rows": F.count("*"), **extra_aggs}
    deduped_df = materialize(dedup_keep_first(raw_df, [*by, key], order_by, extra_aggs))
    has_id = ~is_blank(key)

    def sum_if_has_id(value: Column) -> Column:
        return sum_or_zero(F.when(has_id, value.cast("long")))

    violation_messages = (
        F.concat(
            F.lit(f"{label}: "), F.nullifzero(sum_if_has_id(violations)).cast("string")
        )
        for label, violations in rules.items()
    )
    summary = deduped_df.groupBy(*by).agg(
        sum_or_zero("_rows").alias("rows_in"),
        sum_or_zero(F.when(~has_id, F.col("_rows"))).alias("null_ids"),
        sum_if_has_id(F.col("_rows") - 1).alias("duplicates_removed"),
        F.count_if(has_id).alias("rows_kept"),
        F.nullif(F.concat_ws("; ", *violation_messages), F.lit("")).alias("reason"),
    )
    return ValidationResult(
        drop_empty_keys(drop_null_keys(deduped_df, [key]), key).drop(*extra_aggs),
        summary,
    )
