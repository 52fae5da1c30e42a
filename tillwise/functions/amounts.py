"""Column expressions for quantities and monetary amounts. Money is decimal, so sums are exact."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"


def revenue() -> Column:
    """Return line item revenue, or null if the quantity or the price is null."""
    return F.expr("quantity * price")


def total_revenue() -> Column:
    """Sum revenue as ``total_revenue``; null if no row in the group has both quantity and price."""
    return F.sum(revenue()).alias("total_revenue")


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 if the group has no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def clamp_to_zero(value: Column) -> Column:
    """Replace negative values with 0. Unlike ``greatest``, this preserves nulls."""
    return F.when(value < 0, 0).otherwise(value)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient as a double, or null if ``denominator`` is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
