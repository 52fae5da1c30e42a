"""Column expressions that split CSV lines into cells and parse cells into typed values.

Spark's CSV parser silently repairs malformed quoting. Deliveries need per-line validation
instead, so lines are checked against RFC 4180 with regular expressions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegralType

# Tokens that represent a missing value.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "NULL", "null")

# Inferred column kinds, from narrowest to widest, and their Spark SQL types.
CELL_KINDS = ("empty", "integer", "float", "text")
KIND_TYPES = ("void", "bigint", "double", "string")

# The quantifiers are possessive, so matching needs neither backtracking nor a deep stack.
_CELL_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_RECORD_PATTERN = rf"\A(?:{_CELL_PATTERN})(?:,(?:{_CELL_PATTERN}))*+\z"

_INTEGER_PATTERN = r"\A-?[0-9]{1,18}\z"
_FLOAT_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"


@dataclass(frozen=True)
class CellParsingRules:
    """Missing-value tokens for string columns and the maximum number of digits for integers."""

    missing_text: Sequence[str]
    digits: int


# In delivered files, NA is a valid customer name and ids may use all 64 bits. Landing data comes
# from tools that write such tokens for nulls, and integers over 18 digits are treated as corrupt.
FILE_RULES = CellParsingRules(missing_text=("",), digits=19)
LANDING_RULES = CellParsingRules(missing_text=MISSING_TOKENS, digits=18)


def optimization_barrier(value: Column) -> Column:
    """Wrap a column so that Spark neither inlines it into filters nor prunes it when unused."""
    return F.explode_outer(F.array(value))


def strip_bom(line: Column) -> Column:
    """Drop the byte-order mark that some editors put before a header."""
    return F.regexp_replace(line, r"\A\x{FEFF}", "")


def split_record(line: Column) -> Column:
    """Split a line into an array of unquoted cells; null if its quoting or UTF-8 is invalid."""
    raw_cells = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_CELL_PATTERN})"), 1
    )
    return (
        F.when(~F.is_valid_utf8(line), None)
        .when(~line.contains('"'), F.split(line, ","))
        .when(line.rlike(_RECORD_PATTERN), F.transform(raw_cells, _unquote))
    )


def null_if_missing(
    cell: Column, missing_tokens: Sequence[str] = MISSING_TOKENS
) -> Column:
    """Replace missing-value tokens with null."""
    return F.when(~cell.isin(*missing_tokens), cell) if missing_tokens else cell


def parse_cell(
    cell: Column, data_type: DataType, rules: CellParsingRules = LANDING_RULES
) -> Column:
    """Parse a cell as ``data_type``, returning null if it is malformed. Numbers are never rounded.

    Integers may end in ``.0``, which spreadsheets add when a column has missing values.
    """
    if isinstance(data_type, IntegralType):
        is_integer = cell.rlike(rf"\A-?[0-9]{{1,{rules.digits}}}(?:\.0)?\z")
        return F.when(is_integer, F.substring_index(cell, ".", 1).try_cast(data_type))
    if isinstance(data_type, DecimalType):
        int_digits = max(data_type.precision - data_type.scale, 1)
        scale = data_type.scale
        fraction_pattern = rf"(?:\.[0-9]{{1,{scale}}})?" if scale else ""
        return F.when(
            cell.rlike(rf"\A-?[0-9]{{1,{int_digits}}}{fraction_pattern}\z"),
            cell.try_cast(data_type),
        )
    return cell.try_cast(data_type)


def infer_cell_kind(cell: Column) -> Column:
    """Return the index in ``CELL_KINDS`` of the narrowest kind that can represent the cell.

    A column's kind is the maximum over its cells, so it can be aggregated in any order.
    """
    return (
        F.when(cell.isNull(), CELL_KINDS.index("empty"))
        .when(cell.rlike(_INTEGER_PATTERN), CELL_KINDS.index("integer"))
        .when(cell.rlike(_FLOAT_PATTERN), CELL_KINDS.index("float"))
        .otherwise(CELL_KINDS.index("text"))
    )


def _unquote(cell: Column) -> Column:
    inner = F.substr(cell, F.lit(2), F.length(cell) - 2)
    return F.when(
        cell.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(cell)
