"""Column expressions for names and email addresses."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern for a valid email address. It is anchored at the start only.
EMAIL_PATTERN = r"^[^@]+@[^@]+\.[^@]+"


def quoted(name: str) -> str:
    """Quote a column name, so that dots and spaces from a CSV header are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def is_blank(column: str) -> Column:
    """Check whether a value is null or the empty string. Whitespace is not considered blank."""
    return F.expr(f"coalesce(CAST({quoted(column)} AS STRING), '') = ''")


def is_email(text: Column) -> Column:
    """Check whether the start of the text matches ``EMAIL_PATTERN``. Null input returns null."""
    return text.rlike(EMAIL_PATTERN)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_email(text: Column) -> Column:
    """Normalize an email for comparison by trimming spaces and lowercasing ASCII letters."""
    return ascii_lower(F.trim(text))
