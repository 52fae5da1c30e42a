"""Exceptions that callers are expected to handle. Missing input raises ``FileNotFoundError``."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column
from pyspark.sql import functions as F

# Exceptions raised by a Spark action when its job fails.
SPARK_JOB_ERRORS = (Py4JJavaError, PySparkException)


class UnreadableInputError(ValueError):
    """A file exists but cannot be read as the expected table."""


class ValidationError(ValueError):
    """Rows violate a data quality rule, so the batch must not be written."""


class ExportError(ValueError):
    """An export or a model could not be written."""


class TableExistsError(ValueError):
    """The table to be created already exists."""


class TooFewPointsError(ValueError):
    """There are fewer distinct feature vectors than requested clusters."""


class ConvergenceError(ValueError):
    """Training reached the iteration limit without converging."""


# Task errors reach Python only as text. These labels in the message identify data errors.
_DATA_ERRORS = {
    ValidationError.__name__: ValidationError,
    UnreadableInputError.__name__: UnreadableInputError,
    "FAILED_READ_FILE": UnreadableInputError,
    "MALFORMED_RECORD_IN_PARSING": UnreadableInputError,
}


def fail_job(
    error_cls: type[ValidationError | UnreadableInputError], message: Column
) -> Column:
    """Return an expression that aborts the job when evaluated, so that nothing is committed.

    Use it to validate rows during a write without a separate pass. See ``data_errors``.
    """
    return F.raise_error(F.concat(F.lit(f"[{error_cls.__name__}] "), message))


@contextmanager
def data_errors() -> Iterator[None]:
    """Re-raise Spark job failures caused by bad data as the matching exception from this module."""
    try:
        yield
    except SPARK_JOB_ERRORS as exc:
        message = str(exc)
        for label, error_cls in _DATA_ERRORS.items():
            if match := re.search(
                rf"\[{label}[^]]*] (.*?)(?: +SQLSTATE.*)?$", message, re.MULTILINE
            ):
                raise error_cls(match[1]) from exc
        raise
