"""Validation predicates for responses, ticks and metric points. They never evaluate to null."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickflow.schemas import MAX_SYMBOL_LENGTH

MIN_HTTP_ERROR_STATUS = 400


def is_successful_response() -> Column:
    """Check that a response was received and its `status` is not an HTTP error."""
    return F.col("status").isNotNull() & (F.col("status") < MIN_HTTP_ERROR_STATUS)


def is_finite(column: str) -> Column:
    """Check that the value is not null, infinite or NaN. Relies on Spark ordering NaN above infinity."""
    return F.col(column).isNotNull() & (F.abs(column) < math.inf)


def has_valid_price() -> Column:
    """Check that `price` is finite and positive."""
    return is_finite("price") & (F.col("price") > 0)


def has_key() -> Column:
    """Check that both `symbol` and `timestamp` are non-null."""
    return F.col("symbol").isNotNull() & F.col("timestamp").isNotNull()


def fits_max_length(column: str, max_length: int) -> Column:
    """Check that the string is null or has at most `max_length` characters."""
    return F.col(column).isNull() | (F.char_length(column) <= max_length)


def has_valid_symbol_length() -> Column:
    """Check that `symbol` can be stored in the warehouse without truncation."""
    return fits_max_length("symbol", MAX_SYMBOL_LENGTH)
