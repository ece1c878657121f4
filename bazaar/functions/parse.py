"""Strict, null-on-failure parsing of the text columns of the raw exports.

Raw exports carry timestamps and money as text. A value that does not parse
becomes NULL instead of failing the job. Parsing is stricter than a plain
cast: Spark's cast accepts '2018' as a timestamp and '.5' as a number, while
the exports only ever mean 'yyyy-MM-dd HH:mm:ss' and plain decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact money type: 38 digits with 9 after the point.
MONEY = "decimal(38,9)"

# The only timestamp layout the exports use. \z ends the text; $ would also match before a last line break.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# A plain decimal number: optional minus, digits, optional point and digits.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: Column | str) -> Column:
    """Text 'yyyy-MM-dd HH:mm:ss' to timestamp_ntz; anything else or an impossible date is NULL.

    The result is a wall-clock time without zone, so it does not depend on the
    session time zone.
    """
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_TEXT), c.try_cast("timestamp_ntz"))


def parse_money(c: Column | str) -> Column:
    """Plain decimal text to an exact decimal(38,9); anything else is NULL."""
    c = _col(c)
    return F.when(c.cast("string").rlike(PLAIN_DECIMAL), c.cast("string").try_cast(MONEY))


def timestamp_fails(c: Column | str) -> Column:
    """True for a non-NULL value that is not a real 'yyyy-MM-dd HH:mm:ss' time."""
    c = _col(c)
    return c.isNotNull() & parse_timestamp(c).isNull()


def money_fails(c: Column | str) -> Column:
    """True for a non-NULL value that is not written as a plain decimal number, however large."""
    c = _col(c)
    return c.isNotNull() & ~c.cast("string").rlike(PLAIN_DECIMAL)
