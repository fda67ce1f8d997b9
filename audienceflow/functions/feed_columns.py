"""Typing rules for the raw landing feed.

Every feed column arrives as nullable text. These expressions are the single
place where text becomes numbers, days and codes; they are all built-in Spark
expressions, so they stay inside whole-stage code generation.

Rules:

* an empty string is treated as NULL in every feed column;
* a business type is a whole number, surrounding spaces ignored; anything else
  (``1.5``, ``x``, tabs) is NULL;
* an event day must be written ``yyyy-MM-dd``; other spellings are NULL;
* money is rounded half up to cents, NULL becomes ``0.00`` and unreadable text
  (``abc``, ``1,280.00``) stays NULL;
* epoch milliseconds are divided by 1000 truncating toward zero and taken as a
  UTC day, independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number with optional sign and surrounding spaces. \z is the very end; $ would allow a line break.
WHOLE_NUMBER = r"^ *[+-]?[0-9]+ *\z"
# An ISO calendar day, exactly four-two-two digits.
ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

MONEY = "decimal(18,2)"
SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """NULL for an empty string, the text unchanged otherwise."""
    return F.nullif(_col(c), F.lit(""))


def whole_number(c: Column | str, type_name: str = "int") -> Column:
    """The text as a whole number, spaces around it ignored; NULL if it is not one."""
    c = _col(c)
    return F.when(c.rlike(WHOLE_NUMBER), F.trim(c).try_cast(type_name))


def business_code(c: Column | str) -> Column:
    """Business type as an int; a row is valid when this is non-NULL and non-zero."""
    return whole_number(c, "int")


def is_valid_business(c: Column | str) -> Column:
    """True for rows the analytics keep: a whole, non-zero business type."""
    code = business_code(c)
    return F.coalesce(code != 0, F.lit(False))


def iso_day(c: Column | str) -> Column:
    """The text as a date when written ``yyyy-MM-dd`` and a real day, else NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DAY), c.try_cast("date"))


def amount_cents(c: Column | str) -> Column:
    """Money in cents: NULL or empty gives 0.00, unreadable text gives NULL."""
    c = blank_to_null(c)
    return F.when(c.isNull(), F.lit(0).cast(MONEY)).otherwise(c.try_cast(MONEY))


def epoch_ms_to_day(c: Column | str) -> Column:
    """Epoch milliseconds as text -> the UTC day of the whole seconds; NULL beyond the range of days."""
    ms = whole_number(c, "bigint")
    # The remainder keeps the dividend's sign, so this truncates toward zero.
    seconds = (ms - ms % 1000) / 1000
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).try_cast("int"))


def channel_code(c: Column | str) -> Column:
    """'1' for exactly 'online', '2' for anything else, NULL included."""
    return F.when(_col(c) == "online", F.lit("1")).otherwise(F.lit("2"))


def platform_code(c: Column | str) -> Column:
    """'1' for exactly 'APP', '2' for exactly 'H5', '3' for anything else."""
    c = _col(c)
    return (
        F.when(c == "APP", F.lit("1"))
        .when(c == "H5", F.lit("2"))
        .otherwise(F.lit("3"))
    )


def three_band_grade(value: Column, low: Column, high: Column, tolerance: float = 0.01) -> Column:
    """'1' when value + tolerance > high, else '3' when value - tolerance < low, else '2'.

    Cut points arrive as doubles; they are compared as cents so that boundaries
    such as 211.50 are exact. A NULL value falls through to '2'.
    """
    tol = F.lit(str(tolerance)).cast("decimal(4,2)")
    v = value.cast("decimal(30,2)")
    return (
        F.when(v + tol > high.cast("decimal(30,2)"), F.lit("1"))
        .when(v - tol < low.cast("decimal(30,2)"), F.lit("3"))
        .otherwise(F.lit("2"))
    )
