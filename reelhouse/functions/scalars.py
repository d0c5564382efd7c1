"""Column functions used by the loads and reports.

All are compositions of built-in Spark expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (spaces, tabs, no-break spaces, ...).
_EDGE_WHITESPACE = r"(?U)^\s+|\s+$"
_ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_to_null(c: Column | str) -> Column:
    """'' becomes NULL; other values pass through."""
    c = _col(c)
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def first_non_empty(a: Column | str, b: Column | str) -> Column:
    """``a`` unless it is NULL or empty, else ``b`` as it is (an empty ``b`` stays empty)."""
    return F.coalesce(empty_to_null(a), _col(b))


def null_to_default(c: Column | str, default) -> Column:
    """NULL becomes ``default``."""
    return F.coalesce(_col(c), F.lit(default))


def to_flag(c: Column | str) -> Column:
    """A missing or NULL flag is false."""
    return F.coalesce(_col(c), F.lit(False))


def iso_date(c: Column | str) -> Column:
    """Parses ``yyyy-MM-dd`` text to a DATE; anything else, '' and NULL give NULL."""
    c = _col(c)
    return F.when(c.rlike(_ISO_DATE_SHAPE), F.try_to_date(c, "yyyy-MM-dd"))


def is_bad_iso_date(c: Column | str) -> Column:
    """True when the text is present and non-empty but not a valid ``yyyy-MM-dd`` date."""
    c = _col(c)
    return F.coalesce((c != F.lit("")) & iso_date(c).isNull(), F.lit(False))


def date_text(c: Column | str) -> Column:
    """A DATE as ``yyyy-MM-dd`` text."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def strip_whitespace(c: Column | str) -> Column:
    """Removes leading and trailing Unicode white space, keeping inner spaces."""
    return F.regexp_replace(_col(c), _EDGE_WHITESPACE, "")


def upper_code(c: Column | str) -> Column:
    return F.upper(_col(c))


def calendar_start(anchor: Column) -> Column:
    """First day of the calendar around ``anchor``: three years before."""
    return F.add_months(anchor, -36)


def calendar_end(anchor: Column) -> Column:
    """Last day of the calendar around ``anchor``: two years after."""
    return F.add_months(anchor, 24)


def date_parts(c: Column | str) -> list[Column]:
    """Calendar year, quarter, month, day of month, ISO week and day of week (Sunday = 0)."""
    d = _col(c)
    return [
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.weekofyear(d).alias("week"),
        (F.dayofweek(d) - 1).alias("dow"),
    ]


def two_decimals(c: Column | str) -> Column:
    """A double as text with exactly two decimals, rounded half to even from its binary value."""
    c = _col(c)
    return F.translate(F.format_number(c, 2), ",", "")


def spaced_thousands(c: Column | str) -> Column:
    """An integer in plain digits with a space between groups of three: 1234567 -> '1 234 567'."""
    return F.translate(F.format_number(_col(c), 0), ",", " ")


def exact_mean(c: Column | str) -> Column:
    """Mean of the non-NULL values as a double: the exact decimal sum divided by the count."""
    c = _col(c)
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))
