"""Day keys and typed dates.

The operational tables hold days as ``int`` ``yyyyMMdd`` values that nobody
validated, and intake feeds hold dates as typed text. Both are turned into
``DateType`` only when they name a real calendar day; anything else is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from policlinica.functions.text import _col

# English month names, as the warehouse's date dimension labels them.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)

# Year, month and day separated by '-' or '/', in any mix, padding optional.
TYPED_DATE_SHAPE = r"\A([0-9]{4})[-/]([0-9]{1,2})[-/]([0-9]{1,2})\z"


def ymd_to_date(c: Column | str) -> Column:
    """The date named by an eight-digit ``yyyyMMdd`` integer, else NULL."""
    c = _col(c)
    return F.when(
        c.between(10_000_000, 99_999_999),
        F.try_to_date(F.lpad(c.cast("string"), 8, "0"), "yyyyMMdd"),
    )


def ymd_key(d: Column | str) -> Column:
    """``yyyyMMdd`` integer key of a date."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def utc_date(ts: Column | str) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session's time zone."""
    return F.to_date(F.to_utc_timestamp(_col(ts), F.current_timezone()))


def english_month_name(d: Column | str) -> Column:
    """Full English month name of a date (independent of the session locale)."""
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    d = _col(d)
    return F.when(d.isNotNull(), F.element_at(names, F.month(d)))


def parse_typed_date(c: Column | str) -> Column:
    """Parse typed year-month-day text; NULL unless it is a real date with year >= 1.

    The text must match the shape exactly (no surrounding spaces, ASCII digits
    only); callers strip it first when the rule allows surrounding spaces.
    """
    c = _col(c)
    y = F.regexp_extract(c, TYPED_DATE_SHAPE, 1)
    m = F.regexp_extract(c, TYPED_DATE_SHAPE, 2)
    d = F.regexp_extract(c, TYPED_DATE_SHAPE, 3)
    text = F.concat(y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
    return F.when(c.rlike(TYPED_DATE_SHAPE) & (y != "0000"), F.try_to_date(text, "yyyyMMdd"))
