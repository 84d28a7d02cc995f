"""Checks of typed intake values, as column expressions.

Each ``*_value`` function returns the normalized value when the typed text is
valid and NULL otherwise (NULL and empty input are always invalid), so a
whole feed is validated in one projection instead of value by value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from policlinica.functions.dates import parse_typed_date, ymd_key
from policlinica.functions.rut import rut_check_ok
from policlinica.functions.status import VALID_INTAKE_STATUSES
from policlinica.functions.text import _col, strip

# One or more Unicode letters and nothing else (accented precomposed letters pass,
# combining marks, spaces, hyphens, apostrophes, dots and digits fail).
LETTERS_ONLY = r"\A\p{L}+\z"
# Mobile number after removing spaces and hyphens: optional +56, then 9 and 8 or more digits.
MOBILE_PHONE = r"\A(\+56)?9[0-9]{8,}\z"
PLAIN_INTEGER = r"\A[0-9]+\z"


def rut_value(c: Column | str) -> Column:
    """Stripped, upper-cased RUT when its shape and check digit are right, else NULL."""
    norm = F.upper(strip(c))
    return F.when(rut_check_ok(norm), norm)


def name_value(c: Column | str) -> Column:
    """Stripped name when it is one or more letters only, else NULL."""
    v = strip(c)
    return F.when(F.coalesce(v.rlike(LETTERS_ONLY), F.lit(False)), v)


def birth_date_value(c: Column | str) -> Column:
    """Typed birth date (not stripped, no range check) as a date, else NULL."""
    return parse_typed_date(_col(c))


def appointment_date_value(c: Column | str) -> Column:
    """Typed appointment date, stripped, with a year in 1900-2100, as a date, else NULL."""
    d = parse_typed_date(strip(c))
    return F.when(F.year(d).between(1900, 2100), d)


def appointment_day_key(c: Column | str) -> Column:
    """``yyyyMMdd`` key of a valid typed appointment date, else NULL."""
    return ymd_key(appointment_date_value(c))


def appointment_day_label(c: Column | str) -> Column:
    """``dd/MM/yyyy`` label of a valid typed appointment date, else NULL."""
    return F.date_format(appointment_date_value(c), "dd/MM/yyyy")


def phone_value(c: Column | str) -> Column:
    """Stripped phone without spaces and hyphens ('+56' kept) when it is a mobile number, else NULL."""
    v = F.translate(strip(c), " -", "")
    return F.when(F.coalesce(v.rlike(MOBILE_PHONE), F.lit(False)), v)


def id_value(c: Column | str) -> Column:
    """Stripped plain non-negative integer that fits a bigint, else NULL."""
    v = strip(c)
    return F.when(F.coalesce(v.rlike(PLAIN_INTEGER), F.lit(False)), v.try_cast("long"))


def status_value(c: Column | str) -> Column:
    """Lower-cased, stripped status when it is one of the four intake words, else NULL."""
    v = F.lower(strip(c))
    return F.when(v.isin(*VALID_INTAKE_STATUSES), v)


def first_failure(checks: list[tuple[str, Column]]) -> Column:
    """Name of the first failing check, or NULL when all pass.

    ``checks`` pairs a reason with a boolean column that is true when the check
    passes (NULL counts as a failure).
    """
    out = None
    for reason, ok in checks:
        failed = ~F.coalesce(ok, F.lit(False))
        out = F.when(failed, F.lit(reason)) if out is None else out.when(failed, F.lit(reason))
    return out
