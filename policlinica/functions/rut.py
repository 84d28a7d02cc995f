"""Chilean national ID numbers (RUT): shape and modulo-11 check digit.

A RUT is 7 or 8 body digits, a hyphen and a check digit (0-9 or K). The body
digits are weighted 2, 3, 4, 5, 6, 7, 2, 3 from the right; with s the weighted
sum, the check digit is 11 - s mod 11, written '0' for 11 and 'K' for 10.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from policlinica.functions.text import _col, strip

RUT_SHAPE = r"\A[0-9]{7,8}-[0-9K]\z"
# Weights of the eight body positions read from the left (zero-padded body),
# i.e. 2, 3, 4, 5, 6, 7, 2, 3 from the right.
_WEIGHTS_FROM_LEFT = (3, 2, 7, 6, 5, 4, 3, 2)
# Check digit for each value of s mod 11 (0, 1, ..., 10).
_CHECK_BY_REMAINDER = "0K987654321"


def rut_shape_ok(c: Column | str) -> Column:
    """True when the (already upper-cased) value has the RUT shape."""
    return F.coalesce(_col(c).rlike(RUT_SHAPE), F.lit(False))


def expected_check_digit(body: Column) -> Column:
    """Check digit of a body of up to eight ASCII digits."""
    padded = F.lpad(body, 8, "0")
    total = None
    for pos, weight in enumerate(_WEIGHTS_FROM_LEFT, start=1):
        term = F.substring(padded, pos, 1).cast("int") * weight
        total = term if total is None else total + term
    return F.substring(F.lit(_CHECK_BY_REMAINDER), (total % 11) + 1, 1)


def rut_check_ok(c: Column | str) -> Column:
    """True when an upper-cased value has the RUT shape and a correct check digit."""
    c = _col(c)
    body = F.substring_index(c, "-", 1)
    digit = F.substring_index(c, "-", -1)
    return rut_shape_ok(c) & F.coalesce(expected_check_digit(body) == digit, F.lit(False))


def rut_body(c: Column | str) -> Column:
    """Body digits of a stored RUT, ignoring dots, check digit and case.

    Strip, drop dots, keep the part before the first hyphen; the result counts
    when it is 7 or 8 ASCII digits, and leading zeros are removed. Else NULL.
    """
    v = F.substring_index(F.regexp_replace(strip(_col(c)), r"\.", ""), "-", 1)
    return F.when(v.rlike(r"\A[0-9]{7,8}\z"), F.regexp_replace(v, r"\A0+", ""))
