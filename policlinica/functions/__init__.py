"""Column expressions shared by the jobs: text clean-up, day keys, statuses and ID checks.

All of them are built from Spark's own functions so that they stay inside
whole-stage code generation; only Unicode normalization needs Python.
"""

from policlinica.functions.dates import (
    english_month_name,
    parse_typed_date,
    ymd_key,
    ymd_to_date,
)
from policlinica.functions.status import VALID_INTAKE_STATUSES, normalize_status
from policlinica.functions.text import nfc, nfc_key, strip
from policlinica.functions.rut import rut_body, rut_check_ok, rut_shape_ok

__all__ = [
    "english_month_name",
    "parse_typed_date",
    "ymd_key",
    "ymd_to_date",
    "VALID_INTAKE_STATUSES",
    "normalize_status",
    "nfc",
    "nfc_key",
    "strip",
    "rut_body",
    "rut_check_ok",
    "rut_shape_ok",
]
