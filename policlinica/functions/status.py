"""Appointment statuses: raw operational spellings and the warehouse's four values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from policlinica.functions.text import _col

# Statuses a booking may be typed with at intake.
VALID_INTAKE_STATUSES = ("atendida", "pendiente", "cancelada", "no_asistio")

# Raw status (compared ignoring case) -> warehouse status; anything else is 'agendada'.
DEFAULT_STATUS_MAP: Mapping[str, str] = {
    "atendida": "completada",
    "pendiente": "agendada",
    "cancelada": "cancelada",
    "no_asistio": "no_asistio",
}
DEFAULT_STATUS = "agendada"


def normalize_status(
    c: Column | str,
    mapping: Mapping[str, str] = DEFAULT_STATUS_MAP,
    default: str = DEFAULT_STATUS,
) -> Column:
    """Map a raw status to a warehouse status, ignoring case but not surrounding spaces.

    'Completada', ' atendida', 'reagendada', empty and NULL all fall to the
    default, as the warehouse loads do.
    """
    lowered = F.lower(_col(c))
    out = None
    for raw, mapped in mapping.items():
        cond = lowered == raw
        out = F.when(cond, F.lit(mapped)) if out is None else out.when(cond, F.lit(mapped))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))
