"""Text clean-up that matches how typed values are read.

``strip`` removes the same leading and trailing characters as Python's
``str.strip()``: Unicode white space (tabs, no-break spaces, line breaks)
plus the ASCII separator controls. Spark's ``trim`` only removes spaces.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

_EDGE_SPACE = r"(?U)\A[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space; NULL stays NULL."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


@pandas_udf(StringType())
def nfc(values: pd.Series) -> pd.Series:
    """Unicode NFC normalization (composed accents), one Arrow batch at a time."""
    return values.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def nfc_key(c: Column | str) -> Column:
    """Comparison key for free text: NFC, stripped, lower-cased; empty becomes NULL."""
    key = F.lower(strip(nfc(_col(c))))
    return F.when(key != "", key)
