"""Typed scans of the clinic's tables.

A source directory holds one Parquet dataset per table, named ``<table>.parquet``.
Tables are always read with their declared schema so that a drifting export
fails loudly instead of silently changing types, and so that Catalyst can
prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from policlinica.functions.dates import ymd_to_date
from policlinica.schemas import ALL_SCHEMAS, SOURCE_SCHEMAS


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one table of ``source_dir`` with its declared schema."""
    return spark.read.schema(ALL_SCHEMAS[name]).parquet(table_path(source_dir, name))


class Source:
    """Lazy bundle of the operational tables and intake feeds under one directory.

    Attribute access (``src.cita``) returns a fresh typed DataFrame; nothing is
    read until an action runs.
    """

    def __init__(self, spark: SparkSession, source_dir: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self._overrides = dict(overrides or {})

    def table(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        return read_table(self.spark, self.source_dir, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in ALL_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)

    def with_tables(self, **tables: DataFrame) -> "Source":
        """A copy of this bundle in which some tables are replaced by given DataFrames."""
        return Source(self.spark, self.source_dir, {**self._overrides, **tables})

    def operational(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in SOURCE_SCHEMAS}


def conform(df: DataFrame, schema: StructType, day_columns: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Load rows into a declared schema; return (accepted, rejected).

    Columns the rows lack become typed NULLs; other columns are cast with
    ``try_cast``, and ``day_columns`` (``yyyyMMdd`` numbers) become dates.
    A row is rejected, with ``reject_reason`` naming the first such column,
    when a non-NULL value does not fit its declared type.
    """
    present = set(df.columns)
    out, checks = [], []
    for f in schema.fields:
        if f.name not in present:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        raw = F.col(f.name)
        value = ymd_to_date(raw.cast("int")) if f.name in day_columns else raw.try_cast(f.dataType)
        out.append(value.alias(f.name))
        checks.append((f.name, raw.isNull() | value.isNotNull()))
    reason = None
    for name, ok in checks:
        reason = F.when(~ok, F.lit(name)) if reason is None else reason.when(~ok, F.lit(name))
    tagged = df.select(*out, (reason if reason is not None else F.lit(None).cast("string")).alias("reject_reason"))
    return (
        tagged.where(F.col("reject_reason").isNull()).drop("reject_reason"),
        tagged.where(F.col("reject_reason").isNotNull()),
    )
