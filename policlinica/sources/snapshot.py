"""Copy the operational tables out of the clinic's relational database as Parquet.

Each table is read in parallel key-range slices: Spark's JDBC source issues
one query per slice (``WHERE key >= lo AND key < hi``), so executors pull
disjoint ranges concurrently instead of one connection streaming the table.
The key range is measured first, and the upper end measured then is also
applied as a filter, so rows inserted while the copy runs (new, higher
auto-increment keys) are not half-copied: every table is copied as of one
high-water mark. Columns are read with their declared types
(``customSchema``), and each table is written into one committed version.

A set of exported files can stand in for the database (``snapshot_files``);
then the rows are range-partitioned on the key before writing, so each output
file holds one contiguous key slice and readers can prune on the key.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from policlinica.schemas import PRIMARY_KEYS, SOURCE_SCHEMAS
from policlinica.sources import store
from policlinica.sources.tables import read_table


@dataclass(frozen=True)
class JdbcDatabase:
    """Connection settings of the operational database (any JDBC URL and driver)."""

    url: str
    properties: dict[str, str] = field(default_factory=dict)
    # Database table name per table, when it differs (e.g. 'Cita' for 'cita').
    table_names: dict[str, str] = field(default_factory=dict)

    def name_of(self, table: str) -> str:
        return self.table_names.get(table, table)


def _ddl(schema: StructType) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)


def read_jdbc_slices(spark: SparkSession, db: JdbcDatabase, table: str, slices: int) -> DataFrame:
    """Read one table in ``slices`` parallel key ranges, up to the key's current maximum."""
    key, schema = PRIMARY_KEYS[table], SOURCE_SCHEMAS[table]
    bounds_query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {db.name_of(table)}) bounds"
    lo, hi = spark.read.jdbc(db.url, bounds_query, properties=db.properties).first()
    props = {**db.properties, "customSchema": _ddl(schema)}
    if lo is None:
        return spark.read.jdbc(db.url, db.name_of(table), properties=props).select(*schema.fieldNames())
    rows = spark.read.jdbc(db.url, db.name_of(table), column=key, lowerBound=int(lo), upperBound=int(hi) + 1,
                           numPartitions=slices, properties=props)
    return rows.where(F.col(key) <= F.lit(int(hi))).select(*schema.fieldNames())


def _write_snapshot(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    version = store.write_version(spark, root, tables)
    counts = [
        spark.read.parquet(f"{version}/{name}").agg(F.count(F.lit(1)).alias("rows_copied")).select(
            F.lit(name).alias("table_name"), "rows_copied")
        for name in tables
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def snapshot_database(spark: SparkSession, db: JdbcDatabase, root: str, slices: int = 64) -> DataFrame:
    """Copy the nine operational tables from the database into a new version under ``root``."""
    tables = {name: read_jdbc_slices(spark, db, name, slices) for name in SOURCE_SCHEMAS}
    return _write_snapshot(spark, tables, root)


def snapshot_files(spark: SparkSession, source_dir: str, root: str, slices: int | None = None) -> DataFrame:
    """Copy exported table files into a new version under ``root``, one key-range slice per file."""
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tables = {
        name: read_table(spark, source_dir, name).repartitionByRange(n, F.col(PRIMARY_KEYS[name]))
        for name in SOURCE_SCHEMAS
    }
    return _write_snapshot(spark, tables, root)
