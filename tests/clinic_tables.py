"""Helpers that write hand-built clinic tables and open a source folder in DuckDB."""

from __future__ import annotations

from pathlib import Path

import duckdb

from policlinica.schemas import ALL_SCHEMAS


def duck_over(source_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """DuckDB with one view per source table of ``source_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ALL_SCHEMAS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def write_tables(spark, folder: str | Path, tables: dict[str, list[tuple]]) -> str:
    """Write small hand-built tables as ``<name>.parquet`` files with their declared schemas."""
    folder = str(folder)
    for name, schema in ALL_SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
