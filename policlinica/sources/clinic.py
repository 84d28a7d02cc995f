"""A clinic that lasts: its tables as exported, with all that jobs have added or replaced since.

The export itself is never changed. Jobs store new rows beside it, under the
clinic's own folder, and every later job reads both in one scan. A table that
a job had to rewrite as a whole takes the place of the export and of the rows
added before it. The folder also holds the clinic's warehouse.

    <root>/v<...>/                  warehouse versions
    <root>/source/v<...>/cita/       a table that was replaced
    <root>/source/v<...>/cita.added/ rows added to it
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from policlinica.schemas import ALL_SCHEMAS, SOURCE_SCHEMAS
from policlinica.sources import store
from policlinica.sources.tables import Source, table_path

_ADDED = ".added"


class Clinic:
    """The export in ``source_dir`` and what is stored for it under ``root``."""

    def __init__(self, spark: SparkSession, source_dir: str, root: str):
        self.spark, self.source_dir, self.root = spark, source_dir, root.rstrip("/")
        self.stored = f"{self.root}/source"

    def _paths(self, name: str, contents: list[tuple[str, set[str]]]) -> list[str]:
        """Folders that make up table ``name``, newest first; without a replacement, the export is the last."""
        paths = []
        for version, tables in reversed(contents):
            if name + _ADDED in tables:
                paths.append(f"{version}/{name}{_ADDED}")
            if name in tables:
                return [*paths, f"{version}/{name}"]
        return paths + [table_path(self.source_dir, name)] * (name in ALL_SCHEMAS)

    def source(self) -> Source:
        """The operational tables as they are now; later changes need a new call."""
        contents = store.version_contents(self.spark, self.stored)
        known = {table.removesuffix(_ADDED) for _, tables in contents for table in tables}
        return Source(self.spark, self.source_dir, {
            name: self.spark.read.schema(SOURCE_SCHEMAS[name]).parquet(*self._paths(name, contents))
            for name in sorted(known & set(SOURCE_SCHEMAS))})

    def own_table(self, name: str, schema: StructType) -> DataFrame:
        """A table that only jobs write, such as a record of rejected entries; empty if there is none yet."""
        paths = self._paths(name, store.version_contents(self.spark, self.stored))
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def write(self, add: dict[str, DataFrame] | None = None, replace: dict[str, DataFrame] | None = None) -> str:
        """Store added rows and replaced tables together: later jobs see all of them or none."""
        tables = {name + _ADDED: rows for name, rows in (add or {}).items()}
        return store.write_version(self.spark, self.stored, tables | (replace or {}))
