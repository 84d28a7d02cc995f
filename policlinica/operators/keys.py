"""Dense, increasing keys above a current maximum (what AUTO_INCREMENT hands out).

A global ``row_number`` runs in one task, and ``monotonically_increasing_id``
depends on how the input is split. Instead the ordering column is cut into
ranges at approximate quantiles (split points computed once, so every
re-execution assigns a row to the same range), each range counts its rows, a
running total over that small table (one row per range) gives every range
its offset, and rows are numbered within their range. The result is the rank
of each row by the ordering column, whatever the input's storage layout.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def range_splits(rows: DataFrame, order_col: str, ranges: int) -> list[float]:
    """Strictly increasing split points cutting ``order_col`` into about ``ranges`` equal ranges."""
    probs = [i / ranges for i in range(1, ranges)]
    bounds = sorted(set(rows.approxQuantile(order_col, probs, 1.0 / (10 * ranges)))) if probs else []
    # A bucketizer needs at least one inner split; an empty input gets an arbitrary one.
    return [float("-inf"), *(bounds or [0.0]), float("inf")]


def _number(rows: DataFrame, range_col: Column, order_cols: list[Column], base: Column | int, out_col: str,
            ranges: int | None) -> DataFrame:
    """Dense numbering by (``range_col``, ``order_cols``) from ``base`` + 1, ranges cut at quantiles."""
    spark = rows.sparkSession
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = rows.withColumn("_order", range_col.cast("double"))
    bucketizer = Bucketizer(splits=range_splits(keyed, "_order", n), inputCol="_order", outputCol="_range")
    ranged = bucketizer.transform(keyed)
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range: bounded by the number of ranges, safe to broadcast.
    offsets = counts.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_range").orderBy(*order_cols)
    base_col = base if isinstance(base, Column) else F.lit(base)
    return (
        ranged.join(F.broadcast(offsets), "_range")
        .withColumn(out_col, (base_col + F.col("_offset") + F.row_number().over(within)).cast("long"))
        .drop("_range", "_offset", "_order")
    )


def assign_keys(rows: DataFrame, order_col: str, base: Column | int, out_col: str,
                ranges: int | None = None) -> DataFrame:
    """Add ``out_col`` = ``base`` + rank of the row by the numeric ``order_col`` (1 for the smallest).

    ``order_col`` must be unique among ``rows``; ``base`` is usually the
    current maximum key of the target table.
    """
    return _number(rows, F.col(order_col), [F.col(order_col)], base, out_col, ranges)


def dense_ids(rows: DataFrame, key_col: str, base: Column | int, out_col: str, ranges: int | None = None
              ) -> DataFrame:
    """Give each row (unique ``key_col`` of any type) a distinct ID in base + 1 .. base + n.

    Ranges are cut on a 64-bit hash of the key, and rows are numbered by
    (hash, key) within a range, so equal hashes never share an ID.
    """
    hashed = F.xxhash64(F.col(key_col))
    return _number(rows, hashed, [hashed, F.col(key_col)], base, out_col, ranges)


def max_key(df: DataFrame, key: str) -> int:
    """Current maximum of ``key`` (0 for an empty table): one scalar reaches the driver."""
    return int(df.agg(F.coalesce(F.max(key), F.lit(0)).cast("long")).first()[0])


def assign_keys_above(rows: DataFrame, order_col: str, existing: DataFrame, existing_key: str,
                      out_col: str) -> DataFrame:
    """Number ``rows`` by ``order_col`` consecutively from one above ``existing``'s maximum key."""
    return assign_keys(rows, order_col, max_key(existing, existing_key), out_col)


def rank_in_groups(rows: DataFrame, keys: list[str], order_col: str, out_col: str, width: int = 1 << 16) -> DataFrame:
    """Add ``out_col``: the row's place, from 1, among the rows with its ``keys``, by the unique integer ``order_col``.

    Rows are numbered within stretches of ``width`` values of ``order_col``, and each
    stretch begins behind those before it. So a group of any size is numbered
    by many tasks, and only one row per stretch is summed up in one place.
    """
    stretch = rows.withColumn("_stretch", F.floor(F.col(order_col) / width).cast("long"))
    before = Window.partitionBy(*keys).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    begins = stretch.groupBy(*keys, "_stretch").agg(F.count("*").alias("_n")).withColumn(
        "_begin", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    within = Window.partitionBy(*keys, "_stretch").orderBy(order_col)
    return stretch.join(begins, [*keys, "_stretch"]).withColumn(
        out_col, (F.col("_begin") + F.row_number().over(within)).cast("long")).drop("_stretch", "_begin")
