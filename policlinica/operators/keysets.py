"""Sets of integer keys as bitmaps, to ask whether a reference names a stored row.

One row holds 32,768 neighbouring keys in 4 KB, so the keys of a billion rows
take about 125 MB, and a lookup moves neither the rows nor their other columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policlinica.operators.cache import persist

# Neighbouring keys that are compared as one range.
RANGE = 4096

# Up to 32 MB of bitmaps are sent to every executor; larger sets are joined by their buckets.
BROADCAST_BUCKETS = 8192


def key_bitmaps(rows: DataFrame, key: str) -> DataFrame:
    """The distinct non-null values of ``key`` as ``bucket, bits``; summed up before they are shuffled."""
    value = F.col(key).cast("bigint")
    return rows.where(value.isNotNull()).groupBy(F.bitmap_bucket_number(value).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(value)).alias("bits"))


def with_membership(rows: DataFrame, key: str, bitmaps: DataFrame, flag: str) -> DataFrame:
    """Add ``flag``: true if ``key`` is in the set, null if it is not or is null itself."""
    value = F.col(key).cast("bigint")
    place = F.bitmap_bit_position(value)
    byte = F.conv(F.hex(F.substring(F.col("_bits"), (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.getbit(byte, (place % 8).cast("int")) == 1
    sets = bitmaps.select(F.col("bucket").alias("_bucket"), F.col("bits").alias("_bits"))
    return rows.join(sets, F.bitmap_bucket_number(value) == F.col("_bucket"), "left").withColumn(
        flag, F.when(found, F.lit(True))).drop("_bucket", "_bits")


def key_sets(tables: dict[str, tuple[DataFrame, str]]) -> dict[str, DataFrame]:
    """The bitmaps of many tables' keys, given as ``{name: (rows, key)}``, each computed once."""
    sets = persist(reduce(DataFrame.unionByName, (
        key_bitmaps(rows, key).withColumn("name", F.lit(name)) for name, (rows, key) in tables.items())))
    buckets = {r["name"]: r["count"] for r in sets.groupBy("name").count().collect()}
    one = {name: sets.where(F.col("name") == name).drop("name") for name in tables}
    return {name: F.broadcast(s) if buckets.get(name, 0) <= BROADCAST_BUCKETS else s for name, s in one.items()}


def repeated_buckets(rows: DataFrame, key: str) -> DataFrame:
    """Ranges of 32,768 keys, as ``bucket``, in which ``key`` repeats; a null bucket if it is null somewhere."""
    value = F.col(key).cast("bigint")
    return rows.groupBy(F.bitmap_bucket_number(value).alias("bucket")).agg(
        F.count("*").alias("_n"), F.bitmap_construct_agg(F.bitmap_bit_position(value)).alias("_bits"),
    ).where(F.col("bucket").isNull() | (F.col("_n") > F.bitmap_count("_bits"))).select("bucket")


def with_difference(frames: Sequence[DataFrame], key: str, columns: Sequence[str], flag: str) -> list[DataFrame]:
    """Add ``flag`` to two frames: true where ``columns`` differ between them somewhere in the key's range, else null.

    A range of neighbouring keys is summed up to its number of rows and two 64-bit
    checksums on each side, so rows that are the same in both are told without moving any.
    """
    number = F.floor(F.col(key) / RANGE).cast("bigint")
    row = [F.col(key), *(c for name in columns for c in (F.col(name).isNull(), F.col(name)))]
    first, second = (
        rows.select(number.alias("_range"), F.lit(side).alias("_side"), F.xxhash64(*row).alias("_a"),
                    F.xxhash64(F.lit(1), *row).alias("_b"))
        for side, rows in zip((1, -1), frames))
    differing = first.unionByName(second).groupBy("_range").agg(
        F.sum("_side").alias("_more"), F.bit_xor("_a").alias("_a"), F.bit_xor("_b").alias("_b"),
    ).where("_more != 0 OR _a != 0 OR _b != 0")
    ranges = key_sets({"differing": (differing, "_range")})["differing"]
    return [with_membership(rows.withColumn("_range", number), "_range", ranges, flag).drop("_range") for rows in frames]
