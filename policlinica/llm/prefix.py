"""Running totals over a whole table without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, value: Column, keys: list[str], bucket: Column, order: list[Column],
                  name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before each one, within ``keys``.

    Rows are ordered by ``bucket``, an integer of bounded range, then by
    ``order``. Only the totals per bucket are summed up in one place; rows are
    sorted within their bucket, so a key that holds much of the table is
    spread over its buckets.
    """
    rows = df.withColumn("_part", bucket).withColumn("_amount", value)
    totals = rows.groupBy(*keys, "_part").agg(F.sum("_amount").alias("_total"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*[F.col(k).alias(f"_key_{k}") for k in keys], F.col("_part").alias("_at"),
                           F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_ahead"))
    inside = Window.partitionBy(*keys, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_near", F.coalesce(F.sum("_amount").over(inside), F.lit(0)))
    same = F.col("_part") == F.col("_at")
    for key in keys:
        same &= F.col(key).eqNullSafe(F.col(f"_key_{key}"))
    return rows.join(totals, same).withColumn(name, F.col("_ahead") + F.col("_near")).drop(
        "_part", "_amount", "_at", "_ahead", "_near", *[f"_key_{k}" for k in keys])
