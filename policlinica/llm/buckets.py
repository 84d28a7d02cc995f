"""Candidate buckets of similarity joins: equal items once, repeated buckets once, large ones in tiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policlinica.operators.graph import connected_components


def collapse_copies(items: DataFrame, item: str, prints: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split ``items`` into one item per distinct ``prints`` and the links of the others to it.

    The first result has the columns of ``items`` for the smallest id of each
    group, and the second ``item, first`` for every other id.
    """
    groups = items.groupBy(*prints).agg(F.min(item).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    marked = items.join(groups, prints, "left").checkpoint()
    rest = (F.col("first") != F.col(item))
    return marked.where(F.col("first").isNull() | ~rest).drop("first"), marked.where(rest).select(item, "first")


def shared_buckets(members: DataFrame, item: str, weight: str) -> DataFrame:
    """Rows ``bucket, item, weight, total`` of the buckets that two items or more share.

    Of buckets with the same members, only the smallest key stays. ``total`` is
    the bucket's sum of weights.
    """
    mark = F.xxhash64(item).cast("decimal(38,0)")
    keys = members.groupBy("bucket").agg(F.count("*").alias("n"), F.sum(weight).alias("total"), F.min(item).alias("low"),
                                         F.max(item).alias("high"), F.sum(mark).alias("mark"))
    keys = keys.where("low <> high").groupBy("n", "low", "high", "mark", "total").agg(F.min("bucket").alias("bucket"))
    return members.join(keys.select("bucket", "total"), "bucket").select("bucket", item, weight, "total")


def members_in_tiles(buckets: DataFrame, item: str, tile_weight: int) -> DataFrame:
    """Deal each bucket's members out to tiles that one task can hold: ``bucket, tile, block, item``.

    A bucket above ``tile_weight`` is cut into blocks by a hash, and there is a
    tile for each pair of blocks, so any two members still meet.
    """
    blocks = F.greatest(F.lit(1), F.ceil(F.col("total") * 2 / F.lit(tile_weight))).cast("int")
    blocks = F.when(F.col("total") <= tile_weight, F.lit(1)).otherwise(blocks)
    dealt = buckets.select("bucket", item, blocks.alias("blocks")).withColumn(
        "block", F.pmod(F.xxhash64(item, F.lit(1)), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return dealt.select("bucket", "block", item, other.alias("other")).select(
        "bucket", (F.greatest("block", "other") * 65536 + F.least("block", "other")).cast("bigint").alias("tile"),
        "block", item)


def components_of(links: DataFrame) -> DataFrame:
    """``node, component`` for every id with a link, where the component is its smallest id."""
    return connected_components(links.select("src", "dst"))
