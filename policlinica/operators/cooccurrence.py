"""Exact co-occurrence counts of item pairs across groups, without listing pairs per group.

For groups (patients) holding items (doctors), count for every pair of items
how many groups hold both. Listing every pair inside every group costs
d^2 rows for a group of d items, which explodes on a hot group. Instead the
items of a group are packed into 64-bit masks, one per block of 64 item ids:
each (group, item) incidence is joined to the group's masks of the blocks at
or above its own, so a group of d items emits d x (its number of blocks)
rows, linear in d. Identical (item, block, mask) rows from different groups
are counted together on the map side, and only then are the masks unpacked
into item pairs. Items are integer ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BITS = 64


def pair_cooccurrence(incidence: DataFrame, group: str, item: str) -> DataFrame:
    """Return ``item_a, item_b, groups`` for every pair item_a < item_b held together.

    ``incidence`` holds (group, item) rows, possibly repeated; NULLs are ignored.
    """
    pairs = (
        incidence.select(F.col(group).alias("g"), F.col(item).cast("long").alias("a"))
        .where(F.col("g").isNotNull() & F.col("a").isNotNull())
        .distinct()
        .withColumn("block", F.floor(F.col("a") / _BITS))
        .withColumn("bit", F.pmod(F.col("a"), F.lit(_BITS)).cast("int"))
    )
    masks = pairs.groupBy("g", "block").agg(
        F.bit_or(F.expr("shiftleft(cast(1 as bigint), bit)")).alias("mask")
    )
    per_item = (
        pairs.select("g", "a", F.col("block").alias("a_block"), F.col("bit").alias("a_bit"))
        .join(masks, "g")
        .where(F.col("block") >= F.col("a_block"))
        .groupBy("a", "a_block", "a_bit", "block", "mask")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    set_bits = F.expr(f"filter(sequence(0, {_BITS - 1}), i -> (shiftright(mask, i) & 1) = 1)")
    exploded = per_item.select("a", "a_block", "a_bit", "block", "n", F.explode(set_bits).alias("b_bit"))
    return (
        exploded.where((F.col("block") > F.col("a_block")) | (F.col("b_bit") > F.col("a_bit")))
        .select(
            F.col("a").alias("item_a"),
            (F.col("block") * _BITS + F.col("b_bit")).cast("long").alias("item_b"),
            "n",
        )
        .groupBy("item_a", "item_b")
        .agg(F.sum("n").cast("long").alias("groups"))
    )
