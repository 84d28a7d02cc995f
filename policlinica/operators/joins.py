"""Many-to-many joins that keep a busy key from landing in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Left rows of one key that a task joins at most, on average.
ROWS_PER_TASK = 20_000

# Pairs that a task of a fan-out writes, on average, and the shares that a busy key's pairs are dealt out in.
PAIRS_PER_TASK = 2_000_000
PAIRS_PER_SHARE = 500_000


def salted_pair_join(left: DataFrame, right: DataFrame, key: str, salt_from: str,
                     rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Many-to-many equi-join on ``key`` that spreads each key over as many tasks as it needs.

    A key with many left rows gets several salts, one for each
    ``rows_per_task``. Its left rows take one by a hash of ``salt_from``, and
    its right rows are copied for each. Every output pair is still produced
    exactly once, and keys with few rows are joined as they are.
    """
    salts = left.groupBy(key).agg(F.ceil(F.count("*") / rows_per_task).cast("int").alias("_salts"))
    salted_left = left.join(salts, key).withColumn("_salt", F.pmod(F.xxhash64(salt_from), F.col("_salts")).cast("int"))
    salted_right = right.join(salts, key).withColumn("_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1)))
    return salted_left.drop("_salts").join(salted_right.drop("_salts"), [key, "_salt"]).drop("_salt")


def fan_out_join(left: DataFrame, right: DataFrame, key: str, salt_from: str,
                 pairs_per_task: int = PAIRS_PER_TASK, pairs_per_share: int = PAIRS_PER_SHARE) -> DataFrame:
    """Many-to-many equi-join on ``key`` whose output is far larger than its input.

    The tasks are planned by the pairs that they produce, which are counted
    first: by the size of the input, a few tasks would get everything. A key
    with many pairs is dealt out in shares: each left row goes to one of them by
    a hash of ``salt_from``, and the right rows are copied to each. Every pair is
    still produced exactly once.
    """
    counts = left.groupBy(key).agg(F.count("*").alias("_left")).join(
        right.groupBy(key).agg(F.count("*").alias("_right")), key).withColumn("_pairs", F.col("_left") * F.col("_right"))
    shares = counts.select(key, F.least("_left", F.ceil(F.col("_pairs") / pairs_per_share)).cast("int").alias("_shares"))
    pairs = counts.agg(F.sum("_pairs")).first()[0] or 0
    tasks = max(1, -(-pairs // pairs_per_task))
    dealt_left = left.join(shares, key).withColumn("_share", F.pmod(F.xxhash64(salt_from), F.col("_shares")).cast("int"))
    dealt_right = right.join(shares, key).withColumn("_share", F.explode(F.sequence(F.lit(0), F.col("_shares") - 1)))
    return dealt_left.drop("_shares").repartition(tasks, key, "_share").join(
        dealt_right.drop("_shares").repartition(tasks, key, "_share").hint("merge"), [key, "_share"]).drop("_share")
