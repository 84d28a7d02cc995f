"""A Merkle manifest of a dataset: one hash that stands for all rows, and a proof for each of them.

The rows of a group (a language, a split) are the leaves of a tree in which
every eight neighbours are hashed together, until one hash is left. The
groups' hashes form a last tree, whose top stands for the dataset. A row's
proof holds the hashes beside its way up, so a row can be checked with its
proof and the top alone.

Trees are cut into superblocks of 512 leaves, each reduced in one task. The
same is done to the results until each tree has one node. On the way down,
every superblock's nodes meet the proof of the superblock itself, which
completes the proofs of its nodes and folds them in the same step.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policlinica.llm.prefix import running_total
from policlinica.operators.keys import range_splits

RUN, HEIGHT = 8, 3
BLOCK = RUN ** HEIGHT

_NODE = "tree bigint, pos bigint, node string, count bigint"
_PROOF = ("tree bigint, pos bigint, key string, node string, proof array<string>, subroot string, root string, "
          "folded_root string")


def row_hash(*columns: Column | str) -> Column:
    """SHA-256 of a row's values, each written with its length in bytes; a null is told from an empty text."""
    parts = []
    for column in columns:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        parts.append(F.when(value.isNull(), "-").otherwise(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)))
    return F.sha2(F.concat(*parts), 256)


def joined_hash(nodes: str) -> str:
    return hashlib.sha256(nodes.encode()).hexdigest()


def levels(count: int) -> int:
    """How often ``count`` nodes are hashed by runs until one is left, within a superblock."""
    found = 0
    while count > 1 and found < HEIGHT:
        count = -(-count // RUN)
        found += 1
    return found


def floors(nodes: list[str], height: int) -> list[list[str]]:
    """``nodes`` and the hashes of their runs, level by level."""
    found = [nodes]
    for _ in range(height):
        below = found[-1]
        found.append([joined_hash("".join(below[i:i + RUN])) for i in range(0, len(below), RUN)])
    return found


def siblings(tree: list[list[str]], at: int) -> list[str]:
    """What stands before and after the way up from leaf ``at``, level by level."""
    found = []
    for floor in tree[:-1]:
        start = at - at % RUN
        found += ["".join(floor[start:at]), "".join(floor[at + 1:start + RUN])]
        at //= RUN
    return found


def fold(leaf: str, proof: list[str]) -> str:
    """The top of the tree that ``leaf`` and its proof lead to."""
    for before, after in zip(proof[::2], proof[1::2], strict=True):
        leaf = joined_hash(before + leaf + after)
    return leaf


def _reduce(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    nodes, count = rows.sort_values("pos"), int(rows["count"].iloc[0])
    top = floors(nodes["node"].tolist(), levels(count))[-1][0]
    return pd.DataFrame({"tree": [key[0]], "pos": [key[1]], "node": [top], "count": [-(-count // BLOCK)]})


def _complete(key: tuple, rows: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    rows, above = rows.sort_values("pos"), outer.iloc[0]
    tree = floors(rows["node"].tolist(), levels(int(rows["count"].iloc[0])))
    beyond = list(above["proof"])
    proofs = [siblings(tree, at) + beyond for at in range(len(rows))]
    return pd.DataFrame({
        "tree": rows["tree"], "pos": rows["pos"], "key": rows["key"], "node": rows["node"], "proof": proofs,
        "subroot": above["subroot"], "root": above["root"],
        "folded_root": [fold(leaf, proof) for leaf, proof in zip(rows["found"], proofs, strict=True)],
    })


def _superblocks(nodes: DataFrame):
    return nodes.withColumn("block", F.expr(f"pos div {BLOCK}")).groupBy("tree", "block")


def _bands(nodes: DataFrame, largest: int) -> list[DataFrame]:
    """``nodes`` and what their superblocks reduce to, again and again, until each tree has one node."""
    bands = [nodes]
    while len(bands) == 1 or largest > 1:
        bands.append(_superblocks(bands[-1]).applyInPandas(_reduce, _NODE).checkpoint())
        largest = -(-largest // BLOCK)
    return bands


def _proofs(bands: list[DataFrame], outer: DataFrame) -> DataFrame:
    """Proofs of the nodes of ``bands[0]``, given those of the last band's (``tree, pos, proof, subroot, root``)."""
    for nodes in reversed(bands[:-1]):
        if "found" not in nodes.columns:
            nodes = nodes.withColumn("found", F.col("node")).withColumn("key", F.lit(None).cast("string"))
        above = outer.select("tree", F.col("pos").alias("block"), "proof", "subroot", "root").groupBy("tree", "block")
        outer = _superblocks(nodes).cogroup(above).applyInPandas(_complete, _PROOF)
    return outer


def _group_order(group: str) -> Column:
    """The first two bytes of a group's name as a number, 0 for none."""
    start = F.rpad(F.hex(F.substring(F.col(group).cast("binary"), 1, 2)), 4, "0")
    return F.coalesce(F.conv(start, 16, 10).cast("int") + 1, F.lit(0))


def prove_rows(rows: DataFrame, group: str, order: str) -> DataFrame:
    """Build the manifest of ``rows`` and check every row against it.

    ``rows`` has the columns ``group`` (a string), ``order`` (a number, in whose
    order leaves follow each other), ``leaf`` (the row's hash when the manifest
    is made, see :func:`row_hash`) and ``found`` (its hash as it is now).

    Returns one row for each: ``order``, ``leaf``, ``subroot`` (the top of its
    group's tree), ``root`` (that of the dataset), ``proof`` (the hashes before and after
    each node on the way up, in turn), ``folded_root`` (what ``found`` leads to
    with that proof) and ``verified`` (whether that is the root).

    Groups follow each other by the bytes of their names, the null one first;
    a null ``order`` comes first too. Rows with the same ``order`` follow by
    their hashes, so the manifest doesn't depend on how the table is stored.
    An empty table gives no rows.
    """
    rows = rows.select(F.col(group).alias("group"), F.col(order).alias("order"), "leaf", "found").checkpoint()
    groups = rows.groupBy("group").agg(F.count("*").alias("count")).checkpoint()
    largest, trees = groups.agg(F.coalesce(F.max("count"), F.lit(0)), F.count("*")).first()
    numbered = running_total(groups.withColumn("all", F.lit(0)), F.lit(1), ["all"], _group_order("group"),
                             [F.asc_nulls_first("group")], "tree")
    numbered = numbered.select(F.col("group").alias("_group"), F.col("tree").cast("bigint"), "count")

    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = F.coalesce(F.col("order").cast("double"), F.lit(float("-inf")))
    ranged = Bucketizer(splits=range_splits(rows.select(place.alias("_place")).where("_place > double('-inf')"), "_place", ranges),
                        inputCol="_place", outputCol="_range").transform(rows.withColumn("_place", place))
    leaves = running_total(
        ranged.join(numbered, F.col("group").eqNullSafe(F.col("_group"))), F.lit(1), ["tree"],
        F.col("_range").cast("int"), [F.asc_nulls_first("order"), F.col("leaf"), F.col("found")], "pos",
    ).select("tree", F.col("pos").cast("bigint"), F.col("leaf").alias("node"), "count", "found",
             F.col("order").cast("string").alias("key")).checkpoint()

    bands = _bands(leaves, largest)
    tops = bands[-1].select(F.lit(0).cast("bigint").alias("tree"), F.col("tree").alias("pos"), "node",
                            F.lit(trees).cast("bigint").alias("count"))
    crown = _bands(tops, trees)
    whole = crown[-1].select("tree", "pos", F.array().cast("array<string>").alias("proof"), F.col("node").alias("subroot"),
                             F.col("node").alias("root"))
    outer = _proofs(crown, whole).select(F.col("pos").alias("tree"), F.lit(0).cast("bigint").alias("pos"), "proof",
                                         F.col("node").alias("subroot"), "root").checkpoint()
    return _proofs(bands, outer).select(
        F.col("key").cast(rows.schema["order"].dataType).alias(order), F.col("node").alias("leaf"), "subroot", "root",
        "proof", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
