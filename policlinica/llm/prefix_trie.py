"""The trie of conversation prefixes: where conversations part, and what sharing their beginnings saves.

A node stands for a sequence of turns that at least one conversation begins
with. Its name is the sum of the hashes of its turns, each hashed with its place, so
the names of a conversation's prefixes are running sums, and a node's parent
is what is left without the last turn.

Totals over subtrees are rolled up in bands of eight levels. Each node first
hands its numbers to its ancestors within the band. The tops of the bands then
hold complete sums of their bands, and pass them on along ever longer steps
from top to top, so even very long conversations take few rounds. Last, the
completed totals of the tops go to their ancestors in the band above.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from policlinica.llm.mixing import word_count
from policlinica.llm.prefix import running_total
from policlinica.operators.joins import salted_pair_join

BAND = 8
# Turns of a conversation, and ends of conversations, that are put in order together.
TURNS_TOGETHER, ENDS_TOGETHER = 1024, 512
NAME = "decimal(38,0)"


def number_turns(turns: DataFrame) -> DataFrame:
    """Add ``depth``, the place of each turn in its conversation, from 1.

    Turns follow by ``turn``, a missing one first, then by role and text. A
    null role or text becomes an empty one.
    """
    rows = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")).where("conv_id IS NOT NULL")
    some = F.coalesce(F.floor(F.col("turn") / TURNS_TOGETHER), F.lit(-(1 << 62))).cast("bigint")
    order = [F.asc_nulls_first("turn"), F.col("role"), F.col("text")]
    return running_total(rows, F.lit(1), ["conv_id"], some, order, "before").withColumn(
        "depth", (F.col("before") + 1).cast("bigint")).drop("before")


def _turn_hash() -> Column:
    """92 bits that depend on a turn's place, role and text."""
    mark = F.md5(F.concat(F.col("depth").cast("string"), F.lit(":"), F.length("role").cast("string"), F.lit(":"), "role", "text"))

    def number(start: int, digits: int) -> Column:
        return F.conv(F.substring(mark, start, digits), 16, 10).cast("decimal(15,0)")

    return (number(1, 12) * F.lit(1 << 44).cast("decimal(14,0)") + number(13, 11)).cast("decimal(28,0)")


def _places(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id, depth, node, parent, words`` for each prefix of each conversation, the empty one included."""
    hashed = number_turns(turns).select("conv_id", "depth", _turn_hash().alias("own"), word_count("text").alias("words"))
    named = running_total(hashed.checkpoint(), F.col("own"), ["conv_id"], F.expr(f"depth div {TURNS_TOGETHER}"),
                          [F.col("depth")], "parent")
    nothing = F.lit(0).cast(NAME)
    return named.select(
        "conv_id", "depth", (F.col("parent") + F.col("own")).cast(NAME).alias("node"), F.col("parent").cast(NAME), "words",
    ).unionByName(conversations.select(
        "conv_id", F.lit(0).cast("bigint").alias("depth"), nothing.alias("node"), F.lit(None).cast(NAME).alias("parent"),
        F.lit(0).cast("bigint").alias("words")))


def _sums(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(F.col(key).alias("node")).agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))


def _added(totals: DataFrame, more: DataFrame) -> DataFrame:
    more = more.select("node", F.col("leaves").alias("_leaves"), F.col("saved").alias("_saved"))
    return totals.join(more, "node", "left").select(
        "node", *((F.col(c) + F.coalesce(f"_{c}", F.lit(0))).cast("bigint").alias(c) for c in ("leaves", "saved")))


def subtree_totals(nodes: DataFrame) -> DataFrame:
    """``node, leaves, saved`` summed over each node's subtree.

    ``nodes`` has each node's ``node``, ``parent``, ``depth``, own ``leaves`` and ``saved``, and
    ``path``: its ancestors within its band, from the top to itself.
    """
    inside = _sums(nodes.select(F.explode("path").alias("to"), "leaves", "saved"), "to").checkpoint()
    tops = nodes.where((F.col("depth") > 0) & (F.col("depth") % BAND == 0)).select(F.col("node").alias("top"), "parent")
    above = salted_pair_join(tops, nodes.select(F.col("node").alias("parent"), F.col("path").alias("above")), "parent",
                             "top").select("top", "above").checkpoint()
    totals = inside.join(above.select(F.col("top").alias("node")), "node", "left_semi").checkpoint()
    steps = above.select("top", F.col("above")[0].alias("up")).where("up <> 0").checkpoint()
    while not steps.isEmpty():
        carried = steps.join(totals.withColumnRenamed("node", "top"), "top")
        totals = _added(totals, _sums(carried, "up")).checkpoint()
        steps = salted_pair_join(steps, steps.select(F.col("top").alias("up"), F.col("up").alias("next")), "up", "top").select(
            "top", F.col("next").alias("up")).checkpoint()
    below = above.join(totals.withColumnRenamed("node", "top"), "top").select(F.explode("above").alias("to"), "leaves", "saved")
    return _added(inside, _sums(below, "to"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Build the trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conversations`` may name further ``conv_id``s, which have no turns.

    The first result has a row per node: ``node`` (its name), ``conv_id`` (the smallest
    conversation that begins with it), ``depth`` (its turns), ``parent_conv_id`` (its parent's
    ``conv_id``, null for the root), ``n_convs`` (conversations that begin with
    it), ``n_children``, ``n_leaves`` (childless nodes in its subtree, itself
    included) and ``saved_tokens``: the words that needn't be computed again if
    shared beginnings in its subtree are computed once. The second result says
    at which ``node`` each ``conv_id`` ends.

    Conversations without turns end at the root. Rows without a ``conv_id`` are
    left out; a row delivered twice is a turn of its own. No conversations give no nodes.
    """
    known = turns.select("conv_id").where("conv_id IS NOT NULL")
    if conversations is not None:
        known = known.unionByName(conversations.select("conv_id").where("conv_id IS NOT NULL"))
    places = _places(turns, known.distinct()).checkpoint()
    ends = places.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))

    band = Window.partitionBy("conv_id", F.expr(f"depth div {BAND}")).orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    first = F.min(F.struct("conv_id", "depth", "parent", "words", "path"))
    nodes = places.withColumn("path", F.collect_list("node").over(band)).groupBy("node").agg(
        F.count("*").alias("n_convs"), first.alias("first")).select("node", "n_convs", "first.*").checkpoint()
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))).withColumn(
        "leaves", (F.col("n_children") == 0).cast("bigint")).withColumn(
        "saved", (F.col("n_convs") - 1) * F.col("words")).checkpoint()

    parents = salted_pair_join(nodes.select("node", "parent").where("parent IS NOT NULL"),
                               nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")),
                               "parent", "node").select("node", "parent_conv_id")
    totals = subtree_totals(nodes).select("node", F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"))
    return nodes.drop("leaves", "saved").join(totals, "node").join(parents, "node", "left").select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"), ends


def end_digests(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256``: a checksum of the conversations that end at each node, in ascending order.

    Ids are written in order by many tasks, a few hundred at a time. Only the
    finished strings of a node meet in one task, which hashes them as they
    stream by.
    """
    some = F.floor(F.col("conv_id") / ENDS_TOGETHER).cast("bigint")
    written = ends.groupBy(F.col("node").cast("string").alias("node"), some.alias("some")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, seen = None, None
        for part in parts:
            done = []
            for name, ids in zip(part["node"].to_pylist(), part["ids"].to_pylist(), strict=True):
                if name == node:
                    seen.update(b"," + ids.encode())
                    continue
                if node is not None:
                    done.append((node, seen.hexdigest()))
                node, seen = name, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], pa.string()) for i in (0, 1)],
                                             names=["node", "ends_sha256"])
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([seen.hexdigest()])],
                                             names=["node", "ends_sha256"])

    return written.repartition("node").sortWithinPartitions("node", "some").mapInArrow(
        digest, "node string, ends_sha256 string").withColumn("node", F.col("node").cast(NAME))
