"""Write modes of the operational and warehouse tables, as DataFrame algebra.

* ``append_rows`` - plain insert: any key that already exists, or repeats
  among the new rows, fails the whole statement.
* ``upsert`` - insert new keys; on a match overwrite only the update columns
  (with NULL too); never delete; the last duplicate of a key in a batch wins.
* ``insert_missing`` - insert new keys and leave existing rows alone.
* ``update_matched`` and ``merge_changes`` - overwrite columns, or upsert, where
  the key is an integer: rows without a match are told by bitmaps of keys and never moved.

The others are one shuffle join on the key. On a table format with MERGE support,
``DataFrame.mergeInto`` could replace the join; plain Parquet has none.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policlinica.operators.keysets import key_sets, with_membership


class KeyCollisionError(ValueError):
    """Raised when a plain insert would repeat a key."""


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def key_collisions(target: DataFrame, rows: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Keys of ``rows`` that exist in ``target`` or occur more than once in ``rows``."""
    keys = _keys(key)
    repeated = rows.groupBy(*keys).count().where(F.col("count") > 1).select(*keys)
    existing = rows.select(*keys).join(target.select(*keys), keys, "left_semi")
    return repeated.unionByName(existing).distinct()


def ensure_insertable(target: DataFrame, rows: DataFrame, key: str | Sequence[str]) -> None:
    """Raise ``KeyCollisionError`` when inserting ``rows`` into ``target`` would repeat a key."""
    keys = _keys(key)
    clash = key_collisions(target, rows, keys).limit(5).collect()
    if clash:
        raise KeyCollisionError(f"duplicate key(s) {keys}: {[tuple(r) for r in clash]}")


def append_rows(target: DataFrame, rows: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """``target`` plus ``rows``; raises ``KeyCollisionError`` before anything is written."""
    ensure_insertable(target, rows, key)
    return target.unionByName(rows.select(*target.columns))


def latest_per_key(rows: DataFrame, key: str | Sequence[str], order_by: str) -> DataFrame:
    """One row per key: the one with the largest ``order_by`` (the last to arrive).

    A group aggregate (``max_by``) rather than a window, so a hot key is
    pre-aggregated on the map side instead of being sorted in one task.
    """
    keys = _keys(key)
    others = [c for c in rows.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in others])
    return (
        rows.groupBy(*keys)
        .agg(F.max_by(packed, F.col(order_by)).alias("_row"))
        .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])
    )


def upsert(target: DataFrame, rows: DataFrame, key: str | Sequence[str],
           update_cols: Sequence[str] | None = None, order_by: str | None = None) -> DataFrame:
    """Merge ``rows`` into ``target`` by key.

    Keys only in the target keep their row; keys only in ``rows`` are inserted
    as they are; matched keys take ``update_cols`` from ``rows`` (even NULL)
    and keep every other column. ``update_cols`` defaults to all non-key
    columns. When ``order_by`` is given, the largest value wins among repeated
    incoming keys.
    """
    keys = _keys(key)
    columns = target.columns
    update = [c for c in columns if c not in keys] if update_cols is None else list(update_cols)
    incoming = rows.select(*columns, *([order_by] if order_by and order_by not in columns else []))
    if order_by:
        incoming = latest_per_key(incoming, keys, order_by).select(*columns)
    t = target.alias("t").withColumn("_in_t", F.lit(True))
    s = incoming.alias("s").withColumn("_in_s", F.lit(True))
    joined = t.join(s, keys, "full_outer")
    out = []
    for c in columns:
        if c in keys:
            out.append(F.col(c))
        elif c in update:
            out.append(F.when(F.col("_in_s"), F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.when(F.col("_in_t"), F.col(f"t.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
    return joined.select(*out)


def insert_missing(target: DataFrame, rows: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """``target`` plus the rows whose key it lacks (one per key); existing rows untouched."""
    keys = _keys(key)
    new = rows.select(*target.columns).dropDuplicates(keys).join(target.select(*keys), keys, "left_anti")
    return target.unionByName(new)


def update_matched(target: DataFrame, rows: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """``target`` with ``columns`` taken from ``rows`` (even NULL) where the integer ``key`` matches.

    Only matched rows are shuffled, and each side brings only the columns that
    it contributes. ``rows`` is read twice, the first time for its keys.
    """
    tagged = with_membership(target, key, key_sets({"named": (rows, key)})["named"], "_named")
    matched = tagged.where("_named").drop("_named", *columns).join(rows.select(key, *columns), key)
    return tagged.where("_named IS NULL").select(*target.columns).unionByName(matched.select(*target.columns))


def merge_changes(target: DataFrame, rows: DataFrame, key: str, update_cols: Sequence[str] | None = None) -> DataFrame:
    """The same as :func:`upsert` by an integer ``key``, for ``rows`` that name only a part of ``target``."""
    columns = [c for c in target.columns if c != key] if update_cols is None else list(update_cols)
    new = with_membership(rows, key, key_sets({"stored": (target, key)})["stored"], "_stored").where("_stored IS NULL")
    return update_matched(target, rows, key, columns).unionByName(new.select(*target.columns))
