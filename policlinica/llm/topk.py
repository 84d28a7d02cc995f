"""Exact search for the nearest vectors by tiled matrix products.

Candidates are dealt out to shards as large as a task can hold, as every query
visits every shard. There, each batch of queries makes a matrix product with one
tile of the shard after the other, of which only the best few candidates per
query are kept and merged. The lists of a query are then merged in groups, and
the groups again, so no task gathers more than a bounded number of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERY_ROWS = 512
TILE_ROWS = 4096
SHARD_BYTES = 64 << 20
FAN_IN = 64
# Doubles hold integers exactly up to here.
EXACT = float(1 << 53)


def scaled_cells(scale: int = 256) -> F.Column:
    """The components of ``embedding`` as ``floor(scale * x)``; null if the vector cannot take part."""
    values = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(F.col("embedding").isNotNull() & ~bad, values)


def best_in_tile(queries: np.ndarray, query_ids: np.ndarray, cells: np.ndarray, ids: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best candidates per query as (query id, id, score); a query's own id does not count."""
    order = np.argsort(ids, kind="stable")
    ids, cells = ids[order], cells[order]
    largest = np.abs(queries).max(initial=0) * np.abs(cells).max(initial=0) * max(1, cells.shape[1])
    if largest < EXACT:
        scores = (queries.astype(np.float64) @ cells.astype(np.float64).T).astype(np.int64)
    else:
        scores = queries @ cells.T
    lowest = np.iinfo(np.int64).min
    found = []
    for row, query in zip(scores, query_ids, strict=True):
        row[ids == query] = lowest
        if len(row) > k:  # all that reach the k-th best score, so that ties are settled by id
            reach = np.flatnonzero(row >= row[np.argpartition(row, len(row) - k)[len(row) - k]])
        else:
            reach = np.arange(len(row))
        best = reach[np.argsort(~row[reach], kind="stable")][:k]  # ~ turns the order round without overflow
        best = best[ids[best] != query]
        found.append((np.full(len(best), query), ids[best], row[best]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def best_per_query(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]], k: int) -> tuple[np.ndarray, ...]:
    """Merge lists of (query id, id, score) into the ``k`` best per query."""
    queries, ids, scores = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((ids, ~scores, queries))
    queries, ids, scores = queries[order], ids[order], scores[order]
    keep = np.ones(len(queries), bool)
    keep[k:] = queries[k:] != queries[:-k]  # the k-th row before belongs to another query
    return queries[keep], ids[keep], scores[keep]


def shard_count(rows: int, length: int, cores: int) -> int:
    """As few shards as fit ``SHARD_BYTES`` each, but no fewer than keep all cores busy with whole tiles."""
    return max(1, -(-rows * length * 8 // SHARD_BYTES), min(cores, -(-rows // TILE_ROWS)))


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` candidates of highest inner product for each query: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id`` and ``cells`` (``array<bigint>``); rows where
    either is null take no part. Vectors are compared with those of equal
    length. A candidate with the query's own id is skipped, ties go to the
    smaller id, and a query with fewer candidates gets all of them. If rows
    share an id and a length, only the first of their vectors in array order
    counts. The result is exact as long as inner products fit 64 bits.
    """
    length = F.size("cells").alias("length")
    queries, candidates = (t.where("vec_id IS NOT NULL AND cells IS NOT NULL").select("vec_id", "cells", length)
                           for t in (queries, candidates))
    rows, longest = candidates.agg(F.count("*"), F.max("length")).first()
    shards = shard_count(rows, longest or 1, candidates.sparkSession.sparkContext.defaultParallelism)
    every_shard = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    visits = candidates.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"),
                               F.lit(False).alias("asks"), "*").unionByName(
        queries.select(every_shard.alias("shard"), F.lit(True).alias("asks"), "*"))
    visits = visits.repartition("length", "shard").sortWithinPartitions("length", "shard", "asks", "vec_id", "cells")

    def search(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held, ready, last = None, [], None, np.full((4, 1), -1)
        for part in parts:
            keys = np.stack([part.column(c).to_numpy(zero_copy_only=False).astype(np.int64)
                             for c in ("length", "shard", "asks", "vec_id")])
            first = (keys != np.hstack([last, keys[:, :-1]])).any(axis=0)  # not a repeated id
            part, keys, last = part.filter(pa.array(first)), keys[:, first], keys[:, -1:]
            if not part.num_rows:
                continue
            keys = keys[:3]
            ends = np.append(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1, part.num_rows)
            for start, end in zip(np.append(0, ends[:-1]), ends, strict=True):
                length, shard, asks = keys[:, start].tolist()
                if (length, shard) != at:
                    at, held, ready = (length, shard), [], None
                for row in range(start, end, QUERY_ROWS if asks else TILE_ROWS):
                    some = part.slice(row, min(end - row, QUERY_ROWS if asks else TILE_ROWS))
                    ids = some.column("vec_id").to_numpy()
                    cells = some.column("cells").flatten().to_numpy().reshape(len(ids), length)
                    if not asks:
                        held.append((ids, cells))
                    elif held:
                        ready = ready or tuple(np.concatenate(x) for x in zip(*held, strict=True))
                        held = held[:1]  # the rows are in ``ready`` now
                        found = best_per_query([
                            best_in_tile(cells, ids, ready[1][tile:tile + TILE_ROWS], ready[0][tile:tile + TILE_ROWS], k)
                            for tile in range(0, len(ready[0]), TILE_ROWS)], k)
                        yield pa.RecordBatch.from_arrays(
                            [*map(pa.array, found), pa.array(np.full(len(found[0]), shard))],
                            names=["query_id", "vec_id", "score", "list"])

    lists = visits.mapInArrow(search, "query_id bigint, vec_id bigint, score bigint, list bigint")
    best_first = [F.desc("score"), F.asc("vec_id")]
    while shards > FAN_IN:
        lists = lists.withColumn("list", F.floor(F.col("list") / FAN_IN))
        rank = F.row_number().over(Window.partitionBy("query_id", "list").orderBy(*best_first))
        lists = lists.withColumn("rank", rank).where(F.col("rank") <= k).drop("rank")
        shards = -(-shards // FAN_IN)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*best_first))
    return lists.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
