"""Near-duplicate vectors by random hyperplanes, exact cosines and connected components.

Random hyperplanes through the origin cut space; the sides on which a vector
lies make a signature, and vectors at a small angle mostly lie on the same
sides. Several tables of signatures make it all but certain that two similar
vectors share one (Charikar, "Similarity Estimation Techniques from Rounding
Algorithms", 2002). Vectors that share a signature are compared exactly.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policlinica.llm.batches import add_columns, sorted_groups
from policlinica.llm.buckets import collapse_copies, components_of, members_in_tiles, shared_buckets

TILE_VECTORS = 2048
BITS = 16


@functools.cache
def hyperplanes(dimension: int, tables: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, dimension]).standard_normal((dimension, tables * BITS))


def usable_rows(column: pa.Array) -> list[np.ndarray | None]:
    """Each vector in double precision, or None if it is null, zero, or has a null or non-finite component."""
    rows = [None if v is None or None in v else np.array(v, np.float64) for v in column.to_pylist()]
    return [v if v is not None and np.isfinite(v).all() and v.any() else None for v in rows]


def signatures(vectors: np.ndarray, tables: int, seed: int) -> np.ndarray:
    """One 16-bit number per vector and table."""
    sides = vectors @ hyperplanes(vectors.shape[1], tables, seed) > 0
    return sides.reshape(len(vectors), tables, BITS) @ (1 << np.arange(BITS))


def tile_links(vectors: np.ndarray, marks: np.ndarray, copies: np.ndarray, blocks: np.ndarray, table: int,
               threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Compare the vectors of a tile that share their signature in ``table``.

    Returns how many vectors each is linked with, counting ``copies``, and for
    each the first position of those it is connected with. A pair counts in
    the first table whose signature it shares, and, if the tile joins two
    blocks, only across them.
    """
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    size = len(unit)
    near = np.zeros((size, size), bool)
    links = np.zeros(size, np.int64)
    two = blocks.min() != blocks.max()
    for at in range(0, size, 256):
        rows = slice(at, at + 256)
        close = unit[rows] @ unit.T >= threshold
        if two:
            close &= blocks[rows, None] != blocks[None, :]
        close[np.arange(close.shape[0]), at + np.arange(close.shape[0])] = False
        near[rows] = close
        a, b = np.nonzero(close)
        for begin in range(0, len(a), 1 << 18):
            i, j = a[begin:begin + (1 << 18)], b[begin:begin + (1 << 18)]
            new = ~(marks[at + i, :table] == marks[j, :table]).any(axis=1)
            links[rows] += np.bincount(i[new], copies[j[new]], close.shape[0]).astype(np.int64)
    first = np.full(size, -1)
    for start in range(size):
        if first[start] < 0:
            front = np.array([start])
            while len(front):
                first[front] = start
                front = np.flatnonzero(near[front].any(axis=0) & (first < 0))
    return links, first


def _one_per_id(rows: DataFrame) -> DataFrame:
    """Rows with each ``vec_id`` once. Where several vectors share an id, the one with the smallest hash stays."""
    lot = F.xxhash64("embedding", "label")
    repeated = rows.groupBy("vec_id").agg(F.count("*").alias("n"), F.min(lot).alias("least")).where("n > 1").checkpoint()
    if repeated.isEmpty():
        return rows
    chosen = rows.join(repeated, "vec_id").where(lot == F.col("least")).select(*rows.columns).dropDuplicates(["vec_id"])
    return rows.join(repeated, "vec_id", "left_anti").unionByName(chosen)


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98, tables: int = 32,
                           seed: int = 7) -> DataFrame:
    """Links and components of similar vectors: ``vec_id, n_links, component_id, kept``.

    Two vectors of ``vectors`` (``vec_id``, ``embedding``, ``label``) are linked
    when their labels are equal and not null and their cosine, in double
    precision, is at least ``threshold``. ``n_links`` counts the other vectors
    linked directly, ``component_id`` is the smallest id reachable by links, and
    ``kept`` marks the vectors whose own id it is. At a cosine of 0.98 the
    default tables find a link with a chance above 0.99999.

    Vectors of different length are never linked. A vector that is null, zero,
    or has a null or non-finite component, or no label, has no links. Rows with a
    null ``vec_id`` are left out. A row that repeats another counts once; of
    different vectors under one id, one is used, the same in every run.
    """
    rows = _one_per_id(vectors.select("vec_id", "embedding", "label").where("vec_id IS NOT NULL"))
    usable = rows.where("label IS NOT NULL AND embedding IS NOT NULL")

    def sketch(column: pa.Array) -> list[pa.Array]:
        found = usable_rows(column)
        marks: list[bytes | None] = [None] * len(found)
        for dimension in {len(v) for v in found if v is not None}:
            at = [i for i, v in enumerate(found) if v is not None and len(v) == dimension]
            for i, sides in zip(at, signatures(np.stack([found[i] for i in at]), tables, seed), strict=True):
                marks[i] = sides.astype("<u2").tobytes()
        prints = [None if v is None else xxhash.xxh128_digest((v + 0.0).tobytes()) for v in found]
        return [pa.array(marks, pa.binary()), pa.array(prints, pa.binary())]

    sketches = add_columns(usable, ["embedding"], "sides binary, print binary", lambda: sketch, rows=2048)
    sketches = sketches.where("sides IS NOT NULL").checkpoint()
    firsts, copies = collapse_copies(sketches, "vec_id", ["label", "print"])
    sizes = copies.groupBy(F.col("first").alias("vec_id")).agg((F.count("*") + 1).alias("copies"))
    firsts = firsts.join(sizes, "vec_id", "left").withColumn("copies", F.coalesce("copies", F.lit(1))).checkpoint()

    table = F.explode(F.sequence(F.lit(0), F.lit(tables - 1))).alias("table")
    side = F.substring("sides", 2 * F.col("table") + 1, F.lit(2))
    keyed = firsts.select("vec_id", "label", "sides", table, F.size("embedding").alias("length")).select(
        "vec_id", F.lit(1).alias("one"), F.hex(side).alias("side"), "label", "length", "table")
    # The table comes first in the key: of buckets with equal members, that of the first table stays.
    key = F.shiftleft(F.col("table").cast("bigint"), 56).bitwiseOR(
        F.shiftrightunsigned(F.xxhash64("label", "length", "table", "side"), 8))
    buckets = shared_buckets(keyed.select(key.alias("bucket"), "vec_id", "one"), "vec_id", "one")
    tiles = members_in_tiles(buckets, "vec_id", TILE_VECTORS)

    def link(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in sorted_groups(parts, ["bucket", "tile"]):
            ids = tile["vec_id"].to_numpy()
            marks = np.frombuffer(b"".join(tile["sides"].to_pylist()), "<u2").reshape(len(ids), -1)
            found = np.stack([np.array(v, np.float64) for v in tile["embedding"].to_pylist()])
            links, first = tile_links(found, marks, tile["copies"].to_numpy(), tile["block"].to_numpy(),
                                      tile["bucket"][0].as_py() >> 56, threshold)
            some = (links > 0) | (first != np.arange(len(ids)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(ids[first[some]]), pa.array(links[some])],
                                             names=["src", "dst", "links"])

    links = (tiles.join(firsts.select("vec_id", "embedding", "sides", "copies"), "vec_id")
             .repartition("bucket", "tile").sortWithinPartitions("bucket", "tile", "vec_id")
             .mapInArrow(link, "src bigint, dst bigint, links bigint").checkpoint())
    components = components_of(links.select("src", "dst").unionByName(
        copies.select(F.col("vec_id").alias("src"), F.col("first").alias("dst"))))
    counted = links.groupBy(F.col("src").alias("first")).agg(F.sum("links").alias("others"))
    members = firsts.select("vec_id", F.col("vec_id").alias("first")).unionByName(copies)
    counts = (members.join(firsts.select(F.col("vec_id").alias("first"), "copies"), "first")
              .join(counted, "first", "left")
              .select("vec_id", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links")))
    component = F.coalesce("component", "vec_id")
    return (rows.select("vec_id").join(counts, "vec_id", "left")
            .join(components, F.col("vec_id") == F.col("node"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    component.alias("component_id"), (F.col("vec_id") == component).alias("kept")))
