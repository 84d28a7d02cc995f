"""Near-duplicate texts by weighted MinHash signatures made from darts.

A document is a set of word shingles with weights. Picture a strip of ground
for each shingle, as wide as its weight, and darts that hash functions throw
on the strips, the same darts for every document. Each dart has a rank and one
of the signature's coordinates; a coordinate keeps its dart of lowest rank.
Two documents agree on a coordinate with a chance equal to their weighted
Jaccard similarity, and a document only looks at the few darts of low rank
that fall on it, however long its signature is (Christiani, "DartMinHash: Fast
Sketching for Weighted Sets", 2020).

Documents that agree on all coordinates of some band are compared exactly. A
group of equal shingle sets takes part once. Inside a bucket, documents that
are already known to belong together are not compared again, so a large group
of copies costs a pass over it rather than all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policlinica.llm.batches import WordTable, add_columns, kept_in_worker, sorted_groups
from policlinica.llm.buckets import collapse_copies, components_of, members_in_tiles, shared_buckets
from policlinica.llm.bpe import id_lists, list_rows

MIX = np.uint64(0x9E3779B97F4A7C15)
# Shingle weights (or set sizes) that one task compares at a time.
TILE_SHINGLES = 1_000_000


def mix(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers (the SplitMix64 finisher)."""
    with np.errstate(over="ignore"):
        z = values + MIX * np.uint64(salt + 1)
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return z ^ (z >> np.uint64(31))


def _unit(hashes: np.ndarray) -> np.ndarray:
    """Hashes as numbers above 0 and up to 1."""
    return ((hashes >> np.uint64(11)).astype(np.float64) + 1) / (1 << 53)


class Shingler:
    """Turns a text into its distinct word shingles (64-bit hashes, ascending) and how often each occurs."""

    def __init__(self, words: int = 5):
        self.words = words
        self.table = WordTable(lambda w: xxhash.xxh64_intdigest(w).to_bytes(8, "little"))

    def __call__(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        words = np.frombuffer(b"".join(map(self.table.__getitem__, (text or "").lower().split())), np.uint64)
        if not len(words):
            return words, np.empty(0, np.int64)
        size = min(self.words, len(words))  # a shorter text is one shingle
        count = len(words) - size + 1
        shingles = np.full(count, size, np.uint64)
        for i in range(size):
            shingles = mix(shingles ^ words[i:i + count])
        return np.unique(shingles, return_counts=True)


def dart_signatures(elements: np.ndarray, weights: np.ndarray, owners: np.ndarray, count: int,
                    coordinates: int) -> np.ndarray:
    """Signatures of ``count`` weighted sets, one row of 64-bit darts each.

    ``elements``, ``weights`` (above 0) and ``owners`` (the set of each
    element) are parallel. Sets without elements keep zeros.

    Along the ranks, darts fall on a strip at a rate equal to its width. Strips
    are cut at the powers of two, so that a heavier element has the darts of a
    lighter one and more. Only ranks up to a limit are looked at: one at which
    a set gets enough darts to fill all coordinates in most cases. Sets with
    an empty coordinate are thrown at again with twice the limit.
    """
    signatures = np.zeros((count, coordinates), np.uint64)
    total = np.bincount(owners, weights, count)
    limit = np.zeros(count)
    limit[total > 0] = coordinates * (np.log(coordinates) + 2) / total[total > 0]
    open_sets = total > 0
    while open_sets.any():
        use = open_sets[owners]
        element, weight, owner = elements[use], weights[use], owners[use]
        found_set, found_place, found_rank, found_dart = [], [], [], []
        low, high, strip = 0.0, 1.0, 0
        while len(element):
            keys, wide, set_of = mix(element, strip), weight, owner
            rank, throw = np.zeros(len(keys)), 0
            while len(keys):
                rank = rank - np.log(_unit(mix(keys, 3 * throw))) / (high - low)
                near = rank < limit[set_of]
                keys, wide, set_of, rank = keys[near], wide[near], set_of[near], rank[near]
                hit = low + (high - low) * _unit(mix(keys, 3 * throw + 1)) <= wide
                dart = mix(keys[hit], 3 * throw + 2)
                found_set.append(set_of[hit])
                found_place.append((dart % np.uint64(coordinates)).astype(np.int64))
                found_rank.append(rank[hit])
                found_dart.append(dart)
                throw += 1
            wider = weight > high
            element, weight, owner = element[wider], weight[wider], owner[wider]
            low, high, strip = high, 2 * high, strip + 1
        rank = np.concatenate(found_rank)
        order = np.argsort(-rank, kind="stable")  # the lowest rank is written last
        place = (np.concatenate(found_set) * coordinates + np.concatenate(found_place))[order]
        filled = np.zeros(count * coordinates, bool)
        signatures.reshape(-1)[place] = np.concatenate(found_dart)[order]
        filled[place] = True
        open_sets &= ~filled.reshape(count, coordinates).all(axis=1)
        limit[open_sets] *= 2
    return signatures


def sketch_texts(docs: DataFrame, text: str = "text", words: int = 5, bands: int = 24, rows: int = 5,
                 weighted: bool = False) -> DataFrame:
    """Add ``n_shingles``, ``print_a``, ``print_b`` (equal for equal shingle sets) and ``band_keys``.

    With ``weighted``, a shingle weighs as often as it occurs; otherwise 1. A
    text without words has no shingles and no keys.
    """
    def make():
        shingle = kept_in_worker(Shingler, words)

        def sketch(texts: pa.Array) -> list[pa.Array]:
            sets = [shingle(t) for t in texts.to_pylist()]
            shingle.table.forget()
            sizes = np.array([len(e) for e, _ in sets])
            elements = np.concatenate([e for e, _ in sets])
            times = np.concatenate([n for _, n in sets]) if weighted else np.ones(len(elements), np.int64)
            owners = np.repeat(np.arange(len(sets)), sizes)
            darts = dart_signatures(elements, times.astype(float), owners, len(sets), bands * rows)
            keys = np.zeros((len(sets), bands), np.uint64)
            for i in range(rows):
                keys = mix(keys ^ darts[:, i::rows])
            keys = mix(keys ^ np.arange(bands, dtype=np.uint64)).astype(np.int64)
            with np.errstate(over="ignore"):
                marks = [np.zeros(len(sets), np.uint64) for _ in range(2)]
                for i, mark in enumerate(marks):
                    np.add.at(mark, owners, mix(elements ^ mix(times.astype(np.uint64)), 7 + i))
            ends = np.concatenate([[0], np.cumsum(np.where(sizes > 0, bands, 0))]).astype(np.int32)
            return [pa.array(sizes.astype(np.int64)), *(pa.array(m.astype(np.int64)) for m in marks),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[sizes > 0].reshape(-1)))]

        return sketch

    return add_columns(docs, [text], "n_shingles bigint, print_a bigint, print_b bigint, band_keys array<bigint>",
                       make, rows=1024, bounded_by=text)


def linked_groups(sets: list[np.ndarray], times: list[np.ndarray], threshold: float) -> np.ndarray:
    """For each set, the first set that it is linked with, directly or through others.

    Two sets are linked when their weighted Jaccard similarity is at least
    ``threshold``. Every set looks once at those not yet linked with anything,
    so sets that all resemble the first one are settled by a single look.
    """
    flat = np.concatenate(sets)
    _, place = np.unique(flat, return_inverse=True)
    weight = np.concatenate(times).astype(np.float64)
    begin = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    total = np.add.reduceat(weight, begin[:-1])
    group = np.full(len(sets), -1)
    rest, rest_place, rest_weight = np.arange(len(sets)), place, weight
    own = np.zeros(place.max() + 1)
    for first in range(len(sets)):
        if group[first] >= 0:
            continue
        group[first] = first
        waiting = [first]
        while waiting and len(rest):
            keep = group[rest] < 0
            if not keep.all():
                inside = np.repeat(keep, begin[rest + 1] - begin[rest])
                rest, rest_place, rest_weight = rest[keep], rest_place[inside], rest_weight[inside]
                if not len(rest):
                    break
            now = waiting.pop()
            mine = slice(begin[now], begin[now + 1])
            own[place[mine]] = weight[mine]
            starts = np.cumsum(begin[rest + 1] - begin[rest]) - (begin[rest + 1] - begin[rest])
            common = np.add.reduceat(np.minimum(own[rest_place], rest_weight), starts)
            own[place[mine]] = 0
            near = rest[common >= threshold * (total[now] + total[rest] - common) - 1e-9]
            group[near] = first
            waiting += near.tolist()
    return group


def near_duplicates(docs: DataFrame, threshold: float = 0.8, words: int = 5, bands: int = 24, rows: int = 5,
                    weighted: bool = False) -> DataFrame:
    """Classes of near-duplicate documents: ``doc_id, class_id, kept``.

    Documents are linked when their shingles of ``words`` words (in lower case,
    cut at white space) have a Jaccard similarity of at least ``threshold``;
    a class holds all that are linked, directly or through others. ``class_id``
    is its smallest ``doc_id``, and ``kept`` marks that document. With the
    default bands, a pair at 0.8 is found with a chance above 0.9999.

    A null text, or one without words, is like no other document. Rows that
    repeat a ``doc_id`` come back once each, in the class of its smallest
    relation, and each of their texts is compared; rows with a null ``doc_id``
    are left out.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("mark")).where("doc_id IS NOT NULL")
    sketches = sketch_texts(texts, words=words, bands=bands, rows=rows, weighted=weighted).drop("text").checkpoint()
    firsts, copies = collapse_copies(sketches.where("n_shingles > 0"), "doc_id", ["print_a", "print_b"])
    buckets = shared_buckets(firsts.select("mark", "n_shingles", F.explode("band_keys").alias("bucket")),
                             "mark", "n_shingles")
    tiles = members_in_tiles(buckets, "mark", TILE_SHINGLES).distinct().checkpoint()

    def make():
        shingle = kept_in_worker(Shingler, words)

        def shingles(column: pa.Array) -> list[pa.Array]:
            sets = [shingle(t) for t in column.to_pylist()]
            shingle.table.forget()
            times = [n.astype(np.int32) if weighted else np.ones(len(e), np.int32) for e, n in sets]
            ends = pa.array(np.concatenate([[0], np.cumsum([len(e) for e, _ in sets])]).astype(np.int32))
            return [pa.ListArray.from_arrays(ends, pa.array(np.concatenate([e for e, _ in sets]).astype(np.int64))),
                    id_lists(times)]

        return shingles

    compared = firsts.select("doc_id", "mark").join(tiles.select("mark").distinct(), "mark", "left_semi")
    wanted = texts.join(compared, ["doc_id", "mark"], "left_semi").groupBy("doc_id", "mark").agg(
        F.min("text").alias("text"))
    sets = add_columns(wanted, ["text"], "shingles array<bigint>, times array<int>", make, rows=1024,
                       bounded_by="text").drop("text")

    def link(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in sorted_groups(parts, ["bucket", "tile"]):
            tile = tile.combine_chunks()
            ids = tile["doc_id"].to_numpy()
            group = linked_groups(list_rows(tile["shingles"].chunk(0)), list_rows(tile["times"].chunk(0)), threshold)
            linked = group != np.arange(len(ids))
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[group[linked]])],
                                             names=["src", "dst"])

    links = (tiles.join(sets, "mark").repartition("bucket", "tile")
             .sortWithinPartitions("bucket", "tile", "doc_id", "mark")
             .mapInArrow(link, "src bigint, dst bigint"))
    classes = components_of(links.unionByName(copies.select(F.col("doc_id").alias("src"), F.col("first").alias("dst"))))
    found = sketches.select("doc_id").join(classes, F.col("doc_id") == F.col("node"), "left")
    class_id = F.coalesce("component", "doc_id")
    return found.select("doc_id", class_id.alias("class_id"), (F.col("doc_id") == class_id).alias("kept"))
