"""Write modes, key assignment, connected components and pair counts against brute force."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from policlinica.operators.cooccurrence import pair_cooccurrence
from policlinica.operators.graph import connected_components
from policlinica.operators.joins import fan_out_join, salted_pair_join
from policlinica.operators.keys import assign_keys, assign_keys_above
from policlinica.operators.keysets import key_bitmaps, repeated_buckets, with_difference, with_membership
from policlinica.operators.merge import (
    KeyCollisionError,
    append_rows,
    insert_missing,
    merge_changes,
    update_matched,
    upsert,
)

SCHEMA = "k long, a string, b string, o long"


def test_append_rows_refuses_existing_and_repeated_keys(spark):
    target = spark.createDataFrame([(1, "x", "y", 0)], SCHEMA)
    with pytest.raises(KeyCollisionError):
        append_rows(target, spark.createDataFrame([(1, "z", "z", 0)], SCHEMA), "k")
    with pytest.raises(KeyCollisionError):
        append_rows(target, spark.createDataFrame([(2, "z", "z", 0), (2, "w", "w", 1)], SCHEMA), "k")
    assert append_rows(target, spark.createDataFrame([(2, "z", "z", 0)], SCHEMA), "k").count() == 2


def test_upsert_overwrites_only_update_columns_and_never_deletes(spark):
    target = spark.createDataFrame([(1, "a1", "b1", 0), (2, "a2", "b2", 0)], SCHEMA)
    rows = spark.createDataFrame([(1, None, "new", 0), (3, "a3", "b3", 0), (3, "a3-last", "b3", 5)], SCHEMA)
    out = {r.k: (r.a, r.b) for r in upsert(target, rows, "k", ["a"], order_by="o").collect()}
    assert out == {1: (None, "b1"), 2: ("a2", "b2"), 3: ("a3-last", "b3")}
    again = upsert(upsert(target, rows, "k", ["a"], "o"), rows, "k", ["a"], "o")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, upsert(target, rows, "k", ["a"], "o").collect()))


def test_insert_missing_keeps_existing_rows(spark):
    target = spark.createDataFrame([(1, "old", "old", 0)], SCHEMA)
    rows = spark.createDataFrame([(1, "new", "new", 0), (2, "b", "b", 0), (2, "b", "b", 0)], SCHEMA)
    assert sorted((r.k, r.a) for r in insert_missing(target, rows, "k").collect()) == [(1, "old"), (2, "b")]


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_assign_keys_is_rank_by_order_column_whatever_the_layout(spark, partitions):
    seqs = random.Random(partitions).sample(range(1, 10_000), 500)
    rows = spark.createDataFrame([(s,) for s in seqs], "seq long").repartition(partitions)
    got = {r.seq: r.id for r in assign_keys(rows, "seq", 12, "id", ranges=partitions + 2).collect()}
    assert got == {s: 12 + i for i, s in enumerate(sorted(seqs), 1)}


def test_assign_keys_above_current_maximum_with_gaps(spark):
    existing = spark.createDataFrame([(1,), (5,), (12,)], "id long")
    rows = spark.createDataFrame([(30,), (10,)], "seq long")
    assert {r.seq: r.id for r in assign_keys_above(rows, "seq", existing, "id", "id").collect()} == {10: 13, 30: 14}
    empty = spark.createDataFrame([], "id long")
    assert [r.id for r in assign_keys_above(rows, "seq", empty, "id", "id").orderBy("seq").collect()] == [1, 2]


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e}
    groups = defaultdict(set)
    for n in nodes:
        groups[find(n)].add(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_connected_components_against_union_find(spark):
    rnd = random.Random(7)
    edges = [(rnd.randrange(400), rnd.randrange(400)) for _ in range(300)]
    edges += [(1000 + i, 1001 + i) for i in range(40)]          # a long chain
    edges += [(5000, 5001 + i) for i in range(200)]              # one hub of high degree
    edges += [(9, 9)]                                            # a self loop
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    expected = {n: c for n, c in union_find([e for e in edges if e[0] != e[1]]).items()}
    assert got == expected


@pytest.mark.parametrize("edges", [[(1, 10), (2, 10)], [(10, 1), (10, 2)], [(3, 7), (7, 5), (None, 7)]])
def test_nodes_joined_through_a_larger_one_take_the_smallest_id(spark, edges):
    nodes = {n for e in edges if None not in e for n in e}
    got = connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert sorted(map(tuple, got)) == sorted((n, min(nodes)) for n in nodes)


def test_pair_cooccurrence_against_brute_force(spark):
    rnd = random.Random(3)
    rows = [(rnd.randrange(60), rnd.choice([1, 2, 3, 63, 64, 65, 127, 128, 200, -5])) for _ in range(600)]
    rows += [(999, d) for d in range(1, 150)]                    # one patient seen by many doctors
    rows += [(None, 3), (5, None)]
    df = spark.createDataFrame(rows, "g long, a long")
    got = {(r.item_a, r.item_b): r.groups for r in pair_cooccurrence(df, "g", "a").collect()}
    per_group = defaultdict(set)
    for g, a in rows:
        if g is not None and a is not None:
            per_group[g].add(a)
    expected = defaultdict(int)
    for items in per_group.values():
        for x, y in itertools.combinations(sorted(items), 2):
            expected[(x, y)] += 1
    assert got == dict(expected)


def test_merging_changes_equals_an_upsert_and_moves_only_matched_rows(spark):
    target = spark.createDataFrame([(1, "a", "b", 1), (2, "c", None, 2), (3, "e", "f", None), (None, "n", "n", 0)], SCHEMA)
    rows = spark.createDataFrame([(2, None, "y", 9), (3, "z", "z", 8), (40_000, "w", None, 7), (None, "m", "m", 6)], SCHEMA)
    for columns in (None, ["a", "o"]):
        merged = merge_changes(target, rows, "k", columns)
        assert sorted(map(str, merged.collect())) == sorted(map(str, upsert(target, rows, "k", columns).collect()))
    updated = {r.k: (r.a, r.b, r.o) for r in update_matched(target, rows, "k", ["a"]).collect()}
    assert updated == {1: ("a", "b", 1), 2: (None, None, 2), 3: ("z", "f", None), None: ("n", "n", 0)}


def test_salted_join_keeps_every_pair_once(spark):
    big = spark.createDataFrame([(i % 3, i) for i in range(100)], "k long, v long")
    small = spark.createDataFrame([(0, "a"), (1, "b"), (0, "c")], "k long, w string")
    salted = salted_pair_join(big, small, "k", "v", rows_per_task=10)
    assert sorted(map(tuple, salted.select("k", "v", "w").collect())) == sorted(map(tuple, big.join(small, "k").collect()))


def test_fan_out_spreads_the_pairs_of_a_busy_key(spark):
    big = spark.createDataFrame([(i // 400, i) for i in range(404)] + [(None, 1), (7, 2)], "k long, v long")
    small = spark.createDataFrame([(0, f"a{i}") for i in range(100)] + [(1, "b"), (None, "c")], "k long, w string")
    joined = fan_out_join(big, small, "k", "v", pairs_per_task=4_000, pairs_per_share=1_000).select("k", "v", "w")
    assert sorted(map(tuple, joined.collect())) == sorted(map(tuple, big.join(small, "k").collect()))
    per_task = joined.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    assert max(per_task) < 15_000 and sum(n > 0 for n in per_task) > 5  # 40,004 pairs


def test_kept_results_leave_nothing_cached(spark, tmp_path):
    from policlinica.operators.cache import cache_scope, persist

    df = spark.range(10)
    with cache_scope():
        inside = persist(df.selectExpr("id * 2 AS x"))
        assert inside.is_cached and inside.count() == 10
    assert not inside.is_cached
    for rows in (5, 8):  # the second run must see the new file
        spark.range(rows).write.mode("overwrite").parquet(f"{tmp_path}/t")
        assert persist(spark.read.parquet(f"{tmp_path}/t")).count() == rows
    assert not persist(df).is_cached


def test_components_join_through_a_shared_node(spark):
    edges = spark.createDataFrame([(1, 10), (3, 10), (2, 11), (3, 11)], "src long, dst long")
    assert sorted(map(tuple, connected_components(edges).collect())) == [(n, 1) for n in (1, 2, 3, 10, 11)]


def test_assign_keys_on_empty_and_single_range_input(spark):
    empty = spark.createDataFrame([], "seq long")
    assert assign_keys(empty, "seq", 7, "id").count() == 0
    one = spark.createDataFrame([(5,)], "seq long")
    assert [r.id for r in assign_keys(one, "seq", 7, "id", ranges=1).collect()] == [8]


def test_key_bitmaps_hold_exactly_the_stored_keys(spark):
    stored = [0, 1, 7, 8, 32767, 32768, 32769, 70_000, 5_000_000_000]
    asked = sorted({k + d for k in stored for d in (-1, 0, 1, 8)} | {123_456}) + [None]
    bitmaps = key_bitmaps(spark.createDataFrame([(k,) for k in [*stored, 7, None]], "k bigint"), "k")
    found = with_membership(spark.createDataFrame([(k,) for k in asked], "q bigint"), "q", bitmaps, "known").collect()
    assert len(found) == len(asked)
    assert {r.q: r.known for r in found} == {k: True if k in stored else None for k in asked}


def test_only_ranges_with_a_different_row_are_told_apart(spark):
    before = [(k, "a", None if k % 2 else k) for k in range(3 * 4096)]
    after = [(k, "b" if k == 5000 else s, n) for k, s, n in before if k != 9000]
    frames = [spark.createDataFrame(rows, "k long, s string, n int") for rows in (before, after)]
    for rows, size in zip(with_difference(frames, "k", ["s", "n"], "_differs"), (len(before), len(after))):
        assert rows.count() == size
        found = {r[0] for r in rows.where("_differs").select((F.col("k") / 4096).cast("int")).distinct().collect()}
        assert found == {1, 2}


def test_repeated_and_missing_keys_are_found(spark):
    def buckets(keys):
        return repeated_buckets(spark.createDataFrame([(k,) for k in keys], "k long"), "k").collect()

    assert buckets([-1, 0, 1, 32768, 10**15]) == []
    assert len(buckets([1, 2, 40000, 2])) == 1
    assert [r.bucket for r in buckets([1, None])] == [None]
