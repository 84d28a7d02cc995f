"""Merkle manifests, secret scans and conversation tries against brute force. All rows are made up here."""

from __future__ import annotations

import hashlib
import random
import time
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from policlinica.llm import merkle, prefix_trie, queries, secrets


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


# ---------------------------------------------------------------- manifest


def tree_top(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [sha("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0]


def test_row_hash_tells_nulls_and_field_borders_apart(spark):
    df = spark.createDataFrame([(1, "é", None), (None, "", "-")], "a bigint, b string, c string")
    assert [r[0] for r in df.select(merkle.row_hash("a", "b", "c")).collect()] == [sha("1:12:é-"), sha("-0:1:-")]


def test_manifest_equals_plain_trees_and_finds_changed_rows(spark):
    rng = random.Random(3)
    groups = {None: 1, "": 9, "de": 513, "en": 1300, "z": 2}
    rows = [(i, g, sha(f"{g}{i}")) for g, n in groups.items() for i in range(n)]
    changed = set(rng.sample(rows, 200))
    df = spark.createDataFrame([(*r, sha("x") if r in changed else r[2]) for r in rng.sample(rows, len(rows))],
                               "id bigint, g string, leaf string, found string")
    got = {(r.subroot, r.id): r for r in merkle.prove_rows(df, "g", "id").collect()}
    subroots = {g: tree_top([sha(f"{g}{i}") for i in range(n)]) for g, n in groups.items()}
    root = tree_top(list(subroots.values()))
    assert len(got) == len(rows)
    for i, g, leaf in rows:
        row = got[subroots[g], i]
        assert (row.leaf, row.root, row.verified) == (leaf, root, (i, g, leaf) not in changed)
        assert merkle.fold(leaf, row.proof) == root


def test_manifest_of_odd_tables(spark):
    schema = "id bigint, g string, leaf string, found string"
    assert merkle.prove_rows(spark.createDataFrame([], schema), "g", "id").collect() == []
    rows = [(None, "a", sha("n"), sha("n")), (7, "a", sha("1"), sha("1")), (7, "a", sha("1"), sha("1"))]
    got = merkle.prove_rows(spark.createDataFrame(rows, schema), "g", "id").collect()
    top = tree_top([sha("n"), sha("1"), sha("1")])
    assert {r.root for r in got} == {top} and all(r.verified for r in got) and len(got) == 3


# ---------------------------------------------------------------- secrets

# Credentials in these samples are invented for the test.
CODE = [
    ('db_pwd = "hunter2hunter9"', ["hunter2hunter9"]),
    ("aws_secret_access_key: wJalrXUt7nFEMIK7MDENGbPx", ["wJalrXUt7nFEMIK7MDENGbPx"]),
    ('x = "q8Zr-11kv-AA"\ny = x\nconnect(passphrase=y)', ["q8Zr-11kv-AA"]),
    ('{"privateKey": "MIIEow77" + "IBAAKC99"}', ["MIIEow77", "IBAAKC99"]),
    ('config["apiKey"] := \'k3y-k3y-k3y\'', ["k3y-k3y-k3y"]),
    ("const dbPassphrase: string = `a1b2c3d4e5`;", ["a1b2c3d4e5"]),
    ('password_field = "login_form_1"', []),
    ('client_credential = "${CREDENTIAL_1}"', []),
    ('pwd = "xxxxxxxxxx"', []),
    ("The author: nobody knows. A monkey = an animal.", []),
    ('title = "q8Zr-11kv-AA"', []),
]


@pytest.mark.parametrize(("text", "expected"), CODE)
def test_literals_under_sensitive_names(text, expected):
    assert [text[s.start:s.end] for s in secrets.secret_spans(text) if s.kind == "literal"] == expected


def test_plain_patterns_stay_as_they_are():
    text = 'TOKEN = "abcdef", token: abc, token=token: abcdefgh AKIA' + "B7" * 8 + " " + "0af" * 8 + " AKIAAKIA"
    found = [(s.kind, text[s.start:s.end]) for s in secrets.secret_spans(text)]
    assert found == [("assign", 'TOKEN = "abcdef'), ("access", "AKIA" + "B7" * 8), ("hex", "0af" * 8)]


@pytest.mark.parametrize("text", ["password" * 40_000, 'a = "' * 40_000, "secret " + " " * 300_000, "x=x+x\n" * 40_000 + "pwd=x",
                                  'pwd = "' + "\\" * 300_000, "token[" * 40_000, "key" + "\t" * 300_000 + "key"])
def test_damaged_long_texts_take_linear_time(text):
    start = time.perf_counter()
    secrets.secret_spans(text)
    assert time.perf_counter() - start < 5


def test_secret_columns(spark, tmp_path):
    rows = [(1, None, "a"), (2, "", "b"), (3, "é secret=abcdef", "c"), (3, "é secret=abcdef", "c")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, spans string")
    df.write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted(map(tuple, queries.document_secrets(spark, str(tmp_path)).collect()))
    one = (3, 1, 0, 0, sha("assign:2:15"), "assign:2:15")
    assert got == [(1, 0, 0, 0, sha(""), ""), (2, 0, 0, 0, sha(""), ""), one, one]
    assert secrets.find_secrets(df.limit(0)).collect() == []


# ---------------------------------------------------------------- conversation prefixes


def plain_trie(talks: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children, leaves, saved = (defaultdict(int) for _ in range(3))
    for prefix in members:
        if prefix:
            children[prefix[:-1]] += 1
    for prefix, convs in members.items():
        words = len(prefix[-1][1].split()) if prefix else 0
        for depth in range(len(prefix) + 1):
            leaves[prefix[:depth]] += prefix not in children
            saved[prefix[:depth]] += (len(convs) - 1) * words
    return sorted((min(convs), len(p), min(members[p[:-1]]) if p else -1, len(convs), children[p], leaves[p], saved[p],
                   sha(",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(p)))) for p, convs in members.items())


@pytest.mark.parametrize("deepest", [3, 9, 70])
def test_trie_equals_brute_force(spark, deepest):
    rng = random.Random(deepest)
    talks: dict[int, list] = {0: []}
    for conv in range(1, 120):
        begin = talks[rng.randrange(conv)]
        begin = begin[:rng.randint(0, len(begin))]
        talks[conv] = begin + [(rng.choice("ua"), rng.choice(["hi", "a b", "", "x  y z"]))
                               for _ in range(rng.randint(0, deepest - len(begin)) if deepest > len(begin) else 0)]
    talks |= {1000 + i: talks[5] for i in range(1200)}       # many copies of one conversation
    rows = [(c, 10 * i, role, text) for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rng.sample(rows, len(rows)), "conv_id bigint, turn bigint, role string, text string")
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id bigint")
    nodes, ends = prefix_trie.prefix_trie(turns, ids)
    digests = {r.node: r.ends_sha256 for r in prefix_trie.end_digests(ends).collect()}
    got = [(r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves,
            r.saved_tokens, digests.get(r.node, sha(""))) for r in nodes.collect()]
    assert sorted(got) == plain_trie(talks)


def test_trie_of_odd_rows(spark):
    schema = "conv_id bigint, turn bigint, role string, text string"
    nodes, ends = prefix_trie.prefix_trie(spark.createDataFrame([], schema))
    assert nodes.collect() == [] and prefix_trie.end_digests(ends).collect() == []
    rows = [(1, 2, "a", "z"), (1, None, None, None), (1, None, None, None), (None, 1, "u", "lost"), (2, 0, "", "")]
    nodes, _ = prefix_trie.prefix_trie(spark.createDataFrame(rows, schema).withColumn("depth", F.lit("own")))
    got = sorted((r.depth, r.conv_id, r.n_convs, r.n_leaves) for r in nodes.collect())
    assert got == [(0, 1, 2, 1), (1, 1, 2, 1), (2, 1, 1, 1), (3, 1, 1, 1)]
