"""The corpus operators against brute force, exact round trips and held-out accuracy. All rows are made up here."""

from __future__ import annotations

import hashlib
import math
import os
import random
import time
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from policlinica.llm import (
    bpe,
    embeddings,
    html_text,
    language,
    minhash,
    mixing,
    queries,
    sharding,
    token_counts,
    token_files,
    topk,
)

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
ODD_TEXTS = [None, "", " ", "\n\n", "a", "aaaa aaaaaaaa", "Ünï çødé ΣΑΣ İ ß", "x  y   z ", " lead", "tab\tand\nline \n end",
             "<|endoftext|>", "a<|startoftext|>b <|endoftext|>", "👍🏽 漢字 한글 １２３ ½", "it's we'll I'd 12,345.67!!", "  nbsp x",
             "café ́", "w" * 500, "long words repeat here " * 3000]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark, texts, **columns):
    rows = [(i, t, columns.get("lang", ["en"] * len(texts))[i], columns.get("source", ["s"] * len(texts))[i], 0)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def words(rng: random.Random, count: int, letters: str = "abcdefghij") -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(3, 7))) for _ in range(count)]


def union_find(ids, links):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def test_encoding_equals_the_library(spark):
    file, rng = tokenizer_file("word_bpe_49k.json"), random.Random(1)
    texts = ODD_TEXTS + ["".join(rng.choices("aabc dé'sΣ\n!1", k=40)) for _ in range(300)]
    library = Tokenizer.from_file(file)
    docs = documents(spark, texts).withColumn("ids", F.lit("replaced"))
    rows = bpe.encode_texts(docs, file).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.ids == library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_decoding_equals_the_library(spark, name):
    library, rng = Tokenizer.from_file(tokenizer_file(name)), random.Random(2)
    lists: list = [None, [], [5]] + [library.encode(t or "", add_special_tokens=False).ids for t in ODD_TEXTS]
    lists += [[rng.randrange(library.get_vocab_size()) for _ in range(30)] for _ in range(100)]
    table = spark.createDataFrame(list(enumerate(lists)), "n int, ids array<int>")
    for row in bpe.decode_ids(table, tokenizer_file(name)).collect():
        assert row.decoded == library.decode(lists[row.n] or [], skip_special_tokens=False)


def test_encoded_query_gives_checksums(spark, tmp_path):
    documents(spark, ODD_TEXTS).write.parquet(f"{tmp_path}/documents.parquet")
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    for row in queries.encoded_documents(spark, str(tmp_path)).collect():
        ids = library.encode(ODD_TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_token_files_round_trip(spark, tmp_path):
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    want, start = {}, 0
    for i, text in enumerate(ODD_TEXTS):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        want[i] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    for encoding in token_files.ENCODINGS:
        folder = f"{tmp_path}/{encoding}"
        token_files.write_token_files(documents(spark, ODD_TEXTS), folder, tokenizer_file("byte_bpe_50k.json"),
                                      encoding=encoding)
        rows = token_files.id_checksums(token_files.read_token_files(spark, folder)).collect()
        assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in rows} == want
        files = [pq.ParquetFile(f"{folder}/{f}") for f in os.listdir(folder) if f.endswith(".parquet")]
        chunk = next(f for f in files if f.metadata.num_rows).metadata.row_group(0).column(4)
        assert any(("DICT" if encoding == "dictionary" else "DELTA") in e for e in chunk.encodings)
        assert chunk.has_column_index and chunk.has_offset_index
    assert "ids" not in token_files.read_token_files(spark, folder, with_ids=False).columns


def test_section_counts_equal_offsets_of_the_whole_text(spark):
    texts = [*ODD_TEXTS, "one\n\ntwo.\nthree \n four", "\nfirst", "a\n\n\n"]
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    found = defaultdict(dict)
    for r in token_counts.section_token_counts(documents(spark, texts), tokenizer_file("byte_bpe_50k.json")).collect():
        found[r.doc_id][r.section] = (r.start, r.end, r.n_tokens)
    for i, text in enumerate(texts):
        sections = [found[i][s] for s in range(len(found[i]))]
        assert sections[0][0] == 0 and sections[-1][1] == len(text or "")
        assert all(a[1] == b[0] for a, b in zip(sections, sections[1:], strict=False))
        firsts = [a for a, _ in library.encode(text or "", add_special_tokens=False).offsets]
        assert [n for _, _, n in sections] == [sum(a <= f < b for f in firsts) for a, b, _ in sections]


def test_border_tokens_follow_the_rule():
    spans, starts = np.array([[0, 2], [2, 7], [7, 9]]), np.array([0, 3])
    assert token_counts.attribute(spans, starts, "first").tolist() == [2, 1]
    assert token_counts.attribute(spans, starts, "most").tolist() == [1, 2]


def jaccard(a: str, b: str) -> float:
    sets = []
    for text in (a, b):
        w = text.lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))})
    return len(sets[0] & sets[1]) / len(sets[0] | sets[1])


@pytest.mark.parametrize("tile", [1_000_000, 2_000])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(minhash, "TILE_SHINGLES", tile)
    rng = random.Random(3)
    texts: list = [None, "", "  \n", "one two", "one two", "One Two", "one three"]
    for _ in range(12):
        base = words(rng, rng.randint(60, 200))
        texts.append(" ".join(base))
        for edits in (0, 1, 1, 2, 3, 5, 9, 30):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "edit"
            texts.append(" ".join(copy))
    texts += [" ".join(words(rng, 80)) for _ in range(30)]
    full = [i for i, t in enumerate(texts) if t and t.split()]
    links = [(a, b) for a, b in combinations(full, 2) if jaccard(texts[a], texts[b]) >= 0.8]
    want = union_find(range(len(texts)), links)
    rows = minhash.near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: r.class_id for r in rows} == want
    assert all(r.kept == (r.doc_id == r.class_id) for r in rows)


def test_every_text_of_a_repeated_id_is_compared(spark):
    rng = random.Random(13)
    one, two = sorted(" ".join(words(rng, 80)) for _ in range(2))
    rows = [(1, one), (1, two), (1, two), (2, one + " more"), (3, two + " more"), (4, " ".join(words(rng, 80)))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    found = minhash.near_duplicates(docs).collect()
    assert sorted((r.doc_id, r.class_id) for r in found) == [(1, 1), (1, 1), (1, 1), (2, 1), (3, 1), (4, 4)]


def test_dart_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(5)
    elements = rng.integers(0, 2**63, 200).astype(np.uint64)
    one, two = rng.uniform(0.1, 9, 200), rng.uniform(0.1, 9, 200)
    two[:120] = one[:120]
    both = minhash.dart_signatures(np.tile(elements, 2), np.concatenate([one, two]), np.repeat([0, 1], 200), 3, 2000)
    want = np.minimum(one, two).sum() / np.maximum(one, two).sum()
    assert abs((both[0] == both[1]).mean() - want) < 5 * math.sqrt(want * (1 - want) / 2000)
    assert both[:2].all() and not both[2].any()


@pytest.mark.parametrize("tile", [2048, 20])
def test_vector_links_equal_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(embeddings, "TILE_VECTORS", tile)
    rng = np.random.default_rng(2)
    rows: list = []
    for group in range(12):
        centre = rng.standard_normal(16)
        for _ in range(15):
            rows.append(((centre + 0.13 * rng.standard_normal(16)).astype(np.float32).tolist(), group % 3))
    rows += [rows[0]] * 4 + [(rows[0][0], None), (rows[0][0], 2), (None, 1), ([0.0] * 16, 1), ([1.0, None], 1),
                             ([float("nan"), 1.0], 1), ([float("inf")] * 16, 1), ([1.0, 1.0], 1), ([2.0, 2.0], 1), ([], 1)]
    table = spark.createDataFrame([(i, v, label) for i, (v, label) in enumerate(rows)],
                                  "vec_id bigint, embedding array<float>, label int").repartition(3)
    good = [i for i, (v, label) in enumerate(rows) if v and None not in v and np.isfinite(v).all() and any(v)
            and label is not None]
    links = []
    for a, b in combinations(good, 2):
        x, y = (np.array(rows[i][0], np.float64) for i in (a, b))
        if rows[a][1] == rows[b][1] and len(x) == len(y) and \
                x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98:
            links.append((a, b))
    assert len(links) > 200
    count = Counter(i for link in links for i in link)
    roots = union_find(range(len(rows)), links)
    found = embeddings.near_duplicate_vectors(table).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {
        i: (count[i], roots[i], roots[i] == i) for i in range(len(rows))}


def test_repeated_vector_ids_count_once(spark):
    rows = [(1, [1.0, 0.0], 1)] * 3 + [(2, [1.0, 0.01], 1), (3, [0.0, 1.0], 1), (3, [1.0, 0.0], 1)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    found = {r.vec_id: r for r in embeddings.near_duplicate_vectors(table).collect()}
    again = {r.vec_id: r for r in embeddings.near_duplicate_vectors(table.orderBy(F.desc("vec_id"))).collect()}
    assert found == again and sorted(found) == [1, 2, 3]
    third = found[3].n_links == 2  # whichever of its two vectors is used
    assert [found[i].n_links for i in (1, 2)] == [1 + third] * 2
    assert [found[i].component_id for i in (1, 2, 3)] == [1, 1, 1 if third else 3]


@pytest.mark.parametrize("shard_bytes", [16 * 32, 100 * 32, 1 << 20])
def test_top_k_equals_brute_force(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(topk, "TILE_ROWS", 16)
    monkeypatch.setattr(topk, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(topk, "FAN_IN", 3)
    rng = np.random.default_rng(4)
    rows: list = [(i, rng.integers(-2, 3, 4).astype(float).tolist()) for i in range(300)]
    rows += [(300, None), (301, [1.0, None, 0.0, 0.0]), (302, [float("nan")] * 4), (303, [float("-inf")] * 4)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").select(
        "vec_id", topk.scaled_cells(256).alias("cells"))
    table = table.unionByName(table.where("vec_id < 120"))  # rows delivered twice count once
    found = defaultdict(list)
    for r in topk.top_k(table.where("vec_id % 50 = 0"), table, 5).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    for query in range(0, 300, 50):
        q = np.floor(256 * np.array(rows[query][1]))
        scores = sorted((-int(q @ np.floor(256 * np.array(v))), i) for i, v in rows[:300] if i != query)
        assert found[query] == [(i, -s) for s, i in scores[:5]]
    assert set(found) == set(range(0, 300, 50))


def test_shards_are_as_few_as_memory_allows():
    assert topk.shard_count(0, 1, 8) == 1
    assert topk.shard_count(10_000, 64, 8) == 3           # whole tiles
    assert topk.shard_count(100_000, 64, 8) == 8          # one for each core
    assert topk.shard_count(1_000_000_000, 64, 8) == 7630  # 64 MB each


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="page">
<header><h2>Site</h2></header><nav><ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul></nav>
<div class="cookie-notice">We use cookies.</div>%s<div id="comments"><p>First comment, quite a long one, nice article.</div>
<aside><p>See also</aside><form>Mail <input name=m><button>Go</button></form><script>var a = "<p>no</p>";</script>
<footer>&copy; 2020</footer></body></html>"""


@pytest.mark.parametrize(("article", "text"), [
    ("<article><h1>A &amp; B</h1><p>One\n two<br>three<p>Go on.<div class='ad'>Buy</div><p>x</p></article>",
     "A & B\n\nOne two three\n\nGo on.\n\nx"),
    ("<div class=content><p>Some <b>bold</b> text.</p><ul><li>i<li>ii</ul></div>", "Some bold text.\n\ni\n\nii"),
    ("<main><p>caf&eacute;&nbsp;&#9731;</p></main>", "café ☃"),
    ("", ""),
])
def test_main_text_of_pages(article, text):
    assert html_text.main_text(PAGE % article) == text


LONG = "A paragraph of the text itself, which goes on for a while and has no links at all. " * 4


@pytest.mark.parametrize(("article", "text"), [
    ("<div class='layout with-sidebar'><article><p>One.<p>Two.</article></div>", "One.\n\nTwo."),
    ("<div class='content no-comments'><p>One.<p>Two.</div>", "One.\n\nTwo."),
    ("<div class=sidebar><article><p>One.<div class=comments><article>Me too</article></div></article></div>", "One."),
    ("<article><p>One.</article><div class=related><article><a href=/b>Next</a></article></div>", "One."),
    ("<div hidden><article><p>One.</article></div>", ""),
    (f"<p class=text-center>***</p><div><p>{LONG}<p>{LONG}</div>", f"***\n\n{LONG.strip()}\n\n{LONG.strip()}"),
    (f"<div class=post><p>One.</div><div><p>{LONG}<p>{LONG}</div>", f"One.\n\n{LONG.strip()}\n\n{LONG.strip()}"),
])
def test_names_around_the_text_do_not_hide_it(article, text):
    assert html_text.main_text(PAGE % article) == text


def test_an_article_outweighs_a_form_around_the_page():
    inside = "<article><p>Real words.</p><form><p>Write to us</p></form></article>"
    assert html_text.main_text(f"<body><form id='all'><p>Sign in</p>{inside}</form></body>") == "Real words."


@pytest.mark.parametrize("damage", ["<a ", "</div ", "<script></script "])
def test_damaged_pages_take_linear_time(damage):
    begin = time.process_time()
    html_text.read_blocks("<p>one > two</p>" + damage * 200_000)  # minutes if each tag were searched to the page's end
    assert time.process_time() - begin < 10


def test_text_behind_an_open_comment_is_hidden():
    assert html_text.main_text("<article><p>Shown.</p><!-- not <b>this</b> one") == "Shown."
    assert html_text.main_text("<article><p>Shown.</p><!-- nor this") == "Shown."


def test_neighbours_decide_about_blocks_that_look_wrong_alone(monkeypatch):
    prose = "The river rose again on Monday, and the old bridge was closed to all traffic. " * 4
    page = (f"<body><div><p><a href=/>Home</a><p>and<p><a href=/n>News</a><p><a href=/c>Contact</a></div>"
            f"<div><p>{prose}<p><a href=/r>Read the whole report</a><p>{prose}</div></body>")
    text = prose.strip()
    assert html_text.main_text(page) == f"{text}\n\nRead the whole report\n\n{text}"
    monkeypatch.setattr(html_text, "NEXT_BOND", 0)
    monkeypatch.setattr(html_text, "SIBLING_BOND", 0)
    assert html_text.main_text(page) == f"and\n\n{text}\n\n{text}"


def test_pages_without_markup_or_content(spark):
    pages = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "plain &lt; text", "x"), (4, "<p>a<p title='>", "x")],
                                  "page_id bigint, html string, text string")
    rows = {r.page_id: (r.text, r.n_chars) for r in html_text.extract_main_text(pages).collect()}
    assert rows == {1: ("", 0), 2: ("", 0), 3: ("plain < text", 12), 4: ("a", 1)}


@pytest.mark.parametrize("hot", [0, 150])
def test_shards_are_even_and_keep_groups(spark, hot):
    texts: list = [f"text {i}" for i in range(200)] + [f"group {i % 40}" for i in range(160)] + ["hot"] * hot + [None, "", None]
    rows = sharding.shard_documents(documents(spark, texts), 7).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    slots, groups = defaultdict(list), defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        groups[texts[r.doc_id] or ""].add(r.shard)
        raw = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(raw) + 8, zlib.crc32(raw))
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1 and len(slots) == 7
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(shards) > 1 for text, shards in groups.items() if text != "hot") <= 7


def test_only_a_text_above_the_quota_is_parted(spark):
    texts = ["hot"] * 400 + [f"group {i % 130}" for i in range(390)] + [f"pair {i % 75}" for i in range(150)]
    texts += [f"text {i}" for i in range(60)]
    shards = defaultdict(set)
    for r in sharding.shard_documents(documents(spark, texts), 8).collect():
        shards[texts[r.doc_id]].add(r.shard)
    assert [text for text, found in shards.items() if len(found) > 1] == ["hot"]
    assert len(shards["hot"]) == 4  # a shard holds 125 documents


def test_every_round_cuts_fewer_links_and_keeps_quotas(spark):
    # Three in four rows are linked and the groups are large, so shards refuse some of them at first.
    sizes = [300, 90, 80, 70, 60, 50, *[30] * 10, *[7] * 20, *[2] * 30]
    texts = [f"text {i}" for i, size in enumerate(sizes) for _ in range(size)] + [f"alone {i}" for i in range(350)]
    rows = documents(spark, texts).select(
        "doc_id", F.xxhash64("text").alias("link"), F.pmod(F.xxhash64("doc_id"), F.lit(8)).cast("int").alias("shard"))
    quotas = [len(texts) // 8 + (i < len(texts) % 8) for i in range(8)]
    groups = sharding.linked_groups(rows)

    def cut(n, parts):
        return (n * n - sum(part * part for part in parts)) // 2

    links = {g.link: cut(g.n, [home.votes for home in g.homes]) for g in groups.collect()}
    left, held = [sum(links.values())], Counter()
    for settled in sharding.propagate(groups, quotas):
        for g in settled.collect():
            parts = [seat.end - begin for seat, begin in zip(g.seats, [0, *(s.end for s in g.seats)], strict=False)]
            assert sum(parts) == g.n
            held.update({seat.shard: part for seat, part in zip(g.seats, parts, strict=True)})
            links[g.link] = cut(g.n, parts)
        assert all(held[shard] <= quota for shard, quota in enumerate(quotas))
        left.append(sum(links.values()))
    assert len(left) > 3 and all(after < before for before, after in zip(left, left[1:], strict=False))
    assert sum(held.values()) == sum(sizes)


def test_one_text_of_half_the_table_is_placed_by_many_tasks(spark):
    texts = ["hot"] * 3000 + [f"text {i % 2000}" for i in range(3000)]
    rows = documents(spark, texts).select(
        "doc_id", F.xxhash64("text").alias("link"), F.xxhash64("doc_id").alias("lot"), F.lit(0).alias("shard"))
    groups = sharding.linked_groups(rows).withColumn("seats", F.expr(
        "array(named_struct('end', n DIV 2, 'shard', 0), named_struct('end', n, 'shard', 1))"))
    merging = "spark.sql.adaptive.coalescePartitions.enabled"  # it would put this small table in one task
    spark.conf.set(merging, "false")
    try:
        linked, _ = sharding._seated(rows, groups.where("n > 1000"), len(texts))
        tasks = linked.groupBy(F.spark_partition_id().alias("task")).count().collect()
    finally:
        spark.conf.unset(merging)
    assert sum(t["count"] for t in tasks) == 3000
    assert max(t["count"] for t in tasks) < 1500


def test_mix_reaches_capped_targets(spark, tmp_path):
    rng = random.Random(6)
    texts = [" ".join("w" * rng.randint(1, 60)) for _ in range(400)] + [None, "", "a b", "a b"]
    sources = [rng.choice(["a", "b", "b", "b", "c", None]) for _ in texts]
    sources[5] = "tiny"
    documents(spark, texts, source=sources).write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.mixed_documents(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    sizes, taken, target = Counter(), Counter(), {}
    for r in rows:
        size = len((texts[r.doc_id] or "").split())
        assert r.size == size and 0 <= r.taken <= 3 * size
        sizes[sources[r.doc_id]] += size
        taken[sources[r.doc_id]] += r.taken
        target[sources[r.doc_id]] = r.target
    assert target["tiny"] == 3 * sizes["tiny"]
    rest = sum(sizes.values()) - target["tiny"]
    weights = {"a": 1, "b": 2, "c": 3, None: 2}  # tiny is fourth and weighs 1; null comes last
    for source, weight in weights.items():
        assert target[source] == pytest.approx(rest * weight / 8)
        assert abs(taken[source] - target[source]) <= 1
    again = queries.mixed_documents(spark, str(tmp_path)).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))


def test_shared_documents_go_where_they_are_needed():
    taken = mixing.route({("a",): 10, ("a", "b"): 10, ("b",): 1}, {"a": 10.0, "b": 11.0}, 3)
    assert taken == {("a",): 10, ("a", "b"): 10, ("b",): 1}
    taken = mixing.route({("a",): 5, ("a", "b"): 5}, {"a": 5.0, "b": 15.0}, 3)
    assert taken == {("a",): 5, ("a", "b"): 15}


LANGUAGES = {"aa": "bdgkaeo", "bb": "prstliu", "cc": "mnvzöüa"}


def test_languages_are_told_apart_on_unseen_texts(spark, tmp_path):
    rng = random.Random(8)
    langs = [rng.choice(list(LANGUAGES)) for _ in range(240)] + [None, "aa", "bb", "cc"]
    texts: list = [" ".join(words(rng, rng.randint(5, 60), LANGUAGES[lang])) + ", 12!" if lang else None for lang in langs]
    texts[-3:] = ["", "12 + 34 = !", None]
    documents(spark, texts, lang=langs).write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.document_languages(spark, str(tmp_path)).collect()
    unseen = [r for r in rows if r.held_out and r.lang_pred != "und"]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    assert sum(r.lang_pred == langs[r.doc_id] for r in unseen) >= 0.97 * len(unseen) > 30
    assert {r.doc_id for r in rows if r.lang_pred == "und"} == {240, 241, 242, 243}
    assert all(0 <= r.score <= 1 for r in rows)


def test_copies_do_not_thin_out_the_sample(spark):
    texts = ["copy"] * 4000 + [f"text {'abcdefghijklmnopqrst'[i]}" for i in range(20)]
    sample = language._sample_words(documents(spark, texts).select("lang", "text"), 30).collect()
    assert {bytes(r.word): r["count"] for r in sample}[b" text"] == 20


def test_documents_with_letters_stay_when_none_is_labelled(spark):
    docs = documents(spark, ["some words", "漢字", "12 + 3", "", None], lang=[None] * 5)
    assert sorted(r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()) == [0, 1]


def test_word_chance_sums_all_cuts():
    pieces = {b"a": 0, b"b": 1, b"ab": 2, b"ba": 3}
    model = language.PieceModel(pieces, ["x"], np.array([[0.4], [0.3], [0.2], [0.1]]))
    assert np.exp(model.log_chances([b"b", b"aba"])[1, 0]) == pytest.approx(0.4 * 0.3 * 0.4 + 0.2 * 0.4 + 0.4 * 0.1)
    assert sum(n for _, n in model.expected(b"aba", 0)) == pytest.approx((3 * 0.048 + 2 * 0.08 + 2 * 0.04) / 0.168)


def test_empty_tables(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int").write.parquet(
        f"{tmp_path}/embeddings.parquet")
    spark.createDataFrame([], "page_id bigint, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    for query in (queries.near_duplicate_vectors, queries.near_duplicate_documents, queries.encoded_documents,
                  queries.document_languages, queries.nearest_vectors, queries.page_texts, queries.sharded_documents,
                  queries.mixed_documents, queries.section_token_counts, queries.stored_token_ids, corpus_pipeline.run):
        assert query(spark, str(tmp_path)).collect() == [], query.__name__


def test_repeated_rows_count_once(spark):
    rng = random.Random(12)
    texts = [" ".join(words(rng, 50)) for _ in range(22)]
    rows = [(i, text, "en", "ab"[i % 2], 0) for i, text in enumerate(texts[:20])]
    rows += [rows[3]] * 9 + [(5, texts[20], "en", "a", 0), (5, texts[20] + " more", "en", "a", 0), (6, texts[1], "en", "a", 0)]
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    kept = corpus_pipeline.one_of_each(spark, docs, "").collect()
    assert sorted(r.doc_id for r in kept) == sorted([*range(20), 5])
    assert len({r.text for r in kept}) == 21
    mixed = Counter(r.doc_id for r in corpus_pipeline.weighted_sources(spark, docs, "").collect())
    assert mixed[3] <= 3 * 10 and sum(mixed.values()) <= len(rows) + 2


def test_pipeline_keeps_one_copy_and_leaves_out_texts_without_letters(spark, tmp_path):
    rng = random.Random(9)
    texts: list = [" ".join(words(rng, 50, "bdgkaeo")) for _ in range(30)]
    texts += [texts[0], texts[0] + " more", None, "123 456", ""]
    docs = documents(spark, texts, source=["a", "b", "c", "d", None] * 7)
    docs = docs.withColumn("score", F.lit("own")).withColumn("ids", F.lit(1)).withColumn("component", F.lit(2))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
    kept = corpus_pipeline.STAGES[1][1](spark, corpus_pipeline.STAGES[0][1](spark, docs, ""), "")
    assert sorted(r.doc_id for r in kept.collect()) == list(range(30))
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in rows} <= set(range(30)) and all(r.n_tokens == len(r.ids) > 0 for r in rows)
