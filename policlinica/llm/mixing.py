"""Mix documents of several sources so that each source reaches a target share of the words.

A document may belong to several sources. Documents with the same set of
sources are alike to the mix, so they are added up first; what remains is a
small flow problem. Each set supplies its words once for nothing, a second
time at a cost and a third time at a higher one, each source takes up to its
target, and the cheapest flow says how many words of each set to take. As
costs rise with every repetition, filling up one repetition after the other
gives that flow. Seeded choice then turns words into documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policlinica.llm.flow import FlowGraph
from policlinica.llm.prefix import running_total

BUCKETS = 4096


def word_count(text: str = "text") -> Column:
    """Runs of characters other than ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def capped_targets(sizes: dict, weights: dict, most: float) -> dict:
    """Share the sum of ``sizes`` by ``weights``, but give no source above ``most`` times its size.

    What a source cannot take is shared again among the others by weight.
    """
    targets, left, total = {}, set(sizes), float(sum(sizes.values()))
    while left:
        unit = total / sum(weights[s] for s in left)
        over = {s for s in left if unit * weights[s] > most * sizes[s]}
        if not over:
            return targets | {s: unit * weights[s] for s in left}
        targets |= {s: float(most * sizes[s]) for s in over}
        total -= sum(targets[s] for s in over)
        left -= over
    return targets


def route(supply: dict[tuple, int], targets: dict, repeats: int) -> dict[tuple, int]:
    """Words to take from each set of sources so that sources reach their targets at least repetition."""
    sources = {source: i for i, source in enumerate(targets, 2)}
    graph = FlowGraph(2 + len(sources) + len(supply))
    for source, node in sources.items():
        graph.add(node, 1, round(targets[source]))
    entries = {}
    for node, (members, words) in enumerate(supply.items(), 2 + len(sources)):
        entries[members] = []
        for source in members:
            graph.add(node, sources[source], repeats * words)
    for _ in range(repeats):
        for node, (members, words) in enumerate(supply.items(), 2 + len(sources)):
            entries[members].append(graph.add(0, node, words))
        graph.push()
    return {members: sum(graph.room[edge ^ 1] for edge in edges) for members, edges in entries.items()}


def mix_documents(docs: DataFrame, sources: str, size: str, weights: dict | None = None, repeats: int = 3,
                  seed: int = 11) -> tuple[DataFrame, dict, dict]:
    """Add ``taken``: how many of its words the mix takes from each document, repetitions counted.

    ``sources`` names an array column with the sources of a document, and
    ``size`` its words. All sizes together are shared among the sources by
    ``weights`` (by default 1, 2, 3, repeating, in code point order with null
    last), and no source gets more than ``repeats`` times its words. Also
    returns each source's words and target. A document is taken whole as often
    as its set of sources is; one more time if a seeded order puts it among
    the first; the document at the border only in part, so totals are exact.

    A document without sources is not taken. The driver holds one row per
    distinct set of sources.
    """
    members = F.array_sort(F.array_distinct(F.col(sources)))
    rows = docs.withColumn("_set", F.coalesce(members, F.array().cast(docs.schema[sources].dataType)))
    sets = [(tuple(r["_set"]), r.words) for r in rows.groupBy("_set").agg(F.sum(size).alias("words")).collect()]
    sizes: dict = {}
    for names, words in sets:
        for name in names:
            sizes[name] = sizes.get(name, 0) + words
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = weights or {name: 1 + i % 3 for i, name in enumerate(ordered)}
    supply = {names: words for names, words in sets if names}
    targets = capped_targets(sizes, weights, repeats)
    words_taken = route(supply, targets, repeats)

    kind = docs.schema[sources].dataType.simpleString()
    plan = docs.sparkSession.createDataFrame(
        [(list(names), words_taken[names] // words, words_taken[names] % words)
         for names, words in supply.items() if words], f"_names {kind}, _whole bigint, _more bigint")
    lot = F.xxhash64(F.lit(seed), "doc_id")
    rows = rows.join(F.broadcast(plan), F.col("_set") == F.col("_names"), "left").withColumn("_lot", lot)
    rows = running_total(rows, F.col(size), ["_set"], F.pmod("_lot", F.lit(BUCKETS)),
                         [F.col("_lot"), F.col("doc_id"), F.col(size)], "_before")
    again = F.greatest(F.lit(0), F.least(F.col(size), F.col("_more") - F.col("_before")))
    taken = F.coalesce(F.col(size) * F.col("_whole") + again, F.lit(0)).cast("bigint")
    return rows.withColumn("taken", taken).drop("_set", "_names", "_whole", "_more", "_lot", "_before"), sizes, targets
