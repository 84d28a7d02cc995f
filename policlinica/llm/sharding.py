"""Documents in shards of equal counts, with equal texts kept together by balanced label propagation.

Every document begins in a random shard, its label. Documents that share a text
link to each other. In each round, linked documents ask to move to the shard
where most of their neighbours are and all of them fit, and each shard takes as
many as its quota allows; whoever is refused asks again in the next round, by
what room is left then. Large groups go first, since small ones fit in later.
Documents without a link fill the shards up to their exact quotas. All rows are
handled by DataFrame operations.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policlinica.llm.prefix import running_total

# Order within a shard: groups by their hash, and parts of a group by the document's, so that
# a group with much of the table still spreads over several buckets.
GROUP_BUCKETS, PART_BUCKETS = 256, 64
# Groups up to this many times smaller than the largest one that waits move in the same round.
SIZE_BAND = 16
# Groups with at least this share of all rows are joined by broadcast; there can't be more of them than 1 / share.
LARGE_SHARE = 1 / 2000
SEATS = "array<struct<end bigint, shard int>>"


def text_size(text: str = "text") -> Column:
    """Bytes of the text in UTF-8, and 8 for the row itself."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("bigint")


def _bucket() -> Column:
    return (F.pmod(F.shiftrightunsigned("link", 20), F.lit(GROUP_BUCKETS)) * PART_BUCKETS
            + F.pmod("lot", F.lit(PART_BUCKETS)))


def _numbers(values: list[int]) -> Column:
    return F.array(*(F.lit(v).cast("bigint") for v in values))


def linked_groups(rows: DataFrame) -> DataFrame:
    """Documents that share a text: ``link, n, homes``, with the shards they are in, most documents first."""
    votes = rows.groupBy("link", "shard").agg(F.count("*").alias("votes"))
    home = F.struct("votes", F.xxhash64("link", "shard").alias("tie"), "shard")
    return votes.groupBy("link").agg(
        F.sum("votes").alias("n"), F.sort_array(F.collect_list(home), asc=False).alias("homes")).where("n > 1")


def _part(waiting: DataFrame, room: list[int]) -> DataFrame:
    """Give each group that is larger than the room in every shard several seats, the emptiest shards first.

    All waiting groups together fit in the shards, so fewer of them than there are shards can be so large.
    """
    plan = []
    for group in sorted(waiting.where(F.col("n") > max(room)).select("n", "link").collect(), reverse=True):
        seats, end = [], 0
        while end < group.n:
            shard = room.index(max(room))
            taken = min(group.n - end, room[shard])
            room[shard] -= taken
            end += taken
            seats.append({"end": end, "shard": shard})
        plan.append({"link": group.link, "seats": seats})
    table = waiting.sparkSession.range(1).select(F.inline(F.from_json(
        F.lit(json.dumps(plan)), f"array<struct<link bigint, seats {SEATS}>>")))
    return waiting.join(F.broadcast(table), "link", "left")


def _move(waiting: DataFrame, room: list[int], largest: int, turn: int) -> DataFrame:
    """One round: groups ask for the shard with most of their documents that has room, and get it while it lasts."""
    fits = F.filter("homes", lambda home: F.element_at(_numbers(room), home["shard"] + 1) >= F.col("n"))
    # Without room at home, any shard that could take the largest group is as good; emptier ones are drawn more often.
    open_shards = [shard for shard, left in enumerate(room) if left >= largest]
    ends = list(accumulate(room[shard] for shard in open_shards))
    draw = F.pmod(F.xxhash64("link", F.lit(turn)), F.lit(ends[-1]))
    other = F.element_at(_numbers(open_shards), F.size(F.filter(_numbers(ends), lambda end: end <= draw)) + 1)
    wish = F.coalesce(F.get(fits, F.lit(0))["shard"], other).cast("int")
    chooses = F.col("n") * SIZE_BAND > largest
    queue = running_total(waiting.where(chooses).withColumn("wish", wish), F.col("n"), ["wish"],
                          F.pmod("link", F.lit(GROUP_BUCKETS * PART_BUCKETS)), [F.col("link")], "ahead")
    taken = F.col("ahead") + F.col("n") <= F.element_at(_numbers(room), F.col("wish") + 1)
    seat = F.array(F.struct(F.col("n").alias("end"), F.col("wish").alias("shard")))
    return queue.withColumn("seats", F.when(taken, seat).cast(SEATS)).drop("wish", "ahead").unionByName(
        waiting.where(~chooses).withColumn("seats", F.lit(None).cast(SEATS)))


def propagate(groups: DataFrame, quotas: list[int]) -> Iterator[DataFrame]:
    """Move groups of linked documents in rounds, and yield those that each round has settled: ``link, n, seats``.

    A group has one seat, the shard that takes all of it. Only one that is larger
    than the room in every shard has several; documents from the last seat's
    ``end`` on go to the next. It fills a shard, so there are no more such groups than shards.
    """
    room, waiting, turn = list(quotas), groups.checkpoint(), 0
    largest = waiting.agg(F.max("n")).first()[0]
    while largest:
        if largest > max(room):
            moved = _part(waiting, room).checkpoint()
            largest = moved.where("seats IS NULL").agg(F.max("n")).first()[0]
        else:
            moved = _move(waiting, room, largest, turn).checkpoint()
            largest = None
            for r in moved.groupBy(F.col("seats")[0]["shard"].alias("shard")).agg(
                    F.sum("n").alias("rows"), F.max("n").alias("largest")).collect():
                if r.shard is None:
                    largest = r.largest
                else:
                    room[r.shard] -= r.rows
        yield moved.where("seats IS NOT NULL").select("link", "n", "seats")
        waiting, turn = moved.where("seats IS NULL").drop("seats"), turn + 1


def _seated(rows: DataFrame, groups: DataFrame, total: int) -> tuple[DataFrame, DataFrame]:
    """The linked documents in their groups' shards, and the documents without a link."""
    large = F.col("n") >= max(2, total * LARGE_SHARE)
    parted = F.size("seats") > 1
    rows = rows.drop("shard")
    # Large groups never meet in one task: their rows stay where they are read.
    known = rows.join(F.broadcast(groups.where(large | parted).select("link", "seats")), "link", "left").checkpoint()
    pieces = running_total(known.where(parted), F.lit(1), ["link"], F.pmod("lot", F.lit(PART_BUCKETS)),
                           [F.col("lot"), F.col("doc_id")], "place")
    seat = F.size(F.filter("seats", lambda s: s["end"] <= F.col("place")))
    pieces = pieces.withColumn("shard", F.element_at("seats", seat + 1)["shard"]).drop("place", "seats")
    shards = groups.where(~(large | parted)).select("link", F.col("seats")[0]["shard"].alias("shard"))
    small = known.where("seats IS NULL").drop("seats").join(shards, "link", "left").checkpoint()
    whole = known.where(F.size("seats") == 1).withColumn("shard", F.col("seats")[0]["shard"]).drop("seats")
    return (pieces.unionByName(whole).unionByName(small.where("shard IS NOT NULL")),
            small.where("shard IS NULL").drop("shard"))


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Assign every row of ``docs`` to a shard: ``doc_id, size, text_crc32, shard, slot``.

    Shards hold equal counts, at most one apart, and ``slot`` numbers their rows
    from 0. ``size`` is the text's bytes plus 8 and ``text_crc32`` its checksum;
    a null text counts as an empty one. Documents with the same text (null and
    empty included) share a shard unless quotas part them, which only a group
    larger than the free room meets. Rows that repeat a ``doc_id`` are placed
    one by one. Reruns over the same rows agree.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text_size().alias("size"), F.crc32(text).alias("text_crc32"),
                       F.xxhash64(text).alias("link"), F.xxhash64("doc_id", text).alias("lot"))
    rows = rows.withColumn("shard", F.pmod("lot", F.lit(shards)).cast("int")).checkpoint()
    total = rows.count()
    quotas = [total // shards + (shard < total % shards) for shard in range(shards)]

    none = rows.where("false").select("link", F.lit(0).cast("bigint").alias("n"), F.lit(None).cast(SEATS).alias("seats"))
    groups = reduce(DataFrame.unionByName, propagate(linked_groups(rows), quotas), none)
    linked, loose = _seated(rows, groups, total)

    order = [F.col("link"), F.col("lot"), F.col("doc_id")]
    kept = running_total(linked.checkpoint(), F.lit(1), ["shard"], _bucket(), order, "slot").checkpoint()

    # The others fill what is left of each quota: the first `gaps[0]` of them shard 0, and so on.
    held = {r.shard: r["count"] for r in kept.groupBy("shard").count().collect()}
    ends, end = [], 0
    for shard, quota_of in enumerate(quotas):
        end += quota_of - held.get(shard, 0)
        ends.append(end)
    turn = running_total(loose.withColumn("all", F.lit(0)), F.lit(1), ["all"], _bucket(), order, "turn")
    limits = F.array(*map(F.lit, ends))
    shard = F.size(F.filter(limits, lambda e: e <= F.col("turn")))
    begin = F.element_at(F.array(*map(F.lit, [0, *ends[:-1]])), F.col("shard") + 1)
    own = F.element_at(F.array(*(F.lit(held.get(s, 0)) for s in range(shards))), F.col("shard") + 1)
    filled = turn.withColumn("shard", shard).withColumn("slot", F.col("turn") - begin + own)
    columns = ["doc_id", "size", "text_crc32", "shard", F.col("slot").cast("bigint").alias("slot")]
    return kept.select(*columns).unionByName(filled.select(*columns))
