"""Deal documents into shards with a consistent-hash ring and bounded loads."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffline.llm.spread import with_total_before

#: Points of the ring for each shard.
VIRTUAL_NODES = 64
#: The ring is cut into this many equal arcs; keys of an arc start at the same virtual node.
ARCS = 4096


def ring_owners(shards: int) -> list[int]:
    """The shard of the first virtual node at or after the start of each arc, going clockwise."""
    points = sorted((float(x), s) for s in range(shards) for x in np.random.default_rng([s, 7]).random(VIRTUAL_NODES))
    places = [x for x, _ in points]
    return [points[bisect_left(places, a / ARCS) % len(points)][1] for a in range(ARCS)]


def fill_ring(counts: dict[int, int], shards: int, slack: float = 0.0) -> list[tuple[int, int, int, int, int]]:
    """Plan which run of each arc's keys goes where: ``(arc, first, after, shard, slot of the first)``.

    Arcs offer their keys in ring order. A shard takes them until it holds its share
    of all keys, times 1 + ``slack``; the rest goes on clockwise to the next shard with
    room. Without slack the shares add up to all keys, so counts differ by one at most.
    """
    total, owners = sum(counts.values()), ring_owners(shards)
    room = [int((total // shards + (s < total % shards)) * (1 + slack)) for s in range(shards)]
    held, plan = Counter(), []
    for arc in sorted(counts):
        first, at = 0, arc
        while first < counts[arc]:
            shard = owners[at % ARCS]
            take = min(room[shard] - held[shard], counts[arc] - first)
            if take > 0:
                plan.append((arc, first, first + take, shard, held[shard]))
                held[shard] += take
                first += take
            at += 1
    return plan


def text_key(text: str = "text") -> Column:
    """A place on the ring for each text; null is as good as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def shard_documents(docs: DataFrame, shards: int = 24, slack: float = 0.0) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard) to every row of ``docs``.

    The column ``key``, a hash, places a row on the ring. With ``text_key`` equal texts
    meet in one shard until it is full and then continue in the next. Only the number
    of keys on each of the ring's arcs reaches the driver. Each row finds its rank in its arc by running sums
    that split an arc by ``doc_id``, so a text that a third of all rows share is no
    large group. Repeated rows take a slot each; an empty table gives no rows.
    """
    place = F.coalesce("key", F.lit(0).cast("long"))
    keyed = docs.withColumn("_arc", F.pmod(place, F.lit(ARCS)).cast("int")).withColumn("_one", F.lit(1).cast("long"))
    keyed = keyed.withColumn("_fine", F.pmod(F.shiftright(place, 32), F.lit(256))).withColumn("_salt", F.pmod(F.xxhash64("doc_id"), F.lit(1024)))
    counts = {r["_arc"]: r["count"] for r in keyed.groupBy("_arc").count().collect()}
    plan = fill_ring(counts, shards, slack)
    runs = docs.sparkSession.createDataFrame(plan or [(-1, 0, 0, 0, 0)], "_arc int, _first long, _after long, shard int, _slot long")
    ranked = with_total_before(keyed, ["_arc"], ["_fine", "_salt"], ["doc_id"], "_one", "_rank")
    rank = F.col("_rank")
    placed = ranked.join(F.broadcast(runs), "_arc").where((rank >= F.col("_first")) & (rank < F.col("_after")))
    return placed.withColumn("slot", F.col("_slot") + rank - F.col("_first")).select(*docs.columns, "shard", "slot")
