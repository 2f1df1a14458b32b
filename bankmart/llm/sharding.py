"""Sharding by a consistent-hash ring with bounded loads.

Every shard owns many virtual nodes on a ring.  A row's key hashes to a place
on the ring and belongs to the next node clockwise.  No shard takes more than
its even part of all rows: rows that reach a full shard go on clockwise to
the next one with room.  So shards differ by one row at most, and changing
their number moves few rows beyond those that have to move.

The ring is cut into a fixed number of places.  Rows are counted by place;
these counts, bounded by the ring and not by the data, are all that is needed
to say which ranks of each place go to which shard.  A place that holds many
rows, as under a very common key, is split by a hash of the whole row, so that
no task has to rank them all.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PLACE_BITS = 14
NODES_PER_SHARD = 128
BUSY_ROWS = 1_000     # a place is split if it has more rows than this
BUSY_PART = 1_000     # and more than this part of all rows
SPLITS = 256


def ring_nodes(shards: int) -> list[tuple[int, int]]:
    """(place, shard) of every virtual node, clockwise.  A shard's nodes do
    not depend on how many other shards there are."""
    def place(shard: int, node: int) -> int:
        return int.from_bytes(hashlib.sha256(f"{shard}/{node}".encode()).digest()[:8], "big") >> (64 - PLACE_BITS)
    return sorted((place(s, n), s) for s in range(shards) for n in range(NODES_PER_SHARD))


def assign_places(counts: Mapping[tuple[int, int], int], shards: int) -> list[tuple[int, int, int, int, int, int]]:
    """(place, split, first rank, end rank, shard, first slot) for all rows
    counted by place and split.  Rows stay with their own shard while it has room; then the
    others go clockwise to the first shard that has."""
    nodes = ring_nodes(shards)
    starts = [p for p, _ in nodes]
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used = [0] * shards
    parts, homeless = [], []

    def put(place: tuple[int, int], first: int, end: int, shard: int) -> int:
        taken = min(end - first, room[shard] - used[shard])
        if taken:
            parts.append((*place, first, first + taken, shard, used[shard]))
            used[shard] += taken
        return first + taken

    for place in sorted(counts):
        at = bisect_left(starts, place[0]) % len(nodes)
        first = put(place, 0, counts[place], nodes[at][1])
        if first < counts[place]:
            homeless.append((place, first, at))
    for place, first, at in homeless:
        while first < counts[place]:
            at = (at + 1) % len(nodes)
            first = put(place, first, counts[place], nodes[at][1])
    return parts


def placed_rows(docs: DataFrame, key: str) -> tuple[Column, Column, dict[tuple[int, int], int]]:
    """Every row's place on the ring and its split, and the rows counted by
    both.  Only rows that are equal in all columns have to share a split."""
    place = F.shiftrightunsigned(F.xxhash64(key), 64 - PLACE_BITS)
    counts = {(r[0], 0): r[1] for r in docs.select(place.alias("place")).groupBy("place").count().collect()}
    least = max(BUSY_ROWS, sum(counts.values()) // BUSY_PART)
    busy = {p for (p, _), n in counts.items() if n > least}
    if not busy:
        return place, F.lit(0), counts
    # Maps and variants have no hash.
    hashed = [F.col(f"`{f.name}`") for f in docs.schema if not re.search("map<|variant", f.dataType.simpleString())]
    split = F.when(place.isin(busy), F.pmod(F.xxhash64(F.lit(1), *hashed), F.lit(SPLITS)).cast("int")).otherwise(0)
    found = docs.where(place.isin(busy)).groupBy(place.alias("place"), split.alias("split")).count().collect()
    return place, split, {p: n for p, n in counts.items() if p[0] not in busy} | {(r[0], r[1]): r[2] for r in found}


def shard(docs: DataFrame, key: str = "doc_id", shards: int = 8) -> DataFrame:
    """`docs` with `shard` (0 to shards - 1) and `slot`, the row's place
    within its shard, counted from 0 without gaps.  Shards differ by one row
    at most.  Every row gets a shard: NULL keys share one place on the ring,
    and rows that repeat a key are told apart by rank.  Columns of `docs`
    named shard or slot are replaced; all others pass through."""
    docs = docs.drop("shard", "slot")
    place, split, counts = placed_rows(docs, key)
    parts = docs.sparkSession.createDataFrame(
        assign_places(counts, shards), "place long, split int, first long, end long, shard int, slot long")
    free = "_" * (1 + max(map(len, docs.columns)))  # begins no name of `docs`
    ranked = docs.withColumns({f"{free}place": place, f"{free}split": split})
    rank = F.row_number().over(Window.partitionBy(f"{free}place", f"{free}split").orderBy(F.xxhash64(key), key)) - 1
    r, p = ranked.withColumn(f"{free}rank", rank).alias("r"), F.broadcast(parts).alias("p")
    rank = F.col(f"r.{free}rank")
    inside = (rank >= F.col("p.first")) & (rank < F.col("p.end"))
    return (r.join(p, (F.col(f"r.{free}place") == F.col("p.place")) & (F.col(f"r.{free}split") == F.col("p.split")) & inside)
            .select(*[F.col(f"r.`{c}`") for c in docs.columns],
                    F.col("p.shard"), (F.col("p.slot") + rank - F.col("p.first")).alias("slot")))
