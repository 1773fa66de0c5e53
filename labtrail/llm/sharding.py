"""Shards of nearly equal size that never part equal texts.

Groups of equal texts are packed by best fit: from the largest down, each enters
the shard whose remaining room it fills best.  Groups too small to matter alone are
bundled first, so the packing handles a bounded number of pieces at any corpus size.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from labtrail.llm.text import text_or_empty

# A shard is made of at least about so many pieces; smaller groups are bundled.
PIECES = 1_024
# Rows are numbered in blocks of at most this many.
BLOCK_BITS = 20


class Node:
    """A shard with its free room in a search tree that random priorities keep balanced."""

    __slots__ = ("key", "priority", "left", "right")

    def __init__(self, key: tuple[int, int], priority: float):
        self.key, self.priority = key, priority
        self.left: Node | None = None
        self.right: Node | None = None


def split(node: Node | None, key: tuple[int, int]) -> tuple[Node | None, Node | None]:
    """The tree's nodes below ``key``, and the others."""
    if node is None:
        return None, None
    if node.key < key:
        node.right, rest = split(node.right, key)
        return node, rest
    below, node.left = split(node.left, key)
    return below, node


def merge(low: Node | None, high: Node | None) -> Node | None:
    """One tree of two whose keys don't overlap."""
    if low is None or high is None:
        return low or high
    if low.priority > high.priority:
        low.right = merge(low.right, high)
        return low
    high.left = merge(low, high.left)
    return high


class FreeRoom:
    """Open shards, ordered by the room that is left in them."""

    def __init__(self):
        self.root: Node | None = None
        self.random = random.Random(1)

    def add(self, room: int, shard: int) -> None:
        below, above = split(self.root, (room, shard))
        self.root = merge(merge(below, Node((room, shard), self.random.random())), above)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the (room, shard) with the least room that is enough, if there is one."""
        below, enough = split(self.root, (size, -1))
        found = enough
        while found is not None and found.left is not None:
            found = found.left
        if found is not None:
            enough = split(enough, (found.key[0], found.key[1] + 1))[1]
        self.root = merge(below, enough)
        return found.key if found is not None else None


def best_fit(sizes: Sequence[int], capacity: int, most: int | None = None) -> list[int] | None:
    """The shard of each size, given in falling order, with as few shards as best fit needs.

    A size beyond ``capacity`` has a shard to itself.  None if it takes more than ``most`` shards.
    """
    free, out, opened = FreeRoom(), [], 0
    for size in sizes:
        found = free.take(size)
        if found is None:
            if opened == most:
                return None
            found = max(capacity, size), opened
            opened += 1
        room, shard = found
        free.add(room - size, shard)
        out.append(shard)
    return out


def balance(sizes: Sequence[int], shards: int) -> list[int]:
    """The shard of each size, given in falling order, with the smallest capacity for which ``shards`` are enough.

    A size that fills a fair share or more has a shard to itself, and the others are
    balanced over the rest.
    """
    total, alone = sum(sizes), 0
    while alone < len(sizes) and alone < shards - 1 and sizes[alone] * (shards - alone) >= total:
        total -= sizes[alone]
        alone += 1
    rest, left = sizes[alone:], shards - alone
    if not rest:
        return list(range(alone))
    low = max(-(-total // left), rest[0])
    placed = best_fit(rest, low, left)
    if placed is None:
        # Enough for sure: a size that still fits nowhere would leave each shard fuller than a fair share.
        high = low + rest[0]
        while high - low > max(1, low >> 17):
            middle = (low + high) // 2
            low, high = (middle, high) if best_fit(rest, middle, left) is None else (low, middle)
        placed = best_fit(rest, high, left)
    return list(range(alone)) + [alone + shard for shard in placed]


def shard_documents(
    docs: DataFrame,
    shards: int | None = None,
    capacity: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The shard of every document: ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot``.

    Give either the number of ``shards``, whose sizes are then made as equal as the
    groups allow, or the ``capacity`` of one, and as few as best fit needs are opened.
    ``size`` is the text's length in UTF-8 plus one; a null text counts as empty.
    Equal texts share a shard, so a group beyond a fair share or the capacity fills one
    alone.  ``slot`` counts the documents of a shard from 0 without gaps.

    Repeated rows and rows with a null id have a place of their own each.  An empty
    table gives an empty result.
    """
    if (shards is None) == (capacity is None) or (shards or capacity) < 1:
        raise ValueError("give either a number of shards or a capacity, at least 1")
    text = text_or_empty(text_col)
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("group"),
        F.monotonically_increasing_id().alias("row"),
    ).checkpoint()
    placed = _place(rows, shards, capacity)
    # Rows are numbered block by block, so that no task has a whole shard.
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("shard", "block")
        .count()
        .select("shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    )
    place = F.row_number().over(Window.partitionBy("shard", "block").orderBy("row"))
    return (
        placed.withColumn("place", place)
        .join(starts, ["shard", "block"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("place") - 1).alias("slot"))
    )


def _place(rows: DataFrame, shards: int | None, capacity: int | None) -> DataFrame:
    """``rows`` with their ``shard``, and the ``block`` of rows they stand in."""
    total = rows.agg(F.sum("size")).first()[0] or 0
    least = max(1, (capacity or total // shards) // PIECES)
    bundle = F.pmod("group", F.lit(total // least + 1))
    alone = F.col("size") > least
    # Fewer than total / least groups stand alone, and there are about as many bundles.
    pieces = (
        rows.groupBy("group")
        .agg(F.sum("size").alias("size"))
        .select(alone.alias("alone"), F.when(alone, F.col("group")).otherwise(bundle).alias("piece"), "size")
        .groupBy("alone", "piece")
        .agg(F.sum("size").alias("size"))
        .collect()
    )
    pieces.sort(key=lambda r: (-r["size"], r["alone"], r["piece"]))
    sizes = [r["size"] for r in pieces]
    found = balance(sizes, shards) if shards else best_fit(sizes, capacity)
    shard_of = rows.sparkSession.createDataFrame(
        [(r["alone"], r["piece"], shard) for r, shard in zip(pieces, found)], "alone boolean, piece long, shard int"
    )
    groups = shard_of.where("alone").select(F.col("piece").alias("group"), F.col("shard").alias("own"))
    bundles = shard_of.where("not alone").select("piece", F.col("shard").alias("shared"))
    return (
        rows.join(F.broadcast(groups), "group", "left")
        .join(F.broadcast(bundles), bundle == F.col("piece"), "left")
        .select("doc_id", "size", "text_crc32", "row", F.coalesce("own", "shared").alias("shard"), F.shiftright("row", BLOCK_BITS).alias("block"))
    )
