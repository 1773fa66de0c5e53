"""Compression of token ids by context mixing and range coding, many blocks side by side.

For each id, the ids that last followed the same two ids (order 2) and the same one
(order 1) are predictions; how often each has been right so far mixes them with the
ids counted in the block (order 0).  An id that is new to the block is coded by the
vocabulary's fixed distribution.  The mixture drives a range coder.  All models start
anew in every block, so blocks are decoded independently.

Blocks are coded in lockstep: one step codes the next id of every block, as array
operations over blocks.
"""

from __future__ import annotations

import numpy as np

U = np.uint64
MIX_BITS, ID_BITS = 16, 20
SETTLED, SMALL = U(1 << 48), U(1 << 32)
TABLE_1, TABLE_2 = 2048, 4096
RATE = 4  # an estimate moves by 1/16 of its error
LOWEST, HIGHEST = 64, 64_000
NO_ID = (1 << ID_BITS) - 1
# Places for the ids that are counted in a block; ids that share one push each other out.
FANOUT_BITS, LEVELS = 4, 3
FANOUT, SLOTS = 1 << FANOUT_BITS, 1 << FANOUT_BITS * LEVELS
COUNT_BITS = 13  # a place holds an id and, in its lower bits, the count
# Row k is 1 behind place k.
BEHIND = np.triu(np.ones((FANOUT, FANOUT), np.int16), 1)


def id_distribution(vocabulary: int) -> np.ndarray:
    """Cumulative order-0 frequencies: byte-pair ids are numbered by falling frequency."""
    if vocabulary >= NO_ID // 2:
        raise ValueError(f"a vocabulary may have {NO_ID // 2} ids at most")
    weight = 1.0 / (np.arange(vocabulary) + 200.0)
    counts = 1 + np.floor(weight / weight.sum() * ((1 << ID_BITS) - vocabulary)).astype(np.int64)
    counts[0] += (1 << ID_BITS) - counts.sum()
    return np.concatenate(([0], np.cumsum(counts))).astype(np.uint64)


class Model:
    """The predictions of all blocks; ``mix`` and ``learn`` take the first ``k`` blocks."""

    def __init__(self, blocks: int):
        self.table_1 = np.full(blocks * TABLE_1, NO_ID << 2, np.int32)
        self.table_2 = np.full(blocks * TABLE_2, NO_ID << 2, np.int32)
        # How likely each prediction is right, by how often it was confirmed.
        self.right_1, self.right_2 = (np.tile(np.array([6_000, 20_000, 35_000, 48_000]), blocks) for _ in range(2))
        self.row = np.arange(blocks)
        self.last, self.before = np.zeros(blocks, np.int64), np.zeros(blocks, np.int64)

    def mix(self, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The two predicted ids and their shares of 2**16."""
        row, last, before = self.row[:k], self.last[:k], self.before[:k]
        self.at_1 = row * TABLE_1 + (last * 40_503 >> 5 & TABLE_1 - 1)
        self.at_2 = row * TABLE_2 + (last * 40_503 + before * 60_493 >> 4 & TABLE_2 - 1)
        self.found_1, self.found_2 = self.table_1[self.at_1], self.table_2[self.at_2]
        self.sure_1, self.sure_2 = row * 4 + (self.found_1 & 3), row * 4 + (self.found_2 & 3)
        share_2 = self.right_2[self.sure_2]
        share_1 = ((1 << MIX_BITS) - share_2) * self.right_1[self.sure_1] >> MIX_BITS
        return self.found_1 >> 2, self.found_2 >> 2, share_1, share_2

    def learn(self, k: int, ids: np.ndarray) -> None:
        for table, at, found, right, sure in (
            (self.table_1, self.at_1, self.found_1, self.right_1, self.sure_1),
            (self.table_2, self.at_2, self.found_2, self.right_2, self.sure_2),
        ):
            hit = found >> 2 == ids
            table[at] = np.where(hit, found + ((found & 3) < 3), ids << 2)
            now = right[sure]
            right[sure] = np.minimum(np.maximum(now + ((hit << MIX_BITS) - now >> RATE), LOWEST), HIGHEST)
        self.before[:k] = self.last[:k]
        self.last[:k] = ids


class Counts:
    """How often each id was coded at order 0 so far, for all blocks; a new id gets the weight of those seen.

    ``levels`` hold running sums in a tree of ``FANOUT`` branches, the places last: an id's
    start is the sum of one number of each level, and a value is found by one comparison with each.
    """

    def __init__(self, blocks: int):
        self.places = np.full(blocks * SLOTS, NO_ID >> 1 << COUNT_BITS, np.uint32)
        self.levels = [np.zeros((blocks * FANOUT**level, FANOUT), np.int16) for level in range(LEVELS)]
        self.seen, self.kinds = np.zeros(blocks, np.int64), np.ones(blocks, np.int64)

    def total(self, rows: np.ndarray) -> np.ndarray:
        return self.seen[rows] + self.kinds[rows]

    def find(self, rows: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which ids are known, and the start and share of each in ``total``."""
        at = rows * SLOTS + (ids & SLOTS - 1)
        place = self.places[at].astype(np.int64)
        known = place >> COUNT_BITS == ids
        start = np.zeros(len(rows), np.int64)
        for level in reversed(self.levels):
            start += level.reshape(-1)[at]
            at >>= FANOUT_BITS
        return known, np.where(known, start, self.seen[rows]), np.where(known, place & (1 << COUNT_BITS) - 1, self.kinds[rows])

    def look_up(self, rows: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids whose shares hold ``value``, NO_ID for new ones, and the start and share of each."""
        seen = self.seen[rows]
        new = value >= seen
        left, at = value.astype(np.int16), rows
        for level in self.levels:
            behind = level.take(at, axis=0) <= left[:, None]
            at = (at << FANOUT_BITS) + np.bitwise_count(np.packbits(behind).view(np.uint16)) - 1
            left -= level.reshape(-1)[at]
        place = self.places[at].astype(np.int64)
        share = np.where(new, self.kinds[rows], place & (1 << COUNT_BITS) - 1)
        return np.where(new, NO_ID, place >> COUNT_BITS), np.where(new, seen, value - left), share

    def add(self, rows: np.ndarray, ids: np.ndarray) -> None:
        at = rows * SLOTS + (ids & SLOTS - 1)
        place = self.places[at].astype(np.int64)
        self.kinds[rows] += place >> COUNT_BITS != ids
        self.places[at] = (ids << COUNT_BITS) + (place & (1 << COUNT_BITS) - 1) + 1
        self.seen[rows] += 1
        for level in reversed(self.levels):
            branch, at = at & FANOUT - 1, at >> FANOUT_BITS
            level[at] = level.take(at, axis=0) + BEHIND.take(branch, axis=0)


def encode_blocks(blocks: list[np.ndarray], distribution: np.ndarray) -> list[bytes]:
    """Code each array of ids; ``decode_blocks`` needs their lengths."""
    order = sorted(range(len(blocks)), key=lambda i: -len(blocks[i]))
    length = np.array([len(blocks[i]) for i in order])
    steps, count = int(length.max(initial=0)), len(blocks)
    if steps >> COUNT_BITS:
        raise ValueError(f"a block may have {(1 << COUNT_BITS) - 1} ids at most")
    ids = np.zeros((steps, count), np.int32)
    for k, i in enumerate(order):
        ids[: length[k], k] = blocks[i]
    active = np.searchsorted(-length, -np.arange(steps), "left")  # blocks longer than each step
    model, counts = Model(count), Counts(count)
    low, width = np.zeros(count, U), np.full(count, np.iinfo(U).max, U)
    words, used = np.zeros((count, 3 * steps + 8), np.uint16), np.zeros(count, np.int64)

    def narrow(rows, start, share, unit):
        a, w = low[rows] + start.astype(U) * unit, share.astype(U) * unit
        low[rows], width[rows] = a, w
        while len(rows):
            settled = (a ^ (a + w)) < SETTLED
            out = np.flatnonzero(settled | (w < SMALL))
            rows, a, w, settled = rows[out], a[out], w[out], settled[out]
            if len(rows):
                w = np.where(settled, w, (~a + U(1)) & (SMALL - U(1)))
                words[rows, used[rows]] = a >> U(48)
                used[rows] += 1
                a, w = a << U(16), w << U(16)
                low[rows], width[rows] = a, w

    for step in range(steps):
        k = int(active[step])
        now = ids[step, :k].astype(np.int64)
        id_1, id_2, share_1, share_2 = model.mix(k)
        is_2 = now == id_2
        is_1 = (now == id_1) & ~is_2
        start = np.where(is_2, 0, np.where(is_1, share_2, share_2 + share_1))
        share = np.where(is_2, share_2, np.where(is_1, share_1, (1 << MIX_BITS) - share_1 - share_2))
        narrow(model.row[:k], start, share, width[:k] >> U(MIX_BITS))
        other = np.flatnonzero(~(is_1 | is_2))
        known, start, share = counts.find(other, now[other])
        narrow(other, start, share, width[other] // counts.total(other).astype(U))
        new = other[~known]
        first = distribution[now[new]]
        narrow(new, first, distribution[now[new] + 1] - first, width[new] >> U(ID_BITS))
        counts.add(other, now[other])
        model.learn(k, now)
    for _ in range(4):
        words[np.arange(count), used] = low >> U(48)
        used += 1
        low <<= U(16)
    out = [b""] * count
    for k, i in enumerate(order):
        out[i] = words[k, : used[k]].astype("<u2").tobytes()
    return out


def decode_blocks(coded: list[bytes], lengths: list[int], distribution: np.ndarray) -> list[np.ndarray]:
    order = sorted(range(len(coded)), key=lambda i: -lengths[i])
    length = np.array([lengths[i] for i in order])
    steps, count = int(length.max(initial=0)), len(coded)
    words = np.zeros((count, max(map(len, coded), default=0) // 2 + 8), np.uint16)
    for k, i in enumerate(order):
        words[k, : len(coded[i]) // 2] = np.frombuffer(coded[i], "<u2")
    active = np.searchsorted(-length, -np.arange(steps), "left")
    model, counts = Model(count), Counts(count)
    low, width = np.zeros(count, U), np.full(count, np.iinfo(U).max, U)
    code, used = np.zeros(count, U), np.full(count, 4)
    for k in range(4):
        code = code << U(16) | words[:, k]
    ids = np.zeros((steps, count), np.int32)

    def narrow(rows, start, share, unit):
        a, w = low[rows] + start.astype(U) * unit, share.astype(U) * unit
        low[rows], width[rows] = a, w
        while len(rows):
            settled = (a ^ (a + w)) < SETTLED
            out = np.flatnonzero(settled | (w < SMALL))
            rows, a, w, settled = rows[out], a[out], w[out], settled[out]
            if len(rows):
                w = np.where(settled, w, (~a + U(1)) & (SMALL - U(1)))
                code[rows] = code[rows] << U(16) | words[rows, used[rows]]
                used[rows] += 1
                a, w = a << U(16), w << U(16)
                low[rows], width[rows] = a, w

    for step in range(steps):
        k = int(active[step])
        id_1, id_2, share_1, share_2 = model.mix(k)
        value = ((code[:k] - low[:k]) // (width[:k] >> U(MIX_BITS))).astype(np.int64)
        is_2 = value < share_2
        is_1 = (value < share_2 + share_1) & ~is_2
        start = np.where(is_2, 0, np.where(is_1, share_2, share_2 + share_1))
        share = np.where(is_2, share_2, np.where(is_1, share_1, (1 << MIX_BITS) - share_1 - share_2))
        narrow(model.row[:k], start, share, width[:k] >> U(MIX_BITS))
        now = np.where(is_2, id_2, id_1)
        other = np.flatnonzero(~(is_1 | is_2))
        unit = width[other] // counts.total(other).astype(U)
        found, start, share = counts.look_up(other, ((code[other] - low[other]) // unit).astype(np.int64))
        narrow(other, start, share, unit)
        new = other[found == NO_ID]
        value = (code[new] - low[new]) // (width[new] >> U(ID_BITS))
        found[found == NO_ID] = ids_new = np.searchsorted(distribution, value, "right") - 1
        first = distribution[ids_new]
        narrow(new, first, distribution[ids_new + 1] - first, width[new] >> U(ID_BITS))
        now[other] = found
        counts.add(other, found)
        ids[step, :k] = now
        model.learn(k, now)
    out: list[np.ndarray] = [np.empty(0, np.int64)] * count
    for k, i in enumerate(order):
        out[i] = ids[: length[k], k].copy()
    return out
