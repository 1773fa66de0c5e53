"""Packing of equal texts into shards, against brute force on small made-up sizes and documents."""

import itertools
import random
import zlib

import pytest
from pyspark.sql import functions as F

from labtrail.llm.sharding import FreeRoom, balance, best_fit, shard_documents


def test_free_room_gives_the_tightest_shard_as_a_plain_search_does():
    rng = random.Random(3)
    free, plain = FreeRoom(), []
    for shard in range(400):
        free.add(room := rng.randrange(60), shard)
        plain.append((room, shard))
        if shard % 3:
            size = rng.randrange(70)
            expected = min((x for x in plain if x[0] >= size), default=None)
            assert free.take(size) == expected
            if expected:
                plain.remove(expected)


def test_best_fit_opens_a_shard_only_when_nothing_fits():
    assert best_fit([7, 6, 4, 3, 3, 1], 10) == [0, 1, 1, 0, 2, 2]
    assert best_fit([12, 5], 10) == [0, 1]
    assert best_fit([6, 6, 6], 10, most=2) is None
    assert best_fit([], 10) == []


def test_balanced_shards_are_near_the_best_split_of_all():
    rng = random.Random(4)
    for _ in range(30):
        sizes = sorted((rng.randint(1, 40) for _ in range(7)), reverse=True)
        found = balance(sizes, 3)
        largest = max(sum(s for s, k in zip(sizes, found) if k == shard) for shard in range(3))
        best = min(max(sum(s for s, k in zip(sizes, way) if k == shard) for shard in range(3)) for way in itertools.product(range(3), repeat=7))
        assert best <= largest <= best * 11 / 9 + 1
    # A size of more than a fair share stands alone, and the rest is shared evenly.
    assert balance([100, 5, 5, 5, 5], 3) == [0, 1, 1, 2, 2]
    assert balance([3, 2], 4) == [0, 1]


def test_equal_texts_stay_together_and_slots_have_no_gaps(docs):
    rng = random.Random(6)
    texts = ["é" * rng.randint(1, 300) + str(k) for k in range(150)]
    rows = list(enumerate(texts + texts[:40] + [None, "", "same"] + ["same"] * 60 + ["x" * 3_000]))
    rows += [(None, "no id"), (None, "no id"), (5, texts[5])]
    clashing = docs(rows).withColumns({c: F.lit("x") for c in ("size", "shard", "row", "group", "piece", "slot")})
    got = shard_documents(clashing, shards=4).collect()
    key = [(r["doc_id"] is None, r["doc_id"] or 0, r["size"], r["text_crc32"]) for r in got]
    assert sorted(key) == sorted((i is None, i or 0, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows)
    shards = {}
    for r in got:
        shards.setdefault(r["shard"], []).append(r)
    assert sorted(shards) == [0, 1, 2, 3]
    assert all(sorted(r["slot"] for r in rs) == list(range(len(rs))) for rs in shards.values())
    total = [sum(r["size"] for r in rs) for rs in shards.values()]
    assert max(total) - min(total) < 100
    of_text = {}
    for r in got:
        of_text.setdefault(r["text_crc32"], set()).add(r["shard"])
    assert all(len(found) == 1 for found in of_text.values())


def test_fixed_capacity_and_empty_tables(docs):
    got = shard_documents(docs([(k, "x" * 9 + str(k % 10)) for k in range(10)]), capacity=33).collect()
    assert [sum(r["shard"] == s for r in got) for s in range(4)] == [3, 3, 3, 1]
    assert shard_documents(docs([]), shards=8).count() == 0
    with pytest.raises(ValueError):
        shard_documents(docs([]), shards=2, capacity=3)
