"""Exact, near and line deduplication against brute force on small made-up texts."""

import hashlib
import random

import numpy as np
import pytest

from labtrail.llm import near_dedup
from labtrail.llm.components import connected_components
from labtrail.llm.exact_dedup import exact_duplicates
from labtrail.llm.line_dedup import drop_repeated_lines
from labtrail.llm.near_dedup import REGISTERS, likely_similarity, near_duplicates, registers

WORDS = [a + b for a in "bdfgklmnprst" for b in ("a", "el", "ior", "um", "est")]


def words(rng, n):
    return [rng.choice(WORDS) for _ in range(n)]


def rows_of(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_equal_texts_keep_the_largest_id(docs):
    long = "A sentence that is repeated. " * 2_000
    got = rows_of(exact_duplicates(docs([(1, "Abc é"), (2, "aBC é"), (3, "abc É"), (4, None), (5, ""), (6, long), (9, long.upper())])))
    assert {i: (r["keep_id"], r["group_size"], r["kept"]) for i, r in got.items()} == {
        1: (2, 2, False), 2: (2, 2, True), 3: (3, 1, True), 4: (5, 2, False), 5: (5, 2, True), 6: (9, 2, False), 9: (9, 2, True),
    }
    assert got[1]["text_sha256"] == hashlib.sha256("abc é".encode()).hexdigest()
    assert got[6]["n_chunks"] > 10


def test_empty_tables_give_empty_results(docs):
    none = docs([])
    for result in (exact_duplicates(none), near_duplicates(none), drop_repeated_lines(none)):
        assert result.count() == 0


def test_components_of_a_path_and_a_star(spark):
    path = [(k, k + 1) for k in range(40)]
    star = [(100, k) for k in range(101, 160)] + [(7, 7), (None, 3)]
    got = dict(connected_components(spark.createDataFrame(path + star, "a long, b long")).collect())
    assert got == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 160)}


def test_equal_texts_equal_brute_force(docs):
    """Random letters, cases and accents, short and long, against plain grouping."""
    rng = random.Random(11)
    texts = ["".join(rng.choices("aAbÉé\n", k=rng.randint(0, 3))) * rng.choice([1, 1, 3_000]) for _ in range(300)] + [None]
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault((t or "").translate(lower), []).append(i)
    got = rows_of(exact_duplicates(docs(list(enumerate(texts)))))
    for key, members in groups.items():
        for i in members:
            assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (max(members), len(members), i == max(members))


def test_rows_without_an_id_join_no_group_of_near_duplicates(docs):
    big = 2**60 + 1
    got = near_duplicates(docs([(None, "one two three"), (big, "one two three"), (big + 2, "one two three")])).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in got) == [(0, 0, True), (big, big, True), (big + 2, big, False)]


@pytest.mark.parametrize("size, threshold, block", [(5, 80, 1_500), (3, 85, 3)])
def test_near_duplicates_equal_brute_force(docs, monkeypatch, size, threshold, block):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCS", block)
    rng = random.Random(5)
    texts = []
    for base in range(12):
        original = words(rng, rng.randint(3, 150))
        for _ in range(8):
            copy = list(original)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            texts.append(" ".join(copy))
    texts += [None, "", " \n", "one", "One", "one two", texts[0]]
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set())
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= threshold * len(a | b):
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    got = rows_of(near_duplicates(docs(list(enumerate(texts))), size, threshold))
    assert [got[i]["component_id"] for i in range(len(texts))] == component
    assert [got[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]


def test_joint_likelihood_is_highest_at_the_estimate():
    rng = np.random.default_rng(1)
    common, a, b = (rng.integers(0, 2**63, n, dtype=np.uint64) for n in (3_000, 600, 300))
    x, y = registers(np.concatenate((common, a))), registers(np.concatenate((common, b)))
    above, below = int((x > y).sum()), int((x < y).sum())
    n, m = np.array([3_600.0]), np.array([3_300.0])
    u, v = n / (n + m), m / (n + m)
    grid = np.linspace(0.01, float(min(u / v, v / u)[0]) - 1e-6, 5_000)
    likelihood = above * np.log(u - v * grid) + below * np.log(v - u * grid) + (REGISTERS - above - below) * np.log(grid)
    estimate = likely_similarity(np.array([above]), np.array([below]), n, m)[0]
    assert abs(estimate - grid[likelihood.argmax()]) < 1e-3
    assert abs(estimate - 3_000 / 3_900) < 0.2


def test_equal_lines_and_long_ones_one_edit_apart_go(docs):
    line = "The committee met on the third day of spring."
    texts = {
        1: f"{line}\nshort\n{line}",
        2: f"{line[:7]}X{line[7:]}\nshort\nAn entirely different sentence stands here.",
        3: f"{line[:-1]}\n{line.replace('third', 'tXird')}\n{line.replace('third', 'tXiXd')}",
        4: None,
    }
    got = rows_of(drop_repeated_lines(docs(list(texts.items()))))
    # The last line of document 3 is one edit from the line before it, which goes as well.
    assert {i: r["dropped"] for i, r in got.items()} == {1: [2], 2: [0, 1], 3: [0, 1, 2], 4: []}
    assert got[2]["text"] == "An entirely different sentence stands here."


def test_short_lines_go_only_if_equal_and_blank_ones_stay(docs):
    texts = ["Share this\n\n1.\n \nx\n\u00a0", "Share thin\n\n2.\n \nx\nShare this\n\u00a0", "1.\nab\nabc\n\nx\nab"]
    got = rows_of(drop_repeated_lines(docs(list(enumerate(texts)))))
    assert {i: r["dropped"] for i, r in got.items()} == {0: [], 1: [4, 5], 2: [0, 4, 5]}


def test_lines_of_documents_with_very_large_ids_and_many_lines(docs):
    line = "The committee met on the third day of spring."
    rows = [(2**62, f"x{line}\n{line}"), (2**62 + 1, f"a\n{line}"), (-(2**62), line), (None, line)]
    got = rows_of(drop_repeated_lines(docs(rows)))
    assert {i: r["dropped"] for i, r in got.items()} == {-(2**62): [], 2**62: [0, 1], 2**62 + 1: [1], None: []}
    many = rows_of(drop_repeated_lines(docs([(1, "\n" * 9_000_000 + line), (2, "first\nsecond")])))
    assert many[2]["dropped"] == [] and many[1]["dropped"] == []


def test_every_line_one_edit_from_an_earlier_one_goes(docs):
    """Random edits of made-up lines against a plain comparison of all pairs."""
    rng = random.Random(7)
    lines = []
    for _ in range(25):
        base = "".join(rng.choices("aab é", k=rng.randint(20, 70)))
        lines.append(base)
        for _ in range(4):
            at = rng.randrange(len(base))
            lines.append(base[:at] + rng.choice(["", "b", "a" + base[at], "xy"]) + base[at + 1 :])
    rng.shuffle(lines)

    def near(a, b):
        if abs(len(a) - len(b)) > 1:
            return False
        short, long = sorted((a, b), key=len)
        same = next((i for i, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
        return short[same + (len(a) == len(b)) :] == long[same + 1 :]

    expected = [
        i for i, line in enumerate(lines)
        if len(line) >= 20 and any(len(x) >= 20 and near(x, line) for x in lines[:i])
    ]
    assert drop_repeated_lines(docs([(1, "\n".join(lines))])).first()["dropped"] == expected
