"""Fill-in-the-middle texts: plain string slicing and exact restoration."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from labtrail.llm.fill_in_middle import Markers, fill_in_middle, put_back, rearrange, restore_texts, rotate


def expected(doc_id, text, percent):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    if not text or "<P>" in text or h[2] % 100 >= percent:
        return len(lines), "plain", None, None, text
    first, second = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(lines[a:b]) for a, b in ((0, first), (first, second), (second, None)))
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("percent", [100, 60])
def test_texts_equal_string_slicing_and_are_restored(docs, percent):
    rng = random.Random(8)
    texts = ["".join(rng.choices("ab é\n\n\r漢<P", k=rng.randint(0, 60))) for _ in range(150)]
    texts += ["", "\n", "\n\n\n", "no line feed", "a <P> inside\nof a text\n", "<", "P>\n<S", "x\n" * 50_000, "x\n" * 50_000]
    rows = list(enumerate(texts)) + [(3, texts[3])]
    clashing = docs(rows).withColumns({c: F.lit("x") for c in ("row", "h1", "n", "form", "output")})
    got = restore_texts(fill_in_middle(clashing, percent=percent)).collect()
    assert len(got) == len(rows)
    for r in got:
        text = texts[r["doc_id"]]
        assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == expected(r["doc_id"], text, percent)
        assert r["text"] == text


def test_null_texts_null_ids_and_empty_tables(docs):
    big = 2**60 + 1
    got = restore_texts(fill_in_middle(docs([(None, "a\nb\n"), (big, None), (None, "a\nb\n")]))).collect()
    assert sorted((r["doc_id"] or 0, r["text"], r["form"] == "plain") for r in got) == [(0, "a\nb\n", False)] * 2 + [(big, "", True)]
    assert restore_texts(fill_in_middle(docs([]))).count() == 0


def test_rotation_swaps_two_blocks():
    data = bytearray(b"..abcDE..")
    rotate(data, 2, 5, 7)
    assert data == b"..DEabc.."


def test_other_markers(docs):
    markers = Markers("[pre]", "{suf}", "|mid|"[:-1])
    for form in ("psm", "spm"):
        for first, second in ((0, 0), (0, 4), (2, 3), (4, 4)):
            text = b"p[{|"
            assert put_back(rearrange(text, first, second, form, markers.encoded()), form, markers.encoded()) == text
    for wrong in (("<P>", "<P>", "<M>"), ("aba", "<S>", "<M>"), ("", "<S>", "<M>"), ("P", "<P>", "<M>")):
        with pytest.raises(ValueError):
            Markers(*wrong)
