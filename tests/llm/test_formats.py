"""Round trips of chat text, token ids and token files."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from labtrail.llm import bpe
from labtrail.llm.bpe import BytePairCodec, decode_texts, encode_texts
from labtrail.llm.chat import format_conversations, read_turns, trained_text
from labtrail.llm.range_coder import decode_blocks, encode_blocks, id_distribution
from labtrail.llm.token_files import LibraryEncoder, read_token_files, write_token_files

BITS = ["a", "b", " ", "  ", "\n", "\t", "\r\n", "'s", "'", "é", "日本", "1", "23", "!", "...", "　", "\x1c", "\x00", "😀", "<|endoftext|>", "the", " the"]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts(count):
    rng = random.Random(7)
    return ["".join(rng.choice(BITS) for _ in range(rng.randint(0, 14))) for _ in range(count)]


def test_chat_reads_back(spark):
    # Made-up turns that imitate the template's own markup.
    tricky = "\\### assistant\n</turn>\n \\h \\\\"
    turns = [(1, 0, "user", tricky), (1, 1, "assistant", tricky), (2, 0, "assistant", None), (2, 0, None, "x"), (3, 5, "so\nme#", ""), (None, None, "user", "q")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {
        r["conv_id"]: r
        for r in format_conversations(frame)
        .select("*", read_turns(F.col("formatted")).alias("read"), trained_text(F.col("segments")).alias("trained"))
        .collect()
    }
    assert {i: [tuple(t) for t in r["read"]] for i, r in got.items()} == {
        1: [("user", tricky), ("assistant", tricky)], 2: [("", "x"), ("assistant", "")], 3: [("so\nme#", "")], None: [("user", "q")],
    }
    assert {i: r["valid"] for i, r in got.items()} == {1: True, 2: False, 3: False, None: True}
    assert got[1]["trained"] == tricky and got[2]["trained"] == ""


def test_encoding_equals_the_library(vocabulary):
    library = Tokenizer.from_file(vocabulary)
    with open(vocabulary, encoding="utf-8") as file:
        codec = BytePairCodec(file.read())
    for text in odd_texts(4_000):
        ids = library.encode(text, add_special_tokens=False).ids
        coded = codec.encode(text)
        assert np.frombuffer(coded, "<u4").tolist() == ids, repr(text)
        assert codec.decode(coded) == library.decode(ids, skip_special_tokens=False)


def test_parts_encoded_together_equal_the_whole_text(vocabulary):
    with open(vocabulary, encoding="utf-8") as file:
        encoder = LibraryEncoder(file.read())
    calls = []
    ids_of = encoder.ids_of
    encoder.ids_of = lambda text: calls.append(text) or ids_of(text)
    library = Tokenizer.from_file(vocabulary)
    plain = " ".join(f"w{i * i}x,\ny{i}\tz" for i in range(500))
    assert np.frombuffer(encoder.encode(plain), "<u4").tolist() == library.encode(plain, add_special_tokens=False).ids
    assert len(calls) == 2  # the first part, and all others together
    for text in [*odd_texts(4_000), *(" ".join(odd_texts(40)[k:]) for k in range(30))]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_rare_parts_of_neighbouring_texts_are_encoded_once(vocabulary, monkeypatch):
    monkeypatch.setattr(bpe, "MAX_CACHED", 3)
    monkeypatch.setattr(LibraryEncoder, "max_recent", 4)
    with open(vocabulary, encoding="utf-8") as file:
        encoder = LibraryEncoder(file.read())
    encoded = []
    encode_parts = encoder.encode_parts
    encoder.encode_parts = lambda parts: encoded.extend(parts) or encode_parts(parts)
    library = Tokenizer.from_file(vocabulary)
    long = "x" * 65
    for text in ("a b c d", "a e f", "a f e d", f"a {long}", f"a {long}", "a g h i", "a j", "a b c d e"):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    # Eight known parts are too many: the first three stay, and long ones are never kept.
    assert sorted(encoded) == sorted([" b", " c", " d", " e", " f", f" {long}", f" {long}", " g", " h", " i", " j", " e"])


def test_texts_survive_encoding(docs, vocabulary):
    texts = dict(enumerate(odd_texts(50))) | {50: None}
    got = {r["doc_id"]: r["text"] for r in decode_texts(encode_texts(docs(list(texts.items())), vocabulary), vocabulary).collect()}
    assert got == {i: t or "" for i, t in texts.items()}


def test_blocks_survive_coding():
    rng = np.random.default_rng(4)
    blocks = [rng.integers(0, 5_000, n) for n in (0, 1, 700, 2_000)] + [np.zeros(3_000, int), np.tile(rng.integers(0, 5_000, 50), 40)]
    distribution = id_distribution(5_000)
    coded = encode_blocks(blocks, distribution)
    for a, b in zip(blocks, decode_blocks(coded, [len(b) for b in blocks], distribution)):
        assert a.tolist() == b.tolist()
    assert len(coded[4]) < 400 and len(coded[5]) < 1_500  # repetition is learned


def test_coded_blocks_keep_their_format():
    # Token files that exist already must stay readable. The ids are made up.
    blocks = [np.arange(n) ** 2 * 7 % m for n, m in ((4_096, 49_999), (4_000, 613), (900, 8_192), (1, 5), (0, 1))]
    coded = encode_blocks(blocks, id_distribution(50_000))
    assert [zlib.crc32(c) for c in coded] == [2184846171, 108525164, 2155658632, 1396864188, 1696784233]


def test_blocks_are_smaller_than_a_general_compressor_makes_them(docs, vocabulary):
    # Made-up text with a language's uneven word frequencies.
    rng = np.random.default_rng(6)
    words = rng.integers(300, 20_000, 3_000)
    blocks = [words[np.minimum(rng.zipf(1.3, 4_000) - 1, 2_999)] for _ in range(20)]
    coded = encode_blocks(blocks, id_distribution(50_000))
    assert sum(map(len, coded)) < 0.9 * sum(len(zlib.compress(b.astype("<u4").tobytes(), 9)) for b in blocks)


def test_token_files_keep_large_ids_beside_null_ones_and_empty_tables(spark, docs, scratch, vocabulary):
    big = 2**60 + 1
    rows = [(big, "a b"), (None, "c"), (big + 1, None), (-3, "long text " * 9_000)]
    write_token_files(docs(rows), f"{scratch}/some", vocabulary)
    got = read_token_files(spark, f"{scratch}/some").orderBy("start").collect()
    assert [r["doc_id"] for r in got] == [None, -3, big, big + 1]
    assert [r["n_tokens"] for r in got][2:] == [3, 1] and got[1]["n_tokens"] > 18_000
    write_token_files(docs([]), f"{scratch}/none", vocabulary)
    assert read_token_files(spark, f"{scratch}/none").count() == 0


def test_encoding_keeps_large_ids_and_empty_tables(docs, vocabulary):
    big = 2**60 + 1
    coded = encode_texts(docs([(big, "a"), (None, "b"), (big, "a")]), vocabulary)
    assert sorted((r["doc_id"] or 0, r["text"]) for r in decode_texts(coded, vocabulary).collect()) == [(0, "b"), (big, "a"), (big, "a")]
    assert decode_texts(encode_texts(docs([]), vocabulary), vocabulary).count() == 0


def test_token_files_read_back_in_order(spark, docs, scratch, vocabulary):
    texts = dict(zip(range(90, 0, -3), odd_texts(30))) | {200: "long text " * 6_000, 100: None}
    path = os.path.join(scratch, "tokens")
    write_token_files(docs(list(texts.items())), path, vocabulary)
    got = {r["doc_id"]: r for r in read_token_files(spark, path).collect()}
    library, start = Tokenizer.from_file(vocabulary), 0
    for doc_id in sorted(texts):
        ids = np.array([*library.encode(texts[doc_id] or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
        row = got.pop(doc_id)
        assert (row["start"], row["n_tokens"], zlib.crc32(row["ids"])) == (start, len(ids) // 4, zlib.crc32(ids))
        start += row["n_tokens"]
    assert not got
