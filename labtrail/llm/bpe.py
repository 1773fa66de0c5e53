"""Byte-pair encoding and decoding of whole texts.

Encoding merges the symbols of each piece of text by rank: a priority queue holds
the possible merges, the symbols form a doubly linked list, and queue entries
whose symbols have changed are skipped.  Decoding joins vocabulary strings.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame

from labtrail.llm.text import id_columns, text_or_empty, with_null_ids

# The split of byte-level vocabularies: contractions, then letters, digits or other
# characters with at most one space before them, then white space.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Parts and pieces of text whose ids are remembered, each.  The first ones met are
# kept: frequent ones are among them.
MAX_CACHED = 150_000


def byte_alphabet() -> dict[str, int]:
    """The character that byte-level vocabularies write each byte as.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from 256 on.
    """
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class PartEncoder:
    """Encodes texts part by part and remembers the parts; subclasses say how to encode one.

    ``added`` maps the strings of added tokens to their encoded ids.
    """

    # Parts remembered beyond ``MAX_CACHED``.  They are forgotten together when there are
    # so many, so that rare words of neighbouring texts are encoded once.
    max_recent = 0

    def __init__(self, added: dict[str, int]):
        self.added = {token: i.to_bytes(4, "little") for token, i in added.items()}
        found = "|".join(map(re.escape, sorted(added, key=len, reverse=True)))
        self.split_added = re.compile(f"({found})") if added else None
        self.known: dict[str, bytes] = {}

    def encode_part(self, part: str) -> bytes:
        raise NotImplementedError

    def encode_parts(self, parts: list[str]) -> list[bytes]:
        """Encode each part on its own; subclasses may have a faster way for many."""
        return list(map(self.encode_part, parts))

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        if self.split_added and any(token in text for token in self.added):
            return b"".join(self.added.get(t) or self.encode_plain(t) for t in self.split_added.split(text) if t)
        return self.encode_plain(text)

    def encode_plain(self, text: str) -> bytes:
        """Encode part by part; no piece crosses the space in front of a word, so parts are independent.

        Parts met before are looked up.  Their keys leave out that space.
        """
        if len(" ".join(text.split())) == len(text):
            # All white space is single characters between two others. A line break is a piece of its own
            # and starts a part, too.
            first, *parts = text.replace("\n", " \n").split(" ")
        else:
            first, *rest = re.split(r"(?= \S)", text)
            parts = [p[1:] for p in rest]
        out = list(map(self.known.get, parts))
        if None in out:
            new = list({p for p, found in zip(parts, out) if found is None})
            coded = dict(zip(new, self.encode_parts([p if p[0] == "\n" else " " + p for p in new])))
            out = [coded[p] if found is None else found for p, found in zip(parts, out)]
            if len(self.known) >= MAX_CACHED + self.max_recent:
                while len(self.known) > MAX_CACHED:
                    self.known.popitem()  # the part met last
            if len(self.known) < MAX_CACHED + self.max_recent:
                self.known.update((p, found) for p, found in coded.items() if len(p) <= 64)
        return self.encode_part(first) + b"".join(out)


class BytePairCodec(PartEncoder):
    """Encodes and decodes with a byte-level vocabulary in the ``tokenizers`` JSON format."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        alphabet = byte_alphabet()
        vocab: dict[str, int] = spec["model"]["vocab"]
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        super().__init__(added)
        self.byte_id = [0] * 256
        for char, byte in alphabet.items():
            self.byte_id[byte] = vocab[char]
        self.strings = {i: bytes(alphabet[c] for c in token) for token, i in vocab.items()}
        self.strings.update({i: token.encode() for token, i in added.items()})
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.rules = [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        self.rank_of = {(a, b): rank for rank, (a, b, _) in enumerate(self.rules)}
        self.pieces = regex.compile(PIECES)
        self.known_pieces: dict[str, bytes] = {}

    def merge(self, data: bytes) -> list[int]:
        """The ids of one piece.

        A queue entry is rank * 2**32 + position of the left symbol, so that the
        lowest rank comes first, and of equal ones the leftmost.
        """
        ids = [self.byte_id[b] for b in data]
        rank_of, rules, count = self.rank_of.get, self.rules, len(ids)
        queue = [(r << 32) + i for i, pair in enumerate(zip(ids, ids[1:])) if (r := rank_of(pair)) is not None]
        if not queue:
            return ids
        heapq.heapify(queue)
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        while queue:
            entry = heapq.heappop(queue)
            i = entry & 0xFFFFFFFF
            left, right, merged = rules[entry >> 32]
            j = after[i]
            if ids[i] != left or j >= count or ids[j] != right:
                continue  # stale: one of the two symbols is part of another by now
            ids[i], ids[j] = merged, -1
            after[i] = k = after[j]
            if k < count:
                before[k] = i
                if (r := rank_of((merged, ids[k]))) is not None:
                    heapq.heappush(queue, (r << 32) + i)
            h = before[i]
            if h >= 0 and (r := rank_of((ids[h], merged))) is not None:
                heapq.heappush(queue, (r << 32) + h)
        return [x for x in ids if x >= 0]

    def encode_part(self, part: str) -> bytes:
        out = []
        for piece in self.pieces.findall(part):
            found = self.known_pieces.get(piece)
            if found is None:
                found = np.array(self.merge(piece.encode("utf-8", "replace")), "<u4").tobytes()
                if len(piece) <= 64 and len(self.known_pieces) < MAX_CACHED:
                    self.known_pieces[piece] = found
            out.append(found)
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def codec_of(tokenizer_json: str) -> BytePairCodec:
    """The vocabulary's codec; a Python worker keeps it, with the pieces it knows, from task to task."""
    return BytePairCodec(tokenizer_json)


def encode_texts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` of every document: binary, little-endian unsigned 32-bit.

    ``tokenizer_path`` is a byte-level BPE vocabulary in the ``tokenizers`` JSON
    format, read where the job is started.  Strings of added tokens in a text become
    those tokens; nothing else is added.  A null text counts as empty and has no ids.
    Repeated rows are encoded alike; an empty table gives an empty result.
    """
    vocabulary = read_vocabulary(docs, tokenizer_path)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = codec_of(vocabulary.value)
        for batch in batches:
            yield batch[["doc_id", "no_id"]].assign(ids=[codec.encode(t) for t in batch["text"]])

    texts = docs.select(*id_columns(id_col), text_or_empty(text_col).alias("text"))
    return with_null_ids(texts.mapInPandas(encode, "doc_id long, no_id boolean, ids binary"))


def decode_texts(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with the decoded ``text``; null ids give a null text."""
    vocabulary = read_vocabulary(encoded, tokenizer_path)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = codec_of(vocabulary.value)
        for batch in batches:
            yield batch.assign(text=[None if ids is None else codec.decode(ids) for ids in batch["ids"]])

    rows = encoded.select(*id_columns("doc_id"), "ids")
    return with_null_ids(rows.mapInPandas(decode, "doc_id long, no_id boolean, ids binary, text string"))


def read_vocabulary(frame: DataFrame, path: str):
    """The vocabulary file's text (a few MB), sent to each executor once."""
    with open(path, encoding="utf-8") as file:
        return frame.sparkSession.sparkContext.broadcast(file.read())
