"""Removal of repeated lines that differ by at most one character.

Every line emits its deletion neighbourhood, all texts it becomes by losing one
character, as hashes.  Lines that share one are one edit apart.  Keys that cover the
line but for one segment tell beforehand which lines can have a partner, and in which
segment the edit is, so that only characters of that segment are left out.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from labtrail.llm.text import broadcast_if_small, text_or_empty
from labtrail.session import shared_dir

# In shorter lines (numbers, list marks) one character makes a difference: only equal ones repeat.
MIN_CHARS = 20
MAX_BROADCAST_ROWS = 1_000_000

# Deleted characters whose keys are built at a time.
KEYS_AT_ONCE = 500_000


@dataclass(frozen=True)
class Positions:
    """A line's place in the corpus as one number: doc_id * ``lines`` + line number, of SQL type ``kind``."""

    lines: int
    kind: str

    @classmethod
    def of(cls, docs: DataFrame) -> Positions:
        """Wide enough for the longest document and all ids: a long if it can hold them, else a decimal."""
        breaks = F.length("text") - F.length(F.translate("text", "\n", ""))
        most, low, high = docs.agg(F.max(breaks), F.min("doc_id"), F.max("doc_id")).first()
        lines = (most or 0) + 1
        fits = (max(abs(low or 0), abs(high or 0)) + 1) * lines < 2**63
        return cls(lines, "long" if fits else "decimal(38,0)")

    def pack(self, doc_id: str, line_no: str) -> Column:
        return (F.col(doc_id).cast(self.kind) * F.lit(self.lines) + F.col(line_no)).cast(self.kind)

    def unpack(self, at: str) -> tuple[Column, Column]:
        """The document and the line number."""
        line_no = F.expr(f"pmod({at}, {self.lines})")
        return F.expr(f"({at} - pmod({at}, {self.lines})) div {self.lines}").cast("long"), line_no.cast("int")


def lines_of(docs: DataFrame, min_chars: int, positions: Positions) -> DataFrame:
    """``at`` (position in the corpus), ``id`` (digest) and ``line`` of every line but short blank ones."""
    return (
        docs.where("doc_id is not null")
        .select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .where((F.length("line") >= min_chars) | F.col("line").rlike(r"(?U)\S"))
        .select(positions.pack("doc_id", "line_no").alias("at"), F.unhex(F.md5("line")).alias("id"), "line")
    )


def with_segment_keys(lines: DataFrame, min_chars: int) -> DataFrame:
    """``lines`` with ``keys``: hashes of the line without one segment, for every segment.

    Two lines one edit apart share a key.  Segments are a quarter to half of the
    line.  A line also counts as one character shorter, to meet the lines that lack
    a character of it.  Lines under ``min_chars`` characters have no keys.
    """

    def segment(length: Column) -> Column:
        return F.pow(F.lit(2), F.length(F.bin(length)) - 2).cast("int")

    def keys(length: Column, size: Column) -> Column:
        def key(s: Column) -> Column:
            behind = F.greatest(length - (s + 1) * size, F.lit(0))
            line = F.col("line")
            return F.xxhash64(s, length, line.substr(F.lit(1), s * size), line.substr(F.col("chars") - behind + 1, behind))

        return F.transform(F.sequence(F.lit(0), F.ceil(length / size).cast("int") - 1), key)

    # Lengths are columns of their own, so that they are not counted again for every segment.
    chars = F.col("chars")
    return (
        lines.withColumn("chars", F.length("line"))
        .withColumns({"size": segment(F.greatest(chars, F.lit(3))), "size_less": segment(F.greatest(chars - 1, F.lit(2)))})
        .withColumn(
            "keys",
            F.when(chars >= min_chars, F.concat(keys(chars, F.col("size")), keys(chars - 1, F.col("size_less"))))
            .otherwise(F.array().cast("array<long>")),
        )
        .drop("chars", "size", "size_less")
    )


def deletion_neighbourhood(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keys of each line (``at``, ``line``, ``segments``): ``key``, ``part``.

    Part 0 keys name the text without one character and its position, so that lines
    which share one differ by a replaced character.  For a missing character, part 1
    is the whole line and part 2 the line without one character.  Bit k of
    ``segments`` is set if another line may have the k-th segment key.
    """
    for batch in batches:
        ready, size = [], 0
        for at, line, segments in zip(batch["at"], batch["line"], batch["segments"]):
            keys, parts = _deletion_keys(line, segments)
            ready.append((keys, parts, np.full(len(keys), at)))
            size += len(keys)
            if size >= KEYS_AT_ONCE:
                yield _frame(ready)
                ready, size = [], 0
        if ready:
            yield _frame(ready)


def _frame(ready: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pd.DataFrame:
    key, part, at = (np.concatenate(x) for x in zip(*ready))
    return pd.DataFrame({"key": key, "part": part, "at": at})


def _places(chars: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Which characters may be replaced in another line, and which may be missing there."""
    replaced, missing = np.zeros(chars, bool), np.zeros(chars, bool)
    first = 0
    for places, length in ((replaced, chars), (missing, chars - 1)):
        size = 1 << length.bit_length() - 2
        count = -(-length // size)
        for s in range(count):
            if segments >> first + s & 1:
                places[s * size : (s + 1) * size + chars - length] = True
        first += count
    return replaced, missing


def _deletion_keys(line: str, segments: int) -> tuple[np.ndarray, np.ndarray]:
    codes = np.frombuffer(line.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
    n, none = len(codes), np.zeros(1, np.uint64)
    powers = np.full(n, 0x9E3779B97F4A7C15, np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    # A polynomial hash: the characters before each one, and those after it moved up by one.
    before = np.concatenate((none, np.cumsum(codes * powers)))
    after = np.concatenate((np.cumsum((codes[1:] * powers[:-1])[::-1])[::-1], none))
    without = before[:-1] + after
    replaced = (without ^ (without >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + np.arange(n, dtype=np.uint64)
    may_replace, may_miss = _places(n, segments)
    replaced = replaced[may_replace]
    whole = before[-1:] if len(replaced) else none[:0]
    # Leaving out any of a run of equal characters gives the same text.
    same = np.concatenate(([False], (codes[1:] == codes[:-1]) & may_miss[:-1]))
    shorter = without[may_miss & ~same]
    keys = np.concatenate((replaced, whole, shorter)).view(np.int64)
    return keys, np.repeat(np.array([0, 1, 2], np.int32), [len(replaced), len(whole), len(shorter)])


def repeated_lines(docs: DataFrame, positions: Positions, min_chars: int = MIN_CHARS) -> DataFrame:
    """Lines with an earlier equal or nearly equal one: ``at``, ``earlier``.

    ``docs`` has ``doc_id`` and ``text``.  Both columns are positions in the corpus.
    Lines are compared as they are, by characters.
    """
    if min_chars < 3:
        raise ValueError("min_chars must be 3 or more")
    lines = lines_of(docs, min_chars, positions)
    # Written as a table: it takes half the space of a checkpoint.
    path = shared_dir(docs.sparkSession, f"lines-{uuid.uuid4().hex}")
    with_segment_keys(lines, min_chars).groupBy("id", "keys").agg(F.min("at").alias("at"), F.count("*").alias("copies")).write.parquet(path)
    distinct = docs.sparkSession.read.parquet(path)
    keys = distinct.select("at", F.posexplode("keys").alias("segment", "key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    near = keys.join(shared, "key", "left_semi").groupBy("at").agg(F.expr("bit_or(shiftleft(1, segment))").alias("segments"))
    candidates = lines.select("at", "line").join(broadcast_if_small(near.checkpoint(), MAX_BROADCAST_ROWS), "at").checkpoint()

    variants = candidates.mapInPandas(deletion_neighbourhood, f"key long, part int, at {positions.kind}")
    # The lines are distinct, so those with the same key differ in one character or its
    # place: however often a line repeats, a key has few rows.
    same_key = Window.partitionBy("key")

    def earliest(part: int) -> Column:
        return F.min(F.when(F.col("part") == part, F.col("at"))).over(same_key)

    # A line that lacks a character is a partner of those that have it, and they of it.
    partner = F.when(F.col("part") == 0, earliest(0)).when(F.col("part") == 1, earliest(2)).otherwise(earliest(1))
    pairs = variants.select("at", partner.alias("other")).where("other < at").distinct()
    a, b = candidates.alias("a"), candidates.alias("b")
    verified = (
        pairs.join(a, F.col("a.at") == pairs["at"])
        .join(b, F.col("b.at") == F.col("other"))
        .where(F.levenshtein("a.line", "b.line", 1) >= 0)
        .groupBy(pairs["at"].alias("first_at"))
        .agg(F.min("other").alias("earlier"))
    )
    # A line goes if it is a later copy of its text, or if its text has an earlier neighbour.
    marked = (
        distinct.join(verified, F.col("at") == F.col("first_at"), "left")
        .where("copies > 1 or earlier is not null")
        .select("id", F.col("at").alias("first_at"), "earlier")
    )
    return (
        lines.select("id", "at")
        .join(marked, "id")
        .where("earlier is not null or at > first_at")
        .select("at", F.coalesce("earlier", "first_at").alias("earlier"))
    )


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every document without the lines that repeat an earlier one: ``doc_id``, ``text``, ``n_lines``, ``dropped``.

    A line repeats another if they are equal, or if they differ by one inserted,
    deleted or replaced character and both have ``min_chars`` characters.  Blank
    lines with fewer characters stay.  Of the others the earliest stays,
    by document id and place in the text; a line also goes if the earlier one goes
    itself.  ``dropped`` lists the numbers of the dropped lines, from 0.  A null text
    counts as empty.  Documents with a null id are returned unchanged; rows that
    share an id should be made distinct first, since they lose the same lines.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_or_empty(text_col).alias("text"))
    positions = Positions.of(texts)
    of, line_no = positions.unpack("at")
    dropped = (
        repeated_lines(texts, positions, min_chars)
        .select(of.alias("of"), line_no.alias("line_no"))
        .groupBy("of")
        .agg(F.sort_array(F.collect_set("line_no")).alias("dropped"))
    )
    lines = F.split("text", "\n")
    return (
        texts.join(dropped, F.col("doc_id") == F.col("of"), "left")
        .withColumn("dropped", F.coalesce("dropped", F.array().cast("array<int>")))
        .select(
            "doc_id",
            F.when(F.size("dropped") == 0, F.col("text"))
            .otherwise(F.array_join(F.filter(lines, lambda _, i: ~F.array_contains("dropped", i)), "\n"))
            .alias("text"),
            F.size(lines).alias("n_lines"),
            "dropped",
        )
    )
