"""Near-duplicate documents: SetSketch bands find candidates, full shingle sets decide.

A document's set holds its distinct word shingles.  Its SetSketch has one
register per hash function: the set's smallest hash on an exponentially spaced
scale, cut off at both ends, so that sketches of parts merge by maximum and
similar sets agree in many registers.  Documents that agree in a whole band of
registers meet in a group.  Inside a group, the joint likelihood of two sketches
says which pairs are worth comparing, and only the full sets of shingles make a
link.  Each document meets the first one of its groups before any other, so that
most groups are settled without comparing every two of their documents.
"""

from __future__ import annotations

import hashlib
import re
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from labtrail.llm.components import connected_components
from labtrail.llm.text import broadcast_if_small, id_columns, with_null_ids

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# 20 bands of 5 registers: two documents of similarity 0.85 share no band with
# probability 8e-6, at 0.8 with 4e-4.
BANDS, ROWS = 20, 5
REGISTERS = BANDS * ROWS
# Register scale: values grow by one when the smallest hash shrinks by BASE; RATE
# keeps the registers of sets with one element above zero.
BASE = 1.001
RATE = 20
TOP = 65_534

MAX_WORDS = 200_000

# A block of a group holds about so many documents and shingles; two blocks are compared at a time.
BLOCK_DOCS = 1_500
BLOCK_SHINGLES = 1_500_000
# Ids of documents to compare that are sent to every executor: 8 bytes each.
MAX_BROADCAST_ROWS = 3_000_000
# A group is a band with its registers' hash; a meeting with the group's first document has no band.
NO_BAND = -1
BLOCK = ["band", "key", "lo", "hi"]
# Most blocks are tiny, so a call takes many: on average so many rows of sketches, or shingles of texts.
CALL_ROWS = 5_000
CALL_SHINGLES = 1_000_000

_rng = np.random.default_rng(20_240_501)
MULTIPLIERS = _rng.integers(1, 2**63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
OFFSETS = _rng.integers(0, 2**63, REGISTERS, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Shingler:
    """Turns texts into sorted arrays of distinct 64-bit shingle hashes.

    Shingles are mixed from their words' hashes.  The hashes of the first
    ``MAX_WORDS`` words met are remembered; frequent words are among them.
    """

    def __init__(self, size: int):
        self.size = size
        self.words: dict[str, int] = {}

    def __call__(self, text: str | None) -> np.ndarray:
        words = WORD.findall(text.translate(LOWER)) if text else []
        if not words:
            return np.empty(0, np.uint64)
        hashes = list(map(self.words.get, words))
        if None in hashes:
            for k, found in enumerate(hashes):
                if found is None:
                    digest = hashlib.blake2b(words[k].encode("utf-8", "surrogatepass"), digest_size=8).digest()
                    hashes[k] = int.from_bytes(digest, "little")
                    if len(self.words) < MAX_WORDS:
                        self.words[words[k]] = hashes[k]
        h = np.array(hashes, np.uint64)
        size = min(self.size, len(h))
        shingles = np.full(len(h) - size + 1, size, np.uint64)
        for k in range(size):
            shingles = mix(shingles + h[k : k + len(shingles)])
        return np.unique(shingles)


def registers(shingles: np.ndarray) -> np.ndarray:
    """The SetSketch of a non-empty set."""
    least = np.full(REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 512):
        part = shingles[start : start + 512, None] * MULTIPLIERS
        part += OFFSETS
        part ^= part >> np.uint64(32)
        np.minimum(least, part.min(axis=0), out=least)
    # The smallest of n uniform hashes, seen as the smallest of n exponential draws.
    draw = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**64) / RATE
    return np.clip(np.floor(1 - np.log(draw) / np.log(BASE)), 0, TOP).astype(np.uint16)


def likely_similarity(above: np.ndarray, below: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """The Jaccard similarity that makes two sketches most likely, given both set sizes.

    ``above`` and ``below`` count the registers in which the first sketch is larger
    or smaller.  This is the closed form for a base close to 1.
    """
    u, v = n / (n + m), m / (n + m)
    same = REGISTERS - above - below
    a, b = u * u * (same + below), v * v * (same + above)
    root = np.sqrt((a - b) ** 2 + 4.0 * below * above * u * u * v * v)
    return np.clip((a + b - root) / (2 * REGISTERS * u * v), 0, 1)


def sketch_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_id`` (digest of the whole set, null if empty) and ``sketch``."""
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(shingle_words)
        for batch in batches:
            sizes, ids, sketches = [], [], []
            for text in batch["text"]:
                s = shingler(text)
                sizes.append(len(s))
                if len(s):
                    ids.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest())
                    sketches.append(registers(s).astype("<u2").tobytes())
                else:
                    ids.append(None)
                    sketches.append(None)
            yield batch[["doc_id", "no_id"]].assign(n_shingles=sizes, set_id=ids, sketch=sketches)

    rows = docs.select(*id_columns("doc_id"), "text")
    return with_null_ids(rows.mapInPandas(sketch, "doc_id long, no_id boolean, n_shingles long, set_id binary, sketch binary"))


def split_blocks(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """The rows of each block."""
    rows = rows.sort_values(BLOCK)
    keys = rows[BLOCK].to_numpy()
    cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
    for start, end in zip([0, *cuts], [*cuts, len(rows)]):
        yield rows.iloc[start:end]


def likely_partners(rows: pd.DataFrame, threshold: int) -> Iterator[tuple[int, np.ndarray]]:
    """Positions of rows and of those partners that may be similar enough, by size and sketch.

    Rows with ``side`` 1 are partners of those with 0; if there are none, every later
    row is.  Documents of one ``part`` are linked already.  Two documents that
    share several bands are partners in the first of them alone.
    """
    sketches = np.stack([np.frombuffer(s, "<u2") for s in rows["sketch"]])
    size, part, band = rows["n_shingles"].to_numpy(), rows["part"].to_numpy(), rows["band"].iloc[0]
    second = rows["side"].to_numpy() == 1
    two = second.any()
    # Five standard errors below the threshold: no real pair is left out by its estimate.
    t = threshold / 100
    floor = t - 5 * np.sqrt(t * (1 - t) / REGISTERS)
    for i in np.flatnonzero(~second):
        # Sizes alone rule out most pairs: the smaller set must hold t of the larger.
        rest = np.flatnonzero((part != part[i]) & (100 * np.minimum(size, size[i]) >= threshold * np.maximum(size, size[i])))
        rest = rest[second[rest]] if two else rest[rest > i]
        if band != NO_BAND and len(rest):
            shared = (sketches[rest] == sketches[i]).reshape(-1, BANDS, ROWS).all(axis=2)
            rest = rest[shared.argmax(axis=1) == band]
        if len(rest):
            above = (sketches[i] > sketches[rest]).sum(axis=1)
            below = (sketches[i] < sketches[rest]).sum(axis=1)
            rest = rest[likely_similarity(above, below, size[i], size[rest]) >= floor]
            if len(rest):
                yield i, rest


def rows_with_partners(threshold: int):
    """A function for whole blocks that keeps the rows with a likely partner in their block."""

    def keep(rows: pd.DataFrame) -> pd.DataFrame:
        kept = []
        for block in split_blocks(rows):
            found = np.zeros(len(block), bool)
            for i, rest in likely_partners(block, threshold):
                found[i] = True
                found[rest] = True
            kept.append(block.index[found])
        return rows.loc[np.concatenate(kept)]

    return keep


def block_links(threshold: int, shingle_words: int):
    """A function for whole blocks that returns links between the documents of each.

    The links connect all parts that any chain of similar pairs inside a block
    connects; redundant ones are left out, so there are fewer than rows.
    """

    shingler = Shingler(shingle_words)

    def links_of(rows: pd.DataFrame) -> list[tuple[int, int]]:
        sets = [shingler(t) for t in rows["text"]]
        size = np.array([len(s) for s in sets], np.int64)
        ids = rows["doc_id"].to_numpy()
        group = np.unique(rows["part"].to_numpy(), return_inverse=True)[1]
        codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
        ends = np.cumsum(size)
        starts = ends - size
        seen = np.zeros(codes.max() + 1, np.int32)
        found = []
        for i, rest in likely_partners(rows, threshold):
            seen[codes[starts[i] : ends[i]]] = 1
            for j in rest:
                if group[j] != group[i]:
                    both = int(seen[codes[starts[j] : ends[j]]].sum())
                    if 100 * both >= threshold * (size[i] + size[j] - both):
                        found.append((ids[i], ids[j]))
                        group[group == group[j]] = group[i]
            seen[codes[starts[i] : ends[i]]] = 0
        return found

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        found = [link for block in split_blocks(rows) for link in links_of(block)]
        return pd.DataFrame(found, columns=["a", "b"]).astype("int64")

    return links


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Groups of near-duplicate documents: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    Two documents are linked if the intersection of their shingle sets is at least
    ``threshold`` percent of the union; a component is all that chains of links
    reach, and its smallest id stays.  Words are what stands between white space,
    with A-Z lower-cased.  A text with fewer words than a shingle is one shingle;
    a null text or one without words has an empty set and is linked with nothing.
    Ids must be whole numbers; rows that share an id are one document for linking,
    and rows with a null id are returned but linked with nothing.

    Equal sets are joined first and stand for one document from then on.  Documents
    that share a band first meet the one with the smallest id among them.  Where that
    leaves a group in several parts, its sketches are compared in blocks, and texts
    follow only for documents with a likely partner in another part.  Blocks are of
    bounded size, and the comparison of two emits fewer links than rows.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    sketched = sketch_documents(texts, shingle_words).checkpoint()
    sets = (
        sketched.where("set_id is not null and doc_id is not null")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("first_id"))
    )
    is_first = (sketched["set_id"] == sets["set_id"]) & (F.col("doc_id") == F.col("first_id"))
    firsts = (
        sketched.join(sets, is_first, "left_semi").dropDuplicates(["doc_id"]).select("doc_id", "n_shingles", "sketch").checkpoint()
    )
    band = F.posexplode(
        F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda k: F.xxhash64(k, F.substring("sketch", k * (2 * ROWS) + 1, F.lit(2 * ROWS))))
    )
    keys = firsts.select("doc_id", "n_shingles", band.alias("band", "key"))
    meeting = keys.groupBy("band", "key").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("other")).where("hub <> other")
    met = keys.join(meeting.drop("other"), ["band", "key"]).checkpoint()

    links = _compare(_with_first(met), firsts, texts, shingle_words, threshold)
    joined = connected_components(links)
    more = _compare(_between_parts(met, joined), firsts, texts, shingle_words, threshold)
    if not more.isEmpty():
        joined = connected_components(links.unionByName(more))
    # Copies hang on the first document of their set; links join those documents.
    return (
        sketched.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("set_id")).alias("set_id"))
        .join(sets, "set_id", "left")
        .join(joined, F.col("first_id") == F.col("node"), "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def _blocks() -> Column:
    """Aggregate: how many blocks the documents of a group fill."""
    return F.ceil(F.greatest(F.count("*") / BLOCK_DOCS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks")


def _block_of() -> Column:
    return F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")


def _with_first(met: DataFrame) -> DataFrame:
    """Each document beside the first one of every group it is in; many documents are split into blocks."""
    pairs = met.where("doc_id <> hub").select("doc_id", "n_shingles", "hub").distinct()
    others = pairs.join(pairs.groupBy("hub").agg(_blocks()), "hub").select("doc_id", "hub", _block_of().alias("lo"), F.lit(1).alias("side"))
    hubs = others.select(F.col("hub").alias("doc_id"), "hub", "lo", F.lit(0).alias("side")).distinct()
    return others.unionByName(hubs).select(
        "doc_id", F.col("doc_id").alias("part"), F.lit(NO_BAND).alias("band"), F.col("hub").alias("key"), "lo", F.col("lo").alias("hi"), "side"
    )


def _between_parts(met: DataFrame, joined: DataFrame) -> DataFrame:
    """Every two blocks of each group whose documents aren't all linked yet.

    A group of two is left out: its documents have met.
    """
    members = met.join(joined, F.col("doc_id") == F.col("node"), "left").withColumn("part", F.coalesce("component", "doc_id"))
    open_groups = (
        members.groupBy("band", "key")
        .agg(_blocks(), F.min("part").alias("least"), F.max("part").alias("most"), F.count("*").alias("n"))
        .where("least <> most and n > 2")
    )
    # Each block meets itself (lo = hi) and every other block once.
    return (
        members.join(open_groups, ["band", "key"])
        .withColumn("block", _block_of())
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "doc_id",
            "part",
            "band",
            "key",
            F.least("block", "other").alias("lo"),
            F.greatest("block", "other").alias("hi"),
            (F.col("block") > F.col("other")).cast("int").alias("side"),
        )
    )


def _calls(rows: DataFrame, size: Column, each: int) -> Column:
    """The grouping of ``rows`` for Python calls that take whole blocks, ``each`` of ``size`` on average."""
    calls = (rows.agg(size).first()[0] or 0) // each + 1
    return F.pmod(F.xxhash64(*BLOCK), F.lit(calls))


def _compare(placed: DataFrame, firsts: DataFrame, texts: DataFrame, shingle_words: int, threshold: int) -> DataFrame:
    """Links between documents placed in one block: sketches say which may be similar, their texts decide."""
    placed = placed.checkpoint()
    rows = placed.join(firsts, "doc_id")
    call = _calls(placed, F.count("*"), CALL_ROWS)
    likely = rows.groupBy(call).applyInPandas(rows_with_partners(threshold), rows.schema).checkpoint()
    wanted = broadcast_if_small(likely.select("doc_id").distinct().checkpoint(), MAX_BROADCAST_ROWS)
    return (
        likely.join(texts.join(wanted, "doc_id", "left_semi"), "doc_id")
        .groupBy(_calls(likely, F.sum("n_shingles"), CALL_SHINGLES))
        .applyInPandas(block_links(threshold, shingle_words), "a long, b long")
        .checkpoint()
    )
