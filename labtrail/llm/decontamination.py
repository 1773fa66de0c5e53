"""Benchmark passages in training text, found by spaced seeds.

A seed mask looks at some words of a short span and ignores the others, so a
replaced word at an ignored position does not hide a copied passage.  Training
and benchmark text that share a seed are then compared word by word around it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from labtrail.llm.text import broadcast_if_small, text_or_empty

# Word positions that each mask compares.  This one alone hits every window of 13
# words of which any two are replaced; other windows may need several masks.
MASKS = ((0, 1, 4, 6, 7),)
WINDOW = 13
MAX_SUBSTITUTIONS = 2
# Shorter items are ordinary language wherever they stand.
MIN_WORDS = 3

# Seeds and hits up to these counts are broadcast (about 100 MB); more are shuffled.
MAX_BROADCAST_ROWS = 3_000_000


def words_of(text: Column) -> Column:
    """The text's words: runs of letters and digits, in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def spaced_seeds(texts: DataFrame, id_col: str, masks: Sequence[Sequence[int]], first: int = 0) -> DataFrame:
    """Every mask, numbered from ``first``, laid at every position of the array ``words``: id, ``pos``, ``seed``.

    Positions are exploded before they are hashed, so that hashing runs in
    generated code and the array is never copied.  A text shorter than a mask has
    none (a filter for that would split every text twice).
    """
    laid = []
    for n, mask in enumerate(masks, first):
        last = F.size("words") - 1 - mask[-1]
        laid.append(
            texts.select(id_col, "words", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last))).alias("pos"))
            .select(id_col, "pos", F.xxhash64(F.lit(n), *[F.get("words", F.col("pos") + o) for o in mask]).alias("seed"))
        )
    return reduce(DataFrame.unionByName, laid)


def benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    max_substitutions: int = MAX_SUBSTITUTIONS,
    masks: Sequence[Sequence[int]] = MASKS,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Documents that hold a benchmark passage: ``doc_id``, ``item_id``, ``matched_words``, ``doc_word``.

    A document holds an item's passage if some ``window`` consecutive words of the
    item occur in it with at most ``max_substitutions`` of them replaced.  An item
    shorter than the window must occur whole and unchanged; one of fewer than
    ``min_words`` words never matches.  One row
    per document and item: the most equal words of any alignment, and the position
    of the item's first word in the document's words (negative if the copy starts
    later in the item; the smallest of equally good ones).  Null and empty texts
    match nothing; rows that share an id are one document; null ids are one id.
    Either table may be empty; then nothing matches.
    """
    items = (
        benchmark.select(F.col(item_col).alias("item_id"), words_of(text_or_empty(item_text_col)).alias("item_words"))
        .where(F.size("item_words") >= min_words)
        .distinct()
        .checkpoint()
    )
    # Items too short for the masks are looked for whole, by a mask of their own length.
    span = max(mask[-1] for mask in masks) + 1
    short = [r[0] for r in items.where(F.size("item_words") < span).select(F.size("item_words")).distinct().collect()]
    whole = {n: len(masks) + k for k, n in enumerate(sorted(short))}
    words = items.withColumnRenamed("item_words", "words")
    parts = [spaced_seeds(words.where(F.size("words") >= span), "item_id", masks)]
    parts += [spaced_seeds(words.where(F.size("words") == n), "item_id", [range(n)], k) for n, k in whole.items()]
    masks = [*masks, *map(range, whole)]
    texts = docs.select(F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text"))
    item_seeds = reduce(DataFrame.unionByName, parts).withColumnRenamed("pos", "item_pos").checkpoint()
    hits = (
        spaced_seeds(texts.select("doc_id", words_of(F.col("text")).alias("words")), "doc_id", masks)
        .join(broadcast_if_small(item_seeds, MAX_BROADCAST_ROWS), "seed")
        .select("doc_id", "item_id", (F.col("pos") - F.col("item_pos")).alias("shift"))
        .distinct()
        .checkpoint()
    )
    # All alignments of a document are checked in the row that has its text.
    by_doc = hits.groupBy(F.col("doc_id").alias("hit_id")).agg(F.collect_list(F.struct("item_id", "shift")).alias("hits"))
    aligned = (
        texts.join(broadcast_if_small(by_doc, MAX_BROADCAST_ROWS // 10), F.col("doc_id").eqNullSafe(F.col("hit_id")))
        .select("doc_id", words_of(F.col("text")).alias("words"), F.explode("hits").alias("hit"))
        .select("doc_id", "words", "hit.*")
        .join(broadcast_if_small(items.withColumnRenamed("item_id", "of"), MAX_BROADCAST_ROWS // 10), F.col("item_id").eqNullSafe(F.col("of")))
    )
    first, last = F.greatest(F.lit(0), -F.col("shift")), F.least(F.size("item_words"), F.size("words") - F.col("shift"))
    equal = F.zip_with(
        F.slice("item_words", first + 1, F.greatest(last - first, F.lit(0))),
        F.slice("words", first + F.col("shift") + 1, F.greatest(last - first, F.lit(0))),
        lambda a, b: F.when(a == b, 1).otherwise(0),
    )
    need = F.least(F.lit(window), F.size("item_words"))
    allowed = F.when(F.size("item_words") < window, 0).otherwise(max_substitutions)

    def total(flags: Column) -> Column:
        return F.aggregate(flags, F.lit(0), lambda a, b: a + b)

    passage = F.exists(
        F.when(F.size("equal") >= F.col("need"), F.sequence(F.lit(1), F.size("equal") - F.col("need") + 1)),
        lambda i: total(F.slice("equal", i, F.col("need"))) >= F.col("need") - F.col("allowed"),
    )
    return (
        aligned.select("doc_id", "item_id", "shift", equal.alias("equal"), need.alias("need"), allowed.alias("allowed"))
        .where(passage)
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct(total(F.col("equal")).alias("n"), (-F.col("shift")).alias("back"))).alias("best"))
        .select("doc_id", "item_id", F.col("best.n").alias("matched_words"), (-F.col("best.back")).alias("doc_word"))
    )
