"""Exact deduplication by content-defined chunk recipes.

Each text is cut where its own content says so, every chunk becomes a 16-byte
identifier, and a text becomes the ordered list of its chunks' identifiers: its
recipe.  Only recipes are shuffled and compared, about 2% of the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from labtrail.llm.text import lower_ascii, text_or_empty

# A chunk ends after three letters of these sets, at 256 characters or later; a
# run of 4,096 characters without them is a chunk of its own.  The cuts depend
# only on the text since the last one, so equal texts are cut alike.
CHUNK = r"(?s).{253,4093}?[aeiou][dlnrst][ aehio]|.{1,4096}"


def chunk_recipes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's recipe: ``doc_id``, ``text_sha256``, ``ids``, ``checks``.

    A-Z count as a-z; a null text counts as empty and has an empty recipe.
    ``ids`` are the chunks' MD5 digests in order, ``checks`` a second,
    independent hash of the same chunks.
    """
    chunks = F.regexp_extract_all("norm", F.lit(CHUNK), F.lit(0))
    return (
        docs.select(F.col(id_col).alias("doc_id"), lower_ascii(text_or_empty(text_col)).alias("norm"))
        .select("doc_id", F.sha2("norm", 256).alias("text_sha256"), chunks.alias("chunks"))
        .select(
            "doc_id",
            "text_sha256",
            F.transform("chunks", lambda c: F.unhex(F.md5(c))).alias("ids"),
            F.transform("chunks", lambda c: F.xxhash64(c)).alias("checks"),
        )
    )


def chunk_dictionary(recipes: DataFrame) -> DataFrame:
    """Every distinct chunk once: ``id``, ``uses`` and whether its identifier is ``verified``.

    An identifier is verified when all chunks that carry it agree on the second
    hash, so that it stands for one content.
    """
    return (
        recipes.select(F.explode(F.arrays_zip("ids", "checks")).alias("c"))
        .groupBy(F.col("c.ids").alias("id"))
        .agg(F.count("*").alias("uses"), F.min("c.checks").alias("lo"), F.max("c.checks").alias("hi"))
        .select("id", "uses", (F.col("lo") == F.col("hi")).alias("verified"))
    )


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of equal texts, one row per input row.

    Texts are equal when they are identical after lower-casing A-Z; null counts
    as empty.  Returns ``doc_id``, ``keep_id`` (the largest id of the group, which
    stays), ``group_size``, ``kept``, ``text_sha256`` and ``n_chunks``.  Rows with
    a null id are counted and stay only if no row of the group has an id; of
    repeated rows with one id, all are marked alike.

    Raises ValueError if a chunk identifier stands for two contents.
    """
    recipes = chunk_recipes(docs, id_col, text_col).checkpoint()
    if not chunk_dictionary(recipes).where("not verified").isEmpty():
        raise ValueError("two different chunks have the same MD5 digest; recipes can't be compared")
    recipes = recipes.drop("checks")
    groups = recipes.groupBy("ids").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return recipes.join(groups, "ids").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
        F.size("ids").alias("n_chunks"),
    )
