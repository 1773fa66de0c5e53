"""The corpus operators applied to whole tables: functions of a session and the tables' folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from labtrail.llm.bpe import decode_texts, encode_texts
from labtrail.llm.decontamination import benchmark_overlaps
from labtrail.llm.exact_dedup import exact_duplicates
from labtrail.llm.fill_in_middle import fill_in_middle, restore_texts
from labtrail.llm.labelled import fold
from labtrail.llm.line_dedup import drop_repeated_lines
from labtrail.llm.near_dedup import near_duplicates
from labtrail.llm.quality import fit_quality, score_quality
from labtrail.llm.sharding import shard_documents
from labtrail.llm.token_files import read_token_files, write_token_files
from labtrail.llm.toxicity import fit_toxicity, score_toxicity
from labtrail.llm.url_filter import Rule, filter_urls
from labtrail.llm.whitening import fit_whitening, identity_error, whiten
from labtrail.session import shared_dir

# The web policy that pages are judged by.
URL_RULES = (
    Rule("allow", "org"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which of equal documents stays."""
    return exact_duplicates(table(spark, root, "documents"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether the web policy lets each page into the corpus."""
    return filter_urls(table(spark, root, "pages"), URL_RULES)


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold passages of the benchmark."""
    return benchmark_overlaps(table(spark, root, "documents"), table(spark, root, "benchmark"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share most of their three-word shingles."""
    return near_duplicates(table(spark, root, "documents"), shingle_words=3, threshold=85)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document; folds other than 2 of 4 are learned from."""
    docs = table(spark, root, "documents")
    model = fit_toxicity(docs, table(spark, root, "labels").where(fold("doc_id", 4) != 2))
    return score_toxicity(docs, model).select(
        "doc_id",
        (fold("doc_id", 4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
        "terms",
    )


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document; folds other than 0 of 5 are learned from."""
    docs = table(spark, root, "documents")
    model = fit_quality(docs, table(spark, root, "labels").where(fold("doc_id", 5) != 0))
    return score_quality(docs, model).select(
        "doc_id",
        (fold("doc_id", 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def vocabulary_path() -> str:
    """The vocabulary that the corpus is encoded with, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded and decoded again, as lengths and digests."""
    path = vocabulary_path()
    return decode_texts(encode_texts(table(spark, root, "documents"), path), path).select(
        "doc_id",
        F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that nearly repeat an earlier one."""
    return drop_repeated_lines(table(spark, root, "documents"))


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files to a new shared folder and list what they read back to."""
    path = shared_dir(spark, f"tokens-{uuid.uuid4().hex}")
    write_token_files(table(spark, root, "documents"), path, vocabulary_path())
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """Eight shards of all documents, as equal in bytes as groups of equal texts allow."""
    return shard_documents(table(spark, root, "documents"), shards=8).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        # Shards balanced by size are packed anew when one is added.
        F.lit(None).cast("int").alias("grown_shard"),
    )


def whitened_components(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on the 32 components of largest variance, one row for each component."""
    vectors = table(spark, root, "embeddings")
    model = fit_whitening(vectors)
    error = identity_error(vectors, model)
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return whiten(vectors, model).select(
        F.col("id").alias("vec_id"), "deviation", F.posexplode("whitened").alias("at", "whitened")
    ).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def fill_in_middle_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every document cut in three with its middle last, and restored again, as lengths and digests."""
    return restore_texts(fill_in_middle(table(spark, root, "documents"))).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2("text", 256).alias("restored_sha256"),
    )
