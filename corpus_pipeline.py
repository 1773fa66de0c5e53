"""From raw documents to token ids: the corpus pipeline, one stage after the other.

Each stage reads what the one before it kept and writes its own result, so a run
can be resumed or inspected between any two stages.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from labtrail.llm.bpe import encode_texts
from labtrail.llm.decontamination import benchmark_overlaps
from labtrail.llm.exact_dedup import exact_duplicates
from labtrail.llm.near_dedup import near_duplicates
from labtrail.llm.queries import table, vocabulary_path
from labtrail.llm.text import broadcast_if_small
from labtrail.llm.toxicity import fit_toxicity, toxicity_of
from labtrail.session import shared_dir

TOXIC_FROM = 0.3
# Numbers of dropped documents that are sent to every executor: 16 bytes each.
MAX_BROADCAST_ROWS = 3_000_000
TEXTS_AT_ONCE = 1_000


def _with_row(docs: DataFrame) -> tuple[DataFrame, str]:
    """Documents with a number for each stored row, since ids may repeat or be null, and the number's column.

    The number comes from the file and the place in it, so every read gives a row the
    same one, whatever happens to executors in between.  Documents that are not read
    from files are written first.
    """
    spark = docs.sparkSession
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        path = shared_dir(spark, f"documents-{uuid.uuid4().hex}")
        docs.write.parquet(path)
        docs = spark.read.parquet(path)
    name = "row"
    while name in docs.columns:
        name += "_"
    # As many rows as files, which Spark lists where the job is started anyway.
    paths = sorted(r[0] for r in docs.select("_metadata.file_path").distinct().collect())
    files = spark.createDataFrame([(p, k << 40) for k, p in enumerate(paths)], f"{name}_path string, {name}_first long")
    numbered = docs.select("*", F.col("_metadata.file_path").alias(f"{name}_path"), F.col("_metadata.row_index").alias(f"{name}_index"))
    return (
        numbered.join(F.broadcast(files), f"{name}_path")
        .withColumn(name, F.col(f"{name}_first") + F.col(f"{name}_index"))
        .select(*docs.columns, name)
    ), name


def _without(docs: DataFrame, row: str, dropped: DataFrame) -> DataFrame:
    """The numbered documents whose number is not the ``row`` of ``dropped``, without their numbers.

    Few documents are dropped, as a rule; then their numbers go to the texts, and not the texts to them.
    """
    dropped = broadcast_if_small(dropped.select(F.col("row").alias("_dropped")).checkpoint(), MAX_BROADCAST_ROWS)
    return docs.join(dropped, F.col(row) == F.col("_dropped"), "left_anti").drop(row)


def _small_batches(spark: SparkSession) -> None:
    """Send texts to Python workers in batches of so many rows, which bounds what a worker holds at a time."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_AT_ONCE)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score, learned from the labelled ones, is below the limit."""
    _small_batches(spark)
    model = fit_toxicity(docs, table(spark, sf_dir, "labels"))
    return docs.where(toxicity_of(F.col("text"), model) < TOXIC_FROM)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One of each group of equal documents: the one with the largest id."""
    docs, row = _with_row(docs)
    groups = exact_duplicates(docs.select(F.struct("doc_id", F.col(row).alias("row")).alias("key"), "text"), id_col="key")
    return _without(docs, row, groups.where("not kept").select("doc_id.row"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One of each group of near-duplicates: the one with the smallest id."""
    _small_batches(spark)
    docs, row = _with_row(docs)
    groups = near_duplicates(docs.select("text", F.col(row).alias("row")), id_col="row").select(F.col("doc_id").alias("row"), "component_id")
    # Only documents that share a component with others take part in the choice.
    shared = groups.where("row <> component_id").select("component_id").distinct()
    members = groups.join(shared, "component_id", "left_semi").join(docs.select("doc_id", F.col(row).alias("row")), "row")
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    first = members.groupBy("component_id").agg(F.min(place)["row"].alias("first"))
    return _without(docs, row, members.join(first, "component_id").where("row <> first"))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    docs, row = _with_row(docs)
    leaks = benchmark_overlaps(docs.select("text", F.col(row).alias("row")), table(spark, sf_dir, "benchmark"), id_col="row")
    return _without(docs, row, leaks.select(F.col("doc_id").alias("row")).distinct())


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document (``doc_id``, ``n_tokens``, ``ids``)."""
    _small_batches(spark)
    return encode_texts(docs, vocabulary_path()).select(
        "doc_id", F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"), "ids"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written to the shared folder."""
    docs = table(spark, sf_dir, "documents")
    folder = shared_dir(spark, f"corpus-{uuid.uuid4().hex}")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
