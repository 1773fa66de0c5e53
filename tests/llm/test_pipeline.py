"""Stages of the corpus pipeline on made-up documents with repeated and missing ids."""

from pyspark.sql import functions as F

import corpus_pipeline as pipeline


def test_stages_judge_every_row_by_its_own_text(spark, docs, scratch):
    # Invented words and an invented insult, made up for the test.
    item = " ".join(f"word{k}" for k in range(20))
    near = " ".join(f"near{k}" for k in range(100))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([(k, k % 2) for k in range(60)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")

    def kept(stage, rows):
        return sorted(((r["doc_id"] or 0, r["text"]) for r in stage(spark, docs(rows), scratch).collect()))

    labelled = [(k, f"green river {k}" + " you grobnik" * (k % 2)) for k in range(60)]
    got = kept(pipeline.drop_toxic, labelled + [(None, "grobnik"), (None, "green stone")])
    assert (0, "green stone") in got and (0, "grobnik") not in got and len(got) == 31
    assert kept(pipeline.drop_copies, [(7, "a"), (7, "a"), (5, "a"), (None, "a"), (None, "b"), (None, "b")]) == [(0, "b"), (7, "a")]
    rows = [(None, near), (9, near + " x"), (9, near + " y"), (8, near + " z"), (8, "other text"), (None, "more text")]
    assert kept(pipeline.drop_near_copies, rows) == [(0, "more text"), (8, near + " z"), (8, "other text")]
    assert kept(pipeline.drop_leaks, [(None, item), (None, "a"), (3, item), (3, "b")]) == [(0, "a"), (3, "b")]
    # Columns of the documents stay, also one that is named like a row number.
    more = docs([(1, "a"), (2, "a"), (3, "c")]).withColumn("row", F.lit("mine"))
    for stage in (pipeline.drop_toxic, pipeline.drop_copies, pipeline.drop_near_copies, pipeline.drop_leaks):
        left = stage(spark, more, scratch)
        assert left.columns == more.columns and {r["row"] for r in left.collect()} <= {"mine"}
        assert stage(spark, more.limit(0), scratch).count() == 0
