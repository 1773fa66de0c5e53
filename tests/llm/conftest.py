import pytest


@pytest.fixture()
def docs(spark):
    """Documents made up for a test: (doc_id, text) rows, with extra columns whose names clash with results."""

    def make(rows):
        rows = [(i, t, "x", 1) for i, t in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, kept string, score int")

    return make
