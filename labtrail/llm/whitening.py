"""Whitening of embeddings: uncorrelated components of unit variance.

Spark sums up the covariance of all vectors, exactly centred; only that matrix,
whose size depends on the vectors' length alone, is solved where the job is started.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from labtrail.llm.feast import largest_eigenpairs


@dataclass
class Whitening:
    """``sums`` per dimension over ``n`` vectors; a centred vector times ``matrix`` is whitened.

    ``explained`` is each component's part of the whole variance.  Components go by
    falling variance.
    """

    n: int
    sums: np.ndarray
    matrix: np.ndarray
    explained: np.ndarray
    steps: int
    offset: int

    def whole(self, vectors: pa.Array) -> np.ndarray:
        """The vectors on their grid of whole numbers."""
        return on_grid(vectors, self.steps, self.offset).reshape(-1, len(self.sums))

    def scaled_deviation(self, x: np.ndarray) -> np.ndarray:
        """``n`` times the distance from the mean, in whole numbers, so that nothing is lost to rounding."""
        return self.n * x - self.sums

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.scaled_deviation(x) / self.n @ self.matrix


def on_grid(vectors: pa.Array, steps: int, offset: int) -> np.ndarray:
    """All entries of the vectors, one after the other, as whole ``steps`` counted from ``-offset``."""
    entries = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.floor(steps * entries).astype(np.int64) + offset


def finite_vectors(frame: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` of the rows whose vector is filled and holds only finite numbers."""
    def unfit(entry):
        return entry.isNull() | F.isnan(entry) | (F.abs(entry) == float("inf"))

    rows = frame.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    return rows.where((F.size("vector") > 0) & ~F.exists("vector", unfit))


def sum_up(vectors: DataFrame, steps: int, offset: int) -> tuple[int, np.ndarray]:
    """How many vectors have the most common length (of equal ones the larger), and their sum."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, tuple[int, np.ndarray]] = {}
        for batch in batches:
            column = batch.column(0)
            lengths = column.value_lengths().to_numpy()
            for length in np.unique(lengths).tolist():
                same = column.filter(pa.array(lengths == length))
                x = on_grid(same, steps, offset).reshape(-1, length)
                n, s = totals.get(length, (0, 0))
                totals[length] = n + len(x), s + x.sum(axis=0)
        for length, (n, s) in totals.items():
            yield pa.RecordBatch.from_pydict({
                "length": np.full(length, length), "at": np.arange(length), "n": np.full(length, n), "total": s,
            })

    found = (
        vectors.select("vector")
        .mapInArrow(add, "length long, at long, n long, total long")
        .groupBy("length", "at")
        .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        .groupBy("length")
        .agg(F.max("n").alias("n"), F.sort_array(F.collect_list(F.struct("at", "total")))["total"].alias("sums"))
        .orderBy(F.desc("n"), F.desc("length"))
        .first()
    )
    return (found["n"], np.array(found["sums"], np.int64)) if found else (0, np.zeros(0, np.int64))


def mean_products(vectors: DataFrame, n: int, size: int, centred: Callable[[pa.Array], np.ndarray]) -> np.ndarray:
    """The ``size`` x ``size`` covariance of what ``centred`` makes of the vectors, with divisor ``n``."""
    upper = np.triu_indices(size)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            x = centred(batch.column(0))
            total += x.T @ x
        yield pa.RecordBatch.from_pydict({"i": upper[0], "j": upper[1], "product": total[upper]})

    # One row for each pair of dimensions, however many vectors there are.
    rows = (
        vectors.select("vector")
        .mapInArrow(multiply, "i long, j long, product double")
        .groupBy("i", "j")
        .agg(F.sum("product").alias("product"))
        .collect()
    )
    out = np.zeros((size, size))
    for i, j, product in rows:
        out[i, j] = out[j, i] = product / n
    return out


def fit_whitening(
    frame: DataFrame,
    components: int = 32,
    steps: int = 64,
    offset: int = 1_000_000,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> Whitening:
    """Learn the ``components`` directions of largest variance from all usable vectors.

    Entries are first put on a grid of ``1 / steps``.  A vector is usable if it holds
    only finite numbers and is as long as most vectors are.  There are fewer
    components if the vectors vary in fewer directions, and none for an empty table or
    equal vectors.  Repeated rows count as often as they stand there.
    """
    vectors = finite_vectors(frame, id_col, vector_col)
    n, sums = sum_up(vectors, steps, offset)
    size = len(sums)
    model = Whitening(n, sums, np.zeros((size, 0)), np.zeros(0), steps, offset)
    if not n:
        return model
    alike = vectors.where(F.size("vector") == size)
    covariance = mean_products(alike, n, size, lambda v: model.scaled_deviation(model.whole(v)) / n)
    values, directions = largest_eigenpairs(covariance, components)
    model.matrix = directions / np.sqrt(values)
    model.explained = values / np.trace(covariance) if len(values) else values
    return model


def identity_error(frame: DataFrame, model: Whitening, id_col: str = "vec_id", vector_col: str = "embedding") -> float:
    """How far the covariance of the whitened vectors is from the identity: the largest difference of any entry."""
    size = len(model.explained)
    if not size:
        return 0.0
    vectors = finite_vectors(frame, id_col, vector_col).where(F.size("vector") == len(model.sums))
    covariance = mean_products(vectors, model.n, size, lambda v: model.whitened(model.whole(v)))
    return float(np.abs(covariance - np.eye(size)).max())


def whiten(frame: DataFrame, model: Whitening, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id``, ``deviation`` and ``whitened`` (one number per component) of every usable vector.

    ``deviation`` is the squared distance from the mean times the square of the number
    of vectors fitted on: a whole number, exact at any size.  Rows without a usable
    vector (see ``fit_whitening``) are left out; those with a null id stay.
    """
    vectors = finite_vectors(frame, id_col, vector_col).where(F.size("vector") == len(model.sums))
    size = len(model.explained)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = model.whole(batch.column(1))
            far = model.scaled_deviation(x)
            if len(far) and float(np.abs(far).max()) ** 2 * far.shape[1] >= 2**62:
                far = far.astype(object)
            deviation = pa.array((far * far).sum(axis=1).tolist(), pa.decimal128(38, 0))
            values = pa.array(model.whitened(x).ravel())
            ends = pa.array(np.arange(len(x) + 1, dtype=np.int32) * np.int32(size))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), deviation, pa.ListArray.from_arrays(ends, values)], ["id", "deviation", "whitened"]
            )

    id_type = vectors.schema["id"].dataType.simpleString()
    return vectors.mapInArrow(project, f"id {id_type}, deviation decimal(38,0), whitened array<double>")
