"""Whitening against a dense solution of the same made-up vectors."""

import math

import numpy as np
from pyspark.sql import functions as F

from labtrail.llm.feast import Inertia, eigenvectors_inside, intervals, largest_eigenpairs
from labtrail.llm.whitening import fit_whitening, identity_error, whiten


def symmetric(values, seed=1):
    q = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))[0]
    return q * values @ q.T


def test_eigenpairs_equal_a_dense_solution():
    for values in (np.linspace(5, 1, 40), 1.5 ** -np.arange(40.0), [3.0] * 30 + [1.0] * 10, [2.0, 1.0, 0.0, 0.0], [4.0]):
        a = symmetric(np.array(values))
        found, vectors = largest_eigenpairs(a, 20)
        expected = [v for v in sorted(values, reverse=True)[:20] if v > 0]
        assert np.allclose(found, expected, rtol=1e-12, atol=1e-14)
        assert np.abs(vectors.T @ vectors - np.eye(len(found))).max() < 1e-13
        assert np.abs(a @ vectors - vectors * found).max() < 1e-14 * 40
    assert [x.size for x in largest_eigenpairs(np.zeros((3, 3)), 2)] == [0, 0]


def test_inertia_and_intervals_miss_nothing():
    values = np.array([9.0, 8.9, 8.8, 5.0, 5.0, 1.0, 0.5, 0.001])
    a = symmetric(values)
    inertia = Inertia(a)
    for value in (10, 8.95, 6, 4.99, 0.7, 0.01, -1):
        assert inertia.above(value) == (values > value).sum()
    parts = intervals(inertia, 7)
    assert sum(inside for _, _, inside in parts) >= 7
    for low, high, inside in parts:
        assert inside == ((values > low) & (values < high)).sum() == eigenvectors_inside(a, low, high, inside).shape[1]


def test_whitened_vectors_are_uncorrelated_and_deviations_exact(spark):
    rng = np.random.default_rng(2)
    data = (rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6))).round(3).tolist()
    data[7] = data[8]
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [math.nan] * 6, [math.inf] * 6, [1.0, 2.0]]
    rows = [(k, v) for k, v in enumerate(data + odd)] + [(None, data[0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("id", F.lit("x")).withColumn("vector", F.lit(1))
    model = fit_whitening(frame, components=4)
    got = {r["id"]: r for r in whiten(frame, model).collect()}
    assert set(got) == set(range(300)) | {None}
    x = [[math.floor(64 * c) + 1_000_000 for c in v] for v in data + [data[0]]]
    n, sums = len(x), [sum(c) for c in zip(*x)]
    assert model.n == n
    for k in (0, 7, 299):
        assert got[k]["deviation"] == sum((n * c - s) ** 2 for c, s in zip(x[k], sums))
    centred = np.array(x) - np.mean(x, axis=0)
    covariance = centred.T @ centred / n
    values, vectors = np.linalg.eigh(covariance)
    expected = (centred @ vectors[:, ::-1] / np.sqrt(values[::-1]))[:, :4]
    found = np.array([got[k]["whitened"] for k in [*range(300), None]])
    assert np.allclose(found * np.sign((found * expected).sum(axis=0)), expected, atol=1e-9)
    assert np.allclose(model.explained, values[::-1][:4] / values.sum())
    assert identity_error(frame, model) < 1e-10
    assert np.allclose(found.T @ found / n, np.eye(4), atol=1e-10)


def test_large_deviations_stay_exact(spark):
    frame = spark.createDataFrame([(1, [4e6, 1.0]), (2, [-4e6, 1.0])], "vec_id long, embedding array<double>")
    got = whiten(frame, fit_whitening(frame)).collect()
    assert [int(r["deviation"]) for r in got] == [(8_000_000 * 64) ** 2] * 2
    assert sorted(round(r["whitened"][0], 12) for r in got) == [-1, 1]


def test_no_vectors_and_equal_ones_have_no_components(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    model = fit_whitening(none)
    assert whiten(none, model).count() == 0 and identity_error(none, model) == 0
    same = spark.createDataFrame([(k, [1.0, 2.0]) for k in range(4)], "vec_id long, embedding array<float>")
    assert [r["whitened"] for r in whiten(same, fit_whitening(same)).collect()] == [[]] * 4
