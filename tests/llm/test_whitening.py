from fractions import Fraction

import numpy as np
import pytest

from cabflow.llm.whitening import whiten_vectors

SCHEMA = "vec_id long, embedding array<long>, n string"


def check(spark, vectors, components=32):
    """Compare with an eigenvalue decomposition of the exact covariance."""
    table = spark.createDataFrame([(k, v, "x") for k, v in enumerate(vectors)], SCHEMA).repartition(4)
    rows = sorted(whiten_vectors(table, components=components).collect(), key=lambda r: r["vec_id"])
    width = max(map(len, vectors))
    x = np.array([v + [0] * (width - len(v)) for v in vectors], object)
    n, sums = len(x), x.sum(axis=0)
    scaled = n * x - sums
    covariance = np.array([[float(Fraction(int(c), n ** 3)) for c in row] for row in scaled.T @ scaled])
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1], axes[:, ::-1]
    values = values[:components][values[:components] > 1e-12 * values[0]]
    white = (scaled / n).astype(float) @ axes[:, :len(values)] / np.sqrt(values)
    found = np.array([r["whitened"] for r in rows])
    assert found.shape == white.shape and {r["n"] for r in rows} == {n}
    assert [int(r["deviation"]) for r in rows] == list((scaled ** 2).sum(axis=1))
    assert np.allclose(rows[0]["explained"], values / np.trace(covariance), rtol=1e-9)
    assert np.allclose(found * np.sign((found * white).sum(axis=0)), white, atol=1e-6)
    assert max(r["identity_error"] for r in rows) < 1e-8


@pytest.mark.parametrize("offset", [0, 1_000_000])
def test_matches_exact_covariance(spark, offset):
    random = np.random.default_rng(1)
    spread = 10.0 ** np.linspace(3, 0.5, 12)
    turn, _ = np.linalg.qr(random.normal(size=(12, 12)))
    x = np.floor(random.normal(size=(500, 12)) * spread @ turn).astype(int) + offset
    check(spark, x.tolist())
    check(spark, x.tolist(), components=3)


def test_directions_without_spread(spark):
    random = np.random.default_rng(2)
    x = random.integers(-50, 50, (60, 5))
    check(spark, np.column_stack([x, x[:, 0], x[:, 1] + x[:, 2], np.full(60, 7)]).tolist())
    check(spark, random.integers(-9, 9, (4, 7)).tolist())


def test_large_numbers_and_short_vectors(spark):
    random = np.random.default_rng(3)
    check(spark, random.integers(-1 << 40, 1 << 40, (50, 3)).tolist())
    check(spark, [[int(a)] * (1 + k % 2) + [int(b)] for k, (a, b) in enumerate(random.integers(-99, 99, (40, 2)))])


def test_odd_rows(spark):
    assert whiten_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    equal = whiten_vectors(spark.createDataFrame([(1, [3, 4], None), (1, [3, 4], None), (None, [3, 4], None)], SCHEMA)).collect()
    assert [(r["n"], int(r["deviation"]), r["whitened"], r["explained"]) for r in equal] == [(3, 0, [], [])] * 3
    rows = [(1, None, "a"), (2, [1, None], "b"), (3, [5, 1], "c"), (None, [7, 1], "d"), (3, [5, 1], None)]
    found = whiten_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["vec_id"] or 0, int(r["deviation"]), abs(round(r["whitened"][0], 9))) for r in found) == [
        (0, 16, round(2 ** 0.5, 9)), (3, 4, round(0.5 ** 0.5, 9)), (3, 4, round(0.5 ** 0.5, 9))]
