import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.llm.whitening import components, identity_error, polar_factor, squared_deviation, whiten


def _matrices():
    rng = np.random.default_rng(13)
    q = np.linalg.qr(rng.normal(size=(24, 24)))[0]
    for values in (rng.random(24), np.arange(24.0), 10.0 ** -np.arange(24), np.repeat([5.0, 2.0, 2.0, 0.0], 6),
                   np.concatenate([[1e6], 1 + 1e-5 * np.arange(23)]), np.array([1.0, -1, 0] * 8)):
        yield (q * values) @ q.T
    yield np.eye(5)
    yield np.zeros((3, 3))
    yield np.diag([3.0, 1.0, 2.0])
    yield np.array([[4.0]])


def test_components_are_eigenvectors():
    for a in _matrices():
        values, vectors = components(a)
        scale = np.abs(a).max() + 1e-300
        assert np.allclose(values, np.linalg.eigvalsh(a)[::-1], atol=1e-13 * scale, rtol=0)
        assert np.abs(vectors.T @ vectors - np.eye(len(a))).max() < 1e-13
        assert np.abs(a @ vectors - vectors * values).max() < 1e-13 * scale


def test_polar_factor_has_the_signs():
    a = np.diag([3.0, -1e-9, 2.0, -7.0])
    assert np.allclose(polar_factor(a), np.diag([1, -1, 1, -1]), atol=1e-12)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    mixed = np.rint(rng.normal(size=(300, 6)) @ np.diag([40, 25, 16, 9, 5, 0]) @ np.linalg.qr(rng.normal(size=(6, 6)))[0]).astype(int)
    mixed[:, 5] = mixed[:, 0]  # a component without variance
    vectors = [(v + 10**6).tolist() for v in mixed]
    vectors += [vectors[0]] * 200  # copies do not weigh more
    return list(enumerate(vectors)) + [(7, vectors[1]), (None, vectors[2]), (900, None), (901, []), (902, [1, None, 1, 1, 1, 1]), (903, [5, 6])]


def test_whitened_vectors(spark, rows):
    table = spark.createDataFrame([(*r, 1, "clash") for r in rows], "vec_id long, vector array<long>, x int, whitened string").repartition(3)
    out, model = whiten(table, most=16)
    good = [(i, v) for i, v in rows if v and None not in v and len(v) == 6]
    got = out.collect()
    assert sorted((-1 if r.vec_id is None else r.vec_id, r.vector) for r in got) == sorted((-1 if i is None else i, v) for i, v in good)
    fit = np.array(sorted({tuple(v) for _, v in good}), float)
    centred = fit - fit.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(fit))
    values, vectors = values[::-1][:5], vectors[:, ::-1][:, :5]
    assert model.n == len(fit) and model.sums == [int(s) for s in fit.sum(0)]
    assert np.allclose(model.values, values) and np.isclose(model.total, np.trace(centred.T @ centred) / len(fit))
    want = (np.array([r.vector for r in got], float) - fit.mean(0)) @ vectors / np.sqrt(values)
    whitened = np.array([r.whitened for r in got])
    assert np.allclose(np.abs(whitened), np.abs(want), atol=1e-8)
    assert identity_error(out) < 1e-10
    exact = out.select("vector", squared_deviation(F.col("vector"), model.n, model.sums).alias("d")).collect()
    for r in exact:
        assert r.d == sum((model.n * x - s) ** 2 for x, s in zip(r.vector, model.sums))


def test_few_vectors(spark):
    table = spark.createDataFrame([(1, [5, 5]), (2, [5, 5])], "vec_id int, vector array<long>")
    out, model = whiten(table)
    assert [tuple(r) for r in out.orderBy("vec_id").collect()] == [(1, [5, 5], []), (2, [5, 5], [])] and model.n == 1
    assert identity_error(out) is None
    out, model = whiten(table.limit(0))
    assert out.count() == 0 and model is None
