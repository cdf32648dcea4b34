"""Whitening of embeddings along the principal components of their covariance.

Spark sums up the mean and the covariance of the distinct vectors, so copies do not weigh more. The
covariance has as many rows as a vector has components and is split on the driver: the polar factor of
the covariance, shifted by its mean eigenvalue, is +1 on the components above the shift and -1 on those
below. That gives projectors on both, and each part is split again until single components are left.
The polar factor comes from QR-based dynamically weighted Halley steps (QDWH), which need no inverse and
about six rounds. All tasks then get the components and whiten their rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.storage import stored

EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix: its eigenvalues become their signs."""
    x = a / np.linalg.norm(a)
    low = EPS / 4  # below any singular value that a double can tell from zero
    for _ in range(20):
        root = (4 * (1 - low * low) / low**4) ** (1 / 3)
        slope = np.sqrt(1 + root) + 0.5 * np.sqrt(8 - 4 * root + 8 * (2 - low * low) / (low * low * np.sqrt(1 + root)))
        bend = (slope - 1) ** 2 / 4
        damp = slope + bend - 1
        q, _ = np.linalg.qr(np.concatenate([np.sqrt(damp) * x, np.eye(len(x))]))
        new = bend / damp * x + (slope - bend / damp) / np.sqrt(damp) * (q[:len(x)] @ q[len(x):].T)
        new = (new + new.T) / 2
        low = min(1.0, low * (slope + bend * low * low) / (1 + damp * low * low))
        moved, x = np.linalg.norm(new - x), new
        if low > 1 - 10 * EPS and moved < 1e-10 * np.sqrt(len(x)):  # early steps lift small values only
            break
    return x


def _halves(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the components above and below a shift; None if all eigenvalues are equal."""
    mean = np.trace(a) / len(a)
    spread = np.linalg.norm(a - mean * np.eye(len(a))) / np.sqrt(len(a))
    if spread <= 4 * EPS * np.abs(a).max():
        return None
    # The mean lies between the outermost eigenvalues. If it hits one, which has no sign then, a shift close by will not.
    for step in (0, 0.01, -0.013, 0.037, -0.041, 0.11, -0.13):
        above = (np.eye(len(a)) + polar_factor(a - (mean + step * spread) * np.eye(len(a)))) / 2
        rank = round(np.trace(above))
        if 0 < rank < len(a) and np.abs(above @ above - above).max() < 1e-8:
            basis = np.random.default_rng(0).normal(size=(len(a), rank))
            for _ in range(2):
                basis = np.linalg.qr(above @ basis, mode="complete")[0]
                upper, lower = basis[:, :rank], basis[:, rank:]
                basis = upper
            return upper, lower
    return None


def components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues from the largest down, and unit eigenvectors as columns."""

    def split(a: np.ndarray, basis: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        halves = _halves(a) if len(a) > 1 else None
        if halves is None:
            yield np.diag(a), basis
            return
        for half in halves:
            part = half.T @ a @ half
            yield from split((part + part.T) / 2, basis @ half)

    found = list(split((covariance + covariance.T) / 2, np.eye(len(covariance))))
    values, vectors = np.concatenate([v for v, _ in found]), np.concatenate([b for _, b in found], 1)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Whitening:
    """``n`` distinct vectors with ``sums`` by dimension; ``values`` and ``vectors`` (columns) of their covariance, and its ``total``."""

    n: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    total: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x`` less the mean, from whole numbers, so that nothing is lost where the mean is large."""
        whole = x.astype(object) * self.n - np.array(self.sums, object)
        return whole.astype(float) / self.n

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.vectors / np.sqrt(self.values)


def _covariance(vectors: DataFrame, centred, size: int, n: int) -> np.ndarray:
    """Mean product of each pair of components of ``centred(vectors)``; each task sends on one sum a pair."""
    i, j = np.triu_indices(size)

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                x = centred(np.stack(batch["x"]))
                total += x.T @ x
        yield pd.DataFrame({"i": i, "j": j, "s": total[i, j]})

    sums = vectors.select("x").mapInPandas(products, "i int, j int, s double").groupBy("i", "j").agg(F.sum("s").alias("s")).toPandas()
    out = np.zeros((size, size))
    out[sums["i"], sums["j"]] = out[sums["j"], sums["i"]] = sums["s"] / n
    return out


def fitted(distinct: DataFrame, most: int) -> Whitening | None:
    """Up to ``most`` components with a variance above zero, from distinct vectors ``x``; None if there are none."""
    sums = distinct.select(F.posexplode("x").alias("i", "x")).groupBy("i").agg(
        F.count("*").alias("n"), F.sum(F.col("x").cast("decimal(38,0)")).alias("s")).orderBy("i").collect()  # one row a dimension
    if not sums:
        return None
    model = Whitening(sums[0]["n"], [int(r["s"]) for r in sums], np.zeros(0), np.zeros(0), 0.0)
    covariance = _covariance(distinct, model.centred, len(sums), model.n)
    values, vectors = components(covariance)
    keep = np.nonzero(values > len(values) * EPS * values[0] * 16)[0][:most]
    return Whitening(model.n, model.sums, values[keep], vectors[:, keep], float(np.trace(covariance)))


def whiten(vectors: DataFrame, most: int = 16, id_col: str = "vec_id", vector_col: str = "vector") -> tuple[DataFrame, Whitening | None]:
    """Each vector along the ``most`` largest components, each with mean 0 and variance 1, and the fitted model.

    The table has ``vec_id``, ``vector`` and ``whitened``, one row for each input row. Vectors are arrays of whole
    numbers. Rows with a null vector or component, an empty vector, or one of another length than most vectors
    (of equally frequent lengths, the larger) are left out. Components without variance are, too; if
    none is left, ``whitened`` is empty. Repeated ids and rows stay. Without rows there is no model.
    """
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<long>").alias("vector")).where(
        "size(vector) > 0 and not exists(vector, x -> x is null)")
    size = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    rows = rows.where(F.size("vector") == (size["size"] if size else 0))
    model = fitted(stored(rows.select(F.col("vector").alias("x")).distinct(), "distinct-vectors"), most)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = model(batch["vector"].flatten().to_numpy().reshape(batch.num_rows, -1))
                ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
                whitened = pa.ListArray.from_arrays(ends, values.ravel())
                yield pa.RecordBatch.from_arrays([*batch.columns, whitened], names=["vec_id", "vector", "whitened"])

    kind = rows.schema["vec_id"].dataType.simpleString()
    return rows.mapInArrow(project, f"vec_id {kind}, vector array<long>, whitened array<double>"), model


def identity_error(whitened: DataFrame) -> float | None:
    """How far the covariance of the distinct vectors, once whitened, is from the identity; None without components.

    ``whitened`` is the table that ``whiten`` returns. The result is the largest absolute difference.
    """
    distinct = stored(whitened.groupBy("vector").agg(F.any_value("whitened").alias("x")).select("x"), "distinct-whitened")
    means = distinct.select(F.posexplode("x").alias("i", "x")).groupBy("i").agg(F.avg("x").alias("mean"), F.count("*").alias("n")).orderBy("i").collect()
    if not means:
        return None
    mean = np.array([r["mean"] for r in means])
    return float(np.abs(_covariance(distinct, lambda x: x - mean, len(mean), means[0]["n"]) - np.eye(len(mean))).max())


def squared_deviation(vector: Column, n: int, sums: list[int]) -> Column:
    """Sum over dimensions of (n * x - sum)^2, exactly; null where a number on the way does not fit in a long."""
    fits = all(abs(s) < 2**63 for s in sums)
    apart = F.zip_with(vector, F.array(*[F.lit(s if fits else None).cast("long") for s in sums]),
                       lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(n).cast("long")), s))
    return F.aggregate(apart, F.lit(0).cast("long"), lambda total, x: F.try_add(total, F.try_multiply(x, x)))
