"""Whitening embeddings: new coordinates without correlation and with equal spread.

Shifted CholeskyQR: each pass over the rows adds up their Gram matrix in tasks; its
Cholesky factor, after a small shift that keeps it from failing, makes the columns
nearly orthogonal by triangular solves. The factors' product is the R of a QR
decomposition of all centred rows, and its singular value decomposition gives the
components. Only matrices of dimensions by dimensions reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PASSES = 4
SETTLED = 1e-9
LEAST_SPREAD = 1e-13


def whiten_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 32) -> DataFrame:
    """Every usable vector in whitened coordinates, largest component first.

    Vectors hold whole numbers, as embeddings in fixed-point form do, so sums over
    them are exact in any order. Null vectors and those with a null entry are left
    out; shorter vectors are read as ending in zeros. Repeated rows count as often as
    they occur, and null ids are kept.

    Returns the id under its own name, ``n`` (vectors used), ``deviation`` (squared
    distance from the mean times ``n`` squared, exact), ``whitened`` (the centred
    vector on up to ``components`` unit eigenvectors of the covariance, each over
    the square root of its eigenvalue), ``explained`` (each eigenvalue's share of the
    trace) and ``identity_error`` (how far any entry of the result's covariance lies
    from the identity). Covariances have the divisor ``n``. Directions without spread
    have no component, so equal vectors get none; an empty table gives no rows.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<bigint>").alias("vector")).where("forall(vector, x -> x is not null)")
    n, mean, rest = _mean(rows)
    width = len(mean)

    def centred(batch: pa.RecordBatch) -> np.ndarray:
        return (_matrix(batch["vector"], width) - mean) - rest / n

    factors: list[np.ndarray] = []
    gram = _gram(rows, centred, width)
    trace = np.trace(gram)
    for _ in range(PASSES if trace else 0):
        shift = 11 * (n * width + width * (width + 1)) * np.finfo(float).eps / 2 * np.linalg.norm(gram, 2)
        factors.append(np.linalg.cholesky(gram + min(shift, trace) * np.eye(width)).T)
        gram = _gram(rows, _solved(centred, factors), width)
        if np.abs(gram - np.eye(width)).max() < SETTLED:
            break
    r = reduce(lambda product, factor: factor @ product, factors, np.eye(width))
    # What the last pass left of the columns' correlation belongs to R.
    left, turn = np.linalg.eigh(gram)
    _, spread, axes = np.linalg.svd(np.sqrt(np.maximum(left, 0))[:, None] * (turn.T @ r))
    used = np.flatnonzero(spread > LEAST_SPREAD * max(spread.max(initial=0), 1e-300))[:components] if trace else []
    to_white = axes[used].T * (n ** 0.5 / spread[used])
    error = np.abs(_gram(rows, lambda batch: centred(batch) @ to_white, len(used)) / max(n, 1) - np.eye(len(used))).max(initial=0)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            white = centred(batch) @ to_white
            offsets = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
            yield pa.RecordBatch.from_arrays([batch["id"], _deviation(_matrix(batch["vector"], width) - mean, rest, n),
                                              pa.ListArray.from_arrays(pa.array(offsets), pa.array(white.ravel()))], ["id", "deviation", "whitened"])

    id_type = rows.schema["id"].dataType.simpleString()
    explained = F.array(*[F.lit(float(e)) for e in spread[used] ** 2 / (spread ** 2).sum()]).cast("array<double>")
    return (rows.mapInArrow(project, f"id {id_type}, deviation decimal(38,0), whitened array<double>")
            .select(F.col("id").alias(id_col), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    explained.alias("explained"), F.lit(float(error)).alias("identity_error")))


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows, filled up with zeros."""
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    rows = np.zeros((len(vectors), width), np.int64)
    rows[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return rows


def _mean(rows: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """The number of vectors, and their mean as whole numbers and a rest over that number."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            width = pc.max(pc.list_value_length(batch["vector"])).as_py() or 0
            sums = _matrix(batch["vector"], width).sum(axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, width), pa.int32()), pa.array(np.append(len(batch), sums))], ["place", "sum"])

    found = rows.select("vector").mapInArrow(add, "place int, sum long").groupBy("place").agg(F.sum(F.col("sum").cast("decimal(38,0)"))).collect()
    sums = {place: int(total) for place, total in found}
    n = sums.pop(-1, 0)
    parts = [divmod(sums[place], n) for place in sorted(sums)] if n else []
    return n, *np.array(parts, np.int64).reshape(-1, 2).T


def _deviation(centred: np.ndarray, rest: np.ndarray, n: int) -> pa.Array:
    """The sum over dimensions of (n * centred - rest) squared, exact at any size."""
    largest = n * int(np.abs(centred).max(initial=0)) + n
    if centred.shape[1] * largest ** 2 < 1 << 63:
        return pa.array(((n * centred - rest) ** 2).sum(axis=1)).cast(pa.decimal128(38, 0))
    exact = ((n * centred.astype(object) - rest.astype(object)) ** 2).sum(axis=1)
    return pa.array([Decimal(int(x)) for x in exact], pa.decimal128(38, 0))


def _solved(centred: Callable[[pa.RecordBatch], np.ndarray], factors: list[np.ndarray]) -> Callable[[pa.RecordBatch], np.ndarray]:
    """The rows times the inverse of each factor in turn."""
    lower = [r.T.copy() for r in factors]

    def solve(batch: pa.RecordBatch) -> np.ndarray:
        columns = centred(batch).T
        for factor in lower:
            columns = np.linalg.solve(factor, columns)
        return columns.T
    return solve


def _gram(rows: DataFrame, values: Callable[[pa.RecordBatch], np.ndarray], width: int) -> np.ndarray:
    """The Gram matrix of what ``values`` makes of all rows. Tasks add up their own,
    then one task for each of its rows adds up those."""
    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            found = values(batch)
            total += found.T @ found
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], ["place", "sums"])

    def all_(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for place, sums in zip(batch["place"].to_pylist(), batch["sums"]):
                totals[place] = totals.get(place, 0) + sums.values.to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array(totals, pa.int32()), pa.array(totals.values(), pa.list_(pa.float64()))], ["place", "sums"])

    schema = "place int, sums array<double>"
    found = rows.select("vector").mapInArrow(own, schema).repartition("place").mapInArrow(all_, schema).toArrow()
    gram = np.zeros((width, width))
    for place, sums in zip(found["place"].to_pylist(), found["sums"]):
        gram[place] = sums.values.to_numpy()
    return gram
