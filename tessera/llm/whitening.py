"""Whitening of embedding vectors: centred, rotated to their principal
components and scaled to unit variance.

Entries are first rounded down to multiples of 1 / ``scale``.  All sums are
then sums of integers and exact, whatever the order in which executors deliver
them, so a lost and repeated task cannot change the components.  The centred
scatter matrix is factored by a pivoted Cholesky decomposition, which also
finds its rank, and one-sided Jacobi rotations make the columns of the factor
orthogonal.  Their norms are then the eigenvalues and their directions the
components; the scatter matrix itself is never diagonalised.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.vectors import as_matrix, finite, map_batches

#: Vectors with entries of this size have no exact sums and are left out like infinite ones.
ENTRY_LIMIT = 1e10
LONG = 1 << 63


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``L`` with ``L @ L.T == matrix``, taking the largest remaining diagonal
    entry first; it has as many columns as ``matrix`` has rank."""
    left = np.array(matrix, np.float64)
    diagonal = left.diagonal().copy()
    least = len(left) * np.finfo(float).eps * diagonal.max(initial=0.0)
    columns: list[np.ndarray] = []
    while len(columns) < len(left):
        pivot = int(diagonal.argmax())
        if diagonal[pivot] <= least:
            break
        column = left[:, pivot] - sum(c * c[pivot] for c in columns)
        column[diagonal == 0] = 0.0
        column /= np.sqrt(diagonal[pivot])
        column[pivot] = np.sqrt(diagonal[pivot])
        diagonal = np.maximum(diagonal - column * column, 0.0)
        diagonal[pivot] = 0.0
        columns.append(column)
    return np.column_stack(columns) if columns else np.empty((len(left), 0))


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal (one-sided Jacobi).

    Pairs are drawn up as in a round-robin tournament, so half of all columns
    turn at once.
    """
    turned, count = factor.copy(), factor.shape[1]
    order = np.arange(count + count % 2)
    exact = np.finfo(float).eps * max(len(factor), 1)
    worst = np.inf
    while worst > exact:
        worst = 0.0
        for _ in range(len(order) - 1):
            one, two = order[:len(order) // 2], order[len(order) // 2:][::-1]
            played = (one < count) & (two < count)
            one, two = one[played], two[played]
            a, b = turned[:, one], turned[:, two]
            aa, bb, ab = (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)
            cosine = np.abs(ab) / np.sqrt(aa * bb)
            worst = max(worst, cosine.max(initial=0.0))
            turn = cosine > exact / 2
            ratio = (bb - aa)[turn] / (2 * ab[turn])
            tangent = np.where(ratio < 0, -1.0, 1.0) / (np.abs(ratio) + np.hypot(1.0, ratio))
            cos = 1 / np.hypot(1.0, tangent)
            turned[:, one[turn]] = cos * a[:, turn] - cos * tangent * b[:, turn]
            turned[:, two[turn]] = cos * tangent * a[:, turn] + cos * b[:, turn]
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
    return turned


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positive eigenvalues, falling, and their unit eigenvectors as columns."""
    turned = orthogonal_columns(pivoted_cholesky(covariance))
    values = (turned * turned).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    return values[order], turned[:, order] / np.sqrt(values[order])


def exact_scatter(rows: np.ndarray) -> np.ndarray:
    """``rows.T @ rows`` of integers, without rounding, as Python integers."""
    peak = int(np.abs(rows).max(initial=0))
    if peak * peak * len(rows) < 1 << 53:  # doubles hold every partial sum
        doubles = rows.astype(np.float64)
        return (doubles.T @ doubles).astype(np.int64).astype(object)
    if len(rows) == 1:
        row = rows[0].astype(object)
        return np.outer(row, row)
    middle = len(rows) // 2
    return exact_scatter(rows[:middle]) + exact_scatter(rows[middle:])


def whiten(df: DataFrame, key: str, vector: str = "embedding", components: int = 32, scale: int = 64,
           offset: int = 1_000_000) -> DataFrame:
    """One row per vector: ``key``, ``n``, ``deviation``, ``whitened``,
    ``explained`` and ``identity_error``.

    An entry c counts as the integer x = floor(scale * c) + offset.  ``n`` is
    the number of vectors and S the sum of their x.  ``whitened`` holds the
    centred vector along the first ``components`` principal components, over
    the standard deviation there; ``explained`` each one's share of the total
    variance; ``deviation`` the sum of (n * x - S) squared, exact, and null if
    it is no 64-bit number.  ``identity_error`` is how far the covariance of
    all ``whitened`` is from the identity at most.

    Vectors that are null or empty, or hold null, non-finite or huge
    (``ENTRY_LIMIT``) entries give no row; nor do those of another length than
    most, since they share no components.  There are no more components than
    directions in which the vectors vary: none if all are equal.  Repeated
    rows count and return as often as they occur.  Other columns are not read.
    """
    body = F.col(vector).cast("array<double>")
    rows = df.select(F.col(key).alias("row_key"), body.alias("body")).filter(finite(F.col("body"), ENTRY_LIMIT))
    kind = df.schema[key].dataType.simpleString()
    out = (f"row_key {kind}, n long, deviation long, whitened array<double>, explained array<double>, "
           "identity_error double")
    common = rows.groupBy(F.size("body").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return rows.sparkSession.createDataFrame([], out).withColumnRenamed("row_key", key)
    size, n = common["size"], common["count"]
    rows = rows.filter(F.size("body") == size)

    def integers(batch: pa.RecordBatch) -> np.ndarray:
        return np.floor(as_matrix(batch["body"]) * scale).astype(np.int64) + offset

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((integers(b).sum(axis=0) for b in batches if b.num_rows), np.zeros(size, np.int64))
        yield pa.RecordBatch.from_pydict({"i": np.arange(size), "total": total})

    def exact(sums: DataFrame, *by: str) -> list:
        return sums.groupBy(*by).agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()

    sums = {r["i"]: int(r["total"]) for r in exact(rows.select("body").mapInArrow(add_up, "i long, total long"), "i")}
    middle = np.array([round(sums[i] / n) for i in range(size)])
    rest = [sums[i] - n * int(m) for i, m in enumerate(middle)]  # what is left of S after centring on whole numbers

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((exact_scatter(integers(b) - middle) for b in batches if b.num_rows),
                    np.zeros((size, size), object))
        i, j = np.triu_indices(size)
        yield pa.RecordBatch.from_pydict({"i": i, "j": j, "total": [str(t) for t in total[i, j]]})

    covariance = np.zeros((size, size))
    for r in exact(rows.select("body").mapInArrow(scatter, "i long, j long, total string"), "i", "j"):
        i, j = r["i"], r["j"]
        covariance[i, j] = covariance[j, i] = (n * int(r["total"]) - rest[i] * rest[j]) / (n * n)
    values, directions = principal_components(covariance)
    explained = values[:components] / max(covariance.trace(), np.finfo(float).tiny)
    projection = directions[:, :components] / np.sqrt(values[:components])
    left = np.array(rest, object)

    def centred(batch: pa.RecordBatch) -> np.ndarray:
        """n * x - S, as Python integers only where 64 bits may not do."""
        near = integers(batch) - middle
        small = n * int(np.abs(near).max()) + max(map(abs, rest)) < LONG
        return near * n - left.astype(np.int64) if small else near.astype(object) * n - left

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((projection.shape[1],) * 2)
        for batch in batches:
            if batch.num_rows:
                found = centred(batch).astype(np.float64) / n @ projection
                total += found.T @ found
        i, j = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_pydict({"i": i, "j": j, "total": total.ravel()})

    spreads = rows.select("body").mapInArrow(spread, "i long, j long, total double").groupBy("i", "j")
    off = F.abs(F.sum("total") / n - F.when(F.col("i") == F.col("j"), 1.0).otherwise(0.0))
    error = spreads.agg(off.alias("off")).agg(F.max("off")).first()[0]

    def project(batch: pa.RecordBatch) -> pa.RecordBatch:
        far, count = centred(batch), batch.num_rows
        peak = int(np.abs(far).max())
        squares = (far * far if peak * peak * size < LONG else far.astype(object) ** 2).sum(axis=1).tolist()
        found = far.astype(np.float64) / n @ projection
        return pa.RecordBatch.from_pydict({
            "row_key": batch["row_key"], "n": np.full(count, n),
            "deviation": pa.array([s if s < LONG else None for s in squares], pa.int64()),
            "whitened": pa.array(list(found), pa.list_(pa.float64())),
            "explained": pa.array([explained] * count, pa.list_(pa.float64())),
            "identity_error": pa.array([error] * count, pa.float64())})

    return map_batches(rows, project, out).withColumnRenamed("row_key", key)
