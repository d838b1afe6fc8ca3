"""Whitening of embeddings by shifted Cholesky QR.

The distinct vectors, centred, are the rows of a tall matrix Y that never
leaves the executors. A pass over it sums the Gram matrix of its rows; the
Cholesky factor R of that matrix turns Y into Y / R by a triangular solve, which
is nearer to orthogonal columns. A small shift keeps the first factor
computable, further passes take the shift's effect out again, and the product
of all factors is the R of Y = QR. Its singular values and vectors are those of
Y, so they give the principal components without squaring the condition number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwise.runtime import reliable_checkpoint

MAX_COMPONENTS = 16
PASSES = 3
BATCH_ROWS = 4096
# Components that explain less than this share of the variance are rounding errors of none.
LEAST_SHARE = 1e-20


def quantized(vector: Column, scale: int, shift: int) -> Column:
    """floor(scale * x) + shift for each component x, taken as double; null if one is null or not finite."""
    entries = F.transform(vector, lambda x: x.cast("double"))
    usable = F.forall(entries, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.when(usable & (F.size(entries) > 0), F.transform(entries, lambda x: F.floor(x * scale) + shift))


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _solve(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of an upper triangular ``factor``, column by column."""
    out = np.empty_like(rows)
    for j in range(len(factor)):
        out[:, j] = (rows[:, j] - out[:, :j] @ factor[:j, j]) / factor[j, j]
    return out


def gram(vectors: DataFrame, rows_of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The Gram matrix of ``rows_of(vectors)``: each task sums its own rows, Spark sums the tasks' matrices by cell."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_ROWS):
                rows = rows_of(_matrix(batch.column(0).slice(start, BATCH_ROWS)))
                part = rows.T @ rows
                total = part if total is None else total + part
        if total is not None:
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], names=["i", "j", "value"])

    cells = vectors.mapInArrow(add, "i long, j long, value double").groupBy("i", "j").agg(F.sum("value").alias("value")).toPandas()
    size = int(cells["j"].max()) + 1
    found = np.zeros((size, size))
    found[cells["i"], cells["j"]] = found[cells["j"], cells["i"]] = cells["value"]
    return found


def cholesky(matrix: np.ndarray, shift: float) -> np.ndarray:
    """Upper triangular R with R'R = matrix + s * identity, where s is 0 or, if that can't be factored, from ``shift`` on."""
    for s in (0.0, *(shift * 10**i for i in range(12))):
        try:
            return np.linalg.cholesky(matrix + s * np.eye(len(matrix))).T
        except np.linalg.LinAlgError:
            continue
    raise np.linalg.LinAlgError("The Gram matrix has entries that are not finite")


def triangular_factor(vectors: DataFrame, centred: Callable[[np.ndarray], np.ndarray], n: int, passes: int = PASSES) -> np.ndarray:
    """R with R'R = Y'Y for the rows Y of ``centred(vectors)``; Y may lack full rank."""
    factors: list[np.ndarray] = []

    def orthogonal(block: np.ndarray) -> np.ndarray:
        rows = centred(block)
        for factor in factors:
            rows = _solve(rows, factor)
        return rows

    for step in range(passes):
        found = gram(vectors, orthogonal)
        size = len(found)
        if not found.any():
            return found
        if step == passes - 1:
            break
        shift = 11 * size * (n + size + 1) * np.finfo(float).eps / 2 * np.linalg.norm(found, 2)
        if step == 0:
            found = found + min(shift, 1e-3 * np.linalg.norm(found, 2)) * np.eye(size)
        factors.append(cholesky(found, np.finfo(float).eps * np.linalg.norm(found, 2)))
    # The last factor may be singular, where Y is: take it from the eigenvectors, which always exist.
    values, axes = np.linalg.eigh(found)
    whole = np.sqrt(np.maximum(values, 0))[:, None] * axes.T
    for factor in reversed(factors):
        whole = whole @ factor
    return whole


def principal_components(factor: np.ndarray, n: int, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(components as columns, their variances, their shares of the whole variance), largest first."""
    _, sizes, axes = np.linalg.svd(factor)
    variance = sizes**2 / n
    share = variance / max(variance.sum(), np.finfo(float).tiny)
    kept = np.flatnonzero(share > LEAST_SHARE)[:most]
    return axes[kept].T, variance[kept], share[kept]


def whitened(vectors: DataFrame, vector_col: str = "vector", components: int = MAX_COMPONENTS) -> DataFrame:
    """One row for each row of ``vectors`` and principal component, with the row's whitened coordinate.

    ``vector_col`` holds vectors of whole numbers. Components and means come from the distinct vectors, so that copies
    don't weigh more. Added to the other columns: ``component`` (from 1, by falling variance), ``n`` (distinct
    vectors), ``deviation`` (the sum over all dimensions of (n * x - sum of x) squared, exact, null beyond 64 bits),
    ``whitened``, ``explained`` (the component's share of the variance) and ``identity_error`` (how far the covariance
    of the whitened distinct vectors is from the identity, measured by a pass over them).

    Null vectors have no rows, nor do those of another length than most distinct vectors have (ties: the longer).
    Repeated rows each have their own. Components without variance are left out, so equal vectors alone, a single one
    or an empty table give no rows. Input columns with the names of the results are replaced.
    """
    spark = vectors.sparkSession
    results = ("component", "n", "deviation", "whitened", "explained", "identity_error")
    rows = vectors.drop(*(name for name in results if name != vector_col)).where(F.col(vector_col).isNotNull())
    distinct = reliable_checkpoint(spark)(rows.select(F.col(vector_col).alias("x")).distinct())
    lengths = distinct.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length, n = (lengths["length"], lengths["count"]) if lengths else (0, 0)
    distinct = distinct.where(F.size("x") == length)
    cells = distinct.select(F.posexplode("x").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("total")).orderBy("at").collect()
    sums = np.array([cell["total"] for cell in cells], np.int64)

    def centred(block: np.ndarray) -> np.ndarray:
        return (n * block - sums) / max(n, 1)

    axes, variance, share = np.zeros((length, 0)), np.empty(0), np.empty(0)
    if n > 1:
        axes, variance, share = principal_components(triangular_factor(distinct, centred, n), n, components)
    scaled = axes / np.sqrt(variance)
    error = 0.0
    if len(variance):
        error = float(np.abs(gram(distinct, lambda block: centred(block) @ scaled) / n - np.eye(len(variance))).max())

    @F.arrow_udf("deviation long, whitened array<double>")
    def project(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            away = n * _matrix(column) - sums if len(column) else np.zeros((0, len(sums)), np.int64)
            fits = np.abs(away).max(axis=1, initial=0) < np.sqrt(2.0**63 / max(1, len(sums)))
            deviation = pa.array((away * away).sum(axis=1), pa.int64(), mask=~fits)
            found = (away / max(n, 1)) @ scaled
            ends = pa.array(np.arange(len(found) + 1, dtype=np.int32) * scaled.shape[1], pa.int32())
            yield pa.StructArray.from_arrays([deviation, pa.ListArray.from_arrays(ends, pa.array(found.ravel()))], ["deviation", "whitened"])

    kept = [name for name in rows.columns if name != vector_col]
    found = rows.where(F.size(vector_col) == length).select(*kept, project(vector_col).alias("__row"))
    found = found.select(*kept, F.col("__row.deviation").alias("deviation"), F.posexplode("__row.whitened").alias("__at", "whitened"))
    return found.select(
        *kept, (F.col("__at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.element_at(F.lit(share.tolist() or [0.0]), F.col("__at") + 1).alias("explained"), F.lit(error).alias("identity_error"),
    )
