"""Whitening of embeddings by their leading principal components.

The components are found by Chebyshev-filtered subspace iteration.  The
covariance matrix is never formed: each step multiplies it with a thin block in
one pass over the centred vectors, and only that block's cells reach the driver.
A polynomial of the covariance damps the part of the spectrum that isn't wanted;
an orthogonal basis and a small eigenproblem (Rayleigh-Ritz) then give the
components, until their residuals certify them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitlake.session import materialize

#: Vectors that are multiplied at a time.
BLOCK_ROWS = 4096
#: Largest residual of a component, as a share of the largest eigenvalue.
TOLERANCE = 1e-13
#: Largest size of a fixed-point number: sums over the rows of a table stay exact.
LARGEST = float(1 << 40)


def fixed_point(embedding: Column) -> Column:
    """Each entry in 1024ths, rounded down and moved by 100,000, as long.

    Null for a vector that is null or empty, or that holds a null, non-finite or huge entry.
    """
    fits = F.forall(embedding, lambda c: F.coalesce(F.abs(c.cast("double")) * 1024 < LARGEST, F.lit(False)))
    exact = F.transform(embedding, lambda c: F.floor(c.cast("double") * 1024) + 100_000)
    return F.when(fits & (F.size(embedding) > 0), exact)


@dataclass(frozen=True)
class Whitening:
    """Leading components of a list of vectors, with what certifies them."""

    rows: int
    sums: list[int]
    components: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray
    identity_error: float


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as blocks of raw numbers, with the sum of each dimension."""
    for batch in batches:
        vectors = batch.column(0)
        dims = len(vectors.flatten()) // max(len(vectors), 1)
        numbers = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), dims)
        parts = [numbers[i : i + BLOCK_ROWS] for i in range(0, len(numbers), BLOCK_ROWS)]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([len(p) for p in parts], pa.int64()),
                pa.array([p.sum(axis=0).tolist() for p in parts], pa.list_(pa.int64())),
                pa.array([p.astype(float).tobytes() for p in parts], pa.binary()),
            ],
            ["rows", "sums", "numbers"],
        )


class _Covariance:
    """The covariance of stored blocks of vectors, as products with thin matrices."""

    def __init__(self, blocks: DataFrame, rows: int, sums: list[int]):
        self.blocks, self.rows, self.mean = blocks, rows, np.array([s / rows for s in sums])

    def _total(self, shape: tuple[int, ...], of_block) -> np.ndarray:
        """The sum over all blocks of what ``of_block`` gives for their centred vectors."""
        mean = self.mean

        def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros(shape)
            for batch in batches:
                for numbers in batch["numbers"]:
                    total += of_block(np.frombuffer(numbers).reshape(-1, len(mean)) - mean)
            yield pd.DataFrame({"cell": np.arange(total.size), "value": total.ravel()})

        cells = self.blocks.select("numbers").mapInPandas(partial, "cell int, value double")
        summed = cells.groupBy("cell").agg(F.sum("value").alias("value")).toPandas().sort_values("cell")
        return summed["value"].to_numpy().reshape(shape) / self.rows

    def __matmul__(self, thin: np.ndarray) -> np.ndarray:
        return self._total(thin.shape, lambda x: x.T @ (x @ thin))

    def trace(self) -> float:
        return float(self._total((1,), lambda x: np.array([(x * x).sum()]))[0])


def _smallest_eigenvalue(matrix: _Covariance, steps: int = 8) -> float:
    """About the lower end of the spectrum, by a few Lanczos steps from a random vector."""
    dims = len(matrix.mean)
    basis = np.zeros((dims, 0))
    vector = np.random.default_rng(1).standard_normal((dims, 1))
    for _ in range(min(steps, dims)):
        basis = np.hstack([basis, vector / np.linalg.norm(vector)])
        image = matrix @ basis[:, -1:]
        vector = image - basis @ (basis.T @ image)
        vector -= basis @ (basis.T @ vector)
        products = image if basis.shape[1] == 1 else np.hstack([products, image])
        if np.linalg.norm(vector) <= 1e-10 * np.linalg.norm(image):
            break
    values, turn = np.linalg.eigh(basis.T @ products)
    return max(0.0, values[0] - np.linalg.norm(vector) * abs(turn[-1, 0]))


def _damp(matrix: _Covariance, basis: np.ndarray, image: np.ndarray, low: float, cut: float, top: float, degree: int) -> np.ndarray:
    """A Chebyshev polynomial of ``matrix`` times ``basis``, small on [low, cut] and 1 at ``top``.

    ``image`` is the matrix times ``basis``, which the first step uses.
    """
    half, middle = (cut - low) / 2, (cut + low) / 2
    first = ratio = half / (top - middle)
    before, now = basis, (image - middle * basis) * (ratio / half)
    for _ in range(degree - 1):
        following = 1 / (2 / first - ratio)
        step = (matrix @ now - middle * now) * (2 * following / half)
        before, now, ratio = now, step - ratio * following * before, following
    return now


def leading_components(matrix: _Covariance, wanted: int, spare: int = 24, degree: int = 12, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and unit eigenvectors as columns.

    ``spare`` further directions are carried along, so that close eigenvalues
    at the edge don't slow the search down.  Fails if the residuals don't
    certify the result in ``rounds`` rounds.
    """
    dims = len(matrix.mean)
    size = min(dims, wanted + spare)
    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((dims, size)))[0]
    low = _smallest_eigenvalue(matrix) if size < dims else 0.0
    for _ in range(rounds):
        image = matrix @ basis
        values, turn = np.linalg.eigh(basis.T @ image)
        order = np.argsort(-values)
        values, basis, image = values[order], basis @ turn[:, order], image @ turn[:, order]
        left_over = np.linalg.norm(image - basis * values, axis=0)[:wanted]
        if left_over.max() <= TOLERANCE * max(values[0], 0):
            return values[:wanted], basis[:, :wanted]
        basis = np.linalg.qr(_damp(matrix, basis, image, low if low < values[-1] else 0.0, values[-1], values[0], degree))[0]
    raise RuntimeError(f"the components are not certain after {rounds} rounds; largest residual {left_over.max():g}")


def fit(vectors: DataFrame, column: str, components: int = 8) -> Whitening | None:
    """The leading components of all vectors in ``column``, arrays of long of one length.

    Directions in which the vectors don't differ can't be whitened, so there
    may be fewer than ``components``.  None if there is no vector.
    """
    blocks = materialize(vectors.select(column).mapInArrow(_pack, "rows long, sums array<long>, numbers binary"), "vectors")
    sums = blocks.select("rows", F.posexplode("sums").alias("at", "sum")).groupBy("at")
    sums = sums.agg(F.sum("rows").alias("rows"), F.sum("sum").alias("sum")).orderBy("at").collect()
    if not sums:
        return None
    matrix = _Covariance(blocks, sums[0]["rows"], [s["sum"] for s in sums])
    trace = matrix.trace()
    if trace == 0:
        nothing = np.zeros(0)
        return Whitening(matrix.rows, [s["sum"] for s in sums], np.zeros((len(sums), 0)), nothing, nothing, 0.0)
    values, basis = leading_components(matrix, min(components, len(sums)))
    some = values > 1e-12 * values[0]
    values, basis = values[some], basis[:, some]
    whitened = basis / np.sqrt(values)
    error = np.abs(whitened.T @ (matrix @ whitened) - np.eye(len(values))).max()
    return Whitening(matrix.rows, [s["sum"] for s in sums], basis, values, values / trace, float(error))


def whiten(vector: Column, model: Whitening) -> Column:
    """The whitened coordinates of each vector, as an array of double."""
    mean = np.array([s / model.rows for s in model.sums])
    turn = model.components / np.sqrt(model.eigenvalues)

    @F.pandas_udf("array<double>")
    def project(vectors: pd.Series) -> pd.Series:
        return pd.Series(list((np.stack(vectors.to_numpy()) - mean) @ turn) if len(vectors) else [], dtype=object)

    return project(vector)


def whitened_components(vectors: DataFrame, components: int = 8) -> DataFrame:
    """A row for each vector and component: its whitened coordinate and the fit's figures.

    ``vectors`` has ``vec_id`` and ``embedding``.  Vectors that
    :func:`fixed_point` refuses take no part; of several lengths, the one that
    most vectors have counts (the longer one if equal).  Repeated rows count
    and return each, ids may be null, and other columns are ignored.  Without
    vectors, or if all are equal, the result is empty.  ``deviation`` is the
    exact squared distance from the mean, times the squared number of rows;
    null if it doesn't fit 64 bits.
    """
    rows = vectors.select("vec_id", fixed_point(F.col("embedding")).alias("x")).where(F.col("x").isNotNull())
    lengths = rows.groupBy(F.size("x").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("size"))
    usual = lengths.first()
    rows = rows.where(F.size("x") == (usual["size"] if usual else 0))
    model = fit(rows, "x", components)
    if model is None or not len(model.eigenvalues):
        names = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        return vectors.sparkSession.createDataFrame([], names)
    sums = F.array(*[F.lit(s).cast("long") for s in model.sums])
    apart = F.zip_with("x", sums, lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(model.rows).cast("long")), s))
    squared = F.aggregate(apart, F.lit(0).cast("long"), lambda total, a: F.try_add(total, F.try_multiply(a, a)))
    out = rows.select("vec_id", squared.alias("deviation"), F.posexplode(whiten(F.col("x"), model)).alias("at", "whitened"))
    return out.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.rows).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.array(*[F.lit(float(e)) for e in model.explained]), F.col("at")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
