"""Nearest vectors by inner product, from one-bit codes with an exact finish.

Each vector is rotated at random and kept as the signs of its coordinates.  The
inner product of a query with such a code, divided by a correction scalar,
estimates the true one, and the error is bounded with high probability.  Only
vectors whose upper bound reaches the nearest found so far are compared exactly.

A coarse partition stands in front of the codes.  Its centres come from a bounded
sample, every vector is assigned to one cell, and a query visits the cells nearest
to it.  How many it takes to find the share ``RECALL`` of the neighbours is measured
on the sample: few where vectors form clusters, nearly all where they are spread
evenly.  Cells are searched in blocks, so a task holds one block of queries and one
of vectors, whatever the size of the tables.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orbitlake.session import materialize

#: Standard deviations of the estimate that the error bound allows for.
BOUND = 4.0
#: Share of the nearest vectors that must lie in the cells a query visits.
RECALL = 0.98
#: The partition has at most so many cells, fitted on so many numbers (65,536 vectors of 64 dimensions).
MAX_CELLS = 1024
SAMPLE_NUMBERS = 1 << 22


def rotation(dimensions: int, seed: int = 0) -> np.ndarray:
    """A random rotation, the same for every task."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits, lengths, and correction scalars of non-zero vectors.

    The correction is the inner product of the unit vector with its code.
    """
    lengths = np.linalg.norm(vectors, axis=1)
    turned = vectors @ turn / lengths[:, None]
    return np.packbits(turned > 0, axis=1), lengths, np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1])


def estimate(queries: np.ndarray, code: tuple, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products and error bounds, a row for each query."""
    bits, lengths, corrections = code
    d = queries.shape[1]
    signs = np.unpackbits(bits, axis=1, count=d).astype(np.float32) * 2 - 1
    reach = np.linalg.norm(queries, axis=1)[:, None]
    raw = (queries / reach @ turn).astype(np.float32) @ signs.T / np.sqrt(d)
    spread = np.sqrt(np.maximum(1 - corrections**2, 0) / max(d - 1, 1)) / corrections * lengths
    return raw * (lengths / corrections) * reach, BOUND * reach * spread


def exact_products(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products in double precision, summed in order, so that equal vectors score alike."""
    total = np.zeros(len(vectors))
    for q, column in zip(query, vectors.T, strict=True):
        total += q * column
    return total


def _nearest_in_block(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> Iterator[tuple[int, int, float]]:
    """Each query's ``k`` nearest among ``rows``, ties to the smaller id."""
    rows = rows.sort_values("vec_id")
    ids, vectors = rows["vec_id"].to_numpy(), np.stack(rows["embedding"].to_numpy()).astype(float)
    points = np.stack(queries["embedding"].to_numpy()).astype(float)
    turn = rotation(vectors.shape[1])
    code = encode(vectors, turn)
    longest = code[1].max()
    for first in range(0, len(points), 256):
        part = points[first : first + 256]
        guesses, errors = estimate(part, code, turn)
        products = part @ vectors.T
        for query_id, point, guess, error, product in zip(
            queries["vec_id"].iloc[first : first + 256], part, guesses, errors, products, strict=True
        ):
            own = np.searchsorted(ids, query_id)
            n = min(k, len(ids))
            if own < len(ids) and ids[own] == query_id:
                guess[own] = -np.inf
                n = min(k, len(ids) - 1)
            if not n:
                continue
            likely = np.argpartition(-guess, n - 1)[:n]
            possible = guess + error >= product[likely].min()
            possible[likely] = True
            chosen = np.flatnonzero(possible)
            close = product[chosen]
            slack = 1e-12 * len(point) * np.linalg.norm(point) * longest  # more than two orders of summing differ by
            chosen = chosen[close >= np.partition(close, -n)[-n] - slack]
            scores = exact_products(point, vectors[chosen])
            for i in np.lexsort((ids[chosen], -scores))[:n]:
                yield int(query_id), int(ids[chosen[i]]), float(scores[i])


def _usable(embedding: Column) -> Column:
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embedding.isNotNull() & finite & F.exists(embedding, lambda x: x != 0)


def _directions(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit_cells(sample: np.ndarray, cells: int, steps: int = 10) -> np.ndarray:
    """Centres of ``cells`` groups of like directions (k-means on the sample)."""
    points = _directions(sample)
    centres = points[np.random.default_rng(0).choice(len(points), cells, replace=False)]
    for _ in range(steps):
        own = (points @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        used = np.linalg.norm(sums, axis=1) > 0
        centres[used] = _directions(sums[used])
    return centres


def cells_to_visit(sample: np.ndarray, centres: np.ndarray, k: int) -> int:
    """How many of its nearest cells a query visits to find ``RECALL`` of its ``k`` nearest vectors."""
    chosen = np.random.default_rng(1).choice(len(sample), min(len(sample), 500), replace=False)
    own = (_directions(sample) @ centres.T).argmax(axis=1)
    places = []
    for i in chosen:
        scores = sample @ sample[i]
        scores[i] = -np.inf
        order = np.empty(len(centres), int)
        order[np.argsort(-(centres @ sample[i]))] = np.arange(len(centres))
        places.append(order[own[np.argpartition(-scores, k)[:k]]])
    return int(np.quantile(np.concatenate(places), RECALL, method="higher")) + 1


def _partition(rows: DataFrame, k: int, block: int) -> dict[int, tuple[np.ndarray, int]]:
    """Centres and cells to visit, by length of the vectors; lengths that fit into one block have none."""
    found = {}
    for size, n in rows.groupBy("size").count().where(F.col("count") > block).collect():
        most = max(SAMPLE_NUMBERS // size, 2 * k)
        share = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < int(min(1.0, most / n) * (1 << 30))
        sample = rows.where((F.col("size") == size) & share).select("embedding").toPandas()["embedding"]
        cells = min(n // block + 1, MAX_CELLS, len(sample) // 32)
        if cells > 1 and len(sample) > k + 1:
            vectors = np.stack(sample.to_numpy()).astype(float)
            centres = fit_cells(vectors, cells)
            found[size] = centres, cells_to_visit(vectors, centres, k)
    return found


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, block: int = 8192) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest vectors of each query.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` marks the
    queries, which are compared with every other row of the cells they visit.
    Null and zero vectors and those with a null or non-finite component take no
    part, nor do rows without an id; of repeated ids one row counts.  Vectors of
    different lengths are only compared with their like.  Other columns are
    ignored.  Of equal vectors the ``k + 1`` smallest ids are searched: no query
    can have more of them among its nearest, however many copies there are.
    """
    usable = vectors.where(F.col("vec_id").isNotNull() & _usable(F.col("embedding")))
    rows = usable.select("vec_id", "embedding", is_query.alias("query"), F.size("embedding").alias("size"))
    rows = materialize(rows.dropDuplicates(["vec_id"]), "vectors")
    partition = _partition(rows, k, block)

    @F.pandas_udf("int")
    def own_cell(embeddings: pd.Series) -> pd.Series:
        best = lambda v: int((partition[len(v)][0] @ v).argmax()) if len(v) in partition else 0
        return embeddings.map(best)

    copies = Window.partitionBy("embedding").orderBy("vec_id")
    first = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    stored = materialize(first.select("size", own_cell("embedding").alias("cell"), "vec_id", "embedding"), "cells")
    filled = {(r.size, r.cell): r["count"] for r in stored.groupBy("size", "cell").count().collect()}

    @F.pandas_udf("array<int>")
    def visited(embeddings: pd.Series) -> pd.Series:
        def cells(v: np.ndarray) -> list[int]:
            if len(v) not in partition:
                return [0]
            centres, least = partition[len(v)]
            order = np.argsort(-(centres @ v), kind="stable")
            held = np.cumsum([filled.get((len(v), int(c)), 0) for c in order])
            return order[: max(least, int(np.searchsorted(held, k + 1)) + 1)].tolist()

        return embeddings.map(cells)

    asked = rows.where("query").select("size", visited("embedding").alias("cells"), "vec_id", "embedding")
    asked = materialize(asked, "queries").withColumn("cell", F.explode("cells")).drop("cells")
    # a row for each cell: into how many blocks its vectors and its queries go
    visits = asked.groupBy("size", "cell").count().collect()
    blocks = rows.sparkSession.createDataFrame(
        [(r.size, r.cell, r["count"] // block + 1, filled.get((r.size, r.cell), 0) // block + 1) for r in visits],
        "size int, cell int, query_blocks int, row_blocks int",
    )
    part = lambda salt, n: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.col(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    keys = ("size", "cell", "i", "j")
    left = asked.join(blocks, ["size", "cell"]).withColumn("i", part("query", "query_blocks")).withColumn("j", each("row_blocks"))
    right = stored.join(blocks, ["size", "cell"]).withColumn("j", part("row", "row_blocks")).withColumn("i", each("query_blocks"))
    left, right = (side.select(*keys, "vec_id", "embedding") for side in (left, right))

    def search(asked: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        found = _nearest_in_block(asked, stored, k) if len(asked) and len(stored) else ()
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
