"""Vector search behind a coarse partition: recall, copies, odd and few vectors."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from orbitlake.llm import neighbours


def search(spark, vectors, ids=None, **settings):
    rows = [(i, [float(x) for x in v], 0) for i, v in zip(ids or range(len(vectors)), vectors, strict=True)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank int")
    found = defaultdict(list)
    for r in neighbours.nearest_vectors(table, F.col("vec_id") % 20 == 0, **settings).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r["rank"], r.vec_id, r.score))
    return found


def nearest(vectors, q, k=20):
    scores = vectors @ vectors[q]
    return [i for i in np.lexsort((np.arange(len(vectors)), -scores)) if i != q][:k]


@pytest.mark.parametrize("spread", [0.15, 3.0])  # clustered and nearly even
def test_recall(spark, spread):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((40, 24))
    points = (centres[rng.integers(0, 40, 4000)] + spread * rng.standard_normal((4000, 24))).astype(np.float32).astype(float)
    found = search(spark, points, block=200)
    assert set(found) == set(range(0, 4000, 20)) and {len(f) for f in found.values()} == {20}
    hits = sum(len({i for _, i, _ in found[q]} & set(nearest(points, q))) for q in found)
    assert hits >= 0.95 * 20 * len(found)
    cells = neighbours.fit_cells(points, 21)
    assert (neighbours.cells_to_visit(points, cells, 20) <= 5) == (spread < 1)


def test_copies_beyond_a_block(spark):
    rng = np.random.default_rng(3)
    points = rng.standard_normal((900, 8)).astype(np.float32).astype(float)
    points[300:700] = points[300]
    found = search(spark, points, block=100)
    for q in range(300, 700, 20):
        want = [i for i in nearest(points, q) if 300 <= i < 700]
        got = [i for _, i, _ in found[q] if 300 <= i < 700]
        assert got == [i for i in range(300, 700) if i != q][: len(got)] and len(got) >= len(want)


def test_few_and_odd_vectors(spark):
    assert not search(spark, np.zeros((0, 3)))
    assert [len(f) for f in search(spark, np.eye(5)).values()] == [4]
    large = search(spark, [[3e38] * 4, [2e38] * 4, [-3e38] * 4, [1, 0, 0, 0], [1, 2, 3]], [0, 1, 2, 3, 20])
    assert [i for _, i, _ in large[0]] == [1, 3, 2] and 20 not in large
    assert [i for _, i, _ in search(spark, [[1, 1]] * 3, [20, 20, 5])[20]] == [5]


def test_few_products_are_summed_in_order(monkeypatch):
    rng = np.random.default_rng(4)
    points = rng.standard_normal((3000, 64))
    points[50:60] = points[7]
    rows = pd.DataFrame({"vec_id": range(3000), "embedding": list(points)})
    want = [(q, i, neighbours.exact_products(points[q], points[[i]])[0]) for q in range(0, 3000, 500) for i in nearest(points, q)]
    summed = []
    in_order = neighbours.exact_products
    monkeypatch.setattr(neighbours, "exact_products", lambda q, v: summed.append(len(v)) or in_order(q, v))
    assert list(neighbours._nearest_in_block(rows[::500], rows, 20)) == want
    assert max(summed) < 40
