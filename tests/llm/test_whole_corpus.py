"""Exact copies, whitening and ranked search against plain Python on small made-up rows."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from orbitlake.llm import exact_copies, ranked_search, whitening

DOCS = "doc_id long, text string, keep_id int, score int"


def documents(spark, texts, ids=None):
    """Documents with ids from 0 and columns whose names clash with those of the results."""
    return spark.createDataFrame([(i, t, 7, 7) for i, t in zip(ids or range(len(texts)), texts)], DOCS)


# ------------------------------------------------------------ exact copies


def plain(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_copies_equal_plain_python(spark):
    rng = random.Random(3)
    long = "x" * 70
    texts = [None, "", " ", "\n\t", "a b", "a\n b", "a  b ", "ab", "a b", long + "one", long + "two", long + "one", "\x00", "é " * 40_000]
    texts += ["".join(rng.choices("ab \n", k=rng.randint(1, 5))) for _ in range(300)] + ["same"] * 200
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(plain(t), []).append(i)
    for every in (True, False):
        rows = exact_copies.copy_groups(documents(spark, texts), keep=["score"], all_digests=every).collect()
        assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
        for r in rows:
            group = groups[plain(texts[r.doc_id])]
            assert (r.keep_id, r.group_size, r.kept, r.score) == (group[0], len(group), r.doc_id == group[0], 7)
            digest = hashlib.sha256(plain(texts[r.doc_id]).encode()).hexdigest()
            assert r.text_sha256 == digest or (not every and len(group) == 1 and r.text_sha256 is None)


def test_copies_with_null_and_repeated_ids(spark):
    found = exact_copies.copy_groups(documents(spark, ["a", "a", "a", "b", "b", "c"], [None, 5, 5, None, None, None]))
    rows = sorted((r.text_sha256 or "", r.doc_id or 0, r.keep_id, r.group_size, r.kept) for r in found.collect())
    assert Counter(r[2:] for r in rows) == {(5, 3, True): 2, (5, 3, False): 1, (None, 2, True): 2, (None, 1, True): 1}
    assert exact_copies.copy_groups(documents(spark, [])).count() == 0


# --------------------------------------------------------------- whitening


def embeddings(spark, vectors):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], "x") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, whitened string")


def test_whitening_equals_a_full_decomposition(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.standard_normal((300, 45)) * np.linspace(0.5, 0.2, 45)).astype(np.float32)
    odd = [None, [], [None] * 45, [math.nan] * 45, [math.inf] + [0] * 44, [3e38] * 45, [1, 2]]
    rows = whitening.whitened_components(embeddings(spark, [*vectors, *odd, vectors[0]])).toPandas()
    x = np.floor(1024 * np.vstack([vectors, vectors[:1]]).astype(float)) + 100_000
    n, centred = len(x), x - x.mean(axis=0)
    values, basis = np.linalg.eigh(centred.T @ centred / n)
    expected = (centred @ basis / np.sqrt(values))[:, ::-1][:, :8]
    got = rows.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.abs(got * np.sign((got * expected).sum(axis=0)) - expected).max() < 1e-9
    assert set(rows["n"]) == {n} and rows["identity_error"].max() < 1e-10
    shares = rows.drop_duplicates("component").sort_values("component")["explained"]
    assert np.allclose(shares, values[::-1][:8] / values.sum(), rtol=1e-10)
    whole = x.astype(int)
    assert rows.drop_duplicates("vec_id").sort_values("vec_id")["deviation"].tolist() == ((n * whole - whole.sum(axis=0)) ** 2).sum(axis=1).tolist()


def test_whitening_of_few_or_equal_vectors(spark):
    assert whitening.whitened_components(embeddings(spark, [])).count() == 0
    assert whitening.whitened_components(embeddings(spark, [[1, 2]] * 5)).count() == 0
    line = whitening.whitened_components(embeddings(spark, [[0, 0, 1], [1, 1, 1], [2, 2, 1]])).collect()
    assert {r.component for r in line} == {1}
    assert sorted(abs(r.whitened) for r in line) == pytest.approx([0, math.sqrt(1.5), math.sqrt(1.5)], abs=1e-9)


# ----------------------------------------------------------- ranked search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(texts, item, k):
    found = {i: Counter(plain_terms(t)) for i, t in enumerate(texts)}
    found = {i: c for i, c in found.items() if c}
    total = sum(map(sum, (c.values() for c in found.values())))
    scores = []
    for i, counts in found.items():
        m = 75 + 25 * sum(counts.values()) * len(found) // total
        score = 0
        for term in plain_terms(item):
            df = sum(term in c for c in found.values())
            weight = math.floor(1000 * math.log((2 * len(found) + 2) / (2 * df + 1)))
            score += weight * (1_000_000_000 * counts[term] // (1000 * counts[term] + 12 * m))
        if score > 0:
            scores.append((-score, i))
    return [(rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]


def test_ranking_equals_plain_python(spark):
    rng = random.Random(7)
    words = ["der", "Die", "das", "É", "é", "n0", "x1", "ÀB", "q", "long", "_", "Z"]
    sentence = lambda n: "".join(rng.choice(words) + rng.choice([" ", "\n", "-", ", ", "\x00"]) for _ in range(n))
    texts = [None, "", "-- \n", "der " * 5000] + [sentence(rng.randint(1, 12)) for _ in range(200)] + ["der das"] * 30
    items = [None, "", "?!", "unknown"] + [sentence(rng.randint(1, 20)) for _ in range(12)] + ["der das " * 3]
    asked = spark.createDataFrame([(i, t, 0) for i, t in enumerate(items)], "item_id long, text string, rank int")
    got = ranked_search.rank_documents(documents(spark, texts), asked, k=7).collect()
    for i, item in enumerate(items):
        assert sorted((r["rank"], r.doc_id, r.score) for r in got if r.item_id == i) == plain_ranking(texts, item, 7)


def test_ranking_of_empty_and_repeated_rows(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    one = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a")], "item_id long, text string")
    assert ranked_search.rank_documents(documents(spark, ["a b"]), none).count() == 0
    assert ranked_search.rank_documents(documents(spark, []), one).count() == 0
    found = ranked_search.rank_documents(documents(spark, ["a", "a", "a", "b", "c"], [3, 3, None, 4, 5]), one).collect()
    assert sorted((r.item_id, r["rank"], r.doc_id) for r in found) == [(1, 1, 3), (1, 2, 3)]


def test_shared_sums_add_up_to_every_query():
    rng = random.Random(9)
    queries = [rng.choices(range(30), k=rng.randint(0, 25)) for _ in range(60)] + [[1, 2, 3], [1, 2, 3], [1, 2, 3, 4]]
    sums = ranked_search.share_terms(queries)
    values = [rng.randint(1, 10**6) for _ in range(30)]
    cells = [values[t] for t in sums.leaves]
    for parts in sums.nodes:
        cells.append(sum(cells[p] for p in parts))
    assert [sum(cells[p] for p in parts) for parts in sums.queries] == [sum(values[t] for t in q) for q in queries]
    assert sum(map(len, sums.nodes)) + sum(map(len, sums.queries)) < sum(map(len, queries))
