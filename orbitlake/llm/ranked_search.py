"""Ranked search of many queries at once, sharing what they have in common.

Queries that share terms also share parts of every document's score.  The sets
of terms that queries have in common are mined once and form a graph: its leaves
are terms, its inner nodes are shared sets, and each query adds up a few nodes.
A task works the graph out for a slab of documents at a time, each node once.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orbitlake.session import materialize

#: Queries that are searched together; their terms and shared sets fit into a task.
QUERIES_AT_ONCE = 256
#: Cells (nodes times documents) that a task works out at a time: 32 MB.
CELLS = 1 << 22

#: Bytes of text as bytes of terms: A-Z in lower case, other separators as a space.
_TERM_BYTES = bytes(
    b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower()
)


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text: runs of ASCII letters and digits and of all other characters beyond ASCII."""
    return text.translate(_TERM_BYTES).split()


@dataclass(frozen=True)
class SharedSums:
    """How the scores of queries are added up: leaves first, then ``nodes`` in order."""

    leaves: list[int]  # the term of each leaf; a term repeated in a query has several
    nodes: list[list[int]]
    queries: list[list[int]]


def share_terms(queries: list[list[int]]) -> SharedSums:
    """A graph of the term sets that queries share.

    The largest set that two queries (or sets found before) have in common
    becomes a node, which replaces its terms wherever they all stand; this
    repeats until no two share more than one summand.
    """
    leaf_of: dict[tuple[int, int], int] = {}
    sets: list[set[int]] = []
    for query in queries:
        repeats = [(term, i) for term, n in Counter(query).items() for i in range(n)]
        sets.append({leaf_of.setdefault(r, len(leaf_of)) for r in repeats})
    n_leaves, n_queries = len(leaf_of), len(sets)

    def pairs(i: int, others: range) -> Iterator[tuple[int, int, int]]:
        return ((-n, j, i) for j in others if (n := len(sets[i] & sets[j])) > 1)

    heap = [p for i in range(n_queries) for p in pairs(i, range(i))]
    heapq.heapify(heap)
    while heap:
        size, i, j = heapq.heappop(heap)
        common = sets[i] & sets[j]
        if len(common) < 2:
            continue
        if len(common) < -size:  # some of it has been shared since
            heapq.heappush(heap, (-len(common), i, j))
            continue
        known = next((k for k in (i, j) if k >= n_queries and sets[k] == common), None)
        node = len(sets) if known is None else known
        for k, other in enumerate(sets):
            if k != node and common <= other:
                other -= common
                other.add(n_leaves + node - n_queries)
        if known is None:
            sets.append(common)
            for p in pairs(node, range(node)):
                heapq.heappush(heap, p)
    return _in_order([t for t, _ in leaf_of], sets, n_queries)


def _in_order(leaves: list[int], sets: list[set[int]], n_queries: int) -> SharedSums:
    """The graph with every node behind the nodes that it adds up."""
    n, inner = len(leaves), sets[n_queries:]
    place, nodes = {i: i for i in range(n)}, []
    for root in range(len(inner)):
        stack = [root]
        while stack:
            missing = [c - n for c in inner[stack[-1]] if c not in place]
            if missing:
                stack += missing
                continue
            done = stack.pop()
            if done + n not in place:
                place[done + n] = n + len(nodes)
                nodes.append(sorted(place[c] for c in inner[done]))
    return SharedSums(leaves, nodes, [sorted(place[c] for c in s) for s in sets[:n_queries]])


def _postings(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``(doc_id, n, terms, counts)``: all terms of a document counted, those of the vocabulary listed."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, ends, found, counts = [], [0], [], []
            for text in batch.column(1):
                words = terms(text.as_py() or b"")
                own = Counter(map(vocabulary.get, words))
                own.pop(None, None)
                totals.append(len(words))
                found += own.keys()
                counts += own.values()
                ends.append(len(found))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(v, pa.int32())) for v in (found, counts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(totals, pa.int64()), *lists], ["doc_id", "n", "terms", "counts"])

    texts = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return texts.mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<int>")


class _Best:
    """The ``k`` best documents of each query so far, best first, ties to smaller ids."""

    def __init__(self, n_queries: int, k: int):
        self.k = k
        self.scores = [np.zeros(0, np.int64)] * n_queries
        self.ids = [np.zeros(0, np.int64)] * n_queries

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        held = self.scores[query]
        likely = scores >= (held[-1] if len(held) == self.k else 1)
        if likely.any():
            scores, ids = np.append(held, scores[likely]), np.append(self.ids[query], ids[likely])
            order = np.lexsort((ids, -scores))[: self.k]
            self.scores[query], self.ids[query] = scores[order], ids[order]


def _rank(postings: DataFrame, items: list, sums: SharedSums, weights: np.ndarray, documents: int, length: int, k: int) -> DataFrame:
    """Each task's ``k`` best documents of each query."""
    leaf_terms = np.array(sums.leaves)
    slab = max(16, CELLS // (len(leaf_terms) + len(sums.nodes)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        best = _Best(len(items), k)
        for batch in batches:
            for first in range(0, batch.num_rows, slab):
                part = batch.slice(first, slab)
                ids, n = (part.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
                found, tf = (part.column(i).flatten().to_numpy(zero_copy_only=False).astype(np.int64) for i in (2, 3))
                at = np.repeat(np.arange(len(ids)), part.column(2).value_lengths().to_numpy(zero_copy_only=False))
                m = 75 + 25 * n * documents // length
                of_term = np.zeros((len(weights), len(ids)), np.int64)
                of_term[found, at] = weights[found] * (1_000_000_000 * tf // (1000 * tf + 12 * m[at]))
                cells = np.empty((len(leaf_terms) + len(sums.nodes), len(ids)), np.int64)
                cells[: len(leaf_terms)] = of_term[leaf_terms]
                for node, parts in enumerate(sums.nodes, len(leaf_terms)):
                    cells[parts].sum(axis=0, out=cells[node])
                for query, parts in enumerate(sums.queries):
                    best.add(query, cells[parts].sum(axis=0), ids)
        for item, scores, ids in zip(items, best.scores, best.ids, strict=True):
            yield pa.RecordBatch.from_arrays(
                [pa.array([item] * len(ids), pa.int64()), pa.array(ids), pa.array(scores)], ["item_id", "doc_id", "score"]
            )

    return postings.mapInArrow(search, "item_id long, doc_id long, score long")


def _search(docs: DataFrame, queries: list[Row], k: int) -> DataFrame:
    """The best documents of a few queries, each task's own."""
    vocabulary: dict[bytes, int] = {}
    numbered = [[vocabulary.setdefault(t, len(vocabulary)) for t in terms(q["text"].encode())] for q in queries]
    postings = materialize(_postings(docs, vocabulary), "postings")
    total = postings.where("n > 0").agg(F.count("*").alias("documents"), F.sum("n").alias("length")).first()
    weights = np.zeros(len(vocabulary), np.int64)
    for row in postings.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df")).collect():
        weights[row["term"]] = math.floor(1000 * math.log((2 * total["documents"] + 2) / (2 * row["df"] + 1)))
    some = postings.where(F.size("terms") > 0)
    return _rank(some, [q["item_id"] for q in queries], share_terms(numbered), weights, total["documents"], total["length"], k)


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` best documents of every query.

    ``queries`` has ``item_id`` and ``text``, ``docs`` has ``doc_id`` and
    ``text``; other columns are ignored.  A query's term counts as often as it
    stands there.  Texts without terms find nothing and aren't found.  Rows
    without an id take no part; of an item's repeated rows, the text that
    sorts last counts, while repeated documents count and return each.
    Queries are taken in blocks, each in one pass over all documents.
    """
    texts = queries.where(F.col("item_id").isNotNull()).groupBy(F.col("item_id").cast("long").alias("item_id"))
    texts = texts.agg(F.max("text").alias("text")).where(F.col("text").rlike(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"))
    blocks = texts.count() // QUERIES_AT_ONCE + 1
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for block in range(blocks):
        rows = texts.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id").collect()
        if rows:
            found = found.unionByName(_search(docs, rows, k))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")
