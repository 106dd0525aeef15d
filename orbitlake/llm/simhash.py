"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint holds, for each of 64 bits, whether most of its
word shingles' hashes have it set; texts that differ little get fingerprints
that differ in few bits.  Fingerprints within ``max_bits`` are linked, and
documents linked over any number of steps form one group.

Two fingerprints that differ in at most 4 bits differ in at most 4 of their
8 bytes, so they share at least 4 bytes at equal positions.  An inverted
index of positional bytes finds them: a posting list stands for three bytes
at three positions, chosen so that any four positions hold such a triple.
Within a list the shared bytes of each pair are tallied, pairs that reach the
guaranteed minimum are kept, and their differing bits are counted.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitlake.llm.components import connected_components
from orbitlake.session import materialize

N_BYTES = 8
HASH_SEED = 42
#: Members of a posting list that are compared in one step.
BLOCK = 1024


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """The unsigned 64-bit fingerprint of one text; 0 if it has no word.

    A-Z are lower-cased; words are split at ASCII white space; a text of
    fewer words than a shingle counts as one shingle.
    """
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, HASH_SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-shingle_words])).tolist()
    ends = (ends[shingle_words - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends, strict=True)], np.uint64)
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[i : i + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(text: Column, shingle_words: int = 4) -> Column:
    """:func:`fingerprint` of a text column, as a signed long with the same bits."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return of(text)


def index_positions(shared: int) -> list[tuple[int, ...]]:
    """Position sets such that any ``shared`` of the 8 positions hold one of them.

    For four shared bytes these are 20 triples: three positions of one third
    of the bytes, or two of one third and one of the next.  For more or fewer
    shared bytes every choice of that many positions is a set of its own.
    """
    if shared != 4:
        return list(combinations(range(N_BYTES), shared))
    third = [p * 3 // N_BYTES for p in range(N_BYTES)]
    chosen = []
    for triple in combinations(range(N_BYTES), 3):
        sizes = [sum(third[p] == t for p in triple) for t in range(3)]
        if 3 in sizes or any(sizes[t] == 2 and sizes[(t + 1) % 3] == 1 for t in range(3)):
            chosen.append(triple)
    return chosen


def _posting_keys(fp: Column, max_bits: int) -> Column:
    """One key per position set: the set's number and the fingerprint's bytes there."""
    keys = []
    for number, positions in enumerate(index_positions(N_BYTES - max_bits)):
        mask = sum(0xFF << (8 * p) for p in positions)
        mask -= (mask >> 63) << 64
        keys.append(F.struct(F.lit(number).alias("set"), fp.bitwiseAND(F.lit(mask)).alias("bytes")))
    return F.array(*keys)


def _links_within(prints: np.ndarray, ids: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join what is connected within one list: a star for each part, not all pairs."""
    differing = prints[:, None] ^ prints[None, :]
    shared = (differing.view(np.uint8).reshape(*differing.shape, N_BYTES) == 0).sum(axis=2, dtype=np.uint8)
    linked = shared >= N_BYTES - max_bits
    linked[linked] = np.bitwise_count(differing[linked]) <= max_bits
    links, left = [], np.ones(len(ids), bool)
    for i in range(len(ids)):
        if not left[i]:
            continue
        left[i] = False
        front = np.array([i])
        while len(front):
            front = np.flatnonzero(linked[front].any(axis=0) & left)
            left[front] = False
            links += [(int(ids[i]), int(ids[j])) for j in front]
    return links


def similar_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``max_bits`` of each other.

    ``prints`` has one row per distinct fingerprint: ``fp`` and an integer
    ``id``.  A list of more than ``BLOCK`` members is cut into blocks by hash
    and each pair of blocks is compared on its own, so no task holds a
    whole long list and no link is lost.
    """
    postings = prints.select("fp", "id", F.explode(_posting_keys(F.col("fp"), max_bits)).alias("key"))
    sizes = postings.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("fp", "id"), F.col("blocks")).cast("int")
    lists = (
        postings.join(sizes.select("key", blocks.alias("blocks")), "key")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .groupBy("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
        .agg(F.collect_list("fp").alias("fps"), F.collect_list("id").alias("ids"))
        .where(F.size("ids") > 1)
    )

    @F.pandas_udf("array<array<long>>")
    def links(fps: pd.Series, ids: pd.Series) -> pd.Series:
        return pd.Series(
            [_links_within(np.asarray(f, np.int64).view(np.uint64), np.asarray(i), max_bits) for f, i in zip(fps, ids, strict=True)]
        )

    found = lists.select(F.explode(links("fps", "ids")).alias("link"))
    return found.select(F.col("link")[0].alias("a"), F.col("link")[1].alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for each row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, its own
    included.  Texts without words (null, empty, white space) have fingerprint
    zero and are linked like any other.  A row without a ``doc_id`` belongs
    to the group of its fingerprint but can't name one: alone, its group is
    null.  Repeated rows stay; other columns are ignored.  Equal fingerprints
    are joined before the search, so exact copies cost nothing there.
    """
    marked = materialize(docs.select("doc_id", fingerprints(F.col("text"), shingle_words).alias("fp")), "fingerprints")
    prints = materialize(marked.groupBy("fp").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    groups = connected_components(similar_links(prints.where("id is not null"), max_bits))
    named = prints.join(groups, prints.id == groups.node, "left").select(
        "fp", F.coalesce("component", "id").alias("component_id")
    )
    return marked.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the smallest ``doc_id``.

    Rows without a ``doc_id`` are kept; of repeated rows with the smallest
    ``doc_id`` one stays.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where("doc_id is null"))
