"""Encoding texts to pieces and back, with the n best segmentations.

A forward Viterbi pass over a word's piece lattice gives the best score up to
each place.  An A-star search then walks backward from the word's end, with
those scores as its exact estimate of what is still to come, so complete
segmentations leave its queue in order of their score.  A text's segmentations
combine those of its words.
"""

from __future__ import annotations

import heapq
from array import array
from bisect import insort
from collections.abc import Iterable, Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from orbitlake.llm.memo import Memo
from orbitlake.llm.pieces import SPACE, Pieces

Segmentation = tuple[float, tuple[int, ...]]

#: A task hands over its segmentations whenever their ids reach so many bytes.
BATCH_BYTES = 4 << 20


class Segmenter:
    """Encoder and decoder; ``model`` holds the bytes of a SentencePiece file."""

    def __init__(self, model: bytes):
        self.pieces = Pieces(model)
        self.words = Memo(lambda word: self._best_two(SPACE + word), capacity=300_000)
        self.inner = Memo(self._best_two, capacity=100_000)
        self.choices = Memo(lambda key: self._options(*key), capacity=30_000)
        self.written = [piece.replace(SPACE, " ").encode() for piece in self.pieces.text]
        for byte, i in self.pieces.bytes.items():
            self.written[i] = bytes([byte])

    def search(self, marked: str, n: int) -> tuple[list[Segmentation], float]:
        """Up to ``n`` segmentations of a word, with the space mark before it, best first, and the next one's score.

        Of equal scores the one with the longer last piece comes first, then
        the longer piece before it, and so on: read as a number, the set of
        its cuts is the smaller one.
        """
        edges = self.pieces.edges(marked)
        best, follow = [0.0], [edges[0][0]]
        for end, pieces in enumerate(edges, 1):
            top = float("-inf")
            for edge in pieces:
                if (total := best[end - edge[0]] + edge[1]) > top:
                    top, chosen = total, edge
            best.append(top)
            follow.append(chosen)
        queue: list[tuple] = [(-best[-1], 0, len(marked), 0.0, None)]
        found: list[Segmentation] = []
        while queue and len(found) < n:
            _, cuts, at, score, path = queue.pop(0)
            room = n - len(found)  # each entry leads to a segmentation of exactly its score
            worst = queue[room - 1][0] if len(queue) >= room else float("inf")
            del queue[room:]
            while at:  # the edge that keeps the score is followed at once, the others wait
                pieces, chosen = edges[at - 1], follow[at]
                if len(pieces) > 1:
                    for edge in pieces:
                        if edge is not chosen and (rating := -(best[at - edge[0]] + score + edge[1])) <= worst:
                            entry = (rating, cuts | 1 << at - edge[0], at - edge[0], score + edge[1], (edge[2], at, path))
                            insort(queue, entry)
                            del queue[room:]
                            worst = queue[-1][0] if len(queue) >= room else float("inf")
                score += chosen[1]
                path = (chosen[2], at, path)
                at -= chosen[0]
                cuts |= 1 << at
            found.append((score, self._ids(marked, path)))
        return found, -queue[0][0] if queue else float("-inf")

    def _ids(self, marked: str, path: tuple | None) -> tuple[int, ...]:
        """The ids along a chain of ``(piece, its end, rest)``."""
        ids: list[int] = []
        while path:
            piece, end, path = path
            if piece == self.pieces.unknown_id:
                ids += self.pieces.ids_of(marked[end - 1])
            else:
                ids.append(piece)
        return tuple(ids)

    def _spells(self, ids: tuple[int, ...], marked: str) -> bool:
        """Whether decoding ``ids`` gives the word again."""
        return b"".join(map(self.written.__getitem__, ids)) == marked.replace(SPACE, " ").encode("utf-8", "replace")

    def _best_two(self, marked: str) -> tuple[bytes, float, float, bool]:
        """The best ids as bytes, their score, how far the second best is behind, and whether the best spell the word.

        Parts that no piece reaches across are looked up by themselves, as
        they recur more often than whole words.
        """
        parts = self.pieces.parts(marked)
        if len(parts) > 1:
            known = [self.words[part[1:]] if part[0] == SPACE else self.inner[part] for part in parts]
            ids, scores, behind, spelled = zip(*known, strict=True)
            return b"".join(ids), sum(scores), min(behind), all(spelled)
        [(score, best)], second = self.search(marked, 1)
        return array("I", best).tobytes(), score, score - second, self._spells(best, marked)

    def encode(self, text: str | None) -> tuple[bytes, float, float]:
        """The best ids of a text as little-endian 32-bit integers, its score, and the second best's deficit."""
        if not text:
            return b"", 0.0, float("inf")
        ids, scores, behind, _ = zip(*map(self.words.__getitem__, self.pieces.split(text)), strict=True)
        return b"".join(ids), sum(scores), min(behind)

    def n_best(self, text: str | None, n: int) -> list[tuple[float, bytes]]:
        """Up to ``n`` segmentations of a text, best first, as score and ids in bytes; earlier words differ first in ties."""
        return [(score, ids) for score, ids, _ in self.n_best_checked(text, n)]

    def n_best_checked(self, text: str | None, n: int) -> list[tuple[float, bytes, bool]]:
        """:func:`n_best`, each with whether decoding it gives the text again.

        A segmentation among the n best departs from the best one only in
        words whose second choice is among the n - 1 least costly.
        """
        words = self.pieces.split(text) if text else []
        if not words:
            return [(0.0, b"", not text)]
        ids, scores, behind, spelled = map(list, zip(*map(self.words.__getitem__, words), strict=True))
        open_ = sorted(heapq.nsmallest(n - 1, range(len(words)), key=lambda i: (behind[i], i)))
        options = [self.choices[words[i], n] for i in open_]
        combined: list[tuple[float, tuple[int, ...]]] = [(0.0, ())]  # what is lost, and each open word's choice
        for choices in options:
            order = count()
            sums = [(lost + choices[0][0] - score, next(order), (*taken, k)) for lost, taken in combined for k, (score, *_) in enumerate(choices)]
            combined = [(lost, taken) for lost, _, taken in heapq.nsmallest(n, sums)]
        same = " ".join(words).replace(SPACE, " ") == text
        found = []
        for _, taken in combined:
            for i, choices, k in zip(open_, options, taken, strict=True):
                scores[i], ids[i], spelled[i] = choices[k]
            found.append((sum(scores), b"".join(ids), same and all(spelled)))
        return sorted(found, key=lambda each: -each[0])

    def _options(self, word: str, n: int) -> list[tuple[float, bytes, bool]]:
        """The n best segmentations of a word, each with whether it spells the word."""
        marked = SPACE + word
        return [(score, array("I", ids).tobytes(), self._spells(ids, marked)) for score, ids in self.search(marked, n)[0]]

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids, without the space that encoding puts before it."""
        return b"".join(map(self.written.__getitem__, ids)).decode("utf-8", "replace")[1:]


def encode_documents(docs: DataFrame, model: bytes, n: int = 5) -> DataFrame:
    """The ``n`` best segmentations of every row's whole text.

    Returns ``doc_id, rank, score, ids, round_trip``, a row for each
    segmentation: rank 1 is the best, ``ids`` are its piece ids as little-endian
    32-bit integers, and ``round_trip`` tells whether decoding gives the text again.  A text with fewer segmentations has fewer
    rows; a null or empty one has a single segmentation without pieces.
    Repeated rows and null ids stay; other columns are ignored.
    """
    found = T._parse_datatype_string("rank int, score double, ids binary, round_trip boolean")
    schema = T.StructType([docs.schema["doc_id"], *found.fields])
    return docs.select("doc_id", "text").mapInArrow(lambda batches: segment_batches(batches, Segmenter(model), n), schema)


def segment_batches(batches: Iterable[pa.RecordBatch], segmenter: Segmenter, n: int) -> Iterator[pa.RecordBatch]:
    """The rows of :func:`encode_documents` for batches of ids and texts, in parts of about ``BATCH_BYTES``."""
    for batch in batches:
        doc_ids, texts = batch.columns
        first, held, found = 0, 0, []
        for i, text in enumerate(texts, 1):
            found.append(segmenter.n_best_checked(text.as_py(), n))
            held += sum(len(ids) for _, ids, _ in found[-1])
            if held >= BATCH_BYTES or i == len(texts):
                yield _rows(doc_ids.slice(first, len(found)), found)
                first, held, found = i, 0, []


def _rows(doc_ids: pa.Array, found: list[list[tuple[float, bytes, bool]]]) -> pa.RecordBatch:
    """A row for each segmentation of each document."""
    document = pa.array([i for i, best in enumerate(found) for _ in best], pa.int32())
    rank = pa.array([k for best in found for k in range(1, len(best) + 1)], pa.int32())
    score, ids, same = zip(*(each for best in found for each in best), strict=True)
    columns = [doc_ids.take(document), rank, pa.array(score, pa.float64()), pa.array(ids, pa.binary()), pa.array(same, pa.bool_())]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "rank", "score", "ids", "round_trip"])
