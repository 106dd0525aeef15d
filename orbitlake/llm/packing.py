"""Packing tokenized documents into fixed-length training sequences.

Documents are cut into pieces of at most ``capacity`` tokens.  Which pieces
share a sequence depends on their lengths alone, and there are at most
``capacity`` different lengths however many documents there are.  So the plan
is made from the number of pieces of each length: a pattern of lengths that
fill a sequence, and how often it is used.  Spark counts the lengths, numbers
the pieces of each length, and looks up each piece's place in the plan.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from orbitlake.session import materialize

Pattern = tuple[int, ...]


class WordIds:
    """Ids of whole texts, put together from those of their words.

    For tokenizers that lower-case and drop white space, so that a text's ids
    are those of its words in a row.  Words recur, so each worker remembers
    their ids as little-endian 32-bit integers.  A full stop or comma after a
    letter is a token of its own and case doesn't matter, so only the bare
    lower-case words are tokenized.  ``capacity`` bounds both memories.
    """

    def __init__(self, tokenizer_json: str, capacity: int = 750_000):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.capacity = capacity
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        for token, i in self.tokenizer.get_vocab().items():
            self.ends_word[i] = token.endswith("</w>")
        self.words: dict[str, bytes] = {}
        self.bare: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        split = [text.replace("\n", " ").split(" ") for text in texts]
        for known in (self.words, self.bare):
            if len(known) > self.capacity:
                known.clear()
        here = set().union(*split)
        new = here.difference(self.words)
        marked = {word for word in new if word.endswith((".", ",")) and _ends_in_letter(word[:-1])}
        whole, ended = list(new - marked), list(marked)
        bare, stems = _lowered(whole), _lowered([word[:-1] for word in ended])
        self._learn({*bare, *stems, ".", ","}.difference(self.bare))
        self.words.update(zip(whole, map(self.bare.__getitem__, bare), strict=True))
        for word, stem in zip(ended, stems, strict=True):
            self.words[word] = self.bare[stem] + self.bare[word[-1]]
        ids = {word: self.words[word] for word in here}
        return (b"".join(map(ids.__getitem__, words)) for words in split)

    def _learn(self, words: set[str]) -> None:
        """Tokenize new words; those of letters only many at a time, told apart by their end tokens."""
        letters = [word for word in words if word.isalpha()]
        rows = [letters[i : i + 200] for i in range(0, len(letters), 200)]
        alone = [word for word in words if not word.isalpha()]
        for row, found in zip(rows, self.tokenizer.encode_batch_fast(list(map(" ".join, rows)), add_special_tokens=False), strict=True):
            ids = np.array(found.ids, "<u4")
            ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
            if len(ends) == len(row):
                data = ids.tobytes()
                self.bare.update(zip(row, [data[a:b] for a, b in zip([0, *ends], ends, strict=False)], strict=True))
            else:  # lower-casing can turn a letter into several characters
                alone += row
        for word, found in zip(alone, self.tokenizer.encode_batch_fast(alone, add_special_tokens=False), strict=True):
            self.bare[word] = np.array(found.ids, "<u4").tobytes()


def _ends_in_letter(word: str) -> bool:
    """Whether a mark behind the word is a token of its own.

    Lower-casing can put an accent behind the last letter, which a mark would
    join.  A word with ``<`` may hold a special token, so it stays whole.
    """
    return word[-1:].lower()[-1:].isalpha() and "<" not in word


def _lowered(words: list[str]) -> list[str]:
    """The words with those in ASCII in lower case, as most differ in case only; none has a line break."""
    plain = [word if word.isascii() and "<" not in word else "" for word in words]
    return [low or word for low, word in zip("\n".join(plain).lower().split("\n"), words, strict=False)]


@lru_cache(maxsize=1)
def _word_ids(tokenizer_json: str) -> WordIds:
    return WordIds(tokenizer_json)


def token_pieces(text: Column, tokenizer_json: str, end_id: int, capacity: int) -> Column:
    """A text's number of tokens with ``end_id`` at its end, and each piece's checksum.

    A struct of ``n`` and ``crcs``; null counts as the empty text.
    """

    @F.pandas_udf("n long, crcs array<long>")
    def of(texts: pd.Series) -> pd.DataFrame:
        encoder, end, step = _word_ids(tokenizer_json), np.array([end_id], "<u4").tobytes(), 4 * capacity
        sizes, crcs = [], []
        for i in range(0, len(texts), 500):
            for ids in encoder.encode([text or "" for text in texts[i : i + 500]]):
                data = ids + end
                sizes.append(len(data) // 4)
                crcs.append([zlib.crc32(data[k : k + step]) for k in range(0, len(data), step)])
        return pd.DataFrame({"n": sizes, "crcs": crcs})

    return of(text)


def _fillings(room: int, counts: np.ndarray, limit: int) -> list[Pattern]:
    """Undominated ways to fill ``room`` with the lengths at hand, least waste first.

    One piece that fits exactly replaces any other filling, so it is the
    only one then.  Otherwise exact pairs come first, then fillings to which
    nothing can be added, found by taking the largest length that fits.
    """
    if room and counts[room]:
        return [(room,)]
    lengths = np.flatnonzero(counts[: room + 1])[::-1]
    if not len(lengths):
        return [()]
    pairs = lengths[(2 * lengths >= room) & (counts[room - lengths] > (2 * lengths == room))]
    found: list[Pattern] = [(int(a), room - int(a)) for a in pairs[:limit]]
    if found:
        return found
    smallest, steps = int(lengths[-1]), 50 * limit

    def fill(left: int, start: int, chosen: Pattern) -> Iterator[Pattern]:
        nonlocal steps
        if left < smallest:
            yield chosen
            return
        fits = int(np.searchsorted(-lengths, -left))
        for k in range(max(start, fits), len(lengths)):
            length = int(lengths[k])
            for times in range(min(int(counts[length]), left // length), 0, -1):
                steps -= 1
                if found and steps < 0:  # the first filling is always completed
                    return
                yield from fill(left - times * length, k + 1, chosen + (length,) * times)
        if not any(chosen.count(length) < counts[length] for length in lengths[fits:].tolist()):
            yield chosen

    for chosen in fill(room, 0, ()):
        found.append(chosen)
        if sum(chosen) == room or len(found) >= 4 * limit:
            break
    found = sorted(set(found), key=lambda c: (room - sum(c), len(c)))
    kept: list[Pattern] = []
    for chosen in found:
        if not any(_dominates(other, chosen) for other in kept):
            kept.append(chosen)
    return kept[:limit] or [()]


def _dominates(large: Pattern, small: Pattern) -> bool:
    """Whether the pieces of ``small`` fit into those of ``large`` taken as bins."""
    if not small:
        return True
    first, rest = small[0], small[1:]
    return any(
        length >= first and _dominates((*large[:i], length - first, *large[i + 1 :]), rest)
        for i, length in enumerate(large)
    ) if len(small) <= 6 else False


def complete_bins(counts: np.ndarray, capacity: int, max_nodes: int = 20_000, limit: int = 12) -> list[tuple[Pattern, int]]:
    """Patterns of lengths, and how many sequences use each, for ``counts[length]`` pieces.

    Bin completion by branch and bound: each step fills the sequence of the
    largest piece left in one of the undominated ways and repeats that while
    the pieces last.  The first descent always takes the best fit and gives
    the first solution; a branch is left once its waste rules out a better
    one.  The search ends when no waste could be saved, or after
    ``max_nodes`` steps beyond the first solution, with the best one found.
    """
    counts = counts.astype(np.int64).copy()
    sizes = np.arange(len(counts))
    total = int((counts * sizes).sum())
    least = max(-(-total // capacity), int(counts[capacity // 2 + 1 :].sum()))
    best: list[tuple[Pattern, int]] = []
    best_used = None
    path: list[tuple[Pattern, int]] = []
    used, packed, nodes = 0, 0, 0
    top = len(counts) - 1

    def choices() -> Iterator[tuple[Pattern, int]]:
        nonlocal top
        while not counts[top]:
            top -= 1
        counts[top] -= 1
        ways = _fillings(capacity - top, counts, limit)
        counts[top] += 1
        options = []
        for way in ways:
            pattern = (top, *way)
            times = min(int(counts[length]) // pattern.count(length) for length in set(pattern))
            options.append((pattern, times))
        if len(ways) > 1 or len(ways[0]) != 1 or sum(ways[0]) != capacity - top:
            options += [(pattern, 1) for pattern, times in options if times > 1]
        return iter(options)

    def change(pattern: Pattern, times: int) -> None:
        nonlocal used, packed, top
        for length in pattern:
            counts[length] -= times
        used += times
        packed += times * sum(pattern)
        top = max(top, pattern[0])

    stack = [choices()] if total else []
    while stack:
        option = next(stack[-1], None)
        if option is None:
            stack.pop()
            if path:
                pattern, times = path.pop()
                change(pattern, -times)
            continue
        change(*option)
        path.append(option)
        nodes += best_used is not None
        if packed == total:
            if best_used is None or used < best_used:
                best, best_used = list(path), used
            if best_used <= least:
                break
        elif best_used is None or used + -(-(total - packed) // capacity) < best_used:
            stack.append(choices())
            continue
        pattern, times = path.pop()
        change(pattern, -times)
        if nodes > max_nodes:
            break
    return best


def _places(plan: list[tuple[Pattern, int]]) -> dict[str, np.ndarray]:
    """The plan by length: from which number on pieces of a length go where."""
    rows, taken, sequence = [], {}, 0
    for pattern, times in plan:
        offset = 0
        for length in sorted(set(pattern), reverse=True):
            each = pattern.count(length)
            first = taken.get(length, 0)
            rows.append((length, first, each, sequence, offset))
            taken[length] = first + each * times
            offset += each * length
        sequence += times
    rows.sort()
    return dict(zip(("length", "first", "each", "sequence", "offset"), np.array(rows, np.int64).reshape(-1, 5).T, strict=True))


def pack_documents(
    docs: DataFrame, tokenizer_json: str, end_id: int = 1, capacity: int = 4096, rows_per_bucket: int = 2000
) -> DataFrame:
    """The place of every piece of every document in the packed sequences.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.
    Each document's ids end with ``end_id``; only longer ones are cut.  A null
    or empty text is that one id.  Repeated rows are packed each; a null
    ``doc_id`` is carried along; other columns are ignored; no documents give
    no rows.  Pieces of one length are numbered within hashed buckets and the
    buckets' counts summed up, so a very common length is no single task.
    """
    spark = docs.sparkSession
    tokens = docs.select("doc_id", token_pieces(F.col("text"), tokenizer_json, end_id, capacity).alias("t"))
    start = F.col("piece").cast("long") * capacity
    pieces = materialize(
        tokens.select("doc_id", F.col("t.n").alias("n"), F.posexplode("t.crcs").alias("piece", "ids_crc32")).select(
            "doc_id", "piece", start.alias("start"), F.least(F.lit(capacity), F.col("n") - start).alias("length"), "ids_crc32"
        ),
        "pieces",
    )
    buckets = pieces.count() // rows_per_bucket + 1
    pieces = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    sizes = materialize(pieces.groupBy("length", "bucket").agg(F.count("*").alias("n")), "piece-lengths")
    counts = np.zeros(capacity + 1, np.int64)
    for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).toLocalIterator():  # a row for each length at most
        counts[row.length] = row.n
    places = spark.sparkContext.broadcast(_places(complete_bins(counts, capacity)))

    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("length", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("doc_id", "piece"))
    numbered = pieces.withColumn("within", within).join(offsets, ["length", "bucket"])

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        p, length, number = places.value, length.to_numpy(), number.to_numpy()
        key = lambda size, n: size * (1 << 48) + n
        at = np.searchsorted(key(p["length"], p["first"]), key(length, number), "right") - 1
        bins, slot = np.divmod(number - p["first"][at], p["each"][at])
        return pd.DataFrame({"sequence_id": p["sequence"][at] + bins, "offset": p["offset"][at] + slot * length})

    found = numbered.withColumn("place", place("length", F.col("before") + F.col("within") - 1))
    return found.select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")
