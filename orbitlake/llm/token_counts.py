"""Numbers of tokens, without making the tokens.

An Aho-Corasick automaton lists the vocabulary's pieces at each place of a word,
and dynamic programming carries the best score up to there and its number of
pieces.  Of equal scores the longest last piece wins, as in the tokenizer.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitlake.llm.memo import Memo
from orbitlake.llm.pieces import SPACE, Pieces


class TokenCounter:
    """Counts tokens of texts; ``model`` holds the bytes of a SentencePiece file."""

    def __init__(self, model: bytes):
        self.pieces = Pieces(model)
        self.words = Memo(self._count_word)

    def count(self, text: str | None) -> int:
        return sum(map(self.words.__getitem__, self.pieces.split(text))) if text else 0

    def _count_word(self, word: str) -> int:
        marked = SPACE + word
        scores, counts = [0.0], [0]
        for end, edges in enumerate(self.pieces.edges(marked)):
            best, count = float("-inf"), 0
            for length, score, piece in edges:
                start = end + 1 - length
                total = scores[start] + score
                if total > best:
                    best = total
                    count = counts[start] + (1 if piece != self.pieces.unknown_id else len(self.pieces.ids_of(marked[end])))
            scores.append(best)
            counts.append(count)
        return counts[-1]


def token_count(text: Column, model: bytes) -> Column:
    """The number of tokens of a text column; 0 for null and empty texts."""
    counter: list[TokenCounter] = []

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        if not counter:
            counter.append(TokenCounter(model))
        return pd.Series([counter[0].count(text) for text in texts], dtype="int64")

    return of(text)


def count_tokens(docs: DataFrame, model: bytes) -> DataFrame:
    """``(doc_id, n_tokens)`` for every row of ``docs``; other columns are ignored."""
    return docs.select("doc_id", token_count(F.col("text"), model).alias("n_tokens"))
