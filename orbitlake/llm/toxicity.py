"""Toxicity of texts by two Kneser-Ney word models, of toxic and of ordinary texts.

A model counts the documents of its class that hold a word.  A fixed discount is
taken off each count, and what that frees is shared out by the counts of both
classes together.  So a word seen once or twice says next to nothing, while a
few toxic documents and no ordinary one are enough.  The difference of the
models' log likelihoods is normalised by length: its mean over the worst
stretch of ``WINDOW`` words.  A long text with one abusive passage thus scores
like the passage.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitlake.session import materialize

WORD = re.compile(r"[^\W\d_]+")
# Both were chosen among training rows.
WINDOW = 2
DISCOUNT = 2.5
#: Range of a word's log-likelihood difference; words of no toxic text have the lowest.
LOWEST, HIGHEST = -2.0, 9.0
#: Rows of packed labels (64 documents each) that are broadcast; more are joined by a shuffle.
BROADCAST_ROWS = 500_000


@dataclass
class ToxicityModel:
    """Log-likelihood differences, toxic less ordinary, and the logistic curve over them."""

    words: dict[str, float]
    slope: float = 0.0
    shift: float = 0.0

    def evidence(self, text: str | None) -> float:
        """The mean difference over the worst ``WINDOW`` words; a shorter text is filled up with zeros."""
        words = WORD.findall(text.lower()) if text else []
        if not words:
            return LOWEST
        scores = np.fromiter(map(self.words.get, words, repeat(LOWEST)), float, len(words))
        sums = np.concatenate(([0.0], np.cumsum(scores)))
        return float((sums[WINDOW:] - sums[:-WINDOW]).max() if len(words) >= WINDOW else sums[-1]) / WINDOW

    def probability(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.evidence(text) + self.shift, -50, 50))))


def with_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``toxic`` of the documents that have a label.

    Labels are packed, 64 documents to a row, and reach the documents where they
    are stored, so that texts aren't shuffled unless there are very many
    labels.  Of a document's repeated labels the toxic one counts.
    """
    usable = labels.where("doc_id is not null and toxic in (0, 1)")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("doc_id", F.lit(64)).cast("int"))
    packed = usable.groupBy(F.floor(F.col("doc_id") / 64).alias("row")).agg(
        F.bit_or(bit).alias("known"), F.bit_or(F.when(F.col("toxic") == 1, bit).otherwise(F.lit(0))).alias("bits")
    )
    packed = materialize(packed, "labels")
    if packed.count() <= BROADCAST_ROWS:
        packed = F.broadcast(packed)
    at = F.pmod("doc_id", F.lit(64)).cast("int")
    found = docs.select("doc_id", "text").join(packed, F.floor(F.col("doc_id") / 64) == F.col("row"))
    return found.where(F.getbit("known", at) == 1).select("doc_id", "text", F.getbit("bits", at).cast("int").alias("toxic"))


def train(rows: DataFrame, to_fit: int = 4000) -> ToxicityModel:
    """Learn from ``doc_id``, ``text`` and ``toxic`` (0 or 1) of all ``rows``.

    A quarter of each class, but about ``to_fit`` documents at most, is kept to
    fit the curve that turns the evidence into a probability; all others are
    counted.  Without both classes every text scores 0.5.
    """
    labelled = rows.where("toxic in (0, 1) and text is not null").select("doc_id", "text", F.col("toxic").cast("int").alias("toxic"))
    share = F.lit(0.0)
    for row in labelled.groupBy("toxic").agg(F.count("*").alias("n")).collect():
        share = F.when(F.col("toxic") == row["toxic"], min(0.25, to_fit / row["n"])).otherwise(share)
    fits = F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(1_000_000)) < share * 1_000_000

    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    counts = labelled.where(~fits).select("toxic", F.explode(words).alias("word")).groupBy("word")
    counts = counts.agg(F.count_if(F.col("toxic") == 0).alias("n0"), F.count_if(F.col("toxic") == 1).alias("n1"))
    counts = materialize(counts, "toxicity-words")
    freed = lambda n: F.sum(F.least(F.col(n).cast("double"), F.lit(DISCOUNT)))
    t0, t1, f0, f1 = counts.agg(F.sum("n0"), F.sum("n1"), freed("n0"), freed("n1")).first()
    if not t0 or not t1:
        return ToxicityModel({})
    seen = counts.where("n1 > 0").toPandas()
    shared = (seen["n0"] + seen["n1"]) / (t0 + t1)
    likelihood = [
        (np.maximum(seen[n] - DISCOUNT, 0) + freed * shared) / total for n, freed, total in (("n0", f0, t0), ("n1", f1, t1))
    ]
    differences = np.clip(np.log(likelihood[1]) - np.log(likelihood[0]), LOWEST, HIGHEST)
    model = ToxicityModel(dict(zip(seen["word"], differences.tolist(), strict=True)))

    fitted = labelled.where(fits).select("toxic", _evidence(F.col("text"), model).alias("x")).toPandas()
    model.slope, model.shift = _logistic(fitted["x"].to_numpy(float), fitted["toxic"].to_numpy(float))
    return model


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3) -> tuple[float, float]:
    """Slope and shift of a logistic curve, by Newton's method.

    The rarer class weighs more, halfway to equal shares: a missed toxic text is
    worse than an alarm about an ordinary one.
    """
    if not 0 < y.sum() < len(y):
        return 0.0, 0.0
    design, beta = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    weight = np.sqrt(np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean())))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (weight * (y - p)) - ridge * beta
        curvature = (design * (weight * p * (1 - p))[:, None]).T @ design + ridge * np.eye(2)
        step = np.linalg.solve(curvature, gradient)
        beta += step * min(1.0, 20 / max(np.abs(step).max(), 1e-9))
    return float(beta[0]), float(beta[1])


def _evidence(text: Column, model: ToxicityModel) -> Column:
    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(model.evidence).astype(float)

    return of(text)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The probability that a text is toxic; a text without words has no evidence for it."""

    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([model.probability(text) for text in texts], dtype=float)

    return of(text)
