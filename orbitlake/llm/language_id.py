"""Language identification by words, with shorter character n-grams for unseen ones.

A word known from training scores each language by its log frequency there.
Any other word is scored by its n-grams of the greatest length of which one
is known, from five characters down to one.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitlake.llm.sampling import bounded_sample

WORD = re.compile(r"[^\W\d_]+")
LONGEST = 5
SMOOTHING = 0.1


@dataclass
class LanguageModel:
    """Row numbers of words and n-grams in one table of log frequencies per language."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    scores: np.ndarray


def train(rows: DataFrame, per_language: int = 1500) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of about ``per_language`` documents of each language.

    Spark counts words and n-grams; those seen less than three times are
    left out.  What the driver gets is bounded by the sample.
    """
    labelled = rows.where("lang is not null and text is not null")
    words = (
        bounded_sample(labelled, "lang", per_language)
        .select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("key"))
        .groupBy("lang", "key")
        .agg(F.count("*").alias("n"))
    )
    padded = F.concat(F.lit("^"), "key", F.lit("$"))
    starts = lambda n: F.sequence(F.lit(1), F.length(padded) - n + 1)
    grams = F.flatten(
        F.array(
            *(
                F.when(
                    F.length(padded) >= n, F.transform(starts(n), lambda i, n=n: F.substring(padded, i, F.lit(n)))
                ).otherwise(F.array().cast("array<string>"))
                for n in range(1, LONGEST + 1)
            )
        )
    )
    counted = words.select("lang", "n", F.explode(grams).alias("key")).groupBy("lang", "key").agg(F.sum("n").alias("n"))
    known = words.withColumn("kind", F.lit(0)).unionByName(counted.withColumn("kind", F.length("key"))).where("n >= 3").toPandas()

    languages = sorted(known["lang"].unique())
    index: tuple[dict[str, int], dict[str, int]] = ({}, {})
    tables, first = [np.zeros((0, len(languages)))], 0
    for kind, part in known.groupby("kind"):
        table = part.pivot_table(index="key", columns="lang", values="n", aggfunc="sum", fill_value=0)
        table = table.reindex(columns=languages, fill_value=0)
        counts = table.to_numpy(float) + SMOOTHING
        tables.append(np.log(counts / counts.sum(axis=0)))
        index[kind > 0].update(zip(table.index, range(first, first + len(table)), strict=True))
        first += len(table)
    return LanguageModel(languages, *index, np.concatenate(tables))


class Scorer:
    """Scores texts by a model; remembers the rows of up to ``capacity`` unseen words."""

    def __init__(self, model: LanguageModel, capacity: int = 300_000):
        self.model = model
        self.capacity = capacity
        self.unseen: dict[str, tuple[int, ...]] = {}

    def _back_off(self, word: str) -> tuple[int, ...]:
        grams, padded = self.model.grams, f"^{word}$"
        for n in range(min(LONGEST, len(padded)), 0, -1):
            found = [row for i in range(len(padded) - n + 1) if (row := grams.get(padded[i : i + n])) is not None]
            if found:
                return tuple(found)
        return ()

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 without a letter.

        The sum of the words' scores is divided by the root of their number,
        as neighbouring words aren't independent evidence.
        """
        words = WORD.findall(text.lower()) if text else []
        if not self.model.languages or not any(map(str.isalpha, "".join(words))):
            return "und", 0.0
        rows = list(map(self.model.words.get, words))
        total = self.model.scores[[row for row in rows if row is not None]].sum(axis=0)
        rest, weights = [], []
        if len(self.unseen) > self.capacity:
            self.unseen.clear()
        for word in (w for w, row in zip(words, rows, strict=True) if row is None):
            found = self.unseen.get(word)
            if found is None:
                found = self.unseen[word] = self._back_off(word)
            rest += found
            weights += [1 / len(found)] * len(found) if found else []
        if rest:
            total = total + np.asarray(weights) @ self.model.scores[rest]
        total = (total - total.max()) / np.sqrt(len(words))
        best = int(total.argmax())
        return self.model.languages[best], float(1 / np.exp(total).sum())


def identify(text: Column, model: LanguageModel) -> Column:
    """``lang_pred`` and ``score`` of a text column, as a struct."""
    scorer: list[Scorer] = []

    @F.pandas_udf("lang_pred string, score double")
    def of(texts: pd.Series) -> pd.DataFrame:
        if not scorer:
            scorer.append(Scorer(model))
        return pd.DataFrame(map(scorer[0].predict, texts), columns=["lang_pred", "score"])

    return of(text)
