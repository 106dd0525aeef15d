"""Secrets in texts: credentials by pattern, and random strings by their characters.

Patterns find assignments to password-like names, access key ids and long
hexadecimal strings.  Other long strings are judged by two Markov models of
characters, one of random strings and one of ordinary identifiers: a string
is a secret if the first explains it better by a margin per character.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitlake.llm.sampling import bounded_sample

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ASSIGNED = ("password", "passwd", "secret", "token", "apikey", "api_key")
#: Holds every access key id, hexadecimal string and random string that is long enough.
LONG = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
RANDOM_LENGTH = 20
MARGIN = 1.0
#: Lines drawn with the characters that join words, as identifiers and headings hold them.
RULERS = "___---===+++///"

Span = tuple[int, int, int]


def labelled_strings(docs: DataFrame, max_random: int = 5000) -> DataFrame:
    """``(value, secret)``: random strings and ordinary identifiers to learn from.

    The words of six or more letters and digits that no pattern matches are
    ordinary, in all documents.  Digests of the ids of about ``max_random``
    documents, written in the usual alphabets, are random.
    """
    some = bounded_sample(docs.select("doc_id", F.lit(1).alias("any")), "any", max_random)
    digest = F.sha2(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), 256)
    base64 = F.base64(F.unhex(digest))
    random = F.array(digest, F.upper(digest), base64, F.translate(base64, "+/=", ""), F.upper(F.translate(base64, "+/=", "")))
    word = F.explode(F.split(F.coalesce("text", F.lit("")), r"[^A-Za-z0-9+/_=-]+"))
    ordinary = docs.select(word.alias("value")).where(F.length("value") >= 6).where(~F.col("value").rlike("[0-9a-f]{16}|AKIA"))
    return some.select(F.explode(random).alias("value"), F.lit(1).alias("secret")).unionByName(
        ordinary.select("value", F.lit(0).alias("secret"))
    )


def joined_styles(word: Column) -> Column:
    """``word`` alone and joined to itself: ``WordWord``, ``word_word``, ``WORD_WORD``, ``word-word/word`` and rulers."""
    lower, upper, title = F.lower(word), F.upper(word), F.initcap(word)
    return F.array(
        word, F.concat(title, title), F.concat_ws("_", lower, lower), F.concat_ws("_", upper, upper),
        F.concat(lower, F.lit("-"), lower, F.lit("/"), lower, F.lit(RULERS)),
    )


def train(strings: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of each pair of neighbouring ASCII characters, random over ordinary.

    Two first-order Markov models with one added to each count; the driver
    gets a row for each pair and label at most.  Words recur, so each is taken
    apart once and its pairs count as often as the word.  Ordinary words also
    count as identifiers join them, which running text seldom shows.
    """
    values = strings.where("length(value) > 1").groupBy("secret", "value").agg(F.count("*").alias("n"))
    styles = F.when(F.col("secret") == 0, joined_styles(F.col("value"))).otherwise(F.array("value"))
    values = values.select("secret", F.explode(styles).alias("value"), "n")
    pairs = values.select("secret", F.explode(F.sequence(F.lit(1), F.length("value") - 1)).alias("i"), "value", "n")
    counts = np.ones((2, 128, 128))
    two = F.substring(F.col("value"), F.col("i"), F.lit(2))
    for row in pairs.groupBy("secret", two.alias("pair")).agg(F.sum("n").alias("n")).collect():
        if len(row.pair) == 2 and row.pair.isascii():
            counts[row.secret, ord(row.pair[0]), ord(row.pair[1])] += row.n
    chains = np.log(counts / counts.sum(axis=2, keepdims=True))
    return (chains[1] - chains[0]).astype(np.float32)


def is_random(value: str, ratios: np.ndarray) -> bool:
    """Whether the random model explains ``value`` better by ``MARGIN`` a character."""
    codes = np.frombuffer(value.encode("ascii"), np.uint8)
    return float(ratios[codes[:-1], codes[1:]].sum()) > MARGIN * len(codes)


def find_secrets(text: str, ratios: np.ndarray | None = None) -> list[Span]:
    """``(start, kind, end)`` of each secret, in order; kinds are numbers into ``KINDS``.

    Matches of a kind don't overlap each other.  Random strings are only
    looked for where no pattern matched, and only if ``ratios`` are given.
    """
    spans = []
    lower = text.lower()
    if any(name in lower for name in ASSIGNED):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    runs = [m.span() for m in LONG.finditer(text)]
    for start, end in runs:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text, start, end)]
        spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text, start, end)]
    spans.sort()
    if ratios is None:
        return spans
    found, at, reach = [], 0, 0  # reach: where the patterns' spans before the end of a run end
    for start, end in runs:
        while at < len(spans) and spans[at][0] < end:
            reach = max(reach, spans[at][2])
            at += 1
        if reach <= start and end - start >= RANDOM_LENGTH and is_random(text[start:end], ratios):
            found.append((start, 3, end))
    return sorted(spans + found)


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def secret_report(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """Counts by kind and all spans for every row of ``docs``.

    Columns ``doc_id, n_assign, n_access, n_hex, base_sha256, spans``; spans
    are written ``kind:start:end`` in code points.  A null text has none.
    Repeated rows and null ids stay; other columns are ignored.
    """

    @F.pandas_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            spans = find_secrets(text or "", ratios)
            kinds = [kind for _, kind, _ in spans]
            base = _written([span for span in spans if span[1] < 3])
            digest = hashlib.sha256(base.encode()).hexdigest()
            rows.append((kinds.count(0), kinds.count(1), kinds.count(2), digest, _written(spans)))
        return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.select("doc_id", scan("text").alias("s")).select("doc_id", "s.*")


def mask_secrets(text: Column, ratios: np.ndarray, mask: str = "[secret]") -> Column:
    """The text with ``mask`` in place of each secret; overlapping ones get one mask."""

    def masked(text: str | None) -> str | None:
        spans = find_secrets(text, ratios) if text else []
        parts, at = [], 0
        for start, _, end in spans:
            if start >= at:
                parts += [text[at:start], mask]
            at = max(at, end)
        return "".join([*parts, text[at:]]) if spans else text

    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([masked(text) for text in texts], dtype=object)

    return of(text)
