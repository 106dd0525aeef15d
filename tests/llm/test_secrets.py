"""Secrets in whole documents: plain patterns, planted random strings, ordinary identifiers.

All credentials and random strings here are made up for the test.
"""

import hashlib
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from orbitlake.llm import secret_scan

WORDS = (
    "account setting connection pool size user profile image parser request handler server house water people "
    "question because through example kitchen yellow jungle project value xenon fox quick brown lazy dog factory bean proxy"
).split()
PATTERNS = [
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12),
    ("access", r"AKIA[A-Z0-9]+", 18),
    ("hex", r"[0-9a-f]+", 16),
]
ORDINARY = [
    "getUserAccountSettings", "MAX_CONNECTION_POOL_SIZE", "user_profile_image_size", "server/request/handler/example",
    "-" * 60, "=" * 40, "_" * 30, "house-water-people-question",
]


@pytest.fixture(scope="module")
def ratios(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(WORDS, k=60))) for i in range(200)] + [(None, None), (900, "")]
    return secret_scan.train(secret_scan.labelled_strings(spark.createDataFrame(rows, "doc_id long, text string")))


def plain_spans(text):
    """The patterns' matches, each pattern on its own over the whole text."""
    found = []
    for kind, (name, pattern, least) in enumerate(PATTERNS):
        for m in re.finditer(pattern, text, re.ASCII):
            if len(m[m.lastindex or 0]) >= least:
                found.append((m.start(), kind, f"{name}:{m.start()}:{m.end()}"))
    return [written for _, _, written in sorted(found)]


def test_pattern_spans_equal_plain_patterns(spark, ratios):
    rng = random.Random(4)
    bits = ["password", "Token", "API_key", "apikey", "'", '"', " ", "  ", ":", "=", "AKIA", "AKIAAKIA", "é", "ſecret", "toKen", "\n", "-", "."]
    piece = lambda: rng.choice(bits) if rng.random() < 0.8 else "".join(rng.choices(rng.choice(["0123456789abcdef", "ABC123", "xyz/+_"]), k=rng.randint(8, 24)))
    texts = [None, "", "a" * 200_000, "0" * 100_000 + " " + "AKIA" * 9] + ["".join(piece() for _ in range(rng.randint(1, 40))) for _ in range(1500)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    rows = secret_scan.secret_report(docs, ratios).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        want = plain_spans(texts[r.doc_id] or "")
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert [s for s in r.spans.split(",") if s and not s.startswith("random")] == want
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(w.startswith(n) for w in want) for n, _, _ in PATTERNS)


def test_planted_random_strings_are_found_and_identifiers_stay(spark, ratios):
    rng = random.Random(6)
    alphabets = [string.ascii_letters + string.digits, string.ascii_uppercase + "234567", string.ascii_lowercase + string.digits]
    keys = ["".join(rng.choices(rng.choice(alphabets), k=rng.randint(24, 48))) for _ in range(300)]
    around = lambda middle: " ".join([*rng.choices(WORDS, k=30), middle, *rng.choices(WORDS, k=30)])
    planted = [around(key) for key in keys]
    docs = spark.createDataFrame(list(enumerate(planted + [around(o) for o in ORDINARY * 5])), "doc_id long, text string")
    spans = {r.doc_id: r.spans for r in secret_scan.secret_report(docs, ratios).collect()}
    exact = [f"random:{t.index(k)}:{t.index(k) + len(k)}" for t, k in zip(planted, keys, strict=True)]
    assert sum(spans[i] == want for i, want in enumerate(exact)) >= 0.98 * len(keys)
    assert {spans[i] for i in range(len(keys), len(spans))} == {""}
    masked = docs.select("doc_id", secret_scan.mask_secrets(F.col("text"), ratios).alias("text")).collect()
    assert sum(keys[r.doc_id] in r.text for r in masked if r.doc_id < len(keys)) <= 0.02 * len(keys)


def test_no_documents(spark, ratios):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert secret_scan.secret_report(none, ratios).count() == 0
    assert secret_scan.train(secret_scan.labelled_strings(none)).shape == (128, 128)
