"""Trained models, tokens, packing and vector search: held-out accuracy, round trips, brute force."""

import os
import random
import zlib
from collections import defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from orbitlake.llm import language_id, neighbours, packing, queries, segmentation, token_counts, toxicity

TEXTS = [None, "", " ", "A plain text.", "two  spaces\nand 漢字 🧿", "naïve café's 3.14 <|endoftext|>", "word " * 5000]


def documents(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")


def test_languages_of_held_out_texts(spark):
    rng, words = random.Random(3), {"en": "the of and house water".split(), "de": "der und haus wasser nicht".split()}
    rows = [(i, " ".join(rng.choices(words[lang], k=20)), lang) for i, lang in enumerate(["en", "de"] * 60)]
    model = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    predict = language_id.Scorer(model).predict
    assert [predict(t)[0] for t in ("the house", "nichts hauser", "12 ½ !", None, "")] == ["en", "de", "und", "und", "und"]
    assert predict("m²")[0] != "und"  # a letter, though no whole word of letters
    empty = language_id.train(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert language_id.Scorer(empty).predict("text") == ("und", 0.0)


def test_toxic_passage_in_a_long_text(spark):
    rng, usual = random.Random(4), [f"w{chr(97 + i)}{chr(97 + j)}" for i, j in product(range(12), repeat=2)]
    rows = [(i, " ".join(rng.choices(usual, k=60) + ["nasty"] * (i % 2)), i % 2) for i in range(400)]
    model = toxicity.train(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    plain = " ".join(rng.choices(usual, k=3000))
    assert model.probability(plain + " nasty " + plain) > 0.7 > 0.5 > model.probability(plain)
    assert model.probability(None) == model.probability("") < 0.5


def test_rare_toxic_words_of_every_language(spark):
    # made-up words: each language has its own ordinary ones, and two that only five toxic texts hold
    rng, languages = random.Random(8), ["ab", "cde", "fgh", "ijk"]
    usual = {lang: ["".join(rng.choices(lang + "mnop", k=5)) for _ in range(80)] for lang in languages}
    text = lambda lang, toxic: " ".join([*rng.choices(usual[lang], k=40), *[f"vile{lang}", f"foul{lang}"][: 2 * toxic]])
    docs = [(i, text(languages[i % 4], i < 24)) for i in range(800)]
    labels = [(i, int(i < 24)) for i in range(799)] + [(0, 0), (0, 1), (None, 1), (5000, 1), (799, None)]
    labelled = toxicity.with_labels(
        spark.createDataFrame([*docs, (None, "no id"), (-1, "no label")], "doc_id long, text string"),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
    )
    assert sorted((r.doc_id, r.toxic) for r in labelled.collect()) == [(i, int(i < 24)) for i in range(799)]
    model = toxicity.train(labelled)
    for lang in languages:
        assert model.probability(text(lang, True)) > 0.7 > model.probability(text(lang, False))
    assert toxicity.train(labelled.where("toxic = 0")).probability("any") == toxicity.train(labelled.limit(0)).probability(None) == 0.5


def test_tokens_equal_the_unigram_tokenizer(spark):
    counter, segmenter = token_counts.TokenCounter(queries.piece_model()), segmentation.Segmenter(queries.piece_model())
    sp = segmenter.pieces.processor
    vocabulary = [(sp.id_to_piece(i), sp.get_score(i)) for i in range(sp.get_piece_size())]
    exact = Tokenizer(models.Unigram(vocabulary, 0, True))
    for text in TEXTS[1:]:
        want = exact.encode(sp.normalize(text)).ids if text else []
        ids = np.frombuffer(segmenter.encode(text)[0], "<u4").tolist()
        assert ids == want and counter.count(text) == len(want) and segmenter.decode(ids) == text


def test_n_best_equals_all_segmentations():
    segmenter = segmentation.Segmenter(queries.piece_model())

    def every(marked, edges, at):
        if at == 0:
            return [(0.0, ())]
        return [(s + v, (*i, p)) for n, v, p in edges[at - 1] for s, i in every(marked, edges, at - n)]

    for text in ("house on", "the cat"):
        marked = "▁" + text.replace(" ", "▁")
        want = sorted((s for s, _ in every(marked, segmenter.pieces.edges(marked), len(marked))), reverse=True)[:6]
        got = segmenter.n_best(text, 6)
        assert [s for s, _ in got] == want and {segmenter.decode(np.frombuffer(i, "<u4").tolist()) for _, i in got} == {text}
        assert len({i for _, i in got}) == 6


def test_segmentations_are_handed_over_in_small_parts(monkeypatch):
    monkeypatch.setattr(segmentation, "BATCH_BYTES", 2000)
    texts = ["some words of a text", None, ""] * 50
    batch = pa.RecordBatch.from_arrays([pa.array(range(150)), pa.array(texts)], ["doc_id", "text"])
    segmenter = segmentation.Segmenter(queries.piece_model())
    parts = list(segmentation.segment_batches([batch], segmenter, 5))
    assert len(parts) > 3 and all(sum(map(len, part["ids"].to_pylist())) < 2500 for part in parts)
    got = [tuple(row.values()) for part in parts for row in part.to_pylist()]
    assert got == [(i, k, *found) for i, text in enumerate(texts) for k, found in enumerate(segmenter.n_best_checked(text, 5), 1)]


def test_documents_get_their_n_best_segmentations(spark):
    segmenter, docs = segmentation.Segmenter(queries.piece_model()), documents(spark, TEXTS)
    got = defaultdict(list)
    for r in segmentation.encode_documents(docs, queries.piece_model()).orderBy("doc_id", "rank").collect():
        assert r.round_trip
        assert segmenter.decode(np.frombuffer(r.ids, "<u4").tolist()) == (TEXTS[r.doc_id] or "")
        got[r.doc_id].append((r["rank"], r.score, len(r.ids) // 4, zlib.crc32(r.ids)))
    for i, text in enumerate(TEXTS):
        ranks, scores, sizes, checksums = zip(*got[i], strict=True)
        best = segmenter.encode(text)[0]
        assert ranks == tuple(range(1, 6 if text and text.strip() else len(ranks) + 1))
        assert list(scores) == sorted(scores, reverse=True) and len(set(checksums)) == len(ranks)
        assert (sizes[0], checksums[0]) == (len(best) // 4, zlib.crc32(best))


@pytest.mark.parametrize("seed", range(12))
def test_bin_completion_is_optimal(seed):
    rng = random.Random(seed)
    sizes = sorted((rng.randint(2, 10) for _ in range(rng.randint(1, 8))), reverse=True)

    def fewest(left, bins):
        if not left:
            return len(bins)
        fits = {b for b in bins if b >= left[0]}
        tries = [fewest(left[1:], tuple(sorted([*(b for i, b in enumerate(bins) if i != bins.index(f)), f - left[0]]))) for f in fits]
        return min([*tries, fewest(left[1:], (*bins, 10 - left[0]))])

    plan = packing.complete_bins(np.bincount(sizes, minlength=11), 10)
    assert sorted((n for p, times in plan for n in p * times), reverse=True) == sizes
    assert all(sum(p) <= 10 for p, _ in plan) and sum(times for _, times in plan) == fewest(sizes, ())


@pytest.mark.parametrize("pieces", [{1: 100_000}, {1: 50_000, 2: 30_000, 5: 7_000}, {1: 90_000, 3000: 10, 4096: 3}])
def test_short_pieces_share_sequences(pieces):
    counts = np.zeros(4097, np.int64)
    counts[list(pieces)] = list(pieces.values())
    plan = packing.complete_bins(counts, 4096)
    packed = sum(times * np.bincount(pattern, minlength=4097) for pattern, times in plan)
    assert (packed == counts).all() and all(sum(pattern) <= 4096 for pattern, _ in plan)
    assert sum(times for _, times in plan) == -(-int(counts @ np.arange(4097)) // 4096)


def test_packed_pieces_hold_the_tokenizer_ids(spark):
    path = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, want, bins = Tokenizer.from_file(str(path)), {}, defaultdict(list)
    for i, text in enumerate(TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want |= {(i, k // 64): (k, len(ids[k : k + 64]), zlib.crc32(ids[k : k + 64].tobytes())) for k in range(0, len(ids), 64)}
    rows = packing.pack_documents(documents(spark, TEXTS), path.read_text(), capacity=64, rows_per_bucket=10).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == want
    for r in rows:
        bins[r.sequence_id].append((r.offset, r.length))
    for places in bins.values():
        ends = [0, *np.cumsum([length for _, length in sorted(places)])]
        assert [at for at, _ in sorted(places)] == ends[:-1] and ends[-1] <= 64
    assert packing.pack_documents(documents(spark, []), path.read_text()).count() == 0


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    points = rng.standard_normal((300, 16)).round(1)
    points[40:80] = points[40]  # ties
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    bad = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (None, [1.0] * 16), (904, [None] + [1.0] * 15)]
    vectors = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in neighbours.nearest_vectors(vectors, F.col("vec_id") % 20 == 0, k=20, block=100).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    hits = 0
    for q in range(0, 300, 20):
        scores = neighbours.exact_products(points[q], points)
        want = [(int(i), scores[i]) for i in np.lexsort((np.arange(300), -scores)) if i != q][:20]
        hits += len(set(want) & set(got[q]))
        assert got[q] == sorted(got[q], key=lambda x: (-x[1], x[0]))
    assert set(got) == set(range(0, 300, 20)) and hits >= 0.98 * 300
