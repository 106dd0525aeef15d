"""Each corpus job over the tables of one folder, with production settings."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitlake.llm import (
    exact_copies,
    language_id,
    neighbours,
    packing,
    quality,
    ranked_search,
    secret_scan,
    segmentation,
    simhash,
    site_lines,
    token_counts,
    toxicity,
    whitening,
)


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def tokenizer_json() -> str:
    """The word tokenizer's file in the folder named by TOKENIZER_DIR."""
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")


def piece_model() -> bytes:
    """The SentencePiece model in the folder named by TOKENIZER_DIR."""
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def _fold(parts: int) -> Column:
    """A document's part for training and testing, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document; a fifth of them is held out from training."""
    docs = _table(spark, base_dir, "documents")
    held_out = F.coalesce(_fold(5) == 0, F.lit(False))
    model = language_id.train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.identify(F.col("text"), model).alias("p"))
    return found.select("doc_id", "held_out", "p.lang_pred", "p.score")


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely every document is toxic; a third of the labels is held out from training."""
    docs = _table(spark, base_dir, "documents")
    held_out = F.coalesce(_fold(3) == 1, F.lit(False))
    model = toxicity.train(toxicity.with_labels(docs, _table(spark, base_dir, "labels").where(~held_out)))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text counts and the verdict of the line rules for every document."""
    return quality.quality_report(_table(spark, base_dir, "documents")).drop("cleaned")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 4096 tokens."""
    return packing.pack_documents(_table(spark, base_dir, "documents"), tokenizer_json())


def simhash_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(_table(spark, base_dir, "documents"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return neighbours.nearest_vectors(_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def site_boilerplate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats on many pages."""
    return site_lines.drop_boilerplate(_table(spark, base_dir, "documents")).select("doc_id", "source", "text")


def secrets_found(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials and random strings in every document."""
    docs = _table(spark, base_dir, "documents")
    return secret_scan.secret_report(docs, secret_scan.train(secret_scan.labelled_strings(docs)))


def token_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """The number of tokens of every document."""
    return token_counts.count_tokens(_table(spark, base_dir, "documents"), piece_model())


def piece_segmentations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size and checksum of the five best segmentations of every document into pieces."""
    found = segmentation.encode_documents(_table(spark, base_dir, "documents"), piece_model())
    n_pieces = (F.length("ids") / 4).cast("long").alias("n_pieces")
    return found.select("doc_id", "rank", "score", n_pieces, F.crc32("ids").alias("ids_crc32"), "round_trip")


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding along the eight leading components, each with unit variance."""
    return whitening.whitened_components(_table(spark, base_dir, "embeddings"))


def copies_of_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of equal texts of every document, and whether it stays."""
    return exact_copies.copy_groups(_table(spark, base_dir, "documents"), all_digests=True)


def documents_for_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked_search.rank_documents(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))
