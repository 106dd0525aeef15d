"""Exact copies of texts, found by progressive refinement.

Texts are compared by length first.  Those whose length occurs again are told
apart by a hash of their beginning, and only those that still share both are
hashed in full.  What a step leaves over reaches the next one as a bitmap of
fixed size, so no text is ever shuffled.  A bit that two keys share only means
that a text is hashed in vain; it never makes a copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitlake.operators.columns import quote
from orbitlake.session import materialize

#: Bits of the bitmap of keys that occur again: 2 MB.
BITS = 1 << 24
#: Characters at the beginning of a text that are hashed before the whole.
BEGINNING = 64


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _bit(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BITS))


def _bitmap(keys: DataFrame) -> Column:
    """A scalar with one bit for each ``key`` of a frame."""
    bit = _bit(F.col("key"))
    set_bit = F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))
    words = keys.groupBy((bit / 64).cast("int").alias("word")).agg(F.bit_or(set_bit).alias("bits"))
    every = keys.sparkSession.range(BITS // 64).select(F.col("id").cast("int").alias("word"))
    filled = every.join(words, "word", "left").select("word", F.coalesce("bits", F.lit(0)).alias("bits"))
    in_order = F.sort_array(F.collect_list(F.struct("word", "bits")))
    return materialize(filled.agg(in_order["bits"].alias("bitmap")), "bitmap").scalar()


def _occurs_again(key: Column, bitmap: Column) -> Column:
    bit = _bit(key)
    return F.getbit(F.get(bitmap, (bit / 64).cast("int")), (bit % 64).cast("int")) == 1


def copy_groups(docs: DataFrame, keep: Sequence[str] = (), all_digests: bool = False) -> DataFrame:
    """``(doc_id, *keep, keep_id, group_size, kept, text_sha256)``, a row for each document.

    Texts are equal when :func:`normalised` makes them identical; a null text
    equals an empty one.  Of a group, the row with the smallest ``doc_id``
    (``keep_id``) stays.  Rows that repeat an id and its text can't be told
    apart: all that carry the smallest id are kept, and each counts in
    ``group_size``.  A null id is never the smallest unless a group has no
    other.  ``text_sha256`` is the digest by which the text was compared, null
    if its length and beginning were enough, unless ``all_digests`` are wanted.
    ``keep`` names further columns to carry along.  The texts are read twice,
    and never written or shuffled.
    """
    own = "_" * max(map(len, docs.columns))  # longer than any given name, so no clash
    text, key, compared, digest = own + "text", own + "key", own + "compared", own + "digest"
    # one column a step, so that Spark works each out once
    rows = docs.withColumn(text, normalised(F.col("text")))
    rows = rows.withColumn(key, F.struct(F.length(text).alias("length"), F.xxhash64(F.left(text, F.lit(BEGINNING))).alias("beginning")))

    keys = materialize(rows.select(f"{key}.*"), "text_keys")
    lengths = keys.groupBy("length").agg(F.count("*").alias("n")).where("n > 1").select("length")
    same_length = keys.join(lengths, "length", "left_semi")
    again = same_length.groupBy("length", "beginning").agg(F.count("*").alias("n")).where("n > 1")

    bitmap = _bitmap(again.select(F.struct("length", "beginning").alias("key")))
    rows = rows.withColumn(compared, _occurs_again(F.col(key), bitmap))
    sha256 = F.when(F.lit(all_digests) | F.col(compared), F.sha2(text, 256))
    carried = ["doc_id", *[quote(c) for c in keep]]
    hashed = materialize(rows.select(*carried, key, compared, sha256.alias(digest)), "text_digests")
    groups = hashed.where(compared).groupBy(F.col(digest).alias(own + "join"))
    groups = groups.agg(F.min("doc_id").alias(own + "id"), F.count("*").alias(own + "n")).where(F.col(own + "n") > 1)
    # a text that wasn't compared in full joins on a short key of its own, which no group has
    own_key = F.when(F.col(compared), F.col(digest)).otherwise(F.hex(F.xxhash64(key, "doc_id")))
    found = hashed.withColumn(own + "join", own_key).join(groups, own + "join", "left")
    keep_id = F.when(F.col(own + "n").isNull(), F.col("doc_id")).otherwise(F.col(own + "id"))
    return found.select(
        *carried,
        keep_id.alias("keep_id"),
        F.coalesce(own + "n", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        F.col(digest).alias("text_sha256"),
    )
