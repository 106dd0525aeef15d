"""Lookup payloads: parse raw answers, accept documents, quarantine the rest.

A lookup answer is *accepted* when its HTTP status is 200 and its body is
one JSON object whose ``neo_reference_id`` and ``close_approach_data`` are
present and not null.  Every other answer is rejected with the first reason
that applies: ``status``, ``not_json`` or ``missing_field``.  Parsing is one
``from_json`` per row with a declared schema; numbers are read as text so a
quoted number survives and the document's digits are kept for the usual
short decimals (a number with more than 17 significant digits goes through
a double).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orbitlake.functions.measures import count_matching
from orbitlake.sources.tables import write_table

CORRUPT = "_corrupt_record"

# Leaves of estimated_diameter in one unit.
_DIAMETER = T.StructType(
    [
        T.StructField("estimated_diameter_min", T.StringType()),
        T.StructField("estimated_diameter_max", T.StringType()),
    ]
)

# Declared schema of an object document, in the order the service sends it.
DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("links", T.StructType([T.StructField("self", T.StringType())])),
        T.StructField("id", T.StringType()),
        T.StructField("neo_reference_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("nasa_jpl_url", T.StringType()),
        T.StructField("absolute_magnitude_h", T.StringType()),
        T.StructField(
            "estimated_diameter",
            T.StructType(
                [T.StructField("kilometers", _DIAMETER), T.StructField("meters", _DIAMETER)]
            ),
        ),
        T.StructField("is_potentially_hazardous_asteroid", T.BooleanType()),
        T.StructField(
            "close_approach_data",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("close_approach_date", T.StringType()),
                        T.StructField("orbiting_body", T.StringType()),
                    ]
                )
            ),
        ),
        T.StructField("is_sentry_object", T.BooleanType()),
    ]
)

# Whitelisted top-level fields an object row is built from.
DOCUMENT_FIELDS = [
    "neo_reference_id",
    "name",
    "nasa_jpl_url",
    "is_potentially_hazardous_asteroid",
    "absolute_magnitude_h",
    "estimated_diameter",
    "close_approach_data",
]

# A JSON number after one of the numeric keys that objects use.  Put in quotes,
# it is read as text with the document's own digits; an escaped quote is inside
# a text and starts no key.
BARE_NUMBER = r'''("(?:absolute_magnitude_h|estimated_diameter_min|estimated_diameter_max)"\s*:\s*)(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)(?=\s*[,}\]])'''

# Orbiting body whose approaches are counted.
EARTH = "Earth"


def parse_documents(lookups: DataFrame, body: str = "body") -> DataFrame:
    """Add ``doc`` (the parsed body) and ``reason`` (null when accepted)."""
    schema = T.StructType([*DOCUMENT_SCHEMA.fields, T.StructField(CORRUPT, T.StringType())])
    parsed = F.from_json(
        F.regexp_replace(F.col(body), BARE_NUMBER, '$1"$2"'), schema, {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"}
    )
    doc = F.struct(
        *[F.col("__parsed").getField(f.name).alias(f.name) for f in DOCUMENT_SCHEMA.fields]
    )
    # The parse runs inside a one-element explode: a filter on the reason or
    # on document fields then stays above it instead of being pushed below
    # with the parse copied into the filter once per reference.
    with_doc = lookups.select("*", F.explode(F.array(parsed)).alias("__parsed"))
    return with_doc.select(
        *[F.col(c) for c in lookups.columns], doc.alias("doc"), reason_of("__parsed").alias("reason")
    )


def reason_of(parsed_col: str) -> Column:
    """First rejection reason of a parsed lookup, or null when accepted."""
    p = F.col(parsed_col)
    not_json = p.isNull() | p.getField(CORRUPT).isNotNull()
    missing = p.getField("neo_reference_id").isNull() | p.getField("close_approach_data").isNull()
    return (
        F.when(F.col("http_status").isNull() | (F.col("http_status") != 200), F.lit("status"))
        .when(not_json, F.lit("not_json"))
        .when(missing, F.lit("missing_field"))
    )


def accepted_documents(lookups: DataFrame) -> DataFrame:
    """Accepted lookups with their parsed ``doc``."""
    return parse_documents(lookups).where(F.col("reason").isNull()).drop("reason")


def skip_bad_payloads(lookups: DataFrame, quarantine: str) -> DataFrame:
    """The accepted lookups; the others are written to ``quarantine`` with their reason."""
    write_table(lookup_quarantine(lookups), quarantine, "overwrite")
    return accepted_documents(lookups)


def lookup_quarantine(lookups: DataFrame) -> DataFrame:
    """Rejected lookups: lookup_id, run_id, requested_id, http_status, reason."""
    return (
        parse_documents(lookups)
        .where(F.col("reason").isNotNull())
        .select("lookup_id", "run_id", "requested_id", "http_status", "reason")
    )


def document_columns(doc: str = "doc") -> list[Column]:
    """Flat object columns of a document: whitelisted fields, leaves by path,
    and ``approaches_to_earth`` counted from its approach list."""
    d = F.col(doc)
    km = d.getField("estimated_diameter")
    return [
        d.getField("neo_reference_id").alias("neo_reference_id"),
        d.getField("name").alias("name"),
        d.getField("nasa_jpl_url").alias("nasa_jpl_url"),
        d.getField("is_potentially_hazardous_asteroid").alias("is_potentially_hazardous_asteroid"),
        d.getField("absolute_magnitude_h").alias("absolute_magnitude_h"),
        km.getField("kilometers").getField("estimated_diameter_min").alias(
            "estimated_diameter__kilometers__estimated_diameter_min"
        ),
        km.getField("kilometers").getField("estimated_diameter_max").alias(
            "estimated_diameter__kilometers__estimated_diameter_max"
        ),
        km.getField("meters").getField("estimated_diameter_min").alias(
            "estimated_diameter__meters__estimated_diameter_min"
        ),
        km.getField("meters").getField("estimated_diameter_max").alias(
            "estimated_diameter__meters__estimated_diameter_max"
        ),
        count_matching(d.getField("close_approach_data"), "orbiting_body", EARTH).alias(
            "approaches_to_earth"
        ),
    ]
