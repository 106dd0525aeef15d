"""Live keyed lookups: call a service once per key on the executors.

The job normally reads landed lookup answers.  When answers are fetched
live, the keys are spread over ``partitions`` tasks and each task calls a
caller-supplied ``fetch(key) -> (status, content_type, body)`` for its keys
in Arrow batches (``mapInPandas``).  Concurrency is bounded by the number of
tasks, credentials stay inside ``fetch`` (never in a column), and the
answers should be written out once (``land_answers``) before any parsing,
so a recomputed plan never calls the service again.  Spark may retry a
task, so ``fetch`` must be safe to repeat.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitlake.sources.tables import write_table

ANSWER_SCHEMA = (
    "requested_id string, fetched_at timestamp_ntz, http_status int, content_type string, body string"
)

Fetch = Callable[[str], tuple[int, str, str]]
#: Answers (``ANSWER_SCHEMA``) for a frame of distinct keys, as
#: ``lambda keys: fetch_by_key(keys, fetch)`` gives them.
Service = Callable[[DataFrame], DataFrame]


def fetch_by_key(keys: DataFrame, fetch: Fetch, key: str = "neo_reference_id", partitions: int = 8) -> DataFrame:
    """One answer row per key, fetched on the executors.

    ``keys`` should already be distinct (``lookup_keys``).  Errors raised by
    ``fetch`` become status 599 rows with the error text as body, so one
    failing key does not fail the whole lookup.
    """

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for k in batch[key]:
                try:
                    status, ctype, body = fetch(k)
                except Exception as e:  # one failing key stays one rejected answer
                    status, ctype, body = 599, "text/plain", f"{type(e).__name__}: {e}"
                out.append((k, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), int(status), ctype, body))
            yield pd.DataFrame(out, columns=["requested_id", "fetched_at", "http_status", "content_type", "body"])

    return keys.select(F.col(key)).repartition(partitions).mapInPandas(call, ANSWER_SCHEMA)


def land_answers(answers: DataFrame, path: str, run_id: int) -> None:
    """Write fetched answers once, tagged with their run, before parsing them."""
    write_table(answers.withColumn("run_id", F.lit(run_id).cast("bigint")), path, "overwrite")
