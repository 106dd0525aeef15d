"""Live keyed lookups with an in-process fetch function made up for the test."""

from pyspark.sql import functions as F

from orbitlake.sources.live import fetch_by_key, land_answers
from orbitlake.sources.payloads import parse_documents


def test_fetch_lands_then_parses(spark, tmp_path):
    def fake_fetch(key):
        # made-up service: even ids answer a document, 13 fails, others are 404
        if key == "13":
            raise TimeoutError("no answer")
        if int(key) % 2 == 0:
            return 200, "application/json", '{"neo_reference_id": "%s", "close_approach_data": []}' % key
        return 404, "application/json", '{"error": "not found"}'

    keys = spark.createDataFrame([(str(i),) for i in range(1, 21)], "neo_reference_id string")
    answers = fetch_by_key(keys, fake_fetch, partitions=4)
    path = str(tmp_path / "answers")
    land_answers(answers, path, run_id=7)
    landed = spark.read.parquet(path).withColumn("lookup_id", F.monotonically_increasing_id())
    assert landed.count() == 20
    parsed = parse_documents(landed)
    reasons = {r.requested_id: r.reason for r in parsed.select("requested_id", "reason").collect()}
    assert reasons["2"] is None and reasons["3"] == "status" and reasons["13"] == "status"
    assert sum(r is None for r in reasons.values()) == 10
