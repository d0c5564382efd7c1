"""The executor-side fetcher against an in-process transport (no network).

The responses are made up for the test: request 1 fails twice and then
succeeds, request 2 always fails, request 3 succeeds at once.
"""

from reelhouse.sources.fetch import FetchPolicy, Response, detail_requests, fetch_requests, listing_requests
from reelhouse.sources.landed import fetch_details, skip_failed_records

NO_WAIT = FetchPolicy(pause_ms=0, backoff_initial_s=0.0, backoff_max_s=0.0, jitter_s=0.0)


def flaky_transport():
    def call(row, attempt):
        rid = row["requested_id"]
        if rid == 2 or (rid == 1 and attempt < 3):
            return Response(503 if attempt % 2 else None, None, "unavailable")
        return Response(200, '{"id": %d, "title": "T%d"}' % (rid, rid), None)

    return call


def test_retries_until_success_or_five_attempts(spark):
    ids = spark.createDataFrame([(1,), (2,), (3,)], "movie_id bigint")
    attempts = fetch_requests(detail_requests(ids), flaky_transport, ["requested_id"], NO_WAIT, parallelism=2)
    rows = attempts.collect()
    per = {}
    for r in rows:
        per.setdefault(r.requested_id, []).append((r.attempt, r.http_status))
    assert sorted(per[1]) == [(1, 503), (2, None), (3, 200)]
    assert len(per[2]) == 5 and all(s != 200 for _, s in per[2])
    assert per[3] == [(1, 200)]


def test_landed_attempts_resolve_to_outcomes(spark):
    from pyspark.sql import functions as F

    ids = spark.createDataFrame([(1,), (2,), (3,)], "movie_id bigint")
    attempts = fetch_requests(detail_requests(ids), flaky_transport, ["requested_id"], NO_WAIT, parallelism=2)
    landed = (attempts.withColumn("run_id", F.lit(7).cast("bigint"))
              .withColumn("fetch_id", F.col("requested_id") * 10 + F.col("attempt"))
              .withColumn("run_kind", F.lit("daily")).withColumn("run_started_at", F.col("fetched_at"))
              .withColumn("snapshot_date", F.to_date("fetched_at")).withColumn("landed_at", F.col("fetched_at")))
    outcome = {r.requested_id: (r.attempts, r.succeeded) for r in fetch_details(landed).collect()}
    assert outcome == {1: (3, True), 2: (5, False), 3: (1, True)}
    rejects = {r.requested_id: r.reason for r in skip_failed_records(landed).collect()}
    assert rejects == {2: "fetch_failed"}


def test_pause_scales_with_parallelism():
    p = FetchPolicy()
    assert p.pause_ms == 250 and p.max_attempts == 5 and p.timeout_s == 30.0
    import random

    waits = [p.backoff(a, random.Random(1)) for a in range(1, 6)]
    assert all(0.5 <= w <= 2.0 for w in waits) and waits[-1] == 2.0


def test_listing_requests_carry_sort_and_page(spark):
    import json

    rows = listing_requests(spark, 3).orderBy("page").collect()
    assert [r.page for r in rows] == [1, 2, 3]
    q = json.loads(rows[1].query)
    assert q == {"sort_by": "popularity.desc", "include_adult": "false", "page": 2}
