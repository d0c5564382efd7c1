"""Fetching a whole run and loading it, against an in-process transport (no network).

The listing pages and movies are made up for the test.
"""

import datetime as dt
import json

from reelhouse.plans import jobs
from reelhouse.plans.warehouse import init_warehouse
from reelhouse.session import scratch_path
from reelhouse.sources.fetch import FetchPolicy, Response, http_transport
from reelhouse.sources.ingest import land_run, landed_outcomes

NO_WAIT = FetchPolicy(pause_ms=0, backoff_initial_s=0.0, backoff_max_s=0.0, jitter_s=0.0)
LISTED = {1: [41, 40], 2: [40, None, 42]}
# Half past midnight in a zone two hours ahead of UTC, where the day before has not ended.
STARTED = dt.datetime(2024, 3, 2, 0, 30, tzinfo=dt.timezone(dt.timedelta(hours=2)))


def catalogue():
    """Every page fails once; movie 42 does not exist."""
    def call(row, attempt):
        if "page" in row:
            if attempt == 1:
                return Response(503, None, "unavailable")
            items = [{"id": i, "title": f"Film {i}", "popularity": 2, "adult": False} for i in LISTED[int(row["page"])]]
            return Response(200, json.dumps({"page": int(row["page"]), "total_pages": 2, "results": items}), None)
        movie = int(row["requested_id"])
        if movie == 42:
            return Response(404, None, "not found")
        return Response(200, json.dumps({"id": movie, "title": f"Film {movie}", "popularity": 2.5,
                                         "genres": [{"id": 6, "name": "Essay"}]}), None)

    return call


def second_page_missing():
    answer = catalogue()
    return lambda row, attempt: Response(500, None, "broken") if row.get("page") == 2 else answer(row, attempt)


def test_a_fetched_run_can_be_loaded(spark):
    folder = scratch_path(spark, "landing")
    docs, pages = land_run(spark, folder, 9, 2, catalogue, NO_WAIT, parallelism=2, started_at=STARTED)
    assert sorted((r.page, r.attempt, r.http_status, r.total_pages, r.results and [i.id for i in r.results])
                  for r in pages.collect()) == [(1, 1, 503, None, None), (1, 2, 200, 2, [41, 40]),
                                                (2, 1, 503, None, None), (2, 2, 200, 2, [40, None, 42])]
    assert sorted((r.requested_id, r.attempt, r.http_status) for r in docs.collect()) == [
        (40, 1, 200), (41, 1, 200), *((42, n, 404) for n in range(1, 6))]
    assert [tuple(r)[1:7] for r in landed_outcomes(docs, pages).orderBy("ord").collect()] == [
        (1, 41, 1, 200, True, "Film 41"), (2, 40, 1, 200, True, "Film 40"), (3, 42, 5, 404, False, None)]
    wh = init_warehouse(spark, scratch_path(spark, "warehouse"))
    loaded = jobs.load_movies(wh, docs, pages, 9, None).first()
    assert (loaded.movies, loaded.genres, loaded.published) == (2, 1, True)
    assert sorted((r.date_id, r.movie_id) for r in wh.table("fact_movie_daily").collect()) == [
        (dt.date(2024, 3, 1), 40), (dt.date(2024, 3, 1), 41)]


def test_a_run_with_a_missing_page_looks_nothing_up_and_leaves_other_runs_alone(spark):
    folder = scratch_path(spark, "landing")
    first, _ = land_run(spark, folder, 1, 1, catalogue, NO_WAIT, parallelism=2)
    docs, pages = land_run(spark, folder, 2, 2, second_page_missing, NO_WAIT, parallelism=2)
    assert docs.count() == 0 and pages.filter("page = 2").count() == 5
    assert sorted(r.requested_id for r in first.collect()) == [40, 41]


def test_requests_are_given_up_after_the_policys_timeout(monkeypatch):
    waits = []

    def slow(request, timeout):
        waits.append(timeout)
        raise TimeoutError("no answer")

    monkeypatch.setattr("urllib.request.urlopen", slow)
    call = http_transport("http://movies.invalid", policy=FetchPolicy(timeout_s=7.0))
    assert call({"path": "/movie/1"}, 1) == Response(None, None, "TimeoutError: no answer")
    assert waits == [7.0]
