"""Streaming loads fed file by file: late rows, repeated deliveries and backfilled days.

All rows are made up for the tests.
"""

import datetime as dt
import json
from decimal import Decimal

from reelhouse.plans import catalog
from reelhouse.schemas import DIM_MOVIE, FACT_MOVIE_DAILY
from reelhouse.session import scratch_path
from reelhouse.streaming import snapshots as S

DOC_COLUMNS = ("fetch_id bigint, run_id bigint, run_kind string, run_started_at timestamp, snapshot_date date, "
               "requested_id bigint, attempt int, fetched_at timestamp, landed_at timestamp, http_status int, "
               "error string, body string")
PAGE_COLUMNS = ("page_fetch_id bigint, run_id bigint, snapshot_date date, page int, attempt int, fetched_at timestamp, "
                "http_status int, total_pages int, results array<struct<id:bigint,title:string,popularity:double,adult:boolean>>")
D1, D2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)


def _doc(fetch_id, day, movie, minute, popularity, status=200):
    at = dt.datetime.combine(day, dt.time(3, minute))
    body = json.dumps({"id": movie, "title": f"M{movie}", "popularity": popularity, "vote_count": 1})
    return (fetch_id, 1, "daily", at, day, movie, 1, at, at, status, None, body if status == 200 else None)


def _land_files(spark, batches, schema, table=""):
    folder = scratch_path(spark, "stream-input")
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{table}")
    return folder


def test_snapshot_stream_keeps_newest_fetch_per_day_and_movie(spark):
    first = [_doc(1, D1, 7, 10, 1.0), _doc(2, D1, 8, 11, 5.0)]
    second = [_doc(1, D1, 7, 10, 1.0), _doc(3, D1, 7, 30, 2.0), _doc(4, D2, 7, 5, 9.0)]
    late = [_doc(5, D1, 7, 1, 0.5), _doc(6, D1, 8, 50, 7.0, status=500)]
    folder = _land_files(spark, [first, second, late], DOC_COLUMNS)
    rows = S.stream_snapshot_load(spark, folder, "*.parquet").collect()
    got = {(r.date_id, r.movie_id): r.popularity for r in rows}
    assert got == {(D1, 7): Decimal("2.000000"), (D1, 8): Decimal("5.000000"), (D2, 7): Decimal("9.000000")}


def test_rows_for_a_day_months_back_count(spark):
    old = dt.date(2023, 10, 1)
    files = [[_doc(1, D2, 7, 10, 1.0)], [_doc(2, old, 7, 10, 2.0)], [_doc(3, old, 8, 10, 3.0)]]
    rows = S.stream_snapshot_load(spark, _land_files(spark, files, DOC_COLUMNS), "*.parquet").collect()
    assert {(r.date_id, r.movie_id) for r in rows} == {(D2, 7), (old, 7), (old, 8)}


def test_latest_stream_ignores_backfilled_older_days(spark):
    ts = dt.datetime(2024, 3, 3)
    fact_newer = [(D2, 1, Decimal(3), Decimal(7), 30, ts), (D1, 2, Decimal(4), Decimal(6), 40, ts)]
    fact_backfill = [(D1, 1, Decimal(1), Decimal(5), 10, ts), (D2, 1, Decimal(3), Decimal(7), 30, ts),
                     (D2, 9, Decimal(8), Decimal(8), 80, ts)]
    folder = _land_files(spark, [fact_newer, fact_backfill], FACT_MOVIE_DAILY.schema)
    movies = spark.createDataFrame(
        [(i, f"M{i}", None, None, None, None, None, 0, 0, False, None, None, ts, ts) for i in (1, 2)],
        DIM_MOVIE.schema)
    rows = {r.movie_id: (r.snapshot_date, r.popularity) for r in S.stream_movie_latest(spark, folder, movies,
                                                                                         "*.parquet").collect()}
    assert rows == {1: (D2, Decimal("3.000000")), 2: (D1, Decimal("4.000000"))}


def test_discovered_ids_stream_keeps_first_place_and_page_count(spark):
    at = dt.datetime(2024, 3, 1, 3)
    p2 = [(2, 1, D1, 2, 1, at, 200, 2, [(5, "e", 1.0, False), (6, "f", 1.0, False)])]
    p1 = [(1, 1, D1, 1, 1, at, 200, 2, [(6, "f", 1.0, False), (None, "x", 1.0, False), (7, "g", 1.0, False)]),
          (3, 1, D1, 1, 2, at, 503, 2, None)]
    folder = _land_files(spark, [p2, p1], PAGE_COLUMNS)
    rows = {r.movie_id: (r.first_page, r.first_pos, r.pages)
            for r in S.stream_discovered_ids(spark, folder, "*.parquet").collect()}
    assert rows == {5: (2, 0, 1), 6: (1, 0, 2), 7: (1, 2, 1)}


def test_discovered_ids_from_a_table_of_several_files(spark):
    at = dt.datetime(2024, 3, 1, 3)
    files = [[(1, 1, D1, 1, 1, at, 200, 2, [(5, "e", 1.0, False)])],
             [(2, 1, D1, 2, 1, at, 200, 2, [(6, "f", 1.0, False), (5, "e", 1.0, False)])]]
    folder = _land_files(spark, files, PAGE_COLUMNS, "discover_pages.parquet")
    rows = catalog.stream_discovered_ids(spark, folder).collect()
    assert sorted(map(tuple, rows)) == [(1, 5, 1, 0, 2), (1, 6, 2, 0, 1)]


def test_latest_from_a_table_of_several_files(spark):
    ts = dt.datetime(2024, 3, 3)
    files = [[(D2, 1, Decimal(3), Decimal(7), 30, ts)], [(D1, 1, Decimal(1), Decimal(5), 10, ts), (D1, 2, Decimal(4), Decimal(6), 40, ts)]]
    folder = _land_files(spark, files, FACT_MOVIE_DAILY.schema, "fact_movie_daily.parquet")
    movies = [(i, f"M{i}", None, None, None, None, None, 0, 0, False, None, None, ts, ts) for i in (1, 2)]
    spark.createDataFrame(movies, DIM_MOVIE.schema).write.parquet(f"{folder}/dim_movie.parquet")
    rows = catalog.stream_movie_latest(spark, folder).collect()
    assert {(r.movie_id, r.snapshot_date, r.vote_count) for r in rows} == {(1, D2, 30), (2, D1, 40)}


def test_snapshots_from_a_table_of_several_files(spark):
    files = [[_doc(1, D1, 7, 10, 1.0)], [_doc(2, D1, 7, 30, 2.0), _doc(3, D2, 8, 10, 3.0)]]
    rows = catalog.stream_snapshot_load(spark, _land_files(spark, files, DOC_COLUMNS, "movie_docs.parquet")).collect()
    assert {(r.date_id, r.movie_id, r.popularity) for r in rows} == {(D1, 7, Decimal(2)), (D2, 8, Decimal(3))}
