"""Listing changes, the snapshot audit and the catalogue cube on hand-worked rows."""

import datetime as dt

from reelhouse.plans import catalog, history, reports

PAGE = ("page_fetch_id long, run_id long, snapshot_date date, page int, attempt int, fetched_at timestamp, http_status int, total_pages int, "
        "results array<struct<id: bigint, title: string, popularity: double, adult: boolean>>")


def listing(day, ids, run=0):
    date = dt.date(2025, 1, day)
    return (day * 10 + run, int(f"202501{day:02d}0000000") + run, date, 1, 1, dt.datetime(2025, 1, day), 200, 1, [(i, "t", 1.0, False) for i in ids])


def test_listing_changes(spark):
    # A day is missing, a same-day rerun does not count, and the empty list is skipped.
    pages = [listing(1, [1, 2]), listing(1, [9], run=1), listing(3, [2, 3]), listing(4, []), listing(5, [1, 2])]
    rows = history.listing_changes(spark.createDataFrame(pages, PAGE)).collect()
    assert sorted((r.snapshot_date.day, r.movie_id, r.rank, r.previous_rank, r.movement) for r in rows) == [
        (1, 1, 1, None, "new"), (1, 2, 2, None, "new"),
        (3, 1, None, 1, "out"), (3, 2, 1, 2, "up"), (3, 3, 2, None, "new"),
        (5, 1, 1, None, "back"), (5, 2, 2, 1, "down"), (5, 3, None, 2, "out")]
    assert history.listing_changes(spark.createDataFrame([], PAGE)).count() == 0


def test_a_replayed_warehouse_passes_the_audit(spark, small_dir):
    docs, pages = catalog.table(spark, small_dir, "movie_docs"), catalog.table(spark, small_dir, "discover_pages")
    found = history.audit_snapshots(catalog.replay_runs(spark, small_dir), docs, pages)
    assert {r.issue for r in found.select("issue").distinct().collect()} <= {"not_landed"}


def test_catalogue_cube_counts_a_movie_once_per_cell(spark):
    latest = spark.createDataFrame([(1, dt.date(1994, 5, 1), 10.0, 8.0, 5), (2, None, None, None, None)],
                                   "movie_id long, release_date date, popularity double, vote_average double, vote_count long")
    genre_links = spark.createDataFrame([(1, 7), (1, 7), (1, 99)], "movie_id long, genre_id long")
    genres = spark.createDataFrame([(7, "Drama")], "genre_id long, name string")
    country_links = spark.createDataFrame([(1, "FR"), (1, "DE"), (2, "XX")], "movie_id long, iso_3166_1 string")
    countries = spark.createDataFrame([("FR", "Europe"), ("DE", "Europe"), ("XX", "")], "iso_3166_1 string, continent string")
    rows = {(r.genre, r.continent, r.decade): (r.n_movies, r.avg_popularity, r.total_votes)
            for r in reports.catalogue_cube(latest, genre_links, genres, country_links, countries).collect()}
    assert rows == {(g, c, d): (1, 10.0, 5) for g in ("Drama", None) for c in ("Europe", None) for d in (1990, None)} | {
        (None, None, None): (2, 10.0, 5)}
