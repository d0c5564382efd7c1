"""Small hand-worked cases: document shredding, the report semantics on a five-movie
warehouse, merges, lookup cleaning, calendar and the load's all-or-nothing publish.

All movies, documents and lookup rows here are made up for the tests.
"""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reelhouse.operators import dates as D
from reelhouse.operators import merge as M
from reelhouse.operators import normalize as N
from reelhouse.plans import jobs as J
from reelhouse.plans import reports as R
from reelhouse.plans.warehouse import Warehouse, init_warehouse
from reelhouse.schemas import (DIM_COUNTRY, DIM_GENRE, DIM_MOVIE, BRIDGE_MOVIE_COUNTRY, BRIDGE_MOVIE_GENRE,
                               FACT_MOVIE_DAILY)
from reelhouse.session import scratch_path
from reelhouse.sources import landed as L
from reelhouse.sources import listing as P

T0 = dt.datetime(2024, 1, 2, 3, 0, 0)
DOC_COLUMNS = ("fetch_id bigint, run_id bigint, run_kind string, run_started_at timestamp, snapshot_date date, "
               "requested_id bigint, attempt int, fetched_at timestamp, landed_at timestamp, http_status int, "
               "error string, body string")


def landed(spark, bodies, run_id=1, day=dt.date(2024, 1, 2), start=T0):
    rows = []
    for i, b in enumerate(bodies):
        body = b if isinstance(b, str) or b is None else json.dumps(b)
        rid = b.get("id", 0) if isinstance(b, dict) else 0
        at = start + dt.timedelta(seconds=i + 1)
        rows.append((run_id * 1000 + i, run_id, "daily", start, day, rid, 1, at, at, 200, None, body))
    return spark.createDataFrame(rows, DOC_COLUMNS)


def docs_of(spark, bodies, **kw):
    return L.documents(landed(spark, bodies, **kw), ["fetch_id", "run_id", "run_started_at", "snapshot_date",
                                                     "fetched_at"])


# -- shredding one document ---------------------------------------------------------------

HARBOUR = {"id": 310_007, "title": "", "name": "Harbour at Low Tide", "original_title": None, "release_date": "1987-11-30",
           "status": "Post Production", "original_language": "da", "runtime": 0, "budget": None, "revenue": 18_250_000_000,
           "adult": True, "homepage": "", "tagline": "not read", "popularity": 0.0000005, "vote_average": 10, "vote_count": None,
           "genres": [{"id": 904, "name": "Coastal"}, {"id": 901, "name": None}, {"id": 904, "name": "Seaside"}],
           "production_companies": [{"id": 52, "name": "Two Gulls", "logo_path": None},
                                    {"id": 51, "name": "Nordlys Ø", "origin_country": "DK"}],
           "production_countries": [{"iso_3166_1": " dk", "name": None}, {"iso_3166_1": "DK", "name": "Denmark"}],
           "spoken_languages": []}


def test_movie_row_takes_names_defaults_and_large_numbers(spark):
    row = N.project_movie(docs_of(spark, [HARBOUR])).first()
    assert (row.movie_id, row.title, row.original_title, row.homepage, row.imdb_id) == (
        310_007, "Harbour at Low Tide", None, "", None)
    assert (row.release_date, row.runtime_minutes, row.budget_usd, row.revenue_usd, row.adult) == (
        dt.date(1987, 11, 30), 0, 0, 18_250_000_000, True)


def test_array_elements_keep_place_repeats_and_nulls(spark):
    docs = docs_of(spark, [HARBOUR, {"id": 310_008, "genres": None}])
    assert [(r.pos, r.genre_id, r.name) for r in N.explode_genres(docs).orderBy("pos").collect()] == [
        (0, 904, "Coastal"), (1, 901, None), (2, 904, "Seaside")]
    assert [(r.company_id, r.origin_country) for r in N.explode_companies(docs).orderBy("pos").collect()] == [(52, None), (51, "DK")]
    assert [r.iso_3166_1 for r in N.explode_countries(docs).orderBy("pos").collect()] == [" dk", "DK"]
    assert N.explode_languages(docs).count() == 0


def test_all_elements_equal_those_of_each_array(spark):
    docs = docs_of(spark, [HARBOUR, {"id": 310_008, "spoken_languages": [{"iso_639_1": "da", "english_name": "", "name": "Dansk"}]}])
    found = sorted((r.dim, r.pos, r.key, r.name or "", r.origin_country or "") for r in N.dimension_elements(docs, ["fetch_id"]).collect())
    assert found == [("company", 0, "52", "Two Gulls", ""), ("company", 1, "51", "Nordlys Ø", "DK"), ("country", 0, " dk", "", ""),
                     ("country", 1, "DK", "Denmark", ""), ("genre", 0, "904", "Coastal", ""), ("genre", 1, "901", "", ""),
                     ("genre", 2, "904", "Seaside", ""), ("language", 0, "da", "Dansk", "")]


def test_fact_row_rounds_to_six_decimals_and_keeps_nulls(spark):
    row = N.project_fact(docs_of(spark, [HARBOUR], day=dt.date(2024, 2, 29))).first()
    assert (row.date_id, row.popularity, row.vote_average, row.vote_count) == (
        dt.date(2024, 2, 29), Decimal("0.000001"), Decimal("10.000000"), None)


def test_a_link_of_several_runs_is_one_link(spark):
    docs = docs_of(spark, [HARBOUR]).unionByName(docs_of(spark, [HARBOUR], run_id=2))
    assert N.bridge_pairs(docs, "genre", keep=[]).count() == 2
    assert N.bridge_pairs(docs, "genre").count() == 4


# -- decoding and projection rules --------------------------------------------------------

def test_title_release_date_and_defaults(spark):
    d = docs_of(spark, [{"id": 1, "title": "", "name": "X", "release_date": ""},
                        {"id": 2, "title": "", "name": "", "release_date": "2019-02-30"},
                        {"id": 3, "name": "Y", "budget": None, "runtime": None}])
    rows = {r.movie_id: r for r in N.project_movie(d).collect()}
    assert rows[1].title == "X" and rows[1].release_date is None and not rows[1].bad_release_date
    assert rows[2].title == "" and rows[2].bad_release_date
    assert (rows[3].title, rows[3].budget_usd, rows[3].adult, rows[3].runtime_minutes) == ("Y", 0, False, None)


def test_wrong_types_and_truncated_bodies_are_corrupt(spark):
    bodies = [{"id": 1, "adult": "false"}, {"id": 2, "runtime": "90"}, '{"id": 3, "title": "cut',
              "[1, 2]", None, {"id": 6, "title": "ok", "popularity": 1.23456789}]
    parsed = {r.fetch_id % 1000: r for r in L.parse_documents(landed(spark, bodies)).collect()}
    assert [parsed[i].corrupt for i in range(6)] == [True, True, True, True, True, False]
    assert parsed[0].doc_id is None and parsed[5].popularity == Decimal("1.234568")


@pytest.mark.parametrize("body", [
    '{"id": 1, "title": 123}', '{"id": 1, "title": {"a": 1}}', '{"id": 1, "popularity": "9.9"}',
    '{"id": 1, "genres": [{"id": 2, "name": 5}]}', "{'id': 1}", '{"id": 1} more', '{"id": 1}, {"id": 2}', "5", ""])
def test_bodies_are_decoded_strictly(spark, body):
    row = L.parse_documents(landed(spark, [body])).first()
    assert row.corrupt and row.doc_id is None


def test_unlisted_fields_never_make_a_body_corrupt(spark):
    company = {"id": 7, "name": "Kestrel", "parent": {"id": "abc", "name": 5}, "offices": [{"origin_country": 1}]}
    body = {"id": 1, "title": "A", "production_companies": [company], "collection": {"id": "x", "title": 3, "adult": "no"},
            "genres": [{"id": 2, "name": "G", "tags": [{"name": 9}]}], "ratings": [{"id": [1]}, 4]}
    row = L.parse_documents(landed(spark, [body])).first()
    assert not row.corrupt and [tuple(c) for c in row.production_companies] == [(7, "Kestrel", None)]
    assert [tuple(g) for g in row.genres] == [(2, "G")]


def test_english_name_preferred(spark):
    d = docs_of(spark, [{"id": 1, "spoken_languages": [{"iso_639_1": "fr", "english_name": "French",
                                                        "name": "Français"},
                                                       {"iso_639_1": "xx", "english_name": "", "name": "Xish"}]}])
    assert [(r.iso_639_1, r.name) for r in N.explode_languages(d).orderBy("pos").collect()] == [
        ("fr", "French"), ("xx", "Xish")]


def test_first_genre_name_wins_within_a_batch(spark):
    d = docs_of(spark, [{"id": 1, "genres": [{"id": 1, "name": "A"}]}, {"id": 2, "genres": [{"id": 1, "name": "B"}]}])
    rows = N.dedup_first(d).filter("dim = 'genre'").collect()
    assert [(r.key, r.name) for r in rows] == [("1", "A")]


def test_listing_ids_in_first_seen_order(spark):
    item = "struct<id:bigint,title:string,popularity:double,adult:boolean>"
    pages = spark.createDataFrame(
        [(1, 1, dt.date(2024, 1, 2), 1, 1, T0, 200, 2, [(3, "c", 1.0, False), (1, "a", 1.0, False),
                                                         (None, "x", 1.0, False)]),
         (2, 1, dt.date(2024, 1, 2), 2, 1, T0, 200, 2, [(1, "a", 1.0, False), (2, "b", 1.0, False)])],
        f"page_fetch_id bigint, run_id bigint, snapshot_date date, page int, attempt int, fetched_at timestamp, "
        f"http_status int, total_pages int, results array<{item}>")
    rows = P.distinct_ids_ordered(pages).orderBy("ord").collect()
    assert [(r.movie_id, r.ord) for r in rows] == [(3, 1), (1, 2), (2, 3)]


# -- the five-movie warehouse --------------------------------------------------------------

@pytest.fixture(scope="module")
def warehouse(spark):
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    ts = dt.datetime(2024, 1, 3)
    movies = spark.createDataFrame(
        [(i, t, None, None, None, None, None, 0, 0, False, None, None, ts, ts)
         for i, t in [(1, "Alpha"), (2, "Beta"), (3, "Gamma"), (4, "Beta"), (5, "Epsilon")]], DIM_MOVIE.schema)
    facts = spark.createDataFrame([
        (d1, 1, Decimal(10), Decimal(7), 100, ts), (d2, 1, Decimal(30), Decimal(8), 120, ts),
        (d1, 2, Decimal(60), Decimal(6), 50, ts), (d2, 3, None, None, None, ts),
        (d2, 4, Decimal(60), Decimal(6), 50, ts)], FACT_MOVIE_DAILY.schema)
    genres = spark.createDataFrame([(1, "Action"), (2, "Drama"), (3, "Horror"), (4, "Western")], DIM_GENRE.schema)
    bg = spark.createDataFrame([(1, 1), (1, 2), (2, 1), (3, 2), (3, 3), (5, 4)], BRIDGE_MOVIE_GENRE.schema)
    countries = spark.createDataFrame([("US", "United States", "North America"), ("CA", "Canada", "North America"),
                                       ("FR", "France", "Europe"), ("NA", "Namibia", "Africa"),
                                       ("RU", "Russia", None)], DIM_COUNTRY.schema)
    bc = spark.createDataFrame([(1, "US"), (1, "CA"), (2, "US"), (3, "RU"), (3, "NA"), (4, "US"), (4, "FR")],
                               BRIDGE_MOVIE_COUNTRY.schema)
    latest = R.movie_latest(facts, movies)
    return dict(movies=movies, facts=facts, genres=genres, bg=bg, countries=countries, bc=bc, latest=latest)


def test_latest_is_per_movie(warehouse):
    got = {r.movie_id: r.snapshot_date for r in warehouse["latest"].collect()}
    assert got == {1: dt.date(2024, 1, 2), 2: dt.date(2024, 1, 1), 3: dt.date(2024, 1, 2), 4: dt.date(2024, 1, 2)}


def test_kpis(warehouse):
    k = R.kpis(warehouse["movies"], warehouse["latest"]).collect()[0]
    assert k.movies == 5 and k.total_votes == 220 and abs(k.mean_rating - 20 / 3) < 1e-12
    f = R.format_kpis(warehouse["movies"], warehouse["latest"]).collect()[0]
    assert (f.rating, f.votes) == ("6.67", "220")


def test_top_movies_put_null_first(warehouse):
    assert [r.movie_id for r in R.top_movies(warehouse["latest"]).collect()] == [3, 2, 4, 1]


def test_genre_popularity(warehouse):
    rows = R.genre_popularity(R.join_genre_bridge(warehouse["latest"], warehouse["bg"], warehouse["genres"]))
    assert [(r.name, r.avg_popularity, r.total_votes, r.nb_movies) for r in rows.collect()] == [
        ("Horror", None, None, 1), ("Action", 45.0, 170, 2), ("Drama", 30.0, 120, 2)]


def test_continent_popularity_counts_fan_out(warehouse):
    rows = R.continent_popularity(R.join_country_bridge(warehouse["latest"], warehouse["bc"], warehouse["countries"]))
    assert [(r.continent, r.avg_popularity, r.n_movies, r.total_votes) for r in rows.collect()] == [
        ("Africa", None, 1, None), ("Europe", 60.0, 1, 50), ("North America", 45.0, 3, 340)]


def test_continent_drilldown_merges_equal_rows(warehouse):
    drill = R.join_drilldown(warehouse["latest"], warehouse["bc"], warehouse["countries"])
    rows = R.top_movies_in_continent(drill, "North America").collect()
    assert [(r.rank, r.title, r.popularity, r.vote_count) for r in rows] == [
        (1, "Beta", Decimal("60.000000"), 50), (2, "Alpha", Decimal("30.000000"), 120)]


def test_cascade_delete_keeps_dimensions(warehouse):
    tables = {"dim_movie": warehouse["movies"], "fact_movie_daily": warehouse["facts"],
              "bridge_movie_genre": warehouse["bg"], "bridge_movie_country": warehouse["bc"],
              "dim_genre": warehouse["genres"], "dim_country": warehouse["countries"]}
    ids = warehouse["movies"].sparkSession.createDataFrame([(1,), (99,)], "movie_id bigint")
    out = M.cascade_delete(tables, ids)
    removed = sum(tables[n].count() - out[n].count() for n in tables)
    assert removed == 1 + 2 + 2 + 2
    assert out["dim_genre"].count() == 4 and out["dim_country"].count() == 5


def test_a_deleted_genre_takes_its_links_and_a_used_day_stays(warehouse):
    spark = warehouse["movies"].sparkSession
    tables = {"dim_genre": warehouse["genres"], "bridge_movie_genre": warehouse["bg"], "dim_movie": warehouse["movies"]}
    out = M.cascade_delete(tables, spark.createDataFrame([(2,), (9,), (None,)], "genre_id bigint"), "dim_genre")
    assert {n: df.count() for n, df in out.items()} == {"dim_genre": 3, "bridge_movie_genre": 4, "dim_movie": 5}
    tables = {"dim_date": D.build_dim_date(spark, dt.date(2024, 1, 1)), "fact_movie_daily": warehouse["facts"]}
    with pytest.raises(ValueError):
        M.cascade_delete(tables, spark.createDataFrame([(dt.date(2024, 1, 2),)], "date_id date"), "dim_date")
    out = M.cascade_delete(tables, spark.createDataFrame([(dt.date(2023, 12, 31),)], "date_id date"), "dim_date")
    assert (out["dim_date"].count(), out["fact_movie_daily"].count()) == (tables["dim_date"].count() - 1, 5)


# -- merges ----------------------------------------------------------------------------------

def test_country_upsert_overwrites_name_and_keeps_continent(spark):
    stored = spark.createDataFrame([("US", "United States", "North America")], DIM_COUNTRY.schema)
    firsts = spark.createDataFrame([("country", "US", None, None)], "dim string, key string, name string, "
                                                                     "origin_country string")
    row = M.upsert_named_dimension(stored, firsts, "country", "iso_3166_1", "string", ["name"]).collect()[0]
    assert (row.iso_3166_1, row.name, row.continent) == ("US", None, "North America")


def test_unseen_links_are_added_once_and_stale_ones_stay(spark):
    wh = _fresh(spark)
    wh.publish(append={"bridge_movie_genre": spark.createDataFrame([(1, 10), (2, 10)], BRIDGE_MOVIE_GENRE.schema)})
    incoming = spark.createDataFrame([(1, 11), (1, 10), (1, 11)], BRIDGE_MOVIE_GENRE.schema)
    wh.publish(append={"bridge_movie_genre": M.unseen_rows(wh.table("bridge_movie_genre"), incoming)})
    assert sorted(tuple(r) for r in wh.table("bridge_movie_genre").collect()) == [(1, 10), (1, 11), (2, 10)]


def test_lookup_cleaning_and_enrichment(spark):
    lookup = spark.createDataFrame([(2, " fr ", "Asia"), (3, "FR", "Europe"), (4, "ZZ", "Asia"), (5, "US", " "),
                                    (6, " de\t", "Europe")], "line_no bigint, iso_3166_1 string, continent string")
    clean = N.clean_lookup(lookup)
    assert sorted(tuple(r) for r in clean.collect()) == [(2, "FR", "Asia"), (3, "FR", "Europe"), (4, "ZZ", "Asia"),
                                                         (6, "DE", "Europe")]
    stored = spark.createDataFrame([("FR", "France", None), ("US", "USA", "North America")], DIM_COUNTRY.schema)
    enriched = {r.iso_3166_1: r.continent for r in M.enrich_continent(stored, clean).collect()}
    assert enriched == {"FR": "Europe", "US": "North America"}
    s = M.enrichment_summary(stored, clean).collect()[0]
    assert (s.updated, s.skipped) == (2, 2)


def test_calendar_around_leap_day(spark):
    cal = D.build_dim_date(spark, dt.date(2024, 2, 29))
    agg = cal.agg(F.count("*").alias("n"), F.min("date_id").alias("lo"), F.max("date_id").alias("hi")).collect()[0]
    assert (agg.n, agg.lo, agg.hi) == (1827, dt.date(2021, 2, 28), dt.date(2026, 2, 28))
    r = cal.filter(F.col("date_id") == dt.date(2023, 1, 1)).collect()[0]
    assert (r.year, r.week, r.dow) == (2023, 52, 0)


def test_extend_calendar_merges_overlapping_days(spark):
    days = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 1, 5),), (dt.date(2030, 6, 1),)],
                                 "date_id date")
    cal = D.extend_dim_date(days)
    expected = (spark.createDataFrame([(dt.date(2024, 1, 1),)], "date_id date")
                .select(F.explode(F.sequence(F.add_months("date_id", -36), F.add_months(F.lit(dt.date(2024, 1, 5)), 24)))
                        .alias("d")).count()
                + D.build_dim_date(spark, dt.date(2030, 6, 1)).count())
    assert cal.count() == cal.select("date_id").distinct().count() == expected


# -- loads -------------------------------------------------------------------------------------

def _pages(spark, run_id, ids, ok=True):
    item = "struct<id:bigint,title:string,popularity:double,adult:boolean>"
    return spark.createDataFrame(
        [(run_id * 10, run_id, dt.date(2024, 1, 2), 1, 1, T0, 200 if ok else 500, 1,
          [(i, "t", 1.0, False) for i in ids] if ok else None)],
        f"page_fetch_id bigint, run_id bigint, snapshot_date date, page int, attempt int, fetched_at timestamp, "
        f"http_status int, total_pages int, results array<{item}>")


def _fresh(spark):
    return init_warehouse(spark, scratch_path(spark, "test-warehouse"))


def test_rerun_overwrites_only_refetched_movies(spark):
    wh = _fresh(spark)
    day1 = landed(spark, [{"id": 1, "title": "A", "popularity": 1.0}, {"id": 2, "title": "B", "popularity": 2.0}],
                  run_id=1)
    rerun = landed(spark, [{"id": 1, "title": "A", "popularity": 5.0}], run_id=2, start=T0 + dt.timedelta(hours=1))
    docs = day1.unionByName(rerun)
    pages = _pages(spark, 1, [1, 2]).unionByName(_pages(spark, 2, [1]))
    J.apply_runs(wh, docs, pages, [1])
    first = {r.movie_id: r for r in wh.table("dim_movie").collect()}
    J.apply_runs(wh, docs, pages, [2])
    fact = {r.movie_id: r for r in wh.table("fact_movie_daily").collect()}
    assert fact[1].popularity == Decimal("5.000000") and fact[2].popularity == Decimal("2.000000")
    assert fact[1].inserted_at == T0
    movies = {r.movie_id: r for r in wh.table("dim_movie").collect()}
    assert movies[1].inserted_at == first[1].inserted_at
    assert movies[1].updated_at == T0 + dt.timedelta(hours=1) and movies[2].updated_at == T0


def test_a_bad_document_publishes_nothing(spark):
    wh = _fresh(spark)
    docs = landed(spark, [{"id": 1, "title": "A"}, {"id": 2, "release_date": "2019-02-30"}])
    before = dict(wh.manifest.paths)
    flags = J.apply_runs(wh, docs, _pages(spark, 1, [1, 2]), [1])
    assert flags == {1: False}
    assert wh.manifest.paths == before and wh.table("dim_movie").count() == 0
    assert Warehouse(spark, wh.root).table("dim_movie").count() == 0


def test_a_failed_listing_page_publishes_nothing(spark):
    wh = _fresh(spark)
    docs = landed(spark, [{"id": 1, "title": "A"}])
    assert J.apply_runs(wh, docs, _pages(spark, 1, [1], ok=False), [1]) == {1: False}
    assert wh.table("fact_movie_daily").count() == 0


def test_replay_resumes_to_the_same_result(spark):
    runs = [landed(spark, [{"id": 1, "title": f"A{r}", "popularity": float(r)}, {"id": r + 10, "title": "B"}],
                   run_id=r, day=dt.date(2024, 1, r), start=dt.datetime(2024, 1, r, 3)) for r in (1, 2, 3)]
    docs = runs[0].unionByName(runs[1]).unionByName(runs[2])
    pages = _pages(spark, 1, [1]).unionByName(_pages(spark, 2, [1])).unionByName(_pages(spark, 3, [1]))
    whole = _fresh(spark)
    J.replay_runs(whole, docs, pages)
    stopped = _fresh(spark)
    J.replay_runs(stopped, docs, pages, runs_per_publish=1, stop_after=1)
    assert [tuple(r) for r in stopped.runs().collect()] == [(1, True)]
    resumed = Warehouse(spark, stopped.root)
    J.replay_runs(resumed, docs, pages, runs_per_publish=1)
    for name in ("fact_movie_daily", "dim_movie", "bridge_movie_genre", "dim_date"):
        a = sorted(tuple(r) for r in whole.table(name).collect())
        b = sorted(tuple(r) for r in resumed.table(name).collect())
        assert a == b, name


def test_reloading_a_run_changes_only_update_times(spark):
    wh = _fresh(spark)
    docs = landed(spark, [{"id": 1, "title": "A", "genres": [{"id": 5, "name": "G"}], "popularity": 1.5}])
    pages = _pages(spark, 1, [1])
    J.apply_runs(wh, docs, pages, [1])
    snap = {n: sorted(tuple(r) for r in wh.table(n).collect()) for n in ("dim_genre", "bridge_movie_genre",
                                                                         "fact_movie_daily")}
    J.apply_runs(wh, docs, pages, [1], run_time=T0 + dt.timedelta(days=1))
    for n, rows in snap.items():
        assert sorted(tuple(r) for r in wh.table(n).collect()) == rows, n
    m = wh.table("dim_movie").collect()[0]
    assert m.inserted_at == T0 and m.updated_at == T0 + dt.timedelta(days=1)


def test_a_second_writer_cannot_publish_the_same_version(spark):
    wh = _fresh(spark)
    other = Warehouse(spark, wh.root)
    wh.publish(runs=[1])
    with pytest.raises(RuntimeError):
        other.publish(runs=[2])
    assert [r.run_id for r in Warehouse(spark, wh.root).runs().collect()] == [1]


def test_rows_that_break_a_key_or_reference_publish_nothing(spark):
    pages = _pages(spark, 1, [1])
    docs = landed(spark, [{"id": 1, "title": "A", "genres": [{"id": 5, "name": "G"}], "popularity": 1.5}])
    wh = _fresh(spark)
    batch = J.merge_batch(wh.tables(), J.batch_documents(docs, [1]))
    links = batch.append["bridge_movie_genre"]
    before = wh.manifest
    for extra in ("1L AS movie_id, 77L AS genre_id", "1L AS movie_id, 5L AS genre_id", "1L AS movie_id, NULL AS genre_id"):
        batch.append["bridge_movie_genre"] = links.unionByName(spark.sql(f"SELECT {extra}"))
        assert not J.publish_checked(wh, batch, [1])
        assert wh.manifest == before and wh.table("dim_movie").count() == 0
    # A stored table that already holds the movie twice cannot take it again.
    twice = spark.createDataFrame([(1, "A"), (1, "B"), (2, None), (2, None)], "movie_id bigint, title string")
    wh.publish(replace={"dim_movie": wh.table("dim_movie").unionByName(twice, allowMissingColumns=True)})
    assert J.apply_runs(wh, docs, pages, [1]) == {1: False}
    assert wh.table("fact_movie_daily").count() == 0


def test_a_faulty_run_does_not_stop_the_others(spark):
    def run(r, genre):
        body = {"id": r, "title": f"M{r}", "popularity": float(r), "genres": [{"id": genre, "name": "G"}]}
        return landed(spark, [body], run_id=r, day=dt.date(2024, 1, r), start=dt.datetime(2024, 1, r, 3))

    docs = run(1, 5).unionByName(run(2, 6)).unionByName(run(3, 5))
    pages = _pages(spark, 1, [1])
    wh = _fresh(spark)
    # The stored genre 6 is there twice, so only the run that brings it cannot load.
    wh.publish(replace={"dim_genre": spark.createDataFrame([(6, "G"), (6, "H")], "genre_id bigint, name string")})
    fact = J.replay_runs(wh, docs, pages)
    assert sorted(r.movie_id for r in fact.collect()) == [1, 3]
    assert sorted(tuple(r) for r in wh.runs().collect()) == [(1, True), (2, False), (3, True)]
    assert sorted(r.genre_id for r in wh.table("dim_genre").collect()) == [5, 6, 6]
    assert sorted(r.movie_id for r in wh.table("dim_movie").collect()) == [1, 3]
    version = wh.manifest.version
    J.replay_runs(wh, docs, pages)
    assert wh.manifest.version == version


def test_many_loads_leave_few_folders_of_finished_runs(spark, monkeypatch):
    monkeypatch.setattr("reelhouse.plans.warehouse.MOST_RUN_FOLDERS", 3)
    wh = _fresh(spark)
    for r in range(8):
        wh.publish(runs=[r])
    assert len(wh.manifest.run_paths) <= 3 and sorted(r.run_id for r in wh.runs().collect()) == list(range(8))
