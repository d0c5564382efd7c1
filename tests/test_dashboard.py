"""The one-pass dashboard returns the same rows as the individual reports, and the
incremental refresh of newest snapshots equals recomputing from the merged history."""

import json

from reelhouse.plans import catalog


def _section(rows, name):
    return [(r.rank, json.loads(r.payload)) for r in rows if r.section == name]


def test_dashboard_sections_equal_the_reports(spark, small_dir):
    rows = catalog.dashboard_refresh(spark, small_dir).collect()
    assert {r.section for r in rows} == {"kpis", "top_genres", "top_movies", "continent_ranking",
                                         "continent_drilldown"}
    genres = [(r.rank, r.name, r.nb_movies) for r in catalog.top_genres(spark, small_dir).collect()]
    assert [(k, p["name"], p["nb_movies"]) for k, p in _section(rows, "top_genres")] == genres
    ranking = [(r.rank, r.continent, r.n_movies) for r in catalog.continent_ranking(spark, small_dir).collect()]
    assert [(k, p["continent"], p["n_movies"]) for k, p in _section(rows, "continent_ranking")] == ranking
    top = [(r.rank, r.title) for r in catalog.top_n_movies(spark, small_dir).collect()]
    assert [(k, p["title"]) for k, p in _section(rows, "top_movies")] == top
    drill = [(r.rank, r.title) for r in catalog.top_movies_in_continent(spark, small_dir).collect()]
    assert [(k, p["title"]) for k, p in _section(rows, "continent_drilldown")] == drill
    kpis = catalog.format_kpis(spark, small_dir).collect()[0]
    (_, k), = _section(rows, "kpis")
    assert (k["movies"], k["rating"], k["votes"]) == (kpis.movies, kpis.rating, kpis.votes)


def test_latest_refresh_applied_run_by_run_equals_recompute(spark, small_dir):
    from pyspark.sql import functions as F

    from reelhouse.plans import jobs as J
    from reelhouse.plans import reports as R
    from reelhouse.plans.dashboard import refresh_newest
    from reelhouse.session import scratch_path

    docs = catalog.table(spark, small_dir, "movie_docs")
    pages = catalog.table(spark, small_dir, "discover_pages")
    wh = catalog._fresh_warehouse(spark, small_dir)
    daily = [r.run_id for r in docs.filter("run_kind = 'daily'").select("run_id", "run_started_at").distinct()
             .orderBy(F.col("run_started_at").desc()).limit(3).collect()]
    # Newest first, then two older days: the later loads backfill older snapshots.
    newest = R.newest_snapshots(wh.table("fact_movie_daily"))
    applied = 0
    for run_id in daily:
        if not J.apply_runs(wh, docs, pages, [run_id])[run_id]:
            continue
        applied += 1
        run_docs = J.batch_documents(docs, [run_id])
        days = [r[0] for r in run_docs.select("snapshot_date").distinct().collect()]
        out = scratch_path(spark, "latest")
        refresh_newest(newest, wh.fact_for_days(days)).write.parquet(out)
        newest = spark.read.parquet(out)
    assert applied >= 1
    latest = R.with_titles(newest, wh.table("dim_movie"))
    recomputed = R.movie_latest(wh.table("fact_movie_daily"), wh.table("dim_movie"))
    assert sorted(tuple(r) for r in latest.collect()) == sorted(tuple(r) for r in recomputed.collect())
