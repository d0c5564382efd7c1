"""Stored popularity totals after each load against the reports computed afresh."""

from pyspark.sql import functions as F

from reelhouse.plans import catalog
from reelhouse.plans import jobs as J
from reelhouse.plans import reports as R
from reelhouse.plans import totals
from reelhouse.sources.lookup import read_lookup_table


def recomputed(wh):
    latest = R.movie_latest(wh.table("fact_movie_daily"), wh.table("dim_movie"))
    genres = R.genre_popularity(R.join_genre_bridge(latest, wh.table("bridge_movie_genre"), wh.table("dim_genre")))
    continents = R.continent_popularity(R.join_country_bridge(latest, wh.table("bridge_movie_country"), wh.table("dim_country")))
    return sorted([("genre", str(r.genre_id), r.name, r.avg_popularity, r.total_votes, r.nb_movies) for r in genres.collect()]
                  + [("continent", r.continent, r.continent, r.avg_popularity, r.total_votes, r.n_movies) for r in continents.collect()])


def test_totals_follow_every_load(spark, small_dir, monkeypatch):
    monkeypatch.setattr(totals, "MOST_FOLDERS", 2)
    docs, pages = catalog.table(spark, small_dir, "movie_docs"), catalog.table(spark, small_dir, "discover_pages")
    wh = catalog._fresh_warehouse(spark, small_dir)
    # A stored genre that has links goes, so that a load brings it back for other movies too.
    lost = wh.table("bridge_movie_genre").groupBy("genre_id").count().orderBy(F.desc("count"), "genre_id").first().genre_id
    wh.publish(replace={"dim_genre": wh.table("dim_genre").filter(F.col("genre_id") != lost)})
    totals.store_totals(wh)

    def stored():
        return sorted(tuple(r) for r in totals.popularity_totals(wh).collect())

    first = stored()
    assert first == recomputed(wh)
    # Newest first, then older days: the later loads backfill.
    daily = (docs.filter("run_kind = 'daily'").groupBy("run_id").agg(F.min("run_started_at").alias("s"))
             .orderBy(F.desc("s")).limit(3).collect())
    assert any([J.apply_runs(wh, docs, pages, [r.run_id])[r.run_id] for r in daily])
    assert stored() == recomputed(wh) != first
    J.load_continents(wh, read_lookup_table(spark, f"{small_dir}/continent_lookup.parquet"))
    assert stored() == recomputed(wh)
    wh.compact()
    assert stored() == recomputed(wh)
    wh.publish(replace={"dim_genre": wh.table("dim_genre").limit(1)})
    assert totals.TOTALS not in wh.manifest.paths
