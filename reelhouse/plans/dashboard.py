"""The dashboard: every result in one pass over a shared latest-snapshot base,
and the incremental refresh of stored newest snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.plans import reports as R

SECTIONS = ("kpis", "top_genres", "top_movies", "continent_ranking", "continent_drilldown")


def dashboard(dim_movie: DataFrame, fact: DataFrame, bridge_genre: DataFrame, dim_genre: DataFrame,
              bridge_country: DataFrame, dim_country: DataFrame, continent: str | None = None,
              n: int = 20) -> DataFrame:
    """All dashboard results as rows of (section, rank, payload), payload as JSON text.

    The latest-snapshot base is checkpointed once (to the shared checkpoint
    folder) and every section reads it, so history is scanned once.  The
    drill-down continent defaults to the top-ranked one.
    """
    latest = R.movie_latest(fact, dim_movie)
    if latest.sparkSession.sparkContext.getCheckpointDir():
        latest = latest.checkpoint()
    genres = R.join_genre_bridge(latest, bridge_genre, dim_genre)
    countries = R.join_country_bridge(latest, bridge_country, dim_country, with_title=True)
    ranking = R.continent_ranking(R.continent_popularity(countries))
    if continent is None:
        first = ranking.filter(F.col("rank") == 1).select("continent").collect()
        continent = first[0][0] if first else ""
    parts = [
        R.format_kpis(dim_movie, latest).select(F.lit("kpis").alias("section"), F.lit(1).alias("rank"),
                                                F.to_json(F.struct("*")).alias("payload")),
        _section("top_genres", R.top_genres(R.genre_popularity(genres))),
        _section("top_movies", R.top_n_movies(latest, n)),
        _section("continent_ranking", ranking),
        _section("continent_drilldown", R.top_movies_in_continent(countries, continent)
                 .withColumn("continent", F.lit(continent))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _section(name: str, df: DataFrame) -> DataFrame:
    payload = F.to_json(F.struct(*[F.col(c) for c in df.columns if c != "rank"]))
    return df.select(F.lit(name).alias("section"), F.col("rank").cast("int").alias("rank"),
                     payload.alias("payload"))


def refresh_newest(newest: DataFrame, day_rows: DataFrame) -> DataFrame:
    """Brings stored newest snapshots up to date after a load, from the loaded days alone.

    ``newest`` is what ``reports.newest_snapshots`` gave before, and ``day_rows`` has all
    rows of the loaded days after the merge.  A movie takes its row of these days
    unless its stored snapshot is newer.  Movies that ``dim_movie`` does not know yet
    are kept too, so one that is added later needs no look at its history.
    """
    both = newest.alias("k").join(R.newest_snapshots(day_rows).alias("f"), "movie_id", "full_outer")
    newer = F.coalesce(F.col("k.snapshot_date") > F.col("f.snapshot_date"), F.col("f.snapshot_date").isNull())
    return both.select("movie_id", *[F.when(newer, F.col(f"k.{c}")).otherwise(F.col(f"f.{c}")).alias(c)
                                     for c in (*R.MEASURES, "snapshot_date")])
