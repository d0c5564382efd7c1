"""Stored popularity totals per genre and continent, kept current by each load.

The totals are sums and counts, so a load corrects them: what its movies gave before
is taken out and what they give now is put in.  Next to them each movie's newest
snapshot is stored, one more row for each load that touched it, so neither the
history nor the other movies are read again.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.plans import reports as R
from reelhouse.plans.dashboard import refresh_newest
from reelhouse.plans.warehouse import FACT, Manifest, Warehouse

TOTALS, NEWEST = "popularity_totals", "newest_snapshots"
SUMS = ("popularity_sum", "popularity_n", "votes_sum", "votes_n", "n_movies")
# Folders of newest snapshots that are read together before they are merged into one.
MOST_FOLDERS = 50


def member_sums(newest: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """(report, member, sums) over the given newest snapshots, for genres and known continents."""
    latest = R.with_titles(newest, tables["dim_movie"])
    genres = R.join_genre_bridge(latest, tables["bridge_movie_genre"], tables["dim_genre"])
    countries = R.filter_known_continent(R.join_country_bridge(latest, tables["bridge_movie_country"], tables["dim_country"]))
    rows = [df.select(F.lit(report).alias("report"), F.col(member).cast("string").alias("member"), "movie_id", "popularity", "vote_count")
            for report, member, df in (("genre", "genre_id", genres), ("continent", "continent", countries))]
    # A movie with two countries in a continent gives two measures, but is one movie.
    per_movie = reduce(DataFrame.union, rows).groupBy("report", "member", "movie_id").agg(
        F.sum("popularity").alias("p"), F.count("popularity").alias("pn"), F.sum("vote_count").alias("v"), F.count("vote_count").alias("vn"))
    return per_movie.groupBy("report", "member").agg(
        F.coalesce(F.sum("p"), F.lit(0)).cast("decimal(38,6)").alias("popularity_sum"), F.sum("pn").alias("popularity_n"),
        F.coalesce(F.sum("v"), F.lit(0)).alias("votes_sum"), F.sum("vn").alias("votes_n"), F.count(F.lit(1)).alias("n_movies"))


def newest_of(stored: DataFrame) -> DataFrame:
    """Each movie's last stored row."""
    values = [*R.MEASURES, "snapshot_date"]
    last = stored.groupBy("movie_id").agg(F.max(F.struct("version", *values)).alias("_l"))
    return last.select("movie_id", *[F.col(f"_l.{c}").alias(c) for c in values])


def store_totals(wh: Warehouse) -> None:
    """Computes the totals from the whole warehouse and stores them; later loads keep them current."""
    def whole(before: dict[str, DataFrame], after: dict[str, DataFrame], m: Manifest) -> dict[str, tuple[DataFrame, bool]]:
        newest = R.newest_snapshots(after[FACT])
        return {TOTALS: (member_sums(newest, after), False), NEWEST: (newest.withColumn("version", F.lit(m.version)), False)}

    wh.publish(derive=whole)


def refresher(wh: Warehouse, snapshots: DataFrame | None = None) -> Callable | None:
    """What a publish has to do to keep stored totals current, or None if none are stored.

    ``snapshots`` has the (date_id, movie_id) that a load writes.  Besides its movies,
    those linked to a genre or country that appears or changes are counted anew.
    """
    if TOTALS not in wh.manifest.paths:
        return None

    def refresh(before: dict[str, DataFrame], after: dict[str, DataFrame], m: Manifest) -> dict[str, tuple[DataFrame, bool]]:
        touched = [] if snapshots is None else [snapshots.select("movie_id")]
        for name, bridge, columns in (("dim_genre", "bridge_movie_genre", ["genre_id"]),
                                      ("dim_country", "bridge_movie_country", ["iso_3166_1", "continent"])):
            old, new = before[name].select(columns), after[name].select(columns)
            changed = old.subtract(new).union(new.subtract(old)).select(columns[0])
            touched.append(after[bridge].join(changed, columns[0], "left_semi").select("movie_id"))
        movies = reduce(DataFrame.union, touched).distinct().checkpoint()
        stored = wh.derived(NEWEST)
        old = newest_of(stored.join(movies, "movie_id", "left_semi"))
        new = old
        if snapshots is not None:
            days = [r.date_id for r in snapshots.select("date_id").distinct().collect()]
            new = refresh_newest(old, wh.fact_for_days(days, m).join(movies, "movie_id", "left_semi")).checkpoint()
        taken_out = member_sums(old, before).select("report", "member", *[(-F.col(c)).alias(c) for c in SUMS])
        changes = wh.derived(TOTALS).union(taken_out).union(member_sums(new, after))
        totals = changes.groupBy("report", "member").agg(*[F.sum(c).cast(changes.schema[c].dataType).alias(c) for c in SUMS])
        new = new.withColumn("version", F.lit(m.version))
        merge = len(m.paths[NEWEST]) >= MOST_FOLDERS
        if merge:
            new = newest_of(stored.union(new.select(stored.columns))).withColumn("version", F.lit(m.version))
        return {TOTALS: (totals.filter("n_movies > 0"), False), NEWEST: (new, not merge)}

    return refresh


def popularity_totals(wh: Warehouse) -> DataFrame:
    """The stored totals as a report: (report, member, name, avg_popularity, total_votes, n_movies)."""
    names = wh.table("dim_genre").select(F.lit("genre").alias("report"), F.col("genre_id").cast("string").alias("member"), "name")
    mean = F.try_divide(F.col("popularity_sum").cast("double"), F.col("popularity_n").cast("double"))
    return wh.derived(TOTALS).join(names, ["report", "member"], "left").select(
        "report", "member", F.when(F.col("report") == "genre", F.col("name")).otherwise(F.col("member")).alias("name"),
        mean.alias("avg_popularity"), F.when(F.col("votes_n") > 0, F.col("votes_sum")).cast("bigint").alias("total_votes"),
        F.col("n_movies").cast("bigint").alias("n_movies"))
