"""Dashboard reports over the warehouse: latest snapshots, roll-ups and top lists.

Every report starts from ``movie_latest``, each movie's newest daily
snapshot.  It is a grouped ``max`` over (date_id, inserted_at, measures),
which combines map-side, so a movie with a long history never gathers its
rows in one task.  Descending sorts put NULLs first, and every order ends in
a key, so results are repeatable.  Small, fixed-size dimensions (genres,
countries) are broadcast only after their row count is checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.scalars import exact_mean, spaced_thousands, two_decimals

# Largest dimension that a join broadcasts; beyond it the join shuffles.
BROADCAST_MAX_ROWS = 100_000
TOP_MOVIES_LIMIT = 200
MEASURES = ("popularity", "vote_average", "vote_count")


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows, else as it is.

    The check reads at most ``max_rows + 1`` rows.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def rank_order(*tail: Column) -> list[Column]:
    """Popularity, vote average, vote count, each descending with NULL first, then ``tail``."""
    return [F.col(m).desc_nulls_first() for m in MEASURES] + list(tail)


def newest_snapshots(fact: DataFrame) -> DataFrame:
    """Each movie's newest snapshot (greatest date_id, then inserted_at), stored in ``dim_movie`` or not."""
    newest = fact.filter(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(
        F.max(F.struct("date_id", "inserted_at", *MEASURES)).alias("_n"))
    return newest.select("movie_id", *[F.col(f"_n.{m}").alias(m) for m in MEASURES],
                         F.col("_n.date_id").alias("snapshot_date"))


def with_titles(newest: DataFrame, dim_movie: DataFrame) -> DataFrame:
    """Newest snapshots with title and release date, without those of unknown movies."""
    movies = dim_movie.select("movie_id", "title", "release_date")
    return newest.join(movies, "movie_id", "inner").select(
        "movie_id", "title", "release_date", *MEASURES, "snapshot_date")


def movie_latest(fact: DataFrame, dim_movie: DataFrame) -> DataFrame:
    """Each known movie's newest snapshot with title and release date."""
    return with_titles(newest_snapshots(fact), dim_movie)


def join_fact_movie(fact: DataFrame, dim_movie: DataFrame) -> DataFrame:
    """Every fact row of a known movie with its title and release date."""
    movies = dim_movie.select("movie_id", "title", "release_date")
    return fact.join(movies, "movie_id", "inner").select(
        "date_id", "movie_id", "title", "release_date", *MEASURES)


def join_latest_fact(latest: DataFrame, fact: DataFrame) -> DataFrame:
    """The fact rows on each movie's latest day: a join on (movie_id, date_id)."""
    keys = latest.select("movie_id", F.col("snapshot_date").alias("date_id"))
    return fact.join(keys, ["movie_id", "date_id"], "inner").select(
        "movie_id", "date_id", *MEASURES, "inserted_at")


def join_genre_bridge(latest: DataFrame, bridge: DataFrame, dim_genre: DataFrame) -> DataFrame:
    """One row per distinct (movie, genre) link of a latest movie and a known genre."""
    links = bridge.select("movie_id", "genre_id").distinct()
    genres = small_side(dim_genre.select("genre_id", "name"))
    return (latest.select("movie_id", *MEASURES).join(links, "movie_id", "inner")
            .join(genres, "genre_id", "inner")
            .select("movie_id", "genre_id", "name", *MEASURES))


def join_country_bridge(latest: DataFrame, bridge: DataFrame, dim_country: DataFrame,
                        with_title: bool = False) -> DataFrame:
    """One row per distinct (movie, country) link of a latest movie and a stored country
    (exact code match), with the country's continent."""
    links = bridge.select("movie_id", "iso_3166_1").distinct()
    countries = small_side(dim_country.select("iso_3166_1", "continent"))
    head = ["movie_id", "title"] if with_title else ["movie_id"]
    return (latest.select(*head, *MEASURES).join(links, "movie_id", "inner")
            .join(countries, "iso_3166_1", "inner")
            .select(*head, "iso_3166_1", "continent", *MEASURES))


def join_drilldown(latest: DataFrame, bridge: DataFrame, dim_country: DataFrame) -> DataFrame:
    """The continent drill-down rows: latest snapshot, title, country link and country.

    The title comes with the latest snapshot, so dim_movie is not joined again.
    """
    return join_country_bridge(latest, bridge, dim_country, with_title=True)


def known_continent(c: Column | None = None) -> Column:
    c = F.col("continent") if c is None else c
    return c.isNotNull() & (c != F.lit(""))


def filter_known_continent(dim_country: DataFrame) -> DataFrame:
    """Countries whose continent is neither NULL nor empty."""
    return dim_country.filter(known_continent())


def filter_by_continent(dim_country: DataFrame, continent: str) -> DataFrame:
    """Countries whose continent equals ``continent`` exactly."""
    return dim_country.filter(F.col("continent") == F.lit(continent))


def distinct_drilldown_rows(drilldown: DataFrame, continent: str) -> DataFrame:
    """One continent's distinct (title, measures) rows; NULL equals NULL here."""
    return (drilldown.filter(F.col("continent") == F.lit(continent))
            .select("title", *MEASURES).distinct())


def genre_popularity(genre_rows: DataFrame) -> DataFrame:
    """Per genre: mean popularity, vote sum and number of movies, highest mean first."""
    agg = genre_rows.groupBy("genre_id", "name").agg(
        exact_mean("popularity").alias("avg_popularity"),
        F.sum("vote_count").cast("bigint").alias("total_votes"),
        F.count(F.lit(1)).cast("bigint").alias("nb_movies"),
    )
    return agg.orderBy(F.col("avg_popularity").desc_nulls_first(), "genre_id")


def continent_popularity(country_rows: DataFrame) -> DataFrame:
    """Per known continent: mean popularity and vote sum over (movie, country) pairs, and
    distinct movies.  Movies are counted after a first grouping by (continent, movie)."""
    per_movie = country_rows.filter(known_continent()).groupBy("continent", "movie_id").agg(
        F.sum("popularity").alias("_ps"), F.count("popularity").alias("_pc"),
        F.sum("vote_count").alias("_vs"))
    agg = per_movie.groupBy("continent").agg(
        F.try_divide(F.sum("_ps").cast("double"), F.sum("_pc").cast("double")).alias("avg_popularity"),
        F.count(F.lit(1)).cast("bigint").alias("n_movies"),
        F.sum("_vs").cast("bigint").alias("total_votes"),
    )
    return agg.orderBy(F.col("avg_popularity").desc_nulls_first(), "continent")


def with_rank(df: DataFrame, order: list[Column]) -> DataFrame:
    """Adds a 1-based ``rank`` column in ``order``; meant for small, already limited frames."""
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def continent_ranking(popularity: DataFrame) -> DataFrame:
    """All known continents by mean popularity (NULL first), then name."""
    order = [F.col("avg_popularity").desc_nulls_first(), F.col("continent")]
    return with_rank(popularity, order).select(
        "rank", "continent", "avg_popularity", "n_movies", "total_votes").orderBy("rank")


def top_movies(latest: DataFrame, limit: int = TOP_MOVIES_LIMIT) -> DataFrame:
    """The first ``limit`` latest snapshots in rank order, ties broken by movie_id."""
    order = rank_order(F.col("movie_id"))
    top = latest.orderBy(*order).limit(limit)
    return with_rank(top, order).select(
        "rank", "movie_id", "title", "release_date", *MEASURES, "snapshot_date").orderBy("rank")


def top_n_movies(latest: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` movies of the top list (at most 200) with title and measures."""
    return (top_movies(latest, min(int(n), TOP_MOVIES_LIMIT))
            .select("rank", "title", *MEASURES).orderBy("rank"))


def top_genres(popularity: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` genres with the highest mean popularity."""
    order = [F.col("avg_popularity").desc_nulls_first(), F.col("genre_id")]
    top = popularity.orderBy(*order).limit(limit)
    return with_rank(top, order).select(
        "rank", "name", "avg_popularity", "total_votes", "nb_movies").orderBy("rank")


def _drill_order() -> list[Column]:
    return rank_order(F.col("title").asc_nulls_first())


def top_movies_in_continent(drilldown: DataFrame, continent: str, limit: int = 10) -> DataFrame:
    """The ``limit`` best distinct (title, measures) rows of one continent."""
    rows = distinct_drilldown_rows(drilldown, continent)
    top = rows.orderBy(*_drill_order()).limit(limit)
    return with_rank(top, _drill_order()).select("rank", "title", *MEASURES).orderBy("rank")


def top_movies_per_continent(drilldown: DataFrame, limit: int = 10) -> DataFrame:
    """Each known continent's ``limit`` best distinct (title, measures) rows.

    A ranking window per continent with a rank filter; Spark limits each
    partition's rows before the shuffle, so a continent holding most movies
    moves only its candidates.
    """
    rows = drilldown.filter(known_continent()).select("continent", "title", *MEASURES).distinct()
    w = Window.partitionBy("continent").orderBy(*_drill_order())
    ranked = rows.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= limit)
    return ranked.select("continent", "rank", "title", *MEASURES).orderBy("continent", "rank")


def genre_reach_approx(genre_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct movies per genre with a HyperLogLog++ sketch."""
    return genre_rows.groupBy("genre_id", "name").agg(
        F.approx_count_distinct("movie_id", rsd).cast("double").alias("approx_movies"))


def continent_reach_approx(country_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct movies per known continent with a HyperLogLog++ sketch."""
    return country_rows.filter(known_continent()).groupBy("continent").agg(
        F.approx_count_distinct("movie_id", rsd).cast("double").alias("approx_movies"))


def kpi_movie_count(dim_movie: DataFrame) -> DataFrame:
    """All movies, including those without a snapshot."""
    return dim_movie.agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def _mean_rating() -> Column:
    return F.when(F.count(F.lit(1)) == 0, F.lit(0.0)).otherwise(exact_mean("vote_average"))


def kpi_mean_rating(latest: DataFrame) -> DataFrame:
    """Unweighted mean of the latest non-NULL ratings; 0.0 when there is no latest row."""
    return latest.agg(_mean_rating().alias("mean_rating"))


def kpi_total_votes(latest: DataFrame) -> DataFrame:
    """Sum of the latest non-NULL vote counts; 0 when there are none."""
    return latest.agg(F.coalesce(F.sum("vote_count"), F.lit(0)).cast("bigint").alias("total_votes"))


def kpis(dim_movie: DataFrame, latest: DataFrame) -> DataFrame:
    """The three KPIs in one row, from one aggregation over movies and latest rows."""
    movies = dim_movie.select(F.lit(True).alias("_movie"), F.lit(None).cast("decimal(20,6)").alias("vote_average"),
                              F.lit(None).cast("bigint").alias("vote_count"))
    snaps = latest.select(F.lit(False).alias("_movie"), "vote_average", "vote_count")
    both = movies.unionByName(snaps)
    is_snap = ~F.col("_movie")
    va = F.when(is_snap, F.col("vote_average"))
    return both.agg(
        F.count_if(F.col("_movie")).cast("bigint").alias("movies"),
        F.when(F.count_if(is_snap) == 0, F.lit(0.0)).otherwise(
            F.try_divide(F.sum(va).cast("double"), F.count(va).cast("double"))).alias("mean_rating"),
        F.coalesce(F.sum(F.when(is_snap, F.col("vote_count"))), F.lit(0)).cast("bigint").alias("total_votes"),
    )


def format_kpis(dim_movie: DataFrame, latest: DataFrame) -> DataFrame:
    """The KPIs as display text: count, rating with two decimals, votes with spaced thousands."""
    k = kpis(dim_movie, latest)
    return k.select("movies", two_decimals("mean_rating").alias("rating"),
                    spaced_thousands("total_votes").alias("votes"))


def catalogue_cube(latest: DataFrame, genre_links: DataFrame, dim_genre: DataFrame, country_links: DataFrame,
                   dim_country: DataFrame) -> DataFrame:
    """Size, popularity and rating of the catalogue per genre, continent and release decade, NULL standing for all.

    Each movie is spread over its own combinations, so it counts once in each however
    many of its countries lie on one continent; the sums then combine before the shuffle.
    """
    genres = (join_genre_bridge(latest, genre_links, dim_genre).groupBy("movie_id").agg(F.collect_set("genre_id").alias("genres")))
    continents = (join_country_bridge(latest, country_links, dim_country).filter(known_continent())
                  .groupBy("movie_id").agg(F.collect_set("continent").alias("continents")))

    def with_all(values: str, kind: str) -> Column:
        everything = F.array(F.lit(None).cast(kind))
        return F.concat(everything, F.coalesce(values, F.array().cast(f"array<{kind}>")))

    decade = (F.floor(F.year("release_date") / 10) * 10).cast("int")
    decades = F.when(F.col("release_date").isNotNull(), F.array(F.lit(None).cast("int"), decade)).otherwise(F.array(F.lit(None).cast("int")))
    cells = (latest.select("movie_id", decades.alias("decades"), *MEASURES).join(genres, "movie_id", "left").join(continents, "movie_id", "left")
             .withColumn("genre_id", F.explode(with_all("genres", "bigint")))
             .withColumn("continent", F.explode(with_all("continents", "string")))
             .withColumn("decade", F.explode("decades"))
             .groupBy("genre_id", "continent", "decade")
             .agg(F.count(F.lit(1)).alias("n_movies"), exact_mean("popularity").alias("avg_popularity"),
                  exact_mean("vote_average").alias("mean_rating"), F.sum("vote_count").cast("bigint").alias("total_votes")))
    names = small_side(dim_genre.select("genre_id", F.col("name").alias("genre")))
    return cells.join(names, "genre_id", "left").select(
        "genre_id", "continent", "decade", "genre", "n_movies", "avg_popularity", "mean_rating", "total_votes")
