"""Reports over the stored and landed history: trends, movie pages, versions, returns.

Windows per movie run over its distinct snapshot days only, so their size is
bounded by the calendar and not by how often a movie was polled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.operators.merge import latest_per_key
from reelhouse.operators.normalize import project_fact, project_movie
from reelhouse.plans.jobs import ORDER_KEEP, batch_documents, checkpointed, publishable_runs
from reelhouse.plans.reports import MEASURES, exact_mean, small_side
from reelhouse.schemas import MOVIE_COLUMNS
from reelhouse.sources.listing import distinct_ids_ordered

# Daily runs have ids of the form yyyymmdd0000000.
DAILY_RUN_STEP = 10_000_000
AUDIT_TOLERANCE = "0.001"


def daily_rows(fact: DataFrame) -> DataFrame:
    """One row per movie and day: the one inserted last."""
    newest = fact.where("movie_id IS NOT NULL AND date_id IS NOT NULL").groupBy("movie_id", "date_id").agg(
        F.max(F.struct("inserted_at", *MEASURES)).alias("_n"))
    return newest.select("movie_id", "date_id", *[F.col(f"_n.{m}").alias(m) for m in MEASURES])


def genre_trend(fact: DataFrame, dim_movie: DataFrame, bridge: DataFrame, dim_genre: DataFrame) -> DataFrame:
    """Per genre and snapshot day: mean popularity and number of the movies listed that day."""
    links = (bridge.select("movie_id", "genre_id").distinct()
             .join(dim_movie.select("movie_id"), "movie_id", "left_semi")
             .join(small_side(dim_genre.select("genre_id", "name")), "genre_id"))
    return daily_rows(fact).join(links, "movie_id").groupBy("genre_id", "date_id", "name").agg(
        exact_mean("popularity").alias("avg_popularity"), F.count(F.lit(1)).alias("nb_movies"))


def kpi_history(fact: DataFrame, dim_movie: DataFrame) -> DataFrame:
    """Per snapshot day: the key figures over each movie's newest snapshot up to that day.

    A snapshot takes the place of the movie's previous one, so each day is reduced to
    what it changes in the totals; only these few numbers per day are summed in order.
    """
    series = Window.partitionBy("movie_id").orderBy("date_id")

    known = daily_rows(fact).join(dim_movie.select("movie_id"), "movie_id", "left_semi")
    values = {"movies": F.lit(1), "rated": F.col("vote_average").isNotNull().cast("int"),
              "ratings": F.coalesce("vote_average", F.lit(0).cast("decimal(20,6)")),
              "votes": F.coalesce("vote_count", F.lit(0))}
    changes = known.select("date_id", *[(value - F.coalesce(F.lag(value).over(series), F.lit(0))).alias(name)
                                        for name, value in values.items()])
    # Days on which only unknown movies were listed have a row too.
    days = fact.where("date_id IS NOT NULL").select("date_id").distinct()
    per_day = days.join(changes.groupBy("date_id").agg(*[F.sum(name).alias(name) for name in values]), "date_id", "left")
    so_far = Window.orderBy("date_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = per_day.select("date_id", *[F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(name) for name in values])
    mean = F.try_divide(F.col("ratings").cast("double"), F.col("rated").cast("double"))
    return totals.select("date_id", F.col("movies").cast("bigint").alias("n_movies"),
                         F.when(F.col("movies") == 0, 0.0).otherwise(mean).alias("mean_rating"),
                         F.col("votes").cast("bigint").alias("total_votes"))


def movie_history(fact: DataFrame, dim_movie: DataFrame) -> DataFrame:
    """Each movie's daily snapshots with the changes since its previous one."""
    series = Window.partitionBy("movie_id").orderBy("date_id")
    rows = daily_rows(fact).join(dim_movie.select("movie_id", "title"), "movie_id")
    return rows.select("movie_id", "date_id", "title", *MEASURES, F.lag("date_id").over(series).alias("previous_date"),
                       (F.col("popularity") - F.lag("popularity").over(series)).alias("popularity_change"),
                       (F.col("vote_count") - F.lag("vote_count").over(series)).alias("vote_count_change"))


def run_latency(movie_docs: DataFrame) -> DataFrame:
    """Per run: deliveries, minutes to the last one, the share landing over a day late, and the longest delay."""
    def minutes(start: str, end: str) -> Column:
        return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(60e6)

    deliveries = movie_docs.groupBy("run_id", "fetch_id").agg(
        F.min("run_started_at").alias("started"), F.max("landed_at").alias("landed"), F.min("fetched_at").alias("fetched"))
    return (deliveries.withColumn("delay", minutes("fetched", "landed")).groupBy("run_id")
            .agg(F.count("fetch_id").alias("deliveries"), F.min("started").alias("started"), F.max("landed").alias("landed"),
                 F.count_if(F.col("delay") > 24 * 60).alias("late"), F.max("delay").alias("max_delay_minutes"))
            .select("run_id", "deliveries", minutes("started", "landed").alias("minutes_to_last"),
                    F.try_divide("late", "deliveries").alias("late_share"), "max_delay_minutes"))


def movie_versions(docs: DataFrame) -> DataFrame:
    """Every version of each movie's descriptive data, with the time it held.

    ``docs`` are decoded documents with ``fetched_at`` and ``fetch_id``.  Repeats are
    first dropped within each hour, so a movie polled all day does not bring all its
    documents into one task.
    """
    values = [c for c in MOVIE_COLUMNS if c != "movie_id"]
    rows = (project_movie(docs, ["fetched_at", "fetch_id"])
            .where("movie_id IS NOT NULL AND title IS NOT NULL AND NOT bad_release_date")
            .select("movie_id", "fetched_at", "fetch_id", F.struct(*values).alias("version_of"),
                    F.date_trunc("hour", "fetched_at").alias("hour")))

    def first_of_series(rows: DataFrame, *keys: str) -> DataFrame:
        before = F.lag("version_of").over(Window.partitionBy(*keys).orderBy("fetched_at", "fetch_id"))
        return rows.withColumn("same", before.eqNullSafe(F.col("version_of"))).where("NOT same").drop("same")

    series = Window.partitionBy("movie_id").orderBy("fetched_at", "fetch_id")
    return first_of_series(first_of_series(rows, "movie_id", "hour"), "movie_id").select(
        "movie_id", F.row_number().over(series).cast("bigint").alias("version"), F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(series).alias("valid_to"), "version_of.*")


def company_returns(docs: DataFrame) -> DataFrame:
    """Per production company: its movies, and what those with known figures cost and earned.

    ``docs`` are decoded documents; each movie counts with its newest one.
    """
    newest = (docs.where("doc_id IS NOT NULL").groupBy("doc_id")
              .agg(F.max(F.struct("fetched_at", "fetch_id", "budget", "revenue",
                                  F.col("production_companies").alias("companies"))).alias("d")).select("d.*"))
    ids = F.transform("companies", lambda c: c["id"])
    first_places = F.filter("companies", lambda c, place: F.array_position(ids, c["id"]) == place + 1)
    known = F.expr("budget > 0 AND revenue > 0")
    listed = newest.withColumn("known", F.coalesce(known, F.lit(False))).select(
        "fetched_at", "fetch_id", "known", "budget", "revenue", F.explode(first_places).alias("company"))
    sums = listed.groupBy(F.col("company.id").alias("company_id")).agg(
        F.max(F.struct("fetched_at", "fetch_id", "company.name"))["name"].alias("name"),
        F.count(F.lit(1)).alias("n_movies"), F.count_if("known").alias("n_known"),
        *[F.coalesce(F.sum(F.when(F.col("known"), F.col(c))), F.lit(0)).alias(f"{c}_usd") for c in ("budget", "revenue")])
    return sums.withColumn("return_ratio", F.try_divide(F.col("revenue_usd").cast("double"), F.col("budget_usd").cast("double")))


def listing_changes(pages: DataFrame) -> DataFrame:
    """How each daily listing differs from the one before: per list and movie, its place in both and its movement.

    Lists are numbered in order, so a movie's own series of places tells where it came
    from and where it dropped out; lists are never joined with one another.
    """
    daily = pages.filter(F.col("run_id") % DAILY_RUN_STEP == 0)
    places = checkpointed(distinct_ids_ordered(daily))
    # One row per day of the calendar, whatever the length of the lists.
    lists = checkpointed(daily.select("run_id", "snapshot_date").join(places.select("run_id").distinct(), "run_id", "left_semi")
                         .groupBy("run_id").agg(F.max("snapshot_date").alias("snapshot_date"))
                         .withColumn("nr", F.row_number().over(Window.orderBy("run_id"))))
    series = Window.partitionBy("movie_id").orderBy("nr")
    followed = places.join(lists.select("run_id", "nr"), "run_id").select(
        "movie_id", "nr", "ord", F.lag("nr").over(series).alias("before"), F.lag("ord").over(series).alias("ord_before"),
        F.lead("nr").over(series).alias("after"))
    stayed = F.col("before") == F.col("nr") - 1
    movement = (F.when(F.col("before").isNull(), "new").when(~stayed, "back").when(F.col("ord") < F.col("ord_before"), "up")
                .when(F.col("ord") > F.col("ord_before"), "down").otherwise("same"))
    here = F.struct("nr", F.col("ord").alias("rank"), F.when(stayed, F.col("ord_before")).alias("previous_rank"), movement.alias("movement"))
    gone = F.struct((F.col("nr") + 1).alias("nr"), F.lit(None).cast("int").alias("rank"), F.col("ord").alias("previous_rank"),
                    F.lit("out").alias("movement"))
    stays = F.coalesce(F.col("after") == F.col("nr") + 1, F.lit(False))
    rows = followed.select("movie_id", F.explode(F.when(stays, F.array(here)).otherwise(F.array(here, gone))).alias("row"))
    # Behind the last list there is none to be missing from, so the join drops those rows.
    return rows.select("movie_id", "row.*").join(lists, "nr").select("run_id", "movie_id", "snapshot_date", "rank", "previous_rank", "movement")


def audit_snapshots(fact: DataFrame, movie_docs: DataFrame, pages: DataFrame) -> DataFrame:
    """Stored daily snapshots that disagree with the landed replies of the same day.

    The landed side is what loading all publishable runs in start order writes.  Only
    days on both sides count.  ``issue`` is ``not_stored``, ``not_landed`` or ``differs``;
    gaps of at most AUDIT_TOLERANCE come from rounding and are none.
    """
    docs = checkpointed(batch_documents(movie_docs))
    good = publishable_runs(docs, pages).filter("publishable")
    written = project_fact(docs.join(good, "run_id", "left_semi"), ORDER_KEEP).filter("movie_id IS NOT NULL AND date_id IS NOT NULL")
    landed = checkpointed(latest_per_key(written, ["date_id", "movie_id"], list(MEASURES)))
    landed_days = landed.select("date_id").distinct()
    stored = daily_rows(fact.join(landed_days, "date_id", "left_semi"))
    stored_days = fact.filter("movie_id IS NOT NULL").select("date_id").distinct()

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select("date_id", "movie_id", F.lit(True).alias(name), *[F.col(m).alias(f"{name}_{m}") for m in MEASURES])

    both = side(stored, "stored").join(side(landed.join(stored_days, "date_id", "left_semi"), "landed"), ["date_id", "movie_id"], "full_outer")
    differs = F.lit(False)
    for m in MEASURES:
        a, b = F.col(f"stored_{m}"), F.col(f"landed_{m}")
        differs |= (a.isNull() != b.isNull()) | F.coalesce(F.abs(a - b) > F.lit(AUDIT_TOLERANCE).cast("decimal(4,3)"), F.lit(False))
    issue = F.when(F.col("stored").isNull(), "not_stored").when(F.col("landed").isNull(), "not_landed").when(differs, "differs")
    return both.withColumn("issue", issue).filter("issue IS NOT NULL").select(
        "date_id", "movie_id", "issue", *[f"{name}_{m}" for m in MEASURES for name in ("stored", "landed")])
