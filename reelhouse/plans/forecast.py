"""Forecast of each movie's popularity from its stored daily snapshots.

Popularity moves by factors, so everything is done on logarithms.  A day's value swings
around the movie's usual level: the forecast lies between the last known value and the
mean of all known ones, and how far it leans to the mean is fitted on the known days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.plans.history import daily_rows

HORIZON_DAYS = 7
# Forecast for movies that never had a popularity above zero.
LEAST_POPULARITY = 0.001


def pull_to_mean(levels: DataFrame) -> float:
    """The share of the way from a movie's last level to the mean of its earlier ones that best
    predicts the next level, by least squares over all movies and days; 0 without any history."""
    series = Window.partitionBy("movie_id").orderBy("date_id")
    gaps = levels.select("level", F.lag("level").over(series).alias("last"),
                         F.avg("level").over(series.rowsBetween(Window.unboundedPreceding, -1)).alias("mean"))
    way = F.col("mean") - F.col("last")
    share = gaps.agg(F.try_divide(F.sum((F.col("level") - F.col("last")) * way), F.sum(way * way))).first()[0]
    return min(1.0, max(0.0, share or 0.0))


def forecast_popularity(fact: DataFrame, dim_movie: DataFrame, last_day: dt.date | None = None) -> DataFrame:
    """The popularity expected of each known movie on each of the HORIZON_DAYS days after ``last_day``.

    Later snapshots are not looked at.  By default ``last_day`` lies HORIZON_DAYS before
    the newest stored day, so that the forecast can be compared with what came.
    """
    if last_day is None:
        newest = fact.agg(F.max("date_id")).first()[0]
        last_day = newest and newest - dt.timedelta(days=HORIZON_DAYS)
    day = F.lit(last_day).cast("date")
    known = (daily_rows(fact.filter(F.col("date_id") <= day)).filter("popularity IS NOT NULL")
             .join(dim_movie.select("movie_id"), "movie_id", "left_semi")
             .select("movie_id", "date_id", F.when(F.col("popularity") > 0, F.ln(F.col("popularity").cast("double"))).alias("level")))
    pull = pull_to_mean(known.filter("level IS NOT NULL"))
    last = F.max(F.when(F.col("level").isNotNull(), F.struct("date_id", "level"))).getField("level")
    expected = F.exp((1 - pull) * last + pull * F.avg("level"))
    movies = known.groupBy("movie_id").agg(F.coalesce(expected, F.lit(LEAST_POPULARITY)).alias("forecast"))
    return movies.select("movie_id", F.explode(F.sequence(F.date_add(day, 1), F.date_add(day, HORIZON_DAYS))).alias("date_id"), "forecast")
