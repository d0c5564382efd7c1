"""Popularity forecasts: better than the last known value, and blind to later days."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reelhouse.plans import catalog
from reelhouse.plans.forecast import forecast_popularity
from reelhouse.plans.history import daily_rows

FACT = "movie_id long, date_id date, popularity decimal(20,6), vote_average decimal(20,6), vote_count long, inserted_at timestamp"


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
@pytest.mark.parametrize("weeks_back", [1, 3, 6])
def test_beats_the_last_known_value(spark, data_dir, scale, weeks_back):
    folder = os.path.join(data_dir, scale)
    fact, movies = catalog.table(spark, folder, "fact_movie_daily"), catalog.table(spark, folder, "dim_movie")
    day = fact.agg(F.max("date_id")).first()[0] - dt.timedelta(weeks=weeks_back)
    stored = daily_rows(fact).filter("popularity > 0").select("movie_id", "date_id", F.col("popularity").cast("double").alias("stored"))
    last = stored.filter(F.col("date_id") <= F.lit(day)).groupBy("movie_id").agg(F.max_by("stored", "date_id").alias("last"))
    errors = (forecast_popularity(fact, movies, day).join(stored, ["movie_id", "date_id"]).join(last, "movie_id")
              .agg(F.count("*"), F.avg(F.abs(F.ln(F.col("forecast") / F.col("stored")))), F.avg(F.abs(F.ln(F.col("last") / F.col("stored"))))).first())
    assert errors[0] >= 50 and errors[1] < errors[2]


def test_odd_histories_and_later_days(spark):
    def row(movie, day, popularity):
        return movie, dt.date(2025, 1, day), popularity and Decimal(popularity), None, None, dt.datetime(2025, 1, day)

    movies = spark.createDataFrame([(k,) for k in range(1, 6)], "movie_id long")
    known = [row(1, 1, "4"), row(2, 1, "0.0"), row(3, 1, None), row(4, 1, "2"), row(4, 2, None), row(9, 1, "5")]

    def forecasts(rows, day=dt.date(2025, 1, 2)):
        return sorted((r.movie_id, r.date_id.day, round(r.forecast, 9)) for r in forecast_popularity(spark.createDataFrame(rows, FACT), movies, day).collect())

    expected = [(movie, day, value) for movie, value in ((1, 4.0), (2, 0.001), (4, 2.0)) for day in range(3, 10)]
    assert forecasts(known) == expected == forecasts(known + [row(1, 3, "900"), row(5, 4, "1")])
    assert forecasts([], None) == []
