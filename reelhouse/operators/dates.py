"""The calendar dimension: one row per day around each snapshot day.

Each load keeps the calendar wide enough for its snapshot day: three years
before it to two years after it.  Growing the calendar for many days merges
their intervals first (gaps and islands over the distinct days), so each day
is generated once however many snapshot days overlap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions.scalars import calendar_end, calendar_start, date_parts


def calendar_rows(days: DataFrame) -> DataFrame:
    """Date-dimension rows for a frame of ``date_id`` values."""
    return days.select("date_id", *date_parts("date_id"))


def build_dim_date(spark: SparkSession, anchor) -> DataFrame:
    """One row per day from ``anchor`` minus three years to ``anchor`` plus two years."""
    a = anchor if isinstance(anchor, Column) else F.lit(anchor).cast("date")
    days = spark.range(1).select(F.explode(F.sequence(calendar_start(a), calendar_end(a))).alias("date_id"))
    return calendar_rows(days)


def extend_dim_date(snapshot_days: DataFrame, dim_date: DataFrame | None = None) -> DataFrame:
    """The union of every snapshot day's calendar, plus any stored calendar days.

    ``snapshot_days`` has a ``date_id`` column.  Intervals that overlap or
    touch are merged before the days are generated.
    """
    s = snapshot_days.select(F.col("date_id").cast("date").alias("d")).filter(F.col("d").isNotNull()).distinct()
    spans = s.select(calendar_start(F.col("d")).alias("lo"), calendar_end(F.col("d")).alias("hi"))
    # Days are few (one per snapshot day), so one ordered window over them is cheap.
    w = Window.orderBy("lo", "hi")
    prior_hi = F.max("hi").over(w.rowsBetween(Window.unboundedPreceding, -1))
    islands = (spans.withColumn("_new", F.when(prior_hi.isNull() | (F.col("lo") > F.date_add(prior_hi, 1)), 1)
                                .otherwise(0))
               .withColumn("_island", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
               .groupBy("_island").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")))
    days = islands.select(F.explode(F.sequence("lo", "hi")).alias("date_id"))
    if dim_date is not None:
        days = days.unionByName(dim_date.select("date_id")).distinct()
    return calendar_rows(days)
