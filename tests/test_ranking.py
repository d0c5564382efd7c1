"""Row numbers within groups against a brute-force ranking, with one group holding
most of the rows and ties broken by a second order column."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from reelhouse.operators.ranking import row_number_within


def test_matches_a_plain_window_with_a_hot_group(spark):
    rng = random.Random(7)
    rows = [(0, i // 50, i % 50) for i in range(3000)]
    rows += [(g, rng.randrange(20), j) for g in range(1, 40) for j in range(rng.randrange(1, 30))]
    rows = list({(g, a, b): None for g, a, b in rows})
    df = spark.createDataFrame(rows, "g int, a int, b int")
    got = row_number_within(df, ["g"], ["a", "b"], "ord", partitions=7)
    want = df.withColumn("ord", F.row_number().over(Window.partitionBy("g").orderBy("a", "b")))
    assert sorted(tuple(r) for r in got.select("g", "a", "b", "ord").collect()) == \
        sorted(tuple(r) for r in want.select("g", "a", "b", "ord").collect())


def test_hot_group_is_split_across_partitions(spark):
    df = spark.createDataFrame([(0, i, 0) for i in range(2000)] + [(1, 0, 0)], "g int, a int, b int")
    parts = df.repartitionByRange(8, "g", "a", "b").withColumn("p", F.spark_partition_id())
    assert parts.filter("g = 0").select("p").distinct().count() > 1
    got = row_number_within(df, ["g"], ["a", "b"], "ord", partitions=8)
    assert got.filter("g = 0").agg(F.min("ord"), F.max("ord"), F.countDistinct("ord")).collect()[0] == (1, 2000, 2000)
