"""Row numbers within groups that do not gather a group in one task.

A plain ``row_number()`` window over ``partitionBy(group)`` sends every row of
a group to one task; a group holding a third of the data then runs alone.
Here the rows are range-partitioned on (group, order), which splits a large
group across many partitions.  Each partition numbers its own rows per group,
a small table of per-partition counts gives each partition's offset within
its group, and offset plus local number is the row number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def row_number_within(df: DataFrame, group: Sequence[str], order: Sequence[str], out: str = "ord",
                      partitions: int | None = None) -> DataFrame:
    """Adds ``out``: the 1-based position of each row within its ``group`` in ``order``.

    ``order`` must be unique within a group, so positions are well defined.
    ``partitions`` sets the range partitions (default: the session's shuffle
    partitions).
    """
    from reelhouse.session import checkpoint_root

    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = list(group) + list(order)
    checkpoint_root(df.sparkSession)
    # Materialized once, so the counts and the numbering read the same
    # partition assignment, and a lost executor does not re-sample the ranges.
    parts = df.repartitionByRange(n, *keys).withColumn("_part", F.spark_partition_id()).checkpoint()
    counts = parts.groupBy("_part", *group).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", *group, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = Window.partitionBy("_part", *group).orderBy(*order)
    numbered = parts.withColumn("_local", F.row_number().over(local))
    return (numbered.join(offsets, ["_part", *group], "inner")
            .withColumn(out, (F.col("_offset") + F.col("_local")).cast("int"))
            .drop("_part", "_local", "_offset"))
