"""Shards by jump consistent hashing.

A document's shard follows from its id and the number of shards alone: no ring
or assignment table is kept.  When a shard is appended, only the documents that
the new shard takes move, one in ``shards + 1`` on average.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.session import checkpoint_root

ROW_OVERHEAD = 16
SLOT_RANGE = 100_000


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit key, from 0 to ``shards - 1`` (Lamping and Veach, 2014)."""
    if shards < 1:
        raise ValueError("shards must be at least 1")
    state = keys.astype(np.int64).view(np.uint64).copy()
    shard, jump = np.zeros(len(state), np.int64), np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        shard[moving] = jump[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = ((state[moving] >> np.uint64(33)) + np.uint64(1)).astype(np.float64)
        jump[moving] = ((shard[moving] + 1) * (2.0**31 / draw)).astype(np.int64)
        moving = moving[jump[moving] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a key column; a null key counts as a key of its own."""
    @F.pandas_udf("int")
    def jump(hashed: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashed.to_numpy(np.int64), shards).astype(np.int32))

    return jump(F.xxhash64(key))


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """The documents with ``shard`` and ``grown_shard``, their shard once one more is appended.

    Repeated rows and rows with one key share a shard.  Columns of these names
    that the table already has are replaced.
    """
    return docs.withColumns({"shard": shard_of(F.col(key), shards), "grown_shard": shard_of(F.col(key), shards + 1)})


def number_slots(placed: DataFrame, key: str = "doc_id") -> DataFrame:
    """Adds ``slot``: each row's place in its shard, from 0 without gaps.

    Rows are cut by hashed key into ranges of about ``SLOT_RANGE`` rows of all
    shards together, so no task numbers a whole shard.  The counts of the ranges
    before give each range its first slot.  Rows with equal keys take neighbouring slots.
    """
    checkpoint_root(placed.sparkSession)
    rows = placed.count()
    ranges = max(1, rows // SLOT_RANGE)
    cut = placed.withColumn("_range", F.pmod(F.xxhash64(F.col(key), F.lit("slot")), F.lit(ranges)).cast("int"))
    counts = cut.groupBy("shard", "_range").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy("shard").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("shard", "_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first"))
    within = Window.partitionBy("shard", "_range").orderBy(F.col(key))
    return (cut.withColumn("_place", F.row_number().over(within)).join(first, ["shard", "_range"])
            .withColumn("slot", F.col("_first") + F.col("_place") - 1).drop("_range", "_place", "_first"))


def shard_plan(docs: DataFrame, shards: int) -> DataFrame:
    """One row per document: where it goes, how large it is, and a checksum of its text.

    ``size`` is the UTF-8 length plus a fixed overhead per row; a null text has
    length 0 and the checksum of an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
                        F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"))
    return (number_slots(assign_shards(sized, shards))
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"))
