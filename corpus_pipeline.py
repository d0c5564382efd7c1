"""From raw documents to a mixed, sharded training corpus.

Each stage takes the session, the documents that the stage before kept, and the
folder of input tables.  Its result is written as Parquet and read back as the
next stage's documents, so a stopped run can go on from the last finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.llm import decontaminate, mixing, near_dedup, quality_rules, queries, sharding
from reelhouse.llm.tables import written


def clean_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes lines that break the quality rules, and documents that lose too much or are too poor."""
    return quality_rules.clean(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold passages of benchmark items."""
    return decontaminate.drop_leaked(docs, queries.table(spark, folder, "benchmark"))


def mix_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Samples the documents so that languages have the wanted shares of all tokens."""
    return mixing.mix(docs, queries.language_examples(spark, docs, folder), queries.LANGUAGE_WEIGHTS)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds each document's shard and its slot there."""
    return sharding.number_slots(sharding.assign_shards(docs, queries.SHARDS))


STAGES = [
    ("quality rules", clean_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing", mix_languages),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the folder's documents."""
    docs = queries.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
