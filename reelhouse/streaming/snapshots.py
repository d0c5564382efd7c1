"""Structured Streaming versions of the snapshot and listing loads.

Landed files are read as a stream.  Each job keeps its current rows in
Spark's state store with a grouped ``max``/``min``, which is idempotent, so
a repeated delivery changes nothing and an older row arriving late never
displaces a newer one.  Every micro-batch appends the keys it changed to a
change log (``foreachBatch``); the current table is the newest change per
key, read back in batch.  Checkpoints and change logs live under the shared
checkpoint folder, so a restarted query resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.schemas import MOVIE_DOCS_COLUMNS
from reelhouse.session import scratch_path
from reelhouse.sources.landed import documents


def _stream(spark: SparkSession, folder: str, file_glob: str, schema) -> DataFrame:
    """A stream of the Parquet files in ``folder`` whose names match ``file_glob``."""
    return spark.readStream.schema(schema).option("pathGlobFilter", file_glob).parquet(folder)


def _static(spark: SparkSession, folder: str, file_glob: str) -> DataFrame:
    return spark.read.option("pathGlobFilter", file_glob).parquet(folder)


def _run_to_changelog(stream: DataFrame, reduce_rows: Callable[[DataFrame], DataFrame], log: str, checkpoint: str) -> None:
    """Reduces each micro-batch by itself and appends the result to a change log.

    The streams keep no state between batches: the log's readers merge its rows in the
    same way.  So a row counts however late it comes, and a batch that is run again
    after a stop changes nothing.
    """
    def append(batch: DataFrame, epoch: int) -> None:
        reduce_rows(batch).withColumn("_epoch", F.lit(epoch)).write.mode("append").parquet(log)

    q = (stream.writeStream.foreachBatch(append)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def newest_documents(deliveries: DataFrame) -> DataFrame:
    """The newest usable document per snapshot day and body id, as one struct ``w``."""
    docs = documents(deliveries, ["fetch_id", "snapshot_date", "fetched_at"])
    return (docs.groupBy("snapshot_date", "doc_id")
            .agg(F.max(F.struct("fetched_at", "fetch_id", "popularity", "vote_average", "vote_count")).alias("w"))
            .where(F.col("doc_id").isNotNull()))


def stream_snapshot_load(spark: SparkSession, folder: str, file_glob: str = "*.parquet") -> DataFrame:
    """Streams landed detail responses and returns one current snapshot row per
    (date_id, movie_id): the valid document with the greatest (fetched_at, fetch_id)."""
    schema = _static(spark, folder, file_glob).select(*MOVIE_DOCS_COLUMNS).schema
    root = scratch_path(spark, "stream-snapshot-load")
    _run_to_changelog(_stream(spark, folder, file_glob, schema), newest_documents, f"{root}/changes", f"{root}/checkpoint")
    changes = spark.read.parquet(f"{root}/changes")
    current = changes.groupBy("snapshot_date", "doc_id").agg(F.max("w").alias("w"))
    return current.select(F.col("snapshot_date").alias("date_id"), F.col("doc_id").alias("movie_id"),
                          F.col("w.popularity").alias("popularity"), F.col("w.vote_average").alias("vote_average"),
                          F.col("w.vote_count").alias("vote_count"))


def stream_movie_latest(spark: SparkSession, folder: str, dim_movie: DataFrame,
                        file_glob: str = "*.parquet") -> DataFrame:
    """Streams daily snapshot rows and keeps each movie's newest one (greatest date_id,
    then inserted_at), joined with the static movie dimension."""
    schema = _static(spark, folder, file_glob).schema
    root = scratch_path(spark, "stream-movie-latest")
    facts = _stream(spark, folder, file_glob, schema)
    movies = dim_movie.select("movie_id", "title", "release_date")

    def newest(rows: DataFrame) -> DataFrame:
        return (rows.filter(F.col("movie_id").isNotNull()).groupBy("movie_id")
                .agg(F.max(F.struct("date_id", "inserted_at", "popularity", "vote_average", "vote_count")).alias("n")))

    _run_to_changelog(facts, newest, f"{root}/changes", f"{root}/checkpoint")
    changes = spark.read.parquet(f"{root}/changes")
    current = changes.groupBy("movie_id").agg(F.max("n").alias("n"))
    return current.join(movies, "movie_id", "inner").select(
        "movie_id", "title", "release_date", F.col("n.popularity").alias("popularity"),
        F.col("n.vote_average").alias("vote_average"), F.col("n.vote_count").alias("vote_count"),
        F.col("n.date_id").alias("snapshot_date"))


def stream_discovered_ids(spark: SparkSession, folder: str, file_glob: str = "*.parquet") -> DataFrame:
    """Streams listing pages and keeps, per run, each listed id's first (page, pos) and
    the number of distinct pages it appears on (status-200 rows only)."""
    schema = _static(spark, folder, file_glob).schema
    root = scratch_path(spark, "stream-discovered-ids")
    pages = _stream(spark, folder, file_glob, schema)

    def places(rows: DataFrame) -> DataFrame:
        items = (rows.filter(F.col("http_status") == 200)
                 .select("run_id", "page", F.posexplode("results").alias("pos", "item"))
                 .filter(F.col("item.id").isNotNull())
                 .select("run_id", "page", "pos", F.col("item.id").alias("movie_id")))
        return items.groupBy("run_id", "movie_id").agg(
            F.min(F.struct("page", "pos")).alias("first"), F.collect_set("page").alias("page_set"))

    _run_to_changelog(pages, places, f"{root}/changes", f"{root}/checkpoint")
    changes = spark.read.parquet(f"{root}/changes")
    current = changes.groupBy("run_id", "movie_id").agg(
        F.min("first").alias("first"), F.array_distinct(F.flatten(F.collect_list("page_set"))).alias("pages"))
    return current.select("run_id", "movie_id", F.col("first.page").alias("first_page"),
                          F.col("first.pos").cast("int").alias("first_pos"),
                          F.size("pages").cast("bigint").alias("pages"))
