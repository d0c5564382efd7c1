"""Fetches a whole run from the API and lands it in the tables that the loads read.

The listing pages are fetched and landed first.  The ids they list are then looked
up one by one, unless a page failed for good: such a run has no lookups.  Each
request is made by the one job that writes its attempts, so nothing that reads
the landed tables later can repeat it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.normalize import project_fact, project_movie
from reelhouse.schemas import LISTING_PAGE_SCHEMA, MOVIE_DOCS_COLUMNS
from reelhouse.sources.fetch import FetchPolicy, Transport, detail_requests, fetch_requests, listing_requests
from reelhouse.sources.landed import documents
from reelhouse.sources.listing import distinct_ids_ordered


def land_run(spark: SparkSession, folder: str, run_id: int, pages: int, transport_factory: Callable[[], Transport],
             policy: FetchPolicy = FetchPolicy(), parallelism: int = 8, run_kind: str = "daily",
             started_at: dt.datetime | None = None,
             prepare: Callable[[DataFrame], DataFrame] = lambda requests: requests) -> tuple[DataFrame, DataFrame]:
    """Fetches ``pages`` listing pages and their movies; returns the run's landed documents and pages.

    The rows are appended to ``movie_docs.parquet`` and ``discover_pages.parquet`` in
    ``folder``.  ``run_id`` must be new there.  The snapshot day is the UTC date of
    ``started_at``, a time with a zone; by default the run starts now.  ``prepare`` can
    add columns that the transport reads to the requests, listing pages and lookups alike.
    """
    started_at = started_at or dt.datetime.now(dt.timezone.utc)
    run = {"run_id": F.lit(run_id).cast("long"), "snapshot_date": F.lit(started_at.astimezone(dt.timezone.utc).date())}

    def landed(rows: DataFrame, name: str) -> DataFrame:
        path = f"{folder.rstrip('/')}/{name}.parquet"
        rows.write.mode("append").parquet(path)
        return spark.read.schema(rows.schema).parquet(path).filter(F.col("run_id") == run_id)

    attempts = fetch_requests(prepare(listing_requests(spark, pages)), transport_factory, ["page"], policy, parallelism)
    listing = F.from_json(F.when(F.col("http_status") == 200, F.col("body")), LISTING_PAGE_SCHEMA)
    listed = landed(
        attempts.withColumns(run | {"_listing": listing})
        .select(F.xxhash64("run_id", "page", "attempt").alias("page_fetch_id"), "run_id", "snapshot_date", "page", "attempt",
                "fetched_at", "http_status", "_listing.total_pages", "_listing.results"), "discover_pages")

    lookups = detail_requests(distinct_ids_ordered(listed))
    attempts = fetch_requests(prepare(lookups), transport_factory, ["requested_id"], policy, parallelism)
    docs = landed(
        attempts.withColumns(run | {"run_kind": F.lit(run_kind), "run_started_at": F.lit(started_at), "landed_at": F.col("fetched_at")})
        .withColumn("fetch_id", F.xxhash64("run_id", "requested_id", "attempt"))
        .select(*MOVIE_DOCS_COLUMNS), "movie_docs")
    return docs, listed


def landed_outcomes(docs: DataFrame, pages: DataFrame) -> DataFrame:
    """One row per movie that a landed run asked for, in listing order.

    Tells how many attempts it took, the last status, and whether a document was
    loaded, with its title and popularity.  A run with a page that failed for good
    asked for none.
    """
    tried = docs.groupBy("run_id", F.col("requested_id").alias("movie_id")).agg(
        F.max("attempt").alias("attempts"), F.max(F.struct("attempt", "http_status")).alias("_last"))
    found = documents(docs, ["fetch_id", "requested_id", "snapshot_date"])
    loaded = project_movie(found, ["requested_id"]).select(
        F.col("requested_id").alias("movie_id"), F.lit(True).alias("loaded"), "title")
    measures = project_fact(found, ["requested_id"]).select(F.col("requested_id").alias("movie_id"), "popularity")
    return (distinct_ids_ordered(pages).join(tried, ["run_id", "movie_id"]).join(loaded, "movie_id", "left").join(measures, "movie_id", "left")
            .select("run_id", "ord", "movie_id", "attempts", F.col("_last.http_status").alias("http_status"),
                    F.coalesce("loaded", F.lit(False)).alias("loaded"), "title", "popularity"))
