"""Fetching listing pages and detail documents from executors.

Requests are rows of a DataFrame, spread over ``parallelism`` partitions and
executed with ``mapInPandas``: each task opens one transport, pauses before
every call, and retries a failed call (any error or non-200 status) up to
``max_attempts`` times with jittered exponential backoff.  Every attempt
comes back as a row, shaped like a landed response, so the caller lands the
attempts once (to Parquet) before anything branches off them: a lazy plan
or a retried task would otherwise repeat the requests.

The pause keeps the overall call rate of the serial client: with ``k``
concurrent tasks each task pauses ``k`` times as long.  The bearer token is
read on the executor from an environment variable and is never a column.
"""

from __future__ import annotations

import datetime as dt
import inspect
import json
import os
import random
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Query parameters of the popularity-sorted listing, adult titles excluded.
LISTING_PATH = "/discover/movie"
LISTING_PARAMS = {"sort_by": "popularity.desc", "include_adult": "false"}


@dataclass(frozen=True)
class FetchPolicy:
    """Pacing and retry settings of one fetch."""

    pause_ms: int = 250
    timeout_s: float = 30.0
    max_attempts: int = 5
    backoff_initial_s: float = 0.5
    backoff_max_s: float = 2.0
    jitter_s: float = 1.0

    def backoff(self, attempt: int, rng: random.Random) -> float:
        """Wait after failed attempt ``attempt`` (1-based): exponential, jittered, capped."""
        base = self.backoff_initial_s * (2 ** (attempt - 1)) + rng.uniform(0, self.jitter_s)
        return min(base, self.backoff_max_s)


@dataclass(frozen=True)
class Response:
    status: int | None
    body: str | None
    error: str | None


# A transport answers one request row; it receives the row and the attempt number.
Transport = Callable[[dict, int], Response]


def http_transport(base_url: str, token_env: str = "MOVIE_API_TOKEN", policy: FetchPolicy = FetchPolicy()) -> Transport:
    """GET ``base_url + path`` with the row's ``query`` (JSON object text) and a bearer token."""
    token = os.environ.get(token_env, "")
    headers = {"Authorization": f"Bearer {token}", "Accept": "application/json"}

    def call(row: dict, attempt: int) -> Response:
        params = json.loads(row.get("query") or "{}")
        url = f"{base_url.rstrip('/')}{row['path']}"
        if params:
            url = f"{url}?{urllib.parse.urlencode(params)}"
        req = urllib.request.Request(url, headers=headers)
        try:
            with urllib.request.urlopen(req, timeout=policy.timeout_s) as r:
                return Response(r.status, r.read().decode("utf-8"), None)
        except urllib.error.HTTPError as e:
            body = e.read().decode("utf-8", "replace") if e.fp else None
            return Response(e.code, body, f"HTTP {e.code}")
        except Exception as e:
            return Response(None, None, f"{type(e).__name__}: {e}")

    return call


def attempt_schema(requests: DataFrame, keys: list[str]) -> T.StructType:
    fields = [requests.schema[k] for k in keys]
    return T.StructType(fields + [
        T.StructField("attempt", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("body", T.StringType()),
    ])


def fetch_requests(requests: DataFrame, transport_factory: Callable[[], Transport], keys: list[str],
                   policy: FetchPolicy = FetchPolicy(), parallelism: int = 8, seed: int = 0) -> DataFrame:
    """Runs every request row with pacing and retries; returns one row per attempt.

    ``requests`` holds ``keys``, ``path`` and ``query`` columns (plus any
    columns the transport reads).  A call succeeds on status 200; any other
    status or error is retried until ``policy.max_attempts``.
    """
    # Ship the fetch loop and the transport by value, so executors need not
    # have this package installed.
    for module in (sys.modules[__name__], inspect.getmodule(transport_factory)):
        if module is not None and not module.__name__.startswith(("pyspark", "builtins")):
            cloudpickle.register_pickle_by_value(module)
    schema = attempt_schema(requests, keys)
    pause_s = policy.pause_ms / 1000.0 * max(parallelism, 1)
    out_cols = [f.name for f in schema.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        # Each task draws its own waits, so tasks do not retry in step.
        rng = random.Random(f"{seed}-{TaskContext.get().partitionId()}")
        for pdf in batches:
            rows = []
            for row in pdf.to_dict("records"):
                if pause_s:
                    time.sleep(pause_s)
                for attempt in range(1, policy.max_attempts + 1):
                    try:
                        resp = transport(row, attempt)
                    except Exception as e:
                        resp = Response(None, None, f"{type(e).__name__}: {e}")
                    rows.append({**{k: row[k] for k in keys}, "attempt": attempt,
                                 "fetched_at": dt.datetime.now(dt.timezone.utc),
                                 "http_status": resp.status, "error": resp.error, "body": resp.body})
                    if resp.status == 200:
                        break
                    if attempt < policy.max_attempts:
                        wait = policy.backoff(attempt, rng)
                        if wait > 0:
                            time.sleep(wait)
            out = pd.DataFrame(rows, columns=out_cols)
            out["attempt"] = out["attempt"].astype("int32")
            out["http_status"] = out["http_status"].astype("Int32")
            yield out

    return requests.repartition(parallelism).mapInPandas(run, schema)


def listing_requests(spark: SparkSession, pages: int) -> DataFrame:
    """Requests for pages 1..``pages`` of the popularity-sorted listing."""
    return spark.range(1, pages + 1).select(
        F.col("id").cast("int").alias("page"), F.lit(LISTING_PATH).alias("path"),
        F.to_json(F.struct(*[F.lit(v).alias(k) for k, v in LISTING_PARAMS.items()],
                           F.col("id").cast("int").alias("page"))).alias("query"))


def detail_requests(ids: DataFrame, id_column: str = "movie_id") -> DataFrame:
    """Requests for one detail document per id."""
    return ids.select(F.col(id_column).alias("requested_id"),
                      F.concat(F.lit("/movie/"), F.col(id_column).cast("string")).alias("path"),
                      F.lit("{}").alias("query"))
