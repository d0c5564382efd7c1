"""End-to-end jobs: load landed runs into the warehouse, enrich continents, replay.

A load takes one or more landed runs, shreds their usable documents into the
ten warehouse tables, merges them by key, checks the written rows and
publishes every table together.  Whether a run may publish depends only on
its own listing pages and documents, so several runs can be merged in one
set-based pass that gives the same tables as loading them one by one in start
order: later runs win on keys, links only grow, and each snapshot day keeps
the earliest insert time of a key.  A run whose rows break a check is left out by
itself.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.scalars import first_non_empty, is_bad_iso_date
from reelhouse.operators import merge as M
from reelhouse.operators import normalize as N
from reelhouse.operators.dates import extend_dim_date
from reelhouse.operators.quality import orphans
from reelhouse.plans.totals import refresher
from reelhouse.plans.warehouse import FACT, Warehouse
from reelhouse.schemas import WAREHOUSE_TABLES
from reelhouse.sources.landed import decode_bodies, documents, request_outcomes
from reelhouse.sources.listing import run_aborts

DOC_KEEP = ["fetch_id", "run_id", "run_started_at", "snapshot_date", "fetched_at"]
ORDER_KEEP = ["run_started_at", "run_id", "fetched_at", "fetch_id", "run_time"]
COUNT_COLUMNS = ["movies", "genres", "companies", "countries", "languages"]


def run_filter(run_ids: Sequence[int] | None) -> Column:
    if run_ids is None:
        return F.lit(True)
    return F.col("run_id").isin([int(r) for r in run_ids])


def batch_documents(movie_docs: DataFrame, run_ids: Sequence[int] | None = None,
                    run_time=None, days: Sequence | None = None) -> DataFrame:
    """Usable documents of the given runs (all runs when None), with ``run_time``.

    ``run_time`` is the run's start unless a fixed time is given.  The run
    filter is applied before de-duplication, so it reaches the Parquet scan;
    ``days`` (the runs' snapshot days, when known) adds a day filter, which
    prunes a landing table laid out by day to those days.
    """
    landed = movie_docs.filter(run_filter(run_ids))
    if days:
        landed = landed.filter(F.col("snapshot_date").isin([F.lit(d).cast("date") for d in days]))
    docs = documents(landed, DOC_KEEP)
    t = F.lit(run_time).cast("timestamp") if run_time is not None else F.col("run_started_at")
    return docs.withColumn("run_time", t)


def batch_counts(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run of ``runs``: documents, and distinct genre ids, company ids, country codes
    and language codes over the documents' arrays (0 for runs without documents)."""
    movies = docs.groupBy("run_id").agg(F.count(F.lit(1)).alias("movies"))
    keys = N.dimension_elements(docs, ["run_id"]).filter(F.col("key").isNotNull()).select(
        "run_id", "dim", "key").distinct()
    per_dim = keys.groupBy("run_id").agg(
        *[F.count_if(F.col("dim") == d).alias(c) for d, c in
          (("genre", "genres"), ("company", "companies"), ("country", "countries"), ("language", "languages"))])
    out = runs.select("run_id").distinct().join(movies, "run_id", "left").join(per_dim, "run_id", "left")
    return out.select("run_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in COUNT_COLUMNS])


def document_violations(docs: DataFrame) -> DataFrame:
    """Per run: usable documents that would stop its load, and first-seen genre or company
    rows without a name."""
    def missing_id(array: str, field: str) -> Column:
        return F.coalesce(F.exists(F.col(array), lambda e: e[field].isNull()), F.lit(False))

    bad_doc = (F.col("doc_id").isNull()
               | first_non_empty("title", "name").isNull()
               | is_bad_iso_date("release_date")
               | missing_id("genres", "id") | missing_id("production_companies", "id")
               | missing_id("production_countries", "iso_3166_1") | missing_id("spoken_languages", "iso_639_1"))
    per_doc = docs.groupBy("run_id").agg(F.count_if(bad_doc).alias("bad_docs"))
    elements = N.dimension_elements(docs.filter(F.col("run_id").isNotNull()),
                                    ["run_id", "fetched_at", "fetch_id"])
    named = elements.filter(F.col("dim").isin("genre", "company") & F.col("key").isNotNull())
    firsts = named.groupBy("run_id", "dim", "key").agg(
        F.min(F.struct("fetched_at", "fetch_id", "pos", "name")).alias("_f"))
    unnamed = firsts.groupBy("run_id").agg(F.count_if(F.col("_f.name").isNull()).alias("unnamed"))
    return per_doc.join(unnamed, "run_id", "full_outer").select(
        "run_id", F.coalesce("bad_docs", F.lit(0)).alias("bad_docs"),
        F.coalesce("unnamed", F.lit(0)).alias("unnamed"))


def run_status(movie_docs: DataFrame, pages: DataFrame) -> DataFrame:
    """One row per landed run: listing outcome, lookups, and whether its load may publish."""
    page_runs = pages.groupBy("run_id").agg(F.max("snapshot_date").alias("_ps"))
    doc_runs = movie_docs.groupBy("run_id").agg(
        F.max("snapshot_date").alias("_ds"), F.count_distinct("requested_id").alias("requested"))
    discovered = (pages.filter(F.col("http_status") == 200)
                  .select("run_id", F.explode("results.id").alias("movie_id"))
                  .filter(F.col("movie_id").isNotNull()).distinct()
                  .groupBy("run_id").agg(F.count(F.lit(1)).alias("discovered")))
    decoded = checkpointed(decode_bodies(movie_docs, DOC_KEEP).dropDuplicates(["fetch_id"]))
    outcomes = request_outcomes(movie_docs, decoded.select("fetch_id", "corrupt"))
    fetched = outcomes.groupBy("run_id").agg(
        F.count_if(F.col("ok_fetch_id").isNotNull() & ~F.coalesce(F.col("corrupt"), F.lit(True)))
        .alias("fetched"))
    violations = document_violations(decoded.filter(~F.col("corrupt")).drop("corrupt"))
    runs = page_runs.join(doc_runs, "run_id", "full_outer")
    out = (runs.join(run_aborts(pages), "run_id", "left").join(discovered, "run_id", "left")
           .join(fetched, "run_id", "left").join(violations, "run_id", "left"))
    aborted = F.coalesce(F.col("aborted"), F.lit(False))
    requested = F.coalesce(F.col("requested"), F.lit(0)).cast("bigint")
    fetched_n = F.coalesce(F.col("fetched"), F.lit(0)).cast("bigint")
    clean = (F.coalesce(F.col("bad_docs"), F.lit(0)) == 0) & (F.coalesce(F.col("unnamed"), F.lit(0)) == 0)
    return out.select(
        "run_id", F.coalesce("_ds", "_ps").alias("snapshot_date"), aborted.alias("aborted"),
        F.coalesce(F.col("discovered"), F.lit(0)).cast("bigint").alias("discovered"),
        requested.alias("requested"), fetched_n.alias("fetched"), (requested - fetched_n).alias("rejected"),
        (~aborted & clean).alias("publishable"))


def publishable_runs(docs: DataFrame, pages: DataFrame) -> DataFrame:
    """(run_id, publishable) for the runs of the given usable documents and listing pages,
    without touching the warehouse."""
    runs = docs.select("run_id").union(pages.select("run_id")).distinct()
    violations = document_violations(docs)
    out = runs.join(run_aborts(pages), "run_id", "left").join(violations, "run_id", "left")
    ok = (~F.coalesce(F.col("aborted"), F.lit(False))
          & (F.coalesce(F.col("bad_docs"), F.lit(0)) == 0) & (F.coalesce(F.col("unnamed"), F.lit(0)) == 0))
    return out.select("run_id", ok.alias("publishable"))


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the session's checkpoint folder, so that the branches that
    read it (ten tables, several checks) decode the documents once."""
    from reelhouse.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint()


@dataclass
class MergedBatch:
    """The merged tables of a batch, ready to publish."""

    replace: dict[str, DataFrame]
    append: dict[str, DataFrame]
    fact_days: DataFrame
    firsts: DataFrame
    snapshots: DataFrame
    buckets: dict[str, DataFrame]
    faults: DataFrame | None = None


def merge_batch(tables: dict[str, DataFrame], docs: DataFrame, wh: Warehouse | None = None) -> MergedBatch:
    """Merges a batch of usable documents (with ``run_time``) into the warehouse tables.

    With ``wh``, only the batch's snapshot days are read instead of the whole
    history, and of large dimensions only the buckets that hold its keys.  Links
    are compared only with the stored links of the batch's movies.
    """
    movie_rows = N.project_movie(docs, ORDER_KEEP)
    src = M.movie_source(movie_rows)
    elements = N.dimension_elements(docs, ORDER_KEEP[:-1])
    firsts = M.first_dimension_rows(elements)
    companies = firsts.filter("dim = 'company'").select(F.col("key").cast("bigint").alias("company_id"))
    parts = {name: wh.buckets_with(name, keys) if wh else None for name, keys in (("dim_movie", src), ("dim_company", companies))}
    tables = tables | {name: df for name, df in parts.items() if df is not None}
    replace = {
        "dim_movie": M.upsert_movies(tables["dim_movie"], src),
        "dim_genre": M.upsert_named_dimension(tables["dim_genre"], firsts, "genre", "genre_id", "bigint", ["name"]),
        "dim_company": M.upsert_named_dimension(tables["dim_company"], firsts, "company", "company_id", "bigint",
                                                ["name", "origin_country"]),
        "dim_country": M.upsert_named_dimension(tables["dim_country"], firsts, "country", "iso_3166_1", "string",
                                                ["name"]),
        "dim_language": M.upsert_named_dimension(tables["dim_language"], firsts, "language", "iso_639_1",
                                                 "string", ["name"]),
        "dim_date": extend_dim_date(docs.select(F.col("snapshot_date").alias("date_id")), tables["dim_date"]),
    }
    append = {}
    # A daily batch is small next to the stored links, so adaptive execution
    # broadcasts it at run time; a large replay batch joins by shuffle.
    batch_movies = docs.select(F.col("doc_id").alias("movie_id")).filter("movie_id IS NOT NULL").distinct()
    for dim, table in N.LINK_TABLES.items():
        key = N.DIMENSIONS[dim][1]
        pairs = N.bridge_pairs(docs, dim, keep=[])
        stored = tables[table].select("movie_id", key).join(batch_movies, "movie_id", "left_semi")
        append[table] = M.unseen_rows(stored, pairs.select("movie_id", key))
    fact_rows = N.project_fact(docs, ORDER_KEEP)
    if wh is not None:
        days = [r[0] for r in docs.select("snapshot_date").distinct().collect()]
        stored_fact = wh.fact_for_days(days)
    else:
        stored_fact = tables[FACT]
    day_rows = M.load_daily_snapshot(stored_fact, fact_rows)
    snapshots = fact_rows.select("date_id", "movie_id").distinct()
    buckets = {name: replace.pop(name) for name, df in parts.items() if df is not None}
    return MergedBatch(replace, append, day_rows, firsts, snapshots, buckets)


def row_violations(batch: MergedBatch, written: dict[str, DataFrame], tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, problem, key_value) for the rows of a batch that break a key, a required column or a reference.

    ``written`` holds the written rows per table and ``tables`` the tables as they
    would be published.  Of tables and days written whole, only the batch's own
    keys are checked, so older faults do not stop a load.
    """
    own = {"dim_movie": batch.snapshots.select("movie_id").distinct(), FACT: batch.snapshots}
    for dim, (_, key) in N.DIMENSIONS.items():
        own[f"dim_{dim}"] = batch.firsts.filter(F.col("dim") == dim).select(F.col("key").alias(key)).distinct()
    parts = []
    for name, rows in written.items():
        spec = WAREHOUSE_TABLES[name]
        if name in own:
            rows = rows.join(own[name], own[name].columns, "left_semi")
        key_value = F.concat_ws("|", *[F.col(k).cast("string") for k in spec.key]).alias("key_value")
        gap = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in spec.required])
        keys = rows.groupBy(*spec.key).agg(F.count(F.lit(1)).alias("n"), F.max(gap).alias("gap"))
        parts.append(keys.filter("n > 1 OR gap").select(
            F.lit(name).alias("table_name"), F.when(F.col("gap"), "required").otherwise("key").alias("problem"), key_value))
        for ref in spec.foreign_keys:
            parts.append(orphans(rows, ref.column, tables[ref.parent], ref.parent_column)
                         .select(F.lit(name).alias("table_name"), F.lit(ref.column).alias("problem"), key_value))
    return reduce(DataFrame.unionByName, parts)


def runs_at_fault(faults: DataFrame, docs: DataFrame) -> DataFrame:
    """The runs (run_id) whose documents carry a row named in ``faults``, as ``row_violations`` gives them."""
    elements = N.dimension_elements(docs, ["run_id", "doc_id"])
    movie = F.col("doc_id").cast("string")
    rows = [(docs, F.lit("dim_movie"), movie),
            (docs, F.lit(FACT), F.concat_ws("|", F.col("snapshot_date").cast("string"), movie)),
            (elements, F.concat(F.lit("dim_"), "dim"), F.col("key")),
            (elements, F.concat(F.lit("bridge_movie_"), "dim"), F.concat_ws("|", movie, "key"))]
    carried = reduce(DataFrame.union, [df.select("run_id", table.alias("table_name"), key.alias("key_value"))
                                       for df, table, key in rows])
    return carried.join(faults, ["table_name", "key_value"], "left_semi").select("run_id").distinct()


def publish_checked(wh: Warehouse, batch: MergedBatch, runs: DataFrame | Sequence[int]) -> bool:
    """Writes the batch's tables and publishes them only if the written rows pass every check.

    If they do not, ``batch.faults`` names the rows that break one."""
    def passes(written: dict[str, DataFrame], tables: dict[str, DataFrame]) -> bool:
        batch.faults = checkpointed(row_violations(batch, written, tables))
        return batch.faults.isEmpty()

    return wh.publish(replace=batch.replace, append=batch.append, fact_days=batch.fact_days, buckets=batch.buckets, runs=runs,
                      check=passes, derive=refresher(wh, batch.snapshots)) is not None


def load_runs(wh: Warehouse, docs: DataFrame, pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Loads the given runs (``run_id``) onto the warehouse in one publish; returns (run_id, published).

    ``docs`` and ``pages`` are the runs' usable documents and listing pages.  A run
    that may not publish changes nothing and does not stop the others: the runs that
    brought rows which break a check are left out, and the rest is merged anew.
    All runs are recorded as finished, so a replay can resume after them.
    """
    status = checkpointed(runs.select("run_id").distinct().join(publishable_runs(docs, pages), "run_id", "left")
                          .select("run_id", F.coalesce("publishable", F.lit(True)).alias("published")))
    while not status.filter("published").isEmpty():
        good = docs.join(status.filter("published"), "run_id", "left_semi")
        batch = merge_batch(wh.tables(), good, wh)
        if publish_checked(wh, batch, status):
            return status
        blamed = checkpointed(runs_at_fault(batch.faults, good).withColumn("blamed", F.lit(True)))
        # Without a run to blame, none may publish.
        keep = F.col("published") & F.col("blamed").isNull() if not blamed.isEmpty() else F.lit(False)
        status = checkpointed(status.join(blamed, "run_id", "left").select("run_id", keep.alias("published")))
    wh.publish(runs=status)
    return status


def apply_runs(wh: Warehouse, movie_docs: DataFrame, pages: DataFrame, run_ids: Sequence[int],
               run_time=None, docs: DataFrame | None = None, days: Sequence | None = None) -> dict[int, bool]:
    """Loads a few named runs onto the warehouse in one publish; returns run -> published.

    The runs' documents are decoded once (``docs`` may pass them already decoded)."""
    if docs is None:
        docs = checkpointed(batch_documents(movie_docs, run_ids, run_time, days))
    runs = movie_docs.sparkSession.createDataFrame([(int(r),) for r in run_ids], "run_id bigint")
    return {r.run_id: r.published for r in load_runs(wh, docs, pages.filter(run_filter(run_ids)), runs).collect()}


def dimension_from_history(movie_docs: DataFrame, pages: DataFrame, dim: str) -> DataFrame:
    """One dimension built from every landed run that may publish, as a replay in start
    order would leave it: each run's first occurrence of a key, the latest run winning."""
    docs = checkpointed(batch_documents(movie_docs))
    good = publishable_runs(docs, pages).filter("publishable").select("run_id")
    elements = N.dimension_elements(docs.join(good, "run_id", "left_semi"), ORDER_KEEP[:-1])
    return M.first_dimension_rows(elements.filter(F.col("dim") == dim))


def load_movies(wh: Warehouse, movie_docs: DataFrame, pages: DataFrame, run_id: int, run_time,
                days: Sequence | None = None) -> DataFrame:
    """Loads one landed run and reports its batch counts and whether it published.

    ``days``, the run's snapshot days when known, lets the scan skip other days."""
    spark = movie_docs.sparkSession
    docs = checkpointed(batch_documents(movie_docs, [run_id], run_time, days))
    counts = batch_counts(docs, spark.createDataFrame([(int(run_id),)], "run_id bigint")).collect()[0]
    published = apply_runs(wh, movie_docs, pages, [run_id], run_time, docs=docs)[int(run_id)]
    return spark.createDataFrame([tuple(counts) + (published,)],
                                 "run_id bigint, movies bigint, genres bigint, companies bigint, countries bigint, "
                                 "languages bigint, published boolean")


def load_continents(wh: Warehouse, lookup: DataFrame) -> DataFrame:
    """Cleans the lookup, sets continents on stored countries, publishes, and reports
    how many clean rows matched a country.  No clean rows: nothing is written."""
    clean = N.clean_lookup(lookup).checkpoint()
    countries = wh.table("dim_country")
    summary = M.enrichment_summary(countries, clean).checkpoint()
    if clean.limit(1).count() > 0:
        wh.publish(replace={"dim_country": M.enrich_continent(countries, clean)}, derive=refresher(wh))
    return summary


def replay_runs(wh: Warehouse, movie_docs: DataFrame, pages: DataFrame,
                runs_per_publish: int | None = None, stop_after: int | None = None) -> DataFrame:
    """Loads every landed run in start order, skipping runs already recorded.

    Runs are applied ``runs_per_publish`` at a time (all remaining at once by
    default), each group published together and recorded, so a restart
    resumes with the first unrecorded run.  ``stop_after`` stops after that
    many groups, as an interrupted replay would.  Which runs are landed, left and
    finished stays in tables, however many there are.  Returns the fact table.
    """
    landed = checkpointed(movie_docs.groupBy("run_id").agg(F.min("run_started_at").alias("started")))
    groups = 0
    while stop_after is None or groups < stop_after:
        todo = landed.join(wh.runs(), "run_id", "left_anti")
        if runs_per_publish:
            todo = todo.orderBy("started", "run_id").limit(runs_per_publish)
        todo = checkpointed(todo)
        if todo.isEmpty():
            break
        docs = checkpointed(batch_documents(movie_docs.join(todo, "run_id", "left_semi")))
        load_runs(wh, docs, pages.join(todo, "run_id", "left_semi"), todo)
        groups += 1
        if not runs_per_publish:
            break
    return wh.table(FACT)


def full_refresh(wh: Warehouse, movie_docs: DataFrame, pages: DataFrame, lookup: Callable[[], DataFrame],
                 run_id: int, run_time, days: Sequence | None = None) -> DataFrame:
    """The movie load, then the continent enrichment only if the load published.

    ``lookup`` opens the continent lookup, after the load.  If that or the
    enrichment fails, the error is raised and the published load stays."""
    spark = movie_docs.sparkSession
    loaded = load_movies(wh, movie_docs, pages, run_id, run_time, days).collect()[0]
    updated = skipped = None
    if loaded["published"]:
        s = load_continents(wh, lookup()).collect()[0]
        updated, skipped = int(s["updated"]), int(s["skipped"])
    return spark.createDataFrame([(int(run_id), bool(loaded["published"]), updated, skipped)],
                                 "run_id bigint, published boolean, updated bigint, skipped bigint")
