"""Ready-to-run jobs over a folder of landed inputs and a stored warehouse snapshot.

Each function takes a session and the folder that holds the tables (for each a
Parquet file or a folder of them: ``movie_docs``, ``discover_pages``,
``continent_lookup`` and the six stored warehouse tables) and returns a
DataFrame.  Parameters that a caller would normally pass (which run, which
continent, which calendar anchor) default to values derived from the data:
the newest daily run, the top-ranked continent, the newest snapshot day.
Jobs that write tables build a fresh warehouse under the session's
checkpoint folder; the input folder is only read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions import scalars as Fn
from reelhouse.operators import dates as D
from reelhouse.operators import merge as M
from reelhouse.operators import normalize as N
from reelhouse.operators import quality as Q
from reelhouse.operators.repair import repair_tables
from reelhouse.plans import forecast
from reelhouse.plans import history as H
from reelhouse.plans import jobs as J
from reelhouse.plans import reports as R
from reelhouse.plans import totals
from reelhouse.plans import warehouse as W
from reelhouse.sources import landed as L
from reelhouse.sources import listing as P
from reelhouse.sources import profile
from reelhouse.sources.lookup import read_lookup_table
from reelhouse.session import checkpoint_root, scratch_path
from reelhouse.streaming import snapshots as S


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {n: table(spark, folder, n) for n in Q.CHECKED_TABLES}


def _latest(spark: SparkSession, folder: str) -> DataFrame:
    return R.movie_latest(table(spark, folder, "fact_movie_daily"), table(spark, folder, "dim_movie"))


def _genre_rows(spark: SparkSession, folder: str) -> DataFrame:
    return R.join_genre_bridge(_latest(spark, folder), table(spark, folder, "bridge_movie_genre"),
                               table(spark, folder, "dim_genre"))


def _country_rows(spark: SparkSession, folder: str, with_title: bool = False) -> DataFrame:
    return R.join_country_bridge(_latest(spark, folder), table(spark, folder, "bridge_movie_country"),
                                 table(spark, folder, "dim_country"), with_title)


# -- default parameters ------------------------------------------------------------

def default_run(spark: SparkSession, folder: str) -> tuple[int, object]:
    """The newest daily run (by start) and its start time, the run a daily load picks up."""
    docs = table(spark, folder, "movie_docs")
    daily = docs.filter(F.col("run_kind") == "daily")
    row = daily.agg(F.max(F.struct("run_started_at", "run_id")).alias("r")).collect()[0]["r"]
    if row is None:
        row = docs.agg(F.max(F.struct("run_started_at", "run_id")).alias("r")).collect()[0]["r"]
    return int(row["run_id"]), row["run_started_at"]


def _drilldown(spark: SparkSession, folder: str, continent: str | None) -> tuple[DataFrame, str | None]:
    """The drill-down rows and the continent to show, by default the top-ranked one.

    Without a given continent the rows are written first, so that the ranking and
    the drill-down share one pass over the facts."""
    rows = _country_rows(spark, folder, with_title=True)
    if continent is None:
        rows = J.checkpointed(rows)
        first = R.continent_ranking(R.continent_popularity(rows)).filter(F.col("rank") == 1).first()
        continent = first and first["continent"]
    return rows, continent


def default_anchor(spark: SparkSession, folder: str):
    """The newest stored snapshot day, around which the calendar is built."""
    return table(spark, folder, "fact_movie_daily").agg(F.max("date_id")).collect()[0][0]


def _run_params(spark: SparkSession, folder: str, run_id: int | None, run_time=None):
    """The run (default: the newest daily run), its run time (default: its start)
    and its snapshot days."""
    if run_id is None:
        run_id, _ = default_run(spark, folder)
    row = (table(spark, folder, "movie_docs").filter(F.col("run_id") == run_id)
           .agg(F.min("run_started_at").alias("start"), F.collect_set("snapshot_date").alias("days"))
           .collect()[0])
    run_time = row["start"] if run_time is None else run_time
    return run_id, run_time, sorted(row["days"] or [])


def _run_docs(spark: SparkSession, folder: str, run_id: int | None, run_time=None):
    run_id, run_time, days = _run_params(spark, folder, run_id, run_time)
    return run_id, run_time, J.batch_documents(table(spark, folder, "movie_docs"), [run_id], run_time, days)


def _fresh_warehouse(spark: SparkSession, folder: str) -> W.Warehouse:
    return W.init_warehouse(spark, scratch_path(spark, "warehouse"), snapshot_dir=folder)


# -- landed inputs -------------------------------------------------------------------

def dedup_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return L.dedup_deliveries(table(spark, folder, "movie_docs"))


def parse_documents(spark: SparkSession, folder: str) -> DataFrame:
    return L.parse_documents(table(spark, folder, "movie_docs"))


def fetch_details(spark: SparkSession, folder: str) -> DataFrame:
    return L.fetch_details(table(spark, folder, "movie_docs"))


def skip_failed_records(spark: SparkSession, folder: str) -> DataFrame:
    """The rejects of every run, written next to the batches and read back."""
    out = scratch_path(spark, "rejects")
    L.skip_failed_records(table(spark, folder, "movie_docs")).write.parquet(out)
    return spark.read.parquet(out)


def scan_discover_pages(spark: SparkSession, folder: str) -> DataFrame:
    return P.scan_discover_pages(table(spark, folder, "discover_pages"))


def extract_ids(spark: SparkSession, folder: str) -> DataFrame:
    return P.extract_ids(table(spark, folder, "discover_pages"))


def distinct_ids_ordered(spark: SparkSession, folder: str) -> DataFrame:
    return P.distinct_ids_ordered(table(spark, folder, "discover_pages"))


def scan_lookup_csv(spark: SparkSession, folder: str) -> DataFrame:
    return read_lookup_table(spark, f"{folder.rstrip('/')}/continent_lookup.parquet")


def run_status(spark: SparkSession, folder: str) -> DataFrame:
    return J.run_status(table(spark, folder, "movie_docs"), table(spark, folder, "discover_pages"))


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    docs_table = table(spark, folder, "movie_docs")
    docs = J.batch_documents(docs_table)
    return J.batch_counts(docs, docs_table.select("run_id"))


# -- shredding -----------------------------------------------------------------------

def _all_docs(spark: SparkSession, folder: str) -> DataFrame:
    return L.documents(table(spark, folder, "movie_docs"), ["fetch_id", "snapshot_date", "run_id"])


def project_movie(spark: SparkSession, folder: str) -> DataFrame:
    return N.project_movie(_all_docs(spark, folder))


def project_fact(spark: SparkSession, folder: str) -> DataFrame:
    return N.project_fact(_all_docs(spark, folder))


def explode_genres(spark: SparkSession, folder: str) -> DataFrame:
    return N.explode_genres(_all_docs(spark, folder))


def explode_companies(spark: SparkSession, folder: str) -> DataFrame:
    return N.explode_companies(_all_docs(spark, folder))


def explode_countries(spark: SparkSession, folder: str) -> DataFrame:
    return N.explode_countries(_all_docs(spark, folder))


def explode_languages(spark: SparkSession, folder: str) -> DataFrame:
    return N.explode_languages(_all_docs(spark, folder))


def bridge_genre(spark: SparkSession, folder: str) -> DataFrame:
    return N.bridge_pairs(_all_docs(spark, folder), "genre")


def bridge_company(spark: SparkSession, folder: str) -> DataFrame:
    return N.bridge_pairs(_all_docs(spark, folder), "company")


def bridge_country(spark: SparkSession, folder: str) -> DataFrame:
    return N.bridge_pairs(_all_docs(spark, folder), "country")


def bridge_language(spark: SparkSession, folder: str) -> DataFrame:
    return N.bridge_pairs(_all_docs(spark, folder), "language")


def dedup_first(spark: SparkSession, folder: str, run_id: int | None = None) -> DataFrame:
    _, _, docs = _run_docs(spark, folder, run_id)
    return N.dedup_first(docs)


def clean_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return N.clean_lookup(table(spark, folder, "continent_lookup"))


# -- merges --------------------------------------------------------------------------

def _movie_source(spark, folder, run_id, run_time):
    run_id, run_time, docs = _run_docs(spark, folder, run_id, run_time)
    return M.movie_source(N.project_movie(docs, J.ORDER_KEEP))


def upsert_update(spark: SparkSession, folder: str, run_id: int | None = None, run_time=None) -> DataFrame:
    """The merged movie dimension after one run, written and read back."""
    wh = _fresh_warehouse(spark, folder)
    merged = M.upsert_movies(wh.table("dim_movie"), _movie_source(spark, folder, run_id, run_time))
    wh.publish(replace={"dim_movie": merged})
    return wh.table("dim_movie")


def insert_defaults(spark: SparkSession, folder: str, run_id: int | None = None, run_time=None) -> DataFrame:
    return M.insert_defaults(table(spark, folder, "dim_movie"), _movie_source(spark, folder, run_id, run_time))


def touch_updated_at(spark: SparkSession, folder: str, run_id: int | None = None, run_time=None) -> DataFrame:
    return M.touch_updated_at(table(spark, folder, "dim_movie"), _movie_source(spark, folder, run_id, run_time))


def insert_ignore(spark: SparkSession, folder: str, run_id: int | None = None) -> DataFrame:
    """The genre bridge after adding one run's unseen links, written and read back."""
    run_id, _, docs = _run_docs(spark, folder, run_id)
    wh = _fresh_warehouse(spark, folder)
    target = wh.table("bridge_movie_genre")
    wh.publish(append={"bridge_movie_genre": M.unseen_rows(target, N.bridge_pairs(docs, "genre", keep=[]))})
    return wh.table("bridge_movie_genre")


def load_daily_snapshot(spark: SparkSession, folder: str, run_id: int | None = None, run_time=None) -> DataFrame:
    """The rows of the run's snapshot day after the merge; the day is rewritten in place
    of the stored one and read back."""
    run_id, run_time, days = _run_params(spark, folder, run_id, run_time)
    docs = J.batch_documents(table(spark, folder, "movie_docs"), [run_id], run_time, days)
    wh = _fresh_warehouse(spark, folder)
    day_rows = M.load_daily_snapshot(wh.fact_for_days(days), N.project_fact(docs, J.ORDER_KEEP))
    wh.publish(fact_days=day_rows)
    return wh.fact_for_days(days)


def _upsert_dimension(spark, folder, run_id, dim, name, key, key_type, columns):
    _, _, docs = _run_docs(spark, folder, run_id)
    firsts = N.dedup_first(docs)
    wh = _fresh_warehouse(spark, folder)
    merged = M.upsert_named_dimension(wh.table(name), firsts, dim, key, key_type, columns)
    wh.publish(replace={name: merged})
    return wh.table(name)


def upsert_genres(spark: SparkSession, folder: str, run_id: int | None = None) -> DataFrame:
    return _upsert_dimension(spark, folder, run_id, "genre", "dim_genre", "genre_id", "bigint", ["name"])


def upsert_countries(spark: SparkSession, folder: str, run_id: int | None = None) -> DataFrame:
    return _upsert_dimension(spark, folder, run_id, "country", "dim_country", "iso_3166_1", "string", ["name"])


def enrich_continent(spark: SparkSession, folder: str) -> DataFrame:
    """The country dimension with continents from the lookup, written and read back."""
    wh = _fresh_warehouse(spark, folder)
    clean = N.clean_lookup(table(spark, folder, "continent_lookup"))
    wh.publish(replace={"dim_country": M.enrich_continent(wh.table("dim_country"), clean)})
    return wh.table("dim_country")


def enrichment_summary(spark: SparkSession, folder: str) -> DataFrame:
    return M.enrichment_summary(table(spark, folder, "dim_country"),
                                N.clean_lookup(table(spark, folder, "continent_lookup")))


def cascade_delete(spark: SparkSession, folder: str, movie_ids: DataFrame | None = None) -> DataFrame:
    """Deletes movies with their links and facts and reports row counts before and after.

    By default the movies without a title are deleted, the rows that break
    the required-title rule.
    """
    wh = _fresh_warehouse(spark, folder)
    names = ("dim_movie", "bridge_movie_genre", "bridge_movie_country", "fact_movie_daily", "dim_genre",
             "dim_country")
    before = {n: wh.table(n) for n in names}
    if movie_ids is None:
        movie_ids = before["dim_movie"].filter(F.col("title").isNull()).select("movie_id")
    after = M.cascade_delete(before, movie_ids)
    # Deletes touch every snapshot day, so the fact is rewritten whole, in the
    # same publish as the other reduced tables.
    wh.publish(replace={n: df for n, df in after.items() if "movie_id" in df.columns})
    # Each table is counted by itself, so an empty one has its row too.
    rows = reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(n).alias("table_name"), F.lit(old).alias("_before"), "n")
        for n in names for old, df in ((True, before[n]), (False, wh.table(n)))])
    return rows.groupBy("table_name").agg(F.max(F.when(F.col("_before"), F.col("n"))).alias("rows_before"),
                                          F.max(F.when(~F.col("_before"), F.col("n"))).alias("rows_after"))


# -- checks --------------------------------------------------------------------------

def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return Q.check_not_null(stored(spark, folder))


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    return Q.check_primary_key(stored(spark, folder))


def check_foreign_key(spark: SparkSession, folder: str, anchor=None) -> DataFrame:
    anchor = default_anchor(spark, folder) if anchor is None else anchor
    return Q.check_foreign_key(stored(spark, folder), anchor)


def validate_warehouse(spark: SparkSession, folder: str, anchor=None) -> DataFrame:
    anchor = default_anchor(spark, folder) if anchor is None else anchor
    return Q.validate_warehouse(stored(spark, folder), anchor)


def has_data(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the stored movie table has a row; a missing or unreadable table is false.

    The probe reads at most one row, eagerly, so a broken table is caught here."""
    try:
        found = table(spark, folder, "dim_movie").limit(1).count() > 0
    except Exception:
        found = False
    return spark.createDataFrame([(found,)], "has_data boolean")


def repair_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Repairs the stored tables so that every check passes, and lists the removed rows by key.

    The removed rows are written to a quarantine with their reason, then the repaired
    tables are published together."""
    wh = _fresh_warehouse(spark, folder)
    repaired, removed = repair_tables({n: wh.table(n) for n in Q.CHECKED_TABLES}, keep=J.checkpointed)
    quarantine = f"{wh.root}/quarantine"
    removed.write.parquet(quarantine)
    wh.publish(replace=repaired)
    return (spark.read.parquet(quarantine).groupBy("table_name", "key_value", "reason")
            .agg(F.sum("copies").cast("bigint").alias("rows_removed")))


# -- calendar ------------------------------------------------------------------------

def extend_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    days = (table(spark, folder, "movie_docs").select(F.col("snapshot_date").alias("date_id"))
            .unionByName(table(spark, folder, "fact_movie_daily").select("date_id")))
    return D.extend_dim_date(days)


# -- reports -------------------------------------------------------------------------

def movie_latest(spark: SparkSession, folder: str) -> DataFrame:
    return _latest(spark, folder)


def join_fact_movie(spark: SparkSession, folder: str) -> DataFrame:
    return R.join_fact_movie(table(spark, folder, "fact_movie_daily"), table(spark, folder, "dim_movie"))


def join_latest_fact(spark: SparkSession, folder: str) -> DataFrame:
    return R.join_latest_fact(_latest(spark, folder), table(spark, folder, "fact_movie_daily"))


def join_genre_bridge(spark: SparkSession, folder: str) -> DataFrame:
    return _genre_rows(spark, folder)


def join_country_bridge(spark: SparkSession, folder: str) -> DataFrame:
    return _country_rows(spark, folder)


def join_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    return _country_rows(spark, folder, with_title=True)


def distinct_drilldown_rows(spark: SparkSession, folder: str, continent: str | None = None) -> DataFrame:
    return R.distinct_drilldown_rows(*_drilldown(spark, folder, continent))


def kpi_movie_count(spark: SparkSession, folder: str) -> DataFrame:
    return R.kpi_movie_count(table(spark, folder, "dim_movie"))


def kpi_mean_rating(spark: SparkSession, folder: str) -> DataFrame:
    return R.kpi_mean_rating(_latest(spark, folder))


def kpi_total_votes(spark: SparkSession, folder: str) -> DataFrame:
    return R.kpi_total_votes(_latest(spark, folder))


def format_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return R.format_kpis(table(spark, folder, "dim_movie"), _latest(spark, folder))


def genre_popularity(spark: SparkSession, folder: str) -> DataFrame:
    return R.genre_popularity(_genre_rows(spark, folder))


def continent_popularity(spark: SparkSession, folder: str) -> DataFrame:
    return R.continent_popularity(_country_rows(spark, folder))


def top_movies(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_movies(_latest(spark, folder))


def top_n_movies(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    return R.top_n_movies(_latest(spark, folder), n)


def top_genres(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_genres(R.genre_popularity(_genre_rows(spark, folder)))


def continent_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return R.continent_ranking(R.continent_popularity(_country_rows(spark, folder)))


def top_movies_in_continent(spark: SparkSession, folder: str, continent: str | None = None) -> DataFrame:
    return R.top_movies_in_continent(*_drilldown(spark, folder, continent))


def top_movies_per_continent(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_movies_per_continent(_country_rows(spark, folder, True))


def genre_reach_approx(spark: SparkSession, folder: str) -> DataFrame:
    return R.genre_reach_approx(_genre_rows(spark, folder))


def continent_reach_approx(spark: SparkSession, folder: str) -> DataFrame:
    return R.continent_reach_approx(_country_rows(spark, folder))


def filter_known_continent(spark: SparkSession, folder: str) -> DataFrame:
    return R.filter_known_continent(table(spark, folder, "dim_country"))


def filter_by_continent(spark: SparkSession, folder: str, continent: str | None = None) -> DataFrame:
    """The countries of one continent, by default of the one with most countries."""
    countries = table(spark, folder, "dim_country")
    if continent is None:
        most = R.filter_known_continent(countries).groupBy("continent").count().orderBy(F.desc("count"), "continent").first()
        continent = most and most["continent"]
    return R.filter_by_continent(countries, continent)


def query_warehouse(spark: SparkSession, folder: str, sql: str | None = None, args=None) -> DataFrame:
    """Caller SQL over the tables and report views; by default the movies of one genre
    at their latest snapshot, with the genre bound as a named parameter."""
    if sql is None:
        sql = ("SELECT l.movie_id, l.title, l.popularity, l.snapshot_date FROM vw_movie_latest l "
               "JOIN bridge_movie_genre b ON b.movie_id = l.movie_id "
               "JOIN dim_genre g ON g.genre_id = b.genre_id WHERE g.name = :genre")
        args = {"genre": "Drama"} if args is None else args
    tables = {n: table(spark, folder, n) for n in Q.CHECKED_TABLES}
    return W.query_warehouse(spark, tables, sql, args)


def dashboard_refresh(spark: SparkSession, folder: str, continent: str | None = None, n: int = 20) -> DataFrame:
    from reelhouse.plans.dashboard import dashboard

    return dashboard(table(spark, folder, "dim_movie"), table(spark, folder, "fact_movie_daily"),
                     table(spark, folder, "bridge_movie_genre"), table(spark, folder, "dim_genre"),
                     table(spark, folder, "bridge_movie_country"), table(spark, folder, "dim_country"),
                     continent=continent, n=n)


def refresh_movie_latest(spark: SparkSession, folder: str, run_id: int | None = None, run_time=None) -> DataFrame:
    """Each movie's newest snapshot after applying one run to a stored table of them.

    The stored table is first written from history.  The run's movie and snapshot
    merges are then published, and the table is refreshed from the run's days alone.
    """
    from reelhouse.plans.dashboard import refresh_newest

    run_id, run_time, days = _run_params(spark, folder, run_id, run_time)
    docs = J.checkpointed(J.batch_documents(table(spark, folder, "movie_docs"), [run_id], run_time, days))
    wh = _fresh_warehouse(spark, folder)
    before, after = scratch_path(spark, "newest-snapshots"), scratch_path(spark, "newest-snapshots")
    R.newest_snapshots(wh.table("fact_movie_daily")).write.parquet(before)
    movies = M.movie_source(N.project_movie(docs, J.ORDER_KEEP))
    wh.publish(replace={"dim_movie": M.upsert_movies(wh.table("dim_movie"), movies)},
               fact_days=M.load_daily_snapshot(wh.fact_for_days(days), N.project_fact(docs, J.ORDER_KEEP)))
    refresh_newest(spark.read.parquet(before), wh.fact_for_days(days)).write.parquet(after)
    return R.with_titles(spark.read.parquet(after), wh.table("dim_movie"))


def refresh_popularity_totals(spark: SparkSession, folder: str, run_id: int | None = None, run_time=None) -> DataFrame:
    """The popularity totals per genre and continent after one run is loaded onto stored ones."""
    run_id, run_time, days = _run_params(spark, folder, run_id, run_time)
    checkpoint_root(spark)
    wh = _fresh_warehouse(spark, folder)
    totals.store_totals(wh)
    J.apply_runs(wh, table(spark, folder, "movie_docs"), table(spark, folder, "discover_pages"), [run_id], run_time, days=days)
    return totals.popularity_totals(wh)


# -- history -------------------------------------------------------------------------

def genre_trend(spark: SparkSession, folder: str) -> DataFrame:
    return H.genre_trend(table(spark, folder, "fact_movie_daily"), table(spark, folder, "dim_movie"),
                         table(spark, folder, "bridge_movie_genre"), table(spark, folder, "dim_genre"))


def kpi_history(spark: SparkSession, folder: str) -> DataFrame:
    return H.kpi_history(table(spark, folder, "fact_movie_daily"), table(spark, folder, "dim_movie"))


def movie_history(spark: SparkSession, folder: str) -> DataFrame:
    return H.movie_history(table(spark, folder, "fact_movie_daily"), table(spark, folder, "dim_movie"))


def profile_documents(spark: SparkSession, folder: str) -> DataFrame:
    return profile.profile_documents(table(spark, folder, "movie_docs"))


def listing_changes(spark: SparkSession, folder: str) -> DataFrame:
    return H.listing_changes(table(spark, folder, "discover_pages"))


def audit_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return H.audit_snapshots(*[table(spark, folder, name) for name in ("fact_movie_daily", "movie_docs", "discover_pages")])


def forecast_popularity(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.forecast_popularity(table(spark, folder, "fact_movie_daily"), table(spark, folder, "dim_movie"))


def catalogue_cube(spark: SparkSession, folder: str) -> DataFrame:
    return R.catalogue_cube(_latest(spark, folder), *[table(spark, folder, name) for name in (
        "bridge_movie_genre", "dim_genre", "bridge_movie_country", "dim_country")])


def run_latency(spark: SparkSession, folder: str) -> DataFrame:
    return H.run_latency(table(spark, folder, "movie_docs"))


def movie_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The version history of every landed movie, written as a table and read back."""
    out = scratch_path(spark, "movie-versions")
    H.movie_versions(L.documents(table(spark, folder, "movie_docs"), ["fetch_id", "fetched_at"])).write.parquet(out)
    return spark.read.parquet(out)


def company_returns(spark: SparkSession, folder: str) -> DataFrame:
    return H.company_returns(L.documents(table(spark, folder, "movie_docs"), ["fetch_id", "fetched_at"]))


# -- end-to-end jobs -----------------------------------------------------------------

def init_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Creates the warehouse over the stored snapshot, defines the report views, and lists
    every table's columns with types, key positions and required flags."""
    wh = _fresh_warehouse(spark, folder)
    W.init_warehouse(spark, wh.root, snapshot_dir=folder)
    W.register_views(spark, wh.tables())
    return spark.createDataFrame(
        W.table_columns(wh),
        "table_name string, column_name string, data_type string, key_position int, required boolean")


def load_movies(spark: SparkSession, folder: str, run_id: int | None = None, run_time=None) -> DataFrame:
    run_id, run_time, days = _run_params(spark, folder, run_id, run_time)
    checkpoint_root(spark)
    wh = _fresh_warehouse(spark, folder)
    return J.load_movies(wh, table(spark, folder, "movie_docs"), table(spark, folder, "discover_pages"),
                         run_id, run_time, days)


def load_continents(spark: SparkSession, folder: str) -> DataFrame:
    checkpoint_root(spark)
    wh = _fresh_warehouse(spark, folder)
    return J.load_continents(wh, read_lookup_table(spark, f"{folder.rstrip('/')}/continent_lookup.parquet"))


def full_refresh(spark: SparkSession, folder: str, run_id: int | None = None, run_time=None) -> DataFrame:
    run_id, run_time, days = _run_params(spark, folder, run_id, run_time)
    checkpoint_root(spark)
    wh = _fresh_warehouse(spark, folder)
    return J.full_refresh(wh, table(spark, folder, "movie_docs"), table(spark, folder, "discover_pages"),
                          lambda: read_lookup_table(spark, f"{folder.rstrip('/')}/continent_lookup.parquet"),
                          run_id, run_time, days)


def replay_runs(spark: SparkSession, folder: str, runs_per_publish: int | None = None) -> DataFrame:
    checkpoint_root(spark)
    wh = _fresh_warehouse(spark, folder)
    return J.replay_runs(wh, table(spark, folder, "movie_docs"), table(spark, folder, "discover_pages"),
                         runs_per_publish)


def _history_dimension(spark: SparkSession, folder: str, name: str, dim: str, key: str, key_type: str,
                       columns: list[str]) -> DataFrame:
    wh = W.init_warehouse(spark, scratch_path(spark, "warehouse"))
    firsts = J.dimension_from_history(table(spark, folder, "movie_docs"), table(spark, folder, "discover_pages"),
                                      dim)
    merged = M.upsert_named_dimension(wh.table(name), firsts, dim, key, key_type, columns)
    wh.publish(replace={name: merged})
    return wh.table(name)


def build_dim_company(spark: SparkSession, folder: str) -> DataFrame:
    """The company dimension built from every publishable landed run, as a replay in
    start order leaves it; rebuilding after a stop gives the same table."""
    return _history_dimension(spark, folder, "dim_company", "company", "company_id", "bigint",
                              ["name", "origin_country"])


def build_dim_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language dimension built from every publishable landed run, as a replay in
    start order leaves it; rebuilding after a stop gives the same table."""
    return _history_dimension(spark, folder, "dim_language", "language", "iso_639_1", "string", ["name"])


def delete_members(spark: SparkSession, folder: str, members: DataFrame | None = None) -> DataFrame:
    """Deletes dimension members with their links and tells each one's outcome.

    ``members`` has (table_name, key_value); by default the first and the last key of
    each table.  Companies, languages and their links come from all publishable runs."""
    wh = _fresh_warehouse(spark, folder)
    docs = J.checkpointed(J.batch_documents(table(spark, folder, "movie_docs")))
    good = J.publishable_runs(docs, table(spark, folder, "discover_pages")).filter("publishable").select("run_id")
    docs = docs.join(good, "run_id", "left_semi")
    firsts = J.checkpointed(M.first_dimension_rows(N.dimension_elements(docs, J.ORDER_KEEP[:-1])))
    wh.publish(
        replace={"dim_date": extend_dim_date(spark, folder),
                 "dim_company": M.upsert_named_dimension(wh.table("dim_company"), firsts, "company", "company_id", "bigint",
                                                         ["name", "origin_country"]),
                 "dim_language": M.upsert_named_dimension(wh.table("dim_language"), firsts, "language", "iso_639_1", "string", ["name"])},
        append={N.LINK_TABLES[dim]: N.bridge_pairs(docs, dim, keep=[]) for dim in ("company", "language")})
    tables = wh.tables()
    if members is None:
        names = ("dim_genre", "dim_company", "dim_country", "dim_language", "dim_date")
        keys = {n: F.col(W.WAREHOUSE_TABLES[n].key[0]) for n in names}
        ends = [tables[n].agg(F.explode(F.array(F.min(k).cast("string"), F.max(k).cast("string"))).alias("key_value"))
                .select(F.lit(n).alias("table_name"), "key_value") for n, k in keys.items()]
        members = reduce(DataFrame.unionByName, ends).filter("key_value IS NOT NULL").distinct()
    reduced, outcomes = M.delete_members(tables, J.checkpointed(members))
    outcomes = J.checkpointed(outcomes)
    wh.publish(replace={n: df for n, df in reduced.items() if df is not tables[n]})
    return outcomes


def compact_warehouse(spark: SparkSession, folder: str, loads: int = 5) -> DataFrame:
    """Adds the links of the newest daily runs one load at a time, then merges what that left behind.

    Lists each table's folders before and after."""
    wh = _fresh_warehouse(spark, folder)
    movie_docs = table(spark, folder, "movie_docs")
    runs = [r.run_id for r in movie_docs.filter("run_kind = 'daily'").groupBy("run_id").agg(F.min("run_started_at").alias("s"))
            .orderBy(F.desc("s"), F.desc("run_id")).limit(loads).collect()]
    docs = J.checkpointed(J.batch_documents(movie_docs, runs))
    for run_id in reversed(runs):
        batch = docs.filter(F.col("run_id") == run_id)
        wh.publish(append={name: M.unseen_rows(wh.table(name), N.bridge_pairs(batch, dim, keep=[])) for dim, name in N.LINK_TABLES.items()})
    return wh.compact()


# -- streaming -----------------------------------------------------------------------

def table_files(spark: SparkSession, folder: str, name: str) -> tuple[str, str]:
    """The folder that a stream watches for a table, and the pattern of its file names.

    A table is stored as one file or as a folder of files with any names."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    return (path, "*") if W.is_folder(spark, path) else (folder, f"{name}.parquet")


def stream_snapshot_load(spark: SparkSession, folder: str) -> DataFrame:
    checkpoint_root(spark)
    return S.stream_snapshot_load(spark, *table_files(spark, folder, "movie_docs"))


def stream_movie_latest(spark: SparkSession, folder: str) -> DataFrame:
    checkpoint_root(spark)
    watched, pattern = table_files(spark, folder, "fact_movie_daily")
    return S.stream_movie_latest(spark, watched, table(spark, folder, "dim_movie"), pattern)


def stream_discovered_ids(spark: SparkSession, folder: str) -> DataFrame:
    checkpoint_root(spark)
    return S.stream_discovered_ids(spark, *table_files(spark, folder, "discover_pages"))


def publish_batch(spark: SparkSession, folder: str, run_id: int | None = None, run_time=None) -> DataFrame:
    """Loads one run and lists, per warehouse table, the manifest version and the folders
    readers now see: all ten tables of the load change in one manifest or none do."""
    run_id, run_time, days = _run_params(spark, folder, run_id, run_time)
    checkpoint_root(spark)
    wh = _fresh_warehouse(spark, folder)
    before = wh.manifest.version
    flags = J.apply_runs(wh, table(spark, folder, "movie_docs"), table(spark, folder, "discover_pages"),
                         [run_id], run_time, days=days)
    rows = [(name, int(run_id), bool(flags[int(run_id)]), before, wh.manifest.version, len(paths))
            for name, paths in sorted(wh.manifest.paths.items())]
    return spark.createDataFrame(
        rows, "table_name string, run_id bigint, published boolean, version_before int, version_after int, "
              "folders int")


# -- calendar and column functions over the stored tables ----------------------------

def build_dim_date(spark: SparkSession, folder: str, anchor=None) -> DataFrame:
    """The calendar around one day (default: the newest stored snapshot day)."""
    anchor = default_anchor(spark, folder) if anchor is None else anchor
    return D.build_dim_date(spark, anchor)


def _fields(spark: SparkSession, folder: str) -> DataFrame:
    return L.documents(table(spark, folder, "movie_docs"), ["fetch_id"])


def empty_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's release date text with '' turned into NULL."""
    return _fields(spark, folder).select("fetch_id", "release_date",
                                         Fn.empty_to_null("release_date").alias("release_date_or_null"))


def first_non_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's display title: the title unless NULL or empty, else the name."""
    return _fields(spark, folder).select("fetch_id", "title", "name",
                                         Fn.first_non_empty("title", "name").alias("display_title"))


def null_to_default(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's budget and revenue with NULL turned into 0."""
    return _fields(spark, folder).select(
        "fetch_id", "budget", "revenue", Fn.null_to_default("budget", 0).cast("bigint").alias("budget_usd"),
        Fn.null_to_default("revenue", 0).cast("bigint").alias("revenue_usd"))


def to_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's adult flag with a missing value read as false."""
    return _fields(spark, folder).select("fetch_id", "adult", Fn.to_flag("adult").alias("adult_flag"))


def iso_date(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's release date parsed strictly as yyyy-MM-dd, and whether the text
    was present but invalid."""
    return _fields(spark, folder).select("fetch_id", "release_date",
                                         Fn.iso_date("release_date").alias("release_day"),
                                         Fn.is_bad_iso_date("release_date").alias("bad_release_date"))


def strip_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    """The lookup fields without leading and trailing Unicode white space."""
    lk = table(spark, folder, "continent_lookup")
    return lk.select("line_no", Fn.strip_whitespace("iso_3166_1").alias("iso_3166_1"),
                     Fn.strip_whitespace("continent").alias("continent"))


def upper_code(spark: SparkSession, folder: str) -> DataFrame:
    """The lookup codes upper-cased."""
    lk = table(spark, folder, "continent_lookup")
    return lk.select("line_no", "iso_3166_1", Fn.upper_code("iso_3166_1").alias("code"))


def date_arithmetic(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored snapshot day: its calendar bounds (three years before, two after) and
    the next day."""
    days = table(spark, folder, "fact_movie_daily").select("date_id").distinct()
    return days.select("date_id", Fn.calendar_start(F.col("date_id")).alias("calendar_start"),
                       Fn.calendar_end(F.col("date_id")).alias("calendar_end"),
                       F.date_add("date_id", 1).alias("next_day"))


def date_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar parts of every stored snapshot day (ISO week, Sunday = 0)."""
    days = table(spark, folder, "fact_movie_daily").select("date_id").distinct()
    return D.calendar_rows(days)
