"""Keyed merges: upsert, insert-if-absent, daily snapshot merge, enrichment, delete.

Parquet files cannot be updated in place, so every merge is a join that
produces the merged table, which the caller writes as a new version.  The
incoming side of a merge is a *batch*: rows that carry an ordering (run start,
run id, fetch time, fetch id) and the run time ``run_time`` of their run, so
that one batch may hold several runs applied in start order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.schemas import MOVIE_COLUMNS, WAREHOUSE_TABLES

# Order of documents across and within runs: later runs win, and within a run
# the newest delivery wins.
RUN_ORDER = ("run_started_at", "run_id")
DOC_ORDER = RUN_ORDER + ("fetched_at", "fetch_id")


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    on_insert: Mapping[str, Column] | None = None,
    on_update: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Inserts new keys and, on a match, overwrites the listed ``columns`` (NULLs included).

    ``source`` holds one row per key.  Target columns that are not listed are
    kept on a match; on insert they take ``on_insert`` (expressions over the
    source, whose columns are visible with a ``_s_`` prefix) or NULL.
    ``on_update`` gives expressions for matched rows, which may also read the
    stored value with a ``_t_`` prefix.  An empty source returns the target.
    """
    on_insert = dict(on_insert or {})
    on_update = dict(on_update or {})
    src_cols = [c for c in source.columns if c not in keys]
    s = source.select(*keys, *[F.col(c).alias(f"_s_{c}") for c in src_cols], F.lit(True).alias("_in_s"))
    t = target.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in target.columns if c not in keys],
                      F.lit(True).alias("_in_t"))
    j = t.join(s, list(keys), "full_outer")
    in_s = F.coalesce(F.col("_in_s"), F.lit(False))
    in_t = F.coalesce(F.col("_in_t"), F.lit(False))
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
            continue
        stored = F.col(f"_t_{c}")
        if c in columns:
            incoming = F.col(f"_s_{c}")
            expr = F.when(in_s, incoming).otherwise(stored)
        else:
            ins = on_insert.get(c, F.lit(None))
            upd = on_update.get(c, stored)
            expr = F.when(in_s & in_t, upd).when(in_s, ins).otherwise(stored)
        out.append(expr.cast(target.schema[c].dataType).alias(c))
    return j.select(*out)


def unseen_rows(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """The distinct incoming rows that are not stored yet; every column is part of the key."""
    return incoming.distinct().join(stored, incoming.columns, "left_anti")


def latest_per_key(rows: DataFrame, keys: Sequence[str], values: Sequence[str],
                   order: Sequence[str] = DOC_ORDER) -> DataFrame:
    """Per key: the ``values`` of the row greatest in ``order``, plus the first and
    last ``run_time`` among the key's rows (the run times of its first and last writer).

    A grouped ``max`` over a struct combines map-side, so a key with many rows
    is reduced before the shuffle.
    """
    agg = rows.groupBy(*keys).agg(
        F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in values])).alias("_w"),
        F.min("run_time").alias("first_run_time"),
        F.max(F.struct(*[F.col(c) for c in RUN_ORDER], F.col("run_time"))).alias("_lr"),
    )
    return agg.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in values], "first_run_time",
                      F.col("_lr.run_time").alias("last_run_time"))


def movie_source(movie_rows: DataFrame) -> DataFrame:
    """One projected movie row per movie_id: the newest document of the latest run wins."""
    return latest_per_key(movie_rows.filter(F.col("movie_id").isNotNull()), ["movie_id"],
                          [c for c in MOVIE_COLUMNS if c != "movie_id"])


def upsert_movies(dim_movie: DataFrame, source: DataFrame) -> DataFrame:
    """Merges movie rows by key: listed columns overwrite, ``inserted_at`` stays, and
    ``updated_at`` becomes the run time of the last run that carried the movie."""
    return upsert(
        dim_movie, source, ["movie_id"], [c for c in MOVIE_COLUMNS if c != "movie_id"],
        on_insert={"inserted_at": F.col("_s_first_run_time"), "updated_at": F.col("_s_last_run_time")},
        on_update={"updated_at": F.col("_s_last_run_time")},
    )


def insert_defaults(dim_movie: DataFrame, source: DataFrame) -> DataFrame:
    """The movies the source newly inserts, with their default values filled in."""
    fresh = source.join(dim_movie.select("movie_id"), "movie_id", "left_anti")
    return fresh.select(
        "movie_id", F.coalesce(F.col("adult"), F.lit(False)).alias("adult"),
        F.col("first_run_time").alias("inserted_at"), F.col("last_run_time").alias("updated_at"))


def touch_updated_at(dim_movie: DataFrame, source: DataFrame) -> DataFrame:
    """Stored movies the source reloads: insert time kept, update time set, and whether
    any projected column changed (NULL equals NULL, '' differs from NULL)."""
    stored = dim_movie.select("movie_id", "inserted_at",
                              *[F.col(c).alias(f"_t_{c}") for c in MOVIE_COLUMNS if c != "movie_id"])
    j = stored.join(source, "movie_id", "inner")
    diffs = [~F.col(c).eqNullSafe(F.col(f"_t_{c}")) for c in MOVIE_COLUMNS if c != "movie_id"]
    changed = diffs[0]
    for d in diffs[1:]:
        changed = changed | d
    return j.select("movie_id", "inserted_at", F.col("last_run_time").alias("updated_at"),
                    changed.alias("changed"))


def first_dimension_rows(elements: DataFrame) -> DataFrame:
    """Per (dim, key): the first element of its latest run.

    Within a run the first element in (fetched_at, fetch_id, pos) order wins,
    and across runs the latest run wins.  Both are one grouped ``max`` over a
    key that negates the within-run order.
    """
    rank = F.struct(
        F.col("run_started_at"), F.col("run_id"),
        (-F.unix_micros(F.col("fetched_at"))).alias("f"), (-F.col("fetch_id")).alias("i"),
        (-F.col("pos")).alias("p"), F.col("name"), F.col("origin_country"))
    agg = elements.filter(F.col("key").isNotNull()).groupBy("dim", "key").agg(F.max(rank).alias("_w"))
    return agg.select("dim", "key", F.col("_w.name").alias("name"),
                      F.col("_w.origin_country").alias("origin_country"))


def upsert_named_dimension(target: DataFrame, firsts: DataFrame, dim: str, key: str, key_type: str,
                           columns: Sequence[str]) -> DataFrame:
    """Upserts one dimension from its first-seen rows; unlisted columns (a country's
    continent) are kept on a match and NULL on insert."""
    src = firsts.filter(F.col("dim") == dim).select(
        F.col("key").cast(key_type).alias(key), *[F.col(c) for c in columns])
    return upsert(target, src, [key], list(columns))


def load_daily_snapshot(fact: DataFrame, fact_rows: DataFrame) -> DataFrame:
    """The rows of every snapshot day the batch touches, after the merge.

    Per (date_id, movie_id) of the batch: the newest document of the latest
    run gives the measures, NULLs included; ``inserted_at`` is the earliest
    stored one, else the run time of the first run that wrote the key.  Stored
    rows of those days for other movies stay as stored, repeats included.
    """
    src = latest_per_key(fact_rows.filter(F.col("movie_id").isNotNull()), ["date_id", "movie_id"],
                         ["popularity", "vote_average", "vote_count"])
    days = src.select("date_id").distinct()
    stored = fact.join(days, "date_id", "left_semi")
    first_insert = stored.groupBy("date_id", "movie_id").agg(F.min("inserted_at").alias("_stored_ins"))
    written = src.join(first_insert, ["date_id", "movie_id"], "left").select(
        "date_id", "movie_id", "popularity", "vote_average", "vote_count",
        F.coalesce(F.col("_stored_ins"), F.col("first_run_time")).alias("inserted_at"))
    kept = stored.join(src.select("date_id", "movie_id"), ["date_id", "movie_id"], "left_anti")
    return written.unionByName(kept.select(*written.columns))


def last_lookup_rows(clean: DataFrame) -> DataFrame:
    """One row per clean code: the continent of its greatest ``line_no``."""
    agg = clean.groupBy("iso_3166_1").agg(F.max(F.struct("line_no", "continent")).alias("_l"))
    return agg.select("iso_3166_1", F.col("_l.continent").alias("_new_continent"))


def enrich_continent(dim_country: DataFrame, clean: DataFrame) -> DataFrame:
    """Sets each stored country's continent from its last clean lookup row (exact code
    match); unmatched countries keep theirs, and no country is inserted."""
    joined = dim_country.join(last_lookup_rows(clean), "iso_3166_1", "left")
    return joined.select("iso_3166_1", "name",
                         F.coalesce(F.col("_new_continent"), F.col("continent")).alias("continent"))


def enrichment_summary(dim_country: DataFrame, clean: DataFrame) -> DataFrame:
    """Clean lookup rows that match a stored code (``updated``) and those that do not (``skipped``)."""
    codes = dim_country.select("iso_3166_1").distinct().withColumn("_hit", F.lit(True))
    j = clean.join(codes, "iso_3166_1", "left")
    return j.agg(
        F.count_if(F.col("_hit").isNotNull()).cast("bigint").alias("updated"),
        F.count_if(F.col("_hit").isNull()).cast("bigint").alias("skipped"),
    )


def cascade_delete(tables: Mapping[str, DataFrame], keys: DataFrame, parent: str = "dim_movie") -> dict[str, DataFrame]:
    """Deletes rows of ``parent`` by key, with the links and facts that refer to them.

    ``keys`` has the parent's key column.  Keys that ``parent`` does not hold delete
    nothing, not even orphan child rows.  A day that facts refer to cannot be deleted
    and raises ValueError.  Other tables are returned unchanged.
    """
    key = WAREHOUSE_TABLES[parent].key[0]
    doomed = (keys.select(key).filter(F.col(key).isNotNull()).distinct()
              .join(tables[parent].select(key), key, "left_semi"))
    children = [n for n in tables if any(ref.parent == parent for ref in WAREHOUSE_TABLES[n].foreign_keys)]
    if parent == "dim_date":
        used = [n for n in children if not tables[n].join(doomed, key, "left_semi").isEmpty()]
        if used:
            raise ValueError(f"{', '.join(used)} still refer to some of the days")
        children = []
    return {n: df.join(doomed, key, "left_anti") if n in (parent, *children) else df for n, df in tables.items()}


def delete_members(tables: Mapping[str, DataFrame], members: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Deletes members of the dimensions other than movies, and the movie links to them.

    ``members`` has (table_name, key_value), with keys as text.  Returns the reduced
    tables, and per member its outcome and ``links_removed``: ``absent`` if the table
    lacks the key, ``refused`` for a day that snapshots use, else ``deleted``.  One
    refusal does not stop the others.  Movies and snapshots stay as they are.
    """
    out, outcomes = dict(tables), []
    for name in (n for n in WAREHOUSE_TABLES if n in tables and n.startswith("dim_") and n != "dim_movie"):
        key = WAREHOUSE_TABLES[name].key[0]
        child = next(n for n, spec in WAREHOUSE_TABLES.items() if any(ref.parent == name for ref in spec.foreign_keys))
        text = F.col(key).cast("string").alias("key_value")
        stored = tables[name].select(text, key).distinct()
        wanted = members.filter(F.col("table_name") == name).select("key_value").distinct().join(stored, "key_value", "left")
        uses = (tables[child].join(wanted.select(key), key, "left_semi").groupBy(text).agg(F.count(F.lit(1)).alias("uses"))
                if child in tables else wanted.select("key_value", F.lit(0).alias("uses")))
        outcome = F.when(F.col(key).isNull(), "absent")
        if name == "dim_date":
            outcome = outcome.when(F.col("uses") > 0, "refused")
        judged = wanted.join(uses, "key_value", "left").withColumn("outcome", outcome.otherwise("deleted"))
        doomed = judged.filter("outcome = 'deleted'").select(key)
        for n in (name,) if name == "dim_date" else (name, child):
            if n in tables:
                out[n] = out[n].join(doomed, key, "left_anti")
        links = F.when((F.col("outcome") == "deleted") & F.lit(name != "dim_date"), F.coalesce("uses", F.lit(0))).otherwise(0)
        outcomes.append(judged.select(F.lit(name).alias("table_name"), "key_value", "outcome", links.cast("bigint").alias("links_removed")))
    return out, reduce(DataFrame.unionByName, outcomes)
