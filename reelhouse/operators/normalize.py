"""Shredding decoded documents into warehouse rows.

Every function takes decoded documents (see ``reelhouse.sources.landed``)
and returns flat rows: the movie projection, the daily snapshot, one row per
array element, the movie links, and the first occurrence of each dimension
key within a batch.  Arrays are flattened with ``posexplode``, which gives no
rows for a missing, NULL or empty array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.scalars import (
    first_non_empty, iso_date, is_bad_iso_date, null_to_default, strip_whitespace, to_flag, upper_code,
)


def project_movie(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Maps each document to a movie dimension row.

    ``title`` falls back to ``name`` when NULL or empty; an empty
    ``release_date`` is NULL and an invalid one is NULL with
    ``bad_release_date`` set; budget and revenue default to 0 and ``adult``
    to false.  Other text is copied, empty strings included.
    """
    keep = list(keep or ["fetch_id"])
    return docs.select(
        *keep,
        F.col("doc_id").alias("movie_id"),
        first_non_empty("title", "name").alias("title"),
        "original_title",
        iso_date("release_date").alias("release_date"),
        "status",
        "original_language",
        F.col("runtime").alias("runtime_minutes"),
        null_to_default("budget", 0).cast("bigint").alias("budget_usd"),
        null_to_default("revenue", 0).cast("bigint").alias("revenue_usd"),
        to_flag("adult").alias("adult"),
        "homepage",
        "imdb_id",
        is_bad_iso_date("release_date").alias("bad_release_date"),
    )


def project_fact(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Stamps each document's measures with its run's snapshot day; NULL measures stay NULL."""
    keep = list(keep or ["fetch_id"])
    return docs.select(
        *keep,
        F.col("snapshot_date").alias("date_id"),
        F.col("doc_id").alias("movie_id"),
        "popularity", "vote_average", "vote_count",
    )


def _explode(docs: DataFrame, array: str, keep: list[str] | None) -> DataFrame:
    keep = list(keep or ["fetch_id"])
    return docs.select(*keep, F.posexplode(F.col(array)).alias("pos", "e"))


def explode_genres(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per element of ``genres``: (pos, genre_id, name)."""
    keep = list(keep or ["fetch_id"])
    return _explode(docs, "genres", keep).select(
        *keep, F.col("pos").cast("int").alias("pos"),
        F.col("e.id").alias("genre_id"), F.col("e.name").alias("name"))


def explode_companies(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per element of ``production_companies``: (pos, company_id, name, origin_country)."""
    keep = list(keep or ["fetch_id"])
    return _explode(docs, "production_companies", keep).select(
        *keep, F.col("pos").cast("int").alias("pos"), F.col("e.id").alias("company_id"),
        F.col("e.name").alias("name"), F.col("e.origin_country").alias("origin_country"))


def explode_countries(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per element of ``production_countries``, codes exactly as given."""
    keep = list(keep or ["fetch_id"])
    return _explode(docs, "production_countries", keep).select(
        *keep, F.col("pos").cast("int").alias("pos"),
        F.col("e.iso_3166_1").alias("iso_3166_1"), F.col("e.name").alias("name"))


def explode_languages(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per element of ``spoken_languages``; the name prefers ``english_name``."""
    keep = list(keep or ["fetch_id"])
    return _explode(docs, "spoken_languages", keep).select(
        *keep, F.col("pos").cast("int").alias("pos"), F.col("e.iso_639_1").alias("iso_639_1"),
        first_non_empty("e.english_name", "e.name").alias("name"))


# Per dimension: the exploder, its key column and its carried columns.
DIMENSIONS = {
    "genre": (explode_genres, "genre_id"),
    "company": (explode_companies, "company_id"),
    "country": (explode_countries, "iso_3166_1"),
    "language": (explode_languages, "iso_639_1"),
}
LINK_TABLES = {
    "genre": "bridge_movie_genre",
    "company": "bridge_movie_company",
    "country": "bridge_movie_country",
    "language": "bridge_movie_language",
}


def dimension_elements(docs: DataFrame, keep: list[str]) -> DataFrame:
    """All array elements of the four dimensions in one frame.

    Columns: ``keep``, dim, key (id as text or the code as given), pos, name and
    origin_country (companies only).
    """
    none = F.array().cast("array<struct<dim:string,key:string,pos:int,name:string,origin_country:string>>")

    def elements(array: str, dim: str, key: str) -> Column:
        def row(e: Column, pos: Column) -> Column:
            name = first_non_empty(e["english_name"], e["name"]) if dim == "language" else e["name"]
            origin = e["origin_country"] if dim == "company" else F.lit(None).cast("string")
            return F.struct(F.lit(dim).alias("dim"), e[key].cast("string").alias("key"), pos.cast("int").alias("pos"),
                            name.alias("name"), origin.alias("origin_country"))

        return F.coalesce(F.transform(array, row), none)

    # One array of all elements, so a document is read and exploded once.
    every = F.concat(elements("genres", "genre", "id"), elements("production_companies", "company", "id"),
                     elements("production_countries", "country", "iso_3166_1"),
                     elements("spoken_languages", "language", "iso_639_1"))
    return docs.select(*keep, F.explode(every).alias("_e")).select(*keep, "_e.*")


def dedup_first(batch: DataFrame) -> DataFrame:
    """Within one batch, the first element of each (dim, key) in fetch order, then array order.

    ``batch`` carries ``fetched_at`` and ``fetch_id``.  The first element is
    found with a grouped ``min`` over (fetched_at, fetch_id, pos), which
    combines map-side, so a key carried by most documents never gathers its
    rows in one task.
    """
    e = dimension_elements(batch, ["fetched_at", "fetch_id"]).filter(F.col("key").isNotNull())
    first = e.groupBy("dim", "key").agg(
        F.min(F.struct("fetched_at", "fetch_id", "pos", "name", "origin_country")).alias("_f"))
    return first.select("dim", "key", F.col("_f.name").alias("name"),
                        F.col("_f.origin_country").alias("origin_country"))


def bridge_pairs(docs: DataFrame, dim: str, keep: list[str] | None = None) -> DataFrame:
    """Distinct (``keep``, movie_id, key) links of one dimension; NULL ids and codes give nothing."""
    keep = ["run_id"] if keep is None else list(keep)
    explode, key = DIMENSIONS[dim]
    e = explode(docs, keep + ["doc_id"])
    return (e.filter(F.col("doc_id").isNotNull() & F.col(key).isNotNull())
            .select(*keep, F.col("doc_id").alias("movie_id"), key)
            .distinct())


def clean_lookup(lookup: DataFrame) -> DataFrame:
    """Strips both fields, upper-cases the code, and drops rows with a NULL or empty field."""
    cleaned = lookup.select(
        "line_no",
        upper_code(strip_whitespace("iso_3166_1")).alias("iso_3166_1"),
        strip_whitespace("continent").alias("continent"),
    )
    return cleaned.filter((F.col("iso_3166_1") != "") & (F.col("continent") != ""))
