"""Schemas of the landed inputs and of the warehouse tables.

The movie document schema lists only the fields the loads read; unknown
fields in a body are ignored.  Warehouse table specs carry the column types,
primary keys, required columns and foreign keys, so that table creation,
constraint checks and merges all read the same definitions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MEASURE_TYPE = T.DecimalType(20, 6)

GENRE_ELEMENT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
])
COMPANY_ELEMENT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("origin_country", T.StringType()),
])
COUNTRY_ELEMENT = T.StructType([
    T.StructField("iso_3166_1", T.StringType()),
    T.StructField("name", T.StringType()),
])
LANGUAGE_ELEMENT = T.StructType([
    T.StructField("iso_639_1", T.StringType()),
    T.StructField("english_name", T.StringType()),
    T.StructField("name", T.StringType()),
])

# Fields of a movie detail document, in the order the decoded table lists them.
DOCUMENT_FIELDS = [
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("original_title", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("original_language", T.StringType()),
    T.StructField("runtime", T.IntegerType()),
    T.StructField("budget", T.LongType()),
    T.StructField("revenue", T.LongType()),
    T.StructField("adult", T.BooleanType()),
    T.StructField("homepage", T.StringType()),
    T.StructField("imdb_id", T.StringType()),
    T.StructField("popularity", MEASURE_TYPE),
    T.StructField("vote_average", MEASURE_TYPE),
    T.StructField("vote_count", T.LongType()),
    T.StructField("genres", T.ArrayType(GENRE_ELEMENT)),
    T.StructField("production_companies", T.ArrayType(COMPANY_ELEMENT)),
    T.StructField("production_countries", T.ArrayType(COUNTRY_ELEMENT)),
    T.StructField("spoken_languages", T.ArrayType(LANGUAGE_ELEMENT)),
]

LISTING_ITEM = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("popularity", T.DoubleType()),
    T.StructField("adult", T.BooleanType()),
])
LISTING_PAGE_SCHEMA = T.StructType([
    T.StructField("page", T.IntegerType()),
    T.StructField("total_pages", T.IntegerType()),
    T.StructField("results", T.ArrayType(LISTING_ITEM)),
])


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: tuple[str, ...]
    required: tuple[str, ...]
    foreign_keys: tuple[ForeignKey, ...] = field(default=())

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in cols])


DIM_MOVIE = TableSpec(
    "dim_movie",
    _struct(("movie_id", T.LongType()), ("title", T.StringType()), ("original_title", T.StringType()),
            ("release_date", T.DateType()), ("status", T.StringType()),
            ("original_language", T.StringType()), ("runtime_minutes", T.IntegerType()),
            ("budget_usd", T.LongType()), ("revenue_usd", T.LongType()), ("adult", T.BooleanType()),
            ("homepage", T.StringType()), ("imdb_id", T.StringType()),
            ("inserted_at", T.TimestampType()), ("updated_at", T.TimestampType())),
    key=("movie_id",), required=("movie_id", "title"),
)
DIM_GENRE = TableSpec("dim_genre", _struct(("genre_id", T.LongType()), ("name", T.StringType())),
                      key=("genre_id",), required=("genre_id", "name"))
DIM_COMPANY = TableSpec(
    "dim_company",
    _struct(("company_id", T.LongType()), ("name", T.StringType()), ("origin_country", T.StringType())),
    key=("company_id",), required=("company_id", "name"))
DIM_COUNTRY = TableSpec(
    "dim_country",
    _struct(("iso_3166_1", T.StringType()), ("name", T.StringType()), ("continent", T.StringType())),
    key=("iso_3166_1",), required=("iso_3166_1",))
DIM_LANGUAGE = TableSpec("dim_language", _struct(("iso_639_1", T.StringType()), ("name", T.StringType())),
                         key=("iso_639_1",), required=("iso_639_1",))
BRIDGE_MOVIE_GENRE = TableSpec(
    "bridge_movie_genre", _struct(("movie_id", T.LongType()), ("genre_id", T.LongType())),
    key=("movie_id", "genre_id"), required=("movie_id", "genre_id"),
    foreign_keys=(ForeignKey("movie_id", "dim_movie", "movie_id"),
                  ForeignKey("genre_id", "dim_genre", "genre_id")))
BRIDGE_MOVIE_COMPANY = TableSpec(
    "bridge_movie_company", _struct(("movie_id", T.LongType()), ("company_id", T.LongType())),
    key=("movie_id", "company_id"), required=("movie_id", "company_id"),
    foreign_keys=(ForeignKey("movie_id", "dim_movie", "movie_id"),
                  ForeignKey("company_id", "dim_company", "company_id")))
BRIDGE_MOVIE_COUNTRY = TableSpec(
    "bridge_movie_country", _struct(("movie_id", T.LongType()), ("iso_3166_1", T.StringType())),
    key=("movie_id", "iso_3166_1"), required=("movie_id", "iso_3166_1"),
    foreign_keys=(ForeignKey("movie_id", "dim_movie", "movie_id"),
                  ForeignKey("iso_3166_1", "dim_country", "iso_3166_1")))
BRIDGE_MOVIE_LANGUAGE = TableSpec(
    "bridge_movie_language", _struct(("movie_id", T.LongType()), ("iso_639_1", T.StringType())),
    key=("movie_id", "iso_639_1"), required=("movie_id", "iso_639_1"),
    foreign_keys=(ForeignKey("movie_id", "dim_movie", "movie_id"),
                  ForeignKey("iso_639_1", "dim_language", "iso_639_1")))
DIM_DATE = TableSpec(
    "dim_date",
    _struct(("date_id", T.DateType()), ("year", T.IntegerType()), ("quarter", T.IntegerType()),
            ("month", T.IntegerType()), ("day", T.IntegerType()), ("week", T.IntegerType()),
            ("dow", T.IntegerType())),
    key=("date_id",), required=("date_id",))
FACT_MOVIE_DAILY = TableSpec(
    "fact_movie_daily",
    _struct(("date_id", T.DateType()), ("movie_id", T.LongType()), ("popularity", MEASURE_TYPE),
            ("vote_average", MEASURE_TYPE), ("vote_count", T.LongType()),
            ("inserted_at", T.TimestampType())),
    key=("date_id", "movie_id"), required=("date_id", "movie_id"),
    foreign_keys=(ForeignKey("movie_id", "dim_movie", "movie_id"),
                  ForeignKey("date_id", "dim_date", "date_id")))

# The eleven warehouse tables, parents before children.
WAREHOUSE_TABLES: dict[str, TableSpec] = {
    s.name: s for s in (
        DIM_MOVIE, DIM_GENRE, DIM_COMPANY, DIM_COUNTRY, DIM_LANGUAGE,
        BRIDGE_MOVIE_GENRE, BRIDGE_MOVIE_COMPANY, BRIDGE_MOVIE_COUNTRY, BRIDGE_MOVIE_LANGUAGE,
        DIM_DATE, FACT_MOVIE_DAILY)
}

# The six tables a stored warehouse snapshot carries; the others are built by loads.
STORED_TABLES = ("dim_movie", "dim_genre", "dim_country",
                 "bridge_movie_genre", "bridge_movie_country", "fact_movie_daily")

# Columns of dim_movie that a load overwrites from its documents.
MOVIE_COLUMNS = ("movie_id", "title", "original_title", "release_date", "status", "original_language",
                 "runtime_minutes", "budget_usd", "revenue_usd", "adult", "homepage", "imdb_id")

MOVIE_DOCS_COLUMNS = ("fetch_id", "run_id", "run_kind", "run_started_at", "snapshot_date",
                      "requested_id", "attempt", "fetched_at", "landed_at", "http_status",
                      "error", "body")
