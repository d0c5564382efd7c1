"""Constraint checks that Parquet does not enforce: required columns, keys, parents.

Each check returns the offending rows (or counts), computed with grouped
aggregates and anti joins, so the checks scale with the tables.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.functions.scalars import calendar_end, calendar_start, date_text
from reelhouse.schemas import WAREHOUSE_TABLES

# Required columns checked on a stored warehouse, in table order.
NOT_NULL_COLUMNS = (
    ("dim_movie", "movie_id"), ("dim_movie", "title"),
    ("dim_genre", "genre_id"), ("dim_genre", "name"),
    ("dim_country", "iso_3166_1"),
    ("bridge_movie_genre", "movie_id"), ("bridge_movie_genre", "genre_id"),
    ("bridge_movie_country", "movie_id"), ("bridge_movie_country", "iso_3166_1"),
    ("fact_movie_daily", "date_id"), ("fact_movie_daily", "movie_id"),
)
CHECKED_TABLES = ("dim_movie", "dim_genre", "dim_country",
                  "bridge_movie_genre", "bridge_movie_country", "fact_movie_daily")
# (child table, column, parent table, parent column); the date parent is a calendar.
REFERENCES = (
    ("bridge_movie_genre", "movie_id", "dim_movie", "movie_id"),
    ("bridge_movie_genre", "genre_id", "dim_genre", "genre_id"),
    ("bridge_movie_country", "movie_id", "dim_movie", "movie_id"),
    ("bridge_movie_country", "iso_3166_1", "dim_country", "iso_3166_1"),
    ("fact_movie_daily", "movie_id", "dim_movie", "movie_id"),
    ("fact_movie_daily", "date_id", "dim_date", "date_id"),
)


def _text(c: Column, dtype: T.DataType) -> Column:
    return date_text(c) if isinstance(dtype, T.DateType) else c.cast("string")


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_not_null(tables: Mapping[str, DataFrame],
                   columns=NOT_NULL_COLUMNS) -> DataFrame:
    """One row per (table_name, column_name): the number of rows where the column is NULL."""
    by_table: dict[str, list[str]] = {}
    for t, c in columns:
        by_table.setdefault(t, []).append(c)
    parts = []
    for t, cols in by_table.items():
        counts = tables[t].agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in cols])
        stack = ", ".join(f"'{c}', `{c}`" for c in cols)
        parts.append(counts.selectExpr(f"'{t}' AS table_name",
                                       f"stack({len(cols)}, {stack}) AS (column_name, nulls)"))
    return _union_all(parts)


def duplicate_keys(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Key values held by more than one row (rows with a NULL key part are left out)."""
    not_null = None
    for k in key:
        cond = F.col(k).isNotNull()
        not_null = cond if not_null is None else not_null & cond
    return df.filter(not_null).groupBy(*key).count().filter(F.col("count") > 1)


def check_primary_key(tables: Mapping[str, DataFrame], names=CHECKED_TABLES) -> DataFrame:
    """One row per (table_name, key value) held by more than one row; parts joined by '|'."""
    parts = []
    for t in names:
        key = WAREHOUSE_TABLES[t].key
        df = tables[t]
        dup = duplicate_keys(df, key)
        text = F.concat_ws("|", *[_text(F.col(k), df.schema[k].dataType) for k in key])
        parts.append(dup.select(F.lit(t).alias("table_name"), text.alias("key_value"),
                                F.col("count").cast("bigint").alias("n")))
    return _union_all(parts)


def calendar_bounds(anchor) -> tuple[Column, Column]:
    a = F.lit(anchor).cast("date") if not isinstance(anchor, Column) else anchor
    return calendar_start(a), calendar_end(a)


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` has no parent (exact match)."""
    parents = parent.select(F.col(parent_column).alias(column)).filter(F.col(column).isNotNull())
    return child.filter(F.col(column).isNotNull()).join(parents, column, "left_anti")


def _reference_orphans(tables: Mapping[str, DataFrame], anchor, child: str, col: str,
                       parent: str, pcol: str) -> DataFrame:
    df = tables[child]
    if parent == "dim_date" and "dim_date" not in tables:
        lo, hi = calendar_bounds(anchor)
        return df.filter(F.col(col).isNotNull() & ~F.col(col).between(lo, hi))
    return orphans(df, col, tables[parent], pcol)


def check_foreign_key(tables: Mapping[str, DataFrame], anchor, references=REFERENCES) -> DataFrame:
    """One row per (child_table, fk_column, fk_value) whose value has no parent row.

    Snapshot days are checked against the calendar built around ``anchor``
    (three years before to two years after), unless ``tables`` holds a
    ``dim_date`` table.
    """
    parts = []
    for child, col, parent, pcol in references:
        o = _reference_orphans(tables, anchor, child, col, parent, pcol)
        dtype = tables[child].schema[col].dataType
        parts.append(o.groupBy(col).count().select(
            F.lit(child).alias("child_table"), F.lit(col).alias("fk_column"),
            _text(F.col(col), dtype).alias("fk_value"), F.col("count").cast("bigint").alias("rows")))
    return _union_all(parts)


def validate_warehouse(tables: Mapping[str, DataFrame], anchor) -> DataFrame:
    """Per table and check: rows with a NULL required column, surplus rows of duplicated
    keys, and rows with at least one orphan reference.  18 rows, zeros included.

    Each table is read once for its required columns and references together
    (parents joined as flags), and once more for its key counts.
    """
    parts = []
    required: dict[str, list[str]] = {}
    for t, c in NOT_NULL_COLUMNS:
        required.setdefault(t, []).append(c)
    for t in CHECKED_TABLES:
        df = tables[t]
        any_null = None
        for c in required[t]:
            cond = F.col(c).isNull()
            any_null = cond if any_null is None else any_null | cond
        flagged = df
        bad = F.lit(False)
        for i, (child, col, parent, pcol) in enumerate(r for r in REFERENCES if r[0] == t):
            if parent == "dim_date" and "dim_date" not in tables:
                lo, hi = calendar_bounds(anchor)
                cond = F.col(col).isNotNull() & ~F.col(col).between(lo, hi)
            else:
                parents = (tables[parent].select(F.col(pcol).alias(col)).filter(F.col(col).isNotNull())
                           .distinct().withColumn(f"_p{i}", F.lit(True)))
                flagged = flagged.join(parents, col, "left")
                cond = F.col(col).isNotNull() & F.col(f"_p{i}").isNull()
            bad = bad | cond
        counts = flagged.agg(F.count_if(any_null).cast("bigint").alias("nn"),
                             F.count_if(bad).cast("bigint").alias("fk"))
        parts.append(counts.selectExpr(f"'{t}' AS table_name",
                                       "stack(2, 'not_null', nn, 'foreign_key', fk) AS (check_name, violations)"))
        dup = duplicate_keys(df, WAREHOUSE_TABLES[t].key)
        pk = dup.agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("bigint").alias("violations"))
        parts.append(pk.select(F.lit(t).alias("table_name"), F.lit("primary_key").alias("check_name"),
                               "violations"))
    return _union_all(parts)
