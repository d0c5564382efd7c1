"""Every job with a reference SQL statement returns the same rows as DuckDB
running that statement over the same Parquet tables (row order ignored)."""

import pytest

import oracle
from reelhouse.functions import scalars_sql
from reelhouse.operators import merge_sql, quality_sql
from reelhouse.plans import catalog, history_sql, jobs_sql, reports_sql
from reelhouse.sources import landed_sql, listing_sql

MODULES = (landed_sql, listing_sql, reports_sql, quality_sql, merge_sql, jobs_sql, history_sql, scalars_sql)
# Jobs that replay every landed run; they are checked on the small tables only.
SLOW = {"build_dim_company", "build_dim_language", "replay_runs", "full_refresh", "load_movies"}


def _cases():
    for mod in MODULES:
        for const in sorted(c for c in dir(mod) if c.endswith("_SQL")):
            yield const[:-4].lower(), getattr(mod, const)


CASES = list(dict(_cases()).items())


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_small_tables(spark, small_dir, name, sql):
    con = oracle.duck(small_dir)
    got = oracle.rows_of_spark(getattr(catalog, name)(spark, small_dir))
    want = oracle.rows_of_duck(con, sql)
    assert oracle.diff(got, want) == ""


@pytest.mark.parametrize("name,sql", [c for c in CASES if c[0] not in SLOW],
                         ids=[c[0] for c in CASES if c[0] not in SLOW])
def test_odd_tables(spark, odd_dir, name, sql):
    con = oracle.duck(odd_dir)
    got = oracle.rows_of_spark(getattr(catalog, name)(spark, odd_dir))
    want = oracle.rows_of_duck(con, sql)
    assert oracle.diff(got, want) == ""
