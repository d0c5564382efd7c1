"""Repairing stored tables, deleting dimension members, and merging what loads leave behind."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reelhouse.operators import merge as M
from reelhouse.operators import quality as Q
from reelhouse.operators.repair import repair_tables
from reelhouse.plans import catalog
from reelhouse.plans.warehouse import init_warehouse, table_columns
from reelhouse.schemas import WAREHOUSE_TABLES
from reelhouse.session import scratch_path

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
EARLY, LATE = dt.datetime(2024, 1, 3), dt.datetime(2024, 1, 4)


def rows_of(spark, name, rows):
    """Rows of a warehouse table from the leading columns given."""
    spec = WAREHOUSE_TABLES[name]
    return spark.createDataFrame([(*r, *[None] * (len(spec.columns) - len(r))) for r in rows], spec.schema)


@pytest.fixture(scope="module")
def broken(spark):
    return {
        "dim_movie": rows_of(spark, "dim_movie", [(1, None), (2, "B"), (3, "C"), (3, "C"), (4, "D")]),
        "dim_genre": rows_of(spark, "dim_genre", [(1, "Action"), (2, None)]),
        "dim_country": rows_of(spark, "dim_country", [("US",), ("fr",)]),
        "bridge_movie_genre": rows_of(spark, "bridge_movie_genre", [(1, 1), (1, 1), (2, 1), (2, 2), (3, 1), (3, 1), (3, 1), (9, 1)]),
        "bridge_movie_country": rows_of(spark, "bridge_movie_country", [(2, "US"), (2, "FR"), (4, None)]),
        "fact_movie_daily": rows_of(spark, "fact_movie_daily", [
            (D1, 2, Decimal(10), None, 5, LATE), (D1, 2, Decimal(99), None, 5, EARLY), (D1, 2, Decimal(99), None, 5, EARLY),
            (D2, 2, None, None, None, LATE), (D1, 1, Decimal(5), None, 5, LATE)]),
    }


def test_repair_removes_just_what_breaks_a_rule(spark, broken):
    repaired, removed = repair_tables(broken)
    got = {tuple(r) for r in removed.groupBy("table_name", "key_value", "reason").agg(F.sum("copies")).collect()}
    assert got == {
        ("dim_movie", "1", "not_null", 1), ("dim_movie", "3", "duplicate", 1), ("dim_genre", "2", "not_null", 1),
        ("bridge_movie_genre", "1|1", "orphan", 2), ("bridge_movie_genre", "2|2", "orphan", 1), ("bridge_movie_genre", "9|1", "orphan", 1),
        ("bridge_movie_genre", "3|1", "duplicate", 2), ("bridge_movie_country", "2|FR", "orphan", 1), ("bridge_movie_country", "4", "not_null", 1),
        ("fact_movie_daily", "2024-01-01|2", "duplicate", 2), ("fact_movie_daily", "2024-01-01|1", "orphan", 1)}
    assert sorted((r.date_id, r.popularity) for r in repaired["fact_movie_daily"].collect()) == [(D1, 10), (D2, None)]
    assert Q.check_not_null(repaired).filter("nulls > 0").isEmpty() and Q.check_primary_key(repaired).isEmpty()
    assert Q.check_foreign_key(repaired, D1).isEmpty()
    again, removed = repair_tables(repaired)
    assert removed.isEmpty() and all(again[n].count() == repaired[n].count() for n in repaired)


def test_repair_of_the_stored_tables_adds_up(spark, small_dir):
    listed = catalog.repair_warehouse(spark, small_dir)
    assert listed.count() == listed.select("table_name", "key_value").distinct().count() > 0
    repaired, _ = repair_tables(catalog.stored(spark, small_dir))
    for r in listed.groupBy("table_name").agg(F.sum("rows_removed").alias("n")).collect():
        assert catalog.table(spark, small_dir, r.table_name).count() - repaired[r.table_name].count() == r.n
    assert Q.check_primary_key(repaired).isEmpty() and Q.check_foreign_key(repaired, dt.date(2024, 12, 1)).isEmpty()


def test_deleted_members_take_their_links_and_used_days_stay(spark, broken):
    tables = broken | {"dim_date": rows_of(spark, "dim_date", [(D1,), (D2,), (dt.date(2024, 1, 9),)])}
    members = spark.createDataFrame([("dim_genre", "1"), ("dim_genre", "77"), ("dim_country", "FR"), ("dim_country", "US"), ("dim_country", "fr"),
                                     ("dim_date", "2024-01-02"), ("dim_date", "2024-01-09"), ("dim_date", "1999-01-01")], "table_name string, key_value string")
    reduced, outcomes = M.delete_members(tables, members)
    assert {tuple(r) for r in outcomes.collect()} == {
        ("dim_genre", "1", "deleted", 7), ("dim_genre", "77", "absent", 0), ("dim_country", "FR", "absent", 0),
        ("dim_country", "US", "deleted", 1), ("dim_country", "fr", "deleted", 0), ("dim_date", "2024-01-02", "refused", 0),
        ("dim_date", "2024-01-09", "deleted", 0), ("dim_date", "1999-01-01", "absent", 0)}
    left = {n: df.count() for n, df in reduced.items()}
    assert left == {"dim_movie": 5, "dim_genre": 1, "dim_country": 0, "bridge_movie_genre": 1, "bridge_movie_country": 2,
                    "fact_movie_daily": 5, "dim_date": 2}


def test_many_loads_leave_few_folders_and_every_row(spark):
    wh = init_warehouse(spark, scratch_path(spark, "test-warehouse"))
    for k in range(12):
        wh.publish(replace={"dim_genre": rows_of(spark, "dim_genre", [(k, "G")])},
                   append={"bridge_movie_genre": rows_of(spark, "bridge_movie_genre", [(k, k), (0, 0)])})
    before = sorted(tuple(r) for r in wh.table("bridge_movie_genre").collect())
    found = {r.table_name: r for r in wh.compact().collect()}
    assert tuple(found["bridge_movie_genre"])[1:] == (12, 1, 12, 0) and tuple(found["dim_genre"])[1:] == (1, 1, 11, 0)
    assert sorted(tuple(r) for r in wh.table("bridge_movie_genre").collect()) == before
    # A later run removes nothing that others have written.
    later = init_warehouse(spark, wh.root)
    later.publish(replace={"dim_genre": rows_of(spark, "dim_genre", [(1, "G")])})
    assert {r.table_name: (r.removed, r.left) for r in later.compact().collect()}["dim_genre"] == (0, 1)


def test_stored_columns_show_in_the_table_list(spark):
    root = scratch_path(spark, "test-snapshot")
    spark.sql("SELECT 1 AS genre_id, 'G' AS name, 2.5D AS weight").write.parquet(f"{root}/dim_genre.parquet")
    spark.sql("SELECT 'US' AS iso_3166_1").write.parquet(f"{root}/dim_country.parquet")
    columns = table_columns(init_warehouse(spark, scratch_path(spark, "test-warehouse"), snapshot_dir=root))
    assert [c[1:] for c in columns if c[0] == "dim_genre"] == [
        ("genre_id", "int", 1, True), ("name", "string", None, True), ("weight", "double", None, False)]
    assert [c[1] for c in columns if c[0] == "dim_country"] == ["iso_3166_1", "name", "continent"]


def test_a_load_writes_only_the_buckets_it_touches(spark, monkeypatch):
    from test_hand_worked import _pages, landed

    from reelhouse.plans import jobs as J

    monkeypatch.setattr("reelhouse.plans.warehouse.BUCKET_ROWS", 20)
    movies = [(k, f"M{k}") for k in range(200)]
    one = init_warehouse(spark, scratch_path(spark, "test-warehouse"))
    one.publish(replace={"dim_movie": rows_of(spark, "dim_movie", movies)})
    company = {"id": 4, "name": "Kestrel"}
    for run, ids in ((1, [3, 500]), (2, [3, 7])):
        docs = landed(spark, [{"id": k, "title": f"R{run}", "production_companies": [company]} for k in ids], run_id=run)
        before = dict(one.manifest.buckets.get("dim_movie", {}))
        assert J.apply_runs(one, docs, _pages(spark, run, ids), [run]) == {run: True}
        changed = {b for b, path in one.manifest.buckets["dim_movie"].items() if before.get(b) != path}
        assert 1 <= len(changed) <= 2 and len(one.manifest.paths["dim_movie"]) == 1
    assert one.manifest.bucket_counts == {"dim_movie": 10}
    got = {r.movie_id: r.title for r in one.table("dim_movie").collect()}
    assert got == dict(movies) | {3: "R2", 7: "R2", 500: "R1"} and one.table("dim_movie").count() == 201
    # The same after the buckets were written whole again.
    one.publish(replace={"dim_movie": one.table("dim_movie")})
    assert not one.manifest.buckets and one.table("dim_movie").count() == 201
