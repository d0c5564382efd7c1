"""The profile of landed bodies on made-up documents, valid and broken."""

import datetime as dt

from reelhouse.plans import catalog
from reelhouse.sources.profile import profile_documents

SCHEMA = "fetch_id long, snapshot_date date, http_status int, body string"


def profile(spark, bodies):
    rows = [(k, dt.date(2025, 1, 1 + k), 200, body) for k, body in enumerate(bodies)]
    given = spark.createDataFrame(rows + rows[:1] + [(99, dt.date(2025, 2, 1), 404, "{}")], SCHEMA)
    return {(r.path, r.json_type): (r.n_documents, r.first_date.day, r.last_date.day) for r in profile_documents(given).collect()}


def test_paths_types_and_days(spark):
    assert profile(spark, ['{"a":[1,"x",2]}', '{"a":[], "b":{"c d":null}}', '{"b":1, "b":true}']) == {
        ("$", "object"): (3, 1, 3), ("$.a", "array"): (2, 1, 2), ("$.a[]", "number"): (1, 1, 1), ("$.a[]", "string"): (1, 1, 1),
        ("$.b", "object"): (1, 2, 2), ("$.b.c d", "null"): (1, 2, 2), ("$.b", "boolean"): (1, 3, 3)}


def test_odd_bodies(spark):
    bodies = [None, "", '{"a":', "[NaN]", '{"a":1} x', "9" * 5000, r'{"\ud800": 1e999}', '"text"']
    assert profile(spark, bodies) == {("$", "invalid"): (5, 1, 5), ("$", "number"): (1, 6, 6), ("$", "object"): (1, 7, 7),
                                      ("$.?", "number"): (1, 7, 7), ("$", "string"): (1, 8, 8)}


def test_every_body_has_one_root(spark, small_dir):
    roots = catalog.profile_documents(spark, small_dir).filter("path = '$'").agg({"n_documents": "sum"}).first()[0]
    docs = catalog.table(spark, small_dir, "movie_docs")
    assert roots == docs.filter("http_status = 200").select("fetch_id").distinct().count()
