"""Profile of the landed bodies: every field that the movie API sends, listed by the loads or not.

Bodies are parsed in Arrow batches in Python, because an object may repeat a name (its
last value counts), which Spark's own variant parser refuses.  Only each body's distinct
paths are shuffled, never the body.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_documents(movie_docs: DataFrame) -> DataFrame:
    """One row per path and JSON type of the status-200 bodies: how many bodies have it, and its first and last day.

    ``$`` is the whole body, ``.name`` a field and ``[]`` the elements of an array.  A
    body that is NULL, not JSON, or nested too deeply for the parser counts as ``$``
    with the type ``invalid``.  Repeated deliveries count once.
    """
    def refuse(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    kinds = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}

    def shape(body: str | None) -> list[dict[str, str]]:
        try:
            # Numbers are not converted, as only their type matters and they can have any length.
            value = json.loads(body or "", parse_int=lambda digits: 0.0, parse_float=lambda digits: 0.0, parse_constant=refuse)
        except (ValueError, RecursionError):
            return [{"path": "$", "json_type": "invalid"}]
        found, waiting = set(), [("$", value)]
        while waiting:
            path, value = waiting.pop()
            found.add((path, kinds[type(value)]))
            if isinstance(value, dict):
                waiting.extend((f"{path}.{name}", inner) for name, inner in value.items())
            elif isinstance(value, list):
                waiting.extend((f"{path}[]", inner) for inner in value)
        # Half of a surrogate pair can be escaped in JSON but not stored as text.
        return [{"path": path.encode("utf-8", "replace").decode(), "json_type": kind} for path, kind in sorted(found)]

    def shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("path", pa.string()), ("json_type", pa.string())]))
        for batch in batches:
            found = pa.array([shape(body.as_py()) for body in batch.column("body")], kind)
            yield pa.RecordBatch.from_arrays([batch.column("fetch_id"), batch.column("snapshot_date"), found],
                                             ["fetch_id", "snapshot_date", "fields"])

    bodies = movie_docs.filter("http_status = 200").select("fetch_id", "snapshot_date", "body")
    fields = bodies.mapInArrow(shapes, "fetch_id bigint, snapshot_date date, fields array<struct<path: string, json_type: string>>")
    return (fields.dropDuplicates(["fetch_id"]).select("snapshot_date", F.inline(F.array_distinct("fields")))
            .groupBy("path", "json_type").agg(F.count(F.lit(1)).alias("n_documents"), F.min("snapshot_date").alias("first_date"),
                                              F.max("snapshot_date").alias("last_date")))
