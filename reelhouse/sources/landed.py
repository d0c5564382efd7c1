"""Landed detail responses: de-duplication, decoding and per-request outcomes.

``movie_docs`` holds one row per delivery of one request attempt.  A delivery
can arrive twice (same ``fetch_id``); every job here counts it once.  Bodies
are parsed once, on the JVM, and each listed field is checked in its own place, so
an undecodable or wrongly typed body is flagged, not fatal.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.schemas import DOCUMENT_FIELDS, MOVIE_DOCS_COLUMNS

# Columns of a decoded document, as the decoded table lists them.
DOCUMENT_COLUMNS = ["doc_id"] + [f.name for f in DOCUMENT_FIELDS[1:]]


def dedup_deliveries(movie_docs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``fetch_id``: repeated deliveries of an attempt are identical copies.

    ``columns`` narrows the rows before the shuffle, so that jobs which do not
    need the body never move it.
    """
    cols = list(columns) if columns else list(MOVIE_DOCS_COLUMNS)
    if "fetch_id" not in cols:
        cols = ["fetch_id"] + cols
    return movie_docs.select(*cols).dropDuplicates(["fetch_id"])


def _as_parsed(kind: T.DataType) -> T.DataType:
    """The type to parse a field into.

    Reading a text or decimal field would accept other JSON types, so these
    arrive as variants, which keep the type that the body gave.
    """
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_as_parsed(kind.elementType))
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _as_parsed(f.dataType)) for f in kind])
    return T.VariantType() if isinstance(kind, (T.StringType, T.DecimalType)) else kind


def _well_typed(value: Column, kind: T.DataType) -> Column:
    """Whether a parsed value and all listed fields within it have their JSON types; NULL always has."""
    if isinstance(kind, T.ArrayType):
        return F.coalesce(F.forall(value, lambda e: _well_typed(e, kind.elementType)), F.lit(True))
    if isinstance(kind, T.StructType):
        checked = [f for f in kind if _as_parsed(f.dataType) != f.dataType]
        return reduce(lambda a, b: a & b, [_well_typed(value[f.name], f.dataType) for f in checked])
    types = "VOID|STRING" if isinstance(kind, T.StringType) else r"VOID|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\)"
    return F.coalesce(F.schema_of_variant(value).rlike(f"^({types})$"), F.lit(True))


def _typed(value: Column, kind: T.DataType) -> Column:
    """A well-typed parsed value in the field's own type."""
    if _as_parsed(kind) == kind:
        return value
    if isinstance(kind, T.ArrayType):
        return F.transform(value, lambda e: _typed(e, kind.elementType))
    if isinstance(kind, T.StructType):
        return F.when(value.isNotNull(), F.struct(*[_typed(value[f.name], f.dataType).alias(f.name) for f in kind]))
    return F.try_variant_get(value, "$", kind.simpleString())


def decode_bodies(deliveries: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decodes the bodies of status-200 deliveries into typed documents.

    Fields bind by name; missing fields and JSON nulls are NULL; unknown fields
    are ignored at any depth, whatever their names and types.  ``corrupt`` is true,
    with every field NULL, when the body is absent, is not one JSON object, or gives
    a listed field the wrong JSON type.  Whole-number fields take JSON numbers written
    without a fraction only, so 95.0 is a wrong runtime.  ``keep`` lists delivery
    columns carried alongside.  Repeated deliveries are not removed here.
    """
    keep = list(keep or ["fetch_id", "run_id", "requested_id"])
    document = T.StructType(DOCUMENT_FIELDS)
    # Within a list, text after the object is an error or a second element.
    schema = T.StructType([T.StructField("documents", T.ArrayType(_as_parsed(document))), T.StructField("unparsed", T.StringType())])
    listed = F.concat(F.lit('{"documents":['), "body", F.lit("]}"))
    strict = {"columnNameOfCorruptRecord": "unparsed", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    ok = deliveries.filter(F.col("http_status") == 200).select(*keep, F.from_json(listed, schema, strict).alias("_parsed"))
    doc = F.get("_parsed.documents", F.lit(0))
    valid = (F.col("_parsed.unparsed").isNull() & (F.size("_parsed.documents") == 1) & doc.isNotNull() & _well_typed(doc, document))
    fields = [F.when(F.col("_valid"), _typed(F.col("_doc")[f.name], f.dataType)).alias("doc_id" if f.name == "id" else f.name)
              for f in DOCUMENT_FIELDS]
    return (ok.select(*keep, doc.alias("_doc"), F.coalesce(valid, F.lit(False)).alias("_valid"))
            .select(*keep, *fields, (~F.col("_valid")).alias("corrupt")))


def parse_documents(movie_docs: DataFrame) -> DataFrame:
    """Each distinct status-200 delivery decoded into the typed movie document.

    Bodies are decoded before repeated deliveries are dropped: copies decode
    alike, and the shuffle that drops them then moves the typed fields only,
    not the raw text (overviews and other unread fields).
    """
    return decode_bodies(movie_docs).dropDuplicates(["fetch_id"])


def documents(movie_docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The usable (non-corrupt) decoded documents, one per delivery, with the delivery
    columns in ``keep``."""
    keep = list(keep or ["fetch_id", "run_id", "run_started_at", "snapshot_date", "fetched_at"])
    decoded = decode_bodies(movie_docs, keep).dropDuplicates(["fetch_id"])
    # Filtering after the de-duplication keeps the filter from being pushed
    # below the decoding projection, which would decode every body twice.
    return decoded.filter(~F.col("corrupt")).drop("corrupt")


def _latest_ok(status: Column, fetched_at: Column, fetch_id: Column) -> Column:
    """Aggregate: the (fetched_at, fetch_id) of the newest status-200 attempt."""
    return F.max(F.when(status == 200, F.struct(fetched_at.alias("fetched_at"), fetch_id.alias("fetch_id"))))


def fetch_details(movie_docs: DataFrame) -> DataFrame:
    """Each requested lookup of each run resolved to its outcome after retries.

    ``attempts`` counts distinct attempts; ``ok_fetch_id`` names the newest
    status-200 attempt, NULL when none succeeded.
    """
    deliveries = dedup_deliveries(movie_docs, ["fetch_id", "run_id", "requested_id", "fetched_at", "http_status"])
    out = deliveries.groupBy("run_id", "requested_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        _latest_ok(F.col("http_status"), F.col("fetched_at"), F.col("fetch_id")).alias("_ok"),
    )
    return out.select(
        "run_id", "requested_id", "attempts",
        F.col("_ok.fetch_id").alias("ok_fetch_id"),
        F.col("_ok.fetch_id").isNotNull().alias("succeeded"),
    )


def request_outcomes(movie_docs: DataFrame, decoded: DataFrame | None = None) -> DataFrame:
    """Per (run_id, requested_id): attempts, the chosen status-200 attempt, whether its
    body decodes, and the error of the last attempt.

    ``decoded`` may pass already decoded deliveries (``fetch_id``, ``corrupt``)
    so that a caller decoding the bodies anyway does it once.
    """
    deliveries = dedup_deliveries(
        movie_docs, ["fetch_id", "run_id", "requested_id", "attempt", "fetched_at", "http_status", "error"])
    per_request = deliveries.groupBy("run_id", "requested_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        _latest_ok(F.col("http_status"), F.col("fetched_at"), F.col("fetch_id")).alias("_ok"),
        F.max(F.struct(F.col("attempt"), F.col("fetch_id"), F.col("error"))).alias("_last"),
    )
    chosen = per_request.select(
        "run_id", "requested_id", "attempts",
        F.col("_ok.fetch_id").alias("ok_fetch_id"),
        F.col("_last.error").alias("last_error"),
    )
    if decoded is None:
        decoded = parse_documents(movie_docs)
    flags = decoded.select(F.col("fetch_id").alias("ok_fetch_id"), "corrupt")
    return chosen.join(flags, "ok_fetch_id", "left")


def skip_failed_records(movie_docs: DataFrame) -> DataFrame:
    """The rejects: requests without a usable document, with the reason.

    ``fetch_failed`` when no attempt returned 200; ``undecodable`` when the
    newest status-200 body is not a correctly typed JSON object.
    """
    outcomes = request_outcomes(movie_docs)
    reason = F.when(F.col("ok_fetch_id").isNull(), F.lit("fetch_failed")).when(
        F.col("corrupt"), F.lit("undecodable"))
    return (outcomes.withColumn("reason", reason)
            .filter(F.col("reason").isNotNull())
            .select("run_id", "requested_id", "reason", "attempts", "last_error"))
