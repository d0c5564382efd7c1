"""Draws documents that resemble a target text collection, by importance weights.

Each text is described by its runs of one to ``longest`` consecutive words, hashed
into a fixed number of buckets.  A bucket's gain is the logarithm of how much more
often the target uses it than the documents do; a document's weight is the mean
gain of its features.  Adding Gumbel noise, fixed by the document's id, and taking
the highest scores draws without replacement in proportion to the weights.

Every text is scanned once: separators collapse to single spaces, and one
overlapped search yields the spans of all runs that begin at each word.  The
buckets found are kept in a table, from which both the counts over all documents
and the weights are made.

Words are runs of ASCII letters and digits and of all non-ASCII characters, with
A-Z in lower case.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.tables import written
from reelhouse.llm.texts import text_bytes

SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
FOLDED = bytes.maketrans(SEPARATORS + string.ascii_uppercase.encode(),
                         b" " * len(SEPARATORS) + string.ascii_lowercase.encode())


@dataclass(frozen=True)
class Settings:
    """``percent`` of the documents with at least ``min_words`` words are drawn."""

    longest: int = 2
    buckets: int = 10_000
    min_words: int = 20
    percent: int = 25
    seed: int = 7


def run_pattern(longest: int) -> regex.Pattern:
    """Matches the border before each word; group 1 is the longest run that begins
    there, and each further group is one word shorter."""
    runs = "([^ ]++)"
    for _ in range(longest - 1):
        runs = f"({runs}(?: [^ ]++)?)"
    return regex.compile(f" (?={runs})".encode())


def features(text: bytes, pattern: regex.Pattern, longest: int) -> list[np.ndarray]:
    """CRC-32 of every run of words in the text: one array for each length, from 1."""
    spaced = b" " + b" ".join(text.translate(FOLDED).split())
    found = map(itemgetter(*range(longest, 0, -1)), pattern.finditer(spaced, overlapped=True))
    runs = np.fromiter(map(crc32, chain.from_iterable(found) if longest > 1 else found), np.uint32).reshape(-1, longest)
    # At the end of the text a run is cut short, and so is a repeat of a shorter one.
    return [runs[:max(0, len(runs) - size), size] for size in range(longest)]


def scan(texts: DataFrame, settings: Settings) -> DataFrame:
    """(the id column, n_words, n_features, buckets) for a table of an id and a text."""
    kind = np.min_scalar_type(settings.buckets - 1)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern = run_pattern(settings.longest)
        for batch in batches:
            found = [features(text or b"", pattern, settings.longest) for text in text_bytes(batch.column(1))]
            every = [np.concatenate(runs) for runs in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(runs[0]) for runs in found], pa.int64()), pa.array(map(len, every), pa.int64()),
                 pa.array([(runs % settings.buckets).astype(kind).tobytes() for runs in every], pa.binary())],
                ["id", "n_words", "n_features", "buckets"])

    name, id_type = texts.columns[0], texts.schema[0].dataType.simpleString()
    return (texts.mapInArrow(rows, f"id {id_type}, n_words long, n_features long, buckets binary")
            .withColumnRenamed("id", name))


def bucket_counts(scanned: DataFrame, settings: Settings) -> np.ndarray:
    """How many features of all rows fall into each bucket; the result has a fixed size."""
    kind = np.min_scalar_type(settings.buckets - 1)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(settings.buckets, np.int64)
        for batch in batches:
            for buckets in batch.column(0).to_pylist():
                total += np.bincount(np.frombuffer(buckets, kind), minlength=settings.buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(settings.buckets, np.int64)
    for row in scanned.select("buckets").mapInArrow(rows, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed shares, rounded down."""
    whole, wanted = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * whole / ((s + 1.0) * wanted)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def weigh(scanned: DataFrame, gains: np.ndarray) -> DataFrame:
    """(doc_id, n_words, n_features, weight): the mean gain of each document's features, rounded down."""
    kind = np.min_scalar_type(len(gains) - 1)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(buckets, kind) for buckets in batch.column(3).to_pylist()]
            weights = [int(gains[buckets].sum()) // len(buckets) if len(buckets) else 0 for buckets in found]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(weights, pa.int64())],
                                             ["doc_id", "n_words", "n_features", "weight"])

    id_type = scanned.schema["doc_id"].dataType.simpleString()
    return scanned.mapInArrow(rows, f"doc_id {id_type}, n_words long, n_features long, weight long")


def ranked(scored: DataFrame) -> DataFrame:
    """Adds ``rank``: 1 for the highest score, ties to the smaller id.

    Rows are dealt out by ranges of the score, so no task sorts them all; the sizes
    of the ranges before give each range its first rank.
    """
    order = [F.col("score").desc(), F.col("doc_id").asc()]
    parts = written(scored.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "ranges")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = parts.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = F.row_number().over(Window.partitionBy("part").orderBy(*order))
    return (parts.withColumn("place", within).join(F.broadcast(first), "part")
            .withColumn("rank", (F.col("first") + F.col("place")).cast("long")).drop("part", "first", "place"))


def resample(docs: DataFrame, target: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """One row per document row: doc_id, n_words, n_features, weight, score and rank.

    ``target`` has the texts to resemble.  ``rank`` counts the drawn documents from 1
    and is null for the others.  Null and empty texts have no features, weight 0 and
    are never drawn.  A null id draws noise like the id ``null``; repeated rows each
    take part.  An empty target or an empty document table is allowed.  Texts are
    scanned whole, however long, and other columns are not read.
    """
    scanned = written(scan(docs.select("doc_id", "text"), settings), "features")
    gains = bucket_gains(bucket_counts(scanned, settings),
                         bucket_counts(scan(target.select(F.lit(0).alias("doc_id"), "text"), settings), settings))
    name = F.concat(F.lit(f"{settings.seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("null")))
    draw = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    scored = written(weigh(scanned, gains).withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(draw)))), "scores")
    able = F.col("n_words") >= settings.min_words
    most = scored.where(able).count() * settings.percent // 100
    drawn = ranked(scored.where(able)).withColumn("rank", F.when(F.col("rank") <= most, F.col("rank")))
    return drawn.unionByName(scored.where(~able).withColumn("rank", F.lit(None).cast("long")))
