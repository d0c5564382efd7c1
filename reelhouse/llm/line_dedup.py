"""Reversible removal of lines that repeat across documents.

A ``LineIndex`` is kept as three tables:

* ``references``: one row per line key and document holding it.
* ``counts``: for each key, how many documents hold it and the largest id among
  them.  These are exact and decide what is removed.
* ``filters``: one cuckoo filter per shard, holding the keys that any document
  holds.

When documents arrive, the filters tell which of their keys are surely new;
only the others are looked up in the exact tables.  Deleting documents takes
their references away, lowers the counts, and removes keys that no document
holds any more from the filters, which leaves the index as if they had never
come.  Every change writes a new version next to the old one, so a stopped job
leaves the index as it was.

A line's key is the line without white space at its ends and with A-Z in lower
case.  Keys are grouped with partial counts before any shuffle, so a line found
in a third of all documents is no larger than another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.cuckoo import CuckooFilter
from reelhouse.llm.texts import WHITE_SPACE, code_points, text_bytes
from reelhouse.session import scratch_path

MIN_CHARS = 40
MIN_DOCS = 5
KEYS_PER_SHARD = 100_000


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """The 128-bit key of a line, or None for a line too short to judge."""
    line = line.strip(WHITE_SPACE)
    if len(line) < min_chars or code_points(line) < min_chars:
        return None
    return xxhash.xxh3_128_digest(line.lower())


def line_references(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """The distinct (line_key, doc_id) pairs of the documents."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, at = [], []
            for row, text in enumerate(text_bytes(batch.column(1))):
                found = {line_key(line, min_chars) for line in (text or b"").split(b"\n")} - {None}
                keys += sorted(found)
                at += [row] * len(found)
            ids = batch.column(0).take(pa.array(at, pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), ids], ["line_key", "doc_id"])

    known = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    return known.mapInArrow(rows, "line_key binary, doc_id long").distinct()


def _short(keys: pd.Series) -> np.ndarray:
    """The first 64 bits of each key, which the filters work on."""
    return np.frombuffer(b"".join(key[:8] for key in keys), np.int64)


class LineIndex:
    """One written version of the index."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")

    @property
    def references(self) -> DataFrame:
        return self._table("references", "line_key binary, doc_id long")

    @property
    def counts(self) -> DataFrame:
        return self._table("counts", "line_key binary, n_docs long, last_doc long")

    @property
    def filters(self) -> DataFrame:
        return self._table("filters", "shard int, shards int, filter binary")

    @classmethod
    def build(cls, docs: DataFrame, min_chars: int = MIN_CHARS) -> LineIndex:
        """An index of these documents."""
        made = cls(docs.sparkSession, scratch_path(docs.sparkSession, "line-index"))
        line_references(docs, min_chars).write.parquet(f"{made.path}/references")
        _counted(made.references).write.parquet(f"{made.path}/counts")
        _new_filters(made.counts).write.parquet(f"{made.path}/filters")
        return made

    def _by_shard(self, keys: DataFrame) -> DataFrame:
        """The keys with their shard; the number of shards is one small value read back."""
        found = self.filters.select("shards").first()
        return _sharded(keys, found.shards if found else 1)

    def maybe_known(self, keys: DataFrame) -> DataFrame:
        """Of distinct keys, those that the filters may hold; the others are surely absent."""
        def probe(keys: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
            known = np.zeros(len(keys), bool)
            for data in filters["filter"]:
                known |= CuckooFilter.from_bytes(data).contains(_short(keys["line_key"]))
            return keys.loc[known, ["line_key"]]

        return (self._by_shard(keys).groupBy("shard").cogroup(self.filters.groupBy("shard"))
                .applyInPandas(probe, "line_key binary"))

    def insert(self, docs: DataFrame, min_chars: int = MIN_CHARS) -> LineIndex:
        """A version that also holds these documents.

        Lines of documents that the index holds already change nothing.
        """
        made = LineIndex(self.spark, scratch_path(self.spark, "line-index"))
        line_references(docs, min_chars).write.parquet(f"{made.path}/arrived")
        arrived = made._table("arrived", "line_key binary, doc_id long")
        maybe = self.maybe_known(arrived.select("line_key").distinct())
        maybe.write.parquet(f"{made.path}/maybe_known")
        maybe = made._table("maybe_known", "line_key binary")
        held = self.references.join(maybe, "line_key", "left_semi")
        arrived.join(held, ["line_key", "doc_id"], "left_anti").write.parquet(f"{made.path}/fresh")
        fresh = made._table("fresh", "line_key binary, doc_id long")
        self.references.unionByName(fresh).write.parquet(f"{made.path}/references")
        # Keys that the filters call new are counted by themselves; only the others are merged.
        merged = (self.counts.join(maybe, "line_key", "left_semi").unionByName(_counted(fresh.join(maybe, "line_key", "left_semi")))
                  .groupBy("line_key").agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc")))
        (self.counts.join(maybe, "line_key", "left_anti").unionByName(merged)
         .unionByName(_counted(fresh.join(maybe, "line_key", "left_anti"))).write.parquet(f"{made.path}/counts"))
        first_seen = fresh.select("line_key").distinct().join(
            self.counts.join(maybe, "line_key", "left_semi"), "line_key", "left_anti")
        self._write_filters(made, first_seen, CuckooFilter.add)
        return made

    def delete(self, doc_ids: DataFrame) -> LineIndex:
        """A version without the documents whose ``doc_id`` is listed.

        Only the counts of lines that they held are made anew.
        """
        made = LineIndex(self.spark, scratch_path(self.spark, "line-index"))
        ids = doc_ids.select("doc_id").distinct()
        self.references.join(ids, "doc_id", "left_anti").select("line_key", "doc_id") \
            .write.parquet(f"{made.path}/references")
        touched = self.references.join(ids, "doc_id", "left_semi").select("line_key").distinct()
        touched.write.parquet(f"{made.path}/touched")
        touched = made._table("touched", "line_key binary")
        (self.counts.join(touched, "line_key", "left_anti")
         .unionByName(_counted(made.references.join(touched, "line_key", "left_semi")))
         .write.parquet(f"{made.path}/counts"))
        self._write_filters(made, touched.join(made.counts, "line_key", "left_anti"), CuckooFilter.remove)
        return made

    def _write_filters(self, made: LineIndex, keys: DataFrame, change) -> None:
        """Applies a change to the filters of the keys' shards.

        A filter that has no room left comes back without data; then all are
        built anew from the exact counts, with as many shards as those need.
        """
        def apply(keys: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
            if not len(filters):
                return pd.DataFrame({"shard": keys["shard"][:1], "shards": 0, "filter": None})
            held = CuckooFilter.from_bytes(filters["filter"][0])
            fits = change(held, _short(keys["line_key"])) if len(keys) else True
            return filters.assign(filter=[held.to_bytes() if fits else None])

        schema = "shard int, shards int, filter binary"
        (self._by_shard(keys).groupBy("shard").cogroup(self.filters.groupBy("shard"))
         .applyInPandas(apply, schema).write.parquet(f"{made.path}/changed_filters"))
        changed = made._table("changed_filters", schema)
        full = changed.where(F.col("filter").isNull()).limit(1).count()
        (_new_filters(made.counts) if full else changed).write.parquet(f"{made.path}/filters")


def _counted(references: DataFrame) -> DataFrame:
    return references.groupBy("line_key").agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("last_doc"))


def _sharded(keys: DataFrame, shards: int) -> DataFrame:
    return keys.withColumn("shard", F.pmod(F.xxhash64("line_key"), F.lit(shards)).cast("int"))


def _new_filters(counts: DataFrame) -> DataFrame:
    """Filters of all counted keys, about ``KEYS_PER_SHARD`` to a shard."""
    shards = counts.count() // KEYS_PER_SHARD + 1

    def build(keys: pd.DataFrame) -> pd.DataFrame:
        data = CuckooFilter.of(_short(keys["line_key"])).to_bytes()
        return pd.DataFrame({"shard": keys["shard"][:1], "shards": shards, "filter": [data]})

    return (_sharded(counts.select("line_key"), shards).groupBy("shard")
            .applyInPandas(build, "shard int, shards int, filter binary"))


def drop_repeated_lines(docs: DataFrame, index: LineIndex, min_docs: int = MIN_DOCS,
                        min_chars: int = MIN_CHARS) -> DataFrame:
    """The documents without lines that at least ``min_docs`` indexed documents hold.

    Such a line stays in the document with the largest id among its holders.
    Returns doc_id, n_lines (before), n_dropped and the remaining ``text``, one
    row per input row.  A null text counts as an empty one, which is one empty
    line; rows with a null id keep all lines.
    """
    repeated = index.counts.where(F.col("n_docs") >= min_docs)
    marks = (index.references.join(repeated, "line_key").where(F.col("doc_id") != F.col("last_doc"))
             .groupBy("doc_id").agg(F.collect_list("line_key").alias("marked")))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, drops, texts = [], [], []
            for text, marked in zip(text_bytes(batch.column(1)), batch.column(2).to_pylist()):
                lines = (text or b"").split(b"\n")
                gone = set(marked or ())
                left = [line for line in lines if line_key(line, min_chars) not in gone] if gone else lines
                totals.append(len(lines))
                drops.append(len(lines) - len(left))
                texts.append(b"\n".join(left))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(totals, pa.int64()), pa.array(drops, pa.int64()),
                 pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_lines", "n_dropped", "text"])

    return (docs.select("doc_id", "text").join(marks, "doc_id", "left")
            .mapInArrow(rows, "doc_id long, n_lines long, n_dropped long, text string"))
