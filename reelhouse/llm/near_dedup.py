"""Near-duplicate groups of documents by their shared word sequences.

A document's set holds the hashes of its distinct five-word shingles.  Its
sketch is the ``SKETCH`` smallest of them, so one hash function serves for all
documents, and two documents that share much of their sets share much of their
sketches.

1. Documents with equal sets are one class, which its smallest id stands for.
2. Inverted lists of the sketch values bring classes together.  A class stands
   only in the lists of its rarest values: two sketches that share at least the
   fraction ``MIN_OVERLAP`` of their values meet in one of these, and values of
   widely shared passages are left out.
3. Pairs from the lists are filtered by the similarity that the sketch of their
   union estimates, and the rest confirmed on the full sets.
4. Confirmed links are joined into components.

A list does not give out all its pairs.  First each member is paired with a few
hubs of its list only, which joins large groups of near copies.  Only members that
are still in different components after that are compared with each other, in
long lists block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.components import components
from reelhouse.llm.tables import written
from reelhouse.llm.texts import text_bytes

WORDS = 5
SIMILARITY = 0.75
SKETCH = 32
MIN_OVERLAP = 0.28
SHORT = 64
BLOCK = 768
# Odd multipliers that give each place in a shingle its own share of the hash.
PLACES = np.random.default_rng(5).integers(1, 2**63, 16, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: bytes | None, size: int = WORDS) -> np.ndarray:
    """The sorted distinct hashes (63 bits) of a text's shingles.

    A text of fewer words has its whole word sequence as one shingle; one without
    words has none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, np.int64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    windows = np.full(len(words) - size + 1, size, np.uint64)
    for place in range(size):
        windows += hashes[place:place + len(windows)] * PLACES[place]
    windows = (windows ^ (windows >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique((windows ^ (windows >> np.uint64(32))) >> np.uint64(1)).astype(np.int64)


def sketches(docs: DataFrame) -> DataFrame:
    """Per document row: doc_id, n_shingles, set_key (equal for equal sets, null for empty ones) and sketch."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text) for text in text_bytes(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                 pa.array([s[:SKETCH] for s in sets], pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_key", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(
        rows, "doc_id long, n_shingles long, set_key binary, sketch array<long>")


def inverted_lists(classes: DataFrame) -> DataFrame:
    """(value, id, n_shingles): each class in the lists of its rarest shared sketch values."""
    values = classes.select("id", "n_shingles", F.size("sketch").alias("held"), F.explode("sketch").alias("value"))
    shared = values.groupBy("value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    listed = (values.join(shared, "value").groupBy("id", "n_shingles", "held")
              .agg(F.sort_array(F.collect_list(F.struct("n", "value"))).alias("values")))
    # Values that no other class has are the rarest and take their places without a list.
    places = F.col("held") - F.floor(F.col("held") * MIN_OVERLAP) - (F.col("held") - F.size("values"))
    return (listed.where(places > 0).select("id", "n_shingles", F.explode(F.slice("values", 1, places.cast("int"))).alias("v"))
            .select(F.col("v.value").alias("value"), "id", "n_shingles"))


def likely_similar(a: Column, b: Column) -> Column:
    """Whether the sketch of the union lets two sets be as similar as asked, with six standard errors' room."""
    union = F.slice(F.array_sort(F.array_union(a, b)), 1, SKETCH)
    share = F.size(F.array_intersect(F.array_intersect(a, b), union)) / F.size(union)
    return share >= SIMILARITY - 6 * F.sqrt(SIMILARITY * (1 - SIMILARITY) / F.size(union))


def confirmed(pairs: DataFrame, classes: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    def side(table: DataFrame, name: str, column: str) -> DataFrame:
        return table.select(F.col("id").alias(name), F.col(column).alias(f"{column}_{name}"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: tuple[int | None, np.ndarray] = (None, np.zeros(0, np.int64))
        for batch in batches:
            linked = []
            for a, text_a, text_b in zip(batch.column(0).to_pylist(), *map(text_bytes, batch.columns[2:])):
                if a != kept[0]:  # pairs of one hub follow each other
                    kept = (a, shingle_set(text_a))
                other = shingle_set(text_b)
                common = len(np.intersect1d(kept[1], other, assume_unique=True))
                linked.append(100 * common >= 100 * SIMILARITY * (len(kept[1]) + len(other) - common))
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))

    likely = (pairs.join(side(classes, "b", "sketch"), "b").join(side(classes, "a", "sketch"), "a")
              .where(likely_similar(F.col("sketch_a"), F.col("sketch_b"))).select("a", "b"))
    return (likely.join(side(texts, "b", "text"), "b").join(side(texts, "a", "text"), "a")
            .select("a", "b", "text_a", "text_b").mapInArrow(rows, "a long, b long"))


def hub_pairs(lists: DataFrame, hubs: int = 4) -> DataFrame:
    """Each member with up to ``hubs`` members of its list, from other components than its own."""
    order = [F.min(F.struct(F.xxhash64("id", F.lit(k)), "id", "component")) for k in range(hubs)]
    chosen = lists.groupBy("value").agg(F.array_distinct(F.array(*order)).alias("hubs"))
    return (lists.join(chosen, "value").select("id", "component", F.explode("hubs").alias("hub"))
            .where("component <> hub.component")
            .select(F.least("id", "hub.id").alias("a"), F.greatest("id", "hub.id").alias("b")).distinct())


def short_list_pairs(lists: DataFrame) -> DataFrame:
    """All pairs of a list that lie in different components and whose sizes allow the similarity."""
    a, b = lists.alias("x"), lists.alias("y")
    return (a.join(b, F.expr("x.value = y.value and x.component < y.component"))
            .where(F.expr(f"least(x.n_shingles, y.n_shingles) >= {SIMILARITY} * greatest(x.n_shingles, y.n_shingles)"))
            .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct())


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many hashes each two of the sets share, from products of their incidence matrix."""
    values, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.cumsum(times > 1) - 1
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    keep = times[column] > 1
    row, column = row[keep], shared[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(shared[-1]) + 1, 4096):
        part = slice(*np.searchsorted(column, [first, first + 4096]))
        incidence = np.zeros((len(sets), 4096), np.float32)
        incidence[row[part], column[part] - first] = 1
        common += incidence @ incidence.T
    return common


def long_list_links(lists: DataFrame, texts: DataFrame) -> DataFrame:
    """Confirmed links (a, b) that join the components of long lists.

    A list is cut into blocks of ``BLOCK`` members, and each two blocks are compared
    by one task on their full sets.  Of the links found, as many are returned as the
    components need to hang together, so a list never gives out all its pairs.
    """
    sizes = lists.groupBy("value").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    cut = (lists.join(sizes, "value").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")))
           .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
           .select("value", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "id", "component"))

    def links(members: pd.DataFrame) -> pd.DataFrame:
        ids, groups = members["id"].to_numpy(), members["component"].tolist()
        found = []
        if len(set(groups)) > 1:
            sets = [shingle_set(text) for text in members["text"]]
            lengths = np.array([len(s) for s in sets])
            common = common_counts(sets)
            linked = 100 * common >= 100 * SIMILARITY * (lengths[:, None] + lengths - common)
            root = {group: group for group in groups}

            def top(group: int) -> int:
                while root[group] != group:
                    group = root[group]
                return group

            for i, j in zip(*np.nonzero(np.triu(linked, 1))):
                one, two = top(groups[i]), top(groups[j])
                if one != two:
                    root[max(one, two)] = min(one, two)
                    found.append((min(ids[i], ids[j]), max(ids[i], ids[j])))
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    binary = texts.select("id", F.col("text").cast("binary").alias("text"))
    return cut.join(binary, "id").groupBy("value", "low", "high").applyInPandas(links, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document row: doc_id, n_shingles, component_id and kept.

    Documents are linked if their shingle sets have a Jaccard similarity of at least
    ``SIMILARITY``; ``component_id`` is the smallest id that a document reaches over
    links, its own included, and the document with that id is the one kept.  A null
    text, or one without words, is linked with nothing.  Rows with a null id are
    kept and have no component; rows with one id get the verdict of that id.

    Sketches choose the pairs to compare, so a link can be missed: at a similarity of
    exactly ``SIMILARITY`` with a chance of about 3 in 100 million, and less above it.
    """
    known = written(sketches(docs), "sketches")
    classes = written(known.where("set_key is not null and doc_id is not null").groupBy("set_key")
                      .agg(F.min(F.struct("doc_id", "n_shingles", "sketch")).alias("first"))
                      .select("set_key", F.col("first.doc_id").alias("id"), "first.n_shingles", "first.sketch"), "classes")
    lists = written(inverted_lists(classes), "lists")
    texts = written(docs.select(F.col("doc_id").alias("id"), "text")
                    .join(lists.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"]), "texts")
    alone = lists.withColumn("component", F.col("id"))
    links = written(confirmed(hub_pairs(alone), classes, texts), "links")
    joined = (lists.join(components(links), F.col("id") == F.col("node"), "left")
              .select("value", "id", "n_shingles", F.coalesce("component", "id").alias("component")))
    spread = joined.groupBy("value").agg(F.count(F.lit(1)).alias("n"), F.min("component").alias("low"),
                                         F.max("component").alias("high")).where("low < high")
    rest = written(joined.join(spread, "value").drop("low", "high"), "open-lists")
    links = (links.unionByName(written(confirmed(short_list_pairs(rest.where(F.col("n") <= SHORT)), classes, texts), "links"))
             .unionByName(written(long_list_links(rest.where(F.col("n") > SHORT), texts), "links")))
    reached = components(links).withColumnRenamed("node", "id")
    groups = classes.join(reached, "id", "left").select("set_key", F.coalesce("component", "id").alias("component_id"))
    return (known.drop("sketch").join(groups, "set_key", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without near duplicates of another kept one, in the columns given."""
    gone = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)
