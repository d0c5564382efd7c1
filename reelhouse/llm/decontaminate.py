"""Benchmark passages in documents, found by an exact set join on rare words.

Benchmark items are cut into windows of ``WINDOW`` consecutive words (an item of
fewer words is one window).  A document that contains a window contains its rarest
word, so only that word is joined: the window's prefix in an order by how often
the documents use each word.  The word's place in the window then fixes where the
window would begin; it must fit into the text, and the words there must be equal.

Words are runs of ASCII letters and digits and of all non-ASCII characters, with
A-Z in lower case.  Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.tables import written
from reelhouse.llm.texts import ascii_lower

WINDOW = 10
GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CASED_GAPS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Windows are sent to every task up to this number, some tens of MB; more are joined by a shuffle.
MOST_SENT = 200_000


def words(text: Column) -> Column:
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), GAPS), "")


def benchmark_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """(window, items): the distinct windows with the ids of the items that have them."""
    items = benchmark.select("item_id", words(F.col("text")).alias("words")).where("size(words) > 0")
    length = F.least(F.size("words"), F.lit(size))
    return (items.select("item_id", "words", length.alias("n"), F.explode(F.sequence(F.lit(1), F.size("words") - length + 1)).alias("at"))
            .groupBy(F.slice("words", F.col("at"), F.col("n")).alias("window"))
            .agg(F.collect_set("item_id").alias("items")))


def rarest_words(docs: DataFrame, windows: DataFrame, sent: bool) -> DataFrame:
    """(word, place, window, items): each window with its rarest word and that word's place, from 0."""
    used = windows.select(F.explode("window").alias("word")).distinct()
    counts = (docs.select(F.explode(words(F.col("text"))).alias("word"))
              .join(F.broadcast(used) if sent else used, "word").groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    placed = windows.select("window", "items", F.posexplode("window").alias("place", "word"))
    ranked = placed.join(counts, "word", "left").groupBy("window").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)), "word", "place")).alias("rarest"), F.first("items").alias("items"))
    return ranked.select("rarest.word", "rarest.place", "window", "items")


def find_leaks(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """One row per document row: doc_id, n_words, n_hit and ``items``.

    ``n_hit`` counts the words that lie in any occurrence of a benchmark window, and
    ``items`` lists the benchmark items whose windows occur.  Null and empty texts
    have no words; items without words occur nowhere.  Repeated rows each get the
    same result.
    """
    windows = written(benchmark_windows(benchmark, size), "windows")
    sent = windows.count() <= MOST_SENT
    prefixes = written(rarest_words(docs, windows, sent), "prefixes")
    # An id and a checksum name a text, so rows that wrongly share an id stay apart.
    text_key = F.xxhash64("text").alias("text_key")
    spread = (docs.select("doc_id", text_key, words(F.col("text")).alias("around"))
              .select("doc_id", "text_key", "around", F.posexplode("around").alias("at", "word"))
              .withColumn("shift", F.lit(0)))
    if not sent:  # rows that are shuffled carry the words around their own, not the whole text
        shift = F.greatest(F.col("at") - (size - 1), F.lit(0))
        spread = spread.withColumn("shift", shift).withColumn("around", F.slice("around", F.col("shift") + 1, 2 * size - 1))
    begin, length = F.col("at") - F.col("place"), F.size("window")
    inside = begin - F.col("shift")
    found = (spread.join(F.broadcast(prefixes) if sent else prefixes, "word")
             .where((begin >= 0) & (inside + length <= F.size("around")))
             .where(F.slice("around", inside + 1, length) == F.col("window"))
             .groupBy("doc_id", "text_key")
             .agg(F.collect_set(F.struct(begin.alias("first"), (begin + length - 1).alias("last"))).alias("spans"),
                  F.collect_set("items").alias("items"))
             .select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), F.array_distinct(F.flatten("items")).alias("items"),
                     F.size(F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s.first, s.last))))).alias("n_hit")))
    n_words = F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), CASED_GAPS), ""))
    return (docs.select("doc_id", text_key, n_words.cast("long").alias("n_words"))
            .join(found, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")), "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), "items"))


def drop_leaked(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark window occurs, in the columns given.

    Each row is judged by its own text, also where ids are null or shared.
    """
    text_key = F.xxhash64("text")
    keyed = docs.select(F.struct("doc_id", text_key.alias("text_key")).alias("doc_id"), "text")
    leaked = find_leaks(keyed, benchmark).where("n_hit > 0").select(
        F.col("doc_id.doc_id").alias("leaked_id"), F.col("doc_id.text_key").alias("leaked_key")).distinct()
    same = docs["doc_id"].eqNullSafe(leaked["leaked_id"]) & (text_key == leaked["leaked_key"])
    return docs.join(leaked, same, "left_anti")
