"""Toxicity by nearest labelled examples.

A document is a TF-IDF vector over word beginnings and whole words that labelled
toxic texts use more than others, plus one background weight for its length, so
that a single chance match in a long text counts little.  Its score is the
distance-weighted vote of the labelled examples with the highest cosine, and
those examples are the evidence.

What marks toxic texts is counted per distinct text: a group of near copies weighs as
much as one text, however many copies it has.  All features that pass the test are
used, so those of a frequent kind of text leave room for those of a rare one.

The examples are a bounded sample (``max_examples``), so the index has a fixed
largest size and is sent to every task.  Word statistics (document frequencies)
cover all documents.  The search is exact: examples lie in blocks, each block
keeps the largest weight of every feature in it, and blocks are read in falling
order of the score they could reach, until no unread one can matter.
"""

from __future__ import annotations

import pickle
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.near_dedup import near_duplicates
from reelhouse.llm.texts import text_bytes

WORDS = re.compile(r"[^\W\d_]+")
BEGINNINGS = (4, 5, 6, 7)
BACKGROUND = 2.0


@dataclass(frozen=True)
class Settings:
    """``max_examples`` bounds the labelled rows that the index is made from.
    ``chance`` is that of choosing any feature at all if none marks toxic texts; the
    chi-square that a feature needs follows from it and the number of features tested.
    ``neighbours`` examples vote, with all that tie with the last of them."""

    max_examples: int = 12_000
    chance: float = 0.05
    neighbours: int = 25
    block: int = 128


def features(text: bytes | None) -> tuple[Counter, int]:
    """How often each word and word beginning occurs, and the number of words."""
    words = Counter(WORDS.findall((text or b"").decode().lower()))
    found: Counter = Counter()
    for word, n in words.items():
        found[word + "$"] += n
        for size in BEGINNINGS:
            if len(word) >= size:
                found[word[:size]] += n
    return found, sum(words.values())


def known_features(text: bytes | None, vocabulary: dict[str, int]) -> tuple[dict[int, int], int]:
    """As ``features``, for the features of the vocabulary alone, by their number."""
    words = Counter(WORDS.findall((text or b"").decode().lower()))
    found: dict[int, int] = {}
    for word, n in words.items():
        for part in (word + "$", word[:4], word[:5], word[:6], word[:7]):
            at = vocabulary.get(part)
            if at is not None and (part[-1] == "$" or len(part) <= len(word)):
                found[at] = found.get(at, 0) + n
    return found, sum(words.values())


def vector(counts: dict[int, int], n_words: int, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The unit TF-IDF vector: feature numbers, the last being the background, and weights."""
    at = np.array(sorted(counts), np.int64)
    weights = (1 + np.log([counts[k] for k in at])) * idf[at] if len(at) else np.zeros(0)
    weights = np.append(weights, BACKGROUND * (1 + np.log1p(n_words)))
    return np.append(at, len(idf)), weights / np.sqrt((weights**2).sum())


@dataclass
class ExampleIndex:
    """Inverted lists of the labelled examples, with the largest weight per block.

    Examples with equal vectors are one entry, with their number and the number of
    toxic ones among them.
    """

    vocabulary: dict[str, int]
    idf: np.ndarray
    settings: Settings
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    sizes: np.ndarray = field(default_factory=lambda: np.zeros(0))
    toxic: np.ndarray = field(default_factory=lambda: np.zeros(0))
    lists: dict = field(default_factory=dict)
    largest: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))

    @classmethod
    def of(cls, vocabulary: dict[str, int], idf: np.ndarray, settings: Settings,
           examples: list[tuple[int, dict[int, int], int, int]]) -> ExampleIndex:
        """``examples``: (doc_id, feature counts, words, toxic)."""
        merged: dict[tuple, list] = {}
        for doc_id, counts, n_words, toxic in examples:
            at, weights = vector(counts, n_words, idf)
            entry = merged.setdefault((tuple(at), tuple(np.round(weights, 6))), [doc_id, 0, 0])
            entry[0] = min(entry[0], doc_id)
            entry[1] += 1
            entry[2] += toxic
        made = cls(vocabulary, idf, settings)
        ordered = sorted(merged.items())  # entries with the same features lie together, which tightens the bounds
        made.ids = np.array([v[0] for _, v in ordered], np.int64)
        made.sizes = np.array([v[1] for _, v in ordered], float)
        made.toxic = np.array([v[2] for _, v in ordered], float)
        blocks = -(-len(ordered) // settings.block)
        made.largest = np.zeros((len(idf) + 1, blocks))
        lists: dict[tuple[int, int], list] = {}
        for entry, ((at, weights), _) in enumerate(ordered):
            block = entry // settings.block
            for feature, weight in zip(at, weights):
                lists.setdefault((feature, block), []).append((entry % settings.block, weight))
                made.largest[feature, block] = max(made.largest[feature, block], weight)
        made.lists = {k: (np.array([x[0] for x in v]), np.array([x[1] for x in v])) for k, v in lists.items()}
        return made

    def nearest(self, at: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entries and cosines of the nearest examples, with all ties of the last one."""
        reach = weights @ self.largest[at]
        entries, cosines, cut = np.zeros(0, np.int64), np.zeros(0), -1.0
        for block in np.argsort(-reach, kind="stable"):
            if reach[block] < cut - 1e-9:
                break
            first = block * self.settings.block
            scores = np.zeros(min(self.settings.block, len(self.ids) - first))
            for feature, weight in zip(at, weights):
                if (found := self.lists.get((feature, block))) is not None:
                    scores[found[0]] += weight * found[1]
            entries = np.concatenate([entries, np.arange(first, first + len(scores))])
            cosines = np.concatenate([cosines, scores])
            order = np.lexsort((entries, -cosines))
            entries, cosines = entries[order], cosines[order]
            enough = np.searchsorted(np.cumsum(self.sizes[entries]), self.settings.neighbours)
            if enough < len(entries):
                cut = cosines[enough]
                near = cosines >= cut - 1e-9
                entries, cosines = entries[near], cosines[near]
        return entries, cosines

    def score(self, counts: dict[int, int], n_words: int) -> tuple[float, list[int]]:
        """The toxic share of the vote, and the ids of the five nearest examples."""
        if not len(self.ids):
            return 0.0, []
        entries, cosines = self.nearest(*vector(counts, n_words, self.idf))
        votes = self.sizes[entries] / (1.02 - cosines)
        share = (votes * self.toxic[entries] / self.sizes[entries]).sum() / votes.sum()
        return float(min(1.0, max(0.0, share))), self.ids[entries[:5]].tolist()


def text_weights(examples: DataFrame) -> DataFrame:
    """(doc_id, weight): the examples of each group of near copies weigh 1 together, as do those without words."""
    groups = (near_duplicates(examples).select("doc_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).alias("copies"))
              .checkpoint())
    sizes = groups.groupBy(F.col("copies").alias("sized")).agg((1 / F.count(F.lit(1))).alias("weight"))
    return groups.join(F.broadcast(sizes), F.col("copies").eqNullSafe(F.col("sized"))).select("doc_id", "weight")


def choose_features(examples: DataFrame, settings: Settings) -> list[str]:
    """The features that mark toxic examples, by chi-square against the others."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[int, Counter] = {0: Counter(), 1: Counter()}
            for text, toxic, weight in zip(text_bytes(batch.column(0)), *(batch.column(k).to_pylist() for k in (1, 2))):
                for feature in features(text)[0]:
                    seen[toxic][feature] += weight
            every = list(seen[0].keys() | seen[1].keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(every, pa.string()), *(pa.array([seen[k][x] for x in every], pa.float64()) for k in (0, 1))],
                ["feature", "clean", "toxic"])

    if examples.select("toxic").distinct().count() < 2:
        return []
    weighted = examples.join(F.broadcast(text_weights(examples)), "doc_id").select("text", "toxic", "weight").checkpoint()
    totals = weighted.agg(F.sum(F.col("weight") * (1 - F.col("toxic"))).alias("clean"),
                          F.sum(F.col("weight") * F.col("toxic")).alias("toxic")).first()
    n = totals.clean + totals.toxic
    share = (F.col("clean") + F.col("toxic")) / n
    apart = F.col("toxic") / totals.toxic - F.col("clean") / totals.clean
    chi2 = apart * apart / (share * (1 - share) + 1e-9) * (totals.clean * totals.toxic / n)
    tested = (weighted.mapInArrow(rows, "feature string, clean double, toxic double")
              .groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).checkpoint())
    least = NormalDist().inv_cdf(1 - settings.chance / max(1, tested.count())) ** 2
    return sorted(row.feature for row in tested.where(apart > 0).where(chi2 > least).select("feature").collect())


def counted(docs: DataFrame, vocabulary: dict[str, int]) -> DataFrame:
    """Per document: doc_id, numbers and counts of its known features, and its words."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [known_features(text, vocabulary) for text in text_bytes(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([list(x) for x, _ in found], pa.list_(pa.int32())),
                 pa.array([list(x.values()) for x, _ in found], pa.list_(pa.int32())),
                 pa.array([n for _, n in found], pa.int64())], ["doc_id", "found", "counts", "n_words"])

    return docs.select("doc_id", "text").mapInArrow(rows, "doc_id long, found array<int>, counts array<int>, n_words long")


def score_documents(docs: DataFrame, labelled: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """One row per document row: doc_id, score, predicted, evidence.

    ``labelled`` has doc_id and toxic (0 or 1) for some of the documents; rows with
    another or no label are ignored.  Of these, up to ``max_examples``, chosen by a
    hash of the id, become the examples.  ``evidence`` lists the nearest ones.  A
    null or empty text is scored as a text without words.  Without examples of
    both kinds every score is 0.
    """
    ids = (labelled.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id")
           .agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(settings.max_examples))
    examples = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").dropDuplicates(["doc_id"]).checkpoint()
    vocabulary = {name: at for at, name in enumerate(choose_features(examples, settings))}
    # The documents' feature counts are small beside the texts; kept, they save a second reading of those.
    known = counted(docs, vocabulary).checkpoint()
    seen = known.select(F.explode("found").alias("found")).groupBy("found").count().collect()
    total = known.count()
    idf = np.full(len(vocabulary), 1 + np.log(1 + total))
    for row in seen:
        idf[row.found] = 1 + np.log((1 + total) / (1 + row["count"]))
    rows = known.join(F.broadcast(ids), "doc_id").dropDuplicates(["doc_id"]).collect() if vocabulary else []
    made = ExampleIndex.of(vocabulary, idf, settings, [(r.doc_id, dict(zip(r.found, r.counts)), r.n_words, r.toxic) for r in rows])
    # Pickled with its class, as executors need not have this package.
    sent = docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(made))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = pickle.loads(sent.value)
        wordless = index.score({}, 0)  # without features only the background is left, and all such vectors are equal
        for batch in batches:
            found = []
            for at, counts, n_words in zip(*(batch.column(k).to_pylist() for k in (1, 2, 3))):
                found.append(index.score(dict(zip(at, counts)), n_words) if at else wordless)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x for x, _ in found], pa.float64()),
                 pa.array([int(x >= 0.5) for x, _ in found], pa.int32()),
                 pa.array([x for _, x in found], pa.list_(pa.int64()))], ["doc_id", "score", "predicted", "evidence"])

    return known.mapInArrow(scored, "doc_id long, score double, predicted int, evidence array<long>")
