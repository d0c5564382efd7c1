"""Importance sampling, clustering and byte-pair encoding against plain versions.

All texts and vectors are made up for the tests.
"""

import os
import random

import numpy as np
import plain
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from reelhouse.llm import bpe, centroid_clusters, importance_sampling

DRAW = random.Random(11)
WORDS = ["".join(DRAW.choices("abcdeéß'1", k=DRAW.randint(1, 6))) for _ in range(300)]


def prose(n, seed):
    draw = random.Random(seed)
    return "".join(draw.choice(WORDS) + draw.choice([" ", " ", " ", ", ", ".\n", " -- "]) for _ in range(n))


TEXTS = {
    0: None, 1: "", 2: "One", 3: "?! \n", 4: prose(20_000, 4), 5: "one\ttwo,THREE", 6: "a " * 19, 7: "a " * 20,
    8: "É é   <|endoftext|>x <|ENDOFTEXT|> don't I'LL \x00\x85 日本 🎉!! ½ " + "l" * 3001, 9: "İI ΑΣ é ́x",
    **{k: prose(60, k) for k in range(10, 60)}, **{k: prose(60, "copy") for k in range(60, 70)},
}


@pytest.fixture(scope="module")
def docs(spark):
    # The last three columns clash with result columns.
    rows = [(k, t, "x", 1, "y") for k, t in TEXTS.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, id int, tokens string").repartition(5)


def test_drawn_documents_equal_those_of_a_plain_calculation(docs, spark):
    target = [prose(40, 12), prose(30, 13).upper(), None]
    rows = importance_sampling.resample(docs, spark.createDataFrame([(t, 1) for t in target], "text string, doc_id int")).collect()
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in rows} == plain.resampled(TEXTS, target)
    assert sum(r["rank"] is not None for r in rows) == 15


def test_resampling_odd_tables(docs, spark):
    nothing = docs.limit(0)
    assert importance_sampling.resample(nothing, docs).count() == 0
    untargeted = importance_sampling.resample(docs, nothing).collect()
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in untargeted} == plain.resampled(TEXTS, [])
    odd = spark.createDataFrame([(None, prose(50, 1)), (None, prose(50, 1)), (3, prose(50, 1)), (3, prose(50, 1))], "doc_id long, text string")
    assert sorted(r["rank"] or 0 for r in importance_sampling.resample(odd, docs).collect()) == [0, 0, 0, 1]


def test_longer_runs_of_words():
    found = importance_sampling.features(b"A b, c", importance_sampling.run_pattern(3), 3)
    assert [len(runs) for runs in found] == [3, 2, 1]
    assert found[2][0] == importance_sampling.crc32(b"a b c") and found[1][1] == importance_sampling.crc32(b"b c")


def vectors(n, seed, size=8):
    draw = np.random.default_rng(seed)
    middles = draw.normal(size=(12, size))
    return {k: (middles[k % 12] + draw.normal(size=size) * (0.02 if k % 3 else 0.6)).astype(np.float32).tolist() for k in range(n)}


@pytest.mark.parametrize("clusters, rounds", [(9, 5), (25, 3), (1, 2), (2, 4)])
def test_clusters_equal_those_of_full_comparison(spark, clusters, rounds):
    given = vectors(400, clusters) | {1000 + k: [0.0] * 8 for k in range(60)}  # many copies of one vector, with ties
    settings = centroid_clusters.Settings(clusters=clusters, size=8, rounds=rounds)
    table = spark.createDataFrame([(k, v, "x", 0.5) for k, v in given.items()], "vec_id long, embedding array<float>, cluster string, distance double")
    rows = centroid_clusters.cluster(table.repartition(4), settings=settings).collect()
    want, centroids = plain.clustered(given, clusters, rounds)
    assert {r.vec_id: (r.cluster, r.distance) for r in rows} == want
    assert all(r.centroid == centroids[r.cluster] for r in rows)
    assert {r.inertia for r in rows} == {sum(d for _, d in want.values())}
    assert all(r.cluster_inertia == sum(d for c, d in want.values() if c == r.cluster) for r in rows)


def test_unusable_vectors_are_left_out(spark):
    odd = [(1, [1.0, 2.0]), (2, None), (3, [1.0]), (4, [1.0, None]), (5, [1.0, float("nan")]), (6, [float("inf"), 1.0]), (7, [1e30, 1.0]),
           (None, [1.0, 2.5]), (1, [1.0, 2.0])]
    table = spark.createDataFrame(odd, "vec_id long, embedding array<double>")
    settings = centroid_clusters.Settings(size=2)
    rows = centroid_clusters.cluster(table, settings=settings).collect()
    assert sorted((r.vec_id or 0, r.distance) for r in rows) == [(0, 0), (1, 0), (1, 0)]
    assert centroid_clusters.cluster(table.limit(0), settings=settings).count() == 0


def test_tokens_equal_the_librarys(docs):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    library.no_truncation()
    library.no_padding()
    rows = {r.doc_id: (r.tokens, r.decoded) for r in bpe.decode(bpe.encode(docs)).collect()}
    want = {k: library.encode(t or "", add_special_tokens=False).ids for k, t in TEXTS.items()}
    assert rows == {k: (ids, library.decode(ids, skip_special_tokens=False)) for k, ids in want.items()}
    assert bpe.decode(bpe.encode(docs.limit(0))).count() == 0


def test_decoding_odd_tokens(spark):
    rows = spark.createDataFrame([(1, None), (2, []), (3, [49407, 10**9, -1, 49407])], "doc_id int, tokens array<int>")
    assert [r.decoded for r in bpe.decode(rows).orderBy("doc_id").collect()] == ["", "", "<|endoftext|> <|endoftext|>"]


def test_a_word_is_merged_once_whatever_stands_around_it(monkeypatch):
    encoder, merged = bpe.Encoder(bpe.read_vocabulary(None, bpe.VOCABULARY)), []
    merge = encoder.merge
    monkeypatch.setattr(encoder, "merge", lambda words: merged.extend(words) or merge(words))
    first, second = (encoder.encode(pa.array([text])).to_pylist()[0] for text in ("tree, (Tree)", "tree! \xe9tude tree"))
    assert merged.count("tree") == 1 and first[0] == first[3] == second[0] == second[-1]


def test_texts_are_grouped_by_size(monkeypatch):
    monkeypatch.setattr(bpe, "TOGETHER", 10)
    assert list(bpe.groups(pa.array(["", "a" * 9, "b" * 30, None, "c"]))) == [(0, 2), (2, 4), (4, 5)]
    assert list(bpe.groups(pa.array([], pa.string()))) == []


def test_a_large_batch_is_read_back_in_parts(monkeypatch):
    monkeypatch.setattr(bpe, "TOGETHER", 10)
    tokens = pa.array([[0], [1, 0], [1, 1, 1, 9], None, [], [2, -1, 0]], pa.list_(pa.int32()))
    parts = [part.to_pylist() for part in bpe.read_in_groups([tokens, tokens.slice(5)], pa.array(["a", "b", None]))]
    assert parts == [["a"], ["b a"], ["b b b", "", ""], ["a"], ["a"]]
