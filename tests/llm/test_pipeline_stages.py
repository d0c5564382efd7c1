"""The stages from raw documents to a training corpus, on rows with null and shared ids.

All texts and labels are made up for the test.
"""

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

DRAW = random.Random(21)
WORDS = {lang: ["".join(DRAW.choices(letters, k=DRAW.randint(3, 8))) for _ in range(400)] for lang, letters in
         (("en", "abcdefgh"), ("de", "ijklmnoß"), ("fr", "pqrstuvé"), ("es", "wxyzabñó"))}


def prose(n, lang, seed):
    return " ".join(random.Random(f"{lang}{seed}").choices(WORDS[lang], k=n))


PASSAGE = prose(30, "en", "item")
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(k, prose(120, lang, k), lang) for k, lang in enumerate(sorted(WORDS) * 30)]
    rows += [(200, prose(120, "en", "copy"), "en"), (201, prose(120, "en", "copy") + " end", "en"), (202, None, None), (203, "short", "en")]
    rows += [(None, prose(90, "en", 1) + " " + PASSAGE, "en"), (0, prose(90, "en", 2) + " " + PASSAGE, "en")]  # leaks with a null and a shared id
    spark.createDataFrame([(k, t, lang, "s", len(t or "")) for k, t, lang in rows], COLUMNS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(k, k % 10 // 9 ^ 1, 0) for k in range(120)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_takes_out_what_it_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    clean = stages["quality rules"](spark, docs, folder)
    assert clean.columns == docs.columns and {r.doc_id for r in docs.collect()} - {r.doc_id for r in clean.collect()} == {202, 203}
    apart = stages["near duplicates"](spark, clean, folder)
    assert apart.columns == docs.columns and {r.doc_id for r in clean.collect()} - {r.doc_id for r in apart.collect()} == {201}
    unleaked = stages["benchmark decontamination"](spark, apart, folder)
    left = [(r.doc_id, r.text) for r in unleaked.collect()]
    assert not any(PASSAGE in text for _, text in left) and len(left) == apart.count() - 2
    assert (0, prose(120, "de", 0)) in left  # it shares its id with a leaked row
    mixed = stages["mixing"](spark, unleaked, folder)
    assert mixed.columns == docs.columns and 0 < mixed.count() <= len(left)
    sharded = stages["sharding"](spark, mixed, folder).collect()
    assert len(sharded) == mixed.count() and all(0 <= r.shard < 40 for r in sharded)


def test_the_whole_run_and_an_empty_table(spark, folder, tmp_path):
    assert corpus_pipeline.run(spark, folder).count() > 0
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    spark.createDataFrame([], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
