"""The operators applied to a folder of tables, one Parquet table per name.

Each function takes the session and the folder and returns one row per document
unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import (bpe, centroid_clusters, decontaminate, importance_sampling, line_dedup, mixing, near_dedup, quality_rules,
                           secret_scan, sharding, token_counts, toxicity)

SHARDS = 40
# Shares of each language in the tokens of a mixed corpus.
LANGUAGE_WEIGHTS = {"en": 0.60, "de": 0.16, "fr": 0.15, "es": 0.09}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text measurements and whether the line-first quality rules keep the document."""
    return quality_rules.assess(table(spark, folder, "documents"))


def drop_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and the checksum of each text without lines that many documents repeat.

    The index is built from nine tenths of the documents, and the others arrive later.
    """
    docs = table(spark, folder, "documents")
    arriving = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    index = line_dedup.LineIndex.build(docs.where(~arriving)).insert(docs.where(arriving))
    cleaned = line_dedup.drop_repeated_lines(docs, index)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores learned from four fifths of the labelled documents; the rest is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labelled = table(spark, folder, "labels").where(~held_out).select("doc_id", "toxic")
    return (toxicity.score_documents(table(spark, folder, "documents"), labelled)
            .select("doc_id", held_out.alias("held_out"), "score", "predicted", "evidence"))


def plan_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language share and sampling rate for the wanted language weights."""
    docs = table(spark, folder, "documents")
    return mixing.mixing_plan(docs, language_examples(spark, docs, folder), LANGUAGE_WEIGHTS)


def language_examples(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, domain): those of the documents that are labelled as good, with their language as the domain."""
    good = table(spark, folder, "labels").where("quality = 1").select("doc_id")
    return docs.select("doc_id", F.col("lang").alias("domain")).join(good, "doc_id", "left_semi")


def plan_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard, its slot there, and its shard once one more is appended."""
    return sharding.shard_plan(table(spark, folder, "documents"), SHARDS)


def count_line_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document, one row per line."""
    return token_counts.count_section_tokens(table(spark, folder, "documents"))


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near duplicates and whether it is the one that stays."""
    return near_dedup.near_duplicates(table(spark, folder, "documents"))


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in each document.

    Places are written as kind:start:end and joined by commas; ``base_sha256`` is the
    checksum of those that strong patterns found.
    """
    found = secret_scan.scan(table(spark, folder, "documents"))
    strong = F.filter("parts", lambda part: part.strong)

    def places(parts):
        return F.array_join(F.transform(parts, lambda p: F.concat_ws(":", p.kind, p.start, p.end)), ",")

    def count(kind: str):
        return F.size(F.filter(strong, lambda part: part.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(places(strong), 256).alias("base_sha256"), places(F.col("parts")).alias("spans"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and of which items."""
    found = decontaminate.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    items = F.coalesce("items", F.array().cast("array<long>"))
    listed = F.array_join(F.array_sort(F.transform(items, lambda item: item.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(listed, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def draw_benchmark_like(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's likeness to the benchmark texts, and its rank among those drawn by it."""
    drawn = importance_sampling.resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of each vector of ``embeddings``, and how tightly the clusters hold together."""
    found = centroid_clusters.cluster(table(spark, folder, "embeddings"))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of the documents, with checksums of the tokens and of the text read back from them."""
    encoded = bpe.decode(bpe.encode(table(spark, folder, "documents")))
    return encoded.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
