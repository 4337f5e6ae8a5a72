"""The training-data operators applied to whole tables, each as a function of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.llm import centroid_clusters, language_id, mixing, packing, page_template, sharding, suffix_dedup, toxicity, whitening
from closingbell.llm.common import held_out, read
from closingbell.llm.minhash_dedup import NearDuplicates, near_duplicates
from closingbell.llm.projection_dedup import near_vectors
from closingbell.llm.projection_search import nearest
from closingbell.llm.threshold_search import greatest_products

SHARDS = 16
SEQUENCE_TOKENS = 4096
END_OF_TEXT = 2
# English lowered and the smaller languages raised; a document can be used up to four times.
MIXTURE = mixing.Mixture(weights={"lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}}, budget=1.0, max_epochs=4)


def tokenizer_path(folder: str | None = None) -> str:
    """The word-level BPE vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def extract_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every web page."""
    return page_template.extract(read(spark, tables_dir, "pages"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place among 16 equal shards, and among 17 once one is added."""
    tree = sharding.even_tree(SHARDS)
    placed = sharding.shard_documents(read(spark, tables_dir, "documents"), tree, sharding.add_shard(tree))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled four fifths."""
    docs = read(spark, tables_dir, "documents")
    found = language_id.identify(docs.select("doc_id", "text"), language_id.learn(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth, among all others."""
    vectors = read(spark, tables_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def link_near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of vectors with a cosine of at least 0.95."""
    return near_vectors(read(spark, tables_dir, "embeddings"), similarity=0.95)


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labelled four fifths."""
    docs = read(spark, tables_dir, "documents")
    model = toxicity.learn(docs, read(spark, tables_dir, "labels"))
    scored = toxicity.score(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    )


def link_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs."""
    return near_duplicates(read(spark, tables_dir, "documents"), NearDuplicates(words=2, percent=80))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of a training mixture with balanced languages, once per epoch they are part of."""
    return mixing.mix(read(spark, tables_dir, "documents"), MIXTURE)


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once passages of 200 bytes that occur twice are gone."""
    cut = suffix_dedup.remove_repeats(read(spark, tables_dir, "documents").select("doc_id", "text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cut.select(
        "doc_id",
        size.alias("n_bytes"),
        (size - F.octet_length("kept")).alias("n_removed"),
        F.col("removed_runs").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of 4096 tokens."""
    return packing.pack_documents(read(spark, tables_dir, "documents"), tokenizer_path(), END_OF_TEXT, SEQUENCE_TOKENS)


def whiten_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to 32 whitened components of every vector, one row each."""
    vectors = read(spark, tables_dir, "embeddings")
    fitted = whitening.fit(vectors, components=32, scale=64)
    error = whitening.identity_error(vectors, fitted)
    explained = F.array(*map(F.lit, fitted.explained)).cast("array<double>")
    return whitening.whiten(vectors, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("_at", "whitened")).select(
        "vec_id",
        (F.col("_at") + 1).alias("component"),
        F.lit(fitted.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),  # null where 64 bits do not hold it
        "whitened",
        F.get(explained, F.col("_at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def cluster_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every vector of 64 components, around one of 8 centroids."""
    found = centroid_clusters.cluster(read(spark, tables_dir, "embeddings"), dimensions=64, k=8, rounds=10, scale=1024, seed=3)
    text = F.array_join(F.transform("centroid", lambda c: c.cast("string")), ",")
    return found.withColumn("centroid_sha256", F.sha2(text, 256)).drop("centroid")


def greatest_inner_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten vectors of greatest inner product with every hundredth, among all others."""
    vectors = read(spark, tables_dir, "embeddings")
    return greatest_products(vectors, vectors.where("vec_id % 100 = 0"), k=10, scale=1024)
