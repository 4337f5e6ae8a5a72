"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is written and read back as
the next stage's documents. All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.llm import mixing, packing, queries, suffix_dedup, toxicity
from closingbell.llm.common import read, small
from closingbell.llm.minhash_dedup import near_duplicates
from closingbell.sources.tables import stage

# Balanced languages, with each document used once at least: the smaller languages are repeated.
MIXTURE = mixing.Mixture(queries.MIXTURE.weights, budget=None, max_epochs=4)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    model = toxicity.learn(docs, read(spark, tables_dir, "labels"))
    return toxicity.score(docs, model).where("toxicity < 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its runs of five words."""
    extra = stage(near_duplicates(docs).where("not kept").select("doc_id"), "dropped-duplicates")
    return docs.join(small(extra), "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of 200 bytes that occur more than once; characters cut in two go whole."""
    cut = suffix_dedup.remove_repeats(docs, as_text=True)
    text = F.when(F.col("text").isNotNull(), F.col("kept"))
    return cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of the mixture, once per epoch they are part of."""
    return mixing.mix(docs, MIXTURE).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents with their places in the training sequences."""
    return packing.pack_documents(docs, queries.tokenizer_path(), queries.END_OF_TEXT, queries.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``tables_dir``."""
    docs = read(spark, tables_dir, "documents")
    for name, step in STAGES[:-1]:
        docs = stage(step(spark, docs, tables_dir), f"pipeline-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, tables_dir)
