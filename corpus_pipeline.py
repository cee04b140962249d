"""Make training data of a table of documents, in stages.

Each stage is a function of ``(spark, docs, folder)`` that returns a DataFrame. It is
written as Parquet and read again as the next stage's documents, so a stage that
fails can start from the last one's files. ``folder`` holds the tables beside the
documents, such as labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentgrid.llm import byte_bpe, jobs, language_spans, mixing, simhash, toxicity
from rentgrid.session import stored

TOXIC_FROM = 0.5


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents with a language; texts that are null or have no letter go."""
    model = language_spans.learn(docs)
    return docs.where(language_spans.language(docs["text"], model)["lang"] != language_spans.UNKNOWN)


def not_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose toxicity score is below one half."""
    model = toxicity.learn(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(toxicity.toxicity(docs["text"], model) < TOXIC_FROM)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return simhash.keep_one(docs)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents so that each source has its share of words; some repeat, some go."""
    return mixing.take(docs)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its exact text."""
    vocabulary = byte_bpe.read_vocabulary(spark, jobs.vocabulary_path())
    rows = docs.select("doc_id", byte_bpe.encode_exactly(docs["text"], vocabulary).alias("found"))
    return rows.selectExpr("doc_id", "found.ids", "size(found.ids) AS n_tokens", "found.exact")


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near duplicates", one_of_each),
    ("mix", mixed),
    ("tokens", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; files go to the shared working folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "corpus-" + name.replace(" ", "-"))
    return docs
