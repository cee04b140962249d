"""Corpus jobs over one data folder: each applies an operator to a whole table.

Models that are checked on held-out rows learn from the other documents: a document
is held out where the CRC-32 of its id, written as text, is divisible by five.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentgrid.llm import (
    bit_sliced,
    byte_bpe,
    edit_fingerprints,
    host_reputation,
    language_spans,
    license_scan,
    mixing,
    simhash,
    source_divergence,
    toxicity,
    wrappers,
)

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
QUERY_IDS_DIVISIBLE_BY = 50
# Host, beginning of the path, verdict.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
TOP = 5


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def vocabulary_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return f"{folder or os.environ['TOKENIZER_DIR']}/{VOCABULARY_FILE}"


def edit_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and their likeness to an edited copy and to another text."""
    return edit_fingerprints.edit_report(_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.selectExpr("doc_id", "lower(lpad(hex(fp), 16, '0')) AS fingerprint", "component_id")


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses named or quoted in every document, and where."""
    docs = _table(spark, folder, "documents")
    return docs.select("doc_id", license_scan.licenses(docs["text"]).alias("found")).select("doc_id", "found.*")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest integer inner product with every fiftieth vector."""
    vectors = bit_sliced.integer_vectors(_table(spark, folder, "embeddings"))
    queries = vectors.where(F.col("vec_id") % QUERY_IDS_DIVISIBLE_BY == 0)
    return bit_sliced.top_k(bit_sliced.build_index(vectors), queries, TOP)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    return mixing.mix(_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from documents that are not held out."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = toxicity.learn(docs.where(~held_out()), labels.where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity.toxicity(docs["text"], model).alias("score"))
    return scored.selectExpr("*", "if(score >= 0.5, 1, 0) AS predicted")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of what they decode to."""
    vocabulary = byte_bpe.read_vocabulary(spark, vocabulary_path())
    docs = _table(spark, folder, "documents")
    encoded = docs.select("doc_id", byte_bpe.encode(docs["text"], vocabulary).alias("ids"))
    return encoded.select("doc_id", "ids", byte_bpe.decode(F.col("ids"), vocabulary).alias("decoded")).selectExpr(
        "doc_id", "cast(size(ids) as long) AS n_tokens", "sha2(array_join(ids, ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from documents that are not held out."""
    docs = _table(spark, folder, "documents")
    model = language_spans.learn(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"),
                        language_spans.language(docs["text"], model).alias("found"))
    return found.selectExpr("doc_id", "held_out", "found.lang AS lang_pred", "found.score AS score",
                            "size(found.spans) AS n_spans")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every stored web page."""
    return wrappers.main_texts(_table(spark, folder, "pages")).selectExpr("*", "cast(length(text) as long) AS n_chars")


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How much the sources of each language differ, and the terms that set each source apart."""
    return source_divergence.source_divergence(_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the URL of every stored web page is allowed, by rule or by its host's reputation."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return host_reputation.judge_urls(_table(spark, folder, "pages"), rules)
