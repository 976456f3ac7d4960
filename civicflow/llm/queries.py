"""The operators over the stored tables; each takes ``(spark, root)`` like the reports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.decontamination import find_copies
from civicflow.llm.html_text import extract_text
from civicflow.llm.lm_scores import score_likeness
from civicflow.llm.ngram_join import near_copies
from civicflow.llm.packing import pack_documents
from civicflow.llm.quality import fit_quality, held_out, score_quality
from civicflow.llm.sharding import write_shards
from civicflow.llm.simhash import fingerprint_groups
from civicflow.llm.source_terms import source_divergence
from civicflow.llm.token_counts import count_tokens
from civicflow.llm.url_filter import Rule, judge_urls
from civicflow.llm.vector_clusters import cluster_vectors
from civicflow.llm.vector_search import top_k_vectors

URL_RULES = [
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
]
SHARD_BYTES = 32 * 1024 * 1024


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's tokens placed in sequences of 4096."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(_table(spark, root, "documents"), vocabulary)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, marking those over 1024 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(_table(spark, root, "documents"), vocabulary)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents, written to shards with at most 32 MiB of text in each."""
    docs = _table(spark, root, "documents").withColumn("n_bytes", F.octet_length("text"))
    return write_shards(docs, "doc_id", "n_bytes", SHARD_BYTES)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return top_k_vectors(_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, and by which rule."""
    return judge_urls(_table(spark, root, "pages"), URL_RULES)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(_table(spark, root, "pages"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, and whether its label was kept from learning."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    scores = score_quality(docs, fit_quality(docs, _table(spark, root, "labels")))
    return scores.select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")


def benchmark_copies(spark: SparkSession, root: str) -> DataFrame:
    """Passages of documents that copy a benchmark item."""
    return find_copies(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def document_likeness(spark: SparkSession, root: str) -> DataFrame:
    """How much every document resembles those labelled good and not toxic, by cross-entropy difference."""
    good = _table(spark, root, "labels").where("quality = 1 AND toxic = 0")
    return score_likeness(_table(spark, root, "documents"), good)


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that every document belongs to, and its number of links."""
    return near_copies(_table(spark, root, "documents"))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every 64-component vector around 16 centroids, after three rounds."""
    return cluster_vectors(_table(spark, root, "embeddings"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint, and the group of documents whose fingerprints are nearly alike."""
    return fingerprint_groups(_table(spark, root, "documents"))


def source_word_use(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language differ in the words they use, and which words stand out in each."""
    return source_divergence(_table(spark, root, "documents"))
