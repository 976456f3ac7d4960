"""From raw documents to training sequences, stage by stage.

Bad documents go first, then near copies, then documents that copy benchmark
items; the rest is packed into sequences. Each stage reads what the one before
it has written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from civicflow.llm.decontamination import find_copies
from civicflow.llm.ngram_join import drop_near_copies
from civicflow.llm.packing import pack_documents
from civicflow.llm.quality import fit_quality, score_quality
from civicflow.llm.storage import stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return score_quality(docs, fit_quality(docs, labels)).where("predicted = 1").select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return drop_near_copies(docs).select(*docs.columns)


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that hold a benchmark item or an edited copy of one."""
    copies = find_copies(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(copies, docs["doc_id"].eqNullSafe(copies["doc_id"]), "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places the tokens of all documents in sequences of 4096; each piece comes with its token ids."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), keep_ids=True)


STAGES = [
    ("quality", keep_good),
    ("near_copies", keep_one_of_each),
    ("decontamination", keep_clean),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the stored documents and returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
