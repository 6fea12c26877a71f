"""From raw documents to token ids: clean, deduplicate, redact, mix and encode a corpus.

Each stage takes (spark, docs, folder) and returns what the next one works on; all
but the last return documents with the columns that they came with.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatt.llm import byte_bpe, mixing, ngram_join, quality, secret_scan
from kilowatt.llm.tables import read_table
from kilowatt.plans.storage import ensure_checkpoint_dir


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality.keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return ngram_join.one_of_each(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with passwords, keys and tokens masked."""
    return secret_scan.redact(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as their source's target asks for: not at all, once or twice."""
    return mixing.mixed(docs)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, ready for training."""
    return byte_bpe.encode(docs, byte_bpe.ranks_path()).select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("secrets", without_secrets),
    ("mixing", mixed_sources),
    ("encoding", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the documents in ``folder``; each one's result is written and read back for the next."""
    docs = read_table(spark, folder, "documents")
    written = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        path = os.path.join(written, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
