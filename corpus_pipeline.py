"""Prepares a corpus for training: five stages, each on all that the one before kept.

``run`` applies the stages to the documents table. Every stage is written as Parquet
under the session's shared checkpoint folder and read again, so a lost executor or a
stop costs one stage at most. All stages but the last return the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assay.llm.decontaminate import benchmark_hits
from assay.llm.pieces import encode_and_decode
from assay.llm.quality_rules import kept_documents
from assay.llm.secrets import secret_spans
from assay.llm.simhash import near_copy_groups
from assay.llm.texts import fresh_name, read_documents
from assay.session import fresh_dir


def with_length(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars``, where the table has it, in line with the text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and boilerplate lines from the others.

    NULL and empty texts fail the rules; each of several equal rows is judged like any other.
    """
    return with_length(kept_documents(docs))


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest doc_id.

    Of equal rows one stays. Texts without words, NULL among them, are copies of each other.
    """
    rank = fresh_name(docs.columns, "rank")  # by doc_id; the hash tells rows with equal ones apart
    ranked = docs.withColumn(rank, F.struct("doc_id", F.xxhash64("doc_id", "text").alias("row")))
    first = near_copy_groups(ranked.select(rank, "text"), rank).select(F.col("component_id").alias(rank)).distinct()
    return ranked.join(first, rank, "left_semi").dropDuplicates([rank]).select(*docs.columns)


def benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark; NULL and empty texts hold none."""
    hits = fresh_name(docs.columns, "hits")
    found = benchmark_hits(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), docs.columns, into=hits)
    return found.where(F.size(f"{hits}.words") == 0).select(*docs.columns)


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in the texts; NULL stays NULL."""
    found = fresh_name(docs.columns, "secrets")
    texts = secret_spans(docs, docs.columns, into=found).withColumn("text", F.coalesce(f"{found}.masked", "text"))
    return with_length(texts).select(*docs.columns)


def piece_numbers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each text's SentencePiece numbers (token_ids) and how many there are (n_tokens); NULL has none."""
    coded = fresh_name(docs.columns, "coded")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_and_decode(docs, model, docs.columns, into=coded).select(
        *docs.columns, F.col(f"{coded}.token_ids").alias(fresh_name(docs.columns, "token_ids")),
        F.col(f"{coded}.n_tokens").alias(fresh_name(docs.columns, "n_tokens")))


STAGES = [
    ("quality rules", quality_rules),
    ("near copies", near_copies),
    ("benchmark passages", benchmark_passages),
    ("secrets", secrets),
    ("piece numbers", piece_numbers),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        folder = fresh_dir(spark, "corpus-" + name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
