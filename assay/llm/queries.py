"""The text operators applied to the tables of a folder.

Each function takes the session and a folder with one Parquet dataset per table.
Vocabulary files are looked up in ``tokenizers``, by default the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assay.llm import (decontaminate, fill_in_middle, language, page_text, phrases, pieces, quality_rules, repeats,
                       secrets, shards, simhash, site_quality, token_counts)
from assay.llm.texts import read_documents


def tokenizer_file(name: str, tokenizers: str | None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and group of near copies."""
    return simhash.near_copy_groups(read_documents(spark, tables_dir))


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality counts and whether the rules keep it."""
    return quality_rules.quality_verdicts(read_documents(spark, tables_dir), ["doc_id"])


def piece_numbers(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Each document as SentencePiece numbers, and decoded from them."""
    return pieces.encode_and_decode(read_documents(spark, tables_dir),
                                    tokenizer_file("piece_bpe_32k.model", tokenizers), ["doc_id"])


def token_budget(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Each document's number of tokens, and whether it exceeds the budget of 512."""
    return token_counts.token_counts(read_documents(spark, tables_dir),
                                     tokenizer_file("byte_bpe_50k.json", tokenizers), ["doc_id"])


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each document's words lie in benchmark passages, and of which items."""
    found = decontaminate.benchmark_hits(read_documents(spark, tables_dir),
                                         spark.read.parquet(f"{tables_dir}/benchmark.parquet"), ["doc_id"])
    return found.select("doc_id", "hits.n_words", F.size("hits.words").cast("long").alias("n_hit"),
                        F.size("hits.items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "hits.items"), 256).alias("items_sha256"),
                        (F.size("hits.words") > 0).alias("contaminated"))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's place in eight contiguous shards of near-equal bytes."""
    dealt = shards.byte_balanced_shards(read_documents(spark, tables_dir))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the passages that an earlier one holds."""
    found = repeats.without_repeats(read_documents(spark, tables_dir))
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["stop"] - span["start"])
    return found.select("doc_id", "n_bytes", length.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page."""
    return page_text.page_texts(spark.read.parquet(f"{tables_dir}/pages.parquet"), ["page_id", "url"])


def quality_chances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance that each document is of good quality, from its text and its site."""
    return site_quality.site_quality(read_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet"))


def leaked_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many secrets each document holds, and where."""
    found = secrets.secret_spans(read_documents(spark, tables_dir), ["doc_id"])
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("secrets.spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[number(kind).alias(f"n_{kind}") for kind in secrets.KINDS[:3]],
                        F.sha2(written(F.filter("secrets.spans", lambda s: s["kind"] != "tagged")), 256).alias("base_sha256"),
                        written(F.col("secrets.spans")).alias("spans"))


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's phrases of two and three words that stand together most."""
    return phrases.collocations(read_documents(spark, tables_dir))


def middle_last_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each document is rearranged for filling in its middle, and what its text is again."""
    found = fill_in_middle.fill_in_middle(read_documents(spark, tables_dir), ["doc_id"])
    return found.select("doc_id", "fim.n", "fim.form", "fim.prefix_chars", "fim.middle_chars",
                        F.sha2("fim.output", 256).alias("output_sha256"),
                        F.sha2(fill_in_middle.restored(F.col("fim.output"), F.col("fim.form")), 256).alias("restored_sha256"))


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, learned from two thirds of the documents; the others are held out."""
    docs = read_documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language.train_languages(docs.where(~held_out))
    return language.predict_languages(docs.withColumn("held_out", held_out), model, ["doc_id", "held_out"])
