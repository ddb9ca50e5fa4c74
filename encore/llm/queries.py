"""The corpus operators over a folder of tables: ``documents``, ``labels``,
``benchmark`` and ``pages``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import (compression_bands, kd_shards, lexical_search, minhash, personal_data, phrase_index, simhash, source_mixing,
                        token_alignment, token_counts, token_shards, toxicity, url_rules)
from encore.llm.storage import read_table


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the held-out
    fifth of the labels."""
    docs = read_table(spark, folder, "documents")
    model = toxicity.train_on(docs, read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), model.column(F.col("text")).alias("score"))
    return scored.select("*", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_shard_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the corpus into compressed shards and list the documents read
    back from them."""
    return token_shards.encode_corpus(read_table(spark, folder, "documents"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items."""
    found = phrase_index.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data and secrets in every document."""
    return personal_data.find_personal_data(read_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    mixed = source_mixing.balance_sources(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, and the site rule that says so."""
    return url_rules.judge_urls(read_table(spark, folder, "pages"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents read like text rather than repetition or noise."""
    return compression_bands.judge_quality(read_table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document."""
    return token_counts.token_counts(read_table(spark, folder, "documents"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of equal size, each of documents that are alike."""
    placed = kd_shards.shard_documents(read_table(spark, folder, "documents"), n_shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def token_links(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document."""
    aligned = token_alignment.align_tokens(read_table(spark, folder, "documents"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    counted = token_alignment.with_link_counts(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that suit each benchmark item best."""
    return lexical_search.rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def similar_text_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, by the words that it shares."""
    return minhash.near_duplicates(read_table(spark, folder, "documents"))
