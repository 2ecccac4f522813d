"""Corpus jobs over a folder of Parquet tables (``documents``, ``pages``, ``benchmark``)."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm import (
    byte_bpe,
    centroid_clustering,
    decontamination,
    fill_in_middle,
    line_dedup,
    minhash_dedup,
    quality_rules,
    sharding,
    simhash_dedup,
    substring_dedup,
    suffix_dedup,
    token_store,
    url_filters,
)
from ordermart.llm.url_filters import ALLOW, BLOCK, UrlRule
from ordermart.session import checkpoint_dir

N_SHARDS = 16
SITE_RULES = (
    UrlRule(ALLOW, "org/"),
    UrlRule(BLOCK, "example.org/es/"),
    UrlRule(BLOCK, "example.org/en/1"),
    UrlRule(ALLOW, "com/fr/"),
    UrlRule(BLOCK, "com/de/"),
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the tables. Python workers then get 1,000 rows at a time, since a text may be long."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every crawled page by its URL."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    model = url_filters.train(url_filters.labelled_urls(spark))
    return url_filters.judge(pages, model, SITE_RULES).select("page_id", "host", "path", "rule", "verdict", "score")


def shard_documents(spark: SparkSession, tables_dir: str, map_dir: str | None = None) -> DataFrame:
    """Place every document in one of 16 shards of nearly equal size.

    The slot map is stored in ``map_dir``, by default a new folder ``slots-*``
    under the checkpoint folder, so that documents can be looked up by it. A
    map already stored there is edited, so that most documents stay in place.
    """
    text = F.col("text")
    documents = _table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
    )
    keys = ["doc_id", "text_crc32", "size"]
    sizes, counts = sharding.slot_loads(documents, keys, F.col("size"))
    folder = map_dir or f"{checkpoint_dir(spark)}/slots-{uuid.uuid4().hex}"
    slot_map = sharding.rebalance_stored(spark, folder, sizes, N_SHARDS)
    return sharding.assign(documents, keys, slot_map, counts).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure every document and say whether it is fit for training."""
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    judged = quality_rules.judge(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", *[f"measures.{name}" for name in names], "base_failed", "kept", "failed")


def tokenize_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document to token ids and back, with digests of both."""
    return token_digests(_table(spark, tables_dir, "documents").select("doc_id", "text"), tokenizer_dir)


def token_digests(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    rank_file = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    tokens = documents.select("doc_id", byte_bpe.encoded(F.col("text"), rank_file).alias("ids"))
    both = tokens.withColumn("decoded", byte_bpe.decoded(F.col("ids"), rank_file))
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def find_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Say of every document how much benchmark text it holds, and of which items."""
    found = decontamination.find_benchmark_text(
        _table(spark, tables_dir, "documents").select("doc_id", "text"), _table(spark, tables_dir, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontamination.contaminated().alias("contaminated"),
        "spans",
    )


def remove_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the three-line passages that an earlier one holds."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(documents)


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near-duplicates it belongs to."""
    found = simhash_dedup.near_duplicates(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def store_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of every document to a new binary store and read them back."""
    folder = f"{checkpoint_dir(spark)}/tokens-{uuid.uuid4().hex}"
    tokenizer_file = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    token_store.write_store(documents, folder, tokenizer_file, end_id=2)
    return token_store.read_store(spark, folder).select(
        F.col("key").alias("doc_id"),
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def remove_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is left without the 200-byte strings that occur elsewhere."""
    left = suffix_dedup.remove_repeated_strings(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def find_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that nearly repeat one in an earlier document."""
    return substring_dedup.near_duplicate_passages(_table(spark, tables_dir, "documents").select("doc_id", "text"))


def cluster_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding, with how close it lies and how tight the cluster is."""
    found = centroid_clustering.cluster_vectors(_table(spark, tables_dir, "embeddings"))
    centroid = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", centroid.alias("centroid_sha256"))


def group_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of documents with nearly the same phrases that each belongs to; the smallest id of a group is kept."""
    found = minhash_dedup.near_duplicates(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", "n_shingles", F.col("component").alias("component_id"), (F.col("doc_id") == F.col("component")).alias("kept")
    )


def rearrange_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its middle moved to the end, as digests of the result and of the text rebuilt from it."""
    made = fill_in_middle.fill_in_middle(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return made.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
