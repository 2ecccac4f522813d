"""The corpus pipeline: from raw documents to token ids.

Each stage takes and returns a ``documents`` table; the last one returns
digests of the token ids. Between stages the documents are written as Parquet,
so a later failure never repeats an earlier stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm import decontamination, jobs, line_dedup, quality_rules, simhash_dedup
from ordermart.llm.columns import packed, unpacked
from ordermart.session import checkpoint_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break a quality rule; a null or empty text breaks one."""
    return docs.where(quality_rules.fit(F.col("text")))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; drop documents that have nothing else.

    Rows equal in id and text are cut alike.
    """
    left = line_dedup.remove_repeated_lines(docs)
    return (
        left.where(~((F.col("n_removed_lines") > 0) & (F.col("text").rlike(r"^[ \t-\r]*$"))))
        .withColumn("n_chars", F.length("text").cast("long"))
        .select(*docs.columns)
    )


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group, that of the smallest id.

    Every row counts for itself, also where ids repeat or are null. Texts
    without words form a group of their own.
    """
    checkpoint_dir(spark)
    number = F.monotonically_increasing_id()
    rows = packed(docs, number=number).checkpoint()
    named = rows.select(F.struct("row.doc_id", "number").alias("place"), F.col("row.text").alias("text"))
    groups = simhash_dedup.near_duplicates(named, key="place", shingle_words=3, max_distance=3)
    later = groups.where("place <> component").select("place.number")
    return unpacked(rows.join(later, "number", "left_anti"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text; texts without words stay."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = decontamination.find_benchmark_text(docs, benchmark)
    return found.where(~decontamination.contaminated()).select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the remaining documents, as counts and digests; a null text has none."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return jobs.token_digests(docs)


STAGES = [
    ("quality rules", keep_good_text),
    ("line dedup", remove_repeated_lines),
    ("near dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_text),
    ("tokenization", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``sf_dir``."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
