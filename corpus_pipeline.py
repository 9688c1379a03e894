"""Turns crawled documents into clean, tokenised training text.

Each stage reads what the one before it kept, as Parquet in the shared
checkpoint folder, so that a failure costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changestream.config import table_path, work_dir
from llm import bpe, decontaminate, jaccard_join, line_dedup, toxicity
from llm.frames import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model learnt from the labels finds toxic."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return toxicity.remove_toxic(docs, labels, spark.read.parquet(table_path(sf_dir, "documents")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that earlier documents hold; every document stays."""
    return line_dedup.clean_lines(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return jaccard_join.keep_first_of_each_group(docs, words=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark items."""
    return decontaminate.remove_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token ids, and the text that they stand for.

    The ids are stored in between: in one go, each core would need two Python
    processes at once, each with a tokenizer in memory.
    """
    path = bpe.tokenizer_path()
    return bpe.decode(stored(bpe.encode(docs, path), "tokens"), path)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
