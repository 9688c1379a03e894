"""Scans of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changestream.config import table_path


def scan(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Whole-table scan of any data source; Parquet by default.

    Other formats (for example a catalog table through its connector) pass
    their name and options straight through.
    """
    reader = spark.read.format(fmt)
    if options:
        reader = reader.options(**options)
    return reader.load(path) if path else reader.load()


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Table ``name`` from a folder holding one Parquet dataset per table."""
    return spark.read.parquet(table_path(base_dir, name))


def raw_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "raw_changes")


def feed_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feed_messages")


def feed_frames(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feed_frames")


def legacy_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "legacy_changes")


def hourly_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "hourly_counts")


def change_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "change_reviews")
