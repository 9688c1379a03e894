"""A moderation board kept current while changes and patrollers' verdicts arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changestream.config import work_dir
from changestream.functions import utc_date
from changestream.operators.reviews import REVIEWED_CHANGE, last_verdict, review_status
from changestream.sources.files import exists, remove_own
from changestream.sources.merge import in_partitions, upsert
from changestream.streaming.jobs import start_batches, table_stream

# Buckets of dates that statuses and board are partitioned into; files for each date would be many and tiny.
DATE_BUCKETS = 64

BOARD = "event_date date, wiki string, changes bigint, reviewed bigint, objected bigint, objected_share double, _bucket int"


def change_statuses(changes: DataFrame, reviews: DataFrame) -> DataFrame:
    """Each change with its count of stored rows and the last verdict on it, whichever came first.

    Both streams feed one aggregate by change.  Its state grows with the changes,
    as a verdict may come at any time after them.
    """
    stored = changes.select(*REVIEWED_CHANGE, F.lit(1).alias("_rows"))
    judged = reviews.select(*REVIEWED_CHANGE, F.lit(0).alias("_rows"), "reviewed_at", "review_id", "verdict")
    known = stored.unionByName(judged, allowMissingColumns=True).where("timestamp_event is not null and wiki is not null")
    found = known.groupBy(*REVIEWED_CHANGE).agg(F.sum("_rows").alias("changes"), last_verdict().alias("_last"))
    return found.select(
        utc_date(F.col("timestamp_event")).alias("event_date"), *REVIEWED_CHANGE, "changes", F.col("_last.verdict").alias("verdict")
    )


def review_board(spark: SparkSession, changes: DataFrame, reviews: DataFrame, path: str) -> DataFrame:
    """Keep the board below ``path`` current until both streams are read; returns it.

    After each micro-batch the statuses that it changed are merged into a table by
    change, and the board's dates in their buckets are counted anew from it.
    A repeated batch writes the same again.
    """
    statuses, board = f"{path}/statuses", f"{path}/board"
    bucket = F.pmod(F.xxhash64("event_date"), F.lit(DATE_BUCKETS)).cast("int")
    statuses_by_change = change_statuses(changes, reviews).withColumn("_bucket", bucket)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Written for the merge's passes: computing the batch twice would update the stream's state twice.
        folder = work_dir(spark, "review-batch")
        batch.write.parquet(folder)
        rows = spark.read.schema(batch.schema).parquet(folder)
        touched = upsert(spark, rows, statuses, ["_bucket", *REVIEWED_CHANGE], [], rows.columns, "_bucket")
        remove_own(spark, folder)
        if not touched.isEmpty():
            counted = review_status(in_partitions(spark.read.parquet(statuses), touched)).withColumn("_bucket", bucket)
            writer = counted.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            writer.partitionBy("_bucket").parquet(board)

    start_batches(statuses_by_change, handle, f"{path}/_checkpoint", output_mode="update")
    found = spark.read.schema(BOARD).parquet(board) if exists(spark, board) else spark.createDataFrame([], BOARD)
    return found.select("event_date", "wiki", "changes", "reviewed", "objected", "objected_share")


def stream_review_status(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per date and wiki, how much is reviewed and objected to, from streams of ``raw_changes`` and ``change_reviews``."""
    base = base_dir.rstrip("/")
    changes, reviews = (table_stream(spark, f"{base}/{name}.parquet") for name in ("raw_changes", "change_reviews"))
    return review_board(spark, changes, reviews, out_dir or work_dir(spark, "review_status"))
