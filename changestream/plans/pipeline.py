"""The three production jobs - relay, ingest and rollup - and their composition.

Each job reads its inputs, writes its sinks and returns what it wrote, read
back from storage.  Output folders default to a fresh folder under the
session's shared checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from changestream.config import prepare_session, work_dir
from changestream.operators.ingest import MESSAGE_IDENTITY, ingest_metrics, shape_messages
from changestream.operators.relay import relay_frames
from changestream.operators.rollup import hourly_rollup, legacy_as_raw
from changestream.schemas import DEFAULT_TOPIC, RAW_COLUMNS, RAW_KEY, ROLLUP_KEY, ROLLUP_SCHEMA
from changestream.sources import files, tables
from changestream.sources.captures import capture_frames
from changestream.sources.merge import KeyedTable, upsert
from changestream.sources.sinks import csv_export, replace_batch, write_table


@dataclass
class IngestResult:
    rejects_path: str
    messages_read: int
    accepted: int
    rejected: int
    touched_dates: DataFrame
    metrics: dict


@dataclass
class RollupResult:
    report_path: str
    groups_path: str
    raw_count: int
    cleaned_count: int
    aggregated_count: int
    table_path: str | None = None


def _metrics(obs: Observation) -> dict:
    """Observed metrics; an input without partitions reports none, i.e. zeros."""
    try:
        return obs.get
    except Exception:
        return {}


def load_raw_table(raw: DataFrame, path: str) -> None:
    """Write raw rows as the keyed raw table, partitioned by stored date.

    Small dates share a task and busy ones are dealt to several, by size.
    """
    prepare_session(raw.sparkSession)
    write_table(raw.select(*RAW_COLUMNS).hint("rebalance", "event_date"), path, partition_by=["event_date"])


def ingest(
    spark: SparkSession,
    messages: DataFrame,
    raw: KeyedTable | str,
    rejects_path: str,
    order: Sequence[str] = ("offset",),
    identity: Sequence[str] = MESSAGE_IDENTITY,
    batch_id: int | None = None,
    start: DataFrame | None = None,
) -> IngestResult:
    """Validate ``messages``, write rejects, and merge accepted rows into the raw table.

    Of accepted rows sharing a raw key the greatest ``order`` wins, and
    incoming rows replace stored ones.  The log is read and decoded once.

    ``batch_id`` adds the rejects to those of other batches; a repeated batch
    replaces its own.  ``start`` is a raw table to merge with but not to change:
    the dates with new events, and only those, are written to ``raw``.
    """
    prepare_session(spark)
    shaped = shape_messages(messages, order, identity)
    seen = Observation("ingest")
    folder = work_dir(spark, "ingest-shaped")
    shaped.observe(seen, *ingest_metrics(order[-1])).write.parquet(folder)
    kept = spark.read.schema(shaped.schema).parquet(folder)

    rejects = kept.where("reject_reason is not null").select(*identity, "reject_reason", "value")
    if batch_id is None:
        rejects.write.mode("overwrite").parquet(rejects_path)
    else:
        replace_batch(rejects, batch_id, rejects_path)
    accepted = kept.where("reject_reason is null")
    touched = upsert(spark, accepted, raw, RAW_KEY, list(order), RAW_COLUMNS, start=start)
    files.remove_own(spark, folder)
    metrics = _metrics(seen)
    return IngestResult(
        rejects_path=rejects_path,
        messages_read=int(metrics.get("messages_read", 0)),
        accepted=int(metrics.get("accepted", 0)),
        rejected=int(metrics.get("rejected", 0)),
        touched_dates=touched,
        metrics=metrics,
    )


def with_merged_dates(spark: SparkSession, start: DataFrame, raw_path: str, touched: DataFrame) -> DataFrame:
    """The raw table ``start`` with its touched dates as they were merged into ``raw_path``."""
    rows = start.select(*RAW_COLUMNS)
    if touched.isEmpty():
        return rows
    dates = touched.select(F.col("event_date").alias("_touched"))
    others = rows.join(dates, F.col("event_date").eqNullSafe(F.col("_touched")), "left_anti")
    return others.unionByName(spark.read.parquet(raw_path).select(*RAW_COLUMNS))


def rollup(
    spark: SparkSession,
    raw: DataFrame,
    report_path: str,
    table_path: str | None = None,
) -> RollupResult:
    """Hourly rollup of ``raw`` exported as one sorted CSV.

    The funnel (rows read, rows with timestamp and wiki, groups) is observed
    while the report is written: the raw rows are scanned once.  With
    ``table_path`` the rollup is also merged into the rollup table by its
    four-column key (off by default).
    """
    funnel = Observation("rollup_funnel")
    clean = F.col("timestamp_event").isNotNull() & F.col("wiki").isNotNull()
    observed = raw.observe(
        funnel, F.count(F.lit(1)).alias("raw_count"), F.count_if(clean).alias("cleaned_count")
    )
    groups = Observation("rollup_groups")
    # The rollup itself is kept as Parquet: text read back from a CSV may differ.
    groups_path = f"{report_path.rstrip('/')}_groups"
    write_table(hourly_rollup(observed).observe(groups, F.count(F.lit(1)).alias("aggregated_count")), groups_path)
    written = spark.read.schema(ROLLUP_SCHEMA).parquet(groups_path)
    csv_export(written, report_path, ROLLUP_KEY)
    f = _metrics(funnel)
    result = RollupResult(
        report_path=report_path,
        groups_path=groups_path,
        raw_count=int(f.get("raw_count", 0)),
        cleaned_count=int(f.get("cleaned_count", 0)),
        aggregated_count=int(_metrics(groups).get("aggregated_count", 0)),
    )
    if table_path:
        upsert(spark, written, table_path, ROLLUP_KEY, [], list(ROLLUP_SCHEMA.fieldNames()))
        result.table_path = table_path
    return result


def relay(spark: SparkSession, frames: DataFrame, log_path: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Append the surviving frames to the message log at ``log_path``."""
    prepare_session(spark)
    relay_frames(frames, topic).write.mode("append").parquet(log_path)
    return spark.read.parquet(log_path)


def relay_captures(spark: SparkSession, captures: str, log_path: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Relay the landed capture files below ``captures`` to the message log at ``log_path``.

    Returns the log: capture_file, position (of the frame in its file), topic, value.
    """
    prepare_session(spark)
    messages = relay_frames(capture_frames(spark, captures), topic).withColumnRenamed("frame_no", "position")
    messages.write.mode("append").parquet(log_path)
    return spark.read.parquet(log_path)


# Jobs over a folder of tables --------------------------------------------


def rollup_report(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, table_path: str | None = None
) -> DataFrame:
    """Flagship rollup of ``raw_changes``; returns the exported rows."""
    out = out_dir or work_dir(spark, "rollup_report")
    result = rollup(spark, tables.raw_changes(spark, base_dir), f"{out}/report", table_path)
    return spark.read.schema(ROLLUP_SCHEMA).parquet(result.groups_path)


def legacy_rollup(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The rollup over the legacy flat store; returns the exported rows."""
    out = out_dir or work_dir(spark, "legacy_rollup")
    legacy = legacy_as_raw(tables.legacy_changes(spark, base_dir))
    result = rollup(spark, legacy, f"{out}/report")
    return spark.read.schema(ROLLUP_SCHEMA).parquet(result.groups_path)


def relay_job(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """Relay ``feed_frames`` into a fresh message log; returns the log."""
    out = out_dir or work_dir(spark, "relay")
    return relay(spark, tables.feed_frames(spark, base_dir), f"{out}/messages", topic)


def ingest_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge ``feed_messages`` into ``raw_changes``; returns the merged table.

    The given table stays as it is: dates with new events are written to the
    output folder, the others are read from where they are.
    """
    out = out_dir or work_dir(spark, "ingest")
    stored = tables.raw_changes(spark, base_dir)
    result = ingest(spark, tables.feed_messages(spark, base_dir), f"{out}/raw", f"{out}/rejects", start=stored)
    return with_merged_dates(spark, stored, f"{out}/raw", result.touched_dates)


def frames_to_report(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """Relay frames, ingest them into an empty raw table, and report the rollup.

    Frames carry no log offsets, so (capture_file, frame_no) orders the
    deliveries and decides the last write of a raw key.
    """
    out = out_dir or work_dir(spark, "frames_to_report")
    log = relay(spark, tables.feed_frames(spark, base_dir), f"{out}/messages", topic)
    order = ("capture_file", "frame_no")
    ingest(spark, log, f"{out}/raw", f"{out}/rejects", order=order, identity=("topic", *order))
    result = rollup(spark, spark.read.parquet(f"{out}/raw"), f"{out}/report")
    return spark.read.schema(ROLLUP_SCHEMA).parquet(result.groups_path)
