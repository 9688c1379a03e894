"""Audits of the stored tables and the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changestream.functions import utc_date, utc_hour
from changestream.operators.ingest import decode_messages, keep_latest, normalize_events, split_messages
from changestream.operators.rollup import HOURLY_ROLLUP_SQL, hourly_rollup
from changestream.schemas import RAW_COLUMNS, RAW_KEY, ROLLUP_KEY


def _count():
    return F.count(F.lit(1))


def stale_bucket_audit(raw: DataFrame) -> DataFrame:
    """Rows whose stored date or hour disagrees with their UTC event time."""
    ts = F.col("timestamp_event")
    out = raw.select(*RAW_KEY, utc_date(ts).alias("expected_date"), utc_hour(ts).alias("expected_hour"))
    differs = ~F.col("event_date").eqNullSafe(F.col("expected_date")) | ~F.col("event_hour").eqNullSafe(
        F.col("expected_hour")
    )
    return out.where(differs)


def duplicate_id_audit(raw: DataFrame) -> DataFrame:
    """Event ids stored under more than one raw key."""
    per_id = raw.groupBy("source_event_id").agg(
        _count().alias("rows"),
        F.count_distinct("wiki").alias("wikis"),
        F.min("timestamp_event").alias("first_time"),
        F.max("timestamp_event").alias("last_time"),
    )
    return per_id.where(F.col("rows") >= 2)


def redelivery_audit(messages: DataFrame) -> DataFrame:
    """Raw keys carried by two or more accepted messages, and their versions."""
    rows = normalize_events(messages)
    per_version = rows.groupBy(*RAW_KEY, "raw_json").agg(
        _count().alias("n"), F.min("offset").alias("lo"), F.max("offset").alias("hi")
    )
    per_key = per_version.groupBy(*RAW_KEY).agg(
        F.sum("n").cast("bigint").alias("deliveries"),
        _count().alias("versions"),
        F.min("lo").alias("first_offset"),
        F.max("hi").alias("last_offset"),
    )
    return per_key.where(F.col("deliveries") >= 2)


def reject_summary(messages: DataFrame) -> DataFrame:
    """Rejected messages per reason with their offset range."""
    rejected = decode_messages(messages).where(F.col("reject_reason").isNotNull())
    return rejected.groupBy("reject_reason").agg(
        _count().alias("messages"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )


def rollup_drift_check(stored: DataFrame, raw: DataFrame) -> DataFrame:
    """Groups whose stored counts differ from a fresh rollup, or exist on one side."""
    s = stored.select(*ROLLUP_KEY, F.col("total_events").alias("stored_total"), F.col("bot_events").alias("stored_bot"))
    fresh = hourly_rollup(raw).select(
        *ROLLUP_KEY, F.col("total_events").alias("fresh_total"), F.col("bot_events").alias("fresh_bot")
    )
    both = s.join(fresh, ROLLUP_KEY, "full_outer")
    same = F.col("stored_total").eqNullSafe(F.col("fresh_total")) & F.col("stored_bot").eqNullSafe(
        F.col("fresh_bot")
    )
    return both.where(~same).select(*ROLLUP_KEY, "stored_total", "stored_bot", "fresh_total", "fresh_bot")


def repair_buckets(raw: DataFrame) -> DataFrame:
    """The raw table with buckets recomputed from event time, one row per key.

    Of rows that now share a key, the one whose stored buckets were already
    right wins, then the greatest ``raw_json``.
    """
    ts = F.col("timestamp_event")
    fixed = raw.withColumns(
        {
            "_was_right": F.col("event_date").eqNullSafe(utc_date(ts)) & F.col("event_hour").eqNullSafe(utc_hour(ts)),
            "event_date": utc_date(ts),
            "event_hour": utc_hour(ts),
        }
    )
    return keep_latest(fixed, RAW_KEY, ["_was_right", "raw_json"], RAW_COLUMNS)


def stale_dates(raw: DataFrame) -> DataFrame:
    """Stored and true dates of every row whose buckets are stale."""
    stale = stale_bucket_audit(raw)
    return stale.select(F.col("event_date").alias("d")).union(stale.select(F.col("expected_date").alias("d"))).distinct()


def log_reconciliation(messages: DataFrame, raw: DataFrame) -> DataFrame:
    """Accepted events of the log that the raw table lacks, files elsewhere or holds in an older form.

    Of the messages with one raw key only the last counts.
    """
    accepted, _ = split_messages(messages)
    logged = accepted.groupBy(*RAW_KEY).agg(F.max_by("raw_json", "offset").alias("logged_json"), F.max("offset").alias("offset"))
    event = ["wiki", "timestamp_event", "source_event_id"]
    filed = raw.groupBy(*event).agg(F.lit(True).alias("elsewhere"))
    stored = raw.select(*RAW_KEY, "raw_json")
    status = (
        F.when(F.col("raw_json").isNotNull(), F.when(F.col("raw_json") != F.col("logged_json"), "outdated"))
        .when(F.col("elsewhere"), "misfiled")
        .otherwise("missing")
    )
    compared = logged.join(stored, RAW_KEY, "left").join(filed, event, "left").withColumn("status", status)
    return compared.where(F.col("status").isNotNull()).select(*RAW_KEY, "status", "offset")


def legacy_quality_report(legacy: DataFrame) -> DataFrame:
    """Null profile of the legacy store and the rows its rollup drops."""

    def null(c: str):
        return F.count_if(F.col(c).isNull())

    dropped = F.count_if(
        F.col("timestamp_event").isNull() | F.col("wiki").isNull() | F.col("type").isNull()
    )
    return legacy.agg(
        _count().alias("row_count"),
        null("timestamp_event").alias("null_timestamp"),
        null("wiki").alias("null_wiki"),
        null("type").alias("null_type"),
        null("bot").alias("null_bot"),
        dropped.alias("dropped"),
    )


# Reference SQL (DuckDB, tables as views under their names) -----------------

DUPLICATE_ID_COUNTS_SQL = """SELECT source_event_id, count(*) AS rows, count(DISTINCT wiki) AS wikis
FROM raw_changes GROUP BY source_event_id HAVING count(*) >= 2"""

LEGACY_QUALITY_REPORT_SQL = """SELECT count(*) AS row_count,
       count(*) FILTER (WHERE timestamp_event IS NULL) AS null_timestamp,
       count(*) FILTER (WHERE wiki IS NULL) AS null_wiki,
       count(*) FILTER (WHERE type IS NULL) AS null_type,
       count(*) FILTER (WHERE bot IS NULL) AS null_bot,
       count(*) FILTER (WHERE timestamp_event IS NULL OR wiki IS NULL OR type IS NULL) AS dropped
FROM legacy_changes"""

ROLLUP_DRIFT_CHECK_SQL = f"""WITH fresh AS ({HOURLY_ROLLUP_SQL})
SELECT coalesce(s.event_date, f.event_date) AS event_date, coalesce(s.wiki, f.wiki) AS wiki,
       coalesce(s.event_hour, f.event_hour) AS event_hour,
       coalesce(s.change_type, f.change_type) AS change_type,
       s.total_events AS stored_total, s.bot_events AS stored_bot,
       f.total_events AS fresh_total, f.bot_events AS fresh_bot
FROM hourly_counts s FULL OUTER JOIN fresh f
  ON s.event_date = f.event_date AND s.wiki = f.wiki AND s.event_hour = f.event_hour
 AND s.change_type = f.change_type
WHERE s.total_events IS DISTINCT FROM f.total_events OR s.bot_events IS DISTINCT FROM f.bot_events"""

ROLLUP_TABLE_MERGE_SQL = f"""WITH fresh AS ({HOURLY_ROLLUP_SQL})
SELECT * FROM fresh
UNION ALL
SELECT s.* FROM hourly_counts s ANTI JOIN fresh f
  ON s.event_date = f.event_date AND s.wiki = f.wiki AND s.event_hour = f.event_hour
 AND s.change_type = f.change_type"""
