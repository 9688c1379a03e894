"""The hourly rollup and the views around it.

The rollup counts changes, and changes by bots, per UTC date, wiki, hour and
change type.  Stored date and hour buckets are not trusted: they are
recomputed from ``timestamp_event`` in UTC.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changestream.functions import utc_date, utc_hour
from changestream.schemas import RAW_COLUMNS, ROLLUP_COLUMNS, ROLLUP_KEY


def changes(raw: DataFrame) -> DataFrame:
    """Rows with a timestamp and a wiki, re-bucketed by UTC event time."""
    ts = F.col("timestamp_event")
    return raw.where(ts.isNotNull() & F.col("wiki").isNotNull()).withColumns(
        {"event_date": utc_date(ts), "event_hour": utc_hour(ts)}
    )


def hourly_rollup(raw: DataFrame) -> DataFrame:
    """total_events and bot_events per (event_date, wiki, event_hour, change_type)."""
    typed = changes(raw).where(F.col("change_type").isNotNull())
    return typed.groupBy(*ROLLUP_KEY).agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(F.col("bot")).alias("bot_events"),
    ).select(*ROLLUP_COLUMNS)


def sorted_report(rollup: DataFrame) -> DataFrame:
    """The rollup in report order."""
    return rollup.orderBy(*ROLLUP_KEY)


def legacy_as_raw(legacy: DataFrame) -> DataFrame:
    """The legacy flat store with its ``type`` column read as ``change_type``."""
    return legacy.withColumnRenamed("type", "change_type")


def run_funnel(raw: DataFrame) -> DataFrame:
    """rows read, rows with timestamp and wiki, and rollup groups, in one scan.

    Counting happens on per-group partial counts, so the raw rows are read
    once and only one row per group crosses the shuffle.
    """
    ts = F.col("timestamp_event")
    keyed = raw.select(
        F.when(ts.isNotNull() & F.col("wiki").isNotNull(), F.lit(True)).alias("_clean"),
        utc_date(ts).alias("event_date"),
        F.col("wiki"),
        utc_hour(ts).alias("event_hour"),
        F.col("change_type"),
    )
    groups = keyed.groupBy("_clean", *ROLLUP_KEY).agg(F.count(F.lit(1)).alias("n"))
    grouped = F.col("_clean") & F.col("change_type").isNotNull()
    return groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("raw_count"),
        F.coalesce(F.sum(F.when(F.col("_clean"), F.col("n"))), F.lit(0)).cast("bigint").alias("cleaned_count"),
        F.count_if(F.coalesce(grouped, F.lit(False))).alias("aggregated_count"),
    )


def raw_count(raw: DataFrame) -> DataFrame:
    """Number of rows of the raw table."""
    return raw.agg(F.count(F.lit(1)).alias("row_count"))


def preview(df: DataFrame, order: list, columns: list[str], n: int) -> DataFrame:
    """First ``n`` rows of ``df`` in ``order``; a top-n sort, not a full one."""
    return df.orderBy(*order).select(*columns).limit(n)


def preview_raw(raw: DataFrame, n: int = 10) -> DataFrame:
    """First n raw rows in key order: the key and the title."""
    order = [
        F.col("event_date").asc(),
        F.col("wiki").asc(),
        F.col("event_hour").asc(),
        F.col("timestamp_event").desc(),
        F.col("source_event_id").asc(),
    ]
    columns = ["event_date", "wiki", "event_hour", "timestamp_event", "source_event_id", "title"]
    return preview(raw, order, columns, n)


def preview_report(raw: DataFrame, n: int = 19) -> DataFrame:
    """First n rows of the sorted rollup report."""
    return preview(hourly_rollup(raw), list(ROLLUP_KEY), ROLLUP_COLUMNS, n)


def latest_changes(
    raw: DataFrame, event_date: dt.date | str, wiki: str, event_hour: int, n: int | None = None
) -> DataFrame:
    """Rows of one stored (date, wiki, hour) bucket, newest first."""
    if isinstance(event_date, str):
        event_date = dt.date.fromisoformat(event_date)
    bucket = raw.where(
        (F.col("event_date") == F.lit(event_date))
        & (F.col("wiki") == F.lit(wiki))
        & (F.col("event_hour") == F.lit(event_hour))
    )
    ordered = bucket.orderBy(F.col("timestamp_event").desc(), F.col("source_event_id").asc())
    ordered = ordered.select(*RAW_COLUMNS)
    return ordered.limit(n) if n is not None else ordered


def wiki_day_profile(rollup_table: DataFrame, event_date: dt.date | str, wiki: str) -> DataFrame:
    """One wiki's stored rollup rows of one date, by hour then change type."""
    if isinstance(event_date, str):
        event_date = dt.date.fromisoformat(event_date)
    rows = rollup_table.where(
        (F.col("event_date") == F.lit(event_date)) & (F.col("wiki") == F.lit(wiki))
    )
    return rows.orderBy("event_hour", "change_type").select(*ROLLUP_COLUMNS)


def busiest_bucket(df: DataFrame, keys: list[str], weight: str | None = None) -> dict:
    """The ``keys`` values holding the most rows (or most ``weight``), ties by keys."""
    measure = F.sum(weight) if weight else F.count(F.lit(1))
    top = df.groupBy(*keys).agg(measure.alias("_n")).orderBy(F.col("_n").desc(), *keys).limit(1)
    row = top.first()
    return {} if row is None else {k: row[k] for k in keys}


# Reference SQL (DuckDB, tables as views under their names) -----------------

# Rows with a timestamp and wiki, re-bucketed by UTC event time.
CHANGES_CTE_SQL = """changes AS (
    SELECT *,
           CAST(timezone('UTC', timestamp_event) AS DATE) AS utc_date,
           CAST(hour(timezone('UTC', timestamp_event)) AS INTEGER) AS utc_hour
    FROM raw_changes
    WHERE timestamp_event IS NOT NULL AND wiki IS NOT NULL)"""

HOURLY_ROLLUP_SQL = f"""WITH {CHANGES_CTE_SQL}
SELECT utc_date AS event_date, wiki, utc_hour AS event_hour, change_type,
       count(*) AS total_events, count(*) FILTER (WHERE bot) AS bot_events
FROM changes WHERE change_type IS NOT NULL
GROUP BY ALL"""

PREVIEW_REPORT_SQL = f"""{HOURLY_ROLLUP_SQL}
ORDER BY event_date, wiki, event_hour, change_type
LIMIT 19"""

LEGACY_ROLLUP_SQL = """SELECT CAST(timezone('UTC', timestamp_event) AS DATE) AS event_date, wiki,
       CAST(hour(timezone('UTC', timestamp_event)) AS INTEGER) AS event_hour,
       type AS change_type, count(*) AS total_events, count(*) FILTER (WHERE bot) AS bot_events
FROM legacy_changes
WHERE timestamp_event IS NOT NULL AND wiki IS NOT NULL AND type IS NOT NULL
GROUP BY ALL"""

RAW_COUNT_SQL = "SELECT count(*) AS row_count FROM raw_changes"

RUN_FUNNEL_SQL = f"""WITH {CHANGES_CTE_SQL}
SELECT (SELECT count(*) FROM raw_changes) AS raw_count,
       (SELECT count(*) FROM changes) AS cleaned_count,
       (SELECT count(*) FROM (SELECT DISTINCT utc_date, wiki, utc_hour, change_type
                              FROM changes WHERE change_type IS NOT NULL)) AS aggregated_count"""
