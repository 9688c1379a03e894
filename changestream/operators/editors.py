"""Editor reports: distinct and new editors, sessions, bots, communities."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changestream.functions import is_address
from changestream.functions.identity import IPV4_PATTERN, IPV6_PATTERN
from changestream.operators.rollup import CHANGES_CTE_SQL, changes


def _count():
    return F.count(F.lit(1))


def top_k(df: DataFrame, partition: list[str], order: list, k: int) -> DataFrame:
    """Rows ranked 1..k within each ``partition`` by ``order`` (adds ``rank``).

    A ``row_number`` filter lets Spark cut each group to k rows on both sides
    of the shuffle (window group limit), so no group is gathered whole.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    ranked = df.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k)


def per_editor(raw: DataFrame, keys: list[str]) -> DataFrame:
    """One row per ``keys`` + user_name: changes and whether any was a bot's."""
    return changes(raw).groupBy(*keys, "user_name").agg(
        _count().alias("changes"), F.max(F.coalesce(F.col("bot"), F.lit(False))).alias("any_bot")
    )


def distinct_editors_daily(raw: DataFrame) -> DataFrame:
    """Distinct editors per (date, wiki), split into bot and anonymous editors.

    Editors are first reduced to one row per (date, wiki, user), so the
    second aggregate counts rows instead of running three distinct counts.
    """
    eds = per_editor(raw, ["event_date", "wiki"])
    named = F.col("user_name").isNotNull()
    return eds.groupBy("event_date", "wiki").agg(
        F.count("user_name").alias("editors"),
        F.count_if(named & F.col("any_bot")).alias("bot_editors"),
        F.count_if(named & is_address(F.col("user_name"))).alias("anonymous_editors"),
        F.sum("changes").cast("bigint").alias("changes"),
    )


def new_editors_daily(raw: DataFrame) -> DataFrame:
    """Editors whose first change on a wiki falls on each date."""
    c = changes(raw).where(F.col("user_name").isNotNull())
    first = c.groupBy("wiki", "user_name").agg(F.min("event_date").alias("event_date"))
    return first.groupBy("event_date", "wiki").agg(
        _count().alias("new_editors"),
        F.count_if(is_address(F.col("user_name"))).alias("new_anonymous"),
    )


def editor_retention(raw: DataFrame) -> DataFrame:
    """Of the registered human editors who started in one week, how many edit in later weeks."""
    human = (~F.coalesce("bot", F.lit(False))) & F.col("user_name").isNotNull() & ~is_address(F.col("user_name"))
    week = F.date_sub("event_date", F.weekday("event_date")).alias("week")
    active = changes(raw).where(human).select("user_name", week).distinct()
    started = active.groupBy("user_name").agg(F.min("week").alias("cohort_week"))
    since = (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    weeks = active.join(started, "user_name").groupBy("cohort_week", since).agg(_count().alias("active_editors"))
    sizes = weeks.where("weeks_since = 0").select("cohort_week", F.col("active_editors").alias("cohort_size"))
    return weeks.join(sizes, "cohort_week").select(
        "cohort_week",
        "weeks_since",
        "cohort_size",
        "active_editors",
        (F.col("active_editors") / F.col("cohort_size")).alias("retention"),
    )


# Buckets of changes per editor: label, lowest count, highest count (inclusive).
ACTIVITY_BUCKETS = [("1", 1, 1), ("2-5", 2, 5), ("6-20", 6, 20), ("21-100", 21, 100), ("101+", 101, None)]


def editor_activity_histogram(raw: DataFrame) -> DataFrame:
    """Editors per wiki grouped by how many changes each made."""
    eds = per_editor(raw, ["wiki"]).where(F.col("user_name").isNotNull())
    bucket = None
    for label, lo, hi in ACTIVITY_BUCKETS:
        cond = F.col("changes") >= lo if hi is None else F.col("changes").between(lo, hi)
        bucket = F.when(cond, F.lit(label)) if bucket is None else bucket.when(cond, F.lit(label))
    eds = eds.withColumn("bucket", bucket)
    return eds.groupBy("wiki", "bucket").agg(
        _count().alias("editors"),
        F.sum("changes").cast("bigint").alias("changes"),
        F.count_if(F.col("any_bot")).alias("bot_editors"),
    )


def top_bots(raw: DataFrame, k: int = 5) -> DataFrame:
    """The k busiest bot accounts per wiki and their share of its bot changes."""
    bots = changes(raw).where(F.col("bot") & F.col("user_name").isNotNull())
    per_account = bots.groupBy("wiki", "user_name").agg(_count().alias("changes"))
    totals = per_account.groupBy("wiki").agg(F.sum("changes").alias("_wiki_bot_changes"))
    ranked = top_k(per_account, ["wiki"], [F.col("changes").desc(), F.col("user_name").asc()], k)
    out = ranked.join(totals, "wiki")
    return out.select(
        "wiki",
        "rank",
        "user_name",
        "changes",
        (F.col("changes") / F.col("_wiki_bot_changes")).alias("share"),
    )


def anonymous_share(raw: DataFrame) -> DataFrame:
    """Share of changes by IP-address editors per (date, wiki)."""
    out = changes(raw).groupBy("event_date", "wiki").agg(
        _count().alias("total_events"),
        F.count_if(is_address(F.col("user_name"))).alias("anonymous_events"),
    )
    return out.withColumn("anonymous_share", F.col("anonymous_events") / F.col("total_events"))


def _gap_micros(gap_seconds: int) -> int:
    return int(gap_seconds) * 1_000_000


def change_intervals(points: DataFrame, gap_seconds: int, chunk_seconds: int = 3600) -> DataFrame:
    """Sessions of each user within fixed time chunks.

    ``points`` has user_name, ts, wiki.  Splitting each user's changes by
    time chunk spreads a very active account over many tasks; the chunks'
    sessions are joined up by :func:`merge_intervals`.
    """
    chunk = F.floor(F.unix_seconds("ts") / F.lit(chunk_seconds))
    staged = points.withColumn("_chunk", chunk)
    w = Window.partitionBy("user_name", "_chunk").orderBy("ts")
    prev = F.lag("ts").over(w)
    gap = F.unix_micros(F.col("ts")) - F.unix_micros(prev)
    starts = staged.withColumn("_new", F.when(prev.isNull() | (gap > _gap_micros(gap_seconds)), 1).otherwise(0))
    sid = F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    numbered = starts.withColumn("_sid", sid)
    return numbered.groupBy("user_name", "_chunk", "_sid").agg(
        F.min("ts").alias("session_start"),
        F.max("ts").alias("session_end"),
        _count().alias("changes"),
        F.collect_set("wiki").alias("wiki_set"),
    ).drop("_chunk", "_sid")


def merge_intervals(intervals: DataFrame, gap_seconds: int) -> DataFrame:
    """Join each user's intervals that lie at most ``gap_seconds`` apart.

    ``intervals`` has user_name, session_start, session_end, changes,
    wiki_set.  The result has the same columns, one row per session.
    """
    w = Window.partitionBy("user_name").orderBy("session_start", "session_end")
    prev_end = F.max("session_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.unix_micros(F.col("session_start")) - F.unix_micros(prev_end)
    flagged = intervals.withColumn(
        "_new", F.when(prev_end.isNull() | (gap > _gap_micros(gap_seconds)), 1).otherwise(0)
    )
    sid = F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    numbered = flagged.withColumn("_sid", sid)
    return numbered.groupBy("user_name", "_sid").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("changes").cast("bigint").alias("changes"),
        F.array_distinct(F.flatten(F.collect_list("wiki_set"))).alias("wiki_set"),
    ).drop("_sid")


def session_points(raw: DataFrame) -> DataFrame:
    """One (user_name, ts, wiki) row per change with a named editor."""
    c = changes(raw).where(F.col("user_name").isNotNull())
    return c.select("user_name", F.col("timestamp_event").alias("ts"), "wiki")


def finish_sessions(sessions: DataFrame) -> DataFrame:
    return sessions.select(
        "user_name", "session_start", "session_end", "changes", F.size("wiki_set").cast("bigint").alias("wikis")
    )


def editor_sessions(raw: DataFrame, gap_seconds: int = 1800, chunk_seconds: int = 3600) -> DataFrame:
    """Editor sessions separated by more than ``gap_seconds`` of inactivity."""
    intervals = change_intervals(session_points(raw), gap_seconds, chunk_seconds)
    return finish_sessions(merge_intervals(intervals, gap_seconds))


def coedit_components(raw: DataFrame) -> DataFrame:
    """Connected components of human editors linked through shared pages.

    Min-label propagation over the editor-page edges: pages take the least
    label of their editors, editors the least label of their pages, and each
    label is then shortcut to its own label's label.  Every round is
    checkpointed to the shared folder, so lineage stays short and a lost
    executor costs one round.  Labels only decrease, so the loop ends once a
    round changes none.  The component name is the least user name.
    """
    c = changes(raw).where(
        (~F.coalesce(F.col("bot"), F.lit(False)))
        & F.col("user_name").isNotNull()
        & F.col("title").isNotNull()
    )
    edges = c.select("user_name", "wiki", "title").distinct().checkpoint()
    labels = edges.select("user_name").distinct().withColumn("label", F.col("user_name"))
    while True:
        page_label = edges.join(labels, "user_name").groupBy("wiki", "title").agg(
            F.min("label").alias("label")
        )
        step = edges.join(page_label, ["wiki", "title"]).groupBy("user_name").agg(
            F.min("label").alias("label")
        )
        hop = step.select(F.col("user_name").alias("label"), F.col("label").alias("_label2"))
        jumped = step.join(hop, "label", "left").select(
            "user_name", F.least("label", F.coalesce("_label2", "label")).alias("label")
        ).checkpoint()
        changed = (
            jumped.join(labels.withColumnRenamed("label", "_old"), "user_name")
            .where(F.col("label") != F.col("_old"))
            .limit(1)
            .count()
        )
        labels = jumped
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(_count().alias("component_size"))
    pages = (
        edges.join(labels, "user_name")
        .select("label", "wiki", "title")
        .distinct()
        .groupBy("label")
        .agg(_count().alias("pages"))
    )
    return (
        labels.join(sizes, "label")
        .join(pages, "label")
        .select("user_name", F.col("label").alias("component"), "component_size", "pages")
    )


# Reference SQL (DuckDB, tables as views under their names) -----------------

# True when user_name is an IPv4 or IPv6 address.
IS_ADDRESS_SQL = (
    f"coalesce(regexp_full_match(user_name, '{IPV4_PATTERN[1:-2]}') "
    f"OR regexp_full_match(user_name, '{IPV6_PATTERN[1:-2]}'), false)"
)

DISTINCT_EDITORS_DAILY_SQL = f"""WITH {CHANGES_CTE_SQL}
SELECT utc_date AS event_date, wiki,
       count(DISTINCT user_name) AS editors,
       count(DISTINCT user_name) FILTER (WHERE bot) AS bot_editors,
       count(DISTINCT user_name) FILTER (WHERE {IS_ADDRESS_SQL}) AS anonymous_editors,
       count(*) AS changes
FROM changes GROUP BY ALL"""

NEW_EDITORS_DAILY_SQL = f"""WITH {CHANGES_CTE_SQL}
SELECT first_date AS event_date, wiki, count(*) AS new_editors,
       count(*) FILTER (WHERE {IS_ADDRESS_SQL}) AS new_anonymous
FROM (SELECT wiki, user_name, min(utc_date) AS first_date
      FROM changes WHERE user_name IS NOT NULL GROUP BY ALL)
GROUP BY ALL"""

ANONYMOUS_SHARE_SQL = f"""WITH {CHANGES_CTE_SQL}
SELECT utc_date AS event_date, wiki, count(*) AS total_events,
       count(*) FILTER (WHERE {IS_ADDRESS_SQL}) AS anonymous_events,
       (count(*) FILTER (WHERE {IS_ADDRESS_SQL})) / count(*) AS anonymous_share
FROM changes GROUP BY ALL"""

EDITOR_ACTIVITY_HISTOGRAM_SQL = f"""WITH {CHANGES_CTE_SQL}
SELECT wiki,
       CASE WHEN n = 1 THEN '1' WHEN n <= 5 THEN '2-5' WHEN n <= 20 THEN '6-20'
            WHEN n <= 100 THEN '21-100' ELSE '101+' END AS bucket,
       count(*) AS editors, CAST(sum(n) AS BIGINT) AS changes,
       count(*) FILTER (WHERE any_bot) AS bot_editors
FROM (SELECT wiki, user_name, count(*) AS n, coalesce(bool_or(bot), false) AS any_bot
      FROM changes WHERE user_name IS NOT NULL GROUP BY ALL)
GROUP BY ALL"""

TOP_BOTS_SQL = f"""WITH {CHANGES_CTE_SQL},
per_account AS (
    SELECT wiki, user_name, count(*) AS changes
    FROM changes WHERE bot AND user_name IS NOT NULL GROUP BY ALL)
SELECT wiki, rank, user_name, changes, share FROM (
    SELECT wiki, user_name, changes,
           CAST(row_number() OVER (PARTITION BY wiki ORDER BY changes DESC, user_name) AS INTEGER) AS rank,
           changes / sum(changes) OVER (PARTITION BY wiki) AS share
    FROM per_account)
WHERE rank <= 5"""
