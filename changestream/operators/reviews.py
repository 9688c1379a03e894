"""Patrollers' verdicts joined with the changes they judge.

A review belongs to the changes with its wiki, event id and event time.  Of
several verdicts on a change the last one counts, by time and then by review
id; reviews without a verdict are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changestream.functions.timebuckets import hour_index
from changestream.operators.rollup import CHANGES_CTE_SQL
from changestream.schemas import RAW_KEY

#: What a review and its change have in common.
REVIEWED_CHANGE = ["wiki", "source_event_id", "timestamp_event"]

#: Verdicts that object to a change.
OBJECTIONS = ["flagged", "reverted"]

PAGE_HISTORY = ["earlier_changes", "earlier_reviewed", "earlier_objected"]


def objects(verdict: Column) -> Column:
    return verdict.isin(*OBJECTIONS)


def last_verdict() -> Column:
    """Aggregate: the verdict that counts, with its time and review id in front; null if there is none."""
    return F.max(F.when(F.col("verdict").isNotNull(), F.struct("reviewed_at", "review_id", "verdict")))


def verdicts(reviews: DataFrame) -> DataFrame:
    """Each reviewed change once, with the ``verdict`` that counts."""
    last = reviews.groupBy(*REVIEWED_CHANGE).agg(last_verdict().alias("_last"))
    return last.where(F.col("_last").isNotNull()).select(*REVIEWED_CHANGE, "_last.verdict")


def verdict_steps(reviews: DataFrame) -> DataFrame:
    """Every verdict as what it adds to the counts of reviewed and of objected changes.

    A first verdict adds a reviewed change; a later one only moves the change
    between objected and not.
    """
    w = Window.partitionBy(*REVIEWED_CHANGE).orderBy("reviewed_at", "review_id")
    objected = objects(F.col("verdict")).cast("bigint")
    return reviews.where(F.col("verdict").isNotNull()).select(
        *REVIEWED_CHANGE,
        "reviewed_at",
        F.when(F.row_number().over(w) == 1, 1).otherwise(0).cast("bigint").alias("earlier_reviewed"),
        (objected - F.coalesce(F.lag(objected).over(w), F.lit(0))).alias("earlier_objected"),
    )


def with_page_history(rows: DataFrame, reviews: DataFrame) -> DataFrame:
    """Adds what was known of each change's page just before the change.

    ``earlier_changes`` counts the page's changes before that moment,
    ``earlier_reviewed`` those with a verdict by then and ``earlier_objected``
    those whose verdict then was an objection.  Nothing from that moment on
    plays a part.  Rows without a title have no page and get zeros.

    Changes and verdicts are summed up by page and moment, then within each hour
    of a page and over its hours.  So no task holds more of a busy page than
    one hour's moments, or one row for each of its hours.
    """
    page = ["wiki", "title"]
    titled = rows.where(F.col("title").isNotNull()).select(*REVIEWED_CHANGE, "title")
    none = F.lit(0).cast("bigint")
    made = titled.select(
        *page,
        F.col("timestamp_event").alias("_at"),
        F.lit(1).cast("bigint").alias("earlier_changes"),
        none.alias("earlier_reviewed"),
        none.alias("earlier_objected"),
    )
    judged = titled.join(verdict_steps(reviews), REVIEWED_CHANGE).select(
        *page,
        F.greatest("reviewed_at", "timestamp_event").alias("_at"),
        none.alias("earlier_changes"),
        "earlier_reviewed",
        "earlier_objected",
    )
    totals = [F.sum(c).alias(c) for c in PAGE_HISTORY]
    moments = made.unionByName(judged).groupBy(*page, "_at").agg(*totals).withColumn("_hour", hour_index(F.col("_at")))

    def before(order: str, *groups: str) -> list[Column]:
        w = Window.partitionBy(*groups).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return [F.coalesce(F.sum(c).over(w), F.lit(0)).alias(f"{c}{order}") for c in PAGE_HISTORY]

    hours = moments.groupBy(*page, "_hour").agg(*totals).select(*page, "_hour", *before("_hour", *page))
    known = moments.select(*page, "_hour", "_at", *before("_at", *page, "_hour")).join(hours, [*page, "_hour"])
    known = known.select(
        *page, F.col("_at").alias("timestamp_event"), *[(F.col(f"{c}_at") + F.col(f"{c}_hour")).alias(c) for c in PAGE_HISTORY]
    )
    return rows.join(known, [*page, "timestamp_event"], "left").fillna(0, subset=PAGE_HISTORY)


def page_review_history(raw: DataFrame, reviews: DataFrame) -> DataFrame:
    """The page history of every change that has a title."""
    titled = raw.where(F.col("title").isNotNull()).select(*RAW_KEY, "title")
    return with_page_history(titled, reviews).select(*RAW_KEY, "title", *PAGE_HISTORY)


def review_status(statuses: DataFrame) -> DataFrame:
    """Per date and wiki: changes, how many have a verdict, and how many an objection.

    ``statuses`` has one row for each reviewed or stored change: how many
    ``changes`` are stored under its key, and its ``verdict``.
    """
    n, verdict = F.col("changes"), F.col("verdict")
    board = statuses.where(n > 0).groupBy("event_date", "wiki").agg(
        F.sum(n).alias("changes"),
        F.sum(F.when(verdict.isNotNull(), n).otherwise(0)).alias("reviewed"),
        F.sum(F.when(objects(verdict), n).otherwise(0)).alias("objected"),
    )
    share = F.when(F.col("reviewed") > 0, F.col("objected") / F.col("reviewed"))
    return board.withColumn("objected_share", share)


# Reference SQL (DuckDB, tables as views under their names) -----------------

PAGE_REVIEW_HISTORY_SQL = """WITH pairs AS (
    SELECT t.event_date, t.wiki, t.event_hour, t.timestamp_event, t.source_event_id, t.title,
           e.timestamp_event AS earlier, e.event_date AS earlier_date, e.event_hour AS earlier_hour,
           e.source_event_id AS earlier_id
    FROM raw_changes t LEFT JOIN raw_changes e
      ON e.wiki = t.wiki AND e.title = t.title AND e.timestamp_event < t.timestamp_event
    WHERE t.title IS NOT NULL),
judged AS (
    SELECT p.*, (SELECT arg_max(r.verdict, (r.reviewed_at, r.review_id)) FROM change_reviews r
                 WHERE r.wiki = p.wiki AND r.source_event_id = p.earlier_id AND r.timestamp_event = p.earlier
                   AND r.reviewed_at < p.timestamp_event AND r.verdict IS NOT NULL) AS verdict
    FROM pairs p)
SELECT event_date, wiki, event_hour, timestamp_event, source_event_id, title, count(earlier) AS earlier_changes,
       count(verdict) AS earlier_reviewed, count(*) FILTER (WHERE verdict IN ('flagged', 'reverted')) AS earlier_objected
FROM judged GROUP BY ALL"""

REVIEW_STATUS_SQL = f"""WITH {CHANGES_CTE_SQL},
last AS (
    SELECT wiki, source_event_id, timestamp_event, arg_max(verdict, (reviewed_at, review_id)) AS verdict
    FROM change_reviews WHERE verdict IS NOT NULL GROUP BY ALL),
counted AS (
    SELECT utc_date AS event_date, c.wiki, count(*) AS changes, count(verdict) AS reviewed,
           count(*) FILTER (WHERE verdict IN ('flagged', 'reverted')) AS objected
    FROM changes c LEFT JOIN last USING (wiki, source_event_id, timestamp_event) GROUP BY ALL)
SELECT *, CASE WHEN reviewed > 0 THEN objected / reviewed END AS objected_share FROM counted"""
