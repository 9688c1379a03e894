"""Page reports: growth, largest edits, busiest pages, edit rhythm, revisions.

Sizes and revision ids come from the stored event JSON (``length`` and
``revision``), read only when they are JSON integers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changestream.functions import json_int, seconds_between
from changestream.operators.editors import top_k
from changestream.operators.rollup import CHANGES_CTE_SQL, changes


def _count():
    return F.count(F.lit(1))


def with_sizes(df: DataFrame) -> DataFrame:
    """Adds ``len_old`` and ``len_new`` from the stored JSON."""
    v = F.try_parse_json(F.col("raw_json"))
    return df.withColumns(
        {"len_old": json_int(v, "$.length.old"), "len_new": json_int(v, "$.length.new")}
    )


def page_growth(raw: DataFrame) -> DataFrame:
    """Net bytes added and latest known size of every page."""
    c = with_sizes(changes(raw).where(F.col("title").isNotNull()))
    sized = F.col("len_new").isNotNull()
    latest_key = F.when(sized, F.struct("timestamp_event", "source_event_id"))
    return c.groupBy("wiki", "title").agg(
        _count().alias("changes"),
        F.count("len_new").alias("sized"),
        F.coalesce(
            F.sum(F.when(sized, F.col("len_new") - F.coalesce(F.col("len_old"), F.lit(0)))),
            F.lit(0),
        ).cast("bigint").alias("net_bytes"),
        F.max_by("len_new", latest_key).alias("latest_length"),
    )


def wiki_size_history(raw: DataFrame) -> DataFrame:
    """Pages and bytes of each wiki at the end of every date on which one of its pages got a size.

    A page keeps its size until its next change that states one.  So only what
    each page's last size of a date adds to its size before is summed up; the
    running totals then go over one row for each date of a wiki.
    """
    c = with_sizes(changes(raw).where(F.col("title").isNotNull())).where(F.col("len_new").isNotNull())
    last = F.max_by("len_new", F.struct("timestamp_event", "source_event_id", "len_new"))
    sizes = c.groupBy("wiki", "title", "event_date").agg(last.alias("size"))
    before = F.lag("size").over(Window.partitionBy("wiki", "title").orderBy("event_date"))
    steps = sizes.select(
        "event_date",
        "wiki",
        before.isNull().cast("bigint").alias("new_pages"),
        (F.col("size") - F.coalesce(before, F.lit(0))).alias("growth"),
    )
    daily = steps.groupBy("event_date", "wiki").agg(
        F.sum("new_pages").alias("new_pages"), F.sum("growth").alias("growth_bytes")
    )
    so_far = Window.partitionBy("wiki").orderBy("event_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "event_date",
        "wiki",
        F.sum("new_pages").over(so_far).alias("pages"),
        F.sum("growth_bytes").over(so_far).alias("total_bytes"),
        "growth_bytes",
    )


def largest_edits(raw: DataFrame, k: int = 10) -> DataFrame:
    """The k largest absolute size changes per (date, wiki)."""
    c = with_sizes(changes(raw))
    cand = c.where(F.col("len_old").isNotNull() & F.col("len_new").isNotNull()).withColumn(
        "size_change", F.col("len_new") - F.col("len_old")
    )
    order = [
        F.abs(F.col("size_change")).desc(),
        F.col("source_event_id").asc(),
        F.col("timestamp_event").asc(),
    ]
    ranked = top_k(cand, ["event_date", "wiki"], order, k)
    return ranked.select(
        "event_date", "wiki", "rank", "source_event_id", "timestamp_event", "title", "size_change"
    )


def top_pages(raw: DataFrame, k: int = 10) -> DataFrame:
    """The k most changed pages per (date, wiki)."""
    c = changes(raw).where(F.col("title").isNotNull())
    per_page = c.groupBy("event_date", "wiki", "title").agg(_count().alias("changes"))
    ranked = top_k(per_page, ["event_date", "wiki"], [F.col("changes").desc(), F.col("title").asc()], k)
    return ranked.select("event_date", "wiki", "rank", "title", "changes")


def edit_interval_stats(raw: DataFrame) -> DataFrame:
    """How often each page changes: count, first, last and mean interval."""
    c = changes(raw).where(F.col("title").isNotNull())
    per_page = c.groupBy("wiki", "title").agg(
        _count().alias("changes"),
        F.min("timestamp_event").alias("first_time"),
        F.max("timestamp_event").alias("last_time"),
    )
    out = per_page.where(F.col("changes") >= 2)
    return out.withColumn(
        "mean_interval_seconds",
        seconds_between(F.col("last_time"), F.col("first_time")) / (F.col("changes") - F.lit(1)),
    )


def revision_nodes(raw: DataFrame) -> DataFrame:
    """Distinct revisions per page with the revision each one follows.

    A node's link is the greatest ``revision.old`` below its
    ``revision.new`` among the rows that carry it; ``has_old`` records
    whether any row carried an integer ``revision.old`` at all.
    """
    c = changes(raw).where(F.col("title").isNotNull())
    v = F.try_parse_json(F.col("raw_json"))
    revs = c.select(
        "wiki", "title", json_int(v, "$.revision.new").alias("rev"), json_int(v, "$.revision.old").alias("old")
    ).where(F.col("rev").isNotNull())
    return revs.groupBy("wiki", "title", "rev").agg(
        F.max(F.when(F.col("old") < F.col("rev"), F.col("old"))).alias("old"),
        F.max(F.col("old").isNotNull()).alias("has_old"),
    )


def revision_chains(raw: DataFrame) -> DataFrame:
    """Unbroken revision chains per page, the longest one, and gaps.

    Depth along predecessor links is found by pointer doubling: every round
    each node jumps to its current ancestor's ancestor and adds its
    distance, so a chain of length L needs about log2(L) rounds of joins on
    (page, revision) - no page is ever gathered into one task.
    """
    nodes = revision_nodes(raw).checkpoint()
    page = ["wiki", "title"]
    targets = nodes.select(*page, F.col("rev").alias("old"))
    linked = nodes.join(targets.withColumn("_hit", F.lit(True)), [*page, "old"], "left")
    linked = linked.select(
        *page,
        "rev",
        F.when(F.col("_hit"), F.col("old")).alias("pred"),
        F.col("has_old"),
    ).checkpoint()
    # (node, ancestor reached so far, hops to it); ancestor null once at the root.
    walk = linked.select(*page, "rev", F.col("pred").alias("anc"), F.lit(1).cast("bigint").alias("dist"))
    while True:
        pending = walk.where(F.col("anc").isNotNull()).limit(1).count()
        if pending == 0:
            break
        hop = walk.select(
            *page,
            F.col("rev").alias("anc"),
            F.col("anc").alias("_anc2"),
            F.col("dist").alias("_dist2"),
        )
        walk = (
            walk.join(hop, [*page, "anc"], "left")
            .select(
                *page,
                "rev",
                F.when(F.col("anc").isNotNull(), F.col("_anc2")).alias("anc"),
                F.when(F.col("anc").isNotNull(), F.col("dist") + F.col("_dist2"))
                .otherwise(F.col("dist"))
                .alias("dist"),
            )
            .checkpoint()
        )
    depth = walk.groupBy(*page).agg(F.max("dist").alias("longest_chain"))
    roots = linked.groupBy(*page).agg(
        _count().alias("revisions"),
        F.count_if(F.col("pred").isNull()).alias("chains"),
        F.count_if(F.col("pred").isNull() & F.col("has_old")).alias("gaps"),
    )
    return roots.join(depth, page).select(*page, "revisions", "chains", "longest_chain", "gaps")


# Reference SQL (DuckDB, tables as views under their names) -----------------

# Sizes from the stored JSON when they are JSON integers.
SIZES_CTE_SQL = f"""{CHANGES_CTE_SQL},
sized AS (
    SELECT *,
           CASE WHEN json_type(raw_json, '$.length.old') IN ('BIGINT', 'UBIGINT')
                THEN CAST(json_extract(raw_json, '$.length.old') AS BIGINT) END AS len_old,
           CASE WHEN json_type(raw_json, '$.length.new') IN ('BIGINT', 'UBIGINT')
                THEN CAST(json_extract(raw_json, '$.length.new') AS BIGINT) END AS len_new
    FROM changes)"""

PAGE_GROWTH_SQL = f"""WITH {SIZES_CTE_SQL}
SELECT wiki, title, count(*) AS changes, count(len_new) AS sized,
       CAST(coalesce(sum(len_new - coalesce(len_old, 0)) FILTER (WHERE len_new IS NOT NULL), 0) AS BIGINT) AS net_bytes,
       arg_max(len_new, (timestamp_event, source_event_id)) FILTER (WHERE len_new IS NOT NULL) AS latest_length
FROM sized WHERE title IS NOT NULL GROUP BY ALL"""

WIKI_SIZE_HISTORY_SQL = f"""WITH {SIZES_CTE_SQL},
known AS (SELECT * FROM sized WHERE title IS NOT NULL AND len_new IS NOT NULL),
ends AS (
    SELECT d.utc_date AS event_date, d.wiki, k.title,
           arg_max(k.len_new, (k.timestamp_event, k.source_event_id, k.len_new)) AS size
    FROM (SELECT DISTINCT utc_date, wiki FROM known) d JOIN known k ON k.wiki = d.wiki AND k.utc_date <= d.utc_date
    GROUP BY ALL),
totals AS (SELECT event_date, wiki, count(*) AS pages, CAST(sum(size) AS BIGINT) AS total_bytes FROM ends GROUP BY ALL)
SELECT *, total_bytes - coalesce(lag(total_bytes) OVER (PARTITION BY wiki ORDER BY event_date), 0) AS growth_bytes
FROM totals"""

TOP_PAGES_SQL = f"""WITH {CHANGES_CTE_SQL}
SELECT event_date, wiki, rank, title, changes FROM (
    SELECT utc_date AS event_date, wiki, title, count(*) AS changes,
           CAST(row_number() OVER (PARTITION BY utc_date, wiki ORDER BY count(*) DESC, title) AS INTEGER) AS rank
    FROM changes WHERE title IS NOT NULL GROUP BY utc_date, wiki, title)
WHERE rank <= 10"""

EDIT_INTERVAL_COUNTS_SQL = f"""WITH {CHANGES_CTE_SQL}
SELECT wiki, title, count(*) AS changes,
       (epoch(max(timestamp_event)) - epoch(min(timestamp_event))) / (count(*) - 1) AS mean_interval_seconds
FROM changes WHERE title IS NOT NULL GROUP BY ALL HAVING count(*) >= 2"""
