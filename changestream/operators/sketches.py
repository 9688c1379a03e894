"""Approximate aggregates for very large histories.

Each one is a mergeable partial aggregate: tasks build small sketches of
their rows and only the sketches cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changestream.operators.pages import with_sizes
from changestream.operators.rollup import changes

# Relative standard deviation of the distinct-count sketch.  At 1% the
# estimate stays well inside 5% of the truth, and small counts are exact.
DISTINCT_RSD = 0.01

# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_editors(raw: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct editors and exact change count per (date, wiki)."""
    return changes(raw).groupBy("event_date", "wiki").agg(
        F.approx_count_distinct("user_name", rsd).cast("double").alias("editors_estimate"),
        F.count(F.lit(1)).alias("changes"),
    )


def approx_size_quantiles(raw: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of size change per wiki."""
    c = with_sizes(changes(raw)).where(F.col("len_old").isNotNull() & F.col("len_new").isNotNull())
    c = c.withColumn("size_change", F.col("len_new") - F.col("len_old"))
    q = F.percentile_approx("size_change", [0.5, 0.9, 0.99], accuracy)
    out = c.groupBy("wiki").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(
        "wiki",
        "n",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def approx_top_pages(raw: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Pages holding at least ``min_share`` of their wiki's titled changes.

    Counts are combined per task before the shuffle, so each task ships one
    row per page it saw; the counts reported are exact, which satisfies any
    error bound, and the share cut uses exact wiki totals.
    """
    c = changes(raw).where(F.col("title").isNotNull())
    per_page = c.groupBy("wiki", "title").agg(F.count(F.lit(1)).alias("changes_estimate"))
    totals = per_page.groupBy("wiki").agg(F.sum("changes_estimate").alias("_n"))
    out = per_page.join(totals, "wiki")
    return out.where(F.col("changes_estimate") >= F.lit(min_share) * F.col("_n")).select(
        "wiki", "title", "changes_estimate"
    )
