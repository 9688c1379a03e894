"""Archiving, recovery of rejects and reviews; all rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from changestream.operators import reviews
from changestream.schemas import RAW_COLUMNS, ROLLUP_SCHEMA
from changestream.streaming.reviews import stream_review_status
from tests.helpers import assert_same_rows, duck
from tests.test_stored_tables import raw

CUTOFF = dt.date(2024, 5, 20)


def at(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


# Archive ------------------------------------------------------------------


def _stores(spark, folder):
    rows = [
        ("2024-05-19", "a", "2024-05-19T23:59:59", "1", {}),
        ("2024-05-19", "a", "2024-05-20T00:00:00", "2", {}),  # under a wrong date
        ("2024-05-21", "a", "2024-05-18T01:00:00", "3", {"change_type": None}),  # likewise, and in no rollup
        ("2024-05-18", "b", "2024-05-18T01:00:00", "4", {}),
        ("2024-05-22", "b", "2024-05-22T01:00:00", "5", {}),
    ]
    raw(spark, rows).write.parquet(f"{folder}/raw_changes.parquet")
    day = dt.date(2024, 5, 18)
    hours = [(day, "b", 1, "edit", 9, 9), (day, "c", 1, "edit", 5, 0)]
    spark.createDataFrame(hours, ROLLUP_SCHEMA).write.parquet(f"{folder}/hourly_counts.parquet")


def _ids(spark, path):
    return sorted(r.source_event_id for r in spark.read.parquet(path).select(*RAW_COLUMNS).collect())


ARCHIVED = [(dt.date(2024, 5, 18), 2, 6), (dt.date(2024, 5, 19), 1, 1)]


# Recovery -----------------------------------------------------------------


# Reviews ------------------------------------------------------------------

REVIEW = "review_id bigint, wiki string, source_event_id string, timestamp_event timestamp, verdict string, reviewed_at timestamp"


def test_page_history_knows_verdicts_as_they_stood(spark):
    times = ["2024-05-06T01:00:00", "2024-05-06T01:00:00", "2024-05-06T02:00:00", "2024-05-08T00:00:00"]
    table = raw(spark, [(t[:10], "a", t, str(i), {}) for i, t in enumerate(times)])
    first, third = at(times[0]), at(times[2])
    judged = [
        (1, "a", "0", first, "flagged", at("2024-05-06T01:30:00")),
        (2, "a", "0", first, "ok", at("2024-05-06T02:00:00")),  # not before the third change
        (3, "a", "0", first, None, at("2024-05-06T03:00:00")),
        (4, "a", "2", third, "ok", at("2024-05-07T00:00:00")),
        (5, "a", "2", third, "reverted", at("2024-05-07T00:00:00")),
        (6, "a", "gone", first, "reverted", at("2024-05-06T01:30:00")),
    ]
    got = reviews.page_review_history(table, spark.createDataFrame(judged, REVIEW)).collect()
    assert sorted((r.source_event_id, *r[-3:]) for r in got) == [("0", 0, 0, 0), ("1", 0, 0, 0), ("2", 2, 1, 1), ("3", 3, 2, 1)]


@pytest.mark.parametrize("late", ["raw_changes", "change_reviews"])
def test_the_board_is_the_same_whichever_stream_comes_first(spark, sf0001, out_dir, late):
    for name in ("raw_changes", "change_reviews"):
        rows = spark.read.parquet(f"{sf0001}/{name}.parquet")
        rows.repartition(3 if name == late else 1).write.parquet(f"{out_dir}/{name}.parquet")
    got = stream_review_status(spark, out_dir)
    assert_same_rows(got.collect(), duck(sf0001, reviews.REVIEW_STATUS_SQL))
