"""Ordered reads and layouts of the stored tables, with rows made up for the test."""

from __future__ import annotations

import datetime as dt
import glob

from changestream.operators import rollup
from changestream.schemas import ROLLUP_SCHEMA
from tests.test_stored_tables import raw

ROWS = [
    ("2024-05-06", "b", "2024-05-06 01:00:00", "2", {"title": "tie"}),
    ("2024-05-06", "b", "2024-05-06 01:00:00", "1", {"title": "tie first"}),
    ("2024-05-06", "b", "2024-05-06 01:30:00", "0", {"title": "newest"}),
    ("2024-05-06", "B", "2024-05-06 02:00:00", "5", {"title": "capital"}),
    ("2024-05-05", "z", "2024-05-05 03:00:00", "9", {"title": "earlier day"}),
]


def test_previews_and_latest_changes_are_in_order(spark):
    table = raw(spark, ROWS)
    titles = [r.title for r in rollup.preview_raw(table, 4).collect()]
    assert titles == ["earlier day", "capital", "newest", "tie first"]
    latest = rollup.latest_changes(table, "2024-05-06", "b", 1)
    assert [r.title for r in latest.collect()] == ["newest", "tie first", "tie"]
    assert rollup.latest_changes(table, "2024-05-07", "b", 1).collect() == []


def test_a_day_of_a_wiki_by_hour_and_type(spark):
    day = dt.date(2024, 5, 6)
    rows = [(day, "b", 7, "new", 1, 0), (day, "b", 7, "edit", 2, 1), (day, "b", 3, "new", 3, 3), (day, "B", 1, "new", 4, 0)]
    found = rollup.wiki_day_profile(spark.createDataFrame(rows, ROLLUP_SCHEMA), day, "b").collect()
    assert [(r.event_hour, r.change_type) for r in found] == [(3, "new"), (7, "edit"), (7, "new")]
