"""Jobs on small tables made up for the test, where text and dates are unusual."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from changestream.functions import is_address
from changestream.functions.events import strict_json
from changestream.operators import editors, text
from changestream.plans import pipeline
from changestream.schemas import RAW_COLUMNS

SCHEMA = (
    "event_date date, wiki string, event_hour int, timestamp_event timestamp, source_event_id string, title string, "
    "user_name string, change_type string, bot boolean, server_name string, comment string, raw_json string"
)


def raw(spark, rows):
    """rows: stored date, wiki, event time in UTC, id, and more columns by name."""
    out = []
    for date, wiki, when, event_id, more in rows:
        at = dt.datetime.fromisoformat(when).replace(tzinfo=dt.timezone.utc)
        values = {
            "event_date": dt.date.fromisoformat(date), "wiki": wiki, "event_hour": at.hour, "timestamp_event": at,
            "source_event_id": event_id, "change_type": "edit", "bot": False, "raw_json": "{}", "user_name": "Ann", "title": "T",
        } | more
        out.append(tuple(values.get(c) for c in RAW_COLUMNS))
    return spark.createDataFrame(out, SCHEMA)


def test_report_keeps_line_breaks_quotes_and_empty_text(spark, out_dir):
    wikis = ["a\nb", 'say "x"', "", " pad "]
    rows = raw(spark, [("2024-05-06", w, "2024-05-06T01:00", str(i), {}) for i, w in enumerate(wikis)])
    rows.write.parquet(f"{out_dir}/raw_changes.parquet")
    report = pipeline.rollup_report(spark, out_dir, f"{out_dir}/out", f"{out_dir}/table").collect()
    assert sorted(r["wiki"] for r in report) == sorted(wikis)
    assert spark.read.parquet(f"{out_dir}/table").where("wiki is not null").count() == len(wikis)


def test_only_a_single_json_value_is_valid(spark):
    texts = ['{"a":1},2],[3', '{"a":1} x', '{"a":1}', "[1,2]", "1,2", "null"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", strict_json(F.col("t")).isNotNull().alias("ok"))
    assert {r["t"] for r in df.collect() if r["ok"]} == {'{"a":1}', "[1,2]", "null"}


def test_address_may_not_end_in_a_line_break(spark):
    df = spark.createDataFrame([("10.0.0.1",), ("10.0.0.1\n",), ("::1",), ("::1\n",)], "u string")
    assert [r[0] for r in df.select(is_address(F.col("u"))).collect()] == [True, False, True, False]


def test_terms_are_cut_before_lower_casing(spark):
    rows = raw(spark, [("2024-05-06", "a", "2024-05-06T01:00", "1", {"comment": "İstanbul x X"}), ("2024-05-06", "a", "2024-05-06T01:00", "2", {"comment": "x"})])
    got = {(r["term"], r["occurrences"], r["changes"]) for r in text.comment_terms(rows).collect()}
    assert got == {("x", 3, 2), ("İstanbul".lower(), 1, 1)}


def test_retention_counts_weeks_from_each_editors_first(spark):
    days = [("Ann", "2024-05-06"), ("Ann", "2024-05-14"), ("Bo", "2024-05-12"), ("Cy", "2024-05-13"), ("10.0.0.1", "2024-05-06")]
    rows = raw(spark, [(d, "a", f"{d}T01:00", str(i), {"user_name": u}) for i, (u, d) in enumerate(days)])
    got = {(str(r[0]), *r[1:]) for r in editors.editor_retention(rows).collect()}
    assert got == {("2024-05-06", 0, 2, 2, 1.0), ("2024-05-06", 1, 2, 1, 0.5), ("2024-05-13", 0, 1, 1, 1.0)}
