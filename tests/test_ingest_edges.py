"""Ingest, relay and rollup on small hand-made messages and frames.

All messages and frames below are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from changestream.config import prepare_session
from changestream.operators.ingest import normalize_events, validate_messages
from changestream.operators.relay import classify_frames
from changestream.plans.pipeline import ingest, rollup
from changestream.schemas import MESSAGE_SCHEMA, ROLLUP_SCHEMA
from changestream.sources.sinks import read_csv_export

# Made-up messages covering the validation and identity rules.
EDGE_MESSAGES = [
    b'{"meta":{"id":"a"},"timestamp":1704067200,"wiki":"enwiki","type":"edit","bot":true,"title":"A"}',
    b'{"meta":{"id":"a"},"timestamp":1704067200,"wiki":"enwiki","type":"edit","bot":true,"title":"A"}',
    b'{"meta":{"id":"a"},"timestamp":1704067200,"wiki":"enwiki","type":"edit"}',
    b'{"meta":{"id":"a"},"timestamp":1704067201,"wiki":"enwiki","type":"edit","bot":true}',
    '{"wiki": "eswiki", "timestamp": 1704067260, "type": "new", "title": "Año"}'.encode(),
    '{"title":"Año","type":"new","timestamp":1704067260,"wiki":"eswiki"}'.encode(),
    b'{"meta":{"id":"b"},"timestamp":"1704070799","wiki":"enwiki","type":"edit","bot":"false"}',
    b'{"meta":{"id":"c"},"timestamp":1704070800.9,"wiki":"enwiki","type":"edit","bot":null}',
    b'{"meta":{"id":"d"},"timestamp":0,"wiki":"enwiki","type":"log","bot":1}',
    b'{"meta":{"id":"e"},"timestamp":1704067200,"wiki":"enwiki"}',
    b'{"meta":{"id":"f","domain":"canary"},"timestamp":1704067200,"wiki":"enwiki","type":"edit"}',
    b'{"meta":null,"timestamp":1704067200,"wiki":"dewiki","type":"edit"}',
    b'{"timestamp":1704067200000,"wiki":"enwiki"}',
    b'{"timestamp":"1704067200.9","wiki":"enwiki"}',
    b"{}",
    b'{"timestamp":1704067200,"wiki":""}',
    b"[1]",
    b"null",
    b'{"a":1} x',
    b"{'a':1}",
    b"",
    b"\xff",
]

EXPECTED_REASONS = [None] * 12 + [
    "invalid_timestamp",
    "invalid_timestamp",
    "invalid_timestamp",
    "missing_wiki",
    "not_object",
    "not_object",
    "invalid_json",
    "invalid_json",
    "invalid_json",
    "invalid_json",
]

GOLDEN_REPORT = [
    (dt.date(1970, 1, 1), "enwiki", 0, "log", 1, 1),
    (dt.date(2024, 1, 1), "dewiki", 0, "edit", 1, 0),
    (dt.date(2024, 1, 1), "enwiki", 0, "edit", 4, 2),
    (dt.date(2024, 1, 1), "enwiki", 1, "edit", 1, 0),
    (dt.date(2024, 1, 1), "eswiki", 0, "new", 1, 0),
]


def edge_messages(spark):
    rows = [(i, 0, "site.changes", None, v, dt.datetime(2024, 1, 2)) for i, v in enumerate(EDGE_MESSAGES)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_reject_reasons_follow_the_first_failing_rule(spark):
    prepare_session(spark)
    got = {r.offset: r.reject_reason for r in validate_messages(edge_messages(spark)).collect()}
    assert [got[i] for i in range(len(EDGE_MESSAGES))] == EXPECTED_REASONS


def test_normalized_rows_follow_python_rules(spark):
    prepare_session(spark)
    rows = {r.offset: r for r in normalize_events(edge_messages(spark)).collect()}
    assert sorted(rows) == list(range(12))
    assert rows[2].bot is False and rows[2].title is None
    assert rows[4].source_event_id == rows[5].source_event_id
    assert rows[4].raw_json == '{"timestamp":1704067260,"title":"Año","type":"new","wiki":"eswiki"}'
    assert rows[6].bot is True and rows[6].event_hour == 0
    assert rows[7].bot is False and rows[7].event_hour == 1
    assert rows[8].event_date == dt.date(1970, 1, 1) and rows[8].bot is True
    assert rows[11].wiki == "dewiki" and len(rows[11].source_event_id) == 40


def test_ingest_then_rollup_gives_the_golden_report(spark, out_dir):
    prepare_session(spark)
    result = ingest(spark, edge_messages(spark), f"{out_dir}/raw", f"{out_dir}/rejects")
    assert (result.messages_read, result.accepted, result.rejected) == (22, 12, 10)
    raw = spark.read.parquet(f"{out_dir}/raw")
    assert raw.count() == 9
    run = rollup(spark, raw, f"{out_dir}/report")
    assert (run.raw_count, run.cleaned_count, run.aggregated_count) == (9, 9, 5)
    report = read_csv_export(spark, f"{out_dir}/report", ROLLUP_SCHEMA).collect()
    assert [tuple(r) for r in report] == GOLDEN_REPORT
    csv_files = [f for f in os.listdir(f"{out_dir}/report") if f.endswith(".csv")]
    assert len(csv_files) == 1
    with open(f"{out_dir}/report/{csv_files[0]}", encoding="utf-8") as fh:
        assert fh.readline().strip() == "event_date,wiki,event_hour,change_type,total_events,bot_events"


def test_ingesting_twice_changes_nothing(spark, out_dir):
    prepare_session(spark)
    ingest(spark, edge_messages(spark), f"{out_dir}/raw", f"{out_dir}/rejects")
    first = sorted(tuple(r) for r in spark.read.parquet(f"{out_dir}/raw").collect())
    ingest(spark, edge_messages(spark), f"{out_dir}/raw", f"{out_dir}/rejects")
    assert sorted(tuple(r) for r in spark.read.parquet(f"{out_dir}/raw").collect()) == first


def test_empty_input_gives_a_header_only_csv(spark, out_dir):
    empty = spark.createDataFrame([], "timestamp_event timestamp, wiki string, change_type string, bot boolean")
    rollup(spark, empty, f"{out_dir}/report")
    csv_files = [f for f in os.listdir(f"{out_dir}/report") if f.endswith(".csv")]
    with open(f"{out_dir}/report/{csv_files[0]}", encoding="utf-8") as fh:
        assert fh.read().strip() == "event_date,wiki,event_hour,change_type,total_events,bot_events"


def test_frames_split_into_payloads_and_outcomes(spark):
    prepare_session(spark)
    # Made-up capture frames: heartbeat, split payload, CRLF, canary, null meta.
    frames = [
        (":ok",),
        ('event: message\nid: 1\ndata: {"a":\ndata: 1}',),
        ('event: message\r\ndata: {"a":2}\r\n',),
        ('data:{"meta":{"domain":"canary"}}',),
        ('data: {"meta":null}',),
        ("data: [1]",),
        ("data: {'a':1}",),
    ]
    df = spark.createDataFrame(
        [("f", i, dt.datetime(2024, 1, 1), t[0]) for i, t in enumerate(frames)],
        "capture_file string, frame_no bigint, received_at timestamp, frame string",
    )
    got = {r.frame_no: (r.payload, r.outcome) for r in classify_frames(df).collect()}
    assert got[0] == ("", "empty")
    assert got[1] == ('{"a":\n1}', "relayed")
    assert got[2] == ('{"a":2}', "relayed")
    assert got[3][1] == "canary"
    assert got[4][1] == "bad_meta"
    assert got[5][1] == "not_object"
    assert got[6][1] == "invalid_json"


def test_buckets_ignore_the_session_time_zone(spark):
    from changestream.functions import utc_date, utc_hour

    df = spark.createDataFrame([(1704067200,), (-1,)], "s bigint").select(F.timestamp_seconds("s").alias("ts"))
    got = [(r.d, r.h) for r in df.select(utc_date(F.col("ts")).alias("d"), utc_hour(F.col("ts")).alias("h")).collect()]
    assert got == [(dt.date(2024, 1, 1), 0), (dt.date(1969, 12, 31), 23)]
