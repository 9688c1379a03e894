"""Schemas and keys of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

RAW_KEY = ["event_date", "wiki", "event_hour", "timestamp_event", "source_event_id"]
ROLLUP_KEY = ["event_date", "wiki", "event_hour", "change_type"]

RAW_SCHEMA = T.StructType(
    [
        T.StructField("event_date", T.DateType()),
        T.StructField("wiki", T.StringType()),
        T.StructField("event_hour", T.IntegerType()),
        T.StructField("timestamp_event", T.TimestampType()),
        T.StructField("source_event_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("change_type", T.StringType()),
        T.StructField("bot", T.BooleanType()),
        T.StructField("server_name", T.StringType()),
        T.StructField("comment", T.StringType()),
        T.StructField("raw_json", T.StringType()),
    ]
)
RAW_COLUMNS = RAW_SCHEMA.fieldNames()

ROLLUP_SCHEMA = T.StructType(
    [
        T.StructField("event_date", T.DateType()),
        T.StructField("wiki", T.StringType()),
        T.StructField("event_hour", T.IntegerType()),
        T.StructField("change_type", T.StringType()),
        T.StructField("total_events", T.LongType()),
        T.StructField("bot_events", T.LongType()),
    ]
)
ROLLUP_COLUMNS = ROLLUP_SCHEMA.fieldNames()

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("offset", T.LongType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("topic", T.StringType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

FRAME_SCHEMA = T.StructType(
    [
        T.StructField("capture_file", T.StringType()),
        T.StructField("frame_no", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("frame", T.StringType()),
    ]
)

LEGACY_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("wiki", T.StringType()),
        T.StructField("bot", T.BooleanType()),
        T.StructField("server_name", T.StringType()),
        T.StructField("comment", T.StringType()),
        T.StructField("timestamp_event", T.TimestampType()),
        T.StructField("parsed_date", T.StringType()),
    ]
)

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("reject_reason", T.StringType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# Reject reasons of the ingest validator, in the order they are checked.
REJECT_REASONS = ["invalid_json", "not_object", "invalid_timestamp", "missing_wiki"]

# Relay outcomes, in the order they are checked.
RELAY_OUTCOMES = ["empty", "invalid_json", "not_object", "bad_meta", "canary", "relayed"]

# Namespace and table names of the catalog layout.
DEFAULT_DATABASE = "site_changes"
RAW_TABLE = "recent_changes_raw"
ROLLUP_TABLE = "changes_by_wiki_hour"
LEGACY_TABLE = "recent_changes"
DEFAULT_TOPIC = "site.changes"
