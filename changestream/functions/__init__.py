"""Column expressions shared by batch and streaming jobs."""

from changestream.functions.events import (
    canonical_json,
    epoch_seconds,
    event_identity,
    field,
    frame_payload,
    is_json_object_text,
    is_object,
    json_int,
    strict_json,
    text_field,
    truthy,
    utf8_text,
)
from changestream.functions.identity import is_address, salted_hash
from changestream.functions.timebuckets import (
    iso_weekday,
    parse_utc_iso,
    seconds_between,
    utc_date,
    utc_hour,
    utc_hour_start,
    utc_minute_start,
)

__all__ = [
    "canonical_json",
    "epoch_seconds",
    "event_identity",
    "field",
    "frame_payload",
    "is_address",
    "is_json_object_text",
    "is_object",
    "iso_weekday",
    "json_int",
    "parse_utc_iso",
    "salted_hash",
    "seconds_between",
    "strict_json",
    "text_field",
    "truthy",
    "utc_date",
    "utc_hour",
    "utc_hour_start",
    "utc_minute_start",
    "utf8_text",
]
