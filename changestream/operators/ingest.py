"""Ingest: validate messages, shape events into raw rows, keep the latest.

A message is rejected with the first failing reason:

* ``invalid_json``: the value is not UTF-8 holding exactly one strict JSON value
* ``not_object``: the value is an array, scalar or null
* ``invalid_timestamp``: ``timestamp`` is not usable as epoch seconds
* ``missing_wiki``: ``wiki`` is absent or falsy

Accepted events become rows of the raw table.  Rows are keyed by
(event_date, wiki, event_hour, timestamp_event, source_event_id); a later
delivery of the same key replaces the whole earlier row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changestream.functions import (
    canonical_json,
    field,
    is_json_object_text,
    strict_json,
    text_field,
    utc_date,
    utc_hour,
    utf8_text,
)
from changestream.functions.events import in_epoch_range, truthy_json
from changestream.schemas import RAW_COLUMNS, RAW_KEY

_TEXT_FIELDS = {
    "wiki": "$.wiki",
    "title": "$.title",
    "user_name": "$.user",
    "change_type": "$.type",
    "server_name": "$.server_name",
    "comment": "$.comment",
}


def decode_messages(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Adds ``_event`` (variant or null), ``_secs`` and ``reject_reason``.

    ``reject_reason`` is null for a message ingest accepts.  Each value is
    parsed once: the decode runs in stages, and the reason refers to a
    non-deterministic marker made in the stage below it.  A later filter on
    the reason can therefore not be pushed below that stage, where it would
    inline, and repeat, the parse.
    """
    staged = messages.withColumn("_text", utf8_text(F.col(value_col)))
    staged = staged.withColumns(
        {"_event": strict_json(F.col("_text")), "_is_object": is_json_object_text(F.col("_text"))}
    )
    v = F.col("_event")
    staged = staged.withColumns(
        {
            "_ts_raw": F.try_variant_get(v, "$.timestamp", "bigint"),
            "_wiki_json": F.to_json(field(v, "$.wiki")),
        }
    )
    staged = staged.withColumns(
        {
            "_secs": in_epoch_range(F.col("_ts_raw")),
            "_wiki_ok": truthy_json(F.col("_wiki_json")),
            "_stage": F.rand(0),
        }
    )
    reason = F.when(F.col("_stage") >= F.lit(0), _reason_chain(v))
    decoded = staged.withColumn("reject_reason", reason)
    return decoded.drop("_text", "_is_object", "_ts_raw", "_wiki_json", "_wiki_ok", "_stage")


def _reason_chain(v: Column) -> Column:
    return (
        F.when(v.isNull(), F.lit("invalid_json"))
        .when(~F.col("_is_object"), F.lit("not_object"))
        .when(F.col("_secs").isNull(), F.lit("invalid_timestamp"))
        .when(~F.col("_wiki_ok"), F.lit("missing_wiki"))
    )


def shape_raw_rows(accepted: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Accepted decoded messages as the twelve raw columns (plus ``keep``)."""
    v = F.col("_event")
    ts = F.timestamp_seconds(F.col("_secs"))
    staged = accepted.select(
        *[F.col(c) for c in keep],
        ts.alias("timestamp_event"),
        *[text_field(v, path).alias(name) for name, path in _TEXT_FIELDS.items()],
        F.to_json(field(v, "$.bot")).alias("_bot_json"),
        F.to_json(field(v, "$.meta.id")).alias("_id_json"),
        text_field(v, "$.meta.id").alias("_id_text"),
        canonical_json(v).alias("raw_json"),
    )
    staged = staged.withColumns(
        {"bot": truthy_json(F.col("_bot_json")), "_id_ok": truthy_json(F.col("_id_json"))}
    )
    source_id = F.when(F.col("_id_ok"), F.col("_id_text")).otherwise(F.sha1(F.encode(F.col("raw_json"), "UTF-8")))
    return staged.select(
        *[F.col(c) for c in keep],
        utc_date(F.col("timestamp_event")).alias("event_date"),
        F.col("wiki"),
        utc_hour(F.col("timestamp_event")).alias("event_hour"),
        F.col("timestamp_event"),
        source_id.alias("source_event_id"),
        *[F.col(c) for c in RAW_COLUMNS[5:]],
    )


def validate_messages(messages: DataFrame) -> DataFrame:
    """Reject reason of every message (null when accepted)."""
    return decode_messages(messages).select("offset", "partition", "topic", "reject_reason")


def normalize_events(messages: DataFrame) -> DataFrame:
    """Every accepted message as a raw row keyed by its offset."""
    decoded = decode_messages(messages).where(F.col("reject_reason").isNull())
    return shape_raw_rows(decoded, keep=["offset"])


MESSAGE_IDENTITY = ("topic", "partition", "offset")


def split_messages(
    messages: DataFrame,
    order: Sequence[str] = ("offset",),
    identity: Sequence[str] = MESSAGE_IDENTITY,
) -> tuple[DataFrame, DataFrame]:
    """(accepted raw rows with their ``order`` columns, rejects).

    Rejects keep the message ``identity`` columns, the reason and the value.
    """
    decoded = decode_messages(messages)
    accepted = shape_raw_rows(decoded.where(F.col("reject_reason").isNull()), keep=list(order))
    rejects = decoded.where(F.col("reject_reason").isNotNull()).select(
        *identity, "reject_reason", "value"
    )
    return accepted, rejects


def shape_messages(
    messages: DataFrame, order: Sequence[str] = ("offset",), identity: Sequence[str] = MESSAGE_IDENTITY
) -> DataFrame:
    """Every message once: its identity and order, the reason and value of a reject, else its raw columns.

    Written to storage, one pass over the log serves rejects, merge and counts.
    """
    decoded = decode_messages(messages)
    rejected = F.col("reject_reason").isNotNull()
    kept = list(dict.fromkeys([*identity, *order]))
    return shape_raw_rows(
        decoded.withColumn("value", F.when(rejected, F.col("value"))), keep=[*kept, "reject_reason", "value"]
    )


def ingest_metrics(position: str = "offset") -> list[Column]:
    """Counts over shaped messages, and where and what the last accepted one was."""
    accepted = F.col("reject_reason").isNull()
    at = F.when(accepted, F.col(position))
    return [
        F.count(F.lit(1)).alias("messages_read"),
        F.count_if(accepted).alias("accepted"),
        F.count_if(~accepted).alias("rejected"),
        F.max(position).alias("last_offset"),
        F.max(at).alias("last_accepted_offset"),
        F.max_by("title", at).alias("last_title"),
        F.max_by("change_type", at).alias("last_type"),
    ]


def keep_latest(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` tuple.

    Runs as an aggregate with ``max_by`` so each task combines its own rows
    before the shuffle; a key repeated many times never gathers as a list.
    """
    columns = list(columns if columns is not None else [c for c in rows.columns])
    rest = [c for c in columns if c not in key]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    winner = F.max_by(F.struct(*[F.col(c) for c in rest]), F.struct(*order_cols))
    merged = rows.groupBy(*key).agg(winner.alias("_w"))
    return merged.select(*[F.col(c) for c in key], *[F.col(f"_w.{c}").alias(c) for c in rest]).select(
        *columns
    )
