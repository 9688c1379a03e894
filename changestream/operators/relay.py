"""Relay: captured event-stream frames to message-log messages.

Each frame's payload is its ``data:`` lines.  Frames are dropped, with the
first matching outcome, when the payload is empty, not one strict JSON
value, not an object, has a ``meta`` that is present but not an object, or
comes from the synthetic ``canary`` domain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changestream.functions import field, frame_payload, is_json_object_text, is_object, strict_json
from changestream.schemas import DEFAULT_TOPIC


def classify_frames(frames: DataFrame, frame_col: str = "frame") -> DataFrame:
    """Adds ``payload`` and the relay ``outcome`` of each frame."""
    staged = frames.withColumn("payload", frame_payload(F.col(frame_col))).withColumn(
        "_event", strict_json(F.col("payload"))
    )
    v = F.col("_event")
    meta = field(v, "$.meta")
    staged = staged.withColumns(
        {
            "_is_object": is_json_object_text(F.col("payload")),
            "_bad_meta": meta.isNotNull() & ~is_object(meta),
            "_canary": F.to_json(field(v, "$.meta.domain")) == F.lit('"canary"'),
            # Referenced by the outcome below: a later filter on the outcome
            # stops above this non-deterministic stage instead of repeating
            # the parse inside the filter.
            "_stage": F.rand(0),
        }
    )
    outcome = F.when(F.col("_stage") < F.lit(0), F.lit(None)).otherwise(
        F.when(F.col("payload").isNull() | (F.col("payload") == ""), F.lit("empty"))
        .when(v.isNull(), F.lit("invalid_json"))
        .when(~F.col("_is_object"), F.lit("not_object"))
        .when(F.col("_bad_meta"), F.lit("bad_meta"))
        .when(F.coalesce(F.col("_canary"), F.lit(False)), F.lit("canary"))
        .otherwise(F.lit("relayed"))
    )
    return staged.withColumn("outcome", outcome).drop("_event", "_is_object", "_bad_meta", "_canary", "_stage")


def relay_frames(frames: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Surviving frames as keyless messages: capture_file, frame_no, topic, value."""
    classified = classify_frames(frames)
    return classified.where(F.col("outcome") == "relayed").select(
        "capture_file",
        "frame_no",
        F.lit(topic).alias("topic"),
        F.encode(F.col("payload"), "UTF-8").alias("value"),
    )


def relay_drop_counts(frames: DataFrame) -> DataFrame:
    """Frames per relay outcome."""
    return classify_frames(frames).groupBy("outcome").agg(F.count(F.lit(1)).alias("frames"))
