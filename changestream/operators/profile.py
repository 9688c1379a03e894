"""Profile of the JSON that events carry: which fields occur, with which types and how often."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from changestream.config import work_dir
from changestream.operators.ingest import decode_messages


def json_type(value: Column) -> Column:
    """``string``, ``number``, ``boolean``, ``null``, ``object`` or ``array``."""
    kind = F.schema_of_variant(value)
    return (
        F.when(kind.startswith("OBJECT"), "object")
        .when(kind.startswith("ARRAY"), "array")
        .when(kind == "STRING", "string")
        .when(kind == "BOOLEAN", "boolean")
        .when(kind == "VOID", "null")
        .otherwise("number")
    )


def members(objects: DataFrame) -> DataFrame:
    """The members of ``objects`` (offset, path, dotted, value) in the same form, with their ``json_type``.

    ``dotted`` tells whether a name on the way holds a dot, so that other names
    may make the same path.
    """
    each = objects.lateralJoin(objects.sparkSession.tvf.variant_explode(F.col("value").outer()).toDF("pos", "name", "member"))
    return each.select(
        "offset",
        F.concat_ws(".", "path", "name").alias("path"),
        (F.col("dotted") | F.col("name").contains(".")).alias("dotted"),
        json_type(F.col("member")).alias("json_type"),
        F.col("member").alias("value"),
    )


def field_profile(messages: DataFrame) -> DataFrame:
    """One row for each path and JSON type in ``messages`` (offset, value) that hold a JSON object.

    A path joins the names of nested members by dots; objects in arrays are not
    entered.  Gives the messages that have it, each counted once, their share of
    all that hold an object, and the first and last offset.

    Objects are opened level by level.  Only those inside others are written out
    for the next level, so the work follows the size of what is nested.
    """
    spark = messages.sparkSession
    decoded = decode_messages(messages)
    usable = ~F.coalesce(F.col("reject_reason").isin("invalid_json", "not_object"), F.lit(False))
    level = decoded.where(usable).select(
        "offset", F.lit(None).cast("string").alias("path"), F.lit(False).alias("dotted"), F.col("_event").alias("value")
    )
    seen = Observation("events")
    found, total = None, None
    while True:
        here = members(level)
        found = here.drop("value") if found is None else found.unionByName(here.drop("value"))
        folder = work_dir(spark, "nested-fields")
        opened = members(level.observe(seen, F.count(F.lit(1)).alias("n"))) if total is None else here
        opened.where("json_type = 'object'").drop("json_type").write.parquet(folder)
        total = seen.get["n"] if total is None else total
        level = spark.read.parquet(folder)
        if level.isEmpty():
            break

    count = [F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset")]
    groups = found.groupBy("path", "json_type").agg(F.count(F.lit(1)).alias("messages"), *count, F.max("dotted").alias("dotted"))
    folder = work_dir(spark, "field-counts")
    groups.write.parquet(folder)
    groups = spark.read.parquet(folder)
    # Where names hold dots, two members of one message can have the same path.
    doubtful = groups.where("dotted").select("path", "json_type")
    if not doubtful.isEmpty():
        recounted = (
            found.join(doubtful, ["path", "json_type"], "left_semi")
            .select("path", "json_type", "offset")
            .distinct()
            .groupBy("path", "json_type")
            .agg(F.count(F.lit(1)).alias("messages"), *count, F.lit(True).alias("dotted"))
        )
        groups = groups.where("not dotted").unionByName(recounted)
    return groups.select(
        "path", "json_type", "messages", (F.col("messages") / F.lit(total)).alias("share"), "first_offset", "last_offset"
    )
