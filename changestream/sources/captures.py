"""Landed event-stream captures: text files whose frames are separated by empty lines.

Spark deals a large file to many tasks, cut at lines, not at frames.  Each task
joins the lines of its part to runs.  One summary row for each part then tells how
many frames begin before it, which numbers all frames of a file without sorting
it, and which runs are two ends of a frame that a cut went through.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changestream.config import work_dir

_RUNS = (
    "capture_file string, part bigint, run bigint, text binary, runs bigint, begins_inside boolean, ends_inside boolean"
)
_NAMES = [column.split()[0] for column in _RUNS.split(", ")]

#: Runs are handed on once they hold this many bytes.
_BYTES_AT_ONCE = 4 << 20


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], bytes]]:
    for batch in batches:
        names, parts, lines = (batch.column(i).to_pylist() for i in range(3))
        yield from zip(zip(names, parts, strict=True), lines, strict=True)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """A row for each run of lines that aren't empty, then one for the part that they are in."""
    for (name, part), lines in groupby(_lines(batches), key=lambda line: line[0]):
        count, first, filled = 0, None, False
        for filled, run in groupby((line for _, line in lines), key=lambda line: line not in (b"", b"\r")):
            first = filled if first is None else first
            if filled:
                count += 1
                yield name, part, count, b"\n".join(run), None, None, None
        yield name, part, 0, None, count, first, filled


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.bool_(), pa.bool_()]
    columns = zip(*rows, strict=True) if rows else [[]] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], _NAMES)


def _runs_in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in _runs(batches):
        held.append(row)
        size += 100 + len(row[3] or b"")
        if size > _BYTES_AT_ONCE:
            yield _batch(held)
            held, size = [], 0
    yield _batch(held)


def capture_frames(spark: SparkSession, path: str) -> DataFrame:
    """Frames of the capture files below ``path``: capture_file, frame_no, frame.

    Lines end in LF or CRLF; a frame is a run of lines that aren't empty, and
    frame_no counts the frames before it in its file.  A capture is named by its
    folder, if that is like ``capture_file=NAME``, else by its path below ``path``.
    """
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    root = spark._jvm.org.apache.hadoop.fs.Path(path).toUri().getPath().rstrip("/")
    # The path comes as a URI, in which a plus sign stands for itself.
    found = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    in_folder = F.regexp_extract(found, "/capture_file=([^/]+)/[^/]*$", 1)
    below = F.substring_index(found, f"{root}/", -1)
    name = F.when(in_folder != "", F.url_decode(F.replace(in_folder, F.lit("+"), F.lit("%2B")))).otherwise(below)
    named = lines.select(name.alias("capture_file"), F.col("_metadata.file_block_start"), F.col("value").cast("binary"))

    folder = work_dir(spark, "capture-runs")
    named.mapInArrow(_runs_in_batches, _RUNS).write.parquet(folder)
    runs = spark.read.schema(_RUNS).parquet(folder)

    in_file = Window.partitionBy("capture_file").orderBy("part")
    earlier = in_file.rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        runs.where("run = 0")
        .select(
            "capture_file",
            "part",
            F.col("runs").alias("last_run"),
            (F.col("begins_inside") & F.lag("ends_inside", 1, False).over(in_file)).alias("continues"),
            (F.col("ends_inside") & F.lead("begins_inside", 1, False).over(in_file)).alias("goes_on"),
        )
        .withColumn("new", F.col("last_run") - F.col("continues").cast("int"))
        .withColumn("before", F.coalesce(F.sum("new").over(earlier), F.lit(0)) - F.col("continues").cast("int"))
    )
    numbered = runs.where("run > 0").drop("runs").join(parts, ["capture_file", "part"]).select(
        "capture_file",
        (F.col("before") + F.col("run") - 1).alias("frame_no"),
        "part",
        "text",
        (F.col("continues") & (F.col("run") == 1) | F.col("goes_on") & (F.col("run") == F.col("last_run"))).alias("cut"),
    )
    pieces = F.sort_array(F.collect_list(F.struct("part", F.col("text").cast("string").alias("text"))))
    joined = numbered.where("cut").groupBy("capture_file", "frame_no").agg(F.array_join(pieces["text"], "\n").alias("frame"))
    whole = numbered.where("not cut").select("capture_file", "frame_no", F.col("text").cast("string").alias("frame"))
    return whole.unionByName(joined)
