"""Shared plumbing for operators that add columns batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changestream.config import checkpoint_root, work_dir


ROWS_AT_ONCE = 1000


def column(name: str) -> Column:
    """The column of exactly this name, dots and backticks included."""
    return F.col("`" + name.replace("`", "``") + "`")


def column_of(batch: pa.RecordBatch, name: str, within: str | None = None) -> pa.Array:
    """Column name of batch, or that field of its struct column within."""
    return batch.column(name) if within is None else pc.struct_field(batch.column(within), name)


def saved(df: DataFrame) -> DataFrame:
    """df as computed now and kept in the shared checkpoint folder, where lost executors can't take it along."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def annotate(
    df: DataFrame,
    fields: str,
    compute: Callable[[pa.RecordBatch], list[pa.Array]],
    keep: list[str] | None = None,
) -> DataFrame:
    """Add the columns declared in fields (DDL), computed from Arrow batches.

    compute gets a batch with all columns of df.  keep names the columns of df
    to return (default: all).  An existing column of a new column's name gives
    way to the new one.

    Limits the session's Arrow batches to ROWS_AT_ONCE rows, as long texts in many
    rows would fill the memory on both sides.
    """
    batch_rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(df.sparkSession.conf.get(batch_rows)) <= ROWS_AT_ONCE:
        df.sparkSession.conf.set(batch_rows, ROWS_AT_ONCE)
    added = T.StructType.fromDDL(fields)
    taken = {name.lower() for name in added.names}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in taken]
    schema = T.StructType([T.StructField(c, df.schema[c].dataType) for c in kept] + added.fields)
    names = kept + added.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(first, ROWS_AT_ONCE)
                yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + compute(batch), names)

    return df.mapInArrow(run, schema)


def sha256_of_list(values: Column, separator: str = ",") -> Column:
    """Lower-case hex SHA-256 of the values joined by separator."""
    return F.sha2(F.array_join(values, separator), 256)


def stored(df: DataFrame, name: str) -> DataFrame:
    """df written once as Parquet to a fresh folder of job name in the shared checkpoint folder, and read back."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
