"""Keyed merges into partitioned Parquet tables that survive a failure at any point.

Plain Parquet has no MERGE, and replacing partitions is no single step: a job that
dies halfway leaves some dates old, some new and one perhaps missing.  So a merge
first writes the new content of all partitions it touches to a folder inside the
table that readers skip.  Once that is complete the partitions are replaced from
there.  Whoever merges next finds a folder that was left behind, and replaces them
again before doing anything else.  One job at a time may write to a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changestream.config import checkpoint_root, prepare_session
from changestream.operators.ingest import keep_latest
from changestream.sources import files

#: Up to this many touched partitions are named to the scan, which then skips the others' files.
NAMED_PARTITIONS = 10_000

#: Emptying a partition is a tiny job of its own, most of which is waiting; so many run side by side.
WRITES_AT_ONCE = 16


@dataclass(frozen=True)
class KeyedTable:
    """A partitioned Parquet table: a folder, and its name if a catalog knows it."""

    location: str
    name: str | None = None

    @classmethod
    def named(cls, spark: SparkSession, name: str) -> KeyedTable:
        """The table that the session's catalog has under this name."""
        about = spark.sql(f"DESCRIBE TABLE EXTENDED {name}")
        return cls(about.where("col_name = 'Location'").first()["data_type"], name)

    def exists(self, spark: SparkSession) -> bool:
        """Whether the table holds anything; an unfinished merge alone doesn't count."""
        names = [path.rpartition("/")[2] for path in files.children(spark, self.location)]
        return any("=" in name or not name.startswith(("_", ".")) for name in names)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.table(self.name) if self.name else spark.read.parquet(self.location)

    def replace_partitions(self, rows: DataFrame, partition_by: str) -> None:
        """Replace the partitions that rows belong to, and no others."""
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(partition_by).parquet(self.location)
        if self.name:
            # Catalogs keep a list of partitions, which lacks the new ones.
            rows.sparkSession.catalog.recoverPartitions(self.name)
            rows.sparkSession.catalog.refreshTable(self.name)


def touched_values(incoming: DataFrame, column: str) -> DataFrame:
    """Distinct values of a partition column in ``incoming``, computed once and kept."""
    checkpoint_root(incoming.sparkSession)
    return incoming.select(column).distinct().checkpoint()


def in_partitions(rows: DataFrame, touched: DataFrame) -> DataFrame:
    """The rows whose partition is one of ``touched``."""
    column = touched.columns[0]
    named = touched.limit(NAMED_PARTITIONS + 1).collect()
    if len(named) > NAMED_PARTITIONS or any(value is None for (value,) in named):
        # Sent to all tasks: dealt out by partition, a busy one's rows would all go to one task.
        values = F.broadcast(touched.withColumnRenamed(column, "_touched"))
        return rows.join(values, F.col(column).eqNullSafe(F.col("_touched")), "left_semi")
    return rows.where(F.col(column).isin([value for (value,) in named]))


def merged_rows(
    stored: DataFrame | None, incoming: DataFrame, key: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """``stored`` with the rows of ``incoming`` put in the place of those with equal keys.

    Of incoming rows with equal keys the greatest ``order`` counts; without an
    order each key must come once.  Null equals null.
    """
    latest = keep_latest(incoming, key, order, columns) if order else incoming.select(*columns)
    if stored is None:
        return latest
    # Only keys are matched, so that a small batch needs no shuffle of what is stored.
    keys = incoming.select(*[F.col(c).alias(f"_new_{c}") for c in key])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_new_{c}")) for c in key])
    return stored.select(*columns).join(keys, same, "left_anti").unionByName(latest)


def stage_merge(
    spark: SparkSession,
    stored: DataFrame | None,
    incoming: DataFrame,
    table: KeyedTable,
    key: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    partition_by: str,
) -> str:
    """Write the new content of the touched partitions next to the table; returns the folder."""
    folder = f"{table.location.rstrip('/')}/_merges/{partition_by}-{uuid.uuid4().hex}"
    merged = merged_rows(stored, incoming, key, order, columns)
    # Large partitions are dealt to several tasks by size, small ones share a task.
    merged.hint("rebalance", partition_by).write.partitionBy(partition_by).parquet(folder)
    return folder


def apply_merge(spark: SparkSession, folder: str, table: KeyedTable) -> None:
    """Replace the table's partitions by those in ``folder``.  Doing so again changes nothing."""
    partition_by = folder.rstrip("/").rpartition("/")[2].rpartition("-")[0]
    found = spark.read.parquet(folder)
    if table.exists(spark):  # as text, 007 stays 007
        kinds = {f.name: f for f in table.read(spark).schema}
        found = spark.read.schema(T.StructType([kinds[c] for c in found.columns])).parquet(folder)
    table.replace_partitions(found, partition_by)


def finish_merges(spark: SparkSession, table: KeyedTable) -> int:
    """Carry out the merges that a failed job had ready but didn't complete; returns how many.

    Their folders stay, marked as done: this run hasn't made them.
    """
    left = [
        folder
        for folder in files.children(spark, f"{table.location.rstrip('/')}/_merges")
        if files.exists(spark, f"{folder}/_SUCCESS") and not files.exists(spark, f"{folder}/_APPLIED")
    ]
    for folder in left:
        apply_merge(spark, folder, table)
        files.mark(spark, f"{folder}/_APPLIED")
    return len(left)


def upsert(
    spark: SparkSession,
    incoming: DataFrame,
    table: KeyedTable | str,
    key: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    partition_by: str = "event_date",
    start: DataFrame | None = None,
) -> DataFrame:
    """Merge ``incoming`` into a table by ``key`` and return the partition values it touched.

    ``incoming`` is read several times, so it should come from storage or be
    cached.  ``partition_by`` must be part of ``key``, so that a key never spans
    two partitions.  Partitions without incoming rows are neither read nor
    written.  With ``start``, that table's rows are merged with instead of the
    target's own.
    """
    if partition_by not in key:
        raise ValueError("the partition column must be part of the key")
    table = KeyedTable(table) if isinstance(table, str) else table
    prepare_session(spark)
    finish_merges(spark, table)
    touched = touched_values(incoming, partition_by)
    if touched.isEmpty():
        return touched
    stored = start if start is not None else table.read(spark) if table.exists(spark) else None
    stored = in_partitions(stored, touched) if stored is not None else None
    folder = stage_merge(spark, stored, incoming, table, key, order, columns, partition_by)
    apply_merge(spark, folder, table)
    files.remove_own(spark, folder)
    return touched


def remove_rows(spark: SparkSession, table: KeyedTable | str, gone: Column, partition_by: str = "event_date") -> None:
    """Take the rows for which ``gone`` is true out of a table.

    Only partitions that hold such rows are written, and by the same two steps
    as a merge.  One that keeps no row is overwritten with none; its column
    must be of a kind whose text needs no escaping in a path, such as a date.
    """
    table = KeyedTable(table) if isinstance(table, str) else table
    finish_merges(spark, table)
    stored = table.read(spark)
    touched = touched_values(stored.where(gone), partition_by)
    if touched.isEmpty():
        return
    kept = in_partitions(stored, touched).where(~F.coalesce(gone, F.lit(False)))
    filled = touched_values(kept, partition_by)
    if not filled.isEmpty():
        folder = f"{table.location.rstrip('/')}/_merges/{partition_by}-{uuid.uuid4().hex}"
        kept.hint("rebalance", partition_by).write.partitionBy(partition_by).parquet(folder)
        apply_merge(spark, folder, table)
        files.remove_own(spark, folder)
    nothing = spark.createDataFrame([], stored.drop(partition_by).schema)

    def empty(value: object) -> None:
        name = "__HIVE_DEFAULT_PARTITION__" if value is None else value
        nothing.write.mode("overwrite").parquet(f"{table.location.rstrip('/')}/{partition_by}={name}")

    with ThreadPoolExecutor(WRITES_AT_ONCE) as writers:
        list(writers.map(empty, [value for (value,) in touched.exceptAll(filled).collect()]))
    if table.name:
        spark.catalog.refreshTable(table.name)
