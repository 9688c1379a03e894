"""Writers: partitioned tables, CSV export, clustered layout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changestream.sources import files


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite"
) -> None:
    """Write ``df`` as Parquet, optionally partitioned."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_batch(rows: DataFrame, batch_id: int, path: str) -> None:
    """Write the rows of one batch next to those of others; a repeated batch replaces its own."""
    writer = rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


def drop_partitions(spark: SparkSession, path: str, column: str, values: Sequence) -> None:
    """Remove whole partitions of a table that the running job has written."""
    for value in values:
        files.remove_own(spark, f"{path}/{column}={value}")


def csv_export(df: DataFrame, path: str, order: Sequence[str | Column] = ()) -> None:
    """Replace folder ``path`` with one CSV file with a header.

    One task sorts and writes the report, spilling to disk if it is large.
    An empty input still gives a header-only file.
    """
    one = df.repartition(1)
    (
        (one.sortWithinPartitions(*order) if order else one)
        .write.mode("overwrite")
        .option("header", "true")
        # Text is exact: blank-padded values must survive the round trip.
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_csv_export(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a folder written by :func:`csv_export` with its declared schema."""
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def clustered_write(
    df: DataFrame,
    path: str,
    partition_by: str,
    order: Sequence[Column],
    num_partitions: int | None = None,
) -> None:
    """Write partitioned by ``partition_by`` with each file ordered by ``order``.

    Range partitioning on the full order keeps a busy partition value spread
    over many tasks instead of one, and each task's rows are sorted before
    they are written.
    """
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid_out = df.repartitionByRange(n, F.col(partition_by), *order).sortWithinPartitions(
        F.col(partition_by), *order
    )
    laid_out.write.mode("overwrite").partitionBy(partition_by).parquet(path)
