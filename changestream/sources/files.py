"""Small file-system steps, on whatever store holds the path."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _on_store(spark: SparkSession, path: str):
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), at


def exists(spark: SparkSession, path: str) -> bool:
    store, at = _on_store(spark, path)
    return bool(store.exists(at))


def children(spark: SparkSession, path: str) -> list[str]:
    """Paths right below a folder, by name; none if it doesn't exist."""
    store, at = _on_store(spark, path)
    return sorted(str(found.getPath()) for found in store.listStatus(at)) if store.exists(at) else []


def make_folder(spark: SparkSession, path: str) -> None:
    store, at = _on_store(spark, path)
    store.mkdirs(at)


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    store, at = _on_store(spark, path)
    store.create(at, True).close()


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the running job has made."""
    store, at = _on_store(spark, path)
    store.delete(at, True)
