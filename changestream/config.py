"""Session settings and the shared work folder.

Jobs that write tables or keep streaming checkpoints put them under the
folder the cluster names in ``spark.checkpoint.dir`` unless the caller passes
an explicit location.  A machine-local temporary folder would not survive the
loss of an executor and is never used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Python's json module keeps the last value of a repeated key; Spark's variant
# parser rejects such objects unless this is on.
# A table of thousands of dates would be listed by a task for each.
_SESSION_SETTINGS = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
}


def prepare_session(spark: SparkSession) -> None:
    """Apply the SQL settings that event decoders and tables of many dates rely on."""
    for key, value in _SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the one in ``spark.checkpoint.dir``.  A session without that setting
    gets a folder in its warehouse, which executors share as well.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        sc.setCheckpointDir(sc.getConf().get("spark.checkpoint.dir", None) or f"{warehouse}/_checkpoints")
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/changestream/{name}-{uuid.uuid4().hex[:12]}"


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"
