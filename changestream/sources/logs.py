"""The message log between relay and ingest: files in a folder, or a message broker."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changestream.schemas import DEFAULT_TOPIC, MESSAGE_SCHEMA
from changestream.sources import files

#: A log of files numbers its messages anew in each append.
APPEND = "append_no"


@dataclass(frozen=True)
class MessageLog:
    """Where messages are, in which format, and under which topic.

    With fmt "kafka" the location is the list of brokers, and options go to
    Spark's Kafka connector, which must be on the classpath.  With any other
    format that Spark streams files in, it is a folder, and options are those of
    the format.
    """

    location: str
    fmt: str = "parquet"
    topic: str = DEFAULT_TOPIC
    options: dict[str, str] = field(default_factory=dict)

    @property
    def in_broker(self) -> bool:
        return self.fmt == "kafka"

    @property
    def order(self) -> list[str]:
        """Columns that say which of two messages came later."""
        return ["timestamp", "partition", "offset"] if self.in_broker else [APPEND, "offset"]

    @property
    def identity(self) -> list[str]:
        """Columns that tell a message from all others."""
        return ["topic", "partition", "offset"] if self.in_broker else ["topic", APPEND, "offset"]

    def _schema(self) -> T.StructType:
        return T.StructType([*MESSAGE_SCHEMA.fields, T.StructField(APPEND, T.LongType())])

    def append(self, messages: DataFrame, order: list[str], number: int) -> None:
        """Add keyless messages (value) in the given order, as append ``number``.

        Doing so again adds nothing to a log of files.  A broker may get the
        messages of a failed append twice, and keeps the order within a topic of
        one partition.
        """
        spark = messages.sparkSession
        ordered = messages.repartitionByRange(*order).sortWithinPartitions(*order)
        if self.in_broker:
            out = ordered.coalesce(1).select(F.lit(None).cast("binary").alias("key"), "value")
            brokers = {"kafka.bootstrap.servers": self.location, "topic": self.topic}
            out.write.format("kafka").options(**brokers, **self.options).save()
            return
        folder = f"{self.location.rstrip('/')}/{APPEND}={number}"
        if files.exists(spark, f"{folder}/_SUCCESS"):
            return
        rows = ordered.select(
            F.monotonically_increasing_id().alias("offset"),
            F.lit(0).alias("partition"),
            F.lit(self.topic).alias("topic"),
            F.lit(None).cast("binary").alias("key"),
            "value",
            F.current_timestamp().alias("timestamp"),
        )
        rows.write.mode("overwrite").format(self.fmt).options(**self.options).save(folder)

    def stream(self, spark: SparkSession) -> DataFrame:
        """The log as a stream, from its first message."""
        if self.in_broker:
            source = {"kafka.bootstrap.servers": self.location, "subscribe": self.topic, "startingOffsets": "earliest"}
            return spark.readStream.format("kafka").options(**source, **self.options).load()
        files.make_folder(spark, self.location)  # the log may still be empty
        reader = spark.readStream.format(self.fmt).schema(self._schema()).options(**self.options)
        return reader.load(self.location).where(F.col("topic") == self.topic)
