"""Topics of JSON messages, backed by Kafka or by a directory of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill import files
from tripmill.functions.times import from_epoch_millis
from tripmill.sinks.table import append_parquet
from tripmill.sources.tables import MESSAGE_SCHEMA, scan_parquet

MAX_KAFKA_PARTITIONS = 2**16


class Topic(Protocol):
    def stream(self) -> DataFrame:
        """Stream messages from the earliest offset, with columns ``msg_offset`` (unique), ``sent_at`` and ``payload``."""

    def publish(self, payloads_df: DataFrame) -> None:
        """Publish the ``payload`` column, one message per row."""


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a single Parquet file, or a directory's files as they arrive, oldest first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if files.is_file(spark, path):
        # The streaming file source only accepts a single file through a glob pattern.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. Newer files hold higher offsets.

    Set ``files_per_batch`` to process a backlog in bounded micro-batches instead of all at once.
    """

    spark: SparkSession
    path: str
    files_per_batch: int | None = None

    def stream(self) -> DataFrame:
        return read_parquet_stream(
            self.spark, self.path, MESSAGE_SCHEMA, self.files_per_batch
        )

    def read(self) -> DataFrame:
        """Read all messages published so far as a batch DataFrame."""
        return scan_parquet(self.spark, [self.path], MESSAGE_SCHEMA)

    def publish(self, payloads_df: DataFrame) -> None:
        max_offset = (
            self.read().agg(F.max("msg_offset")).first()[0]
            if files.exists(self.spark, self.path)
            else None
        )
        messages_df = payloads_df.select(
            (
                F.monotonically_increasing_id()
                + (0 if max_offset is None else max_offset + 1)
            ).alias("msg_offset"),
            from_epoch_millis(F.unix_millis(F.current_timestamp())).alias("sent_at"),
            "payload",
        )
        append_parquet(messages_df.write, self.path)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. The session needs the ``spark-sql-kafka`` package."""

    spark: SparkSession
    servers: str
    name: str

    def stream(self) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }
        return normalize_kafka_records(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def publish(self, payloads_df: DataFrame) -> None:
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        payloads_df.select(F.col("payload").alias("value")).write.format(
            "kafka"
        ).options(**options).save()


def normalize_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema. Offsets are only unique per partition, so ``msg_offset`` encodes both."""
    return records_df.select(
        (F.col("offset") * MAX_KAFKA_PARTITIONS + F.col("partition")).alias(
            "msg_offset"
        ),
        from_epoch_millis(F.unix_millis("timestamp")).alias("sent_at"),
        F.col("value").cast("string").alias("payload"),
    )


def open_topic(
    spark: SparkSession, uri: str, files_per_batch: int | None = None
) -> Topic:
    """Return a Kafka topic for ``kafka://<servers>/<name>``, or otherwise a file-backed topic at ``uri``."""
    if uri.startswith("kafka://"):
        servers, _, name = uri.removeprefix("kafka://").partition("/")
        return KafkaTopic(spark, servers, name)
    return FolderTopic(spark, uri, files_per_batch)
