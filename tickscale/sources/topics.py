"""Streaming sources and sinks: Kafka topics, or topics stored as Parquet directories.

Both represent a message as a row of `seq`, `msg_key`, `msg_value` and `log_time`. Consumed
messages also have the `partition` that `seq` is scoped to. Outgoing rows have a `topic` column,
so one query can publish to several topics.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from tickscale.folders import Folder
from tickscale.sources.tables import MESSAGE_COLUMNS, MESSAGE_SCHEMA

# Default topic names for quotes, trend states, directional changes and rejected messages.
QUOTE_TOPIC = "pricing"
STATE_TOPIC = "overshoots"
EVENT_TOPIC = "dchange"
REJECT_TOPIC = "rejected"

# Micro-batch size is capped because all rows for a key are sorted in a single task's memory.
MAX_BATCH_MESSAGES = 2_000_000
MAX_BATCH_BYTES = 512 * 2**20

# By default, Spark ignores new files with a modification time over a week older than the latest.
_UNLIMITED_FILE_AGE = "36500d"


class Source(Protocol):
    """A message source for streaming jobs."""

    def subscribe(self, spark: SparkSession, topic: str) -> DataFrame:
        """Stream a topic from its earliest message."""


def get_last_committed_batch_id(spark: SparkSession, sink_dir: str) -> int:
    """Return the ID of the last batch committed to a streaming file sink, or -1 if none."""
    return (Folder(spark, sink_dir) / "_spark_metadata").last_batch()


@dataclass(frozen=True)
class FolderTopics:
    """Topics stored as `topic=<name>` partitions under one root directory.

    A job picks up all new files at once, so their relative order does not matter. It then sorts
    their messages into micro-batches of about `max_batch_bytes`. If that is None, they form a
    single batch, which avoids a copy but requires a key's entire backlog to fit in memory.

    Publishing is exactly-once and atomic across topics; only one query may publish to a root.
    """

    root: str
    max_batch_bytes: int | None = MAX_BATCH_BYTES

    def subscribe(self, spark: SparkSession, topic: str) -> DataFrame:
        """Stream a topic from its earliest message; each batch includes all new files."""
        reader = spark.readStream.schema(f"{MESSAGE_SCHEMA}, topic string")
        all_messages = reader.option("maxFileAge", _UNLIMITED_FILE_AGE).parquet(
            self.root
        )
        messages = all_messages.where(col("topic") == topic)
        return messages.selectExpr(*MESSAGE_COLUMNS, "0 AS partition")

    def last_batch(self, spark: SparkSession) -> int:
        """Return the ID of the last committed batch, or -1 if there is none."""
        return get_last_committed_batch_id(spark, self.root)

    def publisher(self, records: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends each record to its topic."""
        return (
            records.writeStream.format("parquet")
            .partitionBy("topic")
            .option("path", self.root)
        )

    def read(self, spark: SparkSession, *topics: str) -> DataFrame:
        """Read all messages published to the given topics, with `topic` and any `reason`."""
        reader = spark.read.schema(f"{MESSAGE_SCHEMA}, reason string, topic string")
        return reader.parquet(self.root).where(col("topic").isin(*topics))


@dataclass(frozen=True)
class KafkaTopics:
    """Topics on a Kafka cluster. Requires Spark's `spark-sql-kafka-0-10` package.

    Publishing is at-least-once. Published messages carry their source record's `seq` and
    `log_time` as headers, so duplicates can be detected. Other messages fall back to their Kafka
    offset and timestamp, so each key must stay in one partition, as it does by default.
    `client_options` are Kafka client properties.
    """

    bootstrap_servers: str
    client_options: Mapping[str, str] = field(default_factory=dict)
    max_batch_messages: int = MAX_BATCH_MESSAGES

    def connection_options(self) -> dict[str, str]:
        """Return the Kafka options shared by all readers and writers."""
        properties = {
            "bootstrap.servers": self.bootstrap_servers,
            **self.client_options,
        }
        return {f"kafka.{name}": value for name, value in properties.items()}

    def source_options(self, *topics: str) -> dict[str, str]:
        """Return the options for reading topics from their earliest offsets."""
        read_options = {"subscribe": ",".join(topics), "startingOffsets": "earliest"}
        return self.connection_options() | read_options | {"includeHeaders": "true"}

    def subscribe(self, spark: SparkSession, topic: str) -> DataFrame:
        """Stream a topic from its earliest message."""
        reader = spark.readStream.format("kafka").options(**self.source_options(topic))
        records = reader.option("maxOffsetsPerTrigger", self.max_batch_messages).load()
        return from_kafka_records(records).select(*MESSAGE_COLUMNS, "partition")

    def last_batch(self, spark: SparkSession) -> int:
        """Return -1, since Kafka does not track batch IDs and accepts every write."""
        return -1

    def publisher(self, records: DataFrame) -> DataStreamWriter:
        """Return a stream writer that sends each record to its topic, in `seq` order per task."""

        def write_batch(batch: DataFrame, _: int) -> None:
            writer = to_kafka_records(batch.sortWithinPartitions("seq")).write.format(
                "kafka"
            )
            writer.options(**self.connection_options()).save()

        return records.writeStream.foreachBatch(write_batch)

    def read(self, spark: SparkSession, *topics: str) -> DataFrame:
        """Read all messages currently in the given topics, with `topic` and any `reason`."""
        reader = spark.read.format("kafka").options(**self.source_options(*topics))
        return from_kafka_records(reader.load()).drop("partition")


Topics = FolderTopics | KafkaTopics


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to messages."""

    def header_expr(name: str) -> str:
        return f"string(get(filter(headers, header -> header.key = '{name}'), 0).value)"

    log_time = f"timestamp_micros(try_cast({header_expr('log_time')} AS bigint))"
    return records.selectExpr(
        f"coalesce(try_cast({header_expr('seq')} AS bigint), offset) AS seq",
        "string(key) AS msg_key",
        "string(value) AS msg_value",
        f"coalesce({log_time}, timestamp) AS log_time",
        f"{header_expr('reason')} AS reason",
        "topic",
        "partition",
    )


def to_kafka_records(records: DataFrame) -> DataFrame:
    """Convert to Kafka sink rows, with `seq`, `log_time` (microseconds) and `reason` as headers."""
    headers = """filter(
        array(struct('seq' AS key, binary(string(seq)) AS value),
              struct('log_time' AS key, binary(string(unix_micros(log_time))) AS value),
              struct('reason' AS key, binary(reason) AS value)),
        header -> header.value IS NOT NULL)"""
    return records.selectExpr(
        "topic",
        "binary(msg_key) AS key",
        "binary(msg_value) AS value",
        f"{headers} AS headers",
    )
