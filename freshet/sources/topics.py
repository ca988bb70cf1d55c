"""Message transport backed by Kafka or by tables that emulate a broker.

Both backends give subscribers ``topic``, ``sent_at`` and ``payload``. Tables also provide ``message_id``, while Kafka
provides ``partition`` and ``offset``, from which :func:`assign_message_ids` derives ids. Publishers supply the payload
and set ``message_id`` to the id of the input row that triggered the message.
"""

from collections.abc import Mapping, Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freshet import schemas
from freshet.execution import union_all
from freshet.operators.ordering import NumberedRows, add_row_numbers
from freshet.sources.locations import StoragePath
from freshet.sources.tables import AppendTable


class MessageBus(Protocol):
    """Publish/subscribe interface used by jobs."""

    def publish(self, topic: str, messages_df: DataFrame, load_id: str) -> None:
        """Publish ``message_id`` and ``payload`` rows as UTF-8, skipping loads already published to the topic."""

    def subscribe(self, topics: Sequence[str]) -> DataFrame:
        """Return a stream of the messages on ``topics``, starting from the earliest."""


def to_outgoing_messages(
    df: DataFrame, message_id: str | Column, payload: Column
) -> DataFrame:
    """Convert each row to a message with the schema that :meth:`MessageBus.publish` expects."""
    return df.select(message_id, payload).toDF("message_id", "payload")


def build_single_message(
    spark: SparkSession, message_id: int, payload: Column
) -> DataFrame:
    """Build a single outgoing message with a constant payload."""
    return to_outgoing_messages(
        spark.range(1, numPartitions=1), F.lit(message_id), payload
    )


class MessageLog:
    """Message bus that stores topics as tables on shared storage, with exactly-once delivery."""

    def __init__(self, location: StoragePath):
        self.location = location

    def publish(self, topic: str, messages_df: DataFrame, load_id: str) -> None:
        # An empty load would still trigger subscribers, so a job subscribed to its own topic would loop forever.
        if messages_df.isEmpty():
            return
        metadata_cols = {
            "message_id": F.expr("bigint(message_id)"),
            "topic": F.lit(topic),
            "sent_at": F.current_timestamp(),
        }
        self._table(topic).append(messages_df.withColumns(metadata_cols), load_id)

    def subscribe(self, topics: Sequence[str]) -> DataFrame:
        return union_all(self._table(topic).follow() for topic in topics)

    def read(self, topic: str) -> DataFrame:
        """Return all messages published to the topic so far."""
        return self._table(topic).read()

    def _table(self, topic: str) -> AppendTable:
        return AppendTable(self.location / topic, schemas.MESSAGES_SCHEMA)


class KafkaBus:
    """Message bus backed by a Kafka cluster. Requires Spark's Kafka connector on the classpath.

    A commit marker is written for each load, so a completed load is never republished. A partially failed load is
    republished in full, and consumers can deduplicate by record key.
    """

    def __init__(
        self,
        bootstrap_servers: str,
        commit_log_path: StoragePath,
        options: Mapping[str, str] | None = None,
    ):
        self.receipts = commit_log_path
        self.options = {"kafka.bootstrap.servers": bootstrap_servers, **(options or {})}

    def publish(self, topic: str, messages_df: DataFrame, load_id: str) -> None:
        def send_and_commit(marker_path: StoragePath) -> None:
            to_kafka_records(topic, messages_df).write.format("kafka").options(
                **self.options
            ).save()
            marker_path.write_json({"topic": topic, "load": load_id})

        (self.receipts / f"{topic}-{load_id}.json").write_once(send_and_commit)

    def subscribe(self, topics: Sequence[str]) -> DataFrame:
        options = {
            "startingOffsets": "earliest",
            **self.options,
            "subscribe": ",".join(topics),
        }
        return from_kafka_records(
            self.receipts.spark.readStream.format("kafka").options(**options).load()
        )


def to_kafka_records(topic: str, messages_df: DataFrame) -> DataFrame:
    """Convert outgoing messages to the schema of Spark's Kafka sink, keyed by message id."""
    key = F.encode(F.col("message_id").cast("string"), "UTF-8")
    value = F.encode("payload", "UTF-8")
    return messages_df.select(
        F.lit(topic).alias("topic"), key.alias("key"), value.alias("value")
    )


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to messages, without assigning ids."""
    return records_df.selectExpr(
        "topic",
        "partition",
        "offset",
        "timestamp as sent_at",
        "string(value) as payload",
    )


def assign_message_ids(records_df: DataFrame, first_id: int = 0) -> NumberedRows:
    """Assign consecutive ids to one micro-batch of Kafka messages.

    Ids follow offset order within a partition. Kafka has no ordering across partitions, so they are interleaved by
    each partition's running maximum timestamp, which is monotonic even when record timestamps are not.
    """
    running_max_time = F.max("sent_at").over(
        Window.partitionBy("topic", "partition").orderBy("offset")
    )
    numbered_df, row_count = add_row_numbers(
        records_df.withColumn("reached", running_max_time),
        ["reached", "topic", "partition", "offset"],
    )
    message_id = (F.col("position") + first_id).alias("message_id")
    return NumberedRows(
        numbered_df.select(message_id, "topic", "sent_at", "payload"), row_count
    )
