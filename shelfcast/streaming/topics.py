"""Message topics backed by Kafka or by a directory of Parquet files.

Both stream ``msg_partition``, ``msg_offset``, ``sent_at`` and ``msg_value``, starting from the earliest offset.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.times import to_utc_timestamp_ntz
from shelfcast.sources.folders import make_folder, iter_names_descending
from shelfcast.sources.tables import TABLE_SCHEMAS

_MESSAGE_SCHEMA = TABLE_SCHEMAS["topic_messages"]
_LINEAGE_COLUMNS = ["file_id", "line_no"]


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` connector on Spark's classpath."""

    servers: str
    name: str
    max_messages_per_batch: int | None = None

    def publish(self, messages_df: DataFrame) -> None:
        """Publish each row's ``msg_value`` without a key. Delivery is at-least-once: retried tasks resend messages."""
        writer = messages_df.select(F.col("msg_value").alias("value")).write.format(
            "kafka"
        )
        writer.option("kafka.bootstrap.servers", self.servers).option(
            "topic", self.name
        ).save()

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a streaming DataFrame."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }
        if self.max_messages_per_batch:
            options["maxOffsetsPerTrigger"] = self.max_messages_per_batch
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a directory of Parquet files. Supports only one producer at a time."""

    path: str
    max_files_per_batch: int | None = None

    def publish(self, messages_df: DataFrame) -> None:
        """Publish each row's ``msg_value``. Each task writes one partition, with offsets above all existing ones."""
        spark = messages_df.sparkSession
        start_offset = 0
        if any(iter_names_descending(spark, self.path)):
            (start_offset,) = (
                self.read(spark).agg(F.zeroifnull(F.max("msg_offset") + 1)).first()
            )
        metadata_columns = {
            "msg_partition": F.spark_partition_id(),
            "msg_offset": F.monotonically_increasing_id() + start_offset,
            "sent_at": to_utc_timestamp_ntz(F.current_timestamp()),
        }
        self.append(messages_df.withColumns(metadata_columns))

    def append(self, messages_df: DataFrame) -> None:
        """Append messages that already have a partition, offset and timestamp, keeping any lineage columns."""
        lineage_columns = [
            name for name in _LINEAGE_COLUMNS if name in messages_df.columns
        ]
        output_df = messages_df.select(
            "msg_partition", "msg_offset", "sent_at", "msg_value", *lineage_columns
        )
        output_df.write.parquet(self.path, mode="append")

    def unpublished(self, lines_df: DataFrame) -> DataFrame:
        """Return unpublished lines. Lineage is stored with the messages, so a crash cannot leave them out of sync."""
        spark = lines_df.sparkSession
        if not any(iter_names_descending(spark, self.path)):
            return lines_df
        return lines_df.join(
            spark.read.schema("file_id bigint, line_no bigint").parquet(self.path),
            _LINEAGE_COLUMNS,
            "left_anti",
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic's current messages as a batch DataFrame."""
        return spark.read.schema(_MESSAGE_SCHEMA).parquet(self.path)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a streaming DataFrame. A consumer may start before anything has been published."""
        make_folder(spark, self.path)
        reader = spark.readStream.schema(_MESSAGE_SCHEMA)
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        return reader.parquet(self.path)


Topic = KafkaTopic | FolderTopic


def open_topic(uri: str, batch_size: int | None = None) -> Topic:
    """Return a ``KafkaTopic`` for ``kafka://host:port[,host:port]/name``, or a ``FolderTopic`` for any other URI.

    ``batch_size`` limits each micro-batch: the number of messages for Kafka, or of files for a directory.
    """
    if not uri.startswith("kafka://"):
        return FolderTopic(uri, batch_size)
    servers, _, name = uri.removeprefix("kafka://").partition("/")
    if not (servers and name):
        raise ValueError(f"expected kafka://host:port/topic, not {uri}")
    return KafkaTopic(servers, name, batch_size)


def from_kafka_records(kafka_df: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to the message schema."""
    return kafka_df.select(
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        to_utc_timestamp_ntz("timestamp").alias("sent_at"),
        F.col("value").alias("msg_value"),
    )
