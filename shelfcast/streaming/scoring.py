"""Streaming scoring pipeline: publish file lines, score messages and dead-letter those that cannot be scored."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import PREDICTION_COLUMNS, SLOT_COLUMN_BY_FEATURE
from shelfcast.execution import run_concurrently
from shelfcast.functions.values import all_not_null
from shelfcast.operators.categories import CategoryCodes, unencoded_reason
from shelfcast.operators.editing import clean_records
from shelfcast.operators.messages import (
    decode,
    is_empty,
    is_header,
    to_messages,
    with_record_columns,
)
from shelfcast.operators.model import SalesModel
from shelfcast.operators.segments import lookup_by_segment
from shelfcast.sources.folders import new_work_path
from shelfcast.sources.models import ModelStore, load_categories, load_model
from shelfcast.sources.stored_tables import StoredTable
from shelfcast.sources.tables import read_table, stream_table
from shelfcast.streaming.jobs import AppendingJob, TableJob
from shelfcast.streaming.topics import FolderTopic, Topic


class MessageScoring(AppendingJob):
    """Scores every record on the topic with a fixed model and appends the predictions."""

    name = "estimates"
    ddl = (
        "msg_partition int, msg_offset bigint, item_identifier string, outlet_identifier string, "
        "segment_id bigint, predicted_sales double"
    )

    def __init__(
        self, spark: SparkSession, model: SalesModel, output_dir: str | None = None
    ) -> None:
        super().__init__(spark, output_dir)
        self.model = model

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return self.model.score(decode(stream_df)).select(
            "msg_partition", "msg_offset", *PREDICTION_COLUMNS
        )


class LiveModelScoringJob(TableJob):
    """Scores each micro-batch with the model that is active when the batch starts, and records the model version."""

    name = "live_estimates"
    ddl = (
        f"{MessageScoring.ddl}, batch_no bigint, model_version bigint, model_id bigint"
    )

    def __init__(
        self, spark: SparkSession, models: ModelStore, output_dir: str | None = None
    ) -> None:
        super().__init__(spark, output_dir)
        self.models = models
        self.table = StoredTable(spark, self.path, self.ddl)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return decode(stream_df).drop("msg_value", "item_type")

    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        version, model = self.models.in_service()
        lineage_columns = {
            "batch_no": F.lit(batch_no).cast("bigint"),
            "model_version": F.lit(version).cast("bigint"),
            "model_id": lookup_by_segment(
                {key: entry.model_id for key, entry in model.deployed.items()}, "bigint"
            ),
        }
        self.table.append(model.score(batch_df).withColumns(lineage_columns), batch_no)


class DeadLetters(AppendingJob):
    """Appends every unscorable non-header message, with its original payload and first failure reason."""

    name = "dead_letters"
    ddl = "msg_partition int, msg_offset bigint, reason string, column_name string, message string"

    def __init__(
        self,
        spark: SparkSession,
        categories: CategoryCodes,
        output_dir: str | None = None,
    ) -> None:
        super().__init__(spark, output_dir)
        self.categories = categories

    def transform(self, stream_df: DataFrame) -> DataFrame:
        failed_column = F.coalesce(
            *(
                F.when(F.isnull(slot), name)
                for name, slot in SLOT_COLUMN_BY_FEATURE.items()
            )
        )
        failure_reason = F.coalesce(
            *(
                F.when(F.isnull(slot), unencoded_reason(name))
                for name, slot in SLOT_COLUMN_BY_FEATURE.items()
            )
        )
        return (
            self.categories.attach(clean_records(with_record_columns(stream_df)))
            .filter(~is_header() & ~all_not_null(SLOT_COLUMN_BY_FEATURE.values()))
            .select(
                "msg_partition",
                "msg_offset",
                F.when(is_empty(), "empty").otherwise(failure_reason).alias("reason"),
                F.when(~is_empty(), failed_column).alias("column_name"),
                F.col("msg_value").cast("string").alias("message"),
            )
        )


def publish_lines(lines_df: DataFrame, topic: Topic) -> DataFrame:
    """Trim each line, publish it to the topic without validation, and return the published messages."""
    messages_df = to_messages(lines_df)
    topic.publish(messages_df)
    return messages_df.select(
        "file_id",
        "line_no",
        "message",
        F.length("msg_value").cast("bigint").alias("byte_count"),
    )


def publish_file_lines(
    spark: SparkSession, data_dir: str, topic: Topic | None = None
) -> DataFrame:
    """Publish every line of the uploaded files to ``topic``, which defaults to a new ``FolderTopic``."""
    return publish_lines(
        read_table(spark, data_dir, "upload_lines"),
        topic or FolderTopic(new_work_path(spark, "topic")),
    )


def score_message_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Consume the topic from the earliest offset and append a prediction for each record."""
    job = MessageScoring(spark, load_model(spark, data_dir), output_dir)
    return job.catch_up(stream_table(spark, data_dir, "topic_messages"))


def publish_and_score_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the uploaded lines that are not yet on the topic, then score all unprocessed messages."""
    output_dir = output_dir or new_work_path(spark, "route")
    topic = FolderTopic(f"{output_dir}/topic")
    unpublished_df = topic.unpublished(read_table(spark, data_dir, "upload_lines"))
    _, model = run_concurrently(
        spark,
        lambda: publish_lines(unpublished_df, topic),
        lambda: load_model(spark, data_dir),
    )
    return (
        MessageScoring(spark, model, output_dir)
        .catch_up(topic.stream(spark))
        .select(*PREDICTION_COLUMNS)
    )


def stream_dead_letters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write unscorable messages and their failure reasons to a dead-letter table so they can be fixed and replayed."""
    job = DeadLetters(spark, load_categories(spark, data_dir), output_dir)
    return job.catch_up(stream_table(spark, data_dir, "topic_messages"))
