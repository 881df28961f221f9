"""Streaming monitors for the topic: hourly outcomes, unknown categories and numeric feature drift.

Messages can arrive weeks late and must still be counted, so these aggregations have no watermark. Their state grows
with the number of hours, days and distinct unknown values, not with message volume.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import SLOT_COLUMN_BY_FEATURE
from shelfcast.functions.generators import stack_rows
from shelfcast.functions.literals import map_lookup
from shelfcast.functions.values import all_not_null
from shelfcast.operators.categories import CategoryCodes
from shelfcast.operators.editing import clean_records
from shelfcast.operators.encoding import NumericFeature
from shelfcast.operators.messages import (
    decode,
    is_empty,
    is_header,
    with_record_columns,
)
from shelfcast.operators.ranking import last_per_key
from shelfcast.sources.models import load_categories, load_numbers
from shelfcast.sources.stored_tables import KeyedTable, StoredTable
from shelfcast.sources.tables import stream_table
from shelfcast.streaming.jobs import TableJob

OUTCOMES = ("empty", "header", "scorable", "skipped")
DRIFT_WINDOW_DAYS = 7


class _CategoryMonitorJob(TableJob):
    """Base class for streaming aggregations that use the known categories. Each micro-batch upserts changed rows."""

    output_mode = "update"
    keys: tuple[str, ...]

    def __init__(
        self,
        spark: SparkSession,
        categories: CategoryCodes,
        output_dir: str | None = None,
    ) -> None:
        super().__init__(spark, output_dir)
        self.categories = categories
        self.table = KeyedTable(
            spark,
            self.path,
            self.ddl,
            lambda df: last_per_key(df, self.keys, ["version"]),
        )

    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        self.table.upsert(batch_df, batch_no)


class HourlyOutcomes(_CategoryMonitorJob):
    """Counts empty, header, scorable and skipped messages per hour."""

    name = "hourly_outcomes"
    keys = ("hour_start",)
    ddl = "hour_start timestamp_ntz, message_count bigint, " + ", ".join(
        f"{name}_count bigint" for name in OUTCOMES
    )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        outcome = (
            F.when(is_empty(), "empty")
            .when(is_header(), "header")
            .when(all_not_null(SLOT_COLUMN_BY_FEATURE.values()), "scorable")
            .otherwise("skipped")
        )
        return (
            self.categories.attach(clean_records(with_record_columns(stream_df)))
            .select("sent_at", outcome.alias("outcome"))
            .groupBy(F.window("sent_at", "1 hour").start.alias("hour_start"))
            .agg(
                F.count("*").alias("message_count"),
                *(
                    F.count_if(F.col("outcome") == name).alias(f"{name}_count")
                    for name in OUTCOMES
                ),
            )
        )


class UnknownCategories(_CategoryMonitorJob):
    """Counts each category value unknown to the model and tracks when it was first and last sent."""

    name = "unknown_categories"
    keys = ("column_name", "category")
    ddl = (
        "column_name string, category string, message_count bigint, "
        "first_sent_at timestamp_ntz, last_sent_at timestamp_ntz"
    )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            self.categories.failures(clean_records(decode(stream_df)))
            .filter(F.col("reason") == "unknown")
            .groupBy(*self.keys)
            .agg(
                F.count("*").alias("message_count"),
                F.min("sent_at").alias("first_sent_at"),
                F.max("sent_at").alias("last_sent_at"),
            )
        )


class InputDrift(TableJob):
    """Compares each numeric feature's 7-day rolling mean with the mean and standard deviation saved in the model.

    The state holds one row of sums per day. Windows are rolled up from these rows, so each message is aggregated once.
    """

    name = "input_drift"
    output_mode = "complete"
    ddl = (
        "window_start date, column_name string, present_count bigint, missing_count bigint, "
        "window_mean double, shift double"
    )

    def __init__(
        self,
        spark: SparkSession,
        numbers: dict[str, NumericFeature],
        output_dir: str | None = None,
    ) -> None:
        super().__init__(spark, output_dir)
        self.numbers = numbers
        self.table = StoredTable(spark, self.path, self.ddl)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            clean_records(decode(stream_df))
            .groupBy(F.col("sent_at").cast("date").alias("day"))
            .agg(
                F.count("*").alias("record_count"),
                *(F.count(name).alias(f"{name}_count") for name in self.numbers),
                *(
                    F.sum(F.col(name).cast("double")).alias(f"{name}_sum")
                    for name in self.numbers
                ),
            )
        )

    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        feature_aggregates = (
            (F.lit(name), f"{name}_count", f"{name}_sum") for name in self.numbers
        )
        window_starts = F.sequence(F.date_sub("day", DRIFT_WINDOW_DAYS - 1), "day")
        training_stats = map_lookup(
            "column_name",
            {name: feature._asdict() for name, feature in self.numbers.items()},
            "string",
            "struct<mean_value: double, std_value: double>",
        )
        drift_df = (
            batch_df.select(
                "day",
                "record_count",
                stack_rows(feature_aggregates, "column_name", "present", "total"),
            )
            .withColumn("window_start", F.explode(window_starts))
            .groupBy("window_start", "column_name")
            .agg(
                F.sum("present").alias("present_count"),
                (F.sum("record_count") - F.sum("present")).alias("missing_count"),
                F.try_divide(F.sum("total"), F.sum("present")).alias("window_mean"),
            )
            .withColumn(
                "shift",
                F.try_divide(
                    F.col("window_mean") - training_stats["mean_value"],
                    training_stats["std_value"],
                ),
            )
        )
        self.table.replace(drift_df, batch_no)


def stream_hourly_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain hourly counts of the topic's scorable, skipped, header and empty messages."""
    job = HourlyOutcomes(spark, load_categories(spark, data_dir), output_dir)
    return job.catch_up(stream_table(spark, data_dir, "topic_messages"))


def stream_unknown_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track categories unknown to the saved model, such as new outlets or spellings, and when they first appeared."""
    job = UnknownCategories(spark, load_categories(spark, data_dir), output_dir)
    return job.catch_up(stream_table(spark, data_dir, "topic_messages"))


def stream_input_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track how far the topic's numeric features drift from the training data over 7-day sliding windows."""
    job = InputDrift(spark, load_numbers(spark, data_dir), output_dir)
    return job.catch_up(stream_table(spark, data_dir, "topic_messages"))
