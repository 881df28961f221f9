"""Matching of rejected files to their corrected resubmissions."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.functions.times import epoch_seconds, seconds_between
from shelfcast.operators.validation import select_invalid_files

_NUM_SALT_BUCKETS = 1_024


def with_replacement(validation_df: DataFrame) -> DataFrame:
    """Return invalid files with ``replacement_id`` and ``wait_seconds`` for the next valid file of the same name.

    A sender may reuse one name for most files, so a window over all files of a name would be skewed. Instead,
    files are aggregated by name and arrival time; one window looks ahead within each minute and another across
    minutes. The result for each name and timestamp is attached to the invalid files through a salted join.
    """
    is_valid = F.isnull("reason")
    salt = F.pmod(F.hash("file_id"), _NUM_SALT_BUCKETS)
    arrivals_df = (
        validation_df.groupBy("file_name", "received_at")
        .agg(
            F.min(F.when(is_valid, F.col("file_id"))).alias("good_id"),
            F.collect_set(F.when(~is_valid, salt)).alias("salts"),
        )
        .select(
            "file_name",
            "received_at",
            "salts",
            F.floor(epoch_seconds(F.col("received_at")) / 60).alias("minute"),
            F.when(F.isnotnull("good_id"), F.struct("received_at", "good_id")).alias(
                "good"
            ),
        )
    )
    same_minute_window = _following_rows_window(
        Window.partitionBy("file_name", "minute"), "received_at"
    )
    later_minutes_window = _following_rows_window(
        Window.partitionBy("file_name"), "minute"
    )
    by_minute_df = (
        arrivals_df.groupBy("file_name", "minute")
        .agg(F.min("good").alias("good"))
        .select(
            "file_name",
            "minute",
            F.min("good").over(later_minutes_window).alias("in_later_minute"),
        )
    )
    replacements_df = (
        arrivals_df.withColumn("in_same_minute", F.min("good").over(same_minute_window))
        .join(by_minute_df, ["file_name", "minute"])
        .withColumn("replacement", F.coalesce("in_same_minute", "in_later_minute"))
        .select(
            "file_name", "received_at", F.explode("salts").alias("salt"), "replacement"
        )
    )
    return (
        select_invalid_files(validation_df)
        .withColumn("salt", salt)
        .join(replacements_df, ["file_name", "received_at", "salt"], "left")
        .select(
            *validation_df.columns,
            F.col("replacement.good_id").alias("replacement_id"),
            seconds_between(
                F.col("received_at"), F.col("replacement.received_at")
            ).alias("wait_seconds"),
        )
    )


def _following_rows_window(window: WindowSpec, time_column: str) -> WindowSpec:
    """Return a window over all later rows. Sorting descending gives an expanding frame, which runs in linear time."""
    return window.orderBy(F.desc(time_column)).rowsBetween(
        Window.unboundedPreceding, -1
    )
