"""Quarantine storage that keeps the raw lines of rejected files until they are returned to the sender."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.times import date_time_label
from shelfcast.operators.validation import get_raw_file_lines
from shelfcast.sources.stored_tables import StoredTable

ARCHIVE_PREFIX = "BadData_"
_QUARANTINE_SCHEMA = (
    "file_id bigint, line_no bigint, archive_name string, file_name string, reason string, line_text string, "
    "archive_day date"
)


def with_archive_columns(rejected_files: DataFrame, timestamp: Column) -> DataFrame:
    """Derive ``archive_name`` (e.g. BadData_2024-03-04_091500) and ``archive_day`` from a timestamp."""
    return rejected_files.withColumns(
        {
            "archive_name": F.concat(F.lit(ARCHIVE_PREFIX), date_time_label(timestamp)),
            "archive_day": timestamp.cast("date"),
        }
    )


class Quarantine:
    """A table of rejected files, grouped into archives.

    Partitioning by archive would create one directory per second. The table is partitioned by day instead and
    sorted by archive name, so a lookup by name can skip the other archives.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = StoredTable(
            spark, path, _QUARANTINE_SCHEMA, partition_by=["archive_day"]
        )

    def read(self) -> DataFrame:
        """Return all quarantined lines with their file name and rejection ``reason``."""
        return self.table.read().drop("archive_day")

    def archive(self, archive_name: str) -> DataFrame:
        """Return the lines of one archive, scanning only its date partition."""
        archive_day = archive_name.removeprefix(ARCHIVE_PREFIX).partition("_")[0]
        predicate = (F.col("archive_day") == archive_day) & (
            F.col("archive_name") == archive_name
        )
        return self.table.read().filter(predicate).drop("archive_day")

    def contents(self) -> DataFrame:
        """Return one row per quarantined file, with its archive name."""
        return self.read().select("file_id", "file_name", "archive_name").distinct()

    def not_yet_held(
        self, rejected_files: DataFrame, join_keys: Sequence[str]
    ) -> DataFrame:
        """Return the rejected files that are not already quarantined, matching on ``join_keys``."""
        return rejected_files.join(
            self.read().select(*join_keys).distinct(), list(join_keys), "left_anti"
        )

    def add(
        self, rejected_files: DataFrame, lines: DataFrame, batch_no: int | None = None
    ) -> None:
        """Append all lines of the rejected files, which must have the columns from ``with_archive_columns``."""
        raw_lines = get_raw_file_lines(rejected_files, lines).select(
            *self.table.columns
        )
        self.table.append(
            raw_lines.sortWithinPartitions("archive_day", "archive_name", "file_id"),
            batch_no,
        )

    def send_back(self, archive_name: str, output_dir: str) -> None:
        """Export an archive as text to a new directory: one subdirectory per file, with parts named in line order."""
        sort_columns = ["file_name", "file_id", "line_no"]
        (
            self.archive(archive_name)
            .filter(F.isnotnull("line_text"))
            .repartitionByRange(*sort_columns)
            .sortWithinPartitions(*sort_columns)
            .select("file_name", "file_id", "line_text")
            .write.partitionBy("file_name", "file_id")
            .text(output_dir)
        )
