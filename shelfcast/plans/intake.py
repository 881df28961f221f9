"""Ingestion of delivered CSV files: validation, staging, quarantine and export."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.execution import materialize, run_concurrently
from shelfcast.functions.times import timestamp_literal
from shelfcast.operators import file_content, file_names
from shelfcast.operators.editing import clean_records
from shelfcast.operators.resubmissions import with_replacement
from shelfcast.operators.validation import (
    select_invalid_files,
    parse_valid_records,
    validate_files,
)
from shelfcast.schema import RECORD_SCHEMA, RecordSchema
from shelfcast.sources.deliveries import Delivery, read_delivery_tables
from shelfcast.sources.folders import new_work_path
from shelfcast.sources.models import load_categories
from shelfcast.sources.quarantine import Quarantine, with_archive_columns
from shelfcast.sources.record_csv import export_records, read_records
from shelfcast.sources.stored_tables import StoredTable
from shelfcast.sources.tables import read_table


def staging_table(
    spark: SparkSession, output_dir: str, schema: RecordSchema = RECORD_SCHEMA
) -> StoredTable:
    """Return the staging table, which stores each loaded record with its source file ID and line number."""
    return StoredTable(
        spark, f"{output_dir}/staging", f"file_id bigint, line_no bigint, {schema.ddl}"
    )


@dataclass(frozen=True)
class IntakeRun:
    """An ingestion run for one delivery. Files are validated once, and all later steps reuse the results."""

    verdicts: DataFrame
    lines: DataFrame
    schema: RecordSchema = RECORD_SCHEMA
    started_at: datetime = field(default_factory=lambda: datetime.now(timezone.utc))

    @classmethod
    def judge(
        cls, delivery: Delivery, schema: RecordSchema = RECORD_SCHEMA
    ) -> IntakeRun:
        """Create a run by validating every file in a delivery."""
        return cls(
            materialize(validate_files(delivery.files, delivery.lines, schema)),
            delivery.lines,
            schema,
        )

    @property
    def spark(self) -> SparkSession:
        """The SparkSession used by this run."""
        return self.lines.sparkSession

    def records(self, *file_columns: str) -> DataFrame:
        """Return typed records from the valid files, with the requested file-level columns."""
        return parse_valid_records(
            self.verdicts, self.lines, self.schema, *file_columns
        )

    def rejected(self) -> DataFrame:
        """Return the invalid files, with archive columns derived from the run's start time."""
        return with_archive_columns(
            select_invalid_files(self.verdicts), timestamp_literal(self.started_at)
        )

    def stage(self, output_dir: str) -> DataFrame:
        """Overwrite the staging table with records from the valid files, then read it back."""
        staging = staging_table(self.spark, output_dir, self.schema)
        staging.replace(self.records())
        return staging.read()

    def load(self, output_dir: str) -> DataFrame:
        """Write ``staging``, ``export`` and ``quarantine`` under ``output_dir``, and return each file's load status.

        Invalid files archived by a previous run are not archived again.
        """
        quarantine = Quarantine(self.spark, f"{output_dir}/quarantine")
        run_concurrently(
            self.spark,
            lambda: export_records(
                self.stage(output_dir), f"{output_dir}/export", self.schema
            ),
            lambda: quarantine.add(
                quarantine.not_yet_held(self.rejected(), ["file_id", "file_name"]),
                self.lines,
            ),
        )
        rows_loaded = F.when(F.isnull("reason"), F.col("data_lines")).otherwise(0)
        return self.verdicts.select(
            "file_id", "file_name", "status", "reason", rows_loaded.alias("rows_loaded")
        )


def validate_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate all delivered files, stage and export the valid ones, and quarantine the rest."""
    return IntakeRun.judge(read_delivery_tables(spark, data_dir)).load(
        output_dir or new_work_path(spark, "intake")
    )


def parse_upload_lines(
    spark: SparkSession, data_dir: str, schema: RecordSchema = RECORD_SCHEMA
) -> DataFrame:
    """Parse the data lines of all files into typed records, flagging those that cannot be loaded."""
    lines_df = read_table(spark, data_dir, "upload_lines")
    layouts_df = file_content.with_layout(
        file_content.find_headers(lines_df), schema
    ).select(*file_content.LAYOUT_COLUMNS)
    # Materialize the layouts so Spark knows their size and can broadcast them if small, avoiding a shuffle of the lines.
    return file_content.parse_records(lines_df, materialize(layouts_df), schema)


def check_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate file names against the strict naming rule and the lenient legacy rule, and parse their timestamps."""
    return read_table(spark, data_dir, "upload_files").select(
        "file_id",
        "file_name",
        file_names.follows_naming_rule().alias("strict_ok"),
        file_names.lenient_rejection_reason().alias("lenient_reason"),
        file_names.parse_file_name_timestamp().alias("stamped_at"),
    )


def check_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each file's header with the schema and report missing, unexpected or reordered columns."""
    return file_content.compare_headers(*read_delivery_tables(spark, data_dir))


def count_filled_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-missing values per file and column, so senders can see which columns are empty."""
    return file_content.count_non_missing(read_table(spark, data_dir, "upload_lines"))


def locate_file_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every invalid line and field in unloadable files, so senders can correct them."""
    run = IntakeRun.judge(read_delivery_tables(spark, data_dir))
    unloadable_df = run.verdicts.filter(F.col("reason") == "unloadable")
    return file_content.find_validation_errors(
        run.lines, unloadable_df.select(*file_content.LAYOUT_COLUMNS, "file_name")
    )


def replace_staging_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the previous load with records from the valid files, and return the staging table.

    If the staging table does not exist, it is first seeded from ``staged_rows`` so that readers see the previous
    load until the new one is complete.
    """
    output_dir = output_dir or new_work_path(spark, "staging")
    staging = staging_table(spark, output_dir)
    delivery = read_delivery_tables(spark, data_dir)

    def seed_staging_table() -> None:
        if not staging.exists():
            null_lineage_columns = dict.fromkeys(
                ["file_id", "line_no"], F.lit(None).cast("bigint")
            )
            staging.replace(
                read_table(spark, data_dir, "staged_rows").withColumns(
                    null_lineage_columns
                )
            )

    _, run = run_concurrently(
        spark, seed_staging_table, lambda: IntakeRun.judge(delivery)
    )
    return run.stage(output_dir)


def archive_bad_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid files in archives named by arrival time, and return all archived lines.

    File names are unique within an archive: an existing file is kept; otherwise the file with the lowest ID is added.
    """
    quarantine = Quarantine(
        spark, f"{output_dir or new_work_path(spark, 'archive')}/quarantine"
    )
    run = IntakeRun.judge(read_delivery_tables(spark, data_dir))
    dedup_keys = ["archive_name", "file_name"]
    rejected_df = with_archive_columns(
        select_invalid_files(run.verdicts), F.col("received_at")
    )
    new_file_ids_df = quarantine.not_yet_held(
        rejected_df.groupBy(*dedup_keys).agg(F.min("file_id").alias("file_id")),
        dedup_keys,
    )
    quarantine.add(
        materialize(rejected_df.join(new_file_ids_df, "file_id", "left_semi")),
        run.lines,
    )
    return quarantine.read()


def export_staged_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the staged records to CSV without their surrogate key, then read the export back."""
    export_dir = f"{output_dir or new_work_path(spark, 'export')}/export"
    export_records(read_table(spark, data_dir, "staged_rows"), export_dir)
    return read_records(spark, export_dir)


def reconcile_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each upload's data line count into quarantined, skipped and scored lines."""
    delivery = read_delivery_tables(spark, data_dir)
    run, categories = run_concurrently(
        spark,
        lambda: IntakeRun.judge(delivery),
        lambda: load_categories(spark, data_dir),
    )
    scorable_counts_df = (
        categories.keep_known(clean_records(run.records()))
        .groupBy("file_id")
        .agg(F.count("*").alias("scorable_lines"))
    )

    total_count = F.sum("data_lines")
    quarantined_count = F.sum(
        F.when(F.isnotnull("reason"), F.col("data_lines")).otherwise(0)
    )
    scored_count = F.sum(F.zeroifnull("scorable_lines"))
    return (
        run.verdicts.join(scorable_counts_df, "file_id", "left")
        .groupBy("upload_id")
        .agg(
            F.count("*").alias("file_count"),
            F.count("reason").alias("bad_files"),
            total_count.alias("data_lines"),
            quarantined_count.alias("quarantined_lines"),
            (total_count - quarantined_count - scored_count).alias("skipped_lines"),
            scored_count.alias("scored_lines"),
        )
    )


def track_rejected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each rejected file to the next valid file with the same name, if any, and report the elapsed time."""
    validation_df = IntakeRun.judge(read_delivery_tables(spark, data_dir)).verdicts
    return with_replacement(validation_df).select(
        "file_id", "file_name", "reason", "replacement_id", "wait_seconds"
    )
