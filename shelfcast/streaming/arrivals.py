"""Streaming ingestion that validates and loads files as their arrival notifications come in."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfcast.execution import materialize, run_concurrently
from shelfcast.operators.validation import validate_files
from shelfcast.plans.intake import IntakeRun, staging_table
from shelfcast.sources.folders import scratch_space
from shelfcast.sources.quarantine import Quarantine
from shelfcast.sources.stored_tables import StoredTable
from shelfcast.sources.tables import read_table, stream_table
from shelfcast.streaming.jobs import StreamJob

MAX_BROADCAST_IDS = 1_000_000


class FileIngestionJob(StreamJob):
    """Loads valid files into the staging table and quarantines invalid ones, each exactly once.

    Writes to the validation results, staging table and quarantine are idempotent per batch, so replaying an
    interrupted batch only completes the missing writes. ``read_lines`` is called for every batch because the lines
    table grows while the stream runs.
    """

    name = "verdicts"
    ddl = (
        "file_id bigint, file_name string, status string, reason string, "
        "shards array<int>, header_no bigint, column_count int, positions array<int>"
    )

    def __init__(
        self,
        spark: SparkSession,
        read_lines: Callable[[], DataFrame],
        output_dir: str | None = None,
    ) -> None:
        super().__init__(spark, output_dir)
        self.read_lines = read_lines
        self.verdicts = StoredTable(spark, self.path, self.ddl)
        self.staging = staging_table(spark, self.output_dir)
        self.quarantine = Quarantine(spark, f"{self.output_dir}/quarantine")

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.foreachBatch(self._load)

    def result(self) -> DataFrame:
        """Return each file's validation result with its actual staged and quarantined row counts."""
        staged_counts = (
            self.staging.read()
            .groupBy("file_id")
            .agg(F.count("*").alias("staged_count"))
        )
        quarantined_counts = (
            self.quarantine.read()
            .groupBy("file_id")
            .agg(F.count("line_text").alias("quarantined_count"))
        )
        return (
            self.verdicts.read()
            .select("file_id", "status", "reason")
            .join(staged_counts, "file_id", "left")
            .join(quarantined_counts, "file_id", "left")
            .fillna(0, ["staged_count", "quarantined_count"])
        )

    def _load(self, files: DataFrame, batch_no: int) -> None:
        with scratch_space(self.spark):
            lines = materialize(_filter_lines_by_files(files, self.read_lines()))
            self.verdicts.append(validate_files(files, lines), batch_no)
            run = IntakeRun(self.verdicts.read_last_write(), lines)
            run_concurrently(
                self.spark,
                lambda: self.staging.append(run.records(), batch_no),
                lambda: self.quarantine.add(run.rejected(), lines, batch_no),
            )


def stream_arriving_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate files as they arrive and append the valid ones to the staging table, processing each exactly once."""
    job = FileIngestionJob(
        spark, lambda: read_table(spark, data_dir, "upload_lines"), output_dir
    )
    return job.catch_up(stream_table(spark, data_dir, "upload_files"))


def _filter_lines_by_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the lines of ``files``, pushing their ID range down to the scan and broadcasting small ID sets."""
    min_id, max_id, file_count = files.agg(
        F.min("file_id"), F.max("file_id"), F.count("*")
    ).first()
    lines_in_range = lines.filter(F.col("file_id").between(min_id, max_id))
    ids = files.select("file_id")
    return lines_in_range.join(
        F.broadcast(ids) if file_count <= MAX_BROADCAST_IDS else ids,
        "file_id",
        "left_semi",
    )
