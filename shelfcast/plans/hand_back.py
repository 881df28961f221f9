"""Export one results folder per upload, containing its predictions and the rejected files to correct."""

import hashlib
import io
from collections.abc import Iterator

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.execution import run_concurrently
from shelfcast.operators.model import SalesModel
from shelfcast.operators.validation import select_invalid_files, get_raw_file_lines
from shelfcast.plans.intake import IntakeRun
from shelfcast.sources.deliveries import read_delivery_tables
from shelfcast.sources.folders import to_absolute_uri, new_work_path
from shelfcast.sources.models import load_model
from shelfcast.sources.quarantine import with_archive_columns
from shelfcast.sources.record_csv import PREDICTION_HEADER_LINE, format_prediction_line
from shelfcast.sources.text_files import is_safe_file_name, write_text_files
from shelfcast.sources.versions import VersionedFolder

# Paths where senders expect their predictions and rejected files.
PREDICTIONS_FILE = "Prediction/Sales_Prediction.csv"
REJECTED_FOLDER = "PredictionArchivedBadData"
ESTIMATES_PER_PART = 1_000_000


def write_upload_results(
    run: IntakeRun, model: SalesModel, output_dir: str
) -> DataFrame:
    """Overwrite ``answers`` under ``output_dir`` with one folder per upload, and return stats read from each file.

    Predictions for a very large upload are split into a folder of part files, each with a header, for parallel writes.
    """
    lines_df = get_rejected_lines(run).unionByName(
        _build_prediction_lines(run, model), allowMissingColumns=True
    )
    with VersionedFolder(
        run.spark, f"{output_dir}/answers"
    ).new_version() as version_dir:
        files_df = write_text_files(lines_df, version_dir)
    return (
        _add_file_stats(files_df, version_dir)
        .groupBy("upload_id", "path")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.max("reason").alias("reason"),
            F.max("digest").alias("digest"),
            F.sum("predicted_total").alias("predicted_total"),
        )
    )


def export_upload_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and score the delivered files, and write a folder of predictions and rejected files per upload."""
    delivery = read_delivery_tables(spark, data_dir)
    run, model = run_concurrently(
        spark, lambda: IntakeRun.judge(delivery), lambda: load_model(spark, data_dir)
    )
    return write_upload_results(
        run, model, output_dir or new_work_path(spark, "answers")
    )


def get_rejected_lines(run: IntakeRun) -> DataFrame:
    """Return the lines of rejected files, with output paths based on the upload and arrival time.

    Files are deduplicated by path, keeping the lowest file ID. Unsafe file names are replaced with ``file-<id>``.
    """
    safe_name = F.when(
        is_safe_file_name(F.col("file_name")), F.col("file_name")
    ).otherwise(F.format_string("file-%d", "file_id"))
    path = F.concat_ws("/", F.lit(REJECTED_FOLDER), "archive_name", safe_name)
    rejected_df = with_archive_columns(
        select_invalid_files(run.verdicts), F.col("received_at")
    ).withColumn("path", path)
    min_file_ids_df = rejected_df.groupBy("upload_id", "path").agg(
        F.min("file_id").alias("file_id")
    )
    lines_df = get_raw_file_lines(
        rejected_df.join(min_file_ids_df, "file_id", "left_semi"), run.lines
    )
    output_path = F.concat_ws("/", "upload_id", "path").alias("file")
    return lines_df.select(
        output_path, "upload_id", "path", "reason", "line_no", "line_text"
    )


def _build_prediction_lines(run: IntakeRun, model: SalesModel) -> DataFrame:
    valid_line_count = F.sum(F.when(F.isnull("reason"), F.col("data_lines")))
    part_count = F.greatest(
        F.ceil(valid_line_count / ESTIMATES_PER_PART), F.lit(1)
    ).alias("parts")
    uploads_df = run.verdicts.groupBy("upload_id").agg(part_count)
    headers_df = uploads_df.withColumns(
        {"line_no": F.lit(0), "line_text": F.lit(PREDICTION_HEADER_LINE)}
    )
    headers_df = headers_df.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )

    records_df = IntakeRun(
        run.verdicts.join(uploads_df, "upload_id"), run.lines, run.schema
    ).records("upload_id", "parts")
    part_index = F.pmod(F.xxhash64("file_id", "line_no"), F.col("parts"))
    predictions_df = model.score(records_df).withColumns(
        {"part": part_index, "line_no": F.lit(1), "line_text": format_prediction_line()}
    )
    part_name = F.when(F.col("parts") > 1, F.format_string("part-%05d.csv", "part"))
    return (
        headers_df.union(predictions_df.select(*headers_df.columns))
        .withColumn("path", F.lit(PREDICTIONS_FILE))
        .withColumn("file", F.concat_ws("/", "upload_id", "path", part_name))
        .drop("part", "parts")
    )


def _add_file_stats(files_df: DataFrame, root_dir: str) -> DataFrame:
    """Add ``line_count`` for all files, ``digest`` for rejected files and ``predicted_total`` for prediction files."""
    root_uri = to_absolute_uri(files_df.sparkSession, root_dir)

    def compute_stats(
        lines: Iterator[bytes], is_rejected: bool
    ) -> tuple[int, str | None, float | None]:
        line_count, digest, total = 0, hashlib.md5(), 0.0
        for line_count, line in enumerate(lines, start=1):
            if is_rejected:
                digest.update(line)
            elif line_count > 1:
                total += float(line.rpartition(b",")[2])
        return (
            (line_count, digest.hexdigest(), None)
            if is_rejected
            else (line_count - 1, None, total)
        )

    @F.pandas_udf("line_count bigint, digest string, predicted_total double")
    def read_file_stats(paths: pd.Series, rejected_flags: pd.Series) -> pd.DataFrame:
        file_system, root_path = FileSystem.from_uri(root_uri)
        rows = []
        for path, is_rejected in zip(paths, rejected_flags):
            with io.BufferedReader(
                file_system.open_input_file(f"{root_path}/{path}")
            ) as lines:
                rows.append(compute_stats(lines, is_rejected))
        return pd.DataFrame(rows, columns=["line_count", "digest", "predicted_total"])

    return files_df.withColumn(
        "content", read_file_stats("file", F.isnotnull("reason"))
    ).select(*files_df.columns, "content.*")
