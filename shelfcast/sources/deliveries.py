"""Readers that load uploaded files as two DataFrames: one with a row per file and one with a row per line."""

import io
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import unquote

import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.execution import materialize, create_small_dataframe
from shelfcast.functions.times import to_utc_timestamp_ntz
from shelfcast.sources.folders import to_absolute_uri
from shelfcast.sources.positions import with_block, with_positions
from shelfcast.sources.tables import read_table

HIDDEN_FILE_BLOCK_BYTES = 32 * 1024 * 1024
# Matches the file and folder names that Spark's readers ignore.
_HIDDEN_NAME_PATTERN = r"^\.|^_[^=]*\z|\._COPYING_\z"
_LISTING_SCHEMA = (
    "parent string, file_name string, is_file boolean, size bigint, modified bigint"
)


class Delivery(NamedTuple):
    """File metadata (``file_id``, ``upload_id``, ``file_name``, ``received_at``) and the lines of each file."""

    files: DataFrame
    lines: DataFrame


def read_delivery_tables(spark: SparkSession, data_dir: str) -> Delivery:
    """Read a delivery from the ``upload_files`` and ``upload_lines`` tables."""
    return Delivery(
        read_table(spark, data_dir, "upload_files"),
        read_table(spark, data_dir, "upload_lines"),
    )


def read_delivery_folder(
    spark: SparkSession, folder: str, block_bytes: int = HIDDEN_FILE_BLOCK_BYTES
) -> Delivery:
    """Read a delivery from the text files in a folder, treating each subfolder as a separate upload.

    ``received_at`` is the file's modification time, and ``file_id`` is a hash of its path and that time. Lines are
    numbered from 1 without shuffling a whole file into one task. Line endings are stripped, and Spark's text reader
    drops any leading byte-order mark (BOM).
    """
    root_uri = to_absolute_uri(spark, folder)
    listing_df = _list_files(spark, root_uri).withColumn(
        "file", F.concat(F.lit(unquote(root_uri)), "path")
    )
    files_df = listing_df.select(
        "file",
        F.xxhash64("file", "modified").alias("file_id"),
        F.xxhash64(F.concat(F.lit(unquote(root_uri)), "parent")).alias("upload_id"),
        "file_name",
        to_utc_timestamp_ntz(F.timestamp_millis("modified")).alias("received_at"),
    )
    visible_df = with_block(
        spark.read.text(folder, recursiveFileLookup=True)
    ).withColumnRenamed("value", "line_text")
    hidden_df = _read_hidden_files(
        listing_df.where(F.col("hidden") & (F.col("size") > 0)), root_uri, block_bytes
    )
    lines_df = with_positions(
        visible_df.unionByName(hidden_df), files_df.select("file", "file_id")
    )
    return Delivery(
        files_df.drop("file"),
        lines_df.select("file_id", F.col("position").alias("line_no"), "line_text"),
    )


def _list_files(spark: SparkSession, root_uri: str) -> DataFrame:
    """List files in ``root_uri`` and its visible subfolders, including the empty and hidden files Spark skips.

    The listing runs breadth-first on the executors. ``path`` is relative to the root.
    """

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root_path = FileSystem.from_uri(root_uri)
        for batch in batches:
            for parent in batch["path"].to_pylist():
                file_infos = file_system.get_file_info(FileSelector(root_path + parent))
                rows = [
                    (
                        parent,
                        info.base_name,
                        info.is_file,
                        info.size or 0,
                        (info.mtime_ns or 0) // 10**6,
                    )
                    for info in file_infos
                ]
                if rows:
                    yield pa.record_batch(
                        list(zip(*rows)),
                        ["parent", "file_name", "is_file", "size", "modified"],
                    )

    derived_columns = {
        "path": F.concat_ws("/", "parent", "file_name"),
        "hidden": F.col("file_name").rlike(_HIDDEN_NAME_PATTERN),
    }
    folders_df = create_small_dataframe(spark, [("",)], "path string")
    folder_count = 1
    listing_df = create_small_dataframe(spark, [], _LISTING_SCHEMA).withColumns(
        derived_columns
    )
    while folder_count:
        repartitioned_df = folders_df.repartition(
            min(folder_count, spark.sparkContext.defaultParallelism)
        )
        entries_df = materialize(
            repartitioned_df.mapInArrow(list_folders, _LISTING_SCHEMA).withColumns(
                derived_columns
            )
        )
        listing_df = listing_df.union(entries_df)
        folders_df = entries_df.where("NOT is_file AND NOT hidden").select("path")
        folder_count = folders_df.count()
    return listing_df.where("is_file")


def _read_hidden_files(
    listing_df: DataFrame, root_uri: str, block_bytes: int
) -> DataFrame:
    """Read the lines of hidden files such as ``_sales.csv``.

    Spark's readers ignore these files, but they must still be returned to the sender in full.
    """

    def read_block(path: str, offset: int) -> bytes:
        """Read the lines that start in this block, continuing past the block boundary to finish the last one."""
        file_system, root_path = FileSystem.from_uri(root_uri)
        with io.BufferedReader(file_system.open_input_file(root_path + path)) as file:
            if offset:
                file.seek(offset - 1)
                file.readline()
            content = file.read(max(offset + block_bytes - file.tell(), 0))
            return (
                content + file.readline()
                if content and not content.endswith(b"\n")
                else content
            )

    def read_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, path, offset in batch.itertuples(index=False):
                lines = [
                    line.decode(errors="replace")
                    for line in read_block(path, offset).splitlines()
                ]
                yield pd.DataFrame(
                    {
                        "file": file,
                        "block_start": offset,
                        "line_text": pd.Series(lines, dtype=object),
                    }
                )

    block_offsets = F.sequence(F.lit(0), F.col("size") - 1, F.lit(block_bytes))
    return (
        listing_df.select("file", "path", F.explode(block_offsets).alias("block_start"))
        .repartition(
            listing_df.sparkSession.sparkContext.defaultParallelism,
            "file",
            "block_start",
        )
        .mapInPandas(read_blocks, "file string, block_start bigint, line_text string")
    )
