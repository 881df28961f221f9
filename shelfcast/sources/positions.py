"""Assign row numbers to text files in read order, without moving a whole file into one task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.execution import materialize


def with_block(scan_df: DataFrame) -> DataFrame:
    """Add each row's source ``file`` (as a URL-decoded path) and ``block_start`` offset to a file scan."""
    file_path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    return scan_df.select(
        "*",
        file_path.alias("file"),
        F.col("_metadata.file_block_start").alias("block_start"),
    )


def with_positions(scan_df: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Materialize a file scan, add each row's 1-based ``position`` in its file, and join ``files`` if given.

    Rows are numbered within each block, then offset by the row count of the file's preceding blocks.
    """
    # A task reads a block in order, so these IDs are consecutive within it. Materializing makes them stable.
    materialized = materialize(
        scan_df.withColumn("read_no", F.monotonically_increasing_id())
    )
    cumulative_window = Window.partitionBy("file").orderBy("block_start")
    offsets = (
        materialized.groupBy("file", "block_start")
        .agg(F.count("*").alias("row_count"), F.max("read_no").alias("last_read_no"))
        .select(
            "file",
            "block_start",
            (F.sum("row_count").over(cumulative_window) - F.col("last_read_no")).alias(
                "offset"
            ),
        )
    )
    joined = materialized.join(
        offsets if files is None else offsets.join(files, "file"),
        ["file", "block_start"],
    )
    return joined.withColumn("position", F.col("read_no") + F.col("offset")).drop(
        "block_start", "read_no", "offset"
    )
