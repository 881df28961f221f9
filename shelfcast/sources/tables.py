"""Input tables, each stored in the data directory as ``<name>.parquet`` (a Parquet file or directory)."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.schema import RECORD_SCHEMA

# Process a large backlog in batches of this size to limit the work lost on failure.
MAX_BATCH_BYTES = 256 * 1024**3

_FORM_FIELDS_DDL = ", ".join(f"{name} string" for name in RECORD_SCHEMA.names)

TABLE_SCHEMAS = {
    "sales_history": f"row_id bigint, {RECORD_SCHEMA.labelled().ddl}",
    "sales_reports": (
        "report_id bigint, row_id bigint, known_at timestamp_ntz, sold_at timestamp_ntz, "
        f"{RECORD_SCHEMA.labelled().ddl}"
    ),
    "staged_rows": f"staged_id bigint, {RECORD_SCHEMA.ddl}",
    "upload_files": "file_id bigint, upload_id bigint, file_name string, received_at timestamp_ntz",
    "upload_lines": "file_id bigint, line_no bigint, line_text string",
    "topic_messages": "msg_partition int, msg_offset bigint, sent_at timestamp_ntz, msg_value binary",
    "form_requests": f"request_id bigint, submitted_at timestamp_ntz, {_FORM_FIELDS_DDL}",
    "saved_categories": "column_name string, category string, slot int",
    "saved_numbers": "column_name string, slot int, fill_value double, mean_value double, std_value double",
    "saved_centres": "segment_id bigint, centre array<double>",
    "saved_models": (
        "model_id bigint, segment_id bigint, family string, deployed boolean, "
        "forest_r2 double, boosted_r2 double, location string"
    ),
    "saved_trees": (
        "model_id bigint, tree_no int, node_no int, slot int, threshold double, "
        "left_no int, right_no int, node_value double"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream a table from the beginning. Each batch reads up to ``batch_bytes``, but always at least one file."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The file source only accepts a single file via a glob pattern. This one also matches a directory.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
