"""Read and write records and predictions as CSV files that round-trip exactly."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import ID_COLUMNS
from shelfcast.execution import materialize
from shelfcast.schema import RECORD_SCHEMA, RecordColumn, RecordSchema
from shelfcast.sources.positions import with_block, with_positions
from shelfcast.sources.versions import VersionedFolder

# By default, Spark escapes quotes with a backslash and trims values on write.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV is not splittable (one task reads the whole file), so cap the file size.
_ROWS_PER_FILE = 1_000_000
# The prediction headers that downstream consumers expect.
_PREDICTION_HEADERS = {
    "item_identifier": "Item_Identifier",
    "outlet_identifier": "Outlet_Identifier",
    "predicted_sales": "Item_Outlet_Sales",
}
PREDICTION_HEADER_LINE = ",".join(_PREDICTION_HEADERS.values())


def read_records(
    spark: SparkSession,
    path: str,
    schema: RecordSchema = RECORD_SCHEMA,
    line_breaks: bool = True,
) -> DataFrame:
    """Read typed records from CSV files or the latest export at ``path``. A header mismatch is an error.

    Pass ``line_breaks=False`` if no field contains a line break, so Spark can split large files across tasks.
    """
    ddl = ", ".join(f"{column.header} {column.type}" for column in schema.columns)
    reader = spark.read.schema(ddl).options(
        **_CSV_OPTIONS, enforceSchema=False, multiLine=line_breaks
    )
    exports = VersionedFolder(spark, path)
    records = (
        reader.csv(exports.latest().path, lineSep="\n")
        if exports.exists()
        else reader.csv(path)
    )
    return records.toDF(*schema.names)


def read_labelled_records(
    spark: SparkSession, path: str, line_breaks: bool = True
) -> DataFrame:
    """Parse CSV training records once and materialize them as Parquet, with at least one partition per core.

    ``row_id`` is a hash of the file path plus the record's position in the file. Duplicate records therefore get
    distinct IDs, and the same files produce the same train/test split on any cluster.
    """
    records = with_positions(
        with_block(read_records(spark, path, RECORD_SCHEMA.labelled(), line_breaks))
    )
    row_id = (F.shiftright(F.xxhash64("file"), 1) + F.col("position")).alias("row_id")
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return materialize(
        records.select(row_id, *RECORD_SCHEMA.labelled().names).repartition(
            num_partitions, "row_id"
        )
    )


def export_records(
    records: DataFrame, path: str, schema: RecordSchema = RECORD_SCHEMA
) -> None:
    """Overwrite the export at ``path`` with the record columns. Nulls, NaNs and empty strings become empty fields."""
    with VersionedFolder(records.sparkSession, path).new_version() as version_path:
        _write(records.select(*map(_to_csv_field, schema.columns)), version_path)


def write_predictions(predictions: DataFrame, output_dir: str) -> DataFrame:
    """Write predictions to a new directory with the headers consumers expect, then read them back."""
    extra_columns = [
        name for name in predictions.columns if name not in _PREDICTION_HEADERS
    ]
    ordered = predictions.select(*_PREDICTION_HEADERS, *extra_columns)
    renamed = ordered.toDF(*_PREDICTION_HEADERS.values(), *extra_columns)
    _write(renamed, output_dir)
    written = predictions.sparkSession.read.csv(
        output_dir, renamed.schema, multiLine=True, lineSep="\n", **_CSV_OPTIONS
    )
    # Scored records never have null identifiers, so an empty field means an empty string.
    return (
        written.toDF(*ordered.columns)
        .fillna("", ID_COLUMNS)
        .select(*predictions.columns)
    )


def format_prediction_line() -> Column:
    """Format a scored record as a CSV line matching ``PREDICTION_HEADER_LINE``."""
    options = {
        name: str(value).lower()
        for name, value in _CSV_OPTIONS.items()
        if name != "header"
    }
    return F.to_csv(F.struct(*_PREDICTION_HEADERS), options)


def _to_csv_field(column: RecordColumn) -> Column:
    value = F.col(column.name)
    has_value = value != "" if column.type == "string" else ~F.isnan(value)
    return F.when(has_value, value).alias(column.header)


def _write(df: DataFrame, output_dir: str) -> None:
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE).csv(
        output_dir, lineSep="\n"
    )
