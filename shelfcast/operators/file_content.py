"""Parsing of incoming CSV files from a table of lines (``file_id``, ``line_no``, ``line_text``).

File sizes can be heavily skewed, and the number of files grows with the data. Per-file metadata is therefore
computed with map-side partial aggregation and attached to the lines through a sharded join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.csv_text import content_of, is_missing, split_fields
from shelfcast.functions.generators import evaluate_once, stack_rows
from shelfcast.functions.literals import array_literal
from shelfcast.functions.values import any_of, parse_as
from shelfcast.schema import RECORD_SCHEMA, RecordColumn, RecordSchema

# Metadata required to parse a file's lines.
LAYOUT_COLUMNS = ("file_id", "shards", "header_no", "column_count", "positions")

# Consecutive lines share a shard: a typical file has one shard, and a very large file has up to MAX_SHARDS.
LINES_PER_BLOCK = 2_048
MAX_SHARDS = 65_536


def line_shard_id() -> Column:
    """Return a line's shard ID within its file."""
    return F.pmod(F.hash(F.floor(F.col("line_no") / LINES_PER_BLOCK)), MAX_SHARDS).cast(
        "int"
    )


def join_files(lines_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Inner join lines to their file's metadata, replicating each file row across its ``shards``."""
    file_shards_df = files_df.withColumn("shard", F.explode("shards")).drop("shards")
    return (
        lines_df.withColumn("shard", line_shard_id())
        .join(file_shards_df, ["file_id", "shard"])
        .drop("shard")
    )


def with_text(lines_df: DataFrame) -> DataFrame:
    """Replace ``line_text`` with ``text``, stripping the byte-order mark and converting blank lines to null."""
    return lines_df.select(
        "file_id", "line_no", content_of(F.col("line_text")).alias("text")
    )


def find_headers(lines_df: DataFrame) -> DataFrame:
    """Return one row per file that has a header, defined as its first non-blank line.

    Each row contains ``header_no``, the ``header`` fields, the number of ``data_lines`` and the file's ``shards``.
    """
    return (
        with_text(lines_df)
        .filter(F.isnotnull("text"))
        .groupBy("file_id")
        .agg(
            F.min("line_no").alias("header_no"),
            F.min_by("text", "line_no").alias("header"),
            (F.count("*") - 1).alias("data_lines"),
            F.collect_set(line_shard_id()).alias("shards"),
        )
        .withColumn("header", split_fields(F.col("header")))
    )


def with_layout(
    headers_df: DataFrame, schema: RecordSchema = RECORD_SCHEMA
) -> DataFrame:
    """Add the header's ``column_count`` and ``positions``, the first index of each schema column (-1 if absent)."""
    expected_names = array_literal(schema.headers, "string")
    positions = F.transform(
        expected_names, lambda name: F.array_position("header", name).cast("int") - 1
    )
    return headers_df.withColumns(
        {"column_count": F.array_size("header"), "positions": positions}
    )


def parse_by_header(
    lines_df: DataFrame, schema: RecordSchema = RECORD_SCHEMA
) -> DataFrame:
    """Parse each line's ``text`` using its file's ``column_count`` and ``positions``.

    Adds ``fields`` (with missing values as null), the typed record columns, and ``fault``, the validation error
    that would prevent the line from loading: 'extra_fields', 'bad_number' or null.
    """
    fields = F.transform(
        split_fields(F.col("text")), lambda field: F.when(~is_missing(field), field)
    )
    field_by_name = {
        column.name: _get_field(column, schema) for column in schema.columns
    }
    has_extra_fields = F.array_size("fields") > F.col("column_count")
    has_bad_number = any_of(
        F.isnotnull(field_by_name[column.name]) & F.isnull(column.name)
        for column in schema.number_columns
    )
    return (
        lines_df.withColumn("fields", evaluate_once(fields))
        .withColumns(
            {
                column.name: parse_as(field_by_name[column.name], column.type)
                for column in schema.columns
            }
        )
        .withColumn(
            "fault",
            F.when(has_extra_fields, "extra_fields").when(has_bad_number, "bad_number"),
        )
    )


def parse_records(
    lines_df: DataFrame, layouts_df: DataFrame, schema: RecordSchema = RECORD_SCHEMA
) -> DataFrame:
    """Parse data lines into typed records with a ``fault`` column, matching fields by header name.

    ``layouts_df`` holds the ``LAYOUT_COLUMNS`` of the files to parse; any extra columns are passed through.
    """
    return parse_by_header(_select_data_lines(lines_df, layouts_df), schema).select(
        *_line_key_columns(layouts_df), *schema.names, "fault"
    )


def find_validation_errors(
    lines_df: DataFrame, layouts_df: DataFrame, schema: RecordSchema = RECORD_SCHEMA
) -> DataFrame:
    """Return one row per error in a data line, with the ``fault``, header ``column_name`` and raw ``field``.

    Extra fields cannot be attributed to one column, so the whole line is reported and numeric checks are skipped.
    """
    fault = F.col("fault")
    null_column_name = F.lit(None).cast("string")
    error_candidates = [
        (null_column_name, F.when(fault == "extra_fields", F.col("text")))
    ]
    for column in schema.number_columns:
        is_unparseable = (fault == "bad_number") & F.isnull(column.name)
        error_candidates.append(
            (F.lit(column.header), F.when(is_unparseable, _get_field(column, schema)))
        )
    return (
        parse_by_header(_select_data_lines(lines_df, layouts_df), schema)
        .select(
            *_line_key_columns(layouts_df),
            "fault",
            stack_rows(error_candidates, "column_name", "field"),
        )
        .filter(F.isnotnull("field"))
    )


def compare_headers(
    files_df: DataFrame, lines_df: DataFrame, schema: RecordSchema = RECORD_SCHEMA
) -> DataFrame:
    """Compare each file's header with the schema. A missing header is treated as having no fields."""
    expected_names = array_literal(schema.headers, "string")
    header = F.coalesce("header", F.array())

    def is_unexpected(field: Column, index: Column) -> Column:
        return ~F.array_contains(expected_names, field) | (
            F.array_position(header, field) <= index
        )

    return files_df.join(find_headers(lines_df), "file_id", "left").select(
        "file_id",
        F.size(header).alias("column_count"),
        (F.size(header) == len(schema.columns)).alias("count_ok"),
        F.array_except(expected_names, header).alias("absent_names"),
        F.filter(header, is_unexpected).alias("unexpected_names"),
        (header == expected_names).alias("as_schema"),
    )


def count_non_missing(lines_df: DataFrame) -> DataFrame:
    """Count the non-missing data values at each header position of each file.

    The header is included in the count and subtracted afterwards to avoid joining it to the lines.
    """
    counts_df = (
        with_text(lines_df)
        .select(
            "file_id", F.posexplode(split_fields(F.col("text"))).alias("place", "field")
        )
        .filter(~is_missing(F.col("field")))
        .groupBy("file_id", "place")
        .agg(F.count("*").alias("filled_lines"))
    )
    header_contribution = (~is_missing(F.col("column_name"))).cast("int")
    return (
        find_headers(lines_df)
        .select(
            "file_id",
            "data_lines",
            F.posexplode("header").alias("place", "column_name"),
        )
        .join(counts_df, ["file_id", "place"], "left")
        .select(
            "file_id",
            (F.col("place") + 1).alias("column_no"),
            "column_name",
            F.col("data_lines").alias("line_count"),
            (F.zeroifnull("filled_lines") - header_contribution).alias("filled_count"),
        )
        .withColumn("all_missing", F.col("filled_count") == 0)
    )


def _select_data_lines(lines_df: DataFrame, layouts_df: DataFrame) -> DataFrame:
    return join_files(with_text(lines_df), layouts_df).filter(
        (F.col("line_no") > F.col("header_no")) & F.isnotnull("text")
    )


def _line_key_columns(layouts_df: DataFrame) -> list[str]:
    return [
        "file_id",
        "line_no",
        *(name for name in layouts_df.columns if name not in LAYOUT_COLUMNS),
    ]


def _get_field(column: RecordColumn, schema: RecordSchema) -> Column:
    return F.get("fields", F.get("positions", schema.columns.index(column)))
