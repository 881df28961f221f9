"""Validate incoming files, parse records from the valid ones and extract raw lines from the invalid ones."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.csv_text import MISSING_MARKERS, split_fields
from shelfcast.functions.values import any_of, is_decimal, parse_whole
from shelfcast.operators.file_content import (
    LAYOUT_COLUMNS,
    join_files,
    parse_records,
    parse_by_header,
    line_shard_id,
    with_layout,
    with_text,
)
from shelfcast.operators.file_names import has_acceptable_name
from shelfcast.schema import RECORD_SCHEMA, RecordSchema


def validate_files(
    files_df: DataFrame, lines_df: DataFrame, schema: RecordSchema = RECORD_SCHEMA
) -> DataFrame:
    """Add each file's ``status`` ('good' or 'bad') and a ``reason`` naming the first check it fails.

    * 'name': the file name does not follow the naming convention.
    * 'column_count': the header is missing or has the wrong number of fields.
    * 'empty_column': a column has no value in any data line.
    * 'unloadable': a data line has too many fields, or an unparsable value in a numeric column.

    The result also includes the ``data_lines`` count and the ``LAYOUT_COLUMNS`` needed to load the files.
    """
    reason = (
        F.when(~has_acceptable_name(schema), "name")
        .when(~F.col("column_count").eqNullSafe(len(schema.columns)), "column_count")
        .when(F.col("has_empty_column"), "empty_column")
        .when(F.col("has_fault"), "unloadable")
    )
    return files_df.join(
        _profile_file_contents(lines_df, schema), "file_id", "left"
    ).select(
        *files_df.columns,
        F.when(reason.isNull(), "good").otherwise("bad").alias("status"),
        reason.alias("reason"),
        F.zeroifnull("data_lines").alias("data_lines"),
        *(name for name in LAYOUT_COLUMNS if name not in files_df.columns),
    )


def select_valid_files(validation_df: DataFrame) -> DataFrame:
    """Return the files that passed validation and can be loaded."""
    return validation_df.filter(F.isnull("reason"))


def select_invalid_files(validation_df: DataFrame) -> DataFrame:
    """Return the files that failed validation and go back to their senders."""
    return validation_df.filter(F.isnotnull("reason"))


def parse_valid_records(
    validation_df: DataFrame,
    lines_df: DataFrame,
    schema: RecordSchema,
    *file_columns: str
) -> DataFrame:
    """Parse the valid files into typed records, unioned by column name, with the requested ``file_columns``."""
    return parse_records(
        lines_df,
        select_valid_files(validation_df).select(*LAYOUT_COLUMNS, *file_columns),
        schema,
    ).drop("fault")


def get_raw_file_lines(validation_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return all raw lines of the files in ``validation_df``. An empty file appears as line 0 with null text."""
    empty_files_df = (
        validation_df.filter(F.isnull("shards"))
        .drop("shards")
        .withColumn("line_no", F.lit(0))
    )
    return join_files(lines_df, validation_df).unionByName(
        empty_files_df, allowMissingColumns=True
    )


def _profile_file_contents(lines_df: DataFrame, schema: RecordSchema) -> DataFrame:
    """Return one row per non-empty file with its layout, ``data_lines``, ``has_empty_column`` and ``has_fault``.

    The lines are scanned once and never shuffled. Each task pre-aggregates them by signature, and a file of any
    length has only a few distinct signatures. The window that attaches each file's header therefore sees one row
    per signature and one per shard. Shard rows have null text, so they are ignored like blank lines.
    """
    line_aggs = {
        "first_no": F.min("line_no"),
        "last_no": F.max("line_no"),
        "line_count": F.count("*"),
    }
    signatures_df = (
        with_text(lines_df)
        .withColumns(
            {"shard": line_shard_id(), "text": _line_signature(F.col("text"), schema)}
        )
        .groupingSets(
            [["file_id", "text"], ["file_id", "shard"]], "file_id", "shard", "text"
        )
        .agg(*(aggregate.alias(name) for name, aggregate in line_aggs.items()))
        .withColumns(
            {name: F.when(F.isnotnull("text"), F.col(name)) for name in line_aggs}
        )
    )
    file_window = Window.partitionBy("file_id")
    with_header_df = signatures_df.withColumns(
        {
            "header_no": F.min("first_no").over(file_window),
            "header": F.split(F.min_by("text", "first_no").over(file_window), ","),
        }
    )
    # The header's signature also counts as a data line if it occurs again later in the file.
    data_signatures_df = with_header_df.withColumn(
        "text", F.when(F.col("last_no") > F.col("header_no"), F.col("text"))
    )
    empty_column_checks = (
        F.count(F.get("fields", position)) == 0
        for position in range(len(schema.columns))
    )
    return (
        parse_by_header(with_layout(data_signatures_df, schema), schema)
        .groupBy("file_id", "header_no", "column_count", "positions")
        .agg(
            F.collect_set("shard").alias("shards"),
            F.greatest(F.sum("line_count") - 1, F.lit(0)).alias("data_lines"),
            any_of(empty_column_checks).alias("has_empty_column"),
            (F.count("fault") > 0).alias("has_fault"),
        )
    )


def _line_signature(text: Column, schema: RecordSchema) -> Column:
    """Replace the values in ``text`` with placeholders that validate the same way, e.g. ``?,0.5,,0``."""

    def to_placeholder(field: Column) -> Column:
        # The first condition of each pair is a fast path that classifies most fields without numeric parsing.
        is_text = (field >= "A") | ~is_decimal(field)
        is_non_integer = field.contains(".") | parse_whole(field).isNull()
        return (
            F.when(field.isin(*MISSING_MARKERS, *schema.headers), field)
            .when(is_text, "?")
            .when(is_non_integer, "0.5")
            .otherwise("0")
        )

    # One extra field is enough to fail validation, so drop any beyond that.
    fields = F.slice(split_fields(text), 1, len(schema.columns) + 1)
    return F.array_join(F.transform(fields, to_placeholder), ",")
