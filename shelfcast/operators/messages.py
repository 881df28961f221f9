"""Batch and streaming serialization of topic messages. Each message is one CSV line with positional fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.csv_text import split_fields
from shelfcast.functions.generators import evaluate_once
from shelfcast.functions.values import parse_as
from shelfcast.schema import RECORD_SCHEMA

# Unicode whitespace and the four ASCII separators; the ideographic space has the highest code point among them.
WHITESPACE = "".join(
    filter(str.isspace, map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1)))
)


def to_messages(lines_df: DataFrame) -> DataFrame:
    """Replace ``line_text`` with the trimmed ``message`` and its UTF-8 payload ``msg_value``."""
    message = F.btrim("line_text", F.lit(WHITESPACE))
    return lines_df.withColumns(
        {"message": message, "msg_value": message.cast("binary")}
    ).drop("line_text")


def with_record_columns(messages_df: DataFrame) -> DataFrame:
    """Add the typed record columns to each message. Missing, empty or unparseable fields become null."""
    fields = F.transform(
        split_fields(F.col("msg_value").cast("string")),
        lambda field: F.when(field != "", field),
    )
    record_columns = {
        column.name: parse_as(F.get("fields", index), column.type)
        for index, column in enumerate(RECORD_SCHEMA.columns)
    }
    return (
        messages_df.withColumn("fields", evaluate_once(fields))
        .withColumns(record_columns)
        .drop("fields")
    )


def is_empty() -> Column:
    """Check whether the message payload is null or empty."""
    return F.coalesce(F.length("msg_value"), F.lit(0)) == 0


def is_header() -> Column:
    """Check whether a parsed message is the header line of a published file."""
    return F.col("item_identifier").eqNullSafe(RECORD_SCHEMA.headers[0])


def decode(messages_df: DataFrame) -> DataFrame:
    """Parse messages into typed records, dropping headers and rows without an item identifier."""
    return with_record_columns(messages_df).filter(
        F.isnotnull("item_identifier") & ~is_header()
    )
