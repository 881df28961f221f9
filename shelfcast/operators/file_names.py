"""Validation and parsing of incoming file names."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.schema import RECORD_SCHEMA, RecordSchema

# Legacy naming rule. It matches character classes rather than literal words and accepts any suffix.
LENIENT_NAME_PATTERN = r"['Store_als]+['_]+[0-9_]+[0-9]+\.csv"


def follows_naming_rule(schema: RecordSchema = RECORD_SCHEMA) -> Column:
    """Check whether ``file_name`` consists of exactly the prefix, a date stamp, a time stamp and ``.csv``."""
    timestamp_pattern = (
        f"_[0-9]{{{schema.date_stamp_length}}}_[0-9]{{{schema.time_stamp_length}}}"
    )
    return F.col("file_name").rlike(
        rf"\A{re.escape(schema.file_prefix)}{timestamp_pattern}\.csv\z"
    )


def lenient_rejection_reason(schema: RecordSchema = RECORD_SCHEMA) -> Column:
    """Return why the legacy rule rejects ``file_name`` ('pattern', 'date_stamp' or 'time_stamp'), or null if valid."""
    name_parts = F.split(F.substring_index("file_name", ".csv", 1), "_")
    return (
        F.when(~F.col("file_name").rlike(rf"\A{LENIENT_NAME_PATTERN}"), "pattern")
        .when(
            ~F.length(F.get(name_parts, 2)).eqNullSafe(schema.date_stamp_length),
            "date_stamp",
        )
        .when(
            ~F.length(F.get(name_parts, 3)).eqNullSafe(schema.time_stamp_length),
            "time_stamp",
        )
    )


def has_acceptable_name(schema: RecordSchema = RECORD_SCHEMA) -> Column:
    """Check whether ``file_name`` passes the strict naming rule or, if the schema allows it, the legacy rule."""
    return follows_naming_rule(schema) | (
        lenient_rejection_reason(schema).isNull() & F.lit(schema.lenient_names)
    )


def parse_file_name_timestamp(schema: RecordSchema = RECORD_SCHEMA) -> Column:
    """Parse the yyyyMMdd_HHmmss timestamp in ``file_name``; null if it is invalid or the name fails the strict rule."""
    timestamp_pattern = r"\A.*_(?!0000)(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d)\.csv\z"
    timestamp = F.regexp_replace(
        "file_name", timestamp_pattern, "$1-$2-$3 $4:$5:$6"
    ).try_cast("timestamp_ntz")
    return F.when(follows_naming_rule(schema), timestamp)
