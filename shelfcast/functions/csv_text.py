"""Parsing of CSV lines into arrays of fields.

``from_csv`` needs the field count up front, but validation has to determine that count and match
fields to a header that varies between files.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that represent a missing value in input files.
MISSING_MARKERS = ("", "NA", "N/A", "NaN", "null", "NULL")

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Possessive quantifiers keep matching iterative, so that very long fields cannot overflow the stack.
_FIELD_AND_COMMA = r'("(?:[^"]++|"")*+"|[^,]*+),'


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields. Lines without quotes use a faster plain split."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_AND_COMMA)
    )
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def is_missing(field: Column) -> Column:
    """Check whether an input field is a missing-value marker."""
    return field.isin(*MISSING_MARKERS)


def content_of(line: Column) -> Column:
    """Strip a leading byte-order mark, returning null if only spaces and tabs remain."""
    text = F.when(line.startswith(BYTE_ORDER_MARK), F.substr(line, F.lit(2))).otherwise(
        line
    )
    return F.when(F.ltrim(text, F.lit(" \t")) != "", text)


def _unquote(field: Column) -> Column:
    inner_text = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.like('"%"'), F.replace(inner_text, F.lit('""'), F.lit('"'))
    ).otherwise(field)
