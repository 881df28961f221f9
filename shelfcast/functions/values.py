"""Strict numeric parsing and predicates for missing values."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Casts alone would also accept hexadecimal, type suffixes, "Infinity" and control characters.
_DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
_INTEGER_PATTERN = r"\A *+[+-]?+[0-9]++ *+\z"


def is_finite(number: Column) -> Column:
    """Check that a number is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(number) < math.inf


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(number), number)


def is_decimal(text: Column) -> Column:
    """Check whether text is a finite ASCII decimal, with optional sign, exponent and surrounding spaces."""
    return text.rlike(_DECIMAL_PATTERN) & is_finite(text.try_cast("double"))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double, returning null if invalid."""
    return F.when(is_decimal(text), text.try_cast("double"))


def parse_whole(text: Column) -> Column:
    """Parse a 32-bit ASCII integer with optional sign and surrounding spaces, returning null if invalid."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_as(text: Column, column_type: str) -> Column:
    """Parse text as one of the schema document's column types, returning null if invalid."""
    if column_type == "string":
        return text
    return parse_whole(text) if column_type == "int" else parse_decimal(text)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_not_null(column_names: Iterable[str]) -> Column:
    """Check that all of the given columns are non-null."""
    return all_of(map(F.isnotnull, column_names))
