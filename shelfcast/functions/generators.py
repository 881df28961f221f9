"""Generators that reshape a row."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column) -> Column:
    """``value`` as a generator of one row.

    The optimizer copies an ordinary column's expression into every later filter that mentions the column. It does
    not look through a generator, so costly work such as splitting a line is done once per row.
    """
    return F.explode(F.array(value))


def stack_rows(rows: Iterable[Sequence[Column | str]], *names: str) -> Column:
    """One output row for each of ``rows``, whose entries become the columns ``names``."""
    rows = list(rows)
    return F.stack(F.lit(len(rows)), *(entry for row in rows for entry in row)).alias(
        *names
    )
