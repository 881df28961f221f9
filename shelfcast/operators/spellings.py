"""Spelling suggestions for unknown category values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.categories import CategoryCodes

# Letters commonly mistyped for digits, and the digits they map to.
HOMOGLYPH_LETTERS = "oil"
HOMOGLYPH_DIGITS = "011"


def normalize_spelling(column_name: str) -> Column:
    """Lowercase a column, strip non-alphanumeric characters and map homoglyphs to digits."""
    alphanumeric = F.regexp_replace(F.lower(column_name), r"[^\p{L}\p{N}]", "")
    return F.translate(alphanumeric, HOMOGLYPH_LETTERS, HOMOGLYPH_DIGITS)


def suggest_spellings(
    cleaned_df: DataFrame, known_categories: CategoryCodes
) -> DataFrame:
    """Return each unknown ``category`` with its ``row_count`` and a spelling ``suggestion``.

    A suggestion is made only if exactly one known value has the same normalized spelling. Edit distance is
    deliberately avoided: it would mistake a new outlet for a typo of one with a similar number.
    """
    join_key = normalize_spelling("category").alias("key")
    suggestions_df = (
        known_categories.table.groupBy("column_name", join_key)
        .agg(F.min("category").alias("suggestion"), F.count("*").alias("spellings"))
        .filter((F.col("spellings") == 1) & (F.col("key") != ""))
    )
    return (
        known_categories.failures(cleaned_df)
        .filter(F.col("reason") == "unknown")
        .groupBy("column_name", "category")
        .agg(F.count("*").alias("row_count"), join_key)
        .join(suggestions_df, ["column_name", "key"], "left")
        .select("column_name", "category", "row_count", "suggestion")
    )
