"""Raw record cleaning, shared by training and all scoring paths."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import LABEL_COLUMN
from shelfcast.functions.literals import map_lookup
from shelfcast.functions.values import finite_or_null, is_finite

# Retailer-specific conventions: item code prefixes, fat content aliases, outlet size ranks, and the reference
# year for outlet age.
PREFIX_LENGTH = 2
NON_EDIBLE_PREFIX = "NC"
NON_EDIBLE = "Non Edible"
FAT_CONTENT_ALIASES = {"low fat": "Low Fat", "LF": "Low Fat", "reg": "Regular"}
SIZE_RANKS = {"Small": 0, "Medium": 1, "High": 2}
AGE_BASE_YEAR = 2013


def clean_records(df: DataFrame) -> DataFrame:
    """Derive the model's five categorical and five numeric features.

    Invalid values (NaN, infinity, zero visibility and unknown outlet sizes) become null. The original
    identifiers are preserved so predictions never need to be joined back to their records.
    """
    prefix = F.substring("item_identifier", 1, PREFIX_LENGTH)
    fat_content = F.coalesce(
        map_lookup("item_fat_content", FAT_CONTENT_ALIASES, "string", "string"),
        "item_fat_content",
    )
    visibility = F.col("item_visibility")
    cleaned_columns = {
        "item_prefix": prefix,
        "item_fat_content": F.when(prefix == NON_EDIBLE_PREFIX, NON_EDIBLE).otherwise(
            fat_content
        ),
        "item_weight": finite_or_null(F.col("item_weight")),
        "item_visibility": F.when(
            (visibility != 0) & is_finite(visibility), visibility
        ),
        "item_mrp": finite_or_null(F.col("item_mrp")),
        "outlet_age": F.try_subtract(F.lit(AGE_BASE_YEAR), "outlet_establishment_year"),
        "outlet_size": map_lookup("outlet_size", SIZE_RANKS, "string", "int"),
    }
    if LABEL_COLUMN in df.columns:
        cleaned_columns[LABEL_COLUMN] = finite_or_null(F.col(LABEL_COLUMN))
    return df.withColumns(cleaned_columns).drop(
        "item_type", "outlet_establishment_year"
    )


def labelled(df: DataFrame) -> DataFrame:
    """Return the records with a non-null, finite sales label."""
    return df.filter(is_finite(F.col(LABEL_COLUMN)))
