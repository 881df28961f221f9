"""Column groups used by the sales model."""

ID_COLUMNS = ("item_identifier", "outlet_identifier")
PREDICTION_COLUMNS = (*ID_COLUMNS, "segment_id", "predicted_sales")
LABEL_COLUMN = "item_outlet_sales"

CATEGORICAL_COLUMNS = (
    "item_prefix",
    "item_fat_content",
    "outlet_identifier",
    "outlet_type",
    "outlet_location_type",
)

CONTINUOUS_COLUMNS = ("item_weight", "item_visibility", "item_mrp")
INTEGER_COLUMNS = ("outlet_age", "outlet_size")
NUMERIC_COLUMNS = (*CONTINUOUS_COLUMNS, *INTEGER_COLUMNS)
SCALED_COLUMNS = (*CONTINUOUS_COLUMNS, "outlet_age")

FEATURE_COLUMNS = (*CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS)

# Encoded records have one column per feature: the one-hot index if categorical, or the model input value if numeric.
SLOT_COLUMN_BY_FEATURE = {name: f"{name}_slot" for name in CATEGORICAL_COLUMNS}
INPUT_COLUMN_BY_FEATURE = {name: f"{name}_input" for name in NUMERIC_COLUMNS}
ENCODED_COLUMNS = (*SLOT_COLUMN_BY_FEATURE.values(), *INPUT_COLUMN_BY_FEATURE.values())
