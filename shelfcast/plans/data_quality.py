"""Data quality reports: missing values, conflicting attributes, and drift between the history and the staged rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.columns import (
    CATEGORICAL_COLUMNS,
    ID_COLUMNS,
    FEATURE_COLUMNS,
    LABEL_COLUMN,
    CONTINUOUS_COLUMNS,
)
from shelfcast.execution import create_small_dataframe
from shelfcast.functions.generators import stack_rows
from shelfcast.functions.literals import array_literal
from shelfcast.functions.values import all_not_null, finite_or_null
from shelfcast.operators.editing import clean_records, labelled
from shelfcast.operators.numbers import describe_numeric_features
from shelfcast.schema import RECORD_SCHEMA
from shelfcast.sources.tables import read_table

SOURCE_TABLES = {"history": "sales_history", "staged": "staged_rows"}
MISSING_COUNT_COLUMNS = {
    "no_weight": "item_weight",
    "no_visibility": "item_visibility",
    "no_mrp": "item_mrp",
    "no_age": "outlet_age",
    "no_size": "outlet_size",
    "no_label": LABEL_COLUMN,
}
# Attributes that should be constant per item or outlet, mapped to that entity's key column.
CONSTANT_ATTRIBUTES = {
    "item_weight": "item_identifier",
    "item_fat_content": "item_identifier",
    "outlet_age": "outlet_identifier",
    "outlet_size": "outlet_identifier",
    "outlet_type": "outlet_identifier",
    "outlet_location_type": "outlet_identifier",
}
SALES_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error is at most 1/2000, so a 500-point quantile grid approximates a CDF to within 0.0025.
_QUANTILE_ACCURACY = 2_000
_GRID_POINTS = 500
# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column: null, unusable and distinct counts, plus min, max and mean.

    String columns are measured by length. Values are pre-aggregated into counts, so frequent ones cause no skew.
    """
    columns = RECORD_SCHEMA.labelled().columns
    stack_entries = (
        (
            F.lit(column.name),
            *_to_typed_value_columns(column.name, column.type == "string"),
        )
        for column in columns
    )
    value_counts_df = (
        read_table(spark, data_dir, "sales_history")
        .select(stack_rows(stack_entries, "column_name", "text", "number"))
        .groupBy("column_name", "text", "number")
        .agg(F.count("*").alias("times"))
    )
    frequency = F.col("times")
    measure = F.when(F.col("text") != "", F.length("text")).otherwise(
        finite_or_null(F.col("number"))
    )
    null_count = F.sum(
        F.when(F.isnull("text") & F.isnull("number"), frequency).otherwise(0)
    )
    usable_count = F.sum(F.when(measure.isNotNull(), frequency).otherwise(0))
    profile_df = value_counts_df.groupBy("column_name").agg(
        F.sum(frequency).alias("row_count"),
        null_count.alias("null_count"),
        (F.sum(frequency) - null_count - usable_count).alias("unusable_count"),
        F.count(measure).alias("distinct_count"),
        F.min(measure).alias("min_value"),
        F.max(measure).alias("max_value"),
        F.try_divide(F.sum(measure * frequency), usable_count).alias("mean_value"),
    )
    column_names_df = create_small_dataframe(
        spark, [(column.name,) for column in columns], "column_name string"
    )
    count_columns = [name for name in profile_df.columns if name.endswith("_count")]
    return column_names_df.join(profile_df, "column_name", "left").fillna(
        0, count_columns
    )


def gaps_by_outlet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per outlet, the missing values that training has to impute or drop."""
    return (
        clean_records(read_table(spark, data_dir, "sales_history"))
        .groupBy("outlet_identifier")
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.count_if(F.isnull(name)).alias(count_column)
                for count_column, name in MISSING_COUNT_COLUMNS.items()
            ),
            F.count_if(~all_not_null(CATEGORICAL_COLUMNS)).alias("no_category"),
            F.count_if(all_not_null([*FEATURE_COLUMNS, LABEL_COLUMN])).alias(
                "complete_count"
            ),
        )
    )


def conflicting_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the items and outlets whose records disagree on an attribute that should be constant."""
    stack_entries = (
        (
            F.lit(name),
            key_column,
            *_to_typed_value_columns(name, name in CATEGORICAL_COLUMNS),
        )
        for name, key_column in CONSTANT_ATTRIBUTES.items()
    )
    return (
        _union_history_and_staged(spark, data_dir)
        .select(
            stack_rows(stack_entries, "column_name", "identifier", "text", "number")
        )
        .filter(
            F.isnotnull("identifier") & (F.isnotnull("text") | F.isnotnull("number"))
        )
        .groupBy("column_name", "identifier", "text", "number")
        .agg(F.count("*").alias("times"))
        .groupBy("column_name", "identifier")
        .agg(
            F.count("*").alias("value_count"),
            F.sum("times").alias("row_count"),
            (F.sum("times") - F.max("times")).alias("dissent_count"),
        )
        .filter(F.col("value_count") > 1)
    )


def numeric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each numeric feature's missing rate, mean and standard deviation between history and staged records.

    ``shift`` is the change in the mean, in standard deviations of the history.
    """
    history_stats_df, staged_stats_df = (
        describe_numeric_features(
            clean_records(read_table(spark, data_dir, table))
        ).select(
            "column_name",
            F.try_divide(
                F.col("row_count") - F.col("present_count"), "row_count"
            ).alias(f"{side}_missing"),
            F.col("present_mean").alias(f"{side}_mean"),
            F.col("present_std").alias(f"{side}_std"),
        )
        for side, table in SOURCE_TABLES.items()
    )
    return history_stats_df.join(staged_stats_df, "column_name").select(
        "column_name",
        *(
            f"{side}_{metric}"
            for metric in ("missing", "mean", "std")
            for side in SOURCE_TABLES
        ),
        F.try_divide(F.col("staged_mean") - F.col("history_mean"), "history_std").alias(
            "shift"
        ),
    )


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the share of every category value, and flag those that are 'new' or 'gone' in the staged records."""
    counts_df = (
        _unpivot_non_null(
            _union_history_and_staged(spark, data_dir),
            ["side"],
            CATEGORICAL_COLUMNS,
            "category",
        )
        .groupBy("column_name", "category")
        .agg(
            *(
                F.count_if(_is_from_source(side)).alias(f"{side}_count")
                for side in SOURCE_TABLES
            )
        )
    )
    column_totals_df = counts_df.groupBy("column_name").agg(
        *(F.sum(f"{side}_count").alias(f"{side}_total") for side in SOURCE_TABLES)
    )
    presence = (
        F.when(F.col("history_count") == 0, "new")
        .when(F.col("staged_count") == 0, "gone")
        .otherwise("both")
    )
    return counts_df.join(F.broadcast(column_totals_df), "column_name").select(
        *counts_df.columns,
        *(
            F.try_divide(f"{side}_count", f"{side}_total").alias(f"{side}_share")
            for side in SOURCE_TABLES
        ),
        presence.alias("presence"),
    )


def approx_drift_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Kolmogorov-Smirnov distance of weight, visibility and price per outlet type, to within 0.005.

    A mergeable sketch reduces each source's distribution to a quantile grid, and only the grids are compared.
    """
    group_keys = ["outlet_type", "column_name"]
    probabilities = array_literal(
        (point / _GRID_POINTS for point in range(1, _GRID_POINTS + 1)), "double"
    )
    records_df = _union_history_and_staged(spark, data_dir).filter(
        F.isnotnull("outlet_type")
    )
    grid_points_df = (
        _unpivot_non_null(
            records_df, ["side", "outlet_type"], CONTINUOUS_COLUMNS, "value"
        )
        .groupBy(*group_keys, "side")
        .agg(
            F.count("*").alias("value_count"),
            F.percentile_approx("value", probabilities, _QUANTILE_ACCURACY).alias(
                "grid"
            ),
        )
        .select(*group_keys, "side", "value_count", F.explode("grid").alias("value"))
    )
    cumulative_window = Window.partitionBy(*group_keys).orderBy("value")
    cumulative_diff = F.sum(F.when(_is_from_source("history"), 1).otherwise(-1)).over(
        cumulative_window
    )
    return (
        grid_points_df.withColumn("history_lead", cumulative_diff)
        .groupBy(*group_keys)
        .agg(
            *(
                F.max(F.when(_is_from_source(side), F.col("value_count"))).alias(
                    f"{side}_count"
                )
                for side in SOURCE_TABLES
            ),
            (F.max(F.abs("history_lead")) / _GRID_POINTS).alias("distance"),
        )
        .filter(all_not_null(["history_count", "staged_count"]))
    )


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate sales quantiles per outlet and item prefix."""
    quantiles = F.percentile_approx(
        LABEL_COLUMN, list(SALES_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        clean_records(
            labelled(read_table(spark, data_dir, "sales_history")).filter(
                all_not_null(ID_COLUMNS)
            )
        )
        .groupBy("outlet_identifier", "item_prefix")
        .agg(F.count("*").alias("row_count"), quantiles.alias("quantiles"))
        .withColumns(
            {
                name: F.col("quantiles")[position]
                for position, name in enumerate(SALES_QUANTILES)
            }
        )
        .drop("quantiles")
    )


def approx_item_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each outlet's distinct item count in the history, the staged records, and their union."""
    # Hash the item ids first because the HLL sketch ignores empty strings.
    item_hash = F.xxhash64("item_identifier")
    sketches = (
        F.hll_sketch_agg(F.when(_is_from_source(side), item_hash), _SKETCH_BITS).alias(
            side
        )
        for side in SOURCE_TABLES
    )
    return (
        _union_history_and_staged(spark, data_dir)
        .filter(all_not_null(ID_COLUMNS))
        .groupBy("outlet_identifier")
        .agg(F.count("*").alias("row_count"), *sketches)
        .select(
            "outlet_identifier",
            "row_count",
            *(
                F.hll_sketch_estimate(side).alias(f"{side}_items")
                for side in SOURCE_TABLES
            ),
            F.hll_sketch_estimate(F.hll_union("history", "staged")).alias("all_items"),
        )
    )


def _union_history_and_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union and clean the records of both tables, tagging each with its source in ``side``."""
    history_df, staged_df = (
        read_table(spark, data_dir, table).select(
            F.lit(side).alias("side"), *RECORD_SCHEMA.names
        )
        for side, table in SOURCE_TABLES.items()
    )
    return clean_records(history_df.unionByName(staged_df))


def _is_from_source(side: str) -> Column:
    return F.col("side") == side


def _unpivot_non_null(
    df: DataFrame, id_columns: list[str], columns: Sequence[str], value_column: str
) -> DataFrame:
    return df.unpivot(id_columns, list(columns), "column_name", value_column).filter(
        F.isnotnull(value_column)
    )


def _to_typed_value_columns(name: str, is_text: bool) -> tuple[Column, Column]:
    """Return a (string, double) pair with the unused one null, so both types can be stacked without coercion."""
    text, number = (F.col(name), F.lit(None)) if is_text else (F.lit(None), F.col(name))
    return text.cast("string"), number.cast("double")
