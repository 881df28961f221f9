"""Imputation and scaling statistics for numeric features."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS, INTEGER_COLUMNS
from shelfcast.functions.statistics import sample_std
from shelfcast.functions.values import all_not_null


def describe_numeric_features(cleaned_df: DataFrame) -> DataFrame:
    """Return one row per numeric feature with ``row_count``, non-null count, mean and standard deviation, in one pass."""
    row_count = F.count("*").alias("row_count")
    summaries = (
        F.struct(
            F.lit(name).alias("column_name"),
            row_count,
            F.count(name).alias("present_count"),
            F.avg(name).alias("present_mean"),
            sample_std(name).alias("present_std"),
        )
        for name in NUMERIC_COLUMNS
    )
    return cleaned_df.agg(F.array(*summaries).alias("summaries")).select(
        F.inline("summaries")
    )


def fit_numeric_features(train_df: DataFrame) -> DataFrame:
    """Compute each numeric feature's ``fill_value`` and its post-imputation ``mean_value`` and ``std_value``.

    The fill value is the mean, truncated toward zero for integer columns. All nulls in a column get the same value,
    so the post-imputation moments can be derived from the original ones without a second pass.
    """
    row_count = F.col("row_count")
    non_null_count = F.col("present_count")
    mean = F.col("present_mean")
    null_count = row_count - non_null_count
    fill_value = F.when(
        F.col("column_name").isin(*INTEGER_COLUMNS), mean.cast("bigint")
    ).otherwise(mean)
    imputed_mean = mean + (fill_value - mean) * F.try_divide(null_count, row_count)
    # Treat observed and imputed values as two groups: total sum of squares = within-group + between-group.
    ss_within = F.pow("present_std", 2) * (non_null_count - 1)
    ss_between = F.pow(fill_value - mean, 2) * non_null_count * null_count / row_count
    return (
        describe_numeric_features(train_df.filter(all_not_null(CATEGORICAL_COLUMNS)))
        .fillna(0.0, ["present_mean", "present_std"])
        .select(
            "column_name",
            "row_count",
            "present_count",
            null_count.alias("missing_count"),
            fill_value.alias("fill_value"),
            imputed_mean.alias("mean_value"),
            F.when(row_count > 1, F.sqrt((ss_within + ss_between) / (row_count - 1)))
            .otherwise(0.0)
            .alias("std_value"),
        )
    )


def impute_numeric_features(
    cleaned_df: DataFrame, fill_values: Mapping[str, float]
) -> DataFrame:
    """Replace nulls with ``fill_values`` and add ``filled_count``, the number of values imputed per row."""
    null_count = sum(F.isnull(name).cast("int") for name in fill_values)
    return cleaned_df.withColumn("filled_count", null_count).fillna(dict(fill_values))
