"""Exact equal-frequency binning of predictions, without a global sort of the full history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import LABEL_COLUMN
from shelfcast.execution import materialize
from shelfcast.functions.values import any_of
from shelfcast.operators.ranking import with_cumulative_offset

# The sketch's relative rank error is at most 1/10,000; intervals extend three times that on each side of a boundary.
_QUANTILE_ACCURACY = 10_000
_QUANTILE_MARGIN = 3 / _QUANTILE_ACCURACY


def compute_calibration_bands(scored: DataFrame, bands: int) -> DataFrame:
    """Split labelled, scored rows into equal-frequency ``bands`` by prediction and ``row_id``, and summarise each.

    A quantile sketch gives an interval around each band boundary. Rows between two intervals are guaranteed to share
    a band, so they are pre-aggregated. Only rows inside an interval are sorted exactly, and they are range-partitioned
    to handle skew, because a large fraction of all rows can have the same prediction.
    """
    rounded_prediction = F.col("level")
    predictions = materialize(
        scored.select(
            "row_id",
            LABEL_COLUMN,
            "predicted_sales",
            F.round("predicted_sales", 4).alias("level"),
        )
    )
    probabilities = [
        boundary / bands + margin
        for boundary in range(1, bands)
        for margin in (-_QUANTILE_MARGIN, _QUANTILE_MARGIN)
    ]
    total_rows, bounds = predictions.agg(
        F.count("*"),
        F.percentile_approx(rounded_prediction, probabilities, _QUANTILE_ACCURACY),
    ).first()
    intervals = list(zip(bounds[::2], bounds[1::2])) if total_rows else []

    intervals_below = sum(
        ((rounded_prediction > high).cast("int") for _, high in intervals), F.lit(0)
    )
    boundary_row_id = F.when(
        any_of(rounded_prediction.between(low, high) for low, high in intervals),
        F.col("row_id"),
    )
    partial_aggregates = predictions.groupBy(
        intervals_below.alias("brackets_passed"), boundary_row_id.alias("row_id")
    ).agg(
        F.min(rounded_prediction).alias("level"),
        F.count("*").alias("row_count"),
        F.min("predicted_sales").alias("min_predicted"),
        F.max("predicted_sales").alias("max_predicted"),
        F.sum("predicted_sales").alias("predicted_total"),
        F.sum(LABEL_COLUMN).alias("actual_total"),
    )
    return (
        with_cumulative_offset(
            partial_aggregates, ["level", "row_id"], weight=F.col("row_count")
        )
        .groupBy(
            F.expr(f"int({bands} * rows_before div {max(total_rows, 1)}) + 1").alias(
                "band"
            )
        )
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min("min_predicted").alias("min_predicted"),
            F.max("max_predicted").alias("max_predicted"),
            (F.sum("predicted_total") / F.sum("row_count")).alias("mean_predicted"),
            (F.sum("actual_total") / F.sum("row_count")).alias("mean_actual"),
        )
    )
