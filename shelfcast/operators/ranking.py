"""Ranking and ordering operations that stay distributed even under heavy key skew."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.execution import materialize
from shelfcast.functions.literals import array_literal


def top_per_group(
    df: DataFrame, group_column: str, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based rank in ``place``.

    Spark also applies the limit map-side, so at most ``limit`` rows per group and task are shuffled.
    """
    row_number = F.row_number().over(
        Window.partitionBy(group_column).orderBy(*order_by)
    )
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    in_key_order: bool = False,
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the greatest row by ``order_by``. Unlike a window, this pre-aggregates map-side.

    With ``in_key_order``, each task sorts by the keys alone so a downstream window or join on them can skip its sort.
    """
    value_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    # Spark uses a sort aggregate here. Item codes share prefixes, so a leading hash avoids most key comparisons.
    grouped = (
        df.groupBy(*keys) if in_key_order else df.groupBy(F.xxhash64(*keys), *keys)
    )
    return grouped.agg(F.max(F.struct(*order_by, *value_columns)).alias("last")).select(
        *keys, "last.*"
    )


def with_cumulative_offset(
    df: DataFrame, order_by: Sequence[Column | str], weight: Column
) -> DataFrame:
    """Add ``rows_before``, the cumulative ``weight`` of all preceding rows in a strict global order.

    Rows are range-partitioned and summed within each partition, so only partition totals are collected. The
    partitions are materialized because Spark would resample the range boundaries on recomputation.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("range_no", F.spark_partition_id())
    )
    totals = dict(partitioned_df.groupBy("range_no").agg(F.sum(weight)).collect())
    offsets = list(
        accumulate(
            (
                totals.get(partition_id, 0)
                for partition_id in range(max(totals, default=0))
            ),
            initial=0,
        )
    )
    partition_offset = F.get(array_literal(offsets, "bigint"), "range_no")
    cumulative_window = (
        Window.partitionBy("range_no")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned_df.repartitionById(len(offsets), "range_no")
        .withColumn(
            "rows_before",
            partition_offset + F.sum(weight).over(cumulative_window) - weight,
        )
        .drop("range_no")
    )
