"""Helpers to materialize intermediate results so they survive executor loss, and to join them efficiently."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.execution import materialize, materialize_and_cleanup

MAX_BROADCAST_VALUES = 1_000_000
_ROWS_PER_FILE = 100_000
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(rows: DataFrame, about_rows: int | None = None) -> DataFrame:
    """Materialize ``rows`` in the shared work directory and let Spark clean up the upstream shuffle files.

    ``about_rows`` is an estimated row count, used to coalesce small results and avoid writing many small files.
    """
    if about_rows is not None:
        rows = rows.coalesce(
            max(
                about_rows // _ROWS_PER_FILE,
                rows.sparkSession.sparkContext.defaultParallelism,
            )
        )
    with _enable_shuffle_cleanup(rows.sparkSession):
        return materialize(rows)


def store_and_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and clean up the intermediate tables it stored."""
    with _enable_shuffle_cleanup(spark):
        return materialize_and_cleanup(spark, compute)


def broadcast_if_small(rows: DataFrame, values: int) -> DataFrame:
    """Add a broadcast hint if ``values``, the number of fixed-width values in ``rows``, is within the threshold."""
    return F.broadcast(rows) if values <= MAX_BROADCAST_VALUES else rows


def prepare_for_skew_join(aggregate: DataFrame, max_values: int) -> DataFrame:
    """Broadcast or materialize an aggregate of up to ``max_values`` values for a join on a possibly skewed key.

    Large aggregates are materialized because AQE splits skewed partitions only if neither join side is an aggregation.
    """
    return (
        F.broadcast(aggregate)
        if max_values <= MAX_BROADCAST_VALUES
        else store(aggregate, max_values)
    )


def anti_join(rows: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Drop rows whose compact ``key`` is in a single-column table. Shuffles ``rows`` only if that table is large."""
    keys = store(excluded_keys.toDF("unwanted"))
    return rows.join(
        broadcast_if_small(keys, keys.count()), key == keys["unwanted"], "left_anti"
    )


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
