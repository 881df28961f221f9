"""Helpers for DataFrame materialization, caching, partitioning and concurrent execution."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial
from threading import Condition
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.sources.folders import new_scratch_path, scratch_space

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 16
# A 30-byte Parquet row takes about 500 bytes during MLlib training, so training tasks are sized by row count.
MAX_ROWS_PER_TASK = 250_000
MAX_HELD_ROWS_PER_CORE = 800_000


class TooLargeError(ValueError):
    """Raised when a table that must fit in memory, such as a model component, exceeds its size limit."""


class RowBudget:
    """Limits the rows cached by concurrent jobs so that they do not evict each other's data to disk."""

    def __init__(self, spark: SparkSession) -> None:
        self._limit = spark.sparkContext.defaultParallelism * MAX_HELD_ROWS_PER_CORE
        self._held = 0
        self._changed = Condition()

    @contextmanager
    def holding(self, row_count: int) -> Iterator[None]:
        """Reserve ``row_count`` rows, blocking until they fit. A job that exceeds the whole budget runs alone."""
        with self._changed:
            self._changed.wait_for(
                lambda: not self._held or self._held + row_count <= self._limit
            )
            self._held += row_count
        try:
            yield
        finally:
            with self._changed:
                self._held -= row_count
                self._changed.notify_all()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently in the caller's scratch space and return their results."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Apply ``action`` to all items concurrently and return the results keyed by item."""
    items = list(items)
    return dict(
        zip(items, run_concurrently(spark, *(partial(action, item) for item in items)))
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once by writing them to the shared scratch directory and reading them back.

    The result survives executor loss, and gives the optimizer an accurate size for choosing a join strategy. It is
    valid until the enclosing ``scratch_space``, if any, exits.
    """
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession, "rows"))


def materialize_in_partitions(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but with at most ``MAX_ROWS_PER_TASK`` rows per partition."""
    return write_and_reload_in_partitions(
        rows, new_scratch_path(rows.sparkSession, "rows")
    )


def write_and_reload_in_partitions(rows: DataFrame, path: str) -> DataFrame:
    """Write files of at most ``MAX_ROWS_PER_TASK`` rows without a shuffle, then reload with one partition per file."""
    rows.write.option("maxRecordsPerFile", MAX_ROWS_PER_TASK).parquet(path)
    # Spark packs small files into one partition unless the file open cost exceeds the maximum partition size.
    read_session = clone_session(
        rows.sparkSession, {"spark.sql.files.openCostInBytes": str(2**40)}
    )
    return read_session.read.schema(rows.schema).parquet(path)


def fits_one_task(row_count: int) -> bool:
    """Check whether ``row_count`` is within the limit for a single training task."""
    return row_count <= MAX_ROWS_PER_TASK


def compute_task_count(spark: SparkSession, row_count: int, min_rows: int) -> int:
    """Return the task count: one per core if each gets ``min_rows``, with more waves if the row limit requires them."""
    cores = spark.sparkContext.defaultParallelism
    min_tasks = math.ceil(row_count / MAX_ROWS_PER_TASK)
    return (
        math.ceil(min_tasks / cores) * cores
        if min_tasks > cores
        else max(min(row_count // min_rows, cores), min_tasks, 1)
    )


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with the config of ``spark`` plus overrides, without affecting other jobs in ``spark``."""
    session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def materialize_and_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and clean up its intermediate results."""
    path = new_scratch_path(spark, "rows")
    with scratch_space(spark):
        return _write_and_reload(compute(), path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of an iterative job; lost blocks are recomputed from their lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def ensure_parallelism(scan: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a scan that has too few partitions for the cluster, before expensive per-row work."""
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(cores, unique_key)
        if 2 * scan.rdd.getNumPartitions() <= cores
        else scan
    )


def collect_if_small(rows: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``rows`` as an Arrow table, or return None if there are more than ``max_rows``."""
    table = rows.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect ``rows`` as an Arrow table. Raises ``TooLargeError`` above ``max_rows`` instead of truncating."""
    table = collect_if_small(rows, max_rows)
    if table is None:
        raise TooLargeError(f"there are more than {max_rows:,} {description}")
    return table


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow so that its plan needs no Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
