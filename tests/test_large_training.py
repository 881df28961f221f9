"""Tests for training on data above the per-task row limit. Limits are lowered so that a small dataset exceeds them."""

import random

import numpy as np
import pytest
from pyspark.ml.base import Estimator
from pyspark.ml.clustering import KMeans
from pyspark.sql import functions as F

from shelfcast import execution
from shelfcast.columns import LABEL_COLUMN
from shelfcast.plans import segments
from tests import brute_force, made_up
from tests.support import to_pandas
from tests.test_segments import assert_is_kmeans_result

ROWS_PER_TASK = 200


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(execution, "MAX_ROWS_PER_TASK", ROWS_PER_TASK)


@pytest.fixture
def task_rows(monkeypatch):
    """Return a function that lists the per-partition row counts of each recorded fit for an estimator class."""
    fit_calls, original_fit = [], Estimator.fit

    def fit_spy(estimator, df):
        if estimator.hasParam("featuresCol"):
            fit_calls.append(
                (
                    type(estimator),
                    [
                        size
                        for _, size in df.groupBy(F.spark_partition_id())
                        .count()
                        .collect()
                    ],
                )
            )
        return original_fit(estimator, df)

    monkeypatch.setattr(Estimator, "fit", fit_spy)
    return lambda estimator_cls: [
        sizes for fitted_cls, sizes in fit_calls if fitted_cls is estimator_cls
    ]


@pytest.fixture
def fits_at_once(monkeypatch):
    """Set the per-core in-memory row limit to zero and record the number of concurrent fits as each one starts."""
    active_fits = []
    concurrency_counts = []
    original_fit = Estimator.fit

    def fit_spy(estimator, df):
        if not estimator.hasParam("featuresCol"):
            return original_fit(estimator, df)
        active_fits.append(estimator)
        concurrency_counts.append(len(active_fits))
        model = original_fit(estimator, df)
        active_fits.remove(estimator)
        return model

    monkeypatch.setattr(execution, "MAX_HELD_ROWS_PER_CORE", 0)
    monkeypatch.setattr(Estimator, "fit", fit_spy)
    return concurrency_counts


def make_history_with_duplicates(data_dir):
    """Write a sales history in which 80 records repeat with different sales values."""
    rng = random.Random(3)
    records = rng.choices(made_up.make_history(rng, 80, odd_share=0), k=3_000)
    history = [
        row | {"row_id": row_id, LABEL_COLUMN: row[LABEL_COLUMN] + rng.gauss(0, 50)}
        for row_id, row in enumerate(records)
    ]
    return made_up.write_tables(data_dir, sales_history=history)


def test_kmeans_trains_on_all_rows_within_task_row_limit(
    spark, awkward, output, small_tasks, task_rows, left_behind
):
    vectors = brute_force.load_train_vectors(awkward)
    assert_is_kmeans_result(
        to_pandas(segments.fit_segments(spark, awkward, output)), vectors
    )
    (partition_sizes,) = task_rows(KMeans)
    assert max(partition_sizes) <= ROWS_PER_TASK and sum(partition_sizes) == len(
        vectors
    )
    assert left_behind() == []


def test_choose_segment_count_fits_sequentially_within_task_row_limit(
    spark, awkward, small_tasks, task_rows, fits_at_once
):
    assert segments.choose_segment_count(spark, awkward).count() == 9
    assert fits_at_once == [1, 1, 1]
    assert max(map(max, task_rows(KMeans))) <= ROWS_PER_TASK
