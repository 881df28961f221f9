"""Test that sketches meet their error bounds and that exact results built on sketches remain exact."""

import random

import numpy as np
import pytest

from shelfcast.columns import LABEL_COLUMN
from shelfcast.execution import map_concurrently, create_small_dataframe
from shelfcast.operators.calibration import compute_calibration_bands
from shelfcast.plans import (
    data_quality,
    data_quality_sql,
    forecasts,
    model_review_sql,
    scoring_sql,
)
from tests.support import assert_matches_sql, to_pandas, collect_sorted, sql_to_pandas


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_is_quantile(actual, values, quantile, tolerance):
    """Assert that ``actual`` is in ``values`` and its relative rank is within ``tolerance`` of ``quantile``."""
    ranks = np.flatnonzero(np.isclose(np.sort(values), actual, rtol=0, atol=1e-8)) + 1
    assert (np.abs(ranks - quantile * len(values)) <= tolerance * len(values) + 1).any()


def join_with_exact(result_df, sql, data_dir, keys):
    """Return the approximate and exact results indexed by ``keys``, asserting that their keys match."""
    approx, exact = (
        pdf.set_index(keys).sort_index()
        for pdf in (to_pandas(result_df), sql_to_pandas(sql, data_dir))
    )
    assert approx.index.tolist() == exact.index.tolist()
    return approx, exact


def test_sales_quantiles_are_within_rank_error_bound(spark, data_dir):
    result_df = data_quality.approx_sales_quantiles(spark, data_dir)
    approx, exact = join_with_exact(
        result_df,
        data_quality_sql.SORTED_SALES,
        data_dir,
        ["outlet_identifier", "item_prefix"],
    )
    for group, sales in exact.sales.items():
        assert approx.row_count[group] == len(sales)
        for name, quantile in data_quality.SALES_QUANTILES.items():
            assert_is_quantile(approx[name][group], sales, quantile, 0.002)


def test_drift_distances_are_within_half_a_percent(spark, data_dir):
    result_df = data_quality.approx_drift_distance(spark, data_dir)
    keys = ["outlet_type", "column_name"]
    approx, exact = join_with_exact(
        result_df, data_quality_sql.EXACT_DRIFT_DISTANCES, data_dir, keys
    )
    np.testing.assert_allclose(approx, exact, rtol=0, atol=0.005)


def test_item_counts_are_within_five_percent(spark, data_dir):
    result_df = data_quality.approx_item_coverage(spark, data_dir)
    approx, exact = join_with_exact(
        result_df, data_quality_sql.EXACT_ITEM_COUNTS, data_dir, ["outlet_identifier"]
    )
    assert approx.row_count.tolist() == exact.row_count.tolist()
    np.testing.assert_allclose(approx, exact, rtol=0.05)


def test_prediction_intervals_use_segment_residual_quantiles(spark, data_dir):
    intervals_df = forecasts.estimate_ranges(spark, data_dir)
    prediction_columns = ("staged_id", "segment_id", "predicted_sales")
    expected_sql = f"SELECT {', '.join(prediction_columns)} FROM ({scoring_sql.STAGED_PREDICTIONS})"
    assert_matches_sql(intervals_df.select(*prediction_columns), expected_sql, data_dir)

    residuals = (
        sql_to_pandas(model_review_sql.RESIDUALS, data_dir)
        .groupby("segment_id")
        .residual
    )
    for segment_id, segment_pdf in to_pandas(intervals_df).groupby("segment_id"):
        for name, quantile in zip(
            ("low_sales", "high_sales"), forecasts.INTERVAL_QUANTILES
        ):
            offsets = segment_pdf[name] - segment_pdf.predicted_sales
            assert offsets.max() == pytest.approx(offsets.min())
            assert_is_quantile(
                offsets.max(), residuals.get_group(segment_id), quantile, 0.005
            )


def test_calibration_bands_are_exact_across_row_counts_with_ties(spark):
    def assert_exact_bands(row_count):
        rng = random.Random(row_count)
        ids = rng.sample(range(10**9), row_count)
        predictions = (rng.choice([500.0, rng.randrange(10**5) / 100]) for _ in ids)
        rows = sorted(
            (prediction, row_id, rng.random())
            for prediction, row_id in zip(predictions, ids)
        )
        bands = 10 * np.arange(row_count) // row_count + 1
        labels = np.array([label for _, _, label in rows])
        expected = [
            (band, (bands == band).sum(), labels[bands == band].mean())
            for band in np.unique(bands)
        ]

        rng.shuffle(rows)
        scored_df = create_small_dataframe(
            spark, rows, f"predicted_sales double, row_id bigint, {LABEL_COLUMN} double"
        )
        np.testing.assert_allclose(
            collect_sorted(
                compute_calibration_bands(scored_df, 10),
                "band",
                "row_count",
                "mean_actual",
            ),
            expected,
        )

    map_concurrently(spark, assert_exact_bands, [1, 7, 23, 5_001, 60_000])
