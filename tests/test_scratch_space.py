"""Tests that scratch space cleanup deletes only the intermediate results that are no longer needed."""

import pytest

from shelfcast.cli import main
from shelfcast.execution import materialize, materialize_and_cleanup, run_concurrently
from shelfcast.sources.folders import scratch_space, new_work_path
from shelfcast.streaming.arrivals import stream_arriving_files
from shelfcast.streaming.arrivals_sql import PROCESSED_FILES
from shelfcast.streaming.matching import match_estimates_to_sales
from shelfcast.streaming.matching_sql import MATCHED_SALES
from tests.support import Stopped, assert_matches_sql


def test_scratch_space_cleans_up_concurrent_writes_on_failure(spark, left_behind):
    with pytest.raises(Stopped), scratch_space(spark):
        run_concurrently(
            spark,
            lambda: materialize(spark.range(1)),
            lambda: materialize(spark.range(2)),
        )
        assert left_behind() == ["scratch"]
        raise Stopped
    assert left_behind() == []


def test_cleanup_preserves_outputs_and_outer_scope_results(spark, left_behind):
    with scratch_space(spark):
        outer_df = materialize(spark.range(3))
        inner_df = materialize_and_cleanup(
            spark, lambda: materialize(outer_df.filter("id > 0"))
        )
        outer_df.union(inner_df).write.parquet(
            output_path := new_work_path(spark, "output")
        )
    assert left_behind() == ["output"]
    assert spark.read.parquet(output_path).count() == 5


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (stream_arriving_files, PROCESSED_FILES),
        (match_estimates_to_sales, MATCHED_SALES),
    ],
)
def test_micro_batches_clean_up_scratch_space(
    spark, awkward, output, left_behind, job, statement
):
    assert_matches_sql(job(spark, awkward, output), statement, awkward)
    assert left_behind() == []


def test_cli_run_cleans_up_scratch_space(spark, awkward, output, left_behind):
    main(
        [
            "run",
            "calibration_deciles",
            "--tables",
            awkward,
            "--save",
            output,
            "--show",
            "0",
        ]
    )
    assert spark.read.parquet(output).count() == 10
    assert left_behind() == []
