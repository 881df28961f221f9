"""Tests for physical plan properties whose performance impact only shows at scale."""

import re

import pytest
from pyspark.sql import functions as F

from shelfcast.columns import CATEGORICAL_COLUMNS, PREDICTION_COLUMNS
from shelfcast.operators.messages import decode
from shelfcast.operators.ranking import with_cumulative_offset
from shelfcast.operators.resubmissions import with_replacement
from shelfcast.operators.validation import validate_files
from shelfcast.plans import (
    data_quality,
    forecasts,
    intake,
    model_review,
    scoring,
    segments,
)
from shelfcast.sources.deliveries import read_delivery_tables
from shelfcast.sources.tables import read_table
from tests.made_up import RECORD, write_tables
from tests.support import get_query_plan, collect_sorted

# HotSpot does not JIT-compile methods larger than this; interpreting them is about ten times slower.
MAX_COMPILED_METHOD_BYTES = 8_000


@pytest.fixture(scope="module")
def planner(spark):
    """Return a session with AQE and automatic broadcast joins disabled to mimic plans for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def assert_compiles(df):
    method_sizes = [
        int(size)
        for size in re.findall(
            r"maxMethodCodeSize:(-?\d+)", get_query_plan(df, "codegen")
        )
    ]
    assert 0 < min(method_sizes) and max(method_sizes) <= MAX_COMPILED_METHOD_BYTES


def get_operator_inputs(df, operator):
    """Return the input columns of each matching operator in the plan, ordered from the scans upwards."""
    inputs = re.findall(
        rf"\) {operator}\b.*\nInput \[\d+\]: \[(.*)\]", get_query_plan(df, "formatted")
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


def count_first_shuffle_rows(df):
    """Run the query and return the row count written by the Exchange nearest the scan. The plan must have no joins."""
    df.collect()
    node = df._jdf.queryExecution().executedPlan()
    records_written = 0
    while node.children().nonEmpty():
        node = node.children().head()
        if node.nodeName() == "Exchange":
            records_written = node.metrics().apply("shuffleRecordsWritten").value()
    return records_written


def test_scoring_uses_one_pruned_scan_one_arrow_eval_and_no_shuffle(
    planner, sample, model
):
    scored_df = model.score(read_table(planner, sample, "staged_rows")).select(
        *PREDICTION_COLUMNS
    )
    plan = get_query_plan(scored_df)
    assert (
        plan.count("FileScan"),
        plan.count("ArrowEvalPython"),
        plan.count("Exchange"),
    ) == (1, 1, 0)
    formatted_plan = get_query_plan(scored_df, "formatted")
    assert "item_type" not in formatted_plan
    assert re.search(r"PushedFilters: .*In\(outlet_identifier", formatted_plan)
    assert_compiles(scored_df)


def test_segment_filter_does_not_duplicate_scoring(planner, sample, model):
    scored_df = model.score(read_table(planner, sample, "staged_rows")).select(
        *PREDICTION_COLUMNS
    )
    segment_df = scored_df.filter("segment_id = 11")
    assert (
        get_query_plan(segment_df).count("array_min")
        == get_query_plan(scored_df).count("array_min")
        == 1
    )
    assert_compiles(segment_df)


def test_messages_are_parsed_once_despite_downstream_filters(planner, sample, model):
    scored_df = model.score(
        decode(read_table(planner, sample, "topic_messages"))
    ).select(*PREDICTION_COLUMNS)
    assert get_query_plan(scored_df).count("regexp_extract_all") == 1
    assert_compiles(scored_df)


def test_validation_scans_lines_once_and_shuffles_only_aggregates(planner, sample):
    validation_df = validate_files(*read_delivery_tables(planner, sample))
    plan = get_query_plan(validation_df)
    assert plan.count("FileScan") == 2
    last_exchange_pos = plan.rindex("Exchange")
    assert last_exchange_pos < plan.rindex("partial_min") < plan.index("line_text")
    assert_compiles(validation_df)


def test_invalid_files_with_same_name_and_timestamp_do_not_cause_skew(planner):
    validation_df = planner.range(4_001).selectExpr(
        "id AS file_id",
        "'same.csv' AS file_name",
        "make_timestamp_ntz(2024, 1, 1, 0, 0, if(id = 0, 30, 0)) AS received_at",
        "if(id > 0, 'name', NULL) AS reason",
    )
    replacements_df = with_replacement(validation_df).withColumn(
        "task", F.spark_partition_id()
    )
    partition_counts = (
        replacements_df.groupBy("task", "replacement_id", "wait_seconds")
        .count()
        .collect()
    )
    assert {(row.replacement_id, row.wait_seconds) for row in partition_counts} == {
        (0, 30)
    }
    assert (
        sum(row["count"] for row in partition_counts) == 4_000
        and max(row["count"] for row in partition_counts) < 1_000
    )


def test_forecast_totals_scores_once_and_aggregates_before_shuffle(planner, tmp_path):
    known_categories = {
        name: RECORD[name] for name in CATEGORICAL_COLUMNS if name in RECORD
    }
    staged_rows = [
        known_categories | {"staged_id": i, "item_identifier": f"FD{i % 500}"}
        for i in range(2_000)
    ]
    totals_df = forecasts.forecast_totals(
        planner, write_tables(tmp_path, staged_rows=staged_rows)
    )
    plan = get_query_plan(totals_df)
    assert (plan.count("FileScan"), plan.count("ArrowEvalPython")) == (1, 1)
    # Each aggregation level shuffles one row per distinct item, plus one row of partial sums for its only group.
    assert count_first_shuffle_rows(totals_df) == len(forecasts.AGGREGATION_LEVELS) * (
        500 + 1
    )


def test_cumulative_offset_uses_one_partition_per_range(planner):
    ranked_df = with_cumulative_offset(
        planner.range(1_000), [F.desc("id")], weight=F.lit(2)
    )
    assert get_query_plan(ranked_df).count("Exchange") == 1
    assert ranked_df.select(F.spark_partition_id()).distinct().count() == 8
    assert collect_sorted(ranked_df) == [
        (value, 2 * (999 - value)) for value in range(1_000)
    ]


@pytest.mark.parametrize(
    "job",
    [
        forecasts.top_items_per_outlet,
        forecasts.assortment_candidates,
        segments.segment_outliers,
    ],
)
def test_rankings_apply_window_group_limit_before_shuffle(planner, sample, job):
    assert re.search(
        r"Exchange .*\n.*WindowGroupLimit .*Partial",
        get_query_plan(job(planner, sample)),
    )


@pytest.mark.parametrize(
    "job",
    [
        intake.parse_upload_lines,
        intake.reconcile_uploads,
        intake.track_rejected_files,
        scoring.score_form_requests,
        segments.segment_profiles,
        model_review.evaluate_saved_models,
        forecasts.forecast_totals,
        forecasts.forecast_against_history,
        forecasts.price_change_effect,
        forecasts.assortment_candidates,
        forecasts.estimate_ranges,
        data_quality.conflicting_attributes,
    ],
)
def test_jobs_compile_and_avoid_unscalable_operators(planner, sample, job):
    result_df = job(planner, sample)
    assert not re.search(
        "Broadcast|CartesianProduct|SinglePartition|BatchEvalPython",
        get_query_plan(result_df),
    )
    assert_compiles(result_df)
