"""Tests for scoring with a saved model: tree traversal, the model registry and job outputs."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfcast.columns import INPUT_COLUMN_BY_FEATURE
from shelfcast.execution import create_small_dataframe
from shelfcast.operators.editing import clean_records
from shelfcast.operators.ensembles import (
    BOOSTED,
    FOREST,
    Ensemble,
    Node,
    predict_with_ensembles,
)
from shelfcast.operators.model import RegistryError, select_best_family
from shelfcast.plans import intake, scoring, scoring_sql
from shelfcast.schema import RECORD_SCHEMA
from shelfcast.sources.quarantine import Quarantine
from shelfcast.sources.record_csv import read_records
from shelfcast.sources.tables import read_table
from shelfcast.sources.versions import VersionedFolder
from tests.made_up import RECORD
from tests.support import assert_matches_sql, collect_sorted


def score_requests(spark, model, *overrides):
    responses_df = scoring.score_inline_records(
        spark, [RECORD | override for override in overrides], model
    )
    return [
        (status, sales)
        for _, status, sales in collect_sorted(
            responses_df, "request_id", "status", "predicted_sales"
        )
    ]


def test_request_prediction_matches_batch_scoring(spark, model):
    record = (
        "FDA01",
        9.5,
        "Low Fat",
        0.05,
        "Dairy",
        120.5,
        "OUT1",
        1999,
        "Medium",
        "Tier 1",
        "Grocery Store",
    )
    ((batch_prediction,),) = collect_sorted(
        model.score(create_small_dataframe(spark, [record], RECORD_SCHEMA.ddl)),
        "predicted_sales",
    )
    responses_df = scoring.score_inline_records(
        spark, [dict(zip(RECORD_SCHEMA.headers, record))], model
    )
    assert responses_df.first().predicted_sales == round(batch_prediction, 4)


def test_every_record_is_either_scored_or_listed_as_skipped(spark, awkward, model):
    staged_df = read_table(spark, awkward, "staged_rows")
    scored_ids = collect_sorted(model.score(staged_df), "staged_id")
    skipped_ids = set(
        collect_sorted(scoring.find_skipped_rows(spark, awkward), "staged_id")
    )
    assert scored_ids and skipped_ids
    assert sorted([*scored_ids, *skipped_ids]) == collect_sorted(staged_df, "staged_id")


def test_suggests_corrections_for_misspelled_but_not_new_categories(spark, awkward):
    suggestions = dict(
        collect_sorted(
            scoring.suggest_category_spellings(spark, awkward), "category", "suggestion"
        )
    )
    expected = {
        "0UT2": "OUT2",
        "LOW FAT": "Low Fat",
        "tier1": "Tier 1",
        "OUT9": None,
        "Tier 3": None,
    }
    assert expected.items() <= suggestions.items()


def test_scoring_requires_exactly_one_deployed_model_per_segment_id(
    spark, awkward, model
):
    staged_df = read_table(spark, awkward, "staged_rows")
    without_segment_1 = replace(
        model,
        registry=tuple(entry for entry in model.registry if entry.segment_id != 1),
    )
    with pytest.raises(
        RegistryError, match="segment 1 needs one deployed model, but has 0"
    ):
        without_segment_1.score(staged_df)
    with pytest.raises(RegistryError, match="but has 2"):
        model.deploying({entry.model_id for entry in model.registry}).score(staged_df)


@pytest.mark.parametrize(
    ("right_no", "complaint"), [(2, "does not have"), (0, "never reaches a leaf")]
)
def test_rejects_malformed_tree_before_reading_rows(model, right_no, complaint):
    malformed_ensemble = Ensemble.of(
        FOREST, [Node(0, 0, slot=0, left_no=1, right_no=right_no), Node(0, 1)]
    )
    with pytest.raises(ValueError, match=complaint):
        predict_with_ensembles(model.encoding, {0: malformed_ensemble}, "segment_id")


def test_prediction_is_null_without_trained_model(spark, awkward, model):
    encoded_df = model.encoding.encode(
        clean_records(read_table(spark, awkward, "staged_rows"))
    )
    ensembles = {
        0: Ensemble.of(FOREST, [Node(0, 0, node_value=7.0)]),
        1: Ensemble.of(BOOSTED),
    }
    keyed_df = encoded_df.withColumn(
        "key",
        F.when(F.col(INPUT_COLUMN_BY_FEATURE["item_mrp"]) > 0, F.col("staged_id") % 3),
    )
    predictions_df = keyed_df.select(
        "key", predict_with_ensembles(model.encoding, ensembles, "key")
    ).distinct()
    assert collect_sorted(predictions_df) == [
        (None, None),
        (0, 7.0),
        (1, None),
        (2, None),
    ]


@pytest.mark.parametrize(
    ("forest_r2", "boosted_r2", "family"),
    [
        (0.5, 0.6, BOOSTED),
        (0.5, 0.5, FOREST),
        (0.6, 0.5, FOREST),
        (None, 0.5, FOREST),
        (-1.0, None, FOREST),
    ],
)
def test_selects_boosted_trees_only_when_r2_is_strictly_higher(
    forest_r2, boosted_r2, family
):
    assert select_best_family(forest_r2, boosted_r2) == family


def test_score_uploads_replaces_predictions_and_quarantines_invalid_files(
    spark, sample, awkward, output
):
    scoring.score_uploads(spark, sample, output)
    predictions_df = scoring.score_uploads(spark, awkward, output)
    assert_matches_sql(predictions_df, scoring_sql.UPLOAD_PREDICTIONS, awkward)

    version_dir = VersionedFolder(spark, f"{output}/result").latest().path
    headers = {
        file.read_text("utf-8").partition("\n")[0]
        for file in Path(version_dir, "estimates").glob("*.csv")
    }
    assert headers == {
        "Item_Identifier,Outlet_Identifier,Item_Outlet_Sales,file_id,line_no,segment_id"
    }

    staged_df = intake.staging_table(spark, output).read()
    assert read_records(spark, f"{output}/export").count() == staged_df.count()
    loaded_ids = set(collect_sorted(staged_df, "file_id"))
    quarantined_ids = set(
        collect_sorted(Quarantine(spark, f"{version_dir}/bad_files").read(), "file_id")
    )
    assert sorted([*loaded_ids, *quarantined_ids]) == collect_sorted(
        read_table(spark, awkward, "upload_files"), "file_id"
    )
