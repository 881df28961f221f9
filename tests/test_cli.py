"""End-to-end CLI tests, from input files to predictions."""

import json
import random
from pathlib import Path

import pytest

from shelfcast.catalogue import discover_table_jobs
from shelfcast.cli import build_parser, main
from shelfcast.operators.splitting import with_train_test_split
from shelfcast.plans import forecasts_sql
from shelfcast.sources.models import ModelStore
from tests import made_up
from tests.made_up import HEADER, LINE, VALID_FILE_NAME, RECORD
from tests.support import assert_matches_sql, collect_sorted

REJECTED_TEXT = f"{HEADER}\n\n {LINE} \n"


@pytest.fixture
def shelfcast(spark, tmp_path_factory):
    """Provide a function that runs a CLI command and returns its saved result as a DataFrame."""

    def run_command(*args):
        result_path = str(tmp_path_factory.mktemp("command") / "result")
        main([*map(str, args), "--save", result_path, "--show", "0"])
        return spark.read.parquet(result_path)

    return run_command


@pytest.fixture
def delivered(tmp_path):
    input_dir = tmp_path / "delivered"
    input_dir.mkdir()
    (input_dir / VALID_FILE_NAME).write_text(
        f"\ufeff{HEADER}\n{LINE}\n{LINE.replace('OUT1', 'OUT9')}\n", "utf-8"
    )
    (input_dir / "notes.csv").write_text(REJECTED_TEXT, "utf-8")
    return input_dir


def test_model_trained_from_csv_gives_same_batch_inline_and_streaming_predictions(
    spark, shelfcast, delivered, tmp_path
):
    training_lines = [
        made_up.as_line(row).partition(",")[2]
        for row in made_up.make_history(random.Random(8), 200, odd_share=0)
    ]
    (tmp_path / "train.csv").write_text(
        "\n".join([f"{HEADER},Item_Outlet_Sales", *training_lines]), "utf-8"
    )
    model_args = ("--model", tmp_path / "models")
    topic_args = ("--topic", tmp_path / "topic")
    hyperparameter_args = "--trees", 3, "--depth", 4, "--step", 0.5
    test_df = shelfcast(
        "train",
        tmp_path / "train.csv",
        *model_args,
        *hyperparameter_args,
        "--split-seed",
        7,
    )
    assert set(collect_sorted(with_train_test_split(test_df, seed=7), "subset")) == {
        ("test",)
    }
    _, trained_model = ModelStore(spark, str(tmp_path / "models")).in_service()
    assert {
        (entry.family, entry.ensemble.tree_count) for entry in trained_model.registry
    } <= {("forest", 20), ("boosted", 3)}

    file_scores_df = shelfcast(
        "score-files", delivered, *model_args, "--output", tmp_path / "bulk"
    )
    ((prediction,),) = collect_sorted(file_scores_df, "predicted_sales")
    (returned_file,) = tmp_path.glob("bulk/result/*/returned/**/notes.csv")
    assert returned_file.read_text("utf-8") == REJECTED_TEXT
    export_scores_df = shelfcast(
        "score-csv",
        tmp_path / "bulk" / "export",
        *model_args,
        "--output",
        tmp_path / "scores",
    )
    assert collect_sorted(export_scores_df, "predicted_sales") == [(prediction,)]
    assert shelfcast(
        "score-inline", json.dumps(RECORD), *model_args
    ).first().predicted_sales == round(prediction, 4)

    assert shelfcast("publish", delivered, *topic_args).count() == 6
    for command in (["consume", "estimates"], ["score-live"]):
        stream_scores_df = shelfcast(
            *command, *topic_args, *model_args, "--output", tmp_path / "streams"
        )
        assert (
            collect_sorted(stream_scores_df, "predicted_sales") == [(prediction,)] * 2
        )


def test_rejected_file_is_returned_unchanged_after_rerun(
    shelfcast, delivered, tmp_path, output
):
    shelfcast("validate", delivered, "--output", output)
    report_df = shelfcast("validate", delivered, "--output", output)
    assert collect_sorted(report_df, "file_name", "reason", "rows_loaded") == [
        (VALID_FILE_NAME, None, 2),
        ("notes.csv", "name", 0),
    ]

    archive_name = report_df.filter("status = 'bad'").first().archive_name
    shelfcast(
        "send-back", f"{output}/quarantine", archive_name, "--output", tmp_path / "back"
    )
    part_files = sorted(Path(tmp_path, "back", "file_name=notes.csv").glob("*/part-*"))
    assert "".join(path.read_text("utf-8") for path in part_files) == REJECTED_TEXT


def test_table_jobs_run_by_name(spark, shelfcast, awkward, output):
    assert_matches_sql(
        shelfcast("run", "forecast_totals", "--tables", awkward),
        forecasts_sql.LEVEL_TOTALS,
        awkward,
    )

    registry_df = shelfcast(
        "run", "promote_best_models", "--tables", awkward, "--output", output
    )
    _, promoted_model = ModelStore(spark, f"{output}/models").in_service()
    assert [(entry.model_id,) for entry in promoted_model.registry] == collect_sorted(
        registry_df, "model_id"
    )


def test_deploy_rolls_back_to_previous_model(spark, shelfcast, model, output):
    store = ModelStore(spark, output)
    previous_version = store.publish(model)
    store.publish(model.deploying({5, 8, 3, 1, 2}))

    registry_df = shelfcast("deploy", previous_version, "--model", output)
    assert collect_sorted(registry_df.filter("deployed"), "model_id") == [
        (1,),
        (4,),
        (6,),
        (7,),
        (8,),
        (99,),
    ]
    assert store.in_service()[0] == 2


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["run", "--help"])
    assert set(discover_table_jobs()) <= set(capsys.readouterr().out.split())
