"""Tests for CSV round trips, stored tables, model persistence and the shared checkpoint directory."""

import csv
import math
from pathlib import Path
from types import SimpleNamespace

import pytest

from shelfcast.execution import TooLargeError, materialize, create_small_dataframe
from shelfcast.operators.ranking import last_per_key
from shelfcast.schema import RECORD_SCHEMA
from shelfcast.sources import models, stored_tables
from shelfcast.sources.folders import get_shared_folder
from shelfcast.sources.record_csv import (
    export_records,
    read_labelled_records,
    read_records,
)
from shelfcast.sources.stored_tables import KeyedTable, StoredTable
from shelfcast.sources.tables import read_table
from tests.made_up import HEADER, LINE
from tests.support import Stopped, collect_sorted

# Synthetic strings that CSV writers and readers tend to corrupt.
CSV_EDGE_CASES = [" a ", "a,b", '"', '""', '"a"', "\\", 'a\\"']
CSV_EDGE_CASES += ["a\nb", "\n", "a\r\nb", "a\r", "#a", "NA", "é😀", "\t", "\0"]


def test_csv_export_round_trips_with_spark_and_python_readers(spark, output):
    records = [
        (text, 0.1 + 0.2, text, -math.inf, text, 1e-300, text, -1, None, text, text)
        for text in CSV_EDGE_CASES
    ]
    empty_record = ("", math.nan, *[None] * 9)
    export_records(
        create_small_dataframe(
            spark, [*records, empty_record], RECORD_SCHEMA.ddl
        ).coalesce(1),
        output,
    )

    assert [tuple(row) for row in read_records(spark, output).collect()] == [
        *records,
        (None,) * 11,
    ]
    (csv_path,) = Path(output).rglob("*.csv")
    with csv_path.open(encoding="utf-8", newline="") as csv_file:
        header, *rows = csv.reader(csv_file)
    assert header == RECORD_SCHEMA.headers
    assert [fields[4] for fields in rows] == [*CSV_EDGE_CASES, ""]


def test_training_row_ids_are_unique_and_independent_of_partitioning(spark, tmp_path):
    lines = [f"{LINE},{sales}" for sales in ("1.5", "2", "")] * 100
    for name in ("a b+c%.csv", "é.csv"):
        (tmp_path / name).write_bytes(
            "\r\n".join([f"{HEADER},Item_Outlet_Sales", *lines]).encode()
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 5_000)

    unsplit_df = read_labelled_records(spark, str(tmp_path))
    split_df = read_labelled_records(session, str(tmp_path), False)
    assert collect_sorted(unsplit_df) == collect_sorted(split_df)
    assert len(set(collect_sorted(unsplit_df, "row_id"))) == 600
    assert (
        collect_sorted(unsplit_df, "item_outlet_sales")
        == [(None,)] * 200 + [(1.5,)] * 200 + [(2.0,)] * 200
    )
    assert len(unsplit_df.inputFiles()) > 2 and all(
        file.endswith(".parquet") for file in unsplit_df.inputFiles()
    )


def test_appended_parts_are_compacted_by_generation(spark, output, monkeypatch):
    monkeypatch.setattr(stored_tables, "MERGED_PARTS", 3)
    table = StoredTable(spark, output, "id bigint")
    for batch_no in range(14):
        table.append(spark.range(batch_no, batch_no + 1, numPartitions=1), batch_no)
    table.append(spark.range(9), batch_no=13)

    assert len(table.folder.live()) == 4
    assert collect_sorted(table.read()) == [(row_id,) for row_id in range(14)]
    assert collect_sorted(table.read_last_write()) == [(13,)]
    assert len(table.folder.superseded()) == 15


def test_rejects_csv_with_reordered_columns(spark, tmp_path):
    swapped_header = (
        HEADER.replace("Item_Weight", "?")
        .replace("Item_MRP", "Item_Weight")
        .replace("?", "Item_MRP")
    )
    (tmp_path / "swapped.csv").write_text(f"{swapped_header}\n{LINE}\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_records(spark, str(tmp_path)).collect()


def test_table_contains_latest_overwrite_and_subsequent_appends(spark, output):
    table = StoredTable(spark, output, "id bigint")
    assert not table.exists() and collect_sorted(table.read()) == []
    table.append(spark.range(0, 1))
    snapshot_df = table.read()
    table.replace(spark.range(1, 2))
    table.append(spark.range(2, 3))

    assert collect_sorted(table.read()) == [(1,), (2,)]
    assert collect_sorted(table.read_last_write()) == [(2,)]
    assert collect_sorted(snapshot_df) == [(0,)]
    assert [version.number for version in table.folder.superseded()] == [0]


def test_batch_writes_are_atomic_and_idempotent(spark, output):
    table = StoredTable(spark, output, "id bigint")
    with pytest.raises(Stopped), table.folder.new_version(batch_no=0) as path:
        spark.range(5).write.parquet(path)
        raise Stopped
    assert not table.exists()

    table.append(spark.range(1), batch_no=0)
    table.append(spark.range(9), batch_no=0)
    assert collect_sorted(table.read()) == [(0,)]


def test_replay_detection_ignores_unnumbered_writes_and_rejects_stale_batches(
    spark, output
):
    table = StoredTable(spark, output, "id bigint")
    for value, batch_no in enumerate([None, 0, None, 1]):
        table.append(spark.range(value, value + 1), batch_no)
    assert collect_sorted(table.read()) == [(0,), (1,), (2,), (3,)]

    with pytest.raises(RuntimeError, match="lost checkpoint"):
        table.append(spark.range(9), batch_no=0)


def test_upsert_keeps_one_row_per_key_before_and_after_compaction(spark, output):
    table = KeyedTable(
        spark,
        output,
        "key int, value int",
        lambda df: last_per_key(df, ["key"], ["version"]),
        2,
    )
    expected = {}
    for batch_no, value in enumerate([9, 7, 5, 3, 1]):
        changes = {0: value, batch_no + 1: value}
        table.upsert(
            create_small_dataframe(spark, changes.items(), table.ddl), batch_no
        )
        expected |= changes
        assert collect_sorted(table.read()) == sorted(expected.items())
        assert len(table.folder.live()) <= 2


def test_reloaded_model_matches_original_predictions(spark, awkward, model, output):
    models.ModelStore(spark, output).publish(model)
    _, reloaded_model = models.ModelStore(spark, output).in_service()
    staged_df = read_table(spark, awkward, "staged_rows")
    assert collect_sorted(reloaded_model.score(staged_df)) == collect_sorted(
        model.score(staged_df)
    )


def test_partially_written_model_is_never_served(spark, model, output):
    store = models.ModelStore(spark, output)
    with pytest.raises(FileNotFoundError):
        store.in_service()
    published_dir = store.publish(model)
    with pytest.raises(Stopped), store.new_model() as partial_dir:
        models.save_centroids(spark, model.segments, partial_dir)
        raise Stopped

    assert models.resolve_model_folder(spark, output) == published_dir
    assert store.in_service()[0] == 0


def test_model_exceeding_row_limit_raises_instead_of_truncating(
    spark, awkward, monkeypatch
):
    monkeypatch.setitem(models.MAX_ROWS, "saved_trees", 10)
    with pytest.raises(TooLargeError, match="saved_trees"):
        models.load_model(spark, awkward)


def test_materialize_writes_to_session_checkpoint_dir(spark, tmp_path):
    get_shared_folder(spark)
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert all(
        str(tmp_path) in file for file in materialize(session.range(3)).inputFiles()
    )


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
