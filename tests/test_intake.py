"""Tests for file validation and the staging, export and quarantine outputs of ingestion."""

import json
import random
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfcast.execution import map_concurrently, create_small_dataframe
from shelfcast.operators.file_content import LINES_PER_BLOCK
from shelfcast.operators.resubmissions import with_replacement
from shelfcast.operators.validation import validate_files
from shelfcast.plans import intake, intake_sql
from shelfcast.schema import RECORD_SCHEMA, RecordSchema
from shelfcast.sources.deliveries import (
    Delivery,
    read_delivery_folder,
    read_delivery_tables,
)
from shelfcast.sources.quarantine import Quarantine
from shelfcast.sources.record_csv import read_records
from tests.made_up import (
    FILE_CASES,
    HEADER,
    INVALID_FILE_NAMES,
    LINE,
    VALID_FILE_NAME,
    START,
    make_corrupt_file,
    make_delivery,
    write_tables,
)
from tests.support import Stopped, assert_matches_sql, collect_sorted


@pytest.fixture(scope="module")
def reasons(spark, awkward):
    """Map each case to its rejection reason. The `awkward` files start with FILE_CASES, then INVALID_FILE_NAMES."""
    results = collect_sorted(
        validate_files(*read_delivery_tables(spark, awkward)), "file_id", "reason"
    )
    return {
        case: reason
        for case, (_, reason) in zip([*FILE_CASES, *INVALID_FILE_NAMES], results)
    }


@pytest.mark.parametrize("case", FILE_CASES)
def test_reports_first_applicable_rejection_reason(reasons, case):
    assert reasons[case] == FILE_CASES[case][1]


def test_rejects_invalid_file_names(reasons):
    assert {reasons[name] for name in INVALID_FILE_NAMES} == {"name"}


def test_lenient_validation_accepts_additional_file_names(spark, awkward):
    validation_df = validate_files(
        *read_delivery_tables(spark, awkward),
        replace(RECORD_SCHEMA, lenient_names=True),
    )
    accepted_df = validation_df.filter(
        F.col("file_name").isin(*INVALID_FILE_NAMES) & (F.col("status") == "good")
    )
    expected = [
        VALID_FILE_NAME.lower(),
        f"{VALID_FILE_NAME}.bak",
        f"{VALID_FILE_NAME}\n",
    ]
    assert [name for (name,) in collect_sorted(accepted_df, "file_name")] == sorted(
        expected
    )


def test_validation_and_parsing_match_sql_on_randomly_corrupted_files(spark, tmp_path):
    rng = random.Random(9)
    data_dir = write_tables(
        tmp_path,
        **make_delivery(
            [(VALID_FILE_NAME, make_corrupt_file(rng)) for _ in range(3_000)]
        ),
    )
    sql_by_job = {
        intake.validate_uploads: intake_sql.FILE_VALIDATION_RESULTS,
        intake.replace_staging_table: intake_sql.STAGED_RECORDS,
        intake.parse_upload_lines: intake_sql.PARSED_LINES,
        intake.check_file_headers: intake_sql.HEADER_CHECKS,
        intake.count_filled_columns: intake_sql.NON_NULL_COLUMN_COUNTS,
        intake.locate_file_faults: intake_sql.INVALID_FIELDS,
    }
    map_concurrently(
        spark,
        lambda job: assert_matches_sql(job(spark, data_dir), sql_by_job[job], data_dir),
        sql_by_job,
    )


def test_rerun_after_failure_stages_exports_and_archives_exactly_once(
    spark, awkward, output, monkeypatch
):
    def inject_failure(*_):
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(intake, "export_records", inject_failure)
        intake.validate_uploads(spark, awkward, output)
    validation_df = intake.validate_uploads(spark, awkward, output)

    staged_df = intake.staging_table(spark, output).read()
    assert_matches_sql(staged_df, intake_sql.STAGED_RECORDS, awkward)
    assert collect_sorted(read_records(spark, f"{output}/export")) == collect_sorted(
        staged_df, *RECORD_SCHEMA.names
    )

    rejected_lines_df = validation_df.filter("status = 'bad'").join(
        read_delivery_tables(spark, awkward).lines, "file_id", "left"
    )
    columns = ("file_id", "file_name", "reason", "line_text")
    assert collect_sorted(
        Quarantine(spark, f"{output}/quarantine").read(), *columns
    ) == collect_sorted(rejected_lines_df, *columns)


def test_delivery_without_valid_files_empties_staging_table(
    spark, awkward, empty, output
):
    assert not intake.replace_staging_table(spark, awkward, output).isEmpty()
    assert intake.replace_staging_table(spark, empty, output).isEmpty()


def test_archives_retain_existing_files_and_deduplicate_by_name(
    spark, tmp_path, output
):
    files = [
        ("a.csv", [" first ", ""]),
        ("a.csv", ["second"]),
        ("a.csv", ["next day"]),
        ("b.csv", []),
    ]
    timestamps = [
        START,
        START + timedelta(seconds=0.5),
        START + timedelta(days=1),
        START,
    ]
    intake.archive_bad_files(
        spark, write_tables(tmp_path / "earlier", **make_delivery(files[:1])), output
    )
    archived_df = intake.archive_bad_files(
        spark,
        write_tables(tmp_path / "later", **make_delivery(files, timestamps)),
        output,
    )

    assert collect_sorted(archived_df, "file_id", "line_text") == [
        (0, ""),
        (0, " first "),
        (2, "next day"),
        (3, None),
    ]
    next_day_df = Quarantine(spark, f"{output}/quarantine").archive(
        "BadData_2024-03-11_023015"
    )
    assert collect_sorted(next_day_df, "line_text") == [("next day",)]


def test_custom_schema_controls_file_names_columns_and_types(spark, tmp_path):
    columns = [{"header": "Code", "type": "string"}, {"header": "Units", "type": "int"}]
    schema_config = {
        "file_prefix": "Stock.v2",
        "date_stamp_length": 6,
        "time_stamp_length": 4,
        "columns": columns,
    }
    files = [
        ("Stock.v2_240310_0230.csv", ["Units,Code", "4,A"]),
        ("Stock.v2_240310_0231.csv", ["Code,Units", "A,4.5"]),
        ("Stock_v2_240310_0230.csv", ["Code,Units", "A,4"]),
    ]
    delivery = read_delivery_tables(
        spark, write_tables(tmp_path, **make_delivery(files))
    )
    run = intake.IntakeRun.judge(
        delivery, RecordSchema.from_json(json.dumps(schema_config))
    )

    assert collect_sorted(run.verdicts, "file_id", "reason") == [
        (0, None),
        (1, "unloadable"),
        (2, "name"),
    ]
    assert collect_sorted(run.records(), "code", "units") == [("A", 4)]


@pytest.mark.parametrize(
    "columns", [[], [("A", "date")], [("A b", "int")], [("A", "int"), ("a", "int")]]
)
def test_rejects_invalid_schema_config(columns):
    schema_config = {"file_prefix": "S", "date_stamp_length": 8, "time_stamp_length": 6}
    schema_config["columns"] = [
        {"header": header, "type": data_type} for header, data_type in columns
    ]
    with pytest.raises(ValueError):
        RecordSchema.from_json(json.dumps(schema_config))


def test_large_file_is_sharded_and_fully_validated(spark):
    line_count = 20 * LINES_PER_BLOCK
    line_no = F.col("line_no")
    file_id = F.col("file_id")
    line_text = (
        F.when(line_no == 0, HEADER)
        .when((line_no == line_count - 1) & (file_id == 1), f"{LINE},")
        .otherwise(LINE)
    )
    lines_df = (
        spark.range(2 * line_count, numPartitions=8)
        .select(
            (F.col("id") % 2).alias("file_id"),
            F.floor(F.col("id") / 2).alias("line_no"),
        )
        .withColumn("line_text", line_text)
    )
    files_df = create_small_dataframe(
        spark,
        [(0, VALID_FILE_NAME), (1, VALID_FILE_NAME)],
        "file_id bigint, file_name string",
    )
    run = intake.IntakeRun.judge(Delivery(files_df, lines_df))

    validation_df = run.verdicts.select(
        "file_id", "reason", "data_lines", F.size("shards")
    )
    assert collect_sorted(validation_df) == [
        (0, None, line_count - 1, 20),
        (1, "unloadable", line_count - 1, 20),
    ]
    assert run.records().count() == line_count - 1


def test_read_delivery_folder_reads_all_files_and_preserves_line_order(spark, tmp_path):
    many_lines = [f"line {i} é" if i % 7 else "" for i in range(400)]
    contents = {
        "split in blocks.csv": "\n".join(many_lines) + "\n",
        "_hidden from Spark.csv": "\r\n".join(many_lines) + "\r\n",
        "second/été 100%.csv": "a\r\nno line ending",
        "empty.csv": "",
    }
    (tmp_path / "second").mkdir()
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())

    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 500)
    files_df, lines_df = read_delivery_folder(session, str(tmp_path), block_bytes=500)

    expected = [
        (Path(name).name, line_no, text)
        for name, content in contents.items()
        for line_no, text in enumerate(content.splitlines(), 1)
    ]
    assert collect_sorted(
        files_df.join(lines_df, "file_id"), "file_name", "line_no", "line_text"
    ) == sorted(expected)
    assert (files_df.count(), files_df.select("upload_id").distinct().count()) == (4, 2)


def test_replacement_files_match_brute_force(spark):
    rng = random.Random(3)
    timestamps = [START + timedelta(seconds=rng.randrange(900) / 2) for _ in range(300)]
    files = [
        (i, rng.choice("aaab"), ts, rng.choice([None, "unloadable"]))
        for i, ts in enumerate(timestamps)
    ]
    expected = []
    for file_id, name, received_at, _ in filter(lambda file: file[3], files):
        candidates = [
            (ts, other_id)
            for other_id, other_name, ts, reason in files
            if other_name == name and ts > received_at and not reason
        ]
        replaced_at, replacement_id = min(candidates, default=(None, None))
        expected.append(
            (
                file_id,
                replacement_id,
                replaced_at and int((replaced_at - received_at).total_seconds()),
            )
        )

    validation_df = create_small_dataframe(
        spark,
        files,
        "file_id bigint, file_name string, received_at timestamp_ntz, reason string",
    )
    assert (
        collect_sorted(
            with_replacement(validation_df), "file_id", "replacement_id", "wait_seconds"
        )
        == expected
    )
