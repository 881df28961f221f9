"""Tests for the on-disk layout and contents of the results exported for each upload."""

import csv
import hashlib
from pathlib import Path

import pytest

from shelfcast.plans import hand_back, scoring_sql
from shelfcast.sources.versions import VersionedFolder
from tests.made_up import HEADER, LINE, VALID_FILE_NAME, make_delivery, write_tables
from tests.support import sql_to_pandas

ARCHIVE = "PredictionArchivedBadData/BadData_2024-03-10_023015"


def test_exports_predictions_and_invalid_files_per_upload(
    spark, awkward, tmp_path, output, monkeypatch
):
    monkeypatch.setattr(hand_back, "ESTIMATES_PER_PART", 10)
    edge_case_lines = [f"\ufeff{HEADER}", "", " é😀\t"]
    files = [
        (VALID_FILE_NAME, [HEADER, LINE, LINE.replace("FDA01", '"FD,""1 "')]),
        ("_a b.csv.gz", edge_case_lines),
    ]
    files += [
        ("_a b.csv.gz", ["the same path again"]),
        (VALID_FILE_NAME, []),
        (VALID_FILE_NAME, [HEADER, *[LINE] * 25]),
    ]
    files += [
        ("..", ["x"]),
        ("n" * 300, ["y"]),
        ("long.csv", list(map(str, range(25_000)))),
        ("only.csv", ["z"]),
    ]
    data_dir = write_tables(tmp_path, **make_delivery(files))
    hand_back.export_upload_results(spark, awkward, output)
    manifest = {
        row[:2]: row[2:]
        for row in hand_back.export_upload_results(spark, data_dir, output).collect()
    }
    version_dir = Path(VersionedFolder(spark, f"{output}/answers").latest().path)

    archived_names = {
        1: "_a b.csv.gz",
        3: VALID_FILE_NAME,
        5: "file-5",
        6: "file-6",
        7: "long.csv",
        8: "only.csv",
    }
    assert len(list(version_dir.glob(f"*/{ARCHIVE}/*"))) == len(archived_names)
    for file_id, name in archived_names.items():
        lines, reason = files[file_id][1], (
            "column_count" if name == VALID_FILE_NAME else "name"
        )
        content = "".join(f"{line}\n" for line in lines).encode()
        assert (
            Path(version_dir, str(file_id // 4), ARCHIVE, name).read_bytes() == content
        )
        manifest_entry = manifest.pop((file_id // 4, f"{ARCHIVE}/{name}"))
        assert manifest_entry == (
            len(lines),
            reason,
            hashlib.md5(content).hexdigest(),
            None,
        )

    predictions = sql_to_pandas(scoring_sql.UPLOAD_PREDICTIONS, data_dir)
    for upload_id, row_count in enumerate([2, 25, 0]):
        expected_total = predictions.predicted_sales[
            predictions.file_id // 4 == upload_id
        ].sum()
        assert manifest.pop((upload_id, hand_back.PREDICTIONS_FILE)) == (
            row_count,
            None,
            None,
            pytest.approx(expected_total),
        )
    assert not manifest
    header, *rows = csv.reader(
        Path(version_dir, "0", hand_back.PREDICTIONS_FILE).read_text().splitlines()
    )
    assert header == ["Item_Identifier", "Outlet_Identifier", "Item_Outlet_Sales"]
    assert sorted(row[0] for row in rows) == ['FD,"1 ', "FDA01"]
    assert len(list(Path(version_dir, "1", hand_back.PREDICTIONS_FILE).iterdir())) == 3
