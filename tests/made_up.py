"""Test data generators. All items, outlets, files and malformed lines are synthetic."""

import csv
import io
import math
import random
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfcast.schema import RECORD_SCHEMA
from shelfcast.sources.tables import TABLE_SCHEMAS, table_path

# This timestamp falls in a DST gap, so it does not exist in the test session's time zone.
START = datetime(2024, 3, 10, 2, 30, 15, 250_000)
VALID_FILE_NAME = "Store_Sales_20240310_023015.csv"
HEADER = ",".join(RECORD_SCHEMA.headers)
LINE = "FDA01,9.5,Low Fat,0.05,Dairy,120.5,OUT1,1999,Medium,Tier 1,Grocery Store"
RECORD = dict(zip(RECORD_SCHEMA.names, LINE.split(",")))

# Test cases for files with a valid name: (lines, expected rejection reason or None).
FILE_CASES = {
    "plain": ([HEADER, LINE, LINE], None),
    "blank lines and a byte-order mark": (
        ["", " \t", f"\ufeff{HEADER}", "\ufeff", LINE, ""],
        None,
    ),
    "columns reordered": (
        [",".join(reversed(text.split(","))) for text in (HEADER, LINE)],
        None,
    ),
    "every field quoted": (
        ['"' + text.replace(",", '","') + '"' for text in (HEADER, LINE)],
        None,
    ),
    "commas and quotes in a field": (
        [HEADER, LINE.replace("Dairy", '"Tea, ""green"" \\"')],
        None,
    ),
    "a very long field": (
        [HEADER, LINE.replace("Dairy", '"' + 'a,""b' * 5_000 + '"')],
        None,
    ),
    "unusual numbers": (
        [HEADER, LINE.replace("9.5", " +1.2e+01 ").replace("1999", "+01999")],
        None,
    ),
    "a short line": ([HEADER, LINE, "FDA02,3"], None),
    "gaps in some lines": (
        [HEADER, LINE.replace("9.5", "NA"), LINE.replace("Medium", "")],
        None,
    ),
    "text in a renamed number column": (
        [HEADER.replace("Item_MRP", "Price"), LINE.replace("120.5", "dear")],
        None,
    ),
    "a column named twice": ([HEADER.replace("Item_Type", "Item_Weight"), LINE], None),
    "no header, and data like the first line": ([LINE, LINE], None),
    "no lines": ([], "column_count"),
    "only blank lines": (["", "  "], "column_count"),
    "ten columns": (
        [HEADER.rpartition(",")[0], LINE.rpartition(",")[0]],
        "column_count",
    ),
    "thirteen columns": ([f"{HEADER},,NA", f"{LINE},1,"], "column_count"),
    "semicolons": ([HEADER.replace(",", ";"), LINE.replace(",", ";")], "column_count"),
    "header only": ([HEADER], "empty_column"),
    "one line that is no header": ([LINE], "empty_column"),
    "a column without values": (
        [HEADER, LINE.replace("9.5", "NULL"), LINE.replace("9.5", '""')],
        "empty_column",
    ),
    "an empty column and a long line": (
        [HEADER, LINE.replace("Dairy", "N/A") + ",x"],
        "empty_column",
    ),
    "a long line": ([HEADER, LINE, f"{LINE},,,"], "unloadable"),
    "header repeated": ([HEADER, LINE, HEADER], "unloadable"),
    "text for numbers": (
        [HEADER, LINE, LINE.replace("9.5", "9.5kg").replace("120.5", " ")],
        "unloadable",
    ),
    "a number beyond all doubles": (
        [HEADER, LINE.replace("9.5", "1e999")],
        "unloadable",
    ),
    "a year with a point": ([HEADER, LINE.replace("1999", "1999.0")], "unloadable"),
    "a year beyond 32 bits": (
        [HEADER, LINE.replace("1999", "2147483648")],
        "unloadable",
    ),
}
INVALID_FILE_NAMES = (
    "Store_Sales_20240310.csv",
    "Store_Sales_2024031_023015.csv",
    "Store_Sales_20240310_0230.csv",
    "store_sales_20240310_023015.csv",
    "_Store_Sales_20240310_023015.csv",
    "Store_Sales_20240310_023015.csv.bak",
    "Store_Sales_20240310_023015.csv\n",
    "Store_Sales_２０２４０３１０_023015.csv",
    "vente été.csv",
)

KNOWN_VALUES = {
    "item_prefix": ["FD", "DR", "NC", "", "F", "é😀", " F"],
    "item_fat_content": ["Low Fat", "Regular", "Non Edible", ""],
    "outlet_identifier": ["OUT1", "OUT2", "OUT3", "", "O\"4, it's ${x}\\"],
    "outlet_type": ["Grocery Store", "Supermarket Type1"],
    "outlet_location_type": ["Tier 1", "Tier 2"],
}
_EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -1.0]
_EDGE_CASE_VALUES = {
    "item_identifier": [
        None,
        "",
        "F",
        "fdA01",
        " FD01 ",
        "é😀x",
        "FD,1",
        'FD"2',
        "XX9",
    ],
    "item_weight": _EDGE_CASE_NUMBERS,
    "item_fat_content": [None, "", "LF", "low fat", "reg", "LOW FAT", "NA"],
    "item_visibility": _EDGE_CASE_NUMBERS,
    "item_type": [None, "", " padded ", 'a,"b"\\', "#note", "null"],
    "item_mrp": _EDGE_CASE_NUMBERS,
    "outlet_identifier": [
        None,
        "",
        "out1",
        "0UT2",
        "OUT9",
        KNOWN_VALUES["outlet_identifier"][-1],
    ],
    "outlet_establishment_year": [None, 2020, -(2**31)],
    "outlet_size": [None, "", "small", "Choose one"],
    "outlet_location_type": [None, "tier1", "Tier 3"],
    "outlet_type": [None, "Kiosk", "Grocery Store "],
}
_EDGE_CASE_FIELDS = [
    *(
        "",
        " ",
        '""',
        "NA",
        '"N/A"',
        "NaN",
        "nan",
        "null",
        " NULL",
        "?",
        "é",
        '"a,b"',
        '"""1"""',
        "Infinity",
    ),
    *(
        "0",
        "0.5",
        "-7",
        " +3 ",
        '"4"',
        "1e3",
        "1e400",
        "5.",
        ".",
        "-",
        "99999999999",
        "1_0",
        "7f",
        "٣",
    ),
    *(
        "Item_Weight",
        '"Item_MRP"',
        "Outlet_Establishment_Year",
        "item_weight",
        "Item_Weight ",
    ),
]
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}
_REGISTRY_COLUMNS = ["model_id", "segment_id", "family", "deployed"]


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write the synthetic model and the given tables as Parquet. All other tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    tables = make_model_tables() | tables
    for name, ddl in TABLE_SCHEMAS.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[dtype])
            for column, dtype in map(str.split, ddl.split(", "))
        )
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(
            table.select(_REGISTRY_COLUMNS) if name == "saved_models" else table,
            table_path(data_dir, name),
        )
    return str(data_dir)


def make_delivery(
    files: list[tuple[str, list[str]]], arrival_times: list[datetime] | None = None
) -> dict[str, list[dict]]:
    """Build the two upload tables from (name, lines) pairs. IDs start at 0 and line numbers are non-contiguous."""
    arrival_times = arrival_times or [START] * len(files)
    return {
        "upload_files": [
            {
                "file_id": file_id,
                "upload_id": file_id // 4,
                "file_name": name,
                "received_at": arrival_times[file_id],
            }
            for file_id, (name, _) in enumerate(files)
        ],
        "upload_lines": [
            {"file_id": file_id, "line_no": 3 + 1_500 * i, "line_text": text}
            for file_id, (_, lines) in enumerate(files)
            for i, text in enumerate(lines)
        ],
    }


def make_corrupt_file(rng: random.Random) -> list[str]:
    """Generate the lines of a small CSV file with fields randomly replaced, reordered, added or dropped."""
    column_order = rng.sample(range(11), 11) if rng.random() < 0.3 else range(11)
    lines = []
    for template in [
        HEADER,
        *rng.choices([LINE, HEADER], weights=[30, 1], k=rng.randrange(5)),
    ]:
        fields = [template.split(",")[i] for i in column_order]
        while rng.random() < 0.5:
            fields[rng.randrange(11)] = rng.choice(_EDGE_CASE_FIELDS)
        num_fields = rng.choices([11, 1, 10, 12, 14], weights=[40, 1, 1, 1, 1])[0]
        lines += rng.choices(["", " ", "\ufeff"], k=int(rng.random() < 0.1))
        lines.append(",".join((fields * 2)[:num_fields]))
    return lines


def records(rng: random.Random, num_rows: int, odd_share: float = 0.08) -> list[dict]:
    """Generate raw records, skewed so that about a third share one (item, outlet) key."""
    rows = []
    for _ in range(num_rows):
        item, outlet = (
            (0, 1) if rng.random() < 1 / 3 else (rng.randrange(40), rng.randint(1, 3))
        )
        base_record = {
            "item_identifier": f"{('FD', 'DR', 'NC')[item % 3]}A{item:02d}",
            "item_weight": 5.0 + item / 4,
            "item_fat_content": ("Low Fat", "Regular")[item % 2],
            "item_visibility": round(rng.uniform(0.01, 0.2), 4),
            "item_type": "Dairy",
            "item_mrp": round(rng.uniform(40, 260), 2),
            "outlet_identifier": f"OUT{outlet}",
            "outlet_establishment_year": 1990 + 5 * outlet,
            "outlet_size": ("Small", "Medium", "High")[outlet - 1],
            "outlet_location_type": f"Tier {1 + outlet % 2}",
            "outlet_type": "Grocery Store" if outlet == 1 else "Supermarket Type1",
        }
        overrides = {
            name: rng.choice(values)
            for name, values in _EDGE_CASE_VALUES.items()
            if rng.random() < odd_share
        }
        rows.append(base_record | overrides)
    return rows


def make_history(
    rng: random.Random, num_rows: int, odd_share: float = 0.08
) -> list[dict]:
    """Generate labelled records whose sales depend on price and outlet."""
    rows = []
    for row_id, record in enumerate(records(rng, num_rows, odd_share), -5):
        sales = (record["item_mrp"] or 0) * (
            3 if record["outlet_identifier"] == "OUT1" else 15
        ) + rng.gauss(0, 50)
        if rng.random() < odd_share:
            sales = rng.choice([*_EDGE_CASE_NUMBERS, 12_000.0])
        rows.append({"row_id": row_id, **record, "item_outlet_sales": sales})
    return rows


def make_model_tables() -> dict[str, list[dict]]:
    """Build the tables for a model with randomly ordered feature slots and a zero-variance numeric feature.

    Segment 12 shares its centroid with segment 11 and segment 20 is far from the data, so both stay empty.
    Model 99 has no centroid.
    """
    rng = random.Random(1)
    categories = [
        (name, value) for name, values in KNOWN_VALUES.items() for value in values
    ]
    numeric_stats = {
        "item_weight": (10.0, 10.0, 3.0),
        "item_visibility": (0.1, 0.1, 0.05),
        "item_mrp": (140.0, 150.0, 60.0),
        "outlet_age": (13.0, 13.5, 0.0),
        "outlet_size": (1.0, 0.0, 1.0),
    }
    num_features = len(categories) + len(numeric_stats)
    slots = iter(rng.sample(range(num_features), num_features))
    centroids = {
        segment_id: [rng.uniform(-0.3, 0.7) for _ in range(num_features)]
        for segment_id in (11, 1, 3)
    }
    centroids |= {12: centroids[11], 20: [50.0] * num_features}
    registry = [
        (7, 1, "forest", True),
        (5, 1, "boosted", False),
        (8, 3, "boosted", True),
        (3, 11, "forest", False),
        (4, 11, "boosted", True),
        (1, 12, "forest", True),
        (2, 20, "forest", False),
        (6, 20, "boosted", True),
        (99, 111, "forest", True),
    ]
    return {
        "saved_categories": [
            {"column_name": name, "category": value, "slot": next(slots)}
            for name, value in categories
        ],
        "saved_numbers": [
            {
                "column_name": name,
                "slot": next(slots),
                "fill_value": fill,
                "mean_value": mean,
                "std_value": std,
            }
            for name, (fill, mean, std) in numeric_stats.items()
        ],
        "saved_centres": [
            {"segment_id": segment_id, "centre": centroid}
            for segment_id, centroid in centroids.items()
        ],
        "saved_models": [dict(zip(_REGISTRY_COLUMNS, entry)) for entry in registry],
        "saved_trees": [
            {"model_id": model_id, "tree_no": 2 * depth, **node}
            for model_id, *_ in registry
            for depth in (0, 3, 6)
            for node in _make_tree(rng, num_features, depth, 0, count(1_000, -3))
        ],
    }


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build all non-model tables with nulls, duplicates, ties and malformed text."""
    rng = random.Random(2)
    staged = records(rng, 300)
    staged += staged[:20] + [staged[0] | {"item_type": "two\nlines"}]
    return {
        "sales_history": make_history(rng, 700),
        "staged_rows": [
            {"staged_id": 7 * i, **record} for i, record in enumerate(staged)
        ],
        "topic_messages": _messages(rng),
        "form_requests": _make_form_requests(rng),
        **_make_uploads(rng),
        "sales_reports": _make_reports(rng),
    }


def as_line(record: dict) -> str:
    """Serialize a record's values as one CSV line."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(record.values())
    return buffer.getvalue()


def _make_tree(
    rng: random.Random, num_features: int, depth: int, node_id: int, node_ids: count
) -> list[dict]:
    node = {
        "node_no": node_id,
        "slot": -1,
        "threshold": 0.0,
        "left_no": -1,
        "right_no": -1,
    }
    node["node_value"] = rng.uniform(100, 1_200)
    if depth == 0 or (node_id and rng.random() < 0.15):
        return [node]
    left, right = next(node_ids), next(node_ids)
    node.update(
        slot=rng.randrange(num_features),
        threshold=rng.choice([0.0, 0.5]),
        left_no=left,
        right_no=right,
    )
    return [
        *_make_tree(rng, num_features, depth - 1, left, node_ids),
        node,
        *_make_tree(rng, num_features, depth - 1, right, node_ids),
    ]


def _make_uploads(rng: random.Random) -> dict[str, list[dict]]:
    files = [(VALID_FILE_NAME, lines) for lines, _ in FILE_CASES.values()]
    files += [(name, [HEADER, f"\xa0{LINE}\t\x1c"]) for name in INVALID_FILE_NAMES]
    for timestamp in (
        "20240229_235959",
        "20230229_120000",
        "00000101_000000",
        "20240311_240000",
        "15821010_120060",
    ):
        files.append(
            (
                f"Store_Sales_{timestamp}.csv",
                [HEADER, *map(as_line, records(rng, 12, odd_share=0.02))],
            )
        )
    arrival_times = [
        START + timedelta(seconds=rng.choice([0, 0, 0.5, 30, 90.75, 200_000]))
        for _ in files
    ]
    tables = make_delivery(files, arrival_times)
    orphan_lines = [
        {"file_id": -1, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate([HEADER, LINE])
    ]
    tables["upload_lines"] += orphan_lines
    rng.shuffle(tables["upload_lines"])
    return tables


def _messages(rng: random.Random) -> list[dict]:
    edge_cases = [HEADER, '"Item_Identifier",x', HEADER.lower(), "", " ", ",,,"]
    edge_cases += [f"{LINE},x", "FDA01,1", LINE.replace(",", ";")]
    payloads = [
        text.encode() for text in (*edge_cases, *map(as_line, records(rng, 250)))
    ] + [None]
    messages = [
        (START + timedelta(minutes=rng.choice([0, 45, 600, 1_300, 15_000])), payload)
        for payload in payloads
    ]
    retries = rng.sample(messages, 30) + [(START, LINE.encode())] * 100
    messages = rng.sample(messages + retries, len(messages) + len(retries))
    return [
        {
            "msg_partition": i % 3,
            "msg_offset": 2 * (i // 3),
            "sent_at": sent_at,
            "msg_value": payload,
        }
        for i, (sent_at, payload) in enumerate(messages)
    ]


def _make_reports(rng: random.Random) -> list[dict]:
    """Generate two weeks of sales reports with many tied timestamps.

    About a third are corrections to the same record, and some sale times fall on the match window boundary.
    """
    sale_offsets = [
        timedelta(minutes=minutes)
        for minutes in (-1, 0, 10, 45, 700, 10_080, 11_380, 11_381, 15_000)
    ]
    return [
        row
        | {
            "report_id": report_id,
            "row_id": rng.choice([3, rng.randrange(650, 900), 1_000 + report_id]),
            "known_at": START + timedelta(minutes=20 * rng.randrange(130)),
            "sold_at": rng.choice([None, *(START + offset for offset in sale_offsets)]),
        }
        for report_id, row in enumerate(make_history(rng, 400))
    ]


def _make_form_requests(rng: random.Random) -> list[dict]:
    form_inputs = [
        {name: str(value) for name, value in record.items() if value is not None}
        for record in records(rng, 120)
    ]
    form_inputs += [
        RECORD | {"item_weight": text}
        for text in ("", " 4. ", "4,5", ".5e1", "0x10", "4d", "\t4")
    ]
    requests = [
        {"request_id": i, "submitted_at": START, **fields}
        for i, fields in enumerate(form_inputs)
    ]
    return requests + requests[:10] + requests[:3]
