"""Tests that reports match hand-computed results on a small synthetic dataset with ties, nulls and duplicates.

The model depends only on price. Records priced up to and including 20 (equidistant from both centroids) are assigned
to segment 1 with a prediction of 100, and the rest to segment 2 with a prediction of 200. Missing prices are imputed
as 10.
"""

import hashlib
from math import sqrt

import pytest

from shelfcast.operators.categories import MAX_INLINE_VALUES
from shelfcast.plans import (
    data_quality,
    forecasts,
    intake,
    model_review,
    model_review_sql,
    scoring,
    segments,
)
from shelfcast.schema import RECORD_SCHEMA
from tests.made_up import HEADER, VALID_FILE_NAME, as_line, make_delivery, write_tables
from tests.support import assert_matches_sql, collect_sorted

KNOWN_CATEGORIES = [
    ("item_prefix", "FD"),
    ("item_fat_content", "Low Fat"),
    ("outlet_identifier", "A"),
    ("outlet_identifier", "B"),
]
KNOWN_CATEGORIES += [
    ("outlet_type", "Shop"),
    ("outlet_type", "Mall"),
    ("outlet_location_type", "T"),
]
FILL_VALUES = {
    "item_weight": 1,
    "item_visibility": 1,
    "item_mrp": 10,
    "outlet_age": 3,
    "outlet_size": 0,
}
TRAIN_IDS = [
    row_id
    for row_id in range(40)
    if int(hashlib.md5(b"%d" % row_id).hexdigest()[:8], 16) % 100 < 80
]
TEST_ID = min(set(range(40)) - set(TRAIN_IDS))
LEAF = {"node_no": 0, "slot": -1, "threshold": 0, "left_no": -1, "right_no": -1}
MODEL = {
    "saved_categories": [
        {"column_name": name, "category": value, "slot": slot}
        for slot, (name, value) in enumerate(KNOWN_CATEGORIES)
    ],
    "saved_numbers": [
        {
            "column_name": name,
            "slot": slot,
            "fill_value": fill_value,
            "mean_value": 0,
            "std_value": 1,
        }
        for slot, (name, fill_value) in enumerate(
            FILL_VALUES.items(), len(KNOWN_CATEGORIES)
        )
    ],
    "saved_centres": [
        {"segment_id": key, "centre": [0] * 9 + [price, 0, 0]}
        for key, price in ((1, 10), (2, 30))
    ],
    "saved_models": [
        {"model_id": 1, "segment_id": 1, "family": "forest", "deployed": True},
        {"model_id": 2, "segment_id": 2, "family": "boosted", "deployed": True},
        {"model_id": 3, "segment_id": 1, "family": "boosted", "deployed": False},
    ],
    "saved_trees": [
        {"model_id": model_id, "tree_no": tree_no, "node_value": value, **LEAF}
        for model_id, leaf_values in {1: (90, 110), 2: (150, 50), 3: (120,)}.items()
        for tree_no, value in enumerate(leaf_values)
    ],
}


def make_record(item, outlet, price, outlet_type="Shop", weight=1.0):
    values = (
        item,
        weight,
        "Low Fat",
        1.0,
        "x",
        price,
        outlet,
        2010,
        "Small",
        "T",
        outlet_type,
    )
    return dict(zip(RECORD_SCHEMA.names, values))


def make_history_row(row_id, sales, *fields):
    return {"row_id": row_id, "item_outlet_sales": sales, **make_record(*fields)}


def lines(*records):
    return [HEADER, *(as_line(make_record(*fields)) for fields in records)]


HISTORY = [
    make_history_row(TRAIN_IDS[0], 100, "FD1", "A", 10),
    make_history_row(TRAIN_IDS[1], 100, "FD1", "A", 10),
    make_history_row(TRAIN_IDS[2], 130, "FD2", "A", 20),
    make_history_row(TEST_ID, 160, "FD2", "B", 30, "Mall"),
    make_history_row(TRAIN_IDS[3], None, "FD2", "B", 30, "Shop", None),
    make_history_row(TRAIN_IDS[4], 50, "FD1", None, None, "Shop", 2.0),
]
STAGED = [
    ("FD1", "A", 10),
    ("FD1", "A", 10),
    ("FD3", "A", 20),
    ("FD2", "B", 30, "Mall"),
    ("FD2", "B", None, "Mall"),
]
STAGED += [("FD1", "Z", 10)]
FILES = [
    (VALID_FILE_NAME, lines(("FD1", "A", 10), ("FD1", "A", 10), ("FD1", "NA", 10))),
    (VALID_FILE_NAME, lines(("FD9", "B", 10), ("FD1", "A", 40))),
    ("notes.csv", lines(("FD1", "A", 10))),
    (VALID_FILE_NAME, []),
    (VALID_FILE_NAME, lines()),
]

EXPECTED = {
    intake.reconcile_uploads: [(0, 4, 2, 6, 1, 1, 4), (1, 1, 1, 0, 0, 0, 0)],
    scoring.merge_upload_estimates: [
        ("FD1", "A", 2, 200, 1, 3003, "updated"),
        ("FD9", "B", 1, 100, 1, 1503, "inserted"),
        ("FD2", "B", 1, 100, None, None, "kept"),
        ("FD3", "A", 1, 100, None, None, "kept"),
    ],
    segments.segment_profiles: [
        (1, 3, 2, 1, 40 / 3, 3, 110, "Shop"),
        (2, 2, 1, 1, 30, 3, 160, "Mall"),
    ],
    segments.segment_outliers: [
        (1, 1, 3, "FD3", "A", 116),
        (1, 2, 1, "FD1", "A", 16),
        (1, 3, 2, "FD1", "A", 16),
        (1, 4, 5, "FD2", "B", 16),
        (2, 1, 4, "FD2", "B", 16),
    ],
    model_review.evaluate_saved_models: [
        (1, 1, "forest", True, 3, sqrt(300), 10, -0.5),
        (2, 2, "boosted", True, 1, 40, 40, None),
        (3, 1, "boosted", False, 3, sqrt(300), 50 / 3, -0.5),
    ],
    model_review.outlet_price_baseline: [("A", 3, 0, 3, 70, None)],
    model_review.input_importance: [
        ("item_mrp", 25, sqrt(4500 / 4), 1),
        *(
            (name, 25, 25, 0)
            for name in dict(KNOWN_CATEGORIES) | FILL_VALUES
            if name != "item_mrp"
        ),
    ],
    model_review.errors_by_outlet: [
        ("A", "FD", 3, 110, 100, 10, sqrt(300), -0.5),
        ("B", "FD", 1, 160, 200, 40, 40, None),
    ],
    forecasts.forecast_totals: [
        ("all", "all", 5, 3, 600, 1),
        ("item_prefix", "FD", 5, 3, 600, 1),
        ("outlet_location_type", "T", 5, 3, 600, 1),
        ("outlet_identifier", "A", 3, 2, 300, 0.5),
        ("outlet_identifier", "B", 2, 1, 300, 0.5),
        ("outlet_type", "Shop", 3, 2, 300, 0.5),
        ("outlet_type", "Mall", 2, 1, 300, 0.5),
    ],
    forecasts.top_items_per_outlet: [
        ("A", 1, "FD1", 2, 100),
        ("A", 2, "FD3", 1, 100),
        ("B", 1, "FD2", 2, 150),
    ],
    forecasts.forecast_against_history: [
        ("FD1", "A", 2, 100, 2, 100, 1),
        ("FD2", "B", 2, 150, 1, 160, 150 / 160),
        ("FD3", "A", 1, 100, 0, None, None),
    ],
    forecasts.price_change_effect: [
        ("A", 90, 3, 300, 0),
        ("A", 100, 3, 300, 0),
        ("A", 110, 3, 400, 1),
        *(("B", percent, 2, 300, 0) for percent in (90, 100, 110)),
    ],
    forecasts.assortment_candidates: [
        ("A", 1, "FD2", 1, 100),
        ("B", 1, "FD1", 1, 100),
        ("B", 2, "FD3", 1, 100),
    ],
    data_quality.profile_history: [
        ("item_identifier", 6, 0, 0, 2, 3, 3, 3),
        ("item_weight", 6, 1, 0, 2, 1, 2, 1.2),
        ("item_fat_content", 6, 0, 0, 1, 7, 7, 7),
        ("item_visibility", 6, 0, 0, 1, 1, 1, 1),
        ("item_type", 6, 0, 0, 1, 1, 1, 1),
        ("item_mrp", 6, 1, 0, 3, 10, 30, 20),
        ("outlet_identifier", 6, 1, 0, 2, 1, 1, 1),
        ("outlet_establishment_year", 6, 0, 0, 1, 2010, 2010, 2010),
        ("outlet_size", 6, 0, 0, 1, 5, 5, 5),
        ("outlet_location_type", 6, 0, 0, 1, 1, 1, 1),
        ("outlet_type", 6, 0, 0, 2, 4, 4, 4),
        ("item_outlet_sales", 6, 1, 0, 4, 50, 160, 108),
    ],
    data_quality.gaps_by_outlet: [
        ("A", 3, 0, 0, 0, 0, 0, 0, 0, 3),
        ("B", 2, 1, 0, 0, 0, 0, 1, 0, 1),
        (None, 1, 0, 0, 1, 0, 0, 0, 1, 0),
    ],
    data_quality.conflicting_attributes: [
        ("item_weight", "FD1", 2, 6, 1),
        ("outlet_type", "B", 2, 4, 1),
    ],
    data_quality.numeric_drift: [
        ("item_weight", 1 / 6, 0, 1.2, 1, sqrt(0.2), 0, -0.2 / sqrt(0.2)),
        ("item_visibility", 0, 0, 1, 1, 0, 0, None),
        ("item_mrp", 1 / 6, 1 / 6, 20, 16, 10, sqrt(80), -0.4),
        ("outlet_age", 0, 0, 3, 3, 0, 0, None),
        ("outlet_size", 0, 0, 0, 0, 0, 0, None),
    ],
    data_quality.category_drift: [
        ("item_prefix", "FD", 6, 6, 1, 1, "both"),
        ("item_fat_content", "Low Fat", 6, 6, 1, 1, "both"),
        ("outlet_location_type", "T", 6, 6, 1, 1, "both"),
        ("outlet_identifier", "A", 3, 3, 3 / 5, 3 / 6, "both"),
        ("outlet_identifier", "B", 2, 2, 2 / 5, 2 / 6, "both"),
        ("outlet_identifier", "Z", 0, 1, 0, 1 / 6, "new"),
        ("outlet_type", "Shop", 5, 4, 5 / 6, 4 / 6, "both"),
        ("outlet_type", "Mall", 1, 2, 1 / 6, 2 / 6, "both"),
    ],
}


@pytest.fixture(scope="module")
def case(tmp_path_factory):
    staged_rows = [
        {"staged_id": staged_id, **make_record(*fields)}
        for staged_id, fields in enumerate(STAGED, start=1)
    ]
    tables = (
        MODEL
        | make_delivery(FILES)
        | {"sales_history": HISTORY, "staged_rows": staged_rows}
    )
    return write_tables(tmp_path_factory.mktemp("by_hand"), **tables)


def assert_rows(result_df, expected):
    actual = list(map(tuple, result_df.collect()))
    assert len(actual) == len(expected)
    for row in expected:
        assert pytest.approx(row) in actual


@pytest.mark.parametrize("job", EXPECTED)
def test_report_matches_hand_computed_results(spark, case, job):
    assert_rows(job(spark, case), EXPECTED[job])


def test_merge_upload_estimates_is_idempotent(spark, case, output):
    scoring.merge_upload_estimates(spark, case, output)
    assert_rows(
        scoring.merge_upload_estimates(spark, case, output),
        EXPECTED[scoring.merge_upload_estimates],
    )


@pytest.mark.parametrize("unused_outlets", [0, MAX_INLINE_VALUES])
def test_forecast_totals_handle_duplicates_nulls_and_name_collisions(
    spark, tmp_path, unused_outlets
):
    # Synthetic values: an empty item ID, an outlet named like the grand total and an outlet type named like an outlet.
    extra_categories = [
        ("item_prefix", ""),
        ("outlet_identifier", "all"),
        ("outlet_type", "A"),
    ]
    extra_categories += [("outlet_identifier", f"U{i}") for i in range(unused_outlets)]
    tables = {name: list(rows) for name, rows in MODEL.items()}
    for slot, (name, value) in enumerate(
        extra_categories, len(KNOWN_CATEGORIES) + len(FILL_VALUES)
    ):
        tables["saved_categories"].append(
            {"column_name": name, "category": value, "slot": slot}
        )
    tables["saved_centres"] = [
        row | {"centre": row["centre"] + [0] * len(extra_categories)}
        for row in MODEL["saved_centres"]
    ]
    records = [
        ("FD1", "A", 10),
        ("FD1", "A", 10),
        ("FD1", "A", 30, "A"),
        ("FD1", "all", None),
        ("", "all", 30),
    ]
    records += [
        (None, "A", 10),
        ("FD2", None, 10),
        ("FD3", "A", 10, None),
        ("fd4", "B", 10),
    ]
    staged_rows = [
        {"staged_id": i // 2, **make_record(*fields)}
        for i, fields in enumerate(records)
    ]

    assert_rows(
        forecasts.forecast_totals(
            spark, write_tables(tmp_path, staged_rows=staged_rows, **tables)
        ),
        [
            ("all", "all", 5, 2, 700, 1),
            ("item_prefix", "FD", 4, 1, 500, 5 / 7),
            ("item_prefix", "", 1, 1, 200, 2 / 7),
            ("outlet_location_type", "T", 5, 2, 700, 1),
            ("outlet_identifier", "A", 3, 1, 400, 4 / 7),
            ("outlet_identifier", "all", 2, 2, 300, 3 / 7),
            ("outlet_type", "Shop", 4, 2, 500, 5 / 7),
            ("outlet_type", "A", 1, 1, 200, 2 / 7),
        ],
    )


def test_single_spike_among_sixteen_sales_is_flagged_as_outlier(spark, tmp_path):
    history = [
        make_history_row(row_id, sales, "FD1", "A", 10)
        for row_id, sales in enumerate([260, None, *[100] * 15])
    ]
    history += [make_history_row(row_id, 900, "FD1", "B", 20) for row_id in (20, 21)]
    outliers_df = model_review.find_sales_outliers(
        spark, write_tables(tmp_path, sales_history=history, **MODEL)
    )
    assert_rows(outliers_df, [(0, "FD1", "A", 260, 100, (160 - 10) / 40)])


def test_promotion_compares_best_model_per_family(spark, tmp_path):
    """Models 4 and 5 both predict segment 1's mean sales of 110. Segment 2 has one label, so R-squared is undefined."""
    extra_models = {
        4: (1, "forest", 110),
        5: (1, "forest", 110),
        6: (1, "forest", 0),
        7: (1, "boosted", 0),
    }
    extra_models |= {8: (2, "boosted", 160)}
    tables = {name: list(rows) for name, rows in MODEL.items()}
    for model_id, (segment_id, family, value) in extra_models.items():
        tables["saved_models"].append(
            {
                "model_id": model_id,
                "segment_id": segment_id,
                "family": family,
                "deployed": False,
            }
        )
        tables["saved_trees"].append(
            {"model_id": model_id, "tree_no": 0, "node_value": value, **LEAF}
        )
    data_dir = write_tables(tmp_path, sales_history=HISTORY, **tables)

    promoted_df = model_review.promote_best_models(spark, data_dir)
    assert collect_sorted(promoted_df) == [
        pytest.approx((1, 5, "forest", 0, -0.5, True)),
        (2, 2, "boosted", None, None, False),
    ]
    assert_matches_sql(promoted_df, model_review_sql.PROMOTED_MODELS, data_dir)
