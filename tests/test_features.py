"""Tests for cleaning, splitting and encoding, including parity with MLlib transformers."""

import hashlib
import math
from pathlib import Path

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.feature import (
    Imputer,
    OneHotEncoder,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import functions as F

from shelfcast.columns import (
    CATEGORICAL_COLUMNS,
    FEATURE_COLUMNS,
    NUMERIC_COLUMNS,
    SCALED_COLUMNS,
    SLOT_COLUMN_BY_FEATURE,
)
from shelfcast.execution import create_small_dataframe
from shelfcast.operators.categories import CategoryCodes, fit_index
from shelfcast.operators.editing import clean_records
from shelfcast.operators.encoding import fit_encoding
from shelfcast.operators.splitting import (
    select_train_rows,
    with_fold,
    with_train_test_split,
)
from shelfcast.plans import features, features_sql
from shelfcast.schema import RECORD_SCHEMA
from shelfcast.sources.models import load_encoding
from shelfcast.sources.tables import read_table
from shelfcast.sources.versions import VersionedFolder
from tests.brute_force import load_training_rows
from tests.support import assert_matches_sql, collect_sorted


def collect_vectors_by_id(df):
    return np.array(
        [
            row.features.toArray()
            for row in df.select("row_id", "features").orderBy("row_id").collect()
        ]
    )


def test_clean_records_applies_business_rules(spark):
    raw_rows = [
        (
            "FDA01",
            9.5,
            "LF",
            0.0,
            "Dairy",
            math.inf,
            "OUT1",
            1999,
            "High",
            "Tier 1",
            "Kiosk",
        ),
        (
            "NCB02",
            math.nan,
            None,
            0.25,
            None,
            0.0,
            "OUT1",
            2015,
            "small",
            "Tier 1",
            "Kiosk",
        ),
        ("n", -1.0, "reg ", -0.0, None, 3.0, None, -(2**31), "Small", None, None),
    ]
    assert [
        tuple(row)
        for row in clean_records(
            create_small_dataframe(spark, raw_rows, RECORD_SCHEMA.ddl)
        )
        .select(*FEATURE_COLUMNS)
        .collect()
    ] == [
        ("FD", "Low Fat", "OUT1", "Kiosk", "Tier 1", 9.5, None, None, 14, 2),
        ("NC", "Non Edible", "OUT1", "Kiosk", "Tier 1", None, 0.25, 0.0, -2, None),
        ("n", "reg ", None, None, None, -1.0, None, 3.0, None, 0),
    ]


def test_split_depends_only_on_row_id_and_folds_are_balanced(spark):
    split_df = with_fold(
        with_train_test_split(spark.range(-1_000, 5_000).toDF("row_id"))
    )
    for row_id, bucket, subset in collect_sorted(
        split_df, "row_id", "bucket", "subset"
    ):
        assert (
            bucket == int(hashlib.md5(str(row_id).encode()).hexdigest()[:8], 16) % 100
        )
        assert subset == ("train" if bucket < 80 else "test")
    fold_sizes = [
        size
        for _, size in collect_sorted(
            select_train_rows(split_df).groupBy("fold").count()
        )
    ]
    assert len(fold_sizes) == 3 and max(fold_sizes) < 1.1 * min(fold_sizes)


def test_split_varies_by_seed_but_not_by_partitioning(spark):
    def get_test_ids(seed, partitions=1):
        split_df = with_train_test_split(
            spark.range(5_000, numPartitions=partitions).toDF("row_id"), seed=seed
        )
        return set(collect_sorted(split_df.filter("subset = 'test'"), "row_id"))

    test_ids = get_test_ids(0)
    assert test_ids == get_test_ids(0, partitions=7) and 900 < len(test_ids) < 1_100
    assert all(
        150 < len(test_ids & get_test_ids(other_seed)) < 250 for other_seed in (None, 1)
    )


def test_split_history_writes_labeled_train_and_test_partitions(spark, awkward, output):
    split_df = features.split_history(spark, awkward, output)
    version_dir = VersionedFolder(spark, f"{output}/split_history").latest().path
    for subset in ("train", "test"):
        partition_df = spark.read.parquet(f"{version_dir}/subset={subset}")
        assert "item_outlet_sales" in partition_df.columns
        assert collect_sorted(partition_df, "row_id") == collect_sorted(
            split_df.filter(F.col("subset") == subset), "row_id"
        )


def test_encoding_matches_mllib_pipeline(spark, awkward):
    train_df = clean_records(read_table(spark, awkward, "sales_history")).replace(
        "", "(empty)"
    )
    index_cols, one_hot_cols = (
        [f"{name}_{suffix}" for name in CATEGORICAL_COLUMNS]
        for suffix in ("index", "block")
    )
    stages = [
        *(
            StringIndexer(
                inputCol=name, outputCol=f"{name}_index", handleInvalid="skip"
            )
            for name in CATEGORICAL_COLUMNS
        ),
        Imputer(
            inputCols=NUMERIC_COLUMNS,
            outputCols=[f"{name}_filled" for name in NUMERIC_COLUMNS],
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols, dropLast=False),
        VectorAssembler(
            inputCols=[f"{name}_filled" for name in SCALED_COLUMNS],
            outputCol="unscaled",
        ),
        StandardScaler(inputCol="unscaled", outputCol="scaled", withMean=True),
        VectorAssembler(
            inputCols=["outlet_size_filled", *one_hot_cols, "scaled"],
            outputCol="features",
        ),
    ]
    expected = collect_vectors_by_id(
        Pipeline(stages=stages).fit(train_df).transform(train_df)
    )

    encoding = fit_encoding(train_df)
    np.testing.assert_allclose(
        collect_vectors_by_id(encoding.assemble(encoding.encode(train_df))),
        expected,
        atol=1e-9,
    )


def test_training_features_saves_vectors_and_encoding(spark, awkward, output):
    features.training_features(spark, awkward, output)
    version_dir = VersionedFolder(spark, f"{output}/training_features").latest().path
    expected = np.stack(load_training_rows(awkward).sort_index().vector.tolist())

    np.testing.assert_allclose(
        collect_vectors_by_id(spark.read.parquet(str(Path(version_dir, "vectors")))),
        expected,
        atol=1e-9,
    )
    assert load_encoding(spark, version_dir).width == expected.shape[1]


def test_unscaled_encoding_only_imputes(spark, awkward):
    encoding = fit_encoding(
        clean_records(read_table(spark, awkward, "sales_history")), scaled=False
    )
    assert {
        (stats.mean_value, stats.std_value) for stats in encoding.numbers.values()
    } == {(0, 1)}
    assert encoding.numbers["item_mrp"].if_missing > 100


def test_range_partitioned_category_index_matches_sql(spark, awkward):
    train_df = clean_records(
        select_train_rows(
            with_train_test_split(read_table(spark, awkward, "sales_history"))
        )
    )
    assert_matches_sql(
        fit_index(train_df, max_held=3), features_sql.CATEGORY_INDEX, awkward
    )


def test_joined_category_codes_match_inline_codes(spark, awkward):
    categories_df = read_table(spark, awkward, "saved_categories")
    inline_codes = CategoryCodes(categories_df)
    joined_codes = CategoryCodes(categories_df, max_inline=3)
    staged_df = clean_records(read_table(spark, awkward, "staged_rows"))

    assert joined_codes.by_column == inline_codes.by_column
    assert collect_sorted(joined_codes.failures(staged_df)) == collect_sorted(
        inline_codes.failures(staged_df)
    )
    columns = ("staged_id", *SLOT_COLUMN_BY_FEATURE.values())
    assert collect_sorted(
        joined_codes.keep_known(staged_df), *columns
    ) == collect_sorted(inline_codes.keep_known(staged_df), *columns)
