"""Feature engineering jobs: each step from raw history to model input, fitted on the training rows only."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import (
    CATEGORICAL_COLUMNS,
    ENCODED_COLUMNS,
    INPUT_COLUMN_BY_FEATURE,
    FEATURE_COLUMNS,
    LABEL_COLUMN,
    NUMERIC_COLUMNS,
    SCALED_COLUMNS,
    SLOT_COLUMN_BY_FEATURE,
)
from shelfcast.execution import cached, fits_one_task, write_and_reload_in_partitions
from shelfcast.operators.categories import CategoryCodes, fit_index, one_hot
from shelfcast.operators.editing import clean_records
from shelfcast.operators.encoding import Encoding, fit_encoding
from shelfcast.operators.numbers import impute_numeric_features, fit_numeric_features
from shelfcast.operators.splitting import (
    select_test_rows,
    select_train_rows,
    with_train_test_split,
)
from shelfcast.sources.folders import temporary_folder, new_work_path
from shelfcast.sources.models import load_encoding, save_encoding
from shelfcast.sources.stored_tables import store
from shelfcast.sources.tables import read_table
from shelfcast.sources.versions import VersionedFolder

_SHORT_NAMES = dict(
    zip(CATEGORICAL_COLUMNS, ("prefix", "fat", "outlet", "type", "location"))
)
_INDEX_COLUMNS = {
    name: f"{short_name}_index" for name, short_name in _SHORT_NAMES.items()
}
_Z_SCORE_COLUMNS = dict(
    zip(SCALED_COLUMNS, ("weight_z", "visibility_z", "mrp_z", "age_z"))
)
# An imputed mean scales to 0, apart from floating-point error below this tolerance.
_ZERO_TOLERANCE = 1e-9


class PreparedHistory(NamedTuple):
    """The encoded history: ``row_id``, ``subset``, the label and the encoded columns."""

    encoding: Encoding
    rows: DataFrame

    @property
    def train(self) -> DataFrame:
        """The encoded training rows, including unlabelled ones."""
        return select_train_rows(self.rows).drop("subset")

    @property
    def held_out(self) -> DataFrame:
        """The encoded test rows, including unlabelled ones."""
        return select_test_rows(self.rows).drop("subset")

    @contextmanager
    def cached_train_vectors(self) -> Iterator[DataFrame]:
        """Yield the training rows with their assembled ``features``, computed once for all k-means iterations.

        The rows are cached with their input partitioning, unless a partition is too large for one task. In that case
        they are written out in smaller partitions, which also leaves memory free for MLlib's own copy.
        """
        vectors_df = self.encoding.assemble(self.train)
        max_partition_rows = (
            self.train.groupBy(F.spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
        if fits_one_task(max_partition_rows or 0):
            with cached(vectors_df):
                yield vectors_df
        else:
            with temporary_folder(vectors_df.sparkSession) as temp_dir:
                yield write_and_reload_in_partitions(vectors_df, f"{temp_dir}/vectors")


def prepare_history(
    history: DataFrame,
    model_dir: str,
    scaled: bool = True,
    split_seed: int | None = None,
) -> PreparedHistory:
    """Fit the encoding on the training rows, save it to ``model_dir``, then reload it and encode all rows."""
    spark = history.sparkSession
    split_df = with_train_test_split(clean_records(history), seed=split_seed)
    save_encoding(spark, fit_encoding(select_train_rows(split_df), scaled), model_dir)
    encoding = load_encoding(spark, model_dir)
    return PreparedHistory(
        encoding,
        encoding.encode(split_df).select(
            "row_id", "subset", LABEL_COLUMN, *ENCODED_COLUMNS
        ),
    )


def clean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize fat content, derive item prefix and outlet age, ordinal-encode sizes and null out invalid numbers."""
    return clean_records(read_table(spark, data_dir, "sales_history")).select(
        "row_id", *FEATURE_COLUMNS, LABEL_COLUMN
    )


def split_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the history 80/20 into train and test by a hash of the row id, and save it partitioned by ``subset``."""
    split_df = with_train_test_split(read_table(spark, data_dir, "sales_history"))
    return _save_output(split_df, output_dir, "split_history", "subset").select(
        "row_id", "bucket", "subset"
    )


def fit_category_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save an index of each categorical column's values, ordered by frequency in the training rows."""
    return _save_output(
        fit_index(_load_clean_train_rows(spark, data_dir)), output_dir, "category_index"
    )


def index_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace the staged records' categories with their saved indices, dropping records with unknown categories."""
    return _index_staged_rows(
        spark, data_dir, fit_category_index(spark, data_dir, output_dir)
    )


def one_hot_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode each categorical column of the staged records as an array with one entry per indexed value."""
    index = fit_category_index(spark, data_dir, output_dir)
    widths_df = _save_output(
        index.groupBy("column_name").agg(F.count("*").alias("width")),
        output_dir,
        "one_hot_widths",
    )
    widths = dict(widths_df.collect())
    one_hot_columns = (
        one_hot(F.col(_INDEX_COLUMNS[name]), widths.get(name, 1)).alias(
            f"{short_name}_hot"
        )
        for name, short_name in _SHORT_NAMES.items()
    )
    return _index_staged_rows(spark, data_dir, index).select(
        "staged_id", *one_hot_columns
    )


def fit_fill_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the mean used to impute each numeric feature. The label is never imputed."""
    stats_df = fit_numeric_features(_load_clean_train_rows(spark, data_dir))
    fill_values_df = stats_df.select(
        "column_name", "present_count", "missing_count", "fill_value"
    )
    return _save_output(fill_values_df, output_dir, "fill_values")


def impute_missing_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing numeric values in the staged records with the saved training means."""
    fill_values = dict(
        fit_fill_values(spark, data_dir, output_dir)
        .select("column_name", "fill_value")
        .collect()
    )
    imputed_df = impute_numeric_features(
        clean_records(read_table(spark, data_dir, "staged_rows")), fill_values
    )
    return imputed_df.select("staged_id", *NUMERIC_COLUMNS, "filled_count")


def fit_scaling(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the mean and standard deviation of weight, visibility, price and outlet age, after imputation."""
    stats_df = fit_numeric_features(_load_clean_train_rows(spark, data_dir)).filter(
        F.col("column_name").isin(*SCALED_COLUMNS)
    )
    return _save_output(
        stats_df.select("column_name", "row_count", "mean_value", "std_value"),
        output_dir,
        "scaling",
    )


def training_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the fitted transforms together with every row's id, label and assembled feature vector.

    The returned DataFrame represents each vector by its numeric features and active one-hot slots.
    """
    features_folder = VersionedFolder(
        spark, f"{output_dir or new_work_path(spark, 'features')}/training_features"
    )
    with features_folder.new_version() as version_dir:
        encoding, encoded_df = prepare_history(
            read_table(spark, data_dir, "sales_history"), version_dir
        )
        zero_snapped_columns = {
            name: F.when(F.abs(name) <= _ZERO_TOLERANCE, 0.0).otherwise(F.col(name))
            for name in map(INPUT_COLUMN_BY_FEATURE.get, SCALED_COLUMNS)
        }
        vectors_df = encoding.assemble(
            encoded_df.withColumns(zero_snapped_columns)
        ).select(
            "row_id",
            "subset",
            F.lit(encoding.width).alias("width"),
            F.col(INPUT_COLUMN_BY_FEATURE["outlet_size"])
            .cast("int")
            .alias("outlet_size"),
            F.array(*SLOT_COLUMN_BY_FEATURE.values()).alias("hot_slots"),
            *(
                F.col(INPUT_COLUMN_BY_FEATURE[name]).alias(z_score_column)
                for name, z_score_column in _Z_SCORE_COLUMNS.items()
            ),
            F.col(LABEL_COLUMN).alias("actual_sales"),
            "features",
        )
        vectors_df.write.parquet(f"{version_dir}/vectors")
    return (
        spark.read.schema(vectors_df.schema)
        .parquet(f"{version_dir}/vectors")
        .drop("features")
    )


def _load_clean_train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_records(
        select_train_rows(
            with_train_test_split(read_table(spark, data_dir, "sales_history"))
        )
    )


def _index_staged_rows(
    spark: SparkSession, data_dir: str, index: DataFrame
) -> DataFrame:
    staged_df = clean_records(read_table(spark, data_dir, "staged_rows"))
    return (
        CategoryCodes(index, "category_index")
        .keep_known(staged_df, _INDEX_COLUMNS)
        .select("staged_id", *_INDEX_COLUMNS.values())
    )


def _save_output(
    df: DataFrame, output_dir: str | None, name: str, *partition_by: str
) -> DataFrame:
    return store(
        df,
        f"{output_dir or new_work_path(df.sparkSession, 'features')}/{name}",
        partition_by,
    )
