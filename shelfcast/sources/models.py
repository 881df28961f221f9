"""Model persistence: each model is a folder of five small Parquet tables, readable by any Spark job or SQL engine.

Models are shipped to every executor, so each table is checked against a row limit on load.
"""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import NUMERIC_COLUMNS
from shelfcast.execution import (
    collect_bounded,
    run_concurrently,
    create_small_dataframe,
)
from shelfcast.operators.categories import CategoryCodes
from shelfcast.operators.encoding import Encoding, NumericFeature
from shelfcast.operators.ensembles import Ensemble, Node
from shelfcast.operators.model import RegisteredModel, SalesModel
from shelfcast.operators.segments import Segments
from shelfcast.sources.tables import TABLE_SCHEMAS, read_table, table_path
from shelfcast.sources.versions import VersionedFolder

MAX_ROWS = {
    "saved_numbers": len(NUMERIC_COLUMNS),
    "saved_centres": 256,
    "saved_models": 4_096,
    "saved_trees": 2_000_000,
}


def load_categories(spark: SparkSession, folder: str) -> CategoryCodes:
    """Load a saved model's known category values and their feature slots."""
    return CategoryCodes(read_table(spark, folder, "saved_categories"))


def load_numbers(spark: SparkSession, folder: str) -> dict[str, NumericFeature]:
    """Load a saved model's imputation and scaling parameters for each numeric feature."""
    return {
        row.pop("column_name"): NumericFeature(**row)
        for row in _load(spark, folder, "saved_numbers").to_pylist()
    }


def load_encoding(spark: SparkSession, folder: str) -> Encoding:
    """Load all of a saved model's fitted feature transforms."""
    return Encoding(
        *run_concurrently(
            spark,
            lambda: load_categories(spark, folder),
            lambda: load_numbers(spark, folder),
        )
    )


def load_segments(spark: SparkSession, folder: str) -> Segments:
    """Load a saved model's centroids and their feature encoding."""
    encoding, centroids = run_concurrently(
        spark,
        lambda: load_encoding(spark, folder),
        lambda: _load(spark, folder, "saved_centres"),
    )
    return Segments(
        encoding,
        {row["segment_id"]: np.array(row["centre"]) for row in centroids.to_pylist()},
    )


def load_registry(spark: SparkSession, folder: str) -> tuple[RegisteredModel, ...]:
    """Load a saved model's registry entries and their tree ensembles."""
    entries, nodes = run_concurrently(
        spark,
        lambda: _load(spark, folder, "saved_models"),
        lambda: _load(spark, folder, "saved_trees").to_pandas(),
    )
    return tuple(
        RegisteredModel(
            model_id=entry["model_id"],
            segment_id=entry["segment_id"],
            ensemble=Ensemble(
                entry["family"],
                nodes.loc[nodes.model_id == entry["model_id"], list(Node._fields)],
            ),
            deployed=entry["deployed"],
            forest_r2=entry["forest_r2"],
            boosted_r2=entry["boosted_r2"],
        )
        for entry in entries.sort_by("model_id").to_pylist()
    )


def load_model(spark: SparkSession, folder: str) -> SalesModel:
    """Load a complete saved model, ready for scoring."""
    segments, registry = run_concurrently(
        spark,
        lambda: load_segments(spark, folder),
        lambda: load_registry(spark, folder),
    )
    return SalesModel(segments, registry)


def save_encoding(spark: SparkSession, encoding: Encoding, folder: str) -> None:
    """Write the category slots, imputation values and scaling parameters to a new model folder."""
    categories_df = encoding.categories.table.withColumnRenamed("code", "slot")
    numeric_rows = [(name, *feature) for name, feature in encoding.numbers.items()]
    run_concurrently(
        spark,
        lambda: _write(categories_df, folder, "saved_categories"),
        lambda: _save_table(spark, numeric_rows, folder, "saved_numbers"),
    )


def save_centroids(spark: SparkSession, segments: Segments, folder: str) -> None:
    """Write the segment centroids to a new model folder."""
    _save_table(
        spark,
        [
            (segment_id, centroid.tolist())
            for segment_id, centroid in segments.centres.items()
        ],
        folder,
        "saved_centres",
    )


def save_registry(
    spark: SparkSession, registry: Sequence[RegisteredModel], folder: str
) -> None:
    """Write the registry and each model's trees, partitioning the trees by family and segment."""
    entries, nodes = [], []
    for model in registry:
        model_key = (model.model_id, model.segment_id, model.family)
        partition_path = (
            f"saved_trees.parquet/family={model.family}/segment_id={model.segment_id}"
        )
        entries.append(
            (
                *model_key,
                model.deployed,
                model.forest_r2,
                model.boosted_r2,
                partition_path,
            )
        )
        for node in model.ensemble.nodes.itertuples(index=False):
            nodes.append((model.model_id, *node, model.family, model.segment_id))
    trees_df = create_small_dataframe(
        spark,
        nodes,
        f"{TABLE_SCHEMAS['saved_trees']}, family string, segment_id bigint",
    )
    run_concurrently(
        spark,
        lambda: _save_table(spark, entries, folder, "saved_models"),
        lambda: _write(
            trees_df, folder, "saved_trees", partition_by=["family", "segment_id"]
        ),
    )


class ModelStore:
    """A versioned model store that serves the latest committed version and never exposes partial writes."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = VersionedFolder(spark, path)
        self._loaded: tuple[int, SalesModel] | None = None

    @contextmanager
    def new_model(self) -> Iterator[str]:
        """Yield a folder for a new model version and make it the active version on successful exit.

        A model with no trees, such as one trained on unlabelled history, cannot replace an existing model.
        """
        with self.folder.new_version() as folder:
            yield folder
            if (
                self.folder.exists()
                and read_table(self.spark, folder, "saved_trees").isEmpty()
            ):
                raise ValueError(
                    f"the model in {folder} has no trees, so the earlier one stays in service"
                )

    def publish(self, model: SalesModel) -> str:
        """Save a complete model as the active version and return its folder."""
        with self.new_model() as folder:
            run_concurrently(
                self.spark,
                lambda: save_encoding(self.spark, model.encoding, folder),
                lambda: save_centroids(self.spark, model.segments, folder),
                lambda: save_registry(self.spark, model.registry, folder),
            )
        return folder

    def in_service(self) -> tuple[int, SalesModel]:
        """Return the active version number and model. The model is cached until the version changes."""
        latest = self.folder.latest()
        if self._loaded is None or self._loaded[0] != latest.number:
            self._loaded = latest.number, load_model(self.spark, latest.path)
        return self._loaded


def resolve_model_folder(spark: SparkSession, path: str) -> str:
    """Return the active model's folder if ``path`` is a model store, otherwise ``path`` itself."""
    store = VersionedFolder(spark, path)
    return store.latest().path if store.exists() else path


def _load(spark: SparkSession, folder: str, table_name: str) -> pa.Table:
    return collect_bounded(
        read_table(spark, folder, table_name),
        MAX_ROWS[table_name],
        f"rows in {table_name}",
    )


def _save_table(
    spark: SparkSession, rows: Iterable[Sequence], folder: str, table_name: str
) -> None:
    _write(
        create_small_dataframe(spark, rows, TABLE_SCHEMAS[table_name]),
        folder,
        table_name,
    )


def _write(
    small_df: DataFrame,
    folder: str,
    table_name: str,
    partition_by: list[str] | None = None,
) -> None:
    small_df.coalesce(1).write.parquet(
        table_path(folder, table_name), partitionBy=partition_by
    )
