"""Evaluation of the saved model on labelled history: error analysis, feature importance and model selection."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import (
    ENCODED_COLUMNS,
    ID_COLUMNS,
    INPUT_COLUMN_BY_FEATURE,
    FEATURE_COLUMNS,
    LABEL_COLUMN,
    SLOT_COLUMN_BY_FEATURE,
)
from shelfcast.execution import materialize, create_small_dataframe, ensure_parallelism
from shelfcast.functions.literals import array_literal
from shelfcast.functions.statistics import (
    r_squared_from_mse,
    mae,
    r_squared,
    rmse,
    sample_std,
    has_multiple_values,
)
from shelfcast.functions.values import all_not_null
from shelfcast.operators.calibration import compute_calibration_bands
from shelfcast.operators.editing import clean_records, labelled
from shelfcast.operators.ensembles import BOOSTED, FOREST, predict_with_ensembles
from shelfcast.operators.model import SalesModel, select_best_family
from shelfcast.operators.regression import (
    STANDARD_FOREST,
    TreeTrainer,
    segments_won,
    with_estimates,
)
from shelfcast.operators.segments import lookup_by_segment
from shelfcast.operators.splitting import (
    select_test_rows,
    select_train_rows,
    with_train_test_split,
)
from shelfcast.plans.training import model_store
from shelfcast.sources.folders import scratch_space
from shelfcast.sources.models import load_model, load_registry
from shelfcast.sources.tables import read_table

OUTLIER_Z_SCORE = 3
_NO_ABLATION = -1


def evaluate_models(model: SalesModel, history: DataFrame) -> DataFrame:
    """Compute error metrics for every registered model, deployed or not, on its segment's labelled rows in one pass."""
    model_ids_by_segment = {
        segment_id: [entry.model_id for entry in model.models_of(segment_id)]
        for segment_id in model.segments.ids
    }
    ensembles = {entry.model_id: entry.ensemble for entry in model.registry}
    metrics_df = (
        model.segments.assign(model.encoding.encode(clean_records(labelled(history))))
        .withColumn(
            "model_id",
            F.explode(lookup_by_segment(model_ids_by_segment, "array<bigint>")),
        )
        .withColumn(
            "predicted_sales",
            predict_with_ensembles(model.encoding, ensembles, "model_id"),
        )
        .groupBy("model_id")
        .agg(
            F.count("*").alias("row_count"), *_build_error_metrics("rmse", "mae", "r2")
        )
    )
    registry_rows = [
        (entry.model_id, entry.segment_id, entry.family, entry.deployed)
        for entry in model.registry
    ]
    ddl = "model_id bigint, segment_id bigint, family string, deployed boolean"
    return (
        create_small_dataframe(history.sparkSession, registry_rows, ddl)
        .join(metrics_df, "model_id", "left")
        .fillna({"row_count": 0})
    )


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every saved model, deployed or not, on the labelled history of its segment."""
    return evaluate_models(
        load_model(spark, data_dir), read_table(spark, data_dir, "sales_history")
    )


def promote_best_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a model using each segment's best-scoring family on the current labels, and return its registry.

    Each family is represented by its best model. A segment with only one family keeps that family.
    """
    model = load_model(spark, data_dir)
    r2_by_model = dict(
        evaluate_models(model, read_table(spark, data_dir, "sales_history"))
        .select("model_id", "r2")
        .collect()
    )
    promoted_entries = []
    for segment_id in model.segments.ids:
        best_by_family = model.best_of_each_family(segment_id, r2_by_model)
        r2_by_family = {
            family: r2_by_model[entry.model_id]
            for family, entry in best_by_family.items()
        }
        forest_r2 = r2_by_family.get(FOREST)
        boosted_r2 = r2_by_family.get(BOOSTED)
        best_entry = (
            best_by_family.get(select_best_family(forest_r2, boosted_r2))
            or best_by_family[BOOSTED]
        )
        promoted_entries.append(
            replace(
                best_entry, deployed=True, forest_r2=forest_r2, boosted_r2=boosted_r2
            )
        )
    model_dir = model_store(spark, output_dir).publish(
        SalesModel(model.segments, tuple(promoted_entries))
    )

    previously_deployed_ids = {entry.model_id for entry in model.deployed.values()}
    rows = [
        (
            segment_id,
            entry.model_id,
            entry.family,
            entry.forest_r2,
            entry.boosted_r2,
            entry.model_id not in previously_deployed_ids,
        )
        for segment_id, entry in SalesModel(
            model.segments, load_registry(spark, model_dir)
        ).deployed.items()
    ]
    ddl = "segment_id bigint, model_id bigint, family string, forest_r2 double, boosted_r2 double, changed boolean"
    return create_small_dataframe(spark, rows, ddl)


def refit_saved_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a new forest per saved segment, and deploy those that outperform the deployed model on the test set."""
    model = load_model(spark, data_dir)
    history_df = model.encoding.encode(
        clean_records(with_train_test_split(_load_labelled_history(spark, data_dir)))
    )
    with scratch_space(spark):
        trainer = TreeTrainer(
            model.segments.assign(select_train_rows(history_df)), model.encoding
        )
        forests = trainer.fit_segments(STANDARD_FOREST, model.segments.ids)

    predictions_df = with_estimates(
        model.score_encoded(select_test_rows(history_df)),
        model.encoding,
        new_sales=forests,
    )
    comparison_df = materialize(
        predictions_df.select(
            "row_id", "segment_id", LABEL_COLUMN, "predicted_sales", "new_sales"
        )
    )
    improved_segments = segments_won(
        comparison_df, "new_sales", against="predicted_sales"
    )
    model_store(spark, output_dir).publish(
        model.with_new_models(
            {segment_id: forests[segment_id] for segment_id in improved_segments}
        )
    )

    renamed_df = comparison_df.withColumnsRenamed(
        {LABEL_COLUMN: "actual_sales", "predicted_sales": "deployed_sales"}
    )
    return renamed_df.withColumn("use_new", F.col("segment_id").isin(improved_segments))


def outlet_price_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of sales on price for each outlet, as a baseline for the tree models.

    The test error is derived from the test set's means and covariances, so one aggregation both fits and evaluates.
    """
    is_train = F.col("subset") == "train"
    split_df = (
        with_train_test_split(
            clean_records(read_table(spark, data_dir, "sales_history"))
        )
        .filter(all_not_null(["outlet_identifier", "item_mrp", LABEL_COLUMN]))
        .select(
            "outlet_identifier",
            F.when(is_train, F.col("item_mrp")).alias("train_price"),
            F.when(is_train, F.col(LABEL_COLUMN)).alias("train_sales"),
            F.when(~is_train, F.col("item_mrp")).alias("test_price"),
            F.when(~is_train, F.col(LABEL_COLUMN)).alias("test_sales"),
        )
    )
    slope = F.when(
        has_multiple_values("train_price"), F.regr_slope("train_sales", "train_price")
    ).otherwise(0.0)
    intercept = F.avg("train_sales") - slope * F.avg("train_price")
    mean_error = F.avg("test_sales") - intercept - slope * F.avg("test_price")
    error_variance = (
        F.var_pop("test_sales")
        - 2 * slope * F.covar_pop("test_sales", "test_price")
        + slope**2 * F.var_pop("test_price")
    )
    return (
        split_df.groupBy("outlet_identifier")
        .agg(
            F.count("train_sales").alias("train_count"),
            F.count("test_sales").alias("test_count"),
            slope.alias("slope"),
            intercept.alias("intercept"),
            r_squared_from_mse(error_variance + mean_error**2, "test_sales").alias(
                "test_r2"
            ),
        )
        .filter(F.col("train_count") > 0)
    )


def input_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ablate each feature in turn, and report the effect on RMSE and the number of rows that change segment.

    An ablated numeric feature takes its imputation value, and an ablated categorical feature sets no one-hot slot.
    All variants of a row are generated, scored and pre-aggregated within one task.
    """
    model = load_model(spark, data_dir)
    history_df = model.encoding.encode(
        clean_records(
            ensure_parallelism(_load_labelled_history(spark, data_dir), "row_id")
        )
    )
    ablation_values = dict.fromkeys(
        SLOT_COLUMN_BY_FEATURE.values(), model.encoding.blank_slot
    )
    ablation_values.update(
        {
            INPUT_COLUMN_BY_FEATURE[name]: encoder.if_missing
            for name, encoder in model.encoding.numbers.items()
        }
    )
    variants_df = (
        model.segments.assign(history_df)
        .withColumnRenamed("segment_id", "base_segment")
        .withColumn(
            "blanked",
            F.explode(
                array_literal([_NO_ABLATION, *range(len(ENCODED_COLUMNS))], "int")
            ),
        )
        .withColumns(
            {
                name: F.when(
                    F.col("blanked") == index, ablation_values[name]
                ).otherwise(F.col(name))
                for index, name in enumerate(ENCODED_COLUMNS)
            }
        )
    )
    ablation_results = (
        model.score_encoded(variants_df)
        .groupBy("blanked")
        .agg(
            *_build_error_metrics("rmse"),
            F.count_if(F.col("segment_id") != F.col("base_segment")).alias(
                "moved_rows"
            ),
        )
        .collect()
    )
    rmse_by_index = {row.blanked: row.rmse for row in ablation_results}
    reassigned_counts = {row.blanked: row.moved_rows for row in ablation_results}
    base_rmse = rmse_by_index.get(_NO_ABLATION)
    rows = [
        (name, base_rmse, rmse_by_index.get(index), reassigned_counts.get(index, 0))
        for index, name in enumerate(FEATURE_COLUMNS)
    ]
    return create_small_dataframe(
        spark,
        rows,
        "column_name string, base_rmse double, blanked_rmse double, moved_rows bigint",
    )


def errors_by_outlet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the deployed model by outlet and item group to find where it over- or underpredicts."""
    return (
        _backtest(spark, data_dir)
        .groupBy("outlet_identifier", "item_prefix")
        .agg(
            F.count("*").alias("row_count"),
            F.avg(LABEL_COLUMN).alias("mean_actual"),
            F.avg("predicted_sales").alias("mean_predicted"),
            *_build_error_metrics("mae", "rmse", "r2"),
        )
    )


def calibration_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual sales by prediction decile, from lowest to highest."""
    return compute_calibration_bands(
        _backtest(spark, data_dir), bands=10
    ).withColumnRenamed("band", "decile")


def find_sales_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return history rows whose residual has an absolute z-score above ``OUTLIER_Z_SCORE`` within their outlet."""
    backtest_df = _backtest(spark, data_dir).withColumnRenamed(
        LABEL_COLUMN, "actual_sales"
    )
    scored_df = materialize(
        backtest_df.select("row_id", *ID_COLUMNS, "actual_sales", "predicted_sales")
    )
    residual = F.col("actual_sales") - F.col("predicted_sales")
    residual_stats_df = scored_df.groupBy("outlet_identifier").agg(
        F.avg(residual).alias("mean_residual"),
        sample_std(residual).alias("std_residual"),
    )
    # Safe to broadcast: only outlets known to the model are scored, and their count is checked when the model loads.
    return (
        scored_df.join(F.broadcast(residual_stats_df), "outlet_identifier")
        .select(
            *scored_df.columns,
            F.try_divide(residual - F.col("mean_residual"), "std_residual").alias(
                "z_score"
            ),
        )
        .filter(F.abs("z_score") > OUTLIER_Z_SCORE)
    )


def _load_labelled_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled(read_table(spark, data_dir, "sales_history"))


def _backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_model(spark, data_dir).score(_load_labelled_history(spark, data_dir))


def _build_error_metrics(*names: str) -> list[Column]:
    metric_functions = {"rmse": rmse, "mae": mae, "r2": r_squared}
    return [
        metric_functions[name](LABEL_COLUMN, "predicted_sales").alias(name)
        for name in names
    ]
