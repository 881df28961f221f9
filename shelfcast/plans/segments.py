"""Segmentation jobs: fit k-means segments on the sales history, and apply and evaluate saved segments."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import ENCODED_COLUMNS, ID_COLUMNS, LABEL_COLUMN
from shelfcast.execution import cached, create_small_dataframe
from shelfcast.operators.clustering import (
    best_segment_count,
    fit_kmeans,
    try_segment_counts,
)
from shelfcast.operators.editing import clean_records
from shelfcast.operators.ranking import top_per_group
from shelfcast.operators.segments import Segments, run_kmeans, silhouette
from shelfcast.plans.features import prepare_history
from shelfcast.sources.folders import new_work_path
from shelfcast.sources.models import load_segments, save_centroids
from shelfcast.sources.stored_tables import store
from shelfcast.sources.tables import read_table
from shelfcast.sources.versions import VersionedFolder

OUTLIERS_PER_SEGMENT = 20
_PROFILE_MEANS = {
    "mean_mrp": "item_mrp",
    "mean_age": "outlet_age",
    "mean_sales": LABEL_COLUMN,
}


def fit_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 2
) -> DataFrame:
    """Fit ``k`` segments on the training set and save the centroids with their feature encoding."""
    with _get_segment_store(spark, output_dir).new_version() as folder:
        history = prepare_history(read_table(spark, data_dir, "sales_history"), folder)
        with history.cached_train_vectors() as vectors_df:
            segments, summaries, _ = fit_kmeans(vectors_df, history.encoding, k)
        save_centroids(spark, segments, folder)
    rows = [
        (
            segment_id,
            segments.centres[segment_id].tolist(),
            summary.row_count,
            summary.cost,
        )
        for segment_id, summary in summaries.items()
    ]
    return create_small_dataframe(
        spark, rows, "segment int, centre array<double>, row_count bigint, cost double"
    )


def choose_segment_count(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit k-means for k = 2, 3 and 4, and save the centroids with the best silhouette score."""
    with _get_segment_store(spark, output_dir).new_version() as folder:
        history = prepare_history(read_table(spark, data_dir, "sales_history"), folder)
        with history.cached_train_vectors() as vectors_df:
            candidates = try_segment_counts(vectors_df, history.encoding)
        best_k = best_segment_count(candidates)
        save_centroids(spark, candidates[best_k].segments, folder)
    rows = [
        (
            k,
            segment_id,
            candidate.segments.centres[segment_id].tolist(),
            summary.row_count,
            candidate.silhouette,
            k == best_k,
        )
        for k, candidate in candidates.items()
        for segment_id, summary in candidate.summaries.items()
    ]
    ddl = "k int, segment int, centre array<double>, row_count bigint, silhouette double, chosen boolean"
    return create_small_dataframe(spark, rows, ddl)


def assign_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each staged record to its nearest saved segment and write the result partitioned by segment."""
    path = f"{output_dir or new_work_path(spark, 'segments')}/assigned_records"
    return store(_assign_staged_rows(spark, data_dir), path, ["segment_id"])


def segment_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged records farthest from their segment's centroid; their predictions are the least reliable."""
    order_by = [F.round("squared_distance", 6).desc(), "staged_id"]
    outliers_df = top_per_group(
        _assign_staged_rows(spark, data_dir),
        "segment_id",
        order_by,
        OUTLIERS_PER_SEGMENT,
    )
    return outliers_df.select(
        "segment_id", "place", "staged_id", *ID_COLUMNS, "squared_distance"
    )


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each saved segment: row, item and outlet counts, mean price, age and sales, and top outlet type.

    One pass pre-aggregates the history by item, outlet and outlet type; these subtotals are rolled up per segment.
    """
    segments, encoded_df = _encode_table(spark, data_dir, "sales_history")
    dimensions = [*ID_COLUMNS, "outlet_type"]
    subtotals_df = (
        segments.assign(encoded_df)
        .groupingSets(
            [["segment_id", dimension] for dimension in dimensions],
            "segment_id",
            *dimensions,
        )
        .agg(
            F.count("*").alias("member_rows"),
            *(F.sum(name).alias(f"{name}_sum") for name in _PROFILE_MEANS.values()),
            *(F.count(name).alias(f"{name}_count") for name in _PROFILE_MEANS.values()),
        )
    )
    # All three dimensions are non-null in encoded rows, so the outlet type subtotals count every row exactly once.
    is_outlet_type_subtotal = F.isnotnull("outlet_type")

    def sum_subtotals(name: str) -> Column:
        return F.sum(F.when(is_outlet_type_subtotal, F.col(name)))

    frequency_sort_key = F.when(
        is_outlet_type_subtotal, F.struct(-F.col("member_rows"), "outlet_type")
    )
    profiles_df = subtotals_df.groupBy("segment_id").agg(
        sum_subtotals("member_rows").alias("row_count"),
        F.count("item_identifier").alias("item_count"),
        F.count("outlet_identifier").alias("outlet_count"),
        *(
            F.try_divide(
                sum_subtotals(f"{name}_sum"), sum_subtotals(f"{name}_count")
            ).alias(alias)
            for alias, name in _PROFILE_MEANS.items()
        ),
        F.min_by("outlet_type", frequency_sort_key).alias("main_outlet_type"),
    )
    segment_ids_df = create_small_dataframe(
        spark, [(segment_id,) for segment_id in segments.ids], "segment_id bigint"
    )
    return segment_ids_df.join(profiles_df, "segment_id", "left").fillna(
        0, ["row_count", "item_count", "outlet_count"]
    )


def compute_segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact silhouette scores for the saved segments in two passes over the sales history."""
    segments, encoded_df = _encode_table(spark, data_dir, "sales_history")
    summaries = segments.summarise(encoded_df)
    scores = silhouette(segments, encoded_df, summaries)
    rows = [
        (
            segment_id,
            summary.row_count,
            scores.by_segment.get(segment_id),
            scores.overall,
        )
        for segment_id, summary in summaries.items()
    ]
    return create_small_dataframe(
        spark,
        rows,
        "segment_id bigint, row_count bigint, silhouette double, overall_silhouette double",
    )


def refine_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start k-means on the current history from the saved centroids; return one row per centroid and slot."""
    saved_segments, encoded_df = _encode_table(spark, data_dir, "sales_history")
    with cached(encoded_df.select(*ENCODED_COLUMNS)) as vectors_df:
        refined_segments, row_counts, iterations = run_kmeans(
            saved_segments, vectors_df
        )
    shifts = refined_segments.shifts_from(saved_segments)
    rows = [
        (
            segment_id,
            slot,
            coordinate,
            row_counts.get(segment_id, 0),
            shifts[segment_id],
            iterations,
        )
        for segment_id, centroid in refined_segments.centres.items()
        for slot, coordinate in enumerate(centroid.tolist())
    ]
    ddl = "segment_id bigint, slot int, coordinate double, row_count bigint, shift double, rounds int"
    return create_small_dataframe(spark, rows, ddl)


def _encode_table(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[Segments, DataFrame]:
    segments = load_segments(spark, data_dir)
    return segments, segments.encoding.encode(
        clean_records(read_table(spark, data_dir, table))
    )


def _assign_staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    segments, encoded_df = _encode_table(spark, data_dir, "staged_rows")
    return segments.assign(encoded_df).select(
        "staged_id", *ID_COLUMNS, "segment_id", "squared_distance"
    )


def _get_segment_store(spark: SparkSession, output_dir: str | None) -> VersionedFolder:
    return VersionedFolder(
        spark, f"{output_dir or new_work_path(spark, 'segments')}/segments"
    )
