"""Tests for k-means, silhouette scores and centroid refinement against brute-force results on dense vectors."""

import random

import numpy as np
import pytest
from shelfcast.plans import segments
from shelfcast.sources.models import load_segments
from shelfcast.sources.versions import VersionedFolder
from tests import brute_force, made_up
from tests.support import to_pandas, collect_sorted


def saved_centres(spark, output_dir):
    saved_segments = load_segments(
        spark, VersionedFolder(spark, f"{output_dir}/segments").latest().path
    )
    return np.stack(
        [saved_segments.centres[segment_id] for segment_id in saved_segments.ids]
    )


def assert_is_kmeans_result(result, vectors):
    """Assert that segments are non-empty, row counts match the centroids, and another iteration cuts cost by at most 1%."""
    centroids = np.stack(result.centre.tolist())
    assert result.segment.tolist() == list(range(len(centroids)))
    assert (
        result.row_count.tolist()
        == np.bincount(brute_force.find_nearest_centroids(vectors, centroids)).tolist()
    )
    assert result.row_count.min() > 0
    cost, next_cost = (
        brute_force.squared_distances(vectors, candidate_centroids).min(axis=1).sum()
        for candidate_centroids in (
            centroids,
            brute_force.update_centroids(vectors, centroids),
        )
    )
    assert next_cost >= 0.99 * cost
    return centroids, cost


def test_fits_and_saves_two_segments(spark, sample, output):
    result = to_pandas(segments.fit_segments(spark, sample, output))
    centroids, cost = assert_is_kmeans_result(
        result, brute_force.load_train_vectors(sample)
    )
    assert len(centroids) == 2
    assert result.cost.sum() == pytest.approx(cost)
    np.testing.assert_array_equal(saved_centres(spark, output), centroids)


def test_selects_and_saves_k_with_best_silhouette(spark, awkward, output):
    result = to_pandas(segments.choose_segment_count(spark, awkward, output))
    vectors = brute_force.load_train_vectors(awkward)
    assert result.k.tolist() == [2, 2, 3, 3, 3, 4, 4, 4, 4]
    for _, candidate in result.groupby("k"):
        centroids, _ = assert_is_kmeans_result(candidate, vectors)
        expected = brute_force.silhouette_scores(
            vectors, brute_force.find_nearest_centroids(vectors, centroids)
        ).mean()
        np.testing.assert_allclose(candidate.silhouette, expected)
    assert (
        result.chosen.tolist()
        == (result.silhouette == result.silhouette.max()).tolist()
    )
    np.testing.assert_array_equal(
        saved_centres(spark, output), np.stack(result[result.chosen].centre.tolist())
    )


def test_segment_count_is_capped_only_by_distinct_vector_count(spark, tmp_path):
    common_record, *rare_records = made_up.make_history(
        random.Random(4), 3, odd_share=0
    )
    rows = [
        record | {"row_id": row_id}
        for row_id, record in enumerate([common_record] * 300 + rare_records * 4)
    ]
    result_df = segments.choose_segment_count(
        spark, made_up.write_tables(tmp_path, sales_history=rows)
    )
    assert collect_sorted(result_df.groupBy("k").count()) == [(2, 2), (3, 3), (4, 3)]


def test_silhouette_matches_brute_force(spark, awkward):
    vectors = brute_force.encode_with_saved_model("sales_history", awkward)
    segment_ids, centroids = brute_force.saved_centres(awkward)
    labels = brute_force.find_nearest_centroids(vectors, centroids)
    scores = brute_force.silhouette_scores(vectors, labels)

    expected = [
        (segment_ids[i], (labels == i).sum(), scores[labels == i].mean(), scores.mean())
        for i in np.unique(labels)
    ]
    np.testing.assert_allclose(
        collect_sorted(segments.compute_segment_silhouette(spark, awkward)), expected
    )


def test_refine_centroids_matches_standard_kmeans_iterations(spark, awkward):
    vectors = brute_force.encode_with_saved_model("sales_history", awkward)
    segment_ids, initial_centroids = brute_force.saved_centres(awkward)
    centroids = initial_centroids
    for iteration in range(1, 21):
        previous_centroids = centroids
        centroids = brute_force.update_centroids(vectors, centroids)
        if np.linalg.norm(centroids - previous_centroids, axis=1).max() <= 1e-4:
            break

    result = to_pandas(segments.refine_centroids(spark, awkward))
    np.testing.assert_allclose(
        result.pivot(index="segment_id", columns="slot", values="coordinate"),
        centroids,
        atol=1e-9,
    )
    by_segment = result.groupby("segment_id").first()
    row_counts = np.bincount(
        brute_force.find_nearest_centroids(vectors, previous_centroids),
        minlength=len(segment_ids),
    )
    assert by_segment.row_count.tolist() == row_counts.tolist()
    np.testing.assert_allclose(
        by_segment["shift"], np.linalg.norm(centroids - initial_centroids, axis=1)
    )
    assert set(result["rounds"]) == {iteration}


def test_empty_input_fits_no_segments_and_leaves_centroids_unchanged(spark, empty):
    assert segments.choose_segment_count(spark, empty).isEmpty()
    assert set(
        collect_sorted(
            segments.refine_centroids(spark, empty), "row_count", "rounds", "shift"
        )
    ) == {(0, 1, 0.0)}


def test_assign_segments_partitions_output_by_segment_id(spark, awkward, output):
    assigned_df = segments.assign_segments(spark, awkward, output)
    version_dir = VersionedFolder(spark, f"{output}/assigned_records").latest().path
    staged_ids = collect_sorted(
        spark.read.parquet(f"{version_dir}/segment_id=11"), "staged_id"
    )
    assert staged_ids and staged_ids == collect_sorted(
        assigned_df.where("segment_id = 11"), "staged_id"
    )
