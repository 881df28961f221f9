"""K-means segmentation of encoded records: cluster assignment, centroid updates and silhouette scoring."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import INPUT_COLUMN_BY_FEATURE, SLOT_COLUMN_BY_FEATURE
from shelfcast.functions.generators import evaluate_once, stack_rows
from shelfcast.functions.literals import array_literal, map_lookup
from shelfcast.operators.encoding import Encoding

# k-means stops after MAX_ITERATIONS, or once no centroid moves by more than TOLERANCE.
MAX_ITERATIONS = 20
TOLERANCE = 1e-4


class SegmentSummary(NamedTuple):
    """A segment's row count, mean vector and sum of squared distances to its centroid."""

    row_count: int
    mean: np.ndarray
    cost: float


@dataclass(frozen=True, eq=False)
class Segments:
    """Centroids keyed by segment ID, each with one coordinate per slot of the encoding."""

    encoding: Encoding
    centres: dict[int, np.ndarray]

    @property
    def ids(self) -> list[int]:
        """The segment IDs in ascending order."""
        return sorted(self.centres)

    @cached_property
    def squared_distances(self) -> Column:
        """An encoded row's squared Euclidean distance to each centroid, in ``ids`` order.

        The cost is independent of vector width. Starting from a vector with all one-hot slots at 0, each of the five
        active slots adds (1 - c)^2 - c^2 = 1 - 2c, where c is the centroid's coordinate for that slot.
        """
        active_slots = [F.col(name) for name in SLOT_COLUMN_BY_FEATURE.values()]
        numeric_by_slot = dict(
            zip(
                self.encoding.number_slots, map(F.col, INPUT_COLUMN_BY_FEATURE.values())
            )
        )
        distances = []
        for centroid in map(self.centres.get, self.ids):
            base_distance = float(
                np.square(np.delete(centroid, list(numeric_by_slot))).sum()
            )
            delta_by_slot = array_literal([*(1 - 2 * centroid).tolist(), 0.0], "double")
            categorical_term = F.abs(
                sum((delta_by_slot[slot] for slot in active_slots), base_distance)
            )
            numeric_terms = (
                F.pow(value - float(centroid[slot]), 2)
                for slot, value in numeric_by_slot.items()
            )
            distances.append(sum(numeric_terms, categorical_term))
        return F.array(*distances).cast("array<double>")

    def assign(self, encoded_df: DataFrame) -> DataFrame:
        """Add the nearest centroid's ``segment_id`` and ``squared_distance``, breaking ties by lowest ID."""
        min_distance = F.array_min(self.squared_distances)
        position = F.array_position(self.squared_distances, min_distance).cast("int")
        assigned_df = encoded_df.withColumns(
            {
                "segment_id": F.element_at(array_literal(self.ids, "bigint"), position),
                "squared_distance": min_distance,
            }
        )
        # Prevent a downstream filter or join on the segment from recomputing the cleaning, encoding and distances.
        return assigned_df.withColumn("segment_id", evaluate_once(F.col("segment_id")))

    def summarise(self, encoded_df: DataFrame) -> dict[int, SegmentSummary]:
        """Return summary statistics for each non-empty segment.

        Rows are pre-aggregated by category combination, and only those aggregates are unpivoted by slot.
        At most one row per segment and slot is collected to the driver.
        """
        numeric_slots = self.encoding.number_slots
        entries = [
            (slot, F.col("rows").cast("double"))
            for slot in SLOT_COLUMN_BY_FEATURE.values()
        ]
        entries += zip(map(F.lit, numeric_slots), INPUT_COLUMN_BY_FEATURE.values())
        totals = (
            self.assign(encoded_df)
            .groupBy("segment_id", *SLOT_COLUMN_BY_FEATURE.values())
            .agg(
                F.count("*").alias("rows"),
                F.sum("squared_distance").alias("cost"),
                *(F.sum(name).alias(name) for name in INPUT_COLUMN_BY_FEATURE.values()),
            )
            .select("segment_id", "rows", "cost", stack_rows(entries, "slot", "value"))
            .groupBy("segment_id", "slot")
            .agg(
                F.sum("value").alias("total"),
                F.sum("rows").alias("rows"),
                F.sum("cost").alias("cost"),
            )
            .collect()
        )
        vector_sums = defaultdict(lambda: np.zeros(self.encoding.width))
        for row in totals:
            vector_sums[row.segment_id][row.slot] = row.total
        # Every record has all numeric features, so the totals of any numeric slot cover the whole segment.
        return {
            row.segment_id: SegmentSummary(
                row.rows, vector_sums[row.segment_id] / row.rows, row.cost
            )
            for row in sorted(totals)
            if row.slot == numeric_slots[0]
        }

    def moved_to(self, centroids: Mapping[int, np.ndarray]) -> Segments:
        """Return a copy with the given centroids updated."""
        return Segments(self.encoding, {**self.centres, **centroids})

    def shifts_from(self, previous: Segments) -> dict[int, float]:
        """Return each centroid's Euclidean distance from its position in ``previous``."""
        return {
            segment_id: float(np.linalg.norm(centroid - previous.centres[segment_id]))
            for segment_id, centroid in self.centres.items()
        }


def lookup_by_segment(values: Mapping[int, object], value_type: str) -> Column:
    """Look up each row's ``segment_id`` in ``values``."""
    return map_lookup("segment_id", values, "bigint", value_type)


class KMeansResult(NamedTuple):
    """The final segments, their row counts in the last iteration, and the number of iterations run."""

    segments: Segments
    row_counts: dict[int, int]
    steps: int


def run_kmeans(
    segments: Segments, encoded_df: DataFrame, max_iterations: int = MAX_ITERATIONS
) -> KMeansResult:
    """Run k-means from the given centroids, which MLlib's ``KMeans`` does not support.

    Centroids of empty segments are left unchanged.
    """
    summaries, iteration = {}, 0
    for iteration in range(1, max_iterations + 1):
        summaries = segments.summarise(encoded_df)
        previous, segments = segments, segments.moved_to(
            {segment_id: summary.mean for segment_id, summary in summaries.items()}
        )
        if all(shift <= TOLERANCE for shift in segments.shifts_from(previous).values()):
            break
    return KMeansResult(
        segments,
        {segment_id: summary.row_count for segment_id, summary in summaries.items()},
        iteration,
    )


class Silhouette(NamedTuple):
    """Mean silhouette scores, from -1 to 1."""

    by_segment: dict[int, float]
    overall: float | None


def silhouette(
    segments: Segments, encoded_df: DataFrame, summaries: Mapping[int, SegmentSummary]
) -> Silhouette:
    """Compute the exact mean silhouette score using squared Euclidean distance.

    The score is undefined with fewer than two non-empty segments. Pairwise distances are not needed: a row's mean
    squared distance to a segment's rows equals its squared distance to their mean plus their variance.
    """
    if len(summaries) < 2:
        return Silhouette({}, None)
    means = Segments(
        segments.encoding,
        {segment_id: summary.mean for segment_id, summary in summaries.items()},
    )
    centroid_shifts = means.shifts_from(segments)

    intra_distances, inter_distances = [], []
    for index, segment_id in enumerate(means.ids):
        size = summaries[segment_id].row_count
        variance = max(
            summaries[segment_id].cost / size - centroid_shifts[segment_id] ** 2, 0.0
        )
        mean_distance = F.get("to_means", index) + variance
        is_member = F.col("segment_id") == segment_id
        # Exclude the row itself from its mean intra-cluster distance.
        intra_distances.append(
            F.when(is_member, F.try_divide(mean_distance * size, F.lit(size - 1)))
        )
        inter_distances.append(F.when(~is_member, mean_distance))

    intra_distance = F.col("own")
    inter_distance = F.col("other")
    score = F.coalesce(
        F.try_divide(
            inter_distance - intra_distance, F.greatest(inter_distance, intra_distance)
        ),
        F.lit(0.0),
    )
    scores = dict(
        segments.assign(encoded_df)
        .select("segment_id", means.squared_distances.alias("to_means"))
        .withColumns(
            {"own": F.coalesce(*intra_distances), "other": F.least(*inter_distances)}
        )
        .groupBy("segment_id")
        .agg(F.avg(score))
        .collect()
    )
    overall = np.average(
        list(scores.values()),
        weights=[summaries[segment_id].row_count for segment_id in scores],
    )
    return Silhouette(scores, float(overall))
