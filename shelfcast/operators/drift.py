"""Data drift detection between incoming records and a model's training data."""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import SCALED_COLUMNS, SLOT_COLUMN_BY_FEATURE
from shelfcast.functions.values import any_of
from shelfcast.operators.encoding import Encoding

# Z-scores are clipped to this magnitude so that a few outliers cannot dominate the mean.
MAX_DEVIATIONS = 4.0


@dataclass(frozen=True)
class DriftThresholds:
    """Thresholds for flagging a model as stale.

    Drift requires at least ``min_records`` records, and either an unknown-category rate above ``unknown_share``
    or a numeric feature whose mean has shifted by more than ``shift`` standard deviations. ``memory`` is the
    exponential decay factor applied to the previous statistics on each batch.
    """

    unknown_share: float = 0.02
    shift: float = 0.25
    min_records: int = 100
    memory: float = 0.8


class DriftResult(NamedTuple):
    """Result of a drift check. ``shift`` is the mean shift of ``drifted_input``, the most drifted numeric feature."""

    unknown_share: float
    drifted_input: str | None
    shift: float | None
    exceeds_limits: bool


@dataclass(frozen=True)
class DriftStatistics:
    """Running sums over one model's input records, which can be merged across batches."""

    sums: dict[str, float] = field(default_factory=dict)

    @classmethod
    def gather(cls, df: DataFrame, encoding: Encoding) -> DriftStatistics:
        """Compute drift statistics for a batch. Null categories are not drift, since retraining cannot fix them."""
        has_unknown = any_of(
            F.isnotnull(name) & F.isnull(slot)
            for name, slot in SLOT_COLUMN_BY_FEATURE.items()
        )
        scaled_columns = [
            name
            for name, stats in encoding.numbers.items()
            if stats.is_scaled and stats.std_value
        ]

        def compute_clipped_z_score(name: str) -> Column:
            z_score = (
                F.col(name) - encoding.numbers[name].mean_value
            ) / encoding.numbers[name].std_value
            return F.signum(z_score) * F.least(F.abs(z_score), F.lit(MAX_DEVIATIONS))

        sums = encoding.categories.attach(df).agg(
            F.count("*").alias("records"),
            F.count_if(has_unknown).alias("unknown"),
            *(F.count(name).alias(f"{name}_count") for name in scaled_columns),
            *(
                F.sum(compute_clipped_z_score(name)).alias(f"{name}_deviations")
                for name in scaled_columns
            ),
        )
        return cls(
            {name: float(value or 0) for name, value in sums.first().asDict().items()}
        )

    @property
    def records(self) -> float:
        """The effective record count after decay."""
        return self.sums["records"]

    def following(self, previous: DriftStatistics, memory: float) -> DriftStatistics:
        """Merge these statistics with ``previous``, weighting the latter by the decay factor ``memory``."""
        return DriftStatistics(
            {
                name: value + memory * previous.sums.get(name, 0.0)
                for name, value in self.sums.items()
            }
        )

    def weigh(self, thresholds: DriftThresholds) -> DriftResult:
        """Evaluate the statistics against the drift thresholds."""
        unknown_share = self.sums["unknown"] / self.records if self.records else 0.0
        shifts = {}
        for name in SCALED_COLUMNS:
            count = self.sums.get(f"{name}_count", 0)
            if count >= max(thresholds.min_records, 1):
                shifts[name] = self.sums[f"{name}_deviations"] / count
        most_drifted = max(shifts, key=lambda name: abs(shifts[name]), default=None)

        unknown_share_exceeded = (
            self.records >= thresholds.min_records
            and unknown_share > thresholds.unknown_share
        )
        shift_exceeded = (
            most_drifted is not None and abs(shifts[most_drifted]) > thresholds.shift
        )
        return DriftResult(
            unknown_share,
            most_drifted,
            shifts.get(most_drifted),
            unknown_share_exceeded or shift_exceeded,
        )
