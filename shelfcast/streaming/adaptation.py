"""Streaming jobs that adapt the model by updating segment centroids and retraining on input drift."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.execution import run_concurrently, create_small_dataframe
from shelfcast.operators.drift import DriftThresholds, DriftStatistics
from shelfcast.operators.editing import clean_records, labelled
from shelfcast.operators.messages import decode
from shelfcast.operators.segments import Segments
from shelfcast.plans.training import model_store, train_model
from shelfcast.sources.folders import fingerprint_files, new_work_path
from shelfcast.sources.models import ModelStore, load_model, load_segments
from shelfcast.sources.stored_tables import StoredTable
from shelfcast.sources.tables import (
    MAX_BATCH_BYTES,
    read_table,
    stream_table,
    table_path,
)
from shelfcast.streaming.jobs import TableJob
from shelfcast.streaming.scoring import LiveModelScoringJob


class MovingSegments(TableJob):
    """Streaming k-means, where each centroid is a weighted mean of its assigned records.

    Each non-empty batch multiplies the existing weights by the decay factor ``memory``. Saved centroids start with
    the weight of ``starting_weight`` records, so a few outliers cannot skew them. The table stores every centroid
    after every batch, and the latest batch is the job's entire state.
    """

    name = "centres"
    ddl = (
        "batch_no bigint, segment_id bigint, centre array<double>, weight double, row_count bigint, "
        "step double, shift double"
    )

    def __init__(
        self,
        spark: SparkSession,
        saved: Segments,
        output_dir: str | None = None,
        memory: float = 0.9,
        starting_weight: float = 1_000.0,
    ) -> None:
        super().__init__(spark, output_dir)
        self.saved = saved
        self.memory = memory
        self.starting_weight = starting_weight
        self.table = StoredTable(spark, self.path, self.ddl)

    def current(self) -> tuple[Segments, dict[int, float]]:
        """Return the current segments and the weight of each centroid."""
        rows = self.table.read_last_write().collect()
        weights = dict.fromkeys(self.saved.ids, self.starting_weight) | {
            row.segment_id: row.weight for row in rows
        }
        return (
            self.saved.moved_to({row.segment_id: np.array(row.centre) for row in rows}),
            weights,
        )

    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        segments, weights = self.current()
        summaries = segments.summarise(
            segments.encoding.encode(clean_records(decode(batch_df)))
        )
        if summaries:
            weights = {key: weight * self.memory for key, weight in weights.items()}
        new_centroids = {}
        row_counts = dict.fromkeys(weights, 0)
        for key, summary in summaries.items():
            row_counts[key] = summary.row_count
            weights[key] += summary.row_count
            new_centroids[key] = (
                segments.centres[key]
                + (summary.mean - segments.centres[key])
                * summary.row_count
                / weights[key]
            )

        updated_segments = segments.moved_to(new_centroids)
        steps = updated_segments.shifts_from(segments)
        shifts = updated_segments.shifts_from(self.saved)
        rows = [
            (
                batch_no,
                key,
                centroid.tolist(),
                weights[key],
                row_counts[key],
                steps[key],
                shifts[key],
            )
            for key, centroid in updated_segments.centres.items()
        ]
        self.table.append(
            create_small_dataframe(self.spark, rows, self.ddl).coalesce(1), batch_no
        )


class DriftCheck(NamedTuple):
    """The drift metrics after one batch and the resulting action."""

    batch_no: int
    model_version: int
    record_count: int
    unknown_share: float
    drifted_input: str | None
    shift: float | None
    action: str
    history_version: int | None
    evidence: dict[str, float]


class DriftRetrainingJob(TableJob):
    """Scores the stream and retrains the active model on the history when drift exceeds the thresholds.

    The table logs one ``DriftCheck`` per batch. The action is 'keep', 'retrain', or 'await_history' if the history
    is unchanged since the last retraining and would yield the same model. Changes are detected by fingerprinting
    the file listing at ``history_path`` (the source of ``read_history``), so label corrections also count.
    """

    name = "drift_checks"
    ddl = (
        "batch_no bigint, model_version bigint, record_count bigint, unknown_share double, drifted_input string, "
        "shift double, action string, history_version bigint, evidence map<string, double>"
    )

    def __init__(
        self,
        spark: SparkSession,
        models: ModelStore,
        history_path: str,
        read_history: Callable[[], DataFrame],
        output_dir: str | None = None,
        limits: DriftThresholds | None = None,
    ) -> None:
        super().__init__(spark, output_dir)
        self.models = models
        self.history_path = history_path
        self.read_history = read_history
        self.limits = limits or DriftThresholds()
        self.scoring = LiveModelScoringJob(
            spark, models, f"{self.output_dir}/with_retraining"
        )
        self.table = StoredTable(spark, self.path, self.ddl)

    def transform(self, stream: DataFrame) -> DataFrame:
        return self.scoring.transform(stream)

    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        last_check = self._last_check()
        # The job may have been interrupted after logging an action but before executing it.
        self._carry_out(last_check)

        model_version, model = self.models.in_service()
        _, batch_stats = run_concurrently(
            self.spark,
            lambda: self.scoring.store(batch_df, batch_no),
            lambda: DriftStatistics.gather(clean_records(batch_df), model.encoding),
        )
        running_stats = batch_stats
        if last_check and last_check.model_version == model_version:
            running_stats = batch_stats.following(
                DriftStatistics(last_check.evidence), self.limits.memory
            )
        drift = running_stats.weigh(self.limits)
        action, history_version = self._decide(
            drift.exceeds_limits, last_check.history_version if last_check else None
        )

        check = DriftCheck(
            batch_no=batch_no,
            model_version=model_version,
            record_count=int(batch_stats.records),
            unknown_share=drift.unknown_share,
            drifted_input=drift.drifted_input,
            shift=drift.shift,
            action=action,
            history_version=history_version,
            evidence=running_stats.sums,
        )
        self.table.append(
            create_small_dataframe(self.spark, [check], self.ddl).coalesce(1), batch_no
        )
        self._carry_out(check)

    def result(self) -> DataFrame:
        """Return the drift check log with the count and sum of the predictions written for each batch."""
        prediction_totals = (
            self.scoring.result()
            .groupBy("batch_no")
            .agg(
                F.count("*").alias("scored_count"),
                F.sum("predicted_sales").alias("predicted_total"),
            )
        )
        checks = self.table.read().drop("history_version", "evidence")
        return checks.join(prediction_totals, "batch_no", "left").fillna(
            {"scored_count": 0}
        )

    def _last_check(self) -> DriftCheck | None:
        row = self.table.read_last_write().first()
        return DriftCheck(*row) if row else None

    def _decide(
        self, has_drift: bool, last_history_version: int | None
    ) -> tuple[str, int | None]:
        """Return the action and the history version to record as already processed."""
        if not has_drift:
            return "keep", last_history_version
        history_version = fingerprint_files(self.spark, self.history_path)
        has_new_data = (
            history_version != last_history_version
            and not labelled(self.read_history()).isEmpty()
        )
        return "retrain" if has_new_data else "await_history", history_version

    def _carry_out(self, check: DriftCheck | None) -> None:
        if (
            check
            and check.action == "retrain"
            and self.models.folder.latest().number == check.model_version
        ):
            train_model(self.read_history(), self.models)


def stream_update_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Run streaming k-means on the topic's messages, starting from the saved centroids, and return their history.

    Each row covers one batch and segment: the ``centre``, its ``weight``, the assigned ``row_count``, the distance
    moved in that batch (``step``), and the distance from the saved centroid (``shift``).
    """
    job = MovingSegments(spark, load_segments(spark, data_dir), output_dir)
    return job.catch_up(stream_table(spark, data_dir, "topic_messages", batch_bytes))


def retrain_on_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Score the topic's messages, starting with the saved model and retraining when drift is detected.

    Returns one row per batch with the ``model_version`` used, drift metrics, ``action`` and total predicted sales.
    """
    output_dir = output_dir or new_work_path(spark, "retraining")
    models = model_store(spark, output_dir)
    if not models.folder.exists():
        models.publish(load_model(spark, data_dir))
    history_path = table_path(data_dir, "sales_history")
    job = DriftRetrainingJob(
        spark,
        models,
        history_path,
        lambda: read_table(spark, data_dir, "sales_history"),
        output_dir,
    )
    return job.catch_up(stream_table(spark, data_dir, "topic_messages", batch_bytes))
