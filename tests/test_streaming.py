"""Tests that streaming results are independent of micro-batch boundaries, failures and restarts."""

import random
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import MagicMock, call

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from shelfcast.columns import PREDICTION_COLUMNS
from shelfcast.execution import create_small_dataframe
from shelfcast.operators.drift import DriftThresholds, DriftStatistics
from shelfcast.operators.editing import clean_records
from shelfcast.operators.messages import decode, to_messages
from shelfcast.plans import scoring_sql as batch_sql
from shelfcast.schema import RECORD_SCHEMA
from shelfcast.sources.models import (
    ModelStore,
    load_categories,
    load_model,
    load_numbers,
)
from shelfcast.sources.tables import read_table, stream_table, table_path
from shelfcast.streaming import (
    adaptation,
    arrivals,
    arrivals_sql,
    monitoring_sql,
    scoring,
    scoring_sql,
    serving_sql,
)
from shelfcast.streaming.arrivals import FileIngestionJob
from shelfcast.streaming.matching import match_estimates_to_sales
from shelfcast.streaming.matching_sql import MATCHED_SALES
from shelfcast.streaming.monitoring import HourlyOutcomes, InputDrift, UnknownCategories
from shelfcast.streaming.scoring import (
    DeadLetters,
    LiveModelScoringJob,
    MessageScoring,
    publish_lines,
)
from shelfcast.streaming.serving import LatestEstimates, OutletDailyTotals
from shelfcast.streaming.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
)
from tests import brute_force, made_up
from tests.made_up import HEADER, LINE, START
from tests.support import Stopped, assert_matches_sql, to_pandas, collect_sorted

CONSUMERS = {
    MessageScoring: (load_model, scoring_sql.MESSAGE_PREDICTIONS),
    DeadLetters: (load_categories, scoring_sql.DEAD_LETTERS),
    HourlyOutcomes: (load_categories, monitoring_sql.HOURLY_OUTCOMES),
    UnknownCategories: (load_categories, monitoring_sql.UNKNOWN_CATEGORIES),
    InputDrift: (load_numbers, monitoring_sql.WEEKLY_DRIFT),
    LatestEstimates: (load_model, serving_sql.LATEST_PREDICTIONS),
    OutletDailyTotals: (load_model, serving_sql.DAILY_TOTALS),
}


@pytest.fixture
def topic(tmp_path):
    return FolderTopic(str(tmp_path / "topic"))


@pytest.fixture
def deliveries(spark, awkward):
    """Split the edge-case messages into three batches, each with early and late messages and cross-batch retries."""
    messages_df = read_table(spark, awkward, "topic_messages")
    return [
        messages_df.where(F.col("msg_partition") == partition) for partition in range(3)
    ]


def send_lines(spark, topic, lines):
    topic.publish(
        to_messages(
            create_small_dataframe(
                spark, [(line,) for line in lines], "line_text string"
            ).coalesce(1)
        )
    )


def drop_last_commit(job):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(job.output_dir, "checkpoints", job.name, "commits")
    last_batch_no = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_no), f".{last_batch_no}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def make_retraining_job(spark, model, data_dir, thresholds):
    store = ModelStore(spark, f"{data_dir}/models")
    history_path = table_path(data_dir, "sales_history")
    store.publish(model)
    return adaptation.DriftRetrainingJob(
        spark,
        store,
        history_path,
        lambda: spark.read.parquet(history_path),
        limits=thresholds,
    )


def stop(*_):
    raise Stopped


@pytest.mark.parametrize("consumer", CONSUMERS, ids=lambda consumer: consumer.name)
def test_results_are_unaffected_by_batching_restarts_and_replay(
    spark, awkward, deliveries, topic, output, consumer
):
    load_artifact, expected_sql = CONSUMERS[consumer]
    artifact = load_artifact(spark, awkward)
    for batch_no, messages_df in enumerate(deliveries):
        topic.append(messages_df)
        job = consumer(spark, artifact, output)
        result_df = job.catch_up(topic.stream(spark))
        if batch_no == 1:
            drop_last_commit(job)
    assert_matches_sql(result_df, expected_sql, awkward)


def test_backlog_is_processed_in_bounded_batches(spark, awkward, deliveries, tmp_path):
    topic = open_topic(table_path(tmp_path, "topic_messages"), batch_size=1)
    for messages_df in deliveries:
        topic.append(messages_df)
    for stream_df in (
        topic.stream(spark),
        stream_table(spark, tmp_path, "topic_messages", batch_bytes=1),
    ):
        job = DeadLetters(spark, load_categories(spark, awkward))
        query = job.start(stream_df)
        query.awaitTermination()
        assert query.lastProgress.batchId == len(deliveries) - 1
        assert_matches_sql(job.result(), scoring_sql.DEAD_LETTERS, awkward)


def test_consumer_processes_messages_published_while_stopped(
    spark, awkward, model, topic, output
):
    job = MessageScoring(spark, model, output)
    assert job.catch_up(topic.stream(spark)).isEmpty()
    send_lines(spark, topic, [HEADER, "", "nothing to score"])
    assert job.catch_up(topic.stream(spark)).isEmpty()

    lines_df = read_table(spark, awkward, "upload_lines")
    for condition in ("file_id < 10", "file_id >= 10"):
        publish_lines(lines_df.where(condition), topic)
    predictions_df = job.catch_up(topic.stream(spark))

    assert_matches_sql(
        predictions_df.select(*PREDICTION_COLUMNS),
        scoring_sql.PUBLISHED_LINE_PREDICTIONS,
        awkward,
    )
    partition_offsets = collect_sorted(topic.read(spark), "msg_partition", "msg_offset")
    assert len(set(partition_offsets)) == len(partition_offsets) == lines_df.count() + 3


def test_files_are_processed_exactly_once_after_mid_batch_failure(
    spark, awkward, tmp_path, output, monkeypatch
):
    files_df = read_table(spark, awkward, "upload_files")
    notifications_dir = str(tmp_path / "notices")
    job = FileIngestionJob(
        spark, lambda: read_table(spark, awkward, "upload_lines"), output
    )
    files_df.where("file_id % 2 = 0").write.parquet(notifications_dir)
    stream_df = spark.readStream.schema(files_df.schema).parquet(notifications_dir)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(job.quarantine, "add", stop)
        job.catch_up(stream_df)

    monkeypatch.setattr(arrivals, "MAX_BROADCAST_IDS", 0)
    files_df.where("file_id % 2 = 1").write.parquet(notifications_dir, mode="append")
    assert_matches_sql(job.catch_up(stream_df), arrivals_sql.PROCESSED_FILES, awkward)


def test_running_stream_loads_new_model_on_next_batch(
    spark, model, deliveries, topic, output
):
    store = ModelStore(spark, f"{output}/models")
    job = LiveModelScoringJob(spark, store, output)
    query = job.start(topic.stream(spark), every="100 milliseconds")
    expected = []
    try:
        for version, active_model in enumerate(
            [model, model.deploying({5, 8, 3, 1, 2})]
        ):
            store.publish(active_model)
            topic.append(deliveries[version])
            # The first call can return after a trigger that listed the topic just before the new file appeared.
            query.processAllAvailable()
            query.processAllAvailable()
            scored_df = active_model.score(decode(deliveries[version]))
            for offset, segment_id, sales in collect_sorted(
                scored_df, "msg_offset", "segment_id", "predicted_sales"
            ):
                expected.append(
                    (
                        version,
                        version,
                        offset,
                        active_model.deployed[segment_id].model_id,
                        sales,
                    )
                )
    finally:
        query.stop()
    assert (
        collect_sorted(
            job.result(),
            "batch_no",
            "model_version",
            "msg_offset",
            "model_id",
            "predicted_sales",
        )
        == expected
    )


def test_centroids_update_to_exponentially_weighted_mean(
    spark, awkward, model, deliveries, topic, output
):
    segment_ids, centroids = brute_force.saved_centres(awkward)
    weights = np.full(len(segment_ids), 20.0)
    for partition, messages_df in enumerate(deliveries):
        topic.append(messages_df)
        job = adaptation.MovingSegments(
            spark, model.segments, output, memory=0.5, starting_weight=20.0
        )
        job.catch_up(topic.stream(spark))
        drop_last_commit(job)

        vectors = brute_force.encode_with_saved_model(
            f"(FROM {batch_sql.decode_records_sql()} WHERE msg_partition = {partition})",
            awkward,
        )
        assignments = np.eye(len(segment_ids))[
            brute_force.find_nearest_centroids(vectors, centroids)
        ]
        weighted_sums = 0.5 * weights[:, None] * centroids + assignments.T @ vectors
        weights = 0.5 * weights + assignments.sum(axis=0)
        centroids = weighted_sums / weights[:, None]

    actual_segments, actual_weights = job.current()
    np.testing.assert_allclose(
        [actual_segments.centres[key] for key in segment_ids], centroids, atol=1e-9
    )
    np.testing.assert_allclose([actual_weights[key] for key in segment_ids], weights)


@pytest.fixture
def growing(spark, awkward, tmp_path):
    """Copy the edge-case dataset with empty message and report tables, and return a function that appends to them."""
    data_dir = tmp_path / "growing"
    streaming_tables = ("topic_messages", "sales_reports")
    data_dir.mkdir()
    for file in Path(awkward).iterdir():
        if file.stem in streaming_tables:
            (data_dir / file.name).mkdir()
        else:
            (data_dir / file.name).write_bytes(file.read_bytes())

    def append_rows(name, condition):
        read_table(spark, awkward, name).where(condition).write.parquet(
            table_path(data_dir, name), mode="append"
        )
        return str(data_dir)

    return append_rows


def test_centroid_updates_resume_from_checkpoint(spark, awkward, growing, output):
    for condition in ("msg_partition = 0", "msg_partition > 0"):
        updates_pdf = to_pandas(
            adaptation.stream_update_segments(
                spark, growing("topic_messages", condition), output
            )
        )
    assert set(updates_pdf.batch_no) == {0, 1}
    assert updates_pdf.row_count.sum() == len(
        brute_force.encode_with_saved_model(batch_sql.decode_records_sql(), awkward)
    )


def test_drift_checks_resume_with_retrained_model(spark, awkward, growing, output):
    for condition in ("msg_partition < 2", "msg_partition = 2"):
        checks_df = adaptation.retrain_on_drift(
            spark, growing("topic_messages", condition), output
        )
    assert collect_sorted(checks_df, "batch_no", "model_version") == [(0, 0), (1, 1)]
    assert (
        to_pandas(checks_df).record_count.sum()
        == decode(read_table(spark, awkward, "topic_messages")).count()
    )


def test_sales_join_to_predictions_regardless_of_arrival_order(
    spark, awkward, growing, output
):
    batches = [
        ("sales_reports", "report_id % 2 = 0"),
        ("topic_messages", "msg_partition = 1"),
    ]
    batches += [
        ("sales_reports", "report_id % 2 = 1"),
        ("topic_messages", "msg_partition != 1"),
    ]
    for table_name, condition in batches:
        matches_df = match_estimates_to_sales(
            spark, growing(table_name, condition), output
        )
        if (table_name, condition) == batches[1]:
            drop_last_commit(SimpleNamespace(output_dir=output, name="matches"))
    assert_matches_sql(matches_df, MATCHED_SALES, awkward)


def test_rerun_publishes_only_new_files(spark, awkward, tmp_path, output):
    initial_lines = [
        line
        for line in made_up.make_edge_case_tables()["upload_lines"]
        if line["file_id"] < 10
    ]
    for data_dir in (
        made_up.write_tables(tmp_path, upload_lines=initial_lines),
        awkward,
        awkward,
    ):
        predictions_df = scoring.publish_and_score_files(spark, data_dir, output)
    assert_matches_sql(predictions_df, scoring_sql.PUBLISHED_LINE_PREDICTIONS, awkward)


def test_daily_totals_use_rocksdb_state_store_without_changing_session_config(
    spark, awkward, model
):
    query = OutletDailyTotals(spark, model).start(
        stream_table(spark, awkward, "topic_messages")
    )
    query.awaitTermination()
    assert any(
        "rocksdb" in name for name in query.lastProgress.stateOperators[0].customMetrics
    )
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_ingestion_batch_reads_each_line_once(spark, awkward):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    lines_df = read_table(spark, awkward, "upload_lines")
    job = FileIngestionJob(
        spark, lambda: lines_df.mapInArrow(count_rows, lines_df.schema)
    )
    job.catch_up(stream_table(spark, awkward, "upload_files"))
    assert rows_read.value == lines_df.count()


def test_rare_weight_outliers_do_not_trigger_drift(spark, model):
    weights = [1999.0] * 6 + [None] * 20 + [7.0, 13.0] * 637
    other_fields = (
        "Low Fat",
        0.1,
        "",
        150.0,
        "OUT1",
        2000,
        None,
        None,
        "Grocery Store",
    )
    records_df = create_small_dataframe(
        spark,
        [("FDA01", weight, *other_fields) for weight in weights],
        RECORD_SCHEMA.ddl,
    )
    drift = DriftStatistics.gather(clean_records(records_df), model.encoding).weigh(
        DriftThresholds()
    )
    assert drift == (0.0, "item_weight", pytest.approx(6 * 4 / 1_280), False)


def test_price_drift_retrains_once_and_again_after_label_correction(
    spark, model, topic, tmp_path, monkeypatch
):
    history = made_up.make_history(random.Random(7), 20, odd_share=0)
    data_dir = made_up.write_tables(tmp_path, sales_history=history)
    job = make_retraining_job(spark, model, data_dir, DriftThresholds(min_records=5))
    monkeypatch.setattr(
        adaptation, "train_model", lambda _, store: store.publish(model)
    )
    for batch_no in range(3):
        if batch_no == 2:
            made_up.write_tables(
                tmp_path,
                sales_history=[row | {"item_outlet_sales": 1.0} for row in history],
            )
        send_lines(spark, topic, [LINE.replace("120.5", "300")] * 5)
        checks_df = job.catch_up(topic.stream(spark))
    assert collect_sorted(checks_df, "batch_no", "action") == [
        (0, "retrain"),
        (1, "await_history"),
        (2, "retrain"),
    ]
    assert set(to_pandas(checks_df).drifted_input) == {"item_mrp"}


def test_drift_requires_min_records_and_decays_old_statistics(spark, model):
    def compute_stats(price, count):
        record = (
            "FDA01",
            10.0,
            "Low Fat",
            0.1,
            "",
            price,
            "OUT1",
            2000,
            None,
            None,
            "Grocery Store",
        )
        return DriftStatistics.gather(
            clean_records(
                create_small_dataframe(spark, [record] * count, RECORD_SCHEMA.ddl)
            ),
            model.encoding,
        )

    thresholds = DriftThresholds(shift=0.25, min_records=10)
    high_price_stats = compute_stats(210.0, 6)
    baseline_stats = compute_stats(150.0, 12)
    assert not high_price_stats.weigh(thresholds).exceeds_limits
    accumulated_stats = high_price_stats.following(high_price_stats, memory=1.0)
    assert accumulated_stats.weigh(thresholds) == (0.0, "item_mrp", 1.0, True)
    assert (
        baseline_stats.following(accumulated_stats, memory=1.0)
        .weigh(thresholds)
        .exceeds_limits
    )
    assert (
        not baseline_stats.following(accumulated_stats, memory=0.25)
        .weigh(thresholds)
        .exceeds_limits
    )


def test_new_outlet_is_scored_after_interrupted_retraining_recovers(
    spark, model, topic, tmp_path, monkeypatch
):
    history = [
        row | {"outlet_identifier": "OUT9"}
        for row in made_up.make_history(random.Random(7), 150, odd_share=0)
    ]
    data_dir = made_up.write_tables(tmp_path, sales_history=history)
    job = make_retraining_job(
        spark, model, data_dir, DriftThresholds(shift=10.0, min_records=5)
    )

    def publish_and_process(outlet):
        send_lines(spark, topic, [LINE.replace("OUT1", outlet)] * 5)
        return job.catch_up(topic.stream(spark))

    publish_and_process("OUT1")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(adaptation, "train_model", stop)
        publish_and_process("OUT9")
    publish_and_process("OUT9")
    assert collect_sorted(
        publish_and_process("OUT77"),
        "batch_no",
        "model_version",
        "action",
        "scored_count",
    ) == [
        (0, 0, "keep", 5),
        (1, 0, "retrain", 0),
        (2, 1, "keep", 5),
        (3, 1, "await_history", 0),
    ]


def test_open_topic_resolves_kafka_uri_or_folder_path():
    # These hosts are placeholders; no connection is made.
    servers = "a.example:9092,b.example:9092"
    assert open_topic(f"kafka://{servers}/sales") == KafkaTopic(servers, "sales")
    assert open_topic("/data/topic") == FolderTopic("/data/topic")
    with pytest.raises(ValueError, match="kafka://host:port/topic"):
        open_topic("kafka://a.example:9092")


def test_kafka_topic_reads_from_earliest_offset_and_writes_without_keys(spark):
    # The host is a placeholder; the mocked reader and writer only record calls.
    topic = KafkaTopic("a.example:9092", "sales", 500)
    session = MagicMock()
    messages_df = MagicMock()
    topic.stream(session)
    topic.publish(messages_df)

    server_options = {"kafka.bootstrap.servers": "a.example:9092"}
    read_options = server_options | {
        "subscribe": "sales",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": 500,
    }
    session.readStream.assert_has_calls(
        call.format("kafka").options(**read_options).load().call_list()
    )
    write_call = (
        call.format("kafka")
        .option("kafka.bootstrap.servers", "a.example:9092")
        .option("topic", "sales")
        .save()
    )
    messages_df.select.return_value.write.assert_has_calls(write_call.call_list())
    assert [str(column) for column in messages_df.select.call_args.args] == [
        str(F.col("msg_value").alias("value"))
    ]


def test_kafka_records_convert_to_messages_with_utc_timestamps(spark):
    records_df = create_small_dataframe(
        spark, [(2, 40, b"x")], "partition int, offset bigint, value binary"
    )
    timestamped_df = records_df.withColumn(
        "timestamp", F.lit(f"{START}Z").cast("timestamp")
    )
    assert collect_sorted(from_kafka_records(timestamped_df)) == [(2, 40, START, b"x")]
