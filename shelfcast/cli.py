"""The command line: ``python -m shelfcast COMMAND ...``."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shelfcast.catalogue import (
    get_parameter_names,
    get_job_summary,
    discover_table_jobs,
)
from shelfcast.operators.model import SalesModel
from shelfcast.operators.regression import STANDARD_BOOSTED
from shelfcast.plans.hand_back import write_upload_results
from shelfcast.plans.intake import IntakeRun
from shelfcast.plans.scoring import score_delivery, score_inline_records, score_records
from shelfcast.plans.training import train_model, train_tuned_model
from shelfcast.schema import RECORD_SCHEMA, RecordSchema
from shelfcast.session import build_session
from shelfcast.sources.deliveries import read_delivery_folder
from shelfcast.sources.folders import scratch_space
from shelfcast.sources.models import (
    ModelStore,
    load_categories,
    load_model,
    load_numbers,
    load_segments,
    resolve_model_folder,
)
from shelfcast.sources.quarantine import Quarantine
from shelfcast.sources.record_csv import read_labelled_records, read_records
from shelfcast.sources.tables import read_table
from shelfcast.streaming.adaptation import DriftRetrainingJob, MovingSegments
from shelfcast.streaming.jobs import StreamJob
from shelfcast.streaming.monitoring import HourlyOutcomes, InputDrift, UnknownCategories
from shelfcast.streaming.scoring import (
    DeadLetters,
    LiveModelScoringJob,
    MessageScoring,
    publish_lines,
)
from shelfcast.streaming.serving import LatestEstimates, OutletDailyTotals
from shelfcast.streaming.topics import open_topic

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]

# The consumers that work with one fixed model, and how to load the part of it that each needs.
_CONSUMERS = {
    "estimates": (MessageScoring, load_model),
    "dead-letters": (DeadLetters, load_categories),
    "latest-estimates": (LatestEstimates, load_model),
    "daily-totals": (OutletDailyTotals, load_model),
    "hourly-outcomes": (HourlyOutcomes, load_categories),
    "unknown-categories": (UnknownCategories, load_categories),
    "input-drift": (InputDrift, load_numbers),
    "centres": (MovingSegments, load_segments),
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command, save its result if asked to, show the first rows, and release its intermediate results."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(options.master)
    with scratch_space(spark):
        result = options.command(spark, options)
        if options.save:
            result.write.parquet(options.save)
            result = spark.read.parquet(options.save)
        if options.show:
            result.show(options.show, truncate=False)


def validate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Judge a folder of CSV files, stage and export the good ones, and archive the bad ones."""
    intake = IntakeRun.judge(
        read_delivery_folder(spark, options.folder), options.schema
    )
    report = intake.load(options.output)
    return report.join(
        Quarantine(spark, f"{options.output}/quarantine").contents(),
        ["file_id", "file_name"],
        "left",
    )


def send_back(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write the files of one archive as text, for their senders."""
    quarantine = Quarantine(spark, options.quarantine)
    quarantine.send_back(options.archive, options.output)
    return (
        quarantine.archive(options.archive)
        .select("file_id", "file_name", "reason")
        .distinct()
    )


def train(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Train on labelled CSV files and put the new model into service."""
    history = read_labelled_records(spark, options.csv, options.line_breaks)
    models = ModelStore(spark, options.model)
    if options.tuned:
        return train_tuned_model(history, models, split_seed=options.split_seed)
    boosted = STANDARD_BOOSTED._replace(
        trees=options.trees, depth=options.depth, step=options.step
    )
    return train_model(history, models, boosted=boosted, split_seed=options.split_seed)


def deploy(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Put a saved model into service, such as an earlier version or one that was trained elsewhere."""
    folder = ModelStore(spark, options.model).publish(
        load_model(spark, resolve_model_folder(spark, options.saved))
    )
    return read_table(spark, folder, "saved_models")


def score_files(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Validate and score a folder of CSV files, and put the bad ones beside the estimates as text."""
    intake = IntakeRun.judge(
        read_delivery_folder(spark, options.folder), options.schema
    )
    return score_delivery(
        intake,
        _load_model_from_options(spark, options),
        options.output,
        bad_files_as_text=True,
    )


def answer_uploads(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Answer each subfolder of delivered files with a folder of its own estimates and rejected files."""
    intake = IntakeRun.judge(
        read_delivery_folder(spark, options.folder), options.schema
    )
    return write_upload_results(
        intake, _load_model_from_options(spark, options), options.output
    )


def score_csv(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Score CSV files that have the record schema, such as an export, without validating them."""
    records = read_records(spark, options.csv, line_breaks=options.line_breaks)
    return score_records(
        records, _load_model_from_options(spark, options), options.output
    )


def score_inline(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Answer single records, each given as a JSON object."""
    return score_inline_records(
        spark, options.records, _load_model_from_options(spark, options)
    )


def publish(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Send every line of a folder of text files to a topic."""
    return publish_lines(
        read_delivery_folder(spark, options.folder).lines, open_topic(options.topic)
    )


def consume(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Keep a table up to date from a topic, with the model that is in service at the start."""
    job_class, load = _CONSUMERS[options.table]
    return _run_stream_job(
        job_class(
            spark,
            load(spark, resolve_model_folder(spark, options.model)),
            options.output,
        ),
        options,
    )


def score_live(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Score a topic, taking up each new model as soon as it is in service."""
    models = ModelStore(spark, options.model)
    if not options.retrain_from:
        return _run_stream_job(
            LiveModelScoringJob(spark, models, options.output), options
        )
    history = options.retrain_from
    job = DriftRetrainingJob(
        spark,
        models,
        history,
        lambda: read_labelled_records(spark, history),
        options.output,
    )
    return _run_stream_job(job, options)


def run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run one of the jobs on a folder of Parquet tables."""
    outputs = {"output_dir": options.output} if "output" in options else {}
    return options.job(spark, options.tables, **outputs)


def build_parser() -> argparse.ArgumentParser:
    """The parser for all commands."""
    parser = argparse.ArgumentParser(
        prog="shelfcast", description="Validate, model and estimate retail sales."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    general = _build_parent_parser(
        "--master", help="where Spark runs; by default as configured"
    )
    general.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result as Parquet to this new folder",
    )
    general.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many rows of the result to print",
    )
    folder = _build_parent_parser("folder", help="the delivered files")
    output = _build_parent_parser(
        "--output", required=True, metavar="FOLDER", help="where the outputs are kept"
    )
    model = _build_parent_parser(
        "--model",
        required=True,
        metavar="PATH",
        help="a model store, or the folder of one model",
    )
    schema = _build_parent_parser(
        "--schema",
        type=_read_schema,
        default=RECORD_SCHEMA,
        metavar="FILE",
        help="a schema document",
    )
    csv = _build_parent_parser(
        "csv", help="a CSV file with header, or a folder of them"
    )
    csv.add_argument(
        "--no-line-breaks",
        dest="line_breaks",
        action="store_false",
        help="no field holds one, so files can be split",
    )
    sizes = _build_parent_parser(
        "--tuned",
        action="store_true",
        help="choose the sizes by cross-validation instead",
    )
    sizes.add_argument(
        "--trees",
        type=int,
        default=STANDARD_BOOSTED.trees,
        help="the number of boosted trees",
    )
    sizes.add_argument(
        "--depth", type=int, default=STANDARD_BOOSTED.depth, help="their greatest depth"
    )
    sizes.add_argument(
        "--step",
        type=float,
        default=STANDARD_BOOSTED.step,
        help="the share of the error each mends",
    )
    topic = _build_parent_parser(
        "--topic", required=True, help="kafka://host:port/name, or a folder"
    )
    pace = _build_parent_parser(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch e.g. every '1 minute'",
    )
    pace.add_argument(
        "--batch-size",
        type=int,
        help="at most this many Kafka messages, or files, in one batch",
    )

    def add(
        command: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        summary = get_job_summary(command)
        added = commands.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        added.set_defaults(command=command)
        return added

    add(validate, folder, output, schema, general)
    add(
        send_back,
        _build_parent_parser("quarantine"),
        _build_parent_parser("archive", help="such as BadData_2024-03-04_091500"),
        output,
        general,
    )
    split = _build_parent_parser(
        "--split-seed",
        type=int,
        metavar="SEED",
        help="draw other test rows than the standard split",
    )
    add(train, csv, model, sizes, split, general)
    add(
        deploy,
        _build_parent_parser("saved", help="the folder of the model"),
        model,
        general,
    )
    add(score_files, folder, model, output, schema, general)
    add(answer_uploads, folder, model, output, schema, general)
    add(score_csv, csv, model, output, general)
    add(
        score_inline,
        _build_parent_parser("records", type=json.loads, nargs="+", metavar="JSON"),
        model,
        general,
    )
    add(publish, folder, topic, general)
    add(
        consume,
        _build_parent_parser("table", choices=_CONSUMERS),
        topic,
        model,
        output,
        pace,
        general,
    )
    retrain = _build_parent_parser(
        "--retrain-from",
        metavar="CSV",
        help="labelled records to retrain from when the inputs drift",
    )
    add(score_live, topic, model, output, pace, retrain, general)

    jobs = add(run).add_subparsers(required=True, metavar="JOB")
    tables = _build_parent_parser(
        "--tables", required=True, metavar="FOLDER", help="the input tables"
    )
    for name, job in discover_table_jobs().items():
        added = jobs.add_parser(
            name,
            parents=[tables, general],
            help=get_job_summary(job),
            description=job.__doc__,
        )
        added.set_defaults(job=job)
        if "output_dir" in get_parameter_names(job):
            added.add_argument(
                "--output",
                metavar="FOLDER",
                help="where the outputs are kept; else a new work folder",
            )
    return parser


def _build_parent_parser(name: str, **settings) -> argparse.ArgumentParser:
    """An argument that several commands can take over."""
    parent = argparse.ArgumentParser(add_help=False)
    parent.add_argument(name, **settings)
    return parent


def _read_schema(file: str) -> RecordSchema:
    return RecordSchema.from_json(Path(file).read_text("utf-8"))


def _load_model_from_options(
    spark: SparkSession, options: argparse.Namespace
) -> SalesModel:
    return load_model(spark, resolve_model_folder(spark, options.model))


def _run_stream_job(job: StreamJob, options: argparse.Namespace) -> DataFrame:
    stream = open_topic(options.topic, options.batch_size).stream(job.spark)
    job.start(stream, options.every).awaitTermination()
    return job.result()
