"""Scoring jobs that apply the saved model to staged records, CSV exports, uploads, form requests and messages."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import PREDICTION_COLUMNS, ID_COLUMNS
from shelfcast.execution import run_concurrently, create_small_dataframe
from shelfcast.operators.editing import clean_records
from shelfcast.operators.forms import score_requests
from shelfcast.operators.messages import decode
from shelfcast.operators.model import SalesModel
from shelfcast.operators.ranking import last_per_key
from shelfcast.operators.spellings import suggest_spellings
from shelfcast.plans.hand_back import get_rejected_lines
from shelfcast.plans.intake import IntakeRun
from shelfcast.schema import RECORD_SCHEMA
from shelfcast.sources.deliveries import read_delivery_tables
from shelfcast.sources.folders import new_work_path
from shelfcast.sources.models import load_categories, load_encoding, load_model
from shelfcast.sources.quarantine import Quarantine
from shelfcast.sources.record_csv import export_records, read_records, write_predictions
from shelfcast.sources.stored_tables import KeyedTable
from shelfcast.sources.tables import read_table
from shelfcast.sources.text_files import write_text_files
from shelfcast.sources.versions import VersionedFolder

# File names contain a timestamp, so ordering by name first stops late-arriving files from overwriting newer data.
_RECENCY_COLUMNS = ("file_name", "received_at", "file_id", "line_no")
_CURRENT_PREDICTIONS_SCHEMA = (
    "item_identifier string, outlet_identifier string, segment_id bigint, predicted_sales double, "
    "file_name string, received_at timestamp_ntz, file_id bigint, line_no bigint, was_staged boolean"
)


def score_records(
    records: DataFrame,
    model: SalesModel,
    output_dir: str,
    key_columns: Sequence[str] = (),
) -> DataFrame:
    """Overwrite ``result`` under ``output_dir`` with a CSV of predictions and return a DataFrame that reads it."""
    with VersionedFolder(
        records.sparkSession, f"{output_dir}/result"
    ).new_version() as result_dir:
        return write_predictions(
            model.score(records).select(*key_columns, *PREDICTION_COLUMNS),
            f"{result_dir}/estimates",
        )


def score_delivery(
    run: IntakeRun, model: SalesModel, output_dir: str, bad_files_as_text: bool = False
) -> DataFrame:
    """Stage, export and score a validated delivery, and return a DataFrame that reads the written predictions.

    Atomically replaces ``result`` under ``output_dir`` with the predictions and the quarantined files. With
    ``bad_files_as_text``, rejected files are also written to ``returned`` within it, by upload and original name.
    """
    spark = run.spark
    with VersionedFolder(spark, f"{output_dir}/result").new_version() as result_dir:
        quarantine = Quarantine(spark, f"{result_dir}/bad_files")
        staged_df, _ = run_concurrently(
            spark,
            lambda: run.stage(output_dir),
            lambda: quarantine.add(run.rejected(), run.lines),
        )
        predictions_df, _ = run_concurrently(
            spark,
            lambda: write_predictions(
                model.score(staged_df).select(
                    "file_id", "line_no", *PREDICTION_COLUMNS
                ),
                f"{result_dir}/estimates",
            ),
            lambda: export_records(staged_df, f"{output_dir}/export", run.schema),
        )
        if bad_files_as_text:
            write_text_files(get_rejected_lines(run), f"{result_dir}/returned")
    return predictions_df


def score_inline_records(
    spark: SparkSession, records: Iterable[Mapping], model: SalesModel
) -> DataFrame:
    """Score records given as mappings keyed by column or header name; ``request_id`` is each record's index."""
    rows = []
    for request_id, record in enumerate(records):
        fields = {
            name.lower(): str(value)
            for name, value in record.items()
            if value is not None
        }
        rows.append((request_id, *map(fields.get, RECORD_SCHEMA.names)))
    ddl = "request_id bigint, " + ", ".join(
        f"{name} string" for name in RECORD_SCHEMA.names
    )
    return score_requests(create_small_dataframe(spark, rows, ddl), model)


def score_staged_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict sales for every staged record the model can encode, and write the predictions as CSV."""
    staged_df = read_table(spark, data_dir, "staged_rows")
    return score_records(
        staged_df,
        load_model(spark, data_dir),
        output_dir or new_work_path(spark, "scores"),
        ["staged_id"],
    )


def score_staged_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the staged records as CSV and score the export, so the two files can be delivered as a matching pair."""
    output_dir = output_dir or new_work_path(spark, "scores")
    staged_df = read_table(spark, data_dir, "staged_rows")
    export_path = f"{output_dir}/export"
    _, model = run_concurrently(
        spark,
        lambda: export_records(staged_df, export_path),
        lambda: load_model(spark, data_dir),
    )
    return score_records(read_records(spark, export_path), model, output_dir)


def score_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and stage uploaded files, predict sales for each line, and quarantine invalid files."""
    delivery = read_delivery_tables(spark, data_dir)
    run, model = run_concurrently(
        spark, lambda: IntakeRun.judge(delivery), lambda: load_model(spark, data_dir)
    )
    return score_delivery(run, model, output_dir or new_work_path(spark, "bulk"))


def score_form_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a prediction or rejection status for each form request, deduplicating requests logged more than once."""
    return score_requests(
        read_table(spark, data_dir, "form_requests"), load_model(spark, data_dir)
    ).distinct()


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode stored topic messages into typed records for replays and backfills."""
    records_df = decode(read_table(spark, data_dir, "topic_messages"))
    return records_df.select("msg_partition", "msg_offset", *RECORD_SCHEMA.names)


def build_scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature vector for each staged record using the saved model's encoding."""
    encoding = load_encoding(spark, data_dir)
    encoded_df = encoding.encode(
        clean_records(read_table(spark, data_dir, "staged_rows"))
    )
    return encoding.with_array(encoded_df).select("staged_id", "features")


def find_skipped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged records that cannot be scored, with one row per missing or unknown category."""
    failures_df = load_categories(spark, data_dir).failures(
        clean_records(read_table(spark, data_dir, "staged_rows"))
    )
    return failures_df.select(
        "staged_id", "column_name", "category", "reason", *ID_COLUMNS
    )


def suggest_category_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for unknown categories in staged records, separating fixable typos from new values."""
    return suggest_spellings(
        clean_records(read_table(spark, data_dir, "staged_rows")),
        load_categories(spark, data_dir),
    )


def merge_upload_estimates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score uploads and upsert the latest prediction per item and outlet into ``current_estimates``.

    A missing table is initialised with predictions for the staged records. ``origin`` indicates whether a key
    appears only in that initial load ('kept'), only in uploads ('inserted') or in both ('updated').
    """
    path = f"{output_dir or new_work_path(spark, 'merge')}/current_estimates"
    table = KeyedTable(
        spark, path, _CURRENT_PREDICTIONS_SCHEMA, _get_latest_predictions
    )
    model = load_model(spark, data_dir)

    def initialise_table() -> None:
        if not table.exists():
            staged_df = model.score(read_table(spark, data_dir, "staged_rows")).select(
                *PREDICTION_COLUMNS, "staged_id"
            )
            initial_df = last_per_key(staged_df, ID_COLUMNS, ["staged_id"]).withColumn(
                "was_staged", F.lit(True)
            )
            table.replace(
                table.read().unionByName(initial_df, allowMissingColumns=True)
            )

    _, run = run_concurrently(
        spark,
        initialise_table,
        lambda: IntakeRun.judge(read_delivery_tables(spark, data_dir)),
    )
    updates_df = model.score(run.records("file_name", "received_at")).select(
        *PREDICTION_COLUMNS, *_RECENCY_COLUMNS
    )
    table.upsert(
        last_per_key(updates_df, ID_COLUMNS, _RECENCY_COLUMNS).withColumn(
            "was_staged", F.lit(False)
        )
    )

    origin = (
        F.when(F.isnull("file_id"), "kept")
        .when(F.col("was_staged"), "updated")
        .otherwise("inserted")
    )
    return table.read().select(
        *PREDICTION_COLUMNS, "file_id", "line_no", origin.alias("origin")
    )


def _get_latest_predictions(rows: DataFrame) -> DataFrame:
    """Return the latest prediction for each item and outlet.

    Staged predictions have null file columns, so any uploaded line supersedes them. If a line is rescored, the
    highest version is kept.
    """
    latest = F.max(
        F.struct(*_RECENCY_COLUMNS, "version", "segment_id", "predicted_sales")
    )
    merged_df = rows.groupBy(*ID_COLUMNS).agg(
        latest.alias("newest"), F.max("was_staged").alias("was_staged")
    )
    return merged_df.select(*ID_COLUMNS, "newest.*", "was_staged")
