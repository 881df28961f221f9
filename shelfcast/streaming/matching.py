"""Match served predictions to the actual sales reported later."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import ID_COLUMNS, LABEL_COLUMN
from shelfcast.execution import materialize
from shelfcast.functions.times import timestamp_literal
from shelfcast.functions.values import all_not_null, finite_or_null
from shelfcast.operators.messages import decode
from shelfcast.operators.model import SalesModel
from shelfcast.operators.ranking import last_per_key
from shelfcast.operators.timelines import with_newest_event
from shelfcast.sources.models import load_model
from shelfcast.sources.stored_tables import KeyedTable, StoredTable
from shelfcast.sources.tables import stream_table
from shelfcast.streaming.jobs import TableJob

MAX_PREDICTION_AGE = timedelta(days=7)
_SALE_COLUMNS = (
    "row_id",
    "known_at",
    "report_id",
    *ID_COLUMNS,
    "sold_at",
    "actual_sales",
)
_PREDICTIONS_SCHEMA = (
    "item_identifier string, outlet_identifier string, sent_at timestamp_ntz, msg_partition int, msg_offset bigint, "
    "predicted_sales double"
)


class SalesMatchingJob(TableJob):
    """Joins each record's latest report to the latest prediction for its item and outlet in the week before the sale.

    A stream-stream join would drop data arriving behind the watermark, so both sides are stored instead. Each batch
    joins its reports to all predictions, and earlier reports to its predictions. Deduplication then keeps the latest
    report and match for each record, so the result is independent of arrival order.
    """

    name = "matches"
    ddl = (
        "row_id bigint, known_at timestamp_ntz, report_id bigint, sold_at timestamp_ntz, actual_sales double, "
        f"{_PREDICTIONS_SCHEMA}"
    )

    def __init__(
        self,
        spark: SparkSession,
        model: SalesModel,
        reports: DataFrame,
        output_dir: str | None = None,
    ):
        super().__init__(spark, output_dir)
        self.model = model
        self.reports = reports
        self.estimates = StoredTable(
            spark, f"{self.output_dir}/served_estimates", _PREDICTIONS_SCHEMA
        )
        self.table = KeyedTable(spark, self.path, self.ddl, self._best)

    def transform(self, stream: DataFrame) -> DataFrame:
        predictions = self.model.score(decode(stream)).select(*self.estimates.columns)
        sales = self.reports.withColumn(
            "actual_sales", finite_or_null(F.col(LABEL_COLUMN))
        ).select(*_SALE_COLUMNS)
        return predictions.unionByName(sales, allowMissingColumns=True)

    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        batch_df = materialize(batch_df)
        self.estimates.append(batch_df.filter(F.isnull("row_id")), batch_no)
        time_bounds = batch_df.agg(
            F.min("sold_at"), F.max("sold_at"), F.min("sent_at"), F.max("sent_at")
        ).first()
        min_sold_at, max_sold_at, min_sent_at, max_sent_at = time_bounds

        changes = sales = batch_df.filter(F.isnotnull("row_id"))
        if min_sold_at:
            in_time_range = F.col("sent_at").between(
                timestamp_literal(min_sold_at - MAX_PREDICTION_AGE),
                timestamp_literal(max_sold_at),
            )
            changes = changes.unionByName(
                self._matches(sales, self.estimates.read().filter(in_time_range))
            )
        if min_sent_at and self.table.exists():
            existing_sales = self.table.read().filter(
                F.col("sold_at").between(
                    timestamp_literal(min_sent_at),
                    timestamp_literal(max_sent_at + MAX_PREDICTION_AGE),
                )
            )
            changes = changes.unionByName(
                self._matches(existing_sales, self.estimates.read_last_write())
            )
        self.table.upsert(self._best(changes), batch_no)

    def result(self) -> DataFrame:
        error = (F.col("predicted_sales") - F.col("actual_sales")).alias("error")
        match_columns = "msg_partition", "msg_offset", "predicted_sales", error
        return (
            self.table.read()
            .filter(_is_sale())
            .select("row_id", *ID_COLUMNS, "sold_at", "actual_sales", *match_columns)
        )

    @staticmethod
    def _matches(reports: DataFrame, estimates: DataFrame) -> DataFrame:
        sales = reports.filter(_is_sale() & all_not_null(ID_COLUMNS)).select(
            *_SALE_COLUMNS
        )
        return with_newest_event(
            sales, "sold_at", estimates, ID_COLUMNS, MAX_PREDICTION_AGE
        ).filter(F.isnotnull("sent_at"))

    @staticmethod
    def _best(df: DataFrame) -> DataFrame:
        return last_per_key(
            df,
            ["row_id"],
            ["known_at", "report_id", "sent_at", "msg_partition", "msg_offset"],
        )


def match_estimates_to_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the topic and the sales reports, matching each sale to the latest prediction served before it."""
    job = SalesMatchingJob(
        spark,
        load_model(spark, data_dir),
        stream_table(spark, data_dir, "sales_reports"),
        output_dir,
    )
    return job.catch_up(stream_table(spark, data_dir, "topic_messages"))


def _is_sale() -> Column:
    return all_not_null(["sold_at", "actual_sales"])
