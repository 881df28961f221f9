"""Serving tables maintained from the scored stream: latest predictions and daily totals per outlet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import ID_COLUMNS
from shelfcast.operators.messages import decode
from shelfcast.operators.model import SalesModel
from shelfcast.operators.ranking import last_per_key
from shelfcast.sources.models import load_model
from shelfcast.sources.stored_tables import KeyedTable
from shelfcast.sources.tables import stream_table
from shelfcast.streaming.jobs import ROCKSDB_PROVIDER, TableJob


class LatestEstimates(TableJob):
    """Keeps the latest prediction per item and outlet; a late-arriving message never overwrites a newer one.

    The stored table is the only state, so executor state does not grow with the number of keys.
    """

    name = "latest_estimates"
    ddl = (
        "item_identifier string, outlet_identifier string, sent_at timestamp_ntz, msg_partition int, "
        "msg_offset bigint, segment_id bigint, predicted_sales double"
    )

    def __init__(
        self, spark: SparkSession, model: SalesModel, output_dir: str | None = None
    ) -> None:
        super().__init__(spark, output_dir)
        self.model = model
        self.table = KeyedTable(spark, self.path, self.ddl, self._newest)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return self.model.score(decode(stream_df)).select(*self.table.columns)

    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        self.table.upsert(self._newest(batch_df), batch_no)

    @staticmethod
    def _newest(df: DataFrame) -> DataFrame:
        return last_per_key(df, ID_COLUMNS, ["sent_at", "msg_partition", "msg_offset"])


class OutletDailyTotals(TableJob):
    """Sums predictions per day and outlet, deduplicating retries (messages with the same timestamp and payload).

    A retry can arrive arbitrarily late, so the state retains every record's timestamp and digest, and is kept on
    disk in RocksDB regardless of the session's state store provider. Deduplication uses an aggregation instead of
    ``dropDuplicates`` because partial aggregation combines duplicates before the shuffle, so a retry storm cannot
    overload one task. The same aggregation counts all messages per day and outlet, in a row where ``record`` is null.
    """

    name = "daily_totals"
    output_mode = "update"
    state_store = ROCKSDB_PROVIDER
    keys = ("sent_day", "outlet_identifier")
    ddl = "sent_day date, outlet_identifier string, record_count bigint, message_count bigint, predicted_total double"

    def __init__(
        self, spark: SparkSession, model: SalesModel, output_dir: str | None = None
    ) -> None:
        super().__init__(spark, output_dir)
        self.model = model
        self.table = KeyedTable(spark, self.path, self.ddl, self._add_up)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        dedup_key = F.struct(
            "sent_at", F.unhex(F.sha2("msg_value", 256)).alias("digest")
        )
        return (
            self.model.score(decode(stream_df))
            .select(
                F.col("sent_at").cast("date").alias("sent_day"),
                "outlet_identifier",
                "predicted_sales",
                # In a streaming query this is the micro-batch start time, which is checkpointed and reused on replay.
                F.current_timestamp().alias("batch_time"),
                F.explode(F.array(dedup_key, F.lit(None))).alias("record"),
            )
            .groupBy(*self.keys, "record")
            .agg(
                F.count("*").alias("message_count"),
                F.max("predicted_sales").alias("predicted_sales"),
                (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
            )
        )

    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        is_new_record = F.isnotnull("record") & F.col("is_new")
        updates_df = batch_df.select(
            *self.keys,
            is_new_record.cast("bigint").alias("record_count"),
            F.when(F.isnull("record"), F.col("message_count")).alias("message_count"),
            F.when(is_new_record, F.col("predicted_sales")).alias("predicted_total"),
        )
        self.table.upsert(self._add_up(updates_df), batch_no)

    def result(self) -> DataFrame:
        retry_count = F.col("message_count") - F.col("record_count")
        return self.table.read().select(
            *self.keys,
            "record_count",
            retry_count.alias("retry_count"),
            "predicted_total",
        )

    def _add_up(self, df: DataFrame) -> DataFrame:
        """Merge rows per key. Record counts and predicted totals are incremental; the message count is cumulative."""
        return df.groupBy(*self.keys).agg(
            F.sum("record_count").alias("record_count"),
            F.max("message_count").alias("message_count"),
            F.sum("predicted_total").alias("predicted_total"),
        )


def stream_latest_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the topic and upsert the latest prediction per item and outlet into a serving table."""
    job = LatestEstimates(spark, load_model(spark, data_dir), output_dir)
    return job.catch_up(stream_table(spark, data_dir, "topic_messages"))


def stream_outlet_daily_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily totals of predicted sales per outlet, deduplicating producer retries."""
    job = OutletDailyTotals(spark, load_model(spark, data_dir), output_dir)
    return job.catch_up(stream_table(spark, data_dir, "topic_messages"))
