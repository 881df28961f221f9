"""Base classes for streaming jobs: startup, checkpoint recovery and exactly-once batch writes."""

from abc import ABC, abstractmethod
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfcast.sources.folders import scratch_space, new_work_path
from shelfcast.sources.stored_tables import StoredTable

ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_STATE_STORE_CONF_KEY = "spark.sql.streaming.stateStore.providerClass"
_START_LOCK = Lock()


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in ``output_dir`` (a new work directory by default).

    ``name`` identifies the output and checkpoint, so different jobs can share a directory. ``ddl`` is the output
    schema. Jobs whose state does not fit on the heap set ``state_store`` to override the session's provider.
    """

    name: str
    ddl: str
    state_store: str | None = None

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        self.spark = spark
        self.output_dir = output_dir or new_work_path(spark, "stream")
        self.path = f"{self.output_dir}/{self.name}"

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's transformations to the input stream."""
        return stream

    @abstractmethod
    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Configure the output sink on ``writer``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's currently stored output."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. '1 minute'), or with ``availableNow`` if omitted."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.sink(self.transform(stream).writeStream).trigger(**trigger)
        conf = stream.sparkSession.conf
        # A query copies the session config at startup, so the override is only needed while it starts.
        with _START_LOCK:
            original_provider = conf.get(_STATE_STORE_CONF_KEY)
            conf.set(_STATE_STORE_CONF_KEY, self.state_store or original_provider)
            try:
                return writer.start(
                    checkpointLocation=f"{self.output_dir}/checkpoints/{self.name}"
                )
            finally:
                conf.set(_STATE_STORE_CONF_KEY, original_provider)

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last checkpoint and return the output."""
        self.start(stream).awaitTermination()
        return self.result()


class AppendingJob(StreamJob):
    """An append-only, row-level job. The metadata log of Spark's Parquet sink guarantees exactly-once writes."""

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.format("parquet").option("path", self.path)

    def result(self) -> DataFrame:
        return self.spark.read.schema(self.ddl).parquet(self.path)


class TableJob(StreamJob):
    """A job that commits each batch to ``table`` under its batch number, skipping batches already committed."""

    table: StoredTable
    output_mode = "append"

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        """Write one batch, committing to ``table`` last. Any materialized data is released afterwards."""

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.outputMode(self.output_mode).foreachBatch(self._store_once)

    def result(self) -> DataFrame:
        return self.table.read()

    def _store_once(self, batch_df: DataFrame, batch_no: int) -> None:
        if self.table.folder.holds(batch_no):
            # Force evaluation, because Spark only saves aggregation state when the batch is computed.
            batch_df.write.save(format="noop", mode="append")
        else:
            with scratch_space(self.spark):
                self.store(batch_df, batch_no)
