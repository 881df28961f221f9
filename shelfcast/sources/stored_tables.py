"""Parquet tables with atomic overwrite, append and upsert that are safe across failures and batch replays."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.execution import create_small_dataframe
from shelfcast.sources.versions import Version, VersionedFolder

MERGED_PARTS = 16
# Sorts after every committed version name, since those start with a digit.
_NEWEST_VERSION = "pending"


class StoredTable:
    """A versioned Parquet table with an explicit schema.

    Streaming writes pass their batch number. Batches that are already committed are skipped, so replays are
    idempotent. Appended parts are compacted once ``MERGED_PARTS`` accumulate at the same level, so read and
    write amplification grow logarithmically with the number of writes.
    """

    def __init__(
        self, spark: SparkSession, path: str, ddl: str, partition_by: Sequence[str] = ()
    ) -> None:
        self.spark = spark
        self.folder = VersionedFolder(spark, path)
        self.ddl = ddl
        self.columns = StructType.fromDDL(ddl).names
        self.partition_by = list(partition_by)

    def exists(self) -> bool:
        """Return whether the table has a committed write."""
        return self.folder.exists()

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table does not exist yet."""
        return self._scan(self.folder.live()).select(*self.columns)

    def read_last_write(self) -> DataFrame:
        """Return only the rows from the latest write, ignoring compactions."""
        last_write = next(
            (
                version
                for version in self.folder.newest_first()
                if not version.is_merger
            ),
            None,
        )
        return self._scan([last_write] if last_write else []).select(*self.columns)

    def replace(self, df: DataFrame, batch_no: int | None = None) -> None:
        """Overwrite the table with ``df``. Readers see the previous snapshot until the write commits."""
        self._write(df, batch_no, replaces=True)

    def append(self, df: DataFrame, batch_no: int | None = None) -> None:
        """Append ``df`` atomically. An interrupted write adds no rows."""
        self._merge_parts()
        self._write(df, batch_no, replaces=False)

    def _merge_parts(self) -> None:
        def get_compaction_level(version: Version) -> int:
            return round(math.log(version.number - version.since + 1, MERGED_PARTS + 1))

        while len(parts := self.folder.live()[:MERGED_PARTS]) == MERGED_PARTS:
            if get_compaction_level(parts[-1]) > get_compaction_level(parts[0]):
                return
            with self.folder.new_version(since=parts[-1].since) as path:
                self._scan(parts).select(*self.columns).write.parquet(
                    path, partitionBy=self.partition_by
                )

    def _write(self, df: DataFrame, batch_no: int | None, replaces: bool) -> None:
        if batch_no is not None and self.folder.holds(batch_no):
            return
        with self.folder.new_version(batch_no, replaces) as path:
            df.select(*self.columns).write.parquet(path, partitionBy=self.partition_by)

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        """Read the given versions, with a ``version`` column that sorts in write order."""
        ddl = f"{self.ddl}, version string"
        if not versions:
            return create_small_dataframe(self.spark, [], ddl)
        reader = self.spark.read.schema(ddl).option("basePath", self.folder.path)
        return reader.parquet(*(version.path for version in versions))


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key. Upsert cost scales with the change size, not the table size.

    ``merge`` reduces rows, each tagged with the ``version`` that wrote it, to one per key. It runs at read time,
    and the table is compacted to its result once ``max_parts`` upserts accumulate.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ddl: str,
        merge: Callable[[DataFrame], DataFrame],
        max_parts: int = 16,
    ) -> None:
        super().__init__(spark, path, ddl)
        self.merge = merge
        self.max_parts = max_parts

    def read(
        self,
        versions: Sequence[Version] | None = None,
        partition_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return the current row for each key. Pass the same ``versions`` to reads that need a consistent snapshot.

        ``partition_fn`` repartitions the rows before the merge, so the merge can share a shuffle with the caller's
        next step. Any columns it adds are kept.
        """
        versions = self.folder.live() if versions is None else versions
        scan_df = self._scan(versions)
        df = partition_fn(scan_df) if partition_fn else scan_df
        added_columns = [name for name in df.columns if name not in scan_df.columns]
        return (self.merge(df) if len(versions) > 1 else df).select(
            *self.columns, *added_columns
        )

    def read_unmerged(self, versions: Sequence[Version] | None = None) -> DataFrame:
        """Return all stored rows, including those superseded by upserts, for callers that aggregate them anyway."""
        return (
            super().read()
            if versions is None
            else self._scan(versions).select(*self.columns)
        )

    def upsert(self, changes: DataFrame, batch_no: int | None = None) -> None:
        """Upsert ``changes``, which must contain at most one row per key."""
        live_versions = self.folder.live()
        if len(live_versions) < self.max_parts:
            self._write(changes, batch_no, replaces=False)
        else:
            pending = changes.select(
                *self.columns, F.lit(_NEWEST_VERSION).alias("version")
            )
            self.replace(
                self.merge(self._scan(live_versions).unionByName(pending)), batch_no
            )


def store(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the table at ``path`` with ``df``, then read it back."""
    ddl = ", ".join(f"{name} {column_type}" for name, column_type in df.dtypes)
    table = StoredTable(df.sparkSession, path, ddl, partition_by)
    table.replace(df)
    return table.read()
