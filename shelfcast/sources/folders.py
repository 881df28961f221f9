"""File system utilities for any storage Spark is configured to use: local, HDFS or an object store."""

import tempfile
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

_SCRATCH_SPACE: ContextVar[str | None] = ContextVar("scratch_space", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfcast-"))
        folder = sc.getCheckpointDir()
    # MLlib only truncates lineage during gradient boosting if the SparkContext has a checkpoint directory.
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/shelfcast/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary work folder and delete it on exit."""
    folder = new_work_path(spark, "scratch")
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    try:
        yield folder
    finally:
        file_system.delete(path, True)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Store intermediate results created in this context in a temporary folder that is deleted on exit.

    DataFrames that read those results must not be used after exit. Contexts can be nested, and job outputs are
    never written to scratch space.
    """
    with temporary_folder(spark) as folder:
        token = _SCRATCH_SPACE.set(folder)
        try:
            yield
        finally:
            _SCRATCH_SPACE.reset(token)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for an intermediate result in the innermost ``scratch_space``.

    Outside a scratch space, fall back to a work folder that is not cleaned up.
    """
    scratch_dir = _SCRATCH_SPACE.get()
    return (
        f"{scratch_dir}/{prefix}-{uuid.uuid4().hex}"
        if scratch_dir
        else new_work_path(spark, prefix)
    )


def iter_names_descending(
    spark: SparkSession, folder: str, upper_bound: str | None = None
) -> Iterator[str]:
    """Yield a folder's entry names in descending order, fetching each lazily from the JVM.

    ``upper_bound`` is exclusive. Yields nothing if the folder does not exist.
    """
    file_system, pattern = _resolve_hadoop_path(spark, f"{folder}/*")
    statuses = file_system.globStatus(pattern) or []
    end = (
        bisect_left(
            statuses, upper_bound, key=lambda status: status.getPath().getName()
        )
        if upper_bound
        else len(statuses)
    )
    for index in reversed(range(end)):
        yield statuses[index].getPath().getName()


def fingerprint_files(spark: SparkSession, path: str) -> int | None:
    """Hash the file metadata under ``path`` to detect added, removed or rewritten files without reading them."""
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return files_df.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]


def to_absolute_uri(spark: SparkSession, location: str) -> str:
    """Convert a location to an absolute URI in the format Spark uses for input file paths."""
    file_system, path = _resolve_hadoop_path(spark, location)
    _, qualified_path = _resolve_hadoop_path(
        spark, file_system.makeQualified(path).toString()
    )
    return qualified_path.toUri().toASCIIString()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)


def touch(spark: SparkSession, file_path: str) -> None:
    """Create a new, empty file and any missing parent folders."""
    file_system, path = _resolve_hadoop_path(spark, file_path)
    file_system.create(path, False).close()


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location, since PySpark has no file system API."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
