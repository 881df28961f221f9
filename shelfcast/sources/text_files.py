"""Write many text files with custom file names, which Spark's writers do not support."""

import uuid
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from shelfcast.execution import materialize
from shelfcast.sources.folders import to_absolute_uri

_MAX_NAME_BYTES = 255


def is_safe_file_name(name: Column) -> Column:
    """Check that ``name`` is a valid file name that does not allow path traversal."""
    return (
        F.octet_length(name).between(1, _MAX_NAME_BYTES)
        & ~name.isin(".", "..")
        & ~name.rlike(r"[/\x00]")
    )


def write_text_files(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write non-null ``line_text`` in ``line_no`` order to each ``file``, a path relative to the new ``output_dir``.

    All other columns must be constant within a file and are returned as one row per file. Each task streams its
    sorted lines to a unique temporary file and then renames it, so a task retry cannot corrupt the output.
    """
    root_uri = to_absolute_uri(lines.sparkSession, output_dir)
    metadata_schema = lines.drop("line_no", "line_text").schema
    arrow_schema = to_arrow_schema(metadata_schema)

    def split_by_file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for _, group in groupby(batch["file"].to_pylist()):
                length = len(list(group))
                yield batch.slice(start, length)
                start += length

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root_path = FileSystem.from_uri(root_uri)
        file_system.create_dir(f"{root_path}/_pending")
        temp_path = f"{root_path}/_pending/{uuid.uuid4().hex}"
        for relative_path, chunks in groupby(
            split_by_file(batches), lambda batch: batch["file"][0].as_py()
        ):
            with file_system.open_output_stream(temp_path, compression=None) as stream:
                for chunk in chunks:
                    stream.write(
                        "".join(
                            f"{text}\n"
                            for text in chunk["line_text"].drop_null().to_pylist()
                        ).encode()
                    )
            file_system.create_dir(f"{root_path}/{relative_path}".rpartition("/")[0])
            file_system.move(temp_path, f"{root_path}/{relative_path}")
            yield pa.RecordBatch.from_pylist(
                chunk.slice(0, 1).to_pylist(), arrow_schema
            )

    return materialize(
        lines.repartition("file")
        .sortWithinPartitions("file", "line_no")
        .mapInArrow(write_partition, metadata_schema)
    )
