"""Arrow and NumPy helpers for the work inside tasks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20


def sliced_udf(
    transform: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """An Arrow UDF that hands ``transform`` small slices of each batch, which bounds its working memory."""

    @F.arrow_udf(result_type)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(transform, iter_slices(batch, slice_bytes))
        # The worker lives on after the task, and would keep its peak of memory while it idles.
        pa.default_memory_pool().release_unused()

    return run


def iter_slices(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of at most ``max_bytes``, or of one value if that is larger."""
    if len(values) <= 1 or values.nbytes <= max_bytes:
        yield values
    else:
        yield from iter_slices(values[: len(values) // 2], max_bytes)
        yield from iter_slices(values[len(values) // 2 :], max_bytes)


def to_bytes_and_offsets(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """The bytes of all strings in a row, and the offsets at which they begin and end. Null is empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if not len(values):
        return b"", np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def split_bytes(data: bytes, offsets: np.ndarray) -> pa.Array:
    """The pieces of ``data`` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths begin, and where the last ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """The runs of ``values`` between consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive runs of these lengths, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integer ranges with these starts and lengths, one after another."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_indices(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The first place of each value in ``known``, or -1."""
    return pc.index_in(values, pa.array(known)).fill_null(-1).to_numpy()


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, with the finalizer of SplitMix64."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values
