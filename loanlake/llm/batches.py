"""Arrow UDF helpers for processing text columns with NumPy in size-bounded chunks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 20

ArrowBatchTransform = Callable[[Iterator[pa.Array]], Iterable[pa.Array]]


def make_arrow_udf(
    transform: ArrowBatchTransform, return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from ``transform``, which maps a task's Arrow batches to arrays.

    The UDF is marked nondeterministic only to stop the optimizer from evaluating it twice.
    """

    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from transform(batches)

    return F.arrow_udf(transform_batches, return_type).asNondeterministic()


def make_text_udf(
    transform: ArrowBatchTransform, return_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[[Column], Column]:
    """Like :func:`make_arrow_udf`, but process non-null texts in size-bounded chunks."""
    return make_arrow_udf(
        lambda batches: transform(
            chunk for batch in batches for chunk in iter_chunks(batch, chunk_bytes)
        ),
        return_type,
    )


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``chunk_bytes`` bytes, never splitting a single text."""
    if len(texts):
        split_indices = (
            np.flatnonzero(np.diff(_get_offsets(texts)[:-1] // chunk_bytes)) + 1
        )
        for start, end in pairwise([0, *split_indices.tolist(), len(texts)]):
            yield texts[start:end]


def _get_offsets(texts: pa.Array) -> np.ndarray:
    is_large_type = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(
        texts.type
    )
    dtype = np.dtype(np.int64 if is_large_type else np.int32)
    offsets = np.frombuffer(
        texts.buffers()[1], dtype, len(texts) + 1, texts.offset * dtype.itemsize
    )
    return offsets.astype(np.int64)


def to_bytes_and_offsets(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and the offsets delimiting each text."""
    if not len(texts):
        return b"", np.zeros(1, np.int64)
    offsets = _get_offsets(texts)
    data = memoryview(texts.buffers()[2] or b"")[offsets[0] : offsets[-1]]
    return bytes(data), offsets - offsets[0]


def from_bytes_and_offsets(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array over ``data``, delimited by ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to cumulative offsets, starting at 0."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in a flattened array."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def to_list_array(sizes: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` into segments of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def records(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from named field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
