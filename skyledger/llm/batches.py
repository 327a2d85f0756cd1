"""Helpers for memory-efficient processing of Arrow batches within a task."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 8 << 20
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Return slices that cover about ``chunk_bytes`` each, without splitting any text."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    starts = np.flatnonzero(np.diff(ends // chunk_bytes, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def iter_utf8_values(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text as bytes, treating nulls as empty."""
    for chunk in iter_text_chunks(texts):
        yield from texts[chunk].cast(pa.large_binary()).fill_null(b"").to_pylist()


def iter_text_values(texts: pa.Array) -> Iterator[str]:
    """Yield each text as a string, treating nulls as empty and replacing invalid UTF-8 with U+FFFD."""
    return (data.decode(errors="replace") for data in iter_utf8_values(texts))


def pack_runs(numbers: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split ``numbers`` at ``starts`` and pack each segment into a binary value.

    Spark copies binary values in bulk, but copies arrays element by element.
    """
    offsets = pa.array(np.append(starts, len(numbers)) * numbers.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(numbers)]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def unpack_arrays(packed: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Decode packed binary values into a single concatenated array."""
    return np.frombuffer(b"".join(packed.to_pylist()), dtype)


def batched_by_size[Item](
    items: Iterable[Item], size_fn: Callable[[Item], int]
) -> Iterator[list]:
    """Group items into batches, flushing each once it reaches ``CHUNK_BYTES``."""
    batch, batch_bytes = [], 0
    for item in items:
        batch.append(item)
        batch_bytes += size_fn(item)
        if batch_bytes >= CHUNK_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
