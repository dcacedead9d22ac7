"""Helpers for running vectorized NumPy and Arrow code over a text column in size-limited batches."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from quaywatch.llm.columns import sanitize_text

# Intermediate arrays use tens of times as much memory as the input text.
MAX_BATCH_BYTES = 2 * 1024**2


def get_bytes_and_offsets(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 byte buffer and its offsets: the start of each text, followed by the end of the last."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.LargeStringArray:
    """Build a zero-copy Arrow string array from UTF-8 bytes and offsets."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def iter_text_batches(
    texts: pa.LargeStringArray, max_bytes: int
) -> Iterator[pa.LargeStringArray]:
    """Yield consecutive batches of at most ``max_bytes``. An oversized text gets its own batch."""
    _, offsets = get_bytes_and_offsets(texts)
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield texts[start:end]
        start = end


def apply_text_udf(
    func: Callable[[pa.LargeStringArray], Sequence],
    return_type: DataType | str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF. It takes non-null texts and returns one value for each."""
    return_type = (
        DataType.fromDDL(return_type) if isinstance(return_type, str) else return_type
    )
    arrow_type = to_arrow_type(return_type)

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        chunks = map(
            func, iter_text_batches(texts.cast(pa.large_string()), max_batch_bytes)
        )
        typed_chunks = [
            (
                chunk.cast(arrow_type)
                if isinstance(chunk, pa.Array)
                else pa.array(chunk, arrow_type)
            )
            for chunk in chunks
        ]
        return pa.chunked_array(typed_chunks, arrow_type).combine_chunks()

    return F.arrow_udf(apply_in_batches, return_type)(sanitize_text())


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of the sizes, with a leading 0."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and values."""
    sizes = ends - starts
    range_indices = np.repeat(np.arange(len(starts)), sizes)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - sizes_to_offsets(sizes)[:-1])[range_indices],
    )


def find_matching_indices(
    query_keys: np.ndarray, sorted_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices ``i`` and ``j`` of all pairs where ``query_keys[i] == sorted_keys[j]``."""
    return expand_ranges(
        np.searchsorted(sorted_keys, query_keys, "left"),
        np.searchsorted(sorted_keys, query_keys, "right"),
    )


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit value into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, 64)


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack rows of 64 bits into 64-bit values. Inverse of :func:`unpack_bits`."""
    return np.packbits(bits.ravel(), bitorder="little").view("<u8")
