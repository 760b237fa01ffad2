"""Arrow and NumPy helpers for vectorized text processing inside a task.

A *ragged* array is a flat array plus ``offsets``: row ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa

# Bytes of text per batch. An operator's working arrays use roughly a dozen times this much memory.
BATCH_BYTES = 4 * 2**20

# Fixed per-row overhead, so that batches of empty strings are bounded too.
_ROW_BYTES = 16

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)


def byte_lookup_table(byte_values: Iterable[int]) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))


ASCII_SPACE = byte_lookup_table(b" \t\n\x0b\x0c\r")


def in_byte_class(data: np.ndarray, lookup_table: np.ndarray) -> np.ndarray:
    """Compute ``lookup_table[data]`` without first upcasting every byte to an index."""
    return np.frombuffer(data.tobytes().translate(lookup_table.tobytes()), bool)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element of a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged array."""
    sums = np.zeros(len(offsets) - 1, np.int64)
    non_empty = np.diff(offsets) > 0
    if non_empty.any():
        sums[non_empty] = np.add.reduceat(
            values, offsets[:-1][non_empty], dtype=np.int64
        )
    return sums


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start .. start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_start[1:])
    return is_start


def flatten_strings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert non-null strings to a ragged byte array without copying the bytes."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of :func:`flatten_strings`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Flatten non-null lists into values and offsets."""
    return lists.flatten(), lengths_to_offsets(lists.value_lengths().to_numpy())


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from values and offsets; the inverse of :func:`flatten_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _row_bytes(column: pa.Array) -> np.ndarray:
    if not pa.types.is_list(column.type):
        return np.diff(flatten_strings(column)[1])
    values, offsets = flatten_lists(column)
    if pa.types.is_primitive(values.type):
        return np.diff(offsets) * values.type.byte_width
    return row_sums(_row_bytes(values), offsets)


def rebatch_by_bytes(
    stream: Iterable[Rows], target_bytes: int = BATCH_BYTES
) -> Iterator[Rows]:
    """Rebatch a stream in order, ending each batch with the row that reaches ``target_bytes``.

    Record batches are sized by their last column only.
    """
    pending, remaining_bytes = [], target_bytes
    for batch in stream:
        is_record_batch = isinstance(batch, pa.RecordBatch)
        concat = pa.concat_batches if is_record_batch else pa.concat_arrays
        byte_offsets = lengths_to_offsets(
            _row_bytes(batch.columns[-1] if is_record_batch else batch) + _ROW_BYTES
        )
        start = 0
        while start < len(batch):
            stop = min(
                int(
                    np.searchsorted(byte_offsets, byte_offsets[start] + remaining_bytes)
                ),
                len(batch),
            )
            pending.append(batch[start:stop])
            remaining_bytes -= byte_offsets[stop] - byte_offsets[start]
            start = stop
            if remaining_bytes <= 0:
                full_batch = concat(pending) if len(pending) > 1 else pending[0]
                pending = []
                remaining_bytes = target_bytes
                yield full_batch
        # Copy the remainder so that the large batch it was sliced from can be freed.
        pending = [concat(pending)] if pending else pending
    yield from pending


def release_memory() -> None:
    """Return unused memory to the OS; reused workers would otherwise stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase the ASCII letters in UTF-8 data, leaving all other bytes unchanged."""
    return np.frombuffer(data.tobytes().lower(), np.uint8)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, with each word's byte range in the flattened data."""

    values: pa.Array
    offsets: np.ndarray
    starts: np.ndarray
    stops: np.ndarray


def split_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Words:
    """Split each text into maximal runs of bytes in the class ``word_bytes``."""
    in_word = in_byte_class(data, word_bytes)
    continues_word = np.zeros(len(data) + 1, bool)
    np.logical_and(in_word[1:], in_word[:-1], out=continues_word[1:-1])
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    stops = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    values = binary_array(data[in_word], lengths_to_offsets(stops - starts))
    return Words(values, np.searchsorted(starts, offsets), starts, stops)
