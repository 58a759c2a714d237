"""Array helpers for the work inside a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where items of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of many ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value begins a new run of equal values."""
    is_new = np.ones(len(values), bool)
    is_new[1:] = values[1:] != values[:-1]
    return is_new


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that weigh at most ``limit``, or else hold a single item."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries without nulls, end to end, and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The memory of ``values`` as one binary from each offset, counted in values, to the next."""
    ends = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).reshape(-1))
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, ends, data])


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Each row of a matrix as one binary."""
    return to_binary_array(matrix, np.arange(len(matrix) + 1) * matrix.shape[1])


def unpack_rows(packed: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """The matrix that :func:`pack_rows` was given."""
    return (
        to_byte_buffer(combine_chunks(packed))[0].view(dtype).reshape(len(packed), -1)
    )


def combine_chunks(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    """A column of a table or of a batch as a single array."""
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def split_batches_by_rows(batches: Batches, max_rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that have at most ``max_rows`` and are never empty."""
    for batch in batches:
        for start in range(0, len(batch), max_rows):
            yield batch.slice(start, max_rows)


def split_batches_by_bytes(
    batches: Batches, column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with at most ``max_bytes`` in ``column``, or else a single row."""
    for batch in batches:
        for rows in slice_by_weight(
            pc.binary_length(batch[column]).to_numpy(), max_bytes
        ):
            yield batch[rows]
        # Workers outlive their tasks, and Arrow's allocator would keep all it has ever needed.
        pa.default_memory_pool().release_unused()


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rows that are sorted by ``key``, in batches that never end within a key."""
    held: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group = int(np.searchsorted(keys, keys[-1]))
        if last_group or (held and held[0][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*held, batch[:last_group]])
            held = []
        held.append(batch[last_group:])
    if held:
        yield pa.concat_batches(held)


def group_slices(keys: np.ndarray) -> Iterator[slice]:
    """The slice of each run of equal keys."""
    return (
        slice(*ends)
        for ends in pairwise([*np.flatnonzero(run_start_mask(keys)), len(keys)])
    )


def tokenize_lowercase(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts at ASCII white space, with A-Z in lower case.

    Returns the distinct words, the place among them of every word in turn, and the offset at which
    each text's words start.
    """
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    words = parts.values.filter(is_word).dictionary_encode()
    return (
        words.dictionary,
        words.indices.to_numpy(),
        lengths_to_offsets(is_word)[parts.offsets.to_numpy()],
    )
