"""NumPy and Arrow helpers for working with ragged arrays inside a task."""

from collections.abc import Iterable, Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uniformly distributed uint64 values with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment id of each element, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def argsort_labels(labels: np.ndarray) -> np.ndarray:
    """Return a stable argsort of small non-negative labels, downcasting them so that NumPy can use radix sort."""
    return np.argsort(
        labels.astype(np.min_scalar_type(labels.max(initial=0))), kind="stable"
    )


def count_by_segment(
    segment_ids: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (segment id, value) pairs in ascending order, and the count of each."""
    order = np.argsort(values)
    order = order[argsort_labels(segment_ids[order])]
    segment_ids = segment_ids[order]
    values = values[order]
    starts, counts = find_runs(segment_ids, values)
    return segment_ids[starts], values[starts], counts


def records(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array from its fields. The first field sets the length; the others may be scalars."""
    table = np.empty(len(next(iter(fields.values()))), dtype)
    for name in dtype.names:
        table[name] = fields[name]
    return table


def to_binary_array(
    values: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.binary()
) -> pa.Array:
    """Build an Arrow array whose i-th element holds the bytes of ``values[offsets[i]:offsets[i + 1]]``."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    data = np.ascontiguousarray(values).view(np.uint8)
    return pa.Array.from_buffers(
        data_type,
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
    )


def flatten_binary_array(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and element offsets of a string or binary array. Nulls are treated as empty."""
    array = array.cast(pa.binary())
    array = array.fill_null(b"") if array.null_count else array
    _, offsets_buffer, data = array.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(array) + 1, 4 * array.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def rechunk_batches(
    batches: Iterable[pa.RecordBatch], column: str, expansion_factor: int = 1
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks holding about ``CHUNK_BYTES`` of ``column``. Larger values are never split.

    Byte sizes are multiplied by ``expansion_factor`` to account for values that expand when decoded.
    """
    for batch in batches:
        byte_offsets = sizes_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )[:-1]
        for start, size in zip(
            *find_runs(byte_offsets * expansion_factor // CHUNK_BYTES)
        ):
            yield batch.slice(start, size)


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts, converting only a few at a time because each row may be large."""
    for batch in batches:
        for offset in range(0, len(batch), 8):
            yield from batch.slice(offset, 8).to_pylist()


def rows_to_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, 5000)):
        yield pa.record_batch(list(zip(*chunk)), schema)


def groups(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Yield one batch per distinct value of an integer column. The input must be sorted by that column."""
    buffered, current_key = [], None
    for batch in batches:
        keys = batch[column].to_numpy()
        for start, end in pairwise([*find_runs(keys)[0], len(keys)]):
            if buffered and keys[start] != current_key:
                yield buffered[0] if len(buffered) == 1 else pa.concat_batches(buffered)
                buffered = []
            current_key = keys[start]
            buffered.append(batch.slice(start, end - start))
    if buffered:
        yield pa.concat_batches(buffered)


def mark_first_seen(keys: np.ndarray, seen: set[int]) -> np.ndarray:
    """Return a mask of the first occurrence of each key not already in ``seen``, and add the keys to ``seen``."""
    is_new = np.zeros(len(keys), bool)
    for i, key in enumerate(keys.tolist()):
        is_new[i] = key not in seen
        seen.add(key)
    return is_new
