"""NumPy and Arrow helpers used by the operators inside Spark tasks."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 4 * 2**20


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments of the given sizes, followed by the final end offset."""
    starts = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=starts[1:])
    return starts


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    bounds = offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique keys and the inverse indices. Each row of a 2-D array is a composite key."""
    if keys.ndim == 1:
        return np.unique(keys, return_inverse=True)
    unique_prefixes, inverse = np.unique(keys[:, 0], return_inverse=True)
    unique_keys = keys[representative_indices(inverse, len(unique_prefixes))]
    if np.array_equal(unique_keys[inverse], keys):
        return unique_keys, inverse
    return np.unique(keys, axis=0, return_inverse=True)


def representative_indices(places: np.ndarray, count: int) -> np.ndarray:
    """Return the index of one member of each of `count` groups, given the group ids in `places`."""
    indices = np.zeros(count, np.int64)
    indices[places] = np.arange(len(places))
    return indices


def sum_by_group(places: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """Sum the integer values in each of `count` groups, given the group ids in `places`."""
    totals = np.zeros(count, np.int64)
    np.add.at(totals, places, values.astype(np.int64, copy=False))
    return totals


def min_by_group(places: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """Return the minimum value in each of `count` groups, given the group ids in `places`."""
    minimums = values[representative_indices(places, count)]
    np.minimum.at(minimums, places, values)
    return minimums


def pack_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each slice between consecutive bounds into one binary value, which Spark transfers in a single copy."""
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    buffers = [
        None,
        pa.py_buffer(np.asarray(bounds, np.int64) * row_bytes),
        pa.py_buffer(values.ravel()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a binary or string column. Inverse of `pack_binary`."""
    array = column.cast(pa.large_binary())
    array = array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
    _, offset_buffer, data_buffer = array.buffers()
    bounds = np.frombuffer(offset_buffer, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    values = np.frombuffer(data_buffer or b"", np.uint8)[bounds[0] : bounds[-1]].view(
        dtype
    )
    return values, (bounds - bounds[0]) // values.itemsize


def to_list_array(values: pa.Array | np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per slice between consecutive bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_record_batch(schema: pa.Schema, columns: Sequence) -> pa.RecordBatch:
    """Build a record batch from Arrow or NumPy columns, casting them to the given schema."""
    arrays = [
        column if isinstance(column, pa.Array) else pa.array(column)
        for column in columns
    ]
    return pa.record_batch(
        [array.cast(field.type) for array, field in zip(arrays, schema, strict=True)],
        schema,
    )


def compress_batch(batch: pa.RecordBatch) -> bytes:
    """Serialise a record batch as a zstd-compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def decompress_batch(payload: bytes) -> pa.RecordBatch:
    """Deserialise a record batch produced by `compress_batch`."""
    return pa.ipc.open_stream(
        payload, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def slice_by_bytes(texts: pa.Array, target_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Return slices of about `target_bytes` to bound task memory. Texts are never split, even if they are larger."""
    byte_offsets = offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    slice_starts = np.flatnonzero(
        np.diff(byte_offsets // target_bytes, prepend=-1)
    ).tolist()
    return (slice(start, end) for start, end in pairwise([*slice_starts, len(texts)]))
