"""Helpers for processing Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 * 2**20

# Token ids are serialized as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def map_in_chunks(
    func: Callable[[pa.Array], pa.Array],
    texts: pa.Array,
    chunk_bytes: int = CHUNK_BYTES,
) -> pa.Array:
    """Apply `func` to chunks of about `chunk_bytes` to bound memory use. Texts are never split."""
    starts = sizes_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    split_indices = np.flatnonzero(np.diff(starts // chunk_bytes)) + 1
    chunk_bounds = pairwise([0, *split_indices.tolist(), len(texts)])
    return pa.concat_arrays([func(texts[start:end]) for start, end in chunk_bounds])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from a data buffer and offsets. Inverse of `flatten_bytes`."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def concat_by_offsets(values: pa.Array, offsets: np.ndarray) -> pa.BinaryArray:
    """Concatenate the `values` between each pair of consecutive offsets into one binary value."""
    data, byte_offsets = flatten_bytes(values)
    return unflatten_bytes(data, byte_offsets[offsets])


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the offsets of each list in `lists.flatten()`."""
    return sizes_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def unpack_ids(packed: pa.Array) -> pa.ListArray:
    data, offsets = flatten_bytes(packed)
    ids = pa.array(data.view(TOKEN_ID_DTYPE).astype(np.int32))
    return pa.ListArray.from_arrays(
        pa.array(offsets // TOKEN_ID_DTYPE.itemsize, pa.int32()), ids
    )


def iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text as UTF-8 bytes. Note that `bytes.split` and `bytes.lower` are ASCII-only."""
    return (text.as_py() for text in texts.cast(pa.large_binary()))
