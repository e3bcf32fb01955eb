"""Small helpers for code that works on Arrow batches inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most `max_bytes`. A larger row is a batch by itself."""
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > max_bytes:
            half = batch.num_rows // 2
            yield from split_batches(
                [batch.slice(0, half), batch.slice(half)], max_bytes
            )
        elif batch.num_rows:
            yield batch


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of several segments starts in one flat array, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """A flat array cut into lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def list_sizes(lists: pa.ListArray) -> np.ndarray:
    """The length of each list; 0 for null."""
    return lists.value_lengths().fill_null(0).to_numpy()


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions in several ranges, one range after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + (starts - offsets[:-1]).repeat(sizes)


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts without a copy, and the `offsets_of` the texts in them."""
    texts = texts.cast(pa.large_binary())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][
        : len(texts) + 1
    ]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]
