"""Vectorized 64-bit word hashing for batches of text, avoiding a Python object per word."""

import numpy as np

from tillstar.llm.batches import sizes_to_offsets, concat_ranges

CHUNK_BYTES = 8
CHUNK_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(CHUNK_BYTES + 1)], np.uint64
)
# The constants of the SplitMix64 generator (Steele et al., 2014).
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIXING_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each word and the word count of each text.

    Takes the output of `get_utf8_buffers` and splits on ASCII whitespace. A word's hash is the
    sum of its 8-byte chunks, each mixed with the number of bytes remaining in the word.
    """
    is_word_byte = (data != ord(" ")) & (
        data - np.uint8(ord("\t")) > ord("\r") - ord("\t")
    )
    is_boundary = np.diff(is_word_byte, prepend=False, append=False)
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & is_word_byte)
    sizes = np.flatnonzero(is_boundary[1:] & is_word_byte) + 1 - starts

    padded = np.concatenate([data, np.zeros(CHUNK_BYTES, np.uint8)])
    chunk_view = np.ndarray(len(data), "<u8", padded, strides=1)

    def hash_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        chunks = chunk_view[positions] & CHUNK_MASKS.take(remaining_bytes, mode="clip")
        return _mix64(chunks + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA)

    hashes = hash_chunks(starts, sizes)
    long_idx = np.flatnonzero(sizes > CHUNK_BYTES)
    n_extra = (sizes[long_idx] - 1) // CHUNK_BYTES
    word_idx = long_idx.repeat(n_extra)
    chunk_offsets = CHUNK_BYTES * concat_ranges(np.ones_like(n_extra), n_extra)
    extra_hashes = hash_chunks(
        starts[word_idx] + chunk_offsets, sizes[word_idx] - chunk_offsets
    )
    hashes[long_idx] += np.add.reduceat(extra_hashes, sizes_to_offsets(n_extra)[:-1])
    return hashes.view(np.int64), np.diff(np.searchsorted(starts, offsets))


def _mix64(values: np.ndarray) -> np.ndarray:
    for shift, multiplier in MIXING_STEPS:
        values ^= values >> shift
        values *= np.uint64(multiplier)
    return values ^ values >> 31
