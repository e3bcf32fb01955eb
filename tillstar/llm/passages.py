"""Split texts into passages and extract their features, vectorized over a batch of texts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tillstar.llm.batches import get_utf8_buffers, sizes_to_offsets

PASSAGE_WORDS = 64
MAX_WORD_LENGTH = 16
NUM_FEATURES = 256 + MAX_WORD_LENGTH + 4
LEXICON_SIZE = 1 << 16
# A passage's dense features (`shares`) and its zero-padded hashed word ids (`words`).
PASSAGE_DTYPE = np.dtype(
    [("shares", np.float16, NUM_FEATURES), ("words", np.uint16, PASSAGE_WORDS)]
)
# Longer texts are processed in chunks to bound memory usage; nothing is truncated.
CHUNK_BYTES = 1 << 20

IS_WHITESPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
BYTE_PAIR_HASHES = np.random.PCG64(0).random_raw(1 << 16)
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def extract_passage_features(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield `PASSAGE_DTYPE` records and per-text passage counts for each chunk.

    Pass a single text, or several totalling at most `CHUNK_BYTES`, so that chunk boundaries never
    depend on other texts in the batch. A text with no words yields one all-zero passage.
    """
    data, offsets = get_utf8_buffers(texts)
    for start in range(0, max(len(data), 1), CHUNK_BYTES):
        chunk = data[start : start + CHUNK_BYTES]
        yield _extract_features(chunk, np.clip(offsets - start, 0, len(chunk)))


def _extract_features(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each passage's byte and word-length histograms, repetition rates, size and word ids."""
    is_whitespace = IS_WHITESPACE[data]
    is_word_start = np.concatenate([[True], is_whitespace])
    is_word_start[offsets] = True
    is_word_start = is_word_start[:-1] & ~is_whitespace
    words_per_text = np.diff(np.searchsorted(np.flatnonzero(is_word_start), offsets))
    word_bytes = data[~is_whitespace]
    word_starts = np.flatnonzero(is_word_start[~is_whitespace])
    word_lengths = np.diff(word_starts, append=len(word_bytes))
    word_hashes = _hash_words(word_bytes, word_starts)

    passages_per_text = np.maximum(1, -(-words_per_text // PASSAGE_WORDS))
    text_ids = np.repeat(np.arange(len(passages_per_text)), words_per_text)
    index_in_text = (
        np.arange(len(word_hashes)) - sizes_to_offsets(words_per_text)[text_ids]
    )
    passage_ids = (
        sizes_to_offsets(passages_per_text)[text_ids]
        + index_in_text * passages_per_text[text_ids] // words_per_text[text_ids]
    )
    num_passages = int(passages_per_text.sum())
    words_per_passage = np.bincount(passage_ids, minlength=num_passages)

    def compute_sqrt_frequencies(
        group_ids: np.ndarray, bin_ids: np.ndarray, num_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            group_ids * num_bins + bin_ids, minlength=num_passages * num_bins
        )
        counts = counts.reshape(num_passages, num_bins).astype(np.float32)
        return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))

    trigrams = (
        np.roll(word_hashes, 2) * HASH_MULTIPLIER + np.roll(word_hashes, 1)
    ) * HASH_MULTIPLIER + word_hashes
    trigrams[index_in_text < 2] = index_in_text[index_in_text < 2]
    features = [
        compute_sqrt_frequencies(np.repeat(passage_ids, word_lengths), word_bytes, 256),
        compute_sqrt_frequencies(
            passage_ids, np.minimum(word_lengths, MAX_WORD_LENGTH) - 1, MAX_WORD_LENGTH
        ),
        compute_sqrt_frequencies(
            passage_ids,
            (word_hashes == np.roll(word_hashes, 1)) & (index_in_text > 0),
            2,
        )[:, 1:],
        compute_sqrt_frequencies(
            passage_ids, _is_repeated(word_hashes, passage_ids), 2
        )[:, 1:],
        compute_sqrt_frequencies(passage_ids, _is_repeated(trigrams, text_ids), 2)[
            :, 1:
        ],
        np.log1p(words_per_passage)[:, None],
    ]
    records = np.zeros(num_passages, PASSAGE_DTYPE)
    records["shares"] = np.hstack(features, dtype=np.float32)
    index_in_passage = (
        np.arange(len(word_hashes)) - sizes_to_offsets(words_per_passage)[passage_ids]
    )
    records["words"][passage_ids, index_in_passage] = (word_hashes >> 32) % LEXICON_SIZE
    return records, passages_per_text


def _hash_words(word_bytes: np.ndarray, word_starts: np.ndarray) -> np.ndarray:
    previous_bytes = np.roll(word_bytes, 1).astype(np.uint16)
    previous_bytes[word_starts] = 0
    return np.add.reduceat(
        BYTE_PAIR_HASHES[previous_bytes << 8 | word_bytes], word_starts
    )


def _is_repeated(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Flag the hashes that occur more than once within their group."""
    keys = hashes + group_ids.astype(np.uint64) * HASH_MULTIPLIER
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated = np.zeros(len(keys), np.int64)
    repeated[order[duplicate_indices]] = repeated[order[duplicate_indices + 1]] = 1
    return repeated
