"""A faster, vectorized implementation of `line_signatures` using Arrow and NumPy.

Spark interprets array lambdas one element at a time. This module hashes all words in a batch at
once and orders the tokens of all its lines with a single sort.
"""

from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillstar.llm.batches import (
    split_batches,
    get_utf8_buffers,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
)
from tillstar.llm.line_signatures import SKETCH_WIDTH, SHORT_LINE_TOKENS
from tillstar.llm.word_hashes import word_hashes
from tillstar.sources.scratch import materialize, release

# A line and its position take over 16 bytes, so line indices within a batch fit in 16 bits.
BATCH_BYTES = 1 << 19
LEVEL_BITS = 7
TOKEN_BITS = 40
BUCKETS_PER_PAGE = 1 << 14
LEVELS_PER_DOUBLING = 2
PAGE_SCHEMA = "page long, counts binary"
SIGNATURE_SCHEMA = (
    "size int, set_a long, set_b long, prefix array<int>, bits long, odd_bits long"
)


@contextmanager
def sign_lines_in_arrow(lines: DataFrame, threshold: Fraction) -> Iterator[DataFrame]:
    """Yield the same columns as `sign_lines`. The hashes differ but produce the same matches."""
    pages = lines.select("line").mapInArrow(_count_bucket_tokens, PAGE_SCHEMA)
    pages = sorted(
        pages.repartition("page").mapInArrow(_sum_pages, PAGE_SCHEMA).collect()
    )
    counts = np.zeros(SKETCH_WIDTH)
    if pages:
        counts = np.frombuffer(b"".join(page.counts for page in pages), np.int64)
    frequency_levels = (LEVELS_PER_DOUBLING * np.log2(counts + 1)).astype(np.uint8)

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, BATCH_BYTES):
            yield _add_signatures(batch, frequency_levels, threshold)

    passthrough_schema = lines.drop("line").schema.toNullable().toDDL()
    signatures_df = materialize(
        lines.mapInArrow(
            compute_signatures, f"{passthrough_schema}, {SIGNATURE_SCHEMA}"
        )
    )
    try:
        yield signatures_df
    finally:
        release(signatures_df)


def _count_bucket_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(SKETCH_WIDTH, np.int64)
    for batch in split_batches(batches, BATCH_BYTES):
        hashes, _ = word_hashes(*get_utf8_buffers(batch["line"]))
        np.add.at(counts, hashes & (SKETCH_WIDTH - 1), 1)
    yield _pages_to_batch(dict(enumerate(counts.reshape(-1, BUCKETS_PER_PAGE))))


def _sum_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(int)
    for batch in batches:
        for page, counts in zip(batch["page"].to_pylist(), batch["counts"]):
            totals[page] += np.frombuffer(counts.as_buffer(), np.int64)
    yield _pages_to_batch(totals)


def _pages_to_batch(pages: dict[int, np.ndarray]) -> pa.RecordBatch:
    counts = pa.array([page.tobytes() for page in pages.values()], pa.binary())
    return pa.record_batch(
        {"page": pa.array(list(pages), pa.int64()), "counts": counts}
    )


def _add_signatures(
    batch: pa.RecordBatch, frequency_levels: np.ndarray, threshold: Fraction
) -> pa.RecordBatch:
    hashes, n_words = word_hashes(*get_utf8_buffers(batch["line"]))
    passthrough = batch.drop_columns("line").filter(n_words > 0)
    n_words = n_words[n_words > 0]
    # Pack line index, frequency level and truncated hash into one key that sorts in that order.
    line_keys = np.arange(len(n_words) + 1) << (LEVEL_BITS + TOKEN_BITS)
    ranks = frequency_levels[hashes & (SKETCH_WIDTH - 1)].astype(np.int64) << TOKEN_BITS
    tokens = np.sort(
        line_keys[:-1].repeat(n_words) | ranks | hashes & ((1 << TOKEN_BITS) - 1)
    )
    tokens = tokens[np.diff(tokens, prepend=-1) > 0]

    token_offsets = np.searchsorted(tokens, line_keys)
    word_starts = sizes_to_offsets(n_words)[:-1]
    token_starts = token_offsets[:-1]
    sizes = np.diff(token_offsets)
    prefix_lengths = (
        sizes * (threshold.denominator - threshold.numerator) // threshold.denominator
        + 1
    )
    bit_masks = 1 << (tokens >> 20 & 63)
    odd_bits = np.bitwise_xor.reduceat(bit_masks * (tokens >> 26 & 1), token_starts)
    signature_columns = {
        "size": sizes.astype(np.int32),
        # These hashes include repeated words, so lines that differ only in word counts are matched
        # by the similarity join instead.
        "set_a": np.add.reduceat(hashes, word_starts),
        "set_b": np.add.reduceat(hashes * (hashes >> 32), word_starts),
        "prefix": to_list_array(
            tokens[concat_ranges(token_starts, prefix_lengths)].astype(np.int32),
            prefix_lengths,
        ),
        "bits": np.bitwise_xor.reduceat(bit_masks, token_starts),
        "odd_bits": pa.array(odd_bits, mask=sizes <= SHORT_LINE_TOKENS),
    }
    return pa.record_batch(
        {
            **dict(zip(passthrough.schema.names, passthrough.columns)),
            **signature_columns,
        }
    )
