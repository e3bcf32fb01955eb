"""Compute compact line signatures so that the similarity join avoids shuffling the line text."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from fractions import Fraction
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.text import WHITESPACE_CHARS

# Number of hash buckets for token counts, regardless of vocabulary size. Colliding tokens are
# overcounted and share a join key, which adds candidates but never loses a match: the prefix
# filter is valid for any global token order.
SKETCH_WIDTH = 1 << 20
# One 64-bit bitmap is selective only up to about this many tokens; longer lines get two.
SHORT_LINE_TOKENS = 64
# Whitespace characters, other than the space, that can occur within a line.
RARE_WHITESPACE = "\t\v\f\r"


@contextmanager
def sign_lines(lines: DataFrame, threshold: Fraction) -> Iterator[DataFrame]:
    """Yield the non-blank lines with the `line` column replaced by these signature columns.

    - `size`: the number of distinct tokens.
    - `set_a`, `set_b`: a 128-bit hash of the distinct tokens, in order of appearance.
    - `prefix`: the line's rarest tokens by corpus frequency, just enough to guarantee an overlap
      with the prefix of every similar line.
    - `bits`, `odd_bits`: XOR bitmaps whose Hamming distance is a lower bound on the number of
      differing tokens (Sandes et al., "Bitmap Filter", 2017). `odd_bits` covers half of the tokens.

    Lines are tokenized and hashed once. The hashes are persisted to disk until the context exits.
    """
    hashes = F.transform(
        _split_on_whitespace(F.col("line")), lambda word: F.xxhash64(word)
    )
    distinct_hashes = F.array_except(hashes, F.array(F.xxhash64(F.lit(""))))
    token_set_columns = {
        "size": F.size("hashes"),
        "set_a": F.xxhash64("hashes"),
        "set_b": F.xxhash64(F.size("hashes"), "hashes"),
    }
    hashed_df = (
        lines.withColumn("hashes", distinct_hashes)
        .drop("line")
        .withColumns(token_set_columns)
    )
    hashed_df.persist(StorageLevel.DISK_ONLY)
    try:
        yield _compute_signatures(
            hashed_df.where("size > 0"), _rank_buckets(hashed_df), threshold
        )
    finally:
        hashed_df.unpersist(blocking=True)


def _compute_signatures(
    hashed_df: DataFrame, ranks: Column, threshold: Fraction
) -> DataFrame:
    """Compute each line's prefix and bitmaps.

    Words that collide in a bucket remain separate tokens, so sizes and positions stay exact.
    """
    # Spark interprets lambda bodies, so keep them minimal. Sorting a null-free array in a separate
    # projection lets Spark use a primitive sort in generated code.
    token_ranks = F.transform(
        "hashes",
        lambda word_hash: F.zeroifnull(F.col("ranks")[_bucket_index(word_hash)]),
    )
    token_sets_df = hashed_df.withColumn("ranks", ranks).select(
        *hashed_df.drop("hashes").columns, F.sort_array(token_ranks).alias("tokens")
    )

    tokens, size = F.col("tokens"), F.col("size")
    scaled_max_mismatches = size.cast("long") * (
        threshold.denominator - threshold.numerator
    )
    odd_bits = _bitmap(
        tokens, lambda token: F.shiftright(token, 6).bitwiseAND(1).cast("long")
    )
    signature_columns = {
        "prefix": F.slice(
            tokens, 1, (scaled_max_mismatches / threshold.denominator).cast("int") + 1
        ),
        "bits": _bitmap(tokens, lambda _: F.lit(1).cast("long")),
        "odd_bits": F.when(size > SHORT_LINE_TOKENS, odd_bits),
    }
    return token_sets_df.withColumns(signature_columns).drop("tokens")


def tokenize_line(line: Column) -> Column:
    """Split a line into words. `line` must be a plain column with no line feeds."""
    return F.array_remove(_split_on_whitespace(line), "")


def _split_on_whitespace(line: Column) -> Column:
    """Split on whitespace, with a regex-free fast path for the common case of spaces only."""
    has_rare_whitespace = reduce(or_, (line.contains(char) for char in RARE_WHITESPACE))
    return F.when(
        has_rare_whitespace, F.split(line, f"[{WHITESPACE_CHARS}]")
    ).otherwise(F.split(line, " "))


def _rank_buckets(hashed_df: DataFrame) -> Column:
    """Return an array of each bucket's rank by ascending token frequency.

    A scalar subquery sends it to tasks as a primitive array; a literal would box every element.
    """
    ranks = (
        _count_bucket_tokens(hashed_df)
        .argsort(kind="stable")
        .argsort()
        .astype(np.int32)
    )
    ranks_type = pa.list_(pa.field("element", pa.int32(), nullable=False))
    table = pa.table({"ranks": pa.array([ranks], ranks_type)})
    return hashed_df.sparkSession.createDataFrame(table).scalar()


def _count_bucket_tokens(hashed_df: DataFrame) -> np.ndarray:
    """Count the tokens in each hash bucket across all lines.

    A count-min sketch of depth 1 is a plain counter array, which is far cheaper than a groupBy.
    It counts `bucket << 32` at the bucket index times a multiplier serialized just before the
    counters. The seed makes that multiplier odd, so each bucket maps to a unique counter.
    """
    num_partitions = hashed_df.sparkSession.sparkContext.defaultParallelism
    words_df = (
        hashed_df.select("hashes")
        .coalesce(num_partitions)
        .select(F.explode("hashes").alias("word"))
    )
    sketch_key = F.shiftleft(_bucket_index(F.col("word")), 32)
    sketch_df = words_df.agg(
        F.count_min_sketch(sketch_key, eps=2 / SKETCH_WIDTH, confidence=0.5, seed=1)
    )
    sketch_values = np.frombuffer(
        sketch_df.first()[0][-8 * (SKETCH_WIDTH + 1) :], ">i8"
    )
    multiplier = sketch_values[0]
    counters = sketch_values[1:]
    return counters[np.arange(SKETCH_WIDTH) * multiplier % SKETCH_WIDTH]


def _bucket_index(word_hash: Column) -> Column:
    return word_hash.bitwiseAND(SKETCH_WIDTH - 1)


def _bitmap(tokens: Column, get_bit_value: Callable[[Column], Column]) -> Column:
    """Build a 64-bit XOR bitmap. Shifts are modulo 64, so a token's low six bits select its bit."""

    def toggle_bit(acc: Column, token: Column) -> Column:
        return acc.bitwiseXOR(F.call_function("shiftleft", get_bit_value(token), token))

    return F.aggregate(tokens, F.lit(0).cast("long"), toggle_bit)
