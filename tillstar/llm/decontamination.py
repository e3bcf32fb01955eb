"""Detect benchmark contamination in training documents using winnowing.

Winnowing keeps only the minimum k-gram hash in each sliding window (Schleimer et al.,
"Winnowing", 2003). Identical windows have the same minimum, so any shared span at least one window
long shares a fingerprint, even though only about 2/7 of positions are fingerprinted. Training
fingerprints are joined to benchmark fingerprints. Each candidate match is then expanded to the
full windows that selected it, and these are compared word for word, so the result is exact.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.frames import (
    broadcast_if_small,
    select_keyed_texts,
    pack_rows,
    row_key,
    unpack_rows,
    join_texts,
)
from tillstar.llm.text import (
    count_covered_positions,
    ngram_hashes,
    index_range,
    let,
    lower_ascii,
    runs,
    text_or_empty,
    words,
)
from tillstar.sources.scratch import materialize

WINDOW_WORDS = 10
# Every non-alphanumeric ASCII character is a word separator.
SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


@dataclass(frozen=True, order=True)
class Winnowing:
    """A scheme guaranteeing a common fingerprint for texts that share `span` consecutive words."""

    span: int

    @classmethod
    def for_window(cls, length: int, full_length: int) -> "Winnowing":
        """Choose a scheme, rounding short windows down to a power of two to need fewer schemes."""
        return cls(length if length == full_length else 1 << (length.bit_length() - 1))

    @property
    def gram(self) -> int:
        """The k-gram size: half the span, but large enough that common phrases rarely match."""
        return max(self.span // 2, min(self.span, 3))

    def minima(self, tokens: Column) -> Column:
        """Return the minimum k-gram hash per `span`-token window. Bind `tokens` with `let` first."""
        hashes_per_window = self.span - self.gram + 1
        return let(
            ngram_hashes(tokens, self.gram),
            lambda hashes: F.transform(
                index_range(F.size(hashes) - (hashes_per_window - 1)),
                lambda start: F.array_min(
                    F.slice(hashes, start + 1, hashes_per_window)
                ),
            ),
        )

    def fingerprints(self, tokens: Column) -> Column:
        """Return each selected hash as `value`, with its window starts from `start` to `stop`."""
        return let(self.minima(tokens), runs)


def find_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `item_ids` and `spans` (0-based word offsets) per row.

    A window is `window_size` consecutive words of a benchmark item (`item_id`, `text`), or the
    entire item if it is shorter. Matching is case-insensitive for ASCII letters. A document word
    counts as a hit if it falls within any occurrence of a window.

    Null and empty texts have no words and never match. Items with a null id can match but are not
    listed, and duplicate items are listed once. Duplicate documents each get the same result, even
    with a null id. Other columns are ignored. An empty benchmark matches nothing.
    """
    n_words = F.size(words(F.col("text"), SEPARATORS)).cast("long")
    word_counts_df = select_keyed_texts(docs_df).select("key", n_words.alias("n_words"))
    matches_df = (
        _find_matches(docs_df, benchmark_df, window_size)
        .groupBy("key")
        .agg(
            F.collect_set("span").alias("spans"),
            F.collect_set("item_id").alias("item_ids"),
        )
    )
    spans = F.sort_array(F.coalesce("spans", F.array()))
    return word_counts_df.join(matches_df, "key", "left").select(
        "key.doc_id",
        "n_words",
        count_covered_positions(spans).cast("long").alias("n_hit"),
        F.sort_array(F.coalesce("item_ids", F.array())).alias("item_ids"),
        spans.alias("spans"),
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows for which `find_contamination` has no hits, with all columns unchanged."""
    contaminated_keys_df = materialize(
        _find_matches(docs_df, benchmark_df, window_size).select("key").distinct()
    )
    packed_df = pack_rows(docs_df, row_key())
    return unpack_rows(
        packed_df.join(broadcast_if_small(contaminated_keys_df), "key", "left_anti")
    )


def _tokenize() -> Column:
    return words(lower_ascii(text_or_empty()), SEPARATORS)


def _find_matches(
    docs_df: DataFrame, benchmark_df: DataFrame, window_size: int
) -> DataFrame:
    """Return (`key`, `span`, `item_id`) rows for the benchmark windows found in each document.

    Both sides of each join are read directly from files or a shuffle, so adaptive query execution
    can broadcast a small side and split partitions skewed by very common passages.
    """
    if window_size < 1:
        raise ValueError("a window needs at least one word")
    windows_df = materialize(_build_benchmark_windows(benchmark_df, window_size))
    lengths = [row.length for row in windows_df.select("length").distinct().collect()]
    schemes = {
        length: Winnowing.for_window(length, window_size)
        for length in lengths or [window_size]
    }
    texts_df = select_keyed_texts(docs_df)
    hits_df = (
        _document_fingerprints(texts_df, sorted(set(schemes.values())))
        .join(materialize(_window_fingerprints(windows_df, schemes)), "value")
        .groupBy("key")
        .agg(F.collect_set(F.struct("start", "stop", "length")).alias("hits"))
    )
    candidates_df = join_texts(hits_df, texts_df).select(
        "key", F.inline(let(_tokenize(), _expand_hits_to_windows))
    )
    return candidates_df.join(windows_df, "passage").select("key", "span", "item_id")


def _passage(tokens: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(tokens, start + 1, length), " ").alias("passage")


def _build_benchmark_windows(benchmark_df: DataFrame, window_size: int) -> DataFrame:
    def build_sliding_windows(tokens: Column) -> Column:
        length = F.least(F.greatest(F.size(tokens), F.lit(1)), F.lit(window_size))
        return F.transform(
            index_range(F.size(tokens) - length + 1),
            lambda start: F.struct(
                _passage(tokens, start, length), length.alias("length")
            ),
        )

    return benchmark_df.select(
        "item_id", F.inline(let(_tokenize(), build_sliding_windows))
    ).distinct()


def _window_fingerprints(
    windows_df: DataFrame, schemes: dict[int, Winnowing]
) -> DataFrame:
    """Return the first fingerprint and the length of each benchmark window, deduplicated."""
    fingerprint_exprs = [
        F.when(
            F.col("length") == length, let(F.split("passage", " "), scheme.minima)[0]
        )
        for length, scheme in schemes.items()
    ]
    return windows_df.select(
        F.coalesce(*fingerprint_exprs).alias("value"), "length"
    ).distinct()


def _document_fingerprints(texts_df: DataFrame, schemes: list[Winnowing]) -> DataFrame:
    fingerprints = let(
        _tokenize(), lambda tokens: F.concat(*(s.fingerprints(tokens) for s in schemes))
    )
    # With a non-outer generator, the optimizer would recompute the array to check for emptiness.
    return texts_df.select("key", fingerprints.alias("chosen")).select(
        "key", F.inline_outer("chosen")
    )


def _expand_hits_to_windows(tokens: Column) -> Column:
    """Expand a document's fingerprint `hits` into full windows that may match the benchmark."""

    def expand_hit(hit: Column) -> Column:
        last_start = F.least(hit.stop - 1, F.size(tokens) - hit["length"])

        def build_window(offset: Column) -> Column:
            start = hit.start + offset
            span = F.struct(start.alias("start"), (start + hit["length"]).alias("stop"))
            return F.struct(span.alias("span"), _passage(tokens, start, hit["length"]))

        return F.transform(index_range(last_start - hit.start + 1), build_window)

    return F.flatten(F.transform("hits", expand_hit))
