"""Detect license notices at any position in a document.

A notice is a small fraction of a document, so the text is split into overlapping windows. MinHash
LSH bands (Broder, 1997) retrieve candidate templates that have a similar window. Each candidate is
then verified by containment: the fraction of its word bigrams found around the matched position.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import ceil, log
from random import Random

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.llm.frames import select_keyed_texts, join_texts
from tillstar.llm.license_templates import TEMPLATES
from tillstar.llm.text import index_range, let, words
from tillstar.sources.scratch import materialize

SHINGLE_WORDS = 2
SEPARATORS = r"^\p{L}\p{N}"
MIN_CONTAINMENT = 0.8
MISS_PROBABILITY = 0.001
# The index has at most 29 rows per template word, so this limit keeps it small enough to broadcast.
MAX_TEMPLATE_WORDS = 200_000
# One column per MinHash row in an LSH band.
BAND_ROW_COLUMNS = ("row_0", "row_1", "row_2")


@dataclass(frozen=True)
class LshConfig:
    """LSH parameters for matching windows of `width` shingles at a given Jaccard `similarity`."""

    width: int
    similarity: float

    @property
    def stride(self) -> int:
        """Stride for document windows, which overlap by half. Templates use a stride of 1."""
        return self.width // 2

    @property
    def bands(self) -> int:
        """Minimum number of bands for a false negative rate of at most `MISS_PROBABILITY`."""
        band_miss_rate = 1 - self.similarity ** len(BAND_ROW_COLUMNS)
        return (
            ceil(log(MISS_PROBABILITY) / log(band_miss_rate)) if band_miss_rate else 1
        )

    def suits(self, num_shingles: int, min_containment: float) -> bool:
        """Return whether every template copy meeting `min_containment` has a similar window.

        At any offset, the copy spans a minimum number of disjoint windows, and at least one of
        them has no more than the average number of changed shingles.
        """
        num_windows = (num_shingles - self.stride + 1) // self.width
        if num_windows < 1:
            return False
        max_changed = (
            num_shingles - ceil(round(min_containment * num_shingles, 9))
        ) // num_windows
        return self.width - max_changed >= round(
            self.similarity * (self.width + max_changed), 9
        )

    def windows(self, hashes: Column, stride: int) -> Column:
        """Return sliding windows over `let`-bound shingle hashes as (`start`, `hashes`) structs."""
        num_windows = F.floor((F.size(hashes) - self.width) / stride).cast("int") + 1
        return F.transform(
            index_range(num_windows),
            lambda k: F.struct(
                (k * stride).alias("start"),
                F.slice(hashes, k * stride + 1, self.width).alias("hashes"),
            ),
        )

    def multipliers(self) -> Column:
        """Return one multiplier per row of each band. Odd multipliers permute 32-bit integers."""
        rng = Random(self.width)
        bands = [
            [rng.getrandbits(32) | 1 for _ in BAND_ROW_COLUMNS]
            for _ in range(self.bands)
        ]
        if self.similarity == 1:
            # Only identical windows need to collide, so the second row can reverse the first row's
            # hash order. This stops a single common shingle from determining the whole band.
            bands[0][1] = (1 << 32) - bands[0][0]

        def to_struct(band: list[int]) -> Column:
            return F.struct(
                *(
                    F.lit(n).cast("long").alias(row)
                    for n, row in zip(band, BAND_ROW_COLUMNS)
                )
            )

        return F.array(*map(to_struct, bands))


# Each template uses the first suitable config. Wide windows produce few false positives. Notices
# too short for them fall back to narrow windows, at least one of which is guaranteed unchanged.
LSH_CONFIGS = (LshConfig(width=12, similarity=0.6), LshConfig(width=2, similarity=1.0))


def scan_licenses(
    docs_df: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Return `doc_id` and its license `notices`, sorted by position, for each input row.

    `templates` are (license, text) pairs with at least three words of text. Each notice has `start`
    and `stop` (zero-based word offsets), `license` and `containment`. Matching ignores case and
    punctuation. Exact copies are always detected; a copy with word substitutions that retains
    `min_containment` of the shingles is missed with probability at most 0.001. Overlapping matches
    are resolved by highest containment, then longest template, then template order.

    Null and empty texts have no notices. Duplicate rows each get the same result, even with a null
    id. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    templates_df = _build_template_table(
        docs_df.sparkSession, templates, min_containment
    )
    texts_df = select_keyed_texts(docs_df)
    index_df = _compute_lsh_bands(templates_df, every_shingle=True).where(
        F.size("hashes") == F.col("width")
    )
    index_df = index_df.select(
        "band", "template", "length", F.col("start").alias("offset")
    )
    origin = (F.col("start") - F.col("offset")).alias("origin")
    candidates_df = (
        _compute_lsh_bands(texts_df, every_shingle=False)
        .join(F.broadcast(materialize(index_df)), "band")
        .groupBy("key", "template", "length", origin)
        .agg(F.count("*").alias("collisions"))
    )
    matches_df = _verified(materialize(candidates_df), texts_df, templates_df).where(
        F.col("containment") >= min_containment
    )
    max_length = max(_word_count(text) for _, text in templates)
    notice = F.struct("start", "stop", "license", "containment")
    notices_df = (
        _select_best_matches(matches_df, max_length)
        .groupBy("key")
        .agg(F.collect_set(notice).alias("notices"))
    )
    notices = F.sort_array(F.coalesce("notices", F.array())).alias("notices")
    return (
        texts_df.select("key")
        .join(notices_df, "key", "left")
        .select("key.doc_id", notices)
    )


def _tokenize() -> Column:
    return words(F.lower("text"), SEPARATORS)


def _word_count(text: str) -> int:
    return len(re.findall(r"[^\W_]+", text))


def _shingles(tokens: Column, combine: Callable[..., Column]) -> Column:
    starts = index_range(F.size(tokens) - (SHINGLE_WORDS - 1))
    return F.transform(
        starts, lambda i: combine(*(tokens[i + k] for k in range(SHINGLE_WORDS)))
    )


def _join_tokens(*tokens: Column) -> Column:
    return F.concat_ws(" ", *tokens)


def _build_template_table(
    spark: SparkSession, templates: Sequence[tuple[str, str]], min_containment: float
) -> DataFrame:
    lengths = [_word_count(text) for _, text in templates]
    if not 0 < sum(lengths) <= MAX_TEMPLATE_WORDS:
        raise ValueError(f"scan for 1 to {MAX_TEMPLATE_WORDS} template words at a time")

    def build_entry(license_id: str, text: str, length: int) -> Column:
        configs = [
            c
            for c in LSH_CONFIGS
            if c.suits(length - SHINGLE_WORDS + 1, min_containment)
        ]
        if not configs:
            raise ValueError(
                f"no bands are sure to find {min_containment:.0%} of {text!r}"
            )
        values = {
            "license": license_id,
            "text": text,
            "length": length,
            "width": configs[0].width,
        }
        return F.struct(
            *(F.lit(value).alias(column) for column, value in values.items())
        )

    entries = F.array(
        *(build_entry(*template, n) for template, n in zip(templates, lengths))
    )
    entries_df = spark.range(1, numPartitions=1).select(
        F.posexplode(entries).alias("template", "of")
    )
    return materialize(entries_df.select("template", "of.*"))


def _compute_lsh_bands(texts_df: DataFrame, every_shingle: bool) -> DataFrame:
    """Return one row per LSH band per window of `text`, with the window's `start` and `hashes`."""

    def build_windows(hashes: Column) -> Column:
        return F.concat(
            *(c.windows(hashes, 1 if every_shingle else c.stride) for c in LSH_CONFIGS)
        )

    # All windows share the widest config's expression; narrow ones are padded with their first
    # hash. Every input is non-nullable, which keeps the generated code small enough to compile.
    hashes, (widest_config, *other_configs) = F.col("hashes"), LSH_CONFIGS
    slots = {
        f"slot_{k}": F.coalesce(F.get(hashes, k), F.col("first")).cast("long")
        for k in range(widest_config.width)
    }
    minhashes = (
        F.least(*((F.col(slot) * F.col(row)).bitwiseAND(0xFFFFFFFF) for slot in slots))
        for row in BAND_ROW_COLUMNS
    )
    multipliers = widest_config.multipliers()
    for config in other_configs:
        matches_width = F.size(hashes) == config.width
        multipliers = F.when(matches_width, config.multipliers()).otherwise(multipliers)
    shingle_hashes = let(_tokenize(), lambda tokens: _shingles(tokens, F.hash))
    return (
        texts_df.withColumn("text", let(shingle_hashes, build_windows))
        .select("*", F.inline_outer("text"))
        .withColumn("first", F.coalesce(F.get(hashes, 0), F.lit(0)))
        .withColumns(slots)
        .select("*", F.inline(multipliers))
        .withColumn("band", F.xxhash64(*minhashes))
    )


def _verified(
    candidates_df: DataFrame, texts_df: DataFrame, templates_df: DataFrame
) -> DataFrame:
    """Compute each candidate template's exact `containment` in the tokens around its position."""
    candidate = F.struct("template", "length", "origin", "collisions")
    grouped_df = candidates_df.groupBy("key").agg(
        F.collect_list(candidate).alias("places")
    )

    def extract_region(tokens: Column, candidate: Column) -> Column:
        padding = F.floor(candidate["length"] / 4).cast("int")
        start = F.greatest(candidate.origin, F.lit(0))
        stop = candidate.origin + candidate["length"]
        padded_start = F.greatest(candidate.origin - padding, F.lit(0))
        return F.struct(
            candidate.template.alias("template"),
            candidate.collisions.alias("collisions"),
            start.alias("start"),
            F.least(stop, F.size(tokens)).alias("stop"),
            F.slice(tokens, padded_start + 1, stop + padding - padded_start).alias(
                "nearby"
            ),
        )

    regions = let(
        _tokenize(),
        lambda tokens: F.transform("places", lambda c: extract_region(tokens, c)),
    )
    template_shingles = F.array_distinct(
        let(_tokenize(), lambda tokens: _shingles(tokens, _join_tokens))
    )
    matched_shingles = F.array_intersect(
        "shingles", _shingles(F.col("nearby"), _join_tokens)
    )
    return (
        join_texts(grouped_df, texts_df)
        .select("key", F.inline(regions))
        .join(
            F.broadcast(
                templates_df.select(
                    "template", "license", template_shingles.alias("shingles")
                )
            ),
            "template",
        )
        .withColumn("containment", F.size(matched_shingles) / F.size("shingles"))
    )


def _select_best_matches(matches_df: DataFrame, max_distance: int) -> DataFrame:
    """Drop matches that are at least half covered by a higher-scoring match.

    The window frame spans `max_distance` words on either side rather than the whole document.
    """
    start = F.col("start")
    stop = F.col("stop")
    num_shingles = F.size("shingles")
    score = F.struct(
        "containment", num_shingles, -F.col("template"), "collisions", start, stop
    )
    window_spec = (
        Window.partitionBy("key")
        .orderBy("start")
        .rangeBetween(-max_distance, max_distance)
    )

    def suppresses_match(other: Column) -> Column:
        overlap = F.least(stop, other.stop) - F.greatest(start, other.start)
        return (other.merit > F.col("merit")) & (2 * overlap >= stop - start)

    nearby_matches = F.collect_list(F.struct("start", "stop", "merit")).over(
        window_spec
    )
    scored_df = matches_df.withColumn("merit", score).withColumn(
        "rivals", nearby_matches
    )
    return scored_df.where(~F.exists("rivals", suppresses_match))
