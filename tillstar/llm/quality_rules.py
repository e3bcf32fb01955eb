"""Quality rules with adaptive thresholds per language and source.

Distributions vary by group: German words are long, and programming forums are full of symbols. Each
signal is therefore summarized in a quantile sketch per language and source, and outliers are
rejected using bounds based on the group's interquartile range (IQR). Unlike a percentile cutoff,
IQR bounds drop nothing from a group that is entirely clean.

The sketch counts values in logarithmic buckets (Masson et al., "DDSketch", 2019). Sketches merge
by adding counts, so large sources are aggregated map-side, the result is independent of
partitioning, and stored sketches from multiple crawls can be combined with a union.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.frames import expand_struct_once, pack_rows, unpack_rows
from tillstar.llm.text import (
    WHITESPACE_CHARS,
    count_chars,
    count_covered_positions,
    ngram_hashes,
    let,
    text_or_empty,
    words,
)
from tillstar.operators.skew import equi_join, lookup_join
from tillstar.sources.scratch import materialize

GROUP_COLUMNS = ("lang", "source")
SYMBOLS = "#*$%&|<>"

# Fixed length and repetition limits that apply to every group.
MIN_WORDS = 10
REPEAT_NGRAM_SIZE = 5
MAX_REPEAT_PERCENT = 20

# Quantiles have at most 1% relative error. Values below the minimum share one bucket.
BUCKET_GROWTH = 1.02
MIN_SKETCH_VALUE = 1e-4


@dataclass(frozen=True)
class Rule:
    """An outlier check on a ratio of two counts: an upper bound, plus a lower one if `two_sided`.

    `least_spread` is a floor on the IQR. Without it, a single symbol would be an outlier in a
    group where most documents have none.
    """

    name: str
    count: str
    per: str
    least_spread: float
    two_sided: bool = False

    def signal(self) -> Column:
        """Return the ratio, or null if the denominator is zero."""
        return F.try_divide(self.count, self.per)


RULES = (
    Rule("word_length", "word_chars", "n_words", 1.2, two_sided=True),
    Rule("symbols", "n_symbols", "word_chars", 0.015),
    Rule("non_letters", "n_non_letters", "word_chars", 0.12),
    Rule("capitals", "n_capitals", "word_chars", 0.1),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", 0.17),
)


def evaluate_document_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return each row's `doc_id`, group, text counts, `base_failed`, `failed_rules` and `kept`.

    The text is scanned once. Null or empty text has zero counts and fails the base rule. A null
    language or source forms its own group. Duplicate rows are all counted and get the same result.
    Thresholds are inclusive, other columns are ignored, and empty input produces empty output.
    """
    stats = materialize(
        docs.select("doc_id", *GROUP_COLUMNS, _text_stats(with_repeats=True))
    )
    thresholds = fit_thresholds(_aggregate_sketches(stats, rules), rules)
    return _apply_thresholds(stats, thresholds, rules, groups=stats)


def filter_by_quality(
    docs: DataFrame, thresholds: DataFrame | None = None, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return the rows that pass `evaluate_document_quality`, with all columns unchanged.

    If `thresholds` is omitted, they are fitted to `docs` in a cheaper first pass. The text is not
    shuffled as long as the thresholds are within the session's broadcast limit.
    """
    if thresholds is None:
        thresholds = fit_thresholds(build_quantile_sketches(docs, rules), rules)
    stats = pack_rows(docs, *GROUP_COLUMNS, _text_stats(with_repeats=True))
    return unpack_rows(
        _apply_thresholds(stats, thresholds, rules, groups=docs).where("kept")
    )


def build_quantile_sketches(
    docs: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Build sketches as (`lang`, `source`, `rule`, `bucket`, `n`) rows, mergeable by union."""
    return _aggregate_sketches(
        docs.select(*GROUP_COLUMNS, _text_stats(with_repeats=False)), rules
    )


def fit_thresholds(
    sketches: DataFrame,
    rules: Sequence[Rule] = RULES,
    reach: float = 3.0,
    min_docs: int = 50,
) -> DataFrame:
    """Compute `limits` per language and source, with a `low` and `high` threshold for each rule.

    Thresholds lie `reach` times the IQR beyond the quartiles. A source with fewer than `min_docs`
    documents in a language falls back to the merged sketch for that language.
    """
    sketches = materialize(sketches)
    by_source = _compute_iqr_bounds(sketches, GROUP_COLUMNS, rules, reach)
    by_language = _compute_iqr_bounds(sketches, ["lang"], rules, reach).select(
        "lang", F.col("limits").alias("language_limits")
    )
    joined = equi_join(
        by_source, materialize(by_language), ["lang"], "inner", null_safe=True
    )
    limits = F.when(F.col("n_docs") >= min_docs, F.col("limits"))
    return materialize(
        joined.select(
            *GROUP_COLUMNS, F.coalesce(limits, "language_limits").alias("limits")
        )
    )


def _text_stats(with_repeats: bool) -> Column:
    text = text_or_empty()
    nonblank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
    )

    def build_stats(tokens: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.concat_ws("", tokens)),
            "n_symbols": count_chars(text, SYMBOLS),
            "n_non_letters": count_chars(text, rf"^\p{{L}}\p{{M}}{WHITESPACE_CHARS}"),
            "n_capitals": count_chars(text, r"\p{Lu}"),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        }
        if with_repeats:
            counts["n_repeat_words"] = let(
                ngram_hashes(tokens, REPEAT_NGRAM_SIZE), _count_repeated_words
            )
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    return expand_struct_once(
        let(
            words(text),
            lambda tokens: let(
                nonblank_lines, lambda lines: build_stats(tokens, lines)
            ),
        )
    )


def _count_repeated_words(grams: Column) -> Column:
    """Count the words covered by duplicate n-grams. Sorting makes duplicates adjacent."""

    def attach_span(gram: Column, start: Column) -> Column:
        span = F.struct(start.alias("start"), (start + REPEAT_NGRAM_SIZE).alias("stop"))
        return F.struct(gram.alias("gram"), span.alias("span"))

    def find_duplicates(sorted_grams: Column) -> Column:
        return F.filter(
            sorted_grams,
            lambda entry, k: (entry.gram == F.get(sorted_grams, k - 1).gram)
            | (entry.gram == F.get(sorted_grams, k + 1).gram),
        )

    duplicates = let(F.sort_array(F.transform(grams, attach_span)), find_duplicates)
    all_unique = F.size(F.array_distinct(grams)) == F.size(grams)
    return F.when(all_unique, 0).otherwise(count_covered_positions(duplicates.span))


def _aggregate_sketches(stats: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    def bucketize(rule: Rule) -> Column:
        bucket = F.round(
            F.log(BUCKET_GROWTH, F.greatest(rule.signal(), F.lit(MIN_SKETCH_VALUE)))
        )
        return F.struct(
            F.lit(rule.name).alias("rule"), bucket.cast("int").alias("bucket")
        )

    return (
        stats.where(F.col("n_words") >= MIN_WORDS)
        .select(*GROUP_COLUMNS, F.inline(F.array(*map(bucketize, rules))))
        .groupBy(*GROUP_COLUMNS, "rule", "bucket")
        .agg(F.count("*").alias("n"))
    )


def _compute_iqr_bounds(
    sketches: DataFrame, group_cols: Sequence[str], rules: Sequence[Rule], reach: float
) -> DataFrame:
    """Merge sketches per group and compute IQR bounds. Each window partition holds one sketch."""
    window = Window.partitionBy(*group_cols, "rule")
    cdf = (
        sketches.groupBy(*group_cols, "rule", "bucket")
        .agg(F.sum("n").alias("n"))
        .withColumn("n_docs", F.sum("n").over(window))
        .withColumn(
            "share", F.sum("n").over(window.orderBy("bucket")) / F.col("n_docs")
        )
    )

    def estimate_quantile(rule: Rule, probability: float) -> Column:
        at_or_above = (F.col("rule") == rule.name) & (F.col("share") >= probability)
        return F.pow(BUCKET_GROWTH, F.min(F.when(at_or_above, F.col("bucket"))))

    def compute_bounds(rule: Rule) -> Column:
        q1 = estimate_quantile(rule, 0.25)
        q3 = estimate_quantile(rule, 0.75)
        margin = reach * F.greatest(q3 - q1, F.lit(rule.least_spread))
        low = q1 - margin if rule.two_sided else F.lit(0.0)
        return F.struct(low.alias("low"), (q3 + margin).alias("high")).alias(rule.name)

    return cdf.groupBy(*group_cols).agg(
        F.max("n_docs").alias("n_docs"),
        F.struct(*map(compute_bounds, rules)).alias("limits"),
    )


def _apply_thresholds(
    stats: DataFrame, thresholds: DataFrame, rules: Sequence[Rule], groups: DataFrame
) -> DataFrame:
    def name_if_failed(rule: Rule) -> Column:
        limits = F.col("limits")[rule.name]
        return F.when(~rule.signal().between(limits.low, limits.high), rule.name)

    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    return (
        lookup_join(stats, thresholds, GROUP_COLUMNS, null_safe=True, skew_of=groups)
        .withColumn("base_failed", (n_words < MIN_WORDS) | is_repetitive)
        .withColumn(
            "failed_rules", F.array_compact(F.array(*map(name_if_failed, rules)))
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .drop("limits")
    )
