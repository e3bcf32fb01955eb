"""Detect PII using weak supervision, with no labelled training data.

High-recall patterns extract candidate spans, and regex, gazetteer and context labelers vote on each.
Expectation-maximisation estimates each labeler's reliability per PII kind, turning the votes into
soft labels. These train the final span classifier, a logistic model that also uses a span's shape,
words and context, so it generalizes to spans that no gazetteer or cue covers.

Texts are read once and never shuffled. Reliabilities are estimated from all candidates, while the
classifier is trained on a bounded sample, stratified so that rare vote patterns are represented.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.frames import select_keyed_texts
from tillstar.llm.label_model import LabelModel
from tillstar.llm.pii_labelers import CONTEXT_CHARS, PII_KINDS, LABELERS, PiiKind
from tillstar.llm.span_classifier import fit_weights, probability, span_features
from tillstar.llm.text import let
from tillstar.operators.ranking import top_k
from tillstar.sources.scratch import materialize

# Maximum number of training spans per PII kind and vote pattern.
SPANS_PER_PATTERN = 1_000


def detect_pii(
    docs: DataFrame,
    kinds: Sequence[PiiKind] = PII_KINDS,
    spans_per_pattern: int = SPANS_PER_PATTERN,
) -> DataFrame:
    """Return `doc_id` and `spans` per input row, with spans sorted in `kinds` order, then by start.

    Each span has `kind`, `start` and `stop` (0-based code point offsets, `stop` exclusive), `certain`
    and the classifier's `probability`. Spans marked `certain` are always kept, even if they overlap.
    Others are kept if their probability exceeds 0.5 and they overlap no `certain` span.

    Null and empty texts have no spans. Duplicate rows count once and receive the same result, even
    with a null id. Other columns are ignored, and empty input yields empty output.
    """
    candidates_df = materialize(
        select_keyed_texts(docs).select(
            "key", _extract_candidates(kinds).alias("proposals")
        )
    )
    votes_df = materialize(_apply_labelers(candidates_df, kinds))
    weights = _train_classifier(votes_df, spans_per_pattern)
    scored_df = votes_df.withColumn(
        "probability", probability(F.col("features"), weights)
    )
    kind_name = F.array(*(F.lit(kind.name) for kind in kinds))[F.col("kind")].alias(
        "kind"
    )
    span = F.struct(
        "kind",
        F.struct(kind_name, "start", "stop", "certain", "probability").alias("span"),
    )
    detected_df = (
        _filter_accepted_spans(scored_df)
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(span)).alias("found"))
    )
    return candidates_df.join(detected_df, "key", "left").select(
        "key.doc_id", F.coalesce("found.span", F.array()).alias("spans")
    )


def fit_label_models(votes_df: DataFrame) -> dict[int, LabelModel]:
    """Fit a label model for each `kind` with `votes`, collecting at most 27 rows per kind."""
    counts_by_kind = defaultdict(dict)
    for kind, votes, count in votes_df.groupBy("kind", "votes").count().collect():
        counts_by_kind[kind][tuple(votes)] = count
    return {
        kind: LabelModel.fit(vote_counts, len(LABELERS))
        for kind, vote_counts in counts_by_kind.items()
    }


def _extract_candidates(kinds: Sequence[PiiKind]) -> Column:
    """Extract all candidate spans, each with its context and the length of the preceding gap."""
    text = F.col("text")
    prefilters = list(dict.fromkeys(kind.clue for kind in kinds))

    def build_candidates(kind_index: int, spans: Column, gaps: Column) -> Column:
        return F.transform(
            spans,
            lambda span, i: F.struct(
                F.lit(kind_index).alias("kind"),
                i.alias("ordinal"),
                F.length(gaps[i]).alias("gap"),
                span.alias("span"),
                F.right(gaps[i], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    def extract_for_kind(
        kind_index: int, kind: PiiKind, prefilter_matches: Column
    ) -> Column:
        spans = F.regexp_extract_all(text, F.lit(kind.candidates), 0)
        candidates = let(
            F.split(text, kind.candidates),
            lambda gaps: build_candidates(kind_index, spans, gaps),
        )
        return F.when(
            prefilter_matches[prefilters.index(kind.clue)], candidates
        ).otherwise(F.array())

    return let(
        F.array(*(text.rlike(pattern) for pattern in prefilters)),
        lambda prefilter_matches: F.concat(
            *(
                extract_for_kind(i, kind, prefilter_matches)
                for i, kind in enumerate(kinds)
            )
        ),
    )


def _apply_labelers(candidates_df: DataFrame, kinds: Sequence[PiiKind]) -> DataFrame:
    """Return one row per candidate span with its offsets, `votes` and `features`."""
    span, before, after, kind_index = map(F.col, ("span", "before", "after", "kind"))
    votes = (
        F.when(kind_index == i, kind.votes(span, before, after))
        for i, kind in enumerate(kinds)
    )
    is_certain = F.lit([kind.certain for kind in kinds])[kind_index] & (
        F.col("votes.regex") > 0
    )
    # Spark's regex extraction returns no offsets, so use a running sum of gap and span lengths.
    cumulative_window = Window.partitionBy("key", "kind").orderBy("ordinal")
    return (
        candidates_df.select("key", F.inline("proposals"))
        .distinct()
        .withColumn(
            "stop", F.sum(F.col("gap") + F.length(span)).over(cumulative_window)
        )
        .withColumn("votes", F.coalesce(*votes))
        .select(
            "key",
            "kind",
            (F.col("stop") - F.length(span)).alias("start"),
            "stop",
            "votes",
            is_certain.alias("certain"),
            span_features(kind_index, F.col("votes"), span, before, after).alias(
                "features"
            ),
        )
    )


def _train_classifier(votes_df: DataFrame, spans_per_pattern: int) -> list[float]:
    """Fit the classifier weights on a stratified sample of soft-labelled spans.

    Spans on which all labelers abstain are excluded from training; the classifier alone scores them.
    """
    models = fit_label_models(votes_df)
    labelled_df = votes_df.where(" OR ".join(f"votes.{name} != 0" for name in LABELERS))
    sample_df = top_k(
        labelled_df, ["kind", "votes"], [F.xxhash64("key", "start")], spans_per_pattern
    )
    rows = sorted(sample_df.select("kind", "votes", "features").collect())
    labels = [models[row.kind].probability(tuple(row.votes)) for row in rows]
    return fit_weights([row.features for row in rows], labels)


def _filter_accepted_spans(scored_df: DataFrame) -> DataFrame:
    is_certain, start, stop = map(F.col, ("certain", "start", "stop"))
    doc_window = Window.partitionBy("key")
    last_stop = F.max(F.when(is_certain, stop)).over(doc_window.orderBy(start))
    next_start = F.min(F.when(is_certain, start)).over(doc_window.orderBy(start.desc()))
    overlaps = F.coalesce((last_stop > start) | (next_start < stop), F.lit(False))
    positive_df = scored_df.where(is_certain | (F.col("probability") > 0.5))
    return positive_df.withColumn("overlaps", overlaps).where(
        is_certain | ~F.col("overlaps")
    )
