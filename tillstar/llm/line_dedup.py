"""Remove near-duplicate lines with an exact set-similarity join, keeping the first occurrence.

The join follows Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
Tokens are sorted by ascending frequency and lines are joined on their prefix tokens. Length and
positional filters prune most candidate pairs, and the rest are verified by exact Jaccard similarity.

One earlier match is enough to remove a line, so two steps resolve large groups before the join to
avoid generating all their pairs: lines with identical token sets are deduplicated, and lines in a
cluster with the same trailing prefix tokens are compared with its earliest lines (the leaders).
"""

from collections.abc import Callable
from contextlib import AbstractContextManager
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.frames import broadcast_if_small, pack_rows, unpack_rows
from tillstar.llm.line_signatures import SKETCH_WIDTH, tokenize_line, sign_lines
from tillstar.llm.text import WHITESPACE_CHARS, index_range, let, text_or_empty
from tillstar.operators.ranking import top_k
from tillstar.sources.scratch import materialize, release

SIMILARITY_THRESHOLD = 0.8
# Minimum cluster size and maximum leaders per cluster. Both affect performance only, not results.
CLUSTER_SIZE_THRESHOLD = 4
MAX_CLUSTER_LEADERS = 256
# Broadcast the removed line numbers only if their total count is within this limit.
MAX_BROADCAST_LINES = 5_000_000

# `doc` and `spot` define the global line order. `spot` holds the line number in its low bits and,
# if there are duplicate ids, a text hash in its high bits.
POSITION_COLUMNS = ("doc", "spot")
FILTER_COLUMNS = ("size", "bits", "odd_bits")
TOKEN_SET_COLUMNS = ("set_a", "set_b")
LINE_BITS = 32

SignatureFunction = Callable[[DataFrame, Fraction], AbstractContextManager[DataFrame]]


def dedup_lines(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    sign: SignatureFunction = sign_lines,
) -> DataFrame:
    """Return `doc_id`, deduplicated `text`, `n_lines` and 0-based `removed_lines` per input row.

    Text is split on line feeds, and a line's tokens are its distinct, unnormalized words. A line is
    removed if its Jaccard similarity to any earlier line, removed or not, is at least `threshold`.
    Lines are ordered by integer `doc_id`, then by line number.

    Blank lines and null texts are preserved. Rows with a null id sort last, and ties are broken by
    text hash. Rows with the same id and text count as one document and each receive its result.
    Other columns are ignored, and empty input yields empty output. `sign` does not affect results:
    the default needs no Python on the executors, while `sign_lines_in_arrow` is faster.
    """
    return _remove_matched_lines(docs.select("doc_id", "text"), threshold, sign).select(
        "row.doc_id",
        "text",
        "n_lines",
        F.coalesce("removed", F.array()).alias("removed_lines"),
    )


def drop_duplicate_lines(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    sign: SignatureFunction = sign_lines,
) -> DataFrame:
    """Deduplicate lines as in `dedup_lines`, preserving all input columns.

    Documents left blank by line removal are dropped. `n_chars`, if present, is updated to match.
    """
    deduped_df = _remove_matched_lines(docs, threshold, sign)
    is_unchanged = F.col("removed").isNull()
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(is_unchanged, F.col("row.n_chars")).otherwise(n_chars)
        )
    retained_df = deduped_df.where(
        is_unchanged | F.col("text").rlike(f"[^{WHITESPACE_CHARS}]")
    )
    return unpack_rows(retained_df.select(row.alias("row")))


def _remove_matched_lines(
    docs: DataFrame, threshold: float, sign: SignatureFunction
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    start_position = _document_start_position(docs)
    lines = _explode_lines(docs, start_position)
    duplicates_df = _find_duplicate_positions(
        lines, Fraction(threshold).limit_denominator(10_000), sign
    )
    line_number = F.col("spot").bitwiseAND((1 << LINE_BITS) - 1)
    removals_df = duplicates_df.groupBy(
        "doc", (F.col("spot") - line_number).alias("spot")
    ).agg(F.sort_array(F.collect_set(line_number.cast("int"))).alias("removed"))

    def join_remaining_lines(text_lines: Column) -> Column:
        remaining_indices = F.array_except(index_range(F.size(text_lines)), "removed")
        return F.array_join(
            F.transform(remaining_indices, lambda i: text_lines[i]), "\n"
        )

    text = F.col("row.text")
    n_lines = F.array_size(F.split(text, "\n"))
    removals_df = materialize(removals_df)
    if duplicates_df.count() <= MAX_BROADCAST_LINES:
        removals_df = broadcast_if_small(removals_df)
    joined_df = pack_rows(docs, *start_position).join(
        removals_df, list(POSITION_COLUMNS), "left"
    )
    deduped_text = F.when(F.col("removed").isNull(), text).otherwise(
        let(F.split(text, "\n"), join_remaining_lines)
    )
    return joined_df.withColumns(
        {"text": deduped_text, "n_lines": F.zeroifnull(n_lines).cast("long")}
    )


def _document_start_position(docs: DataFrame) -> list[Column]:
    """Return the `doc` and `spot` columns for a document's first line.

    If ids are unique, `spot` omits the text hash so that it compresses better.
    """
    doc_id = F.col("doc_id").cast("long")
    text_hash = F.xxhash64(text_or_empty())
    duplicate_ids_df = (
        docs.groupBy(doc_id.alias("doc")).count().where("doc IS NOT NULL AND count > 1")
    )
    start_offset = (
        F.lit(0).cast("long")
        if duplicate_ids_df.isEmpty()
        else F.shiftleft(text_hash, LINE_BITS)
    )
    fallback_id = F.shiftrightunsigned(text_hash, 2) + (1 << 62)
    return [F.coalesce(doc_id, fallback_id).alias("doc"), start_offset.alias("spot")]


def _explode_lines(docs: DataFrame, start_position: list[Column]) -> DataFrame:
    texts_df = docs.select(
        F.inline(F.array(F.struct(*start_position))), text_or_empty().alias("text")
    )
    lines = texts_df.select(
        *POSITION_COLUMNS, F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    return lines.select("doc", (F.col("spot") + F.col("number")).alias("spot"), "line")


def _find_duplicate_positions(
    lines: DataFrame, threshold: Fraction, sign: SignatureFunction
) -> DataFrame:
    """Return the positions of all lines with an earlier match. Positions may be repeated."""
    is_repeat = (F.struct(*POSITION_COLUMNS) > F.col("seen_by")).eqNullSafe(True)
    prefix = F.when(~is_repeat, F.col("prefix")).alias("prefix")
    with sign(lines, threshold) as signatures_df:
        joined_df = signatures_df.join(
            broadcast_if_small(_find_repeated_token_sets(signatures_df)),
            list(TOKEN_SET_COLUMNS),
            "left",
        )
        flagged_df = materialize(
            joined_df.select(
                *POSITION_COLUMNS, *FILTER_COLUMNS, prefix, is_repeat.alias("is_repeat")
            )
        )
    exact_matches_df = materialize(
        flagged_df.where("is_repeat").select(*POSITION_COLUMNS)
    )
    distinct_df = flagged_df.where("NOT is_repeat").drop("is_repeat")
    cluster_matches_df = _match_cluster_leaders(distinct_df, lines, threshold)
    prefix_matches_df = _verified(
        _find_candidate_pairs(distinct_df, cluster_matches_df, threshold),
        lines,
        threshold,
    )
    release(flagged_df)
    return exact_matches_df.union(cluster_matches_df).union(prefix_matches_df)


def _find_repeated_token_sets(signatures_df: DataFrame) -> DataFrame:
    """Return each repeated token set with `seen_by`, an upper bound on its first position.

    The bound lies in the first document containing the set and is computed without a sort. Any
    duplicates it misses are handled by near-duplicate matching.
    """
    offset_bound = F.when(F.min("doc") == F.max("doc"), F.min("spot")).otherwise(
        F.max("spot")
    )
    seen_by = F.struct(F.min("doc").alias("doc"), offset_bound.alias("spot"))
    token_sets_df = signatures_df.groupBy(*TOKEN_SET_COLUMNS).agg(
        F.count("*").alias("lines"), seen_by.alias("seen_by")
    )
    return materialize(token_sets_df.where("lines > 1").drop("lines"))


def _match_cluster_leaders(
    distinct_df: DataFrame, lines: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the positions of cluster members that match one of their cluster's leaders.

    Near duplicates differ mostly in rare tokens, so their prefixes end in one of a few token pairs,
    which serve as cluster keys. Leaders are the earliest lines with that pair anywhere in their
    prefix. The semi join stops at the first match; unmatched lines fall through to the prefix join.
    """
    prefix = F.col("prefix")
    cluster_key = F.hash(F.try_element_at(prefix, F.lit(-2)), F.element_at(prefix, -1))
    keyed_df = distinct_df.withColumn("ending", cluster_key)
    clusters_df = (
        keyed_df.groupBy("ending")
        .count()
        .where(F.col("count") >= CLUSTER_SIZE_THRESHOLD)
    )
    clusters_df = broadcast_if_small(materialize(clusters_df.drop("count")))
    members_df = materialize(keyed_df.join(clusters_df, "ending", "left_semi"))
    texts_df = _lookup_lines(members_df.select(*POSITION_COLUMNS), lines)

    bigram_hashes = F.transform(
        prefix, lambda token, i: F.hash(F.get(prefix, i - 1), token)
    )
    leader_candidates_df = members_df.withColumn(
        "ending", F.explode(bigram_hashes)
    ).join(clusters_df, "ending", "left_semi")
    leaders_df = top_k(
        leader_candidates_df.drop("prefix"),
        ["ending"],
        list(map(F.col, POSITION_COLUMNS)),
        MAX_CLUSTER_LEADERS,
    )
    x, y = (
        df.join(texts_df, list(POSITION_COLUMNS)) for df in (members_df, leaders_df)
    )
    is_candidate = (
        F.expr("x.ending = y.ending") & _y_is_earlier() & _may_match(threshold)
    )
    matched_df = x.alias("x").join(
        y.alias("y"), is_candidate & _are_similar(threshold), "left_semi"
    )
    return materialize(matched_df.select(*POSITION_COLUMNS).distinct())


def _find_candidate_pairs(
    distinct_df: DataFrame, matched_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the pairs that pass all filters and whose later line is not already in `matched_df`.

    The longer line `x` probes with its full prefix. The shorter line `y` only needs the rarer half
    of its prefix indexed, and only in the length buckets it can match, so most lines that share a
    token are never paired. Pairs of two already matched lines are also skipped.
    """
    matched_df = broadcast_if_small(matched_df.withColumn("settled", F.lit(True)))
    postings_df = distinct_df.join(matched_df, list(POSITION_COLUMNS), "left").select(
        *POSITION_COLUMNS,
        *FILTER_COLUMNS,
        F.col("settled").isNull().alias("is_open"),
        F.posexplode("prefix").alias("position", "token"),
    )
    # Positional filter: tokens before the first shared token cannot contribute to the overlap.
    remaining_x = F.expr("x.size - x.position")
    remaining_y = F.expr("y.size - y.position")
    y_is_shorter = (
        F.expr("y.size < x.size") | F.expr("y.size = x.size") & _y_is_earlier()
    )
    filters = (
        _may_match(threshold)
        & y_is_shorter
        & _meets_threshold(F.least(remaining_x, remaining_y), threshold)
    )

    weight = threshold.numerator + threshold.denominator
    max_match_size = F.expr(
        f"bigint(size - position) * {weight} DIV {threshold.numerator} - size"
    )
    length_bucket = _length_bucket(F.col("size"))
    index_buckets = F.explode(F.sequence(length_bucket, _length_bucket(max_match_size)))
    index_df = _add_bucket_to_token(
        postings_df.where(max_match_size >= F.col("size")), index_buckets
    ).alias("y")

    def probe_index(probe_df: DataFrame, later_is_unmatched: Column) -> DataFrame:
        condition = F.expr("x.token = y.token") & filters & later_is_unmatched
        return _select_pair_positions(
            _add_bucket_to_token(probe_df, length_bucket)
            .alias("x")
            .join(index_df, condition)
        )

    unmatched_pairs_df = probe_index(
        postings_df.where("is_open"), _y_is_earlier() | F.col("y.is_open")
    )
    matched_postings_df = broadcast_if_small(
        materialize(postings_df.where("NOT is_open"))
    )
    return unmatched_pairs_df.union(
        probe_index(matched_postings_df, ~_y_is_earlier() & F.col("y.is_open"))
    ).distinct()


def _length_bucket(size: Column) -> Column:
    """Return the log2 bucket for a token count.

    Finer buckets would index too many lines twice. Bucket width does not affect results.
    """
    return F.zeroifnull(F.log2(size).cast("int"))


def _add_bucket_to_token(postings_df: DataFrame, length_bucket: Column) -> DataFrame:
    """Combine the token and length bucket into one join key, as a single integer sorts fastest.

    Key collisions only add candidate pairs.
    """
    join_key = F.col("token").bitwiseXOR(
        F.shiftleft("class", SKETCH_WIDTH.bit_length() - 1)
    )
    return postings_df.withColumn("class", length_bucket).withColumn("token", join_key)


def _meets_threshold(
    overlap: Column, threshold: Fraction, size_sum_expr: str = "x.size + y.size"
) -> Column:
    """Check whether `overlap` shared tokens meet the Jaccard threshold, using integer arithmetic."""
    weight = threshold.numerator + threshold.denominator
    return (
        overlap.cast("long") * weight
        >= F.expr(size_sum_expr).cast("long") * threshold.numerator
    )


def _may_match(threshold: Fraction) -> Column:
    """Check whether lines `x` and `y` pass the length and bitmap filters."""

    def can_meet_threshold(hamming_distance: Column) -> Column:
        return _meets_threshold(
            F.shiftright(F.expr("x.size + y.size") - hamming_distance, 1), threshold
        )

    bits_xor = F.expr("x.bits ^ y.bits")
    odd_bits_xor = F.coalesce(F.expr("x.odd_bits ^ y.odd_bits"), F.lit(0))
    # The first check is implied by the second, but it is cheaper and prunes most pairs.
    return (
        can_meet_threshold(F.bit_count(bits_xor))
        & can_meet_threshold(
            F.bit_count(odd_bits_xor) + F.bit_count(bits_xor.bitwiseXOR(odd_bits_xor))
        )
        & _meets_threshold(F.least("x.size", "y.size"), threshold)
    )


def _y_is_earlier() -> Column:
    return F.expr("y.doc < x.doc OR y.doc = x.doc AND y.spot < x.spot")


def _select_pair_positions(pairs: DataFrame) -> DataFrame:
    positions = F.struct("x.doc", "x.spot"), F.struct("y.doc", "y.spot")
    later = F.greatest(*positions).alias("later")
    earlier = F.least(*positions).alias("earlier")
    return pairs.select(later, earlier, F.expr("x.size + y.size AS sizes"))


def _are_similar(threshold: Fraction, size_sum_expr: str = "x.size + y.size") -> Column:
    shared_tokens = F.array_intersect(
        tokenize_line(F.col("x.line")), tokenize_line(F.col("y.line"))
    )
    return _meets_threshold(F.size(shared_tokens), threshold, size_sum_expr)


def _lookup_lines(positions_df: DataFrame, lines: DataFrame) -> DataFrame:
    """Re-read the lines at the given positions as text, which is smaller than token arrays."""
    return materialize(
        lines.join(
            broadcast_if_small(positions_df), list(POSITION_COLUMNS), "left_semi"
        )
    )


def _verified(pairs: DataFrame, lines: DataFrame, threshold: Fraction) -> DataFrame:
    """Verify pairs by exact Jaccard similarity and return the later position of each match."""
    pairs = materialize(pairs)
    positions_df = materialize(
        pairs.select(F.inline(F.array("later", "earlier"))).distinct()
    )
    texts_df = _lookup_lines(positions_df, lines).select(
        F.struct(*POSITION_COLUMNS).alias("place"), "line"
    )
    joined_df = pairs.join(texts_df.alias("x"), F.expr("later = x.place"))
    joined_df = joined_df.join(texts_df.alias("y"), F.expr("earlier = y.place"))
    matched_df = joined_df.where(_are_similar(threshold, "sizes"))
    return materialize(matched_df.select("later.*").distinct())
