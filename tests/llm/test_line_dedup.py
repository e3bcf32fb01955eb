"""Test that the similarity join removes the same lines as a brute-force pairwise comparison."""

import re
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    replace_random_words,
    sort_rows,
    make_document_rows,
    generate_sentence,
)
from tillstar.llm import line_dedup
from tillstar.llm.line_dedup import dedup_lines, drop_duplicate_lines
from tillstar.llm.line_signatures import SKETCH_WIDTH, sign_lines
from tillstar.llm.line_signatures_arrow import sign_lines_in_arrow
from tillstar.llm.queries import deduplicated_lines

SIGNATURE_FUNCTIONS = (sign_lines, sign_lines_in_arrow)
CASES = (("0.8", None), ("0.8", "at_scale"), ("0.55", None))


def brute_force_dedup(rows, threshold):
    seen_word_sets = []
    for doc_id, text, *_ in rows:
        lines, removed = [] if text is None else text.split("\n"), []
        for line_no, line in enumerate(lines):
            if words := set(line.encode().split()):
                if any(
                    len(words & other) >= threshold * len(words | other)
                    for other in seen_word_sets
                ):
                    removed.append(line_no)
                seen_word_sets.append(words)
        deduped_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        yield doc_id, text and deduped_text, len(lines), removed


def make_line_variant(rng, line):
    words = replace_random_words(
        rng, line, rng.randint(0, 1 + line.count(" ") // 9)
    ).split()
    words = (
        words[rng.randint(0, len(words) // 6) :]
        + generate_sentence(rng, rng.randint(0, 1)).split()
    )
    return rng.choice([" ", "\t", "  "]).join(rng.sample(words, len(words)))


@pytest.mark.parametrize("sign", SIGNATURE_FUNCTIONS)
@pytest.mark.parametrize(("threshold", "scale"), CASES)
def test_dedup_matches_brute_force(request, documents, rng, threshold, scale, sign):
    if scale:
        request.getfixturevalue(scale)
    lines = [
        generate_sentence(rng, length)
        for length in (1, 2, 4, 5, 6, 9, 10, 20, 45, 85, 95, 200, 500)
    ]
    lines += ["a b c d", "a b c d e", "A B C D", "", " "]
    lines += [make_line_variant(rng, lines[7]) for _ in range(80)]
    for _ in range(350):
        lines.append(make_line_variant(rng, rng.choice(lines[:18] + lines[98:])))
    rng.shuffle(lines)
    long_line = generate_sentence(rng, 30_000)
    texts = ["\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)]
    rows = make_document_rows(
        [
            *texts,
            *EDGE_CASE_TEXTS,
            long_line,
            replace_random_words(rng, long_line, 300),
        ],
        first=-3,
    )
    result = dedup_lines(documents(rows), float(threshold), sign).collect()
    assert sort_rows(result) == sort_rows(brute_force_dedup(rows, Fraction(threshold)))


def test_detects_matches_at_threshold_across_line_lengths(documents):
    texts = []
    for size in range(1, 140):
        for overlap in (-(-4 * size // 5), -(-4 * size // 5) - 1):
            words = [f"w{size}-{overlap}-{k}" for k in range(size)]
            pair = [" ".join(words), "\v\f\r\t"[size % 4].join(words[:overlap])]
            texts += pair if size % 2 else pair[::-1]
    texts += ["twice\nother\ntwice\ntwice", "twice", "only here\nhere only\nonly here"]
    rows = make_document_rows(texts)
    result = dedup_lines(documents(rows)).collect()
    assert sort_rows(result) == sort_rows(brute_force_dedup(rows, Fraction("0.8")))


def test_large_near_duplicate_cluster_yields_few_candidate_pairs(
    documents, rng, monkeypatch
):
    line = generate_sentence(rng, 60)
    original_verify = line_dedup._verified
    pair_counts = []

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(line_dedup, "_verified", count_and_verify)
    deduped_df = drop_duplicate_lines(
        documents(
            make_document_rows(replace_random_words(rng, line, 1) for _ in range(1_500))
        )
    )
    assert [row.doc_id for row in deduped_df.collect()] == [0]
    assert sum(pair_counts) < 20 * 1_500


def test_preserves_schema_and_drops_only_emptied_documents(documents):
    menu = "home about contact imprint login"
    rows = make_document_rows(
        [f"{menu}\nfirst story", f"second tale\n\n{menu} help", f"{menu}\n ", "", None]
    )
    rows += [rows[1], (None, f"third saga\n{menu}", None, None, None)]
    rows += [
        (9, f"{word}\nshared by both", "de", None, 0) for word in ("left", "right")
    ]
    docs = documents(rows)
    deduped_df = drop_duplicate_lines(docs)
    assert deduped_df.dtypes == docs.dtypes
    result = [row[:5] for row in deduped_df.collect()]
    deduped_row = (1, "second tale\n", "en", "web", 12)
    expected = [
        rows[0],
        deduped_row,
        deduped_row,
        *rows[3:5],
        (None, "third saga", None, None, 10),
    ]
    assert sort_rows(row for row in result if row[0] != 9) == sort_rows(expected)
    assert sorted("shared" in row[1] for row in result if row[0] == 9) == [False, True]


@pytest.mark.parametrize("sign", SIGNATURE_FUNCTIONS)
@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_input_without_words(documents, texts, sign):
    assert drop_duplicate_lines(
        documents(make_document_rows(texts)), sign=sign
    ).count() == len(texts)


def test_query_plan_has_no_python_udfs(spark, frame, tmp_path, monkeypatch, capsys):
    rows = make_document_rows(
        ["a b c d e\nown words", "e d c b a\na b c d\nown words\nnew", None]
    )
    frame(DOCUMENTS_SCHEMA, *rows).write.parquet(str(tmp_path / "documents.parquet"))
    materialize = line_dedup.materialize

    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    monkeypatch.setattr(line_dedup, "materialize", explain_and_materialize)
    result = explain_and_materialize(deduplicated_lines(spark, str(tmp_path))).collect()
    assert {row.doc_id: row.removed_lines for row in result} == {
        0: "",
        1: "0,1,2",
        2: "",
    }
    assert re.findall("EvalPython|InArrow|InPandas", capsys.readouterr().out) == []


@pytest.mark.parametrize("sign", SIGNATURE_FUNCTIONS)
def test_prefixes_contain_rarest_words(frame, sign):
    lines_df = frame(
        "doc long, line string", *((k, f"the of and rare{k}") for k in range(40))
    )
    with sign(lines_df, Fraction("0.8")) as signatures_df:
        assert len({tuple(row.prefix) for row in signatures_df.collect()}) == 40


def test_distinguishes_words_that_collide_in_sketch(spark, documents):
    words_df = spark.range(10_000).select(F.concat(F.lit("w"), "id").alias("word"))
    buckets = words_df.groupBy(F.pmod(F.xxhash64("word"), SKETCH_WIDTH))
    collisions_df = buckets.agg(F.collect_list("word").alias("words")).where(
        "size(words) = 2"
    )
    word_a, word_b = collisions_df.first().words
    rows = make_document_rows(
        [
            word_a,
            word_b,
            f"{word_a} {word_b}",
            f"{word_a} {word_b} a b c",
            f"{word_b} a b c",
        ]
    )
    result = dedup_lines(documents(rows)).collect()
    assert sort_rows(result) == sort_rows(brute_force_dedup(rows, Fraction("0.8")))
