"""Test quality metrics against a Python reference, and thresholds per language and source."""

import re
from collections import Counter

from tests.llm.corpora import (
    sort_rows,
    make_document_rows,
    make_edge_case_rows,
    generate_prose,
    generate_sentence,
)
from tillstar.llm.quality_rules import (
    fit_thresholds,
    evaluate_document_quality,
    filter_by_quality,
    build_quantile_sketches,
)

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_expected_metrics(doc_id, text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            k + i
            for k, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(5)
        }
    )
    counts = len(words), len("".join(words)), len(re.findall(r"[#*$%&|<>]", text))
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return doc_id, *counts, len(lines) - len(set(lines)), n_repeat_words, base_failed


def insert_symbols(text):
    return text.replace(" ", " && ")


def test_metrics_match_reference_implementation(documents, rng):
    phrase = "one two three four five six"
    text_at_threshold = f"a b c d e {' '.join(map(str, range(40)))} a b c d e"
    texts = [
        f"{phrase}\n \n{phrase}\n \n{phrase} ",
        "ha " * 6,
        "ha " * 5,
        text_at_threshold,
    ]
    texts += [" ".join(rng.choices("ab<", k=rng.randint(4, 90))) for _ in range(40)]
    rows = make_document_rows(texts) + make_edge_case_rows(rng, 100)
    result = (
        evaluate_document_quality(documents(rows))
        .select(*COUNT_COLUMNS, "base_failed", "kept")
        .collect()
    )
    expected = [
        compute_expected_metrics(doc_id, text or "") for doc_id, text, *_ in rows
    ]
    assert sort_rows(row[:-1] for row in result) == sort_rows(expected)
    assert not any(row.kept and row.base_failed for row in result)


def test_thresholds_are_fitted_per_source(documents, rng, either_scale):
    clean_rows = make_document_rows([generate_prose(rng) for _ in range(80)])
    code_rows = make_document_rows(
        [insert_symbols(generate_prose(rng)) for _ in range(50)], source=None, first=100
    )
    clean_rows += make_document_rows(
        [generate_prose(rng) for _ in range(150)], source="news", first=1_000
    )
    outlier_rows = make_document_rows(
        [insert_symbols(generate_prose(rng)), generate_prose(rng).upper()], first=200
    )
    # Two documents are too few to fit source-level thresholds, so language-level thresholds apply.
    small_source_rows = make_document_rows(
        [generate_prose(rng).upper() for _ in range(2)], source="tiny", first=300
    )
    docs = documents(
        clean_rows
        + code_rows
        + outlier_rows
        + small_source_rows
        + [clean_rows[0]]
        + make_document_rows([None], first=400)
    )
    filtered_df = filter_by_quality(docs)
    assert filtered_df.dtypes == docs.dtypes
    expected = [*clean_rows, *code_rows, clean_rows[0]]
    assert sort_rows(row[:5] for row in filtered_df.collect()) == sort_rows(expected)
    failed_rules = dict(
        evaluate_document_quality(docs).select("doc_id", "failed_rules").collect()
    )
    assert (failed_rules[200], failed_rules[201], failed_rules[100]) == (
        ["symbols"],
        ["capitals"],
        [],
    )


def test_merged_sketches_match_full_dataset_thresholds(documents, rng):
    rows = make_document_rows(
        [generate_sentence(rng, rng.randint(10, 30)) for _ in range(120)]
    )
    partial_sketches = build_quantile_sketches(documents(rows[:30])).union(
        build_quantile_sketches(documents(rows[30:]))
    )
    full_thresholds = fit_thresholds(
        build_quantile_sketches(documents(rows)), reach=0
    ).collect()
    assert fit_thresholds(partial_sketches, reach=0).collect() == full_thresholds
    mean_word_lengths = sorted(
        len(text.replace(" ", "")) / len(text.split()) for _, text, *_ in rows
    )
    low, high = full_thresholds[0].limits.word_length
    assert (
        abs(low / mean_word_lengths[29] - 1) < 0.011
        and abs(high / mean_word_lengths[89] - 1) < 0.011
    )


def test_empty_input_returns_no_rows(documents):
    assert evaluate_document_quality(documents([])).collect() == []
    assert filter_by_quality(documents([])).collect() == []
