"""Test that license notices in synthetic text are located exactly, with no false positives."""

import re

import pytest

from tests.llm.corpora import (
    replace_random_words,
    make_document_rows,
    make_edge_case_rows,
    generate_prose,
    generate_sentence,
)
from tillstar.llm.license_templates import MIT_GRANT, TEMPLATES
from tillstar.llm.licenses import (
    LSH_CONFIGS,
    MISS_PROBABILITY,
    BAND_ROW_COLUMNS,
    scan_licenses,
)


def words_of(text):
    return re.findall(r"[^\W_]+", text.lower())


def containment(template, text):
    template_bigrams, text_bigrams = (
        set(zip(words, words[1:])) for words in map(words_of, (template, text))
    )
    return len(template_bigrams & text_bigrams) / len(template_bigrams)


def test_detects_each_template_at_correct_offsets(documents, rng, either_scale):
    texts, expected = [], []
    for k, (name, template) in enumerate(TEMPLATES):
        texts.append(
            f"{generate_sentence(rng, k)}\n{template.upper()}\n{generate_sentence(rng, k % 3 * 20)}"
        )
        expected.append([(k, k + len(words_of(template)), name, 1.0)])
    texts.append(
        f"{generate_sentence(rng, 40_000)} under the MIT License. All rights reserved."
    )
    expected.append(
        [(40_000, 40_004, "MIT", 1.0), (40_004, 40_007, "LicenseRef-Proprietary", 1.0)]
    )
    result = sorted(scan_licenses(documents(make_document_rows(texts))).collect())
    assert [list(map(tuple, row.notices)) for row in result] == expected


def test_fuzzy_matches_agree_with_exact_containment(documents, rng):
    templates = [
        ("long", " ".join(words_of(MIT_GRANT))),
        ("short", "k l m n o p q r s t u v"),
    ]
    variants = [
        replace_random_words(rng, text, rng.randint(0, len(text) // 40 + 2))
        for _, text in templates * 60
    ]
    texts = [
        f"{'x ' * rng.randint(0, 30)}{variant}{' y' * rng.randint(0, 30)}"
        for variant in variants
    ]
    scores = [
        [(name, containment(notice, text)) for name, notice in templates]
        for text in texts
    ]
    expected = [
        [match for match in doc_scores if match[1] >= 0.8] for doc_scores in scores
    ]
    result = sorted(
        scan_licenses(documents(make_document_rows(texts)), templates).collect()
    )
    assert [[tuple(notice[2:]) for notice in row.notices] for row in result] == expected
    assert 40 < sum(map(len, expected)) < 100


def test_handles_edge_case_rows_and_ignores_scattered_fragments(documents, rng):
    fragments = ["under the Apache", "Apache License version", "version 2.0"]
    scattered_text = f" {generate_prose(rng)} ".join(fragments)
    clean_rows = make_edge_case_rows(rng, 0) + make_document_rows(
        [scattered_text], first=100
    )
    licensed_rows = [(None, "All rights reserved", None, None, None)] * 2
    result = scan_licenses(documents(clean_rows + licensed_rows)).collect()
    assert sorted(len(row.notices) for row in result) == [0] * len(clean_rows) + [1, 1]
    assert scan_licenses(documents([])).collect() == []


def test_lsh_bounds_miss_probability_and_rejects_short_templates(documents):
    for config in LSH_CONFIGS:
        assert (
            1 - config.similarity ** len(BAND_ROW_COLUMNS)
        ) ** config.bands <= MISS_PROBABILITY
    with pytest.raises(ValueError, match="no bands"):
        scan_licenses(documents([]), [("tiny", "MIT License")])
