"""Test that winnowing exactly matches a brute-force comparison of all n-grams."""

import re
from collections import defaultdict

from pyspark.sql import functions as F

from tests.llm.corpora import (
    sort_rows,
    make_document_rows,
    make_edge_case_rows,
    generate_prose,
    generate_sentence,
)
from tillstar.llm.decontamination import (
    Winnowing,
    drop_contaminated,
    find_contamination,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(rows, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            item_ids_by_ngram[tuple(words[start : start + 10])].add(item_id)
    for doc_id, text, *_ in rows:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if ids := item_ids_by_ngram.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ids
        yield doc_id, len(words), len(hit_positions), sorted(matched_ids - {None})


def assert_matches_brute_force(docs, benchmark, rows, items):
    result = find_contamination(docs, benchmark).select(
        "doc_id", "n_words", "n_hit", "item_ids"
    )
    assert sort_rows(result.collect()) == sort_rows(
        brute_force_contamination(rows, items)
    )


def test_detects_injected_passages_of_varying_length(
    documents, frame, rng, either_scale
):
    items = [(k, " ".join(f"w{k}n{i}é" for i in range(k))) for k in (*range(13), 30)]
    items += [
        (40, None),
        (41, "?!"),
        items[-1],
        (42, items[-1][1]),
        (None, generate_sentence(rng, 12)),
    ]
    long_item_words = items[13][1].split()
    passages = [text or "" for _, text in items] + [
        ", ".join(long_item_words[3:k]) for k in range(11, 16)
    ]
    texts = [
        f"{generate_prose(rng)} {text.replace('w', 'W')}\n{generate_prose(rng)}"
        for text in passages
    ]
    rows = make_document_rows(
        [*texts, *passages, items[12][1].upper()]
    ) + make_edge_case_rows(rng, 100)
    rows += [rows[12], (None, texts[12], None, None, None)]
    docs = documents(rows)
    benchmark = frame(BENCHMARK_SCHEMA, *items)
    assert_matches_brute_force(docs, benchmark, rows, items)

    clean_df = drop_contaminated(docs, benchmark)
    expected = [
        row
        for row, result in zip(rows, brute_force_contamination(rows, items))
        if not result[2]
    ]
    assert clean_df.dtypes == docs.dtypes
    assert sort_rows(row[:5] for row in clean_df.collect()) == sort_rows(expected)


def test_matches_brute_force_with_tied_hashes(documents, frame, rng):
    def generate_repetitive_text(n_words):
        return " ".join(rng.choices("ab", weights=[4, 1], k=n_words))

    items = [(k, generate_repetitive_text(rng.randint(7, 16))) for k in range(8)] + [
        (9, "a " * 25)
    ]
    rows = make_document_rows(
        [generate_repetitive_text(rng.randint(0, 60)) for _ in range(150)]
    )
    assert_matches_brute_force(
        documents(rows), frame(BENCHMARK_SCHEMA, *items), rows, items
    )


def test_fingerprint_density_is_about_two_sevenths(frame, rng):
    tokens_df = frame("tokens array<string>", (generate_sentence(rng, 7_000).split(),))
    count = tokens_df.select(
        F.size(Winnowing(10).fingerprints(F.col("tokens")))
    ).first()[0]
    assert 1_800 < count < 2_200


def test_handles_empty_tables(documents, frame):
    rows = make_document_rows(["some words"])
    items = [(1, "some words")]
    assert_matches_brute_force(documents(rows), frame(BENCHMARK_SCHEMA), rows, [])
    assert_matches_brute_force(
        documents([]), frame(BENCHMARK_SCHEMA, *items), [], items
    )
