"""Test `certain` PII spans against reference regexes, and the weakly supervised classifier.

All names, numbers, addresses and keys in this file are synthetic test data.
"""

import re
from collections import Counter

import pytest

from tests.llm.corpora import (
    sort_rows,
    make_document_rows,
    make_edge_case_rows,
    generate_prose,
    generate_sentence,
)
from tillstar.llm.label_model import LabelModel
from tillstar.llm.pii import detect_pii


def extract_digits(span):
    return [int(digit) for digit in re.findall("[0-9]", span)]


def is_card(span):
    reversed_digits = extract_digits(span)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 16 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda span: max(map(int, span.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda span: 8 <= len(extract_digits(span)) <= 15,
    ),
}


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_certain_spans_match_reference_patterns(documents, rng, either_scale):
    fragments = [
        "a@b.c",
        "x.y+z@mail.example.com",
        "4111 1111 1111 1111",
        "4111111111111112",
        "é😀",
    ]
    fragments += [
        "+1 (017) 555-0113",
        "192.0.2.256",
        "0010.0.2.7",
        "1" * 25,
        *"@.-+_ 19a\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(400)]
    rows = make_document_rows(texts) + make_edge_case_rows(rng, 1_000)
    rows += [
        *rows[:20],
        (None, texts[0], None, None, None),
        (1, texts[2], None, None, None),
    ]
    result = [
        (row.doc_id, [tuple(span[:3]) for span in row.spans if span.certain])
        for row in detect_pii(documents(rows)).collect()
    ]
    assert sort_rows(result) == sort_rows(
        (row[0], find_reference_spans(row[1])) for row in rows
    )


def test_long_repetitive_text_does_not_overflow_or_hang(documents):
    texts = [
        "7" * 300_000,
        "a" * 300_000 + "@",
        "a@b" + ".c" * 100_000,
        "+1" + " " * 300_000,
    ]
    result = detect_pii(
        documents(make_document_rows([*texts, "a@b.c " * 20_000]))
    ).collect()
    assert [len(row.spans) for row in sorted(result)] == [0, 0, 1, 0, 20_000]


def test_classifier_detects_pii_without_false_positives(documents, rng):
    positives = [
        ("name", "Dear {},", "Maria Schmidt"),
        ("name", "the letter from {} came", "John Quill"),
        ("name", "the letter from {} came", "Ilse Miller"),
        ("secret", 'token for login = "{}"', "0f3a" * 10),
        ("local_phone", "call {} today", "(212) 555-0142"),
        ("national_id", "her SSN is {}.", "123-45-6789"),
        ("address", "she lives at {}, upstairs", "12 Elm Street"),
        ("iban", "to account {}.", "DE00 1234 5678 1234 5678 00"),
        ("phone", "call {} today", "+1 (212) 555-0142"),
    ] * 8
    negatives = [
        "the General Public License",
        "commit or rev " + "9b1c" * 10,
        "in 2024 New Rules",
    ]
    negatives = [*negatives, "order 000-00-0000", "version 1.2.3"] * 8 + [
        generate_prose(rng)
    ]
    # All labeling functions abstain on these two, so only the trained classifier can separate them.
    positives.append(("secret", 'login = "{}"', "7d2e" * 10))
    negatives.append("rev " + "7d2e" * 10)
    texts = [template.format(value) for _, template, value in positives] + negatives
    texts = [
        f"{generate_sentence(rng, 12)} {text} {generate_sentence(rng, 12)}"
        for text in texts
    ]
    result = sorted(detect_pii(documents(make_document_rows(texts))).collect())
    spans = [
        [(span.kind, text[span.start : span.stop]) for span in row.spans]
        for text, row in zip(texts, result)
    ]
    assert spans == [[(kind, value)] for kind, _, value in positives] + [[]] * len(
        negatives
    )


def test_label_model_recovers_reliabilities_without_ground_truth(rng):
    true_labels = [1 if rng.random() < 0.3 else -1 for _ in range(30_000)]
    reliabilities = (0.95, 0.8, 0.65)

    def sample_vote(label, reliability):
        return (
            0 if rng.random() < 0.2 else label if rng.random() < reliability else -label
        )

    vote_counts = Counter(
        tuple(sample_vote(label, reliability) for reliability in reliabilities)
        for label in true_labels
    )
    model = LabelModel.fit(vote_counts, 3)
    assert (model.share, *model.reliabilities) == pytest.approx(
        (0.3, *reliabilities), abs=0.03
    )
    assert model.probability((1, -1, 0)) > 0.5 > model.probability((-1, 1, 1))


def test_handles_input_without_candidates(documents):
    assert detect_pii(documents([])).collect() == []
    assert detect_pii(documents(make_document_rows(["nothing here"]))).collect() == [
        (0, [])
    ]
