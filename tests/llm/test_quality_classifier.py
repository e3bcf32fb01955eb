"""Test that the model learns passage attention from document labels alone and scores unseen text."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    make_document_rows,
    make_edge_case_rows,
    generate_prose,
    generate_sentence,
)
from tillstar.llm import attention
from tillstar.llm.passages import (
    PASSAGE_DTYPE,
    PASSAGE_WORDS,
    CHUNK_BYTES,
    extract_passage_features,
)
from tillstar.llm.quality_classifier import score_documents, train_quality_model

LABELS_SCHEMA = "doc_id long, label int"


def corrupt_passage(passage):
    """Return synthetic low-quality text by uppercasing each word and appending "!!"."""
    return " ".join(f"{word.upper()}!!" for word in passage.split())


def test_detects_single_corrupt_passage_in_held_out_documents(documents, frame, rng):
    texts, corrupt_index_by_doc = [], {}
    for doc_id in range(240):
        passages = [
            generate_sentence(rng, PASSAGE_WORDS) for _ in range(rng.randint(1, 12))
        ]
        if doc_id % 2:
            index = corrupt_index_by_doc[doc_id] = rng.randrange(len(passages))
            passages[index] = corrupt_passage(passages[index])
        texts.append(" ".join(passages))
    rows = make_document_rows(texts) + make_edge_case_rows(rng, 1_000)
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(160)]
    labels += [
        labels[0],
        (None, 1),
        (5, None),
        (6, 7),
        (999, 0),
        (1_000, 0),
        (1_001, 0),
    ]
    docs = documents(rows)
    scored = score_documents(
        docs, train_quality_model(docs, frame(LABELS_SCHEMA, *labels), steps=200)
    )
    scored = scored.collect()

    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    held_out = [row for row in scored if row.doc_id in range(160, 240)]
    assert all(
        (row.score < 0.3) == (row.doc_id in corrupt_index_by_doc) for row in held_out
    )
    corrupt_rows = [row for row in held_out if row.doc_id in corrupt_index_by_doc]
    assert all(
        row.top_passage == corrupt_index_by_doc[row.doc_id] for row in corrupt_rows
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(
    documents, frame, rng, monkeypatch
):
    fit_calls = []
    monkeypatch.setattr(attention, "fit", lambda *args: fit_calls.append(args))
    docs = documents(
        make_document_rows([generate_prose(rng, 6) for _ in range(60)]) * 2
    )
    labels = frame(LABELS_SCHEMA, *((doc_id, doc_id % 2) for doc_id in range(60)))
    train_quality_model(docs, labels, max_docs=10)
    for input_df in docs, docs.repartition(7):
        train_quality_model(input_df, labels, max_passages=40)
    assert len(fit_calls[0][1]) == 10 and 36 < len(fit_calls[1][0]) <= 40
    assert np.array_equal(fit_calls[1][0], fit_calls[2][0])


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = attention.Weights(
        *(v.astype(float) for v in attention.Weights.random(rng))
    )
    instances = np.zeros(9, PASSAGE_DTYPE)
    sizes = np.array([1, 3, 5])
    labels = np.array([1, 0, 1])
    instances["shares"] = rng.normal(size=instances["shares"].shape)
    instances["words"] = rng.integers(100, size=instances["words"].shape)

    def compute_loss():
        scores = weights.attend(weights.encode(instances), sizes).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for param, grad in zip(weights, weights.gradient(instances, sizes, labels)):
        loss_before = compute_loss()
        perturbation = 1e-7 * rng.normal(size=param.shape)
        param += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (grad * perturbation).sum(), rel=1e-3
        )


def test_passage_features_cover_full_text_and_are_independent_of_batching(rng):
    texts = ["", generate_prose(rng, 9), "a", " ", generate_prose(rng)]
    ((batched, sizes),) = extract_passage_features(
        pa.array(["before", *texts]).slice(1)
    )
    unbatched = [
        vectors
        for text in texts
        for vectors, _ in extract_passage_features(pa.array([text]))
    ]
    assert np.array_equal(batched, np.concatenate(unbatched)) and list(sizes) == list(
        map(len, unbatched)
    )

    chunks = list(
        extract_passage_features(pa.array(["abc " * (CHUNK_BYTES // 2) + "#"]))
    )
    assert sum(size[0] for _, size in chunks) == CHUNK_BYTES // 2 // PASSAGE_WORDS + 1
    assert chunks[-1][0]["shares"][-1, ord("#")] == 1


def test_handles_empty_labels_and_documents(documents, frame):
    docs = documents(make_document_rows(["some text", None]))
    model = train_quality_model(docs, frame(LABELS_SCHEMA))
    assert [row.score for row in score_documents(docs, model).collect()] == [0.5, 0.5]
    model = train_quality_model(documents([]), frame(LABELS_SCHEMA, (1, 1)))
    assert score_documents(documents([]), model).collect() == []
