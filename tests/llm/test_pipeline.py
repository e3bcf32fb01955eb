"""Test that each pipeline stage removes its target documents and that queries cover all rows."""

from hashlib import sha256

import pytest

import corpus_pipeline
from tests.expected import assert_matches_sql
from tests.llm.corpora import (
    make_document_rows,
    make_edge_case_rows,
    generate_prose,
    generate_sentence,
)
from tillstar.llm import queries
from tillstar.sources.archive import read_feed
from tillstar.sources.scratch import materialize

BENCHMARK_SCHEMA = "item_id long, text string"


def test_each_stage_removes_its_target_document(spark, documents, frame, rng, tmp_path):
    benchmark_text = generate_sentence(rng, 14)
    footer = generate_sentence(rng, 12)
    frame(BENCHMARK_SCHEMA, (1, benchmark_text)).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    clean_texts = [f"{generate_prose(rng)}\n{footer}" for _ in range(60)]
    bad_text_by_stage = {
        "quality_rules": generate_prose(rng).replace(" ", " ### "),
        "line_dedup": clean_texts[3],
        "simhash_near_dedup": clean_texts[4].removesuffix(footer).replace("\n", " "),
        "decontamination": f"{generate_prose(rng)} {benchmark_text}",
    }
    docs = documents(
        make_document_rows([*clean_texts, *bad_text_by_stage.values()])
        + make_edge_case_rows(rng, 100)
    )
    expected_dtypes = docs.dtypes
    remaining_ids = set(range(64))
    for doc_id, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1], 60):
        docs = materialize(stage(spark, docs, str(tmp_path)))
        remaining_ids.remove(doc_id)
        assert {
            row.doc_id for row in docs.where("doc_id < 100").collect()
        } == remaining_ids, name
        assert docs.dtypes == expected_dtypes
    assert [row.doc_id for row in docs.collect() if footer in row.text] == [0]
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    assert len(encoded) == docs.count() and all(
        row.n_tokens == len(row.ids) > 0 for row in encoded
    )


def test_pipeline_handles_empty_corpus(spark, documents, frame, tmp_path):
    documents([]).write.parquet(f"{tmp_path}/documents.parquet")
    frame(BENCHMARK_SCHEMA).write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_digests_match_sha256_of_expected_strings(spark, documents, frame, tmp_path):
    # The email address and phone number are synthetic.
    text = "+1 212 555 0142 é a@b.example"
    documents(make_document_rows([text])).write.parquet(f"{tmp_path}/documents.parquet")
    frame(BENCHMARK_SCHEMA, (9, "212 555"), (10, "é")).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    def sha256_hex(value):
        return sha256(value.encode()).hexdigest()

    def collect_single_row(query):
        (row,) = query(spark, str(tmp_path)).collect()
        return tuple(row)

    spans = "email:18:29,phone:0:15"
    assert collect_single_row(queries.personal_data) == (
        0,
        1,
        0,
        0,
        1,
        sha256_hex(spans),
        spans,
    )
    assert collect_single_row(queries.benchmark_contamination) == (
        0,
        8,
        3,
        2,
        sha256_hex("10,9"),
        True,
    )


def test_contamination_matches_reference_sql(spark, data_folder):
    data_dir = str(data_folder / "sf0.01")
    result = queries.benchmark_contamination(spark, data_dir).toArrow()
    assert any(result["contaminated"].to_pylist())
    assert_matches_sql(result, queries.CONTAMINATION_SQL, data_dir)


def test_held_out_predictions_match_labels(spark, data_folder):
    data_dir = str(data_folder / "sf0.01")
    labels = read_feed(spark, data_dir, "labels")
    scored_df = queries.quality_scores(spark, data_dir).join(labels, "doc_id")
    is_correct = [
        row.predicted == row.quality for row in scored_df.where("held_out").collect()
    ]
    assert len(is_correct) > 50 and sum(is_correct) >= 0.95 * len(is_correct)


@pytest.mark.parametrize("query", [queries.token_digests, queries.simhash_groups])
def test_hashes_are_lowercase_hex(spark, sample_archive, query):
    rows = query(spark, sample_archive).collect()
    assert len(rows) == read_feed(spark, sample_archive, "documents").count()
    digests = [value for row in rows for value in row if isinstance(value, str)]
    assert all(
        len(digest) in (16, 64) and bytes.fromhex(digest).hex() == digest
        for digest in digests
    )
