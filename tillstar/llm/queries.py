"""Entry points that run each operator with production settings on a directory of Parquet tables."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.bpe import Vocabulary, encode_documents
from tillstar.llm.decontamination import find_contamination
from tillstar.llm.html_extraction import extract_main_text
from tillstar.llm.licenses import scan_licenses
from tillstar.llm.line_dedup import dedup_lines
from tillstar.llm.pii import detect_pii
from tillstar.llm.pii_labelers import PII_KINDS
from tillstar.llm.quality_classifier import score_documents, train_quality_model
from tillstar.llm.quality_rules import evaluate_document_quality
from tillstar.llm.simhash import find_near_duplicate_groups
from tillstar.sources.archive import read_feed

TOKENIZER_FILE = "word_bpe_49k.json"
FOLDS = 5
MIN_QUALITY_SCORE = 0.3

# DuckDB reference query for `benchmark_contamination`, using exhaustive n-gram comparison.
CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (FROM documents UNION ALL BY NAME FROM benchmark)
),
lengths AS (
    SELECT DISTINCT least(len(words), 10) AS n FROM texts WHERE doc_id IS NULL AND len(words) > 0
),
windows AS (
    SELECT doc_id, item_id, n, unnest(range(1, len(words) - n + 2)) AS start,
        unnest([array_to_string(words[k:k + n - 1], ' ') FOR k IN range(1, len(words) - n + 2)])
            AS passage
    FROM texts, lengths WHERE doc_id IS NOT NULL OR n = least(len(words), 10)
),
hits AS (
    SELECT d.doc_id, b.item_id::TEXT AS item, unnest(range(d.start, d.start + d.n)) AS place
    FROM windows d JOIN windows b USING (passage) WHERE d.doc_id IS NOT NULL AND b.doc_id IS NULL
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts WHERE doc_id IS NOT NULL)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Train the quality model with one of five folds held out, then score every document."""
    docs = read_feed(spark, tables, "documents")
    labels = read_feed(spark, tables, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0
    train_labels = labels.where(~held_out).select(
        "doc_id", F.col("quality").alias("label")
    )
    return score_documents(docs, train_quality_model(docs, train_labels)).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
        "n_passages",
        "top_passage",
    )


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's counts and whether it passes its language and source thresholds."""
    return evaluate_document_quality(read_feed(spark, tables, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Extract each page's main content as plain text, with boilerplate removed."""
    return extract_main_text(read_feed(spark, tables, "pages"))


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and summarize the matched items."""
    docs = read_feed(spark, tables, "documents")
    benchmark = read_feed(spark, tables, "benchmark")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _digest(F.sort_array(F.col("item_ids").cast("array<string>")), ",").alias(
            "items_sha256"
        ),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those marked `certain`."""
    certain_spans = F.filter("spans", lambda span: span.certain)

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(certain_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        return F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.stop)
        )

    return detect_pii(read_feed(spark, tables, "documents")).select(
        "doc_id",
        *(
            count_spans(kind.name).alias(f"n_{kind.name}")
            for kind in PII_KINDS
            if kind.certain
        ),
        _digest(format_spans(certain_spans), ",").alias("base_sha256"),
        F.array_join(format_spans(F.col("spans")), ",").alias("spans"),
    )


def license_notices(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's licenses and notice spans, as license:start:stop in word offsets."""
    spans = F.transform(
        "notices", lambda span: F.concat_ws(":", span.license, span.start, span.stop)
    )
    return scan_licenses(read_feed(spark, tables, "documents")).select(
        "doc_id",
        F.size("notices").cast("long").alias("n_notices"),
        F.array_join(F.sort_array(F.array_distinct("notices.license")), ",").alias(
            "licenses"
        ),
        F.array_join(spans, ",").alias("notices"),
        F.array_min("notices.containment").alias("least_containment"),
    )


def token_digests(
    spark: SparkSession, tables: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = read_feed(spark, tables, "documents")
    return encode_documents(
        docs, production_vocabulary(tokenizers), decoded=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _digest(F.col("ids").cast("array<string>"), " ").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduplicated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Remove each document's lines that are near-duplicates of an earlier line in the corpus."""
    docs = read_feed(spark, tables, "documents")
    return dedup_lines(docs).select(
        "doc_id",
        "text",
        "n_lines",
        F.size("removed_lines").cast("long").alias("n_removed"),
        F.array_join("removed_lines", ",").alias("removed_lines"),
    )


def simhash_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_feed(spark, tables, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def production_vocabulary(tokenizers: str | None = None) -> Vocabulary:
    """Load the production vocabulary from the given directory, defaulting to TOKENIZER_DIR."""
    tokenizer_dir = tokenizers or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    return Vocabulary.load(Path(tokenizer_dir, TOKENIZER_FILE))


def _digest(strings: Column, separator: str) -> Column:
    return F.sha2(F.array_join(strings, separator), 256)
