"""From raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of Parquet tables, and
processes the full output of the previous stage. All but the last preserve the input columns. See
each stage's underlying operator for how it handles nulls, empty texts and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.bpe import encode_documents
from tillstar.llm.decontamination import drop_contaminated
from tillstar.llm.line_dedup import drop_duplicate_lines
from tillstar.llm.quality_rules import filter_by_quality
from tillstar.llm.queries import production_vocabulary
from tillstar.llm.simhash import drop_near_duplicates
from tillstar.sources.archive import read_feed
from tillstar.sources.scratch import materialize, release


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, too short, repetitive or outliers for their language and source."""
    return filter_by_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates of earlier lines, and drop documents left with no words."""
    return drop_duplicate_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of SimHash near duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table."""
    return drop_contaminated(docs, read_feed(spark, sf_dir, "benchmark"))


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, token `ids`, `n_tokens` and the decoded text's SHA-256 for each document."""
    return encode_documents(docs, production_vocabulary(), decoded=True).select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_feed(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs
