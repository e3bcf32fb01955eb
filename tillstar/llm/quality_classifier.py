"""Score document quality with attention-based multiple-instance learning.

A document is a bag of passages, and only the bag is labeled. Attention learns which passages
determine the label, so one bad passage can flag a long document that mean pooling would accept.
Passage features are extracted on the executors. The small model is trained on a bounded sample,
and scoring processes every passage of every document without a shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm import attention
from tillstar.llm.batches import split_batches, get_utf8_buffers, sizes_to_offsets
from tillstar.llm.passages import PASSAGE_DTYPE, CHUNK_BYTES, extract_passage_features
from tillstar.llm.text import text_or_empty
from tillstar.sources.scratch import materialize, working_copies

MAX_TRAINING_DOCS = 8_000
MAX_TRAINING_PASSAGES = 80_000
TRAINING_STEPS = 1_000


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = MAX_TRAINING_DOCS,
    max_passages: int = MAX_TRAINING_PASSAGES,
    steps: int = TRAINING_STEPS,
) -> attention.Weights:
    """Train a model on the documents labeled 0 or 1 in `labels` (`doc_id`, `label`).

    Whole documents are sampled by id hash, up to `max_docs` documents and `max_passages` passages
    in total (under 1 kB per passage). Null ids, other label values and labels with no matching
    document are ignored. Duplicate rows count once; an id with both labels counts in both classes.
    Unless both classes are present, the model predicts a constant score (0.5 with no labels).
    """
    valid_labels = (
        labels.where(F.col("label").isin(0, 1)).select("doc_id", "label").distinct()
    )
    valid_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    with working_copies():
        sampled_labels = materialize(
            valid_labels.orderBy(F.xxhash64("doc_id"), "label").limit(max_docs)
        )
        texts = docs.select("doc_id", text_or_empty().alias("text"))
        texts = texts.join(F.broadcast(sampled_labels), "doc_id")
        texts = texts.select(
            F.xxhash64("*").alias("draw"), F.col("label").cast("float"), "text"
        )
        bags = texts.mapInArrow(
            _build_bags, "draw long, label float, size long, vectors binary"
        )
        sample = (
            _limit_bags(materialize(bags), max_docs, max_passages)
            .toArrow()
            .sort_by("draw")
        )
    instances = np.frombuffer(
        get_utf8_buffers(sample["vectors"].combine_chunks())[0], PASSAGE_DTYPE
    )
    return attention.fit(
        instances, sample["size"].to_numpy(), sample["label"].to_numpy(), steps
    )


def score_documents(docs: DataFrame, model: attention.Weights) -> DataFrame:
    """Return `doc_id`, `score` (0 to 1), `n_passages` and `top_passage` (0-based) for each row.

    The score depends only on the text. The top passage has the highest attention weight, with ties
    going to the first. Null or empty text is treated as one empty passage. Null and duplicate ids
    are preserved, other columns are ignored, and empty input produces empty output.
    """
    # Use float64 so that batch composition has a negligible effect on scores.
    model = attention.Weights(*(value.astype(np.float64) for value in model))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, CHUNK_BYTES):
            chunks = [
                (model.encode(vectors), n)
                for vectors, n in extract_passage_features(batch["text"])
            ]
            hidden, sizes = _concat_chunks(chunks)
            output = model.attend(hidden, sizes)
            attention_weights = np.split(
                output.shares.round(9), sizes_to_offsets(sizes)[1:-1]
            )
            columns = {"score": output.scores.round(9), "n_passages": sizes}
            top_indices = [weights.argmax() for weights in attention_weights]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **columns, "top_passage": top_indices}
            )

    texts = docs.select("doc_id", text_or_empty().alias("text"))
    schema = docs.select("doc_id").schema.add("score", "double")
    return texts.mapInArrow(
        score_batches, schema.add("n_passages", "long").add("top_passage", "long")
    )


def _concat_chunks(
    chunks: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    vectors, sizes = zip(*chunks)
    return np.concatenate(vectors), sum(sizes)


def _build_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, CHUNK_BYTES):
        vectors, sizes = _concat_chunks(list(extract_passage_features(batch["text"])))
        bags = [
            bag.tobytes() for bag in np.split(vectors, sizes_to_offsets(sizes)[1:-1])
        ]
        columns = {
            "draw": batch["draw"],
            "label": batch["label"],
            "size": sizes,
            "vectors": bags,
        }
        yield pa.record_batch(columns)


def _limit_bags(bags: DataFrame, max_docs: int, max_passages: int) -> DataFrame:
    """Greedily select distinct bags in `draw` order, within the document and passage limits."""
    sample_keys, passage_budget = [], max_passages
    for sample_key, size in (
        bags.select("draw", "size").distinct().orderBy("draw").take(max_docs)
    ):
        if size <= passage_budget:
            sample_keys.append(sample_key)
            passage_budget -= size
    selected = bags.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(sample_keys, pa.int64())})
    )
    return bags.join(F.broadcast(selected), "draw").dropDuplicates(["draw"])
