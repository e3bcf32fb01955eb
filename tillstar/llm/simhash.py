"""Near-duplicate document detection with SimHash (Charikar, 2002).

Fingerprints are deduplicated before the similarity search, so groups of exact duplicates can be any
size. `pivots` links the distinct fingerprints, and connected components assign the group ids.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.frames import (
    broadcast_if_small,
    select_keyed_texts,
    pack_rows,
    row_key,
    unpack_rows,
)
from tillstar.llm.pivots import link_fingerprints
from tillstar.operators.components import connected_components
from tillstar.operators.skew import lookup_join
from tillstar.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
SHINGLE_BATCH_SIZE = 65_535


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (a long) and `component_id` for each input row.

    Documents are linked if their fingerprints differ in at most `max_distance` bits, and
    `component_id` is the minimum `doc_id` in the connected component. Null or empty text has
    fingerprint zero, which is matched like any other. Duplicate rows get the same result. A row
    with a null id adds no edges; it gets its fingerprint's group, or null if there is none.
    Other columns are ignored, and empty input produces empty output.
    """
    groups = _cluster_by_fingerprint(docs, shingle_words, max_distance)
    return groups.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the minimum id in each `find_near_duplicate_groups` group.

    All columns are preserved. Rows with the same id and text are deduplicated, and rows with no
    group are kept.
    """
    groups = _cluster_by_fingerprint(docs, shingle_words, max_distance)
    duplicate_keys = materialize(
        groups.where("NOT doc_id <=> component_id").select("key")
    )
    retained = pack_rows(docs, row_key()).join(
        broadcast_if_small(duplicate_keys), "key", "left_anti"
    )
    all_unique = groups.groupBy("key").count().where("count > 1").isEmpty()
    return unpack_rows(retained if all_unique else retained.dropDuplicates(["key"]))


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the bitwise majority of a UTF-8 text's shingle hashes as a signed 64-bit integer.

    A bit is set only if over half of the hashes set it. Text is split on ASCII whitespace, and
    only A-Z are lowercased. Text with fewer than `shingle_words` words is a single shingle.
    """
    tokens = text.lower().split()
    shingle_size = min(shingle_words, len(tokens))
    shingles = map(
        b" ".join, zip(*(islice(tokens, k, None) for k in range(shingle_size)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _cluster_by_fingerprint(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprints = materialize(_compute_fingerprints(docs, shingle_words)).select(
        "key.doc_id", "*"
    )
    with_ids = fingerprints.where("doc_id IS NOT NULL")
    nodes = materialize(
        with_ids.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    roots = connected_components(link_fingerprints(nodes, max_distance))
    component_ids = nodes.join(roots, "node", "left").select(
        "fingerprint", F.coalesce("root", "node").alias("component_id")
    )
    return lookup_join(fingerprints, component_ids, ["fingerprint"])


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    texts = select_keyed_texts(docs)
    schema = texts.select("key").schema.add("fingerprint", "long")
    return texts.mapInArrow(partial(_fingerprint_batches, shingle_words), schema)


def _fingerprint_batches(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = [
            simhash(text.as_buffer().to_pybytes(), shingle_words)
            for text in batch["text"]
        ]
        yield pa.record_batch(
            {"key": batch["key"], "fingerprint": pa.array(fingerprints, pa.int64())}
        )
