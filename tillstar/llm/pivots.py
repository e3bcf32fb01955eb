"""Hamming-distance similarity join on 64-bit fingerprints, using pivot-based filtering.

Each fingerprint is mapped to a vector of distances to a shared set of reference fingerprints, the
pivots. By the triangle inequality, the largest coordinate difference between two vectors is a lower
bound on the distance between their fingerprints. Pairs whose bound exceeds the threshold are
pruned, and the exact distance is computed only for the remaining candidates.

The distance table also provides blocking keys. The bits are split into segments, and some pivots
have bits set in only one segment. Flipping a bit outside that segment changes the distances to such
a pivot and to the zero pivot by the same amount. Fingerprints within the threshold match exactly in
at least two segments, so those segments' coordinates are equal relative to the zero pivot. Each
pair of segments therefore yields a blocking key (`cell`), and every match shares at least one cell.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.batches import split_batches, list_sizes
from tillstar.sources.scratch import materialize

FREE_PIVOTS = 31
PIVOTS_PER_SEGMENT = 8
UNTOUCHED_SEGMENTS = 2
BLOCK_ROWS = 1_000
BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class Pivots:
    """Pivot fingerprints, in order: the zero pivot, per-segment pivots, full-width pivots."""

    max_distance: int
    values: np.ndarray

    @classmethod
    def draw(cls, max_distance: int, seed: int = 0) -> "Pivots":
        """Generate seeded random pivots. The choice affects performance, never the result."""
        num_segments = max_distance + UNTOUCHED_SEGMENTS
        if not UNTOUCHED_SEGMENTS <= num_segments <= 64:
            raise ValueError(
                f"{max_distance} is no usable distance between 64-bit fingerprints"
            )
        masks = [
            sum(1 << bit for bit in range(k, 64, num_segments))
            for k in range(num_segments)
        ]
        masks = np.array([0, *masks, (1 << 64) - 1], np.uint64)
        masks = np.repeat(masks, [1, *[PIVOTS_PER_SEGMENT] * num_segments, FREE_PIVOTS])
        return cls(max_distance, masks & _random_uint64(len(masks), seed))

    def table(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the Hamming distance from each fingerprint (row) to each pivot (column)."""
        return np.bitwise_count(fingerprints[:, None] ^ self.values).astype(np.int8)

    def cells(self, distances: np.ndarray) -> np.ndarray:
        """Return each row's blocking keys: one coordinate hash per combination of segments."""
        num_segments = self.max_distance + UNTOUCHED_SEGMENTS
        relative = (
            distances[:, 1 : 1 + num_segments * PIVOTS_PER_SEGMENT]
            - distances[:, :1]
            + 65
        )
        weighted = relative.astype(np.uint64) * _random_uint64(
            relative.shape[1], seed=1
        )
        hashes = weighted.reshape(len(distances), num_segments, PIVOTS_PER_SEGMENT).sum(
            axis=2
        )
        segment_pairs = list(combinations(range(num_segments), UNTOUCHED_SEGMENTS))
        return hashes[:, segment_pairs].sum(axis=2).view(np.int64)

    def close_pairs(
        self, fingerprints: np.ndarray, tile_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield index pairs of fingerprints that share a tile and are within `max_distance`.

        Rows are sorted by tile and first coordinate. Each is compared only with subsequent rows
        whose first coordinate is within `max_distance`. Memory is linear in the row count.
        """
        distances = self.table(fingerprints)
        keys = tile_ids * 256 + distances[:, 0]
        order = np.argsort(keys)
        window_ends = np.searchsorted(
            keys[order], keys[order] + self.max_distance, side="right"
        )
        active = np.arange(len(order))
        for offset in count(1):
            active = active[active + offset < window_ends[active]]
            if not len(active):
                return
            left = order[active]
            right = order[active + offset]
            is_candidate = (
                np.abs(distances[left] - distances[right]).max(axis=1)
                <= self.max_distance
            )
            left = left[is_candidate]
            right = right[is_candidate]
            is_match = (
                np.bitwise_count(fingerprints[left] ^ fingerprints[right])
                <= self.max_distance
            )
            yield left[is_match], right[is_match]


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return edges with the same connected components as the pairs within `max_distance`.

    Expects distinct (`fingerprint`, `node`) rows. Each task emits a spanning forest of its pairs,
    so a dense cluster produces no more edges than rows. To handle skew, a cell with more than
    `block_rows` rows is hash-partitioned into blocks of about that size, and each pair of blocks
    is processed as a separate tile.
    """
    pivots = Pivots.draw(max_distance)

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = pivots.cells(pivots.table(_to_uint64(batch["fingerprint"])))
            replicated = batch.take(np.repeat(np.arange(len(cells)), cells.shape[1]))
            yield replicated.append_column("cell", pa.array(cells.ravel()))

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, BATCH_BYTES):
            members = batch["members"].flatten()
            tile_ids = np.repeat(
                np.arange(batch.num_rows), list_sizes(batch["members"])
            )
            pairs = pivots.close_pairs(
                _to_uint64(members.field("fingerprint")), tile_ids
            )
            yield _spanning_forest(members.field("node").to_numpy(), pairs)

    nodes = fingerprints.select("fingerprint", F.col("node").cast("long"))
    cell_rows = materialize(
        nodes.mapInArrow(assign_cells, "fingerprint long, node long, cell long")
    )
    return _build_tiles(cell_rows, block_rows).mapInArrow(
        build_edges, "node long, root long"
    )


def _build_tiles(cell_rows: DataFrame, block_rows: int) -> DataFrame:
    """Return one row per tile with its `members`, skipping cells with a single fingerprint."""
    cell_sizes = cell_rows.groupBy("cell").count().where("count > 1")
    cell_sizes = cell_sizes.select(
        "cell", F.ceil(F.col("count") / block_rows).alias("blocks")
    )
    block_id = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    return (
        cell_rows.join(materialize(cell_sizes), "cell")
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .groupBy("cell", F.least(block_id, "partner"), F.greatest(block_id, "partner"))
        .agg(F.collect_list(F.struct("fingerprint", "node")).alias("members"))
        .select("members")
    )


def _spanning_forest(
    nodes: np.ndarray, pairs: Iterator[tuple[np.ndarray, np.ndarray]]
) -> pa.RecordBatch:
    """Map each non-root node to its component's minimum node, by union-find on index pairs."""
    node_ids, inverse = np.unique(nodes, return_inverse=True)
    root = np.arange(len(node_ids))
    for left, right in pairs:
        left, right = inverse[left], inverse[right]
        while (root[left] != root[right]).any():
            root_pairs = np.sort([root[left], root[right]], axis=0)
            np.minimum.at(root, root_pairs[1], root_pairs[0])
            while (root[root] != root).any():
                root = root[root]
    is_child = node_ids[root] != node_ids
    return pa.record_batch(
        {"node": node_ids[is_child], "root": node_ids[root[is_child]]}
    )


def _to_uint64(fingerprints: pa.Array) -> np.ndarray:
    return fingerprints.to_numpy().view(np.uint64)


def _random_uint64(size: int, seed: int) -> np.ndarray:
    return np.random.PCG64(seed).random_raw(size)
