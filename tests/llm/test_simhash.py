"""Test SimHash fingerprints and near-duplicate groups against brute-force references."""

import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.corpora import (
    replace_random_words,
    sort_rows,
    make_document_rows,
    make_edge_case_rows,
    generate_prose,
    generate_sentence,
)
from tillstar.llm.pivots import Pivots, link_fingerprints
from tillstar.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
)

ALL_BITS = (1 << 64) - 1


def signed(bits):
    return bits - (bits >> 63 << 64)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[k : k + 3]) for k in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    majority_bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return signed(sum(1 << bit for bit in majority_bits))


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(members) for node, members in components.items()}


def brute_force_clusters(fingerprints, max_distance):
    def is_within_distance(left, right):
        return (
            (fingerprints[left] ^ fingerprints[right]) & ALL_BITS
        ).bit_count() <= max_distance

    return reference_components(
        fingerprints,
        (pair for pair in combinations(fingerprints, 2) if is_within_distance(*pair)),
    )


def test_near_duplicate_groups_match_brute_force(documents, rng, either_scale):
    originals = [generate_prose(rng, 25) for _ in range(6)]
    texts = [
        replace_random_words(rng, rng.choice(originals), rng.randint(0, 3))
        for _ in range(70)
    ]
    rows = make_document_rows(texts + [texts[0].upper()] * 30) + make_edge_case_rows(
        rng, 200
    )
    fingerprints = [reference_simhash(text) for _, text, *_ in rows]
    fingerprint_by_node = {
        (row[0], k): fingerprints[k] for k, row in enumerate(rows) if row[0] is not None
    }
    group_ids = {
        fingerprint_by_node[node]: root[0]
        for node, root in brute_force_clusters(fingerprint_by_node, 2).items()
    }
    expected = [
        (row[0], fingerprint, group_ids.get(fingerprint))
        for row, fingerprint in zip(rows, fingerprints)
    ]
    assert len(set(group_ids.values())) < len(group_ids) - 10

    docs = documents(rows)
    assert sort_rows(find_near_duplicate_groups(docs).collect()) == sort_rows(expected)
    deduplicated_df = drop_near_duplicates(docs)
    representatives = {
        row for row, result in zip(rows, expected) if result[0] == result[2]
    }
    assert deduplicated_df.dtypes == docs.dtypes
    assert sort_rows(row[:5] for row in deduplicated_df.collect()) == sort_rows(
        representatives
    )


@pytest.mark.parametrize(
    ("distance", "block_rows"), [(0, 1_000), (2, 1_000), (2, 7), (3, 30)]
)
def test_connected_components_match_brute_force(frame, rng, distance, block_rows):
    values = [0, ALL_BITS, *(rng.getrandbits(64) for _ in range(20))]
    for _ in range(500):
        bits_to_flip = rng.sample(range(rng.choice([9, 64])), rng.randint(1, 4))
        values.append(rng.choice(values[-40:]) ^ sum(1 << bit for bit in bits_to_flip))
    fingerprints = dict(enumerate(map(signed, set(values))))
    fingerprints_df = frame("node long, fingerprint long", *fingerprints.items())
    edges = link_fingerprints(fingerprints_df, distance, block_rows).collect()
    assert reference_components(fingerprints, edges) == brute_force_clusters(
        fingerprints, distance
    )


def test_pivot_table_lower_bounds_hamming_distance_and_prunes_most_near_misses(rng):
    pivots = Pivots.draw(2)
    fingerprints = np.array([rng.getrandbits(64) for _ in range(500)], np.uint64)
    for distance, min_prune_rate in (2, 0), (3, 0.99), (4, 0.95):
        flip_masks = [
            sum(1 << bit for bit in rng.sample(range(64), distance))
            for _ in fingerprints
        ]
        lower_bounds = np.abs(
            pivots.table(fingerprints)
            - pivots.table(fingerprints ^ np.array(flip_masks, np.uint64))
        )
        assert lower_bounds.max() <= distance
        assert (lower_bounds.max(axis=1) > 2).mean() >= min_prune_rate


def test_bit_counts_do_not_overflow_on_long_text(rng):
    text = "same " * 70_000 + generate_sentence(rng, 10_000)
    assert simhash(text.encode()) == reference_simhash("same same same")


def test_empty_input_returns_no_rows(documents):
    assert find_near_duplicate_groups(documents([])).collect() == []
    assert drop_near_duplicates(documents([])).collect() == []
