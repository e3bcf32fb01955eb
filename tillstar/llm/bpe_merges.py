"""Vectorized BPE merges for a batch of words, applied iteratively to a flat array of symbols."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from tillstar.llm.batches import sizes_to_offsets


@dataclass(frozen=True)
class MergeTable:
    """Lookup table of sorted pair keys, their merge ranks, and the merged symbol for each rank.

    The last key is a sentinel with rank `never`. It exceeds all pair keys, so searches stay in
    bounds.
    """

    keys: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray

    @classmethod
    def build(
        cls, vocab: Mapping[str, int], merges: Sequence[Sequence[str]]
    ) -> "MergeTable":
        """Build the table from token pairs listed in merge order, highest priority first."""
        triples = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in merges
        ]
        left, right, merged = np.array(triples, np.int32).reshape(-1, 3).T
        keys = np.append(_pair_keys(left, right), np.iinfo(np.int64).max)
        order = np.argsort(keys, kind="stable")
        return cls(keys[order], order.astype(np.int32), merged.copy())

    @property
    def never(self) -> int:
        """The sentinel rank for pairs with no merge rule."""
        return len(self.merged)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each symbol pair by binary search."""
        keys = _pair_keys(left, right)
        indices = np.searchsorted(self.keys, keys)
        return np.where(self.keys[indices] == keys, self.ranks[indices], self.never)

    def apply(
        self, symbols: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to concatenated, non-empty words and return their tokens and new sizes.

        Each iteration merges all occurrences of each word's lowest-ranked pair. Only pairs adjacent
        to a merge are looked up again, and fully merged words are removed from the working array.
        """
        n_words = len(sizes)
        word_indices = np.arange(n_words, dtype=np.int32)
        ranks = self.rank_of(symbols, np.roll(symbols, -1))
        token_parts = [symbols[:0]]
        word_index_parts = [word_indices[:0]]
        while len(word_indices):
            offsets = sizes_to_offsets(sizes)
            ranks[offsets[1:] - 1] = self.never
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            done = min_ranks == self.never
            drop_mask = np.repeat(done, sizes)
            token_parts.append(symbols[drop_mask])
            word_index_parts.append(np.repeat(word_indices[done], sizes[done]))

            positions = _drop_overlapping_pairs(
                np.flatnonzero((ranks == np.repeat(min_ranks, sizes)) & ~drop_mask)
            )
            merged_symbols = self.merged[ranks[positions]]
            ranks[positions] = -1
            drop_mask[positions + 1] = True
            sizes = (sizes - np.diff(np.searchsorted(positions, offsets)))[~done]
            symbols = symbols[~drop_mask]
            ranks = ranks[~drop_mask]
            word_indices = word_indices[~done]

            positions = np.flatnonzero(ranks < 0)
            symbols[positions] = merged_symbols
            ranks[positions - 1] = self.rank_of(symbols[positions - 1], merged_symbols)
            ranks[positions] = self.rank_of(
                merged_symbols, symbols.take(positions + 1, mode="wrap")
            )
        token_to_word = np.concatenate(word_index_parts)
        ordered_tokens = np.concatenate(token_parts)[
            np.argsort(token_to_word, kind="stable")
        ]
        return ordered_tokens, np.bincount(token_to_word, minlength=n_words)


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each run of overlapping pairs (e.g. "aaaa"), leftmost first."""
    run_start = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_start) % 2 == 0]
