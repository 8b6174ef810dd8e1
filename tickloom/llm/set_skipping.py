"""Exact Jaccard similarity self-join over the sets within a single task.

Implements both skipping techniques from Wang et al., "Leveraging Set Relations in Exact Set
Similarity Join" (2017). Index-level skipping splits posting lists into blocks by set size, sorted
by token position, so the first entry that fails the position filter prunes the rest of its block.
Answer-level skipping avoids probing a set that is similar to one whose matches are already known:
its matches are computed incrementally from the few tokens in which the two sets differ.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from tickloom.llm import arrays


def get_prefix_length(size, threshold: Fraction):
    """Return the prefix length that guarantees a shared token with every similar set."""
    return size - _min_set_size(size, threshold) + 1


def _min_set_size(size, threshold: Fraction):
    return arrays.ceil_div(size * threshold.numerator, threshold.denominator)


def _min_overlap(size, other_size, threshold: Fraction):
    numer, denom = threshold.as_integer_ratio()
    return arrays.ceil_div((size + other_size) * numer, numer + denom)


class RankedSets:
    """Non-empty sets with tokens encoded as frequency ranks and sorted rarest first."""

    def __init__(self, tokens: np.ndarray, sizes: np.ndarray):
        codes, _ = arrays.factorize(tokens)
        counts = np.bincount(codes)
        frequency_order = np.argsort(counts, kind="stable")
        ranks = np.argsort(frequency_order)[codes]
        set_ids = arrays.parent_indices(sizes)
        self.sizes = sizes
        self.starts = arrays.lengths_to_offsets(sizes)[:-1]
        self.tokens = np.sort(set_ids << 32 | ranks) & 0xFFFFFFFF
        self._holders = np.sort(ranks << 32 | set_ids) & 0xFFFFFFFF
        self._list_lengths = counts[frequency_order]
        self._list_starts = arrays.lengths_to_offsets(self._list_lengths)

    def __getitem__(self, set_id: int) -> np.ndarray:
        return self.tokens[self.starts[set_id] :][: self.sizes[set_id]]

    def intersections(self, set_id: int, other_ids: np.ndarray) -> np.ndarray:
        """Return the intersection size of set ``set_id`` with each set in ``other_ids``."""
        other_tokens = self.tokens[
            arrays.concat_ranges(self.starts[other_ids], self.sizes[other_ids])
        ]
        is_shared = np.isin(other_tokens, self[set_id], kind="table")
        return np.bincount(
            arrays.parent_indices(self.sizes[other_ids])[is_shared],
            minlength=len(other_ids),
        )

    def overlaps(self, tokens: np.ndarray) -> np.ndarray:
        """Count how many of ``tokens`` each set contains."""
        postings = arrays.concat_ranges(
            self._list_starts[tokens], self._list_lengths[tokens]
        )
        return np.bincount(self._holders[postings], minlength=len(self.sizes))

    def derived_overlaps(
        self, set_id: int, base_id: int, base_overlaps: np.ndarray
    ) -> np.ndarray:
        """Derive the overlaps of ``set_id`` from ``base_overlaps`` and the tokens that differ."""
        added = np.setdiff1d(self[set_id], self[base_id], assume_unique=True)
        removed = np.setdiff1d(self[base_id], self[set_id], assume_unique=True)
        return base_overlaps + self.overlaps(added) - self.overlaps(removed)


class BlockIndex:
    """Inverted index of prefix tokens, with postings blocked by set size and sorted by position."""

    def __init__(self, sets: RankedSets, threshold: Fraction):
        self._sets, self._threshold = sets, threshold
        self._radix = int(sets.sizes.max()) + 1
        prefix_lengths = (
            sets.sizes - _min_overlap(sets.sizes, sets.sizes, threshold) + 1
        )
        set_ids = arrays.parent_indices(prefix_lengths)
        positions = arrays.concat_ranges(0, prefix_lengths)
        block_keys = (
            sets.tokens[sets.starts[set_ids] + positions] * self._radix
            + sets.sizes[set_ids]
        )
        order = np.lexsort((positions, block_keys))
        self._holders = set_ids[order]
        self._block_starts, block_lengths = arrays.find_runs(block_keys[order])
        self._blocks = block_keys[order[self._block_starts]]
        self._positions = (
            arrays.parent_indices(block_lengths) * self._radix + positions[order]
        )

    def candidates(self, set_id: int) -> np.ndarray:
        """Return the sets no larger than this one that pass the prefix and position filters."""
        size, (numer, denom) = (
            self._sets.sizes[set_id],
            self._threshold.as_integer_ratio(),
        )
        token_keys = (
            self._sets[set_id][: get_prefix_length(size, self._threshold)] * self._radix
        )
        remaining = size - np.arange(len(token_keys))
        max_sizes = np.minimum(size, remaining * (numer + denom) // numer - size)
        lower = np.searchsorted(
            self._blocks, token_keys + _min_set_size(size, self._threshold)
        )
        upper = np.searchsorted(self._blocks, token_keys + max_sizes, "right")
        block_ids = arrays.concat_ranges(lower, np.maximum(upper - lower, 0))

        sizes = self._blocks[block_ids] % self._radix
        max_positions = sizes - _min_overlap(size, sizes, self._threshold)
        starts = self._block_starts[block_ids]
        ends = np.searchsorted(
            self._positions, block_ids * self._radix + max_positions, "right"
        )
        return np.unique(self._holders[arrays.concat_ranges(starts, ends - starts)])


def find_similar_sets(
    tokens: np.ndarray, sizes: np.ndarray, threshold: Fraction
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield ``(set_id, root, matches)`` for each set that is similar to at least one other.

    ``root`` is the largest set in the connected component. Sets are probed in descending size order
    and overlap counts are propagated through their matches, so each component needs only one probe.
    """
    sets = RankedSets(tokens, sizes)
    index = BlockIndex(sets, threshold)
    unvisited = np.ones(len(sizes), bool)
    for root in np.argsort(-sizes, kind="stable"):
        if not unvisited[root]:
            continue
        unvisited[root] = False
        candidates = index.candidates(root)
        candidates = candidates[unvisited[candidates]]
        min_overlaps = _min_overlap(sizes[root], sizes[candidates], threshold)
        matches = candidates[sets.intersections(root, candidates) >= min_overlaps]
        stack = [(root, matches, sets.overlaps(sets[root]))] if len(matches) else []
        while stack:
            base_id, matches, base_overlaps = stack.pop()
            yield base_id, root, matches
            for set_id in matches[unvisited[matches]]:
                overlaps = sets.derived_overlaps(set_id, base_id, base_overlaps)
                similar_ids = np.flatnonzero(
                    overlaps >= _min_overlap(sizes[set_id], sizes, threshold)
                )
                stack.append((set_id, similar_ids[similar_ids != set_id], overlaps))
            unvisited[matches] = False
