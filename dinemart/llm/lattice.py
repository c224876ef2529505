"""Subword segmentation lattices, evaluated with the forward-backward algorithm in log space."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import count, pairwise

import numpy as np
import pyarrow as pa

from dinemart.llm.words import get_utf8_buffers


class PieceTrie:
    """A trie of subword pieces, stored as sorted arrays for vectorized traversal. Node 0 is the root."""

    def __init__(self, pieces: Sequence[bytes]):
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(pieces)}
        prefixes = sorted(
            {piece[:length] for piece in pieces for length in range(len(piece) + 1)}
        )
        prefixes.sort(key=len)
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        # This order keeps the (parent, byte) branch keys sorted. The last entry is a sentinel for missing branches.
        self._branches = np.array(
            [
                -1,
                *(nodes[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:]),
                1 << 62,
            ]
        )
        self._pieces = np.array(
            [piece_ids.get(prefix, -1) for prefix in prefixes], np.int32
        )

    def occurrences(
        self, data: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start, stop and id of every piece in `data` that ends at or before `limits[start]`."""
        starts = np.arange(len(data), dtype=np.int32)
        nodes = np.zeros(len(data), np.int64)
        matches = []
        for length in count(1):
            branches = nodes << 8 | data[starts + length - 1]
            nodes = np.searchsorted(self._branches, branches)
            exists = self._branches[nodes] == branches
            starts, nodes = starts[exists], nodes[exists]
            piece_ids = self._pieces[nodes]
            matches.append(
                (
                    starts[piece_ids >= 0],
                    starts[piece_ids >= 0] + length,
                    piece_ids[piece_ids >= 0],
                )
            )
            can_extend = starts + length < limits[starts]
            starts = starts[can_extend]
            nodes = nodes[can_extend]
            if not len(starts):
                return tuple(map(np.concatenate, zip(*matches)))


class Lattice:
    """Lattices for a batch of space-prefixed words, with a node per byte boundary and an edge per piece match.

    Every path must visit any node that no edge spans, so these nodes split a word into independent segments
    whose marginals multiply. All segments are processed together, so long texts without spaces take few steps.
    """

    def __init__(self, trie: PieceTrie, words: pa.Array):
        data, offsets = get_utf8_buffers(words)
        data = np.insert(data, offsets[:-1], ord(" "))
        offsets = offsets + np.arange(len(offsets))
        word_indices = np.repeat(
            np.arange(len(words), dtype=np.int32), np.diff(offsets)
        )
        starts, stops, piece_ids = trie.occurrences(data, offsets[1:][word_indices])
        span_deltas = np.bincount(starts + 1, minlength=len(data) + 1) - np.bincount(
            stops, minlength=len(data) + 1
        )
        boundaries = np.flatnonzero(span_deltas.cumsum() == 0)
        segment_ids = np.arange(len(boundaries) - 1, dtype=np.int32)
        edge_segments = np.repeat(segment_ids, np.diff(boundaries))[starts]
        # Edges that end at the same offset within their segments are independent and are processed in one step.
        depths = stops - boundaries[edge_segments]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max())), kind="stable"
        )
        self._steps = np.bincount(depths).cumsum().tolist()
        self._stretches = edge_segments[order]
        self._pieces = piece_ids[order]
        self._word_of_stretch = word_indices[boundaries[:-1]]
        # A segment of n bytes has n + 1 nodes.
        self._tails, self._heads = (
            starts[order] + self._stretches,
            stops[order] + self._stretches,
        )
        self._firsts = boundaries[:-1] + segment_ids
        self._lasts = boundaries[1:] + segment_ids

    def log_marginals(self, log_weights: np.ndarray) -> np.ndarray:
        """Return each word's log marginal: the log of the sum, over segmentations, of the product of piece weights."""
        return np.bincount(
            self._word_of_stretch, self._forward(log_weights[self._pieces])[self._lasts]
        )

    def expected_uses(self, log_weights: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return each piece's expected count given the word `counts`, weighting segmentations by probability."""
        weights = log_weights[self._pieces]
        forward = self._forward(weights)
        backward_steps = (
            slice(start, stop) for stop, start in pairwise(reversed(self._steps))
        )
        backward = self._sum_paths(
            weights, self._lasts, self._heads, self._tails, backward_steps
        )
        log_posteriors = (
            forward[self._tails]
            + weights
            + backward[self._heads]
            - forward[self._lasts][self._stretches]
        )
        edge_counts = (
            np.exp(log_posteriors) * counts[self._word_of_stretch][self._stretches]
        )
        return np.bincount(self._pieces, edge_counts, len(log_weights))

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        steps = (slice(start, stop) for start, stop in pairwise(self._steps))
        return self._sum_paths(weights, self._firsts, self._tails, self._heads, steps)

    def _sum_paths(
        self,
        weights: np.ndarray,
        origins: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        steps: Iterable[slice],
    ) -> np.ndarray:
        log_sums = np.full(self._lasts[-1] + 1, -np.inf)
        log_sums[origins] = 0
        for edges in steps:
            np.logaddexp.at(
                log_sums, targets[edges], log_sums[sources[edges]] + weights[edges]
            )
        return log_sums
