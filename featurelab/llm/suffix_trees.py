"""Array kernels for substring deduplication: suffix sampling and per-group suffix trees."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from featurelab.llm.batches import (
    GOLDEN_RATIO_64,
    WordIndex,
    concat_ranges,
    splitmix64_finalize,
)

# An n-gram's hash and position are packed into one 64-bit integer, so the minimum also yields the position.
POSITION_BITS = 32


class Suffixes(NamedTuple):
    """Suffixes sampled from a chunk of texts. Each starts at `anchor` and represents windows `first` to `last`.

    All three are word offsets into the chunk. Every window of every text belongs to exactly one suffix.
    Text `t` has suffixes `bounds[t]` to `bounds[t + 1]`; its sample does not depend on the chunking.
    """

    text: np.ndarray
    anchor: np.ndarray
    first: np.ndarray
    last: np.ndarray
    bounds: np.ndarray
    sums: np.ndarray

    def prefix_hashes(self, n_words: int) -> np.ndarray:
        """Hash the first `n_words` words of each suffix."""
        return _rolling_hashes(self.sums, self.anchor, n_words).view(np.int64)


def anchor_length(window: int) -> int:
    """Return the minimum number of words a window shares with its suffix: just over half the window."""
    return min(window // 2 + 2, window)


def sample_suffixes(words: WordIndex, window: int) -> Suffixes:
    """Select one anchor position per window by mod-sampling (Groot Koerkamp and Pibiri, 2024).

    The anchor offset is the offset of the n-gram with the minimum hash, modulo the number of candidate anchors.
    It depends only on the window's words, so identical windows select the same offset and no duplicate is
    missed. Adjacent windows usually share an anchor, which leaves about one suffix per `window / 3` words.
    """
    n_candidates = window - anchor_length(window) + 1
    # With exactly two n-grams per candidate anchor, the selected position never decreases as the window slides.
    hashes = words.hashes()
    ngram_size = max(window - 2 * n_candidates + 1, 1)
    powers = np.multiply.accumulate(np.full(len(words) + 1, GOLDEN_RATIO_64))
    inverse_powers = np.multiply.accumulate(
        np.full(len(words) + 1, np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64)))
    )
    prefix_sums = np.column_stack(
        [np.append(np.uint64(0), np.cumsum(hashes * powers[:-1])), inverse_powers]
    )

    positions = np.arange(max(len(words) - ngram_size + 1, 0))
    minimizers = _rolling_hashes(
        prefix_sums, positions, ngram_size
    ) << POSITION_BITS | positions.astype(np.uint64)
    width = 1
    while width < window - ngram_size + 1:
        step = min(width, window - ngram_size + 1 - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step

    window_starts = concat_ranges(
        words.bounds[:-1], np.maximum(words.counts - window + 1, 0)
    )
    minimizer_positions = (minimizers[window_starts] & (2**POSITION_BITS - 1)).astype(
        np.int64
    )
    anchors = window_starts + (minimizer_positions - window_starts) % n_candidates
    run_starts = np.flatnonzero(np.diff(anchors, prepend=-1))
    first = window_starts[run_starts]
    last = window_starts[np.append(run_starts, len(window_starts))[1:] - 1]
    text_indices = np.searchsorted(words.bounds, first, "right") - 1
    bounds = np.searchsorted(first, words.bounds)
    return Suffixes(text_indices, anchors[run_starts], first, last, bounds, prefix_sums)


def _rolling_hashes(
    prefix_sums: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Compute polynomial hashes of word sequences from prefix sums (column 0) and inverse powers (column 1)."""
    return splitmix64_finalize(
        (prefix_sums[starts + length, 0] - prefix_sums[starts, 0])
        * prefix_sums[starts, 1]
    )


class Subtree:
    """A compacted trie over sequences of word ids, stored as its sorted leaves.

    `branch[i]` is the depth of the lowest common ancestor of leaves `i - 1` and `i` (the LCP array). The
    leaves under an internal node of depth d form a maximal run in which no branch is less than d.
    """

    def __init__(self, sequences: np.ndarray) -> None:
        # Append a unique terminator so that every sequence ends at a leaf.
        sequences = np.column_stack(
            [sequences, np.arange(len(sequences), dtype=sequences.dtype)]
        )
        self.leaves = np.argsort(sequences.view(f"V{sequences.strides[0]}").ravel())
        sorted_sequences = sequences[self.leaves]
        self.branch = np.append(
            -1, (sorted_sequences[1:] != sorted_sequences[:-1]).argmax(axis=1)
        )

    def nodes_at(self, depth: int) -> np.ndarray:
        """Return, for each sequence, the id of the shallowest node on its path at `depth` or deeper."""
        node_ids = np.empty(len(self.leaves), np.int64)
        node_ids[self.leaves] = np.cumsum(self.branch < depth)
        return node_ids


def find_repeated_windows(
    contexts: pa.Array, anchor_offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets of each suffix's first and last windows duplicated among these suffixes, or -1 if none.

    A context is the text of a suffix's windows, and the suffix starts `anchor_offsets` words into it. Words
    are compared by value, not by hash. A deep internal node of the suffix tree is a right-maximal repeat;
    a second tree over the reversed words preceding each suffix extends it to the left. A window that
    starts d words before its suffix is a duplicate if another leaf shares both its node at depth
    `window - d` in the forward tree and its node at depth d in the reverse tree.
    """
    words = WordIndex(contexts)
    word_ids = words.array().dictionary_encode().indices.to_numpy()
    anchors = words.bounds[:-1] + anchor_offsets

    def gather_sequences(relative_offsets: np.ndarray) -> np.ndarray:
        positions = anchors[:, None] + relative_offsets
        in_bounds = (positions >= words.bounds[:-1, None]) & (
            positions < words.bounds[1:, None]
        )
        return np.where(in_bounds, word_ids.take(positions, mode="clip"), np.int32(-1))

    max_anchor_offset = window - anchor_length(window)
    forward_tree = Subtree(gather_sequences(np.arange(window)))
    reverse_tree = Subtree(gather_sequences(-np.arange(1, max_anchor_offset + 1)))
    first = np.full(len(anchor_offsets), -1)
    last = np.full(len(anchor_offsets), -1)
    for d in range(max_anchor_offset + 1):
        window_offsets = anchor_offsets - d
        rows = np.flatnonzero(
            (window_offsets >= 0) & (window_offsets + window <= words.counts)
        )
        window_keys = (
            forward_tree.nodes_at(window - d)[rows] * (len(anchor_offsets) + 1)
            + reverse_tree.nodes_at(d)[rows]
        )
        _, inverse, counts = np.unique(
            window_keys, return_inverse=True, return_counts=True
        )
        rows = rows[counts[inverse] > 1]
        first[rows], last[rows] = window_offsets[rows], np.maximum(
            last[rows], window_offsets[rows]
        )
    return first, last
