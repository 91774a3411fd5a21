"""Compact windows (Peng, Wang and Deng, 2023): all passages of a text, grouped by their min-hash.

In the Cartesian tree of a text's token hashes, each node is the minimum of its subtree. Every passage that
contains the node's token and stays within the subtree therefore has that token as its min-hash. Only subtrees
at least as wide as a passage matter, and a text of `n` tokens has about `2 n / width` of them.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tabcycle.llm.arrays import (
    change_mask,
    find_segment_indices,
    range_sums,
    sliding_minimum,
)
from tabcycle.llm.minhash import Similarity
from tabcycle.llm.spans import POSITION_MASK
from tabcycle.llm.texts import Ragged

_PASSAGE_BATCH_SIZE = 1_024


class Windows(NamedTuple):
    """Compact windows: in text `row`, passages starting in [`first`, `last`] have min-hash `value` at `centre`."""

    value: np.ndarray
    row: np.ndarray
    centre: np.ndarray
    first: np.ndarray
    last: np.ndarray


def _find_wide_subtree_roots(
    ranks: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and row of each wide subtree's root, i.e. each token that is the minimum of some passage."""
    minima = sliding_minimum(ranks, width)
    run_firsts = np.flatnonzero(change_mask(minima))
    centres = (minima[run_firsts] & POSITION_MASK).astype(np.int64)
    rows = find_segment_indices(offsets, centres)
    run_lasts = run_firsts + np.diff(run_firsts, append=len(minima)) - 1
    within_text = np.maximum(run_firsts, offsets[rows]) <= np.minimum(
        run_lasts, offsets[rows + 1] - width
    )
    return centres[within_text], rows[within_text]


def _get_subtree_bounds(
    ranks: np.ndarray, positions: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bounds of each wide subtree, limited to the range of passages that contain its root.

    A node's neighbour is either the ancestor that bounds its subtree or the root of a nested wide subtree.
    """
    starts = positions - width + 1
    ends = positions + width
    is_increasing = ranks[:-1] < ranks[1:]
    starts[1:] = np.where(is_increasing, positions[:-1] + 1, starts[1:])
    ends[:-1] = np.where(is_increasing, ends[:-1], positions[1:])
    return starts, ends


def build_compact_windows(hashes: Ragged, width: int) -> Windows:
    """Build compact windows for each row's `width`-token passages, ranking hashes by upper 32 bits, then position."""
    values, offsets = hashes
    ranks = values & ~np.uint64(POSITION_MASK)
    ranks |= np.arange(len(values), dtype=np.uint64)
    centres, rows = _find_wide_subtree_roots(ranks, offsets, width)
    starts, ends = _get_subtree_bounds(ranks[centres], centres, width)
    first, last = (
        np.maximum(starts, offsets[rows]),
        np.minimum(ends, offsets[rows + 1]) - width,
    )
    first, last = np.maximum(first, centres - width + 1), np.minimum(last, centres)
    return Windows(
        values[centres],
        rows,
        *(positions - offsets[rows] for positions in (centres, first, last)),
    )


def fingerprint_passages(
    tokens: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Compute an order-independent hash of the tokens in each passage."""
    return range_sums(tokens, starts, starts + width)


def _count_distinct_per_row(rows: np.ndarray) -> np.ndarray:
    sorted_rows = np.sort(rows, axis=1)
    n_changes = (sorted_rows[:, 1:] != sorted_rows[:, :-1]).sum(
        axis=1, dtype=np.min_scalar_type(rows.shape[1])
    )
    return 1 + n_changes.astype(np.int64)


def _similar_rows_mask(
    left: np.ndarray, right: np.ndarray, similarity: Similarity
) -> np.ndarray:
    """Return a mask of row pairs with similar token sets. Bounds decide most pairs; only the rest are counted exactly.

    Tokens truncated to 32 bits sort much faster and give a lower bound on the union size. Unshared tokens can
    only occur at positions where the two rows differ.
    """
    min_union = _count_distinct_per_row(
        np.hstack((left, right), dtype=np.uint32, casting="unsafe")
    )
    mask = similarity.reached(2 * left.shape[1] - min_union, min_union)
    candidates = np.flatnonzero(mask)
    max_unshared = 2 * (left[candidates] != right[candidates]).sum(axis=1)
    undecided = candidates[
        ~similarity.reached(min_union[candidates] - max_unshared, min_union[candidates])
    ]
    left, right = left[undecided], right[undecided]
    union = _count_distinct_per_row(np.hstack((left, right)))
    mask[undecided] = similarity.reached(
        _count_distinct_per_row(left) + _count_distinct_per_row(right) - union, union
    )
    return mask


def similar_passages_mask(
    left_tokens: np.ndarray,
    left_starts: np.ndarray,
    right_tokens: np.ndarray,
    right_starts: np.ndarray,
    width: int,
    similarity: Similarity,
) -> np.ndarray:
    """Return a mask of passage pairs whose token sets meet the similarity threshold."""
    mask = fingerprint_passages(
        left_tokens, left_starts, width
    ) == fingerprint_passages(right_tokens, right_starts, width)
    mismatches = np.flatnonzero(~mask)
    for batch_start in range(0, len(mismatches), _PASSAGE_BATCH_SIZE):
        pairs = mismatches[batch_start : batch_start + _PASSAGE_BATCH_SIZE]
        left = sliding_window_view(left_tokens, width)[left_starts[pairs]]
        mask[pairs] = _similar_rows_mask(
            left,
            sliding_window_view(right_tokens, width)[right_starts[pairs]],
            similarity,
        )
    return mask
