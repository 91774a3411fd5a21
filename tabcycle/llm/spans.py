"""Utilities for merging per-row intervals in a batch and removing them from texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tabcycle.llm.arrays import (
    find_covered_intervals,
    expand_ranges,
    lengths_to_offsets,
    segment_sums,
)
from tabcycle.llm.texts import Ragged

SPANS_TYPE = "array<struct<start: long, end: long>>"
# Text positions fit in this many low bits, leaving the high bits for the row index.
POSITION_BITS = 32
POSITION_MASK = (1 << POSITION_BITS) - 1


class Spans(NamedTuple):
    """Sorted, disjoint intervals, with the offset of each row's first interval."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    @property
    def totals(self) -> np.ndarray:
        """Total interval length per row."""
        return segment_sums(self.ends - self.starts, self.offsets)

    def cut_from(self, texts: Ragged) -> Ragged:
        """Return the texts with each row's intervals removed."""
        removed_indices = expand_ranges(
            texts.offsets[self.rows] + self.starts, self.ends - self.starts
        )
        return Ragged(
            np.delete(texts.values, removed_indices),
            lengths_to_offsets(texts.lengths - self.totals),
        )

    def to_lists(self) -> pa.ListArray:
        intervals = pa.StructArray.from_arrays(
            [self.starts, self.ends], ["start", "end"]
        )
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), intervals)


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray, min_coverage: int = 1
) -> Spans:
    """Return, for each row, the maximal intervals covered by at least `min_coverage` of its input intervals."""
    row_bases = np.arange(len(offsets)) << POSITION_BITS
    shifts = np.repeat(row_bases[:-1], np.diff(offsets))
    starts, ends = find_covered_intervals(starts + shifts, ends + shifts, min_coverage)
    return Spans(
        starts & POSITION_MASK, ends & POSITION_MASK, np.searchsorted(starts, row_bases)
    )
