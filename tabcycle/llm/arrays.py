"""NumPy building blocks for the work inside a task. Intervals include their start and exclude their end."""

from collections.abc import Iterator

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def odd_multipliers(count: int) -> np.ndarray:
    """Fixed odd numbers. Multiplying scrambled values by each of them gives another random order."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA) | 1


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive pieces of these lengths start, followed by where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def find_segment_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The piece that each position falls into."""
    return np.searchsorted(offsets, positions, "right") - 1


def expand_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Every position of the given ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def range_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The sum of the values in each interval. Unsigned values wrap around."""
    totals = np.cumulative_sum(values, include_initial=True)
    return totals[ends] - totals[starts]


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each consecutive piece; 0 for an empty one."""
    return range_sums(values, offsets[:-1], offsets[1:])


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Which rows differ from the row before them in any column. The first row does."""
    differs = np.zeros(len(columns[0]), bool)
    differs[:1] = True
    for column in columns:
        differs[1:] |= column[1:] != column[:-1]
    return differs


def sorted_duplicate_mask(ordered: np.ndarray) -> np.ndarray:
    """Which of the sorted values occur more than once."""
    first = change_mask(ordered)
    return ~(first & np.roll(first, -1))


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal intervals in which the mask is set."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def find_covered_intervals(
    starts: np.ndarray, ends: np.ndarray, times: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """The maximal intervals, in order, whose positions lie in at least `times` of the given intervals."""
    starts = np.sort(starts)[times - 1 :]
    ends = np.sort(ends)[: len(starts)]
    starts, ends = starts[starts < ends], ends[starts < ends]
    apart = starts[1:] > ends[:-1]
    return np.concatenate((starts[:1], starts[1:][apart])), np.concatenate(
        (ends[:-1][apart], ends[-1:])
    )


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every `width` consecutive values."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.minimum(values[:-step], values[step:])
        reach = reach + step
    return values


def bounded_slices(weights: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive slices that weigh at most `budget` each, unless they are a single item."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1, int(find_segment_indices(offsets, offsets[start] + budget))
        )
        yield slice(start, stop)
        start = stop
