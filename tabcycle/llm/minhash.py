"""MinHash signatures and a sequential Bayesian test that prunes candidate pairs before exact verification.

The test follows BayesLSH-Lite (Satuluri and Parthasarathy, 2012).
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from math import ceil, comb, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tabcycle.llm.arrays import (
    GOLDEN_GAMMA,
    bounded_slices,
    change_mask,
    mix64,
    odd_multipliers,
    lengths_to_offsets,
    segment_sums,
)
from tabcycle.llm.texts import SLICE_BYTES, Ragged, byte_lengths, shingle_texts

BAND_ROWS = 5
BATCH_HASHES = 64
MIN_HASHES = 256
# A signature stores one byte of each minimum, so different minima collide with this probability.
_COLLISION_PROBABILITY = 1 / 256


class Sketches(NamedTuple):
    """The sorted distinct shingle hashes, MinHash signature and LSH band keys of each text."""

    sets: Ragged
    signatures: np.ndarray
    bands: np.ndarray


@dataclass(frozen=True)
class Similarity:
    """When two texts are near duplicates, and how likely it may be that such a pair goes unnoticed.

    Banding and pruning each miss a pair that lies exactly at the threshold with at most
    `miss_probability`, and a more similar pair far less often.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_probability: float = 1e-6

    def __post_init__(self):
        if not (
            0 < self.threshold < 1
            and 0 < self.miss_probability < 1
            and self.shingle_words > 0
        ):
            raise ValueError(
                "The threshold and the miss probability lie between 0 and 1, and a shingle has words."
            )

    @cached_property
    def n_bands(self) -> int:
        return ceil(log(self.miss_probability) / log(1 - self.threshold**BAND_ROWS))

    @cached_property
    def n_hashes(self) -> int:
        return max(
            MIN_HASHES, BATCH_HASHES * ceil(self.n_bands * BAND_ROWS / BATCH_HASHES)
        )

    @cached_property
    def min_matches(self) -> list[int]:
        """The minimum cumulative number of matching hashes a pair needs after each batch to avoid being pruned.

        Under a uniform prior, m matches in n hashes give the match rate a Beta(m + 1, n - m + 1) posterior,
        whose mass above a rate p is P(Binomial(n + 1, p) <= m). That mass is at least (1 - p) times the
        probability of at most m matches at rate p, which gives the per-batch error bound.
        """
        match_rate = self.threshold + (1 - self.threshold) * _COLLISION_PROBABILITY
        trials = range(BATCH_HASHES + 1, self.n_hashes + 2, BATCH_HASHES)
        bound = self.miss_probability * (1 - match_rate) / len(trials)
        log_terms = [
            [
                log(comb(n, m)) + m * log(match_rate) + (n - m) * log(1 - match_rate)
                for m in range(n)
            ]
            for n in trials
        ]
        return [
            int(np.searchsorted(np.cumsum(np.exp(terms)), bound)) for terms in log_terms
        ]

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator().as_integer_ratio()

    def reached[Sizes](self, intersection: Sizes, union: Sizes) -> Sizes:
        """Check arrays or columns of set sizes against the Jaccard threshold, using integers so that ties pass."""
        numerator, denominator = self._ratio
        return denominator * intersection >= numerator * union

    def sets(self, texts: pa.Array) -> Ragged:
        """Return the sorted distinct shingle hashes of each text."""
        return _deduplicate_shingles(shingle_texts(texts, self.shingle_words))

    def sketch(self, texts: pa.Array) -> Sketches:
        """Compute sketches for one or more texts. Texts without words get an empty set and a meaningless signature."""
        parts = [
            self._sketch_slice(texts[rows])
            for rows in bounded_slices(byte_lengths(texts), SLICE_BYTES)
        ]
        values, lengths, signatures, bands = map(
            np.concatenate, zip(*parts, strict=True)
        )
        return Sketches(Ragged(values, lengths_to_offsets(lengths)), signatures, bands)

    def _sketch_slice(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        sets = self.sets(texts)
        non_empty = sets.lengths > 0
        values = (sets.values >> 32).astype(np.uint32)
        starts = sets.offsets[:-1][non_empty]
        minima = np.zeros((self.n_hashes, len(texts)), np.uint32)
        multipliers = odd_multipliers(self.n_hashes).astype(np.uint32)
        minima[:, non_empty] = [
            np.minimum.reduceat(values * multiplier, starts)
            for multiplier in multipliers
        ]
        bands = GOLDEN_GAMMA * np.arange(self.n_bands, dtype=np.uint64)[:, None]
        for row in np.split(minima[: self.n_bands * BAND_ROWS], BAND_ROWS):
            bands = mix64(bands + row)
        return (
            sets.values,
            sets.lengths,
            minima.T.astype(np.uint8, order="C"),
            bands.T.astype(np.int64, order="C"),
        )

    def survivors(
        self, signatures: np.ndarray, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the candidates that pass Bayesian pruning, sorted by descending match count."""
        matches = np.zeros(len(candidates), np.int64)
        for batch, required in enumerate(self.min_matches):
            if not len(candidates):
                break
            hash_slice = slice(batch * BATCH_HASHES, (batch + 1) * BATCH_HASHES)
            matches += (
                signatures[candidates, hash_slice] == signatures[row, hash_slice]
            ).sum(axis=1)
            candidates = candidates[matches >= required]
            matches = matches[matches >= required]
        return candidates[np.argsort(-matches)]

    def verified(self, sets: Ragged, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates whose exact Jaccard similarity with `row` meets the threshold."""
        row_set = sets.row(row)
        candidate_sets = sets.take(candidates)
        intersection = segment_sums(
            row_set.take(np.searchsorted(row_set, candidate_sets.values), mode="clip")
            == candidate_sets.values,
            candidate_sets.offsets,
        )
        return candidates[
            self.reached(
                intersection, len(row_set) + candidate_sets.lengths - intersection
            )
        ]

    def merge_block(
        self, sketches: Sketches, labels: np.ndarray, start: int, stop: int
    ) -> None:
        """Relabel each component of a block in place with its smallest label, skipping already connected pairs."""
        block_labels = labels[start:stop]
        for row in range(start + 1, stop):
            candidates = start + np.flatnonzero(labels[start:row] != labels[row])
            candidates = candidates[
                (sketches.bands[candidates] == sketches.bands[row]).any(axis=1)
            ]
            pending = self.survivors(sketches.signatures, row, candidates)
            batch_size = 2
            while len(pending):
                matched = self.verified(sketches.sets, row, pending[:batch_size])
                pending = pending[batch_size:]
                if len(matched):
                    labels_to_merge = labels[np.append(matched, row)]
                    block_labels[
                        np.isin(block_labels, labels_to_merge, kind="sort")
                    ] = labels_to_merge.min()
                    pending = pending[labels[pending] != labels[row]]
                batch_size *= 8


def _deduplicate_shingles(shingles: Ragged) -> Ragged:
    for row in range(len(shingles.offsets) - 1):
        shingles.row(row).sort()
    is_first = change_mask(shingles.values)
    is_first[shingles.offsets[:-1][shingles.lengths > 0]] = True
    return Ragged(
        shingles.values[is_first], lengths_to_offsets(is_first)[shingles.offsets]
    )
