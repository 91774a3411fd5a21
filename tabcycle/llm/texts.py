"""Convert Arrow text batches to flat arrays of bytes, words and shingles."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabcycle.llm.arrays import (
    GOLDEN_GAMMA,
    bounded_slices,
    expand_ranges,
    mix64,
    lengths_to_offsets,
    segment_sums,
)

# Texts are processed in slices of this many bytes to bound task memory and improve cache locality.
SLICE_BYTES = 512 * 1024
LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class Ragged(NamedTuple):
    """Variable-length rows stored as a flat array of values and row offsets."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def take(self, rows: np.ndarray) -> "Ragged":
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        return Ragged(
            self.values[expand_ranges(self.offsets[rows], lengths)],
            lengths_to_offsets(lengths),
        )

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.LargeBinaryArray:
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)


class Words(NamedTuple):
    """The byte ranges of all words, with `offsets` holding the index of each text's first word."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def byte_lengths(column: pa.Array) -> np.ndarray:
    return pc.binary_length(column).fill_null(0).to_numpy()


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most `max_size` bytes or list elements in `column`.

    A row that exceeds the limit gets its own slice.
    """
    for batch in batches:
        values = batch[column]
        sizes = (
            np.diff(values.offsets)
            if pa.types.is_list(values.type)
            else byte_lengths(values)
        )
        for rows in bounded_slices(sizes, max_size):
            yield batch[rows]


def to_utf8_bytes(column: pa.Array) -> Ragged:
    """Convert a string or binary column to a ragged byte array. Nulls are treated as empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unnest(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Flatten a list column into its elements and row offsets. Nulls are treated as empty."""
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def fields(structs: pa.StructArray, *names: str) -> list[np.ndarray]:
    """Extract integer struct fields as int64 arrays. The fields must not contain nulls."""
    return [structs.field(name).to_numpy().astype(np.int64) for name in names]


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return the 8-byte window at each position as a uint64, zero-padded past the end of `data`."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data) + 1, f"{byte_order}u8", padded, strides=(1,))


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each range."""
    windows = sliding_uint64(data)
    hashes = mix64(
        (windows[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + GOLDEN_GAMMA * lengths.astype(np.uint64)
    )
    long_ranges = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_ranges] - 1) // 8
    range_indices = np.repeat(long_ranges, n_tail_blocks)
    block_offsets = 8 * expand_ranges(1, n_tail_blocks)
    tail_blocks = (
        windows[starts[range_indices] + block_offsets]
        & LOW_BYTE_MASKS[np.minimum(lengths[range_indices] - block_offsets, 8)]
    )
    hashes[long_ranges] += segment_sums(
        mix64(mix64(tail_blocks) + GOLDEN_GAMMA * block_offsets.astype(np.uint64)),
        lengths_to_offsets(n_tail_blocks),
    )
    return hashes


def find_words(texts: Ragged) -> Words:
    """Find the byte ranges of words delimited by ASCII whitespace."""
    in_word = (texts.values != ord(" ")) & (
        (texts.values < ord("\t")) | (texts.values > ord("\r"))
    )
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    return Words(
        starts,
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
        np.searchsorted(starts, texts.offsets),
    )


def hash_words(texts: Ragged, fold_case: bool) -> Ragged:
    """Hash every word of each text, lowercasing ASCII letters first if `fold_case` is set."""
    data, words = texts.values, find_words(texts)
    if fold_case:
        data = data + ((data >= ord("A")) & (data <= ord("Z"))) * np.uint8(
            ord("a") - ord("A")
        )
    return Ragged(
        hash_ranges(data, words.starts, words.ends - words.starts), words.offsets
    )


def hash_shingles(words: Ragged, width: int) -> Ragged:
    """Hash every shingle of `width` consecutive words. A text with 1 to `width - 1` words has a single shingle."""
    lengths = words.lengths
    starts = lengths_to_offsets(lengths + width - 1)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[expand_ranges(starts[:-1], lengths)] = words.values
    hashes = padded[: starts[-1]]
    for shift in range(1, width):
        hashes = hashes * GOLDEN_GAMMA + padded[shift : starts[-1] + shift]
    n_shingles = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    return Ragged(
        mix64(hashes[expand_ranges(starts[:-1], n_shingles)]),
        lengths_to_offsets(n_shingles),
    )


def shingle_texts(column: pa.Array, width: int) -> Ragged:
    """Return the word shingle hashes of each text in order, ignoring ASCII case."""
    return hash_shingles(hash_words(to_utf8_bytes(column), fold_case=True), width)


def encode_by_word(
    texts: Ragged, split_points: np.ndarray, encode: Callable[[pa.Array], Ragged]
) -> Iterator[tuple[slice, Ragged]]:
    """Yield (row slice, token ids) pairs for the texts, encoding each distinct word only once.

    `split_points` are byte positions that no token can span. `encode` returns the ids of the words between them.
    """
    boundaries = np.zeros(len(texts.values) + 1, bool)
    boundaries[split_points] = boundaries[texts.offsets] = True
    boundaries = np.flatnonzero(boundaries)
    dict_encoded = Ragged(texts.values, boundaries).to_binary().dictionary_encode()
    word_offsets = np.searchsorted(boundaries, texts.offsets)
    dict_indices = dict_encoded.indices.to_numpy()

    chunks = list(
        bounded_slices(byte_lengths(dict_encoded.dictionary), SLICE_BYTES // 4)
    ) or [slice(0, 0)]
    encoded_chunks = [encode(dict_encoded.dictionary[chunk]) for chunk in chunks]
    lengths = np.concatenate([encoded.lengths for encoded in encoded_chunks])
    ids_by_word = Ragged(
        np.concatenate([encoded.values for encoded in encoded_chunks]),
        lengths_to_offsets(lengths),
    )
    for rows in bounded_slices(texts.lengths, SLICE_BYTES):
        slice_offsets = word_offsets[rows.start : rows.stop + 1]
        ids = ids_by_word.take(dict_indices[slice_offsets[0] : slice_offsets[-1]])
        yield rows, Ragged(ids.values, ids.offsets[slice_offsets - slice_offsets[0]])
