"""Per-document text statistics and the features that quality rules derive from them."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabcycle.llm.arrays import (
    GOLDEN_GAMMA,
    expand_ranges,
    sorted_duplicate_mask,
    segment_sums,
)
from tabcycle.llm.corpus import map_batches
from tabcycle.llm.texts import (
    Ragged,
    hash_shingles,
    hash_words,
    slice_batches,
    to_utf8_bytes,
)

REPEAT_WINDOW = 3
SYMBOLS = b"#*$%&|<>"
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_digits",
    "n_punctuation",
)

_KINDS = _IGNORED, _LETTER, _CAPITAL, _DIGIT, _SYMBOL, _PUNCTUATION = range(6)


def _classify_byte(byte: bytes) -> int:
    """Classify a UTF-8 byte. Characters count at their leading byte, and non-ASCII characters count as letters."""
    if byte.isspace() or b"\x80" <= byte < b"\xc0":
        return _IGNORED
    if byte.islower() or not byte.isascii():
        return _LETTER
    if byte.isalnum():
        return _DIGIT if byte.isdigit() else _CAPITAL
    return _SYMBOL if byte in SYMBOLS else _PUNCTUATION


_KIND_OF_BYTE = np.array(
    [_classify_byte(bytes([byte])) for byte in range(256)], np.uint8
)


def _count_characters_by_kind(texts: Ragged) -> np.ndarray:
    n_bins = len(texts.lengths) * len(_KINDS)
    bin_indices = np.repeat(
        np.arange(0, n_bins, len(_KINDS)), texts.lengths
    ) + _KIND_OF_BYTE.take(texts.values)
    return np.bincount(bin_indices, minlength=n_bins).reshape(-1, len(_KINDS)).T


def _count_repeated_words(words: Ragged) -> np.ndarray:
    """Count the words in each text covered by a shingle that occurs more than once in that text."""
    shingles = hash_shingles(words, REPEAT_WINDOW)
    keys = shingles.values + np.repeat(
        GOLDEN_GAMMA * np.arange(len(words.lengths), dtype=np.uint64), shingles.lengths
    )
    order = np.argsort(keys)
    starts = expand_ranges(words.offsets[:-1], shingles.lengths)[
        order[sorted_duplicate_mask(keys[order])]
    ]
    is_repeated = np.zeros(len(words.values), bool)
    is_repeated[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return segment_sums(is_repeated, words.offsets)


def _count_lines(text: bytes | None) -> tuple[int, int]:
    """Return the number of non-blank lines and how many of them duplicate an earlier line."""
    lines = [line for line in (text or b"").split(b"\n") if line.strip()]
    return len(lines), len(lines) - len(set(lines))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in slice_batches(batches, "text"):
        texts = to_utf8_bytes(batch["text"])
        words = hash_words(texts, fold_case=False)
        char_counts = _count_characters_by_kind(texts)
        n_lines, n_dup_lines = zip(
            *map(_count_lines, texts.to_binary().to_pylist()), strict=True
        )
        counts = {
            "n_words": words.lengths,
            "word_chars": texts.lengths - char_counts[_IGNORED],
            "n_symbols": char_counts[_SYMBOL],
            "n_dup_lines": n_dup_lines,
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": n_lines,
            "n_capitals": char_counts[_CAPITAL],
            "n_digits": char_counts[_DIGIT],
            "n_punctuation": char_counts[_PUNCTUATION],
        }
        yield [
            *batch.drop_columns("text").columns,
            *(counts[name] for name in COUNT_COLUMNS),
        ]


def text_statistics(docs: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return the `keep` columns and the `COUNT_COLUMNS` for each row's full `text`. Nulls are treated as empty.

    Words are delimited by ASCII whitespace, and `word_chars` counts their code points. `n_dup_lines` counts
    non-blank lines that duplicate an earlier line. `n_repeat_words` counts words in three-word shingles that
    occur more than once in the text, including the first occurrence. Shingles are compared by 64-bit hash.
    """
    schema = ", ".join(
        [docs.select(*keep).schema.toDDL(), *(f"{name} long" for name in COUNT_COLUMNS)]
    )
    return map_batches(docs.select(*keep, "text"), _count, schema)
