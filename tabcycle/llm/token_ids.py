"""Token ids from a `tokenizers` file, for Arrow batches of texts."""

import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tabcycle.llm.arrays import lengths_to_offsets
from tabcycle.llm.texts import Ragged, encode_by_word, to_utf8_bytes

_WORDS_PER_CALL = 64
# The last byte but one of every white-space character beyond ASCII.
_MULTIBYTE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xA0, 0xC2]


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """The spaces that surely follow no white space. A byte-level tokenizer never looks across the gap before one."""
    spaces = np.flatnonzero((data[1:] == ord(" ")) & (data[:-1] > ord(" "))) + 1
    wide = np.flatnonzero(data[spaces - 1] >= 0x80)
    return np.delete(
        spaces, wide[np.isin(data[spaces[wide] - 2], _MULTIBYTE_SPACE_BYTES)]
    )


def _supports_per_word_encoding(settings: dict) -> bool:
    splitter = settings["pre_tokenizer"] or {}
    return (
        settings["normalizer"] is None
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
        and not any(
            map(
                settings["model"].get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in settings["added_tokens"]
        )
    )


class BatchTokenizer:
    """Gives the ids that the tokenizer gives each whole text, without special tokens, truncation or padding."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        settings = json.loads(self._tokenizer.to_str())
        vocabulary = self._tokenizer.get_vocab()
        self.n_ids = max(vocabulary.values()) + 1
        self._by_word = _supports_per_word_encoding(settings)
        # A byte-level token has one character for each byte.
        self._token_bytes = np.zeros(self.n_ids, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token in settings["added_tokens"]:
            self._token_bytes[token["id"]] = len(token["content"].encode())

    def _encode_texts(self, texts: pa.Array) -> Ragged:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        strings = texts.cast(pa.large_string()).to_pylist()
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]
        return Ragged(
            np.fromiter(chain.from_iterable(ids), np.int32),
            lengths_to_offsets(list(map(len, ids))),
        )

    def _encode_words(self, column: pa.Array) -> Ragged:
        """Encode many words per call, and tell their tokens apart by the bytes that they cover."""
        words = to_utf8_bytes(column)
        apart = np.isin(words.offsets, _find_word_starts(words.values), invert=True)
        apart[::_WORDS_PER_CALL] = True
        ids = self._encode_texts(
            Ragged(words.values, words.offsets[apart]).to_binary()
        ).values
        covered = lengths_to_offsets(self._token_bytes[ids])
        if covered[-1] != len(words.values):
            return self._encode_texts(column)
        return Ragged(ids, np.searchsorted(covered, words.offsets))

    def encode(self, column: pa.Array) -> Iterator[tuple[slice, Ragged]]:
        """The ids of the texts, a slice of rows at a time. Null counts as empty."""
        texts = to_utf8_bytes(column)
        if self._by_word:
            return encode_by_word(
                texts, _find_word_starts(texts.values), self._encode_words
            )
        return encode_by_word(texts, texts.offsets, self._encode_texts)
