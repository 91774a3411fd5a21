"""SentencePiece unigram tokenization with Viterbi search and lossless decoding."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tabcycle.llm.arrays import lengths_to_offsets
from tabcycle.llm.corpus import map_batches
from tabcycle.llm.texts import (
    Ragged,
    encode_by_word,
    slice_batches,
    unnest,
    to_utf8_bytes,
)
from tabcycle.llm.trie import NO_ID, DoubleArrayTrie

SPACE_MARKER = "▁"
# SentencePiece's output for an unknown id, and its penalty for an out-of-vocabulary character,
# relative to the lowest piece score.
UNKNOWN_TEXT = " ⁇ "
FALLBACK_PENALTY = 10.0
# Each distinct word is segmented once per slice of this size. A task needs about 12x this amount of memory.
WORD_CACHE_BYTES = 8 * 1024 * 1024
_SPACE = ord(" ")


@dataclass(frozen=True)
class UnigramModel:
    """A vocabulary of pieces with log scores. `scores` and `surfaces` end with a sentinel entry for "no piece"."""

    trie: DoubleArrayTrie
    scores: np.ndarray
    surfaces: Ragged
    byte_ids: np.ndarray
    adds_space: bool

    def segment(self, column: pa.Array) -> Ragged:
        """Return the highest-scoring id sequence for each word, using a backward Viterbi pass vectorized over words."""
        words = to_utf8_bytes(column)
        word_indices = np.repeat(np.arange(len(column)), words.lengths)
        remaining = words.offsets[word_indices + 1] - np.arange(len(word_indices))
        starts = np.argsort(
            remaining.astype(np.min_scalar_type(remaining.max(initial=0))), stable=True
        )
        lattice = self.trie.prefixes(words.values, starts, remaining[starts])
        lattice[0] = np.where(
            lattice[0] == NO_ID, self.byte_ids[words.values[starts]], lattice[0]
        )

        # Each word has one lattice node per byte, plus an end-of-word node.
        nodes = starts + word_indices[starts]
        n_nodes = len(word_indices) + len(column)
        best_score = np.zeros(n_nodes)
        best_piece = np.full(n_nodes, NO_ID, np.int32)
        best_length = np.zeros(n_nodes, np.int64)
        piece_lengths = np.arange(1, len(lattice) + 1)[:, None]
        for suffix_length, (low, high) in enumerate(
            pairwise(np.cumsum(np.bincount(remaining)).tolist()), 1
        ):
            current = nodes[low:high]
            candidates = lattice[:suffix_length, low:high]
            path_scores = (
                self.scores[candidates]
                + best_score[current + piece_lengths[:suffix_length]]
            )
            best_index = path_scores.argmax(axis=0), np.arange(high - low)
            best_score[current], best_piece[current], best_length[current] = (
                path_scores[best_index],
                candidates[best_index],
                best_index[0] + 1,
            )

        node_offsets = words.offsets + np.arange(len(column) + 1)
        on_path = np.zeros(n_nodes, bool)
        current = node_offsets[:-1]
        while len(current := current[best_length[current] > 0]):
            on_path[current] = True
            current = current + best_length[current]
        return Ragged(best_piece[on_path], lengths_to_offsets(on_path)[node_offsets])

    def encode(self, column: pa.Array) -> Iterator[tuple[slice, Ragged]]:
        """Encode the texts as an iterator of (row slice, token ids) pairs."""
        texts = to_utf8_bytes(column)
        if self.adds_space:
            is_non_empty = texts.lengths > 0
            prefixed = np.insert(texts.values, texts.offsets[:-1][is_non_empty], _SPACE)
            texts = Ragged(prefixed, lengths_to_offsets(texts.lengths + is_non_empty))
        is_space = texts.values == _SPACE
        return encode_by_word(
            texts, np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1, self.segment
        )

    def decode(self, ids: Ragged) -> list[str]:
        in_range = (ids.values >= 0) & (ids.values < len(self.scores))
        pieces = self.surfaces.take(
            np.where(in_range, ids.values, len(self.scores) - 1)
        )
        texts = (
            Ragged(pieces.values, pieces.offsets[ids.offsets]).to_binary().to_pylist()
        )
        return [
            text.removeprefix(b" " * self.adds_space).decode(errors="replace")
            for text in texts
        ]


def to_log_probabilities(
    scores: Sequence[float], is_piece: Sequence[bool]
) -> np.ndarray:
    """Convert scores to log probabilities. All-integer scores are merge ranks and are converted using Zipf's law."""
    scores = np.array(scores)
    piece_ids = np.flatnonzero(is_piece)
    if (scores == scores.round()).all():
        ranks = np.arange(1, len(piece_ids) + 1)
        scores[piece_ids[np.argsort(-scores[piece_ids], stable=True)]] = -np.log(
            ranks * (1 / ranks).sum()
        )
    return scores


def load_unigram(path: str) -> UnigramModel:
    """Load the vocabulary of a SentencePiece model file. The model must use byte fallback and split on whitespace."""
    model = SentencePieceProcessor(model_file=path)
    ids = list(range(model.get_piece_size()))
    pieces = model.id_to_piece(ids)
    is_piece = [
        not (
            model.is_byte(i)
            or model.is_control(i)
            or model.is_unknown(i)
            or model.is_unused(i)
        )
        for i in ids
    ]
    byte_ids = np.array(
        [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
    )
    if model.unk_id() in byte_ids or any(
        SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in pieces
    ):
        raise ValueError(
            f"The model {path} lacks byte fallback, or has pieces that span words."
        )

    surfaces = [
        piece.replace(SPACE_MARKER, " ").encode() * is_regular
        for piece, is_regular in zip(pieces, is_piece, strict=True)
    ]
    trie = DoubleArrayTrie.build(
        {surface: i for i, surface in enumerate(surfaces) if surface}
    )
    for byte, i in enumerate(byte_ids):
        surfaces[i] = bytes([byte])
    surfaces[model.unk_id()] = UNKNOWN_TEXT.encode()

    # Apply the byte fallback penalty once per character, on its leading byte.
    scores = to_log_probabilities(model.get_score(ids), is_piece)
    scores[byte_ids] = scores[is_piece].min() - FALLBACK_PENALTY
    scores[byte_ids[0x80:0xC0]] = 0
    adds_space = model.normalize("a").startswith(SPACE_MARKER)
    surfaces = to_utf8_bytes(pa.array([*surfaces, UNKNOWN_TEXT.encode()]))
    return UnigramModel(
        trie, np.append(scores, -np.inf), surfaces, byte_ids, adds_space
    )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], model: UnigramModel
) -> Iterator[tuple]:
    for batch in slice_batches(batches, "text", WORD_CACHE_BYTES):
        for rows, ids in model.encode(batch["text"]):
            pairs = zip(model.decode(ids), batch["text"][rows].to_pylist(), strict=True)
            yield batch["doc_id"][rows], ids.to_lists(), ids.lengths, [
                decoded == (text or "") for decoded, text in pairs
            ]


def _decode_batches(
    batches: Iterator[pa.RecordBatch], model: UnigramModel
) -> Iterator[tuple]:
    for batch in slice_batches(batches, "token_ids"):
        ids, offsets = unnest(batch["token_ids"])
        yield batch["doc_id"], model.decode(
            Ragged(ids.fill_null(NO_ID).to_numpy(), offsets)
        )


def encode_texts(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Encode each full `text` as its highest-scoring pieces, with byte fallback for out-of-vocabulary characters.

    Returns `doc_id`, `token_ids`, `n_tokens` and `round_trips` for every row, including duplicates and rows with
    a null id. `round_trips` indicates whether decoding reproduces the text. It should always be true, because
    texts are not normalized and a literal space marker is encoded as bytes. Ties are broken in favor of the
    shorter first piece. A null text is treated as empty and has no tokens. Other columns are ignored. Empty
    input produces empty output.
    """
    schema = "doc_id long, token_ids array<int>, n_tokens long, round_trips boolean"
    return map_batches(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")),
        _encode_batches,
        schema,
        model,
    )


def decode_tokens(encoded: DataFrame, model: UnigramModel) -> DataFrame:
    """Decode each row's `token_ids` and return `doc_id` and `text`. A null list is treated as empty.

    Control ids are skipped, null or unknown ids decode to `UNKNOWN_TEXT`, and invalid UTF-8 decodes to U+FFFD.
    """
    projected = encoded.select(F.col("doc_id").cast("long"), "token_ids")
    return map_batches(projected, _decode_batches, "doc_id long, text string", model)
