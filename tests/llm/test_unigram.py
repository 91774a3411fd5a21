import random
import struct

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tabcycle.llm.queries import SENTENCEPIECE_MODEL, resolve_tokenizer_path
from tabcycle.llm.trie import NO_ID, DoubleArrayTrie
from tabcycle.llm.unigram import UNKNOWN_TEXT, decode_tokens, encode_texts, load_unigram
from tests.llm.samples import DOCS_SCHEMA, EDGE_CASE_TEXTS, generate_words, text
from tests.support import rows

TEXTS = [
    "The quick brown fox, 42 times.",
    "  two  spaces \n\tand more   ",
    "Größe señor 𐍈 ✓ 日本語",
    "<s> <0x41>",
]
TEXTS += [text(generate_words(1, 300)), "".join(generate_words(2, 300))]


@pytest.fixture(scope="module")
def model():
    return load_unigram(resolve_tokenizer_path(SENTENCEPIECE_MODEL))


def encode(model, texts):
    return [
        ids
        for _, chunk in model.encode(pa.array(texts))
        for ids in chunk.to_lists().to_pylist()
    ]


def build_sentencepiece_encoder(model):
    """Build a reference SentencePiece unigram encoder with the same pieces and scores from a hand-encoded protobuf."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    source = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(SENTENCEPIECE_MODEL)
    )
    pieces = []
    for i in range(source.get_piece_size()):
        piece_type = (
            2
            if source.is_unknown(i)
            else 3 if source.is_control(i) else 6 if source.is_byte(i) else 1
        )
        score_and_type = struct.pack("<BfBB", 0x15, model.scores[i], 0x18, piece_type)
        pieces.append(
            encode_field(
                1, encode_field(1, source.id_to_piece(i).encode()) + score_and_type
            )
        )
    unigram_with_byte_fallback = b"\x18\x01\x98\x02\x01"
    whitespace_preserving_normalizer = (
        encode_field(1, b"identity") + b"\x18\x01\x20\x00"
    )
    settings = encode_field(2, unigram_with_byte_fallback) + encode_field(
        3, whitespace_preserving_normalizer
    )
    return SentencePieceProcessor(model_proto=b"".join(pieces) + settings)


def test_trie_prefix_search_matches_brute_force():
    rng = random.Random(1)
    id_by_key = {
        bytes(rng.choices(b"\x00ab\xff", k=rng.randint(1, 5))): key_id
        for key_id in range(300)
    }
    data = bytes(rng.choices(b"\x00abc\xff", k=500))
    starts = np.arange(len(data))
    actual = DoubleArrayTrie.build(id_by_key).prefixes(
        np.frombuffer(data, np.uint8), starts, len(data) - starts
    )
    assert actual.tolist() == [
        [
            (
                id_by_key.get(data[pos : pos + length], NO_ID)
                if pos + length <= len(data)
                else NO_ID
            )
            for pos in starts
        ]
        for length in range(1, 7)
    ]


def test_pieces_match_sentencepiece_unigram_encoder(model):
    reference_encoder = build_sentencepiece_encoder(model)
    for doc_text, ids in zip(TEXTS, encode(model, TEXTS), strict=True):
        # Ignore order: runs of one letter have equal-scoring segmentations that permute the same pieces.
        assert (
            sorted(ids) == sorted(reference_encoder.encode(doc_text))
            and reference_encoder.decode(ids) == doc_text
        )


def test_encode_decode_round_trip_is_lossless(frame, model):
    texts = [
        *TEXTS,
        *EDGE_CASE_TEXTS,
        " ",
        "a literal ▁ marker",
        "ab" * 20_000,
        text(generate_words(3, 90_000)),
    ]
    encoded_df = encode_texts(
        frame(DOCS_SCHEMA, list(enumerate(texts))).coalesce(2), model
    )
    assert rows(decode_tokens(encoded_df, model)) == [
        (doc_id, doc_text or "") for doc_id, doc_text in enumerate(texts)
    ]
    assert encoded_df.filter("NOT round_trips OR n_tokens != size(token_ids)").isEmpty()


def test_handles_edge_case_ids_and_tokens_column_collisions_and_empty_input(
    frame, model
):
    docs_df = frame(
        f"{DOCS_SCHEMA}, token_ids string",
        [(None, None, "x"), (1, "", "x"), (1, "", "x")],
    )
    assert rows(encode_texts(docs_df, model)) == [
        (None, [], 0, True),
        (1, [], 0, True),
        (1, [], 0, True),
    ]
    assert encode_texts(docs_df.limit(0), model).isEmpty()
    edge_case_df = frame(
        "doc_id long, token_ids array<int>",
        [(1, None), (2, [1, 2]), (3, [1, 68, None, 10**6]), (4, [258])],
    )
    assert rows(decode_tokens(edge_case_df, model)) == [
        (1, ""),
        (2, ""),
        (3, "A" + 2 * UNKNOWN_TEXT),
        (4, "�"),
    ]
