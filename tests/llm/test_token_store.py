import random
from itertools import accumulate
from math import log2

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tabcycle.llm.elias_fano import EliasFano, encode_sorted
from tabcycle.llm.queries import BYTE_TOKENIZER, resolve_tokenizer_path
from tabcycle.llm.token_ids import BatchTokenizer
from tabcycle.llm.token_store import TokenStore, write_token_store
from tests.llm.samples import DOCS_SCHEMA, EDGE_CASE_TEXTS, generate_words, text
from tests.support import rows


@pytest.mark.parametrize(
    ("count", "largest"),
    [(0, 0), (1, 0), (2, 2**64 - 1), (700, 5), (3000, 10**7), (600, 2**63)],
)
def test_elias_fano_round_trips_via_select_and_full_decode(count, largest):
    rng = random.Random(count)
    values = sorted([largest, *(rng.randint(0, largest) for _ in range(count))][:count])
    encoded = EliasFano(encode_sorted(np.array(values, np.uint64)))
    assert list(encoded) == encoded.to_array().tolist() == values


def test_elias_fano_has_near_optimal_size_and_rejects_unsorted_input():
    offsets = np.cumsum(np.random.default_rng(1).integers(1, 2000, 10_000))
    assert (
        8 * len(encode_sorted(offsets)) / len(offsets)
        < log2(offsets[-1] / len(offsets)) + 2.2
    )
    with pytest.raises(ValueError, match="ascending"):
        encode_sorted(offsets[::-1])


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_batch_encoding_matches_per_text_encoding(name):
    whitespace = [
        character for character in map(chr, range(0x3001)) if character.isspace()
    ]
    fragments = [
        *whitespace,
        *" " * 20,
        *"aé漢😀1.\x00᠎",
        "'s",
        "'",
        "ll",
        "the",
        "<|endoftext|>",
    ]
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(3000)
    ] + EDGE_CASE_TEXTS
    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    batch_tokenizer = BatchTokenizer(resolve_tokenizer_path(name))
    actual = [
        ids
        for _, chunk in batch_tokenizer.encode(pa.array(texts))
        for ids in chunk.to_lists().to_pylist()
    ]
    assert actual == [
        reference_tokenizer.encode(doc_text or "", add_special_tokens=False).ids
        for doc_text in texts
    ]


def test_store_round_trips_in_id_order_and_supports_lookups(spark, frame, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        text(generate_words(1, 80_000)),
        *(text(generate_words(seed, seed % 9)) for seed in range(2500)),
    ]
    doc_ids = [-(2**63), *range(-30, 3 * len(texts) - 36, 3), 2**63 - 1]
    docs = list(zip(doc_ids, texts, strict=True))
    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))
    tokens = [
        [*reference_tokenizer.encode(doc_text or "", add_special_tokens=False).ids, 7]
        for doc_text in texts
    ]
    expected = list(
        zip(doc_ids, accumulate(map(len, tokens), initial=0), map(len, tokens), tokens)
    )

    write_token_store(
        frame(DOCS_SCHEMA, docs[::-1]),
        str(tmp_path),
        resolve_tokenizer_path(BYTE_TOKENIZER),
        end_id=7,
    )
    store = TokenStore.open(spark, str(tmp_path))
    assert rows(store.read()) == expected
    assert rows(store.lookup([doc_ids[0], doc_ids[290], 1, doc_ids[-1]])) == [
        expected[index] for index in (0, 290, -1)
    ]
    assert rows(store.lookup(range(600))) == [
        row for row in expected if 0 <= row[0] < 600
    ]


def test_handles_null_and_duplicate_ids_column_collisions_empty_input_and_existing_path(
    frame, tmp_path
):
    docs_df = frame(
        f"{DOCS_SCHEMA}, ids int", [(None, "a", 1), (1, "!", 2), (1, "#", 3)]
    )
    store = write_token_store(
        docs_df,
        f"{tmp_path}/odd",
        resolve_tokenizer_path(BYTE_TOKENIZER),
        end_id=70_000,
    )
    assert rows(store.read(packed=True)) == [
        (1, 0, 2, np.array([2, 70_000], "<u4").tobytes())
    ]
    assert (
        write_token_store(
            docs_df.limit(0),
            f"{tmp_path}/empty",
            resolve_tokenizer_path(BYTE_TOKENIZER),
        )
        .read()
        .isEmpty()
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(
            docs_df.limit(0), f"{tmp_path}/odd", resolve_tokenizer_path(BYTE_TOKENIZER)
        )
