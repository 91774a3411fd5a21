import re

import pytest

from tabcycle import runtime
from tabcycle.llm.decontamination import drop_contaminated, remove_benchmark_spans
from tests.llm.samples import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    fold_case,
    generate_words,
    text,
)
from tests.support import rows

ITEMS_SCHEMA = "item_id long, text string"


def brute_force(body, items):
    def tokenize(body):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold_case(body))

    words = tokenize(body)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item_words = tokenize(item)
        width = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
            if width
        }
        for start in range(len(words) - width + 1):
            if tuple(words[start : start + width]) in ngrams:
                matched_positions.update(range(start, start + width))
                matched_ids.add(str(item_id))
    return (
        len(words),
        len(matched_positions),
        sorted(matched_ids),
        bool(matched_positions),
    )


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_matches_brute_force_with_and_without_broadcast(
    frame, monkeypatch, no_automatic_broadcast, broadcast_bytes
):
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", broadcast_bytes)
    long_item = generate_words(1, 30)
    items = [
        (9, text(long_item)),
        (10, text(long_item[15:], generate_words(2, 5))),
        (3, "Ünï ÇÖde X"),
        (4, None),
        (5, "?!"),
    ]
    items += [(6, "one"), (6, "one"), (7, "漢字 😀 y")]
    texts = [
        text(
            generate_words(3, 40_000), long_item, generate_words(4, 9), long_item[:10]
        ),
        "--".join(long_item[3:13]).upper(),
        text(long_item[:9]),
    ]
    texts += ["ünï çöde x", "one_one 1one", *EDGE_CASE_TEXTS]
    result_df = remove_benchmark_spans(
        frame(DOCS_SCHEMA, list(enumerate(texts))), frame(ITEMS_SCHEMA, items)
    )
    expected = [
        (doc_id, *brute_force(body, items)) for doc_id, body in enumerate(texts)
    ]
    assert (
        rows(result_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated")
        == expected
    )


def test_removes_spans_and_preserves_remaining_formatting(frame):
    docs = frame(
        DOCS_SCHEMA,
        [
            (1, "  Keep, THIS: Red fox; jumps!\nand (red fox) too."),
            (2, "red fox"),
            (3, None),
        ],
    )
    result_df = remove_benchmark_spans(
        docs, frame(ITEMS_SCHEMA, [(1, "red fox jumps")]), window=2
    )
    assert rows(result_df, "doc_id", "spans", "text") == [
        (1, [(2, 5), (6, 8)], "  Keep, THIS: and (too."),
        (2, [(0, 2)], ""),
        (3, [], None),
    ]


def test_handles_null_and_duplicate_ids_column_collisions_and_empty_input(frame):
    data = [
        (None, "a leak", 1),
        (None, "fine", 2),
        (1, "a leak", 3),
        (1, "a leak", 3),
        (1, "fine", 4),
        (2, None, 5),
    ]
    docs = frame(f"{DOCS_SCHEMA}, key int", data)
    items = frame(ITEMS_SCHEMA, [(None, "leak")])
    assert rows(drop_contaminated(docs, items)) == [
        (None, "fine", 2),
        (1, "fine", 4),
        (2, None, 5),
    ]
    contaminated_df = remove_benchmark_spans(docs, items).filter("contaminated")
    assert rows(contaminated_df, "doc_id", "n_hit", "item_ids") == [
        (None, 1, []),
        (1, 1, []),
        (1, 1, []),
    ]
    assert drop_contaminated(docs, items.limit(0)).count() == len(data)
    assert remove_benchmark_spans(docs.limit(0), items).isEmpty()
