import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tabcycle.llm import suffixes
from tabcycle.llm.corpus import map_batches
from tabcycle.llm.suffixes import remove_repeated_bytes, group_suffixes_by_prefix
from tests.llm.samples import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_words,
    text,
)
from tests.support import rows


def brute_force(docs, depth):
    seen, results = set(), []
    for doc_id, doc_text in sorted(docs):
        data = (doc_text or "").encode()
        windows = [
            data[start : start + depth] for start in range(len(data) - depth + 1)
        ]
        removed = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(depth)
        }
        starts, ends = (
            sorted(pos + (delta > 0) for pos in removed if pos + delta not in removed)
            for delta in (-1, 1)
        )
        retained_bytes = bytes(
            byte for position, byte in enumerate(data) if position not in removed
        )
        results.append(
            (
                doc_id,
                len(data),
                len(removed),
                list(zip(starts, ends, strict=True)),
                retained_bytes,
            )
        )
        seen.update(windows)
    return results


@pytest.mark.parametrize("depth", [2, 7, 8, 19, 50])
def test_radix_sort_groups_equal_windows_in_sorted_order(depth):
    data = bytes(random.Random(depth).choices(b"\x00\xff", [12, 1], k=3000))
    starts = np.arange(len(data) - depth + 1)
    starts_by_window = defaultdict(list)
    for start in starts:
        starts_by_window[data[start : start + depth]].append(start)
    groups = group_suffixes_by_prefix(
        np.frombuffer(data, np.uint8), starts, np.zeros_like(starts), depth
    )
    actual = [sorted(groups.row(index)) for index in range(len(groups.lengths))]
    assert actual == [
        group for _, group in sorted(starts_by_window.items()) if len(group) > 1
    ]


def test_matches_brute_force_at_depth_boundaries(spark, frame):
    base_words = generate_words(1, 200)
    line = text(generate_words(2, 30))
    texts = [
        text(base_words),
        text(replace_random_words(base_words, 3, 9)),
        text(base_words),
        line,
        f"<{line[:49]}>",
        f"[{line[:50]}]",
    ]
    texts += [
        line[:30],
        line[30:60],
        "é" * 40,
        "x" + "é" * 30 + "è",
        text(generate_words(4, 20) * 2),
        *EDGE_CASE_TEXTS,
        "z" * 51,
    ]
    docs = [((index - 5) * 2**58, doc_text) for index, doc_text in enumerate(texts)]
    assert rows(remove_repeated_bytes(frame(DOCS_SCHEMA, docs[::-1]))) == brute_force(
        docs, 50
    )


def test_matches_brute_force_with_skewed_anchors_and_multi_slice_texts(
    frame, monkeypatch
):
    monkeypatch.setattr(suffixes, "WINDOWS_PER_CELL", 300)
    shared_words = generate_words(5, 12)
    long_doc_words = generate_words(6, 80_000)
    docs = [
        (
            index,
            text(
                generate_words(100 + index, 4),
                shared_words,
                generate_words(900 + index, 3),
            ),
        )
        for index in range(300)
    ]
    docs += [
        (300, text(long_doc_words)),
        (301, text(long_doc_words[69_000:71_000])),
        (302, "ab" * 9000),
        (303, "ba" * 9000),
    ]
    assert rows(
        remove_repeated_bytes(
            frame(DOCS_SCHEMA, docs).repartition(3), depth=40, scans=2
        )
    ) == brute_force(docs, 40)


def test_handles_null_and_duplicate_ids_column_collisions_and_empty_input(frame):
    input_rows = [
        (None, "abcdef", 1),
        (1, "abcdef", 1),
        (1, "abcdef", 2),
        (2, "_", 3),
        (2, "xbcdey", 4),
    ]
    docs_df = frame(f"{DOCS_SCHEMA}, repeats int", input_rows)
    actual = rows(remove_repeated_bytes(docs_df, depth=4, scans=1), "doc_id", "kept")
    assert actual == [(None, b"abcdef"), (1, b"abcdef"), (2, b"xy")]
    assert remove_repeated_bytes(docs_df.limit(0), scans=1).isEmpty()


def test_limits_arrow_batch_size_for_long_documents(spark, frame, monkeypatch):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(conf_key)
    count_cell_excess = suffixes._count_cell_excess
    generate_fragments = suffixes._generate_fragments

    def check_batch_sizes(batches):
        for batch in batches:
            if batch.nbytes > 3 * 1024 * 1024:
                raise MemoryError(f"A batch has {batch.nbytes} bytes.")
            yield batch

    def checked_map_batches(df, func, *args):
        if func in (count_cell_excess, generate_fragments):
            return map_batches(
                df,
                lambda batches, *func_args: func(
                    check_batch_sizes(batches), *func_args
                ),
                *args,
            )
        return map_batches(df, func, *args)

    monkeypatch.setattr(suffixes, "map_batches", checked_map_batches)
    docs = [
        (index, random.Random(index % 30).randbytes(50_000).hex())
        for index in range(50)
    ]
    actual = rows(
        remove_repeated_bytes(frame(DOCS_SCHEMA, docs).coalesce(1), scans=1),
        "doc_id",
        "n_removed",
    )
    assert actual == [(index, 100_000 * (index >= 30)) for index in range(50)]
    assert spark.conf.get(conf_key) == original_value


def test_count_cell_excess_reports_only_heavily_skewed_cells():
    texts = [random.Random(1).randbytes(250_000).hex(), "z" * 30_000]
    batch = pa.record_batch({"doc_id": [1, 2], "text": texts})
    ((cells, excess),) = suffixes._count_cell_excess([batch], 50, 100)
    assert len(cells) == 1
    assert 20_000 < excess[0] < 30_000
