import random
import zlib
from collections import defaultdict

import numpy as np

from tabcycle.llm.sharding import _propagate_labels, admit_moves, shard_documents
from tests.llm.samples import DOCS_SCHEMA, EDGE_CASE_TEXTS, generate_words, text
from tests.support import rows


def assert_shards_balanced_and_contiguous(assignments, n_shards, slack):
    shard_sizes = np.zeros(n_shards)
    slots_by_shard = defaultdict(list)
    for _, size, _, shard, slot in assignments:
        shard_sizes[shard] += size
        slots_by_shard[shard].append(slot)
    assert np.abs(
        shard_sizes - shard_sizes.mean()
    ).max() <= slack * shard_sizes.mean() + max(row[1] for row in assignments)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_admit_moves_allows_swaps_and_rejects_lowest_priority_move_over_quota():
    admitted, loads = admit_moves(
        [(0, 1, 50), (1, 0, 50), (2, 1, 4), (2, 1, 4)],
        np.array([100, 100, 100]),
        95,
        105,
    )
    assert admitted == [True, True, True, False] and loads.tolist() == [100, 104, 96]


def test_colocates_duplicate_texts_and_splits_oversized_group(frame):
    texts = [
        text(generate_words(seed, 20))
        for seed in [*range(500), *list(range(40)) * 3, *[999] * 310]
    ] + EDGE_CASE_TEXTS
    assignments = rows(
        shard_documents(frame(DOCS_SCHEMA, list(enumerate(texts))), shards=8)
    )
    assert_shards_balanced_and_contiguous(assignments, 8, slack=0)
    encoded_texts = [(doc_text or "").encode() for doc_text in texts]
    assert [row[:3] for row in assignments] == [
        (doc_id, len(raw) + 16, zlib.crc32(raw))
        for doc_id, raw in enumerate(encoded_texts)
    ]
    shards_by_text = defaultdict(set)
    for doc_text, row in zip(texts, assignments, strict=True):
        shards_by_text[doc_text].add(row[3])
    assert sum(len(shards) > 1 for shards in shards_by_text.values()) <= 3


def test_colocates_pair_with_leader_in_full_shard_regardless_of_large_group_gain(frame):
    duplicate_ids = range(1, 501)
    initial_assignments = [
        (0, 1, 0),
        *((doc_id, 1, 1) for doc_id in duplicate_ids),
        (601, 1, 2),
        (602, 1, 1),
        (603, 599, 2),
    ]
    edges = [*((doc_id, 0) for doc_id in duplicate_ids), (602, 601)]
    edges_df = frame("doc_id long, neighbour long", edges + [(b, a) for a, b in edges])
    reassigned_df, loads = _propagate_labels(
        frame("doc_id long, size long, shard int", initial_assignments),
        edges_df,
        3,
        (0, 600),
        10,
        1,
    )
    shard_by_doc = dict(rows(reassigned_df, "doc_id", "shard"))
    assert all(shard_by_doc[a] == shard_by_doc[b] for a, b in edges)
    assert loads.tolist() == [501, 2, 599]


def test_edge_cut_is_far_below_random_when_every_document_has_edges(frame):
    rng = random.Random(1)
    edges = [
        (node, node // 10 * 10 + rng.randrange(10))
        for node in range(600)
        for _ in range(3)
    ]
    docs_df = frame(DOCS_SCHEMA, [(node, "x") for node in range(600)])
    input_edges = [*edges, (1, None), (2, 10**6)]
    assignments = rows(
        shard_documents(
            docs_df, 4, frame("a int, b int", input_edges), slack=0.05, max_rounds=4
        )
    )
    assert_shards_balanced_and_contiguous(assignments, 4, slack=0.05)
    assert sum(assignments[a][3] != assignments[b][3] for a, b in edges) < 0.2 * len(
        edges
    )


def test_handles_null_and_duplicate_ids_column_collisions_and_empty_input(frame):
    docs_df = frame(
        f"{DOCS_SCHEMA}, shard int",
        [(None, "a", 1), (1, "b", 2), (1, "cc", 3), (2, None, 4)],
    )
    assert rows(shard_documents(docs_df, shards=40), "doc_id", "size", "slot") == [
        (1, 18, 0),
        (2, 16, 0),
    ]
    assert shard_documents(docs_df.limit(0), shards=1).isEmpty()
