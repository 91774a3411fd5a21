import random
from itertools import combinations, pairwise
from math import comb, exp, log

import numpy as np
import pyarrow as pa
import pytest

from tabcycle.llm import near_duplicates
from tabcycle.llm.components import connected_components
from tabcycle.llm.minhash import BAND_ROWS, BATCH_HASHES, Similarity
from tabcycle.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.llm.samples import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    replace_random_words,
    fold_case,
    generate_words,
    split_words,
    text,
)
from tests.support import rows


def shingle_set(body):
    words = split_words(fold_case(body))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    }


def brute_force(docs, threshold_pct):
    shingles, labels = {doc_id: shingle_set(body) for doc_id, body in docs}, {
        doc_id: doc_id for doc_id, _ in docs
    }
    for a, b in combinations(shingles, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= threshold_pct * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id in sorted(shingles)
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85])
def test_false_negative_rate_at_threshold_is_within_miss_probability(threshold):
    similarity = Similarity(threshold, miss_probability=1e-4)
    p_match = threshold + (1 - threshold) / 256
    p_pruned = sum(
        exp(
            log(comb(n := batch * BATCH_HASHES, matches))
            + matches * log(p_match)
            + (n - matches) * log(1 - p_match)
        )
        for batch, min_matches in enumerate(similarity.min_matches, 1)
        for matches in range(min_matches)
    )
    assert (
        0 < p_pruned <= 1e-4
        and (1 - threshold**BAND_ROWS) ** similarity.n_bands <= 1e-4
    )


def test_signatures_estimate_jaccard_similarity_and_prune_dissimilar_pairs():
    base = generate_words(1, 2000)
    similarity = Similarity()
    texts = [
        text(replace_random_words(base, 1, n_edits))
        for n_edits in (0, 5, 40, 200, 2000)
    ]
    signatures = similarity.sketch(pa.array(texts)).signatures
    shingle_sets = list(map(shingle_set, texts))
    exact_jaccard = [
        len(shingle_sets[0] & other) / len(shingle_sets[0] | other)
        for other in shingle_sets
    ]
    assert (signatures == signatures[0]).mean(axis=1) == pytest.approx(
        exact_jaccard, abs=0.08
    )
    assert similarity.survivors(signatures, 0, np.arange(1, 5)).tolist() == [1, 2]


def test_connected_components_handles_shuffled_chain_star_and_cycles(frame):
    chain = random.Random(1).sample(range(100, 130), 30)
    edges = [
        *pairwise(chain),
        *((900, leaf) for leaf in range(200, 260)),
        (5, 5),
        (-7, 8),
        (8, -7),
        (None, 9),
    ]
    expected = [
        (8, -7),
        *((node, 100) for node in range(101, 130)),
        *((node, 200) for node in [*range(201, 260), 900]),
    ]
    assert rows(connected_components(frame("a long, b long", edges))) == expected


def test_matches_brute_force_when_large_buckets_span_many_blocks(frame, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 6)
    base = generate_words(1, 150)
    boundary_doc = generate_words(2, 24)
    long_doc = generate_words(3, 80_000)
    texts = [
        text(
            replace_random_words(
                replace_random_words(base, seed % 45, 3), 100 + seed, 1
            )
        )
        for seed in range(90)
    ]
    texts += [text(replace_random_words(base, 500 + seed, 1)) for seed in range(20)] + [
        text(base),
        text(base).upper(),
    ] * 20
    texts += [
        text(boundary_doc),
        text(boundary_doc[:21]),
        text(boundary_doc[4:]),
        text(long_doc),
        text(replace_random_words(long_doc, 1, 50)),
        text(long_doc[:40_000]),
    ]
    texts += [
        "two words",
        "Two\tWORDS ",
        "words two",
        "é",
        "É",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    docs = list(
        zip(random.Random(1).sample(range(-500, 500), len(texts)), texts, strict=True)
    )
    assert rows(
        group_near_duplicates(frame(DOCS_SCHEMA, docs), Similarity(0.85))
    ) == brute_force(docs, 85)


def test_skips_cross_block_comparison_when_documents_share_only_a_template(
    frame, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 20)
    monkeypatch.delattr(near_duplicates, "_stray_places")
    docs = [
        (seed, text(generate_words(0, 150), generate_words(seed, 50)))
        for seed in range(1, 301)
    ]
    docs.append((301, text(generate_words(0, 150), generate_words(7, 45))))
    assert rows(group_near_duplicates(frame(DOCS_SCHEMA, docs))) == brute_force(
        docs, 80
    )


def test_handles_null_and_duplicate_ids_column_collisions_and_empty_input(frame):
    data = [
        ("same", None, 1),
        ("same", 1, 2),
        ("same", 1, 2),
        ("other", 2, 3),
        ("same", 2, 4),
        (None, 3, 5),
    ]
    docs = frame("text string, doc_id long, component_id int", data)
    assert rows(drop_near_duplicates(docs)) == [
        (None, 3, 5),
        ("same", None, 1),
        ("same", 1, 2),
    ]
    assert group_near_duplicates(docs.limit(0)).isEmpty()
