import random
import sys

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tabcycle.llm import passages as removal
from tabcycle.llm.arrays import odd_multipliers, lengths_to_offsets
from tabcycle.llm.compact_windows import build_compact_windows, similar_passages_mask
from tabcycle.llm.passages import PassageRules, remove_repeated_passages
from tabcycle.llm.texts import Ragged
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


def brute_force(texts):
    """Return each text's word positions in exact and in near duplicates of 50-word passages from earlier texts."""
    inverted_index, results = {}, []
    for body in texts:
        words = split_words(fold_case(body))
        shingles = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
        passages = [
            frozenset(shingles[start : start + 46]) for start in range(len(words) - 49)
        ]
        exact, similar = set(), set()
        for start, passage in enumerate(passages):
            candidates = set().union(
                *(inverted_index.get(shingle, ()) for shingle in passage)
            )
            if passage in candidates:
                exact.update(range(start, start + 50))
            if any(
                5 * len(passage & candidate) >= 4 * len(passage | candidate)
                for candidate in candidates
            ):
                similar.update(range(start, start + 50))
        results.append((exact, similar))
        for passage in passages:
            for shingle in passage:
                inverted_index.setdefault(shingle, set()).add(passage)
    return results


def test_compact_windows_cover_each_passage_once_at_its_leftmost_minimum():
    rng = np.random.default_rng(1)
    lengths = [0, 6, 7, 300, 3, 120]
    hashes = Ragged(
        rng.integers(0, 40, sum(lengths), np.uint64) << 32, lengths_to_offsets(lengths)
    )
    windows = zip(*build_compact_windows(hashes, width=7), strict=True)
    actual = [
        (row, start, centre)
        for _, row, centre, first, last in windows
        for start in range(first, last + 1)
    ]
    assert actual == [
        (row, start, start + hashes.row(row)[start : start + 7].argmin())
        for row, length in enumerate(lengths)
        for start in range(length - 6)
    ]


def test_compact_windows_python_call_count_does_not_grow_with_text_length():
    def count_profile_events(length):
        hashes = np.random.default_rng(2).integers(0, 2**64, length, np.uint64)
        events = []
        sys.setprofile(lambda *_: events.append(1))
        try:
            windows = build_compact_windows(
                Ragged(hashes, lengths_to_offsets([length])), width=46
            )
        finally:
            sys.setprofile(None)
        assert (windows.last - windows.first + 1).sum() == length - 45
        return len(events)

    assert count_profile_events(100) >= count_profile_events(50_000)


def test_passage_comparison_distinguishes_hashes_with_equal_high_or_low_32_bits():
    rng = np.random.default_rng(3)
    starts = np.arange(2_000)
    for shift in 0, 32:
        hashes = rng.integers(0, 2**32, 300, np.uint64) << shift
        original, noise = rng.choice(hashes, (2, 2_045))
        perturbed = np.where(rng.random(2_045) < 0.12, noise, original)
        pairs = [
            (set(original[start : start + 46]), set(perturbed[start : start + 46]))
            for start in starts
        ]
        mask = similar_passages_mask(
            original, starts, perturbed, starts, 46, PassageRules().similarity
        )
        assert mask.tolist() == [
            5 * len(left & right) >= 4 * len(left | right) for left, right in pairs
        ]


def test_removes_all_exact_and_most_near_duplicates_without_false_positives(frame):
    shadowed = generate_words(1, 50)
    common = generate_words(2, 55)
    # Scatter all of a passage's shingles through the first text, so each of its MinHash values first occurs there.
    texts = [
        text(
            *(
                shadowed[start : start + 9] + generate_words(50 + start, 20)
                for start in range(0, 46, 5)
            )
        )
    ]
    texts += [
        text(generate_words(3, 70), shadowed, generate_words(4, 9)),
        text(shadowed),
        text(generate_words(5, 30), shadowed).upper(),
    ]
    texts += [
        text(generate_words(100 + seed, seed), common, generate_words(200 + seed, 5))
        for seed in range(12)
    ]
    for seed in range(300, 340):
        texts += [
            text(generate_words(seed, 70)),
            text(
                generate_words(seed + 100, 8),
                replace_random_words(generate_words(seed, 70), seed, 1)[5:],
            ),
        ]
    texts += [
        text(generate_words(6, 60) * 2),
        text(generate_words(7, 30), common[:30], generate_words(8, 30)),
    ]
    texts += ["ha " * 80, "ha " * 60, *EDGE_CASE_TEXTS]

    actual = rows(remove_repeated_passages(frame(DOCS_SCHEMA, list(enumerate(texts)))))
    total_similar = 0
    total_removed = 0
    for row, body, (exact, similar) in zip(
        actual, texts, brute_force(texts), strict=True
    ):
        doc_id, n_words, n_removed, spans, source_ids, cleaned_text = row
        words, removed = split_words(body), {
            position for start, end in spans for position in range(start, end)
        }
        assert exact <= removed <= similar and (n_words, n_removed) == (
            len(words),
            len(removed),
        )
        assert split_words(cleaned_text) == [
            word for position, word in enumerate(words) if position not in removed
        ]
        assert (
            max(source_ids) < doc_id
            if removed
            else (source_ids, cleaned_text) == ([], body or "")
        )
        total_similar = total_similar + len(similar)
        total_removed = total_removed + n_removed
    assert total_removed >= 0.97 * total_similar


def test_detects_near_duplicate_despite_earlier_variant_and_partial_overlaps(frame):
    # The synthetic texts before the source cover all of its shingles, but none meets the similarity threshold.
    source = generate_words(1, 50)
    texts = [text(source[:15], ["old"], source[16:32], ["older"], source[33:])]
    for seed in range(40):
        texts += [
            text(
                generate_words(100 + seed, 45),
                source[:36],
                generate_words(200 + seed, 45),
            )
        ]
        texts += [
            text(
                generate_words(300 + seed, 45),
                source[14:],
                generate_words(400 + seed, 45),
            )
        ]
    texts += [text(source), text(source[:-1], ["new"])]
    result_df = remove_repeated_passages(frame(DOCS_SCHEMA, list(enumerate(texts))))
    last_id = len(texts) - 1
    expected = [(last_id - 1, 0, [], text(source)), (last_id, 50, [last_id - 1], "")]
    assert rows(result_df, "doc_id", "n_removed", "source_ids", "text")[-2:] == expected


def test_detects_all_similar_pairs_with_enough_minhash_collisions(frame):
    # Generate synthetic variants by repeatedly replacing, inserting, deleting and duplicating words.
    rng = random.Random(1)
    rules = PassageRules()
    variants = [
        generate_words(1, 130),
        generate_words(2, 60),
        generate_words(3, 38) * 2,
    ]
    for seed in range(100, 220):
        words = list(rng.choice(variants))
        for word in generate_words(seed, rng.randint(1, 3)):
            index = rng.randrange(len(words))
            words[index : index + 1] = rng.choice(
                [[word], [word, words[index]], [], [words[index]] * 8]
            )
        variants.append(words)
    rng.shuffle(variants)
    texts = [text(words) for words in variants]
    shingles = rules.shingles(pa.array(texts))
    multipliers = odd_multipliers(rules.hashes)

    seen = []
    signatures = np.empty((0, rules.hashes), np.uint64)
    for doc_id, spans in rows(
        remove_repeated_passages(frame(DOCS_SCHEMA, list(enumerate(texts)))),
        "doc_id",
        "spans",
    ):
        passages = sliding_window_view(shingles.row(doc_id), rules.width)
        shingle_sets = list(map(set, passages.tolist()))
        minhashes = (passages[:, :, None] * multipliers).min(axis=1)
        required, allowed = set(), set()
        for start, passage in enumerate(shingle_sets):
            collisions = (signatures == minhashes[start]).sum(axis=1)
            for candidate in np.flatnonzero(collisions):
                if 9 * len(passage & seen[candidate]) >= 4 * (
                    len(passage) + len(seen[candidate])
                ):
                    words = (
                        required
                        if collisions[candidate] >= rules.min_collisions
                        else allowed
                    )
                    words.update(range(start, start + rules.words))
        assert (
            required
            <= {position for start, end in spans for position in range(start, end)}
            <= required | allowed
        )
        seen = seen + shingle_sets
        signatures = np.vstack((signatures, minhashes))


def test_handles_long_texts_null_and_duplicate_ids_column_collisions_and_empty_input(
    frame,
):
    long_doc = generate_words(1, 90_000)
    excerpt = text(long_doc[-60:])
    data = [
        (None, excerpt, 1),
        (1, text(long_doc), 2),
        (1, text(long_doc), 2),
        (2, "", 3),
        (2, f"\n{excerpt}\n", 4),
    ]
    docs = frame(f"{DOCS_SCHEMA}, source int", data)
    actual = rows(
        remove_repeated_passages(docs), "doc_id", "n_removed", "source_ids", "text"
    )
    assert actual == [
        (None, 0, [], excerpt),
        (1, 0, [], text(long_doc)),
        (2, 60, [1], "\n"),
    ]
    assert remove_repeated_passages(docs.limit(0)).isEmpty()


def test_packed_windows_resolve_first_occurrence_across_sort_batches_and_buckets(
    frame, monkeypatch
):
    monkeypatch.setattr(removal, "WINDOWS_AT_ONCE", 100)
    rng = random.Random(3)
    rules = PassageRules(words=8)
    multipliers = odd_multipliers(2)
    texts = [" ".join(rng.choices("abcd", k=30)) for _ in range(12)]
    texts += [texts[3]] * 6 + ["x y " * 15, "too short"]
    shingles = rules.shingles(pa.array(texts))
    windows_by_hash = {}
    for multiplier in multipliers:
        windows = build_compact_windows(
            Ragged(shingles.values * multiplier, shingles.offsets), rules.width
        )
        for minhash, *window in zip(*(part.tolist() for part in windows), strict=True):
            windows_by_hash.setdefault(minhash, []).append(window)
    expected = [
        (doc_id, first, last + 1, min(occurrences)[0], min(occurrences)[1] - centre)
        for occurrences in windows_by_hash.values()
        if min(occurrences)[0] < max(occurrences)[0]
        for doc_id, centre, first, last in occurrences
    ]
    docs = frame("doc_id long, text string", list(enumerate(texts))).repartition(3)
    collisions_df = removal._find_collisions(
        docs, rules, multipliers, sum(map(len, texts))
    )
    assert sorted(
        rows(collisions_df, "doc_id", "start", "end", "source", "shift")
    ) == sorted(expected)
