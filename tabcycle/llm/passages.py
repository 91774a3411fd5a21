"""Remove passages that are near duplicates of a passage in an earlier document.

1. For each of several hash functions, split every text into compact windows of word shingles.
2. Join each window to the earliest window in the corpus with the same min-hash. This covers most duplicates.
3. Use an interval join to find each document's passages that are covered by enough colliding windows.
4. Verify each candidate against the source passages its windows point to, using the full shingle sets.
5. Compare the passages that failed verification with each other, since all of a passage's min-hashes may first
   occur in unrelated text. This guarantees that exact duplicates are never missed.
6. Match the unresolved passages against all earlier passages that share enough of their min-hashes.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabcycle.llm import arrays
from tabcycle.llm.compact_windows import (
    build_compact_windows,
    fingerprint_passages,
    similar_passages_mask,
)
from tabcycle.llm.corpus import (
    prefer_hash_joins,
    drop_null_ids,
    materialize_lookup,
    map_batches,
    materialize,
    materialized_briefly,
    estimate_task_count,
    sum_text_bytes,
    select_texts_by_id,
)
from tabcycle.llm.minhash import Similarity
from tabcycle.llm.passage_search import CHUNK_SCHEMA, split_into_chunks, search_chunks
from tabcycle.llm.spans import POSITION_BITS, SPANS_TYPE, Spans, merge_spans
from tabcycle.llm.texts import (
    Ragged,
    fields,
    find_words,
    shingle_texts,
    slice_batches,
    unnest,
    to_utf8_bytes,
)
from tabcycle.operators.relational import union_batches
from tabcycle.runtime import get_shuffle_partitions

# Number of hash functions whose windows are on disk at the same time.
HASHES_PER_SCAN = 4
# Approximate number of windows a task sorts at a time.
WINDOWS_AT_ONCE = 2**20
# Target number of windows per batch of whole documents when computing overlaps.
OVERLAP_BATCH_SIZE = 2**14

# Windows are shuffled as packed records. `shared` marks a key already known to occur in another document.
_WINDOW_DTYPE = np.dtype(
    [
        ("key", "i8"),
        ("doc_id", "i8"),
        ("centre", "i4"),
        ("longest", "i2"),
        ("shortest", "i2"),
        ("shared", "?"),
    ]
)
_POINTER_DTYPE = np.dtype(
    [
        ("doc_id", "i8"),
        ("source", "i8"),
        ("start", "i4"),
        ("end", "i4"),
        ("shift", "i4"),
    ]
)
_PACKED_WINDOW_SCHEMA = "bucket int, leading boolean, windows binary"
_COLLISION_SCHEMA = (
    "key long, doc_id long, centre int, start int, end int, source long, shift int"
)
_CANDIDATE_SCHEMA = "doc_id long, source long, start int, end int, shift int"
_VERIFICATION_SCHEMA = "doc_id long, start int, end int, source long, key long"
_RESULT_SCHEMA = f"doc_id long, n_words long, n_removed long, spans {SPANS_TYPE}, source_ids array<long>, text string"


@dataclass(frozen=True)
class PassageRules:
    """Passage length, similarity settings, and the min-hash collisions required to become a candidate.

    With the defaults, a passage with a similarity of exactly 0.8 has enough collisions 99% of the time.
    """

    words: int = 50
    similarity: Similarity = Similarity()
    hashes: int = 8
    min_collisions: int = 4

    def __post_init__(self):
        if not (1 <= self.min_collisions <= self.hashes and 1 <= self.width < 2**15):
            raise ValueError(
                "A passage has 1 to 32,767 shingles, and needs from one to all of its hashes to collide."
            )

    @property
    def width(self) -> int:
        """The number of shingles in a passage."""
        return self.words - self.similarity.shingle_words + 1

    def shingles(self, texts: pa.Array) -> Ragged:
        return shingle_texts(texts, self.similarity.shingle_words)


def _row_numbers(offsets: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def _generate_windows(
    batches: Iterator[pa.RecordBatch],
    rules: PassageRules,
    orders: Sequence[np.uint64],
    at_once: int,
) -> Iterator[np.ndarray]:
    buffer = bytearray()
    for batch in slice_batches(batches, "text"):
        shingles = rules.shingles(batch["text"])
        doc_ids = batch["doc_id"].to_numpy()
        for multiplier in orders:
            hashes = Ragged(shingles.values * multiplier, shingles.offsets)
            min_hash, row, centre, first, last = build_compact_windows(
                hashes, rules.width
            )
            # Min-hashes are skewed towards zero, so rehash them to spread keys evenly across ranges.
            columns = (
                arrays.mix64(min_hash).view(np.int64),
                doc_ids[row],
                centre,
                centre - first,
                centre - last,
            )
            buffer += np.rec.fromarrays(
                [*columns, np.zeros(len(row), bool)], _WINDOW_DTYPE
            ).tobytes()
        if len(buffer) >= at_once * _WINDOW_DTYPE.itemsize:
            yield np.frombuffer(buffer, _WINDOW_DTYPE)
            buffer = bytearray()
    if buffer:
        yield np.frombuffer(buffer, _WINDOW_DTYPE)


def _group_windows_by_key(windows: np.ndarray) -> tuple[Ragged, np.ndarray]:
    """Return the windows grouped by key, earliest first, and a mask of the keys found in multiple documents."""
    ordered = windows.take(np.argsort(windows["key"]))
    tie_idx = np.flatnonzero(arrays.sorted_duplicate_mask(ordered["key"]))
    ties = ordered.take(tie_idx)
    ordered[tie_idx] = ties.take(
        np.lexsort((ties["centre"], ties["doc_id"], ties["key"]))
    )
    offsets = np.append(
        np.flatnonzero(arrays.change_mask(ordered["key"])), len(ordered)
    )
    in_multiple_docs = (
        ordered["doc_id"][offsets[:-1]] != ordered["doc_id"][offsets[1:] - 1]
    )
    return Ragged(ordered, offsets), in_multiple_docs | (
        arrays.segment_sums(ordered["shared"], offsets) > 0
    )


def _pack_windows(
    batches: Iterator[pa.RecordBatch],
    rules: PassageRules,
    orders: Sequence[np.uint64],
    at_once: int,
    n_buckets: int,
) -> Iterator[tuple]:
    """Pack windows into shuffle buckets, partitioning each key's earliest window in a batch by key.

    The rest are partitioned by document, so that even a key present in every text cannot skew a bucket.
    """

    def pack(windows: np.ndarray, hashes: np.ndarray, is_earliest: bool) -> tuple:
        buckets = ((hashes >> 32) + 2**31) * n_buckets >> 32
        bucket_starts = np.flatnonzero(arrays.change_mask(buckets))
        payloads = Ragged(
            windows.view(np.uint8),
            np.append(bucket_starts, len(windows)) * _WINDOW_DTYPE.itemsize,
        )
        return (
            buckets[bucket_starts],
            np.full(len(bucket_starts), is_earliest),
            payloads.to_binary(),
        )

    for windows in _generate_windows(batches, rules, orders, at_once):
        (ordered, offsets), is_shared = _group_windows_by_key(windows)
        earliest = ordered.take(offsets[:-1])
        remaining = ordered.compress(~arrays.change_mask(ordered["key"]))
        earliest["shared"] = is_shared
        yield pack(earliest, earliest["key"], True)
        hashes = arrays.mix64(remaining["doc_id"].astype(np.uint64)).view(np.int64)
        order = np.argsort(hashes)
        yield pack(remaining.take(order), hashes[order], False)


def _resolve_window_sources(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield a bucket's `leading` windows of shared keys with `source` and `shift`, and non-leading ones with nulls."""

    def unpack(windows: np.ndarray) -> tuple:
        key, doc_id, centre, longest, shortest = (
            windows[name].astype(np.int64) for name in _WINDOW_DTYPE.names[:-1]
        )
        return key, doc_id, centre, centre - longest, centre - shortest + 1

    buffer = bytearray()
    for batch in slice_batches(batches, "windows"):
        buffer += to_utf8_bytes(
            batch["windows"].filter(batch["leading"])
        ).values.tobytes()
        remaining = to_utf8_bytes(
            batch["windows"].filter(pc.invert(batch["leading"]))
        ).values.view(_WINDOW_DTYPE)
        yield *unpack(remaining), pa.nulls(len(remaining)), pa.nulls(len(remaining))
    if buffer:
        groups, is_shared = _group_windows_by_key(np.frombuffer(buffer, _WINDOW_DTYPE))
        groups = groups.take(np.flatnonzero(is_shared))
        earliest = groups.values.take(np.repeat(groups.offsets[:-1], groups.lengths))
        yield *unpack(groups.values), earliest["doc_id"].copy(), earliest[
            "centre"
        ] - groups.values["centre"]


def _with_earliest_source(rows: DataFrame, position: str) -> DataFrame:
    """Keep rows whose `key` occurs in multiple documents, adding the earliest `source` and the `shift` to it."""
    location = F.struct("doc_id", position)
    key_stats = rows.groupBy("key").agg(
        F.min(location).alias("first"), F.max("doc_id").alias("latest")
    )
    shared_keys = materialize(key_stats.filter("first.doc_id < latest").drop("latest"))
    joined = rows.join(shared_keys, "key")
    return joined.withColumns(
        {
            "source": F.col("first.doc_id"),
            "shift": F.col("first")[position] - F.col(position),
        }
    )


def _pack_pointers(
    batches: Iterator[pa.RecordBatch], at_once: int, n_buckets: int
) -> Iterator[tuple]:
    """Bucket colliding windows by document, packing multiple windows into each row."""

    def pack(buffer: bytearray) -> tuple:
        pointers = np.frombuffer(buffer, _POINTER_DTYPE)
        buckets = (
            arrays.mix64(pointers["doc_id"].astype(np.uint64)) % n_buckets
        ).astype(np.min_scalar_type(n_buckets))
        order = np.argsort(buckets, kind="stable")
        bucket_starts = np.flatnonzero(arrays.change_mask(buckets[order]))
        payloads = Ragged(
            pointers.take(order).view(np.uint8),
            np.append(bucket_starts, len(order)) * _POINTER_DTYPE.itemsize,
        )
        return buckets[order[bucket_starts]], payloads.to_binary()

    buffer = bytearray()
    for batch in batches:
        buffer += np.rec.fromarrays(
            [batch[name].to_numpy() for name in _POINTER_DTYPE.names], _POINTER_DTYPE
        ).tobytes()
        if len(buffer) >= at_once * _POINTER_DTYPE.itemsize:
            yield pack(buffer)
            buffer = bytearray()
    if buffer:
        yield pack(buffer)


def _group_pointers_by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[Ragged]:
    buffer = bytearray()
    for batch in batches:
        buffer += to_utf8_bytes(batch["windows"]).values.data
    pointers = np.frombuffer(buffer, _POINTER_DTYPE)
    order = np.argsort(pointers["doc_id"])
    offsets = np.append(
        np.flatnonzero(arrays.change_mask(pointers["doc_id"][order])), len(order)
    )
    for doc_slice in arrays.bounded_slices(np.diff(offsets), OVERLAP_BATCH_SIZE):
        bounds = offsets[doc_slice.start : doc_slice.stop + 1]
        yield Ragged(pointers.take(order[bounds[0] : bounds[-1]]), bounds - bounds[0])


def _merge_candidate_intervals(
    batches: Iterator[pa.RecordBatch], rules: PassageRules
) -> Iterator[tuple]:
    """Clip colliding windows to where at least `min_collisions` overlap, then merge by document, source and shift."""
    for windows, offsets in _group_pointers_by_document(batches):
        doc_id, source, start, end, shift = (
            windows[name].astype(np.int64) for name in _POINTER_DTYPE.names
        )
        rows = _row_numbers(offsets)
        overlaps = merge_spans(start, end, offsets, rules.min_collisions)
        bases = rows << POSITION_BITS
        overlap_bases = overlaps.rows << POSITION_BITS
        first_overlap = np.searchsorted(
            overlap_bases + overlaps.ends, bases + start, "right"
        )
        counts = (
            np.searchsorted(overlap_bases + overlaps.starts, bases + end)
            - first_overlap
        )
        order = np.lexsort((shift, source, rows))
        window_idx = np.repeat(order, counts[order])
        overlap_idx = arrays.expand_ranges(first_overlap[order], counts[order])

        group_starts = np.flatnonzero(
            arrays.change_mask(rows[window_idx], source[window_idx], shift[window_idx])
        )
        clipped = np.maximum(
            start[window_idx], overlaps.starts[overlap_idx]
        ), np.minimum(end[window_idx], overlaps.ends[overlap_idx])
        merged = merge_spans(*clipped, np.append(group_starts, len(window_idx)))
        window_idx = window_idx[group_starts[merged.rows]]
        yield doc_id[window_idx], source[window_idx], merged.starts, merged.ends, shift[
            window_idx
        ]


def _attach_source_shingles(
    batches: Iterator[pa.RecordBatch], rules: PassageRules
) -> Iterator[tuple]:
    """Attach the referenced source shingles to each candidate, and make its `shift` relative to them."""
    for batch in slice_batches(batches, "text"):
        shingles, (candidates, offsets) = rules.shingles(batch["text"]), unnest(
            batch["candidates"]
        )
        doc_id, start, end, shift = fields(
            candidates, "doc_id", "start", "end", "shift"
        )
        rows = _row_numbers(offsets)
        first, last = (
            np.clip(bound + shift, 0, shingles.lengths[rows] - rules.width)
            for bound in (start, end - 1)
        )
        lengths, columns = last - first + rules.width, (
            doc_id,
            batch["source"].take(rows),
            start,
            end,
            shift - first,
        )
        for row_slice in arrays.bounded_slices(lengths, 2**20):
            source_shingles = shingles.values[
                arrays.expand_ranges(
                    (shingles.offsets[rows] + first)[row_slice], lengths[row_slice]
                )
            ]
            yield *(column[row_slice] for column in columns), Ragged(
                source_shingles, arrays.lengths_to_offsets(lengths[row_slice])
            ).to_binary()


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], rules: PassageRules
) -> Iterator[tuple]:
    """Yield runs of verified passages with their `source`, and each failed passage with its fingerprint as `key`."""
    for batch in slice_batches(batches, "text"):
        (shingles, doc_offsets), (candidates, offsets) = rules.shingles(
            batch["text"]
        ), unnest(batch["candidates"])
        start, end, shift, source = fields(
            candidates, "start", "end", "shift", "source"
        )
        source_bytes = to_utf8_bytes(candidates.field("quote"))
        rows = _row_numbers(offsets)
        source_shingles = source_bytes.values.view(np.uint64)
        source_offsets = source_bytes.offsets // 8

        candidate_idx = np.repeat(np.arange(len(rows)), end - start)
        passage_idx = arrays.expand_ranges(start, end - start)
        query_starts = doc_offsets[rows][candidate_idx] + passage_idx
        low = source_offsets[candidate_idx]
        high = source_offsets[candidate_idx + 1] - rules.width
        source_starts = np.clip(low + passage_idx + shift[candidate_idx], low, high)
        is_match = similar_passages_mask(
            shingles,
            query_starts,
            source_shingles,
            source_starts,
            rules.width,
            rules.similarity,
        )
        is_match &= (source < batch["doc_id"].to_numpy()[rows])[candidate_idx]

        candidate_idx = candidate_idx[is_match]
        passage_idx = passage_idx[is_match]
        run_offsets = np.flatnonzero(
            arrays.change_mask(candidate_idx, passage_idx - np.arange(len(passage_idx)))
        )
        run_starts = passage_idx[run_offsets]
        run_candidates = candidate_idx[run_offsets]
        run_ends = run_starts + np.diff(run_offsets, append=len(passage_idx))
        yield batch["doc_id"].take(rows[run_candidates]), run_starts, run_ends, source[
            run_candidates
        ], pa.nulls(len(run_offsets))

        failed = np.zeros(len(shingles), bool)
        failed[query_starts] = True
        failed[query_starts[is_match]] = False
        failed = np.flatnonzero(failed)
        rows = arrays.find_segment_indices(doc_offsets, failed)
        keys = fingerprint_passages(shingles, failed, rules.width).view(np.int64)
        yield batch["doc_id"].take(rows), failed - doc_offsets[
            rows
        ], failed - doc_offsets[rows] + 1, pa.nulls(len(rows)), keys


def _get_unresolved_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the min-hash keys of windows that contain an unresolved passage. Each `open` list must be sorted."""
    for batch in slice_batches(batches, "windows"):
        (windows, offsets), (passages, passage_offsets) = unnest(
            batch["windows"]
        ), unnest(batch["open"])
        (start, end, key), rows = fields(windows, "start", "end", "key"), _row_numbers(
            offsets
        )
        positions = (
            _row_numbers(passage_offsets) << POSITION_BITS
        ) + passages.to_numpy()
        bases = rows << POSITION_BITS
        has_unresolved = np.searchsorted(positions, bases + start) < np.searchsorted(
            positions, bases + end
        )
        yield key[has_unresolved], batch["doc_id"].take(rows[has_unresolved])


def _pieces(batches: Iterator[pa.RecordBatch], rules: PassageRules) -> Iterator[tuple]:
    """Yield query chunks for the `open` passages, and candidate chunks for passages covered by enough `windows`."""
    for batch in slice_batches(batches, "text"):
        shingles, (passages, passage_offsets) = rules.shingles(batch["text"]), unnest(
            batch["open"]
        )
        passages = passages.to_numpy()
        rows, starts, chunks = split_into_chunks(
            shingles, merge_spans(passages, passages + 1, passage_offsets), rules.width
        )
        yield batch["doc_id"].take(rows), starts, chunks

        windows, offsets = unnest(batch["windows"])
        overlaps = merge_spans(
            *fields(windows, "start", "end"), offsets, rules.min_collisions
        )
        rows, _, chunks = split_into_chunks(shingles, overlaps, rules.width)
        yield batch["doc_id"].take(rows), pa.nulls(len(rows)), chunks


def _remove_passages(
    batches: Iterator[pa.RecordBatch], rules: PassageRules
) -> Iterator[tuple]:
    for batch in slice_batches(batches, "text"):
        texts, (passages, offsets) = to_utf8_bytes(batch["text"]), unnest(
            batch["passages"]
        )
        words, (start, end) = find_words(texts), fields(passages, "start", "end")
        n_words = np.diff(words.offsets)
        spans = merge_spans(
            start,
            np.minimum(end - 1 + rules.words, n_words[_row_numbers(offsets)]),
            offsets,
        )
        # Each removed span includes its trailing whitespace.
        word_starts, rows = np.append(words.starts, len(texts.values)), spans.rows
        low, high = (
            np.minimum(
                word_starts[words.offsets[rows] + bound], texts.offsets[rows + 1]
            )
            for bound in spans[:2]
        )
        cleaned = Spans(
            low - texts.offsets[rows], high - texts.offsets[rows], spans.offsets
        ).cut_from(texts)
        yield batch["doc_id"], n_words, spans.totals, spans.to_lists(), batch[
            "source_ids"
        ], cleaned.to_binary()


def _find_collisions(
    docs: DataFrame, rules: PassageRules, orders: Sequence[np.uint64], n_bytes: int
) -> DataFrame:
    """Return the windows whose min-hash occurs in multiple documents, for the hash multipliers in `orders`."""
    # Each hash function yields two windows per passage length, and a word plus its space takes at least two bytes.
    n_buckets = estimate_task_count(
        docs, n_bytes * len(orders) / rules.width, 2 * WINDOWS_AT_ONCE
    )
    # Which window is `leading` depends on how texts are batched, so a retried task must see them in the same order.
    texts = docs.sortWithinPartitions("doc_id")
    packed = map_batches(
        texts,
        _pack_windows,
        _PACKED_WINDOW_SCHEMA,
        rules,
        orders,
        WINDOWS_AT_ONCE,
        n_buckets,
    )
    windows = materialize(
        map_batches(
            packed.repartitionById(n_buckets, "bucket"),
            _resolve_window_sources,
            _COLLISION_SCHEMA,
        )
    )
    earliest = windows.filter("source = doc_id AND shift = 0").selectExpr(
        "key", "source", "centre AS origin"
    )
    remaining = windows.filter("source IS NULL").drop("source").join(earliest, "key")
    remaining = remaining.selectExpr(
        "key", "doc_id", "start", "end", "source", "origin - centre AS shift"
    )
    with prefer_hash_joins(docs.sparkSession):
        remaining = materialize(remaining)
    return windows.filter("source IS NOT NULL").drop("centre").unionByName(remaining)


def _find_candidates(collisions: DataFrame, rules: PassageRules) -> DataFrame:
    """Return the passages from `start` to `end` that may duplicate those in `source`, offset by `shift` shingles."""
    n_buckets = estimate_task_count(collisions, collisions.count(), WINDOWS_AT_ONCE)
    pointers = collisions.filter("source != doc_id OR shift != 0").select(
        *_POINTER_DTYPE.names
    )
    packed = map_batches(
        pointers,
        _pack_pointers,
        "bucket int, windows binary",
        WINDOWS_AT_ONCE,
        n_buckets,
    )
    return materialize(
        map_batches(
            packed.repartitionById(n_buckets, "bucket"),
            _merge_candidate_intervals,
            _CANDIDATE_SCHEMA,
            rules,
        )
    )


def _search_all_sources(
    docs: DataFrame, collisions: DataFrame, passages: DataFrame, rules: PassageRules
) -> Iterator[DataFrame]:
    """Yield the given passages that match any earlier passage with which they share enough min-hashes."""
    queries = materialize(
        passages.groupBy("doc_id").agg(
            F.sort_array(F.collect_list("start")).alias("open")
        )
    )
    if queries.isEmpty():
        return
    query_ranges = materialize_lookup(
        queries.selectExpr(
            "doc_id", "array_min(open) AS low", "array_max(open) AS high"
        )
    )
    in_range = (
        collisions.filter("source < doc_id")
        .join(query_ranges, "doc_id")
        .filter("start <= high AND end > low")
    )
    query_windows = in_range.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end", "key")).alias("windows")
    )
    keys = map_batches(
        query_windows.join(queries, "doc_id"),
        _get_unresolved_keys,
        "key long, doc_id long",
    )
    query_keys = materialize(keys.groupBy("key").agg(F.max("doc_id").alias("latest")))
    source_windows = collisions.join(query_keys, "key").filter("doc_id < latest")
    source_docs = source_windows.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("windows")
    )
    candidate_docs = source_docs.filter(F.size("windows") >= rules.min_collisions)
    with prefer_hash_joins(docs.sparkSession):
        search_docs = materialize(candidate_docs.join(queries, "doc_id", "full"))
    chunks = map_batches(search_docs.join(docs, "doc_id"), _pieces, CHUNK_SCHEMA, rules)
    yield from search_chunks(chunks, rules.width, rules.similarity)


def _find_repeated_passages(docs: DataFrame, rules: PassageRules) -> DataFrame:
    """Return the passages from `start` to `end` that are verified duplicates of an earlier `source`."""
    scans = batched(arrays.odd_multipliers(rules.hashes), HASHES_PER_SCAN)
    n_bytes = sum_text_bytes(docs)
    collisions = union_batches(
        [_find_collisions(docs, rules, multipliers, n_bytes) for multipliers in scans]
    )
    candidates = _find_candidates(collisions, rules)
    # Salt the grouping key to spread a heavily copied source's candidates across the shuffle partitions.
    salt = F.pmod(F.xxhash64("doc_id"), get_shuffle_partitions(docs.sparkSession))
    source_agg = F.collect_list(F.struct("doc_id", "start", "end", "shift")).alias(
        "candidates"
    )
    by_source = materialize(
        candidates.groupBy("source", salt)
        .agg(source_agg)
        .select("source", "candidates")
    )
    sources = by_source.join(docs.toDF("source", "text"), "source")
    doc_agg = F.collect_list(
        F.struct("start", "end", "shift", "source", "quote")
    ).alias("candidates")
    with materialized_briefly(
        map_batches(
            sources,
            _attach_source_shingles,
            f"{_CANDIDATE_SCHEMA}, quote binary",
            rules,
        )
    ) as with_shingles:
        by_document = with_shingles.groupBy("doc_id").agg(doc_agg).join(docs, "doc_id")
        results = materialize(
            map_batches(by_document, _verify_candidates, _VERIFICATION_SCHEMA, rules)
        )

    verified = results.filter("key IS NULL").drop("key")
    failed = results.filter("key IS NOT NULL")
    exact_matches = materialize(
        _with_earliest_source(failed, "start")
        .filter("source < doc_id")
        .select(*verified.columns)
    )
    unresolved = failed.join(exact_matches, ["doc_id", "start"], "left_anti")
    return union_batches(
        [
            verified,
            exact_matches,
            *_search_all_sources(docs, collisions, unresolved, rules),
        ]
    )


def remove_repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Remove the words of every passage that is a near duplicate of one in a document with a smaller `doc_id`.

    Returns `doc_id`, `n_words`, `n_removed`, the maximal removed `spans` as word offsets, the sorted
    `source_ids` they duplicate, and the remaining `text`. Words are split on ASCII whitespace and compared with
    A to Z lowercased. Passages are matched against the original input, and every removal is verified. Exact
    duplicates are always found; near duplicates are found whenever they share `min_collisions` min-hashes.

    Null text is treated as empty. Rows with a null id never match and keep their full text. Rows with the same id
    are deduplicated, keeping the maximum `text`. Other columns are ignored, and empty input gives empty output.
    """
    docs = select_texts_by_id(docs)
    aggs = [
        F.collect_list(F.struct("start", "end")).alias("passages"),
        F.collect_set("source").alias("source_ids"),
    ]
    duplicates = materialize(
        _find_repeated_passages(drop_null_ids(docs), rules).groupBy("doc_id").agg(*aggs)
    )
    source_ids = F.coalesce(F.sort_array("source_ids"), F.array())
    return map_batches(
        docs.join(duplicates, "doc_id", "left").withColumn("source_ids", source_ids),
        _remove_passages,
        _RESULT_SCHEMA,
        rules,
    )
