"""Exact removal of repeated byte strings, by a suffix sort that stops at the length that matters.

Suffixes are ordered through their first `depth` bytes only (their *window*), most significant digit
first. The suffixes that are still tied at that depth are exactly the repeated windows.

The leading digit is the window's *anchor*, the smallest hash of any 16 bytes in it, and Spark's
shuffle sorts by that digit. Equal windows have equal anchors, and so do most neighbouring ones,
which therefore travel together as one fragment of text instead of one row per byte. Tasks then
order each bucket by the bytes themselves.
"""

from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabcycle.llm import arrays
from tabcycle.llm.corpus import (
    limit_arrow_batch_bytes,
    drop_null_ids,
    map_batches,
    materialize,
    estimate_task_count,
    sum_text_bytes,
    select_texts_by_id,
)
from tabcycle.llm.spans import SPANS_TYPE, merge_spans
from tabcycle.llm.texts import (
    LOW_BYTE_MASKS,
    SLICE_BYTES,
    Ragged,
    sliding_uint64,
    fields,
    hash_ranges,
    slice_batches,
    unnest,
    to_utf8_bytes,
)
from tabcycle.operators.relational import union_batches

WINDOWS_PER_TASK = 16_000_000
# Arrow batch size for texts and fragments, regardless of document length.
BATCH_BYTES = 4 * SLICE_BYTES
# Anchors are counted in hash cells of about this many windows. A cell with several times as many is skewed.
WINDOWS_PER_CELL = 64_000
SKEW_FACTOR = 4
# Caps the skewed-cell list sent to every task. This affects only partitioning; every window is still sorted.
MAX_SKEWED_CELLS = 4_000_000

_FRAGMENT_SCHEMA = "bucket long, doc_id long, start int, length int, bytes binary"
_RESULT_SCHEMA = (
    f"doc_id long, n_bytes long, n_removed long, spans {SPANS_TYPE}, kept binary"
)


class _Runs(NamedTuple):
    """Runs of consecutive windows, with their offsets in the text slice (`position`) and the document (`start`)."""

    bucket: np.ndarray
    doc_id: np.ndarray
    start: np.ndarray
    position: np.ndarray
    windows: np.ndarray

    def take(self, rows: np.ndarray) -> "_Runs":
        return _Runs(*(column[rows] for column in self))

    def cell(self, cells: int) -> np.ndarray:
        return (self.bucket % np.uint64(cells)).astype(np.int64)


def group_suffixes_by_prefix(
    data: np.ndarray, suffixes: np.ndarray, group_ids: np.ndarray, depth: int
) -> Ragged:
    """Radix sort suffixes within each group, and return the sets that share a `depth`-byte prefix.

    Each pass packs as many bytes into the sort key as fit alongside the group id. A suffix that is
    alone in its group is already sorted and is excluded from later passes.
    """
    packed_bytes = sliding_uint64(data, ">").astype(np.uint64)
    sorted_depth = 0
    while sorted_depth < depth and len(suffixes):
        width = min(depth - sorted_depth, (63 - int(group_ids[-1]).bit_length()) // 8)
        keys = (group_ids.astype(np.uint64) << 8 * width) | (
            packed_bytes[suffixes + sorted_depth] >> 64 - 8 * width
        )
        if (keys[1:] < keys[:-1]).any():
            # After the first pass the keys are nearly sorted, which the stable sort handles efficiently.
            order = np.argsort(keys, stable=sorted_depth > 0)
            suffixes, keys = suffixes[order], keys[order]
        is_tied = arrays.sorted_duplicate_mask(keys)
        suffixes = suffixes[is_tied]
        group_ids = np.cumsum(arrays.change_mask(keys[is_tied]))
        sorted_depth = sorted_depth + width
    return Ragged(
        suffixes,
        np.append(np.flatnonzero(arrays.change_mask(group_ids)), len(group_ids)),
    )


def _compute_anchors(data: np.ndarray, depth: int) -> np.ndarray:
    """Compute the anchor of every window in `data`."""
    half_width = min(8, depth)
    shift = min(8, depth - half_width)
    halves = (
        sliding_uint64(data)[: len(data) - half_width + 1] & LOW_BYTE_MASKS[half_width]
    )
    multiplier_a, multiplier_b = arrays.odd_multipliers(2)
    return arrays.sliding_minimum(
        halves[: len(halves) - shift] * multiplier_a + halves[shift:] * multiplier_b,
        depth - half_width - shift + 1,
    )


def _iter_anchored_runs(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[tuple[np.ndarray, _Runs]]:
    """Yield overlapping text slices, each with its runs of windows that share a document and an anchor."""
    for batch in batches:
        (values, offsets), doc_ids = (
            to_utf8_bytes(batch["text"]),
            batch["doc_id"].to_numpy(),
        )
        boundaries = np.concatenate((offsets, offsets - depth + 1))
        for slice_start in range(0, len(values) - depth + 1, SLICE_BYTES):
            data = values[slice_start : slice_start + SLICE_BYTES + depth - 1]
            anchors = _compute_anchors(data, depth)
            is_run_start = arrays.change_mask(anchors)
            is_run_start[
                boundaries[
                    (boundaries >= slice_start)
                    & (boundaries < slice_start + len(anchors))
                ]
                - slice_start
            ] = True
            positions = np.flatnonzero(is_run_start)
            rows = arrays.find_segment_indices(offsets, slice_start + positions)
            starts = slice_start + positions - offsets[rows]
            window_counts = np.diff(positions, append=len(anchors))
            runs = _Runs(
                arrays.mix64(anchors[positions]),
                doc_ids[rows],
                starts,
                positions,
                window_counts,
            )
            yield data, runs.take(slice_start + positions + depth <= offsets[rows + 1])


def _count_cell_excess(
    batches: Iterator[pa.RecordBatch], depth: int, cells: int
) -> Iterator[tuple]:
    """For each chunk of text, yield the cells above SKEW_FACTOR / 2 times the mean window count, with their excess.

    The per-chunk thresholds sum to at most half the skew threshold, so the other half is reported as excess.
    """
    for chunk in batched(
        (
            (runs.cell(cells), runs.windows)
            for _, runs in _iter_anchored_runs(batches, depth)
        ),
        32,
    ):
        cell_ids, window_counts = map(np.concatenate, zip(*chunk, strict=True))
        encoded = pa.array(cell_ids).dictionary_encode()
        threshold = SKEW_FACTOR * int(window_counts.sum()) // (2 * cells)
        excess = (
            np.bincount(encoded.indices.to_numpy(), window_counts).astype(np.int64)
            - threshold
        )
        yield encoded.dictionary.filter(excess > 0), excess[excess > 0]


def _find_skewed_cells(docs_df: DataFrame, depth: int, cells: int) -> np.ndarray:
    excess_df = map_batches(
        docs_df, _count_cell_excess, "cell long, windows long", depth, cells
    )
    totals_df = excess_df.groupBy("cell").agg(F.sum("windows").alias("windows"))
    skewed_df = materialize(
        totals_df.filter(F.col("windows") > SKEW_FACTOR * WINDOWS_PER_CELL // 2)
    )
    most_skewed_df = skewed_df.orderBy(F.desc("windows"), "cell").limit(
        min(skewed_df.count(), MAX_SKEWED_CELLS)
    )
    return most_skewed_df.toArrow()["cell"].to_numpy()


def _split_runs_into_windows(data: np.ndarray, runs: _Runs, depth: int) -> _Runs:
    """Split runs into single windows, each bucketed by a hash of all its bytes."""
    expanded = runs.take(np.repeat(np.arange(len(runs.windows)), runs.windows))
    offsets = arrays.expand_ranges(0, runs.windows)
    buckets = hash_ranges(
        data, expanded.position + offsets, np.full_like(offsets, depth)
    )
    return _Runs(
        buckets,
        expanded.doc_id,
        expanded.start + offsets,
        expanded.position + offsets,
        np.ones_like(offsets),
    )


def _generate_fragments(
    batches: Iterator[pa.RecordBatch],
    depth: int,
    cells: int,
    crowded: np.ndarray,
    scan: int,
    scans: int,
) -> Iterator[tuple]:
    """Yield the fragments for one scan. Duplicates already found within a slice are shuffled without their bytes."""
    for data, runs in _iter_anchored_runs(batches, depth):
        runs = runs.take(runs.cell(cells) % scans == scan)
        is_skewed = np.isin(runs.cell(cells), crowded)
        if is_skewed.any():
            parts = runs.take(~is_skewed), _split_runs_into_windows(
                data, runs.take(is_skewed), depth
            )
            runs = _Runs(*map(np.concatenate, zip(*parts, strict=True)))
        text, lengths = data.tobytes(), runs.windows + depth - 1
        byte_ranges = map(
            slice, runs.position.tolist(), (runs.position + lengths).tolist()
        )
        encoded = pa.array(
            [text[byte_range] for byte_range in byte_ranges], pa.binary()
        ).dictionary_encode()
        codes = encoded.indices.to_numpy()
        min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, codes, runs.doc_id)
        is_duplicate = runs.doc_id > min_doc_ids[codes]
        buckets = runs.bucket.view(np.int64) + is_duplicate * runs.doc_id
        yield buckets, runs.doc_id, runs.start, lengths, encoded.dictionary.take(
            pa.array(codes, mask=is_duplicate)
        )


def _find_repeats_in_fragments(fragments: pa.RecordBatch, depth: int) -> tuple:
    """Return the spans whose windows also occur in an earlier document within these sorted fragments."""
    buckets, doc_ids, starts = (
        fragments[name].to_numpy() for name in ("bucket", "doc_id", "start")
    )
    text = to_utf8_bytes(fragments["bytes"])
    group_ids = np.cumsum(arrays.change_mask(buckets))
    has_multiple_docs = (
        np.bincount(group_ids, arrays.change_mask(buckets, doc_ids))[group_ids] > 1
    )
    window_counts = (text.lengths - depth + 1) * has_multiple_docs
    matches = group_suffixes_by_prefix(
        text.values,
        arrays.expand_ranges(text.offsets[:-1], window_counts),
        np.repeat(group_ids, window_counts),
        depth,
    )

    match_doc_ids = np.repeat(doc_ids, text.lengths)[matches.values]
    min_doc_ids = np.repeat(
        np.minimum.reduceat(match_doc_ids, matches.offsets[:-1]), matches.lengths
    )
    is_duplicate = np.zeros(len(text.values), bool)
    is_duplicate[matches.values[match_doc_ids > min_doc_ids]] = True
    run_starts, run_ends = arrays.find_true_runs(is_duplicate)
    rows = arrays.find_segment_indices(text.offsets, run_starts)
    return (
        doc_ids[rows],
        starts[rows] + run_starts - text.offsets[rows],
        run_ends - run_starts + depth - 1,
    )


def _sort_buckets(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[tuple]:
    """Yield duplicate spans from a stream of fragments sorted by bucket and document.

    Only the distinct fragments of the last bucket are carried over to the next batch.
    """
    carryover = []
    for batch in slice_batches(batches, "bytes"):
        yield batch.filter(batch["bytes"].is_null()).select(
            ["doc_id", "start", "length"]
        ).columns
        fragments = pa.concat_batches(
            [*carryover, batch.filter(batch["bytes"].is_valid())]
        )
        if len(fragments):
            yield _find_repeats_in_fragments(fragments, depth)
            buckets = fragments["bucket"].to_numpy()
            last_bucket = fragments[int(np.searchsorted(buckets, buckets[-1])) :]
            codes = last_bucket["bytes"].dictionary_encode().indices.to_numpy()
            carryover = [last_bucket.take(np.unique(codes, return_index=True)[1])]


def _remove_byte_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in slice_batches(batches, "text"):
        texts, (repeats, offsets) = to_utf8_bytes(batch["text"]), unnest(
            batch["repeats"]
        )
        starts, lengths = fields(repeats, "start", "length")
        spans = merge_spans(starts, starts + lengths, offsets)
        deduplicated = spans.cut_from(texts)
        yield batch[
            "doc_id"
        ], texts.lengths, texts.lengths - deduplicated.lengths, spans.to_lists(), deduplicated.to_binary()


def remove_repeated_bytes(
    docs_df: DataFrame, depth: int = 50, scans: int = 3
) -> DataFrame:
    """Remove every byte covered by a `depth`-byte substring that also occurs in a document with a smaller `doc_id`.

    Returns `doc_id`, `n_bytes`, `n_removed`, the maximal removed `spans` as UTF-8 offsets, and the
    `kept` bytes, which may begin or end mid-character. Substrings never cross documents, are matched against
    the original input, and are kept if they repeat only within one document. The buckets are sorted in `scans`
    passes over the input, which limits the shuffle to about 4 / `scans` times the size of the texts.

    Null text is treated as empty. Rows with a null id match nothing and are left intact. Other rows are deduplicated
    by id, keeping the maximum text. Other columns are ignored, and empty input gives an empty result.
    """
    if depth < 2 or scans < 1:
        raise ValueError(
            "The depth must be at least 2, and the number of scans at least 1."
        )
    docs_df = select_texts_by_id(docs_df)
    n_bytes = sum_text_bytes(docs_df)
    cells = scans + n_bytes // WINDOWS_PER_CELL
    n_partitions = estimate_task_count(docs_df, n_bytes / scans, WINDOWS_PER_TASK)

    def find_repeats_in_scan(scan: int, crowded: np.ndarray) -> DataFrame:
        # Fragment boundaries depend on the preceding texts, so a retried task must see them in the same order.
        texts_df = drop_null_ids(docs_df).sortWithinPartitions("doc_id")
        fragments_df = map_batches(
            texts_df,
            _generate_fragments,
            _FRAGMENT_SCHEMA,
            depth,
            cells,
            crowded,
            scan,
            scans,
        )
        sorted_df = fragments_df.repartition(
            n_partitions, "bucket"
        ).sortWithinPartitions("bucket", "doc_id")
        return materialize(
            map_batches(
                sorted_df, _sort_buckets, "doc_id long, start int, length int", depth
            )
        )

    with limit_arrow_batch_bytes(docs_df.sparkSession, BATCH_BYTES):
        skewed_cells = _find_skewed_cells(drop_null_ids(docs_df), depth, cells)
        repeats_df = union_batches(
            [find_repeats_in_scan(scan, skewed_cells) for scan in range(scans)]
        )
    doc_repeats_df = repeats_df.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "length")).alias("repeats")
    )
    return map_batches(
        docs_df.join(doc_repeats_df, "doc_id", "left"),
        _remove_byte_spans,
        _RESULT_SCHEMA,
    )
