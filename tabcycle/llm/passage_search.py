"""Exact similarity search for earlier passages, using prefix filtering (Xiao et al., 2008).

With each passage's shingles sorted by ascending frequency, two similar passages share a shingle in their prefixes,
and its rank bounds their overlap. Texts that only share boilerplate are therefore never paired. Each shingle's
posting list is scanned in rounds of increasing size, until a passage is verified or has no candidates left.

Consecutive passages are grouped into a *chunk*, identified by the `piece` column. A chunk with a `start` is a query;
one with a null `start` is a candidate source.
"""

from collections.abc import Iterator
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabcycle.llm import arrays
from tabcycle.llm.corpus import (
    materialize_lookup,
    map_batches,
    materialize,
    materialized_briefly,
)
from tabcycle.llm.minhash import Similarity
from tabcycle.llm.spans import Spans
from tabcycle.llm.texts import Ragged, slice_batches, unnest

CHUNK_SCHEMA = "doc_id long, start int, shingles array<long>"
PASSAGES_PER_CHUNK = 64
# The approximate number of postings scanned per shingle in the first round, and its growth factor per round.
FIRST_SWEEP, SWEEP_GROWTH = 4, 32
# Shared shingles below this count are treated as equally rare. The ordering does not affect which passages match.
FREQUENT_SHINGLE_THRESHOLD = 32

_PREFIX_SCHEMA = (
    "piece long, doc_id long, start int, shingle long, size int, reach long"
)
_COMPARISON_SCHEMA = "piece long, doc_id long, start int, end int, source long, shingles array<long>, counts array<long>"
# Candidates with equal values in these columns pass the prefix filter for the same query passages.
_PREFIX_KEY_COLUMNS = ["shingle", "size", "reach"]


def split_into_chunks(
    shingles: Ragged, passages: Spans, width: int
) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
    """Split the passage spans into chunks and return each chunk's row index, start and shingles."""
    counts = -((passages.starts - passages.ends) // PASSAGES_PER_CHUNK)
    rows = np.repeat(passages.rows, counts)
    starts = np.repeat(
        passages.starts, counts
    ) + PASSAGES_PER_CHUNK * arrays.expand_ranges(0, counts)
    lengths = (
        np.minimum(np.repeat(passages.ends, counts) - starts, PASSAGES_PER_CHUNK)
        + width
        - 1
    )
    values = shingles.values[
        arrays.expand_ranges(shingles.offsets[rows] + starts, lengths)
    ]
    return (
        rows,
        starts,
        Ragged(values.view(np.int64), arrays.lengths_to_offsets(lengths)).to_lists(),
    )


def _numbers(lists: pa.ListArray) -> Ragged:
    values, offsets = unnest(lists)
    return Ragged(values.to_numpy(), offsets)


def _extract_prefix_shingles(
    batches: Iterator[pa.RecordBatch], width: int, similarity: Similarity
) -> Iterator[tuple]:
    """Yield each chunk's prefix shingles: those that could be the rarest one a passage shares with a match.

    The passage has at least `size` distinct shingles, and its match has at most `reach`.
    """
    for batch in slice_batches(batches, "shingles", 2**19 // width):
        shingles = _numbers(batch["shingles"])
        counts = _numbers(batch["counts"]).values
        rows = np.repeat(np.arange(len(batch)), shingles.lengths)
        order = np.lexsort((shingles.values, counts, rows))
        is_first = arrays.change_mask(rows[order], shingles.values[order])
        ranks = np.empty(len(order), np.int32)
        ranks[order], positions = np.cumsum(is_first) - 1, order[is_first]

        starts = arrays.expand_ranges(
            shingles.offsets[:-1], shingles.lengths - width + 1
        )
        sorted_ranks = np.sort(sliding_window_view(ranks, width)[starts], axis=1)
        is_distinct = np.diff(sorted_ranks, axis=1, prepend=np.int32(-1)) > 0
        sizes = is_distinct.sum(axis=1, keepdims=True)
        max_overlap = sizes + 1 - is_distinct.cumsum(axis=1)
        passage_idx, prefix_idx = np.nonzero(
            is_distinct & similarity.reached(max_overlap, sizes)
        )
        prefix_ranks = sorted_ranks[passage_idx, prefix_idx]
        passage_sizes = sizes[passage_idx, 0]
        max_size_sums = (
            max_overlap[passage_idx, prefix_idx] * (1 + 1 / similarity.threshold) + 1e-6
        ).astype(np.int64)

        min_size = np.full(len(positions), width)
        max_match_size = np.zeros(len(positions), np.int64)
        np.minimum.at(min_size, prefix_ranks, passage_sizes)
        np.maximum.at(max_match_size, prefix_ranks, max_size_sums - passage_sizes)
        mask = (max_match_size > 0) & (counts[positions] > 0)
        chunk_keys = batch.select(["piece", "doc_id", "start"]).take(
            rows[positions[mask]]
        )
        yield *chunk_keys.columns, shingles.values[positions[mask]], min_size[
            mask
        ], max_match_size[mask]


def _match_passages(
    query: np.ndarray, candidate: np.ndarray, width: int, similarity: Similarity
) -> np.ndarray:
    """Return a mask of the query chunk's passages that are similar to any passage in the candidate chunk."""
    vocabulary, codes = np.unique(
        np.concatenate((query, candidate)), return_inverse=True
    )
    n_query = len(query) - width + 1
    starts = np.concatenate(
        (np.arange(n_query), np.arange(len(query), len(codes) - width + 1))
    )
    incidence = np.zeros((len(starts), len(vocabulary)), np.float32)
    incidence[
        np.arange(len(starts))[:, None], codes[starts[:, None] + np.arange(width)]
    ] = 1
    sizes = incidence.sum(axis=1).astype(np.int64)
    overlap = (incidence[:n_query] @ incidence[n_query:].T).astype(np.int64)
    return similarity.reached(
        overlap, sizes[:n_query, None] + sizes[n_query:] - overlap
    ).any(axis=1)


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        list_columns = [
            _numbers(batch[name]) for name in ("shingles", "counts", "offer")
        ]
        pair_keys = zip(
            *(
                batch[name].to_pylist()
                for name in ("piece", "doc_id", "start", "source")
            )
        )
        for row, (*query_key, source) in enumerate(pair_keys):
            yield query_key, source, *(column.row(row) for column in list_columns)


def _iter_comparison_results(
    batches: Iterator[pa.RecordBatch], width: int, similarity: Similarity
) -> Iterator[tuple]:
    for (chunk_id, doc_id, start), pairs in groupby(
        _pairs(batches), lambda pair: pair[0]
    ):
        unmatched = None
        for _, source, shingles, counts, candidate in pairs:
            if unmatched is None:
                unmatched = np.ones(len(shingles) - width + 1, bool)
            if source is not None and unmatched.any():
                matched = unmatched & _match_passages(
                    shingles, candidate, width, similarity
                )
                unmatched &= ~matched
                for low, high in zip(*arrays.find_true_runs(matched)):
                    yield chunk_id, doc_id, start + low, start + high, source, None, None
        for low, high in zip(*arrays.find_true_runs(unmatched)):
            run = slice(low, high + width - 1)
            yield chunk_id, doc_id, start + low, start + high, None, shingles[
                run
            ].copy(), counts[run].copy()


def _compare_chunks(
    batches: Iterator[pa.RecordBatch], width: int, similarity: Similarity
) -> Iterator[tuple]:
    """Yield matched passage runs with their `source`, and unmatched runs as chunks. Input must be sorted by query."""
    for results in batched(_iter_comparison_results(batches, width, similarity), 1_024):
        yield tuple(zip(*results))


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Pre-aggregate each slice of documents into the min `doc_id`, max `doc_id` and count per shingle."""
    for batch in slice_batches(batches, "pieces", 1_024):
        chunks, chunk_offsets = unnest(batch["pieces"])
        values, offsets = _numbers(chunks.field("shingles"))
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets[chunk_offsets]))
        order = np.argsort(values)
        values, doc_ids = values[order], doc_ids[order]
        group_starts = np.flatnonzero(arrays.change_mask(values))
        if len(group_starts):
            min_ids = np.minimum.reduceat(doc_ids, group_starts)
            max_ids = np.maximum.reduceat(doc_ids, group_starts)
            yield values[group_starts], min_ids, max_ids, np.diff(
                group_starts, append=len(values)
            )


def _look_up_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Look up each shingle's count in the `noted` column, defaulting to 1."""
    for batch in slice_batches(batches, "pieces", 1_024):
        (chunks, chunk_offsets), (lookup, _) = unnest(batch["pieces"]), unnest(
            batch["noted"]
        )
        shingles, offsets = unnest(chunks.field("shingles"))
        counts = (
            lookup.field("count")
            .take(pc.index_in(shingles, lookup.field("shingle")))
            .fill_null(1)
        )
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(chunk_offsets))
        yield doc_ids, chunks.field("start"), chunks.field("shingles"), Ragged(
            counts.to_numpy(), offsets
        ).to_lists()


def _with_shingle_counts(chunks: DataFrame) -> DataFrame:
    """Add shingle counts and chunk ids, and deduplicate candidate chunks, keeping the smallest `doc_id`.

    The count is 0 for a shingle found in only one document, and 1 for a shared but infrequent shingle.
    """
    by_document = chunks.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "shingles")).alias("pieces")
    )
    with materialized_briefly(by_document) as documents:
        partial_counts = map_batches(
            documents,
            _count_shingles,
            "shingle long, first long, latest long, count long",
        )
        aggs = (
            F.min("first").alias("doc_id"),
            F.max("latest").alias("latest"),
            F.sum("count").alias("count"),
        )
        counts = materialize(
            partial_counts.groupBy("shingle")
            .agg(*aggs)
            .filter(f"doc_id = latest OR count >= {FREQUENT_SHINGLE_THRESHOLD}")
        )
        single_doc = counts.filter("doc_id = latest").selectExpr(
            "doc_id", "shingle", "0L AS count"
        )
        frequent = materialize_lookup(
            counts.filter("doc_id < latest").select("shingle", "count")
        )
        frequent_by_doc = documents.selectExpr(
            "doc_id", "explode(flatten(pieces.shingles)) AS shingle"
        ).join(frequent, "shingle")
        lookup = single_doc.unionByName(frequent_by_doc.distinct()).groupBy("doc_id")
        lookup = lookup.agg(F.collect_list(F.struct("shingle", "count")).alias("noted"))
        with_counts = map_batches(
            documents.join(lookup, "doc_id", "left"),
            _look_up_counts,
            f"{CHUNK_SCHEMA}, counts array<long>",
        )
        query_doc_id = F.when(F.isnotnull("start"), F.col("doc_id")).alias("asker")
        deduplicated = with_counts.groupBy(
            "shingles", "counts", "start", query_doc_id
        ).agg(F.min("doc_id").alias("doc_id"))
        return materialize(
            deduplicated.drop("asker").withColumn(
                "piece", F.monotonically_increasing_id()
            )
        )


def search_chunks(
    chunks: DataFrame, width: int, similarity: Similarity
) -> Iterator[DataFrame]:
    """Yield, per round, the query passages from `start` to `end` that match a candidate from an earlier `source`."""
    chunks = _with_shingle_counts(chunks)
    pending = chunks.filter("start IS NOT NULL")
    candidates = chunks.filter("start IS NULL")
    postings = map_batches(
        candidates, _extract_prefix_shingles, _PREFIX_SCHEMA, width, similarity
    )
    postings = materialize(
        postings.selectExpr(
            *_PREFIX_KEY_COLUMNS, "piece AS offer_id", "doc_id AS source"
        )
    )
    key_stats = materialize(
        postings.groupBy(*_PREFIX_KEY_COLUMNS).agg(
            F.min("source").alias("first"), F.count("*").alias("holders")
        )
    )
    # Hash each posting to a scan position in [0, posting count) to avoid sorting a hot shingle in a single task.
    hashed_position = F.pmod(F.xxhash64("source"), 2**40) / 2**40 * F.col("holders")
    scan_position = (
        F.when(F.col("source") == F.col("first"), 0)
        .otherwise(hashed_position)
        .alias("turn")
    )
    postings = materialize(
        postings.join(key_stats, _PREFIX_KEY_COLUMNS).select(
            *postings.columns, scan_position
        )
    )
    candidate_shingles = candidates.selectExpr("piece AS offer_id", "shingles AS offer")

    low, high = 0, FIRST_SWEEP
    while True:
        probes = map_batches(
            pending, _extract_prefix_shingles, _PREFIX_SCHEMA, width, similarity
        )
        probes = probes.withColumnsRenamed({"size": "own_size", "reach": "own_reach"})
        probes = probes.join(key_stats.filter(F.col("holders") > low), "shingle")
        probes = probes.filter(
            "first < doc_id AND size <= own_reach AND own_size <= reach"
        )
        probes = materialize(
            probes.select(
                "doc_id", "start", F.struct(*_PREFIX_KEY_COLUMNS).alias("wanted")
            )
        )
        if probes.isEmpty():
            return
        round_postings = postings.filter(
            (F.col("turn") >= low) & (F.col("turn") < high)
        )
        join_condition = (F.col("wanted") == F.struct(*_PREFIX_KEY_COLUMNS)) & (
            F.col("source") < F.col("doc_id")
        )
        # The left joins keep a query chunk pending when all of its candidates fall in later rounds.
        pairs = (
            probes.join(round_postings, join_condition, "left")
            .select("doc_id", "start", "source", "offer_id")
            .distinct()
        )
        pairs = pairs.join(candidate_shingles, "offer_id", "left").join(
            pending, ["doc_id", "start"]
        )
        # Spark would skip a repartition on the join keys, and skew-join handling could then split a chunk's pairs.
        pairs = pairs.repartition("piece").sortWithinPartitions(
            "doc_id", "start", "source"
        )
        results = materialize(
            map_batches(pairs, _compare_chunks, _COMPARISON_SCHEMA, width, similarity)
        )
        yield results.filter("source IS NOT NULL").select(
            "doc_id", "start", "end", "source"
        )
        pending = results.filter("source IS NULL").select(*chunks.columns)
        low = high
        high = high * SWEEP_GROWTH
