"""Near-duplicate detection using MinHash LSH candidates, Bayesian pruning and exact verification.

A document pair is only materialized as a row if it is a verified edge that connects two components.

1. Documents with identical shingle sets are deduplicated first, keeping the smallest id.
2. The first document in an LSH bucket is its *leader*. All buckets with the same leader form a
   *neighbourhood*, so each text is shuffled to a few tasks rather than once per band.
3. Each neighbourhood is compared in blocks of bounded size. It is *oversized* if it needs several blocks.
4. Documents with too many unique shingles to match any other are pruned from oversized neighbourhoods.
   This removes the skew caused by shared templates.
5. Comparing within blocks connects most of the remaining documents. Any still outside the neighbourhood's
   largest component are compared with all its members, block by block, so that no candidate pair is missed.
"""

from collections.abc import Iterator
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabcycle.llm.arrays import bounded_slices, lengths_to_offsets, segment_sums
from tabcycle.llm.components import connected_components
from tabcycle.llm.corpus import (
    deduplicate_by_id,
    drop_null_ids,
    materialize_lookup,
    map_batches,
    materialize,
    select_texts_by_id,
    with_group_leader,
)
from tabcycle.llm.minhash import Similarity
from tabcycle.llm.texts import (
    SLICE_BYTES,
    Ragged,
    byte_lengths,
    fields,
    slice_batches,
    unnest,
)

# Upper bounds on the average block size.
BLOCK_DOCUMENTS = 1_024
BLOCK_BYTES = 4 * 1024 * 1024

_SKETCH_SCHEMA = (
    "doc_id long, n_bytes long, n_shingles long, digest binary, bands array<long>"
)


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], similarity: Similarity
) -> Iterator[tuple]:
    for batch in slice_batches(batches, "text"):
        sets, _, bands = similarity.sketch(batch["text"])
        digests = [
            blake2b(sets.row(row), digest_size=16).digest() for row in range(len(batch))
        ]
        band_keys = Ragged(
            bands.ravel(), lengths_to_offsets(np.full(len(batch), similarity.n_bands))
        )
        yield batch["doc_id"], byte_lengths(
            batch["text"]
        ), sets.lengths, digests, band_keys.to_lists()


def _explode_shingles(
    batches: Iterator[pa.RecordBatch], similarity: Similarity
) -> Iterator[tuple]:
    for batch in slice_batches(batches, "text"):
        sets = similarity.sets(batch["text"])
        yield np.repeat(batch["doc_id"].to_numpy(), sets.lengths), sets.values.view(
            np.int64
        )


def _merge_blocks(
    batches: Iterator[pa.RecordBatch], similarity: Similarity
) -> Iterator[tuple]:
    for batch in batches:
        members, offsets = unnest(batch["members"])
        for block_slice in bounded_slices(
            segment_sums(byte_lengths(members.field("text")), offsets), SLICE_BYTES
        ):
            bounds = offsets[block_slice.start : block_slice.stop + 1]
            chunk = members[bounds[0] : bounds[-1]]
            sketches, (old_labels,) = similarity.sketch(chunk.field("text")), fields(
                chunk, "label"
            )
            new_labels = old_labels.copy()
            for start, stop in pairwise(bounds - bounds[0]):
                similarity.merge_block(sketches, new_labels, start, stop)
            yield old_labels[old_labels != new_labels], new_labels[
                old_labels != new_labels
            ]


def _get_member_texts(members: DataFrame, docs: DataFrame) -> DataFrame:
    return docs.join(
        materialize_lookup(members.select("doc_id").distinct()), "doc_id", "left_semi"
    )


def _find_links_in_blocks(
    assignments: DataFrame, docs: DataFrame, similarity: Similarity
) -> DataFrame:
    """Shuffle each text to its assigned `blocks` and return edges between the labels connected within a block."""
    blocks = (
        docs.join(
            materialize_lookup(
                assignments.select("doc_id", "leader", "blocks", "label")
            ),
            "doc_id",
        )
        .select("leader", F.explode("blocks").alias("block"), "label", "text")
        .groupBy("leader", "block")
        .agg(F.collect_list(F.struct("label", "text")).alias("members"))
    )
    return materialize(
        map_batches(
            blocks.select("members"), _merge_blocks, "a long, b long", similarity
        )
    )


def _required_block_count(n_documents: Column, n_bytes: Column) -> Column:
    return F.ceil(
        F.greatest(
            n_documents / BLOCK_DOCUMENTS, F.least(n_bytes / BLOCK_BYTES, n_documents)
        )
    )


def _assign_block(count: str, seed: int = 0) -> Column:
    """Hash a document to one of `count` blocks, independently for each neighbourhood."""
    return F.pmod(F.xxhash64("doc_id", "leader", F.lit(seed)), F.col(count))


def _split_oversized_neighbourhoods(members: DataFrame) -> DataFrame:
    """Return block counts for oversized neighbourhoods. Each member gets two blocks so that components overlap."""
    n_blocks = _required_block_count(2 * F.count("*"), 2 * F.sum("n_bytes"))
    return materialize(
        members.groupBy("leader").agg(n_blocks.alias("n_blocks")).filter("n_blocks > 2")
    )


def _prune_by_unique_shingles(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Drop members with too many unique shingles to match. These add to every union but to no intersection."""
    shingles = map_batches(
        _get_member_texts(members, texts),
        _explode_shingles,
        "doc_id long, shingle long",
        similarity,
    )
    doc_frequencies = shingles.groupBy("shingle").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("n_holders")
    )
    unique_counts = (
        doc_frequencies.filter("n_holders = 1")
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_private"))
    )
    member_stats = materialize(
        members.join(unique_counts, "doc_id", "left").fillna(0, "n_private")
    )
    min_unique_counts = materialize(
        member_stats.groupBy("leader").agg(F.min("n_private").alias("fewest"))
    )
    best_case_sizes = F.col("n_shingles") - F.col("n_private"), F.col(
        "n_shingles"
    ) + F.col("fewest")
    return (
        member_stats.join(min_unique_counts, "leader")
        .filter(similarity.reached(*best_case_sizes))
        .select(*members.columns)
    )


def _stray_places(oversized_members: DataFrame, components: DataFrame) -> DataFrame:
    """Assign blocks that pair each member outside its neighbourhood's largest component with every other member."""
    members = oversized_members.join(components, "doc_id", "left").withColumn(
        "label", F.coalesce("component_id", "doc_id")
    )
    component_sizes = members.groupBy("leader", "label").agg(
        F.count("*").alias("size"), F.sum("n_bytes").alias("n_bytes")
    )
    largest = F.max(F.struct("size", "n_bytes", "label"))
    n_outlier_blocks = _required_block_count(
        F.sum("size") - largest["size"], F.sum("n_bytes") - largest["n_bytes"]
    )
    block_counts = component_sizes.groupBy("leader").agg(
        largest["label"].alias("main"), n_outlier_blocks.alias("n_stray_blocks")
    )

    def get_block_indices(count: str) -> Column:
        return F.sequence(F.lit(0), F.col(count) - 1)

    grid_width = F.col("n_blocks")
    member_blocks = F.transform(
        get_block_indices("n_stray_blocks"),
        lambda row: row * grid_width + _assign_block("n_blocks"),
    )
    outlier_blocks = F.transform(
        get_block_indices("n_blocks"),
        lambda column: _assign_block("n_stray_blocks", 1) * grid_width + column,
    )
    blocks = F.when(F.col("label") == F.col("main"), member_blocks).otherwise(
        F.array_union(member_blocks, outlier_blocks)
    )
    return members.join(
        materialize(block_counts.filter("n_stray_blocks > 0")), "leader"
    ).withColumn("blocks", blocks)


def _compute_duplicate_groups(
    docs: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Return all sketches, and the component id of each document except the first in its component."""
    sketches = materialize(
        map_batches(docs, _compute_sketches, _SKETCH_SCHEMA, similarity)
    )
    non_empty = drop_null_ids(sketches).filter("n_shingles > 0")
    exact_duplicates = with_group_leader(
        non_empty.select("doc_id", "digest"), "digest"
    ).filter("doc_id != leader")
    exact_duplicates = materialize(exact_duplicates.select("doc_id", "leader"))
    deduplicated = non_empty.join(exact_duplicates, "doc_id", "left_anti")
    banded = deduplicated.select(
        "doc_id", "n_bytes", "n_shingles", F.explode("bands").alias("band")
    )
    members = materialize(with_group_leader(banded, "band").drop("band").distinct())
    texts = materialize(_get_member_texts(members, docs))

    oversized = _split_oversized_neighbourhoods(members)
    if not oversized.isEmpty():
        oversized_members, other_members = (
            members.join(oversized, "leader", join_type)
            for join_type in ("left_semi", "left_anti")
        )
        members = materialize(
            other_members.unionByName(
                _prune_by_unique_shingles(oversized_members, texts, similarity)
            )
        )
        oversized = _split_oversized_neighbourhoods(members)
    assignments = members.join(oversized, "leader", "left").fillna(1, "n_blocks")
    blocks = F.array_distinct(
        F.array(_assign_block("n_blocks", 0), _assign_block("n_blocks", 1))
    )
    edges = _find_links_in_blocks(
        assignments.withColumns({"blocks": blocks, "label": F.col("doc_id")}),
        texts,
        similarity,
    )
    components = connected_components(edges.union(exact_duplicates))
    if not oversized.isEmpty():
        edges = _find_links_in_blocks(
            _stray_places(members.join(oversized, "leader"), components),
            texts,
            similarity,
        )
        components = (
            components
            if edges.isEmpty()
            else connected_components(edges.union(components))
        )
    return sketches, components


def group_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Group documents whose word shingle sets have a Jaccard similarity of at least the threshold.

    Returns `doc_id`, `n_shingles`, `component_id` (the smallest id in the connected component) and `kept`
    (whether that id is the document's own). Text is tokenized on ASCII whitespace with A to Z lowercased,
    and a text shorter than a shingle counts as one shingle. Matches are verified on the full shingle sets,
    using 64-bit shingle hashes.

    Texts that are null or have no words never match. Rows with a null id never match either, and are kept
    with a null component. Rows that share an id are deduplicated, keeping the greatest text. Other
    columns are ignored, and empty input returns an empty DataFrame.
    """
    sketches, components = _compute_duplicate_groups(
        select_texts_by_id(docs), similarity
    )
    return sketches.join(components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.isnull("component_id").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the documents that `group_near_duplicates` marks as `kept`, preserving all input columns."""
    docs = deduplicate_by_id(docs)
    _, components = _compute_duplicate_groups(
        docs.select(F.col("doc_id").cast("long"), "text"), similarity
    )
    return docs.join(
        materialize_lookup(components.select("doc_id")), "doc_id", "left_anti"
    ).select(*docs.columns)
