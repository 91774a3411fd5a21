"""Size-balanced sharding that co-locates linked documents, using balanced label propagation.

Based on Ugander and Backstrom (2013). Each round uses joins to find the shard that holds the most neighbours of each
linked document. Proposed moves are aggregated into *tranches*, whose number depends on the shard count rather than
the data size, and as many tranches are admitted as the shard quotas allow; opposite moves cancel out.
Small unlinked documents (*fillers*) never affect the edge cut, so they are assigned last to balance the shards.
"""

from math import ceil

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabcycle.functions.arrays import constant, count_at_most
from tabcycle.llm.corpus import (
    drop_null_ids,
    materialize,
    select_texts_by_id,
    with_group_leader,
)
from tabcycle.operators.ordering import (
    get_range_count,
    with_running_aggregates,
    cumulative_agg,
    with_row_number,
)
from tabcycle.runtime import create_local_dataframe

# Storage overhead per document, in addition to its text.
OVERHEAD_BYTES = 16
TRANCHES = 2**17
# Each pair of shards needs at least two tranches, and all tranches must fit in driver memory.
MAX_SHARDS = 1_024
# Documents larger than this fraction of a shard are too big to use as fillers.
MAX_FILLER_FRACTION = 0.1
# Nodes and edges are 100x smaller than texts, so their tables need fewer files than there are shuffle partitions.
ROWS_PER_FILE = 5_000_000


def _hash_order_args(nodes_df: DataFrame) -> dict:
    """Build the kwargs for an ordering operator to process nodes in a deterministic pseudo-random order."""
    ranges = F.shiftright(
        "order", 64 - get_range_count(nodes_df.sparkSession).bit_length()
    )
    return {
        "df": nodes_df.withColumn("order", F.xxhash64("doc_id")),
        "order_by": ["order", "doc_id"],
        "ranges": ranges,
    }


def _assign_by_water_filling(
    nodes_df: DataFrame, loads: np.ndarray, total_bytes: int
) -> DataFrame:
    """Assign nodes totalling `total_bytes` so that the least-loaded shards end up with equal loads."""
    target_load = (
        (np.cumsum(np.sort(loads)) + total_bytes) / np.arange(1, len(loads) + 1)
    ).min()
    boundaries = constant(
        np.cumsum(np.maximum(target_load - loads, 0))[:-1].tolist(), "array<double>"
    )
    cumulative_df = with_running_aggregates(
        **_hash_order_args(nodes_df), through=cumulative_agg(F.sum, F.col("size"))
    )
    midpoint = F.col("through") - F.col("size") / 2
    return cumulative_df.select(
        *nodes_df.columns,
        count_at_most(boundaries, len(loads) - 1, midpoint).alias("shard"),
    )


def _propose_moves(
    assigned_df: DataFrame, edges_df: DataFrame, shards: int
) -> DataFrame:
    """Return the nodes that would have more neighbours in a `target` shard, breaking ties by lowest neighbour id."""
    neighbours_df = assigned_df.select(
        F.col("doc_id").alias("neighbour"), F.col("shard").alias("target")
    )
    votes_df = (
        edges_df.join(neighbours_df, "neighbour")
        .groupBy("doc_id", "target")
        .agg(F.count("*").alias("votes"), F.min("neighbour").alias("neighbour"))
    )
    best_target = F.min(
        F.struct(-F.col("votes"), "neighbour", "target", "votes")
    ).alias("best")
    current_votes = F.sum(
        F.when(F.col("target") == F.col("shard"), F.col("votes")).otherwise(0)
    ).alias("here")
    salt = F.pmod(F.xxhash64("doc_id", "shard"), max(1, TRANCHES // (2 * shards**2)))
    follows_lower_id = F.col("best.neighbour") < F.col("doc_id")
    tranche = (
        (2 * salt + follows_lower_id.cast("int")) * shards + F.col("shard")
    ) * shards + F.col("best.target")
    return (
        votes_df.join(assigned_df, "doc_id")
        .groupBy("doc_id", "size", "shard")
        .agg(best_target, current_votes)
        .withColumns(
            {
                "gain": F.col("best.votes") - F.col("here"),
                "follows": follows_lower_id,
                "tranche": tranche,
            }
        )
        .filter("gain > 0")
        .select("doc_id", "size", "shard", "best.target", "gain", "follows", "tranche")
    )


def admit_moves(
    moves: list[tuple[int, int, int]],
    loads: np.ndarray,
    min_load: float,
    max_load: float,
) -> tuple[list[bool], np.ndarray]:
    """Return which (source, target, size) moves, ordered best first, fit the quotas, and the resulting loads.

    All moves start out admitted. A shard that would exceed `max_load` then rejects its worst incoming moves, and one
    that would fall below `min_load` cancels its worst outgoing moves. Bounds are widened to include the initial load.
    """
    lower_bounds = np.minimum(loads, min_load)
    upper_bounds = np.maximum(loads, max_load)
    new_loads = loads.copy()
    incoming = [[] for _ in loads]
    outgoing = [[] for _ in loads]
    admitted = [True] * len(moves)
    for index, (source, target, size) in enumerate(moves):
        outgoing[source].append(index)
        incoming[target].append(index)
        new_loads[source] -= size
        new_loads[target] += size
    while len(
        out_of_bounds := np.flatnonzero(
            (new_loads < lower_bounds) | (new_loads > upper_bounds)
        )
    ):
        shard = out_of_bounds[0]
        index = (incoming if new_loads[shard] > upper_bounds[shard] else outgoing)[
            shard
        ].pop()
        if admitted[index]:
            (source, target, size), admitted[index] = moves[index], False
            new_loads[source] += size
            new_loads[target] -= size
    return admitted, new_loads


def _propagate_labels(
    assigned_df: DataFrame,
    edges_df: DataFrame,
    shards: int,
    quota: tuple[float, float],
    max_rounds: int,
    n_partitions: int,
) -> tuple[DataFrame, np.ndarray]:
    """Move nodes until no move is admitted or `max_rounds` is reached. Return the assignments and shard loads."""
    loads = np.zeros(shards, np.int64)
    for shard, load in assigned_df.groupBy("shard").sum("size").collect():
        loads[shard] = load
    for round_index in range(max_rounds):
        proposals_df = materialize(
            _propose_moves(assigned_df, edges_df, shards).coalesce(n_partitions)
        )
        aggs = F.sum("size").alias("bytes"), F.sum("gain").alias("gain")
        tranches = (
            proposals_df.groupBy("tranche", "follows", "shard", "target")
            .agg(*aggs)
            .toArrow()
            .to_pandas()
        )
        tranches = tranches.assign(cost=tranches.bytes / tranches.gain).sort_values(
            ["cost", "tranche"]
        )
        # Two neighbours could swap shards indefinitely, so every other round allows moves in one direction only.
        by_direction = [tranches[tranches.follows], tranches[~tranches.follows]]
        for candidates in (
            [tranches]
            if round_index % 2 and round_index + 1 < max_rounds
            else by_direction
        ):
            admitted, loads = admit_moves(
                candidates[["shard", "target", "bytes"]].to_numpy().tolist(),
                loads,
                *quota,
            )
            if any(admitted):
                break
        else:
            break
        admitted_df = create_local_dataframe(
            assigned_df.sparkSession, zip(candidates.tranche[admitted]), "tranche long"
        )
        moves_df = proposals_df.join(F.broadcast(admitted_df), "tranche").select(
            "doc_id", "target"
        )
        reassigned_df = assigned_df.join(moves_df, "doc_id", "left").withColumn(
            "shard", F.coalesce("target", "shard")
        )
        assigned_df = materialize(reassigned_df.drop("target").coalesce(n_partitions))
    return assigned_df, loads


def shard_documents(
    docs_df: DataFrame,
    shards: int,
    links_df: DataFrame | None = None,
    slack: float = 0.01,
    max_rounds: int = 10,
) -> DataFrame:
    """Assign each document to one of `shards` shards, balancing sizes while keeping cross-shard links few.

    `links_df` holds id pairs `a` and `b`. By default, each document is linked to the first one with the same
    text. Returns `doc_id`, `size` (UTF-8 bytes plus `OVERHEAD_BYTES`), `text_crc32`, `shard`, and `slot`, the
    zero-based index within the shard. Shard sizes deviate from the mean by at most `slack` times the mean plus
    the size of the largest document, so a group too large for one shard is split.

    Null text is treated as empty and matches no other text. Rows are deduplicated by id, keeping the maximum text.
    Rows with a null id, self-links and links to unknown ids are dropped. Other columns
    are ignored, and empty input gives an empty result.
    """
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"The number of shards must be from 1 to {MAX_SHARDS:,}.")
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    metadata_cols = [
        (F.length(text_bytes).cast("long") + OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    ]
    digest = F.unhex(F.sha2("text", 256)) if links_df is None else F.lit(b"")
    nodes_df = materialize(
        drop_null_ids(select_texts_by_id(docs_df)).select(
            "doc_id", *metadata_cols, digest.alias("digest")
        )
    )
    if links_df is None:
        links_df = with_group_leader(nodes_df, "digest").selectExpr(
            "doc_id AS a", "leader AS b"
        )
    links_df = links_df.select(F.col("a").cast("long"), F.col("b").cast("long")).filter(
        "a != b"
    )
    edges_df = materialize(
        links_df.selectExpr("stack(2, a, b, b, a) AS (doc_id, neighbour)").distinct()
    )

    n_nodes, total_bytes = nodes_df.agg(
        F.count("*"), F.zeroifnull(F.sum("size"))
    ).first()
    n_cores = docs_df.sparkSession.sparkContext.defaultParallelism
    mean_load = total_bytes / shards
    n_partitions = max(n_cores, ceil((n_nodes + edges_df.count()) / ROWS_PER_FILE))
    linked_df = edges_df.select("doc_id").distinct().withColumn("filler", F.lit(False))
    is_filler = F.coalesce("filler", F.col("size") <= MAX_FILLER_FRACTION * mean_load)
    nodes_df = materialize(
        nodes_df.drop("digest")
        .join(linked_df, "doc_id", "left")
        .withColumn("filler", is_filler)
        .coalesce(n_partitions)
    )
    filler_bytes = nodes_df.filter("filler").agg(F.sum("size")).first()[0] or 0
    # No minimum load is needed if there are enough fillers to balance the shards afterwards.
    quota = (
        (0, mean_load)
        if filler_bytes >= slack * total_bytes
        else ((1 - slack) * mean_load, (1 + slack) * mean_load)
    )

    initial_df = materialize(
        _assign_by_water_filling(
            nodes_df.filter("NOT filler"), np.zeros(shards), total_bytes - filler_bytes
        ).coalesce(n_partitions)
    )
    assigned_df, loads = _propagate_labels(
        initial_df, edges_df, shards, quota, max_rounds, n_partitions
    )
    assigned_df = assigned_df.unionByName(
        materialize(
            _assign_by_water_filling(
                nodes_df.filter("filler"), loads, filler_bytes
            ).coalesce(n_partitions)
        )
    )
    numbered_df = with_row_number(
        **_hash_order_args(assigned_df), by=["shard"]
    ).coalesce(n_partitions)
    return numbered_df.select(
        "doc_id", "size", "text_crc32", "shard", (F.col("ordinal") - 1).alias("slot")
    )
