"""K-nearest-neighbour search without a cross join.

The vector space is partitioned into cells. A query first searches its own cell, which bounds the distance
to its k-th neighbour, and then only the other cells within that distance. The result is exact.
"""

from collections.abc import Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabcycle.operators import spatial
from tabcycle.operators.features import fit_scales, standard_scale
from tabcycle.operators.ordering import first_rows
from tabcycle.operators.spatial import Cells, as_matrix, scan_block
from tabcycle.runtime import broadcast_if_small, checkpoint, get_shuffle_partitions

# Pickle the module by value so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(spatial)

NORMS = {"manhattan": 1, "euclidean": 2}
CELL_POINTS = 50_000
# The upper tree levels are fitted to a sample on the driver. Executors fit the lower levels per cell.
UPPER_DEPTH = 12
# Every task receives the whole tree. At this depth it takes 64 MB and has enough cells for 200 billion points.
MAX_DEPTH = 22
SAMPLES_PER_CELL = 32
# Maximum points and queries a task holds in memory at a time. Larger cells are split into blocks.
BLOCK_POINTS = 200_000
BLOCK_QUERIES = 50_000


def add_standardized_vectors(
    train: DataFrame, df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add `vector`: the columns standardized with the training set's mean and population standard deviation."""
    scaled = standard_scale(df, fit_scales(train, columns))
    return scaled.withColumn("vector", F.array(*columns).cast("array<double>"))


def _find_oversized_cells(df: DataFrame, block_rows: int, output_col: str) -> DataFrame:
    """Return the block count of each `cell` that needs multiple blocks (at most 2^MAX_DEPTH integer pairs)."""
    n_blocks = F.ceil(F.count("*") / block_rows).cast("int")
    return (
        df.groupBy("cell").agg(n_blocks.alias(output_col)).filter(F.col(output_col) > 1)
    )


def _assign_cells(df: DataFrame, cells: Cells) -> DataFrame:
    def add_cell_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "cell", pa.array(cells.home(as_matrix(batch["vector"])))
            )

    return df.mapInArrow(add_cell_ids, StructType([*df.schema]).add("cell", "integer"))


def _fit_cells(points: DataFrame, n_points: int, depth: int, k: int) -> Cells:
    """Partition the vector space at sample medians. Each process holds only a bounded part of the sample."""

    def sample_vectors(levels: int) -> DataFrame:
        return points.select("vector").sample(
            min(1.0, (SAMPLES_PER_CELL << levels) / n_points), seed=0
        )

    def fit_subtree(cell_sample: pa.Table) -> pa.Table:
        subtree = Cells.fit(as_matrix(cell_sample["vector"]), depth - upper_depth, k)
        return pa.table(
            {
                "cell": cell_sample["cell"][:1],
                "axes": [subtree.axes],
                "thresholds": [subtree.thresholds],
            }
        )

    upper_depth = min(depth, UPPER_DEPTH)
    vectors = sample_vectors(upper_depth).toArrow()["vector"]
    if not len(vectors):
        return Cells.fit(np.empty((0, 1)), 0, k)
    upper_tree = Cells.fit(as_matrix(vectors), upper_depth, k)
    if depth == upper_depth:
        return upper_tree
    by_cell = _assign_cells(sample_vectors(depth), upper_tree).groupBy("cell")
    subtrees = by_cell.applyInArrow(
        fit_subtree, "cell int, axes array<bigint>, thresholds array<double>"
    ).toArrow()
    return upper_tree.grafted(
        subtrees["cell"].to_numpy(),
        as_matrix(subtrees["axes"]),
        as_matrix(subtrees["thresholds"]),
    )


class NeighbourIndex:
    """Spatial index over labelled points (id, label, vector) for finding up to k nearest neighbours."""

    def __init__(self, points: DataFrame, k: int):
        self.k = k
        # Ties are broken by smallest id, so only the first k duplicates of a vector can be selected.
        hashed = points.select(
            "id", "label", "vector", F.xxhash64("vector").alias("hash")
        )
        points = checkpoint(
            first_rows(hashed, ["id"], k, ["hash", "vector"], "copy").drop(
                "hash", "copy"
            )
        )
        n_points = max(1, points.count())
        target_cell_count = max(
            ceil(n_points / CELL_POINTS),
            2 * points.sparkSession.sparkContext.defaultParallelism,
        )
        self.cells = _fit_cells(
            points, n_points, min((target_cell_count - 1).bit_length(), MAX_DEPTH), k
        )
        self.points = checkpoint(_assign_cells(points, self.cells))
        self._crowded = checkpoint(
            _find_oversized_cells(self.points, BLOCK_POINTS, "point_blocks")
        )

    def search(
        self,
        queries: DataFrame,
        metric: str,
        slack: float = 0.0,
        decimals: int | None = None,
    ) -> DataFrame:
        """Add `neighbours` to rows with a `vector`: an array of (distance, id, label), nearest first.

        A positive `slack` makes the search approximate by pruning more regions: each distance is at most
        (1 + slack) times the true one. `decimals` limits the precision of distances before comparison.
        An empty index returns no rows.
        """
        cells, norm = self.cells, NORMS[metric]
        vectors = (
            queries.select("vector")
            .distinct()
            .withColumn("radius", F.lit(float("inf")))
        )
        same_cell_neighbours = checkpoint(
            self._closest(
                self._scan(_assign_cells(vectors, cells), norm, slack, decimals)
            )
        )

        def expand_to_nearby_cells(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                search_radii = batch["radius"].to_numpy() / (1 + slack)
                for row_indices, cell_ids in cells.within(
                    as_matrix(batch["vector"]), search_radii, norm
                ):
                    yield batch.take(row_indices).append_column(
                        "cell", pa.array(cell_ids)
                    )

        radius = F.coalesce(
            F.get("neighbours", self.k - 1)["distance"], F.lit(float("inf"))
        )
        bounded_queries = same_cell_neighbours.select("vector", radius.alias("radius"))
        probes = bounded_queries.mapInArrow(
            expand_to_nearby_cells, "vector array<double>, radius double, cell int"
        )
        # Materialize the results so they can be broadcast, or so AQE can split partitions skewed by repeated queries.
        results = broadcast_if_small(
            self._closest(
                same_cell_neighbours.union(self._scan(probes, norm, slack, decimals))
            )
        )
        return queries.join(results, "vector")

    def _closest(self, candidates: DataFrame) -> DataFrame:
        """Merge per-block candidates into the k nearest for each query. Each block contributes at most k."""
        top_k = F.slice(
            F.sort_array(F.flatten(F.collect_list("neighbours"))), 1, self.k
        )
        return candidates.groupBy("vector").agg(top_k.alias("neighbours"))

    def _scan(
        self, probes: DataFrame, norm: int, slack: float, decimals: int | None
    ) -> DataFrame:
        """Search each block of probes (vector, radius, cell) against every block of points in the same cell."""
        probes = checkpoint(probes)
        oversized_cells = F.broadcast(
            self._crowded.join(
                _find_oversized_cells(probes, BLOCK_QUERIES, "probe_blocks"),
                "cell",
                "full",
            )
        )
        point_blocks, probe_blocks = (
            F.coalesce(name, F.lit(1)) for name in ("point_blocks", "probe_blocks")
        )
        partition_keys = ["cell", "point_block", "probe_block"]
        n_partitions = min(
            get_shuffle_partitions(probes.sparkSession), 1 << self.cells.depth
        )

        def salt_and_group(
            df: DataFrame,
            salt_col: str,
            n_salts: Column,
            replica_col: str,
            n_replicas: Column,
        ):
            salted = df.join(oversized_cells, "cell", "left").withColumn(
                salt_col, F.pmod(F.hash("vector"), n_salts)
            )
            replicated = salted.withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), n_replicas - 1))
            )
            return (
                replicated.drop("point_blocks", "probe_blocks")
                .repartition(n_partitions, *partition_keys)
                .groupBy(*partition_keys)
            )

        def scan_block_pair(probe_block: pa.Table, point_block: pa.Table) -> pa.Table:
            return scan_block(probe_block, point_block, k, norm, slack, decimals)

        k, dtypes = self.k, dict(self.points.dtypes)
        neighbour_type = (
            f"struct<distance: double, id: {dtypes['id']}, label: {dtypes['label']}>"
        )
        return (
            salt_and_group(
                probes, "probe_block", probe_blocks, "point_block", point_blocks
            )
            .cogroup(
                salt_and_group(
                    self.points,
                    "point_block",
                    point_blocks,
                    "probe_block",
                    probe_blocks,
                )
            )
            .applyInArrow(
                scan_block_pair,
                f"vector array<double>, neighbours array<{neighbour_type}>",
            )
        )


def majority_vote(neighbours: Column, weighted: bool) -> Column:
    """Return the label with the most votes among the neighbours, breaking ties by smallest label.

    Weighted voting uses inverse distance. If any neighbours are at distance zero, only those vote.
    """

    def get_vote_weight(neighbour: Column) -> Column:
        if not weighted:
            return F.lit(1.0)
        distance = neighbour["distance"]
        has_exact_match = neighbours[0]["distance"] == 0
        return F.when(has_exact_match, (distance == 0).cast("double")).otherwise(
            F.try_divide(F.lit(1), distance)
        )

    def build_sort_key(label: Column) -> Column:
        matching_neighbours = F.filter(
            neighbours, lambda neighbour: neighbour["label"] == label
        )
        votes = F.aggregate(
            matching_neighbours,
            F.lit(0.0),
            lambda acc, neighbour: acc + get_vote_weight(neighbour),
        )
        return F.struct((-votes).alias("deficit"), label.alias("label"))

    return F.array_min(
        F.transform(F.array_distinct(neighbours["label"]), build_sort_key)
    )["label"]
