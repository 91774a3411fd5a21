"""A fitted random forest. Deep trees grow with the training data, so the model is stored as a DataFrame.

Only the top of each tree (its "crown", the few nodes with many rows) is serialized with a job. The subtrees below it
are stored in bundles of bounded size. A small forest is sent in full to every scoring task. A larger forest of small
trees is scored with a block join, one tree at a time. Only for large trees are rows shuffled to their target bundles.
"""

import json
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby
from math import ceil
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabcycle.ml.splits import FeatureLayout, Nodes, BitsetRouter, descend, encode
from tabcycle.runtime import checkpoint
from tabcycle.sources import files

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Subtrees are sent to every scoring task if their total size is within this limit.
SMALL_FOREST_BYTES = 16 * 1024 * 1024
SCORING_BLOCK_ROWS = 1 << 17
# The block join hashes rows into buckets ("lanes") and splits trees into groups ("groves"), with one task per pair.
LANE_ROWS = 1 << 19
PASSING_GROVES = 8
# Target number of (row, tree) pairs per task.
VISITS_PER_TASK = 4_000_000
BATCH_BYTES = 4 * 1024 * 1024
# Bundles are large binary values, so check the Parquet row group size after every row.
BUNDLE_WRITE_OPTIONS = {
    "parquet.block.size": BATCH_BYTES,
    "parquet.page.size.row.check.min": 1,
}

SUBTREE_SCHEMA = "tree int, bundle long, links binary, leaves binary, is_packed boolean"
_VISIT_SCHEMA = (
    "tree int, bundle long, block long, places binary, roots binary, payload binary"
)
_ENCODED_BLOCK_SCHEMA = "block long, places binary, payload binary"
_PARTIAL_VOTES_SCHEMA = "block long, tree int, places binary, payload binary"


class TreeTop(NamedTuple):
    """The top of a tree. At a leaf whose `bundle` is not -1, traversal continues from node `root` of that bundle."""

    links: np.ndarray
    values: np.ndarray
    bundle: np.ndarray
    root: np.ndarray


def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts, converting about BATCH_BYTES at a time because Spark's batches may be far larger."""
    for batch in batches:
        step = max(1, len(batch) * BATCH_BYTES // max(1, batch.nbytes))
        for start in range(0, len(batch), step):
            yield from batch.slice(start, step).to_pylist()


def concat_binary_field(records: list[dict], field_name: str) -> bytes:
    return b"".join(record[field_name] for record in records)


def compress_array(values: np.ndarray) -> bytes:
    """Compress an array with a size prefix. Most class probabilities and votes are zero, and most links are small."""
    return values.nbytes.to_bytes(8) + pa.compress(
        values.ravel().view(np.uint8), "zstd", asbytes=True
    )


def _decompress_bytes(cell: bytes) -> bytes:
    return pa.decompress(
        memoryview(cell)[8:], int.from_bytes(cell[:8]), "zstd", asbytes=True
    )


def map_to_buffers(df: DataFrame, func, schema: str) -> DataFrame:
    """Apply `mapInArrow` with a function that yields single rows, serializing NumPy arrays as binary values."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for row in func(batches):
            rows.append(
                [
                    value.tobytes() if isinstance(value, np.ndarray) else value
                    for value in row
                ]
            )
            n_bytes += sum(
                len(value) if isinstance(value, bytes) else 8 for value in rows[-1]
            )
            if n_bytes >= BATCH_BYTES:
                yield pa.record_batch(list(map(list, zip(*rows))), schema=arrow_schema)
                rows, n_bytes = [], 0
        if rows:
            yield pa.record_batch(list(map(list, zip(*rows))), schema=arrow_schema)

    return df.mapInArrow(map_partition, schema)


def get_task_count(spark: SparkSession, n_visits: int) -> int:
    """Return a multiple of the default parallelism, or fewer tasks for a very small workload."""
    cores = spark.sparkContext.defaultParallelism
    return min(
        cores * max(1, ceil(n_visits / VISITS_PER_TASK / cores)), 1 + n_visits // 10_000
    )


def group_by_bundle(bundles: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each non-negative bundle ID with the indices of the rows routed to it."""
    row_indices = np.flatnonzero(bundles >= 0)
    if len(row_indices):
        bundle_ids = bundles.take(row_indices)
        order = np.argsort(
            bundle_ids.astype(np.min_scalar_type(bundle_ids.max())), kind="stable"
        )
        for group in np.split(
            row_indices.take(order), np.flatnonzero(np.diff(bundle_ids.take(order))) + 1
        ):
            yield int(bundles[group[0]]), group


def _read_nodes(layout: FeatureLayout, record) -> Nodes:
    """Deserialize a bundle. Forests saved without `is_packed` contain uncompressed arrays."""
    links, leaves = (
        _decompress_bytes(record[name]) if record["is_packed"] else record[name]
        for name in ("links", "leaves")
    )
    return Nodes(
        np.frombuffer(links, np.int32).reshape(3, -1), layout.read_values(leaves)
    )


def _predict_leaf_values(
    layout: FeatureLayout, nodes: Nodes, codes: np.ndarray, roots: np.ndarray
) -> np.ndarray:
    leaves = descend(
        layout,
        nodes.links,
        codes.ravel(),
        np.arange(0, codes.size, codes.shape[1]),
        roots,
    )
    return nodes.values.take(leaves, axis=0)


def _route_through_tree_tops(
    layout: FeatureLayout, crowns: list[TreeTop], codes: np.ndarray, votes: np.ndarray
) -> Iterator[tuple]:
    """Add tree-top leaf values to `votes`, and yield (tree, bundle, row indices, roots) for rows entering subtrees."""
    router = BitsetRouter(layout, codes)
    for tree, crown in enumerate(crowns):
        leaves = router.leaves(crown.links)
        votes += crown.values.take(leaves, axis=0)
        for bundle, row_indices in group_by_bundle(crown.bundle.take(leaves)):
            yield tree, bundle, row_indices, crown.root.take(leaves.take(row_indices))


def _assemble_tree(crown: TreeTop, bundles: dict[int, Nodes]) -> Nodes:
    """Build a full tree by appending the bundles to its top and replacing placeholder leaves with subtree roots."""
    links = [crown.links.copy()]
    values = [crown.values.copy()]
    n_nodes = len(crown.values)
    for bundle, nodes in bundles.items():
        offset_links = nodes.links.copy()
        stubs = np.flatnonzero(crown.bundle == bundle)
        offset_links[2, offset_links[2] > 0] += n_nodes
        links[0][:, stubs], values[0][stubs] = (
            offset_links[:, crown.root[stubs]],
            nodes.values[crown.root[stubs]],
        )
        links.append(offset_links)
        values.append(nodes.values)
        n_nodes += len(nodes.values)
    return Nodes(np.hstack(links), np.vstack(values))


def _to_list_array(votes: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(votes.ravel(), votes.shape[1]).cast(
        pa.list_(pa.float64())
    )


def _coalesce_chunks(
    chunks: Iterator[tuple[np.ndarray, ...]],
) -> Iterator[tuple[np.ndarray, ...]]:
    """Concatenate consecutive chunks, each a tuple of columns, into blocks of about SCORING_BLOCK_ROWS rows."""
    buffer, n_rows = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_rows += len(chunk[0])
        if n_rows >= SCORING_BLOCK_ROWS:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer, n_rows = [], 0
    if n_rows:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _iter_encoded_blocks(
    layout: FeatureLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return _coalesce_chunks(
        (batch["_row"].to_numpy().copy(), encode(layout, batch["vector"]))
        for batch in batches
    )


def _visits(
    layout: FeatureLayout, crowns: list[TreeTop], batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Yield each block's encoded features per bundle, then its row IDs and tree-top votes as sentinel tree -1."""
    for row_ids, codes in _iter_encoded_blocks(layout, batches):
        block_id = int(row_ids[0])
        votes = np.zeros((len(row_ids), layout.n_outputs))
        for tree, bundle, row_indices, roots in _route_through_tree_tops(
            layout, crowns, codes, votes
        ):
            yield tree, bundle, block_id, row_indices.astype(
                np.int32
            ), roots, codes.take(row_indices, axis=0)
        yield -1, block_id, block_id, row_ids, None, compress_array(votes)


def _answers(
    layout: FeatureLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Yield leaf values for `_visits` records. Input must be sorted so each bundle precedes the rows routed to it."""
    for (tree, _), group in groupby(
        iter_records(batches), itemgetter("tree", "bundle")
    ):
        if tree < 0:
            yield from map(itemgetter("block", "tree", "places", "payload"), group)
            continue
        nodes = _read_nodes(layout, next(group))
        for records in batched(group, 16):
            roots = np.frombuffer(concat_binary_field(records, "roots"), np.int32)
            values = _predict_leaf_values(
                layout,
                nodes,
                layout.read_codes(concat_binary_field(records, "payload")),
                roots,
            )
            end_offsets = np.cumsum(
                [len(record["roots"]) // roots.itemsize for record in records]
            )
            for record, leaf_values in zip(
                records, np.split(values, end_offsets[:-1]), strict=True
            ):
                yield record["block"], tree, record["places"], compress_array(
                    leaf_values
                )


def _iter_encoded_records(
    layout: FeatureLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    return (
        (int(row_ids[0]), row_ids, codes)
        for row_ids, codes in _iter_encoded_blocks(layout, batches)
    )


def _compute_tree_group_votes(
    layout: FeatureLayout, crowns: list[TreeTop], batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Yield each tree group's votes per row block. Blocks must sort before bundles. Only group 0 emits row IDs."""
    for (_, tree_group), records in groupby(
        iter_records(batches), itemgetter("lane", "grove")
    ):
        by_tree = groupby(records, itemgetter("tree"))
        tree, blocks = next(by_tree)
        if tree is not None:
            continue
        blocks = list(blocks)
        router = BitsetRouter(
            layout, layout.read_codes(concat_binary_field(blocks, "payload"))
        )
        votes = np.zeros((len(router.codes), layout.n_outputs))
        pending = {
            tree: crowns[tree]
            for tree in range(tree_group, len(crowns), PASSING_GROVES)
        }
        for tree, bundles in by_tree:
            nodes = _assemble_tree(
                pending.pop(tree),
                {record["bundle"]: _read_nodes(layout, record) for record in bundles},
            )
            votes += nodes.values.take(router.leaves(nodes.links), axis=0)
        for crown in pending.values():
            votes += crown.values.take(router.leaves(crown.links), axis=0)
        end_offsets = np.cumsum(
            [len(layout.read_codes(block["payload"])) for block in blocks]
        )
        for block, block_votes in zip(
            blocks, np.split(votes, end_offsets[:-1]), strict=True
        ):
            yield block["block"], tree_group, (
                None if tree_group else block["places"]
            ), compress_array(block_votes)


def _sum_votes(
    layout: FeatureLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum each block's partial votes in order, so identical rows get identical sums. Null `places` means all rows."""
    for _, records in groupby(iter_records(batches), itemgetter("block")):
        first = next(records)
        votes = (
            np.frombuffer(_decompress_bytes(first["payload"]))
            .reshape(-1, layout.n_outputs)
            .copy()
        )
        for record in records:
            payload = _decompress_bytes(record["payload"])
            if record["places"] is None:
                votes += np.frombuffer(payload).reshape(votes.shape)
            else:
                row_indices = np.frombuffer(record["places"], np.int32)
                votes[row_indices] = votes.take(
                    row_indices, axis=0
                ) + layout.read_values(payload)
        yield pa.record_batch(
            {
                "_row": np.frombuffer(first["places"], np.int64),
                "_sums": _to_list_array(votes),
            }
        )


@dataclass(eq=False)
class StoredForest:
    """A forest of tree tops (`trees`) and `subtrees` (`n_bytes` uncompressed). Count properties use MLlib's names."""

    layout: FeatureLayout
    trees: list[TreeTop]
    subtrees: DataFrame
    n_splits: int
    n_bytes: int

    @property
    def getNumTrees(self) -> int:
        return len(self.trees)

    @property
    def totalNumNodes(self) -> int:
        return len(self.trees) + 2 * self.n_splits

    def with_votes(self, df: DataFrame, features: str, output_col: str) -> DataFrame:
        """Add an array column of class probabilities or regression predictions, summed over all trees."""
        vector = F.unwrap_udt(F.col(features))
        if self.n_bytes <= SMALL_FOREST_BYTES:
            return df.withColumn(output_col, self._votes_in_place(vector))
        indexed_df = checkpoint(df.withColumn("_row", F.monotonically_increasing_id()))
        features_df = indexed_df.select("_row", vector.alias("vector"))
        n_rows = indexed_df.count()
        n_tasks = get_task_count(df.sparkSession, n_rows * len(self.trees))
        # A tree of up to half SMALL_FOREST_BYTES is cheaper to shuffle than a bucket of rows and their partial votes.
        if 2 * self.n_bytes <= SMALL_FOREST_BYTES * len(self.trees):
            partials_df = self._trees_to_rows(features_df, n_rows)
        else:
            partials_df = self._rows_to_trees(features_df, n_tasks)
        partials_df = partials_df.repartition(n_tasks, "block").sortWithinPartitions(
            "block", "tree"
        )
        votes_df = checkpoint(
            partials_df.mapInArrow(
                partial(_sum_votes, self.layout), "_row long, _sums array<double>"
            )
        )
        return (
            indexed_df.join(votes_df.hint("merge"), "_row")
            .drop("_row")
            .withColumnRenamed("_sums", output_col)
        )

    def _trees_to_rows(self, features_df: DataFrame, n_rows: int) -> DataFrame:
        """Score with a block join, shuffling each row once per tree group and each tree once per row bucket."""
        n_buckets = max(1, ceil(n_rows / LANE_ROWS))
        n_groups = min(PASSING_GROVES, len(self.trees))
        blocks_df = map_to_buffers(
            features_df,
            partial(_iter_encoded_records, self.layout),
            _ENCODED_BLOCK_SCHEMA,
        ).selectExpr(
            "*",
            f"int(pmod(xxhash64(block), {n_buckets})) AS lane",
            f"explode(sequence(0, {n_groups - 1})) AS grove",
        )
        bundles_df = self.subtrees.selectExpr(
            "*",
            f"explode(sequence(0, {n_buckets - 1})) AS lane",
            f"tree % {n_groups} AS grove",
        )
        combined_df = blocks_df.unionByName(bundles_df, allowMissingColumns=True)
        combined_df = combined_df.repartitionById(
            n_buckets * n_groups, F.col("lane") * n_groups + F.col("grove")
        )
        combined_df = combined_df.sortWithinPartitions(
            "lane", "grove", F.asc_nulls_first("tree")
        )
        return map_to_buffers(
            combined_df,
            partial(_compute_tree_group_votes, self.layout, self.trees),
            _PARTIAL_VOTES_SCHEMA,
        )

    def _rows_to_trees(self, features_df: DataFrame, n_tasks: int) -> DataFrame:
        routed_df = map_to_buffers(
            features_df, partial(_visits, self.layout, self.trees), _VISIT_SCHEMA
        )
        combined_df = routed_df.unionByName(
            self.subtrees, allowMissingColumns=True
        ).repartition(n_tasks, "tree", "bundle")
        combined_df = combined_df.sortWithinPartitions(
            "tree", "bundle", F.asc_nulls_first("block")
        )
        return map_to_buffers(
            combined_df, partial(_answers, self.layout), _PARTIAL_VOTES_SCHEMA
        )

    def _votes_in_place(self, vector: Column) -> Column:
        """Score in a UDF without a shuffle. Subtrees stay compressed until they reach a task."""
        layout = self.layout
        crowns = self.trees
        subtrees = [row.asDict() for row in self.subtrees.collect()]

        @F.arrow_udf("array<double>")
        def compute_votes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            bundles = [{} for _ in crowns]
            for record in subtrees:
                bundles[record["tree"]][record["bundle"]] = _read_nodes(layout, record)
            trees = list(map(_assemble_tree, crowns, bundles))
            for (codes,) in _coalesce_chunks(
                (encode(layout, vectors),) for vectors in batches
            ):
                router = BitsetRouter(layout, codes)
                votes = np.zeros((len(codes), layout.n_outputs))
                for nodes in trees:
                    votes += nodes.values.take(router.leaves(nodes.links), axis=0)
                yield _to_list_array(votes)

        return compute_votes(vector)

    def save(self, path: str) -> None:
        self.subtrees.write.options(**BUNDLE_WRITE_OPTIONS).parquet(f"{path}/subtrees")
        crowns = [[array.tolist() for array in crown] for crown in self.trees]
        metadata = json.dumps([self.layout, crowns, self.n_splits, self.n_bytes])
        files.write_text(self.subtrees.sparkSession, f"{path}/crowns.json", metadata)

    @classmethod
    def load(cls, path: str) -> "StoredForest":
        spark = SparkSession.active()
        layout_fields, raw_crowns, *sizes = json.loads(
            files.read_text(spark, f"{path}/crowns.json")
        )
        layout = FeatureLayout(*layout_fields)
        crowns = [
            TreeTop(
                *map(np.array, crown, (np.int32, layout.value_type, np.int32, np.int32))
            )
            for crown in raw_crowns
        ]
        return cls(
            layout,
            crowns,
            spark.read.schema(SUBTREE_SCHEMA).parquet(f"{path}/subtrees"),
            *sizes,
        )
