"""Distributed random forest training, with each tree fit on a bootstrap of all rows (PLANET, Panda et al. 2009).

Large nodes are split level by level, using histograms that each task computes over its partition. Once a node is small,
its rows are shuffled to a single task, which grows the full subtree and writes it to a table. Both strategies select
the same splits, and each process holds only a bounded portion of the rows and subtrees.
"""

import sys
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from math import ceil, exp, factorial
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabcycle.ml.examples import TrainingExamples
from tabcycle.ml.forests import (
    BUNDLE_WRITE_OPTIONS,
    SUBTREE_SCHEMA,
    TreeTop,
    StoredForest,
    group_by_bundle,
    concat_binary_field,
    map_to_buffers,
    compress_array,
    iter_records,
    get_task_count,
)
from tabcycle.ml.preprocessing import FEATURES_COL
from tabcycle.ml.splits import (
    ColumnBag,
    FeatureLayout,
    InvertedIndex,
    TreeParams,
    Sapling,
    BitsetRouter,
    find_best_splits,
    sample_node_features,
    encode,
    unpack_vectors,
    build_node_index_map,
    sum_by_key,
    build_sampled_histograms,
    build_indexed_histograms,
)
from tabcycle.runtime import checkpoint, new_scratch_path

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bins per numeric feature. As in MLlib, the bin edges are quantiles of a random sample of rows.
BINS = 32
BIN_EDGE_SAMPLE_ROWS = 10_000
# Nodes with more rows than this are split using distributed histograms.
SUBTREE_ROWS = 1 << 17
# Smaller nodes also use histograms if their leaves will average over this many rows, as shuffling rows would cost more.
LEAF_ROWS = 2048
# Each block emits a histogram per open node, so blocks grow to BLOCK_ROWS before their count exceeds FEW_BLOCKS.
FEW_BLOCKS = 24
BLOCK_ROWS = 1_000_000
# Target number of (row, tree) pairs per batch of trees.
VISITS_PER_GROVE = 200_000_000
# Use the inverted index when a tree's open nodes together sample at most this fraction of the one-hot slots.
LISTED_SHARE = 0.5

_BLOCK_SCHEMA = "block long, codes binary, labels binary"
_HISTOGRAM_SCHEMA = "tree int, block long, cells binary, sums binary, totals binary"
_SPLIT_SCHEMA = "tree int, totals binary, splits binary, second binary"
_BUNDLE_CHUNK_SCHEMA = "tree int, bundle long, block long, n_rows int, planes binary"
_FITTED_SUBTREE_SCHEMA = f"{SUBTREE_SCHEMA}, cut int, n_splits long, n_bytes long"


class SubforestSpec(NamedTuple):
    """The first `trees` trees of a forest, pruned at `depth` and at nodes with fewer than `min_split` rows."""

    trees: int
    depth: int
    min_split: int


class _TopTree(NamedTuple):
    """The fitted top levels of a tree. Each open leaf has a `bundle` ID and a `root` index within that bundle."""

    sapling: Sapling
    bundle: np.ndarray
    root: np.ndarray


def _compute_bin_edges(values: np.ndarray) -> list[float]:
    distinct, counts = np.unique(values[np.isfinite(values)], return_counts=True)
    edges = distinct[:-1] / 2 + distinct[1:] / 2
    if len(edges) < BINS:
        return edges.tolist()
    selected_edges = []
    rows_per_bin = counts.sum() / BINS
    for edge, rank in zip(
        edges.tolist(), np.cumsum(counts)[:-1] + counts[1:] / 2, strict=True
    ):
        if rank > (len(selected_edges) + 1) * rows_per_bin:
            selected_edges.append(edge)
    return selected_edges


def fit_layout(examples: TrainingExamples) -> FeatureLayout:
    spec = examples.preprocessor.spec
    categories = examples.preprocessor.categories
    slots = (
        [len(categories[name]) for name in spec.categorical]
        if spec.encoding == "one_hot"
        else []
    )
    hash_bucket = F.pmod(
        F.xxhash64(F.monotonically_increasing_id()), F.lit(examples.n_rows)
    )
    sample = (
        examples.frame.filter(hash_bucket < BIN_EDGE_SAMPLE_ROWS)
        .select(F.unwrap_udt(F.col(FEATURES_COL)))
        .toArrow()
    )
    numeric_values, _, _ = unpack_vectors(
        sample.column(0).combine_chunks(), examples.width - sum(slots)
    )
    return FeatureLayout(
        list(map(_compute_bin_edges, numeric_values.T)),
        slots,
        len(examples.classes or ()),
    )


def _encode_batches(
    layout: FeatureLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    for batch in batches:
        labels = batch["label"].to_numpy().astype(layout.label_type)
        yield batch["place"][0].as_py(), encode(layout, batch["vector"]), labels


def _encode_and_merge(
    layout: FeatureLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Fuse `_encode_batches` and `_merge_block_chunks`, since each step of a task needs its own Python worker."""
    if chunks := list(_encode_batches(layout, batches)):
        chunk_ids, codes, labels = zip(*chunks, strict=True)
        yield chunk_ids[0], np.concatenate(codes), np.concatenate(labels)


def _merge_block_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    if chunks := list(iter_records(batches)):
        yield chunks[0]["block"], concat_binary_field(
            chunks, "codes"
        ), concat_binary_field(chunks, "labels")


def _build_blocks(examples: TrainingExamples, layout: FeatureLayout) -> DataFrame:
    """Encode the rows into one block per partition. Like the input partitions, blocks are independent of cluster size."""
    vector = F.unwrap_udt(F.col(FEATURES_COL)).alias("vector")
    row_id = F.monotonically_increasing_id().alias("place")
    rows_df = examples.frame.select(row_id, vector, "label")
    chunks_df = map_to_buffers(rows_df, partial(_encode_batches, layout), _BLOCK_SCHEMA)
    n_blocks = FEW_BLOCKS * ceil(examples.n_rows / BLOCK_ROWS / FEW_BLOCKS)
    if n_blocks < examples.n_partitions:
        partitioned_df = chunks_df.withColumn(
            "task", F.spark_partition_id() % n_blocks
        ).repartitionById(n_blocks, "task")
        chunks_df = partitioned_df.sortWithinPartitions("block")
    elif examples.n_rows > examples.n_partitions * BLOCK_ROWS:
        chunks_df = chunks_df.repartition(n_blocks, "block").sortWithinPartitions(
            "block"
        )
    else:
        return checkpoint(
            map_to_buffers(rows_df, partial(_encode_and_merge, layout), _BLOCK_SCHEMA)
        )
    return checkpoint(map_to_buffers(chunks_df, _merge_block_chunks, _BLOCK_SCHEMA))


class _Block:
    """The encoded rows of one partition, with indexes shared by all trees."""

    def __init__(self, rules: TreeParams, record: dict):
        layout = rules.layout
        self.seed = rules.seed
        self.number = record["block"]
        self.codes = layout.read_codes(record["codes"])
        self.labels = np.frombuffer(record["labels"], layout.label_type)
        self.sieve, self.rows = BitsetRouter(layout, self.codes), np.arange(
            len(self.labels)
        )
        self.postings = InvertedIndex(layout, self.sieve.columns)
        poisson_cdf = np.cumsum([exp(-1) / factorial(count) for count in range(12)])
        self._poisson = np.searchsorted(
            poisson_cdf, (np.arange(1 << 16) + 0.5) / (1 << 16)
        ).astype(np.uint8)

    def weights(self, tree: int) -> np.ndarray:
        """Return each row's Poisson bootstrap weight for the given tree."""
        n_rows = len(self.labels)
        bit_generator = np.random.PCG64([self.seed, tree, self.number])
        weights = self._poisson.take(
            bit_generator.random_raw(ceil(n_rows / 4)).view(np.uint16)[:n_rows]
        )
        # A tree needs at least one row, so use all rows if a tiny block yields an empty sample.
        return weights if weights.any() else weights + 1

    def bag(self, tree: int, links: np.ndarray, open_nodes: np.ndarray) -> ColumnBag:
        """Return the rows of the tree's bootstrap sample that fall in its open nodes."""
        weights = self.weights(tree)
        rows = np.flatnonzero(weights > 0)
        row_arrays = (
            self.sieve.leaves(links, rows),
            self.labels.take(rows),
            weights.take(rows).astype(np.float64),
        )
        return ColumnBag(self.sieve.columns, rows, *row_arrays).within(
            open_nodes, links.shape[1]
        )

    def whole(self, tree: int, links: np.ndarray, open_nodes: np.ndarray) -> ColumnBag:
        """Return all rows with their bootstrap weights, mapping rows outside the open nodes to a sentinel node."""
        node_index_map = build_node_index_map(open_nodes, links.shape[1]).astype(
            np.min_scalar_type(len(open_nodes))
        )
        nodes = node_index_map.take(self.sieve.leaves(links))
        return ColumnBag(
            self.sieve.columns, self.rows, nodes, self.labels, self.weights(tree)
        )


def _compute_block_histograms(
    rules: TreeParams,
    links: dict,
    growing: dict,
    batches: Iterator[pa.RecordBatch],
    with_totals: bool = True,
) -> Iterator[tuple]:
    layout, (open_nodes, keys) = rules.layout, zip(*growing.values())
    features_by_tree = np.split(
        sample_node_features(rules, np.concatenate(keys)),
        np.cumsum(list(map(len, keys)))[:-1],
        axis=1,
    )
    for block in map(partial(_Block, rules), iter_records(batches)):
        for tree, nodes, sampled_features in zip(
            growing, open_nodes, features_by_tree, strict=True
        ):
            if 0 < sampled_features.size <= LISTED_SHARE * sum(layout.slots):
                bag = block.whole(tree, links[tree], nodes)
                histograms = build_indexed_histograms(
                    block.postings, bag, sampled_features
                )
            else:
                bag = block.bag(tree, links[tree], nodes)
                histograms = build_sampled_histograms(layout, bag, sampled_features)
            totals = (
                sum_by_key(layout, bag.nodes, len(nodes) + 1, bag.labels, bag.weights)[
                    :, :-1
                ]
                if with_totals
                else None
            )
            yield tree, block.number, *histograms, totals


def _select_splits(
    rules: TreeParams, known_totals: dict, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Merge each tree's per-block histograms and select its best splits."""
    n_stats = rules.layout.n_classes or 2
    for tree, histograms in groupby(iter_records(batches), itemgetter("tree")):
        cells, sums, totals = (
            np.empty(0, np.int64),
            np.empty((n_stats, 0)),
            known_totals.get(tree, 0),
        )
        for histogram in histograms:
            cells, inverse = np.unique(
                np.append(cells, np.frombuffer(histogram["cells"], np.int64)),
                return_inverse=True,
            )
            stacked_sums = np.hstack(
                [sums, np.frombuffer(histogram["sums"]).reshape(n_stats, -1)]
            )
            sums = np.array(
                [np.bincount(inverse, stat, len(cells)) for stat in stacked_sums],
                np.float64,
            )
            if tree not in known_totals:
                totals = totals + np.frombuffer(histogram["totals"]).reshape(
                    n_stats, -1
                )
        *splits, second_child_sums = find_best_splits(rules, cells, sums, totals)
        yield tree, totals, np.array(splits, np.int64), second_child_sums


def _is_large_node(
    rules: TreeParams, counts: np.ndarray | int, depths: np.ndarray | int
) -> np.ndarray:
    return counts > np.minimum(
        SUBTREE_ROWS, LEAF_ROWS * 2.0 ** (rules.max_depth - depths)
    )


def _bundle_open_leaves(
    layout: FeatureLayout, builder: Sapling, open_leaves: list[int]
) -> _TopTree:
    """Group consecutive open leaves into bundles of fewer than 2 * SUBTREE_ROWS rows."""
    counts = layout.count(builder.sums)[open_leaves]
    bundle_ids = (np.cumsum(counts) - counts) // SUBTREE_ROWS
    bundle, root = np.full((2, len(builder.keys)), -1, np.int32)
    bundle[open_leaves], root[open_leaves] = bundle_ids, np.arange(
        len(open_leaves)
    ) - np.searchsorted(bundle_ids, bundle_ids)
    return _TopTree(builder, bundle, root)


def _get_tree_params(
    tree: int, rules: TreeParams, cuts: Sequence[SubforestSpec]
) -> TreeParams:
    """Return the tree's parameters, with `max_depth` taken from the deepest subforest that includes it."""
    return rules._replace(
        max_depth=max(spec.depth for spec in cuts if tree < spec.trees)
    )


def _grow_top_levels(
    blocks: DataFrame, rules: TreeParams, n_rows: int, cuts: Sequence[SubforestSpec]
) -> list[_TopTree]:
    """Split the large nodes of all trees, with one pass over the rows per level."""
    n_trees = max(spec.trees for spec in cuts)
    layout = rules.layout
    n_stats = rules.layout.n_classes or 2
    root = np.zeros(1, np.intp)
    keys = [
        np.random.SeedSequence([rules.seed, tree]).generate_state(1, np.uint64)
        for tree in range(n_trees)
    ]
    builders = [Sapling.of_roots(key, root, np.zeros((n_stats, 1))) for key in keys]
    growing = {
        tree: root
        for tree in range(n_trees)
        if _is_large_node(_get_tree_params(tree, rules, cuts), n_rows, 0)
    }
    subtree_roots = [[] if tree in growing else [0] for tree in range(n_trees)]
    known_totals = {}
    while growing:
        links = {tree: builders[tree].links for tree in growing}
        frontier = {
            tree: (nodes, builders[tree].keys[nodes]) for tree, nodes in growing.items()
        }
        histograms_df = map_to_buffers(
            blocks,
            partial(
                _compute_block_histograms,
                rules,
                links,
                frontier,
                with_totals=not known_totals,
            ),
            _HISTOGRAM_SCHEMA,
        )
        n_tasks = min(len(growing), get_task_count(blocks.sparkSession, n_rows))
        by_tree_df = histograms_df.repartition(n_tasks, "tree").sortWithinPartitions(
            "tree", "block"
        )
        for tree, totals, splits, second_child_sums in map_to_buffers(
            by_tree_df, partial(_select_splits, rules, known_totals), _SPLIT_SCHEMA
        ).collect():
            builder, nodes, tree_params = (
                builders[tree],
                growing.pop(tree),
                _get_tree_params(tree, rules, cuts),
            )
            builder.sums[:, nodes] = np.frombuffer(totals).reshape(n_stats, -1)
            if tree_params.max_depth == 0:
                continue
            parents, columns, codes = np.frombuffer(splits, np.int64).reshape(3, -1)
            children = builder.split(
                nodes[parents],
                columns,
                codes,
                np.frombuffer(second_child_sums).reshape(n_stats, -1),
            )
            children = builder.splittable(tree_params, children)
            is_large = _is_large_node(
                tree_params,
                layout.count(builder.sums)[children],
                builder.depths[children],
            )
            subtree_roots[tree] += children[~is_large].tolist()
            if is_large.any():
                growing[tree] = children[is_large]
        # Reuse the children's exact class counts from the split. Reusing regression sums would accumulate rounding errors.
        if layout.n_classes:
            known_totals = {
                tree: builders[tree].sums.take(nodes, axis=1)
                for tree, nodes in growing.items()
            }
    return [
        _bundle_open_leaves(layout, builder, open_leaves)
        for builder, open_leaves in zip(builders, subtree_roots, strict=True)
    ]


def _compress_columns(*columns: np.ndarray) -> bytes:
    """Byte-shuffle and compress the columns. Bytes at the same offset are similar across rows and often zero."""
    byte_planes = [
        column.reshape(len(column), -1).view(np.uint8).T.ravel() for column in columns
    ]
    return pa.compress(np.concatenate(byte_planes), "zstd", asbytes=True)


def _decompress_columns(layout: FeatureLayout, chunks: Iterator[dict]) -> ColumnBag:
    """Decompress chunks of feature codes, root indices, labels and weights into a single `ColumnBag`."""
    dtypes = layout.code_type, np.dtype(np.int32), layout.label_type, np.dtype(np.uint8)
    *offsets, row_bytes = np.cumsum(
        [
            len(layout.sizes) * dtypes[0].itemsize,
            *(dtype.itemsize for dtype in dtypes[1:]),
        ]
    )
    buffers = [
        pa.decompress(chunk["planes"], row_bytes * chunk["n_rows"], "zstd")
        for chunk in chunks
    ]
    byte_planes = np.hstack(
        [np.frombuffer(buffer, np.uint8).reshape(row_bytes, -1) for buffer in buffers]
    )
    codes, (roots,), (labels,), (weights,) = (
        np.stack(
            [field_planes[byte :: dtype.itemsize] for byte in range(dtype.itemsize)],
            axis=2,
        ).view(dtype)[:, :, 0]
        for field_planes, dtype in zip(
            np.split(byte_planes, offsets), dtypes, strict=True
        )
    )
    return ColumnBag(
        codes, np.arange(len(roots)), roots, labels, weights.astype(np.float64)
    )


def _pieces(
    rules: TreeParams, tops: dict[int, _TopTree], batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    for block in map(partial(_Block, rules), iter_records(batches)):
        for tree, top in tops.items():
            weights = block.weights(tree)
            sampled_rows = np.flatnonzero(weights > 0)
            leaves = block.sieve.leaves(top.sapling.links, sampled_rows)
            for bundle, indices in group_by_bundle(top.bundle.take(leaves)):
                rows = sampled_rows.take(indices)
                roots = top.root.take(leaves.take(indices))
                compressed = _compress_columns(
                    block.codes.take(rows, axis=0),
                    roots,
                    block.labels.take(rows),
                    weights.take(rows),
                )
                yield tree, bundle, block.number, len(rows), compressed


def _grow_subtrees(
    rules: TreeParams,
    tops: dict[int, _TopTree],
    cuts: Sequence[SubforestSpec],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple]:
    layout = rules.layout
    for (tree, bundle), chunks in groupby(
        iter_records(batches), itemgetter("tree", "bundle")
    ):
        bag = _decompress_columns(layout, chunks)
        top = tops[tree]
        subtree_roots = np.flatnonzero(top.bundle == bundle)
        totals = sum_by_key(
            layout, bag.nodes, len(subtree_roots), bag.labels, bag.weights
        )
        builder = Sapling.of_roots(
            top.sapling.keys[subtree_roots], top.sapling.depths[subtree_roots], totals
        )
        builder.finish(_get_tree_params(tree, rules, cuts), bag)
        for spec_index, spec in enumerate(cuts):
            if tree < spec.trees:
                (links, values), _ = builder.cut_back(
                    layout, spec.min_split, spec.depth
                )
                sizes = np.count_nonzero(links[2]), links.nbytes + values.nbytes
                yield tree, bundle, compress_array(links), compress_array(
                    values
                ), True, spec_index, *sizes


def _build_tree_top(
    layout: FeatureLayout, top: _TopTree, spec: SubforestSpec
) -> TreeTop:
    (links, values), retained_nodes = top.sapling.cut_back(
        layout, spec.min_split, spec.depth
    )
    values[top.bundle[retained_nodes] >= 0] = 0
    return TreeTop(links, values, top.bundle[retained_nodes], top.root[retained_nodes])


def fit_forests(
    examples: TrainingExamples,
    rules: TreeParams,
    max_tree_batches: int,
    cuts: Sequence[SubforestSpec],
) -> list[StoredForest]:
    """Train the trees once and return a pruned forest for each spec in `cuts`.

    A node's split depends only on its tree and its position in it, so each forest is identical to one trained separately.
    """
    spark = examples.frame.sparkSession
    layout = rules.layout
    n_trees = max(spec.trees for spec in cuts)
    blocks = _build_blocks(examples, layout)
    path = new_scratch_path(spark, "subtrees")
    tops = _grow_top_levels(blocks, rules, examples.n_rows, cuts)
    unfinished = [(tree, top) for tree, top in enumerate(tops) if top.bundle.max() >= 0]
    n_tree_batches = min(
        max_tree_batches, n_trees, ceil(examples.n_rows * n_trees / VISITS_PER_GROVE)
    )
    for batch_index in range(n_tree_batches):
        tree_batch = dict(unfinished[batch_index::n_tree_batches])
        chunks_df = map_to_buffers(
            blocks, partial(_pieces, rules, tree_batch), _BUNDLE_CHUNK_SCHEMA
        )
        partitioned_df = chunks_df.repartition(
            get_task_count(spark, examples.n_rows * len(tree_batch)), "tree", "bundle"
        )
        bundles_df = partitioned_df.sortWithinPartitions("tree", "bundle", "block")
        subtrees_df = map_to_buffers(
            bundles_df,
            partial(_grow_subtrees, rules, tree_batch, cuts),
            _FITTED_SUBTREE_SCHEMA,
        )
        subtrees_df.write.options(**BUNDLE_WRITE_OPTIONS).parquet(
            path, mode="append", partitionBy="cut" if len(cuts) > 1 else None
        )

    fitted_df = spark.read.schema(_FITTED_SUBTREE_SCHEMA).parquet(path)
    sizes = {
        spec_index: totals
        for spec_index, *totals in fitted_df.groupBy("cut")
        .sum("n_splits", "n_bytes")
        .collect()
    }

    def build_forest(spec_index: int, spec: SubforestSpec) -> StoredForest:
        pruned_tops, (n_splits, n_bytes) = [
            _build_tree_top(layout, top, spec) for top in tops[: spec.trees]
        ], sizes.get(spec_index, (0, 0))
        n_splits += sum(
            int(np.count_nonzero(pruned_top.links[2])) for pruned_top in pruned_tops
        )
        subforest_df = fitted_df.filter(F.col("cut") == spec_index).drop(
            "cut", "n_splits", "n_bytes"
        )
        return StoredForest(layout, pruned_tops, subforest_df, n_splits, n_bytes)

    return [build_forest(spec_index, spec) for spec_index, spec in enumerate(cuts)]
