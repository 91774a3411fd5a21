"""Task-level random forest routines: feature binning, node histograms, split selection and tree traversal."""

import sys
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Key spaces up to this size use a lookup table. Larger ones fall back to sorting.
TABLE_KEYS = 1 << 23
# Columns with up to this many codes share the same histogram shape.
NARROW_CODES = 32
# BitsetRouter limits: the minimum non-zero 64-bit words needed to split a node, and the predicate cache size in bytes.
SIEVED_WORDS = 512
SIEVE_BYTES = 48 * 1024 * 1024


class FeatureLayout(NamedTuple):
    """Bin `edges` per numeric column, one-hot `slots` per categorical column, and the class count (0 for regression).

    Each row has one code per column, regardless of the slot count: a bin index or a 1-based slot index.
    """

    edges: list[list[float]]
    slots: list[int]
    n_classes: int

    @property
    def sizes(self) -> list[int]:
        return [count + 1 for count in (*map(len, self.edges), *self.slots)]

    @property
    def starts(self) -> np.ndarray:
        """The index of each column's first feature, followed by the total feature count."""
        return np.cumsum([0, *[1] * len(self.edges), *self.slots])

    @property
    def code_type(self) -> np.dtype:
        return np.min_scalar_type(max(self.sizes))

    @property
    def label_type(self) -> np.dtype:
        return (
            np.min_scalar_type(self.n_classes)
            if self.n_classes
            else np.dtype(np.float64)
        )

    @property
    def value_type(self) -> type:
        return np.float32 if self.n_classes else np.float64

    @property
    def n_outputs(self) -> int:
        return self.n_classes or 1

    def read_codes(self, buffer: bytes) -> np.ndarray:
        return np.frombuffer(buffer, self.code_type).reshape(-1, len(self.sizes))

    def read_values(self, buffer: bytes) -> np.ndarray:
        return np.frombuffer(buffer, self.value_type).reshape(-1, self.n_outputs)

    def count(self, sums: np.ndarray) -> np.ndarray:
        """Return weighted sample counts from the label statistics in `sums`.

        `sums` has one row per class for classification, or a row of label sums and a row of counts for regression.
        """
        return sums.sum(axis=0) if self.n_classes else sums[1]


class TreeParams(NamedTuple):
    """Tree training parameters. `choices` is the number of candidate features sampled per node."""

    layout: FeatureLayout
    choices: int
    max_depth: int
    min_leaf: int
    seed: int


class Bag(NamedTuple):
    """A bootstrap sample: each row's offset into the flat `codes`, node, label and weight (times sampled)."""

    codes: np.ndarray
    starts: np.ndarray
    nodes: np.ndarray
    labels: np.ndarray
    weights: np.ndarray

    def take(self, rows: np.ndarray) -> "Bag":
        return type(self)(self.codes, *(array.take(rows) for array in self[1:]))

    def within(self, active_nodes: np.ndarray, n_nodes: int) -> "Bag":
        """Filter to the rows in `active_nodes` and reindex those nodes.

        If few rows would be dropped, keep them in a trailing inactive node instead.
        """
        bag = self._replace(
            nodes=build_node_index_map(active_nodes, n_nodes).take(self.nodes)
        )
        is_active = bag.nodes < len(active_nodes)
        return (
            bag
            if 8 * np.count_nonzero(is_active) > 7 * len(is_active)
            else bag.take(np.flatnonzero(is_active))
        )

    def codes_in(self, columns: np.ndarray) -> np.ndarray:
        """Return each row's code from the column assigned to its node in `columns`."""
        if (columns == columns[0]).all():
            return self.codes[columns[0] :].take(self.starts)
        offsets = columns.take(self.nodes)
        offsets += self.starts
        return self.codes.take(offsets)


class ColumnBag(Bag):
    """A `Bag` with column-major `codes`, so each pass loads only the columns it reads."""

    def codes_in(self, columns: np.ndarray) -> np.ndarray:
        if (columns == columns[0]).all():
            return self.codes[columns[0]].take(self.starts)
        offsets = (columns * self.codes.shape[1]).take(self.nodes)
        offsets += self.starts
        return self.codes.take(offsets)


def build_node_index_map(active_nodes: np.ndarray, n_nodes: int) -> np.ndarray:
    """Map each node to its index in `active_nodes`. All other nodes map to `len(active_nodes)`."""
    index_map = np.full(n_nodes, len(active_nodes))
    index_map[active_nodes] = np.arange(len(active_nodes))
    return index_map


class Nodes(NamedTuple):
    """Array representation of a tree.

    `links` holds each node's split column, split code and left child (0 for a leaf). `values` holds the leaf
    predictions. A row goes to the right child if its bin is at least the split code, or if its slot equals it.
    """

    links: np.ndarray
    values: np.ndarray


def unpack_vectors(
    vectors: pa.StructArray, n_numeric: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack dense or sparse feature vectors.

    Return a matrix of the leading numeric features, and the row and feature indices of non-zero one-hot entries.
    """
    lengths = vectors.field("values").value_lengths().to_numpy()
    values = vectors.field("values").flatten().to_numpy()
    rows = np.repeat(np.arange(len(vectors)), lengths)
    features = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    features[np.repeat(vectors.field("type").to_numpy() == 0, lengths)] = (
        vectors.field("indices").flatten().to_numpy()
    )
    numeric_values = np.zeros((len(vectors), n_numeric))
    is_numeric = features < n_numeric
    numeric_values[rows[is_numeric], features[is_numeric]] = values[is_numeric]
    is_active_slot = ~is_numeric & (values != 0)
    return numeric_values, rows[is_active_slot], features[is_active_slot]


def encode(layout: FeatureLayout, vectors: pa.StructArray) -> np.ndarray:
    """Encode feature vectors as a matrix with one bin or slot code per row and column."""
    numeric_values, rows, features = unpack_vectors(vectors, len(layout.edges))
    codes = np.zeros((len(vectors), len(layout.sizes)), layout.code_type)
    offsets = layout.starts
    for column, edges in enumerate(layout.edges):
        codes[:, column] = np.searchsorted(edges, numeric_values[:, column])
    columns = np.searchsorted(offsets, features, "right") - 1
    codes[rows, columns] = features - offsets[columns] + 1
    return codes


def _build_split_conditions(
    layout: FeatureLayout, links: np.ndarray, code_type: np.dtype
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's split column, and the lower bound and span of the codes routed to its right child.

    No code matches at a leaf. Codes are unsigned, so subtracting the lower bound from a smaller code wraps around
    to a value greater than the span.
    """
    max_code = np.iinfo(code_type).max
    column = links[0].astype(np.intp)
    low = np.where(links[2] > 0, links[1], max_code).astype(code_type)
    return (
        column,
        low,
        np.where(column < len(layout.edges), max_code - low, 0).astype(code_type),
    )


def descend(
    layout: FeatureLayout,
    links: np.ndarray,
    codes: np.ndarray,
    offsets: np.ndarray,
    nodes: np.ndarray,
) -> np.ndarray:
    """Return the leaf each row reaches from its current node.

    Leaves loop back to themselves, so finished rows only need to be filtered out periodically.
    """
    is_internal, (column, low, span) = links[2] > 0, _build_split_conditions(
        layout, links, codes.dtype
    )
    child = np.where(is_internal, links[2], np.arange(len(is_internal)))
    leaves = nodes.astype(np.intp)
    rows = np.flatnonzero(is_internal.take(leaves))
    nodes = leaves.take(rows)
    offsets = offsets.take(rows)
    while len(rows):
        for _ in range(3):
            nodes = child.take(nodes) + (
                codes.take(offsets + column.take(nodes)) - low.take(nodes)
                <= span.take(nodes)
            )
        active = is_internal.take(nodes)
        if 4 * np.count_nonzero(active) <= 3 * len(rows):
            leaves[rows], active = nodes, np.flatnonzero(active)
            rows = rows.take(active)
            nodes = nodes.take(active)
            offsets = offsets.take(active)
    return leaves


class BitsetRouter:
    """Route one block of encoded rows through multiple trees.

    Large nodes store their rows as a bitset, so a split processes 64 rows at a time. Split predicate results
    are cached and reused across trees. Smaller nodes fall back to per-row traversal with `descend`.
    """

    def __init__(self, layout: FeatureLayout, codes: np.ndarray):
        self.layout, self.codes = layout, codes
        self.columns = np.ascontiguousarray(codes.T)
        self._answers = {}
        self._everyone = self._packed(np.ones(len(codes), bool))

    @staticmethod
    def _packed(mask: np.ndarray) -> np.ndarray:
        bits = np.packbits(mask)
        return np.append(bits, np.zeros(-len(bits) % 8, np.uint8)).view(np.uint64)

    def _passing(self, column: int, code: int) -> np.ndarray:
        if (bits := self._answers.get((column, code))) is None:
            column_codes = self.columns[column]
            bits = self._packed(
                column_codes >= code
                if column < len(self.layout.edges)
                else column_codes == code
            )
            if len(self._answers) * bits.nbytes < SIEVE_BYTES:
                self._answers[column, code] = bits
        return bits

    def _sift(self, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the frontier nodes where bitset traversal stops, and each row's index into that frontier.

        The indices are accumulated as bit planes, with one bitset per binary digit.
        """
        min_words = max(SIEVED_WORDS, len(self._everyone) // 8)
        frontier = []
        bit_planes = []
        stack = [(0, self._everyone, 0)]
        while stack:
            node, row_bits, prev_index = stack.pop()
            if len(frontier) >> len(bit_planes):
                bit_planes.append(np.zeros_like(row_bits))
            changed_bits = prev_index ^ len(frontier)
            for bit in range(changed_bits.bit_length()):
                if changed_bits >> bit & 1:
                    bit_planes[bit] ^= row_bits
            while (child := links.item(2, node)) and np.count_nonzero(
                row_bits
            ) >= min_words:
                right_bits = row_bits & self._passing(
                    links.item(0, node), links.item(1, node)
                )
                stack.append((child + 1, right_bits, len(frontier)))
                node, row_bits = child, row_bits ^ right_bits
            frontier.append(node)
        indices = np.zeros(len(self.codes), np.min_scalar_type(len(frontier)))
        for bits in reversed(bit_planes):
            indices += indices
            indices += np.unpackbits(bits.view(np.uint8), count=len(indices))
        return np.array(frontier), indices

    def leaves(self, links: np.ndarray, rows: np.ndarray | None = None) -> np.ndarray:
        """Return the leaf each of `rows` reaches from the root. Defaults to all rows in the block."""
        frontier, indices = self._sift(links)
        nodes = frontier.take(indices if rows is None else indices.take(rows))
        if not links[2].take(frontier).any():
            return nodes
        width = self.codes.shape[1]
        offsets = np.arange(0, self.codes.size, width) if rows is None else rows * width
        return descend(self.layout, links, self.codes.ravel(), offsets, nodes)


def _splitmix64(keys: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Compute the SplitMix64 hash of every (salt, key) pair."""
    hashes = keys + salts.astype(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes = (hashes ^ (hashes >> shift)) * np.uint64(multiplier)
    return hashes ^ (hashes >> 31)


def _draw(keys: np.ndarray, width: int, choices: int) -> np.ndarray:
    """Sample each node's features without replacement using Floyd's algorithm, seeded only by the node's key."""
    upper_bounds = np.arange(width - choices, width)
    sampled = (
        (_splitmix64(keys, upper_bounds + 3) >> 32).astype(np.int64)
        * (upper_bounds[:, None] + 1)
    ) >> 32
    for i in range(1, choices):
        sampled[i, (sampled[:i] == sampled[i]).any(axis=0)] = upper_bounds[i]
    return sampled


def sum_by_key(
    layout: FeatureLayout,
    keys: np.ndarray,
    n_keys: int,
    labels: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Aggregate weighted label statistics by key."""
    if layout.n_classes:
        cells = np.multiply(labels, n_keys, dtype=np.intp) + keys
        return np.bincount(cells, weights, layout.n_classes * n_keys).reshape(
            layout.n_classes, n_keys
        )
    return np.stack(
        [
            np.bincount(keys, labels * weights, n_keys),
            np.bincount(keys, weights, n_keys),
        ]
    )


def _sum_by_present_key(
    layout: FeatureLayout,
    keys: np.ndarray,
    n_keys: int,
    labels: np.ndarray,
    weights: np.ndarray,
) -> tuple:
    """Return the sorted distinct keys and their label statistics."""
    if n_keys <= min(TABLE_KEYS, 256 * len(keys)):
        seen = np.zeros(n_keys, bool)
        index_map = np.empty(n_keys, np.int32)
        seen[keys] = True
        unique_keys = np.flatnonzero(seen)
        index_map[unique_keys] = np.arange(len(unique_keys))
        inverse = index_map.take(keys)
    else:
        unique_keys, inverse = np.unique(keys, return_inverse=True)
    return unique_keys, sum_by_key(layout, inverse, len(unique_keys), labels, weights)


def _isin(keys: np.ndarray, filter_keys: np.ndarray, n_keys: int) -> np.ndarray:
    if n_keys > TABLE_KEYS:
        return np.isin(keys, filter_keys)
    lookup = np.zeros(n_keys, bool)
    lookup[filter_keys] = True
    return lookup.take(keys)


class _HistogramBuilder:
    """Aggregate a bag's rows by node and code, one column at a time, caching intermediates shared across columns."""

    def __init__(self, layout: FeatureLayout, bag: Bag, n_nodes: int):
        self.layout = layout
        self.bag = bag
        self.n_nodes = n_nodes
        self._bases = {}

    @cached_property
    def _pairs(self) -> np.ndarray:
        """Each row's weighted label and weight packed into a complex number, so one pass sums both."""
        pairs = np.empty(len(self.bag.weights), np.complex128)
        pairs.real, pairs.imag = self.bag.labels * self.bag.weights, self.bag.weights
        return pairs

    def _keys(self, codes: np.ndarray, size: int, by_class: bool = False) -> np.ndarray:
        if (size, by_class) not in self._bases:
            self._bases[size, by_class] = self.bag.nodes * size
            if by_class:
                self._bases[size, by_class] += np.multiply(
                    self.bag.labels, self.n_nodes * size, dtype=np.intp
                )
        return self._bases[size, by_class] + codes

    def _every_cell(self, codes: np.ndarray, size: int) -> np.ndarray:
        n_keys = self.n_nodes * size
        n_classes = self.layout.n_classes
        sums = (
            np.zeros(n_classes * n_keys)
            if n_classes
            else np.zeros(n_keys, np.complex128)
        )
        np.add.at(
            sums,
            self._keys(codes, size, n_classes > 0),
            self.bag.weights if n_classes else self._pairs,
        )
        return (
            sums.reshape(n_classes, n_keys)
            if n_classes
            else np.stack([sums.real, sums.imag])
        )

    def of(
        self, codes: np.ndarray, size: int, filter_keys: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the observed keys (`node * size + code`) and their statistics, limited to `filter_keys` if given."""
        layout = self.layout
        bag = self.bag
        n_keys = self.n_nodes * size
        if n_keys * (layout.n_classes or 4) <= 4 * len(codes) and (
            filter_keys is None or size == NARROW_CODES
        ):
            sums = self._every_cell(codes, size)
            present_keys = np.flatnonzero(layout.count(sums) > 0)
            present_keys = (
                present_keys
                if filter_keys is None
                else present_keys[_isin(present_keys, filter_keys, n_keys)]
            )
            return present_keys, sums.take(present_keys, axis=1)
        keys = self._keys(codes, size)
        rows = (
            slice(None)
            if filter_keys is None
            else np.flatnonzero(_isin(keys, filter_keys, n_keys))
        )
        return _sum_by_present_key(
            layout, keys[rows], n_keys, bag.labels[rows], bag.weights[rows]
        )


class InvertedIndex:
    """Index a block's rows by one-hot slot, avoiding a full scan when a few nodes sample rare slots."""

    def __init__(self, layout: FeatureLayout, columns: np.ndarray):
        self.layout = layout
        self._texts = columns[len(layout.edges) :]

    @cached_property
    def counts(self) -> np.ndarray:
        """The posting list length for each feature, or 0 for numeric features."""
        counts = [
            np.bincount(codes, minlength=n + 1)[1:]
            for codes, n in zip(self._texts, self.layout.slots)
        ]
        return np.concatenate([np.zeros(len(self.layout.edges), np.intp), *counts])

    @cached_property
    def _lists(self) -> tuple[np.ndarray, np.ndarray]:
        postings = [
            np.argsort(codes, kind="stable")[np.sum(codes == 0) :].astype(np.int32)
            for codes in self._texts
        ]
        return np.concatenate(postings), np.cumsum(self.counts)

    def rows_of(self, features: np.ndarray) -> np.ndarray:
        """Return the row indices for each of `features`, concatenated in order."""
        rows, ends = self._lists
        spans = zip(
            ends.take(features).tolist(),
            self.counts.take(features).tolist(),
            strict=True,
        )
        return np.concatenate(
            [rows[:0], *(rows[end - count : end] for end, count in spans)],
            dtype=np.intp,
        )


def _schedule_column_passes(column_mask: np.ndarray, first_column: int) -> np.ndarray:
    """Return a schedule whose n-th row holds each node's n-th column, or -1 if none. The inactive node comes last."""
    columns, nodes = np.nonzero(column_mask)
    schedule = np.full((column_mask.sum(axis=0).max(), column_mask.shape[1] + 1), -1)
    schedule[np.cumsum(column_mask, axis=0)[columns, nodes] - 1, nodes] = (
        first_column + columns
    )
    return schedule


def sample_node_features(rules: TreeParams, node_keys: np.ndarray) -> np.ndarray:
    """Return a matrix of candidate features, one column per node. It has no rows if all features are candidates."""
    width = rules.layout.starts[-1]
    return _draw(node_keys, width, rules.choices if rules.choices < width else 0)


def build_histograms(
    rules: TreeParams, bag: Bag, node_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-empty histogram cells for each node's candidate features, with their label statistics.

    Cells are indexed by column, node and code. Each node reads its own column in each pass over the rows, so the
    number of passes depends only on the columns used per node. Numeric columns precede categorical columns, and
    each node's cells are sorted.
    """
    return build_sampled_histograms(
        rules.layout, bag, sample_node_features(rules, node_keys)
    )


def build_sampled_histograms(
    layout: FeatureLayout, bag: Bag, sampled: np.ndarray, text: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Build histograms as in `build_histograms`, using precomputed `sample_node_features` output.

    Categorical features are skipped if `text` is False.
    """
    n_nodes = sampled.shape[1]
    n_numeric = len(layout.edges)
    is_subsampled = len(sampled) > 0
    offsets = layout.starts
    sizes = np.array(layout.sizes)
    cells = []
    sums = []
    column_mask = np.full((len(sizes), n_nodes), not is_subsampled)
    sampled_columns = np.searchsorted(offsets, sampled, "right") - 1
    column_mask[sampled_columns, np.arange(n_nodes)] = True
    full_builder = _HistogramBuilder(layout, bag, n_nodes + 1)
    for schedule in _schedule_column_passes(
        column_mask[:n_numeric], 0
    ), _schedule_column_passes(column_mask[n_numeric:] & text, n_numeric):
        builder = full_builder
        for columns in schedule:
            is_active, filter_keys = columns >= 0, None
            if not is_active[:-1].all():
                row_mask = is_active.take(builder.bag.nodes)
                if 2 * np.count_nonzero(row_mask) < len(row_mask):
                    builder = _HistogramBuilder(
                        layout, builder.bag.take(np.flatnonzero(row_mask)), n_nodes + 1
                    )
            scan_columns = np.where(is_active, columns, columns.max())
            size = max(NARROW_CODES, int(sizes.take(scan_columns).max()))
            if is_subsampled and scan_columns[0] >= n_numeric:
                sample_indices, nodes = np.nonzero(sampled_columns == columns[:-1])
                filter_keys = (
                    nodes * size
                    + sampled[sample_indices, nodes]
                    - offsets[columns[nodes]]
                    + 1
                )
            keys, key_sums = builder.of(
                builder.bag.codes_in(scan_columns), size, filter_keys
            )
            nodes = keys // size
            active_indices = np.flatnonzero(is_active.take(nodes))
            cells.append(
                (
                    (scan_columns.take(nodes) * n_nodes + nodes) * sizes.max()
                    + keys
                    - nodes * size
                ).take(active_indices)
            )
            sums.append(key_sums.take(active_indices, axis=1))
    return np.concatenate(cells), np.concatenate(sums, axis=1, dtype=np.float64)


def build_indexed_histograms(
    postings: InvertedIndex, bag: ColumnBag, sampled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the same cells as `build_sampled_histograms` using an inverted index, in no guaranteed order.

    `bag` must contain every row in the block, including rows with zero weight.
    """
    layout = postings.layout
    n_nodes = sampled.shape[1]
    offsets = postings.layout.starts
    is_slot = sampled >= len(layout.edges)
    features = sampled[is_slot]
    feature_nodes = np.nonzero(is_slot)[1]
    rows = postings.rows_of(features)
    counts = postings.counts.take(features)
    matches = np.flatnonzero(
        bag.nodes.take(rows) == np.repeat(feature_nodes.astype(bag.nodes.dtype), counts)
    )
    rows = rows.take(matches)
    sample_indices = np.repeat(np.arange(len(features)), counts).take(matches)
    sums = sum_by_key(
        layout,
        sample_indices,
        len(features),
        bag.labels.take(rows),
        bag.weights.take(rows),
    ).astype(np.float64)
    columns = np.searchsorted(offsets, features, "right") - 1
    non_empty = np.flatnonzero(layout.count(sums) > 0)
    cells = (
        (columns * n_nodes + feature_nodes) * max(layout.sizes)
        + features
        - offsets[columns]
        + 1
    )
    cells = cells.take(non_empty)
    sums = sums.take(non_empty, axis=1)
    if is_slot.all():
        return cells, sums
    bag = bag.take(
        np.flatnonzero(
            np.append(~is_slot.all(axis=0), False).take(bag.nodes) & (bag.weights > 0)
        )
    )
    bag = bag._replace(
        nodes=bag.nodes.astype(np.intp), weights=bag.weights.astype(np.float64)
    )
    numeric_cells, numeric_sums = build_sampled_histograms(
        layout, bag, sampled, text=False
    )
    return np.append(numeric_cells, cells), np.hstack([numeric_sums, sums])


def find_best_splits(
    rules: TreeParams, cells: np.ndarray, sums: np.ndarray, totals: np.ndarray
) -> tuple:
    """Return the nodes with positive gain, and the column, code and right-child statistics of each best split.

    Gain is the reduction in squared error, which for classification equals the reduction in Gini impurity.
    Ties are broken in favor of the first split.
    """
    layout = rules.layout
    n_nodes = totals.shape[1]
    stride = max(rules.layout.sizes)
    group_ids = cells // stride
    columns = group_ids // n_nodes
    codes = cells - group_ids * stride
    nodes = group_ids - columns * n_nodes
    n_binned = np.count_nonzero(columns < len(layout.edges))

    # Each (column, node) group sums to the node's totals, so subtracting them resets the cumsum for the next group.
    side_sums = sums.copy()
    group_starts = np.flatnonzero(np.diff(group_ids[:n_binned])) + 1
    side_sums[:, group_starts] -= totals.take(nodes[group_starts - 1], axis=1)
    np.cumsum(side_sums[:, :n_binned], axis=1, out=side_sums[:, :n_binned])
    n_side = layout.count(side_sums)
    n_total = layout.count(totals).take(nodes)
    gains = np.zeros(len(cells))
    for observed, total in zip(side_sums[: layout.n_outputs], totals):
        expected = total.take(nodes) * n_side
        deviation = observed * n_total - expected
        if not layout.n_classes:
            deviation[np.abs(deviation) <= 1e-10 * np.abs(expected)] = 0
        gains += deviation * deviation
    gains *= np.minimum(n_side, n_total - n_side) >= rules.min_leaf
    gains /= np.maximum(n_side * (n_total - n_side), 1)
    gains[n_binned:] *= codes[n_binned:] > 0

    max_gains = np.zeros(n_nodes)
    np.maximum.at(max_gains, nodes, gains)
    candidates = np.flatnonzero((gains == max_gains.take(nodes)) & (gains > 0))
    parents, first_indices = np.unique(nodes[candidates], return_index=True)
    best = candidates[first_indices]
    is_binned = best < n_binned
    best_sums = side_sums.take(best, axis=1)
    return (
        parents,
        columns[best],
        codes[best] + is_binned,
        np.where(is_binned, totals.take(parents, axis=1) - best_sums, best_sums),
    )


@dataclass
class Sapling:
    """Tree nodes under construction. Each node's random key derives from its parent's, wherever it is trained."""

    keys: np.ndarray
    depths: np.ndarray
    sums: np.ndarray
    links: np.ndarray

    @classmethod
    def of_roots(
        cls, keys: np.ndarray, depths: np.ndarray, sums: np.ndarray
    ) -> "Sapling":
        return cls(keys, depths, sums, np.zeros((3, len(keys)), np.int32))

    def splittable(self, rules: TreeParams, nodes: np.ndarray) -> np.ndarray:
        sums = self.sums.take(nodes, axis=1)
        counts = rules.layout.count(sums)
        is_impure = sums.max(axis=0) < counts if rules.layout.n_classes else True
        return nodes[
            is_impure
            & (counts >= 2 * rules.min_leaf)
            & (self.depths[nodes] < rules.max_depth)
        ]

    def split(
        self,
        parents: np.ndarray,
        columns: np.ndarray,
        codes: np.ndarray,
        right_sums: np.ndarray,
    ) -> np.ndarray:
        """Split each parent into two children and return the child indices."""
        children = len(self.keys) + np.arange(2 * len(parents))
        self.links[:, parents] = columns, codes, children[::2]
        sums = np.stack(
            [self.sums.take(parents, axis=1) - right_sums, right_sums], axis=2
        ).reshape(len(right_sums), len(children))
        self.keys = np.append(
            self.keys, _splitmix64(self.keys[parents], np.array([1, 2])).T
        )
        self.depths = np.append(self.depths, np.repeat(self.depths[parents] + 1, 2))
        self.sums = np.hstack([self.sums, sums])
        self.links = np.hstack([self.links, np.zeros((3, len(children)), np.int32)])
        return children

    def finish(self, rules: TreeParams, bag: Bag) -> None:
        """Grow the roots level by level until no splits remain. `bag` must contain all of their rows."""
        frontier = self.splittable(rules, np.arange(len(self.keys)))
        while len(frontier):
            bag = bag.within(frontier, len(self.keys))
            cells, sums = build_histograms(rules, bag, self.keys[frontier])
            parents, *splits = find_best_splits(
                rules, cells, sums, self.sums.take(frontier, axis=1)
            )
            children = self.split(frontier[parents], *splits)
            links = np.hstack(
                [self.links.take(frontier, axis=1), np.zeros((3, 1), np.intp)]
            )
            column, low, span = _build_split_conditions(
                rules.layout, links, bag.codes.dtype
            )
            goes_right = bag.codes_in(column) - low.take(bag.nodes) <= span.take(
                bag.nodes
            )
            # Rows in inactive or unsplit nodes are assigned to node 0, which never re-enters the frontier.
            bag = bag._replace(nodes=links[2].take(bag.nodes) + goes_right)
            frontier = self.splittable(rules, children)

    def cut_back(
        self, layout: FeatureLayout, min_split: int, max_depth: float = np.inf
    ) -> tuple[Nodes, np.ndarray]:
        """Return the pruned tree and a mask of the retained nodes.

        Nodes at `max_depth` or with fewer than `min_split` rows become leaves.
        """
        counts = layout.count(self.sums)
        child = self.links[2]
        is_internal = (child > 0) & (counts >= min_split) & (self.depths < max_depth)
        keep_mask = np.ones(len(child), bool)
        pruned_children = child[(child > 0) & ~is_internal]
        keep_mask[pruned_children] = keep_mask[pruned_children + 1] = False
        links = (
            np.vstack([self.links[:2], (np.cumsum(keep_mask) - 1)[child]]) * is_internal
        )
        values = np.where(
            is_internal, 0, self.sums[: layout.n_outputs] / np.maximum(counts, 1)
        )
        return (
            Nodes(
                links[:, keep_mask].astype(np.int32),
                values.T[keep_mask].astype(layout.value_type),
            ),
            keep_mask,
        )
