"""NumPy routines that compare successive batches with the cumulative history within one range of a numeric field."""

import numpy as np
import pyarrow as pa

_RANGE_STATS_SCHEMA = pa.schema(
    {
        "field_name": pa.string(),
        "batch_no": pa.int64(),
        "ks": pa.float64(),
        "area": pa.float64(),
    }
)


class _FenwickTree:
    """A Fenwick tree of exclusive prefix counts and sums over the sorted `points`."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.tree = np.zeros((len(points), 2))

    def add(self, indices: np.ndarray, counts: np.ndarray) -> None:
        nodes = indices + 1
        deltas = np.column_stack((counts, counts * self.points[indices]))
        while len(nodes):
            np.add.at(self.tree, nodes, deltas)
            nodes = nodes + (nodes & -nodes)
            nodes, deltas = (
                nodes[nodes < len(self.tree)],
                deltas[nodes < len(self.tree)],
            )

    def before(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        totals = np.zeros((*indices.shape, 2))
        while indices.any():
            totals = totals + self.tree[indices]
            indices = indices & (indices - 1)
        return totals[..., 0], totals[..., 1]

    def reaching(self, counts: np.ndarray) -> np.ndarray:
        """For each of `counts`, return the index of the first point whose cumulative count is at least that value."""
        indices = np.zeros(len(counts), np.int64)
        for bit in reversed(range(len(self.tree).bit_length())):
            nodes = indices + (1 << bit)
            node_counts = self.tree[np.minimum(nodes, len(self.tree) - 1), 0]
            below_target = (nodes < len(self.tree)) & (node_counts < counts)
            indices = np.where(below_target, nodes, indices)
            counts = counts - below_target * node_counts
        return indices

    def compare(
        self, step_indices: np.ndarray, batch_cdf: np.ndarray, below: int, size: int
    ) -> tuple[float, float]:
        """Return the KS statistic and the area between this CDF and a batch CDF that steps up at `step_indices`.

        The batch CDF is constant between consecutive steps, so this CDF crosses it at most once per interval.
        """
        starts, ends = np.append(0, step_indices), np.append(
            step_indices, len(self.points) - 1
        )
        starts, ends, batch_cdf = (
            column[starts < ends] for column in (starts, ends, batch_cdf)
        )
        eval_indices = np.stack(
            (
                starts,
                np.clip(self.reaching(batch_cdf * size - below), starts, ends),
                ends,
                starts + 1,
            )
        )
        counts, sums = self.before(eval_indices)
        cdf_diffs = (below + counts) / size - batch_cdf
        x = self.points[eval_indices]
        # Signed area on each side of the crossing: initial CDF difference times width, plus the rows in between.
        areas = (
            cdf_diffs[:2] * (x[1:3] - x[:2])
            + ((counts[1:3] - counts[:2]) * x[1:3] - (sums[1:3] - sums[:2])) / size
        )
        max_diffs = np.abs(cdf_diffs[2:]).max(axis=0)
        return max_diffs.max(), np.abs(areas[:, max_diffs > 0]).sum()


def replay_range(rows: pa.Table) -> pa.Table:
    """Compute one range's contribution to each batch's drift statistics.

    Rows with a non-null `number` are the range's value counts. The other rows hold per-batch metadata: the history
    size `m`, the batch size `n`, the batch's counts below the range, and the `end` at which the next range begins.
    """
    value_counts = rows.filter(rows["number"].is_valid()).sort_by(
        [("batch_no", "ascending"), ("number", "ascending")]
    )
    batch_no, n_current, n_kept = (
        value_counts[name].to_numpy() for name in ("batch_no", "n_current", "n_kept")
    )
    values, indices = np.unique(value_counts["number"].to_numpy(), return_inverse=True)
    batches = rows.filter(rows["number"].is_null()).sort_by("batch_no").to_pylist()
    end = values[-1] if batches[0]["end"] is None else batches[0]["end"]

    history = _FenwickTree(np.append(values, end) - values[len(values) // 2])
    n_below = 0
    results = []
    for batch in batches:
        batch_slice = slice(
            *np.searchsorted(batch_no, [batch["batch_no"], batch["batch_no"] + 1])
        )
        if batch["m"] and batch["n"]:
            batch_cdf = (
                np.cumsum(np.append(batch["n_current"], n_current[batch_slice]))
                / batch["n"]
            )
            ks, area = history.compare(
                indices[batch_slice], batch_cdf, n_below, batch["m"]
            )
            results.append({**batch, "ks": ks, "area": area})
        history.add(indices[batch_slice], n_kept[batch_slice])
        n_below += batch["n_kept"]
    return pa.Table.from_pylist(results, _RANGE_STATS_SCHEMA)
