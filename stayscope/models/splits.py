"""Candidate split generation and histogram-based split selection for decision trees."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

# A tree is an array of nodes, root first, with each right child stored directly after its sibling.
# "key" is the node's random seed. "cell" is its split cell, or LEAF or OPEN if it is unsplit.
NODE = np.dtype(
    [("cell", "i4"), ("left", "i4"), ("depth", "i1"), ("key", "i8")]
    + [(name, "f8") for name in ("rows", "value", "gain")]
)
LEAF, OPEN = -1, -2
NO_SLOT = -1
# A row's tally is this offset plus its integer target. A single sum over a block then encodes both
# the row count and the target sum exactly, so trees do not depend on row order.
ONE_ROW = 2.0**35
GAIN_TOLERANCE = 1e-14
# Feature slots are sampled in batches that fit in the CPU cache.
DRAWS_PER_BATCH = 2**14


@dataclass(frozen=True)
class Grid:
    """A histogram layout with one cell per numeric bin and one per category.

    A split at a cell sends a row left if its numeric value is at most ``bound`` or its category
    code equals ``bound``. This is equivalent to splitting on the cell's ``slot`` in the feature
    vector, which is never materialized.
    """

    column: np.ndarray
    bound: np.ndarray
    slot: np.ndarray
    ordered: np.ndarray

    @classmethod
    def of(
        cls, sample: np.ndarray, category_counts: Sequence[int], max_bins: int
    ) -> "Grid":
        """Build quantile bins for each feature in ``sample`` and add one cell per category."""
        bounds = [
            np.append(_split_points(values, max_bins), np.inf) for values in sample
        ]
        slots = [
            np.where(np.isinf(edges), NO_SLOT, slot)
            for slot, edges in enumerate(bounds)
        ]
        for offset, count in zip(
            np.cumsum([len(sample), *category_counts]), category_counts
        ):
            bounds.append(np.arange(-1.0, count))
            slots.append(np.append(NO_SLOT, offset + np.arange(count)))
        column = np.repeat(np.arange(len(bounds)), list(map(len, bounds)))
        return cls(
            column, np.concatenate(bounds), np.concatenate(slots), column < len(sample)
        )

    @property
    def starts(self) -> list[int]:
        """Return each column's first cell index, followed by the total number of cells."""
        return np.searchsorted(self.column, np.arange(self.column[-1] + 2)).tolist()

    @property
    def varied(self) -> np.ndarray:
        """Return the indices of the columns that can be split."""
        return np.unique(self.column[self.slot != NO_SLOT])

    def binned(self, numeric: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Return each value's bin index within its column."""
        bounds = np.split(self.bound, self.starts[1:-1])
        bins = [
            np.searchsorted(*pair)
            for pair in zip(bounds, [*numeric, *codes], strict=True)
        ]
        return np.array(bins, np.min_scalar_type(max(map(len, bounds)) - 1))

    def cells(self, bins: np.ndarray) -> np.ndarray:
        """Convert :meth:`binned` output to row-major cell indices for the splittable columns."""
        offsets = np.array(self.starts, np.min_scalar_type(len(self.slot)))[self.varied]
        return np.ascontiguousarray(bins[self.varied].T.astype(offsets.dtype) + offsets)


class TreeTraversal:
    """Routes rows through a tree one level at a time. Rows stop at unsplit nodes."""

    def __init__(self, grid: Grid, tree: np.ndarray) -> None:
        num_cells = len(grid.slot)
        is_split = tree["cell"] >= 0
        split = np.maximum(tree["cell"], 0)
        lowest = np.where(grid.ordered[split], 0, split)
        dtype = np.min_scalar_type(num_cells)
        self._lowest = lowest.astype(dtype)
        self._span = np.where(is_split, split - lowest, num_cells).astype(dtype)
        self._column = np.searchsorted(grid.varied, grid.column)[split]
        self._left = np.where(is_split, tree["left"], np.arange(len(tree)))
        self._tree = tree

    def values(
        self, cells: np.ndarray, depths: Iterable[float]
    ) -> dict[float, np.ndarray]:
        """Return per-row predictions with the tree truncated at each of the ``depths``."""
        row_offsets = np.arange(len(cells)) * cells.shape[1]
        nodes = np.zeros(len(cells), int)
        predictions = {}
        level = 0
        tree_depth = int(self._tree["depth"].max())
        for depth in sorted(depths):
            while level < min(depth, tree_depth):
                nodes = self.step(cells, row_offsets, nodes)
                level = level + 1
            predictions[depth] = self._tree["value"].take(nodes)
        return predictions

    def step(
        self, cells: np.ndarray, row_offsets: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Return each row's next node, given its flat offset into :meth:`Grid.cells` output."""
        row_cells = cells.take(row_offsets + self._column.take(nodes))
        # Cell indices are unsigned, so those below the lower bound wrap and also exceed the span.
        return self._left.take(nodes) + (
            row_cells - self._lowest.take(nodes) > self._span.take(nodes)
        )


@dataclass(frozen=True)
class TreeParams:
    """Tree hyperparameters. Each split samples ``tried_slots`` of the ``width`` feature slots.

    Trees are fitted to the labels unless ``target`` indexes another target stored with the rows.
    """

    max_depth: int
    min_leaf_rows: int
    width: int
    tried_slots: int
    class_weights: tuple[float, float] = (1.0, 1.0)
    entropy: bool = False
    min_gain: float = 0.0
    bootstrap: bool = False
    target: int | None = None

    def tries(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask of sampled slots per node key, with a trailing entry for ``NO_SLOT``."""
        mask = np.zeros((len(keys), self.width + 1), bool)
        mask[:, :-1] = True
        if self.tried_slots < self.width:
            step = DRAWS_PER_BATCH // self.width + 1
            kth = self.tried_slots - 1
            for start in range(0, len(keys), step):
                draws = splitmix64(
                    keys[start : start + step, None] + np.arange(self.width)
                )
                mask[start : start + step, :-1] = (
                    draws <= np.partition(draws, kth)[:, [kth]]
                )
        return mask

    def weight_and_mean(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the total weight and class-weighted mean for (row count, target sum) pairs."""
        (row_count, target_sum), (neg_weight, pos_weight) = sums, self.class_weights
        weight = neg_weight * (row_count - target_sum) + pos_weight * target_sum
        return weight, pos_weight * target_sum / np.where(weight > 0, weight, 1)

    def gain(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the weighted impurity decrease, or 0 if it is below the split threshold."""
        (w_left, mean_left), (w_right, mean_right) = self.weight_and_mean(
            left
        ), self.weight_and_mean(right)
        if self.entropy:
            parent_impurity = (w_left + w_right) * _entropy(
                (w_left * mean_left + w_right * mean_right) / (w_left + w_right)
            )
            gain = parent_impurity - (
                w_left * _entropy(mean_left) + w_right * _entropy(mean_right)
            )
        else:
            gain = w_left * w_right / (w_left + w_right) * (mean_left - mean_right) ** 2
        return gain * (gain >= (w_left + w_right) * max(self.min_gain, GAIN_TOLERANCE))


def create_root(seed: int, tree_idx: int) -> np.ndarray:
    """Create the open root node of tree ``tree_idx``. Its row count is not yet known."""
    (key,) = splitmix64(splitmix64(np.array([seed], np.int64)) + tree_idx)
    return np.array([(OPEN, 0, 0, key, np.inf, 0, 0)], NODE)


def splitmix64(keys: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with SplitMix64."""
    bits = (keys.view(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits = (bits ^ (bits >> np.uint64(shift))) * np.uint64(factor)
    return (bits ^ (bits >> np.uint64(31))).view(np.int64)


def unpack_tallies(tallies: np.ndarray) -> np.ndarray:
    """Decode summed tallies into row counts and target sums."""
    row_counts = np.rint(tallies / ONE_ROW)
    return np.array([row_counts, tallies - row_counts * ONE_ROW])


def find_best_splits(
    grid: Grid,
    params: TreeParams,
    node_sums: np.ndarray,
    nodes: np.ndarray,
    cells: np.ndarray,
    cell_sums: np.ndarray,
) -> tuple:
    """Return each node's best split cell (or ``LEAF``), gain, left-child sums and overall sums.

    ``cell_sums`` holds the row count and target sum per (node, cell) pair, sorted by node and
    then cell. Ties resolve to the first cell.
    """
    is_group_start = (np.diff(nodes, prepend=-1) != 0) | (
        np.diff(grid.column[cells], prepend=-1) != 0
    )
    starts = np.maximum.accumulate(
        np.arange(len(cells)) * (is_group_start | ~grid.ordered[cells])
    )
    cumulative = cell_sums.cumsum(1)
    left = cumulative - (cumulative - cell_sums).take(starts, 1)
    valid = np.flatnonzero(
        np.minimum(left[0], node_sums[0][nodes] - left[0]) >= params.min_leaf_rows
    )
    nodes = nodes[valid]
    cells = cells[valid]
    left = left.take(valid, 1)
    gains = params.gain(left, node_sums.take(nodes, 1) - left)
    best_gains = np.zeros(node_sums.shape[1])
    np.maximum.at(best_gains, nodes, gains)
    best_idx = np.flatnonzero((gains == best_gains[nodes]) & (gains > 0))
    split_nodes, first = np.unique(nodes[best_idx], return_index=True)
    best_cells = np.full(len(best_gains), LEAF)
    best_left = np.zeros_like(node_sums)
    best_cells[split_nodes], best_left[:, split_nodes] = (
        cells[best_idx[first]],
        left[:, best_idx[first]],
    )
    return best_cells, best_gains, best_left, node_sums


def apply_splits(
    tree: np.ndarray, nodes: np.ndarray, splits: tuple, params: TreeParams
) -> np.ndarray:
    """Apply :func:`find_best_splits` output to open ``nodes`` and append the children in order."""
    cells, gains, left_sums, node_sums = splits
    should_split = (cells != LEAF) & (tree["depth"][nodes] < params.max_depth)
    parents = nodes[should_split]
    row_counts, target_sums = sums = np.stack([left_sums, node_sums - left_sums], -1)[
        :, should_split
    ].reshape(2, -1)
    children = np.zeros(len(row_counts), NODE)
    children["depth"] = np.repeat(tree["depth"][parents] + 1, 2)
    children["key"] = splitmix64(tree["key"][parents, None] - np.array([1, 2])).ravel()
    children["rows"], children["value"] = row_counts, params.weight_and_mean(sums)[1]
    is_pure = (params.target is None) & (
        (target_sums == 0) | (target_sums == row_counts)
    )
    is_leaf = (
        is_pure
        | (children["depth"] >= params.max_depth)
        | (row_counts < 2 * params.min_leaf_rows)
    )
    children["cell"] = np.where(is_leaf, LEAF, OPEN)
    new_tree = np.concatenate([tree, children])
    new_tree["cell"][nodes], new_tree["gain"][nodes] = (
        np.where(should_split, cells, LEAF),
        gains,
    )
    new_tree["rows"][nodes], new_tree["value"][nodes] = (
        node_sums[0],
        params.weight_and_mean(node_sums)[1],
    )
    new_tree["left"][parents] = len(tree) + 2 * np.arange(len(parents))
    return new_tree


def _split_points(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return midpoints between distinct values, reduced to equal-frequency cuts if too many."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(distinct) <= max_bins:
        return midpoints
    cuts = np.arange(max_bins - 1)
    nearest = np.searchsorted(
        (counts.cumsum() - counts / 2)[1:], (cuts + 1) * len(values) / max_bins
    )
    split_indices = np.maximum.accumulate(nearest - cuts) + cuts
    return midpoints[split_indices[split_indices < len(midpoints)]]


def _entropy(prob: np.ndarray) -> np.ndarray:
    return -sum(p * np.log2(np.maximum(p, 1e-300)) for p in (prob, 1 - prob))
