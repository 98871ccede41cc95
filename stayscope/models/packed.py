"""Pack binned rows by bundling low-cardinality columns into mixed-radix integers.

A single count over a bundle yields the histograms of all its columns, and rows use less memory.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from stayscope.models.splits import Grid

MAX_BUNDLED_CELLS = 512
# Constant columns add no cells to a bundle, but each still adds an array dimension.
MAX_BUNDLED_COLUMNS = 12
# A boolean mask is faster than an index array for nodes with at least this fraction of the rows.
MARKED_SHARE = 1 / 32


def bundle_columns(sizes: Sequence[int], max_cells: int) -> list[list[int]]:
    """Group columns into bundles using first-fit decreasing bin packing."""
    bundles = []
    for column in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        for bundle in bundles:
            num_cells = math.prod(sizes[idx] for idx in (column, *bundle))
            if num_cells <= max_cells and len(bundle) < MAX_BUNDLED_COLUMNS:
                bundle.insert(0, column)
                break
        else:
            bundles.append([column])
    return bundles


@dataclass(frozen=True)
class Packing:
    """The layout of a grid's columns in packed rows.

    ``lines`` lists each bundle's columns, most significant digit first. ``sizes`` holds the
    number of cells in each column.
    """

    grid: Grid
    sizes: list[int]
    lines: list[list[int]]

    @classmethod
    def of(cls, grid: Grid) -> "Packing":
        """Build the packing layout for a grid."""
        sizes = np.diff(grid.starts).tolist()
        return cls(grid, sizes, bundle_columns(sizes, MAX_BUNDLED_CELLS))

    def pack(self, bins: np.ndarray) -> np.ndarray:
        """Pack the bin indices returned by :meth:`Grid.binned`."""
        packed = [
            np.ravel_multi_index(bins[bundle], self._shape(bundle))
            for bundle in self.lines
        ]
        max_cells = max(math.prod(self._shape(bundle)) for bundle in self.lines)
        return np.array(packed, np.min_scalar_type(max_cells))

    def unpack(self, packed: np.ndarray) -> np.ndarray:
        """Recover the bin indices encoded by :meth:`pack`."""
        return np.array(
            [self.places(packed, column) for column in range(len(self.sizes))]
        )

    def places(self, packed: np.ndarray, column: int) -> np.ndarray:
        """Return each row's bin index for one column."""
        values, bundle = next(
            pair for pair in zip(packed, self.lines) if column in pair[1]
        )
        size, *trailing_sizes = self._shape(bundle[bundle.index(column) :])
        digits = values // math.prod(trailing_sizes)
        return digits - digits // size * size

    def histograms(
        self,
        packed: np.ndarray,
        node_indices: np.ndarray,
        weights: np.ndarray,
        num_nodes: int,
    ) -> np.ndarray:
        """Sum ``weights`` by node and cell, appending each node's total as the last column."""
        by_column = {}
        for values, bundle in zip(packed, self.lines):
            size = math.prod(self._shape(bundle))
            keys = values + node_indices * size if num_nodes > 1 else values
            joint = np.bincount(keys, weights, num_nodes * size)
            for column in bundle[:-1]:
                joint = joint.reshape(num_nodes, self.sizes[column], -1)
                by_column[column], joint = joint.sum(2), joint.sum(1)
            by_column[bundle[-1]] = joint.reshape(num_nodes, -1)
        return np.hstack(
            [*map(by_column.get, sorted(by_column)), by_column[0].sum(1)[:, None]]
        )

    def _shape(self, columns: Sequence[int]) -> list[int]:
        return [self.sizes[column] for column in columns]


class BlockRouter:
    """Routes a block's rows through trees, unpacking each column at most once."""

    def __init__(self, packing: Packing, packed: np.ndarray) -> None:
        self._packing = packing
        self._packed = packed
        self._starts = packing.grid.starts
        self._places = {}

    def rows_at(
        self, tree: np.ndarray, nodes: np.ndarray, row_mask: np.ndarray
    ) -> list[np.ndarray]:
        """Return indices of the rows in ``row_mask`` that reach each of the unsplit ``nodes``."""
        cells = tree["cell"].tolist()
        left_children = tree["left"].tolist()
        is_small = (tree["rows"] < MARKED_SHARE * tree["rows"][0]).tolist()
        rows_by_node = dict.fromkeys(nodes.tolist(), np.empty(0, int))
        stack = [(0, row_mask)]
        while stack:
            node, rows = stack.pop()
            if cells[node] < 0 and node not in rows_by_node:
                continue
            if rows.dtype == bool and (node in rows_by_node or is_small[node]):
                rows = np.flatnonzero(rows)
            if node in rows_by_node:
                rows_by_node[node] = rows
            elif len(rows):
                stack += enumerate(self._sides(cells[node], rows), left_children[node])
        return list(rows_by_node.values())

    def _sides(self, cell: int, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split ``rows``, a boolean mask or index array, into left and right at ``cell``."""
        grid = self._packing.grid
        is_mask = rows.dtype == bool
        column = int(grid.column[cell])
        if column not in self._places:
            self._places[column] = self._packing.places(self._packed, column)
        bins = self._places[column] if is_mask else self._places[column].take(rows)
        split_bin = cell - self._starts[column]
        goes_left = bins <= split_bin if grid.ordered[cell] else bins == split_bin
        if is_mask:
            return rows & goes_left, rows & ~goes_left
        return rows.compress(goes_left), rows.compress(~goes_left)
