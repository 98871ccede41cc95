"""Tree ensemble model that is trained on and scores compact rows."""

from dataclasses import dataclass

import numpy as np

from stayscope.models.splits import Grid

# For nodes with at least this fraction of the training rows, evaluating the split on all rows is
# cheaper than selecting the node's rows first.
LARGE_SHARE = 1 / 16


@dataclass(frozen=True)
class TreeEnsemble:
    """An ensemble whose leaf values are averaged or, if ``boosted``, sum to half the log odds."""

    grid: Grid
    trees: list[np.ndarray]
    width: int
    boosted: bool = False

    def probabilities(self, numeric: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Return each row's predicted probability of label 1."""
        features = np.vstack([numeric, codes])
        total = sum(tree["value"][self._reached(tree, features)] for tree in self.trees)
        return (1 + np.tanh(total)) / 2 if self.boosted else total / len(self.trees)

    def leaves(self, numeric: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Return each row's leaf index in the first tree."""
        return self._reached(self.trees[0], np.vstack([numeric, codes]))

    @property
    def importances(self) -> np.ndarray:
        """Return each feature slot's normalized impurity decrease.

        Trees are weighted equally unless the ensemble is boosted.
        """
        total = np.zeros(self.width)
        for tree in self.trees:
            splits = tree[tree["cell"] >= 0]
            gains = np.bincount(
                self.grid.slot[splits["cell"]], splits["gain"], self.width
            )
            total += gains if self.boosted else gains / (gains.sum() or 1)
        return total / (total.sum() or 1)

    def _reached(self, tree: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Return each row's leaf index.

        Uses whole-column masks at large nodes and per-row traversal below them.
        """
        grid, row_count = self.grid, features.shape[1]
        cells = tree["cell"].astype(int)
        left_children = tree["left"].astype(int)
        node_ids = np.zeros(row_count, np.int64)
        stack = [(0, np.ones(row_count, bool))]
        is_large = tree["rows"] >= LARGE_SHARE * tree["rows"][0]
        while stack:
            node, mask = stack.pop()
            if (cell := cells[node]) < 0 or not is_large[node]:
                node_ids[np.flatnonzero(mask)] = node
                continue
            values = features[grid.column[cell]]
            bound = grid.bound[cell]
            goes_right = values > bound if grid.ordered[cell] else values != bound
            stack += [
                (left_children[node], mask & ~goes_right),
                (left_children[node] + 1, mask & goes_right),
            ]
        rows = np.arange(row_count)
        while len(rows := rows.compress(cells[node_ids[rows]] >= 0)):
            cell = cells[node := node_ids[rows]]
            values = features.take(grid.column[cell] * row_count + rows)
            bound = grid.bound[cell]
            node_ids[rows] = left_children[node] + (
                (values > bound) | ((values < bound) & ~grid.ordered[cell])
            )
        return node_ids
