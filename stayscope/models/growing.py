"""Grow trees on cached blocks of binned rows, sharing each pass across many trees.

Each pass aggregates the histograms of open nodes over all blocks. For a large node, only the
smaller child's histogram is computed from rows; the other is derived by subtracting it from the
parent's. Deep trees have too many nodes for this, so once their nodes are small, the rows are
shuffled by node and each small subtree is finished in a single task. All strategies produce the
same tree.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched
from operator import add

import numpy as np
from pyspark import RDD

from stayscope.models.blocks import BLOCK_ROWS, Block, sum_arrays
from stayscope.models.packed import Packing, BlockRouter
from stayscope.models.splits import (
    LEAF,
    NO_SLOT,
    ONE_ROW,
    OPEN,
    TreeTraversal,
    Grid,
    TreeParams,
    find_best_splits,
    apply_splits,
    unpack_tallies,
)

BINS = "_bins"
TALLY = "_tally"
ROW_KEY = "_row_key"
# Instead of tallies, a block may hold integer targets keyed by index and a mask of the rows in use.
TARGETS, USED = "_targets", "_used"

# Trees up to this depth are grown with histogram passes only. Bagged and boosted trees share
# shuffles, so they use the lower threshold when their histograms could be larger than their rows.
SHALLOW_DEPTH = 12
SHALLOW_FOREST_DEPTH = 8
# A subtree is small once it has at most one block of rows and at most this fraction of all rows.
SUBTREE_ROW_FRACTION = 1 / 8
TREES_PER_SHUFFLE = 8
# A subtree's rows are summed in chunks that fit in the CPU cache.
SUMMED_ROWS = 2**10
CELLS_AT_ONCE = 2**21
# Up to this total cell count, aggregating a pass's histograms is not worth a shuffle.
UNSHUFFLED_CELLS = 2**18
# Nodes with at least this fraction of their tree's rows cache their histograms for subtraction.
# Trees are grown in batches whose cached histograms cannot exceed MAX_CACHED_CELLS.
CACHED_HISTOGRAM_ROW_FRACTION = 1 / 32
MAX_CACHED_CELLS = 2**23

# Lookup table from the top 16 bits of a row's hash to its Poisson bootstrap count.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(9)])
_DRAWS_PER_COUNT = np.diff(np.rint(_POISSON_CDF * 2**16).astype(int), prepend=0)
_BOOTSTRAP_COUNTS = np.repeat(
    np.arange(len(_DRAWS_PER_COUNT), dtype=np.uint8), _DRAWS_PER_COUNT
)

# Maps a tree ID to the tree and the open nodes to process.
Work = dict[int, tuple[np.ndarray, np.ndarray]]
# Maps a node to its row count and target sum per cell, with the node totals in the last entry.
Histograms = dict[int, np.ndarray]


def grow(
    blocks: RDD,
    grid: Grid,
    rules: TreeParams | Sequence[TreeParams],
    roots: Iterable[np.ndarray],
    root_histograms: Iterable[np.ndarray] = (),
) -> list[np.ndarray]:
    """Grow a complete tree from each root, using shared or per-tree ``rules``.

    Precomputed ``root_histograms`` save one pass over the data.
    """
    return list(grow_in_turn(blocks, grid, rules, roots, root_histograms))


def grow_in_turn(
    blocks: RDD,
    grid: Grid,
    rules: TreeParams | Sequence[TreeParams],
    roots: Iterable[np.ndarray],
    root_histograms: Iterable[np.ndarray] = (),
) -> Iterator[np.ndarray]:
    """Yield the same trees as :func:`grow` in order, finishing deep trees lazily."""
    trees, packing = list(roots), Packing.of(grid)
    rules = [rules] * len(trees) if isinstance(rules, TreeParams) else rules
    precomputed = {
        tree_id: {0: histogram} for tree_id, histogram in enumerate(root_histograms)
    }
    for tree_ids in batched(
        range(len(trees)),
        math.ceil(MAX_CACHED_CELLS * CACHED_HISTOGRAM_ROW_FRACTION / len(grid.slot)),
    ):
        histogram_cache = {
            tree_id: precomputed.get(tree_id, {}) for tree_id in tree_ids
        }
        while steps := _plan_next_pass(trees, histogram_cache, grid, rules):
            for tree_id, (splits, histograms) in _run_pass(
                blocks, packing, steps, histogram_cache
            ):
                trees[tree_id] = apply_splits(
                    trees[tree_id], steps[tree_id].nodes, splits, rules[tree_id]
                )
                histogram_cache[tree_id] = histograms
    unfinished = [
        tree_id for tree_id, tree in enumerate(trees) if len(_open_nodes(tree))
    ]
    shuffle_batches, subtrees = {
        batch[0]: batch for batch in batched(unfinished, TREES_PER_SHUFFLE)
    }, {}
    for tree_id, tree in enumerate(trees):
        if tree_id in shuffle_batches:
            work = {
                i: (trees[i], _open_nodes(trees[i])) for i in shuffle_batches[tree_id]
            }
            subtrees = _grow_subtrees(blocks, packing, rules, work)
        yield _attach_subtrees(
            tree, {node: subtrees.pop((tree_id, node)) for node in _open_nodes(tree)}
        )


def compute_root_histograms(packing: Packing, block: Block) -> np.ndarray:
    """Return a block's partial root histogram for each of its targets, in order."""
    rows = np.flatnonzero(block[USED])
    packed = block[BINS].take(rows, 1).astype(np.intp)
    node = np.zeros(1, int)
    tallies = (ONE_ROW + targets.take(rows) for targets in block[TARGETS].values())
    return np.array(
        [unpack_tallies(packing.histograms(packed, node, t, 1)[0]) for t in tallies]
    )


@dataclass(frozen=True)
class _Step:
    """One tree's plan for a pass that finds the splits of ``nodes``.

    Histograms of ``counted`` nodes are computed from rows. ``derived`` maps each node whose
    histogram is obtained by subtraction to its parent and sibling.
    """

    tree: np.ndarray
    rules: TreeParams
    nodes: np.ndarray
    counted: np.ndarray
    derived: dict[int, tuple[int, int]]

    @classmethod
    def of(
        cls, tree: np.ndarray, rules: TreeParams, nodes: np.ndarray, kept: Histograms
    ) -> "_Step":
        uncached = set(nodes.tolist()) - kept.keys()
        derived = {}
        for parent in kept:
            if tree["cell"][parent] >= 0:
                left = int(tree["left"][parent])
                smaller, larger = sorted((left, left + 1), key=tree["rows"].item)
                if larger in uncached:
                    derived[larger] = parent, smaller
        counted = uncached - derived.keys() | {
            sibling for _, sibling in derived.values()
        }
        return cls(tree, rules, nodes, np.array(sorted(counted), int), derived)

    def wanted(self, grid: Grid) -> np.ndarray:
        """Return flat indices of the histogram entries needed for splits, caching or subtraction."""
        is_required = np.ones((len(self.counted), len(grid.slot) + 1), bool)
        siblings = [sibling for _, sibling in self.derived.values()]
        is_split_only = ~self._keeps(self.counted) & ~np.isin(self.counted, siblings)
        is_required[is_split_only, :-1] = self._tried(grid, self.counted[is_split_only])
        return np.flatnonzero(is_required)

    def count(self, packing: Packing, block: Block, router: BlockRouter) -> np.ndarray:
        """Return a block's partial histograms for the ``counted`` nodes, as packed tallies."""
        rows_by_node = router.rows_at(
            self.tree, self.counted, _used(block, self.tree, self.rules)
        )
        rows = np.concatenate(rows_by_node)
        sizes = list(map(len, rows_by_node))
        tallies = _weighted_tallies(block, rows, self.tree, self.rules)
        node_positions = np.repeat(np.arange(len(sizes)), sizes)
        return packing.histograms(
            block[BINS].take(rows, 1), node_positions, tallies, len(sizes)
        )

    def settle(
        self, grid: Grid, sums: np.ndarray, kept: Histograms
    ) -> tuple[tuple, Histograms]:
        """Return the best splits and the histograms to cache for the next pass.

        ``sums`` holds the aggregated :meth:`wanted` entries, and ``kept`` the cached histograms.
        """
        counted = np.zeros((2, len(self.counted), len(grid.slot) + 1))
        counted.reshape(2, -1)[:, self.wanted(grid)] = sums
        histograms = kept | dict(zip(self.counted.tolist(), counted.swapaxes(0, 1)))
        for node, (parent, sibling) in self.derived.items():
            histograms[node] = histograms[parent] - histograms[sibling]
        stacked = np.stack([histograms[node] for node in self.nodes.tolist()], 1)
        node, cell = np.nonzero(
            self._tried(grid, self.nodes) & (stacked[0, :, :-1] > 0)
        )
        splits = find_best_splits(
            grid, self.rules, stacked[..., -1], node, cell, stacked[:, node, cell]
        )
        return splits, {
            node: histograms[node]
            for node in self.nodes[self._keeps(self.nodes)].tolist()
        }

    def _tried(self, grid: Grid, nodes: np.ndarray) -> np.ndarray:
        return self.rules.tries(self.tree["key"][nodes])[:, grid.slot]

    def _keeps(self, nodes: np.ndarray) -> np.ndarray:
        is_large = (
            self.tree["rows"][nodes]
            >= CACHED_HISTOGRAM_ROW_FRACTION * self.tree["rows"][0]
        )
        return is_large & (self.tree["depth"][nodes] + 1 < self.rules.max_depth)


def _open_nodes(tree: np.ndarray) -> np.ndarray:
    return np.flatnonzero(tree["cell"] == OPEN)


def _small_node_threshold(tree: np.ndarray) -> float:
    return min(BLOCK_ROWS, SUBTREE_ROW_FRACTION * tree["rows"][0])


def _is_deep(tree: np.ndarray, grid: Grid, rules: TreeParams) -> bool:
    """Return whether a tree is deep enough to finish its small nodes by shuffling their rows."""
    is_ensemble = rules.bootstrap or rules.target is not None
    prefer_shuffle = (
        is_ensemble and 2**rules.max_depth * len(grid.slot) > tree["rows"][0]
    )
    return rules.max_depth > (SHALLOW_FOREST_DEPTH if prefer_shuffle else SHALLOW_DEPTH)


def _plan_next_pass(
    trees: list[np.ndarray],
    kept: dict[int, Histograms],
    grid: Grid,
    rules: Sequence[TreeParams],
) -> dict[int, _Step]:
    """Select open nodes that need histograms from the trees in ``kept``, up to a task's capacity."""
    max_nodes_per_tree = math.ceil(CELLS_AT_ONCE / len(grid.slot))
    node_budget = max_nodes_per_tree * rules[0].width // rules[0].tried_slots
    steps = {}
    for tree_id, histograms in kept.items():
        nodes = _open_nodes(tree := trees[tree_id])
        if _is_deep(tree, grid, rules[tree_id]):
            nodes = nodes[tree["rows"][nodes] > _small_node_threshold(tree)]
        if len(nodes := nodes[: min(max_nodes_per_tree, node_budget)]):
            steps[tree_id] = _Step.of(tree, rules[tree_id], nodes, histograms)
            node_budget -= len(nodes)
    return steps


def _used(block: Block, tree: np.ndarray, rules: TreeParams) -> np.ndarray:
    """Return a boolean mask of the rows used to train a tree."""
    if rules.target is not None:
        return block[USED]
    if not rules.bootstrap:
        return block[TALLY] > 0
    return (
        block[ROW_KEY] * (tree["key"][0] | 1)
        >= (int(_DRAWS_PER_COUNT[0]) - 2**15) << 48
    )


def _weighted_tallies(
    block: Block, rows: np.ndarray, tree: np.ndarray, rules: TreeParams
) -> np.ndarray:
    if rules.target is not None:
        return ONE_ROW + block[TARGETS][rules.target].take(rows)
    tallies = block[TALLY].take(rows)
    if not rules.bootstrap:
        return tallies
    return tallies * _BOOTSTRAP_COUNTS.take(
        (block[ROW_KEY].take(rows) * (tree["key"][0] | 1) >> 48) + 2**15
    )


def _run_pass(
    blocks: RDD, packing: Packing, steps: dict[int, _Step], kept: dict[int, Histograms]
) -> list[tuple]:
    def aggregate_partition(blocks: Iterator[Block]) -> Iterable[tuple]:
        required_indices = {
            tree_id: step.wanted(packing.grid) for tree_id, step in steps.items()
        }
        sums = defaultdict(float)
        for block in blocks:
            router = BlockRouter(packing, block[BINS])
            for tree_id, step in steps.items():
                tallies = step.count(packing, block, router)
                sums[tree_id] += unpack_tallies(tallies.take(required_indices[tree_id]))
        return sums.items()

    def select_splits(pair: tuple) -> tuple:
        tree_id, sums = pair
        return tree_id, steps[tree_id].settle(packing.grid, sums, kept[tree_id])

    def to_object_array(pairs: Iterable[tuple]) -> list[np.ndarray]:
        sums = [tree_sums for _, tree_sums in pairs]
        return [np.fromiter(sums, object)] if sums else []

    num_cells = sum(len(step.counted) for step in steps.values()) * len(
        packing.grid.slot
    )
    if not num_cells:
        return [select_splits((tree_id, np.empty((2, 0)))) for tree_id in steps]
    partial_sums = blocks.mapPartitions(aggregate_partition)
    if len(steps) == 1 or num_cells <= UNSHUFFLED_CELLS:
        return list(
            map(
                select_splits,
                zip(steps, sum_arrays(partial_sums.mapPartitions(to_object_array))),
            )
        )
    return (
        partial_sums.reduceByKey(add, min(len(steps), blocks.getNumPartitions()))
        .map(select_splits)
        .collect()
    )


def _grow_subtrees(
    blocks: RDD, packing: Packing, rules: Sequence[TreeParams], work: Work
) -> dict[tuple, np.ndarray]:
    """Shuffle the rows of small open nodes, a few nodes per partition, and grow their subtrees."""
    keys = [
        (tree_id, node)
        for tree_id, (_, nodes) in work.items()
        for node in nodes.tolist()
    ]
    sizes = np.concatenate([tree["rows"][nodes] for tree, nodes in work.values()])
    rows_per_partition = max(_small_node_threshold(tree) for tree, _ in work.values())
    partition_by_key = dict(
        zip(keys, map(int, (sizes.cumsum() - sizes) // rows_per_partition))
    )

    def key_by_node(block: Block) -> Iterator[tuple]:
        router = BlockRouter(packing, block[BINS])
        for tree_id, (tree, nodes) in work.items():
            rows_by_node = router.rows_at(
                tree, nodes, _used(block, tree, rules[tree_id])
            )
            for node, rows in zip(nodes.tolist(), rows_by_node):
                if len(rows):
                    tallies = _weighted_tallies(block, rows, tree, rules[tree_id])
                    yield (tree_id, node), (block[BINS].take(rows, 1), tallies)

    def grow_partition_subtrees(records: Iterator[tuple]) -> Iterator[tuple]:
        chunks_by_node = defaultdict(list)
        for key, chunk in records:
            chunks_by_node[key].append(chunk)
        for (tree_id, node), chunks in chunks_by_node.items():
            packed, tallies = map(partial(np.concatenate, axis=-1), zip(*chunks))
            bins = packing.unpack(packed)
            root = work[tree_id][0][[node]]
            yield (tree_id, node), _grow_subtree(
                root, packing.grid, rules[tree_id], bins, tallies
            )

    partitioned_rdd = blocks.flatMap(key_by_node).partitionBy(
        partition_by_key[keys[-1]] + 1, partition_by_key.get
    )
    return partitioned_rdd.mapPartitions(grow_partition_subtrees).collectAsMap()


def _grow_subtree(
    tree: np.ndarray,
    grid: Grid,
    rules: TreeParams,
    bins: np.ndarray,
    tallies: np.ndarray,
) -> np.ndarray:
    """Grow the complete subtree of one open node in memory, given all of its rows."""
    num_cells = len(grid.slot)
    varied = grid.varied
    cells = grid.cells(bins)
    rows = np.arange(len(tallies))
    node_ids = np.zeros(len(tallies), int)
    parents = np.empty(0, int)
    parent_histograms = np.empty((0, num_cells))
    while len(nodes := _open_nodes(tree)[: math.ceil(CELLS_AT_ONCE / num_cells)]):
        node_positions, histogram_positions, (smaller, larger) = _histogram_positions(
            tree, nodes, parents
        )
        counted = np.flatnonzero((histogram_positions >= 0).take(node_ids))
        positions = histogram_positions.take(node_ids.take(counted))
        histograms = _cell_sums(
            cells, tallies, rows.take(counted), positions, (len(nodes), num_cells)
        )
        is_derived = node_positions[larger] >= 0
        sibling_histograms = histograms[histogram_positions[smaller[is_derived]]]
        histograms[node_positions[larger[is_derived]]] = (
            parent_histograms[is_derived] - sibling_histograms
        )
        is_large = tree["rows"][nodes] * len(varied) >= num_cells
        parents = nodes[is_large]
        parent_histograms = histograms[is_large]

        is_candidate = rules.tries(tree["key"][nodes]).take(grid.slot, 1)
        node, cell = np.divmod(
            flat_indices := np.flatnonzero(is_candidate & (histograms > 0)), num_cells
        )
        node_totals = unpack_tallies(histograms[:, grid.column == varied[0]].sum(1))
        sums = unpack_tallies(histograms.take(flat_indices))
        tree = apply_splits(
            tree,
            nodes,
            find_best_splits(grid, rules, node_totals, node, cell, sums),
            rules,
        )
        is_split = tree["cell"] >= 0
        parents, parent_histograms = (
            parents[is_split[parents]],
            parent_histograms[is_split[parents]],
        )

        if not (is_active := (tree["cell"] != LEAF).take(node_ids)).all():
            rows = rows.compress(is_active)
            node_ids = node_ids.compress(is_active)
        node_ids = TreeTraversal(grid, tree).step(cells, rows * len(varied), node_ids)
    return tree


def _histogram_positions(
    tree: np.ndarray, nodes: np.ndarray, parents: np.ndarray
) -> tuple:
    """Return each node's position in ``nodes``, its histogram position, and the parents' children.

    A position of -1 means none. Larger children are derived by subtraction, so a smaller sibling
    that is not in ``nodes`` can accumulate its histogram at the larger child's position.
    """
    node_positions = np.full(len(tree), -1)
    node_positions[nodes] = np.arange(len(nodes))
    left_children = tree["left"][parents]
    right_is_larger = tree["rows"][left_children + 1] > tree["rows"][left_children]
    smaller = left_children + ~right_is_larger
    larger = left_children + right_is_larger
    histogram_positions = node_positions.copy()
    histogram_positions[smaller] = np.where(
        node_positions[smaller] < 0, node_positions[larger], node_positions[smaller]
    )
    histogram_positions[larger] = -1
    return node_positions, histogram_positions, (smaller, larger)


def _cell_sums(
    cells: np.ndarray,
    tallies: np.ndarray,
    rows: np.ndarray,
    place: np.ndarray,
    shape: tuple,
) -> np.ndarray:
    """Sum the tallies of ``rows``, grouped by histogram position (``place``) and cell."""
    sums = np.zeros(shape)
    for start in range(0, len(rows), SUMMED_ROWS):
        chunk = slice(start, start + SUMMED_ROWS)
        flat_indices = cells.take(rows[chunk], 0) + shape[1] * place[chunk, None]
        np.add.at(
            sums.ravel(),
            flat_indices.ravel(),
            tallies.take(rows[chunk]).repeat(cells.shape[1]),
        )
    return sums


def _attach_subtrees(tree: np.ndarray, subtrees: dict[int, np.ndarray]) -> np.ndarray:
    parts, num_nodes = [tree.copy()], len(tree)
    for node, subtree in subtrees.items():
        reindexed = subtree.copy()
        reindexed["left"] += num_nodes - 1
        parts[0][node] = reindexed[0]
        parts.append(reindexed[1:])
        num_nodes += len(reindexed) - 1
    return np.concatenate(parts)
