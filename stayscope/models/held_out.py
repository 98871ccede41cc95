"""Compute exact ROC-AUC for multiple models on the same cached blocks of held-out rows.

Each block is scored by every model and aggregated by distinct score. The results are
range-partitioned and shuffled as whole arrays. Each range reduces to three counts,
regardless of its size.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel

from stayscope.features.preprocessor import CODES, NUMBERS
from stayscope.models.blocks import Block
from stayscope.models.splits import TreeTraversal, Grid
from stayscope.models.training import CompactModel
from stayscope.operators.ranges import SAMPLES_PER_RANGE
from stayscope.schema import LABEL

RANGE_ROWS = 250_000
MAX_RANGES = 16_384
# Pending trees are scored and released once their combined node count reaches this limit.
MAX_NODES_PER_BATCH = 2**19

# A tree and a mapping from each forest that uses it to that forest's maximum depth.
SharedTree = tuple[np.ndarray, dict[int, int]]

_CELLS, _VOTES = "_cells", "_votes"


class ForestVotes:
    """Scores forests incrementally so that no process holds an entire forest in memory.

    Each row stores one vote total per forest, cached until the ``with`` block exits.
    """

    def __init__(self, blocks: RDD, grid: Grid, num_forests: int) -> None:
        self._state = self._stored = blocks.map(partial(_init_votes, grid, num_forests))
        self._grid = grid
        self._sizes = np.zeros(num_forests, int)
        self._waiting, self._nodes = [], 0

    def __enter__(self) -> "ForestVotes":
        return self

    def __exit__(self, *_: object) -> None:
        self._stored.unpersist()

    def add(self, tree: np.ndarray, depth_by_forest: dict[int, int]) -> None:
        """Append ``tree`` to each forest in ``depth_by_forest``."""
        if self._nodes >= MAX_NODES_PER_BATCH:
            self._store()
        self._waiting.append((tree, depth_by_forest))
        self._nodes += len(tree)
        self._sizes[list(depth_by_forest)] += 1

    def roc_aucs(self, row_count: int) -> list[float | None]:
        """Return each forest's current ROC-AUC, as defined by :func:`compute_roc_aucs`."""
        counts = self._voted().flatMap(partial(_vote_counts, self._sizes))
        return _aucs_from_counts(counts, row_count, len(self._sizes))

    def _store(self) -> None:
        """Materialize the pending trees' votes and release all references to earlier trees.

        The checkpoint truncates the RDD lineage, and the union breaks the chain of pipelined
        Python functions.
        """
        votes_rdd = self._voted().persist(StorageLevel.MEMORY_AND_DISK)
        votes_rdd.checkpoint()
        votes_rdd.count()
        self._stored.unpersist()
        self._stored, self._state = votes_rdd, votes_rdd.context.union([votes_rdd])
        self._waiting, self._nodes = [], 0

    def _voted(self) -> RDD:
        return self._state.map(partial(_add_votes, self._grid, self._waiting))


def compute_roc_aucs(
    blocks: RDD, row_count: int, models: Sequence[CompactModel]
) -> list[float | None]:
    """Return each model's ROC-AUC on ``row_count`` rows, or None if either class is absent."""
    return _aucs_from_counts(
        blocks.flatMap(partial(_score_counts, models)), row_count, len(models)
    )


def _init_votes(grid: Grid, num_forests: int, block: Block) -> Block:
    cells = grid.cells(grid.binned(block[NUMBERS], block[CODES]))
    return {
        _CELLS: cells,
        LABEL: block[LABEL],
        _VOTES: np.zeros((num_forests, len(cells))),
    }


def _add_votes(grid: Grid, trees: Sequence[SharedTree], block: Block) -> Block:
    votes = block[_VOTES].copy()
    for tree, depth_by_forest in trees:
        predictions = TreeTraversal(grid, tree).values(
            block[_CELLS], depth_by_forest.values()
        )
        for forest_idx, depth in depth_by_forest.items():
            votes[forest_idx] += predictions[depth]
    return block | {_VOTES: votes}


def _vote_counts(sizes: np.ndarray, block: Block) -> Iterator[tuple]:
    for forest_idx, scores in enumerate(block[_VOTES] / sizes[:, None]):
        yield forest_idx, _count_by_score(scores, block[LABEL] == 1, block[LABEL] == 0)


def _aucs_from_counts(
    counts: RDD, row_count: int, num_models: int
) -> list[float | None]:
    num_ranges = min(max(math.ceil(row_count / RANGE_ROWS), 1), MAX_RANGES)
    sample_interval = max(row_count // (num_ranges * SAMPLES_PER_RANGE), 1)
    counts.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        samples = counts.mapPartitionsWithIndex(
            partial(_sample_scores, sample_interval)
        ).groupByKey(num_models)
        boundaries = samples.mapValues(_range_starts).collectAsMap()
        num_partitions = max(
            min(num_ranges * num_models, counts.getNumPartitions()), num_ranges
        )
        by_range = counts.flatMap(partial(_split_into_ranges, boundaries)).groupByKey(
            num_partitions
        )
        range_stats = by_range.mapValues(_count_concordant_pairs).collect()
    finally:
        counts.unpersist()
    positives, negatives, pair_scores = ([0] * num_models for _ in range(3))
    for (model_idx, _), (num_pos, num_neg, pair_score) in sorted(range_stats):
        pair_scores[model_idx] += pair_score + 2 * num_pos * negatives[model_idx]
        positives[model_idx] += num_pos
        negatives[model_idx] += num_neg
    return [
        pair_score / (2 * num_pos * num_neg) if num_pos and num_neg else None
        for num_pos, num_neg, pair_score in zip(positives, negatives, pair_scores)
    ]


def _score_counts(models: Sequence[CompactModel], block: Block) -> Iterator[tuple]:
    for model_idx, model in enumerate(models):
        scores = model.probabilities(block[NUMBERS], block[CODES])
        yield model_idx, _count_by_score(scores, block[LABEL] == 1, block[LABEL] == 0)


def _count_by_score(
    scores: np.ndarray, positives: np.ndarray, negatives: np.ndarray
) -> np.ndarray:
    """Return a three-row array: ascending distinct scores, positive counts and negative counts."""
    distinct, inverse = np.unique(scores, return_inverse=True)
    return np.array(
        [distinct, np.bincount(inverse, positives), np.bincount(inverse, negatives)]
    )


def _sample_scores(
    sample_interval: int, partition_idx: int, records: Iterator[tuple]
) -> Iterator[tuple]:
    """Sample scores to balance the range partitions. The sample does not affect the AUC."""
    for record_idx, (model_idx, counts) in enumerate(records):
        draws = np.random.default_rng([partition_idx, record_idx]).integers(
            sample_interval, size=counts.shape[1]
        )
        yield model_idx, counts[0, draws == 0]


def _range_starts(samples: Iterable[np.ndarray]) -> np.ndarray:
    return np.sort(np.concatenate(list(samples)))[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]


def _split_into_ranges(
    boundaries: dict[int, np.ndarray], record: tuple
) -> Iterator[tuple]:
    model_idx, counts = record
    for range_idx, part in enumerate(
        np.split(counts, counts[0].searchsorted(boundaries[model_idx]), 1)
    ):
        if part.size:
            yield (model_idx, range_idx), part


def _count_concordant_pairs(parts: Iterable[np.ndarray]) -> tuple[int, int, int]:
    """Return the positive count, negative count and total pair score for one range.

    A positive-negative pair contributes 2 if the positive ranks higher and 1 if they tie.
    """
    _, positives, negatives = _count_by_score(*np.hstack(list(parts)))
    pair_score = positives @ (2 * negatives.cumsum() - negatives)
    return int(positives.sum()), int(negatives.sum()), int(pair_score)
