"""Fit models on large datasets using compact rows, which store categories as integer codes.

MLlib's trees cache four bytes per row and feature slot and scan them on every pass, even though
nearly all slots are one-hot zeros, and every fit caches the rows again. A compact row takes a few
bytes per column, and all fits on the same rows share one cached copy.
"""

import math
import threading
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from itertools import batched

import numpy as np
from pyspark import RDD
from pyspark.sql import functions as F

from stayscope.features.preprocessor import CODES, FEATURES, NUMBERS
from stayscope.models.blocks import Block, build_cached_blocks
from stayscope.models.boosting import Booster, fit_boosters
from stayscope.models.encoder import build_encoder
from stayscope.models.ensemble import TreeEnsemble
from stayscope.models.families import (
    EARLY_STOPPING_ROWS,
    IS_VALIDATION,
    ModelFamily,
    Hyperparameters,
)
from stayscope.models.growing import BINS, ROW_KEY, TALLY, grow, grow_in_turn
from stayscope.models.held_out import SharedTree
from stayscope.models.newton import MAX_NEWTON_WIDTH, fit_linear, linear_block
from stayscope.models.packed import Packing
from stayscope.models.splits import LEAF, ONE_ROW, Grid, TreeParams, create_root
from stayscope.models.training import CompactModel, TrainingSet, is_validation_row
from stayscope.operators.sampling import random_sort_key
from stayscope.schema import ID, LABEL

# Up to this size (rows x feature slots), MLlib vectors are cheap enough and avoid Python workers.
MAX_VECTOR_CELLS = 20_000_000
# As in MLlib, bin edges are sample quantiles. All rows are then binned and used for training.
BIN_EDGE_ROWS = 2**16
# Hyperparameters that may differ between candidates fitted together.
SHARED_SETTINGS = {
    "logistic_regression": ["C"],
    "decision_tree": ["max_depth"],
    "random_forest": ["max_depth", "n_estimators"],
    "gradient_boosting": ["max_iter", "learning_rate", "max_depth", "min_samples_leaf"],
}
# Maximum number of models boosted in the same passes. Each adds 12 bytes per cached row.
BOOSTED_TOGETHER = 12


def needs_compact_rows(training: TrainingSet, family: ModelFamily) -> bool:
    """Return whether to fit the model family on compact rows instead of MLlib vectors."""
    width = training.checked_width(family)
    if family.key == "logistic_regression":
        if width > MAX_NEWTON_WIDTH or len(training.class_sizes) < 2:
            return False
    return family.key in _LEARNERS and training.row_count * width > MAX_VECTOR_CELLS


class CompactFits:
    """Context manager that fits one model family on shared rows, cached until exit."""

    def __init__(self, training: TrainingSet, family: ModelFamily) -> None:
        preprocessor = training.preprocessor
        encoding = family.encoding
        self.training = training
        self.family = family
        self.width = preprocessor.width(encoding)
        vocab_sizes = preprocessor.vocabulary.sizes
        self.category_counts = list(vocab_sizes.values()) if encoding.one_hot else []
        self._rows = preprocessor.gathered(training.rows)
        self._encoder = build_encoder(preprocessor, encoding)
        self._blocks = {}
        self._grids = {}
        self._lock = threading.Lock()

    def __enter__(self) -> "CompactFits":
        return self

    def __exit__(self, *_: object) -> None:
        for blocks in self._blocks.values():
            blocks.unpersist()

    def fit(self, candidates: Sequence[Hyperparameters]) -> list[CompactModel]:
        """Fit candidates that differ only in the family's ``SHARED_SETTINGS``."""
        self.check(candidates)
        return _LEARNERS[self.family.key](self, candidates)

    def check(self, candidates: Sequence[Hyperparameters]) -> None:
        """Raise if any hyperparameter is out of range."""
        for params in candidates:
            # copy() transfers the params to MLlib, which validates their ranges.
            self.family.estimator(params, self.training.row_count).copy()

    def blocks(self, cache_key: str, transform: Callable[[Block], Block]) -> RDD:
        """Return the blocks cached under ``cache_key``, applying ``transform`` on first use."""
        with self._lock:
            if cache_key not in self._blocks:
                seed = self.training.seed
                row_count = self.training.row_count
                df = self._rows.select(
                    FEATURES,
                    F.col(LABEL).cast("byte"),
                    F.xxhash64(random_sort_key(ID, f"bootstrap:{seed}")).alias(ROW_KEY),
                    is_validation_row(seed).alias(IS_VALIDATION),
                )
                self._blocks[cache_key] = build_cached_blocks(
                    df, row_count, self._encoder, transform
                )
            return self._blocks[cache_key]

    def binned(self, bins: int) -> tuple[RDD, Grid]:
        """Return the binned blocks for tree training and their bin grid."""
        with self._lock:
            if bins not in self._grids:
                sample_size = max(BIN_EDGE_ROWS, bins**2)
                key = random_sort_key(ID, f"bin edges:{self.training.seed}")
                sample_df = self._rows.filter(
                    key % math.ceil(self.training.row_count / sample_size) == 0
                )
                sample = self._encoder.encode(
                    sample_df.select(FEATURES).toArrow()[0].combine_chunks()
                )
                self._grids[bins] = Grid.of(sample[NUMBERS], self.category_counts, bins)
            grid = self._grids[bins]
        packing = Packing.of(grid)

        def bin_block(block: Block) -> Block:
            packed_bins = packing.pack(
                grid.binned(block.pop(NUMBERS), block.pop(CODES))
            )
            return block | {
                BINS: packed_bins,
                TALLY: ONE_ROW + block[LABEL].astype(float),
            }

        return self.blocks(f"{bins} bins", bin_block), grid

    def class_weights(self, params: Hyperparameters) -> tuple[float, float]:
        """Return the class weights for labels 0 and 1."""
        class_sizes = self.training.class_sizes
        if params.get("class_weight") != "balanced" or len(class_sizes) < 2:
            return 1.0, 1.0
        return tuple(
            self.training.row_count / (2 * class_sizes[label]) for label in (0, 1)
        )

    def rules(self, params: Hyperparameters, **overrides: object) -> TreeParams:
        """Build the parameters common to all tree models, then apply ``overrides``."""
        base_args = (
            params["max_depth"],
            params["min_samples_leaf"],
            self.width,
            self.width,
        )
        return replace(TreeParams(*base_args, self.class_weights(params)), **overrides)


def _fit_logistic_regression(
    fits: CompactFits, candidates: Sequence[Hyperparameters]
) -> list[CompactModel]:
    blocks = fits.blocks("linear", linear_block)
    weights = fits.class_weights(candidates[0])
    c_values = [params["C"] for params in candidates]
    return fit_linear(blocks, fits.width, fits.category_counts, weights, c_values)


def _fit_decision_tree(
    fits: CompactFits, candidates: Sequence[Hyperparameters]
) -> list[CompactModel]:
    """Grow the deepest tree once and truncate it to each candidate's ``max_depth``."""
    deepest = max(candidates, key=lambda params: params["max_depth"])
    blocks, grid = fits.binned(deepest["max_bins"])
    use_entropy = deepest["criterion"] == "entropy"
    tree_params = fits.rules(
        deepest, entropy=use_entropy, min_gain=deepest["min_info_gain"]
    )
    (tree,) = grow(blocks, grid, tree_params, [create_root(fits.training.seed, 0)])
    return [
        TreeEnsemble(grid, [_truncate_tree(tree, params["max_depth"])], fits.width)
        for params in candidates
    ]


def _truncate_tree(tree: np.ndarray, depth: int) -> np.ndarray:
    retained_indices = np.flatnonzero(tree["depth"] <= depth)
    if len(retained_indices) == len(tree):
        return tree
    nodes = tree[retained_indices]
    nodes["cell"][nodes["depth"] == depth] = LEAF
    nodes["left"] = np.searchsorted(retained_indices, nodes["left"])
    return nodes


def _fit_random_forest(
    fits: CompactFits, candidates: Sequence[Hyperparameters]
) -> list[CompactModel]:
    (_, grid), forests = fits.binned(candidates[0]["max_bins"]), [
        [] for _ in candidates
    ]
    for tree, depths in grow_forest_trees(fits, candidates, grow):
        for candidate_idx, depth in depths.items():
            forests[candidate_idx].append(_truncate_tree(tree, depth))
    return [TreeEnsemble(grid, trees, fits.width) for trees in forests]


def grow_forest_trees(
    fits: CompactFits,
    candidates: Sequence[Hyperparameters],
    grow_fn: Callable = grow_in_turn,
) -> Iterator[SharedTree]:
    """Grow each shared tree once, to the maximum depth of the forests that use it.

    Yields each tree with a mapping from candidate index to truncation depth.
    """
    blocks, grid = fits.binned(candidates[0]["max_bins"])
    by_max_features = defaultdict(dict)
    seed = fits.training.seed
    for candidate_idx, params in enumerate(candidates):
        strategy = str(params["max_features"]).lower()
        num_trees = params["n_estimators"]
        by_max_features[_resolve_max_features(strategy, fits.width, num_trees)][
            candidate_idx
        ] = params
    for max_features, group in by_max_features.items():
        num_grown = 0
        for params in sorted(group.values(), key=lambda p: -p["max_depth"]):
            tree_params = fits.rules(params, tried_slots=max_features, bootstrap=True)
            roots = [
                create_root(seed, tree_id)
                for tree_id in range(num_grown, params["n_estimators"])
            ]
            for tree in grow_fn(blocks, grid, tree_params, roots):
                candidate_indices = [
                    i for i, p in group.items() if num_grown < p["n_estimators"]
                ]
                yield tree, {i: group[i]["max_depth"] for i in candidate_indices}
                num_grown += 1


def _resolve_max_features(strategy: str, width: int, num_trees: int) -> int:
    """Resolve ``max_features`` as MLlib does: as a strategy name, a count or a fraction."""
    subset_sizes = {
        "all": width,
        "onethird": width / 3,
        "sqrt": width**0.5,
        "log2": math.log2(width),
    }
    subset_sizes["auto"] = subset_sizes["all" if num_trees == 1 else "onethird"]
    if strategy in subset_sizes:
        return max(math.ceil(subset_sizes[strategy]), 1)
    return (
        min(int(strategy), width)
        if strategy.isdigit()
        else math.ceil(float(strategy) * width)
    )


def _fit_gradient_boosting(
    fits: CompactFits, candidates: Sequence[Hyperparameters]
) -> list[CompactModel]:
    """Fit boosters in shared passes. A model with fewer rounds is a prefix of a longer one."""
    blocks, grid = fits.binned(candidates[0]["max_bins"])
    subsample = candidates[0]["subsample"]
    seed = fits.training.seed
    early_stopping = fits.training.row_count > EARLY_STOPPING_ROWS
    configs = [(fits.rules(params), params["learning_rate"]) for params in candidates]
    max_rounds, trees = defaultdict(int), {}
    for config, params in zip(configs, candidates):
        max_rounds[config] = max(max_rounds[config], params["max_iter"])
    for batch in batched(max_rounds, BOOSTED_TOGETHER):
        boosters = [Booster(*config, max_rounds[config]) for config in batch]
        trees.update(
            zip(
                batch,
                fit_boosters(blocks, grid, boosters, subsample, seed, early_stopping),
            )
        )
    prefixes = [
        trees[config][: params["max_iter"]]
        for config, params in zip(configs, candidates)
    ]
    return [TreeEnsemble(grid, prefix, fits.width, boosted=True) for prefix in prefixes]


_LEARNERS = {
    "logistic_regression": _fit_logistic_regression,
    "decision_tree": _fit_decision_tree,
    "random_forest": _fit_random_forest,
    "gradient_boosting": _fit_gradient_boosting,
}
