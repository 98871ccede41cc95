"""Train gradient-boosted trees on cached blocks of binned rows, following MLlib's algorithm.

With labels of -1 and 1, the first tree is fitted to the labels and each later tree to the negative
gradient of the logistic loss. Per-row margins are cached between rounds. The pass that updates the
margins also computes the loss and the next tree's root histogram.

A pass for a single tree is too short to amortize task overhead, so models are trained in lockstep.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel

from stayscope.models.blocks import Block, sum_arrays
from stayscope.models.families import IS_VALIDATION
from stayscope.models.growing import (
    BINS,
    ROW_KEY,
    TALLY,
    TARGETS,
    USED,
    grow,
    compute_root_histograms,
)
from stayscope.models.packed import Packing
from stayscope.models.splits import (
    TreeTraversal,
    Grid,
    TreeParams,
    create_root,
    splitmix64,
)
from stayscope.schema import LABEL

# Gradients and losses are quantized to integer multiples of these steps so their sums are exact.
GRADIENT_QUANTIZATION_STEP = 2.0**-14
LOSS_QUANTIZATION_STEP = 2.0**-32
CHECKPOINT_ROUNDS = 40

_MARGINS = "_margins"


@dataclass(frozen=True)
class Booster:
    """Hyperparameters for one gradient-boosted model."""

    rules: TreeParams
    learning_rate: float
    rounds: int


def fit_boosters(
    blocks: RDD,
    grid: Grid,
    boosters: Sequence[Booster],
    share: float,
    seed: int,
    early_stopping: bool,
) -> list[list[np.ndarray]]:
    """Train each model for its configured number of rounds and return its trees.

    With ``early_stopping``, a model stops as soon as a tree fails to reduce its validation loss.
    ``share`` is the fraction of rows subsampled in each round.
    """
    prepare_round = partial(_prepare_next_round, early_stopping, share)
    packing = Packing.of(grid)
    models = [[] for _ in boosters]
    best_losses = [math.inf] * len(boosters)
    active = [model_id for model_id, booster in enumerate(boosters) if booster.rounds]
    state = blocks.map(partial(prepare_round, create_root(seed, 0), active))
    root_histograms = []
    iteration = 0
    while active:
        tree_params = [
            replace(boosters[model_id].rules, target=model_id) for model_id in active
        ]
        trees = grow(
            state,
            grid,
            tree_params,
            [create_root(seed, iteration)] * len(active),
            root_histograms,
        )
        for model_id, tree in zip(active, trees):
            tree["value"] *= GRADIENT_QUANTIZATION_STEP * (
                boosters[model_id].learning_rate if iteration else 1
            )
        previous_state, iteration = state, iteration + 1
        state = state.map(partial(_update_margins, packing, dict(zip(active, trees))))
        state = state.map(partial(prepare_round, create_root(seed, iteration), active))
        state.persist(StorageLevel.MEMORY_AND_DISK)
        if iteration % CHECKPOINT_ROUNDS == 0:
            state.checkpoint()
        losses, histograms = sum_arrays(
            state.map(partial(_compute_losses_and_histograms, packing))
        )
        previous_state.unpersist()
        next_histograms = {}
        for model_id, tree, loss, histogram in zip(
            active, trees, losses, histograms, strict=True
        ):
            if early_stopping and loss >= best_losses[model_id]:
                continue
            models[model_id].append(tree)
            best_losses[model_id] = loss
            if iteration < boosters[model_id].rounds:
                next_histograms[model_id] = histogram
        active, root_histograms = list(next_histograms), next_histograms.values()
    state.unpersist()
    return models


def _compute_losses_and_histograms(packing: Packing, block: Block) -> np.ndarray:
    """Return each model's validation loss and the root histogram of its next tree."""
    val_indices = np.flatnonzero(block[IS_VALIDATION])
    factor = 2 - 4.0 * block[LABEL][val_indices]
    losses = (
        np.logaddexp(0, factor * margin[val_indices])
        for margin in block[_MARGINS].values()
    )
    loss_sums = [
        int(np.rint(loss / LOSS_QUANTIZATION_STEP).astype(np.int64).sum())
        for loss in losses
    ]
    return np.fromiter(
        [np.array(loss_sums, object), compute_root_histograms(packing, block)], object
    )


def _update_margins(
    packing: Packing, trees: dict[int, np.ndarray], block: Block
) -> Block:
    """Add each new tree's predictions to its model's margins, and drop finished models."""
    cells = packing.grid.cells(packing.unpack(block[BINS]))
    margins = {}
    for model_id, tree in trees.items():
        (margin,) = TreeTraversal(packing.grid, tree).values(cells, [math.inf]).values()
        if _MARGINS in block:
            margin += block[_MARGINS][model_id]
        margins[model_id] = margin
    return block | {_MARGINS: margins}


def _prepare_next_round(
    exclude_validation: bool,
    share: float,
    tree: np.ndarray,
    active: list[int],
    block: Block,
) -> Block:
    """Compute each active model's next targets and subsample the training rows.

    ``share`` is the sampling fraction, and the root key of ``tree`` seeds the sample.
    """
    signed_labels = 2.0 * block[LABEL] - 1
    targets = {}
    for model_id in active:
        target = (
            2 * (signed_labels - np.tanh(block[_MARGINS][model_id]))
            if _MARGINS in block
            else signed_labels
        )
        targets[model_id] = np.rint(target / GRADIENT_QUANTIZATION_STEP).astype(
            np.int32
        )
    train_mask = ~(block[IS_VALIDATION] & exclude_validation)
    drop_cols = [TALLY]
    if share < 1:
        train_mask &= (
            splitmix64(block[ROW_KEY] ^ tree["key"][0]).view(np.uint64)
            < share * 2.0**64
        )
    else:
        drop_cols.append(ROW_KEY)
    block = {name: values for name, values in block.items() if name not in drop_cols}
    return block | {TARGETS: targets, USED: train_mask}
