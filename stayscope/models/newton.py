"""Fit L2-regularized logistic regression on cached blocks in a few passes of Newton's method.

Each pass aggregates the loss, gradient and Hessian over all blocks. Categorical features stay
integer-encoded, so the cost per row is independent of their cardinality.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations, pairwise, product

import numpy as np
from pyspark import RDD

from stayscope.features.preprocessor import CODES, NUMBERS
from stayscope.models.blocks import Block, sum_arrays
from stayscope.models.packed import bundle_columns
from stayscope.schema import LABEL

# The Hessian grows quadratically with the number of feature slots.
MAX_NEWTON_WIDTH = 1500
MAX_PASSES = 2500
# Categorical features are bundled for aggregation, up to this many category combinations.
MAX_BUNDLED_CODES = 200
# Stop after a step whose predicted relative decrease in the objective is within this tolerance.
TOLERANCE = 1e-8


@dataclass(frozen=True)
class LinearModel:
    """A logistic regression model for compact rows. ``importances`` holds the coefficients."""

    intercept: float
    importances: np.ndarray
    category_counts: list[int]

    def probabilities(self, numeric: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row."""
        offsets = np.cumsum([len(numeric), *self.category_counts])
        margin = sum(
            weight * values for weight, values in zip(self.importances, numeric)
        )
        margin += self.intercept + _category_terms(self.importances, offsets, codes + 1)
        return np.exp(-np.logaddexp(0, -margin))


def linear_block(piece: Block) -> Block:
    """Prepend an intercept feature and shift category codes so that 0 means unseen."""
    numeric = np.vstack([np.ones(len(piece[LABEL])), piece[NUMBERS]])
    return {
        NUMBERS: numeric,
        CODES: (piece[CODES] + 1).astype(np.uint16),
        LABEL: piece[LABEL],
    }


def fit_linear(
    blocks: RDD,
    num_features: int,
    category_counts: list[int],
    class_weights: tuple[float, float],
    c_values: Sequence[float],
) -> list[LinearModel]:
    """Fit one model per C in ``c_values``, warm-starting each from the next smaller C."""
    offsets = np.cumsum(
        [1 + num_features - sum(category_counts), *category_counts]
    ).tolist()
    l2_mask = np.arange(1 + num_features) > 0

    def evaluate_loss(weights: np.ndarray) -> tuple:
        sums = sum_arrays(
            blocks.map(
                partial(_compute_loss_derivatives, weights, offsets, class_weights)
            )
        )
        lower = np.tril(sums[2:])
        return sums[0, 0], sums[1], lower + np.tril(lower, -1).T

    def objective(weights: np.ndarray, loss: float, c: float) -> float:
        return weights[1:] @ weights[1:] / 2 + c * loss

    weights, models = np.zeros(1 + num_features), {}
    loss, loss_gradient, hessian = evaluate_loss(weights)
    for c in sorted(set(c_values)):
        step_size = 1.0
        for _ in range(MAX_PASSES):
            gradient = c * loss_gradient + l2_mask * weights
            current_objective = objective(weights, loss, c)
            step = step_size * np.linalg.solve(c * hessian + np.diag(l2_mask), gradient)
            candidate = weights - step
            if gradient @ step / 2 <= TOLERANCE * current_objective:
                break
            candidate_stats = evaluate_loss(candidate)
            if objective(candidate, candidate_stats[0], c) < current_objective:
                weights, (loss, loss_gradient, hessian), step_size = (
                    candidate,
                    candidate_stats,
                    1.0,
                )
            else:
                step_size /= 2
        models[c] = LinearModel(float(candidate[0]), candidate[1:], category_counts)
    return [models[c] for c in c_values]


def _category_terms(
    weights: np.ndarray, offsets: Sequence[int], codes: np.ndarray
) -> np.ndarray:
    lookups = (
        np.append(0, weights[start:end]) for start, end in zip(offsets, offsets[1:])
    )
    return sum(
        lookup.take(column_codes) for lookup, column_codes in zip(lookups, codes)
    )


def _compute_loss_derivatives(
    weights: np.ndarray,
    offsets: list[int],
    class_weights: tuple[float, float],
    block: Block,
) -> np.ndarray:
    """Return a block's loss (row 0), gradient (row 1) and Hessian lower triangle (other rows)."""
    active = np.flatnonzero(block[NUMBERS].any(axis=1))
    numeric = block[NUMBERS][active]
    codes = block[CODES].astype(int)
    labels = block[LABEL]
    margin = weights[active] @ numeric + _category_terms(weights, offsets, codes)
    prob = (1 + np.tanh(margin / 2)) / 2
    sample_weight = np.take(class_weights, labels)
    residual = sample_weight * (prob - labels)
    weighted = numeric * (sample_weight * prob * (1 - prob))
    sums = np.zeros((2 + len(weights), len(weights)))
    gradient, hessian = sums[1], sums[2:]
    sums[0, 0] = sample_weight @ np.logaddexp(0, (1 - 2 * labels) * margin)
    gradient[active], hessian[np.ix_(active, active)] = (
        numeric @ residual,
        weighted @ numeric.T,
    )
    cardinalities = (np.diff(offsets) + 1).tolist()
    slots = [slice(start, end) for start, end in pairwise(offsets)]
    prev_bundles = []
    for columns in bundle_columns(cardinalities, MAX_BUNDLED_CODES):
        sizes = [cardinalities[column] for column in columns]
        keys, size = np.ravel_multi_index(codes[columns], sizes), math.prod(sizes)
        histogram = np.array(
            [np.bincount(keys, values, size) for values in (residual, *weighted)]
        )
        histogram = histogram.reshape(-1, *sizes)
        for axis, column in enumerate(columns, 1):
            column_slots = slots[column]
            totals = _marginalize(histogram, 0, axis)[:, 1:]
            gradient[column_slots], hessian[column_slots, active] = (
                totals[0],
                totals[1:].T,
            )
            hessian[column_slots, column_slots] = np.diag(totals[1])
        crosstabs = [(histogram[1], columns, combinations(range(len(columns)), 2))]
        for prev_columns, prev_sizes, prev_keys in prev_bundles:
            joint = np.bincount(
                prev_keys * size + keys, weighted[0], math.prod(prev_sizes) * size
            )
            axis_pairs = product(
                range(len(prev_columns)),
                range(len(prev_columns), len(prev_columns + columns)),
            )
            crosstabs.append(
                (joint.reshape(*prev_sizes, *sizes), prev_columns + columns, axis_pairs)
            )
        for joint, joint_columns, axis_pairs in crosstabs:
            for pair in axis_pairs:
                low, high = sorted(pair, key=joint_columns.__getitem__)
                totals = _marginalize(joint, high, low)[1:, 1:]
                hessian[slots[joint_columns[high]], slots[joint_columns[low]]] = totals
        prev_bundles.append((columns, sizes, keys))
    return sums


def _marginalize(histogram: np.ndarray, *axes: int) -> np.ndarray:
    return np.einsum(histogram, range(histogram.ndim), axes)
