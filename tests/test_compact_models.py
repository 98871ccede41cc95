"""Tests that large-table models train without feature vectors and with no loss of quality."""

import subprocess
import sys
import weakref
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark import cloudpickle

from stayscope.features.preprocessor import CODES, FEATURES, NUMBERS, Preprocessor
from stayscope.features.recipe import Recipe
from stayscope.models import boosting, compact, families, growing, held_out, newton
from stayscope.models.blocks import as_numpy
from stayscope.models.encoder import build_encoder
from stayscope.models.ensemble import TreeEnsemble
from stayscope.models.packed import Packing
from stayscope.models.splits import (
    ONE_ROW,
    TreeTraversal,
    Grid,
    TreeParams,
    create_root,
)
from stayscope.models.training import TrainingSet, tree_count
from stayscope.operators.scores import SCORE
from stayscope.schema import ID, LABEL
from stayscope.sources.scratch import materialize_to_parquet
from tests.support import pairwise_auc


@pytest.fixture(scope="module")
def frame():
    """Synthetic data whose label depends on one numeric and one categorical feature."""
    rng, num_rows = np.random.default_rng(0), 1500
    days = rng.integers(0, 30, num_rows)
    kind = rng.integers(0, 6, num_rows)
    label = rng.logistic(size=num_rows) < (days - 22) / 5 + 2 * (kind == 3)
    numeric = {"days": days, "noise": rng.integers(0, 9, num_rows), "same": 1}
    categorical = {
        "kind": kind.astype(str),
        "desk": rng.integers(0, 3, num_rows).astype(str),
    }
    return pd.DataFrame(
        {ID: range(num_rows), LABEL: label.astype(int)} | numeric | categorical
    )


@pytest.fixture(scope="module")
def training(spark, frame):
    return TrainingSet.of(
        materialize_to_parquet(spark.createDataFrame(frame).coalesce(2))
    )


@pytest.fixture
def treat_as_large(monkeypatch):
    """Return a callable that forces the large-table path and makes vector assembly fail."""

    def force_compact_path():
        monkeypatch.setattr(compact, "MAX_VECTOR_CELLS", 0)
        monkeypatch.delattr("stayscope.features.preprocessor.Preprocessor.vectors")

    return force_compact_path


def collect_scores(classifier, df):
    return classifier.score(df).toPandas().sort_values(ID)[SCORE].to_numpy()


def test_batched_logistic_fits_each_converge(frame, training, treat_as_large):
    family = families.LOGISTIC_REGRESSION
    labels = frame[LABEL].to_numpy()
    vectors = sorted(
        training.preprocessor.vectors(training.rows, family.encoding).collect()
    )
    features = np.array([[1, *row.features.toArray()] for row in vectors])
    sample_weights = len(labels) / (2 * np.bincount(labels)[labels])
    treat_as_large()
    with compact.CompactFits(training, family) as trainer:
        models = trainer.fit([family.settings({"C": cost}) for cost in (5.0, 0.1)])
    for cost, model in zip((5.0, 0.1), models):
        probs = 1 / (1 + np.exp(-features @ [model.intercept, *model.importances]))
        gradient = cost * features.T @ (sample_weights * (probs - labels)) + [
            0,
            *model.importances,
        ]
        np.testing.assert_allclose(gradient, 0, atol=1e-4)


@pytest.mark.parametrize("categories", [[700, 1, 3, 0, 9], [15], [255]])
def test_packing_preserves_bin_indices_and_histograms(categories):
    rng, num_rows = np.random.default_rng(1), 400
    numeric = np.array([rng.integers(0, 16, num_rows), np.ones(num_rows)])
    codes = np.array([rng.integers(-1, size, num_rows) for size in categories])
    grid = Grid.of(numeric, categories, 64)
    bins = grid.binned(numeric, codes)
    packing = Packing.of(grid)
    packed, node_ids, weights = packing.pack(bins), *rng.integers(0, 3, (2, num_rows))
    assert len(packed) < len(bins)
    expected = np.zeros((4, len(grid.slot) + 1))
    np.add.at(expected, (node_ids, -1), weights)
    for column, bin_indices in enumerate(bins.astype(int)):
        assert list(packing.places(packed, column)) == list(bin_indices)
        np.add.at(expected, (node_ids, grid.starts[column] + bin_indices), weights)
    np.testing.assert_array_equal(
        packing.histograms(packed, node_ids, weights, 4), expected
    )


def test_held_out_auc_is_exact_across_blocks_ranges_and_ties(spark, frame, monkeypatch):
    monkeypatch.setattr(held_out, "RANGE_ROWS", 100)
    numeric = np.array([frame.days, frame[ID]], float)
    labels = frame[LABEL].to_numpy()
    dataset = {NUMBERS: numeric, CODES: np.empty((0, len(frame)), int), LABEL: labels}
    models = [
        newton.LinearModel(0, np.array(w), [])
        for w in ([0.1, 0], [0.1, 1e-3], [0.0, 0])
    ]

    def compute_aucs(indices):
        parts = np.array_split(indices, 4) if len(indices) else []
        blocks = [
            {name: values[..., part] for name, values in dataset.items()}
            for part in parts
        ]
        return held_out.compute_roc_aucs(
            spark.sparkContext.parallelize(blocks, 2), len(indices), models
        )

    expected = [
        pairwise_auc(labels, model.probabilities(numeric, dataset[CODES]))
        for model in models
    ]
    assert compute_aucs(np.arange(len(frame))) == pytest.approx(expected, abs=1e-12)
    assert compute_aucs(np.flatnonzero(labels)) == compute_aucs([]) == [None] * 3


def test_bundled_features_match_dense_gradient_and_hessian():
    rng = np.random.default_rng(2)
    cardinalities = [2, 300, 5, 0, 3, 12, 4]
    codes = np.array([rng.integers(-1, size, 500) for size in cardinalities])
    numeric = rng.normal(size=(2, 500))
    labels = rng.integers(0, 2, 500)
    one_hot = [
        column == np.arange(size)[:, None] for column, size in zip(codes, cardinalities)
    ]
    features = np.vstack([np.ones(500), numeric, *one_hot])
    weights = rng.normal(size=len(features))
    offsets = np.cumsum([3, *cardinalities]).tolist()
    block = newton.linear_block({NUMBERS: numeric, CODES: codes, LABEL: labels})
    derivatives = newton._compute_loss_derivatives(weights, offsets, (1.0, 1.0), block)
    probs = 1 / (1 + np.exp(-weights @ features))
    hessian = (features * probs * (1 - probs)) @ features.T
    np.testing.assert_allclose(derivatives[1], features @ (probs - labels), atol=1e-10)
    np.testing.assert_allclose(np.tril(derivatives[2:]), np.tril(hessian), atol=1e-10)


def test_batch_encoder_matches_spark_encoding(spark, as_if_huge):
    df = spark.range(400, numPartitions=2).selectExpr(
        f"id AS {ID}",
        "if(id % 7 = 0, NULL, id * id) AS days",
        "if(id % 5 = 0, double('NaN'), sqrt(id)) AS rate",
        "if(id % 3 = 0, NULL, concat('é', id DIV 100)) AS kind",
        "string(id) AS note",
    )
    config = Recipe(clipped=["days"], log_scaled=["rate"])
    preprocessor = Preprocessor.fit(df.where(f"{ID} < 250"), config)
    assert list(preprocessor.vocabulary.inlined) == ["kind"]
    batch = preprocessor.gathered(df).toArrow().sort_by(ID)[FEATURES].combine_chunks()
    for encoding in {family.encoding for family in families.FAMILIES.values()}:
        expected = preprocessor.compact(df, encoding).toArrow().sort_by(ID)
        for name, actual in (
            build_encoder(preprocessor, encoding).encode(batch[9:]).items()
        ):
            np.testing.assert_array_equal(
                actual, as_numpy(expected[name].combine_chunks())[:, 9:]
            )


def test_encoder_unpickles_without_stayscope_installed(training):
    pickled = cloudpickle.dumps(
        build_encoder(training.preprocessor, families.TREE_ENCODING)
    )
    script = "import pickle, sys; sys.modules['stayscope'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run([sys.executable, "-c", script], input=pickled, check=True)


def fit_and_score(training, family, candidates, together):
    """Fit the candidates as a batch or individually, and score the training set with each."""
    param_sets = list(map(family.settings, candidates))
    preprocessor = training.preprocessor
    with compact.CompactFits(training, family) as trainer:
        models = (
            trainer.fit(param_sets)
            if together
            else [trainer.fit([params])[0] for params in param_sets]
        )
    batch = (
        preprocessor.gathered(training.rows)
        .toArrow()
        .sort_by(ID)[FEATURES]
        .combine_chunks()
    )
    block = build_encoder(preprocessor, family.encoding).encode(batch)
    return [
        model.probabilities(block[NUMBERS], block[CODES]).tolist() for model in models
    ]


def test_forests_of_different_sizes_and_depths_reuse_trees(training, monkeypatch):
    shapes = [(5, 2), (2, 13), (3, 3)]
    tree_depths = []
    candidates = [
        {"n_estimators": num_trees, "max_depth": depth} for num_trees, depth in shapes
    ]
    expected = fit_and_score(
        training, families.RANDOM_FOREST, candidates, together=False
    )

    def spy_grow(blocks, grid, params, roots):
        tree_depths.extend([params.max_depth] * len(roots))
        return growing.grow(blocks, grid, params, roots)

    monkeypatch.setattr(compact, "grow", spy_grow)
    assert (
        fit_and_score(training, families.RANDOM_FOREST, candidates, together=True)
        == expected
    )
    assert tree_depths == [13, 13, 3, 2, 2]


def test_boosted_models_with_different_max_iter_reuse_rounds(training, monkeypatch):
    family = families.GRADIENT_BOOSTING
    grown_trees = []
    candidates = [{"max_iter": rounds, "max_depth": 2} for rounds in (2, 4, 1)]
    expected = fit_and_score(training, family, candidates, together=False)

    def spy_grow(*args):
        grown_trees.extend(trees := growing.grow(*args))
        return trees

    monkeypatch.setattr(boosting, "grow", spy_grow)
    assert fit_and_score(training, family, candidates, together=True) == expected
    assert len(grown_trees) == 4


def test_batched_boosting_applies_early_stopping_per_model(training, monkeypatch):
    monkeypatch.setattr(compact, "EARLY_STOPPING_ROWS", 100)
    monkeypatch.setattr(compact, "BOOSTED_TOGETHER", 3)
    param_names = "learning_rate", "max_iter", "max_depth", "min_samples_leaf"
    param_values = [(0.1, 1, 2, 20), (1.0, 5, 4, 1), (0.1, 5, 1, 200), (0.2, 2, 1, 20)]
    family = families.GRADIENT_BOOSTING
    param_sets = [
        family.settings(dict(zip(param_names, values), subsample=0.8))
        for values in param_values
    ]
    with compact.CompactFits(training, family) as trainer:
        batched = trainer.fit(param_sets)
        individual = [trainer.fit([params])[0] for params in param_sets]
    assert tree_count(individual[1]) < tree_count(individual[2]) == 5
    for actual, expected in zip(batched, individual, strict=True):
        assert np.array_equal(
            np.concatenate(actual.trees), np.concatenate(expected.trees)
        )


def test_deep_forest_skips_distributed_histograms_for_small_nodes(
    training, monkeypatch
):
    family = families.RANDOM_FOREST
    run_pass = growing._run_pass
    row_fractions = []
    candidates = [
        {"n_estimators": 3, "max_depth": 12, "min_samples_leaf": 2, "max_features": 0.5}
    ]

    def spy_run_pass(blocks, packing, steps, kept):
        for step in steps.values():
            if len(step.tree) > 1:
                row_fractions.extend(
                    step.tree["rows"][step.nodes] / step.tree["rows"][0]
                )
        return run_pass(blocks, packing, steps, kept)

    monkeypatch.setattr(growing, "_run_pass", spy_run_pass)
    scores = fit_and_score(training, family, candidates, together=True)
    assert min(row_fractions) > growing.SUBTREE_ROW_FRACTION
    monkeypatch.setattr(growing, "SHALLOW_FOREST_DEPTH", 30)
    monkeypatch.setattr(growing, "UNSHUFFLED_CELLS", 0)
    assert fit_and_score(training, family, candidates, together=True) == scores
    assert min(row_fractions) < growing.SUBTREE_ROW_FRACTION


def test_subtree_scans_only_smaller_children_and_is_independent_of_batch_size(
    frame, monkeypatch
):
    numeric = np.array([frame.days, frame.noise], float)
    codes = np.array([frame.kind], int)
    grid = Grid.of(numeric, [6], 64)
    cell_sums = growing._cell_sums
    row_counts = []
    train_data = grid.binned(numeric, codes), ONE_ROW + frame[LABEL].to_numpy()

    def spy_cell_sums(cells, counts, rows, position, shape):
        row_counts.append(len(rows))
        return cell_sums(cells, counts, rows, position, shape)

    monkeypatch.setattr(growing, "_cell_sums", spy_cell_sums)
    tree = growing._grow_subtree(
        create_root(1, 0), grid, TreeParams(20, 2, 8, 6), *train_data
    )
    assert len(tree) > 200 and max(row_counts[1:4]) <= row_counts[0] / 2
    for num_nodes in (1, 3):
        monkeypatch.setattr(growing, "CELLS_AT_ONCE", num_nodes * len(grid.slot))
        assert np.array_equal(
            growing._grow_subtree(
                create_root(1, 0), grid, TreeParams(20, 2, 8, 6), *train_data
            ),
            tree,
        )


def test_single_traversal_matches_truncated_trees_at_each_depth(frame):
    numeric = np.array([frame.days, frame.same, frame.noise])
    codes = np.array([frame.kind], int)
    grid = Grid.of(numeric, [6], 64)
    train_data = grid.binned(numeric, codes), ONE_ROW + frame[LABEL].to_numpy()
    tree = growing._grow_subtree(
        create_root(1, 0), grid, TreeParams(9, 2, 9, 9), *train_data
    )
    test_data = 1.5 * numeric - 3, codes - 1
    actual = TreeTraversal(grid, tree).values(
        grid.cells(grid.binned(*test_data)), [30, 0, 4]
    )
    for depth in (0, 4, 30):
        expected = TreeEnsemble(
            grid, [compact._truncate_tree(tree, depth)], 9
        ).probabilities(*test_data)
        assert list(actual[depth]) == list(expected)


def test_deep_boosted_trees_skip_distributed_histograms_for_small_nodes(
    training, monkeypatch
):
    family = families.GRADIENT_BOOSTING
    run_pass = growing._run_pass
    row_fractions = []
    candidates = [{"max_iter": 2, "max_depth": 12, "min_samples_leaf": 5}]

    def spy_run_pass(blocks, packing, steps, kept):
        for step in steps.values():
            if len(step.tree) > 1:
                row_fractions.extend(
                    step.tree["rows"][step.nodes] / step.tree["rows"][0]
                )
        return run_pass(blocks, packing, steps, kept)

    monkeypatch.setattr(growing, "_run_pass", spy_run_pass)
    scores = fit_and_score(training, family, candidates, together=True)
    assert min(row_fractions) > growing.SUBTREE_ROW_FRACTION
    monkeypatch.setattr(growing, "SHALLOW_FOREST_DEPTH", 30)
    assert fit_and_score(training, family, candidates, together=True) == scores
    assert min(row_fractions) < growing.SUBTREE_ROW_FRACTION
