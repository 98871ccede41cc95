"""Test that collision-counting LSH achieves high recall while verifying few candidates."""

from collections import defaultdict

import numpy as np
import pytest

from stayscope.llm import queries
from stayscope.llm.bitmaps import count_memberships, build_prefix_bitmaps
from stayscope.llm.neighbours import CollisionIndex, LSHConfig, find_nearest_neighbours
from stayscope.sources.tables import create_local_dataframe, read_table
from tests.llm.support import with_conflicting_columns
from tests.support import NAN, collect_column

SCHEMA = "vec_id long, embedding array<double>"


def check_neighbours_and_compute_recall(
    neighbours_df, vectors: np.ndarray, query_ids: range
) -> float:
    """Check ranks and distances, and return recall@10 against brute force. IDs are row indices."""
    rows_by_query, hits = defaultdict(list), 0
    for row in neighbours_df.orderBy("rank").collect():
        rows_by_query[row.query_id].append(row)
    assert sorted(rows_by_query) == list(query_ids)
    for query_id, rows in rows_by_query.items():
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        ids = [r.vec_id for r in rows]
        assert [row.rank for row in rows] == list(range(1, 11)) and query_id not in ids
        assert [row.score for row in rows] == pytest.approx(
            sorted(distances[ids]), rel=1e-12
        )
        hits += len(set(ids) & set(np.argsort(distances)[1:11]))
    return hits / (10 * len(query_ids))


def test_query_meets_recall_target_on_sample_embeddings(spark, medium_dir):
    vectors_df = read_table(spark, medium_dir, "embeddings").orderBy("vec_id")
    vectors = np.array(collect_column(vectors_df, "embedding"))
    neighbours_df = queries.embedding_neighbours(spark, medium_dir)
    assert (
        check_neighbours_and_compute_recall(
            neighbours_df, vectors, range(0, len(vectors), 100)
        )
        >= 0.9
    )


def test_meets_recall_target_across_shards_blocks_and_scales(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 24)) * rng.choice([1e-4, 1, 1e5], size=(3000, 1))
    vectors_df = create_local_dataframe(spark, enumerate(vectors.tolist()), SCHEMA)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    neighbours_df = find_nearest_neighbours(
        vectors_df, queries_df, shard_rows=1000, block_queries=60
    )
    assert (
        check_neighbours_and_compute_recall(neighbours_df, vectors, range(0, 3000, 20))
        >= 0.95
    )


def test_search_prunes_most_vectors_before_verification():
    vectors = np.random.default_rng(0).normal(size=(10_000, 16))
    index = CollisionIndex(np.arange(10_000), vectors, LSHConfig())
    index.search(np.arange(20), vectors[:20], 10)
    assert index.verified < 0.05 * 20 * 10_000


@pytest.mark.parametrize(("tables", "rows"), [(1, 1), (7, 64), (128, 1000), (300, 131)])
def test_bitmaps_count_window_memberships_per_row(tables, rows):
    rng, page_rows = np.random.default_rng(0), 5
    orders = np.array([rng.permutation(rows) for _ in range(tables)])
    prefixes = build_prefix_bitmaps(orders, page_rows)
    starts, ends = np.sort(rng.integers(prefixes.shape[1], size=(2, tables)), axis=0)
    members = [
        order[a * page_rows : b * page_rows]
        for order, a, b in zip(orders, starts, ends)
    ]
    windows = prefixes[range(tables), starts] ^ prefixes[range(tables), ends]
    assert (
        count_memberships(windows, rows)
        == np.bincount(np.concatenate(members), minlength=rows)
    ).all()
    assert (count_memberships(prefixes[:, -1], rows) == tables).all()


def test_duplicate_vectors_spanning_pages_are_returned_in_id_order():
    vectors = np.random.default_rng(0).normal(size=(3000, 8))
    vectors[::3] = vectors[0]
    index = CollisionIndex(np.arange(3000), vectors, LSHConfig())
    ((ids, distances),) = index.search(np.array([6]), vectors[[6]], 4)
    assert (ids.tolist(), distances.tolist()) == ([0, 3, 9, 12], [0, 0, 0, 0])


def test_breaks_ties_by_smallest_id_and_ignores_invalid_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, NAN],
        [float("inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        *((n, [1.0, 2.0]) for n in range(10, 60)),
        (11, [1.0, 2.0]),
    ]
    rows += [(None, [1.0, 2.0]), (70, [3.0]), (71, [-1.0]), (72, [1.0, 1.0, 1.0])]
    vectors_df = with_conflicting_columns(create_local_dataframe(spark, rows, SCHEMA))
    queries_df = vectors_df.filter("vec_id < 10 OR vec_id IN (11, 70, 72)")
    neighbours_df = find_nearest_neighbours(
        vectors_df, queries_df, count=3, shard_rows=10
    )
    expected = [(11, 1, 10, 0.0), (11, 2, 12, 0.0), (11, 3, 13, 0.0), (70, 1, 71, 4.0)]
    assert sorted(neighbours_df.collect()) == expected


def test_empty_input_returns_no_neighbours(spark):
    empty_df = create_local_dataframe(spark, [], SCHEMA)
    assert find_nearest_neighbours(empty_df, empty_df).count() == 0
