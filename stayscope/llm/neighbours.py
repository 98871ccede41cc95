"""Approximate nearest neighbours by query-aware LSH collision counting (Huang et al., 2015).

Each hash table holds the vectors sorted by one random projection. A vector collides with a query
in a table if it falls within a window centred on the query. Widening the windows replaces
rehashing at a larger radius. At each radius, the candidates with the most collisions are verified
by exact distance, until the radius reaches the current k-th nearest neighbour. At that distance,
all vectors that meet the collision threshold are verified.

Windows are expanded to page boundaries, which can only add collisions. Each window is then the
difference of two precomputed prefix bitmaps, so its cost is independent of its width.

Vectors, including duplicates, are hash-partitioned into shards of bounded size, and queries into
blocks. Each task indexes one shard and searches it for one block; only top-k results are merged.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayscope.functions.values import is_finite
from stayscope.llm.bitmaps import count_memberships, build_prefix_bitmaps
from stayscope.llm.corpus import is_skewed, staged

DEFAULT_NEIGHBOUR_COUNT = 10
SHARD_ROWS = 16_384
BLOCK_QUERIES = 8192
# Limit on total vector elements per shard or block, so higher dimensions mean fewer vectors each.
MAX_ELEMENTS_PER_PARTITION = 2**22

_QUERIES_PER_BATCH = 256
# The index uses one bit per table, page and vector: 64 MB for a full shard.
_PAGE_COUNT = 256
_INITIAL_WINDOW_PAGES = 4
_RADIUS_GROWTH = 4
_CANDIDATES_PER_NEIGHBOUR = 8
_RESULT_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class LSHConfig:
    """Parameters for LSH collision counting.

    Attributes:
        tables: The number of hash tables, one per random projection.
        window: The window half-width, as a multiple of the search radius.
        miss_rate: The maximum false negative probability for a vector within the radius.
        seed: The random seed for the projections.
    """

    tables: int = 128
    window: float = 1.5
    miss_rate: float = 0.03
    seed: int = 42

    @property
    def threshold(self) -> int:
        """Return the highest collision threshold that satisfies the miss rate."""
        collision_prob = math.erf(self.window / math.sqrt(2))
        n = self.tables
        pmf = (
            math.comb(n, k) * collision_prob**k * (1 - collision_prob) ** (n - k)
            for k in range(n)
        )
        return max(sum(cdf <= self.miss_rate for cdf in accumulate(pmf)), 1)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = DEFAULT_NEIGHBOUR_COUNT,
    config: LSHConfig = LSHConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return each query's ``count`` approximate nearest neighbours with ``rank`` and ``score``.

    ``score`` is the double-precision Euclidean distance, with ties broken by the smaller id.
    A query excludes its own id and only matches vectors of the same dimension; if there are fewer
    than ``count``, all are returned. Rows are dropped if the id or vector is null, or the vector is
    empty, all zeros, or contains a null or non-finite value. Duplicate ids count once, at their
    minimum distance. Other columns are ignored, and empty input produces an empty result.
    """
    vectors_df, queries_df = (
        _filter_valid_vectors(df, id_column, vector_column) for df in (vectors, queries)
    )
    # Co-locate rows with the same id so one task can deduplicate them, unless the ids are skewed.
    has_skewed_ids = is_skewed(
        vectors_df.select("id").union(queries_df.select("id")), "id"
    )
    if has_skewed_ids:
        vectors_df = staged(vectors_df.distinct())
        queries_df = staged(queries_df.distinct())
    partition_hash = F.xxhash64("id", "vector") if has_skewed_ids else F.xxhash64("id")
    num_shards = _partition_count(vectors_df, shard_rows)
    num_blocks = _partition_count(queries_df, block_queries)
    group_cols = ["length", "shard", "block"]
    vectors_df = vectors_df.withColumns(
        {
            "shard": _assign_partition(partition_hash, num_shards),
            "block": _explode_partition_ids(num_blocks),
        }
    )
    queries_df = queries_df.withColumns(
        {
            "block": _assign_partition(partition_hash, num_blocks),
            "shard": _explode_partition_ids(num_shards),
        }
    )
    candidates = (
        vectors_df.groupBy(*group_cols)
        .cogroup(queries_df.groupBy(*group_cols))
        .applyInArrow(
            lambda shard, block: _search_shard(shard, block, count, config),
            _RESULT_SCHEMA,
        )
    )
    if has_skewed_ids:
        candidates = candidates.groupBy("query_id", "vec_id").agg(
            F.min("score").alias("score")
        )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= count)


class CollisionIndex:
    """An index of one shard's vectors, sorted by each projection and split into pages."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, config: LSHConfig) -> None:
        self._ids = ids
        self._vectors = vectors
        self._hashing = config
        rng = np.random.default_rng(config.seed)
        self._directions = rng.standard_normal((config.tables, vectors.shape[1]))
        projected = self._project(vectors)
        sort_indices = np.argsort(projected, axis=1)
        page_size = math.ceil(len(ids) / _PAGE_COUNT)
        first_rows = np.arange(0, len(ids), page_size)
        last_rows = np.minimum(first_rows + page_size, len(ids)) - 1
        self._page_lows = np.take_along_axis(
            projected, sort_indices[:, first_rows], axis=1
        )
        self._page_highs = np.take_along_axis(
            projected, sort_indices[:, last_rows], axis=1
        )
        self._prefixes = build_prefix_bitmaps(sort_indices, page_size)
        self.verified = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, count: int
    ) -> list[tuple]:
        """Return the ids and distances of each query's approximate nearest neighbours."""
        centres = self._project(queries)
        unverified = self._ids != query_ids[:, None]
        nearest = [(self._ids[:0], np.empty(0))] * len(queries)
        kth_distances = np.full(len(queries), np.inf)

        def verify_candidates(query_idx: int, candidate_mask: np.ndarray) -> None:
            rows = np.flatnonzero(candidate_mask & unverified[query_idx])
            unverified[query_idx, rows] = False
            distances = self._distances(queries[query_idx], rows)
            in_range = distances <= kth_distances[query_idx]
            nearest[query_idx] = _merge_nearest(
                [nearest[query_idx], (self._ids[rows[in_range]], distances[in_range])],
                count,
            )
            if len(nearest[query_idx][1]) == count:
                kth_distances[query_idx] = nearest[query_idx][1][-1]

        radii = self._first_radii(centres)
        active = np.arange(len(queries))
        while len(active):
            for query_idx, collisions in zip(
                active, self._collisions(centres[:, active], radii[active])
            ):
                verify_candidates(
                    query_idx,
                    _top_candidate_mask(collisions, _CANDIDATES_PER_NEIGHBOUR * count),
                )
            # Queries that still have too few neighbours skip straight to unbounded windows.
            active = np.flatnonzero(
                (radii < kth_distances) & np.isfinite(kth_distances)
            )
            radii = np.minimum(radii * _RADIUS_GROWTH, kth_distances)
        threshold = self._hashing.threshold
        for query_idx, collisions in enumerate(
            self._collisions(centres, kth_distances)
        ):
            verify_candidates(query_idx, collisions >= threshold)
        return nearest

    def _project(self, vectors: np.ndarray) -> np.ndarray:
        return np.nan_to_num(self._directions @ vectors.T)

    def _first_radii(self, centres: np.ndarray) -> np.ndarray:
        """Choose initial radii so that a typical window spans a few pages on each side."""
        pages = _places(self._page_highs, centres, "left")
        last_page = self._page_lows.shape[1] - 1
        lower_bounds = np.take_along_axis(
            self._page_lows, np.maximum(pages - _INITIAL_WINDOW_PAGES, 0), 1
        )
        end_pages = np.minimum(pages + _INITIAL_WINDOW_PAGES, last_page)
        widths = np.take_along_axis(self._page_highs, end_pages, 1) - lower_bounds
        return np.median(widths, axis=0) / (
            2 * self._hashing.window
        ) + _rounding_tolerance(centres)

    def _collisions(
        self, centres: np.ndarray, radii: np.ndarray
    ) -> Iterator[np.ndarray]:
        """For each query, yield the number of tables in which each vector is within its window."""
        half_widths = self._hashing.window * radii + _rounding_tolerance(centres)
        start_pages = _places(self._page_highs, centres - half_widths, "left")
        end_pages = _places(self._page_lows, centres + half_widths, "right")
        tables = np.arange(self._hashing.tables)
        for start, end in zip(start_pages.T, end_pages.T):
            windows = self._prefixes[tables, end]
            windows ^= self._prefixes[tables, start]
            yield count_memberships(windows, len(self._ids))

    def _distances(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        self.verified += len(rows)
        differences = self._vectors.take(rows, axis=0)
        differences -= query
        return np.sqrt(np.square(differences, out=differences).sum(axis=1))


def _places(tables: np.ndarray, points: np.ndarray, side: str) -> np.ndarray:
    """Return the insertion indices for each row of points in the corresponding sorted table."""
    return np.array(
        [np.searchsorted(table, row, side) for table, row in zip(tables, points)]
    )


def _rounding_tolerance(centres: np.ndarray) -> np.ndarray:
    """Return a positive bound on the rounding error between projections of equal vectors."""
    return 1e-9 * np.abs(centres).max(axis=0) + np.finfo(float).tiny


def _top_candidate_mask(collisions: np.ndarray, num_candidates: int) -> np.ndarray:
    """Return a mask of the top ``num_candidates`` vectors by collision count, including ties."""
    cumulative_counts = np.cumsum(np.bincount(collisions))
    return collisions >= int(
        np.searchsorted(cumulative_counts, len(collisions) - num_candidates, "right")
    )


def _merge_nearest(
    candidates: list[tuple], count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge lists of ids and distances into the ``count`` nearest distinct ids."""
    ids, distances = map(np.concatenate, zip(*candidates))
    order = np.lexsort([ids, distances])
    top_indices = order[np.sort(np.unique(ids[order], return_index=True)[1])[:count]]
    return ids[top_indices], distances[top_indices]


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = df.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(vector_column).alias("vector"),
        F.size(vector_column).alias("length"),
    )
    all_finite = F.forall("vector", is_finite)
    has_non_zero = F.exists("vector", lambda x: x != 0)
    return vectors.filter(F.isnotnull("id") & all_finite & has_non_zero)


def _partition_count(df: DataFrame, rows_per_partition: int) -> int:
    num_rows, num_elements = df.agg(F.count("*"), F.sum("length")).first()
    return max(
        math.ceil(num_rows / rows_per_partition),
        math.ceil((num_elements or 1) / MAX_ELEMENTS_PER_PARTITION),
    )


def _assign_partition(partition_hash: Column, num_partitions: int) -> Column:
    return F.pmod(partition_hash, F.lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


def _as_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.sort_by("id")
    flat_values = table["vector"].combine_chunks().flatten().to_numpy()
    return table["id"].to_numpy(), flat_values.astype(float).reshape(len(table), -1)


def _search_shard(
    shard: pa.Table, block: pa.Table, count: int, config: LSHConfig
) -> pa.Table:
    """Search one shard for one block of queries."""
    nearest_by_query = {}
    if len(shard) and len(block):
        query_ids, queries = _as_arrays(block)
        with np.errstate(over="ignore", invalid="ignore"):
            index = CollisionIndex(*_as_arrays(shard), config)
            for start in range(0, len(queries), _QUERIES_PER_BATCH):
                batch = slice(start, start + _QUERIES_PER_BATCH)
                results = index.search(query_ids[batch], queries[batch], count)
                for query_id, nearest in zip(query_ids[batch].tolist(), results):
                    nearest_by_query[query_id] = _merge_nearest(
                        [nearest_by_query.get(query_id, nearest), nearest], count
                    )
    rows = [
        {"query_id": query_id, "vec_id": vec_id, "score": score}
        for query_id, nearest in nearest_by_query.items()
        for vec_id, score in zip(*nearest)
    ]
    types = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    return pa.Table.from_pylist(rows, pa.schema(types))
