"""Sort one bucket of suffixes and find the repeated windows within it."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_WORD_BYTES = 8


class SortedStrings:
    """Strings with ``symbol_bytes`` bytes per symbol, zero-padded to a fixed width and sorted.

    Attributes:
        lengths: Each string's length in symbols, before padding.
        ranks: Each string's position in sorted order.
        common: The longest common prefix (LCP) length of each adjacent pair in sorted order.
    """

    def __init__(
        self, strings: Sequence[bytes], width: int, symbol_bytes: int = 1
    ) -> None:
        padded_width = -(-width * symbol_bytes // _WORD_BYTES) * _WORD_BYTES
        matrix = (
            np.array(strings, f"S{padded_width}")
            .view(np.uint8)
            .reshape(len(strings), -1)
        )
        order = multikey_quicksort(matrix.view(">u8"))
        matrix = matrix[order]
        mismatches = matrix[1:] != matrix[:-1]
        self.lengths = (
            np.fromiter(map(len, strings), np.int64, len(strings)) // symbol_bytes
        )
        self.ranks = np.argsort(order)
        self.common = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1) // symbol_bytes, width
        )
        self._width = width

    def classes(self, prefix_length: int, indices: np.ndarray) -> np.ndarray:
        """Return equivalence class ids for the selected strings, grouping them by prefix."""
        return np.append(0, np.cumsum(self.common < prefix_length))[self.ranks[indices]]

    def shared_with_edges(self) -> np.ndarray:
        """Return the larger of each string's LCP lengths with the first and last sorted strings."""
        lcp_first = np.minimum.accumulate(np.append(self._width, self.common))
        lcp_last = np.minimum.accumulate(np.append(self._width, self.common[::-1]))[
            ::-1
        ]
        return np.minimum(np.maximum(lcp_first, lcp_last)[self.ranks], self.lengths)


class SuffixMatches(NamedTuple):
    """Match lengths, in symbols, for each suffix in a bucket.

    Attributes:
        along: The maximum extent of a repeated window in the sort direction; 0 if none repeats.
        against: The same in the opposite direction.
        unsettled: Windows extending at most this far in the sort direction may recur in other
            buckets. It is 0 if other suffixes already represent all such windows.
    """

    along: np.ndarray
    against: np.ndarray
    unsettled: np.ndarray


def multikey_quicksort(words: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort the rows of ``words`` (Bentley and Sedgewick, 1997).

    Each segment is partitioned three ways around a pivot word. Only the equal partition advances
    to the next word, so common prefixes are read once. All active segments are partitioned in one
    vectorized step.
    """
    order = np.arange(len(words))
    rng = np.random.default_rng(0)
    starts, sizes, depths = np.array([[0], [len(words)], [0]])
    while (is_active := (sizes > 1) & (depths < words.shape[1])).any():
        starts = starts[is_active]
        sizes = sizes[is_active]
        depths = depths[is_active]
        offsets = np.cumsum(sizes) - sizes
        segment_ids = np.repeat(np.arange(len(sizes)), sizes)
        positions = np.arange(len(segment_ids)) + (starts - offsets)[segment_ids]
        rows = order[positions]
        keys = words[rows, depths[segment_ids]].astype(np.uint64)
        pivots = keys[offsets + rng.integers(sizes)][segment_ids]
        partition_ids = 3 * segment_ids + (keys >= pivots) + (keys > pivots)
        order[positions] = rows[np.argsort(partition_ids, kind="stable")]
        counts = np.bincount(partition_ids, minlength=3 * len(sizes)).reshape(-1, 3)
        starts = (starts[:, None] + counts.cumsum(axis=1) - counts).ravel()
        sizes = counts.ravel()
        depths = (depths[:, None] + [0, 1, 0]).ravel()
    return order


def match_windows(
    leading_strings: Sequence[bytes],
    trailing_strings: Sequence[bytes],
    window_size: int,
    core_length: int,
    symbol_bytes: int = 1,
) -> SuffixMatches:
    """Find repeated windows in a bucket that was range-partitioned by ``leading_strings``.

    Each suffix is given as the text read from its core in both directions. A window combines a
    prefix of each string, so two windows are equal if both of their prefixes match.
    """
    leading, trailing = (
        SortedStrings(side, window_size, symbol_bytes)
        for side in (leading_strings, trailing_strings)
    )
    boundary_lcp = leading.shared_with_edges()
    max_leading, max_trailing, is_representative = np.zeros(
        (3, len(leading_strings)), np.int64
    )
    for leading_length in range(core_length, window_size + 1):
        trailing_length = window_size + core_length - leading_length
        indices = np.flatnonzero(
            (leading.lengths >= leading_length) & (trailing.lengths >= trailing_length)
        )
        if not len(indices):
            continue
        keys = leading.classes(leading_length, indices) * len(
            leading_strings
        ) + trailing.classes(trailing_length, indices)
        order = np.argsort(keys)
        indices, keys = indices[order], keys[order]
        is_first = np.append(True, keys[1:] != keys[:-1])
        repeated = indices[~(is_first & np.append(is_first[1:], True))]
        max_leading[repeated] = leading_length
        max_trailing[repeated] = np.maximum(max_trailing[repeated], trailing_length)
        is_representative[
            indices[is_first & (boundary_lcp[indices] >= leading_length)]
        ] = 1
    return SuffixMatches(max_leading, max_trailing, boundary_lcp * is_representative)
