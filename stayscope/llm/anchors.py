"""Winnowing: sample suffixes of a text to cover all its sliding windows (Schleimer et al., 2003).

A window's anchor (minimizer) is the position of its lowest-hashing k-gram, or core. It depends only
on the window's bytes, so identical windows have their anchors at the same offset. Adjacent windows
usually share an anchor, which leaves about two anchors per window length.
"""

from typing import NamedTuple

import numpy as np

# Hash long texts in batches that fit in the CPU cache.
_WINDOWS_PER_BATCH = 2**15
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class Anchors(NamedTuple):
    """Parallel arrays of each anchor's k-gram hash, position, and the span its windows cover."""

    keys: np.ndarray
    places: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def choose_core_length(window_size: int) -> int:
    """Choose a k-gram length that is long enough to be selective but keeps anchors sparse."""
    return max(window_size // 8, 1)


def find_anchors(text: bytes | np.ndarray, window_size: int) -> Anchors:
    """Return the anchors of a byte or word-hash sequence in order. Each window has exactly one."""
    data = np.asarray(memoryview(text))
    k = choose_core_length(window_size)
    anchor_batches = [np.empty((4, 0), np.int64)]
    for offset in range(0, len(data) - window_size + 1, _WINDOWS_PER_BATCH):
        hashes = _hash_cores(
            data[offset : offset + _WINDOWS_PER_BATCH + window_size - 1], k
        )
        minimizers = _sliding_argmin(hashes, window_size - k + 1)
        change_points = np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1
        bounds = np.concatenate([[0], change_points, [len(minimizers)]])
        positions = minimizers[bounds[:-1]]
        spans = offset + bounds[:-1], offset + window_size - 1 + bounds[1:]
        anchor_batches.append(
            [hashes[positions].view(np.int64), offset + positions, *spans]
        )
    return Anchors(*np.concatenate(anchor_batches, axis=1))


def _doubling_steps(width: int) -> list[int]:
    """Return the shifts that grow a span from 1 to ``width`` by doubling; the last may overlap."""
    return [
        min(2**power, width - 2**power) for power in range((width - 1).bit_length())
    ]


def _hash_cores(data: np.ndarray, k: int) -> np.ndarray:
    hashes = data.astype(np.uint64)
    multiplier = _HASH_MULTIPLIER
    for step in _doubling_steps(k):
        hashes = hashes[:-step] * np.uint64(multiplier) + hashes[step:]
        multiplier = (multiplier * multiplier + 2) % 2**64
    return (hashes ^ (hashes >> np.uint64(32))) * np.uint64(_HASH_MULTIPLIER)


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return each sliding window's leftmost argmin by packing indices into the hashes' low bits."""
    index_mask = np.uint64(2**32 - 1)
    minima = (hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(width):
        minima = np.minimum(minima[:-step], minima[step:])
    return (minima & index_mask).view(np.int64)
