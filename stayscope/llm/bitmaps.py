"""Bitmaps that represent sets of rows within a shard, packed 64 rows per machine word."""

import numpy as np

_WORD = np.dtype("<u8")
_WORD_BITS = 64


def build_prefix_bitmaps(orderings: np.ndarray, rows_per_page: int) -> np.ndarray:
    """Build cumulative bitmaps of the first 0, 1, 2, ... pages of each row ordering.

    The bitmap of any contiguous page range is then the XOR of two prefix bitmaps.
    """
    num_rows = orderings.shape[1]
    pages = np.arange(num_rows) // rows_per_page + 1
    prefixes = np.zeros(
        (len(orderings), pages[-1] + 1, -(-num_rows // _WORD_BITS)), _WORD
    )
    for bitmaps, ordering in zip(prefixes, orderings):
        word_indices, bit_offsets = np.divmod(ordering, _WORD_BITS)
        np.bitwise_or.at(
            bitmaps, (pages, word_indices), np.uint64(1) << bit_offsets.astype(_WORD)
        )
        np.bitwise_or.accumulate(bitmaps, out=bitmaps)
    return prefixes


def count_memberships(bitmaps: np.ndarray, num_rows: int) -> np.ndarray:
    """Count how many of the bitmaps contain each row.

    Counts are bit-sliced, with one bit plane per binary digit. Each step adds one half of the
    partial counts to the other, and only the final bit planes are unpacked.
    """
    bit_planes = [bitmaps]
    while len(bit_planes[0]) > 1:
        if len(bit_planes[0]) % 2:
            bit_planes = [
                np.vstack([plane, np.zeros_like(plane[0])]) for plane in bit_planes
            ]
        bit_planes = _add_halves(bit_planes)
    counts = np.zeros(num_rows, np.min_scalar_type(len(bitmaps)))
    for plane in reversed(bit_planes):
        counts += counts + np.unpackbits(
            plane.view(np.uint8), count=num_rows, bitorder="little"
        )
    return counts


def _add_halves(bit_planes: list[np.ndarray]) -> list[np.ndarray]:
    half = len(bit_planes[0]) // 2
    (left, right), *higher_planes = (
        (plane[:half], plane[half:]) for plane in bit_planes
    )
    sum_planes, carry = [left ^ right], left & right
    for left, right in higher_planes:
        partial_sum = left ^ right
        sum_planes.append(partial_sum ^ carry)
        carry = (left & right) | (partial_sum & carry)
    return [*sum_planes, carry]
