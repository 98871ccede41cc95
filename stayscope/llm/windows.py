"""Byte and word windows that define the minimum repeat length and how suffixes are serialized."""

import re
import zlib
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from stayscope.llm.anchors import Anchors, choose_core_length, find_anchors
from stayscope.llm.suffix_sort import SuffixMatches, match_windows

Span = tuple[int, int]

_TYPICAL_WORD_BYTES = 8
_RANK_BYTES = 4


@dataclass(frozen=True)
class ByteWindow:
    """A sliding window of ``size`` consecutive bytes."""

    size: int

    @property
    def usual_bytes(self) -> int:
        """Return the estimated size of a suffix during sorting, in bytes."""
        return self.size

    def symbols(self, text: bytes) -> bytes:
        """Split a text or serialized suffix into symbols."""
        return text

    def spelled(self, symbols: bytes) -> bytes:
        """Serialize a suffix so that suffixes with a common prefix sort next to each other."""
        return symbols

    def anchors(self, symbols: bytes) -> Anchors:
        """Find the anchors in a text."""
        return find_anchors(symbols, self.size)

    def matches(
        self, forward: Sequence[bytes], backward: Sequence[bytes]
    ) -> SuffixMatches:
        """Find matching windows in a bucket of serialized suffixes."""
        return match_windows(
            forward, backward, self.size, choose_core_length(self.size)
        )

    def in_bytes(self, text: bytes, spans: Iterable[Span]) -> Iterable[Span]:
        """Convert symbol spans to byte offsets in ``text``."""
        return spans

    def length(self, suffix_col: str) -> Column:
        """Return the number of symbols in each serialized suffix."""
        return F.length(suffix_col)

    def beginning(self, suffix_col: str, length: Column) -> Column:
        """Return the first ``length`` symbols of each serialized suffix."""
        return F.substring(suffix_col, 1, length)


@dataclass(frozen=True)
class WordWindow:
    """A sliding window of ``size`` consecutive words, separated by any ASCII whitespace.

    Has the same interface as :class:`ByteWindow`. Serialized suffixes have a space after each word.
    """

    size: int

    @property
    def usual_bytes(self) -> int:
        return self.size * _TYPICAL_WORD_BYTES

    def symbols(self, text: bytes) -> list[bytes]:
        return text.split()

    def spelled(self, symbols: list[bytes]) -> bytes:
        return b" ".join([*symbols, b""])

    def anchors(self, symbols: list[bytes]) -> Anchors:
        return find_anchors(np.fromiter(map(zlib.crc32, symbols), np.uint64), self.size)

    def matches(
        self, forward: Sequence[bytes], backward: Sequence[bytes]
    ) -> SuffixMatches:
        core_length = choose_core_length(self.size)
        return match_windows(
            _rank_encode_words(forward),
            _rank_encode_words(backward),
            self.size,
            core_length,
            _RANK_BYTES,
        )

    def in_bytes(self, text: bytes, spans: Iterable[Span]) -> Iterable[Span]:
        word_spans = (match.span() for match in re.finditer(rb"\S+", text))
        offsets = np.fromiter(word_spans, np.dtype((np.int32, 2)))
        return [
            (offsets.item(start, 0), offsets.item(end - 1, 1)) for start, end in spans
        ]

    def length(self, suffix_col: str) -> Column:
        without_spaces = F.replace(F.col(suffix_col).cast("string"), F.lit(" "))
        return F.octet_length(suffix_col) - F.octet_length(without_spaces)

    def beginning(self, suffix_col: str, length: Column) -> Column:
        return F.call_function(
            "substring_index", F.col(suffix_col).cast("string"), F.lit(" "), length
        )


RepeatWindow = ByteWindow | WordWindow


def _rank_encode_words(suffixes: Sequence[bytes]) -> list[bytes]:
    """Encode words as fixed-width ranks, preserving suffix ordering and equality."""
    distinct_words = {word for suffix in suffixes for word in suffix.split()}
    sorted_words = sorted(distinct_words, key=lambda word: word + b" ")
    ranks = {
        word: rank.to_bytes(_RANK_BYTES) for rank, word in enumerate(sorted_words, 1)
    }
    return [b"".join(map(ranks.get, suffix.split())) for suffix in suffixes]
