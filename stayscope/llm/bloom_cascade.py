"""Exact set membership from a cascade of Bloom filters (Larisch et al., 2017), in pure SQL.

The first filter holds the member keys. The second holds the first's false positives within a known
universe, the third holds the members that are false positives of the second, and so on until a
filter has none. A key in the universe is a member if it matches an odd number of consecutive
filters, starting from the first.

The cascade's size is linear in the member count and only logarithmic in the universe size. It is
embedded in the query plan as a literal, so a lookup needs no join, shuffle or Python UDF.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayscope.sources.scratch import materialize

KEY = "key"
# A rate of 1/2 would minimize the cascade's size but need six times the levels, each a Spark job.
FALSE_POSITIVE_RATE = 1 / 64
MAX_CASCADE_BYTES = 32 * 2**20

_WORD_BITS = 64


@dataclass(frozen=True)
class BloomFilter:
    """One cascade level as 64-bit ``words``, with ``hashes`` hash functions seeded by ``level``."""

    level: int
    hashes: int
    words: Sequence[int]

    @classmethod
    def of(
        cls, keys: DataFrame, num_keys: int, fp_rate: float, level: int, max_bytes: int
    ) -> "BloomFilter":
        """Build a filter of ``num_keys`` keys. Executors OR the bits; only words are collected."""
        num_hashes = math.ceil(-math.log2(fp_rate))
        num_words = math.ceil(num_keys * num_hashes / math.log(2) / _WORD_BITS)
        if 8 * num_words > max_bytes:
            raise ValueError(
                f"A filter of {num_keys:,} keys exceeds the size allowed for the cascade"
            )
        bits = keys.select(
            F.explode(_bit_positions(F.col(KEY), level, num_hashes, num_words)).alias(
                "bit"
            )
        )
        packed_bits = bits.groupBy(_word_index(F.col("bit"))).agg(
            F.bit_or(_bit_mask(F.col("bit")))
        )
        words_by_index = dict(packed_bits.collect())
        return cls(
            level,
            num_hashes,
            [words_by_index.get(index, 0) for index in range(num_words)],
        )

    def passes(self, key: Column) -> Column:
        """Check whether the filter might contain a key, i.e. all of the key's bits are set."""
        words = F.from_json(F.lit(json.dumps(self.words)), "array<bigint>")
        return F.forall(
            _bit_positions(key, self.level, self.hashes, len(self.words)),
            lambda bit: F.get(words, _word_index(bit)).bitwiseAND(_bit_mask(bit)) != 0,
        )


@dataclass(frozen=True)
class BloomCascade:
    """A set membership test that is exact for its members and all keys in its universe."""

    levels: Sequence[BloomFilter]

    @classmethod
    def of(
        cls,
        members: DataFrame,
        universe: DataFrame,
        universe_size: int,
        max_bytes: int = MAX_CASCADE_BYTES,
    ) -> "BloomCascade":
        """Build a cascade from two DataFrames with a ``key`` column, ignoring duplicates and nulls.

        The universe is scanned once and never shuffled. ``universe_size`` may be an estimate: it
        sets the first level's false positive rate so the second holds no more keys than the first.
        """
        included = materialize(members.select(KEY).dropna().distinct())
        num_keys = included.count()
        excluded = None
        levels = []
        fp_rate = min(FALSE_POSITIVE_RATE, num_keys / max(universe_size, 1))
        while num_keys:
            remaining_bytes = max_bytes - cls(levels).size_bytes
            level = BloomFilter.of(
                included, num_keys, fp_rate, len(levels), remaining_bytes
            )
            if levels:
                false_positives = excluded.filter(level.passes(F.col(KEY)))
            else:
                candidates = (
                    universe.select(KEY).dropna().filter(level.passes(F.col(KEY)))
                )
                false_positives = _subtract_keys(candidates, included)
            levels.append(level)
            included, excluded = materialize(false_positives), included
            num_keys = included.count()
            fp_rate = FALSE_POSITIVE_RATE
        return cls(levels)

    @property
    def size_bytes(self) -> int:
        """Return the total size of all levels' bit arrays in bytes."""
        return sum(8 * len(level.words) for level in self.levels)

    def contains(self, key: Column) -> Column:
        """Check whether a key is a member (false for null). Most keys need only the first level."""
        is_member = F.lit(False)
        for level in reversed(self.levels):
            is_member = level.passes(key) & ~is_member
        return key.isNotNull() & is_member


def _bit_positions(key: Column, level: int, num_hashes: int, num_words: int) -> Column:
    seeds = F.sequence(F.lit(1), F.lit(num_hashes))
    num_bits = F.lit(num_words * _WORD_BITS)
    return F.transform(
        seeds, lambda seed: F.pmod(F.xxhash64(F.lit(level), seed, key), num_bits)
    )


def _word_index(bit: Column) -> Column:
    return F.floor(bit / _WORD_BITS).cast("int")


def _bit_mask(bit: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), (bit % _WORD_BITS).cast("int")
    )


def _subtract_keys(keys: DataFrame, excluded: DataFrame) -> DataFrame:
    """Compute a set difference by aggregation, which combines hot keys before the shuffle."""
    flagged = keys.withColumn("wanted", F.lit(True)).union(
        excluded.select(KEY, F.lit(False))
    )
    return (
        flagged.groupBy(KEY)
        .agg(F.every("wanted").alias("wanted"))
        .filter("wanted")
        .select(KEY)
    )
