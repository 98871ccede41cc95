"""Deterministic range partitioning with boundaries sampled from the data.

Sampling is based on key hashes, so the same rows produce the same ranges regardless of input
partitioning, cluster or task retries. The sample only affects how balanced the ranges are:
every row belongs to exactly one range, whichever keys were sampled.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

RANGE = "_range"
SAMPLES_PER_RANGE = 16

_KEY = "_key"


@dataclass(frozen=True)
class Ranges:
    """Range partition boundaries over ascending ``keys``.

    ``starts`` holds the JSON-encoded inclusive lower bound of every range except range 0.
    """

    keys: Sequence[str]
    starts: Sequence[str]

    @classmethod
    def sampled(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        num_ranges: int,
        total_weight: int,
        weight: Column | int = 1,
    ) -> "Ranges":
        """Sample boundaries for about ``num_ranges`` ranges of roughly equal weight.

        ``total_weight`` is the sum of ``weight`` over all rows.
        """
        if num_ranges <= 1:
            return cls(keys, [])
        sample_size = num_ranges * SAMPLES_PER_RANGE
        hash_bucket = F.pmod(
            F.xxhash64(*keys), F.lit(math.ceil(total_weight / sample_size))
        )
        sample = df.filter(hash_bucket < weight).select(F.struct(*keys).alias(_KEY))
        sorted_keys = F.sort_array(F.collect_list(_KEY))
        bounds = F.filter(
            sorted_keys, lambda _, index: (index + 1) % SAMPLES_PER_RANGE == 0
        )
        bounds_json = F.array_distinct(F.transform(bounds, lambda key: F.to_json(key)))
        return cls(
            keys,
            sample.orderBy(_KEY).limit(2 * sample_size).agg(bounds_json).first()[0],
        )

    def __len__(self) -> int:
        return len(self.starts) + 1

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's range ID using a binary search over the boundaries.

        Each search step is a separate projection so that the generated code compiles.
        """
        ranged_df = df.withColumns({_KEY: F.struct(*self.keys), RANGE: F.lit(0)})
        keys_type = ArrayType(ranged_df.schema[_KEY].dataType)
        for power in reversed(range(len(self.starts).bit_length())):
            midpoints = ",".join(self.starts[2**power - 1 :: 2 ** (power + 1)])
            midpoint = F.get(F.from_json(F.lit(f"[{midpoints}]"), keys_type), RANGE)
            upper_half = F.when(midpoint <= F.col(_KEY), 1).otherwise(0)
            ranged_df = ranged_df.withColumn(RANGE, 2 * F.col(RANGE) + upper_half)
        return ranged_df.drop(_KEY)

    def partition(self, df: DataFrame) -> DataFrame:
        """Add each row's range ID and repartition using it as the partition ID."""
        return self.assign(df).repartitionById(len(self), RANGE)
