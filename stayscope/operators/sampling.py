"""Deterministic samples, splits and folds of exact sizes, without sorting or shuffling the rows.

A seeded hash of the row ID defines a pseudorandom order. A few counting passes find the hash
cutoffs that produce the requested sizes. Each row is then assigned to a split by comparing its
hash with the cutoffs, which is reproducible in any job regardless of partitioning.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Hashable
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayscope.functions.values import total
from stayscope.schema import ID, LABEL, MAX_CLASSES, SEED
from stayscope.sources.tables import collect_bounded

FOLD = "fold"
FOLDS = 5
TEST_SHARE = 0.2

# Number of additional leading bits of each cutoff resolved per counting pass.
BITS_PER_PASS = 12

ClassCounts = dict[Hashable, int]


@dataclass(frozen=True)
class HashSplit:
    """A JSON-serializable rule that assigns rows to numbered splits by hash.

    ``cuts`` pairs each class with the inclusive upper hash bound of every split except the last.
    A cutoff is None if no rows precede it.
    """

    id_column: str
    label: str | None
    salt: str
    cuts: list[tuple[Hashable, list[int | None]]]

    def part(self) -> Column:
        """Return each row's 0-based split index."""
        key = random_sort_key(self.id_column, self.salt)
        split_index = F.lit(None).cast("int")
        for value, cutoffs in self.cuts:
            num_exceeded = total(
                F.lit(1) if cutoff is None else (key > cutoff).cast("int")
                for cutoff in cutoffs
            )
            split_index = F.when(
                _class_of(self.label).eqNullSafe(value), num_exceeded
            ).otherwise(split_index)
        return split_index

    def in_first_part(self) -> Column:
        """Return whether a row is in split 0, which is the sample or the test set."""
        return self.part() == 0


def random_sort_key(id_column: str, salt: str) -> Column:
    """Return a pseudorandom sort key seeded by ``salt``; distinct long IDs never collide."""
    return F.xxhash64(F.lit(salt), id_column)


def sample_rows(
    df: DataFrame, size: int, id_column: str = ID, seed: int = SEED
) -> DataFrame:
    """Uniformly sample exactly ``size`` rows, or return all rows if there are fewer."""

    def allocate_counts(class_counts: ClassCounts) -> dict[Hashable, list[int]]:
        return {value: [min(size, count)] for value, count in class_counts.items()}

    return df.filter(
        _find_hash_split(
            df, id_column, None, f"sample:{seed}", allocate_counts
        ).in_first_part()
    )


def stratified_split(
    df: DataFrame,
    label: str = LABEL,
    id_column: str = ID,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> HashSplit:
    """Define test (index 0) and training (index 1) splits that preserve class proportions."""
    if not 0 < test_share < 1:
        raise ValueError(f"test_share must lie between 0 and 1, not {test_share}")

    def allocate_counts(class_counts: ClassCounts) -> dict[Hashable, list[int]]:
        return {
            value: [count]
            for value, count in allocate_test_counts(class_counts, test_share).items()
        }

    return _find_hash_split(df, id_column, label, f"split:{seed}", allocate_counts)


def split_name(split: HashSplit) -> Column:
    """Return each row's split name, 'train' or 'test'."""
    return F.when(split.in_first_part(), "test").otherwise("train")


def with_stratified_folds(
    df: DataFrame,
    label: str = LABEL,
    id_column: str = ID,
    folds: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``fold`` column. Fold sizes differ by at most one row, per class and overall."""
    if folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, not {folds}")

    def allocate_counts(class_counts: ClassCounts) -> dict[Hashable, list[int]]:
        # Assign remainder rows round-robin, continuing from where the previous class stopped.
        offsets = accumulate(class_counts.values(), initial=0)
        return {
            value: [
                count // folds + ((fold - offset) % folds < count % folds)
                for fold in range(folds - 1)
            ]
            for (value, count), offset in zip(class_counts.items(), offsets)
        }

    return df.withColumn(
        FOLD,
        _find_hash_split(df, id_column, label, f"folds:{seed}", allocate_counts).part(),
    )


def allocate_test_counts(class_counts: ClassCounts, test_share: float) -> ClassCounts:
    """Allocate ``ceil(test_share * row_count)`` test rows across classes by largest remainder."""
    row_count = sum(class_counts.values())
    test_size = math.ceil(Fraction(str(test_share)) * row_count)
    test_counts = {
        value: test_size * count // row_count for value, count in class_counts.items()
    }
    by_remainder = sorted(
        class_counts, key=lambda value: -(test_size * class_counts[value] % row_count)
    )
    for value in by_remainder[: test_size - sum(test_counts.values())]:
        test_counts[value] += 1
    return test_counts


def class_sizes(df: DataFrame, label: str = LABEL) -> ClassCounts:
    """Count the rows of each class."""
    return dict(collect_bounded(df.groupBy(label).count(), "label values", MAX_CLASSES))


def class_size(class_counts: ClassCounts, label: str = LABEL) -> Column:
    """Return the size of each row's class."""
    size = F.lit(None).cast("bigint")
    for value, count in class_counts.items():
        size = F.when(F.col(label).eqNullSafe(value), count).otherwise(size)
    return size


def balanced_weight(class_counts: ClassCounts, label: str = LABEL) -> Column:
    """Return sample weights that give each class equal total weight and sum to the row count."""
    return sum(class_counts.values()) / (
        len(class_counts) * class_size(class_counts, label)
    )


def _class_of(label: str | None) -> Column:
    return F.lit(0) if label is None else F.col(label)


@dataclass
class _CutoffSearch:
    """Radix selection state for a class's ``rank``-th smallest hash with the given ``prefix``."""

    value: Hashable
    rank: int
    prefix: int | None = None
    last_hash: int | None = None

    def narrow(self, buckets: list[tuple[int, int]], bits: int, shift: int) -> None:
        """Narrow to the bucket containing ``rank``, or set the cutoff if ``rank`` ends a bucket."""
        for bucket, count in buckets:
            if self.prefix is not None and bucket >> bits != self.prefix:
                continue
            if count > self.rank:
                self.prefix = bucket
                return
            self.rank -= count
            if self.rank == 0:
                self.last_hash = ((bucket + 1) << shift) - 1
                return


def _find_hash_split(
    df: DataFrame,
    id_column: str,
    label: str | None,
    salt: str,
    allocate_counts: Callable[[ClassCounts], dict[Hashable, list[int]]],
) -> HashSplit:
    """Find the hash cutoffs that produce the requested split sizes for each class.

    ``allocate_counts`` returns the per-class row counts of every split except the last.
    Uses radix selection, which takes about log(rows) / log(4096) + 1 scans of two columns.
    """
    hashes_df = df.select(
        _class_of(label).alias("class"), random_sort_key(id_column, salt).alias("key")
    )
    shifts = [*range(64 - BITS_PER_PASS, 0, -BITS_PER_PASS), 0]
    buckets = _bucket_sizes(hashes_df, shifts[0], MAX_CLASSES)
    classes = sorted(buckets, key=str)
    class_counts = {
        value: sum(count for _, count in buckets[value]) for value in classes
    }
    searches = [
        _CutoffSearch(value, rank)
        for value, sizes in allocate_counts(class_counts).items()
        for rank in accumulate(sizes)
    ]
    for previous_shift, shift in pairwise([64, *shifts]):
        pending = [search for search in searches if search.rank]
        if pending and previous_shift < 64:
            matches_prefix = F.shiftright("key", previous_shift).isin(
                [search.prefix for search in pending]
            )
            buckets = _bucket_sizes(
                hashes_df.filter(matches_prefix), shift, len(classes) * len(pending)
            )
        for search in pending:
            search.narrow(buckets[search.value], previous_shift - shift, shift)
    if any(search.rank for search in searches):
        raise ValueError(
            f"Rows can't be divided exactly because values of {id_column} repeat"
        )
    cutoffs = [
        (value, [search.last_hash for search in searches if search.value == value])
        for value in classes
    ]
    return HashSplit(id_column, label, salt, cutoffs)


def _bucket_sizes(
    hashes_df: DataFrame, shift: int, max_histograms: int
) -> dict[Hashable, list[tuple[int, int]]]:
    """Count each class's hashes by their leading bits, in ascending bucket order."""
    counts = hashes_df.groupBy("class", F.shiftright("key", shift)).count()
    buckets = defaultdict(list)
    for value, bucket, count in collect_bounded(
        counts, "hash buckets", max_histograms << BITS_PER_PASS
    ):
        buckets[value].append((bucket, count))
    return {value: sorted(bucket_counts) for value, bucket_counts in buckets.items()}
