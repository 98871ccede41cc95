"""Near-duplicate detection with SimHash and covering locality-sensitive hashing (Pagh, 2016).

Each hash table buckets fingerprints by the bits of one mask. For any ``radius`` differing bits,
at least one mask excludes them all, so there are no false negatives.

Fingerprints are deduplicated before the search. Oversized buckets are split by applying the same
construction to their unmasked bits, which preserves the guarantee. Each bucket emits only the
edges needed to connect its near-duplicates, rather than all pairs.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stayscope.llm.components import connected_components
from stayscope.llm.corpus import (
    DOC_KEY,
    DOC_ID,
    ROW,
    TEXT,
    to_keyed_rows,
    other_columns_hash,
    staged,
    to_utf8_bytes,
)
from stayscope.operators.joins import join_lookup
from stayscope.sources.scratch import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 3
HAMMING_RADIUS = 2
# The search needs 2 ** (radius + 1) - 1 hash tables.
MAX_HAMMING_RADIUS = 7
BUCKET_SIZE = 256

_SHINGLES_PER_BATCH = 2**15


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of a text as a signed integer.

    A bit is set if it is set in the XXH64 of more than half of the word shingles, counting
    duplicates. Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter
    than a shingle counts as one shingle; a null text or one without words hashes to 0.
    """

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash(to_utf8_bytes(text))


def build_covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Extend ``base_mask`` so that any ``radius`` free bits are all excluded by at least one mask.

    Each free bit is assigned a non-zero binary vector of length ``radius + 1``. Each mask selects
    the bits whose vector has an odd dot product with its own. Coverage holds because any ``radius``
    vectors are orthogonal to some non-zero one. Unit vectors are assigned first, so that every
    mask gains a bit.
    """
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = [bit for bit in range(FINGERPRINT_BITS) if not base_mask >> bit & 1]
    assignments = [(bit, vectors[i % len(vectors)]) for i, bit in enumerate(free_bits)]
    return [
        _to_signed(
            base_mask
            | sum(
                1 << bit
                for bit, vector in assignments
                if (vector & table).bit_count() % 2
            )
        )
        for table in vectors
    ]


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    radius: int = HAMMING_RADIUS,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return edges ``(a, b)`` that connect all ``fingerprint`` values within ``radius`` bits.

    ``bucket_size`` bounds the work per bucket and does not affect the connected components.
    """
    if not 0 <= radius <= MAX_HAMMING_RADIUS or bucket_size < 2**radius:
        raise ValueError(
            f"The radius must be 0 to {MAX_HAMMING_RADIUS}, and a bucket hold 2 ** radius"
        )
    pending = fingerprints.select("fingerprint", F.lit(0).cast("bigint").alias("mask"))
    masks, bucketed_dfs = [0], []
    while masks:
        entries = staged(
            _build_candidate_buckets(staged(pending.distinct()), masks, radius)
        )
        bucketed_dfs.append(entries.filter(F.col("size") <= bucket_size))
        pending = entries.filter(F.col("size") > bucket_size).select(
            "fingerprint", "mask"
        )
        masks = pending.agg(F.collect_set("mask")).first()[0]
    buckets = (
        reduce(DataFrame.union, bucketed_dfs)
        .groupBy("mask", "bits")
        .agg(F.collect_set("fingerprint").alias("members"))
    )
    return buckets.select("members").mapInArrow(
        partial(_iter_bucket_edges, radius), "a long, b long"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return each row's hex ``fingerprint`` and the minimum id in its connected component.

    Null and empty texts share fingerprint 0 and so form one group. Duplicate rows are preserved.
    The minimum skips nulls, so ``component_id`` is null only if every id in the group is null.
    Other columns are ignored, and empty input produces an empty result.
    """
    grouped = _assign_groups(
        to_keyed_rows(docs.select(DOC_ID, TEXT)), shingle_words, radius, bucket_size
    )
    group_stats = grouped.groupBy("root").agg(
        F.min(f"{DOC_KEY}.{DOC_ID}").alias("lowest"), F.count("*").alias("size")
    )
    return join_lookup(
        grouped, group_stats.filter("size > 1").drop("size"), ["root"], "left"
    ).select(
        f"{DOC_KEY}.{DOC_ID}",
        F.lpad(F.lower(F.hex("fingerprint")), FINGERPRINT_BITS // 4, "0").alias(
            "fingerprint"
        ),
        F.coalesce("lowest", f"{DOC_KEY}.{DOC_ID}").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Keep exactly one row, with all columns, per group from :func:`find_near_duplicate_groups`.

    A single row with the group's minimum id is kept, even if ids or entire rows are duplicated.
    """
    rows = to_keyed_rows(docs)
    grouped = _assign_groups(rows, shingle_words, radius, BUCKET_SIZE)
    nulls_last = F.struct(F.isnull(f"{DOC_KEY}.{DOC_ID}").alias("unnamed"), DOC_KEY)
    canonical_keys = grouped.groupBy("root").agg(
        F.min(nulls_last)[DOC_KEY].alias(DOC_KEY)
    )
    row_number = F.row_number().over(
        Window.partitionBy(DOC_KEY).orderBy(other_columns_hash())
    )
    deduplicated = rows.withColumn("copy", row_number).filter("copy = 1")
    return deduplicated.join(canonical_keys, DOC_KEY, "left_semi").select(f"{ROW}.*")


def _assign_groups(
    rows: DataFrame, shingle_words: int, radius: int, bucket_size: int
) -> DataFrame:
    """Return each document's key, its fingerprint and the root fingerprint of its group."""
    fingerprint_col = fingerprint(f"{ROW}.{TEXT}", shingle_words).alias("fingerprint")
    fingerprints = staged(rows.select(DOC_KEY, fingerprint_col))
    roots = connected_components(
        find_near_duplicate_edges(fingerprints, radius, bucket_size)
    )
    with_roots = join_lookup(
        fingerprints, roots.toDF("fingerprint", "root"), ["fingerprint"], "left"
    )
    return materialize(with_roots.withColumn("root", F.coalesce("root", "fingerprint")))


def _build_candidate_buckets(
    entries: DataFrame, masks: list[int], radius: int
) -> DataFrame:
    """Bucket each fingerprint under every extension of its mask, dropping singleton buckets."""
    cases = (
        f"WHEN {mask}L THEN array({', '.join(f'{m}L' for m in build_covering_masks(radius, mask))})"
        for mask in masks
    )
    extended_masks = F.expr(f"CASE mask {' '.join(cases)} END")
    exploded = entries.select("fingerprint", F.explode(extended_masks).alias("mask"))
    exploded = exploded.withColumn(
        "bits", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )
    bucket_sizes = exploded.groupBy("mask", "bits").agg(F.count("*").alias("size"))
    return join_lookup(exploded, bucket_sizes.filter("size > 1"), ["mask", "bits"])


def _to_signed(bits: int) -> int:
    return (bits + 2 ** (FINGERPRINT_BITS - 1)) % 2**FINGERPRINT_BITS - 2 ** (
        FINGERPRINT_BITS - 1
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def _iter_bucket_edges(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        edges = [
            _find_spanning_edges(bucket.values.to_numpy(), radius)
            for bucket in batch["members"]
        ]
        yield pa.record_batch(list(np.concatenate(edges, axis=1)), names=["a", "b"])


def _find_spanning_edges(members: np.ndarray, radius: int) -> np.ndarray:
    """Link each member to the first member of its connected component within the bucket."""
    adjacency = np.bitwise_count((members[:, None] ^ members).view(np.uint64)) <= radius
    indices = np.arange(len(members))
    labels = indices
    next_labels = adjacency.argmax(axis=1)
    while (labels != next_labels).any():
        labels = next_labels[next_labels]
        next_labels = np.where(adjacency, labels, len(members)).min(axis=1)
    return np.stack([members, members[labels]])[:, labels != indices]
