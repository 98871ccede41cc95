"""Pack documents into training sequences using best-fit-decreasing vector bin packing.

Each document chunk consumes three resources in a sequence: tokens, one document slot, and an
attention cost equal to its squared length. Chunks are placed longest first, each into the sequence
that satisfies all three capacity limits and is left with the smallest weighted residual norm.

Chunks are hash-partitioned into shards, so every shard reflects the corpus's length distribution
regardless of input order or skew. Shards are packed independently after a single shuffle.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from stayscope.llm.batches import arrow_schema, rows_to_batches, split_batches
from stayscope.llm.corpus import DOC_KEY, DOC_ID, TEXT, to_keyed_texts, to_utf8_bytes
from stayscope.llm.tokenizing import CachingTokenizer, Vocabulary, to_valid_utf8

# Upper bound on the expected token slots per shard if its chunks were padded instead of packed.
SHARD_TOKENS = 2**25
# Above this many shards, each task packs several shards sequentially.
MAX_TASKS = 65_536

_CHUNK_SCHEMA = (
    f"{DOC_ID} long, text_hash long, piece int, start long, length long, ids binary"
)
_SHARD = "_shard"


@dataclass(frozen=True)
class SequenceCapacity:
    """Capacity limits for one training sequence.

    Attributes:
        tokens: The sequence length.
        documents: The maximum number of chunks. None defaults to ``tokens``.
        attention: The maximum sum of squared chunk lengths. None defaults to ``tokens ** 2``.
        weights: The weight of each resource's unused fraction when choosing the best fit.
    """

    tokens: int = 1024
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)

    def __post_init__(self) -> None:
        if self.limits.min() < 1 or min(self.weights) < 0:
            raise ValueError(
                "Capacities must be positive, and weights must not be negative"
            )

    @property
    def limits(self) -> np.ndarray:
        """Return the token, document and attention limits."""
        documents = self.tokens if self.documents is None else self.documents
        attention = self.tokens**2 if self.attention is None else self.attention
        return np.array([self.tokens, documents, attention], np.int64)

    @property
    def longest_piece(self) -> int:
        """Return the maximum chunk length, in tokens, that fits in a sequence."""
        return min(self.tokens, math.isqrt(self.limits[2]))


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: SequenceCapacity = SequenceCapacity(),
    payload_cols: Sequence[Column | str] = ("ids",),
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Tokenize, chunk and pack documents, assigning each chunk a ``sequence_id`` and ``offset``.

    Chunks come from :func:`tokenize_and_chunk`. ``payload_cols`` selects ``ids`` or expressions
    derived from it, so callers that only need digests avoid shuffling the tokens. Duplicate rows
    are each packed, equal-length chunks are placed in id order, and other columns are ignored.
    Empty input produces an empty result.
    """
    # Each token is at least one byte, which bounds the chunk count without tokenizing twice.
    max_chunks = F.ceil(
        (F.octet_length(to_utf8_bytes(TEXT)) + 1) / capacity.longest_piece
    )
    token_slots = (docs.agg(F.sum(max_chunks)).first()[0] or 1) * capacity.longest_piece
    chunks = tokenize_and_chunk(docs, vocabulary, capacity.longest_piece)
    num_shards = math.ceil(token_slots / shard_tokens)
    partition_hash = F.xxhash64(DOC_ID, "text_hash", "piece")
    shard = F.pmod(partition_hash, F.lit(num_shards)).cast("int").alias(_SHARD)
    sharded = chunks.select(DOC_ID, "piece", "start", "length", *payload_cols, shard)
    sharded = sharded.repartitionById(min(num_shards, MAX_TASKS), _SHARD)
    schema = StructType(sharded.drop(_SHARD).schema.fields.copy())
    schema = schema.add("sequence_id", LongType()).add("offset", LongType())
    return sharded.groupBy(_SHARD).applyInArrow(
        lambda table: _pack_shard(table, capacity), schema
    )


def tokenize_and_chunk(
    docs: DataFrame, vocabulary: Vocabulary, max_length: int
) -> DataFrame:
    """Tokenize each document into chunks of ``max_length`` ids; only the first can be shorter.

    ``start`` is the chunk's token offset in the document, and ``ids`` holds its token ids as
    little-endian 32-bit integers. Null or empty text produces one chunk with only the EOS id.
    ``text_hash`` distinguishes documents with null or duplicate ids.
    """
    chunk_batches = partial(_iter_chunks, vocabulary, max_length)
    schema = arrow_schema(_CHUNK_SCHEMA)
    texts = to_keyed_texts(docs).select(f"{DOC_KEY}.*", to_valid_utf8(TEXT).alias(TEXT))
    return texts.mapInArrow(
        lambda batches: rows_to_batches(chunk_batches(batches), schema), _CHUNK_SCHEMA
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate each sequence's ``ids`` and collect document ids and lengths for masking."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", DOC_ID, "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col(f"pieces.{DOC_ID}").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's bin and offset in descending length order; ties go to the older bin.

    Adding a chunk only reduces a bin's residuals, so it remains the best fit for the next chunk of
    that length while it has capacity. All chunks of one length can therefore be placed in one step.
    """
    limits = capacity.limits
    scale = np.array(capacity.weights) / limits.astype(float) ** 2
    residuals = np.repeat(limits[:, None], len(lengths), axis=1)
    bins, offsets = np.empty((2, len(lengths)), np.int64)
    num_bins = num_placed = 0
    for length, count in zip(*map(np.flip, np.unique(lengths, return_counts=True))):
        demand = np.array([[length], [1], [length**2]])
        feasible_bins = np.flatnonzero((residuals[:, :num_bins] >= demand).all(axis=0))
        norms = (
            scale[:, None] * (residuals[:, feasible_bins] - demand).astype(float) ** 2
        ).sum(axis=0)
        new_bins = np.arange(num_bins, num_bins + count)
        candidate_bins = np.concatenate(
            [feasible_bins[np.argsort(norms, kind="stable")], new_bins]
        )[:count]
        free_slots = (residuals[:, candidate_bins] // demand).min(axis=0)
        preceding_slots = np.cumsum(free_slots) - free_slots
        chunks_per_bin = np.clip(count - preceding_slots, 0, free_slots)
        assigned_bins = np.repeat(candidate_bins, chunks_per_bin)
        rank_in_bin = np.arange(count) - np.repeat(preceding_slots, chunks_per_bin)
        bins[num_placed : num_placed + count] = assigned_bins
        offsets[num_placed : num_placed + count] = (
            limits[0] - residuals[0, assigned_bins] + rank_in_bin * length
        )
        residuals[:, candidate_bins] -= demand * chunks_per_bin
        num_bins = max(num_bins, assigned_bins.max() + 1)
        num_placed = num_placed + count
    return bins, offsets


def _iter_chunks(
    vocabulary: Vocabulary, max_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    tokenizer = None
    for batch in split_batches(batches, TEXT):
        tokenizer = tokenizer or CachingTokenizer(vocabulary)
        keys = zip(batch[DOC_ID].to_pylist(), batch["text_hash"].to_pylist())
        for key, ids in zip(keys, tokenizer.encode(batch[TEXT])):
            first_chunk_end = (len(ids) - 1) % max_length + 1
            for chunk_idx, end in enumerate(
                range(first_chunk_end, len(ids) + 1, max_length)
            ):
                start = max(end - max_length, 0)
                yield *key, chunk_idx, start, end - start, ids[start:end].tobytes()


def _pack_shard(chunks: pa.Table, capacity: SequenceCapacity) -> pa.Table:
    tiebreak_cols = [
        field.name for field in chunks.schema if not pa.types.is_nested(field.type)
    ]
    chunks = chunks.sort_by(
        [("length", "descending"), *((name, "ascending") for name in tiebreak_cols)]
    )
    bins, offsets = best_fit_decreasing(chunks["length"].to_numpy(), capacity)
    sequence_ids = (chunks[_SHARD][0].as_py() << 32) + bins
    return (
        chunks.drop_columns(_SHARD)
        .append_column("sequence_id", pa.array(sequence_ids))
        .append_column("offset", pa.array(offsets))
    )
