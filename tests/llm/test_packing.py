"""Test that sequence packing preserves all tokens, respects capacity and wastes little space."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stayscope.llm import queries, recipe
from stayscope.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    best_fit_decreasing,
    pack_documents,
)
from stayscope.sources.tables import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents_with_ids,
    plain_ids,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_rows_by_key


def reference_bin_packing(
    lengths: list[int], capacity: SequenceCapacity
) -> list[tuple[int, int]]:
    """Assign one chunk at a time to the feasible bin with the smallest residual norm."""
    scale = np.array(capacity.weights) / capacity.limits**2
    bins = []
    placements = []
    for length in lengths:
        demand = np.array([length, 1, length**2])
        norms = {
            bin_index: (scale * (remaining - demand) ** 2).sum()
            for bin_index, remaining in enumerate(bins)
            if (remaining >= demand).all()
        }
        bin_index = min(norms, key=norms.get, default=len(bins))
        if bin_index == len(bins):
            bins.append(capacity.limits)
        placements.append((bin_index, capacity.tokens - bins[bin_index][0]))
        bins[bin_index] = bins[bin_index] - demand
    return placements


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(1, 20), max_size=80),
    st.sampled_from([None, 1, 3]),
    st.sampled_from([None, 400, 500]),
    st.sampled_from([(1, 0, 0), (1, 1, 1), (0.1, 0.5, 2)]),
)
def test_batched_best_fit_matches_sequential_reference(
    lengths, max_docs, max_attention, weights
):
    lengths = sorted(lengths, reverse=True)
    capacity = SequenceCapacity(32, max_docs, max_attention, weights)
    placements = list(zip(*best_fit_decreasing(np.array(lengths, int), capacity)))
    assert placements == reference_bin_packing(lengths, capacity)


def test_sequences_contain_every_chunk_and_respect_capacity_limits(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(seed, seed) for seed in range(60)),
        prose(99, 20_000),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, prose(7))]
    capacity = SequenceCapacity(tokens=128, documents=4, attention=100**2)
    docs = with_conflicting_columns(make_documents_with_ids(spark, rows))
    packed_df = pack_documents(docs, recipe.vocabulary(), capacity, shard_tokens=40_000)

    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(plain_ids(text), "<u4")
        starts = sorted({0, *range(len(ids) % 100, len(ids), 100)})
        for chunk_index, (start, chunk) in enumerate(
            zip(starts, np.split(ids, starts[1:]))
        ):
            expected[doc_id, chunk_index, start, len(chunk), chunk.tobytes()] += 1
    chunks = packed_df.collect()
    assert Counter(row[:5] for row in chunks) == expected
    assert len({row.sequence_id >> 32 for row in chunks}) > 1

    sequences = collect_rows_by_key(assemble_sequences(packed_df), "sequence_id")
    for row in chunks:
        assert sequences[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)
    for lengths in (np.array(row.lengths) for row in sequences.values()):
        assert (
            lengths.sum() <= 128 and len(lengths) <= 4 and (lengths**2).sum() <= 100**2
        )


def test_sample_corpus_packing_is_near_optimal_and_contiguous(spark, medium_dir):
    sequences = defaultdict(list)
    doc_lengths = Counter()
    docs = read_table(spark, medium_dir, "documents").collect()
    tokens_by_doc = {row.doc_id: np.array(plain_ids(row.text), "<u4") for row in docs}
    for row in queries.packed_chunks(spark, medium_dir).orderBy("offset").collect():
        assert row.offset == sum(sequences[row.sequence_id]) <= 1024 - row.length
        assert row.ids_crc32 == zlib.crc32(
            tokens_by_doc[row.doc_id][row.start :][: row.length].tobytes()
        )
        sequences[row.sequence_id].append(row.length)
        doc_lengths[row.doc_id] += row.length
    assert doc_lengths == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    assert len(sequences) <= 1.01 * math.ceil(doc_lengths.total() / 1024)


def test_empty_input_returns_no_sequences(spark):
    assert pack_documents(documents(spark, []), recipe.vocabulary()).count() == 0


def test_capacity_must_be_positive():
    with pytest.raises(ValueError, match="positive"):
        SequenceCapacity(documents=0)
