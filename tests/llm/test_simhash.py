"""Test SimHash near-duplicate groups against brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from stayscope.llm import simhash
from stayscope.llm.components import connected_components
from stayscope.sources.tables import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents_with_ids,
    reference_connected_components,
    plain_simhash,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_rows_by_key


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_some_mask_excludes_all_differing_bits_within_radius(radius):
    masks = simhash.build_covering_masks(radius)
    assert len(masks) == 2 ** (radius + 1) - 1
    for bits in combinations(range(64), radius):
        assert any(all(not mask >> bit & 1 for bit in bits) for mask in masks)


def test_groups_match_brute_force_comparison(spark):
    long_text = prose(1, 3000)
    near_duplicates = [f"{long_text} {prose(seed, 12)}" for seed in range(25)]
    texts = [
        *EDGE_CASE_TEXTS,
        *near_duplicates,
        *[prose(2)] * 30,
        prose(3, 40_000),
        "a b c d",
        "A B C",
    ]
    fingerprints = list(map(plain_simhash, texts))
    ids = range(len(texts))
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    roots = reference_connected_components(ids, edges)

    groups_df = simhash.find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, texts))
    )
    assert sorted(groups_df.collect()) == [
        (n, f"{fingerprints[n]:016x}", roots[n]) for n in ids
    ]


def test_oversized_buckets_are_split_without_losing_connectivity(spark):
    rng = random.Random(0)
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(40, 64), 4)) for _ in range(260)
    ]
    fingerprints = sorted(
        {(0x1234_5678_9ABC_DEF0 ^ mask) - 2**63 for mask in flip_masks}
    )
    expected_edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= 2
    ]

    fingerprints_df = create_local_dataframe(
        spark, zip(fingerprints), "fingerprint long"
    )
    edges = simhash.find_near_duplicate_edges(
        fingerprints_df, radius=2, bucket_size=4
    ).collect()
    expected = reference_connected_components(fingerprints, expected_edges)
    assert 1 < len(set(expected.values())) < len(fingerprints)
    assert reference_connected_components(fingerprints, edges) == expected


def test_connected_components_of_chain_and_star_graphs(spark, as_if_huge):
    chain = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 400)),
        (7, 7),
        (9, 8),
    ]
    edges_df = create_local_dataframe(spark, [*edges, (None, 3)], "a long, b long")
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = sorted((node, root) for node, root in roots.items() if node != root)
    assert sorted(connected_components(edges_df).collect()) == expected


def test_dedup_keeps_exactly_one_row_per_group(spark):
    rows = [
        (5, prose(1)),
        (5, prose(1)),
        (9, prose(1)),
        (None, prose(1)),
        (5, prose(2)),
    ]
    rows += [(None, prose(3)), (7, None), (8, "")]
    docs = with_conflicting_columns(make_documents_with_ids(spark, rows))
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = {(5, prose(1)), (5, prose(2)), (None, prose(3)), (7, None)}
    assert set(collect_rows_by_key(deduplicated_df, "doc_id", "text")) == expected


def test_empty_input_returns_no_groups(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).count() == 0
