"""Test that data mixing meets each source's capped target and interleaves sources evenly."""

import math
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from stayscope.llm import mixing, queries, recipe
from stayscope.llm.mixing import Mix, allocate_capped_targets
from stayscope.sources.tables import create_local_dataframe, read_table
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_rows_by_key

SCHEMA = "doc_id long, text string, source string"
ROWS = [
    *((n, prose(n, 10 + n), "Big") for n in range(100)),
    *((100 + n, prose(n, 40), "a") for n in range(30)),
    *((200 + n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)),
    (300, prose(1, 5000), "é"),
]


@pytest.fixture(scope="module")
def mix(spark) -> Mix:
    docs = with_conflicting_columns(create_local_dataframe(spark, ROWS, SCHEMA))
    return Mix.plan(docs, recipe.source_weights, block_size=16)


def reference_mixing_targets(sizes: list[int], weights: list[int]) -> list[Fraction]:
    """Allocate all words by weight, redistributing excess until no source exceeds three epochs."""
    capped = set()
    while True:
        remaining_budget = sum(sizes) - sum(3 * sizes[n] for n in capped)
        share = Fraction(
            remaining_budget,
            sum(weight for n, weight in enumerate(weights) if n not in capped),
        )
        targets = [
            3 * size if n in capped else share * weights[n]
            for n, size in enumerate(sizes)
        ]
        over_cap = {n for n, size in enumerate(sizes) if targets[n] > 3 * size}
        if not over_cap:
            return targets
        capped |= over_cap


@pytest.mark.parametrize(
    ("sizes", "weights", "budget", "expected"),
    [
        ([10, 90, 900], [5, 2, 1], 1000, [30, 270, 700]),
        ([400, 400, 0, 5], [3, 1, 5, 0], 800, [600, 200, 0, 0]),
        ([10, 20], [1, 1], 1000, [30, 60]),
        ([10, 20], [0, 0], 30, [0, 0]),
    ],
)
def test_excess_from_capped_sources_is_redistributed(
    spark, sizes, weights, budget, expected
):
    rows = zip(range(len(sizes)), sizes, weights)
    sources_df = create_local_dataframe(
        spark, rows, "stream long, source_size long, weight double"
    )
    assert [
        row.target
        for row in sorted(allocate_capped_targets(sources_df, budget, 3).collect())
    ] == expected


def test_many_sources_are_planned_in_ranges_without_broadcast(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(mixing, "_POINTS_PER_RUN", 3)
    names = [*sorted(f"{'aé🙂Ｚ'[n % 4]}{n}" for n in range(200)), None]
    sizes = [n**3 % 97 for n in range(200)] + [5000]
    rows = [(n, "w " * size, name) for n, (name, size) in enumerate(zip(names, sizes))]
    plan = Mix.plan(
        create_local_dataframe(spark, rows, SCHEMA),
        recipe.source_weights,
        block_size=16,
    )
    targets = reference_mixing_targets(sizes, [5, 2, 1] * 67)
    usage = [(row.target, row.taken) for row in sorted(plan.usage().collect())]
    assert usage == [(float(target), math.floor(target)) for target in targets]
    slots = sorted(row.slot for row in plan.slots.collect())
    assert slots == list(
        range(sum(math.ceil(sampled_words / 16) for _, sampled_words in usage))
    )


def test_accepts_size_based_weights_and_rejects_negative_weights(spark):
    docs = create_local_dataframe(
        spark, [(0, "w " * 900, "a"), (1, "w " * 100, "b")], SCHEMA
    )
    temperature_mix = Mix.plan(docs, lambda source: F.sqrt(source["size"]) * 1e-13)
    assert [
        row.target for row in sorted(temperature_mix.usage().collect())
    ] == pytest.approx([750, 250])
    with pytest.raises(ValueError, match="negative"):
        Mix.plan(docs, {"a": -1})


def test_every_source_meets_its_target(mix):
    usage = collect_rows_by_key(mix.usage(), "doc_id")
    sizes = Counter()
    sampled_words = Counter()
    for doc_id, text, source in ROWS:
        assert (
            usage[doc_id].taken <= 3 * usage[doc_id].size == 3 * len(split_words(text))
        )
        sizes[source] += usage[doc_id].size
        sampled_words[source] += usage[doc_id].taken
    share = (sizes.total() - 3 * sizes[None]) / 8
    targets = {"Big": 5 * share, "a": 2 * share, "é": share, None: 3 * sizes[None]}
    assert sampled_words == {
        source: math.floor(target) for source, target in targets.items()
    }
    for doc_id, _, source in ROWS:
        assert (usage[doc_id].source_size, usage[doc_id].target) == (
            sizes[source],
            targets[source],
        )


def test_slots_follow_van_der_corput_sequence_and_contain_full_blocks(mix):
    spans_by_slot = defaultdict(list)
    words_read = Counter()
    for span in mix.schedule().orderBy("slot", "offset").collect():
        assert span.offset == sum(
            previous.words for previous in spans_by_slot[span.slot]
        )
        assert span.first_word == words_read[span.doc_id, span.epoch]
        words_read[span.doc_id, span.epoch] += span.words
        spans_by_slot[span.slot].append(span)
    assert (
        sum(sum(span.words for span in spans) != 16 for spans in spans_by_slot.values())
        <= 4
    )

    sources = [spans_by_slot[slot][0].source for slot in range(len(spans_by_slot))]
    sorted_sources = sorted(sources, key=["Big", "a", "é", None].index)
    bits = len(spans_by_slot).bit_length()
    points = [int(f"{n:0{bits}b}"[::-1], 2) for n in range(2**bits)]
    assert sources == [
        sorted_sources[point] for point in points if point < len(sorted_sources)
    ]


def test_document_repeat_counts_match_rounded_usage(mix):
    mixed_df = mix.documents()
    assert mixed_df.columns == ["doc_id", "text", "source", *CONFLICTING_COLUMN_NAMES]
    usage = mix.usage().filter("size > 0").collect()
    expected = Counter(
        {row.doc_id: math.floor(row.taken / row.size + 0.5) for row in usage}
    )
    rows = [row[:3] for row in mixed_df.collect()]
    assert Counter(row[0] for row in rows) == expected and set(rows) <= set(ROWS)


def test_duplicate_rows_and_null_ids_count_as_documents(spark):
    rows = [
        (1, "x y", "a"),
        (1, "x y", "a"),
        (None, "z", "a"),
        (2, "w " * 5, "unwanted"),
    ]
    plan = Mix.plan(create_local_dataframe(spark, rows, SCHEMA), {"a": 1})
    assert Counter(plan.documents().collect()) == {rows[0]: 4, rows[2]: 2}
    assert sorted(row.taken for row in plan.usage().collect()) == [0, 2, 4, 4]


def test_mix_is_deterministic_regardless_of_partitioning(spark, small_dir):
    repartitioned_df = read_table(spark, small_dir, "documents").repartition(7)
    rerun_df = Mix.plan(repartitioned_df, recipe.source_weights).usage()
    assert collect_rows_by_key(
        queries.source_mix(spark, small_dir), "doc_id"
    ) == collect_rows_by_key(rerun_df, "doc_id")


def test_empty_input_returns_empty_schedule(spark):
    plan = Mix.plan(create_local_dataframe(spark, [], SCHEMA), recipe.source_weights)
    assert plan.schedule().count() == plan.usage().count() == 0
