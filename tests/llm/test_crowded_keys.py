"""Test that heavily duplicated rows (hot keys) are spread across tasks with correct results."""

from collections import Counter

import numpy as np
import pytest

from stayscope.llm import corpus, recipe
from stayscope.llm.mixing import Mix
from stayscope.llm.neighbours import find_nearest_neighbours
from stayscope.llm.packing import pack_documents
from stayscope.llm.simhash import drop_near_duplicates
from stayscope.llm.suffix_dedup import remove_repeated_spans
from stayscope.llm.token_store import TokenStoreConfig, read_tokens, write_tokens
from stayscope.llm.warc import ArchiveConfig, read_warc, write_warc
from stayscope.sources.tables import create_local_dataframe
from tests.llm.support import documents, plain_ids, prose, with_conflicting_columns

LIMIT = 4
ROWS = [
    *[(None, prose(0), "a")] * 60,
    *[(1, None, None)] * 20,
    *[(2, prose(2), "a")] * 2,
    *((n, prose(n), "a") for n in range(3, 30)),
]


@pytest.fixture(autouse=True)
def low_limit(monkeypatch):
    monkeypatch.setattr(corpus, "MAX_ROWS_PER_KEY", LIMIT)


@pytest.fixture
def docs(spark):
    df = create_local_dataframe(spark, ROWS, "doc_id long, text string, source string")
    return with_conflicting_columns(df).repartition(3)


def test_keys_respect_row_limit_and_are_independent_of_partitioning(docs, as_if_huge):
    keyed_rows = corpus.to_keyed_rows(docs).collect()
    assert Counter(row.row[:3] for row in keyed_rows) == Counter(ROWS)
    assert max(Counter(row.doc for row in keyed_rows).values()) <= LIMIT
    assert Counter(corpus.to_keyed_rows(docs.repartition(5)).collect()) == Counter(
        keyed_rows
    )


def test_input_without_hot_keys_is_not_materialized(spark):
    distinct_df = documents(spark, map(prose, range(20)))
    assert not corpus.to_keyed_rows(distinct_df).inputFiles()
    assert not corpus.to_keyed_rows(
        distinct_df.selectExpr("1 AS doc_id", "text")
    ).inputFiles()


def test_near_dedup_keeps_one_copy(docs):
    assert Counter(row[:3] for row in drop_near_duplicates(docs).collect()) == Counter(
        set(ROWS)
    )


def test_repeated_spans_are_removed_from_every_duplicate(docs):
    expected = Counter(
        (doc_id, "" if doc_id in (None, 2) else text) for doc_id, text, _ in ROWS
    )
    assert Counter(row[:2] for row in remove_repeated_spans(docs).collect()) == expected


def test_mix_counts_every_duplicate(docs):
    mixed_df = Mix.plan(docs, {"a": 1}, budget_share=2).documents()
    non_empty_rows = [row for row in ROWS if row[1]]
    assert Counter(row[:3] for row in mixed_df.collect()) == Counter(2 * non_empty_rows)


def test_duplicates_are_packed_across_shards(docs):
    chunks = pack_documents(docs, recipe.vocabulary(), shard_tokens=30_000).collect()
    expected = Counter((doc_id, len(plain_ids(text))) for doc_id, text, _ in ROWS)
    assert Counter((row.doc_id, row.length) for row in chunks) == expected
    assert (
        max(
            Counter(
                row.sequence_id >> 32 for row in chunks if row.doc_id is None
            ).values()
        )
        < 30
    )


def test_duplicates_are_written_across_token_files(spark, docs, tmp_path):
    manifest = write_tokens(
        docs, str(tmp_path), recipe.vocabulary(), TokenStoreConfig(20_000)
    )
    assert manifest.filter("first_doc_id IS NULL").count() > 1
    stored_rows = read_tokens(spark, str(tmp_path)).orderBy("start").collect()
    actual = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ]
    assert actual == [(doc_id, plain_ids(text)) for doc_id, text, _ in ROWS]


def test_revisit_records_reference_one_response_across_archives(spark, tmp_path):
    rows = [(7, None, "<p>same</p>")] * 80 + [
        (3, "https://example.org/", "<p>same</p>")
    ]
    pages_df = create_local_dataframe(
        spark, rows, "page_id long, url string, html string"
    )
    assert (
        write_warc(pages_df, str(tmp_path), ArchiveConfig(shard_bytes=10_000)).count()
        > 2
    )
    records = read_warc(spark, str(tmp_path)).collect()
    (response,) = (row for row in records if row.record_type == "response")
    assert response.page_id == 7 and len({row.record_id for row in records}) == len(
        rows
    )
    assert Counter(row.refers_to_record for row in records) == {
        None: 1,
        response.record_id: 80,
    }


def test_neighbour_ids_are_deduplicated_across_shards_by_min_distance(spark):
    rows = [(1, [float(n % 20 + 2)]) for n in range(60)] + [(2, [1.0]), (3, [40.0])]
    vectors_df = create_local_dataframe(
        spark, rows, "vec_id long, embedding array<double>"
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id < 3"), shard_rows=8, block_queries=12
    )
    expected = [(1, 1, 2, 1.0), (1, 2, 3, 19.0), (2, 1, 1, 1.0), (2, 2, 3, 39.0)]
    assert sorted(neighbours_df.collect()) == expected
