"""Tests for suffix-based substring deduplication against a brute-force reference."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stayscope.llm import queries, suffix_dedup
from stayscope.llm.anchors import find_anchors
from stayscope.llm.suffix_dedup import remove_repeated_spans, find_repeated_spans
from stayscope.llm.suffix_sort import multikey_quicksort
from stayscope.sources.tables import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents_with_ids,
    reference_substring_dedup,
    reference_repeated_word_spans,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_column


def run_suffix_dedup(spark, texts, window: int, **options) -> list[tuple[list, bytes]]:
    """Run ``find_repeated_spans`` and return results in the reference implementation's format."""
    rows = (
        find_repeated_spans(documents(spark, texts), window, **options)
        .orderBy("doc_id")
        .collect()
    )
    return [(row.spans, row.kept) for row in rows]


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(*[st.sampled_from([0, 1, 2**63, 2**64 - 1])] * 3), min_size=1)
)
def test_multikey_quicksort_is_a_stable_sort(rows):
    order = multikey_quicksort(np.array(rows, ">u8"))
    assert order.tolist() == sorted(range(len(rows)), key=rows.__getitem__)


def test_anchors_are_sparse_and_partition_all_windows():
    text = prose(1, 20_000).encode()
    anchors = find_anchors(text, 400)
    assert len(anchors.places) < len(text) / 150
    assert [*anchors.starts, len(text) - 399] == [0, *(anchors.ends - 399)]


def test_repeated_spans_have_exact_byte_offsets(spark):
    ascii_text = prose(1, 400).encode("ascii", "ignore").decode()
    exact = ascii_text[:400]
    too_short = ascii_text[500:899]
    passage = prose(2, 150)
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"<{exact}>", f"[{exact}]", f"<{too_short}>", f"[{too_short}]"),
        *(exact[:200], exact[200:], "é" + passage + "ü", "ũ" + passage + "ö"),
        prose(3) + prose(4) + prose(3),
        *("a" * 400, "b" * 401, "\0" * 500, "xyz" * 30_000),
        prose(5, 12_000) + passage,
        *[prose(6)] * 5,
    ]
    assert run_suffix_dedup(spark, texts, 400) == reference_substring_dedup(texts, 400)


@pytest.mark.parametrize(
    ("window", "bucket_rows"), [(1, 2), (13, 5), (16, 40), (24, 2)]
)
def test_finds_byte_spans_across_bucket_boundaries(
    spark, monkeypatch, window, bucket_rows
):
    monkeypatch.setattr(suffix_dedup, "MAX_RANGES", 6)
    rng = random.Random(window)

    def random_text(max_length: int) -> str:
        return "".join(rng.choices("a\0", k=rng.randint(0, max_length)))

    passages = [random_text(40) for _ in range(4)]
    texts = [
        *(random_text(30) + rng.choice(passages) + random_text(30) for _ in range(150)),
        "z",
    ]
    actual = run_suffix_dedup(spark, texts, window, bucket_bytes=window * bucket_rows)
    assert actual == reference_substring_dedup(texts, window)


def test_finds_word_spans_regardless_of_whitespace_and_word_length(spark):
    words = prose(1, 51).split()
    long_words = [word * 300 for word in prose(2, 60).split()]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            " ".join(words),
            "é\t" + "\r\n\x0b".join(words) + "\x0cü",
            "x" + " ".join(words),
        ),
        *("\u00a0".join(words), " ".join(words[:25]), " ".join(words[25:])),
        *(
            " ".join(long_words),
            "\n".join(long_words),
            "a " * 51,
            "b " * 52,
            "x y " * 20_000,
        ),
        *(f"<{long_words[0] * 2}>", prose(3) + prose(4) + prose(3)),
    ]
    assert run_suffix_dedup(
        spark, texts, 400, min_words=51
    ) == reference_substring_dedup(texts, 400, 51)


@pytest.mark.parametrize(("words", "bucket_rows"), [(1, 2), (7, 5), (17, 30)])
def test_finds_word_spans_across_bucket_boundaries(
    spark, monkeypatch, words, bucket_rows
):
    monkeypatch.setattr(suffix_dedup, "MAX_RANGES", 6)
    rng = random.Random(words)

    def random_text(max_words: int) -> str:
        return "".join(
            rng.choices(["é ", "é\n", "é\0 ", "éa  "], k=rng.randint(0, max_words))
        )

    passages = [random_text(40) for _ in range(4)]
    texts = [
        *(random_text(20) + rng.choice(passages) + random_text(20) for _ in range(150)),
        "z",
    ]
    actual = run_suffix_dedup(
        spark, texts, 400, bucket_bytes=8 * words * bucket_rows, min_words=words
    )
    assert actual == reference_substring_dedup(texts, 400, words)


def test_removal_preserves_rows_columns_and_utf8_boundaries(spark):
    passage = prose(1)
    rows = [(1, f"Aé{passage}üB"), (None, f"Cũ{passage}öD"), (1, "other"), (2, None)]
    docs = with_conflicting_columns(
        make_documents_with_ids(spark, [*rows, (3, prose(2)), (3, prose(2))])
    )
    deduplicated = remove_repeated_spans(docs)
    assert deduplicated.columns == docs.columns
    expected = {
        (1, "AB"): 1,
        (None, "CD"): 1,
        (1, "other"): 1,
        (2, None): 1,
        (3, ""): 2,
    }
    assert Counter(row[:2] for row in deduplicated.collect()) == expected


def test_query_stats_and_digests_match_reference_on_sample_corpus(spark, small_dir):
    texts = collect_column(
        read_table(spark, small_dir, "documents").orderBy("doc_id"), "text"
    )
    rows = queries.repeated_passages(spark, small_dir).orderBy("doc_id").collect()
    expected = reference_substring_dedup(texts, 400), reference_repeated_word_spans(
        [text.encode() for text in texts], 51
    )
    for text, row, (spans, retained), word_spans in zip(
        texts, rows, *expected, strict=True
    ):
        size = len(text.encode())
        removal_stats = (
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        assert row[1:] == (
            *removal_stats,
            sum(end - start for start, end in word_spans),
            len(word_spans),
        )


def test_query_reports_passages_below_removal_threshold(spark, tmp_path):
    # Synthetic texts that share 51 short words, only 50 words, or a single 400-byte word.
    passage = " ".join(f"é{i}" for i in range(51))
    fifty_words = " ".join(f"w{i}" for i in range(50))
    texts = [
        f"A {passage} B {passage}",
        passage.replace(" ", "\n"),
        f"C {fifty_words}",
        f"D {fifty_words}",
    ]
    texts += ["x" * 400, f"{'x' * 400} {passage}", None]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    result = queries.repeated_passages(spark, str(tmp_path)).orderBy("doc_id")
    rows = result.select(
        "n_removed", "repeated_passage_bytes", "n_repeated_passages"
    ).collect()
    size = len(passage.encode())
    no_repeats = (0, 0, 0)
    assert rows[:4] == [(0, 2 * size, 2), (0, size, 1), no_repeats, no_repeats]
    assert rows[4:] == [(400, 0, 0), (400, size, 1), no_repeats]


def test_empty_input_returns_no_spans(spark):
    assert run_suffix_dedup(spark, [], 400) == []
