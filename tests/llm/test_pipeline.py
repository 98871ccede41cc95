"""Test that each corpus pipeline stage processes the full output of the previous stage."""

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from stayscope.llm.corpus import staged
from stayscope.llm.resuming import REPORT_FILE, run_stages
from stayscope.sources.tables import create_local_dataframe, read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    plain_ids,
    reference_substring_dedup,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import read_json_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def outputs(spark, small_dir) -> list[list]:
    """Collect the sample documents, followed by the output rows of each stage."""
    dfs = [read_table(spark, small_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        dfs.append(staged(stage(spark, dfs[-1], small_dir)))
    assert all(df.dtypes == dfs[0].dtypes for df in dfs[:-1])
    return [df.collect() for df in dfs]


def test_filters_drop_documents_without_modifying_the_rest(outputs):
    docs, accepted, deduplicated = map(set, outputs[:3])
    assert deduplicated < accepted < docs and len(deduplicated) > 0.6 * len(docs)
    assert len({row.text for row in deduplicated}) == len(outputs[2])


def test_removes_repeated_passages_from_filtered_documents(outputs):
    before = sorted(outputs[2])
    after = sorted(outputs[3])
    expected = reference_substring_dedup([row.text for row in before], 400, words=51)
    assert any(spans for spans, _ in expected)
    for row, (_, remaining_bytes) in zip(after, expected, strict=True):
        assert row.text == remaining_bytes.decode(
            errors="ignore"
        ) and row.n_chars == len(row.text)


def test_removes_repeated_passages_over_fifty_words_below_byte_threshold(
    spark, small_dir
):
    over_limit, at_limit = (" ".join(f"{i}{n}" for n in range(51 - i)) for i in (0, 1))
    texts = [
        f"a {over_limit} b",
        f"c {over_limit} d",
        f"e {at_limit} f",
        f"g {at_limit} h",
    ]
    deduplicated_df = corpus_pipeline.cut_repeated_passages(
        spark, documents(spark, texts), small_dir
    )
    assert len(over_limit) < 400
    assert [row.text for row in sorted(deduplicated_df.collect())] == [
        "a  b",
        "c  d",
        *texts[2:],
    ]


def test_packing_preserves_all_tokens_of_mixed_documents(outputs):
    deduplicated, mixed, packed = outputs[3:]
    assert set(mixed) <= set(deduplicated) and max(Counter(mixed).values()) == 3
    word_counts = [
        sum(len(split_words(row.text)) for row in rows)
        for rows in (deduplicated, mixed)
    ]
    assert word_counts[1] == pytest.approx(word_counts[0], rel=0.05)
    assert Counter(
        (row.doc_id, row.start + offset, token)
        for row in packed
        for offset, token in enumerate(np.frombuffer(row.ids, "<u4").tolist())
    ) == Counter(
        (row.doc_id, *token)
        for row in mixed
        for token in enumerate(plain_ids(row.text))
    )


def test_end_to_end_run_matches_stage_by_stage_output(spark, small_dir, outputs):
    assert Counter(corpus_pipeline.run_pipeline(spark, small_dir).collect()) == Counter(
        outputs[-1]
    )


def test_resumable_run_matches_output_and_reports_row_counts(
    spark, small_dir, outputs, tmp_path
):
    packed_df = corpus_pipeline.resume_pipeline(spark, small_dir, str(tmp_path))
    assert Counter(packed_df.collect()) == Counter(outputs[-1])
    report = read_json_file(tmp_path / REPORT_FILE)
    assert [stage["rows"] for stage in report] == list(map(len, outputs[1:]))


def test_resume_reruns_only_incomplete_or_stale_stages(spark, tmp_path):
    stage_calls = []

    def double(spark, docs, data_dir):
        stage_calls.append("double")
        return docs.selectExpr("2 * id AS id")

    def add_one(spark, docs, data_dir):
        stage_calls.append("add_one")
        should_fail = stage_calls.count("add_one") == 1
        return docs.selectExpr(
            f"if({should_fail}, raise_error('Stopped'), id + 1) AS id"
        )

    def run(num_rows: int) -> list[int]:
        stages = [("double", double), ("add_one", add_one)]
        result_df = run_stages(
            spark.range(num_rows), stages, "", str(tmp_path), f"{num_rows} rows"
        )
        return sorted(row.id for row in result_df.collect())

    with pytest.raises(Exception, match="Stopped"):
        run(2)
    assert run(2) == run(2) == [1, 3] and stage_calls == [
        "double",
        "add_one",
        "add_one",
    ]
    assert run(3) == [1, 3, 5] and stage_calls[3:] == ["double", "add_one"]
    assert run(0) == []


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_every_stage_handles_edge_case_rows_and_empty_input(spark, small_dir, stage):
    rows = [(n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, prose(1, 30_000), "xx", "a", 1),
        *[(20, prose(2), "xx", "b", 1)] * 2,
    ]
    docs = with_conflicting_columns(create_local_dataframe(spark, rows, SCHEMA))
    result_df = stage(spark, docs, small_dir)
    assert {row.doc_id for row in result_df.collect()} <= {row[0] for row in rows}
    assert result_df.columns == docs.columns or stage is corpus_pipeline.pack_sequences
    assert stage(spark, docs.limit(0), small_dir).count() == 0
