"""Test Merkle tree fingerprints, version similarity and paragraph-level edit detection."""

import hashlib
import re

from stayscope.llm import merkle
from stayscope.sources.tables import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_column

VERSIONS_SCHEMA = "doc_id long, old string, new string"


def plain_root(text: str | None) -> str:
    """Compute a reference Merkle root by hashing sentences, paragraphs and sections bottom-up."""

    def hash_node(level: str, *parts: str) -> str:
        return hashlib.sha256(f"{level}:{''.join(parts)}".encode()).hexdigest()

    sections = [[]]
    for paragraph in filter(None, re.split(r"(?<=\n)(?!\n)", text or "")):
        sentences = filter(None, re.findall(r"[^.!?]*[.!?]*\s*", paragraph, re.ASCII))
        sections[-1].append(
            hash_node("paragraph", *(hash_node("sentence", s) for s in sentences))
        )
        if paragraph.endswith("\n\n") or sections[-1][-1][0] in "01":
            sections.append([])
    return hash_node(
        "root", *(hash_node("section", *section) for section in sections if section)
    )


def test_roots_match_reference_and_differ_between_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\nb",
        "a\nb\n",
        "a\n\nb",
        "\na\nb",
        "b\na",
        "a. b",
        "a.  b",
        "?!",
    ]
    texts += [prose(1, 60_000), "x" * 500_000]
    docs = with_conflicting_columns(documents(spark, texts))
    roots = collect_column(
        merkle.fingerprint_documents(docs).orderBy("doc_id"), "fingerprint"
    )
    assert roots == list(map(plain_root, texts))
    assert roots[0] == roots[1] and len(set(roots)) == len(texts) - 1


def test_similarity_decreases_with_edit_size(spark, capsys):
    text = prose(1, 600)
    reordered = "".join(reversed(text.splitlines(keepends=True)))
    versions = [
        text,
        text + "!",
        text[:2400] + prose(2),
        text[:900] + prose(2),
        prose(2),
        None,
    ]
    rows = [*((n, text, new) for n, new in enumerate(versions)), (6, text, reordered)]
    versions_df = create_local_dataframe(
        spark, [*rows, (7, None, ""), (7, None, "")], VERSIONS_SCHEMA
    )
    comparison_df = merkle.compare_versions(
        with_conflicting_columns(versions_df), "old", ["new"]
    )
    comparison_df.explain()
    assert not re.search("Exchange|Python|Arrow", capsys.readouterr().out)
    scores = collect_column(comparison_df.orderBy("doc_id"), "near_new")
    assert (
        1 == scores[0] > scores[1] > scores[2] > scores[3] > scores[4] == scores[5] == 0
    )
    assert 0.5 < scores[6] < 1 and scores[7:] == [1, 1]


def test_edits_are_located_by_paragraph(spark):
    lines = [f"Paragraph é{number}. It has two sentences.\n" for number in range(200)]
    old = "".join(lines)
    new = "".join(
        ["A new opening.\n", *lines[:70], "Changed.\n", *lines[71:150], *lines[151:]]
    )
    rows = [(1, old, new), (1, old, new), (2, old, old), (None, None, "Fresh")]
    texts = {(1, "removed"): old, (1, "added"): new, (None, "added"): "Fresh"}
    edits = merkle.locate_edits(
        create_local_dataframe(spark, rows, VERSIONS_SCHEMA), "old", "new"
    ).collect()
    assert sorted(
        (edit.change, edit.paragraph, texts[edit[:2]][edit.start :][: edit.length])
        for edit in edits
    ) == [
        ("added", 1, "A new opening.\n"),
        ("added", 1, "Fresh"),
        ("added", 72, "Changed.\n"),
        ("removed", 71, lines[70]),
        ("removed", 151, lines[150]),
    ]


def test_empty_input_returns_no_fingerprints_or_edits(spark):
    assert merkle.fingerprint_documents(documents(spark, [])).count() == 0
    assert (
        merkle.locate_edits(
            create_local_dataframe(spark, [], VERSIONS_SCHEMA), "old", "new"
        ).count()
        == 0
    )
