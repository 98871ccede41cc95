"""Tests for WARC round trips and byte-for-byte deterministic output."""

import base64
import gzip
import hashlib
from collections import Counter
from pathlib import Path

import pytest

from stayscope.llm import queries
from stayscope.llm.warc import ArchiveConfig, read_warc, write_warc
from stayscope.sources.tables import create_local_dataframe, read_table
from tests.llm.support import prose, with_conflicting_columns
from tests.support import collect_rows_by_key

SCHEMA = "page_id long, url string, html string"
SMALL_FILES_LAYOUT = ArchiveConfig(shard_bytes=100_000, file_bytes=4000)
# Synthetic pages, including header and record injection attempts.
PAGES = [
    *((n, f"http://example.org/{n}", prose(n % 50)) for n in range(150)),
    (
        200,
        "http://a.test/a b\r\nWARC-Type: x",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
    ),
    (201, None, None),
    (202, "", ""),
    (203, "http://example.org/é", prose(1, 40_000)),
]


def read_archives(directory: Path) -> dict[str, bytes]:
    """Return the contents of each WARC file in a directory, keyed by file name."""
    return {
        path.name: path.read_bytes() for path in sorted(directory.glob("*.warc.gz"))
    }


def test_round_trip_orders_pages_and_stores_duplicates_as_revisits(
    spark, tmp_path, as_if_huge
):
    pages = with_conflicting_columns(create_local_dataframe(spark, PAGES, SCHEMA))
    manifest = (
        write_warc(pages, str(tmp_path), SMALL_FILES_LAYOUT).orderBy("file").collect()
    )
    assert 1 < len({row.shard for row in manifest}) < len(manifest)
    for row, (name, content) in zip(
        manifest, read_archives(tmp_path).items(), strict=True
    ):
        assert (row.file, row.sha256) == (name, hashlib.sha256(content).hexdigest())
        assert row.size == len(content) and (row.size <= 4000 or row.records == 1)
        assert gzip.decompress(content).startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
        )
    assert all(a.last_page_id < b.first_page_id for a, b in zip(manifest, manifest[1:]))

    records = collect_rows_by_key(read_warc(spark, str(tmp_path)), "page_id")
    last_id_by_html = {html or "": page_id for page_id, _, html in PAGES}
    assert len(records) == len(PAGES) and records[201].url == "about:blank"
    for page_id, _, html in PAGES:
        record = records[page_id]
        canonical = records[last_id_by_html[html or ""]]
        payload = (html or "").encode()
        assert (canonical.record_type, canonical.payload, canonical.refers_to) == (
            "response",
            payload,
            None,
        )
        assert record.payload_bytes == len(payload)
        assert record.payload_digest == canonical.payload_digest
        if record is not canonical:
            assert (record.record_type, record.payload) == ("revisit", None)
            assert (record.refers_to, record.refers_to_record) == (
                canonical.page_id,
                canonical.record_id,
            )


def test_output_is_independent_of_row_order_and_partitioning(spark, tmp_path):
    for name, rows, num_partitions in (("a", PAGES, 1), ("b", PAGES[::-1], 5)):
        pages = create_local_dataframe(spark, rows, SCHEMA).repartition(num_partitions)
        write_warc(pages, f"{tmp_path}/{name}", SMALL_FILES_LAYOUT)
    assert read_archives(tmp_path / "a") == read_archives(tmp_path / "b")


def test_handles_duplicate_rows_null_ids_and_small_payloads(spark, tmp_path):
    rows = [
        (1, "u", "long"),
        (1, "u", "long"),
        (None, "u", "long"),
        (2, "u", "x"),
        (3, "u", "x"),
    ]
    write_warc(
        create_local_dataframe(spark, rows, SCHEMA),
        str(tmp_path),
        ArchiveConfig(min_revisit_bytes=4),
    )
    records = collect_rows_by_key(read_warc(spark, str(tmp_path)), "record_id").values()
    assert Counter((row.page_id, row.refers_to) for row in records) == Counter(
        [(1, None), (1, 1), (None, 1), (2, None), (3, None)]
    )


def test_reads_only_committed_files_and_detects_corruption(spark, tmp_path):
    output_dir = str(tmp_path)
    pages = create_local_dataframe(spark, PAGES[:3], SCHEMA)
    (tmp_path / "part-00007-00000.warc.gz").write_bytes(b"left by a failed job")
    with pytest.raises(FileNotFoundError):
        read_warc(spark, output_dir)
    write_warc(pages, output_dir)
    assert read_warc(spark, output_dir).count() == 3
    with pytest.raises(FileExistsError):
        write_warc(pages, output_dir)

    # Deliberately corrupt the archive.
    archive = tmp_path / "part-00000-00000.warc.gz"
    archive.write_bytes(
        gzip.compress(gzip.decompress(archive.read_bytes()).replace(b"ka", b"ak"))
    )
    with pytest.raises(Exception, match="damaged"):
        read_warc(spark, output_dir).collect()


def test_query_reports_payload_digests_of_sample_pages(spark, small_dir):
    pages = read_table(spark, small_dir, "pages").collect()
    records = collect_rows_by_key(queries.archived_pages(spark, small_dir), "page_id")
    assert {page_id: row.payload_digest for page_id, row in records.items()} == {
        page.page_id: base64.b32encode(
            hashlib.sha1(page.html.encode()).digest()
        ).decode()
        for page in pages
    }


def test_empty_input_commits_no_files(spark, tmp_path):
    assert (
        write_warc(create_local_dataframe(spark, [], SCHEMA), str(tmp_path)).count()
        == 0
    )
    assert read_warc(spark, str(tmp_path)).count() == 0
