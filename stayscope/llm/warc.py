"""Read and write web pages as sharded, byte-for-byte reproducible WARC archives.

Pages are range-partitioned and sorted by id. One task writes each partition, rolling over to a new
file at the compressed size limit. Record ids and digests are derived from the rows. Payloads are
deduplicated: only the last page with a given payload stores it, and the rest are revisit records.

Payloads are shuffled once. Duplicates are detected by hash, and each duplicate's metadata goes
through the same range sort as a narrow marker row that sorts immediately before its page.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, groupby
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.llm.batches import arrow_schema, rows_to_batches, iter_rows
from stayscope.llm.corpus import COPY_INDEX, staged, to_utf8_bytes, with_copy_index
from stayscope.llm.shards import (
    prepare_output_folder,
    commit_shards,
    committed,
    new_file,
    repartition_by_shard,
    open_file,
    compute_shard_ranges,
)
from stayscope.llm.warc_format import (
    IDENTICAL_PAYLOAD_PROFILE,
    LINE_END,
    VERSION,
    encode_compressed_record,
    digest,
    read_records,
    format_target_uri,
)
from stayscope.operators.joins import join_lookup
from stayscope.operators.ranges import RANGE
from stayscope.sources import documents

RESPONSE = "response"
REVISIT = "revisit"

_IDENTITY_COLUMNS = ("page_id", "payload_hash", "url")
_SORT_KEYS = (*_IDENTITY_COLUMNS, COPY_INDEX)
_HEADER_BYTES = 500
_MANIFEST_SCHEMA = (
    "shard int, file string, records long, size long, sha256 string, "
    "first_page_id long, last_page_id long"
)
_RECORD_SCHEMA = (
    "page_id long, url string, record_type string, record_id string, payload binary, "
    "payload_bytes long, payload_digest string, refers_to long, refers_to_record string, "
    "file string"
)


@dataclass(frozen=True)
class ArchiveConfig:
    """Settings for writing WARC archives.

    Attributes:
        date: Capture time written to every record. Fixed so that reruns are reproducible.
        min_revisit_bytes: Payloads below this size are always stored, even if duplicated.
        shard_bytes: Approximate uncompressed bytes written per task.
        file_bytes: Maximum compressed file size. Only single-page files may exceed it.
        level: The gzip compression level.
    """

    date: str = "1970-01-01T00:00:00Z"
    min_revisit_bytes: int = 0
    shard_bytes: int = 32 * 2**20
    file_bytes: int = 10**9
    level: int = 6


class _Page(NamedTuple):
    """A page row or, if ``original`` is set, a marker linking the next page to its original."""

    shard: int
    page_id: int | None
    payload_hash: bytes
    url: str | None
    copy: int
    payload: bytes
    original: dict | None


def write_warc(
    pages: DataFrame, folder: str, config: ArchiveConfig = ArchiveConfig()
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``, and return the manifest.

    Among rows with identical payloads, the one with the largest id becomes the response, with ties
    broken by the URL that sorts last. Null html is an empty payload, null ids sort first, and a
    null or empty URL is written as ``about:blank``. Each duplicate row gets its own record and
    record id. Other columns are ignored. An empty DataFrame commits an empty set of files.
    """
    spark = pages.sparkSession
    folder = prepare_output_folder(spark, folder)
    records = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.unhex(F.sha2(to_utf8_bytes("html"), 256)).alias("payload_hash"),
        F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        to_utf8_bytes("html").alias("payload"),
    )
    records = with_copy_index(records, _IDENTITY_COLUMNS)
    metadata = staged(
        records.select(*_SORT_KEYS, (F.length("payload") + _HEADER_BYTES).alias("size"))
    )
    markers = _build_duplicate_markers(
        metadata.filter(F.col("size") >= config.min_revisit_bytes + _HEADER_BYTES)
    )
    sorted_df = (
        compute_shard_ranges(metadata, _SORT_KEYS, config.shard_bytes)
        .partition(records.unionByName(markers, allowMissingColumns=True))
        .sortWithinPartitions(*_SORT_KEYS, F.isnull("original"))
        .select(RANGE, *_SORT_KEYS, "payload", "original")
    )
    write = partial(_write_shard, folder, config)
    schema = arrow_schema(_MANIFEST_SCHEMA)
    manifest = sorted_df.mapInArrow(
        lambda batches: rows_to_batches(write(batches), schema), _MANIFEST_SCHEMA
    )
    commit_shards(manifest, folder, {"format": VERSION.decode()})
    return committed(spark, folder)[0]


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read pages from committed archives, failing on a digest mismatch or a missing record.

    Revisit records have a null ``payload``. Their size and digest describe the full payload, and
    ``refers_to`` is the id of the page that stores it.
    """
    files = repartition_by_shard(committed(spark, folder)[0]).select("file", "records")
    read = partial(_read_files, documents.qualify_path(spark, folder))
    schema = arrow_schema(_RECORD_SCHEMA)
    return files.mapInArrow(
        lambda batches: rows_to_batches(read(batches), schema), _RECORD_SCHEMA
    )


def _build_duplicate_markers(metadata: DataFrame) -> DataFrame:
    """Build a marker row identifying the ``original`` for each page with a duplicated payload."""
    groups = metadata.groupBy("payload_hash").agg(
        F.max(F.struct("page_id", "url")).alias("last"), F.count("*").alias("pages")
    )
    originals = groups.filter("pages > 1").selectExpr(
        "payload_hash", "last.page_id AS last_id", "last.url AS last_url"
    )
    original = F.struct(
        F.col("last_id").alias("page_id"), F.col("last_url").alias("url")
    )
    return join_lookup(metadata, originals, ["payload_hash"]).select(
        *_SORT_KEYS, F.lit(b"").alias("payload"), original.alias("original")
    )


def _record_id(*identity: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ascii(identity))}>"


def _encode_page_records(
    pages: Iterator[_Page], config: ArchiveConfig
) -> Iterator[tuple[_Page, bytes]]:
    """Encode sorted pages, applying the duplicate markers that precede them."""
    for _, group in groupby(pages, attrgetter(*_SORT_KEYS)):
        original, copy_counter = None, count()
        for page in group:
            if page.original:
                original = page.original
                continue
            copy_index = page.copy + next(copy_counter)
            is_original = copy_index == 0 and original == {
                "page_id": page.page_id,
                "url": page.url,
            }
            yield page, _encode_page_record(
                page, copy_index, None if is_original else original, config
            )


def _encode_page_record(
    page: _Page, copy_index: int, original: dict | None, config: ArchiveConfig
) -> bytes:
    headers = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _record_id(
            page.page_id, page.url, page.payload_hash, copy_index
        ),
        "WARC-Date": config.date,
        "WARC-Target-URI": format_target_uri(page.url),
        "WARC-Payload-Digest": digest(page.payload),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page.page_id,
    }
    if original:
        headers |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(*original.values(), page.payload_hash, 0),
            "WARC-Refers-To-Target-URI": format_target_uri(original["url"]),
            "WARC-Refers-To-Date": config.date,
            "WARC-Truncated": "length",
            "Refers-To-Page-ID": original["page_id"],
        }
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(page.payload)}\r\n\r\n"
    ).encode()
    block = http_headers if original else http_headers + page.payload
    return encode_compressed_record(headers, block, config.level)


def _encode_warcinfo_record(
    filename: str, first_page: _Page, config: ArchiveConfig
) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(
            filename, first_page.page_id, first_page.payload_hash
        ),
        "WARC-Date": config.date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    block = b"software: stayscope\r\nformat: WARC File Format 1.1\r\n"
    return encode_compressed_record(headers, block, config.level)


def _write_shard(
    folder: str, config: ArchiveConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Write one range partition to size-limited files, yielding a manifest row per file."""
    records = _encode_page_records(
        map(_Page._make, iter_rows(batches, "payload")), config
    )
    pending = next(records, None)
    file_counter = count()
    while pending:
        first_page, num_written = pending[0], 0
        filename = f"part-{first_page.shard:05d}-{next(file_counter):05d}.warc.gz"
        with new_file(folder, filename) as file:
            file.write(_encode_warcinfo_record(filename, first_page, config))
            while pending and (
                not num_written or file.size + len(pending[1]) <= config.file_bytes
            ):
                last_page, record = pending
                file.write(record)
                pending, num_written = next(records, None), num_written + 1
        sha256 = file.digest.hexdigest()
        yield first_page.shard, filename, num_written, file.size, sha256, first_page.page_id, last_page.page_id


def _read_files(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for filename, expected_count in iter_rows(batches, "file"):
        actual_count = 0
        with open_file(folder, filename) as file:
            for headers, block in read_records(file):
                if headers["warc-type"] in (RESPONSE, REVISIT):
                    actual_count += 1
                    yield *_parse_page_record(headers, block), filename
        if actual_count != expected_count:
            raise ValueError(
                f"{filename} holds {actual_count} of the {expected_count} pages in its manifest"
            )


def _parse_page_record(headers: dict[str, str], block: bytes) -> tuple:
    http_headers, _, payload = block.partition(2 * LINE_END)
    is_response = headers["warc-type"] == RESPONSE
    if is_response and digest(payload) != headers["warc-payload-digest"]:
        raise ValueError(f"The payload of {headers['warc-record-id']} is damaged")
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("page-id", "refers-to-page-id")
    )
    return (
        page_id,
        headers["warc-target-uri"],
        headers["warc-type"],
        headers["warc-record-id"],
        payload if is_response else None,
        (
            len(payload)
            if is_response
            else int(http_headers.rpartition(b"Content-Length:")[2])
        ),
        headers["warc-payload-digest"],
        refers_to,
        headers.get("warc-refers-to"),
    )
