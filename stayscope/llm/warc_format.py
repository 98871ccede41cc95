"""The WARC 1.1 record format (ISO 28500), with one gzip member per record."""

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

VERSION = b"WARC/1.1"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
LINE_END = b"\r\n"

_GZIP_WBITS = 31
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")


def digest(data: bytes) -> str:
    """Return the conventional WARC digest: Base32-encoded SHA-1 with a ``sha1:`` prefix."""
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def format_target_uri(url: str | None) -> str:
    """Percent-encode spaces and control characters so that a URL is safe in a header line.

    The header is required, so a missing URL becomes ``about:blank``.
    """
    return _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), url or "about:blank")


def encode_compressed_record(
    headers: Mapping[str, object], block: bytes, level: int
) -> bytes:
    """Serialize and gzip a record, adding the block digest and length and omitting None headers."""
    fields = {
        **headers,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}".encode()
        for name, value in fields.items()
        if value is not None
    ]
    record = LINE_END.join([VERSION, *lines, b"", block, b"", b""])
    return zlib.compress(record, level, _GZIP_WBITS)


def read_records(compressed_file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(headers, block)`` per record, lowercasing header names and verifying the block."""
    with gzip.GzipFile(fileobj=compressed_file) as stream:
        while first_line := stream.readline():
            if not first_line.startswith(b"WARC/"):
                raise ValueError(f"Expected a WARC record, not {first_line[:40]!r}")
            headers = {}
            while line := stream.readline().rstrip(LINE_END):
                name, _, value = line.partition(b":")
                headers[name.decode().lower()] = value.strip().decode()
            block = stream.read(int(headers["content-length"]))
            if stream.read(4) != 2 * LINE_END or headers["warc-block-digest"] != digest(
                block
            ):
                raise ValueError(
                    f"The WARC record {headers['warc-record-id']} is damaged"
                )
            yield headers, block
