"""On-disk storage for token ids, compressed per document with a shared zstandard dictionary.

Short documents compress poorly on their own, while block compression prevents random access. A
dictionary trained on sampled token id arrays allows both good compression and random access: each
document is a separate frame, located through an index.

Documents are range-partitioned and sorted by id. Each task tokenizes one range and writes::

    header   magic, bytes per token id, SHA-256 of the dictionary
    frames   one per document, with a checksum
    index    per document: document id, non-null flag, token count, frame end offset
    footer   index start offset
"""

import hashlib
import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayscope.llm.batches import (
    arrow_schema,
    rows_to_batches,
    iter_rows,
    split_batches,
)
from stayscope.llm.corpus import DOC_KEY, DOC_ID, TEXT, to_keyed_texts, staged
from stayscope.llm.shards import (
    prepare_output_folder,
    commit_shards,
    committed,
    new_file,
    repartition_by_shard,
    open_file,
    compute_shard_ranges,
)
from stayscope.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    CachingTokenizer,
    Vocabulary,
    to_valid_utf8,
)
from stayscope.operators.ranges import RANGE
from stayscope.sources import documents

DICTIONARY_FILE = "dictionary.zstd"
MAGIC = b"TOKZSTD1"

_HEADER, _FOOTER = "<8sB32s", "<Q"
_HEADER_BYTES, _FOOTER_BYTES = map(struct.calcsize, (_HEADER, _FOOTER))
_INDEX_ENTRY_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("has_id", "?"), ("tokens", "<u4"), ("end", "<u8")]
)
_SORT_KEYS = (DOC_ID, "text_hash")
_MANIFEST_SCHEMA = (
    "shard int, file string, documents long, tokens long, size long, sha256 string, "
    "first_doc_id long, last_doc_id long"
)
_DOCUMENT_SCHEMA = f"{DOC_ID} long, start long, n_tokens long, ids binary"


@dataclass(frozen=True)
class TokenStoreConfig:
    """Sharding and compression settings. Sampling affects only the compression ratio.

    Attributes:
        shard_bytes: Approximate bytes of input text per shard.
        dictionary_bytes: Size of the compression dictionary.
        sample_documents: Maximum number of documents used to train the dictionary.
        short_bytes: Maximum size of a sampled text; longer texts gain little from a dictionary.
        level: The zstandard compression level.
    """

    shard_bytes: int = 32 * 2**20
    dictionary_bytes: int = 2**16
    sample_documents: int = 1000
    short_bytes: int = 8192
    level: int = 3


def write_tokens(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    config: TokenStoreConfig = TokenStoreConfig(),
) -> DataFrame:
    """Write each row's token ids and end token, sorted by document id, and return the manifest.

    A null or empty text produces only the end token. Null ids sort first, ties are broken by text
    hash, and duplicate rows are preserved. Other columns are ignored. A corpus too small to train
    on gets an empty dictionary, and empty input commits a dataset with no shards.
    """
    spark = docs.sparkSession
    folder = prepare_output_folder(spark, folder)
    texts = to_keyed_texts(docs).select(f"{DOC_KEY}.*", to_valid_utf8(TEXT).alias(TEXT))
    sizes = staged(
        texts.select(
            *_SORT_KEYS,
            (F.octet_length(TEXT) + _INDEX_ENTRY_DTYPE.itemsize).alias("size"),
        )
    )
    tokenizer = CachingTokenizer(vocabulary)
    id_bytes = 2 if tokenizer.largest_id < 2**16 else 4
    dictionary = _train_dictionary(
        _sample_documents(texts, sizes, config), tokenizer, id_bytes, config
    )
    with new_file(folder, DICTIONARY_FILE) as file:
        file.write(dictionary)
    ranges = compute_shard_ranges(sizes, _SORT_KEYS, config.shard_bytes)
    sorted_texts = ranges.partition(texts).sortWithinPartitions(*_SORT_KEYS)
    write = partial(
        _write_shard, folder, vocabulary, dictionary, id_bytes, config.level
    )
    schema = arrow_schema(_MANIFEST_SCHEMA)
    manifest = sorted_texts.mapInArrow(
        lambda batches: rows_to_batches(write(batches), schema), _MANIFEST_SCHEMA
    )
    properties = {
        "format": MAGIC.decode(),
        "dictionary_sha256": file.digest.hexdigest(),
        "tokenizer_sha256": hashlib.sha256(vocabulary.definition.encode()).hexdigest(),
        "end_id": vocabulary.end_id,
    }
    commit_shards(manifest, folder, properties)
    return committed(spark, folder)[0]


def read_tokens(
    spark: SparkSession, folder: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read each document's token ``ids`` (32-bit little-endian) and global ``start`` token offset.

    With ``doc_ids``, files are pruned by their id range and only the matching frames are read.
    A corrupt frame or a dictionary mismatch raises an error.
    """
    # The manifest has at most ``MAX_SHARDS`` rows, so an unpartitioned window is safe.
    cumulative_tokens = F.sum("tokens").over(Window.orderBy("shard"))
    manifest = committed(spark, folder)[0].withColumn(
        "start", cumulative_tokens - F.col("tokens")
    )
    if doc_ids is not None:
        doc_ids = list(doc_ids)
        requested_ids = F.from_json(F.lit(str(doc_ids)), "array<bigint>")
        bounds = F.col("first_doc_id"), F.col("last_doc_id")
        manifest = manifest.filter(
            F.exists(requested_ids, lambda doc_id: doc_id.between(*bounds))
        )
    read = partial(_read_files, documents.qualify_path(spark, folder), doc_ids)
    schema = arrow_schema(_DOCUMENT_SCHEMA)
    return (
        repartition_by_shard(manifest)
        .select("file", "start")
        .mapInArrow(
            lambda batches: rows_to_batches(read(batches), schema), _DOCUMENT_SCHEMA
        )
    )


def _sample_documents(
    texts: DataFrame, sizes: DataFrame, config: TokenStoreConfig
) -> pa.Array:
    """Collect a deterministic sample of short documents, selected by key hash."""
    num_short = sizes.filter(
        F.col("size") <= config.short_bytes + _INDEX_ENTRY_DTYPE.itemsize
    ).count()
    key_hash = F.xxhash64(*_SORT_KEYS)
    modulus = max(num_short // (2 * config.sample_documents + 100), 1)
    short_texts = texts.filter(F.octet_length(TEXT) <= config.short_bytes)
    sample = (
        short_texts.filter(key_hash % modulus == 0)
        .orderBy(key_hash)
        .limit(config.sample_documents)
    )
    return sample.toArrow()[TEXT].combine_chunks()


def _train_dictionary(
    sample: pa.Array,
    tokenizer: CachingTokenizer,
    id_bytes: int,
    config: TokenStoreConfig,
) -> bytes:
    if not len(sample):
        return b""
    encoded_docs = [
        ids.astype(f"<u{id_bytes}").tobytes() for ids in tokenizer.encode(sample)
    ]
    try:
        dictionary = zstandard.train_dictionary(
            config.dictionary_bytes, encoded_docs, k=256, d=6, level=config.level
        )
    except zstandard.ZstdError:
        return b""
    return dictionary.as_bytes()


def _write_shard(
    folder: str,
    vocabulary: Vocabulary,
    dictionary: bytes,
    id_bytes: int,
    level: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple]:
    batches = split_batches(batches, TEXT)
    if (first_batch := next(batches, None)) is None:
        return
    shard_id = first_batch[RANGE][0].as_py()
    tokenizer = CachingTokenizer(vocabulary)
    index_chunks = []
    compressor = zstandard.ZstdCompressor(
        level,
        zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
        write_dict_id=False,
    )
    name = f"part-{shard_id:05d}.tokens"
    with new_file(folder, name) as file:
        file.write(
            struct.pack(_HEADER, MAGIC, id_bytes, hashlib.sha256(dictionary).digest())
        )
        for batch in chain([first_batch], batches):
            entries = []
            for doc_id, ids in zip(
                batch[DOC_ID].to_pylist(), tokenizer.encode(batch[TEXT])
            ):
                file.write(compressor.compress(ids.astype(f"<u{id_bytes}").tobytes()))
                entries.append((doc_id or 0, doc_id is not None, len(ids), file.size))
            index_chunks.append(np.array(entries, _INDEX_ENTRY_DTYPE))
        index = np.concatenate(index_chunks, dtype=_INDEX_ENTRY_DTYPE)
        file.write(index.tobytes() + struct.pack(_FOOTER, file.size))
    non_null_ids = index["doc_id"][index["has_id"]]
    bounds = non_null_ids[[0, -1]].tolist() if len(non_null_ids) else [None, None]
    num_tokens = int(index["tokens"].sum())
    yield shard_id, name, len(
        index
    ), num_tokens, file.size, file.digest.hexdigest(), *bounds


def _read_files(
    folder: str, doc_ids: list[int] | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    for name, shard_start in iter_rows(batches, "file"):
        with open_file(folder, DICTIONARY_FILE) as file:
            dictionary = file.read()
        with open_file(folder, name) as file:
            magic, id_bytes, dictionary_hash = struct.unpack(
                _HEADER, file.read(_HEADER_BYTES)
            )
            if (magic, dictionary_hash) != (MAGIC, hashlib.sha256(dictionary).digest()):
                raise ValueError(
                    f"{name} is no token file written with the dictionary beside it"
                )
            decompressor = zstandard.ZstdDecompressor(
                zstandard.ZstdCompressionDict(dictionary)
            )
            for doc_id, token_offset, frame in _read_frames(file, doc_ids):
                ids = np.frombuffer(decompressor.decompress(frame), f"<u{id_bytes}")
                yield doc_id, shard_start + token_offset, len(ids), ids.astype(
                    TOKEN_ID_DTYPE
                ).tobytes()


def _read_frames(file: pa.NativeFile, doc_ids: list[int] | None) -> Iterator[tuple]:
    """Yield each requested document's id, token offset within the file, and compressed frame."""
    index_end = file.size() - _FOOTER_BYTES
    (index_start,) = struct.unpack(_FOOTER, file.read_at(_FOOTER_BYTES, index_end))
    index = np.frombuffer(
        file.read_at(index_end - index_start, index_start), _INDEX_ENTRY_DTYPE
    )
    frame_offsets = [_HEADER_BYTES, *index["end"].tolist()]
    token_offsets = np.cumsum(index["tokens"], dtype=np.int64) - index["tokens"]
    if doc_ids is None:
        # Read ahead on full scans to avoid one remote storage request per document.
        positions = range(len(index))
        read_ahead = 4 * 2**20
    else:
        positions = np.flatnonzero(index["has_id"] & np.isin(index["doc_id"], doc_ids))
        read_ahead = 0
    buffer, buffer_start = b"", 0
    for position in positions:
        start, end = frame_offsets[position : position + 2]
        if end > buffer_start + len(buffer):
            buffer = file.read_at(max(end - start, read_ahead), start)
            buffer_start = start
        doc_id, has_id, _, _ = index[position].tolist()
        frame = buffer[start - buffer_start : end - buffer_start]
        yield doc_id if has_id else None, int(token_offsets[position]), frame
