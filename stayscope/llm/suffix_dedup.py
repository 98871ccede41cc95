"""Exact substring deduplication using a sparse suffix array sorted in buckets.

1. Keep only the suffixes at anchors, which misses no repeats (see ``anchors``). Suffixes whose
   prefix is unique in the corpus cannot match anything and are filtered out by hash.
2. Range-partition the rest by prefix, using sampled boundaries. Ties are broken by position to
   avoid skew, so even a passage that occurs in every document spreads over many buckets.
3. Sort each bucket with multikey quicksort and compare adjacent suffixes in both directions.
4. A window can recur in another bucket only if its end matches a bucket's first or last suffix.
   Sort those suffixes again, reading backwards. The few windows that touch a bucket boundary in
   both sort orders are then compared in full.

Every match is verified on the actual bytes. Texts are shuffled by document, once to extract
suffixes and once to remove repeats; no step collects all copies of a passage in one task.
Word-level repeats are found by the same four steps, using words instead of bytes as symbols.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayscope.llm.anchors import choose_core_length
from stayscope.llm.batches import arrow_schema, rows_to_batches, iter_rows
from stayscope.llm.corpus import (
    DOC_KEY,
    DOC_ID,
    ROW,
    TEXT,
    to_keyed_rows,
    staged,
    to_utf8_bytes,
)
from stayscope.llm.windows import ByteWindow, RepeatWindow, WordWindow
from stayscope.operators.ranges import RANGE, Ranges

MIN_BYTES = 400
# Target total padded size of the suffixes that one task sorts at a time.
BUCKET_BYTES = 8 * 2**20
MAX_RANGES = 16_384
MAX_CACHED_SUFFIXES = 50_000

# A row is either a confirmed repeated span, or a suffix whose windows cover ``start`` to ``end``.
# For a suffix, ``forward`` runs from its core to the end, and ``backward`` from its core back to
# the start.
_SUFFIX_SCHEMA = f"{DOC_ID} long, text_hash long, start int, end int, forward binary, backward binary"
_SPAN_COLUMNS = (DOC_ID, "text_hash", "start", "end")


def find_repeated_spans(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    bucket_bytes: int = BUCKET_BYTES,
    min_words: int | None = None,
    passage_words: int | None = None,
) -> DataFrame:
    """Find the spans covered by substrings of at least ``min_bytes`` that occur more than once.

    Returns each row's id, ``n_bytes``, the maximal ``spans`` to remove as ``[start, end)`` UTF-8
    byte offsets, and the remaining bytes as ``kept``. Every occurrence is removed, including the
    first. Occurrences may overlap or share a document, but never cross document boundaries. Null
    is treated as empty text, and duplicate rows count as repeats. Other columns are ignored; empty
    input produces an empty result. ``bucket_bytes`` bounds task memory and does not affect the
    result.

    If ``min_words`` is set, repeated sequences of that many words are also removed, regardless of
    byte length. Words are split on ASCII whitespace, whose type and amount are ignored when
    matching. Whitespace between two such words is removed with them.

    If ``passage_words`` is set, repeated sequences of that many words are reported in a final
    ``passages`` column, in the same format as ``spans``. This does not affect what is removed.
    """
    windows = _build_windows(min_bytes, min_words)
    passage_windows = _build_word_windows(passage_words)
    texts = docs.select(DOC_ID, TEXT)
    with_removals = _with_span_removals(
        texts, windows, bucket_bytes, whole_characters=False, listed=passage_windows
    )
    text = to_utf8_bytes(f"{ROW}.{TEXT}")
    return with_removals.select(
        f"{ROW}.{DOC_ID}",
        F.octet_length(text).cast("long").alias("n_bytes"),
        "cut.spans",
        F.coalesce("cut.kept", text).alias("kept"),
        *(["cut.passages"] if passage_windows else []),
    )


def remove_repeated_spans(
    docs: DataFrame, min_bytes: int = MIN_BYTES, min_words: int | None = None
) -> DataFrame:
    """Remove the spans found by :func:`find_repeated_spans`, preserving all rows and columns.

    A partially removed multi-byte character is dropped entirely. Texts without repeats, including
    nulls, are unchanged.
    """
    with_removals = _with_span_removals(
        docs, _build_windows(min_bytes, min_words), BUCKET_BYTES, whole_characters=True
    )
    text = F.coalesce(F.col("cut.kept").cast("string"), f"{ROW}.{TEXT}")
    return with_removals.select(F.col(ROW).withField(TEXT, text).alias(ROW)).select(
        f"{ROW}.*"
    )


def _build_windows(min_bytes: int, min_words: int | None) -> list[RepeatWindow]:
    if min_bytes < 1:
        raise ValueError("A repeat must have at least one byte")
    return [ByteWindow(min_bytes), *_build_word_windows(min_words)]


def _build_word_windows(words: int | None) -> list[RepeatWindow]:
    if words is None:
        return []
    if words < 1:
        raise ValueError("A repeat must have at least one word")
    return [WordWindow(words)]


def _with_span_removals(
    docs: DataFrame,
    windows: list[RepeatWindow],
    bucket_bytes: int,
    whole_characters: bool,
    listed: Sequence[RepeatWindow] = (),
) -> DataFrame:
    """Return each wrapped row with a ``cut`` struct, whose ``kept`` is null if nothing repeats.

    Repeats of the ``listed`` windows are only reported in ``passages`` and trigger no removal.
    """
    keyed = to_keyed_rows(docs)
    texts = keyed.select(DOC_KEY, to_utf8_bytes(f"{ROW}.{TEXT}").alias(TEXT))
    span_dfs = (
        _find_window_repeats(texts, window, bucket_bytes).withColumn(
            "window", F.lit(window_id)
        )
        for window_id, window in enumerate([*windows, *listed])
    )
    spans = (
        reduce(DataFrame.union, span_dfs)
        .groupBy(F.struct(DOC_ID, "text_hash").alias(DOC_KEY))
        .agg(F.collect_set(F.array("window", "start", "end")).alias("spans"))
    )
    rows = keyed.join(spans.hint("shuffle_hash"), DOC_KEY, "left")
    affected_text = F.when(F.isnotnull("spans"), to_utf8_bytes(f"{ROW}.{TEXT}"))
    removal = _remove_spans(
        affected_text, F.col("spans"), windows, listed, whole_characters
    )
    return rows.select(ROW, removal.alias("cut"))


def _find_window_repeats(
    texts: DataFrame, window: RepeatWindow, bucket_bytes: int
) -> DataFrame:
    """Return spans that together cover all repeated windows, with offsets measured in symbols."""
    bucket_rows = max(bucket_bytes // window.usual_bytes, 2)
    suffixes = staged(_extract_shared_suffixes(texts, window))
    after_forward = staged(_compare_suffixes(suffixes, "forward", window, bucket_rows))
    after_backward = staged(
        _compare_suffixes(after_forward, "backward", window, bucket_rows)
    )
    stage_dfs = (suffixes, after_forward, after_backward)
    span_dfs = [
        df.filter(F.isnull("forward")).select(*_SPAN_COLUMNS) for df in stage_dfs
    ]
    return reduce(
        DataFrame.union, span_dfs, _find_boundary_matches(after_backward, window)
    )


def _extract_shared_suffixes(texts: DataFrame, window: RepeatWindow) -> DataFrame:
    """Extract the suffixes at anchors whose core occurs more than once.

    This works by excluding unique anchors: a key that occurs once belongs to a single document,
    which an aggregation can identify without joining back on potentially skewed keys.
    """

    @F.arrow_udf("array<long>")
    def anchor_keys(texts: pa.Array) -> pa.Array:
        keys = [window.anchors(window.symbols(text.as_py())).keys for text in texts]
        return pa.array(keys, pa.list_(pa.int64()))

    long_texts = texts.filter(F.octet_length(TEXT) >= window.size)
    anchors = long_texts.select(f"{DOC_KEY}.*", anchor_keys(TEXT).alias("keys")).select(
        DOC_ID, "text_hash", F.size("keys").alias("anchors"), F.posexplode_outer("keys")
    )
    source_aggs = (
        F.min(name).alias(name) for name in (DOC_ID, "text_hash", "anchors", "pos")
    )
    unique_anchors = (
        anchors.groupBy("col")
        .agg(F.count("*").alias("uses"), *source_aggs)
        .filter("uses = 1")
        .groupBy(F.struct(DOC_ID, "text_hash").alias(DOC_KEY))
        .agg(
            F.collect_list("pos").alias("lone"),
            (F.count("*") == F.max("anchors")).alias("clean"),
        )
    )
    candidates = long_texts.join(
        unique_anchors.hint("shuffle_hash"), DOC_KEY, "left"
    ).filter("clean IS NOT TRUE")
    schema = arrow_schema(_SUFFIX_SCHEMA)
    return candidates.select(f"{DOC_KEY}.*", TEXT, "lone").mapInArrow(
        lambda batches: rows_to_batches(
            _iter_suffixes(iter_rows(batches, TEXT), window), schema
        ),
        _SUFFIX_SCHEMA,
    )


def _compare_suffixes(
    df: DataFrame, direction: str, window: RepeatWindow, bucket_rows: int
) -> DataFrame:
    """Sort and compare suffixes in one direction; return matched spans and unresolved suffixes."""
    suffixes = df.filter(F.isnotnull(direction))
    num_suffixes = suffixes.count()
    num_buckets = math.ceil(num_suffixes / bucket_rows)
    keys = [direction, *_SPAN_COLUMNS]
    partitioned = Ranges.sampled(
        suffixes, keys, min(num_buckets, MAX_RANGES), num_suffixes
    ).partition(suffixes)
    # Spark's sort spills to disk, so a partition of any size can be read as consecutive buckets.
    sorted_suffixes = partitioned.drop(RANGE).sortWithinPartitions(direction)
    compare = partial(_compare_bucket, direction, window)
    schema = arrow_schema(_SUFFIX_SCHEMA)

    def compare_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in _iter_buckets(
            iter_rows(batches, direction), window, 3 * bucket_rows // 2
        ):
            yield from rows_to_batches(compare(bucket), schema)

    return sorted_suffixes.mapInArrow(compare_buckets, _SUFFIX_SCHEMA)


def _iter_buckets(
    rows: Iterator[tuple], window: RepeatWindow, max_weight: int
) -> Iterator[list[tuple]]:
    bucket, weight = [], 0
    for row in rows:
        bucket.append(row)
        weight += _weight(window, row[-2:])
        if weight >= max_weight:
            yield bucket
            bucket, weight = [], 0
    if bucket:
        yield bucket


def _weight(window: RepeatWindow, suffix: tuple[bytes, bytes]) -> float:
    """Estimate a suffix's memory use relative to a typical one, since word length is unbounded."""
    return max(window.usual_bytes, *map(len, suffix)) / window.usual_bytes


def _find_boundary_matches(df: DataFrame, window: RepeatWindow) -> DataFrame:
    """Compare unresolved windows in full. Each bucket emits one representative per such window."""
    combined_length = window.size + choose_core_length(window.size)
    forward_lengths = F.sequence(
        combined_length - window.length("backward"), window.length("forward")
    )
    windows = df.filter(F.isnotnull("forward")).withColumn(
        "ahead", F.explode(forward_lengths)
    )
    end = F.col("end") - window.length("forward") + F.col("ahead")
    window_contents = windows.select(
        DOC_ID,
        "text_hash",
        (end - window.size).alias("start"),
        end.alias("end"),
        window.beginning("forward", F.col("ahead")).alias("forward"),
        window.beginning("backward", combined_length - F.col("ahead")).alias(
            "backward"
        ),
    )
    occurrences = F.count("*").over(Window.partitionBy("forward", "backward"))
    return (
        window_contents.withColumn("uses", occurrences)
        .filter("uses > 1")
        .select(*_SPAN_COLUMNS)
    )


def _remove_spans(
    text: Column,
    spans: Column,
    windows: list[RepeatWindow],
    listed: Sequence[RepeatWindow],
    whole_characters: bool,
) -> Column:
    spans_type = "array<struct<start: long, end: long>>"
    result_schema = f"spans {spans_type}, kept binary, passages {spans_type}"
    result_type = pa.struct(arrow_schema(result_schema))

    def to_byte_spans(
        text: bytes, matches: list, indexed_windows: Iterable[tuple]
    ) -> list[tuple[int, int]]:
        byte_spans = []
        for window_id, window in indexed_windows:
            if window_spans := [
                (start, end)
                for source_id, start, end in matches
                if source_id == window_id
            ]:
                byte_spans += window.in_bytes(text, _merged(sorted(window_spans)))
        return _merged(sorted(byte_spans))

    def remove_from_text(text: bytes | None, matches: list | None) -> tuple:
        if text is None:
            return [], None, []
        merged = to_byte_spans(text, matches, enumerate(windows))
        offsets = [0, *(offset for span in merged for offset in span), len(text)]
        parts = [text[start:end] for start, end in batched(offsets, 2)]
        if whole_characters:
            parts = [part.decode(errors="ignore").encode() for part in parts]
        return (
            merged,
            b"".join(parts),
            to_byte_spans(text, matches, enumerate(listed, len(windows))),
        )

    @F.arrow_udf(result_schema)
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            [remove_from_text(t.as_py(), s.as_py()) for t, s in zip(texts, spans)],
            result_type,
        )

    return remove_spans_udf(text, spans)


def _merged(ascending: Iterable[Iterable[int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans, which must be sorted by start offset."""
    merged = []
    for start, end in ascending:
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _iter_suffixes(rows: Iterator[tuple], window: RepeatWindow) -> Iterator[tuple]:
    """Yield the suffixes of each text, skipping its unique anchors.

    Once a task has emitted the same suffix twice, further copies are emitted as confirmed spans.
    This collapses frequent passages and periodic text before the shuffle.
    """
    core_length = choose_core_length(window.size)
    emit_counts = Counter()
    cache_weight = 0
    for doc_id, text_hash, text, unique_indices in rows:
        symbols = window.symbols(text)
        _, *anchors = window.anchors(symbols)
        confirmed_spans = []
        for anchor in np.delete(np.transpose(anchors), unique_indices or [], axis=0):
            core_start, start, end = anchor.tolist()
            forward = symbols[core_start:end]
            backward = symbols[start : core_start + core_length][::-1]
            suffix = window.spelled(forward), window.spelled(backward)
            if emit_counts[suffix] == 2:
                confirmed_spans[-1:] = _merged([*confirmed_spans[-1:], (start, end)])
                continue
            if cache_weight >= MAX_CACHED_SUFFIXES:
                emit_counts, cache_weight = Counter(), 0
            if suffix not in emit_counts:
                cache_weight += _weight(window, suffix)
            emit_counts[suffix] += 1
            yield doc_id, text_hash, start, end, *suffix
        for start, end in confirmed_spans:
            yield doc_id, text_hash, start, end, None, None


def _compare_bucket(
    direction: str, window: RepeatWindow, bucket: list[tuple]
) -> Iterator[tuple]:
    core_length = choose_core_length(window.size)
    step = 1 if direction == "forward" else -1
    *_, forwards, backwards = zip(*bucket)
    matches = window.matches(*(forwards, backwards)[::step])
    for row, (leading_length, trailing_length, unresolved_length) in zip(
        bucket, np.transpose(matches).tolist()
    ):
        *doc_key, _, end = row[:-2]
        forward, backward = map(window.symbols, row[-2:])
        core_start = end - len(forward)
        if leading_length:
            forward_length, backward_length = (leading_length, trailing_length)[::step]
            yield *doc_key, core_start + core_length - backward_length, core_start + forward_length, None, None
        if direction == "forward":
            forward = forward[:unresolved_length]
        else:
            backward = backward[:unresolved_length]
        if len(forward) + len(backward) - core_length >= window.size:
            suffix = window.spelled(forward), window.spelled(backward)
            yield *doc_key, core_start + core_length - len(backward), core_start + len(
                forward
            ), *suffix
