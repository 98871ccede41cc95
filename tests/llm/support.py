"""Synthetic documents and reference operator implementations for the corpus tests."""

import os
import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from functools import cache

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stayscope.sources.tables import create_local_dataframe

# Synthetic edge cases: null, blank and short texts, Unicode, control characters and special tokens.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n",
    "one",
    "Two WORDS",
    "ÉCOLE école\u00a0x\u2003y \u3000z",
    "it's  5pm,\r\n\n\nI'LL go...\x0b\x0cnow  ",
    "nul\x00byte 🙂🙂 <|endoftext|>",
)
# Names that the operators use for intermediate or output columns, and two that need quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "doc",
        "row",
        "key",
        "size",
        "start",
        "end",
        "cut",
        "spans",
        "copy",
        "root",
        "score",
    ),
    *(
        "label",
        "ids",
        "piece",
        "length",
        "shard",
        "_range",
        "text_hash",
        "tree",
        "a.b",
        "x`y",
    ),
)


def prose(seed: int, words: int = 120) -> str:
    """Generate deterministic sentences and paragraphs of nonsense words."""
    rng = random.Random(seed)
    syllables = "ka lo mi né su ta ri ße vo an el".split()
    separators = [" "] * 24 + [", ", ". ", ". ", ".\n"]
    return "".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) + rng.choice(separators)
        for _ in range(words)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_documents_with_ids(spark, enumerate(texts))


def make_documents_with_ids(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from ``(doc_id, text)`` rows."""
    return create_local_dataframe(spark, rows, "doc_id long, text string").repartition(
        3
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add dummy columns whose names collide with those the operators use."""
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def plain_simhash(text: str | None) -> int:
    """Compute a reference SimHash by per-bit majority vote over three-word shingle hashes."""
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    votes = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit, count in enumerate(votes) if 2 * count > len(hashes))


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def reference_repeated_word_spans(
    encoded_texts: Sequence[bytes], n: int
) -> list[list[tuple[int, int]]]:
    """Return each text's byte spans covered by word n-grams that repeat in the corpus."""
    matches_by_doc = [
        list(re.finditer(b"[^\x20\x09-\x0d]+", data)) for data in encoded_texts
    ]
    words_by_doc = [[match[0] for match in matches] for matches in matches_by_doc]
    ngrams_by_doc = [
        [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        for words in words_by_doc
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    results = []
    for matches, ngrams in zip(matches_by_doc, ngrams_by_doc):
        duplicate_mask = bytearray(len(matches))
        for i, ngram in enumerate(ngrams):
            if ngram_counts[ngram] > 1:
                duplicate_mask[i : i + n] = b"\1" * n
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        results.append(
            [(matches[start].start(), matches[end - 1].end()) for start, end in spans]
        )
    return results


def reference_substring_dedup(
    texts: Sequence[str | None], window: int, words: int | None = None
) -> list[tuple[list, bytes]]:
    """Return each text's repeated spans and remaining bytes by counting every sliding window."""
    encoded_texts = [(text or "").encode() for text in texts]
    windows_by_doc = [
        [data[i : i + window] for i in range(len(data) - window + 1)]
        for data in encoded_texts
    ]
    window_counts = Counter(
        substring for substrings in windows_by_doc for substring in substrings
    )
    results = []
    word_spans_by_doc = (
        reference_repeated_word_spans(encoded_texts, words)
        if words
        else [[]] * len(texts)
    )
    for data, substrings, word_spans in zip(
        encoded_texts, windows_by_doc, word_spans_by_doc
    ):
        duplicate_mask = bytearray(len(data))
        for start, end in word_spans:
            duplicate_mask[start:end] = b"\1" * (end - start)
        for i, substring in enumerate(substrings):
            if window_counts[substring] > 1:
                duplicate_mask[i : i + window] = b"\1" * window
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(data, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return results


def plain_ids(text: str | None, name: str = "byte_bpe_50k.json") -> list[int]:
    """Encode the full text with the ``tokenizers`` library and append the EOS token ID."""
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, 2]


@cache
def _tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.encode_special_tokens = True
    return tokenizer
