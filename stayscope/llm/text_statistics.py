"""Language-agnostic document statistics for distinguishing prose from low-quality text."""

import math
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import zstandard

# Byte classes, each measured as a fraction of the text's bytes.
BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": b" \t",
    "line_break": b"\n\r",
    "full_stop": b".",
    "pause": b",;:",
    "exclamation": b"!?",
    "symbol": b"#$%&*+=@^_~",
    "separator": b"|/\\",
    "bracket": b"()<>[]{}",
    "beyond_ascii": bytes(range(128, 256)),
}
STATISTIC_NAMES = (
    *(f"{byte_class}_share" for byte_class in BYTE_CLASSES),
    "byte_entropy",
    "compressed_share",
    "log_words",
    "mean_word_bytes",
    "distinct_word_share",
    "commonest_word_share",
    "short_word_share",
    "shouted_word_share",
    "words_per_line",
    "repeated_line_share",
    "repeated_line_byte_share",
    "sentence_line_share",
)
SHORT_WORD_BYTES = 3


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row per UTF-8 text, in ``STATISTIC_NAMES`` order. Empty texts get all zeros."""
    class_masks = np.array(
        [
            np.isin(np.arange(256), list(byte_class))
            for byte_class in BYTE_CLASSES.values()
        ],
        float,
    )
    compressor = zstandard.ZstdCompressor(level=1)
    stats = np.zeros((len(texts), len(STATISTIC_NAMES)), np.float32)
    for row, scalar in zip(stats, texts):
        if text := scalar.as_py():
            byte_freqs = np.bincount(
                np.frombuffer(text, np.uint8), minlength=256
            ) / len(text)
            nonzero_freqs = byte_freqs[byte_freqs > 0]
            entropy = -(nonzero_freqs * np.log2(nonzero_freqs)).sum()
            compression_ratio = len(compressor.compress(text)) / len(text)
            row[:] = (
                *(class_masks @ byte_freqs),
                entropy,
                compression_ratio,
                *_word_and_line_statistics(text),
            )
    return stats


def _word_and_line_statistics(text: bytes) -> tuple[float, ...]:
    words = text.split()
    lines = list(filter(None, map(bytes.strip, text.splitlines())))
    word_counts = Counter(words)
    distinct_lines = set(lines)
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    per_word = 1 / max(len(words), 1)
    per_line = 1 / max(len(lines), 1)
    return (
        math.log1p(len(words)),
        word_lengths.sum() * per_word,
        len(word_counts) * per_word,
        max(word_counts.values(), default=0) * per_word,
        np.count_nonzero(word_lengths <= SHORT_WORD_BYTES) * per_word,
        sum(map(bytes.isupper, words)) * per_word,
        len(words) * per_line,
        (len(lines) - len(distinct_lines)) * per_line,
        (sum(map(len, lines)) - sum(map(len, distinct_lines))) / len(text),
        sum(line.endswith((b".", b"?", b'"')) for line in lines) * per_line,
    )
