"""Tokenize text with a ``tokenizers`` vocabulary inside Spark tasks.

Merging is the expensive step of byte-level BPE, and most words in a corpus repeat. These
tokenizers never merge across certain boundaries, so each task splits its texts at those
boundaries, encodes each distinct word once, and gathers the token ids. The result is identical to
encoding each full text, which is the fallback for all other tokenizer types.
"""

import json
import os
import string
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Storage format of token ids in binary columns.
TOKEN_ID_DTYPE = np.dtype("<u4")
REMEMBERED_WORDS = 400_000

_WORDS_PER_CALL = 4096
_ALPHANUMERIC = 1
_PUNCTUATION = 2
_VISIBLE = 4
_BREAK = 8
_LINE_FEED = 16
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def to_valid_utf8(text: Column | str) -> Column:
    """Sanitize a text column for tokenization: repair invalid UTF-8 and treat null as empty."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer and its end-of-text id, small enough to ship in task closures.

    No special tokens are added, and special token strings in the input are encoded as plain text.
    """

    definition: str
    end_id: int
    splits_at_words: bool

    @classmethod
    def load(cls, name: str, end_id: int, folder: str | None = None) -> "Vocabulary":
        """Load a tokenizer file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        definition = Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
            "utf-8"
        )
        return cls(
            definition, end_id, _is_standard_byte_level_bpe(json.loads(definition))
        )


class CachingTokenizer:
    """A per-task tokenizer with a bounded cache of token ids by word."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        token_to_id = self._tokenizer.get_vocab()
        # A byte-level vocabulary represents each byte as one character.
        self._token_bytes = np.zeros(max(token_to_id.values()) + 1, np.int64)
        self._token_bytes[list(token_to_id.values())] = list(map(len, token_to_id))
        self._words = pa.array([], pa.large_string())
        self._word_ids = pa.array([], pa.large_list(pa.uint32()))

    @property
    def largest_id(self) -> int:
        """Return the largest possible token id."""
        return max(len(self._token_bytes) - 1, self._vocabulary.end_id)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's token ids, followed by the end-of-text id.

        ``texts`` must be non-empty and contain no nulls.
        """
        if self._vocabulary.splits_at_words:
            ids, ends = self._encode_by_word(texts)
        else:
            ids, ends = self._call_library(texts.to_pylist(), pretokenized=False)
        terminated_ids = np.insert(ids, ends, self._vocabulary.end_id).astype(
            TOKEN_ID_DTYPE, copy=False
        )
        return np.split(terminated_ids, ends[:-1] + np.arange(1, len(ends)))

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data = b"".join(texts.cast(pa.large_binary()).to_pylist())
        text_ends = np.cumsum(pc.binary_length(texts).to_numpy())
        offsets = _find_word_boundaries(data, text_ends)
        words = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, *map(pa.py_buffer, (offsets, data))
        )
        num_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_words(encoded.dictionary[num_cached:])]
        )
        self._words = encoded.dictionary[:REMEMBERED_WORDS]
        self._word_ids = word_ids[:REMEMBERED_WORDS]
        token_ids = word_ids.take(encoded.indices[num_cached:])
        ends = token_ids.offsets.to_numpy()[np.searchsorted(offsets, text_ends)]
        return token_ids.values.to_numpy(), ends

    def _encode_words(self, words: pa.Array) -> pa.Array:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        batches = [
            word_list[i : i + _WORDS_PER_CALL]
            for i in range(0, len(words), _WORDS_PER_CALL)
        ]
        ids, _ = self._call_library(batches, pretokenized=True)
        word_ends = np.cumsum(pc.binary_length(words).to_numpy())
        ends = np.searchsorted(np.cumsum(self._token_bytes[ids]), word_ends, "right")
        return pa.LargeListArray.from_arrays(np.append(0, ends), ids)

    def _call_library(
        self, inputs: list, pretokenized: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all inputs and each input's end offset."""
        options = {"is_pretokenized": pretokenized, "add_special_tokens": False}
        ids = [
            self._tokenizer.encode_batch_fast([item], **options)[0].ids
            for item in inputs
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), np.cumsum(
            list(map(len, ids))
        )


def _is_standard_byte_level_bpe(definition: dict) -> bool:
    """Check whether a tokenizer is plain byte-level BPE with the standard pre-tokenizer regex."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        definition["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in unsupported_options)
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(token["special"] for token in definition["added_tokens"])
    )


def _build_byte_class_table() -> bytes:
    table = np.zeros(256, np.uint8)
    table[list((string.ascii_letters + string.digits).encode())] = (
        _ALPHANUMERIC | _VISIBLE
    )
    table[list(string.punctuation.encode())] = _PUNCTUATION | _VISIBLE
    table[
        [lead for lead in range(0xC2, 0xF5) if lead not in _UNICODE_SPACE_LEAD_BYTES]
    ] = _VISIBLE
    table[[ord(" "), ord("\n")]] = _BREAK, _BREAK | _LINE_FEED
    return table.tobytes()


def _find_word_boundaries(data: bytes, text_ends: np.ndarray) -> np.ndarray:
    """Return the offsets where the pre-tokenizer always splits, including 0 and ``len(data)``.

    These are the end of each text, a space or line feed before a visible character, the start of
    a line that begins with a visible character, and punctuation that follows a letter or digit.
    """
    byte_classes = np.frombuffer(data.translate(_build_byte_class_table()), np.uint8)
    before = byte_classes[:-1]
    after = byte_classes[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[[0, *text_ends]] = True
    next_is_visible = (after & _VISIBLE > 0) & ~is_boundary[1:-1]
    is_boundary[:-2] |= (before & _BREAK > 0) & next_is_visible
    is_boundary[1:-1] |= (before & _LINE_FEED > 0) & next_is_visible
    is_boundary[1:-1] |= (before & _ALPHANUMERIC > 0) & (after & _PUNCTUATION > 0)
    return np.flatnonzero(is_boundary)
