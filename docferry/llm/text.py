"""Convert Arrow text batches to flat byte, code point and word arrays. Texts must be non-null."""

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from docferry.llm.arrays import lengths_to_offsets, ranges

OTHER, LETTER, NUMBER, SPACE, MARK = range(5)

# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Code points with the Unicode White_Space property.
_WHITESPACE_CODE_POINTS = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets that delimit each text."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and the length of each text."""
    joined = to_utf8_buffers(texts)[0].tobytes().decode()
    return (
        np.frombuffer(joined.encode("utf-32-le"), "<u4"),
        pc.utf8_length(texts).to_numpy(),
    )


@cache
def character_classes() -> np.ndarray:
    """Return a lookup table from code point to character class."""
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    all_chars = code_points.tobytes().decode("utf-32-le")
    byte_lengths = np.searchsorted([0, 0x80, 0x800, 0x10000], code_points, "right")
    encoded = np.frombuffer(all_chars.encode(), np.uint8)
    char_array = to_binary_array(encoded, lengths_to_offsets(byte_lengths)).cast(
        pa.large_string()
    )
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    classes[
        [ord(c) for c in all_chars[:0x20000] if unicodedata.category(c)[0] == "M"]
    ] = MARK
    classes[code_points[to_numpy_mask(pc.utf8_is_alpha(char_array))]] = LETTER
    classes[code_points[to_numpy_mask(pc.utf8_is_numeric(char_array))]] = NUMBER
    classes[_WHITESPACE_CODE_POINTS] = SPACE
    return classes


def to_numpy_mask(booleans: pa.Array) -> np.ndarray:
    return booleans.to_numpy(zero_copy_only=False)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts, in order, split on ASCII whitespace."""

    vocabulary: pa.Array
    codes: np.ndarray  # vocabulary index of each word
    owners: np.ndarray  # index of each word's parent text
    counts: np.ndarray  # number of words in each text

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(is_word).dictionary_encode()
        text_ids = pc.list_parent_indices(token_lists).to_numpy()[is_word]
        counts = np.bincount(text_ids, minlength=len(texts))
        return cls(encoded.dictionary, encoded.indices.to_numpy(), text_ids, counts)

    def positions(self) -> np.ndarray:
        """Return the zero-based position of each word within its text."""
        return ranges(0, self.counts)

    def total(self, per_word: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.bincount(self.owners, per_word, len(self.counts))

    def window_hashes(self, width: int) -> np.ndarray:
        """Return a 64-bit hash of up to ``width`` words ending at each word, within its text.

        Hashes are deterministic across batches and processes.
        """
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.codes]
        multiplier = np.where(self.positions() > 0, HASH_MULTIPLIER, np.uint64(0))
        hashes = word_hashes
        for _ in range(width - 1):
            hashes = np.roll(hashes, 1) * multiplier + word_hashes
        return hashes
