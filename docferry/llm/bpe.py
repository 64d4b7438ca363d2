"""Vectorized byte-level BPE encoding and decoding.

A batch of texts is pre-tokenized into words, and the symbols of the distinct words are stored in
one flat array. Each iteration finds every word's lowest-ranked adjacent pair and merges all its
occurrences. Ranks are looked up by binary search over the sorted pair keys. Fully merged words are
excluded from later iterations.

Words are first split at byte boundaries that no merge spans, which cannot change their tokens. A
long run without spaces, such as Chinese text or Base64, therefore needs no more iterations than its
longest segment.
"""

import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from docferry.functions.columns import column, quoted
from docferry.llm.arrays import (
    run_start_mask,
    lookup_sorted,
    lengths_to_offsets,
    parent_indices,
    ranges,
    runs,
)
from docferry.llm.batches import with_computed_columns
from docferry.llm.columns import sanitize_text
from docferry.llm.text import (
    MARK,
    OTHER,
    SPACE,
    to_binary_array,
    character_classes,
    to_code_points,
    to_utf8_buffers,
)
from docferry.llm.vocabulary import read_vocabulary

# English contraction suffixes, without the apostrophe. Each is pre-tokenized as a separate word.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_NO_MERGE = np.iinfo(np.int32).max


@dataclass(frozen=True)
class BytePairCodec:
    """A BPE vocabulary and its merges as flat arrays (a few megabytes), sent to every task."""

    byte_ids: np.ndarray  # token id for each byte value
    pair_keys: (
        np.ndarray
    )  # sorted; left token id in the high 32 bits, right in the low 32 bits
    pair_ranks: np.ndarray
    merged_ids: np.ndarray  # indexed by merge rank
    joinable: np.ndarray  # whether any merge spans a given pair of adjacent bytes
    token_bytes: np.ndarray
    token_offsets: np.ndarray
    special_ids: dict[str, int]

    @classmethod
    def load(cls, path: str | Path, *, match_special: bool = True) -> "BytePairCodec":
        """Load a codec from a local file; see :func:`read_vocabulary` for supported formats.

        If ``match_special`` is false, special token strings are encoded as ordinary text, so
        documents cannot inject control tokens such as end-of-text.
        """
        vocab, merges, special_ids = read_vocabulary(path)
        merge_triples = np.int32(
            [[vocab[a], vocab[b], vocab[a + b]] for a, b in merges]
        )
        left, right, merged = merge_triples.reshape(-1, 3).T
        id_to_token = {i: t for t, i in vocab.items()} | {
            i: t.encode() for t, i in special_ids.items()
        }
        tokens = [
            id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 1)
        ]
        token_ranks = np.full(len(tokens), -1)
        token_ranks[merged] = ranks = np.arange(len(merges))
        if (np.maximum(token_ranks[left], token_ranks[right]) >= ranks).any():
            raise ValueError(
                "Every merge must come after the merges that make its parts"
            )
        keys = _pair_keys(left, right)
        order = np.argsort(keys)
        token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        token_offsets = lengths_to_offsets(np.array(list(map(len, tokens))))
        joinable = np.zeros((256, 256), bool)
        joinable[
            token_bytes[token_offsets[left + 1] - 1], token_bytes[token_offsets[right]]
        ] = True
        return cls(
            byte_ids=np.int32([vocab[bytes([byte])] for byte in range(256)]),
            pair_keys=keys[order],
            pair_ranks=order.astype(np.int32),
            merged_ids=merged.copy(),
            joinable=joinable,
            token_bytes=token_bytes,
            token_offsets=token_offsets,
            special_ids=special_ids if match_special else {},
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids, mapping strings in ``special_ids`` to special tokens."""
        segments, segment_counts, special_ids = self._split_at_special_tokens(texts)
        data, segment_offsets = to_utf8_buffers(segments)
        character_starts = np.flatnonzero(data & 0xC0 != 0x80)
        word_starts = character_starts[_word_start_mask(*to_code_points(segments))]
        words = to_binary_array(
            data, np.append(word_starts, len(data))
        ).dictionary_encode()
        ids, counts = self._merge(*to_utf8_buffers(words.dictionary))
        word_ids = words.indices.to_numpy()
        ids = ids[ranges(lengths_to_offsets(counts)[word_ids], counts[word_ids])]
        offsets = lengths_to_offsets(counts[word_ids])[
            np.searchsorted(word_starts, segment_offsets)
        ]
        ids = np.insert(
            ids, offsets[1:][special_ids >= 0], special_ids[special_ids >= 0]
        )
        offsets += lengths_to_offsets(special_ids >= 0)
        return pa.ListArray.from_arrays(
            offsets[lengths_to_offsets(segment_counts)], ids
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode id lists to text, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        in_vocab = (ids >= 0) & (ids < len(self.token_offsets) - 1)
        starts = self.token_offsets[ids * in_vocab]
        lengths = (self.token_offsets[ids * in_vocab + 1] - starts) * in_vocab
        offsets = lengths_to_offsets(lengths)[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        raw_texts = to_binary_array(self.token_bytes[ranges(starts, lengths)], offsets)
        return pa.array(
            [raw.decode(errors="replace") for raw in raw_texts.to_pylist()], pa.string()
        )

    def _split_at_special_tokens(
        self, texts: pa.Array
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the segments, their count per text, and the special token id after each, or -1."""
        pattern = "|".join(
            map(re.escape, sorted(self.special_ids, key=len, reverse=True))
        )
        if not pattern or not pc.any(pc.match_substring_regex(texts, pattern)).as_py():
            return texts, np.ones(len(texts), int), np.full(len(texts), -1)
        segments, counts, special_ids = [], [], []
        for text in texts.to_pylist():
            parts = re.split(f"({pattern})", text)
            segments += parts[::2]
            counts.append(len(parts) // 2 + 1)
            special_ids += [*map(self.special_ids.get, parts[1::2]), -1]
        return pa.array(segments), np.array(counts), np.array(special_ids)

    def _merge(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges and return the flattened token ids and the token count per word."""
        symbols, word_ids = self.byte_ids[data], parent_indices(np.diff(offsets))
        is_segment_start = (
            run_start_mask(word_ids) | ~self.joinable[np.roll(data, 1), data]
        )
        segment_ids = np.cumsum(is_segment_start, dtype=np.int32)
        # Once a segment is fully merged, each token is written at the position of its first byte.
        tokens, positions = np.full(len(data), -1, np.int32), np.arange(len(data))
        ranks = self._ranks(symbols, segment_ids, positions)
        while len(symbols):
            starts, lengths = runs(segment_ids)
            min_ranks = np.repeat(np.minimum.reduceat(ranks, starts), lengths)
            active = min_ranks != _NO_MERGE
            tokens[positions[~active]] = symbols[~active]
            merge_idx = _select_non_overlapping(
                np.flatnonzero((ranks == min_ranks) & active)
            )
            symbols[merge_idx] = self.merged_ids[ranks[merge_idx]]
            ranks[merge_idx] = -1
            active[merge_idx + 1] = False
            symbols, segment_ids, positions, ranks = (
                a[active] for a in (symbols, segment_ids, positions, ranks)
            )
            new_idx = np.flatnonzero(ranks < 0)
            stale_idx = np.concatenate([new_idx, new_idx[new_idx > 0] - 1])
            ranks[stale_idx] = self._ranks(symbols, segment_ids, stale_idx)
        has_token = tokens >= 0
        return tokens[has_token], np.bincount(
            word_ids[has_token], minlength=len(offsets) - 1
        )

    def _ranks(
        self, symbols: np.ndarray, words: np.ndarray, left: np.ndarray
    ) -> np.ndarray:
        """Look up the merge rank of each symbol at ``left`` and its successor in the same word."""
        right = np.minimum(left + 1, len(symbols) - 1)
        keys = _pair_keys(symbols[left], symbols[right])
        ranks = lookup_sorted(self.pair_keys, self.pair_ranks, keys, _NO_MERGE)
        return np.where(
            (right > left) & (words[left] == words[right]), ranks, _NO_MERGE
        )


def encode(
    rows: DataFrame, codec: BytePairCodec, text: str = "text", output: str = "token_ids"
) -> DataFrame:
    """Tokenize ``text`` into the ``output`` column, with no added tokens, truncation or padding.

    Null or empty text yields an empty list. Rows are encoded independently, without a shuffle.
    """
    schema = f"{quoted(output)} array<int>"
    return with_computed_columns(
        rows, sanitize_text(text), schema, lambda texts: {output: codec.encode(texts)}
    )


def decode(
    rows: DataFrame,
    codec: BytePairCodec,
    ids: str = "token_ids",
    output: str = "decoded",
) -> DataFrame:
    """Decode ``ids`` into the ``output`` text column, including special tokens.

    A null list decodes to an empty string. Null and unknown ids are skipped.
    """
    schema = f"{quoted(output)} string"
    return with_computed_columns(
        rows, column(ids), schema, lambda id_lists: {output: codec.decode(id_lists)}
    )


def round_trip(rows: DataFrame, codec: BytePairCodec, text: str = "text") -> DataFrame:
    """Add token_ids and decoded in one pass, equivalent to :func:`encode` then :func:`decode`."""

    def encode_and_decode(texts: pa.Array) -> dict[str, object]:
        ids = codec.encode(texts)
        return {"token_ids": ids, "decoded": codec.decode(ids)}

    schema = "token_ids array<int>, decoded string"
    return with_computed_columns(rows, sanitize_text(text), schema, encode_and_decode)


def _word_start_mask(code_points: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the characters that start a word.

    A word is a contraction suffix; a run of letters, numbers or other symbols with at most one
    leading space; or any remaining whitespace. The last whitespace character before a word is split
    from its run.
    """
    classes = character_classes()[code_points]
    classes[classes == MARK] = OTHER
    is_text_start = np.zeros(len(code_points) + 3, bool)
    is_text_start[lengths_to_offsets(lengths)] = True
    is_word_start = is_text_start.copy()
    is_word_start[: len(code_points)] |= run_start_mask(classes)

    is_space = classes == SPACE
    last_spaces = np.flatnonzero(
        is_space[:-1] & ~is_space[1:] & ~is_text_start[1 : len(code_points)]
    )
    is_word_start[last_spaces] = True
    is_word_start[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero(
        (code_points == ord("'")) & is_word_start[: len(code_points)]
    )
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_word_start[matches + 1] = False
        is_word_start[matches + len(suffix) + 1] = True
    return is_word_start[: len(code_points)]


def _select_non_overlapping(positions: np.ndarray) -> np.ndarray:
    """Resolve overlapping pairs, as in "aaaa", by selecting greedily from left to right."""
    _, lengths = runs(positions - np.arange(len(positions)))
    return positions[ranges(0, lengths) % 2 == 0]


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right
