"""Parsers for byte-level BPE vocabulary files."""

import base64
import json
import math
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple


class Vocabulary(NamedTuple):
    ids: dict[bytes, int]
    merges: list[tuple[bytes, bytes]]  # ordered by rank
    special_ids: dict[str, int]


def read_vocabulary(path: str | Path) -> Vocabulary:
    """Read a .tiktoken rank file or, for any other extension, a ``tokenizers`` JSON file.

    Raises ValueError unless the file describes plain byte-level BPE with the default
    pre-tokenization regex. Rank files do not specify a regex, so the default is assumed.
    """
    content = Path(path).read_text("utf-8")
    return (
        _parse_tiktoken_ranks(content)
        if Path(path).suffix == ".tiktoken"
        else _parse_tokenizer_json(content)
    )


def _parse_tiktoken_ranks(content: str) -> Vocabulary:
    entries = (line.split() for line in content.splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    merged_tokens = [token for token in sorted(ranks, key=ranks.get) if len(token) > 1]
    return Vocabulary(ranks, [_last_merge(token, ranks) for token in merged_tokens], {})


def _last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """Return the pair that forms ``token`` after all lower-ranked merges are applied."""
    parts = [bytes([byte]) for byte in token]
    while len(parts) > 2:
        pair_ranks = [
            ranks.get(left + right, math.inf) for left, right in pairwise(parts)
        ]
        if min(pair_ranks) >= ranks[token]:
            raise ValueError(f"No merges of lower rank lead to the token {token!r}")
        index = pair_ranks.index(min(pair_ranks))
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return parts[0], parts[1]


def _parse_tokenizer_json(content: str) -> Vocabulary:
    config = json.loads(content)
    alphabet = _byte_alphabet()
    _validate_byte_level_bpe(config)

    def to_bytes(token: str) -> bytes:
        return bytes(map(alphabet.get, token))

    model = config["model"]
    special_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
    ids = {
        to_bytes(t): n for t, n in model["vocab"].items() if alphabet.keys() >= set(t)
    }
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return Vocabulary(
        ids, [(to_bytes(left), to_bytes(right)) for left, right in pairs], special_ids
    )


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes: visible Latin-1 as is, the rest starting at U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {
        chr(256 + n): b for n, b in enumerate(remapped)
    }


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        model.get("type", "BPE") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or config.get("normalizer")
        or any(map(model.get, model_options))
        or any(
            token.get(option)
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")
