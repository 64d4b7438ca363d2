"""Verify BPE encoding and decoding against the tokenizers and tiktoken libraries."""

import base64
import hashlib
import os
import random
import string
import sys
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from tokenizers import Tokenizer

from docferry.llm import bpe, jobs
from docferry.llm.bpe import BytePairCodec, decode, encode
from tests.helpers import assert_rows_equal, frame, get_physical_plan
from tests.llm.brute_force import EDGE_CASE_TEXTS

# Standard pre-tokenization regex for byte-level BPE.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


@pytest.fixture(scope="module")
def path() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def codec(path) -> BytePairCodec:
    return BytePairCodec.load(path)


@pytest.fixture(scope="module")
def library(path) -> Tokenizer:
    return Tokenizer.from_file(str(path))


def encode_with_reference(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def test_random_edge_case_texts_match_reference_and_round_trip(codec, library):
    rng = random.Random(1)
    fragments = [*"   \n\t\r''stdmlrevSa0=-.é٣½中😀\x00\x1c\x85\xa0\u3000\u0301"]
    fragments += ["<|endoftext|>", "<|", "the"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(20_000)
    ]
    texts += [char * length for char in "a= \n0" for length in range(70)]
    texts.append("".join(rng.choices(string.ascii_lowercase, k=20_000)))
    token_ids = codec.encode(pa.array(texts))
    assert token_ids.to_pylist() == encode_with_reference(library, texts)
    assert codec.decode(token_ids).to_pylist() == texts


@pytest.mark.parametrize(
    "signs", [string.ascii_letters, list(map(chr, range(0x4E00, 0x9FA5)))]
)
def test_long_text_without_whitespace_needs_few_merge_rounds(
    codec, library, monkeypatch, signs
):
    texts = ["".join(random.Random(3).choices(signs, k=50_000))]
    runs_spy = Mock(wraps=bpe.runs)
    monkeypatch.setattr(bpe, "runs", runs_spy)
    assert codec.encode(pa.array(texts)).to_pylist() == encode_with_reference(
        library, texts
    )
    assert runs_spy.call_count < 100


def test_encode_matches_reference_across_unicode_range(codec, library):
    code_points = [*range(0x3100), *range(0xE000, sys.maxunicode, 23)]
    texts = [f"{char}'s 1{char} {char}a" for char in map(chr, code_points)]
    assert codec.encode(pa.array(texts)).to_pylist() == encode_with_reference(
        library, texts
    )


def test_decode_matches_reference_on_partial_utf8_sequences(codec, library):
    rng = random.Random(2)
    id_sequences = [
        rng.choices([*range(90, 260), 50256, 99999], k=rng.randrange(6))
        for _ in range(3000)
    ]
    expected = library.decode_batch(id_sequences, skip_special_tokens=False)
    assert codec.decode(pa.array(id_sequences)).to_pylist() == expected


def test_round_trip_handles_edge_case_rows(spark, codec):
    rows = [
        (text, 7, "kept")
        for text in [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "many words " * 200_000]
    ]
    docs_df = frame(spark, "text string, token_ids int, `a.b` string", rows)
    result_df = decode(encode(docs_df, codec), codec)
    assert "Exchange" not in get_physical_plan(result_df)
    assert_rows_equal(
        result_df.drop("token_ids"), [(text, "kept", text or "") for text, *_ in rows]
    )
    assert encode(docs_df.limit(0), codec).count() == 0
    invalid_ids_df = frame(
        spark, "token_ids array<long>", [(None,), ([64, None, -3, 2**40, 65],)]
    )
    assert_rows_equal(decode(invalid_ids_df, codec).select("decoded"), [("",), ("ab",)])


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_rank_file_codec_matches_tiktoken(path, name):
    entries = map(str.split, path.with_name(name).read_text().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    reference = tiktoken.Encoding(
        name, pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    rng, tokens = random.Random(4), list(ranks)
    texts = [
        b"".join(rng.choices(tokens, k=8)).decode(errors="ignore")
        for _ in range(20_000)
    ]
    codec = BytePairCodec.load(path.with_name(name))
    token_ids = codec.encode(pa.array(texts))
    assert token_ids.to_pylist() == list(map(reference.encode_ordinary, texts))
    assert codec.decode(token_ids).to_pylist() == texts


def test_encodes_special_tokens_as_text_when_matching_is_disabled(path):
    codec = BytePairCodec.load(path, match_special=False)
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.encode_special_tokens, texts = True, ["one<|endoftext|> two"]
    assert codec.encode(pa.array(texts)).to_pylist() == encode_with_reference(
        tokenizer, texts
    )
    assert codec.decode(pa.array([[50256]])).to_pylist() == ["<|endoftext|>"]


def test_load_rejects_non_byte_level_tokenizer(path):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec.load(path.with_name("word_bpe_49k.json"))


def test_token_digests_job_matches_reference(spark, data_root, library):
    def hash_text(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    docs = pq.read_table(data_root / "sf0.01" / "documents.parquet").to_pydict()
    expected = [
        (doc_id, len(ids), hash_text(",".join(map(str, ids))), hash_text(text))
        for doc_id, text, ids in zip(
            docs["doc_id"], docs["text"], encode_with_reference(library, docs["text"])
        )
    ]
    assert_rows_equal(jobs.token_digests(spark, str(data_root / "sf0.01")), expected)
