"""Fuzz tests that check randomly formatted and corrupted JSON lines against Python's parser."""

import json
import random
from decimal import Decimal

import pytest

from docferry.operators.export_mapping import ExportDocumentMapping
from docferry.profiling.paths import count_nested_paths
from docferry.reconcile.documents import diff_documents
from tests.helpers import assert_rows_equal, export, frame

TEXTS = [
    "",
    "a",
    "A",
    "é",
    "😀",
    "￿",
    "\0",
    "\n",
    '"',
    "\\",
    "\\uD83D",
    "`",
    "$oid",
    ":1e5",
]
# Each entry lists equivalent JSON representations of one value.
SCALARS = [
    ["null"],
    ["true"],
    ["0", "-0", "0.000", "0e7"],
    ["100", "100.0", "1e2", "1.0E+2"],
    ["0.00012", "12e-5"],
    ["-9223372036854775809"],
    ["1e400", "10e399"],
    *([json.dumps(text), json.dumps(text, ensure_ascii=False)] for text in TEXTS),
]


def generate_json_text(
    value_rng: random.Random, format_rng: random.Random, depth: int = 0
) -> str:
    """Generate random JSON, using ``value_rng`` for content and ``format_rng`` for formatting."""
    kind = value_rng.randrange(4) if 0 < depth < 4 else int(depth > 0) * 3
    if kind == 0:
        ensure_ascii = format_rng.random() < 0.5
        members = [
            f"{json.dumps(key, ensure_ascii=ensure_ascii)}:{generate_json_text(value_rng, format_rng, depth + 1)}"
            for key in value_rng.sample(TEXTS, value_rng.randrange(4))
        ]
        format_rng.shuffle(members)
        return "{" + format_rng.choice([",", " ,\t"]).join(members) + "}"
    if kind == 1:
        items = [
            generate_json_text(value_rng, format_rng, depth + 1)
            for _ in range(value_rng.randrange(4))
        ]
        return "[" + ", ".join(items) + "]"
    return format_rng.choice(value_rng.choice(SCALARS))


def corrupt_text(text: str, rng: random.Random) -> str:
    offset = rng.randrange(len(text))
    return (
        text[:offset]
        + rng.choice(["", *'{}[],:"\\ 0e.\t'])
        + text[offset + rng.randrange(2) :]
    )


def try_parse_json_object(text: str) -> dict | None:
    def parse_number(literal: str) -> tuple:
        return ("number", Decimal(literal))

    try:
        value = json.loads(text, parse_int=parse_number, parse_float=parse_number)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    valid_texts = [generate_json_text(rng, rng) for _ in range(1500)]
    return valid_texts + [
        corrupt_text(text, rng) for text in valid_texts for _ in range(2)
    ]


def test_document_diff_agrees_with_python_equality(spark):
    rng, pairs = random.Random(12), []
    for doc_id in range(2000):
        source, target = (
            generate_json_text(random.Random(doc_id), rng) for _ in range(2)
        )
        target = corrupt_text(target, rng) if doc_id % 2 else target
        pairs.append([f'{{"_id":{doc_id},"v":{value}}}' for value in (source, target)])
    export_df = export(spark, *[source for source, _ in pairs])
    target_df = frame(
        spark, "doc_target", [(str(n), pair[1]) for n, pair in enumerate(pairs)]
    )
    assert_rows_equal(
        diff_documents(export_df, target_df).drop("line_no"),
        [
            (
                str(doc_id),
                (
                    "match"
                    if try_parse_json_object(source) == try_parse_json_object(target)
                    else "changed"
                ),
            )
            for doc_id, (source, target) in enumerate(pairs)
        ],
    )


def test_compound_id_serialization_matches_json_dumps(spark):
    ids = [
        {second: [first, None], "n": {first: 1}} for first in TEXTS for second in TEXTS
    ]
    export_df = export(spark, *[json.dumps({"_id": value}, indent=1) for value in ids])
    expected = [
        (json.dumps(value, ensure_ascii=False, separators=(",", ":")),) for value in ids
    ]
    assert_rows_equal(ExportDocumentMapping().apply(export_df).select("id"), expected)
