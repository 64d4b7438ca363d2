"""Brute-force reference implementations of the corpus operators, and synthetic test data."""

import random
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from fractions import Fraction
from itertools import combinations

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Edge cases that every operator must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\r\x0b\x0c ",
    "\n",
    "a",
    "\x00",
    "42 17",
    "😀 \u200b\u00a0  e\u0301",
    "\ufeff日本語のテキスト" * 9,
    "x" * 30_000,
    "same line\n" * 3000,
]


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ba de ki lo mu ne po ra si tu"
) -> str:
    """Generate random sentences with words built from the given syllables."""
    parts, syllable_pool = [], syllables.split()
    for position in range(1, num_words + 1):
        word = "".join(rng.choices(syllable_pool, k=rng.randint(1, 4)))
        parts.append(
            word + (".\n" if position % 24 == 0 else ". " if position % 8 == 0 else " ")
        )
    return "".join(parts).strip()


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    adjacency = defaultdict(list)
    for src, dst in edges:
        adjacency[src].append(dst)
        adjacency[dst].append(src)
    component_ids = {}
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += adjacency[node]
    return component_ids


def shingles(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    )
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size, 0) + 1)
        if words
    }


def cluster_similar_texts(
    texts: dict[int, str | None], shingle_size: int, threshold: str
) -> list[tuple]:
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    edges = [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(shingle_sets.items(), 2)
        if not a.isdisjoint(b)
        and Fraction(len(a & b), len(a | b)) >= Fraction(threshold)
    ]
    component_ids = find_connected_components(shingle_sets, edges)
    degrees = Counter(doc_id for edge in edges for doc_id in edge)
    return [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id], degrees[doc_id])
        for doc_id in shingle_sets
    ]


def compute_quality_counts(text: str | None) -> tuple:
    words = WORD_PATTERN.findall(text or "")
    lines = list(filter(WORD_PATTERN.search, (text or "").split("\n")))
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_word_count = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    is_low_quality = len(words) < 10 or 100 * repeated_word_count > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        is_low_quality,
    )


def find_high_confidence_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card_number(value: str) -> bool:
        reversed_digits = extract_digits(value)[::-1]
        luhn_sum = sum(reversed_digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
        )
        return 14 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card_number),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in rules.items()
        if re.search("[0-9@]", text or "")
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])
