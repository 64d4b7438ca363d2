"""Python JSON parsing with no limit on nesting depth, key length or number length."""

import decimal
import json
import re
import sys
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from hashlib import md5

from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NULL_FINGERPRINT = repr(None)

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
}
_DIGEST_LENGTH = 32
# Keep placeholders well within the limits of Spark's parser.
_PLACEHOLDER_MAX_DEPTH = 64
_PLACEHOLDER_MAX_TOKEN_LENGTH = 500

_TOKEN = re.compile(r""""(?:[^"\\]++|\\.)*+"?|[^][{},:" \t\n\r]++|[^ \t\n\r]""")
# Valid token sequences for an array or object, where s is a string and v is any other value.
_WELL_FORMED = re.compile(r"\[(?:[sv](?:,[sv])*+)?\]|\{(?:s:[sv](?:,s:[sv])*+)?\}")


class _RawNumber(str):
    """A JSON number stored as its original text."""


def parse_exact_members(
    texts: Iterable[str | None],
) -> Iterator[dict[str, dict[str, str]] | None]:
    """Yield each document's top-level members in two representations.

    ``text`` is the value itself for strings, otherwise compact JSON with the original number
    literals. ``stand_in`` is placeholder JSON that Spark can parse. It differs only where the
    parser's limits require it: deep nesting and extremely long keys or numbers.
    """

    def build_object(members: list[tuple[str, object]]) -> dict:
        return {sanitize_key(key): value for key, value in members}

    def format_exact(scalar: object) -> str:
        return (
            scalar
            if type(scalar) is _RawNumber
            else json.dumps(scalar, ensure_ascii=False)
        )

    def shorten_scalar(scalar: object) -> str:
        too_long = (
            type(scalar) is _RawNumber and len(scalar) > _PLACEHOLDER_MAX_TOKEN_LENGTH
        )
        return (
            f"{float(scalar):.17e}".replace("inf", "1e999")
            if too_long
            else format_exact(scalar)
        )

    def shorten_key(key: str) -> str:
        return format_exact(
            key
            if len(key) <= _PLACEHOLDER_MAX_TOKEN_LENGTH
            else md5(key.encode()).hexdigest()
        )

    def serialize_member(value: object) -> dict[str, str]:
        text = (
            value
            if type(value) is str
            else _serialize_json(value, format_exact, format_exact)
        )
        placeholder = _serialize_json(
            value, shorten_key, shorten_scalar, max_depth=_PLACEHOLDER_MAX_DEPTH
        )
        return {"text": sanitize_key(text), "stand_in": sanitize_key(placeholder)}

    hooks = {
        "parse_int": _RawNumber,
        "parse_float": _RawNumber,
        "object_pairs_hook": build_object,
    }
    for document in _parse_documents(texts, **hooks):
        yield document and {
            key: serialize_member(value) for key, value in document.items()
        }


def extract_path_types(texts: Iterable[str | None]) -> Iterator[list[tuple[str, str]]]:
    """Yield all (path, JSON type) pairs for each input; empty if it is not a JSON object."""
    for document in _parse_documents(texts, parse_int=float):
        nodes = list(document.items()) if document else []
        for path, value in nodes:
            if type(value) is dict:
                nodes += [(f"{path}.{key}", child) for key, child in value.items()]
            elif type(value) is list:
                nodes += [(f"{path}[]", child) for child in value]
        yield [(path, _JSON_TYPES.get(type(value), "null")) for path, value in nodes]


def canonicalize_documents(texts: Iterable[str | None]) -> Iterator[dict | None]:
    """Parse each document, sorting keys and normalizing numbers without losing precision."""
    context = decimal.Context(
        decimal.MAX_PREC, None, decimal.MIN_EMIN, decimal.MAX_EMAX, traps=[]
    )

    def parse_number(text: str) -> decimal.Decimal | int:
        return context.normalize(context.create_decimal(text)) or 0

    def sort_keys(members: dict) -> dict:
        return dict(sorted(members.items()))

    return _parse_documents(
        texts, parse_int=parse_number, parse_float=parse_number, object_hook=sort_keys
    )


def fingerprint(canonical: object) -> str:
    """Return a short fingerprint for testing canonicalized JSON values for equality."""
    try:
        text = repr(canonical)
    except RecursionError:
        text = _serialize_json(canonical, repr, repr, ", ", ": ")
    return text if len(text) < _DIGEST_LENGTH else md5(text.encode()).hexdigest()


def sanitize_key(key: str) -> str:
    """Replace lone surrogates in a key with ``?``, matching Spark's parser."""
    return key.encode(errors="replace").decode()


def _parse_documents(texts: Iterable[str | None], **hooks) -> Iterator[dict | None]:
    # ``int`` rejects NaN and Infinity, which are not valid JSON.
    decoder = json.JSONDecoder(parse_constant=int, **hooks)
    for text in texts:
        try:
            value = text and _decode_json(text, decoder)
        except ValueError:
            value = None
        yield value if type(value) is dict else None


def _decode_json(text: str, decoder: json.JSONDecoder) -> object:
    """Decode JSON, falling back to iterative parsing if the decoder hits the recursion limit."""
    with suppress(RecursionError):
        return decoder.decode(text)
    stack, token_types, values = [], [], []
    for token in _TOKEN.findall(text):
        if token in ("[", "{"):
            stack.append((token_types, values))
            token_types, values = [token], []
        elif token in ("]", "}"):
            if not _WELL_FORMED.fullmatch("".join(token_types) + token):
                raise ValueError("Misplaced punctuation")
            if token == "}":
                members = (decoder.object_pairs_hook or dict)(
                    [*zip(values[::2], values[1::2])]
                )
                values = (decoder.object_hook or dict)(members)
            container, (token_types, values) = values, stack.pop()
            token_types.append("v")
            values.append(container)
        elif token in (",", ":"):
            token_types.append(token)
        else:
            token_types.append("s" if token[0] == '"' else "v")
            values.append(decoder.decode(token))
    if token_types != ["v"]:
        raise ValueError("Not exactly one value")
    return values[0]


def _serialize_json(
    value: object,
    format_key: Callable[[str], str],
    format_scalar: Callable[[object], str],
    item_separator: str = ",",
    key_separator: str = ":",
    max_depth: int | None = None,
) -> str:
    """Serialize a value without recursion. Containers at ``max_depth`` are written as empty."""
    parts, stack = [], [("", value, 0)]
    while stack:
        prefix, value, depth = stack.pop()
        parts.append(prefix)
        if depth is None:
            continue
        if type(value) is dict:
            brackets = "{}"
            entries = [(format_key(key) + key_separator, value[key]) for key in value]
        elif type(value) is list:
            brackets = "[]"
            entries = [("", child) for child in value]
        else:
            parts.append(format_scalar(value))
            continue
        parts.append(brackets[0])
        stack.append((brackets[1], None, None))
        for index in reversed(range(0 if depth == max_depth else len(entries))):
            key_prefix, child = entries[index]
            stack.append(
                (item_separator + key_prefix if index else key_prefix, child, depth + 1)
            )
    return "".join(parts)
