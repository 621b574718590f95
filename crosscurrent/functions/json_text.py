"""Strict JSON parsing that rejects empty input, bare NaN, single quotes and trailing text.

``is_json`` validates nearly all input with Spark's parser. Extracting content requires the Python
decoder: Spark's readers either sort object keys or convert numbers to doubles, and the archive
depends on both key order and full numeric precision.
"""

import json
import re
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Spark's parser is limited to 1,000 nesting levels or digits, so it is reliable for any shorter input.
_LOWEST_SPARK_LIMIT = 1000
_WHITESPACE = re.compile(r"[ \t\n\r]*")

# Matches an escaped backslash or one escaped non-ASCII character (a surrogate pair counts as one).
_ESCAPE = re.compile(
    r"\\\\|\\u(?i:d[89ab][0-9a-f]{2})\\u(?i:d[c-f][0-9a-f]{2})|\\u(?!00[0-7])(?i:[0-9a-f]{4})"
)
_PUNCTUATION = re.compile(r"\s*[{:,}]\s*")


class JsonNumber(str):
    """A JSON number stored as its original text."""


def is_json(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON value. Returns false for null.

    Spark stops parsing after the first value. To detect trailing content, the text is wrapped in an array
    with its own hash as a sentinel, which is the second and last element only if nothing follows the value.
    Only rejected input that is long enough to have hit a Spark parser limit is reparsed in Python.
    """

    @F.arrow_udf("boolean")
    def is_decodable(texts: pa.Array) -> pa.Array:
        return pa.array(
            [bool(decode(candidate.as_py())) for candidate in texts], pa.bool_()
        )

    sentinel = F.xxhash64(text).cast("string")
    elements = F.from_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]")),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    accepted = F.slice(elements, 2, 2).eqNullSafe(F.array(sentinel))
    return is_decodable(
        F.when(accepted, "0").when(F.octet_length(text) >= _LOWEST_SPARK_LIMIT, text)
    )


def decode(text: str | None, parse_number=JsonNumber) -> list:
    """Decode JSON of any nesting depth. Returns ``[value]``, or an empty list for invalid input."""
    if text is None:
        return []
    text = unescape(text, "\ufffd")
    decoder = json.JSONDecoder(
        parse_int=parse_number,
        parse_float=parse_number,
        parse_constant=_reject_constant,
    )
    try:
        value, end = _decode_value(decoder, text, _skip_whitespace(text, 0))
    except ValueError:
        return []
    return [value] if _skip_whitespace(text, end) == len(text) else []


def decode_envelope(text: str | None, parse_number=JsonNumber) -> dict | None:
    """Decode an archived file. Returns ``None`` unless it is a single JSON object with a ``data`` key."""
    return next(
        (
            value
            for value in decode(text, parse_number)
            if isinstance(value, dict) and "data" in value
        ),
        None,
    )


def _skip_whitespace(text: str, position: int) -> int:
    return _WHITESPACE.match(text, position).end()


def _decode_value(
    decoder: json.JSONDecoder, text: str, position: int
) -> tuple[Any, int]:
    """Decode the value at ``position`` and return it with its end offset."""
    try:
        return decoder.raw_decode(text, position)
    except RecursionError:
        return _decode_value_iteratively(decoder, text, position)


def _decode_value_iteratively(
    decoder: json.JSONDecoder, text: str, position: int
) -> tuple[Any, int]:
    """Decode nested arrays and objects with an explicit stack, using ``decoder`` only for scalars."""

    def expect_token(token: str, position: int) -> int:
        if not text.startswith(token, position := _skip_whitespace(text, position)):
            raise ValueError(f"{token} is missing at {position}")
        return _skip_whitespace(text, position + 1)

    stack, key = [([], "")], None
    while True:
        parent = stack[-1][0]
        if isinstance(parent, dict):
            expect_token('"', position)
            key, position = decoder.raw_decode(text, position)
            position = expect_token(":", position)
        if opened_container := text.startswith(("[", "{"), position):
            stack.append(([], "]") if text[position] == "[" else ({}, "}"))
            value, position = stack[-1][0], _skip_whitespace(text, position + 1)
        else:
            value, position = decoder.raw_decode(text, position)
        if isinstance(parent, dict):
            parent[key] = value
        else:
            parent.append(value)
        while len(stack) > 1 and text.startswith(
            stack[-1][1], position := _skip_whitespace(text, position)
        ):
            stack.pop()
            position, opened_container = position + 1, False
        if len(stack) == 1:
            return stack[0][0][0], position
        if not opened_container:
            position = expect_token(",", position)


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def unescape(text: str, surrogate_replacement: str | None = None) -> str:
    """Unescape non-ASCII characters in JSON text.

    Lone surrogates have no UTF-8 encoding, so they become ``surrogate_replacement`` if given, or stay escaped.
    """

    def decode_escape(match: re.Match) -> str:
        character = json.loads(f'"{match[0]}"')
        if "\ud800" <= character <= "\udfff":
            return surrogate_replacement or match[0]
        return match[0] if character == "\\" else character

    return _ESCAPE.sub(decode_escape, text) if "\\" in text else text


def extract_raw_member(text: str, name: str) -> str | None:
    """Extract a member's raw value from a valid JSON object, removing line breaks and indentation."""
    decode_at = partial(_decode_value, json.JSONDecoder(parse_int=str, parse_float=str))
    raw_value = None
    position = _PUNCTUATION.match(text).end()
    while text.startswith('"', position):
        key, position = decode_at(text, position)
        start = _PUNCTUATION.match(text, position).end()
        _, end = decode_at(text, start)
        if key == name:
            raw_value = "".join(
                line.strip(" \t\r") for line in text[start:end].split("\n")
            )
        position = _PUNCTUATION.match(text, end).end()
    return raw_value
