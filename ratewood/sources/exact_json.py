"""Exact fallback parser for the rare payloads that Spark's JSON parser rejects or would round."""

import json
import re

from ratewood.schema import RECORD_KEYS

_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[][{}]', re.DOTALL)
_RECORD_DEPTH = 2


class _RawNumber(str):
    """The original text of a JSON number."""


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _parse_json(text: str) -> object:
    return json.loads(
        text,
        parse_int=_RawNumber,
        parse_float=_RawNumber,
        parse_constant=_reject_json_constant,
    )


def _strip_nested_values(payload: str) -> str:
    """Validate arrays and objects nested in records, innermost first, replacing each with ``[]``."""
    stack, offset = [[]], 0
    for token in _STRING_OR_BRACKET.finditer(payload):
        if token[0] in "[{":
            stack[-1].append(payload[offset : token.start()])
            stack.append([])
            offset = token.start()
        elif token[0] in "]}" and len(stack) > 1:
            fragment = "".join(stack.pop()) + payload[offset : token.end()]
            offset = token.end()
            if len(stack) > _RECORD_DEPTH:
                _parse_json(fragment)
                fragment = "[]"
            stack[-1].append(fragment)
    return "".join(map("".join, stack)) + payload[offset:]


def _to_text_bytes(value: object) -> bytes | None:
    """Encode a string or number as bytes.

    Other non-null values become a ``{}`` placeholder, since no column accepts them.
    """
    if value is None:
        return None
    return value.encode(errors="replace") if isinstance(value, str) else b"{}"


def read_objects(payload: str | None) -> list[dict] | None:
    """Parse each object's request keys into ``members`` and ``strings``.

    Returns None if the payload is not a valid JSON array of objects.
    """
    try:
        try:
            objects = payload and _parse_json(payload)
        except RecursionError:
            objects = _parse_json(_strip_nested_values(payload))
    except (ValueError, RecursionError):
        return None
    if not isinstance(objects, list) or not all(
        isinstance(item, dict) for item in objects
    ):
        return None
    return [
        {
            "members": [
                (key, _to_text_bytes(item[key])) for key in RECORD_KEYS if key in item
            ],
            "strings": {key: b"" for key in RECORD_KEYS if type(item.get(key)) is str},
        }
        for item in objects
    ]
