"""A strict JSON parser (RFC 8259) with no limits on key length, number length or nesting depth."""

import json
import re

_TOKEN = re.compile(
    r"""[ \t\r\n]*+(?:
        (?P<string>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")
      | (?P<scalar>true|false|null|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)
      | (?P<mark>[][{}:,]))""",
    re.VERBOSE,
)
_CLOSING_BRACKETS = {"{": "}", "[": "]"}
_VALUE_TOKENS = frozenset({"string", "scalar", *_CLOSING_BRACKETS})


def parse_object(text: str) -> list[tuple[str, str | None]] | None:
    """Return the top-level (key, value) pairs with values as text, or None if ``text`` is not a single JSON object."""
    entries = []
    bracket_stack = []
    expected = {"{"}
    position = 0
    key = value_start = None
    while token := _TOKEN.match(text, position):
        kind = token["mark"] or token.lastgroup
        position = token.end()
        if kind not in expected:
            return None
        if kind == "string" and "scalar" not in expected:
            key = token["string"] if len(bracket_stack) == 1 else key
            expected = {":"}
        elif kind == ":":
            value_start = position if len(bracket_stack) == 1 else value_start
            expected = _VALUE_TOKENS
        elif kind == ",":
            expected = {"string"} if bracket_stack[-1] == "}" else _VALUE_TOKENS
        elif kind in _CLOSING_BRACKETS:
            bracket_stack.append(_CLOSING_BRACKETS[kind])
            expected = {"string", "}"} if kind == "{" else _VALUE_TOKENS | {"]"}
        else:
            if kind == bracket_stack[-1]:
                bracket_stack.pop()
            if not bracket_stack:
                return None if text[position:].strip(" \t\r\n") else entries
            if len(bracket_stack) == 1:
                entries.append(
                    (_as_text(key), _as_text(text[value_start:position].lstrip()))
                )
            expected = {",", bracket_stack[-1]}
    return None


def _as_text(value: str) -> str | None:
    if value.startswith('"'):
        return json.loads(value).encode(errors="replace").decode()
    return None if value == "null" else value
