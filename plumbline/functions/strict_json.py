"""Strict JSON parsing. Spark's default parser is too lenient for input validation."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    octet_length,
    regexp_replace,
    reverse,
    size,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from plumbline.functions.values import finite, evaluate_once
from plumbline.kernels.long_json import parse_object

# The JSON number grammar (RFC 8259, section 6).
JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"

_LITERAL_PATTERNS = {
    "boolean": "true|false",
    "bigint": "-?[0-9]+",
    "double": JSON_NUMBER,
}
_STRING_REST = r'(?:[^"\\]++|\\.)*+"'
_WHITESPACE = r"[ \t\r\n]*+"
_STRICT_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Spark's parser limits key length, number length and nesting depth. Input up to this many bytes cannot hit any limit.
_MAX_SAFE_LENGTH = 1_000

_ENTRIES_TYPE = pa.list_(pa.struct([("key", pa.string()), ("value", pa.string())]))
_FALLBACK_TYPE = pa.struct(
    [("entries", _ENTRIES_TYPE), ("member_entries", _ENTRIES_TYPE)]
)


def parse_object_entries(text: Column) -> Column:
    """Return the top-level (key, value) entries, or null unless the text is exactly one JSON object.

    Values are returned as strings and duplicate keys are kept in order. Only long inputs that Spark's parser rejects
    fall back to a Python parser without size limits.
    """
    return coalesce(parse_entries_native(text), parse_oversized_json(text)["entries"])


def parse_oversized_json(text: Column, member_key: str | None = None) -> Column:
    """Parse JSON that exceeds Spark's parser limits into its ``entries`` and a nested object's ``member_entries``.

    Both are null for any other input. The limits also apply to nested content, so one Python UDF parses both levels.
    """

    def parse_payload(raw: bytes) -> tuple:
        entries = parse_object(raw.decode(errors="replace"))
        return entries, parse_object(dict(entries or ()).get(member_key) or "")

    @arrow_udf(from_arrow_type(_FALLBACK_TYPE))
    def parse_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [parse_payload(raw) if raw else (None, None) for raw in batch.to_pylist()],
            _FALLBACK_TYPE,
        )

    needs_fallback = (octet_length(text) > _MAX_SAFE_LENGTH) & parse_entries_native(
        text
    ).isNull()
    return parse_batch(when(needs_fallback, text.cast("binary")))


def parse_entries_native(text: Column) -> Column:
    """Parse like ``parse_object_entries`` using only Spark's parser, so input exceeding its limits also returns null.

    Spark stops parsing after the first JSON value and ignores trailing content. To detect it, the text is wrapped in
    an array whose second and last element must be a sentinel containing the text's hash, which the input cannot
    forge.
    """
    text_hash = xxhash64(text).cast("string")
    wrapped_json = concat(lit("["), text, lit(',{"seal":"'), text_hash, lit('"}]'))
    return evaluate_once(
        from_json(wrapped_json, "array<map<string,string>>", _STRICT_OPTIONS),
        lambda arr: when(
            (size(arr) == 2) & (get(arr, 1)["seal"] == text_hash),
            map_entries(get(arr, 0)),
        ),
    )


def last_value(entries: Column, key: str) -> Column:
    """Return the value of the last entry whose key matches exactly."""
    return try_element_at(
        F.filter(entries, lambda entry: entry["key"] == key), lit(-1)
    )["value"]


def deduplicate_entries(entries: Column) -> Column:
    """Deduplicate entries by key, keeping the last occurrence."""
    return evaluate_once(
        reverse(entries),
        lambda arr: F.filter(
            arr, lambda entry, i: array_position(arr["key"], entry["key"]) == i + 1
        ),
    )


def parse_json_number(text: Column) -> Column:
    """Parse the entire text as a JSON number, returning null if it is invalid or not finite."""
    return finite(parse_typed_value(text, "double"))


def mark_string_values(text: Column) -> Column:
    """Prefix every object member's string value in the JSON text with a colon.

    Without this marker, ``parse_object_entries`` returns the same text for the string "true" and the boolean true.
    """
    return regexp_replace(
        text,
        f'("{_STRING_REST}{_WHITESPACE})(?:(:){_WHITESPACE}(")({_STRING_REST}))?',
        "$1$2$3$2$4",
    )


def parse_typed_value(text: Column, sql_type: str) -> Column:
    """Cast a value from ``mark_string_values`` output to boolean, bigint or double; null on a JSON type mismatch."""
    return when(
        text.rlike(rf"\A(?:{_LITERAL_PATTERNS[sql_type]})\z"), text.try_cast(sql_type)
    )
