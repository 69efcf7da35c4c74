"""Python fallback parser for JSON edge cases that Spark's parser cannot handle.

Spark limits nesting depth and the length of keys and numbers, cannot represent unpaired surrogates,
and does not expose member offsets. Only inputs affected by these limitations use this parser.
"""

import json
import math
import re
import sys
from collections.abc import Collection

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so that executors only need PyArrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TOKEN = re.compile(
    r"""[ \t\r\n]*+(?:
        (?P<string>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")
      | (?P<scalar>-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null)
      | (?P<mark>.|\Z))""",
    re.VERBOSE | re.DOTALL,
)
_VALUE_STARTS = ("string", "scalar", "{", "[")
_PARSE_RESULT_TYPE = pa.struct(
    {"members": pa.map_(pa.string(), pa.string()), "rest": pa.string()}
)


def read_exactly(text: Column, exclude_keys: Collection[str] = ()) -> Column:
    """Parse strict JSON into a struct, or return null if invalid. The fields are populated only for objects.

    ``rest`` is the object's text with ``exclude_keys`` removed. ``members`` maps each key to a placeholder
    value: strings are prefixed with a double quote, and other values become short JSON of the same type.
    """
    exclude_keys = set(exclude_keys)

    def parse_batch(texts: pa.Array) -> pa.Array:
        parsed = pa.array(
            [
                _parse_document(text, exclude_keys)
                for text in texts.drop_null().to_pylist()
            ],
            _PARSE_RESULT_TYPE,
        )
        not_null = texts.is_valid().to_numpy(zero_copy_only=False)
        return parsed.take(pa.array(not_null.cumsum() - 1, mask=~not_null))

    return F.arrow_udf(parse_batch, "struct<members map<string, string>, rest string>")(
        text
    )


def to_variant_document(parsed_col: str) -> Column:
    """Convert a :func:`read_exactly` result to a variant, preserving keys, types and scalar values."""
    value_sql = """if(startswith(value, '"'), CAST(substr(value, 2) AS variant), try_parse_json(value))"""
    object_sql = f"to_variant_object(transform_values({parsed_col}.members, (key, value) -> {value_sql}))"
    return F.expr(
        f"CASE WHEN {parsed_col} IS NOT NULL THEN coalesce({object_sql}, CAST(true AS variant)) END"
    )


def parse_top_level_members(text: str) -> list[tuple[str, str]] | None:
    """Return an object's keys and values as raw text, or None for non-objects. Raise unless the text is strict JSON.

    The standard library parser is unsuitable because it has a recursion limit and does not expose offsets.
    """
    key_stack = []
    member_tokens = []
    expected = _VALUE_STARTS
    for token in _TOKEN.finditer(text):
        kind = token["mark"] if token.lastgroup == "mark" else token.lastgroup
        kind = "key" if kind == "string" and "key" in expected else kind
        if kind not in expected or (
            kind == "key" and json.loads(token["string"]) in key_stack[-1]
        ):
            raise ValueError(f"not strict JSON at character {token.start()}")
        if kind == "":
            break
        if len(key_stack) == 1 and kind in ("key", ":", ",", "}"):
            member_tokens.append(token)
        if kind in ("{", "["):
            key_stack.append(set() if kind == "{" else None)
            expected = ("key", "}") if kind == "{" else (*_VALUE_STARTS, "]")
        elif kind == "key":
            key_stack[-1].add(json.loads(token["string"]))
            expected = (":",)
        elif kind in (":", ","):
            expected = (
                ("key",) if kind == "," and key_stack[-1] is not None else _VALUE_STARTS
            )
        else:
            if kind in ("}", "]"):
                key_stack.pop()
            expected = (
                (",", "]" if key_stack[-1] is None else "}") if key_stack else ("",)
            )
    if not member_tokens or member_tokens[-1]["mark"] != "}":
        return None
    spans = zip(member_tokens[::3], member_tokens[1::3], member_tokens[2::3])
    return [
        (key["string"], text[colon.end() : end.start()].strip())
        for key, colon, end in spans
    ]


def _parse_document(text: str, exclude_keys: set[str]) -> dict | None:
    try:
        members = parse_top_level_members(text)
    except ValueError:
        return None
    if members is None:
        return {}
    rest = ",".join(
        f"{key}:{value}"
        for key, value in members
        if json.loads(key) not in exclude_keys
    )
    return {
        "members": {
            _unescape_string(key): _to_placeholder_value(value)
            for key, value in members
        },
        "rest": f"{{{rest}}}",
    }


def _unescape_string(literal: str) -> str:
    """Decode a JSON string literal. Unpaired surrogates are not valid characters, so they remain escaped."""
    return json.loads(literal).encode(errors="backslashreplace").decode()


def _to_placeholder_value(value: str) -> str:
    if value[0] == '"':
        return '"' + _unescape_string(value)
    if value[0] in "{[":
        return value[0] + value[-1]
    if len(value) < 100:
        return value
    return f"{float(value):.17e}" if math.isfinite(float(value)) else "1e999"
