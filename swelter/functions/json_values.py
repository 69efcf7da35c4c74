"""Strict JSON parsing and typed field extraction.

Spark's built-in conversions are permissive: they coerce ``"30"`` and ``true`` to numbers and ignore
trailing content after the first value. Neither is allowed in a sensor message.

These expressions are large and are rebuilt for every micro-batch, so most are written as SQL strings
over column names, which takes one JVM call instead of hundreds.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

JSON_WHITESPACE = " \t\r\n"

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_SHORT_INTEGER_PATTERN = "-?(?:0|[1-9][0-9]{0,17})"
# Matches an unpaired high or low surrogate, or any surrogate after a backslash, where escaping is ambiguous.
_UNPAIRED_SURROGATE_PATTERN = r"\\u[dD][89abAB]..(?!\\u[dD][c-fC-F])|\\(?<!\\u[dD][89abAB]..\\)u[dD][c-fC-F]|\\\\u[dD][89abAB]"
# Shorter inputs cannot hit any of Spark's JSON parser limits.
_MAX_SAFE_JSON_LENGTH = 900


@dataclass(frozen=True)
class FieldType:
    """Type and validation rules for a JSON field.

    ``condition`` is a SQL predicate over ``<json>`` (the field's variant) and ``<value>`` (the field cast to
    ``sql_type``). ``plain_pattern`` matches the field's typical serialized form, inside quotes if ``quoted``.
    """

    sql_type: str
    condition: str
    plain_pattern: str
    quoted: bool = False


# Strings are the only JSON values that can be cast to binary.
STRING = FieldType(
    "string",
    "try_cast(<json> AS binary) IS NOT NULL",
    r'[^"\\\x00-\x1f]*+',
    quoted=True,
)
DATE = FieldType(
    "date", rf"string(<json>) RLIKE r'\A{_DATE_PATTERN}\z'", _DATE_PATTERN, quoted=True
)
# Accept only 64-bit integer literals; 2.0 and 2e0 are rejected.
INTEGER = FieldType(
    "bigint",
    "<value> IS NOT NULL AND schema_of_variant(<json>) = 'BIGINT'",
    _SHORT_INTEGER_PATTERN,
)
NUMBER = FieldType(
    "double",
    "<value> > double('-inf') AND <value> < double('inf') AND schema_of_variant(<json>) NOT IN ('STRING', 'BOOLEAN')",
    rf"{_SHORT_INTEGER_PATTERN}(?:\.[0-9]++)?",
)

Fields = Mapping[str, FieldType]


def parse_strict(text_col: str) -> Column:
    """Parse ``text_col`` into a variant, or return null unless it contains exactly one strict JSON value.

    ``try_parse_json`` rejects NaN, single quotes, trailing commas and duplicate keys, but ignores
    trailing content. An object whose only ``}`` is the last character has no trailing content, which
    covers most messages. Other inputs must also parse when wrapped in an array and in an object,
    since no trailing content is valid in both.
    """
    is_flat = (
        f"startswith({text_col}, '{{') AND instr({text_col}, '}}') = length({text_col})"
    )
    valid_in_array = f"try_parse_json('[' || {text_col} || ']') IS NOT NULL"
    valid_in_object = f"""try_parse_json('{{"":' || {text_col} || '}}') IS NOT NULL"""
    return F.expr(
        f"CASE WHEN ({is_flat}) OR ({valid_in_array} AND {valid_in_object}) THEN try_parse_json({text_col}) END"
    )


def needs_fallback_parse(text_col: str, variant_col: str) -> Column:
    """Flag rows where :func:`parse_strict` may be wrong: long rejected inputs and possible unpaired surrogates."""
    too_long = f"{variant_col} IS NULL AND length({text_col}) > {_MAX_SAFE_JSON_LENGTH}"
    return F.expr(
        rf"({too_long}) OR (contains({text_col}, r'\u') AND {text_col} RLIKE r'{_UNPAIRED_SURROGATE_PATTERN}')"
    )


def is_object(value: Column) -> Column:
    """Check whether a variant is a JSON object, the only type that casts to a struct. Never returns null."""
    return F.isnotnull(F.try_variant_get(value, "$", "struct<>"))


def json_type(value: Column) -> Column:
    """Return the JSON type name: ``object``, ``array``, ``string``, ``null``, ``boolean`` or ``number``."""
    return (
        F.when(is_object(value), "object")
        .when(F.isnotnull(F.try_variant_get(value, "$", "array<variant>")), "array")
        .when(F.isnotnull(F.try_variant_get(value, "$", "binary")), "string")
        .when(F.is_variant_null(value), "null")
        .when(F.schema_of_variant(value) == "BOOLEAN", "boolean")
        .otherwise("number")
    )


def members(variant_col: str) -> Column:
    """Return an object's top-level members as a map from name to variant, or null for non-objects."""
    return F.try_variant_get(variant_col, "$", "map<string,variant>")


def has_missing_fields(variant_col: str, fields: Fields) -> Column:
    """Check whether any of the fields is missing or JSON null."""
    return F.expr(
        " OR ".join(
            f"try_variant_get({variant_col}, '$.{key}', 'string') IS NULL"
            for key in fields
        )
    )


def extract_document_fields(variant_col: str, fields: Fields) -> dict[str, Column]:
    """Extract typed fields from a parsed document. Fields that fail type validation are null."""
    columns = {}
    for key, field_type in fields.items():
        variant_sql = f"try_variant_get({variant_col}, '$.{key}')"
        value_sql = (
            f"try_variant_get({variant_col}, '$.{key}', '{field_type.sql_type}')"
        )
        condition = field_type.condition.replace("<json>", variant_sql).replace(
            "<value>", value_sql
        )
        columns[key] = F.expr(f"CASE WHEN {condition} THEN {value_sql} END")
    return columns


def is_plain_object(text_col: str, fields: Fields) -> Column:
    """Check for a single-line object with exactly these fields, in order, and no escapes or exponents.

    Matching text is strict JSON, and most producers only emit this format. Reading it with the
    :func:`extract_plain_fields` fast path is several times faster than parsing it.
    """
    patterns = {
        key: f'"{spec.plain_pattern}"' if spec.quoted else spec.plain_pattern
        for key, spec in fields.items()
    }
    object_pattern = (
        r"\A\{"
        + ", ?".join(f'"{key}": ?{pattern}' for key, pattern in patterns.items())
        + r"\}\z"
    )
    return F.rlike(text_col, F.lit(object_pattern))


def extract_plain_fields(parts_col: str, fields: Fields) -> dict[str, Column]:
    """Extract typed fields from a plain object. ``parts_col`` holds its text split on double quotes."""
    columns, key_index = {}, 1
    for key, field_type in fields.items():
        quoted = f"get({parts_col}, {key_index + 2})"
        unquoted = f"btrim(get({parts_col}, {key_index + 1}), ': ,}}')"
        columns[key] = F.expr(
            f"try_cast({quoted if field_type.quoted else unquoted} AS {field_type.sql_type})"
        )
        key_index += 4 if field_type.quoted else 2
    return columns
