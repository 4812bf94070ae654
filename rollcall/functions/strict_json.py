"""Strict JSON parsing.

By default, ``from_json`` is permissive: it accepts single quotes and ``NaN``, ignores trailing
content, keeps partially parsed records and coerces numbers to strings. Feeds that are malformed
in any of these ways must be rejected instead.

To distinguish JSON strings from values coerced to strings, every string is *marked* with a
one-character prefix before parsing. The variant type also preserves this distinction, but it
rejects duplicate keys and recurses to the full nesting depth of the document.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    map_keys,
    map_values,
    regexp_replace,
    size,
    substr,
    transform,
    when,
    xxhash64,
)

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
    "maxNestingDepth": str(2**31 - 1),
    "columnNameOfCorruptRecord": "rejected",
}

# No non-string JSON value starts with this character.
_STRING_MARKER = "s"
_JSON_TYPES_BY_PREFIX = {
    _STRING_MARKER: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def parse_strict(text: Column | str, schema: str) -> Column:
    """Parse text as exactly one JSON value matching ``schema``, returning null on failure.

    The text is wrapped in an object whose first and last keys are sentinels derived from its hash.
    The parser returns exactly those two keys only if the value ends at the end of the input.
    """
    text_hash = xxhash64(text).cast("string")
    wrapped = concat(
        lit('{"parts":{"<'),
        text_hash,
        lit('":['),
        text,
        lit('],">'),
        text_hash,
        lit('":null}}'),
    )
    parsed = from_json(
        wrapped, f"parts map<string, array<{schema}>>, rejected string", _OPTIONS
    )

    def extract_single_value(wrapper: Column) -> Column:
        expected_keys = array(concat(lit("<"), text_hash), concat(lit(">"), text_hash))
        is_valid = wrapper["rejected"].isNull() & (
            map_keys(wrapper["parts"]) == expected_keys
        )
        values = get(map_values(wrapper["parts"]), 0)
        return when(is_valid & (size(values) == 1), get(values, 0))

    return get(transform(array(parsed), extract_single_value), 0)


def mark_strings(text: Column | str) -> Column:
    """Prefix every JSON string, including keys, with the marker. JSON validity is unaffected."""
    return regexp_replace(text, r'"((?:[^"\\]++|\\.)*+"?)', f'"{_STRING_MARKER}$1')


def parse_marked(marked_json: Column, schema: str) -> Column:
    """Apply ``parse_strict`` to marked JSON. String fields accept a *marked value* of any type."""
    marked_schema = re.sub(r"\b(?=\w+ \w)", _STRING_MARKER, schema)
    parsed = transform(
        array(marked_json), lambda text: parse_strict(text, marked_schema)
    )
    return get(parsed, 0).cast(schema)


def json_string(value: Column) -> Column:
    """Strip the marker from a marked key or string value. Return null for other JSON types."""
    return when(value.startswith(_STRING_MARKER), substr(value, lit(2)))


def json_type(value: Column) -> Column:
    """Return the JSON type of a marked value: string, number, boolean, null, array or object."""
    type_expr = when(value.isNull(), "null")
    for prefix, type_name in _JSON_TYPES_BY_PREFIX.items():
        type_expr = type_expr.when(value.startswith(prefix), type_name)
    return type_expr.otherwise("number")
