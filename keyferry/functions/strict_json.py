"""Strict JSON parsing that preserves value types and only allows lossless casts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    concat,
    from_json,
    get,
    lit,
    map_contains_key,
    regexp_extract,
    schema_of_variant,
    substring_index,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import DecimalType, IntegralType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches numbers that are parsed as doubles but exceed double precision.
_LOSSY_NUMBER_PATTERN = r":\s*-?(?:[\d.]{17,}[eE]|[\d.]{39,})"


def parse_json_object(text: Column) -> Column:
    """Parse exactly one JSON object into a `map<string,variant>`; null for any other input.

    Spark's parsers ignore anything after the first value, so two concatenated records would be
    accepted as the first one. To detect this, the text is parsed in a two-element array, followed
    by a sentinel. The sentinel is reached only if there is no trailing content, and it contains a
    hash of the text so the input cannot spoof it. Duplicate keys are preserved in the map.
    """
    sentinel = xxhash64(text).cast("string")

    def unwrap_if_valid(pair: Column) -> Column:
        is_complete = (array_size(pair) == 2) & map_contains_key(get(pair, 1), sentinel)
        return when(is_complete, get(pair, 0))

    wrapped_json = concat(lit("["), text, lit(',{"'), sentinel, lit('":0}]'))
    pair = from_json(wrapped_json, "array<map<string,variant>>", _STRICT_JSON_OPTIONS)
    # Bind the parsed value via a single-element array so the JSON is parsed only once.
    return transform(array(pair), unwrap_if_valid)[0]


def has_json_type(value: Column, *type_names: str) -> Column:
    """Check whether a variant has one of the given scalar types, e.g. STRING, BIGINT or DECIMAL."""
    return substring_index(schema_of_variant(value), "(", 1).isin(*type_names)


def cast_number_losslessly(
    value: Column, data_type: DecimalType | IntegralType, text: Column
) -> Column:
    """Cast a variant parsed from the JSON `text` to an exact numeric type; null unless lossless."""
    converted = value.try_cast(data_type)
    source_scale = regexp_extract(schema_of_variant(value), r"^DECIMAL\(\d+,(\d+)\)", 1)
    is_same_double = converted.cast("double") == value.try_cast("double")
    is_lossless = (
        has_json_type(value, "BIGINT")
        | (source_scale.try_cast("int") <= getattr(data_type, "scale", 0))
        | (
            has_json_type(value, "DOUBLE")
            & is_same_double
            & ~text.rlike(_LOSSY_NUMBER_PATTERN)
        )
    )
    return when(is_lossless, converted)
