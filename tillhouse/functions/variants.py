"""Helpers for parsing loosely typed JSON with Spark's variant type. Fields are addressed by dotted paths.

A struct schema can't distinguish a missing key from an explicit null, or 7 from "7". In a variant, a
missing key is SQL null, while an explicit JSON null is a distinct value.
"""

import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.amounts import decimal_text

# Keys of the JSON envelope that wraps the input. They are random so that no input can close the envelope early.
_ELEMENTS = uuid.uuid4().hex
_END_MARKER = uuid.uuid4().hex


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. By default a duplicate makes the whole input malformed."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json_array(text: Column | str, element_type: str = "variant") -> Column:
    """Parse a well-formed JSON array, or return null for any other input. Elements that fail the cast become null.

    Spark's parser stops after the first complete value and would accept `[1] junk`. Wrapping the
    input in an envelope with an end marker verifies that all of it was consumed. The parser allows
    1,000 levels of nesting, of which the envelope uses two.
    """
    envelope = F.try_parse_json(
        F.concat(F.lit(f'[{{"{_ELEMENTS}":'), text, F.lit(f',"{_END_MARKER}":[]}}]'))
    )
    parsed = envelope.try_cast(f"array<map<string, array<{element_type}>>>")
    valid_envelopes = F.filter(
        parsed, lambda obj: (F.size(obj) == 2) & F.map_contains_key(obj, _END_MARKER)
    )
    return F.get(valid_envelopes, 0)[_ELEMENTS]


def json_array_size(text: Column | str) -> Column:
    """Return the length of the `parse_json_array` result without the cost of copying its elements."""
    return F.array_size(parse_json_array(text, "boolean"))


def _at(value: Column | str, path: str, data_type: str = "variant") -> Column:
    return F.try_variant_get(value, f"$.{path}", data_type)


def is_object(value: Column | str) -> Column:
    return F.isnotnull(F.try_variant_get(value, "$", "struct<>"))


def get_raw_text(value: Column | str, path: str) -> Column:
    """Extract a field as a string, casting numbers. Return null if the key is missing or its value is null."""
    return _at(value, path, "string")


def text_at(value: Column | str, path: str) -> Column:
    """Like `get_raw_text`, but return '' for a missing key. An explicit null stays null."""
    return F.ifnull(get_raw_text(value, path), F.when(F.isnull(_at(value, path)), ""))


def get_non_null_text(value: Column | str, path: str) -> Column:
    """Like `get_raw_text`, but return '' instead of null."""
    return F.ifnull(get_raw_text(value, path), F.lit(""))


def as_integer(value: Column) -> Column:
    """Cast a JSON integer to bigint. Return null for anything else, including "7" and 7.0."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def integer_at(value: Column | str, path: str) -> Column:
    return as_integer(_at(value, path))


def number_at(value: Column | str, path: str) -> Column:
    """Extract a JSON number as a double. Return null for anything else."""
    is_number = F.schema_of_variant(_at(value, path)).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_number, _at(value, path, "double"))


def loose_number_at(value: Column | str, path: str) -> Column:
    """Extract a JSON number or a plain decimal string as a double. Return null for anything else."""
    return F.ifnull(
        decimal_text(get_raw_text(value, path)).cast("double"), number_at(value, path)
    )


def get_object_array(value: Column | str, path: str, *keys: str) -> Column:
    """Extract an array of structs with one variant field per key. Non-object elements and non-arrays become null."""
    return _at(
        value, path, f"array<struct<{', '.join(f'{key}:variant' for key in keys)}>>"
    )
