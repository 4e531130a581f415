"""Schemaless JSON inspection.

When parsed as text, a JSON string loses its quotes and is indistinguishable from a number or an object. The variant
type preserves the distinction but fails on duplicate keys, so every string is prefixed with a marker before parsing.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    from_json,
    lit,
    map_entries,
    map_from_entries,
    regexp_replace,
    reverse,
    size,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

STRING_MARKER = "_"


def mark_strings(json: Column) -> Column:
    """Prefix every string in the JSON text, including keys, with :data:`STRING_MARKER`."""
    return regexp_replace(json, r'"((?:[^"\\]++|\\.)*+)"', f'"{STRING_MARKER}$1"')


def _parse_entries(json: Column) -> Column:
    return map_entries(from_json(json, "map<string, string>"))


def _entries_to_map(entries: Column) -> Column:
    """Build a map from entries, keeping the last value for duplicate keys to match schema-based parsing."""

    def keep_last_per_key(entries: Column, keys: Column) -> Column:
        deduplicated = F.filter(
            entries,
            lambda entry, i: array_position(keys, entry["key"]) == size(keys) - i,
        )
        return when(size(array_distinct(keys)) == size(keys), entries).otherwise(
            deduplicated
        )

    def deduplicate_entries(entries: Column) -> Column:
        return zip_with(
            array(entries), array(reverse(entries["key"])), keep_last_per_key
        )[0]

    return map_from_entries(transform(array(entries), deduplicate_entries)[0])


def extract_field_values(json: Column) -> Column:
    """Map each key of a JSON object to its value as a string. Arrays and objects remain JSON-encoded."""
    return _entries_to_map(_parse_entries(json))


def infer_field_types(json: Column) -> Column:
    """Map each key of a JSON object to its type: null, boolean, integer, decimal, text or nested (array or object)."""

    def infer_entry_type(entry: Column) -> Column:
        value = entry["value"]
        json_type = (
            when(value.isNull(), "null")
            .when(value.startswith(STRING_MARKER), "text")
            .when(value.isin("true", "false"), "boolean")
            .when(value.startswith("{") | value.startswith("["), "nested")
            .when(value.rlike(r"\A-?\d+\z"), "integer")
            .otherwise("decimal")
        )
        return struct(
            substr(entry["key"], lit(len(STRING_MARKER) + 1)).alias("key"),
            json_type.alias("value"),
        )

    return _entries_to_map(
        transform(_parse_entries(mark_strings(json)), infer_entry_type)
    )
