"""Parse JSON objects from string columns, distinguishing missing keys from null values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    concat,
    concat_ws,
    from_json,
    get,
    lit,
    map_entries,
    reverse,
    schema_of_variant,
    transform,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# Prefixes that a non-string JSON value can have after Spark converts it to a string.
_MAYBE_NON_STRING_PATTERN = r'\A(?:[-\d{\["]|true|false)'


def parse_object_entries(text: Column) -> Column:
    """Return each top-level `key` and string `value` in reverse order, including duplicate keys.

    The result is null unless the entire input is one well-formed JSON object. Spark ignores
    trailing content, so the input is parsed between two sentinel objects. These contain the input's
    own hash, so the input cannot spoof them.
    """
    digest = xxhash64(text).cast("string")
    sentinel = concat(lit('{"seal":'), digest, lit("}"))
    wrapped = concat(
        lit('{"items":['), concat_ws(",", sentinel, text, sentinel), lit("]}")
    )
    parsed = from_json(
        wrapped,
        "items array<map<string, string>>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_entries(document: Column) -> Column:
        items = document["items"]
        leading, payload, trailing = (get(items, index) for index in range(3))
        sentinels_match = (leading["seal"] == digest) & (trailing["seal"] == digest)
        is_valid = (
            document["corrupt"].isNull() & (array_size(items) == 3) & sentinels_match
        )
        return when(is_valid, reverse(map_entries(payload)))

    # Bind the result to a lambda variable so the JSON is parsed once rather than per reference.
    return transform(array(parsed), extract_entries)[0]


def get_entry(entries: Column, key: str) -> Column:
    """Return a key's last entry in the source JSON; null only if the key is missing."""
    return get(entries, (array_position(entries["key"], key) - 1).cast("int"))


def get_string_value(text: Column, entries: Column, key: str) -> Column:
    """Return the value for a key if it is a JSON string, otherwise null.

    Entries carry no type information, so the rare ambiguous value is reparsed to check its type.
    """
    value = get_entry(entries, key)["value"]
    variant = from_json(text, f"`{key}` variant", _STRICT_JSON_OPTIONS)[key]
    return when(
        ~value.rlike(_MAYBE_NON_STRING_PATTERN)
        | (schema_of_variant(variant) == "STRING"),
        value,
    )
