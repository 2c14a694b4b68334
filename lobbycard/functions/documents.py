"""Strict JSON object parsing that distinguishes missing keys from null values."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    concat,
    explode,
    from_json,
    get,
    json_object_keys,
    lit,
    schema_of_variant,
    transform,
    try_variant_get,
    when,
)

# By default Spark accepts non-standard JSON but rejects strings over 20 million characters.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}
_END_SENTINEL = "_end_of_body"


def parse_json_object(body: Column | str, keys: Mapping[str, str]) -> Column:
    """Parse the body into a struct, returning null unless it is exactly one JSON object.

    ``keys`` maps top-level keys to SQL types; other keys are ignored. Type mismatches and missing
    keys both yield null; use ``has_key`` to distinguish them.

    The result is a single-row generator that must be aliased in a ``select``. Filters cannot be
    pushed below a generator, so each body is parsed once however often they reference it.
    """
    fields = ", ".join(
        f"`{key}`: {sql_type}"
        for key, sql_type in {**keys, _END_SENTINEL: "boolean"}.items()
    )
    # The parser stops after the first value. Reaching a sentinel appended to the body proves that
    # the body is not truncated and has no trailing content.
    wrapped_body = concat(lit("["), body, lit(f', {{"{_END_SENTINEL}": true}}]'))
    parsed = from_json(wrapped_body, f"array<struct<{fields}>>", STRICT_JSON_OPTIONS)

    def unwrap_if_complete(values: Column) -> Column:
        return when(get(values, 1)[_END_SENTINEL].isNotNull(), get(values, 0))

    return explode(transform(array(parsed), unwrap_if_complete))


def has_key(body: Column | str, key: str, value: Column) -> Column:
    """Check whether a JSON object has a top-level key, reparsing it only if ``value`` is null."""
    return value.isNotNull() | array_contains(json_object_keys(body), key)


def cast_variant(value: Column, sql_type: str) -> Column:
    """Cast a variant to the given SQL type. Any part that cannot be cast becomes null."""
    return try_variant_get(value, "$", sql_type)


def get_variant_string(value: Column) -> Column:
    """Return the variant's value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", cast_variant(value, "string"))
