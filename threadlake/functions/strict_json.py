"""Strict JSON parsing that accepts one well-formed object with no trailing content."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    is_valid_utf8,
    lit,
    when,
    xxhash64,
)

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_object(text: Column) -> Column:
    """Check whether `text` is exactly one well-formed JSON object in valid UTF-8. Never null.

    Spark's parser ignores everything after the first value. To detect trailing content, the text
    is wrapped in an array and followed by a sentinel, which is the second element only if nothing
    comes between them. The sentinel holds a hash of the text, so the input cannot spoof it.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(',{"_end":"'), sentinel, lit('"}]'))
    elements = from_json(wrapped, "array<struct<_end: string>>", STRICT_JSON_OPTIONS)
    return (
        get(elements, 1)["_end"].eqNullSafe(sentinel)
        & text.rlike(r"\A\s*\{")
        & is_valid_utf8(text)
    )


def is_non_empty_object(text: Column) -> Column:
    """Check whether `text` is a well-formed JSON object with at least one field. Never null."""
    return is_object(text) & text.contains(":")


def parse_object(text: Column, field_types: dict[str, str]) -> Column:
    """Parse the given top-level fields into a struct, or null if `text` is not a valid object.

    A field that is missing or has the wrong type becomes null without affecting the others.
    """
    schema = ", ".join(
        f"`{name}` {data_type}" for name, data_type in field_types.items()
    )
    return when(is_object(text), from_json(text, schema, STRICT_JSON_OPTIONS))
