"""Column expressions shared by corpus operators."""

import json
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    from_json,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    translate,
    when,
)


def text_or_empty(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with replacement characters."""
    return make_valid_utf8(coalesce(text, lit("")))


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged. Null is treated as empty."""
    non_null_text = coalesce(text, lit(""))
    is_ascii = length(non_null_text) == octet_length(non_null_text)
    return when(is_ascii, lower(non_null_text)).otherwise(
        translate(non_null_text, ascii_uppercase, ascii_lowercase)
    )


def constant(value: object, schema: str) -> Column:
    """Build a single literal of the given SQL type from nested lists and dicts."""
    return from_json(lit(json.dumps(value)), schema)
