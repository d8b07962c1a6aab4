"""Strict parsing of manually entered or ingested text. Malformed values become null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)
from pyspark.sql.types import DataType

from demandloom.functions.numeric import finite_or_null

# Spark's casts also accept strings such as "NaN", "1d" or "2024-1", so validate the format first.
_DECIMAL = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"
_INTEGER = r"\A[+-]?\d++\z"
_ISO_DATE = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD = rf",({_QUOTED}(?=,|\z)|[^,]*+)"


def parse_decimal(text: Column) -> Column:
    return when(text.rlike(_DECIMAL), finite_or_null(text.try_cast("double")))


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse text as a finite double, a 64-bit integer or a yyyy-MM-dd date. Strings pass through unchanged."""
    match data_type.simpleString():
        case "string":
            return text
        case "double":
            return parse_decimal(text)
        case "bigint":
            return when(text.rlike(_INTEGER), text.try_cast("bigint"))
        case "date":
            return when(text.rlike(_ISO_DATE), text.try_cast("date"))
        case unsupported_type:
            raise ValueError(f"Cannot read text as {unsupported_type}")


def csv_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes. Unlike `from_csv`, this needs no fixed field count."""
    quote_aware_fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD), 1)
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def csv_text(field: Column) -> Column:
    """Unquote a CSV field, returning null if it is empty."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.rlike(rf"\A{_QUOTED}\z"), unquoted)
        .otherwise(field)
    )
