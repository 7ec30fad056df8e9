"""Strict string parsers. Malformed input yields null and never raises, regardless of ANSI mode.

Spark's built-in casts are too lenient for raw input: they parse '7f' as 7.0 and '2026' as a date.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    btrim,
    concat,
    from_json,
    get,
    lit,
    ltrim,
    nanvl,
    octet_length,
    overlay,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha1,
    split,
    substring,
    transform,
    trim,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from skyledger.schemas import STRING, build_schema

_NUMBER_PATTERN = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d)?(Z|[+-]\d\d:\d\d)?\z"
_WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Matches a comma and captures everything up to the next unquoted comma.
_CSV_FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+"?)*+)'


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # Modulo infinity leaves finite numbers unchanged and turns everything else into NaN.
    return nanvl(number % math.inf, lit(None))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number, with an optional exponent, as a double."""
    return finite_or_null(when(text.rlike(_NUMBER_PATTERN), text.cast("double")))


def parse_day(text: Column) -> Column:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_instant(text: Column) -> Column:
    """Parse a valid yyyy-MM-ddTHH:mm timestamp with optional seconds and offset. The offset defaults to UTC."""
    # Casting is much faster than parsing with a format, but only accepts an offset when seconds are present.
    length = octet_length(text)
    with_seconds = when(substring(text, 17, 1) == ":", text).otherwise(
        overlay(text, lit(":00"), 17, 0)
    )
    with_offset = concat(with_seconds, when(length.isin(16, 19), "Z").otherwise(""))
    return when(text.rlike(_TIMESTAMP_PATTERN), with_offset.try_cast("timestamp"))


def parse_json_object(
    text: Column,
    schema: StructType,
    on_schema_mismatch: Callable[[Column], Column] | None = None,
) -> Column:
    """Parse the text into a struct, returning null unless it is exactly one JSON object that matches the schema.

    If ``on_schema_mismatch`` is given, it receives the partially parsed struct of a mismatched object and its
    result is returned instead. As in most parsers, duplicate keys and unquoted NaN and Infinity are accepted.

    Spark stops parsing after the first JSON value. To detect trailing content, the text is wrapped in an array
    between two sentinel objects that hold its digest, which the input cannot forge.
    """
    digest = sha1(text)
    sentinel = concat(lit('{"_seal":"'), digest, lit('"}'))
    wrapped = concat(
        lit('{"documents":['), sentinel, lit(","), text, lit(","), sentinel, lit("]}")
    )
    wrapper_schema = build_schema(
        documents=ArrayType(build_schema(schema, _seal=STRING)), misfit=STRING
    )
    options = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "misfit"}

    def extract_document(parsed: Column) -> Column:
        first, middle, last = (get(parsed["documents"], index) for index in range(3))
        is_intact = (
            (array_size(parsed["documents"]) == 3)
            & (first["_seal"] == last["_seal"])
            & (last["_seal"] == digest)
        )
        document = when(is_intact, middle.dropFields("_seal"))
        return when(parsed["misfit"].isNull(), document).otherwise(
            on_schema_mismatch and on_schema_mismatch(document)
        )

    return evaluate_once(from_json(wrapped, wrapper_schema, options), extract_document)


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one well-formed JSON object."""
    return parse_json_object(text, build_schema(any_member=STRING)).isNotNull()


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once no matter how often ``func`` references it."""
    return transform(array(value), func)[0]


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing whitespace, including tabs and Unicode spaces."""
    return btrim(text, lit(_WHITESPACE))


def closes_quotes(line: Column) -> Column:
    """Check whether the double quotes in a CSV line are balanced."""
    return (octet_length(line) - octet_length(replace(line, lit('"')))) % 2 == 0


def csv_fields(line: Column) -> Column:
    """Split a CSV line into fields, unquoted but not trimmed.

    ``from_csv`` is unsuitable because it needs the column order up front and cannot report a line's field count.
    """

    def unquote(field: Column) -> Column:
        inner = regexp_replace(trim(field), r'\A"|"\z', "")
        return when(
            ltrim(field).startswith('"'), replace(inner, lit('""'), lit('"'))
        ).otherwise(field)

    raw_fields = regexp_extract_all(concat(lit(","), line), lit(_CSV_FIELD_PATTERN), 1)
    return when(line.contains('"'), transform(raw_fields, unquote)).otherwise(
        split(line, ",")
    )
