"""Strict validation of CSV lines and fields stored in string columns.

Spark's CSV functions tolerate unescaped quotes and parse ``NaN`` or ``1d`` as numbers. Deciding
what to quarantine requires the exact rules of the export format:

* a field is either unquoted, with no commas or quotes, or quoted, with inner quotes doubled;
* an empty field is null and nothing is trimmed;
* a number is ASCII digits with an optional sign, point and exponent, and is finite as a double;
* a boolean is ``T``, ``F``, ``true`` or ``false`` (ASCII case-insensitive).

The patterns use possessive quantifiers, so matching is linear in the length of the text.
"""

import sys
from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    btrim,
    coalesce,
    concat,
    get,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    rtrim,
    size,
    split,
    substring_index,
    transform,
    when,
)

from paykiln.functions.evaluation import let
from paykiln.functions.logical_types import ALL_NULL, INTEGER_RANGES, map_lookup

# Quoting options for Spark's CSV parser and writer. With the default charToEscapeQuoteEscaping,
# NUL characters in quoted text would be treated as escapes.
QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

_FIELD_PATTERN = r'(?>"(?:[^"]++|"")*+"|[^,"]*+)'
_NUMBER_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
_BOOLEAN_PATTERN = r"(?i:true|false|t|f)"

# Common formats that are guaranteed valid for each type. Other formats may also be valid.
_FAST_PATH_PATTERNS = {
    "UTINYINT": r"(?:1?\d{1,2}|2[0-4]\d|25[0-5])(?:\.0)?+",
    "SMALLINT": r"-?+(?:[12]?\d{1,4}+|3[01]\d{3}|32[0-6]\d\d|327[0-5]\d|3276[0-7])(?:\.0)?+",
    "INTEGER": r"-?+1?\d{1,9}+(?:\.0)?+",
    "BIGINT": r"-?+\d{1,18}+(?:\.0)?+",
    "DOUBLE": r"-?+\d{1,18}+(?:\.\d++)?+(?:E-?+\d\d?+)?+",
    "BOOLEAN": r"[TF]",
    ALL_NULL: r"(?!)",
}

# Inferred types as bitmasks: the bitwise OR of two types is their common supertype.
_BIGINT_BITS = 0b001
_DOUBLE_BITS = 0b011
_BOOLEAN_BITS = 0b100
_VARCHAR_BITS = 0b111


def matches(text: Column, pattern: str) -> Column:
    """Check for a full match. Unlike ``$``, this does not allow a trailing line separator."""
    return text.rlike(rf"\A(?:{pattern})\z")


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, with nulls as empty strings. Return null if malformed."""
    terminated_line = concat(line, lit(","))
    raw_fields = regexp_extract_all(terminated_line, lit(f"({_FIELD_PATTERN}),"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        matches(terminated_line, f"(?:{_FIELD_PATTERN},)++"),
        transform(raw_fields, _unquote),
    )


def field_at(line: Column, index: int) -> Column:
    """Extract and unquote a field with no embedded commas or quotes. Index 0 avoids a full split."""
    if index == 0:
        return btrim(substring_index(line, ",", 1), lit('"'))
    return get(split_fields(line), index)


def matches_fast_path(line: Column, types: Iterable[str]) -> Column:
    """Check whether a line has one field per type, each in a format guaranteed to be valid.

    A single regex match accepts nearly all valid lines, so only the rest need per-field validation.
    The most common values, empty fields and single digits, are tried first.
    """
    types, group_patterns = list(types), []
    if set(types) == {"VARCHAR"}:
        comma_count = octet_length(line) - octet_length(replace(line, lit(",")))
        return ~line.contains('"') & (comma_count == len(types) - 1)
    for type_name, group in groupby(types):
        value_pattern = _FAST_PATH_PATTERNS.get(type_name)
        field_pattern = (
            f',|{value_pattern},|"(?:{value_pattern})?",'
            if value_pattern
            else f"{_FIELD_PATTERN},"
        )
        if type_name in INTEGER_RANGES:
            field_pattern = rf",|\d\.0,|{field_pattern}"
        group_patterns.append(f"(?:{field_pattern}){{{len(list(group))}}}+")
    return matches(concat(line, lit(",")), "".join(group_patterns))


def is_number(text: Column) -> Column:
    """Check whether the text is a finite number."""
    return matches(text, _NUMBER_PATTERN) & (
        F.abs(text.try_cast("double")) <= sys.float_info.max
    )


def is_whole(number: Column) -> Column:
    """Check whether a numeric string is integral, using its digits to avoid rounding errors."""
    digits = regexp_replace(number, r"[eE].*|\D", "")
    significant_digits = rtrim(digits, lit("0"))
    decimal_places = length(regexp_extract(number, r"\.(\d*)", 1))
    exponent = regexp_substr(number, lit(r"(?<=[eE]).+")).try_cast("double")
    shift = length(digits) - length(significant_digits) + coalesce(exponent, lit(0))
    return (
        matches(number, r"[+-]?+\d*+\.?+0*+")
        | (significant_digits == "")
        | (shift >= decimal_places)
    )


def as_int64(whole_number: Column) -> Column:
    """Cast an integral numeric string to bigint losslessly, returning null on overflow."""
    exact_value = whole_number.try_cast("decimal(38, 0)").try_cast("bigint")
    return when(whole_number.try_cast("double") == 0, 0).otherwise(exact_value)


def field_error(text: Column, declared_type: Column) -> Column:
    """Return a field's type error (``syntax``, ``fraction`` or ``range``), or null if valid."""
    min_value = map_lookup(
        declared_type, {name: bounds[0] for name, bounds in INTEGER_RANGES.items()}
    )
    max_value = map_lookup(
        declared_type, {name: bounds[1] for name, bounds in INTEGER_RANGES.items()}
    )
    return (
        when((text == "") | (declared_type == "VARCHAR"), None)
        .when(declared_type == ALL_NULL, "range")
        .when(
            declared_type == "BOOLEAN", when(~matches(text, _BOOLEAN_PATTERN), "syntax")
        )
        .when(matches(text, _FAST_PATH_PATTERNS["UTINYINT"]), None)
        .when(~is_number(text), "syntax")
        .when(declared_type == "DOUBLE", None)
        .when(~is_whole(text), "fraction")
        .when(as_int64(text).between(min_value, max_value), None)
        .otherwise("range")
    )


def line_field_errors(line: Column, names: Column, types: Column) -> Column:
    """Return the invalid fields in order, or null for a malformed line or a wrong field count."""

    def get_cell_error(cell: Column) -> Column:
        return field_error(cell["value"], cell["declared_type"])

    def validate_fields(fields: Column) -> Column:
        cells = arrays_zip(
            names.alias("column_name"),
            types.alias("declared_type"),
            fields.alias("value"),
        ).cast(
            "array<struct<column_name: string, declared_type: string, value: string>>"
        )
        invalid_cells = F.filter(cells, lambda cell: get_cell_error(cell).isNotNull())
        errors = transform(
            invalid_cells, lambda cell: cell.withField("fault", get_cell_error(cell))
        )
        return when(size(fields) == size(types), errors)

    return let(split_fields(line), validate_fields)


def type_bits(text: Column) -> Column:
    """Infer the widened type of a non-empty field, as a bitmask that ``bit_or`` can aggregate."""
    return (
        when(matches(text, r"-?+\d{1,18}+\.\d++"), _DOUBLE_BITS)
        .when(
            matches(text, r"[+-]?+\d++") & text.try_cast("bigint").isNotNull(),
            _BIGINT_BITS,
        )
        .when(matches(text, _BOOLEAN_PATTERN), _BOOLEAN_BITS)
        .when(is_number(text), _DOUBLE_BITS)
        .otherwise(_VARCHAR_BITS)
    )


def are_numbers(type_mask: Column) -> Column:
    """Check whether an aggregated :func:`type_bits` mask represents only numeric fields."""
    return type_mask <= _DOUBLE_BITS


def inferred_type(type_mask: Column) -> Column:
    """Return the type for an aggregated :func:`type_bits` mask; VARCHAR if there were no values."""
    return (
        when(type_mask == _BIGINT_BITS, "BIGINT")
        .when(type_mask == _DOUBLE_BITS, "DOUBLE")
        .when(type_mask == _BOOLEAN_BITS, "BOOLEAN")
        .otherwise("VARCHAR")
    )
