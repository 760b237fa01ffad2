"""Logical column types, narrowest-type selection and casts."""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, create_map, lit, try_element_at, when

from paykiln.functions.sql_text import string_array_literal

ALL_NULL = "ALL_NULL"

INTEGER_RANGES = {
    "UTINYINT": (0, 2**8 - 1),
    "SMALLINT": (-(2**15), 2**15 - 1),
    "INTEGER": (-(2**31), 2**31 - 1),
    "BIGINT": (-(2**63), 2**63 - 1),
}

# Integer types whose values are all exactly representable as doubles.
SHORT_INTEGERS = ("UTINYINT", "SMALLINT", "INTEGER")

# Narrowest to widest: each type covers the range of all preceding types.
TYPE_WIDENING_ORDER = (ALL_NULL, *INTEGER_RANGES, "DOUBLE")

# Spark has no unsigned byte, so UTINYINT is stored as smallint.
SPARK_TYPES = {
    "UTINYINT": "smallint",
    "SMALLINT": "smallint",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "VARCHAR": "string",
}

# Logical type for each Spark type before narrowing.
WIDENED_TYPES = {
    **dict.fromkeys(("tinyint", "smallint", "int", "bigint"), "BIGINT"),
    **dict.fromkeys(("float", "double"), "DOUBLE"),
    "boolean": "BOOLEAN",
    "string": "VARCHAR",
}


def map_lookup(key: Column, mapping: Mapping[str, object]) -> Column:
    """Look up ``key`` in a small constant mapping, returning null if it is missing."""
    return try_element_at(create_map(*map(lit, chain(*mapping.items()))), key)


def narrowest_type_index(
    min_value: Column, max_value: Column, is_int64: Column
) -> Column:
    """Return the :data:`TYPE_WIDENING_ORDER` index of the narrowest type covering a value range.

    ``is_int64`` indicates whether all values are integers that fit in 64 bits. It is passed
    separately because a double cannot distinguish the largest 64-bit integer from the next one.
    """
    type_index = when(min_value.isNull(), TYPE_WIDENING_ORDER.index(ALL_NULL)).when(
        ~is_int64, TYPE_WIDENING_ORDER.index("DOUBLE")
    )
    for name in SHORT_INTEGERS:
        type_min, type_max = INTEGER_RANGES[name]
        type_index = type_index.when(
            (min_value >= type_min) & (max_value <= type_max),
            TYPE_WIDENING_ORDER.index(name),
        )
    return type_index.otherwise(TYPE_WIDENING_ORDER.index("BIGINT"))


def type_name_at(type_index: Column) -> Column:
    """Return the type at a :data:`TYPE_WIDENING_ORDER` index; null (no values) maps to ALL_NULL."""
    return string_array_literal(TYPE_WIDENING_ORDER)[coalesce(type_index, lit(0))]


def cast_sql(value: str, source_type: str, logical_type: str) -> str:
    """Build SQL to cast a value of Spark type ``source_type`` to a logical type it is known to fit.

    Empty strings become null. Strings are cast through a wider numeric type because exports format
    integers like ``315.0``, which Spark does not cast to an integer directly.
    """
    if source_type == "string":
        text = f"IF({value} = '', NULL, {value})"
        if logical_type == "BIGINT":
            # Handle zero separately: its exponent may be out of range for a decimal.
            value = f"IF(CAST({text} AS double) = 0, 0, CAST({text} AS decimal(38, 0)))"
        elif logical_type in SHORT_INTEGERS:
            value = f"CAST({text} AS double)"
        else:
            value = text
    return f"CAST({value} AS {SPARK_TYPES[logical_type]})"
