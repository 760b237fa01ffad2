"""Compare the CSV expressions with pure-Python references. All malformed text is synthetic."""

import csv
import math
import re
from fractions import Fraction
from itertools import product

from pyspark.sql.functions import col, lit

from paykiln.functions.csv_text import field_error, matches_fast_path, split_fields
from paykiln.functions.logical_types import INTEGER_RANGES, SPARK_TYPES, cast_sql
from paykiln.functions.sql_text import string_array_literal
from paykiln.operators.constants import create_literal_df
from tests.comparing import collect_rows
from tests.odd_tables import EDGE_CASE_TEXTS

INTEGER_BOUNDARY_VALUES = [
    bound + delta
    for bounds in INTEGER_RANGES.values()
    for bound in bounds
    for delta in (-1, 0, 1)
]
NUMERIC_STRING_CASES = [
    *(
        "".join(chars)
        for length in range(5)
        for chars in product("019.-+e", repeat=length)
    ),
    *(
        f"{value}{suffix}"
        for value in INTEGER_BOUNDARY_VALUES
        for suffix in ("", ".0", ".5", "0e-1", ".0000000000000001")
    ),
    *(
        "T",
        "f",
        "TRUE",
        "fAlSe",
        "yes",
        "fal\u017fe",
        "NaN",
        "Infinity",
        "1d",
        "0x1F",
        "\u0661",
    ),
    *(
        "1\n",
        " 1",
        "1e308",
        "1e309",
        "1e-400",
        "0e400",
        "29999",
        "1999999999",
        "0" * 60 + "7",
    ),
]


def expected_fields(line: str) -> list[str] | None:
    """Parse with ``csv.reader``; return None if malformed, including quotes in unquoted fields."""
    field_pattern = r'("([^"]|"")*"|[^,"]*)'
    if not re.fullmatch(f"{field_pattern}(,{field_pattern})*", line):
        return None
    return next(csv.reader([line], strict=True)) or [""]


def expected_error(text: str, declared_type: str) -> str | None:
    if text == "" or declared_type == "VARCHAR":
        return None
    if declared_type == "BOOLEAN":
        return None if text.lower() in ("t", "f", "true", "false") else "syntax"
    is_number = re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text)
    if not is_number or math.isinf(float(text)):
        return "syntax"
    if declared_type == "DOUBLE":
        return None
    low, high = INTEGER_RANGES[declared_type]
    if Fraction(text).denominator != 1:
        return "fraction"
    return None if low <= Fraction(text) <= high else "range"


def test_split_fields_matches_csv_reader_on_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(7)
        for chars in product('a,"\\', repeat=length)
    ]
    df = create_literal_df(spark, [(line,) for line in lines], "line string")
    fields_by_line = dict(collect_rows(df.select("line", split_fields(col("line")))))
    assert fields_by_line == {line: expected_fields(line) for line in lines}


def test_split_fields_handles_very_long_quoted_lines(spark):
    fields = ['x",' * 100_000, *(["y"] * 20_000)]
    line = ",".join('"' + field.replace('"', '""') + '"' for field in fields)
    df = create_literal_df(spark, [(line,), (line[:-1],)], "line string")
    assert collect_rows(df.select(split_fields(col("line")))) == [(fields,), (None,)]


def test_field_errors_match_reference_and_fast_path_accepts_only_valid_values(spark):
    df = create_literal_df(
        spark, [(text,) for text in NUMERIC_STRING_CASES], "text string"
    ).repartition(2)
    text = col("text")
    for declared_type in SPARK_TYPES:
        validated_df = df.select(
            text,
            field_error(text, lit(declared_type)),
            matches_fast_path(text, [declared_type]),
        )
        for raw_value, error, is_fast_path in collect_rows(validated_df):
            assert error == expected_error(raw_value, declared_type), (
                raw_value,
                declared_type,
            )
            assert not (is_fast_path and error), (raw_value, declared_type)


def test_valid_integer_strings_cast_exactly(spark):
    for declared_type in ("SMALLINT", "BIGINT"):
        valid_texts = [
            text
            for text in NUMERIC_STRING_CASES
            if expected_error(text, declared_type) is None
        ]
        df = create_literal_df(
            spark, [(text,) for text in valid_texts], "text string"
        ).repartition(2)
        cast_values = dict(
            collect_rows(
                df.selectExpr("text", cast_sql("text", "string", declared_type))
            )
        )
        assert cast_values == {
            text: int(Fraction(text)) if text else None for text in valid_texts
        }


def test_string_array_literal_preserves_special_characters(spark):
    texts = [text for text in EDGE_CASE_TEXTS if text is not None] + [
        "\\u0041",
        "${spark.app.name}",
    ]
    assert spark.range(1).select(string_array_literal(texts)).first()[0] == texts
