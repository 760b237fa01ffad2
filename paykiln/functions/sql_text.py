"""Helpers for building safely escaped SQL fragments.

Projections over hundreds of columns are passed to ``selectExpr`` as strings, because building the
same expressions from ``Column`` objects costs several JVM calls per operator.
"""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Quote an arbitrary column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Build a SQL string literal. Dollar signs are escaped to prevent variable substitution."""
    return "'" + re.sub(r"[\\'$]", lambda match: f"\\u{ord(match[0]):04x}", text) + "'"


def array_sql(expressions: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(expressions)})"


def string_array_literal(values: Iterable[str]) -> Column:
    """Return a literal ``array<string>`` column."""
    return expr(array_sql(map(text_literal, values))).cast("array<string>")
