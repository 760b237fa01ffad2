"""Normalisation and validation of CSV column names.

One exporter spells the numbered identity columns ``id-01`` where the other has ``id_01``.
Without repair, a union by name would silently produce two separate, partly null columns.
Names are always compared exactly, including case and whitespace.
"""

import re
from collections.abc import Sequence
from itertools import product, zip_longest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    count,
    get,
    inline,
    lit,
    nullif,
    nullifzero,
    posexplode,
    size,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from paykiln.errors import GateError
from paykiln.functions.csv_text import matches, split_fields
from paykiln.functions.logical_types import map_lookup
from paykiln.functions.sql_text import string_array_literal
from paykiln.layout import (
    DEVICE_CLASS,
    DEVICE_MODEL,
    IDENTITY,
    IDENTITY_TYPES,
    KEY,
    KIND,
    KINDS,
    NUMBERED_IDENTITY_TYPES,
    SPLIT,
    SPLITS,
    TEST,
    TRAIN,
    TRANSACTION,
    declared_types,
    file_name,
)
from paykiln.operators.constants import create_literal_df

# The two spellings of a numbered identity column.
HYPHENATED_ID_PATTERN = "id-[0-9]{2}"
NUMBERED_ID_PATTERN = "id_[0-9]{2}"

NUMBERED_ID_COUNT = len(NUMBERED_IDENTITY_TYPES)


def repaired_name(name: str, pattern: str = HYPHENATED_ID_PATTERN) -> str:
    """Replace hyphens with underscores if the name fully matches ``pattern``."""
    return name.replace("-", "_") if re.fullmatch(pattern, name) else name


def repair_column_names(
    df: DataFrame, pattern: str = HYPHENATED_ID_PATTERN
) -> DataFrame:
    """Apply :func:`repaired_name` to every column name, preserving column order."""
    return df.toDF(*(repaired_name(name, pattern) for name in df.columns))


def parse_header(header_col: str) -> Column:
    """Parse a header line into an array of unquoted names, empty if it is null or malformed."""
    return coalesce(split_fields(col(header_col)), string_array_literal([]))


def repaired(name: Column) -> Column:
    """Column expression equivalent of :func:`repaired_name`."""
    return when(
        matches(name, HYPHENATED_ID_PATTERN), translate(name, "-", "_")
    ).otherwise(name)


def with_file_metadata(files: DataFrame) -> DataFrame:
    """Add the split and kind from the file name (null if unknown) and the header's ``names``."""
    known_files = {
        file_name(split, kind): (split, kind) for split, kind in product(SPLITS, KINDS)
    }
    name = col("file_name")
    return files.withColumns(
        {
            SPLIT: map_lookup(
                name, {file: split for file, (split, _) in known_files.items()}
            ),
            KIND: map_lookup(
                name, {file: kind for file, (_, kind) in known_files.items()}
            ),
            "names": parse_header("header_text"),
        }
    )


def declared_transaction_names() -> Column:
    """Return the expected transaction column names for the row's split."""
    train, test = (
        string_array_literal(declared_types(split, TRANSACTION))
        for split in (TRAIN, TEST)
    )
    return when(col(SPLIT) == TRAIN, train).otherwise(test)


def list_header_repairs(files: DataFrame) -> DataFrame:
    """Return one row per header column with its raw and repaired name."""
    raw_name = nullif("col", lit(""))
    return files.select("file_id", posexplode(parse_header("header_text"))).select(
        "file_id",
        (col("pos") + 1).alias("column_no"),
        raw_name.alias("raw_name"),
        repaired(raw_name).alias("repaired_name"),
        matches(col("col"), HYPHENATED_ID_PATTERN).alias("renamed"),
    )


def check_identity_names(headers: DataFrame) -> DataFrame:
    """Validate identity headers, replacing each row's ``names`` with its first rule violation.

    The ``verdict`` is ``hyphen`` (a name is not repaired), ``id_count`` (there are not 38
    numbered names), ``missing`` (the key or a device column), ``unexpected`` (a name is undeclared
    or duplicated) or ``ok``. ``offender`` is the first name that violates the rule.
    """
    names = col("names")
    declared = string_array_literal(IDENTITY_TYPES)
    hyphenated = F.filter(names, lambda name: matches(name, HYPHENATED_ID_PATTERN))
    numbered_count = size(
        F.filter(names, lambda name: matches(name, NUMBERED_ID_PATTERN))
    )
    missing = array_except(
        string_array_literal([KEY, DEVICE_CLASS, DEVICE_MODEL]), names
    )
    unexpected = F.filter(
        names,
        lambda name, index: ~array_contains(declared, name)
        | (array_position(names, name) <= index),
    )

    def build_result(verdict: str, invalid_names: Column | None = None) -> Column:
        first_invalid = (
            lit(None).cast("string") if invalid_names is None else get(invalid_names, 0)
        )
        return struct(lit(verdict).alias("verdict"), first_invalid.alias("offender"))

    result = (
        when(size(hyphenated) > 0, build_result("hyphen", hyphenated))
        .when(numbered_count != NUMBERED_ID_COUNT, build_result("id_count"))
        .when(size(missing) > 0, build_result("missing", missing))
        .when(size(unexpected) > 0, build_result("unexpected", unexpected))
        .otherwise(build_result("ok"))
    )
    return headers.select(
        "*",
        size(hyphenated).alias("hyphen_names"),
        numbered_count.alias("id_names"),
        result["verdict"].alias("verdict"),
        nullif(result["offender"], lit("")).alias("offender"),
    ).drop("names")


def check_identity_headers(files: DataFrame) -> DataFrame:
    """Validate each identity file's header at the ``raw`` and ``repaired`` stages."""
    stages = {"raw": col("names"), "repaired": transform("names", repaired)}
    identity_files = with_file_metadata(files).where(col(KIND) == IDENTITY)
    return check_identity_names(
        identity_files.withColumns(stages).unpivot(
            "file_id", list(stages), "stage", "names"
        )
    )


def enforce_identity_headers(results: DataFrame) -> None:
    """Raise :class:`GateError` for the first identity header whose verdict is not ``ok``."""
    failure = results.where("verdict != 'ok'").orderBy(*results.columns).first()
    if failure is None:
        return
    messages = {
        "hyphen": f"the name {failure.offender!r} still has its hyphen",
        "id_count": f"it has {failure.id_names} numbered columns, not {NUMBERED_ID_COUNT}",
        "missing": f"the column {failure.offender!r} is missing",
        "unexpected": f"the name {failure.offender!r} is undeclared or repeated",
    }
    raise GateError(
        f"identity header of {failure.file_id} refused: {messages[failure.verdict]}"
    )


def require_identity_names(
    spark: SparkSession, names: Sequence[str], source: str
) -> None:
    """Raise :class:`GateError` unless ``names`` match the identity schema, in any order."""
    header = create_literal_df(
        spark, [(source, list(names))], "file_id string, names array<string>"
    )
    enforce_identity_headers(check_identity_names(header))


def require_names(names: Sequence[str], expected: Sequence[str], source: str) -> None:
    """Raise :class:`GateError` unless ``names`` match ``expected`` exactly and in order."""
    for position, (actual_name, expected_name) in enumerate(
        zip_longest(names, expected), start=1
    ):
        if actual_name != expected_name:
            raise GateError(
                f"header of {source} refused: column {position} is {actual_name!r}, not {expected_name!r}"
            )


def _with_line_counts(report: DataFrame, lines: DataFrame) -> DataFrame:
    counts = lines.groupBy("file_id").agg(count("*").alias("line_count"))
    return report.join(counts, "file_id", "left").fillna(0, ["line_count"])


def evaluate_header_rules(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Report expected and actual values per known file and header rule, with the file's line count.

    Unlike the fail-fast checks, this reports everything the sender has to fix.
    Identity names are repaired first and may appear in any order.
    """
    is_identity = col(KIND) == IDENTITY
    names = col("names")
    declared = col("declared")
    position_matches = zip_with(names, declared, lambda x, y: x.eqNullSafe(y))
    rules = {
        "name_count": (size(declared), size(names)),
        "missing_names": (lit(0), size(array_except(declared, names))),
        "undeclared_names": (lit(0), size(array_except(names, declared))),
        "repeated_names": (lit(0), size(names) - size(array_distinct(names))),
        "misplaced_names": (
            when(~is_identity, 0),
            size(array_remove(position_matches, True)),
        ),
    }
    checks = (
        struct(
            lit(rule).alias("check_name"),
            expected.alias("expected"),
            actual.alias("actual"),
        )
        for rule, (expected, actual) in rules.items()
    )
    identity_names = when(is_identity, string_array_literal(IDENTITY_TYPES))
    report = (
        with_file_metadata(files)
        .where(col(KIND).isNotNull())
        .withColumn(
            "names", when(is_identity, transform(names, repaired)).otherwise(names)
        )
        .withColumn("declared", identity_names.otherwise(declared_transaction_names()))
        .select("file_id", inline(array(*checks)))
        .where(col("expected").isNotNull())
        .withColumn("passed", col("actual") == col("expected"))
    )
    return _with_line_counts(report, lines)


def check_transaction_headers(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Validate each transaction file's header against the schema and add its line count."""
    names = col("names")
    expected = col("expected")
    unexpected = F.filter(names, lambda name: ~array_contains(expected, name))
    position_matches = zip_with(names, expected, lambda x, y: x.eqNullSafe(y))
    report = (
        with_file_metadata(files)
        .where(col(KIND) == TRANSACTION)
        .withColumn("expected", declared_transaction_names())
        .select(
            "file_id",
            size(names).alias("name_count"),
            array_join(array_except(expected, names), ",").alias("missing_names"),
            array_join(unexpected, ",").alias("unexpected_names"),
            nullifzero(array_position(position_matches, False))
            .cast("int")
            .alias("first_difference"),
            (names == expected).alias("passed"),
        )
    )
    return _with_line_counts(report, lines)
