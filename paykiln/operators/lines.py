"""Validation and parsing of delivered CSV lines.

``files`` has ``file_id``, ``delivery_id``, ``file_name``, ``arrived_at`` and ``header_text``;
``lines`` has ``line_id``, ``file_id`` and ``line_text``. Each line is validated independently
against a few bytes of file metadata, so a large file can be processed in parallel across tasks.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_insert,
    array_position,
    col,
    count,
    count_distinct,
    count_if,
    element_at,
    from_csv,
    get,
    inline,
    instr,
    lit,
    min_by,
    overlay,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from paykiln.functions.csv_text import (
    QUOTE_OPTIONS,
    as_int64,
    field_at,
    matches_fast_path,
    line_field_errors,
    split_fields,
)
from paykiln.functions.evaluation import let, with_pushdown_barrier
from paykiln.functions.logical_types import ALL_NULL, SHORT_INTEGERS, cast_sql
from paykiln.functions.measures import sums
from paykiln.functions.sql_text import quoted, string_array_literal
from paykiln.layout import (
    IDENTITY,
    IDENTITY_TYPES,
    KEY,
    KIND,
    LABEL,
    SPLIT,
    SPLITS,
    TRAIN,
    TRANSACTION,
    TRANSACTION_TYPES,
    declared_types,
    file_name,
)
from paykiln.operators.headers import (
    declared_transaction_names,
    with_file_metadata,
    repaired,
)
from paykiln.operators.joins import filter_to_key_range
from paykiln.operators.stacking import union_all
from paykiln.storage.scratch import materialize

REJECT_REASONS = ("header", "shape", "value")
_LOAD_AUDIT_COUNT_COLUMNS = (
    "line_count",
    "loaded_lines",
    *(f"{reason}_faults" for reason in REJECT_REASONS),
)

# Spark's CSV parser accepts neither ``315.0`` as an integer nor ``T`` as a boolean.
_PARSED_AS_DOUBLE = (*SHORT_INTEGERS, "DOUBLE")

# The parser also stops at this character. Lines never contain a line feed, so use it as a placeholder.
_PARSER_LINE_END = "\uffff"


def filter_files_by_kind(files: DataFrame, kind: str) -> DataFrame:
    """Return the delivered files whose file name matches the given kind."""
    return files.where(
        col("file_name").isin([file_name(split, kind) for split in SPLITS])
    )


def resolve_file_layouts(files: DataFrame) -> DataFrame:
    """Resolve each file's split, kind, header validity (``sound``) and ``field_order``.

    A transaction header must match the schema exactly. An identity header may list the declared
    names in any order; ``field_order`` holds each field's 1-based position in the schema.
    """
    identity_names = string_array_literal(IDENTITY_TYPES)
    positions = transform(
        "names",
        lambda name: array_position(identity_names, repaired(name)).cast("tinyint"),
    )
    expected_positions = sequence(lit(1), lit(len(IDENTITY_TYPES))).cast(
        "array<tinyint>"
    )
    is_identity = col(KIND) == IDENTITY
    is_valid_header = (
        when(is_identity, sort_array(positions) == expected_positions)
        .when(col(KIND) == TRANSACTION, col("names") == declared_transaction_names())
        .otherwise(False)
    )
    return (
        with_file_metadata(files)
        .withColumns(
            {
                "sound": is_valid_header,
                "field_order": when(is_identity & is_valid_header, positions),
            }
        )
        .drop("file_name", "header_text", "names")
    )


def validate_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Add file metadata, field errors (``misfits``) and a rejection ``reason`` to each line.

    The reason is ``header`` (unknown file or invalid header), ``shape`` (the line cannot be split
    into one field per column), ``value`` (a field is invalid for its declared type) or null.
    ``misfits`` lists invalid fields from left to right, and is null for the first two reasons.
    """
    with_layout = lines.join(resolve_file_layouts(files), "file_id", "left")
    return with_layout.select(
        "*", with_pushdown_barrier(_find_field_errors()).alias("misfits")
    ).withColumn(
        "reason",
        when(~col("sound").eqNullSafe(True), "header")
        .when(col("misfits").isNull(), "shape")
        .when(size("misfits") > 0, "value"),
    )


def _find_field_errors() -> Column:
    line = col("line_text")
    is_identity = col(KIND) == IDENTITY
    names = when(is_identity, _to_file_order(IDENTITY_TYPES.keys()))
    types = when(is_identity, _to_file_order(IDENTITY_TYPES.values()))
    is_fast_path = when(
        is_identity,
        (col("field_order") == sort_array("field_order"))
        & matches_fast_path(line, IDENTITY_TYPES.values()),
    )
    for split in SPLITS:
        schema = declared_types(split, TRANSACTION)
        in_split = col(SPLIT) == split
        names = names.when(in_split, string_array_literal(schema.keys()))
        types = types.when(in_split, string_array_literal(schema.values()))
        is_fast_path = is_fast_path.when(
            in_split, matches_fast_path(line, schema.values())
        )

    field_errors = line_field_errors(line, names, types)
    return when(col("sound"), when(is_fast_path, array()).otherwise(field_errors))


def _to_file_order(schema_values: Iterable[str]) -> Column:
    values = string_array_literal(schema_values)
    return transform(
        "field_order", lambda position: element_at(values, position.cast("int"))
    )


def filter_valid_lines(validated: DataFrame, kind: str) -> DataFrame:
    """Return the lines of the given kind that passed validation."""
    return validated.where((col(KIND) == kind) & col("reason").isNull())


def fields_in_schema_order(kind: str) -> Column:
    """Return a valid line's fields in schema order, with an empty label for unlabelled splits."""
    fields = split_fields(col("line_text"))
    if kind == IDENTITY:
        # Keep the name ``place``: the unaliased struct field may be named after it.
        indexed_fields = zip_with(
            "field_order", fields, lambda place, text: struct(place, text.alias("text"))
        )
        return sort_array(indexed_fields)["text"]
    label_position = list(TRANSACTION_TYPES).index(LABEL) + 1
    with_empty_label = array_insert(fields, label_position, lit(""))
    return when(col(SPLIT) == TRAIN, fields).otherwise(with_empty_label)


def extract_line_key() -> Column:
    """Extract the numeric key from a valid line of either kind without casting other fields."""
    first_field = field_at(col("line_text"), 0)
    raw_key = when(
        col(KIND) == IDENTITY, fields_in_schema_order(IDENTITY)[0]
    ).otherwise(first_field)
    key = let(raw_key, lambda digits: when(digits != "", as_int64(digits)))
    return when(col("reason").isNull(), key)


def keyed_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the valid lines with a non-null key, adding the key and leaving the rest unparsed."""
    keyed = validate_lines(files, lines).withColumn(KEY, extract_line_key())
    return keyed.where(col(KEY).isNotNull()).drop("sound", "misfits")


def normalise_transaction_line() -> Column:
    """Pad a valid transaction line to the full schema with an empty label for unlabelled splits."""
    line = col("line_text")
    with_empty_label = overlay(line, lit(","), instr(line, ","), 0)
    return when(col(SPLIT) == TRAIN, line).otherwise(with_empty_label)


def parse_lines(
    df: DataFrame,
    line: Column,
    names: Sequence[str],
    types: Mapping[str, str],
    passthrough: Sequence[str] = (),
) -> DataFrame:
    """Parse valid lines into the columns in ``types``, preceded by the ``passthrough`` columns.

    ``names`` gives the column name of each field. Spark's CSV parser is too permissive for
    validation, but it is exact on valid lines and twice as fast as splitting and casting.
    """
    parser_types = [
        "double" if types.get(name) in _PARSED_AS_DOUBLE else "string" for name in names
    ]
    schema = ", ".join(
        f"f{index} {field_type}" for index, field_type in enumerate(parser_types)
    )

    def build_column_sql(name: str) -> str:
        index = names.index(name)
        if types[name] == ALL_NULL:
            return "CAST(NULL AS smallint)"
        if types[name] == "VARCHAR":
            return f"replace(_parsed.f{index}, chr(10), '{_PARSER_LINE_END}')"
        return cast_sql(f"_parsed.f{index}", parser_types[index], types[name])

    escaped_line = replace(line, lit(_PARSER_LINE_END), lit("\n"))
    return (
        df.select(*passthrough, with_pushdown_barrier(escaped_line).alias("_line"))
        .withColumn("_parsed", from_csv("_line", schema, QUOTE_OPTIONS))
        .selectExpr(
            *passthrough,
            *(f"{build_column_sql(name)} AS {quoted(name)}" for name in types),
        )
    )


def parse_valid_lines(validated: DataFrame, kind: str, *passthrough: str) -> DataFrame:
    """Parse valid lines of one kind into typed columns, preceded by the ``passthrough`` columns."""
    types = declared_types(TRAIN, kind)
    valid_lines = filter_valid_lines(validated, kind)
    if kind == TRANSACTION:
        return parse_lines(
            valid_lines, normalise_transaction_line(), list(types), types, passthrough
        )
    # Column order can differ between identity files, so reorder the fields before casting.
    columns = (
        f"{cast_sql(f'get(fields, {index})', 'string', types[name])} AS {quoted(name)}"
        for index, name in enumerate(types)
    )
    ordered = valid_lines.select(
        *passthrough,
        with_pushdown_barrier(fields_in_schema_order(kind)).alias("fields"),
    )
    return ordered.selectExpr(*passthrough, *columns)


def get_rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the rejected lines with their text, rejection reason and first invalid field."""
    first_error = get("misfits", 0)
    return validated.where(col("reason").isNotNull()).select(
        "line_id",
        "file_id",
        "reason",
        first_error["column_name"].alias("bad_column"),
        first_error["value"].alias("bad_value"),
        "line_text",
    )


def refused_files(files: DataFrame, validated: DataFrame) -> DataFrame:
    """Return the files that cannot be loaded in full, each with its first error.

    ``line_id`` is null for header errors.
    """
    layouts = resolve_file_layouts(files)
    header_errors = layouts.where("NOT sound").select(
        "file_id", lit("header").alias("reason")
    )
    first_line_errors = (
        get_rejected_lines(validated)
        .where("reason != 'header'")
        .groupBy("file_id")
        .agg(
            F.min(struct("line_id", "reason", "bad_column", "bad_value")).alias("first")
        )
        .select("file_id", "first.*")
    )
    return first_line_errors.unionByName(header_errors, allowMissingColumns=True)


def summarise_errors_by_column(validated: DataFrame) -> DataFrame:
    """Count occurrences and affected files per column and error type, with the first example."""
    group_keys = (KIND, "column_name", "fault", "declared_type")
    return (
        validated.select(KIND, "file_id", "line_id", inline("misfits"))
        .groupBy(*group_keys)
        .agg(
            count("*").alias("field_count"),
            count_distinct("file_id").alias("file_count"),
            F.min("line_id").alias("first_line_id"),
            min_by("value", "line_id").alias("first_value"),
        )
    )


def build_load_audit(validated: DataFrame) -> DataFrame:
    """Return each file's line counts by outcome and the ID of its first rejected line."""
    reason = col("reason")
    return validated.groupBy("file_id").agg(
        count("*").alias("line_count"),
        count_if(reason.isNull()).alias("loaded_lines"),
        *(count_if(reason == name).alias(f"{name}_faults") for name in REJECT_REASONS),
        F.min(when(reason.isNotNull(), col("line_id"))).alias("first_bad_line"),
    )


def merge_load_audits(audits: DataFrame) -> DataFrame:
    """Merge :func:`build_load_audit` results from multiple loads into one row per file."""
    return audits.groupBy("file_id").agg(
        *sums(*_LOAD_AUDIT_COUNT_COLUMNS),
        F.min("first_bad_line").alias("first_bad_line"),
    )


def filter_unprocessed_lines(lines: DataFrame, *processed_dfs: DataFrame) -> DataFrame:
    """Return lines whose ``line_id`` is in none of ``processed_dfs``, regardless of arrival order.

    The anti-join uses IDs only. Its result is materialized so that its size is known and a small
    set of new IDs can be broadcast, avoiding a shuffle of the line text.
    """
    processed_ids = union_all(df.select("line_id") for df in processed_dfs)
    new_ids = materialize(
        lines.select("line_id").join(processed_ids, "line_id", "left_anti"), "new-lines"
    )
    return filter_to_key_range(lines, new_ids, "line_id").join(
        new_ids, "line_id", "left_semi"
    )
