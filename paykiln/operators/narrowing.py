"""Type narrowing: select the narrowest type for each column, report on it, and apply the casts.

The reports operate on a profile, which has one row per column regardless of table size.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    greatest,
    lit,
    map_from_arrays,
    row_number,
    size,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
)

from paykiln.functions.logical_types import (
    ALL_NULL,
    INTEGER_RANGES,
    TYPE_WIDENING_ORDER,
    WIDENED_TYPES,
    cast_sql,
    narrowest_type_index,
    type_name_at,
    map_lookup,
)
from paykiln.functions.sql_text import quoted, string_array_literal
from paykiln.layout import KIND, SPLIT, TEST, TRAIN
from paykiln.operators.cells import (
    NUMERIC,
    Tables,
    unpivot_numeric,
    count_rows_by_source,
    get_spark_types,
    unpivot_text,
)
from paykiln.operators.constants import create_literal_df
from paykiln.operators.inference import text_profile
from paykiln.operators.profile import (
    PROFILE_MEASURES,
    cell_is_int64,
    profile_numeric_columns,
)

# Bytes per value. Numeric types not in NARROW_BYTES, including ALL_NULL, use WIDE_BYTES.
WIDE_BYTES = 8
NARROW_BYTES = {"UTINYINT": 1, "SMALLINT": 2, "INTEGER": 4}

PREVIEW_NAME_COUNT = 6


def narrowest_type() -> Column:
    """Return the first type in the widening order that fits all values of a profiled column."""
    return type_name_at(
        narrowest_type_index(col("min_value"), col("max_value"), col("is_int64"))
    )


def pick_types(profile_df: DataFrame) -> DataFrame:
    """Add ``chosen_type`` to a numeric profile."""
    return profile_df.withColumn("chosen_type", narrowest_type())


def discover_types(tables: Tables) -> DataFrame:
    """Run :func:`choose_types` on all numeric and string columns, typing strings by their values."""
    profile_df = text_profile(unpivot_text(tables))
    if get_spark_types(tables).intersection(NUMERIC):
        widened_type = map_lookup(col("stored_type"), WIDENED_TYPES)
        profile_df = profile_df.unionByName(
            profile_numeric_columns(tables).withColumn("inferred_type", widened_type)
        )
    return choose_types(profile_df)


def choose_types(
    profile_df: DataFrame, empty_column_types: Mapping[str, str] | None = None
) -> DataFrame:
    """Replace a profile's measures with ``chosen_type`` and ``kept``. Requires ``inferred_type``.

    The type of a string column with no values cannot be inferred, so it defaults to VARCHAR unless
    overridden in ``empty_column_types``. All-null numeric columns have ``kept`` set to false.
    """
    if empty_column_types:
        type_overrides = map_from_arrays(
            string_array_literal(empty_column_types.keys()),
            string_array_literal(empty_column_types.values()),
        )
        override_type = when(
            col("value_count") == 0, try_element_at(type_overrides, "column_name")
        )
        profile_df = profile_df.withColumn(
            "inferred_type", coalesce(override_type, "inferred_type")
        )
    inferred_type = col("inferred_type")
    chosen_type = when(
        inferred_type.isin("BIGINT", "DOUBLE"), narrowest_type()
    ).otherwise(inferred_type)
    chosen_types_df = profile_df.withColumns(
        {"chosen_type": chosen_type, "kept": chosen_type != ALL_NULL}
    )
    return chosen_types_df.drop(*PROFILE_MEASURES)


def collect_chosen_schema(chosen_types_df: DataFrame) -> dict[str, str]:
    """Collect a mapping of column name to chosen type, in table column order."""
    rows = chosen_types_df.select("column_no", "column_name", "chosen_type").collect()
    return {name: chosen_type for _, name, chosen_type in sorted(rows)}


def cast_columns(df: DataFrame, target_types: Mapping[str, str]) -> DataFrame:
    """Cast columns to logical types that fit their values, and drop those typed ALL_NULL.

    Columns not listed in ``target_types`` are left unchanged.
    """
    return df.selectExpr(
        *(
            (
                f"{cast_sql(quoted(name), dtype, target_types[name])} AS {quoted(name)}"
                if name in target_types
                else quoted(name)
            )
            for name, dtype in df.dtypes
            if target_types.get(name) != ALL_NULL
        )
    )


def compute_type_histogram(tables: Tables) -> DataFrame:
    """Count columns per type at the ``inferred`` and ``chosen`` stages.

    String columns are reported as VARCHAR unless they contain only boolean literals.
    """
    is_text = (col("stored_type") == "string") & (col("inferred_type") != "BOOLEAN")
    type_by_stage = {
        stage: when(is_text, "VARCHAR").otherwise(col(f"{stage}_type"))
        for stage in ("inferred", "chosen")
    }
    return (
        discover_types(tables)
        .withColumns(type_by_stage)
        .unpivot(KIND, list(type_by_stage), "stage", "type_name")
        .groupBy(KIND, "stage", "type_name")
        .agg(count("*").cast("int").alias("column_count"))
    )


def group_columns_by_type(profile_df: DataFrame) -> DataFrame:
    """Group columns by narrowest type, rank groups largest first, and preview their column names."""
    groups_df = (
        pick_types(profile_df)
        .groupBy(KIND, "chosen_type")
        .agg(
            sort_array(collect_list(struct("column_no", "column_name"))).alias(
                "members"
            )
        )
    )
    group_size = size("members")
    rank_window = Window.partitionBy(KIND).orderBy(group_size.desc(), col("members")[0])
    preview_names = array_join(
        F.slice("members.column_name", 1, PREVIEW_NAME_COUNT), ", "
    )
    return groups_df.select(
        KIND,
        "chosen_type",
        row_number().over(rank_window).alias("type_rank"),
        group_size.alias("column_count"),
        concat_ws(
            " ", preview_names, when(group_size > PREVIEW_NAME_COUNT, "...")
        ).alias("preview"),
    )


def find_all_null_columns(profile_df: DataFrame) -> DataFrame:
    """Return the profiled columns that have no values."""
    return profile_df.where("value_count = 0").select(KIND, "column_name", "column_no")


def compute_type_headroom(
    profile_df: DataFrame,
    declared_types: Mapping[str, str],
    tight_threshold: float = 0.9,
) -> DataFrame:
    """Compute the fraction of its type's range used by each column declared as an integer.

    The ``verdict`` is ``too_narrow`` if a value does not fit, ``oversized`` if a narrower type
    would suffice, ``tight`` if the fraction reaches ``tight_threshold``, and otherwise ``fits``.
    """
    bounds_df = create_literal_df(
        profile_df.sparkSession,
        [
            (
                name,
                logical_type,
                TYPE_WIDENING_ORDER.index(logical_type),
                *map(float, INTEGER_RANGES[logical_type]),
            )
            for name, logical_type in declared_types.items()
            if logical_type in INTEGER_RANGES
        ],
        "column_name string, declared_type string, declared_rung int, low double, high double",
    )
    required_type_index = narrowest_type_index(
        col("min_value"), col("max_value"), col("is_int64")
    )
    range_used = greatest(
        try_divide("min_value", "low"), try_divide("max_value", "high")
    )
    verdict = (
        when(required_type_index > col("declared_rung"), "too_narrow")
        .when(required_type_index < col("declared_rung"), "oversized")
        .when(range_used >= tight_threshold, "tight")
        .otherwise("fits")
    )
    return profile_df.join(bounds_df, "column_name").select(
        KIND,
        "column_name",
        "declared_type",
        type_name_at(required_type_index).alias("needed_type"),
        range_used.alias("range_used"),
        verdict.alias("verdict"),
    )


def estimate_storage_savings(tables: Tables) -> DataFrame:
    """Estimate the size of the numeric columns before and after narrowing, per row and in total.

    ``bytes_after_signed`` is the size achievable in Spark, which has no unsigned byte type.
    """

    def sum_row_bytes(bytes_by_type: Mapping[str, int]) -> Column:
        byte_width = coalesce(
            map_lookup(col("chosen_type"), bytes_by_type), lit(WIDE_BYTES)
        )
        return F.sum(byte_width).cast("int")

    row_sizes_df = (
        pick_types(profile_numeric_columns(tables))
        .groupBy(KIND)
        .agg(
            count("*").cast("int").alias("numeric_columns"),
            (count("*") * WIDE_BYTES).cast("int").alias("bytes_before"),
            sum_row_bytes(NARROW_BYTES).alias("bytes_after"),
            sum_row_bytes({**NARROW_BYTES, "UTINYINT": 2}).alias("bytes_after_signed"),
        )
    )
    bytes_before = col("bytes_before")
    bytes_after = col("bytes_after")
    row_count = col("row_count")
    return (
        count_rows_by_source(tables)
        .join(row_sizes_df, KIND)
        .withColumns(
            {
                "saved_percent": 100 * (1 - bytes_after / bytes_before),
                "gb_before": bytes_before * row_count / 1e9,
                "gb_after": bytes_after * row_count / 1e9,
            }
        )
    )


def check_type_fit_across_splits(tables: Tables) -> DataFrame:
    """Report the narrowest numeric types per split and count test values outside the train type.

    Each type in the widening order contains the previous one, so counting values per type
    produces both results in a single pass.
    """
    cells = unpivot_numeric(tables, carry=[SPLIT])
    value, type_index = col("value"), col("rung")
    counts_df = cells.rows.groupBy(
        "column_id",
        SPLIT,
        narrowest_type_index(value, value, cell_is_int64()).alias("rung"),
    ).count()

    def max_type_index(split: str) -> Column:
        return F.max(when(col(SPLIT) == split, type_index).otherwise(0))

    exceeds_train_type = (col(SPLIT) == TEST) & (type_index > col("train_rung"))
    type_fit_df = (
        counts_df.withColumn(
            "train_rung", max_type_index(TRAIN).over(Window.partitionBy("column_id"))
        )
        .groupBy("column_id")
        .agg(
            max_type_index(TRAIN).alias("train"),
            max_type_index(TEST).alias("test"),
            F.max(type_index).alias("joint"),
            F.sum(when(exceeds_train_type, col("count"))).alias("test_misfits"),
        )
    )
    return cells.named(type_fit_df).select(
        KIND,
        "column_name",
        *(
            type_name_at(col(scope)).alias(f"{scope}_type")
            for scope in ("train", "test", "joint")
        ),
        coalesce("test_misfits", lit(0)).alias("test_misfits"),
    )
