"""Column profiling and type narrowing. Queries combine the splits unless they compare them."""

from pyspark.sql import DataFrame, SparkSession

from paykiln.jobs.schemas import CHOICES, store_narrowed
from paykiln.layout import (
    IDENTITY_TYPES,
    KEY,
    KIND,
    LABEL,
    MATCH_FLAG_TYPES,
    V_FEATURE_TYPES,
    TRAIN,
    TRANSACTION,
    TRANSACTION_TYPES,
)
from paykiln.operators import (
    drift,
    frequencies,
    missingness,
    narrowing,
    profile,
    sketches,
)
from paykiln.operators.cells import Tables
from paykiln.operators.correlation import find_correlated_pairs
from paykiln.operators.separation import compute_label_signal
from paykiln.session import ensure_min_partitions
from paykiln.sources.tables import SourceTables
from paykiln.storage.store import open_store


def _read_combined_splits(spark: SparkSession, data_dir: str) -> Tables:
    return SourceTables(spark, data_dir).pooled_kinds()


def _read_tagged_without_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> Tables:
    tables_by_kind = SourceTables(spark, data_dir).tagged_kinds()
    return {kind: df.drop(*columns) for kind, df in tables_by_kind.items()}


def _read_match_flags(spark: SparkSession, data_dir: str) -> Tables:
    transactions = SourceTables(spark, data_dir).pooled(TRANSACTION)
    return {TRANSACTION: transactions.select(*MATCH_FLAG_TYPES)}


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each numeric column's min and max, and whether all of its values are integers."""
    return profile.profile_numeric_columns(
        _read_combined_splits(spark, data_dir)
    ).select(KIND, "column_name", "column_no", "min_value", "max_value", "is_whole")


def column_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column."""
    return profile.count_nulls(_read_combined_splits(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in the match flags ``M1`` to ``M9``."""
    return profile.count_nulls(_read_match_flags(spark, data_dir)).select(
        "column_name", "null_count"
    )


def column_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each column's exact distinct count to distinguish flags from measures."""
    return frequencies.count_distinct_values(_read_combined_splits(spark, data_dir))


def distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct values of each match flag, which shows that ``M4`` is not boolean."""
    return frequencies.count_distinct_values(_read_match_flags(spark, data_dir)).drop(
        KIND
    )


def column_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent values of each string column."""
    return frequencies.get_top_values(_read_combined_splits(spark, data_dir))


def text_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map strings that differ only in case or surrounding spaces to their most common spelling."""
    return frequencies.find_spelling_variants(_read_combined_splits(spark, data_dir))


def near_constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify numeric columns as constant, near-constant or varied by their mode's frequency."""
    return frequencies.find_dominant_values(_read_combined_splits(spark, data_dir))


def null_pattern_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group columns that are null in exactly the same rows."""
    return missingness.group_columns_by_null_pattern(
        _read_combined_splits(spark, data_dir)
    )


def weekly_null_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the week with the largest change in null rate for each transaction column."""
    return missingness.find_largest_null_shifts(
        SourceTables(spark, data_dir).pooled(TRANSACTION)
    )


def redundant_column_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find highly correlated pairs of anonymised ``V`` columns in the train split."""
    transactions = SourceTables(spark, data_dir).export(TRAIN, TRANSACTION)
    return find_correlated_pairs(transactions, list(V_FEATURE_TYPES))


def label_signal_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each numeric column's values and missingness predict the fraud label."""
    return compute_label_signal(
        SourceTables(spark, data_dir).export(TRAIN, TRANSACTION).drop(KEY)
    )


def split_numeric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure train/test drift in each numeric column's distribution and null rate."""
    return drift.compute_numeric_drift(
        _read_tagged_without_columns(spark, data_dir, KEY, LABEL)
    )


def split_category_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure train/test drift in each string column, including categories unseen in train."""
    return drift.compute_categorical_drift(SourceTables(spark, data_dir).tagged_kinds())


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each column."""
    return sketches.approximate_distinct_counts(_read_combined_splits(spark, data_dir))


def approx_column_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate numeric quartiles and tail quantiles to spot outliers that force a wider type."""
    return sketches.approximate_quantiles(_read_combined_splits(spark, data_dir))


def pick_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the narrowest type for each numeric column."""
    chosen_types = narrowing.pick_types(
        profile.profile_numeric_columns(_read_combined_splits(spark, data_dir))
    )
    return chosen_types.select(KIND, "column_name", "column_no", "chosen_type")


def type_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the columns of each type, before and after narrowing."""
    return narrowing.compute_type_histogram(_read_combined_splits(spark, data_dir))


def columns_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group numeric columns by narrowest type, ranking the largest group first."""
    return narrowing.group_columns_by_type(
        profile.profile_numeric_columns(_read_combined_splits(spark, data_dir))
    )


def all_null_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all-null numeric columns, which are candidates to drop."""
    return narrowing.find_all_null_columns(
        profile.profile_numeric_columns(_read_combined_splits(spark, data_dir))
    )


def storage_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the bytes saved by narrowing numeric columns, per row and in total."""
    return narrowing.estimate_storage_savings(_read_combined_splits(spark, data_dir))


def declared_type_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the headroom in declared integer types so they can be widened before overflowing."""
    ranges = profile.profile_numeric_columns(_read_combined_splits(spark, data_dir))
    return narrowing.compute_type_headroom(ranges, TRANSACTION_TYPES | IDENTITY_TYPES)


def type_fit_across_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether types inferred from the train split alone are too narrow for the test split."""
    return narrowing.check_type_fit_across_splits(
        _read_tagged_without_columns(spark, data_dir, LABEL)
    )


def narrow_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast transaction columns to the narrowest types that fit, dropping all-null columns."""
    transactions = SourceTables(spark, data_dir).pooled(TRANSACTION)
    chosen_types = narrowing.discover_types({TRANSACTION: transactions})
    return narrowing.cast_columns(
        transactions, narrowing.collect_chosen_schema(chosen_types)
    )


def narrowed_table_write(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the narrowed transactions, then read them back and return their control totals."""
    transactions = SourceTables(spark, data_dir).pooled(TRANSACTION)
    chosen_types = narrowing.discover_types({TRANSACTION: transactions})
    store = open_store(spark, output, "narrowed")
    return profile.compute_control_totals(
        store_narrowed(ensure_min_partitions(transactions), chosen_types, store)
    )


def lineitem_type_narrowing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Profile ``lineitem``, a table outside the payment schema, and write it with narrowed types."""
    line_items = SourceTables(spark, data_dir).read("lineitem")
    chosen_types = narrowing.pick_types(
        profile.profile_numeric_columns({"lineitem": line_items})
    ).select(
        "column_name",
        "column_no",
        "value_count",
        "min_value",
        "max_value",
        "chosen_type",
    )
    store = open_store(spark, output, "narrowed")
    store_narrowed(ensure_min_partitions(line_items), chosen_types, store)
    return store.read(CHOICES)
