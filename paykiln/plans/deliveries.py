"""Queries that validate and load incremental deliveries, which are stored as raw CSV text."""

from pyspark.sql import DataFrame, SparkSession

from paykiln.jobs import deliveries, history, profiles
from paykiln.layout import AMOUNT, IDENTITY, LABEL, OFFSET, PAYMENT_KEY, TRANSACTION
from paykiln.operators import headers
from paykiln.operators.corrections import diff_resent_transactions
from paykiln.operators.inference import delivered_file_types
from paykiln.operators.lines import (
    validate_lines,
    summarise_errors_by_column,
    refused_files,
)
from paykiln.session import ensure_min_partitions
from paykiln.sources.tables import SourceTables
from paykiln.storage.store import open_store


def _read_deliveries(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    tables = SourceTables(spark, data_dir)
    return tables.delivery_files(), ensure_min_partitions(tables.delivery_lines())


def header_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each delivered column name before and after normalising hyphenated identity names."""
    return headers.list_header_repairs(SourceTables(spark, data_dir).delivery_files())


def schema_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every header rule on each delivered file, reporting expected and actual counts."""
    tables = SourceTables(spark, data_dir)
    return headers.evaluate_header_rules(
        tables.delivery_files(), tables.delivery_lines()
    )


def identity_header_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the first rule that each identity file's header violates, before and after repair."""
    return headers.check_identity_headers(
        SourceTables(spark, data_dir).delivery_files()
    )


def transaction_header_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each transaction file's header with the declared schema and report affected lines."""
    tables = SourceTables(spark, data_dir)
    return headers.check_transaction_headers(
        tables.delivery_files(), tables.delivery_lines()
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each delivered file's column types from all of its lines."""
    return delivered_file_types(*_read_deliveries(spark, data_dir))


def csv_misfits_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered values that violate their declared type, by column and kind of error."""
    return summarise_errors_by_column(
        validate_lines(*_read_deliveries(spark, data_dir))
    )


def delivery_file_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each file that cannot be fully loaded, with the first error to report to its sender."""
    files_df, lines_df = _read_deliveries(spark, data_dir)
    return refused_files(files_df, validate_lines(files_df, lines_df))


def resent_transaction_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the source transactions that were redelivered, with any amount or label corrections."""
    transactions_df = SourceTables(spark, data_dir).transactions()
    return diff_resent_transactions(
        transactions_df, validate_lines(*_read_deliveries(spark, data_dir))
    )


def csv_line_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the valid lines and return the quarantined lines with their rejection reasons."""
    store = open_store(spark, output, "lines")
    deliveries.load_lines(store, *_read_deliveries(spark, data_dir))
    return store.read(deliveries.QUARANTINE_TABLE).drop("line_text")


def identity_csv_scan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load error-free identity files into one typed schema, regardless of header order or spelling."""
    store = open_store(spark, output, "identity-files")
    deliveries.load_identity_files(store, *_read_deliveries(spark, data_dir))
    return store.read(IDENTITY)


def delivery_build_verdicts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the deliveries that pass validation and report the failed check for each rejected one."""
    store = open_store(spark, output, "deliveries")
    deliveries.build_deliveries(store, *_read_deliveries(spark, data_dir))
    return store.read(deliveries.VALIDATION_RESULTS_TABLE)


def profile_update_from_deliveries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the stored column profile with delivered transactions and report types to widen."""
    store = open_store(spark, output, "profile")
    if not store.current().has(profiles.BASE_PROFILE_TABLE):
        profiles.store_base_profile(
            store, SourceTables(spark, data_dir).pooled(TRANSACTION)
        )
    profiles.update_profile(store, *_read_deliveries(spark, data_dir))
    return profiles.type_changes(store.current())


def transaction_version_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the transaction history (SCD Type 2) and list each version with its validity period."""
    store = open_store(spark, output, "history")
    if not store.current().has(history.VERSIONS_TABLE):
        history.initialize_history(store, SourceTables(spark, data_dir).transactions())
    history.update_history(store, *_read_deliveries(spark, data_dir))
    version_cols = "version_no", "line_id", "valid_from", "valid_to"
    return store.read(history.VERSIONS_TABLE).select(
        *PAYMENT_KEY, *version_cols, OFFSET, AMOUNT, LABEL
    )
