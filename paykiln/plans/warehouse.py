"""Warehouse build steps, quality gates and audits."""

from pyspark.sql import DataFrame, SparkSession

from paykiln.functions import relative_time
from paykiln.jobs import late_identity, late_transactions, views
from paykiln.jobs.merges import with_applied_line
from paykiln.jobs.warehouse import TABLE, summarize
from paykiln.layout import (
    IDENTITY,
    IDENTITY_ATTRIBUTES,
    KEY,
    KINDS,
    MATCHED,
    OFFSET,
    PAYMENT_KEY,
    SPLIT,
    SPLITS,
    TRANSACTION,
)
from paykiln.operators import assemble, audits, gates, joins, stacking
from paykiln.session import ensure_min_partitions
from paykiln.sources.tables import SourceTables
from paykiln.storage.store import Store, open_store
from paykiln.storage.updates import split_by_files


def _compute_expected_row_counts(tables: SourceTables) -> DataFrame:
    return audits.compute_expected_row_counts(tables.transactions(), tables.identity())


def _build_and_store_warehouse(tables: SourceTables, output: str | None) -> Store:
    store = open_store(tables.spark, output, "warehouse")
    warehouse_df = assemble.build_warehouse_rows_from_wide_types(
        tables.transactions(), tables.identity()
    )
    with store.draft(from_scratch=True) as draft:
        draft.replace(TABLE, warehouse_df)
        draft.publish()
    return store


def _get_or_build_warehouse(tables: SourceTables, output: str | None) -> Store:
    """Return the store, building the warehouse table first if it does not exist."""
    store = open_store(tables.spark, output, "warehouse")
    return (
        store
        if store.current().has(TABLE)
        else _build_and_store_warehouse(tables, store.root)
    )


def _read_deliveries(tables: SourceTables) -> tuple[DataFrame, DataFrame]:
    return tables.delivery_files(), ensure_min_partitions(tables.delivery_lines())


def _build_source_expectation(tables: SourceTables) -> gates.Expectation:
    return gates.Expectation(
        *(tables.export(split, TRANSACTION).count() for split in SPLITS)
    )


def align_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both splits' transactions with the label column last, null for an unlabelled split."""
    tables = SourceTables(spark, data_dir)
    return stacking.union_all(
        assemble.align_label(tables.export(s, TRANSACTION)) for s in SPLITS
    )


def tag_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's key and split name."""
    return SourceTables(spark, data_dir).transactions().select(*PAYMENT_KEY)


def match_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each row of the identity join matched an identity record."""
    tables = SourceTables(spark, data_dir)
    key_dfs = (
        df.select(*PAYMENT_KEY) for df in (tables.transactions(), tables.identity())
    )
    return joins.left_enrich(*key_dfs, PAYMENT_KEY, MATCHED)


def left_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join transactions to identity records within each split, keeping the stored types."""
    tables = SourceTables(spark, data_dir)
    return joins.left_enrich(
        tables.transactions(), tables.identity(), PAYMENT_KEY, MATCHED
    )


def union_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both splits' identity records by column name."""
    tables = SourceTables(spark, data_dir)
    return stacking.union_all(tables.export(split, IDENTITY) for split in SPLITS)


def union_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both splits' transactions by column name, filling the missing test label with nulls."""
    tables = SourceTables(spark, data_dir)
    return stacking.union_with_schema_drift(
        tables.export(split, TRANSACTION) for split in SPLITS
    )


def relative_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's hour slot and day index."""
    offsets = SourceTables(spark, data_dir).transactions().select(*PAYMENT_KEY, OFFSET)
    return assemble.with_relative_time(offsets)


def hour_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's hour slot within the daily cycle."""
    transactions = SourceTables(spark, data_dir).transactions()
    return transactions.select(
        *PAYMENT_KEY, relative_time.hour_slot().alias("hour_slot")
    )


def day_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's day index."""
    transactions = SourceTables(spark, data_dir).transactions()
    return transactions.select(
        *PAYMENT_KEY, relative_time.day_index().alias("day_index")
    )


def table_replace(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the warehouse table with a full rebuild from the sources, and read it back."""
    return _build_and_store_warehouse(SourceTables(spark, data_dir), output).read(TABLE)


def table_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the warehouse and return its row count, column count and size on disk."""
    store = _build_and_store_warehouse(SourceTables(spark, data_dir), output)
    return summarize(store.current()).as_row(spark)


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse row count per split."""
    return _compute_expected_row_counts(SourceTables(spark, data_dir)).select(
        SPLIT, "row_count"
    )


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, labelled and unlabelled warehouse row counts."""
    row_count = gates.total("row_count")
    labelled_count = gates.total("labelled_rows")
    return _compute_expected_row_counts(SourceTables(spark, data_dir)).agg(
        row_count.alias("row_count"),
        labelled_count.alias("labelled_rows"),
        (row_count - labelled_count).alias("unlabelled_rows"),
    )


def match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of warehouse rows that have an identity record."""
    counts = _compute_expected_row_counts(SourceTables(spark, data_dir))
    return counts.agg(gates.match_coverage().alias("coverage"))


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate identity coverage from source row counts, without a join."""
    tables = SourceTables(spark, data_dir)
    return audits.source_coverage(tables.transactions(), tables.identity())


def identity_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the coverage estimated from row counts with the actual join coverage."""
    tables = SourceTables(spark, data_dir)
    return audits.identity_coverage(tables.transactions(), tables.identity())


def join_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return identity join keys that are orphaned, duplicated or shared across splits."""
    tables = SourceTables(spark, data_dir)
    return audits.suspicious_keys(tables.transactions(), tables.identity())


def verify_warehouse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the warehouse, read it back and run the quality gates against source row counts."""
    tables = SourceTables(spark, data_dir)
    warehouse_df = _build_and_store_warehouse(tables, output).read(TABLE)
    return gates.check_warehouse(
        warehouse_df, {"source": _build_source_expectation(tables)}
    )


def warehouse_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the row counts a build would produce against source and full-export counts."""
    tables = SourceTables(spark, data_dir)
    expectations = {
        "source": _build_source_expectation(tables),
        "preset": gates.FULL_EXPORT,
    }
    return gates.check_counts(_compute_expected_row_counts(tables), expectations)


def warehouse_reconciliation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the warehouse and reconcile its per-column value counts with the sources."""
    tables = SourceTables(spark, data_dir)
    sources = {
        (split, kind): tables.export(split, kind) for split in SPLITS for kind in KINDS
    }
    return audits.reconcile(
        sources, _build_and_store_warehouse(tables, output).read(TABLE)
    )


def late_identity_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge late-arriving identity records into the warehouse, building it first if needed.

    Returns the identity columns of all rows, with the ``line_id`` of the applied record.
    """
    tables = SourceTables(spark, data_dir)
    store = _get_or_build_warehouse(tables, output)
    late_identity.merge_late_identity(
        store, late_identity.parse_late_identity_records(*_read_deliveries(tables))
    )
    output_columns = [*PAYMENT_KEY, MATCHED, *IDENTITY_ATTRIBUTES]
    return with_applied_line(
        store.current(),
        late_identity.APPLIED_IDENTITY_TABLE,
        lambda df: df[output_columns],
    )


def transaction_correction_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge transaction corrections into the warehouse, building it first if needed.

    Returns all rows, with column families as arrays and the applied correction's ``line_id``.
    """
    tables = SourceTables(spark, data_dir)
    store = _get_or_build_warehouse(tables, output)
    late_transactions.merge_corrections(store, *_read_deliveries(tables))
    return with_applied_line(
        store.current(), late_transactions.CORRECTIONS_TABLE, assemble.pack_families
    )


def new_transaction_append(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append delivered transactions not yet in the warehouse, building it first if needed.

    Returns all rows, with column families as arrays and the source line IDs of appended rows.
    """
    tables = SourceTables(spark, data_dir)
    store = _get_or_build_warehouse(tables, output)
    late_transactions.append_new_transactions(store, *_read_deliveries(tables))
    snapshot = store.current()
    lineage_df = snapshot.read(late_transactions.APPENDED_LINES_TABLE)
    # Skip the join for files with no appended payments to avoid shuffling their wide rows.
    parts = split_by_files(
        snapshot, TABLE, lineage_df.select(*PAYMENT_KEY), ranged_by=KEY
    )
    affected_df, unaffected_df = map(assemble.pack_families, parts)
    enriched_df = joins.left_enrich(
        affected_df, lineage_df, PAYMENT_KEY, "is_added"
    ).drop("is_added")
    return enriched_df.unionByName(unaffected_df, allowMissingColumns=True)


def warehouse_sql_views(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Register and describe the ``txn``, ``t`` and ``ident`` SQL views."""
    tables = SourceTables(spark, data_dir)
    views.register_views(_get_or_build_warehouse(tables, output), tables)
    return views.describe_views(spark)
