"""Temp views that expose the warehouse table and its source tables to Spark SQL."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from paykiln.functions.sql_text import array_sql, quoted
from paykiln.jobs.warehouse import TABLE
from paykiln.layout import IDENTITY, SPLITS, TRANSACTION
from paykiln.operators.cells import SLICE_WIDTH
from paykiln.operators.constants import create_literal_df
from paykiln.operators.stacking import union_all, union_with_schema_drift
from paykiln.sources.tables import SourceTables
from paykiln.storage.store import Store

SOURCE_VIEWS = {"t": TRANSACTION, "ident": IDENTITY}
VIEWS = (*SOURCE_VIEWS, TABLE)


def register_views(store: Store, tables: SourceTables) -> None:
    """Register the published table as ``txn`` and each kind's unioned splits as ``t``/``ident``.

    No data is built or modified. ``txn`` stays pinned to this version until the next call.
    """
    store.read(TABLE).createOrReplaceTempView(TABLE)
    for name, kind in SOURCE_VIEWS.items():
        union_with_schema_drift(
            tables.export(split, kind) for split in SPLITS
        ).createOrReplaceTempView(name)


def describe_views(spark: SparkSession, names: Iterable[str] = VIEWS) -> DataFrame:
    """Return the SQL type, row count and non-null count of every column in the given views."""
    return union_all(_describe_view(spark, name) for name in names)


def _describe_view(spark: SparkSession, view: str) -> DataFrame:
    dtypes = spark.sql(f"SELECT * FROM {quoted(view)}").dtypes
    columns_df = create_literal_df(
        spark,
        [
            (view, name, ordinal, sql_type)
            for ordinal, (name, sql_type) in enumerate(dtypes, start=1)
        ],
        "view_name string, column_name string, column_no int, sql_type string",
    )

    def count_non_nulls(start: int) -> DataFrame:
        """Count one slice of columns, narrow enough that Spark need not materialize rows."""
        names = [name for name, _ in dtypes[start : start + SLICE_WIDTH]]
        counts_sql = array_sql(f"count({quoted(name)})" for name in names)
        return spark.sql(
            f"""SELECT place + {start + 1} AS column_no, row_count, value_count
                FROM (SELECT count(*) AS row_count, {counts_sql} AS filled FROM {quoted(view)})
                LATERAL VIEW posexplode_outer(filled) AS place, value_count"""
        )

    counts_df = union_all(map(count_non_nulls, range(0, len(dtypes), SLICE_WIDTH)))
    summary_df = columns_df.join(counts_df, "column_no", "left").fillna(0)
    return summary_df.select(*columns_df.columns, "row_count", "value_count")
