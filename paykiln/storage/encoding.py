"""Parquet write options for wide tables with hundreds of anonymized V feature columns.

Spark writes and reads row by row, so dictionaries for that many columns do not fit in the CPU
caches. Plain encoding with Zstandard is faster to read and write, and no larger. Statistics are
disabled for V features because data is never sorted by them, so they would not help data skipping.
"""

from pyspark.sql import DataFrame

from paykiln.layout import V_FEATURE_TYPES
from paykiln.session import WIDE_SCAN_SETTINGS, temporary_defaults


def write_parquet(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write ``df`` to a new directory, using wide-table options if it has V feature columns."""
    if V_FEATURE_TYPES.keys().isdisjoint(df.columns):
        df.write.parquet(path, partitionBy=partition_by)
        return
    with temporary_defaults(df.sparkSession, WIDE_SCAN_SETTINGS):
        df.write.options(**_get_wide_table_options(df)).parquet(
            path, partitionBy=partition_by
        )


def _get_wide_table_options(df: DataFrame) -> dict[str, object]:
    string_columns = (name for name, dtype in df.dtypes if dtype == "string")
    stats_columns = (name for name in df.columns if name not in V_FEATURE_TYPES)
    return {
        "compression": "zstd",
        "parquet.compression.codec.zstd.level": 1,
        "parquet.enable.dictionary": False,
        **{f"parquet.enable.dictionary#{name}": True for name in string_columns},
        "parquet.size.statistics.enabled": False,
        "parquet.column.statistics.enabled": False,
        **{f"parquet.column.statistics.enabled#{name}": True for name in stats_columns},
    }
