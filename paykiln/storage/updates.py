"""Copy-on-write updates and upserts that rewrite only the files containing the affected rows.

``ranged_by`` names a key column that the table's files are roughly sorted by. A range filter on
that column, derived from the requested keys, is pushed down so that most files are skipped.
"""

from collections.abc import Callable, Iterator, Mapping
from posixpath import basename

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from paykiln.operators.joins import filter_to_key_range
from paykiln.session import temporary_defaults
from paykiln.storage.scratch import materialize
from paykiln.storage.store import Draft, Version

# Each job broadcasts at most KEYS_PER_JOB changed keys. Files with more than KEYS_PER_FILE changed
# keys are shuffled in full instead, so that every job has enough files to keep the cores busy.
KEYS_PER_JOB = 400_000
KEYS_PER_FILE = 20_000

# Copy one file per task to avoid mixing the key ranges of different files.
_FILE_PER_TASK = {"spark.sql.files.openCostInBytes": "1g"}


def find_rows_by_keys(stored: DataFrame, keys: DataFrame, ranged_by: str) -> DataFrame:
    """Return the key columns and ``file_name`` of the stored rows that match ``keys``."""
    candidates = filter_to_key_range(stored, keys, ranged_by).select(
        *keys.columns, "_metadata.file_name"
    )
    return candidates.join(keys, keys.columns, "left_semi")


def collect_file_names(rows: DataFrame) -> set[str]:
    """Collect the distinct ``file_name`` values to the driver.

    The result is no larger than the file listing Spark already holds to plan a scan.
    """
    return {name for (name,) in rows.select("file_name").distinct().collect()}


def find_files_with_keys(
    stored: DataFrame, keys: DataFrame, ranged_by: str
) -> set[str]:
    """Return the names of the files containing rows that match ``keys``."""
    return collect_file_names(find_rows_by_keys(stored, keys, ranged_by))


def split_by_files(
    version: Version, table: str, keys: DataFrame, ranged_by: str
) -> tuple[DataFrame, DataFrame]:
    """Split the table into rows from files containing any of ``keys`` and rows from other files."""
    stored = version.read(table)
    matched_files = find_files_with_keys(stored, keys, ranged_by)
    unmatched_files = set(map(basename, stored.inputFiles())) - matched_files
    return version.read_files(table, matched_files), version.read_files(
        table, unmatched_files
    )


def upsert_rows(
    draft: Draft, table: str, stale_keys: DataFrame, rows: DataFrame, ranged_by: str
) -> None:
    """Delete the table's rows that match ``stale_keys`` and insert ``rows``."""
    affected_files = find_files_with_keys(draft.read(table), stale_keys, ranged_by)
    unchanged_rows = draft.read_files(table, affected_files).join(
        stale_keys, stale_keys.columns, "left_anti"
    )
    draft.replace_files(table, affected_files, rows.unionByName(unchanged_rows))


def update_rows(
    draft: Draft,
    table: str,
    stale_keys: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Apply ``transform`` to the rows identified by ``stale_keys``.

    ``stale_keys`` holds the key columns and ``file_name``, as returned by
    :func:`find_rows_by_keys`.

    In files with few matching rows, the unchanged rows are copied without a shuffle and the
    updated rows are written to separate files. Files with many matches are passed to ``transform``
    in full, so it must preserve all non-matching rows.
    """
    stale_keys = materialize(stale_keys, "stale-keys")
    key_counts = dict(stale_keys.groupBy("file_name").count().collect())
    sparse_key_counts = {
        name: count for name, count in key_counts.items() if count <= KEYS_PER_FILE
    }
    if dense_files := key_counts.keys() - sparse_key_counts.keys():
        draft.replace_files(
            table, dense_files, transform(draft.read_files(table, dense_files))
        )
    for files in _batch_files(sparse_key_counts):
        rows = draft.read_files(table, files)
        keys = broadcast(
            stale_keys.where(col("file_name").isin(files)).drop("file_name")
        )
        updated_rows = transform(_filter_by_keys(rows, keys))
        unchanged_rows = _join_on_keys(rows, keys, "left_anti")
        with temporary_defaults(draft.spark, _FILE_PER_TASK):
            draft.replace_files(table, files, unchanged_rows.unionByName(updated_rows))


def _batch_files(key_counts: Mapping[str, int]) -> Iterator[set[str]]:
    batch, total_keys = set(), 0
    for name, count in sorted(key_counts.items()):
        if batch and total_keys + count > KEYS_PER_JOB:
            yield batch
            batch, total_keys = set(), 0
        batch.add(name)
        total_keys += count
    if batch:
        yield batch


def _filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Materialize the rows that match ``keys``.

    Whole-stage codegen fuses the scan and join, so only matching records are converted to rows.
    """
    codegen_conf = {"spark.sql.codegen.maxFields": str(100 + len(rows.columns))}
    with temporary_defaults(rows.sparkSession, codegen_conf):
        return materialize(_join_on_keys(rows, keys, "left_semi"), "picked-rows")


def _join_on_keys(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Join on all columns of ``keys``, preserving the column order of ``rows``.

    Joining by column names would move the join keys to the front, which copies every wide row.
    """
    return rows.join(keys, [rows[name] == keys[name] for name in keys.columns], how)
