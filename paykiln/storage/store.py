"""Versioned Parquet storage with atomic multi-table commits.

Spark's ``overwrite`` mode clears the target before writing, so a failed job leaves readers with no
data. A store instead writes each change to new directories, then publishes it by creating a small
manifest that lists the paths of every table::

    <root>/<table>/draft=<id>/part-*.parquet
    <root>/_versions/<number>.json

Readers use the highest version number, so they never see a partial write. Published files are never
modified or deleted, which keeps concurrent reads safe. A store supports one writer at a time.
"""

import json
from bisect import bisect_left
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from itertools import chain, count
from posixpath import basename, dirname
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from paykiln.errors import PublishConflict
from paykiln.storage.encoding import write_parquet
from paykiln.storage.folders import Folder, OwnFolder
from paykiln.storage.scratch import new_scratch_path

# Directories and files below this size are merged during compaction.
SMALL_BYTES = 64 * 2**20

_DRAFT = "draft"


def _manifest_path(version_number: int) -> str:
    return f"_versions/{version_number:012d}.json"


@dataclass
class Manifest:
    """Metadata describing one version. All paths are relative to the store's root."""

    number: int = 0
    paths: dict[str, list[str]] = field(default_factory=dict)
    schemas: dict[str, dict] = field(default_factory=dict)
    partitioned_by: dict[str, str] = field(default_factory=dict)
    documents: dict[str, str] = field(default_factory=dict)
    last_batch: int = -1


class Version:
    """A snapshot of a store's tables and documents."""

    def __init__(self, spark: SparkSession, folder: Folder, manifest: Manifest) -> None:
        self.spark = spark
        self.manifest = manifest
        self._folder = folder

    def has(self, name: str) -> bool:
        """Return whether a table (even an empty one) or document with this name exists."""
        return name in self.manifest.paths or name in self.manifest.documents

    def read(self, table: str) -> DataFrame:
        """Read a table as of this version."""
        if table not in self.manifest.paths:
            raise FileNotFoundError(
                f"no table {table!r} is published in {self._folder.root}"
            )
        return self._scan(table, self.manifest.paths[table])

    def read_files(self, table: str, file_names: Collection[str]) -> DataFrame:
        """Read a subset of a table's files, identified by ``_metadata.file_name``."""
        selected_paths = [
            path for path in self._files(table) if basename(path) in file_names
        ]
        return self._scan(table, selected_paths)

    def create_views(self) -> None:
        """Create or replace a temporary view for each table, using the table's name."""
        for table in self.manifest.paths:
            self.read(table).createOrReplaceTempView(table)

    def document(self, name: str) -> Any:
        """Load a small JSON document stored alongside the tables, such as a schema or a model."""
        return json.loads(self._folder.read_text(self.manifest.documents[name]))

    def stored_bytes(self, table: str) -> int:
        """Return the total size of a table's data files in bytes."""
        return sum(map(self._folder.size, self.manifest.paths[table]))

    def _files(self, table: str) -> list[str]:
        prefix = f"{table}/{_DRAFT}="
        return [
            prefix + uri.rpartition(prefix)[2] for uri in self.read(table).inputFiles()
        ]

    def _scan(self, table: str, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(
            StructType.fromJson(self.manifest.schemas[table])
        )
        full_paths = map(self._folder.locate, paths)
        if paths and table in self.manifest.partitioned_by:
            reader = reader.option("basePath", self._folder.locate(table))
            return reader.parquet(*full_paths).drop(_DRAFT)
        return reader.parquet(*full_paths)


class Draft(Version):
    """The next, unpublished version. Its writer can read and validate it before publishing."""

    def __init__(self, spark: SparkSession, folder: Folder, manifest: Manifest) -> None:
        super().__init__(spark, folder, manifest)
        self._unpublished: list[OwnFolder] = []

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return it, read back from storage."""
        self.manifest.paths[table] = self._write(table, df)
        return self.read(table)

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table and return only the new rows, read back from storage."""
        self._require_same_columns(table, df)
        new_paths = self._write(table, df)
        self.manifest.paths.setdefault(table, []).extend(new_paths)
        return self._scan(table, new_paths)

    def replace_files(
        self, table: str, file_names: Collection[str], df: DataFrame
    ) -> None:
        """Replace the given files with ``df``, without rewriting the rest of the table."""
        self._require_same_columns(table, df)
        files = self._files(table)
        removed = {path for path in files if basename(path) in file_names}
        # Only directories that lose a file need to be expanded into per-file manifest entries.
        expanded_dirs = set(map(dirname, removed)).intersection(
            self.manifest.paths[table]
        )
        paths = set(self.manifest.paths[table]) | {
            path for path in files if dirname(path) in expanded_dirs
        }
        self.manifest.paths[table] = sorted(
            paths - removed - expanded_dirs
        ) + self._write(table, df)

    def compact(self, table: str, threshold_bytes: int = SMALL_BYTES) -> None:
        """Compact the small directories and files left by repeated appends into one directory."""
        sizes = {path: self._folder.size(path) for path in self.manifest.paths[table]}
        small_paths = [path for path in sizes if sizes[path] < threshold_bytes]
        if len(small_paths) > 1:
            num_files = sum(sizes[path] for path in small_paths) // threshold_bytes + 1
            compacted_paths = self._write(
                table, self._scan(table, small_paths).coalesce(num_files)
            )
            self.manifest.paths[table] = (
                sorted(sizes.keys() - small_paths) + compacted_paths
            )

    def replace_partitions(
        self, table: str, partition_column: str, df: DataFrame
    ) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self.manifest.partitioned_by[table] = partition_column
        new_paths = self._write(table, df)
        new_partitions = set(map(basename, new_paths))
        old_paths = self.manifest.paths.get(table, [])
        retained_paths = [
            path for path in old_paths if new_partitions.isdisjoint(path.split("/"))
        ]
        self.manifest.paths[table] = retained_paths + new_paths

    def put_document(self, name: str, value: Any) -> None:
        """Store a small JSON document alongside the tables."""
        path = f"{self._new_folder(name).name}/{name}.json"
        self._folder.create_text(path, json.dumps(value, indent=1))
        self.manifest.documents[name] = path

    def publish(self) -> None:
        """Atomically commit this draft, making its changes visible to readers."""
        manifest_path = _manifest_path(self.manifest.number)
        if self._folder.exists(manifest_path):
            raise PublishConflict(
                f"{self._folder.locate(manifest_path)} was published by another writer"
            )
        # Disable cleanup first: readers may be using the files even if this call fails to return.
        self._unpublished.clear()
        self._folder.create_text(manifest_path, json.dumps(asdict(self.manifest)))

    def keep_unpublished(self) -> None:
        """Keep this draft's files for inspection, without exposing them to the store's readers."""
        self._unpublished.clear()

    def discard(self) -> None:
        """Delete this draft's files, unless they have been published or explicitly kept."""
        while self._unpublished:
            self._unpublished.pop().remove()

    def _require_same_columns(self, table: str, df: DataFrame) -> None:
        """Validate column names and types, since all of a table's files share one read schema."""
        if table in self.manifest.schemas:
            stored_schema = StructType.fromJson(self.manifest.schemas[table])
            stored_dtypes = {
                (column.name, column.dataType.simpleString())
                for column in stored_schema
            }
            if mismatched := sorted(
                {name for name, _ in stored_dtypes ^ set(df.dtypes)}
            ):
                raise ValueError(
                    f"the new rows of {table!r} differ in {', '.join(mismatched)}"
                )

    def _new_folder(self, name: str) -> OwnFolder:
        # The "v" prefix stops Spark's partition discovery from inferring a numeric type for the ID.
        folder = self._folder.new_subfolder(f"{name}/{_DRAFT}=v{self.manifest.number}-")
        self._unpublished.append(folder)
        return folder

    def _write(self, table: str, df: DataFrame) -> list[str]:
        """Write ``df`` to a new directory and return its path, or the paths of its partitions."""
        folder = self._new_folder(table)
        partition_column = self.manifest.partitioned_by.get(table)
        write_parquet(df, folder.path, partition_column)
        self.manifest.schemas[table] = df.schema.jsonValue()
        if partition_column is None:
            return [folder.name]
        return [
            f"{folder.name}/{name}" for name in self._folder.subfolders(folder.name)
        ]


class Store:
    """A directory of versioned tables, created on first write."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, root)
        self.root = self._folder.root

    def current(self) -> Version:
        """Return a snapshot of the latest published version, unaffected by later commits."""
        return Version(self.spark, self._folder, self._latest_manifest())

    def read(self, table: str) -> DataFrame:
        """Read a table from the latest published version."""
        return self.current().read(table)

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``, publish it, and return it, read back from storage."""
        with self.draft() as draft:
            stored_df = draft.replace(table, df)
            draft.publish()
        return stored_df

    @contextmanager
    def draft(self, from_scratch: bool = False) -> Iterator[Draft]:
        """Open a draft of the next version. It is discarded on exit unless published."""
        latest_manifest = self._latest_manifest()
        manifest = Manifest(latest_manifest.number) if from_scratch else latest_manifest
        manifest.number += 1
        draft = Draft(self.spark, self._folder, manifest)
        try:
            yield draft
        finally:
            draft.discard()

    def unused_folders(self) -> list[str]:
        """List the data directories not referenced by the latest version.

        These belong to earlier versions or unfinished drafts. Only the store's owner knows when
        they have no active readers or writers, so deletion is left to a retention job.
        """
        manifest = self._latest_manifest()
        paths = chain(manifest.documents.values(), *manifest.paths.values())
        referenced_dirs = {tuple(path.split("/")[:2]) for path in paths}
        return sorted(
            self._folder.locate(f"{table}/{draft_dir}")
            for table in self._folder.subfolders("")
            for draft_dir in self._folder.subfolders(table)
            if draft_dir.startswith(f"{_DRAFT}=")
            and (table, draft_dir) not in referenced_dirs
        )

    def _latest_manifest(self) -> Manifest:
        # Version numbers are contiguous, so exponential search finds the latest without a listing.
        def is_missing(version_number: int) -> bool:
            return not self._folder.exists(_manifest_path(version_number))

        upper_bound = next(
            2**exponent for exponent in count() if is_missing(2**exponent)
        )
        latest_version = bisect_left(range(1, upper_bound), True, key=is_missing)
        if not latest_version:
            return Manifest()
        return Manifest(
            **json.loads(self._folder.read_text(_manifest_path(latest_version)))
        )


def open_store(spark: SparkSession, root: str | None, purpose: str) -> Store:
    """Open the store at ``root``, or a new store in scratch storage if no root is given."""
    return Store(spark, root or new_scratch_path(spark, purpose))
