"""Readers for the Parquet source tables: the four exports, and later deliveries as raw text."""

from pyspark.sql import DataFrame, SparkSession

from paykiln.layout import IDENTITY, KINDS, SPLITS, TRAIN, TRANSACTION, table_name
from paykiln.operators.stacking import union_tagged_splits

# Maximum input size per micro-batch, so that a backlog is processed incrementally.
BYTES_PER_BATCH = 64 * 2**30


class SourceTables:
    """Batch reader for tables stored as ``<table>.parquet`` files or folders in one directory."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self._data_dir = str(data_dir).rstrip("/")

    def read(self, name: str) -> DataFrame:
        """Read a table with its stored schema."""
        return self.spark.read.parquet(self._path(name))

    def export(self, split: str, kind: str) -> DataFrame:
        """Read the export table for the given split and source kind."""
        return self.read(table_name(split, kind))

    def transactions(self, *splits: str) -> DataFrame:
        """Read transactions for the given splits (default: all), adding a split column."""
        return union_tagged_splits(
            {split: self.export(split, TRANSACTION) for split in splits or SPLITS}
        )

    def identity(self, *splits: str) -> DataFrame:
        """Read identity records for the given splits (default: all), adding a split column."""
        return union_tagged_splits(
            {split: self.export(split, IDENTITY) for split in splits or SPLITS}
        )

    def tagged_kinds(self) -> dict[str, DataFrame]:
        """Map each source kind to a DataFrame of all its splits, with a split column."""
        return {TRANSACTION: self.transactions(), IDENTITY: self.identity()}

    def pooled(self, kind: str) -> DataFrame:
        """Read all splits of a source kind in one scan, applying the train schema by name."""
        paths = [self._path(table_name(split, kind)) for split in SPLITS]
        return self.spark.read.schema(self.export(TRAIN, kind).schema).parquet(*paths)

    def pooled_kinds(self) -> dict[str, DataFrame]:
        """Map each source kind to a single scan of all its splits."""
        return {kind: self.pooled(kind) for kind in KINDS}

    def delivery_files(self) -> DataFrame:
        """Return one row per delivered CSV file, with its name, arrival time and header line."""
        return self.read("delivery_files")

    def delivery_lines(self) -> DataFrame:
        """Return one row per line of the delivered files, excluding headers."""
        return self.read("delivery_lines")

    def _path(self, name: str) -> str:
        return f"{self._data_dir}/{name}.parquet"


class SourceStreams(SourceTables):
    """Streaming reader for the source tables that picks up new files as they are added."""

    def read(self, name: str) -> DataFrame:
        """Read a table as a streaming DataFrame."""
        reader = self.spark.readStream.schema(super().read(name).schema)
        # The file source requires a directory or a glob; a glob also matches single-file tables.
        glob_path = self._path("{" + name + "}")
        return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH).parquet(glob_path)
