"""Test data builders that expand sparse rows into full-schema tables, CSV files and deliveries."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from paykiln.layout import (
    CARD,
    KEY,
    KINDS,
    LABEL,
    OFFSET,
    SPLITS,
    declared_types,
    file_name,
    table_name,
)

FILES_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "delivery_id": pa.int64(),
        "file_name": pa.string(),
        "arrived_at": pa.timestamp("us", "UTC"),
        "header_text": pa.string(),
    }
)
LINES_SCHEMA = pa.schema(
    {"line_id": pa.int64(), "file_id": pa.int64(), "line_text": pa.string()}
)


def build_source_table(split: str, kind: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table using the loosely typed storage schema of the source tables."""

    def get_storage_type(name: str, declared_type: str) -> pa.DataType:
        if name in (KEY, LABEL, OFFSET, CARD):
            return pa.int64()
        return pa.string() if declared_type in ("VARCHAR", "BOOLEAN") else pa.float64()

    column_types = declared_types(split, kind)
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            {name: get_storage_type(name, column_types[name]) for name in column_types}
        ),
    )


def write_part_file(folder: Path, name: str, table: pa.Table) -> None:
    """Append a Parquet part file to the named table under ``folder``."""
    table_dir = Path(folder) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def write_sources(folder: Path, **rows: list[dict]) -> str:
    """Append a part file to each of the four source tables. Omitted tables get a zero-row file."""
    for split in SPLITS:
        for kind in KINDS:
            name = table_name(split, kind)
            write_part_file(
                folder, name, build_source_table(split, kind, rows.get(name, []))
            )
    return str(folder)


def format_csv_line(columns, row: dict) -> str:
    """Format a row as a CSV line in header order, quoting fields where needed."""
    values = (row.get(name.replace("-", "_")) for name in columns)
    fields = ("" if value is None else str(value) for value in values)
    return ",".join(
        '"' + field.replace('"', '""') + '"' if "," in field or '"' in field else field
        for field in fields
    )


def raw_header(split: str, kind: str) -> list[str]:
    """Return an export file's column names. The test identity file uses ``id-`` for ``id_``."""
    columns = list(declared_types(split, kind))
    return (
        [name.replace("id_", "id-") for name in columns] if split == "test" else columns
    )


def write_export(folder: Path, **rows: list[dict]) -> str:
    """Write the four CSV files of an export."""
    folder.mkdir(parents=True, exist_ok=True)
    for split in SPLITS:
        for kind in KINDS:
            columns = raw_header(split, kind)
            lines = (
                format_csv_line(columns, row)
                for row in rows.get(table_name(split, kind), [])
            )
            text = "\n".join([",".join(columns), *lines]) + "\n"
            (folder / file_name(split, kind)).write_text(text, encoding="utf-8")
    return str(folder)


class DeliveryBuilder:
    """Builder for delivery files and lines. Each line is either a row dict or raw CSV text."""

    def __init__(self) -> None:
        self.files: list[tuple] = []
        self.lines: list[tuple] = []

    def add_raw(
        self, name: str, header: str | None, lines=(), delivery: int = 1, hour: int = 0
    ) -> int:
        file_id = len(self.files) + 1
        arrived_at = datetime(2025, 3, 1, tzinfo=UTC) + timedelta(hours=hour)
        self.files.append((file_id, delivery, name, arrived_at, header))
        first_id = len(self.lines) + 1
        self.lines += [
            (line_id, file_id, text)
            for line_id, text in enumerate(lines, start=first_id)
        ]
        return file_id

    def add(
        self, split: str, kind: str, lines=(), columns=None, **file_metadata: int
    ) -> int:
        columns = columns or raw_header(split, kind)
        csv_lines = [
            line if isinstance(line, str) else format_csv_line(columns, line)
            for line in lines
        ]
        return self.add_raw(
            file_name(split, kind), ",".join(columns), csv_lines, **file_metadata
        )

    def add_folder(self, delivery: int, **lines_by_table: list) -> None:
        for split in SPLITS:
            for kind in KINDS:
                self.add(
                    split,
                    kind,
                    lines_by_table.get(table_name(split, kind), []),
                    delivery=delivery,
                )

    def tables(self) -> tuple[pa.Table, pa.Table]:
        return tuple(
            pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
            for rows, schema in ((self.files, FILES_SCHEMA), (self.lines, LINES_SCHEMA))
        )

    def frames(self, spark):
        return tuple(spark.createDataFrame(table) for table in self.tables())

    def write(self, folder: Path) -> None:
        for name, table in zip(("delivery_files", "delivery_lines"), self.tables()):
            write_part_file(folder, name, table)


def build_valid_export(first_key: int = 0) -> dict[str, list[dict]]:
    """Build export rows that pass every quality gate: four payments per split, one matched."""
    keys = range(first_key, first_key + 4)
    return {
        "train_transaction": [
            {KEY: key, LABEL: key % 2, OFFSET: 111_600} for key in keys
        ],
        "test_transaction": [
            {KEY: key, OFFSET: 18_403_224, "card2": 315.0} for key in keys
        ],
        "train_identity": [{KEY: keys[0], "id_01": -5.0, "id_35": "T"}],
        "test_identity": [
            {KEY: keys[1], "id_01": -10.0, "DeviceInfo": 'Slate 10", wide'}
        ],
    }
