"""Ingest folders of delivered CSV files into the input tables of the delivery jobs."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    shiftleft,
    substring_index,
    timestamp_millis,
)

from paykiln.layout import KINDS, SPLITS, file_name
from paykiln.operators.constants import create_literal_df
from paykiln.storage.folders import Folder
from paykiln.storage.scratch import materialize

_FILE_NAMES = [file_name(split, kind) for split, kind in product(SPLITS, KINDS)]

# Number of low bits of a line ID that hold the line number. The high bits hold the file ID.
_LINE_BITS = 36
_MAX_DELIVERY_ID = 2 ** (63 - _LINE_BITS) // len(_FILE_NAMES) - 1


def read_delivery_folders(
    spark: SparkSession, root: str
) -> tuple[DataFrame, DataFrame]:
    """Read the exports in ``<root>/<delivery number>/`` into ``files`` and ``lines`` DataFrames.

    Lines are not parsed, so blank and malformed lines are preserved. IDs are derived from the
    delivery number, file name and line number, so they remain stable as new deliveries arrive.
    """
    files, paths = _list_files(spark, Folder(spark, root))
    numbered_lines = _read_numbered_lines(spark, paths).join(files, "path")
    headers = numbered_lines.where("line_no = 0").select(
        "file_id", col("value").alias("header_text")
    )
    lines = numbered_lines.where("line_no > 0").select(
        (shiftleft("file_id", _LINE_BITS) + col("line_no")).alias("line_id"),
        "file_id",
        col("value").alias("line_text"),
    )
    return files.join(headers, "file_id", "left").drop("path"), lines


def ingest_deliveries(spark: SparkSession, root: str, data_dir: str) -> None:
    """Append the delivered files under ``root`` to the delivery tables in ``data_dir``.

    Files already ingested into a table are skipped, so it is safe to rerun after an interruption.
    """
    data_folder = Folder(spark, data_dir)
    table_names = ("delivery_files.parquet", "delivery_lines.parquet")
    for name, df in zip(table_names, read_delivery_folders(spark, root)):
        if data_folder.exists(name):
            existing_df = spark.read.schema("file_id bigint").parquet(
                data_folder.locate(name)
            )
            ingested_file_ids = materialize(existing_df.distinct(), "received-files")
            df = df.join(ingested_file_ids, "file_id", "left_anti").select(df.columns)
        df.write.mode("append").parquet(data_folder.locate(name))


def _list_files(spark: SparkSession, folder: Folder) -> tuple[DataFrame, list[str]]:
    rows = []
    for delivery in folder.subfolders(""):
        if not delivery.isdecimal() or int(delivery) > _MAX_DELIVERY_ID:
            raise ValueError(
                f"{folder.locate(delivery)} is not named by a delivery number"
            )
        for file_index, name in enumerate(_FILE_NAMES):
            path, file_id = (
                f"{delivery}/{name}",
                int(delivery) * len(_FILE_NAMES) + file_index,
            )
            if folder.exists(path):
                rows.append(
                    (path, file_id, int(delivery), name, folder.modified_millis(path))
                )
    schema = "path string, file_id bigint, delivery_id bigint, file_name string, arrived_at bigint"
    files = create_literal_df(spark, rows, schema)
    paths = [folder.locate(path) for path, *_ in rows]
    return files.withColumn("arrived_at", timestamp_millis("arrived_at")), paths


def _read_numbered_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Number each file's lines from 0, using per-block offsets to avoid sorting whole files."""
    raw_lines = materialize(
        spark.read.text(paths).select(
            substring_index("_metadata.file_path", "/", -2).alias("path"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("row"),
            "value",
        ),
        "delivered-text",
    )
    lines_before = F.sum("size").over(
        Window.partitionBy("path").orderBy("block")
    ) - col("size")
    block_offsets = materialize(
        raw_lines.groupBy("path", "block")
        .agg(count("*").alias("size"), F.min("row").alias("first_row"))
        .select("path", "block", (lines_before - col("first_row")).alias("shift")),
        "delivered-blocks",
    )
    return raw_lines.join(block_offsets, ["path", "block"]).withColumn(
        "line_no", col("row") + col("shift")
    )
