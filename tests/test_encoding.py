"""Test the Parquet encoding of stored tables."""

from pathlib import Path

import pyarrow.parquet as pq

from paykiln.layout import KEY, SPLIT
from tests.comparing import assert_rows_equal


def test_opaque_columns_use_plain_encoding_and_keys_keep_statistics(spark, store):
    columns = f"id AS {KEY}", f"'train' AS {SPLIT}", "smallint(id % 2) AS V1"
    stored_df = store.replace(
        "payments", spark.range(0, 500, 1, 1).selectExpr(*columns)
    )
    assert_rows_equal(
        stored_df.where(f"V1 = 1 AND {KEY} < 4"), [(1, "train", 1), (3, "train", 1)]
    )

    (path,) = Path(store.root).rglob("*.parquet")
    key_chunk, split_chunk, opaque_chunk = map(
        pq.read_metadata(path).row_group(0).column, range(3)
    )
    assert not opaque_chunk.has_dictionary_page and opaque_chunk.compression == "ZSTD"
    assert split_chunk.has_dictionary_page and split_chunk.statistics.max == "train"
    assert (key_chunk.statistics.min, key_chunk.statistics.max) == (0, 499)


def test_filters_on_columns_without_statistics_return_all_matches(spark, store):
    columns = f"id AS {KEY}", "IF(id < 25000, NULL, id) AS V1", "double(NULL) AS V2"
    stored_df = store.replace(
        "payments", spark.range(0, 50_000, 1, 1).selectExpr(*columns)
    )
    filters = "V1 IS NULL", "V1 IS NOT NULL", "V1 >= 49990", "V2 IS NULL", "V2 > 0"
    assert [stored_df.where(expr).count() for expr in filters] == [
        25_000,
        25_000,
        10,
        50_000,
        0,
    ]
