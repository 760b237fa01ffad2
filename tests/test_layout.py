from collections import Counter

from paykiln.layout import IDENTITY_TYPES, TRANSACTION_TYPES, declared_types
from paykiln.operators.narrowing import NARROW_BYTES, WIDE_BYTES


def test_transaction_columns_per_type():
    assert Counter(TRANSACTION_TYPES.values()) == Counter(
        UTINYINT=228, SMALLINT=71, INTEGER=1, BIGINT=1, DOUBLE=79, BOOLEAN=8, VARCHAR=6
    )


def test_identity_columns_per_type():
    assert Counter(IDENTITY_TYPES.values()) == Counter(
        UTINYINT=7, SMALLINT=14, INTEGER=1, BIGINT=1, DOUBLE=1, BOOLEAN=4, VARCHAR=13
    )


def test_m4_is_the_only_non_boolean_match_flag():
    assert [n for n in range(1, 10) if TRANSACTION_TYPES[f"M{n}"] != "BOOLEAN"] == [4]


def test_declared_types_reduce_numeric_bytes_by_two_thirds():
    numeric_types = [
        dtype
        for dtype in TRANSACTION_TYPES.values()
        if dtype not in ("VARCHAR", "BOOLEAN")
    ]
    assert len(numeric_types) * WIDE_BYTES == 3040
    assert sum(NARROW_BYTES.get(dtype, WIDE_BYTES) for dtype in numeric_types) == 1014


def test_declared_columns_match_source_tables(spark, data_root):
    for split, kind in [
        ("train", "transaction"),
        ("test", "transaction"),
        ("test", "identity"),
    ]:
        df = spark.read.parquet(str(data_root / "sf0.001" / f"{split}_{kind}.parquet"))
        assert df.columns == list(declared_types(split, kind))
