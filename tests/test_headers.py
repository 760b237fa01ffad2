import pytest
from hypothesis import given
from hypothesis import strategies as st

from paykiln.errors import GateError
from paykiln.layout import IDENTITY_TYPES
from paykiln.operators.assemble import union_identity_splits
from paykiln.operators.headers import (
    enforce_identity_headers,
    check_identity_headers,
    repair_column_names,
    repaired_name,
    require_identity_names,
)
from tests.building import DeliveryBuilder, raw_header, build_source_table
from tests.comparing import assert_rows_equal

DECLARED_COLUMNS = list(IDENTITY_TYPES)
HYPHENATED_HEADER = raw_header("test", "identity")


def without(excluded: str) -> list[str]:
    return [name for name in DECLARED_COLUMNS if name != excluded]


def test_repair_returns_declared_names_in_order():
    assert [repaired_name(name) for name in HYPHENATED_HEADER] == DECLARED_COLUMNS


@pytest.mark.parametrize(
    "name",
    ["id-1", "id-001", "xid-01", "ID-01", "id-01 ", "id-01\n", "id-\u0660\u0661", ""],
)
def test_repair_leaves_non_matching_names_unchanged(name):
    assert repaired_name(name) == name


@given(st.from_regex(r"x?(id|ID)[-_][0-9]{1,3}", fullmatch=True) | st.text())
def test_repair_is_idempotent(name):
    assert repaired_name(repaired_name(name)) == repaired_name(name)


def test_repair_accepts_custom_pattern(spark):
    df = spark.range(1).selectExpr("id AS `a-1`", "id AS `id-01`")
    assert repair_column_names(df, "a-[0-9]").columns == ["a_1", "id-01"]


def test_validation_accepts_declared_names_in_any_order(spark):
    require_identity_names(spark, DECLARED_COLUMNS[::-1], "file")


@pytest.mark.parametrize(
    ("names", "message"),
    [
        (HYPHENATED_HEADER, "'id-01' still has its hyphen"),
        (without("id_20"), "37 numbered columns, not 38"),
        ([], "0 numbered columns"),
        (without("TransactionID"), "'TransactionID' is missing"),
        (without("DeviceType"), "'DeviceType' is missing"),
        (without("DeviceInfo"), "'DeviceInfo' is missing"),
        ([*without("id_20"), "id_39"], "'id_39' is undeclared"),
        ([*without("id_20"), "id_07"], "'id_07' is undeclared or repeated"),
    ],
)
def test_validation_reports_first_violated_rule(spark, names, message):
    with pytest.raises(GateError, match=message):
        require_identity_names(spark, names, "file")


def test_enforce_identity_headers_raises_only_on_failed_checks(spark):
    builder = DeliveryBuilder()
    builder.add("test", "identity")
    verdicts_df = check_identity_headers(builder.frames(spark)[0])
    enforce_identity_headers(verdicts_df.where("stage = 'repaired'"))
    with pytest.raises(GateError, match="hyphen"):
        enforce_identity_headers(verdicts_df)


def test_union_aligns_hyphenated_and_reordered_columns(spark):
    df = spark.createDataFrame(
        build_source_table("test", "identity", [{"TransactionID": 1, "id_02": 5}])
    )
    hyphenated_df = df.toDF(*HYPHENATED_HEADER).select(HYPHENATED_HEADER[::-1])
    union_df = union_identity_splits({"train": df, "test": hyphenated_df})
    assert union_df.columns == [*DECLARED_COLUMNS, "dataset_split"]
    assert_rows_equal(
        union_df.select("dataset_split", "id_02"), [("train", 5.0), ("test", 5.0)]
    )
    with pytest.raises(GateError, match="split test"):
        union_identity_splits({"train": df, "test": hyphenated_df.drop("id-38")})
