"""Tests for building the warehouse from CSV files via the CLI, including validation checks."""

import json

import pytest

from paykiln.cli import main
from paykiln.layout import IDENTITY_ATTRIBUTES, declared_types
from tests.building import build_valid_export, write_export
from tests.comparing import assert_rows_equal


def test_rebuild_replaces_published_table_unless_validation_fails(
    store, tmp_path, capsys
):
    export = build_valid_export()
    assert (
        main(
            [
                "build",
                write_export(tmp_path / "first", **build_valid_export(100)),
                store.root,
            ]
        )
        == 0
    )
    assert main(["build", write_export(tmp_path / "second", **export), store.root]) == 0
    assert "8 rows, 438 columns" in capsys.readouterr().out

    export["train_identity"] *= 2
    assert main(["build", write_export(tmp_path / "third", **export), store.root]) == 1
    assert "train_rows: expected 4, actual 5" in capsys.readouterr().err

    txn_df = store.read("txn")
    assert txn_df.columns == [
        *declared_types("test", "transaction"),
        *("isFraud", "dataset_split", "has_identity"),
        *IDENTITY_ATTRIBUTES,
        *("hour_slot", "day_index"),
    ]
    columns = "dataset_split TransactionID isFraud card2 id_01 id_35 DeviceInfo hour_slot day_index"
    assert_rows_equal(
        txn_df.where("has_identity").select(columns.split()),
        [
            ("train", 0, 0, None, -5, True, None, 7, 1),
            ("test", 1, None, 315, -10, None, 'Slate 10", wide', 0, 213),
        ],
    )
    assert main(["verify", store.root, "--rows", "4", "4"]) == 0
    assert (
        main(["verify", store.root, "--rows", "4", "4", "--coverage", "0.3", "0.4"])
        == 1
    )
    assert main(["verify", store.root, "--full-export"]) == 1


def test_invalid_header_fails_build_before_writing(store, tmp_path):
    export_dir = write_export(tmp_path / "export", **build_valid_export())
    (tmp_path / "export" / "test_identity.csv").write_text("TransactionID\n1\n")
    assert main(["build", export_dir, store.root]) == 1
    assert not store.current().has("txn")


def test_missing_file_or_table_is_reported_by_name(store, tmp_path, capsys):
    assert main(["build", str(tmp_path), store.root]) == 1
    assert "train_transaction.csv is missing" in capsys.readouterr().err
    assert main(["verify", store.root, "--full-export"]) == 1
    assert "no table 'txn'" in capsys.readouterr().err


def test_cli_lists_and_runs_queries(spark, odd_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "split_label_counts: " in capsys.readouterr().out
    assert (
        main(
            ["run", "split_label_counts", odd_dir, "--result", str(tmp_path / "result")]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 3


def built_rows(spark, matched_count=5, null_label_count=0, extra_splits=()):
    rows = [
        ("train", None if i < null_label_count else 0, i < matched_count)
        for i in range(12)
    ]
    rows += [("test", None, False)] * 8 + [
        (split, None, False) for split in extra_splits
    ]
    return spark.createDataFrame(
        rows, "dataset_split string, isFraud short, has_identity boolean"
    )


def test_table_built_with_inferred_schema_is_queryable_by_name(
    spark, store, tmp_path, capsys
):
    export = build_valid_export()
    export["test_transaction"][0]["V1"] = 70_000
    export_dir = write_export(tmp_path / "export", **export)
    schema_path = str(tmp_path / "schema")
    assert main(["discover", export_dir, "transaction", schema_path]) == 0
    assert (
        main(["build", export_dir, store.root, "--transaction-schema", schema_path])
        == 0
    )
    capsys.readouterr()
    select_list = (
        "max(V1), typeof(max(V1)), typeof(max(TransactionID)), count_if(has_identity)"
    )
    assert main(["sql", store.root, f"SELECT {select_list} FROM txn"]) == 0
    assert "|70000|int|smallint|2|" in capsys.readouterr().out.replace(" ", "")
