"""Test the delivery jobs' output, idempotency and handling of out-of-order loads."""

from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit, pmod

from paykiln.cli import main
from paykiln.jobs import deliveries, profiles
from paykiln.layout import KEY
from paykiln.operators.narrowing import cast_columns
from paykiln.sources.tables import SourceTables
from tests.building import DeliveryBuilder, build_valid_export
from tests.comparing import assert_rows_equal, collect_rows
from tests.odd_tables import build_edge_case_deliveries


def test_overlapping_loads_store_each_line_exactly_once(spark, store):
    builder = build_edge_case_deliveries()
    files_df, lines_df = builder.frames(spark)
    batches = [
        lines_df.where(pmod(F.hash("line_id"), lit(3)) == batch) for batch in range(3)
    ]
    for batch in (
        *batches[:2],
        lines_df.where("line_id < 70").union(batches[2]).distinct(),
        lines_df,
    ):
        deliveries.load_lines(store, files_df, batch)

    tables = [store.read(name) for name in ("transaction", "identity", "quarantine")]
    stored_ids = sorted(
        stored_id
        for df in tables
        for (stored_id,) in collect_rows(df.select("line_id"))
    )
    assert stored_ids == [line_id for line_id, _, _ in builder.lines]
    assert store.read("ledger").agg(F.sum("line_count")).first()[0] == len(stored_ids)
    assert set(collect_rows(tables[2].select("line_id", "file_id", "line_text"))) < set(
        builder.lines
    )
    assert_rows_equal(
        tables[0].select("V1").dropna(),
        [(n,) for n in (7, 255, 255, 0, 0, 25, 3, 3, 3)],
    )
    unlabelled_df = tables[0].where("dataset_split = 'test' AND TransactionID = 3")
    assert_rows_equal(
        unlabelled_df.select("isFraud", "TransactionDT", "card2").distinct(),
        [(None, 18_403_224, 315)],
    )


def test_invalid_line_rejects_entire_identity_file(spark, store):
    builder = DeliveryBuilder()
    builder.add("train", "identity", [{KEY: 1}, {KEY: 2, "id_13": 256}, "cut"])
    builder.add("test", "identity", [{KEY: 3}])
    builder.add_raw("train_identity.csv", None, delivery=2)
    builder.add("train", "transaction", ["cut"])
    deliveries.load_identity_files(store, *builder.frames(spark))
    assert_rows_equal(store.read("identity").select("file_id", KEY), [(2, 3)])
    assert_rows_equal(
        store.read("refused_files"),
        [(1, 2, "value", "id_13", "256"), (3, None, "header", None, None)],
    )


def test_delivery_overwrites_only_its_own_rows_and_only_if_valid(spark, store):
    first_load = DeliveryBuilder()
    second_load = DeliveryBuilder()
    for delivery_id in (1, 2, 3):
        first_load.add_folder(delivery_id, **build_valid_export(10 * delivery_id))
    second_load.add_folder(2, **build_valid_export(200))
    second_load.add_folder(3, **build_valid_export(300) | {"test_transaction": []})
    second_load.add_folder(4, **build_valid_export(400) | {"train_identity": []})
    for builder in (first_load, second_load):
        deliveries.build_deliveries(store, *builder.frames(spark))

    verdicts_df = store.read("verdicts").select("delivery_id", "verdict")
    assert_rows_equal(verdicts_df, [(2, "ok"), (3, "row_count"), (4, "coverage")])
    stored_df = store.read("delivered_txn")
    assert len(stored_df.drop("delivery_id").columns) == 438
    summary_df = stored_df.groupBy("delivery_id").agg(
        F.min(KEY), count("*"), count_if("has_identity")
    )
    assert_rows_equal(summary_df, [(1, 10, 8, 2), (2, 200, 8, 2), (3, 30, 8, 2)])


def test_profile_update_does_not_double_count_lines(spark, store):
    profiles.store_base_profile(
        store, spark.createDataFrame([(5.0, None)], "C1 double, C2 double")
    )
    builder = DeliveryBuilder()
    builder.add("train", "transaction", [{"C1": "300.0"}, {"C1": "1", "C2": "word"}])
    profiles.update_profile(store, *builder.frames(spark))
    builder.add("test", "transaction", [{"C1": "2"}] * 2)
    profiles.update_profile(store, *builder.frames(spark))
    assert_rows_equal(
        profiles.type_changes(store.current()),
        [
            ("C1", 1, 3, 2.0, 300.0, "UTINYINT", "SMALLINT", True),
            ("C2", 0, 0, None, None, "ALL_NULL", "ALL_NULL", False),
        ],
    )


def test_profile_update_handles_out_of_order_batches_and_late_file_metadata(
    spark, store
):
    profiles.store_base_profile(store, spark.createDataFrame([(0.0,)], "C1 double"))
    builder = DeliveryBuilder()
    for split in ("train", "test"):
        builder.add(split, "transaction", [{"C1": value} for value in range(1, 31)])
    files_df, lines_df = builder.frames(spark)
    for batch_index in (2, 0, 1):
        batch = files_df.where("file_id = 1"), lines_df.where(
            f"line_id % 3 = {batch_index}"
        )
        profiles.update_profile(store, *batch)
    assert_rows_equal(
        profiles.type_changes(store.current()).select("new_count"), [(30,)]
    )
    for _ in range(2):
        profiles.update_profile(store, files_df, lines_df)
    assert_rows_equal(
        profiles.type_changes(store.current()).select("new_count"), [(60,)]
    )


def test_receive_ingests_all_lines_in_order(spark, settings, tmp_path):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "2k",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    # Synthetic file contents with blank, duplicate and malformed lines.
    contents = {
        (7, "train_transaction.csv"): [
            "a,b",
            "",
            "a,b",
            '"open',
            *map(str, range(3000)),
        ],
        (7, "test_identity.csv"): ["only a header"],
        (12, "train_transaction.csv"): [],
        (12, "train_identity.csv"): ["a", "caf\u00e9"],
    }
    for (delivery_id, file_name), text in contents.items():
        delivery_dir = tmp_path / "inbox" / str(delivery_id)
        delivery_dir.mkdir(parents=True, exist_ok=True)
        (delivery_dir / file_name).write_text(
            "".join(line + "\n" for line in text), encoding="utf-8"
        )
        if file_name.endswith("identity.csv"):
            assert (
                main(["receive", str(tmp_path / "inbox"), str(tmp_path / "data")]) == 0
            )

    tables = SourceTables(spark, str(tmp_path / "data"))
    lines = sorted(collect_rows(tables.delivery_lines()))
    ingested = {
        (delivery_id, file_name): [header] * (header is not None)
        + [text for _, line_file_id, text in lines if line_file_id == file_id]
        for file_id, delivery_id, file_name, _, header in collect_rows(
            tables.delivery_files()
        )
    }
    assert ingested == contents
    assert len({line_id for line_id, _, _ in lines}) == len(lines)
