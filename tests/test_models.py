"""Model tests on synthetic transactions with known fraud drivers and on the provided dataset."""

import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseMatrix
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, arrow_udf, col, lit
from paykiln.models.inputs import Inputs
from paykiln.models.learning import Learner
from paykiln.models.quality import evaluate_alert_budgets
from paykiln.models.regression import fit_weights
from paykiln.models.scorecard import Scorecard, Term, hashed_bin
from paykiln.plans import modelling, streams
from paykiln.sources.tables import SourceTables
from tests.building import write_sources
from tests.comparing import (
    compute_roc_auc,
    assert_rows_equal,
    connect_duckdb,
    get_physical_plan,
    collect_rows,
)
from tests.odd_tables import EDGE_CASE_TEXTS


def generate_synthetic_sources() -> dict[str, list[dict]]:
    """Generate rows where ``C1``, email domain and device type drive fraud; ``D1`` drifts in test."""
    rng, tables = np.random.default_rng(4), {}
    for split, first_day in (("train", 1), ("test", 213)):
        transactions, identity_rows = [], []
        for key in range(-5, 1500):
            c1_value = int(rng.integers(20))
            domain = EDGE_CASE_TEXTS[rng.integers(-4, 0)]
            is_mobile = rng.random() < 0.2
            log_odds = (
                2 * np.log1p(c1_value) + 2 * (domain == "${x}") + 2 * is_mobile - 7
            )
            transactions.append(
                {
                    "TransactionID": key,
                    "isFraud": (
                        None if key % 50 == 0 else int(rng.logistic() < log_odds)
                    ),
                    "TransactionDT": (
                        int((first_day + rng.random() * 182) * 86_400)
                        if key % 97
                        else None
                    ),
                    "C1": c1_value if key % 41 else None,
                    "C2": int(rng.integers(-32_768, 32_768)),
                    "D1": int(rng.integers(100 if split == "train" else 400)),
                    "V1": 1 if split == "test" else None,
                    "P_emaildomain": (
                        "never seen" if split == "test" and key % 9 == 0 else domain
                    ),
                }
            )
            if is_mobile:
                identity_rows += [
                    {"TransactionID": key, "DeviceType": "mobile"},
                    {"TransactionID": key},
                ]
        tables[f"{split}_transaction"] = transactions + [transactions[7]] * 750
        tables[f"{split}_identity"] = identity_rows
    return tables


@pytest.fixture(scope="module")
def made_up_dir(tmp_path_factory) -> str:
    return write_sources(
        tmp_path_factory.mktemp("made-up"), **generate_synthetic_sources()
    )


def test_holdout_auc_exceeds_threshold_and_matches_reported_metric(
    spark, store, data_root
):
    scores = modelling.fraud_model_holdout(
        spark, str(data_root / "sf0.1"), store.root
    ).toPandas()
    assert scores.TransactionID.is_unique and scores.day_index.min() == 153
    assert scores.score.between(0, 1).all()
    exact_auc = compute_roc_auc(scores.isFraud, scores.score)
    assert exact_auc > 0.85
    assert store.read("quality").first().auc == pytest.approx(exact_auc)
    assert Scorecard.load(store.current()).terms


def test_backtest_does_not_leak_current_or_future_fold_labels(
    spark, store, made_up_dir, tmp_path
):
    flipped_sources = generate_synthetic_sources()
    flipped_sources["train_transaction"] = [
        (
            row | {"isFraud": 1 - row["isFraud"]}
            if row["isFraud"] is not None
            and (row["TransactionDT"] or 0) >= 123 * 86_400
            else row
        )
        for row in flipped_sources["train_transaction"]
    ]
    flipped_scores, scores = (
        modelling.fraud_model_rolling_backtest(spark, data_dir, store.root)
        .toPandas()
        .set_index("TransactionID")
        for data_dir in (
            write_sources(tmp_path / "flipped", **flipped_sources),
            made_up_dir,
        )
    )
    max_diff = (scores.score - flipped_scores.score).abs().groupby(scores.fold).max()
    assert max_diff[1] < 1e-9 and max_diff[2] < 1e-9 and max_diff[3] > 0.01
    day_ranges = scores.groupby("fold").day_index.agg(["min", "max"])
    assert day_ranges.to_numpy().tolist() == [[93, 122], [123, 152], [153, 182]]
    assert [row.auc > 0.75 for row in store.read("quality").collect()] == [True] * 3


def test_resumed_stream_scores_match_batch_scores(spark, store, made_up_dir, tmp_path):
    scores = modelling.fraud_batch_scoring(spark, made_up_dir, store.root).toPandas()
    labelled = scores.dropna()
    test_scores = scores[scores.dataset_split == "test"]
    assert len(scores) == 2 * 1505 and scores.score.between(0, 1).all()
    assert test_scores.isFraud.isna().all()
    assert compute_roc_auc(labelled.isFraud, labelled.score) > 0.8
    assert labelled.score.mean() == pytest.approx(labelled.isFraud.mean(), rel=0.05)
    assert "isFraud" not in store.read("scores").columns

    sources = generate_synthetic_sources()
    transactions = sources["test_transaction"]
    data_dir = tmp_path / "arrivals"
    write_sources(
        data_dir,
        test_transaction=transactions[700:],
        test_identity=sources["test_identity"],
    )
    streams.stream_fraud_scoring(spark, str(data_dir), store.root)
    write_sources(data_dir, test_transaction=transactions[:900])
    stream_rows = collect_rows(
        streams.stream_fraud_scoring(spark, str(data_dir), store.root)
    )

    batch_scores = dict(zip(test_scores.TransactionID, test_scores.score))
    identity_keys = {record["TransactionID"] for record in sources["test_identity"]}
    assert sorted(stream_rows) == [
        (key, key in identity_keys, score, score)
        for key, score in sorted(batch_scores.items())
    ]


def test_model_predicts_base_rate_for_single_class_labels(spark, tmp_path):
    rows = [{"TransactionID": key, "isFraud": 0} for key in range(4)]
    data_dir = write_sources(
        tmp_path, train_transaction=rows, test_transaction=rows[:1]
    )
    scores = modelling.fraud_batch_scoring(spark, data_dir).toPandas()
    assert scores.score.tolist() == pytest.approx([0.1] * 5)


def test_feature_importance_ranks_fraud_drivers_first(spark, made_up_dir):
    ranking = modelling.fraud_feature_importance(spark, made_up_dir).toPandas()
    assert sorted(ranking.importance_rank) == list(range(1, 434))
    # Only mobile transactions have an identity record, so DeviceType and has_identity are collinear.
    top_features = ranking[ranking.importance_rank <= 4]
    assert set(top_features.column_name) == {
        "C1",
        "P_emaildomain",
        "DeviceType",
        "has_identity",
    }
    assert top_features.keep.all()
    noise_features = ranking[ranking.column_name.isin(["C2", "D1", "hour_slot"])]
    assert (noise_features.log_odds_spread > 0).all() and (
        noise_features.loss_increase != 0
    ).all()


def test_feature_importance_ranks_non_monotonic_predictor_first(spark, tmp_path):
    rng = np.random.default_rng(5)
    rows = [
        {"TransactionID": key, "TransactionDT": key * 2600, "D4": days, "C1": noise}
        | {"isFraud": int(abs(days) > 80)}
        for key, (days, noise) in enumerate(rng.integers(-100, 101, (6000, 2)).tolist())
    ]
    data_dir = write_sources(tmp_path, train_transaction=rows)
    top_feature = (
        modelling.fraud_feature_importance(spark, data_dir)
        .orderBy("importance_rank")
        .first()
    )
    assert (
        top_feature.column_name == "D4"
        and top_feature.keep
        and top_feature.loss_increase > 0.1
    )


def test_feature_importance_is_null_when_not_measurable(spark, tmp_path):
    rows = [
        {"TransactionID": day, "TransactionDT": day * 86_400, "isFraud": 0}
        for day in (1, 160)
    ]
    data_dir = write_sources(tmp_path, train_transaction=rows)
    ranking_df = modelling.fraud_feature_importance(spark, data_dir)
    assert_rows_equal(ranking_df.select("loss_increase", "keep"), [(None, None)] * 433)


def test_shift_classifier_detects_drift_without_leaking_the_split(spark, made_up_dir):
    scores = modelling.split_shift_classifier(spark, made_up_dir).toPandas()
    assert len(scores) == 2 * 1505 and (scores.fold == scores.TransactionID % 3).all()
    assert 0.8 < compute_roc_auc(scores.dataset_split == "test", scores.score) < 0.95


@pytest.mark.parametrize("tables", ["given", "odd"])
def test_hour_effects_minimise_penalised_loss(spark, data_root, odd_dir, tables):
    data_dir = odd_dir if tables == "odd" else str(data_root / "sf0.01")
    odds_ratios = dict(collect_rows(modelling.adjusted_hour_effect(spark, data_dir)))
    terms = [
        "intercept",
        *(f"hour_{slot:02d}" for slot in range(24)),
        "has_identity",
        "log_amount",
    ]
    weights = np.log([odds_ratios[term] for term in terms])
    label, offset, amount, has_identity = np.array(
        connect_duckdb(data_dir)
        .sql(
            """SELECT isFraud, TransactionDT, TransactionAmt,
                      TransactionID IN (SELECT TransactionID FROM train_identity)
               FROM train_transaction
               WHERE isFraud IN (0, 1) AND TransactionDT IS NOT NULL AND TransactionAmt >= 0"""
        )
        .fetchall()
    ).T
    hour_one_hot = np.eye(24)[(offset // 3600 % 24).astype(int)]
    design = np.column_stack(
        [np.ones(len(label)), hour_one_hot, has_identity, np.log1p(amount)]
    )
    gradient = (
        design.T @ (1 / (1 + np.exp(-design @ weights)) - label) + np.r_[0, weights[1:]]
    )
    assert np.abs(gradient).max() < 1e-7


def test_hour_effects_are_empty_for_single_class_labels(spark, tmp_path):
    row = {"TransactionID": 1, "isFraud": 1, "TransactionDT": 0, "TransactionAmt": 1}
    data_dir = write_sources(tmp_path, train_transaction=[row])
    assert modelling.adjusted_hour_effect(spark, data_dir).isEmpty()


def test_alerts_stay_within_budget_without_splitting_tied_scores(spark):
    rows = [
        (0.9, 1),
        (0.9, 0),
        (0.7, 1),
        (0.5, 1),
        (0.5, 0),
        (0.5, 0),
        *[(0.1, 0)] * 3,
        (0.0, 1),
    ]
    scores_df = spark.createDataFrame(rows, "score double, isFraud short")
    assert_rows_equal(
        evaluate_alert_budgets(scores_df, [0.1, 0.2, 0.5, 1.0]),
        [
            (0.2, 0.9, 2, 1, 0.5, 0.25),
            (0.5, 0.7, 3, 2, 2 / 3, 0.5),
            (1.0, 0.0, 10, 4, 0.4, 1.0),
        ],
    )


@pytest.mark.parametrize("tasks", [1, 20])
def test_fitted_weights_match_mllib(spark, tasks):
    rng = np.random.default_rng(6)
    features = rng.normal(size=(400, 3)) * [1, 2, 0.5]
    labels = (rng.logistic(size=400) < features @ [3, 0.3, -2] - 1).astype(int)
    train_df = spark.createDataFrame(
        list(zip(labels.tolist(), features.tolist())), "label int, inputs array<double>"
    )

    def decode_batches(batches):
        for batch in batches:
            yield batch["label"].to_numpy(), np.array(batch["inputs"].to_pylist())

    intercept, weights = fit_weights(
        train_df.repartition(tasks), decode_batches, 3, (0.01, 1), 0, 0.03, 10
    )
    expected = LogisticRegression(
        regParam=0.03,
        tol=1e-12,
        lowerBoundsOnCoefficients=DenseMatrix(1, 3, [0.01] * 3),
        upperBoundsOnCoefficients=DenseMatrix(1, 3, [1.0] * 3),
    ).fit(
        train_df.select("label", array_to_vector("inputs").alias("features")).coalesce(
            1
        )
    )
    assert [intercept, *weights] == pytest.approx(
        [expected.intercept, *expected.coefficients], abs=2e-4
    )
    assert (weights[0], weights[2]) == (1, 0.01)


def test_scorecard_assigns_points_by_bin_and_category(spark, tmp_path):
    values = [(-900, "A"), (0, "rare"), (0.5, None), (1, ""), (None, "A")]
    rows = [
        {"TransactionID": key, "TransactionAmt": amount, "ProductCD": product}
        for key, (amount, product) in enumerate(values)
    ]
    data_dir = write_sources(
        tmp_path, test_transaction=rows, test_identity=[{"TransactionID": 1}]
    )
    terms = (
        Term("TransactionAmt", 9.0, -1, (1.0, 2.0, 3.0, 4.0)),
        Term("has_identity", -1.0, 0, (5.0,)),
        Term("ProductCD", 8.0, 0, (10.0, 11.0, 12.0), {"A": 7.0}),
    )
    model = Scorecard(0.0, terms)
    tables = SourceTables(spark, data_dir)
    examples_df = model.inputs.examples(
        tables.transactions("test"), tables.identity("test")
    )
    (rare_points,) = spark.range(1).select(10 + hashed_bin(lit("rare"), lit(3))).first()
    points = dict(
        examples_df.select("TransactionID", model.contributions(model.inputs)).collect()
    )
    assert points == {
        0: [1, -1, 7],
        1: [2, 5, rare_points],
        2: [3, -1, 8],
        3: [4, -1, 8],
        4: [9, -1, 7],
    }


@pytest.fixture
def cached_at_each_fit(spark, monkeypatch, tmp_path):
    """Return a helper that runs a query on a tiny dataset and lists its cached RDD IDs before each fit."""
    rows = [
        {"TransactionID": day, "TransactionDT": day * 86_400, "isFraud": 0}
        for day in (1, 160)
    ]
    data_dir = write_sources(tmp_path / "few", train_transaction=rows)
    original_fit = Learner.fit

    def get_cached_rdd_ids() -> set[int]:
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    def run_query(query) -> list[set[int]]:
        baseline_ids, snapshots = get_cached_rdd_ids(), []

        def spy_fit(*args):
            snapshots.append(get_cached_rdd_ids() - baseline_ids)
            return original_fit(*args)

        monkeypatch.setattr(Learner, "fit", spy_fit)
        query(spark, data_dir)
        return snapshots

    return run_query


def test_tuning_does_not_cache_examples(cached_at_each_fit):
    assert cached_at_each_fit(modelling.fraud_model_tuning) == [set()] * 5


def test_shift_classifier_does_not_cache_examples(cached_at_each_fit):
    assert cached_at_each_fit(modelling.split_shift_classifier) == [set()] * 3


def test_backtest_does_not_cache_examples(cached_at_each_fit):
    assert cached_at_each_fit(modelling.fraud_model_rolling_backtest) == [set()] * 3


def test_learner_limits_arrow_batch_size_and_preserves_session_config(spark, tmp_path):
    data_dir = write_sources(
        tmp_path, test_transaction=[{"TransactionID": key} for key in range(3000)]
    )
    inputs = Inputs.of(["C1"])
    original_conf = spark.conf.getAll

    @arrow_udf("int")
    def get_batch_bytes(values: pa.Array) -> pa.Array:
        return pa.array([values.nbytes] * len(values), pa.int32())

    examples_df = inputs.pack(SourceTables(spark, data_dir).transactions("test"))
    wide_array = array_repeat(col("TransactionID").cast("double"), 400)
    with Learner(inputs, examples_df, lit(0), get_batch_bytes(wide_array)) as learner:
        assert learner.rows.agg(F.max("period")).first()[0] < 3 * 2**20
    assert spark.conf.getAll == original_conf


def test_each_row_is_scored_only_by_the_model_for_its_period(spark, tmp_path):
    data_dir = write_sources(
        tmp_path, test_transaction=[{"TransactionID": key} for key in range(3)]
    )
    inputs = Inputs.of(["ProductCD"])
    key_col = col("TransactionID")
    examples_df = inputs.examples(SourceTables(spark, data_dir).transactions())
    models = {
        n: Scorecard(0.0, (Term("ProductCD", np.log(1 + 2 * n)),)) for n in range(2)
    }
    with Learner(inputs, examples_df, lit(0), key_col) as learner:
        scored_df = learner.scored(models, key_col)
        udf_nodes = re.findall("ArrowEvalPython.*", get_physical_plan(scored_df))
        assert [node.count("summed(") for node in udf_nodes] == [1, 1]
        assert_rows_equal(
            scored_df.select(key_col, F.round("score", 9)), [(0, 0.5), (1, 0.75)]
        )


@pytest.fixture
def python_steps(spark, monkeypatch):
    """Capture the functions passed to ``mapInArrow`` during a test, keyed by output columns."""
    dataframe_cls = type(spark.range(0))
    captured_funcs = {}
    original_map_in_arrow = dataframe_cls.mapInArrow

    def spy_map_in_arrow(df, function, schema):
        result_df = original_map_in_arrow(df, function, schema)
        captured_funcs[tuple(result_df.columns)] = function
        return result_df

    monkeypatch.setattr(dataframe_cls, "mapInArrow", spy_map_in_arrow)
    return captured_funcs


def test_pack_consumes_all_input_batches_before_yielding(spark, tmp_path, python_steps):
    Inputs.of(["C1"]).pack(
        SourceTables(spark, write_sources(tmp_path)).transactions("test")
    )
    (pack,) = python_steps.values()
    input_batches = (pa.record_batch({"bins": [[value]]}) for value in (0.0, 1.0, -1.0))
    output_batches = pack(input_batches)
    first_batch = next(output_batches)
    assert not list(input_batches)
    assert [batch["bins"][0].as_py() for batch in (first_batch, *output_batches)] == [
        b"\0",
        b"\2",
        b"\xfe",
    ]
    assert not list(pack(iter(())))


def test_python_workers_return_only_sums_during_fit(spark, tmp_path, python_steps):
    data_dir = write_sources(
        tmp_path, test_transaction=[{"TransactionID": key} for key in range(2)]
    )
    inputs = Inputs.of(["C1", "ProductCD"])
    examples_df = inputs.examples(SourceTables(spark, data_dir).transactions("test"))
    with Learner(inputs, examples_df, col("TransactionID"), lit(0)) as learner:
        python_steps.clear()
        learner.fit([0])
    assert list(python_steps) == [("sums",)]


def test_scorecard_distinguishes_high_cardinality_and_edge_case_categories(
    spark, tmp_path
):
    categories = list(
        dict.fromkeys([*filter(None, EDGE_CASE_TEXTS), *map(str, range(300))])
    )
    rows = [
        {"TransactionID": key, "ProductCD": category}
        for key, category in enumerate(categories)
    ]
    product_term = Term(
        "ProductCD",
        -1.0,
        0,
        (-2.0,),
        {category: key for key, category in enumerate(categories)},
    )
    model = Scorecard(0.0, (Term("C1", 0.5), product_term))
    tables = SourceTables(spark, write_sources(tmp_path, test_transaction=rows))
    examples_df = model.inputs.examples(tables.transactions("test"))
    points = dict(
        examples_df.select("TransactionID", model.contributions(model.inputs)).collect()
    )
    assert points == {key: [0.5, key] for key in range(len(categories))}
