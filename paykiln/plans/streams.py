"""Streaming jobs that process all available input in a data directory and then stop.

Each job returns its stored result. Rerunning with the same ``output`` resumes from the
checkpoint and reads only the files added to the source tables since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from paykiln.jobs.deliveries import LEDGER_TABLE
from paykiln.layout import (
    AMOUNT,
    CARD,
    DEVICE_CLASS,
    DEVICE_MODEL,
    KEY,
    LABEL,
    MATCHED,
    OFFSET,
    PAYMENT_KEY,
    TEST,
    TRAIN,
)
from paykiln.models.fraud import train_model
from paykiln.models.scorecard import MODEL, Scorecard
from paykiln.sources.tables import SourceStreams, SourceTables
from paykiln.storage.store import open_store
from paykiln.streaming import bursts, identity_join, ingest, monitors, scoring


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate and ingest a stream of CSV lines, and return the per-file ledger."""
    store = open_store(spark, output, "line-stream")
    files = SourceTables(spark, data_dir).delivery_files()
    lines = SourceStreams(spark, data_dir).delivery_lines()
    ingest.start_line_ingest(store, files, lines).awaitTermination()
    return store.read(LEDGER_TABLE)


def stream_repeat_filter(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate and store incoming transactions, regardless of how late duplicates arrive."""
    store = open_store(spark, output, "payment-stream")
    transactions = SourceStreams(spark, data_dir).transactions()
    ingest.start_deduplication(store, transactions).awaitTermination()
    return store.read(ingest.PAYMENTS_TABLE).select(
        *PAYMENT_KEY, OFFSET, AMOUNT, CARD, LABEL
    )


def stream_identity_join(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the transaction and identity streams, allowing either side to arrive first."""
    store = open_store(spark, output, "identity-stream")
    streams = SourceStreams(spark, data_dir)
    transactions = streams.transactions().select(*PAYMENT_KEY, OFFSET, AMOUNT)
    identity = streams.identity().select(
        *PAYMENT_KEY, DEVICE_CLASS, DEVICE_MODEL, "id_31"
    )
    identity_join.start_identity_join(store, transactions, identity).awaitTermination()
    return store.read(identity_join.JOINED_TABLE)


def stream_hourly_fraud_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update hourly volume, amount and fraud metrics, including late data."""
    store = open_store(spark, output, "hourly-stream")
    transactions = SourceStreams(spark, data_dir).transactions()
    monitors.start_hourly_metrics(store, transactions).awaitTermination()
    return store.read(monitors.HOURLY_METRICS_TABLE)


def stream_type_widening(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each numeric column's range and narrowest type as transactions arrive."""
    store = open_store(spark, output, "type-stream")
    transactions = SourceStreams(spark, data_dir).transactions()
    monitors.start_type_monitor(store, transactions).awaitTermination()
    return store.read(monitors.PROFILE_TABLE)


def stream_daily_gates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the label and coverage quality gates per day to detect a broken feed early."""
    store = open_store(spark, output, "gate-stream")
    transactions = SourceStreams(spark, data_dir).transactions()
    identity = SourceTables(spark, data_dir).identity()
    monitors.start_daily_quality_gates(store, transactions, identity).awaitTermination()
    return store.read(monitors.DAILY_GATES_TABLE)


def stream_card_bursts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect bursts of closely spaced payments per card code as transactions arrive."""
    store = open_store(spark, output, "burst-stream")
    transactions = SourceStreams(spark, data_dir).transactions()
    bursts.start_burst_detection(store, transactions).awaitTermination()
    return bursts.get_current_bursts(store.current())


def stream_fraud_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the test transaction stream and join the same model's batch scores for comparison.

    Uses the stored model, first training one on the train split if none exists.
    """
    tables = SourceTables(spark, data_dir)
    store = open_store(spark, output, "score-stream")
    if not store.current().has(MODEL):
        train_model(store, tables.transactions(TRAIN), tables.identity(TRAIN))
    model = Scorecard.load(store.current())
    identity = tables.identity(TEST)
    transaction_stream = SourceStreams(spark, data_dir).transactions(TEST)
    scoring.start_scoring(store, model, transaction_stream, identity).awaitTermination()

    batch_examples = model.inputs.examples(tables.transactions(TEST), identity)
    batch_scores = batch_examples.select(
        KEY, model.probability(model.inputs).alias("batch_score")
    )
    stream_scores = store.read(scoring.STREAM_SCORES).select(KEY, MATCHED, "score")
    return stream_scores.join(batch_scores, KEY, "left")
