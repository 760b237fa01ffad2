"""Streaming metrics and data quality monitors for split-tagged transactions.

The aggregates grow with the number of hours, days or columns rather than the number of input rows,
so each batch overwrites them in full.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.streaming import StreamingQuery

from paykiln.functions.logical_types import ALL_NULL
from paykiln.functions.measures import strictly_within, sums
from paykiln.functions.relative_time import day_index
from paykiln.layout import (
    COVERAGE_BOUNDS,
    KEY,
    LABEL,
    MATCHED,
    PAYMENT_KEY,
    SPLIT,
    TRAIN,
    TRANSACTION,
)
from paykiln.operators.cells import unpivot_numeric
from paykiln.operators.joins import deduplicate_with_counts, filter_to_key_range
from paykiln.operators.narrowing import narrowest_type
from paykiln.operators.profile import profile_aggregates
from paykiln.operators.timeline import hourly_figures
from paykiln.storage.scratch import passing_states
from paykiln.storage.store import Draft, Store
from paykiln.streaming.publishing import UNTIL_CAUGHT_UP, Trigger, publish_batches

HOURLY_METRICS_TABLE = "hourly_figures"
PROFILE_TABLE = "profile"
TYPE_CHANGES_TABLE = "type_changes"
DAILY_GATES_TABLE = "daily_gates"


def start_hourly_metrics(
    store: Store, transactions_df: DataFrame, trigger: Trigger = UNTIL_CAUGHT_UP
) -> StreamingQuery:
    """Maintain hourly volume, fraud and amount metrics in ``hourly_figures``."""
    return publish_batches(
        hourly_figures(transactions_df),
        store,
        lambda draft, metrics_df: draft.replace(HOURLY_METRICS_TABLE, metrics_df),
        trigger,
        output_mode="complete",
    )


def start_type_monitor(
    store: Store, transactions_df: DataFrame, trigger: Trigger = UNTIL_CAUGHT_UP
) -> StreamingQuery:
    """Track each numeric column's value range and narrowest type in ``profile``.

    A row is appended to ``type_changes`` whenever a batch widens a column's type.
    """
    unpivoted = unpivot_numeric({TRANSACTION: transactions_df})

    def apply_batch(draft: Draft, batch_df: DataFrame) -> None:
        if draft.has(PROFILE_TABLE):
            old_type = col("chosen_type").alias("old_type")
            old_types_df = draft.read(PROFILE_TABLE).select("column_name", old_type)
        else:
            old_types_df = unpivoted.columns.select(
                "column_name", lit(ALL_NULL).alias("old_type")
            )
        # Materialize first: a join may skip batch partitions, which would not commit their state.
        with passing_states("profile") as materialize_state:
            profile_df = unpivoted.named(materialize_state(batch_df)).select(
                "column_name",
                coalesce("value_count", lit(0)).alias("value_count"),
                "min_value",
                "max_value",
                narrowest_type().alias("chosen_type"),
            )
            stored_df = draft.replace(PROFILE_TABLE, profile_df)
        widened_df = stored_df.join(old_types_df, "column_name").where(
            "chosen_type != old_type"
        )
        batch_id = lit(draft.manifest.last_batch).cast("bigint").alias("batch_id")
        new_type = col("chosen_type").alias("new_type")
        draft.append(
            TYPE_CHANGES_TABLE,
            widened_df.select(batch_id, "column_name", "old_type", new_type),
        )

    column_stats_df = unpivoted.rows.groupBy("column_id").agg(*profile_aggregates())
    return publish_batches(
        column_stats_df, store, apply_batch, trigger, output_mode="complete"
    )


def start_daily_quality_gates(
    store: Store,
    transactions_df: DataFrame,
    identity_df: DataFrame,
    coverage_bounds: tuple[float, float] = COVERAGE_BOUNDS,
    trigger: Trigger = UNTIL_CAUGHT_UP,
) -> StreamingQuery:
    """Maintain daily label and identity coverage check results in ``daily_gates``.

    ``identity_df`` is static. Failed checks are recorded in the table and never stop the stream.
    """
    day_keys = (SPLIT, "day_index")
    count_columns = ("row_count", "labelled_rows", "matched_rows")

    def apply_batch(draft: Draft, batch_df: DataFrame) -> None:
        identity_keys_df = (
            filter_to_key_range(identity_df, batch_df, KEY)
            .select(*PAYMENT_KEY)
            .distinct()
        )
        row_count = col("copies")
        counts_df = (
            deduplicate_with_counts(batch_df, PAYMENT_KEY)
            .join(
                identity_keys_df.withColumn(MATCHED, lit(True)),
                list(PAYMENT_KEY),
                "left",
            )
            .select(
                *day_keys,
                row_count.alias("row_count"),
                when(col(LABEL).isNotNull(), row_count)
                .otherwise(0)
                .alias("labelled_rows"),
                when(col(MATCHED), row_count).otherwise(0).alias("matched_rows"),
            )
        )
        if draft.has(DAILY_GATES_TABLE):
            counts_df = counts_df.union(
                draft.read(DAILY_GATES_TABLE).select(*day_keys, *count_columns)
            )
        coverage = col("matched_rows") / col("row_count")
        expected_label_count = when(col(SPLIT) == TRAIN, col("row_count")).otherwise(0)
        check_columns = {
            "coverage": coverage,
            "coverage_ok": strictly_within(coverage, coverage_bounds),
            "labels_ok": col("labelled_rows") == expected_label_count,
        }
        draft.replace(
            DAILY_GATES_TABLE,
            counts_df.groupBy(*day_keys)
            .agg(*sums(*count_columns))
            .withColumns(check_columns),
        )

    stream_df = transactions_df.select(
        *PAYMENT_KEY, day_index().alias("day_index"), LABEL
    )
    return publish_batches(stream_df, store, apply_batch, trigger)
