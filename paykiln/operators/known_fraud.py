"""Point-in-time fraud rate features, computed as of each payment to avoid label leakage."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, posexplode, when

from paykiln.functions.measures import fraud_rate, label_count_aggregates
from paykiln.functions.relative_time import day_index
from paykiln.layout import CARD, KEY, LABEL, PAYMENT_KEY, REGION
from paykiln.operators.joins import salted_lookup_join
from paykiln.storage.scratch import materialize

# Matches the gap between the labelled train split and the test split.
LABEL_DELAY_DAYS = 31

ENTITY_COLUMNS = {"card": CARD, "region": REGION, "domain": "P_emaildomain"}


def compute_known_fraud_rates(
    transactions: DataFrame,
    entities: Mapping[str, str] = ENTITY_COLUMNS,
    delay_days: int = LABEL_DELAY_DAYS,
) -> DataFrame:
    """Compute ``<entity>_known`` and ``<entity>_rate`` for each distinct payment.

    These are the count and fraud rate of labelled payments with the same entity value made at least
    ``delay_days`` days earlier. Both are null if the entity value or the time offset is null.

    Labels are pre-aggregated by value and day before the running sum, so even the busiest card's
    window partition has only one row per day.
    """
    if delay_days < 1:
        raise ValueError("without a delay, a payment would see its own label")
    day = day_index().cast("int").alias("day")
    payments = transactions.select(
        *PAYMENT_KEY, LABEL, day, *entities.values()
    ).distinct()
    entity_values = array(*(col(name).cast("string") for name in entities.values()))
    unpivoted = materialize(payments, "payments").select(
        *PAYMENT_KEY, LABEL, "day", posexplode(entity_values).alias("trait", "value")
    )

    join_keys = ["trait", "value", "day"]
    spine = unpivoted.select(*join_keys, lit(None).alias(LABEL))
    delayed_labels = unpivoted.where(col(LABEL).isNotNull()).withColumn(
        "day", col("day") + delay_days
    )
    cumulative_window = Window.partitionBy("trait", "value").orderBy("day")
    cumulative_counts = (
        spine.union(delayed_labels.select(spine.columns))
        .dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(*label_count_aggregates())
        .withColumns(
            {
                name: F.sum(name).over(cumulative_window)
                for name in ("labelled_rows", "fraud_rows")
            }
        )
    )
    metrics = {"known": col("labelled_rows"), "rate": fraud_rate()}
    return (
        salted_lookup_join(
            unpivoted, cumulative_counts, join_keys, "left", spread_by=KEY
        )
        .groupBy(*PAYMENT_KEY)
        .agg(
            *(
                F.max(when(col("trait") == index, metric)).alias(f"{entity}_{suffix}")
                for index, entity in enumerate(entities)
                for suffix, metric in metrics.items()
            )
        )
    )
