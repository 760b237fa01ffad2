"""Skew-resistant joins and deduplication."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from paykiln.functions.evaluation import with_pushdown_barrier
from paykiln.functions.sql_text import quoted
from paykiln.operators.constants import create_literal_df
from paykiln.operators.key_ranges import KeyRanges
from paykiln.operators.packing import ColumnPacker
from paykiln.session import get_shuffle_partitions

# A key with more rows than this on either side of a join is split into salt buckets ("lanes").
ROWS_PER_LANE = 20_000
MAX_LANES = 50_000

# Maximum number of keys to salt. Any other key has under 0.1% of the rows and is joined unsalted.
MAX_SPREAD_KEYS = 1_000


def hash_salt(rows: DataFrame, spread_by: Column | str) -> Column:
    """Return a salt: the hash of ``spread_by`` modulo the number of shuffle partitions."""
    return pmod(xxhash64(spread_by), lit(get_shuffle_partitions(rows.sparkSession)))


def salted_lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: Column | str,
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key, salting the keys to avoid skew.

    The salt is derived from ``spread_by``, which should vary within a key. Each lookup row is
    replicated only for the salt values in use, so no size estimate or threshold is needed.
    ``rows`` is read twice, the first time for its keys only.
    """
    salted_rows = rows.withColumn("_lane", hash_salt(rows, spread_by))
    salted_lookup = (
        salted_rows.select(*keys, "_lane").distinct().join(lookup, list(keys))
    )
    return salted_rows.join(salted_lookup, [*keys, "_lane"], how).drop("_lane")


def deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Keep the first row per key by ``order_by``, or an arbitrary row if no ordering is given.

    Spark applies the limit in each input task before the shuffle, so a hot key's duplicates do not
    skew one partition. Unlike ``dropDuplicates``, this needs no per-column aggregate.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*(order_by or keys))
    )
    return (
        rows.select("*", row_number.alias("_place")).where("_place = 1").drop("_place")
    )


def deduplicate_with_counts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by key and add a ``copies`` count. Rows that share a key must be identical."""
    values = [any_value(name).alias(name) for name in rows.columns if name not in keys]
    return rows.groupBy(*keys).agg(count("*").alias("copies"), *values)


def filter_to_key_range(rows: DataFrame, probe: DataFrame, key: str) -> DataFrame:
    """Filter ``rows`` to the key range of ``probe`` with a predicate pushed down to the file scan.

    Keys increase over time, so a small batch reads only a few row groups of a large table.
    """
    min_key, max_key = probe.agg(F.min(key), F.max(key)).first()
    return rows.where(col(key).between(lit(min_key), lit(max_key)))


@dataclass(frozen=True)
class JoinPlan:
    """Result of profiling join keys: salt counts for hot keys and optional partition ranges."""

    lanes: DataFrame | None
    ranges: KeyRanges | None = None


def count_rows_per_key(
    facts: DataFrame, side: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count each key's rows in both inputs, as ``fact_rows`` and ``side_rows``."""
    is_fact = col("_is_fact")
    return (
        facts.select(*keys, lit(True).alias("_is_fact"))
        .union(side.select(*keys, lit(False)))
        .groupBy(*keys)
        .agg(
            count_if(is_fact).alias("fact_rows"), count_if(~is_fact).alias("side_rows")
        )
    )


def compute_hot_key_salt_counts(
    counts: DataFrame, keys: Sequence[str], rows_per_lane: int = ROWS_PER_LANE
) -> DataFrame | None:
    """Return each hot key's salt bucket count for both join inputs, or None if no key is hot."""

    def compute_salt_count(side: str) -> Column:
        salt_count = floor(col(f"{side}_rows") / rows_per_lane) + 1
        return least(salt_count, lit(MAX_LANES)).alias(f"_{side}_lanes")

    hot_keys_df = (
        counts.select(*keys, compute_salt_count("fact"), compute_salt_count("side"))
        .where("_fact_lanes > 1 OR _side_lanes > 1")
        .orderBy(desc(col("_fact_lanes") + col("_side_lanes")))
    )
    top_keys = hot_keys_df.take(MAX_SPREAD_KEYS)
    return (
        create_literal_df(counts.sparkSession, top_keys, hot_keys_df.schema.toDDL())
        if top_keys
        else None
    )


def left_enrich(
    facts: DataFrame,
    side: DataFrame,
    keys: Sequence[str],
    flag: str,
    rows_per_lane: int = ROWS_PER_LANE,
    plan: JoinPlan | None = None,
) -> DataFrame:
    """Left-join ``side`` to ``facts``, preserving duplicate rows.

    The result has the columns of ``facts``, then ``flag``, then the non-key columns of ``side``.
    ``flag`` is true when a side row matched, even if all its non-key columns are null.

    Hot keys are detected in one pass over the keys and then salted. Adaptive query execution is not
    enough here: it cannot split the right side of a left outer join, and it detects skew by
    compressed size, which underestimates heavily duplicated rows.

    Pass a precomputed ``plan`` to skip that pass. If the plan has ranges, the result is
    range-partitioned and sorted by key with no shuffle beyond the join's own. Such a result is
    meant to be written in full, so the non-key columns of both inputs are packed for the shuffle.
    """
    plan = plan or JoinPlan(
        compute_hot_key_salt_counts(
            count_rows_per_key(facts, side, keys), keys, rows_per_lane
        )
    )
    fact_columns = facts.columns
    side_columns = [name for name in side.columns if name not in keys]
    fact_packer = side_packer = ColumnPacker((), "_nothing")
    if plan.ranges is not None:
        facts, fact_packer = _pack_non_key_columns(facts, keys, "_fact_values")
        side, side_packer = _pack_non_key_columns(side, keys, "_side_values")
    flagged_side = side.select("*", lit(True).alias("_matched"))
    if plan.lanes is None:
        joined = _left_join(facts, flagged_side, list(keys), plan.ranges)
    else:
        joined = _salted_left_join(facts, flagged_side, list(keys), plan)
    return joined.selectExpr(
        *fact_packer.unpacked(fact_columns),
        f"_matched IS NOT NULL AS {quoted(flag)}",
        *side_packer.unpacked(side_columns),
    )


def _pack_non_key_columns(
    rows: DataFrame, keys: Sequence[str], prefix: str
) -> tuple[DataFrame, ColumnPacker]:
    packer = ColumnPacker(
        ((name, dtype) for name, dtype in rows.dtypes if name not in keys), prefix
    )
    return rows.selectExpr(*map(quoted, keys), *packer.packed()), packer


def _left_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    ranges: KeyRanges | None,
    salt_columns: Sequence[str] = (),
) -> DataFrame:
    """Left-join on the keys and salt columns, co-partitioning by ``ranges`` if given.

    Rows whose salts are all 0 stay in their key's range partition. The remaining salt buckets of
    hot keys are hashed into an equal number of overflow partitions, placed after the ranges.
    """
    if ranges is None:
        return left.join(right, [*keys, *salt_columns], "left")
    num_partitions, partition_id = len(ranges), ranges.number()
    if salt_columns:
        overflow_id = num_partitions + pmod(
            F.hash(partition_id, *salt_columns), lit(num_partitions)
        )
        partition_id = when(greatest(*salt_columns) > 0, overflow_id).otherwise(
            partition_id
        )
        num_partitions *= 2
    # Without the barrier, Spark may infer a filter from partition_id that uses the other side's key.
    left, right = (
        rows.withColumn("_range", with_pushdown_barrier(partition_id)).repartitionById(
            num_partitions, "_range"
        )
        for rows in (left, right)
    )
    join_keys = ["_range", *keys, *salt_columns]
    return left.join(right, join_keys, "left").sortWithinPartitions(*join_keys)


def _salted_left_join(
    facts: DataFrame, side: DataFrame, keys: list[str], plan: JoinPlan
) -> DataFrame:
    """Left-join after salting each row and replicating it for every salt of the other input.

    Each matching pair of rows is joined exactly once. The salt comes from the partition ID rather
    than a random value or row order, so it is deterministic across task retries.
    """

    def add_salt(rows: DataFrame, this_side: str, other_side: str) -> DataFrame:
        salt_count, other_salt_count = (
            coalesce(f"_{name}_lanes", lit(1)) for name in (this_side, other_side)
        )
        # Wrap wide rows in a struct so they are copied between operators as a single block.
        return (
            rows.select(*keys, struct("*").alias(f"_{this_side}"))
            .withColumn("_partition", spark_partition_id())
            .join(broadcast(plan.lanes), keys, "left")
            .select(
                "*",
                (col("_partition") % salt_count).alias(f"_{this_side}_lane"),
                explode(sequence(lit(0), other_salt_count - 1)).alias(
                    f"_{other_side}_lane"
                ),
            )
        )

    right = add_salt(side, "side", "fact").drop(
        "_partition", "_fact_lanes", "_side_lanes"
    )
    left = add_salt(facts, "fact", "side")
    joined = _left_join(left, right, keys, plan.ranges, ["_fact_lane", "_side_lane"])
    # A key with multiple side buckets has matches, so an empty bucket must not add an unmatched row.
    return joined.where("_side IS NOT NULL OR coalesce(_side_lanes, 1) = 1").selectExpr(
        "_fact.*",
        *(f"_side.{quoted(name)}" for name in side.columns if name not in keys),
    )
