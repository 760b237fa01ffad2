"""Spark session settings tuned for wide tables, and helpers for running jobs."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# A batch of 4,096 rows by 400 columns exceeds the CPU caches during columnar-to-row conversion.
WIDE_SCAN_SETTINGS = {"spark.sql.parquet.columnarReaderBatchSize": "512"}

DEFAULT_SETTINGS = {
    **WIDE_SCAN_SETTINGS,
    # Lets union branches with identical generated code share one compiled class.
    "spark.sql.codegen.useIdInClassName": "false",
    # The JVM does not JIT-compile larger methods, so skip whole-stage codegen for those stages.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # These sparse tables expand 10x or more when read. Estimating from their size on disk would
    # broadcast tables that are far too large.
    "spark.sql.sources.fileCompressionFactor": "10",
    # Splitting a skewed join partition is worth the extra shuffle it can cause downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Without this, AQE cannot coalesce or split partitions in the last stage of a cached plan.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

MAX_CONCURRENT_JOBS = 4

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_or_create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("paykiln").config(
        map={
            "spark.ui.enabled": "false",
            # Recording a Python call site per expression is costly for wide projections.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # Wide projections take seconds to compile, so keep them in the codegen cache.
            "spark.sql.codegen.cache.maxEntries": "1000",
            **(settings or {}),
        }
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_defaults(spark)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def apply_defaults(
    spark: SparkSession, settings: Mapping[str, str] = DEFAULT_SETTINGS
) -> list[str]:
    """Apply the settings not already set on the session, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Like :func:`apply_defaults`, but only for the duration of a ``with`` block."""
    applied_keys = apply_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Lineage is kept, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores, ahead of expensive per-row work.

    Inputs that already have enough partitions are returned unchanged, without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.select().rdd.getNumPartitions() < parallelism
        else df
    )


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently, inheriting the caller's job group and tags."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
