"""Shared scratch storage for intermediate tables that must survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from paykiln.session import is_local
from paykiln.storage.folders import Folder, OwnFolder

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="paykiln-"))
    return sc.getCheckpointDir()


def _get_app_scratch_dir(spark: SparkSession) -> str:
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/paykiln-{spark.sparkContext.applicationId}"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new path in this application's part of the folder named by ``spark.checkpoint.dir``."""
    return f"{_get_app_scratch_dir(spark)}/{purpose}-{uuid4().hex}"


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to scratch storage and read it back.

    This truncates the lineage, freezes any partition-dependent values, and gives the planner
    accurate size statistics for downstream joins.
    """
    return _write_and_read_back(df, new_scratch_path(df.sparkSession, purpose))


def materialize_bucketed(
    df: DataFrame, purpose: str, key: str, num_buckets: int
) -> DataFrame:
    """Like :func:`materialize`, but bucketed so that joins on ``key`` do not shuffle this side.

    Prepare the other side with ``repartition(num_buckets, key)``. Each task writes one file per
    bucket it has rows for, so this works best for a small number of large rows. Spark only reads
    bucketing metadata from the catalog, so the table is registered there until it is resolved.
    """
    spark = df.sparkSession
    temp_table = f"paykiln_{uuid4().hex}"
    df.write.bucketBy(num_buckets, key).saveAsTable(
        temp_table, format="parquet", path=new_scratch_path(spark, purpose)
    )
    try:
        return spark.table(temp_table)
    finally:
        spark.sql(f"DROP TABLE {temp_table}")


@contextmanager
def passing_states(purpose: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a :func:`materialize`-like function for loop state, with at most two states on disk.

    Each state is deleted once the next is written, and the last when the ``with`` block exits.
    """
    state_folders: list[OwnFolder] = []

    def materialize_state(df: DataFrame) -> DataFrame:
        spark = df.sparkSession
        state_folders.append(
            Folder(spark, _get_app_scratch_dir(spark)).new_subfolder(f"{purpose}-")
        )
        state_df = _write_and_read_back(df, state_folders[-1].path)
        while len(state_folders) > 1:
            state_folders.pop(0).remove()
        return state_df

    try:
        yield materialize_state
    finally:
        for folder in state_folders:
            folder.remove()
