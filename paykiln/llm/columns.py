"""Column, Arrow UDF and broadcast helpers shared by the text operators."""

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from uuid import uuid4

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from paykiln.session import apply_defaults

# Spark sends Python batches of up to 64 MB and keeps several off-heap copies of each one.
# The operators work on much smaller batches anyway.
TEXT_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def apply_text_defaults(spark: SparkSession) -> None:
    """Lower the Arrow batch size unless already set, saving executors on the order of 100 MB."""
    apply_defaults(spark, TEXT_SETTINGS)


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing any with the same names."""
    temp_name = temp_column_name()
    struct_df = df.withColumn(temp_name, struct_column)
    field_names = struct_df.schema[temp_name].dataType.names
    return struct_df.withColumns(
        {name: col(temp_name)[name] for name in field_names}
    ).drop(temp_name)


def map_column(
    column: Column,
    function: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    result_type: str,
) -> Column:
    """Apply a function to a column as an iterator Arrow UDF. It may rebatch the stream freely."""
    return arrow_udf(function, result_type)(column)


@dataclass(frozen=True)
class _CloudpickleWrapper:
    value: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_with_class(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a library object with its class definition, which executors may not have."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))
