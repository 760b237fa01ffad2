"""Key ranges for co-partitioning multiple tables."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    from_json,
    get,
    lit,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructType


@dataclass(frozen=True)
class KeyRanges:
    """Sorted lower bounds of every range but the first: one row per partition, as in Spark.

    Spark's built-in range partitioning samples its input, which would scan a wide table twice, and
    its boundaries cannot be reused for the other side of a join.
    """

    key_type: StructType
    borders: tuple[dict, ...]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], num_ranges: int) -> "KeyRanges":
        """Compute up to ``num_ranges`` ranges of similar row count. ``df`` should be narrow."""
        df = df.select(*keys)
        if num_ranges == 1:
            return cls(df.schema.toNullable(), ())
        partitioned = df.repartitionByRange(num_ranges, *keys).withColumn(
            "range", spark_partition_id()
        )
        lower_bounds = sorted(
            partitioned.groupBy("range").agg(F.min(struct(*keys))).collect()
        )
        return cls(
            df.schema.toNullable(),
            tuple(bound.asDict() for _, bound in lower_bounds[1:]),
        )

    def __len__(self) -> int:
        return len(self.borders) + 1

    def number(self) -> Column:
        """Return the zero-based range index of a row's key, using binary search over the bounds."""
        bounds = from_json(lit(json.dumps(self.borders)), ArrayType(self.key_type))
        key = struct(
            *(col(field.name).try_cast(field.dataType) for field in self.key_type)
        )
        strides = [2**power for power in range(len(self).bit_length())][::-1]

        def advance(index: Column, stride: Column) -> Column:
            can_advance = get(bounds, index + stride - 1) <= key.cast(self.key_type)
            return when(can_advance, index + stride).otherwise(index)

        return aggregate(lit(strides), lit(0), advance)
