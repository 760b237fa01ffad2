"""Missing-value profiling: shared null patterns and changes in null rate over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    coalesce,
    col,
    count,
    count_if,
    explode,
    getbit,
    lag,
    lit,
    min_by,
    sequence,
)

from paykiln.functions.relative_time import week_index
from paykiln.functions.sql_text import quoted
from paykiln.layout import KIND, OFFSET, TRANSACTION
from paykiln.operators.cells import Tables, unpivot_presence
from paykiln.operators.constants import create_literal_df
from paykiln.operators.joins import deduplicate_by_key
from paykiln.operators.stacking import union_all

_WORD_BITS = 32


def group_columns_by_null_pattern(tables: Tables) -> DataFrame:
    """Group each table's columns that are null in exactly the same rows.

    A group is named after its first column. The grouping is exact but avoids pairwise comparisons:
    each row is encoded as a null bitmask, and a column's signature is the bitwise AND of the masks
    of the rows where it is null. This is the set of columns that are null whenever it is, including
    itself, so two columns share a signature if and only if they are null in the same rows.
    """
    signatures = union_all(
        _compute_null_signatures(name, df) for name, df in tables.items()
    )
    signature_window = Window.partitionBy(KIND, "signature")
    return signatures.select(
        KIND,
        "column_name",
        min_by("column_name", "place").over(signature_window).alias("group_name"),
        count("*").over(signature_window).cast("int").alias("group_size"),
        coalesce("null_count", lit(0)).alias("null_count"),
    )


def _compute_null_signatures(table_name: str, df: DataFrame) -> DataFrame:
    names = df.columns
    mask_words = {
        f"word_{start}": " + ".join(
            f"IF({quoted(name)} IS NULL, {1 << bit}L, 0L)"
            for bit, name in enumerate(names[start : start + _WORD_BITS])
        )
        for start in range(0, len(names), _WORD_BITS)
    }
    position = col("place")
    is_null = (
        getbit(col("mask")[(position / _WORD_BITS).cast("int")], position % _WORD_BITS)
        == 1
    )
    signatures = (
        df.selectExpr(*(f"{expr} AS {word}" for word, expr in mask_words.items()))
        .groupBy(*mask_words)
        .count()
        .withColumn("mask", array(*mask_words))
        .withColumn("place", explode(sequence(lit(0), lit(len(names) - 1))))
        .where(is_null)
        .groupBy("place")
        .agg(
            array(*map(bit_and, mask_words)).alias("signature"),
            F.sum("count").alias("null_count"),
        )
    )
    columns_df = create_literal_df(
        df.sparkSession,
        [(table_name, name, index) for index, name in enumerate(names)],
        f"{KIND} string, column_name string, place int",
    )
    return columns_df.join(signatures, "place", "left")


def find_largest_null_shifts(transactions: DataFrame) -> DataFrame:
    """Find the week with each column's largest null rate change, a sign of an upstream change.

    Each week is compared with the previous non-empty week. Ties resolve to the earliest week.
    """
    with_week = transactions.where(col(OFFSET).isNotNull()).withColumn(
        "week_index", week_index()
    )
    presence = unpivot_presence({TRANSACTION: with_week}, carry=["week_index"])
    week_window = Window.partitionBy("column_id").orderBy("week_index")
    null_rates = (
        presence.rows.groupBy("column_id", "week_index")
        .agg((count_if(~col("value")) / count("*")).alias("null_share"))
        .withColumn("previous_share", lag("null_share").over(week_window))
        .dropna()
    )
    abs_change = F.abs(col("null_share") - col("previous_share"))
    largest_shifts = deduplicate_by_key(
        null_rates, ["column_id"], abs_change.desc(), "week_index"
    )
    return presence.named(largest_shifts, "inner").select(
        "column_name", "week_index", "previous_share", "null_share"
    )
