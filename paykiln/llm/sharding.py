"""Bin-pack documents into shards by size (best-fit decreasing), co-locating duplicate texts.

A *group* is all rows with the same text. Groups with the same size and row count are of the same
*kind* and are interchangeable, so packing is planned from the count of each kind. Kinds have low
cardinality: one per text length, plus those of duplicated texts. Producing n kinds takes roughly
n * n / log n bytes of text. Spark ranks the groups within each kind and joins them to the plan.
"""

from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    crc32,
    explode,
    expr,
    octet_length,
    row_number,
    sha2,
    struct,
    unhex,
)

from paykiln.llm.bin_packing import best_fit_decreasing, smallest_capacity
from paykiln.llm.columns import sanitized_text
from paykiln.operators.joins import hash_salt, salted_lookup_join
from paykiln.storage.scratch import materialize

# Groups are joined to the plan in pages of this size, which also reduces skew from frequent kinds.
GROUPS_PER_PAGE = 4096

_KIND = ["size", "copies"]
_PLAN = pa.schema(
    [(name, pa.int64()) for name in (*_KIND, "first", "last", "shard", "first_slot")]
)


def _with_row_number(
    rows: DataFrame, keys: Sequence[str], order_col: str, output_col: str
) -> DataFrame:
    """Number each key's rows from 0, by salt bucket, so that no task holds all rows of a key."""
    salted = rows.withColumn("lane", hash_salt(rows, order_col))
    running_count = F.sum("count").over(Window.partitionBy(*keys).orderBy("lane"))
    offsets = salted.groupBy(*keys, "lane").count()
    offsets = offsets.select(
        *keys, "lane", (running_count - col("count")).alias("start")
    )
    local_index = (
        row_number().over(Window.partitionBy(*keys, "lane").orderBy(order_col)) - 1
    )
    numbered = salted.join(offsets, [*keys, "lane"]).withColumn(
        output_col, col("start") + local_index
    )
    return numbered.drop("lane", "start")


def _plan_shards(
    groups: DataFrame, n_shards: int | None, capacity: int | None
) -> DataFrame:
    """Map runs of same-kind groups, ranked ``first`` to ``last``, to a shard and starting slot."""
    histogram = (
        groups.groupBy(*_KIND).count().withColumn("bytes", col("size") * col("copies"))
    )
    histogram = (
        histogram.toArrow()
        .sort_by([("bytes", "descending"), ("size", "descending")])
        .to_pydict()
    )
    capacity = capacity or smallest_capacity(
        histogram["bytes"], histogram["count"], n_shards
    )
    plan = {name: [] for name in _PLAN.names}
    next_slot = Counter()
    for run in best_fit_decreasing(histogram["bytes"], histogram["count"], capacity):
        size = histogram["size"][run.kind]
        copies = histogram["copies"][run.kind]
        row = (
            size,
            copies,
            run.first,
            run.first + run.length - 1,
            run.bin,
            next_slot[run.bin],
        )
        for column, value in zip(plan.values(), row, strict=True):
            column.append(value)
        next_slot[run.bin] += run.length * copies
    return groups.sparkSession.createDataFrame(pa.table(plan, schema=_PLAN))


def _place(rows: DataFrame, n_shards: int | None, capacity: int | None) -> DataFrame:
    """Add ``shard`` and ``slot`` to rows with ``doc_id``, ``size`` and ``group`` columns."""
    if (n_shards is None) == (capacity is None) or (n_shards or capacity or 0) < 1:
        raise ValueError(
            "give either a positive number of shards or a positive capacity"
        )
    groups = materialize(
        rows.groupBy("group", "size").agg(count("*").alias("copies")), "groups"
    )
    pages = expr(f"sequence(first DIV {GROUPS_PER_PAGE}, last DIV {GROUPS_PER_PAGE})")
    plan = _plan_shards(groups, n_shards, capacity).withColumn("page", explode(pages))
    rank = col("rank")
    assignments = (
        _with_row_number(groups, _KIND, "group", "rank")
        .withColumn("page", expr(f"rank DIV {GROUPS_PER_PAGE}"))
        .join(plan, [*_KIND, "page"])
        .where(rank.between(col("first"), col("last")))
        .select(
            "group",
            col("shard").cast("int"),
            (col("first_slot") + (rank - col("first")) * col("copies")).alias("slot"),
        )
    )
    joined = salted_lookup_join(
        rows, assignments, ["group"], "inner", spread_by="doc_id"
    )
    numbered = _with_row_number(joined, ["group"], "doc_id", "copy")
    return numbered.withColumn("slot", col("slot") + col("copy")).drop("group", "copy")


def _compute_sizes_and_hashes(docs: DataFrame, extra_col: Column) -> DataFrame:
    return docs.select(
        "doc_id",
        (octet_length(sanitized_text()).cast("bigint") + 1).alias("size"),
        unhex(sha2(sanitized_text(), 256).substr(1, 32)).alias("group"),
        extra_col,
    )


def assign_shards(
    docs: DataFrame, n_shards: int | None = None, capacity: int | None = None
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for every row.

    A row's size is its text's UTF-8 byte length plus one. With ``capacity``, uses as few shards of
    that size as the heuristic can. With ``n_shards``, uses the smallest capacity that fits in that
    many shards, so their sizes are nearly equal. A group larger than the capacity gets its own
    shard. Slots are contiguous from 0, largest groups first, so data loaders should shuffle on
    read. Spark scans the texts once and never shuffles them.

    Null text is treated as empty. Every row gets its own slot, even with a null or duplicate id.
    Ties between groups are broken by text hash. Other columns are ignored, and empty input yields
    empty output.
    """
    checksum = crc32(sanitized_text().cast("binary")).alias("text_crc32")
    assignments = _place(
        materialize(_compute_sizes_and_hashes(docs, checksum), "sizes"),
        n_shards,
        capacity,
    )
    return assignments.select("doc_id", "size", "text_crc32", "shard", "slot")


def write_shards(
    docs: DataFrame, root: str, n_shards: int | None = None, capacity: int | None = None
) -> None:
    """Write one Parquet file per shard, packed as in :func:`assign_shards` and sorted by slot.

    ``root`` must not exist yet. Columns named ``shard`` or ``slot`` are replaced.
    """
    assignments = _place(
        _compute_sizes_and_hashes(docs, struct("*").alias("row")), n_shards, capacity
    )
    data_cols = docs.drop("shard", "slot").columns
    rows = assignments.select(
        *(col("row")[name].alias(name) for name in data_cols), "shard", "slot"
    )
    sorted_rows = rows.repartition("shard").sortWithinPartitions("shard", "slot")
    sorted_rows.write.partitionBy("shard").parquet(root)
